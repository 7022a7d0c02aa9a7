"""Test paginated feed extraction and the monthly refresh built on it, using synthetic API responses."""

from datetime import date

import pytest

from geomart.feeds import CRIME, FIRE
from geomart.plans.ingest.extracts import ExtractRun, extract_feed, read_extracts
from geomart.plans.ingest.paging import assign_pages, get_feed_page
from geomart.plans.mart import refresh
from geomart.sinks.tables import LOSSLESS_CSV_OPTIONS
from geomart.sources.tables import read_table
from tests.support import collect_row_counts, page, create_raw_df

OCTOBER = date(2024, 10, 1)
NOVEMBER = date(2024, 11, 1)


def make_extract_pages(first_id, records, **overrides):
    return [
        page(first_id, 0, records, **overrides),
        page(first_id + 1, 1, [], **overrides),
    ]


def test_extract_preserves_column_alignment_and_special_characters(spark, tmp_path):
    special_char_address = ' 7 "Old", Dock\\\r\nGate\n'
    records = [
        {"incident_number": "F1", "type": "", "other": "x"},
        {"type": "#1", "address": special_char_address},
    ]
    runs = extract_feed(
        create_raw_df(spark, "feed_pages", make_extract_pages(0, records)),
        "fire",
        str(tmp_path),
    )
    assert runs == {OCTOBER: ExtractRun(pulls=1, failed_pulls=0, records=2)}
    row_counts = collect_row_counts(
        read_extracts(spark, FIRE, str(tmp_path)), "address", "type", "incident_number"
    )
    assert row_counts == {(None, None, "F1"): 1, (special_char_address, "#1", None): 1}
    (csv_path,) = tmp_path.glob(f"fire/run_date={OCTOBER}/*.csv")
    assert csv_path.read_text().startswith(",".join(FIRE.schema.names) + "\n")


def test_extract_raises_on_round_trip_mismatch(spark, tmp_path, monkeypatch):
    monkeypatch.setitem(LOSSLESS_CSV_OPTIONS, "ignoreLeadingWhiteSpace", "true")
    with pytest.raises(RuntimeError, match="do not read back"):
        extract_feed(
            create_raw_df(
                spark, "feed_pages", make_extract_pages(0, [{"type": " padded"}])
            ),
            "fire",
            str(tmp_path),
        )


def test_rerun_overwrites_only_its_own_partition_even_if_pull_fails(
    spark, tmp_path, caplog
):
    pages = make_extract_pages(0, [{"type": "first"}]) + make_extract_pages(
        2, [{"type": "second"}], run_date=NOVEMBER
    )
    extract_feed(create_raw_df(spark, "feed_pages", pages), "fire", str(tmp_path))
    failed_page = page(9, 1, None, run_date=NOVEMBER, http_status=503)
    runs = extract_feed(
        create_raw_df(spark, "feed_pages", [*pages, failed_page]),
        "fire",
        str(tmp_path),
        NOVEMBER,
    )
    assert runs == {NOVEMBER: ExtractRun(pulls=1, failed_pulls=1, records=0)}
    assert collect_row_counts(
        read_extracts(spark, FIRE, str(tmp_path)), "run_date", "type"
    ) == {(OCTOBER, "first"): 1}
    assert "1 of 1 pulls failed" in caplog.text


def test_rejects_unknown_feeds(spark, tmp_path):
    with pytest.raises(ValueError, match="unknown feed"):
        extract_feed(create_raw_df(spark, "feed_pages", []), "Fire", str(tmp_path))
    with pytest.raises(ValueError, match="unknown feed"):
        assign_pages(create_raw_df(spark, FIRE.table, []), "permits")


@pytest.mark.parametrize("offset, size", [(0, 70), (490, 10), (560, 0)])
def test_get_feed_page_matches_page_assignment(spark, odd_dir, offset, size):
    crime_df = read_table(spark, odd_dir, CRIME.table)
    assigned_df = (
        assign_pages(crime_df, "crime", size=70)
        .filter(f"page_offset = {offset}")
        .orderBy("page_position")
    )
    record_ids = [
        row.record_id
        for row in get_feed_page(crime_df, "crime", offset, size=70).collect()
    ]
    assert record_ids == [row.record_id for row in assigned_df.collect()]
    assert len(record_ids) == size


def test_refresh_resumes_from_first_incomplete_run(spark, tmp_path, monkeypatch):
    responses = make_extract_pages(0, [{"incident_number": "F1"}])
    responses += make_extract_pages(2, [{"incident_number": "F2"}], run_date=NOVEMBER)
    responses += make_extract_pages(
        4, [{"report_number": "R1"}], run_date=NOVEMBER, feed="crime"
    )
    inputs = (
        create_raw_df(spark, "feed_pages", responses),
        create_raw_df(spark, "neighborhoods", []),
        str(tmp_path),
    )

    def raise_interrupted(*args, **kwargs):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(refresh, "derive_star", raise_interrupted)
        refresh.run_pending_refreshes(*inputs)
    assert refresh.run_pending_refreshes(*inputs, until=OCTOBER) == []
    assert refresh.run_pending_refreshes(*inputs) == [NOVEMBER]
    runs = collect_row_counts(
        refresh.read_runs(spark, str(tmp_path)),
        "run_date",
        "fire_ok",
        "crime_ok",
        "published_run",
        "fact_rows",
    )
    assert runs == {
        (OCTOBER, True, False, None, None): 1,
        (NOVEMBER, True, True, NOVEMBER, 2): 1,
    }
