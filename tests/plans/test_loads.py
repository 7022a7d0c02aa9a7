"""Test the incremental jobs' guarantees for repeated, interrupted and out-of-order loads."""

from datetime import date, datetime, timedelta

import pytest

from geomart.feeds import CRIME, FIRE
from geomart.plans.loads import incremental_star
from geomart.plans.loads.changes import diff_neighborhood_tags
from geomart.plans.loads.incremental_star import merge_load, read_merged_incidents
from geomart.plans.mart.flat import read_incidents
from geomart.plans.mart.neighborhoods import parse_map, read_map
from geomart.plans.mart.publishing import read_published_star
from geomart.plans.mart.reading import verify_star
from geomart.plans.quality.crime_records import (
    ACCEPTED,
    QUARANTINE,
    validate_crime_records,
)
from geomart.sinks.tables import Target
from geomart.sources.tables import read_feeds, split_into_loads
from tests.costs import measure_job_metrics
from tests.support import (
    NOON,
    collect_row_counts,
    call,
    crime,
    feature,
    create_feed_rows,
    polygon,
    create_raw_df,
    rectangle,
    make_shifted_crime_record,
    write_raw_tables,
)


def test_initial_load_stages_rows_once_and_skips_key_filter(
    spark, tmp_path, monkeypatch
):
    features = parse_map(
        create_raw_df(
            spark,
            "neighborhoods",
            [feature(1, "N", "Mill", polygon(rectangle(0, 0, 2, 2)))],
        )
    )
    feeds = create_feed_rows(
        spark, [call(record_id, f"F{record_id}") for record_id in range(100)]
    )
    monkeypatch.setattr(incremental_star, "KeyFilter", None)
    metrics = measure_job_metrics(
        spark, lambda: merge_load(feeds, features, str(tmp_path), 1, initial=True)
    )
    staging_fact_and_detail_rows = 3 * 100
    other_dimension_rows = 3
    assert metrics.written_rows == staging_fact_and_detail_rows + other_dimension_rows


def test_incremental_load_scans_source_and_dim_date_once_and_skips_verifying_copied_facts(
    spark, tmp_path
):
    root = f"{tmp_path}/star"
    size = 2000
    late_arrival = {"landed_at": datetime(2024, 11, 9)}
    features = parse_map(
        create_raw_df(
            spark,
            "neighborhoods",
            [feature(1, "N", "Mill", polygon(rectangle(0, 0, 2, 2)))],
        )
    )
    initial_calls = [
        call(n, f"F{n}" if n else None, datetime=NOON + timedelta(seconds=n))
        for n in range(size)
    ]
    calls = [
        *initial_calls,
        *2 * [call(size, None, datetime=None, **late_arrival)],
        call(size + 1, "new", **late_arrival),
    ]
    data_dir = write_raw_tables(
        tmp_path, {FIRE.table: calls, CRIME.table: [crime(1, None, **late_arrival)]}
    )
    first_load, second_load, empty_load = split_into_loads(read_feeds(spark, data_dir))

    assert collect_row_counts(
        merge_load(first_load, features, root, 1, initial=True).read(
            "dim_incident_type"
        )
    ) == {(1, "fire"): 1}
    metrics = measure_job_metrics(
        spark, lambda: merge_load(second_load, features, root, 2)
    )
    source_scans = 1
    dim_date_scans = 1
    fact_lookup_and_copy_scans = 2
    detail_copy_and_verify_scans = 2
    assert (
        metrics.read_rows // size
        == source_scans
        + dim_date_scans
        + fact_lookup_and_copy_scans
        + detail_copy_and_verify_scans
    )

    merge_load(empty_load, features, root, 3)
    row_counts = [
        health.row_count
        for health in verify_star(read_published_star(spark, root)).values()
    ]
    assert row_counts == [2, 1, size + 1, 1, size + 1, size + 2]
    changed_df = read_merged_incidents(spark, root).filter("last_load > 1")
    assert collect_row_counts(
        changed_df, "incident_type", "incident_key", "datetime", "first_load"
    ) == {
        ("fire", None, None, 1): 1,
        ("fire", "new", NOON, 2): 1,
        ("crime", None, NOON, 2): 1,
    }


@pytest.mark.parametrize("most_ids", [0, 10])
def test_excludes_updated_ids_with_and_without_broadcast(spark, monkeypatch, most_ids):
    monkeypatch.setattr(incremental_star, "_MOST_BROADCAST_IDS", most_ids)
    assert collect_row_counts(
        incremental_star._exclude_ids(spark.range(50), spark.range(10))
    ) == collect_row_counts(spark.range(10, 50))


def test_identical_maps_produce_no_tag_changes(spark, odd_dir):
    assert diff_neighborhood_tags(
        read_incidents(spark, odd_dir),
        read_map(spark, odd_dir),
        read_map(spark, odd_dir),
    ).isEmpty()


def test_accepted_records_are_typed_and_quarantined_records_stay_raw(spark, tmp_path):
    valid_record = make_shifted_crime_record(crime(1, "R1"))
    invalid_record = make_shifted_crime_record(
        crime(2, " ", offense_start_datetime="soon")
    )
    tables = validate_crime_records(
        create_raw_df(spark, CRIME.table, [valid_record, valid_record, invalid_record]),
        Target(str(tmp_path)),
    )
    assert collect_row_counts(
        tables[ACCEPTED], "record_id", "offense_start_datetime", "group_a_b"
    ) == {(1, NOON, "A"): 1}
    assert [row.asDict() for row in tables[QUARANTINE].collect()] == [
        invalid_record | {"reasons": ["no_key", "bad_start"]}
    ]
