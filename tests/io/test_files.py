"""Tests for reading landing files. All file contents, including malformed ones, are synthetic."""

from collections import Counter
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.errors import AnalysisException

from geomart.feeds import CRIME, FIRE
from geomart.session import setting
from geomart.sources import first_lines
from geomart.sources.archive import restore_csv_files
from geomart.sources.csv_files import count_fields, split_fields
from geomart.sources.landing import extract_glob
from geomart.sources.readers import FilePolicy, read_files, get_reader
from tests.support import (
    collect_row_counts,
    evaluate_column,
    feature,
    feature_collection,
    multipolygon,
    polygon,
    create_raw_df,
    rectangle,
)

FIRE_HEADER = ",".join(FIRE.schema.names)


def test_lines_split_on_unquoted_commas(spark):
    cases = {
        "a,,b,": ["a", "", "b", ""],
        '"a,""b""",c\\,""': ['a,"b"', "c\\", ""],
        'a"b, "c"': ['a"b', ' "c"'],
    }
    assert evaluate_column(spark, split_fields("value"), cases) == list(cases.values())
    assert evaluate_column(spark, count_fields("value"), cases) == list(
        map(len, cases.values())
    )


def test_fire_csv_maps_columns_by_position_and_nulls_only_malformed_fields(
    spark, tmp_path
):
    lines = [
        "b,a",
        '" 7 ""Old"", Dock\\",Alarm,2024-05-06 07:08,north, -1.5,"",F1,surplus',
        "",
        "short",
    ]
    (tmp_path / "fire_a b%.csv").write_text("\n".join(lines))
    (tmp_path / "fire_unfinished.csv.tmp").write_text("\n".join(lines))
    df = read_files(spark, extract_glob(FIRE, str(tmp_path)), FIRE)
    assert collect_row_counts(df.drop("file_name")) == {
        (
            ' 7 "Old", Dock\\',
            "Alarm",
            datetime(2024, 5, 6, 7, 8),
            None,
            Decimal("-1.5"),
            None,
            "F1",
        ): 1,
        ("short", *[None] * 6): 1,
    }
    assert collect_row_counts(df, "file_name") == {("fire_a b%.csv",): 2}


def test_crime_csv_maps_columns_by_per_file_header_across_splits(spark, tmp_path):
    (tmp_path / "one.csv").write_text("report_number,beat\n" + "R1,B1\n" * 2000)
    (tmp_path / "two.csv").write_text(
        "note,beat,report_number,beat\n" + "x,B2,R2,later\n" * 2000
    )
    with setting(spark, "spark.sql.files.maxPartitionBytes", "4096"):
        df = read_files(spark, f"{tmp_path}/*.csv", CRIME)
        assert collect_row_counts(df, "report_number", "beat", "mcpp") == {
            ("R1", "B1", None): 2000,
            ("R2", "B2", None): 2000,
        }


def test_header_mismatch_is_reported_and_raises_in_strict_mode(spark, tmp_path, caplog):
    (tmp_path / "good.csv").write_text(FIRE_HEADER + "\n")
    (tmp_path / "swapped.csv").write_text(
        FIRE_HEADER.replace("latitude,longitude", "longitude,latitude") + "\n"
    )
    with pytest.raises(ValueError, match="fire_findings"):
        read_files(
            spark,
            f"{tmp_path}/*.csv",
            FIRE,
            FilePolicy(reports=f"{tmp_path}/reports", strict=True),
        )
    assert collect_row_counts(
        spark.read.json(f"{tmp_path}/reports/fire_findings"), "file_name"
    ) == {("swapped.csv",): 1}
    assert "swapped.csv" in caplog.text


def test_geojson_allows_mixed_geometry_types_and_logs_malformed_files(
    spark, tmp_path, caplog
):
    ring = rectangle(0, 0, 1, 1)
    geojson = feature_collection(
        [
            feature(0, "N", "Mill", polygon(ring)),
            feature(0, None, "Isles", multipolygon([ring])),
        ]
    )
    (tmp_path / "whole.geojson").write_text(geojson)
    (tmp_path / "cut_off.geojson").write_text(geojson[:-5])
    features = read_files(spark, f"{tmp_path}/*.geojson")
    assert collect_row_counts(
        features, "feature_no", "district", "neighborhood", "geometry_type", "positions"
    ) == {
        (0, "N", "Mill", "Polygon", 5): 1,
        (1, None, "Isles", "MultiPolygon", 5): 1,
    }
    assert "cut_off.geojson" in caplog.text


@pytest.mark.parametrize(
    "location, feed",
    [("a.CSV", FIRE), ("a.geojson", CRIME), ("a.json", None), ("a.csv", None)],
)
def test_unsupported_file_type_raises(location, feed):
    with pytest.raises(ValueError, match="unsupported file type"):
        get_reader(location, feed)


def test_missing_file_raises_unless_missing_ok(spark, tmp_path):
    with pytest.raises(AnalysisException):
        read_files(spark, f"{tmp_path}/absent.csv", FIRE)
    assert read_files(
        spark, f"{tmp_path}/absent.csv", FIRE, FilePolicy(missing_ok=True)
    ).isEmpty()


def test_large_archived_file_is_restored_as_part_files_with_headers(spark, tmp_path):
    lines = ["beat,report_number", *(f"B1,R{number}" for number in range(95))]
    rows = [
        {"file_name": "crime_1.csv", "line_no": line_no, "line_text": line}
        for line_no, line in enumerate(lines)
    ]
    landing = restore_csv_files(
        create_raw_df(spark, "csv_lines", rows),
        f"{tmp_path}/landing",
        lines_per_part=10,
    )
    df = read_files(spark, extract_glob(CRIME, landing), CRIME)
    assert len(list(tmp_path.glob("landing/*/*/*.txt"))) == 10
    assert collect_row_counts(df, "file_name", "report_number") == Counter(
        ("crime_1.csv", f"R{number}") for number in range(95)
    )


def bytes_read_from_local_files(spark) -> int:
    statistics = getattr(
        spark._jvm, "org.apache.hadoop.fs.FileSystem"
    ).getAllStatistics()
    return sum(
        entry.getBytesRead() for entry in statistics if entry.getScheme() == "file"
    )


def test_header_check_reads_only_start_of_multi_split_file(spark, tmp_path):
    (tmp_path / "large.csv").write_text("b,a\n" + "12 Mill Rd,Alarm\n" * 200_000)
    bytes_before = bytes_read_from_local_files(spark)
    with setting(spark, "spark.sql.files.maxPartitionBytes", "100000"):
        assert (
            get_reader("large.csv", FIRE)(spark, f"{tmp_path}/*.csv").findings.count()
            == 1
        )
    assert 0 < bytes_read_from_local_files(spark) - bytes_before < 100_000


@pytest.mark.parametrize("most_files_without_job", [0, 10])
def test_headers_are_read_identically_on_driver_and_executors(
    spark, tmp_path, monkeypatch, most_files_without_job
):
    monkeypatch.setattr(first_lines, "MOST_FILES_WITHOUT_JOB", most_files_without_job)
    contents = {
        "a b%+é.csv": "\ufeffbeat,report_number\r\nB1,R1",
        "b.csv": "\n \nreport_number\rR2\r",
        "c.csv": "",
    }
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content.encode())
    df = read_files(spark, f"{tmp_path}/*.csv", CRIME)
    assert collect_row_counts(df, "file_name", "report_number", "beat") == {
        ("a b%+é.csv", "R1", "B1"): 1,
        ("b.csv", "R2", None): 1,
    }


def test_multiline_values_are_parsed_only_when_enabled(spark, tmp_path):
    (tmp_path / "fire.csv").write_text(f'{FIRE_HEADER}\n"12 Mill Rd\nRear",Alarm\n')
    assert read_files(spark, f"{tmp_path}/fire.csv", FIRE).count() == 2
    df = read_files(spark, f"{tmp_path}/fire.csv", FIRE, FilePolicy(line_breaks=True))
    assert collect_row_counts(df, "address", "type") == {
        ("12 Mill Rd\nRear", "Alarm"): 1
    }
