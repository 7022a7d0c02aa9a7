from collections import Counter
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from geomart.plans.mart import build, star
from geomart.plans.mart.build import (
    build_mart,
    build_mart_from_files,
    build_scratch_mart,
    read_star,
    write_star,
)
from geomart.plans.mart.neighborhoods import parse_map
from geomart.plans.mart.publishing import (
    mart_publish_restart,
    publish_star,
    read_published_star,
)
from geomart.plans.mart.reading import (
    ReferentialIntegrityError,
    TableHealth,
    check_star,
    denormalize_star,
    verify_star,
)
from geomart.plans.mart.warehouse import load_warehouse
from geomart.schemas import DIMENSION_IDS, FACT_TABLE, STAR_SCHEMA
from geomart.session import setting
from geomart.sinks.tables import TableExistsError, Target
from geomart.sources.tables import read_table, table_path
from tests.odd_tables import generate_edge_case_tables
from tests.costs import measure_job_metrics
from tests.support import (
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


@pytest.fixture(scope="module")
def mart(spark, odd_dir):
    return build_scratch_mart(spark, odd_dir)


def test_written_tables_match_declared_schema(spark, mart):
    assert {
        name: spark.read.parquet(*table.inputFiles()).schema
        for name, table in mart.items()
    } == STAR_SCHEMA


@pytest.mark.parametrize(
    "name", ["dim_incident_type", "dim_date", "dim_crime_details", "dim_fire_details"]
)
def test_dimension_ids_are_unique_and_not_null(mart, name):
    id_counts = collect_row_counts(mart[name], DIMENSION_IDS[name])
    assert (None,) not in id_counts and set(id_counts.values()) == {1}


def test_fact_table_matches_incidents_joined_to_dimensions(spark, odd_dir, mart):
    dates_df = mart["dim_date"].select("date_id", F.col("datetime").alias("time"))
    joined_df = (
        star.all_incidents(spark, odd_dir)
        .join(dates_df, F.col("datetime").eqNullSafe(F.col("time")))
        .join(
            mart["dim_neighborhood"].drop("geometry").distinct(),
            ["district", "neighborhood"],
            "left",
        )
    )
    natural_keys = {
        "dim_incident_type": "incident_type",
        "dim_crime_details": "report_number",
    }
    for name, join_key in (
        natural_keys | {"dim_fire_details": "incident_number"}
    ).items():
        joined_df = joined_df.join(
            mart[name].select(join_key, DIMENSION_IDS[name]), join_key, "left"
        )
    assert (
        collect_row_counts(mart[FACT_TABLE])
        == collect_row_counts(joined_df, *STAR_SCHEMA[FACT_TABLE].names)
        == collect_row_counts(star.fact_incident(spark, odd_dir))
    )


def test_surrogate_keys_are_independent_of_row_order_duplicates_and_partitioning(
    spark, mart, tmp_path
):
    reordered_tables = {
        name: rows[::-1] for name, rows in generate_edge_case_tables().items()
    }
    reordered_tables["fire_calls"] *= 2
    with (
        setting(spark, "spark.sql.shuffle.partitions", "3"),
        setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"),
    ):
        rebuilt_mart = build_scratch_mart(
            spark, write_raw_tables(tmp_path, reordered_tables)
        )
    assert {
        name: collect_row_counts(table) for name, table in rebuilt_mart.items()
    } == {name: collect_row_counts(table) for name, table in mart.items()}


def test_overlapping_features_fan_out_keyed_incidents_quadratically(spark):
    features = [
        feature(n, "North", name, polygon(rectangle(0, 0, 2, 2)))
        for n, name in enumerate(["Mill", None])
    ]
    calls = [call(1, "F1"), call(2, None), call(3, "F3", longitude=Decimal(2))]
    feeds = create_feed_rows(spark, calls, [make_shifted_crime_record(crime(1, "R1"))])
    tables = star.derive_star(
        feeds, parse_map(create_raw_df(spark, "neighborhoods", features)), True
    )
    assert collect_row_counts(
        denormalize_star(tables), "incident_number", "report_number", "district"
    ) == {
        ("F1", None, "North"): 2,
        ("F1", None, None): 2,
        (None, None, "North"): 1,
        (None, None, None): 1,
        ("F3", None, None): 1,
        (None, "R1", "North"): 2,
        (None, "R1", None): 2,
    }
    assert collect_row_counts(
        tables["dim_crime_details"], "report_number", "group_a_b"
    ) == {("R1", "A"): 2}


def test_orphan_rows_are_counted_per_dimension_and_once_for_fact_table(mart):
    is_undated = F.isnull("datetime")
    is_fire = F.col("incident_type") == "fire"
    invalid_mart = mart | {
        "dim_date": mart["dim_date"].filter(~is_undated),
        "dim_incident_type": mart["dim_incident_type"].filter(~is_fire),
    }
    orphan_flags = denormalize_star(mart).select(is_undated, is_fire).collect()
    health = check_star(invalid_mart)
    assert health["dim_date"].orphan_rows == sum(row[0] for row in orphan_flags) > 0
    assert health["dim_incident_type"] == TableHealth(
        1, sum(row[1] for row in orphan_flags)
    )
    assert health[FACT_TABLE] == TableHealth(
        len(orphan_flags), Counter(map(any, orphan_flags))[True]
    )


def test_integrity_check_avoids_full_shuffle_on_valid_star_and_detects_single_missing_id(
    spark, mart
):
    size = 64_000
    row_id = F.col("id")
    null_id = F.lit(None).cast("long")
    id_columns = {
        "date_id": (row_id - 100) * 1_000_000,
        "crime_detail_id": row_id * 2**24,
        "fire_detail_id": row_id * 2**24,
    }
    ids_df = spark.range(size).withColumns(
        id_columns | {"incident_type_id": null_id, "neighborhood_id": null_id}
    )
    valid_mart = mart | dict.fromkeys(
        [FACT_TABLE, "dim_date", "dim_crime_details", "dim_fire_details"], ids_df
    )
    assert (
        0
        < measure_job_metrics(spark, lambda: verify_star(valid_mart)).shuffled_rows
        < size // 4
    )
    health = check_star(
        valid_mart
        | {
            "dim_fire_details": ids_df.filter("id != 70").union(
                ids_df.filter("id = 71")
            )
        }
    )
    assert health["dim_fire_details"] == TableHealth(size, 1, 1)
    assert health[FACT_TABLE] == TableHealth(size, 1)


def test_star_with_integrity_violations_is_not_published(spark, mart, tmp_path):
    publish_star(mart, str(tmp_path))
    with pytest.raises(ReferentialIntegrityError, match="dim_date"):
        publish_star(mart | {"dim_date": mart["dim_date"].dropna()}, str(tmp_path))
    assert collect_row_counts(
        read_published_star(spark, str(tmp_path))["dim_date"]
    ) == collect_row_counts(mart["dim_date"])


def test_restart_rewrites_all_tables_without_retagging_incidents(spark, tmp_path):
    initial_calls = [
        call(1, "F1"),
        call(1, "F1"),
        call(2, None, datetime=None, address=None, latitude=None),
    ]
    tables = {
        "fire_calls": [*initial_calls, call(3, "F3", landed_at=datetime(2024, 12, 24))],
        "neighborhoods": [feature(1, "N", "Mill", polygon(rectangle(0, 0, 2, 2)))],
    }
    data_dir = write_raw_tables(tmp_path, tables)
    actual = Counter()
    metrics = measure_job_metrics(
        spark,
        lambda: actual.update(
            collect_row_counts(mart_publish_restart(spark, data_dir))
        ),
    )

    initial_counts = dict(zip(STAR_SCHEMA, [1, 1, 2, 2, 2, 2]))
    full_counts = dict(zip(STAR_SCHEMA, [1, 1, 2, 3, 3, 3]))
    counts_by_stage = {
        "first": initial_counts,
        "stopped": initial_counts,
        "restarted": full_counts,
    }
    assert actual == {
        (stage, name, counts[name], 0): 1
        for stage, counts in counts_by_stage.items()
        for name in STAR_SCHEMA
    }
    tagged_rows = initial_counts[FACT_TABLE] + full_counts[FACT_TABLE]
    interrupted_rows = sum(full_counts[name] for name in DIMENSION_IDS)
    assert metrics.written_rows == tagged_rows + sum(
        initial_counts.values()
    ) + interrupted_rows + sum(full_counts.values())


def test_rerun_overwrites_partial_output_of_interrupted_build(spark, mart, tmp_path):
    target = Target(str(tmp_path))
    target.write("dim_date", mart["dim_date"].limit(1))
    write_star(mart, target)
    assert all(
        collect_row_counts(table) == collect_row_counts(mart[name])
        for name, table in read_star(spark, target).items()
    )


def test_append_to_existing_star_is_rejected_before_writing(mart, tmp_path):
    write_star(mart, Target(str(tmp_path)), "append")
    files_before = set(tmp_path.rglob("*"))
    with pytest.raises(TableExistsError, match="repeat the ids"):
        write_star(mart, Target(str(tmp_path)), "append")
    assert set(tmp_path.rglob("*")) == files_before


@pytest.mark.parametrize("name", ["dim_date", "dim_fire_details"])
def test_duplicate_dimension_id_fails_integrity_check(mart, name):
    with pytest.raises(ReferentialIntegrityError, match=f"'{name}': 1"):
        verify_star(mart | {name: mart[name].union(mart[name].limit(1))})


def test_warehouse_load_creates_managed_tables_with_format_and_options_and_overwrites_on_rerun(
    spark, mart
):
    spark.sql("CREATE SCHEMA by_name")
    for _ in range(2):
        loaded_tables = load_warehouse(
            mart, "by_name", "orc", {"writeMethod": "direct"}
        )
    assert {table.name for table in spark.catalog.listTables("by_name")} == set(
        STAR_SCHEMA
    )
    assert all(
        collect_row_counts(table) == collect_row_counts(mart[name])
        for name, table in loaded_tables.items()
    )
    ddl = spark.sql(f"SHOW CREATE TABLE by_name.{FACT_TABLE}").first()[0]
    assert (
        "USING orc" in ddl
        and "'writeMethod' = 'direct'" in ddl
        and "LOCATION" not in ddl
    )
    with pytest.raises(TableExistsError, match="by_name.dim_date"):
        load_warehouse(mart, "by_name", mode="error")


def test_build_from_files_stages_parsed_feeds_as_parquet(spark, tmp_path, monkeypatch):
    def raise_with_input_files(feeds, *args):
        raise InterruptedError(
            [path for df in feeds.values() for path in df.inputFiles()]
        )

    monkeypatch.setattr(build, "derive_star", raise_with_input_files)
    input_paths = [tmp_path / name for name in ("fire.csv", "crime.csv", "map.geojson")]
    for path in input_paths:
        path.write_text("a\nb\n")
    with pytest.raises(InterruptedError) as exc_info:
        build_mart_from_files(spark, *map(str, input_paths), Target(f"{tmp_path}/mart"))
    assert {path.rpartition(".")[2] for path in exc_info.value.args[0]} == {"parquet"}


def test_invalid_inputs_are_rejected_before_writing(spark, odd_dir, tmp_path):
    missing_column_path = f"{tmp_path}/lacking"
    target = Target(f"{tmp_path}/mart")
    read_table(spark, odd_dir, "crime_reports").drop("beat").write.parquet(
        missing_column_path
    )
    with pytest.raises(ValueError, match="beat"):
        build_mart(
            spark,
            table_path(odd_dir, "fire_calls"),
            missing_column_path,
            table_path(odd_dir, "neighborhoods"),
            target,
        )
    with pytest.raises(ValueError, match="unsupported file type"):
        build_mart_from_files(spark, "fire.csv", "crime.csv", "map.shp", target)
    assert not (tmp_path / "mart").exists()
