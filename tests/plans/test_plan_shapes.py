"""Test the physical plan properties that determine job performance at scale."""

import re

import pytest

from geomart.catalog import JOBS
from geomart.feeds import CRIME
from geomart.operators.polygon_index import PolygonIndex
from geomart.plans.mart.flat import read_incidents
from geomart.plans.mart.neighborhoods import read_map_index
from geomart.plans.mart.star import fact_rows, build_tagged_incidents
from geomart.plans.spatial.layers import PARCEL_COLUMNS, read_parcels
from geomart.session import setting
from geomart.sources.tables import read_feeds
from tests.support import get_physical_plan


def test_point_in_polygon_join_does_not_shuffle_points(spark, odd_dir):
    plan = get_physical_plan(JOBS["point_in_neighborhood"](spark, odd_dir))
    points_side = plan[: plan.index("BroadcastExchange")]
    assert "BroadcastHashJoin" in points_side and "FileScan" in points_side
    assert "Exchange" not in points_side


def test_polygon_layer_above_broadcast_limit_is_not_broadcast(spark, odd_dir):
    index = PolygonIndex.build(
        read_parcels(spark, odd_dir), PARCEL_COLUMNS, broadcast_limit=1000
    )
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        assert "Broadcast" not in get_physical_plan(
            index.left_join(read_incidents(spark, odd_dir))
        )


@pytest.mark.parametrize("name", ["fire_feed_clean", "crime_feed_clean"])
def test_partial_deduplication_runs_before_single_shuffle(spark, odd_dir, name):
    _, before_shuffle = get_physical_plan(JOBS[name](spark, odd_dir)).split("Exchange")
    assert re.search(r"WindowGroupLimit .* Partial", before_shuffle)


def test_scans_prune_unused_columns(spark, odd_dir):
    scans = re.findall(
        r"FileScan parquet \[(.*?)\]",
        get_physical_plan(JOBS["dim_date"](spark, odd_dir)),
    )
    assert [re.sub(r"#\d+L?", "", scan) for scan in scans] == [
        "record_id,datetime,incident_number",
        "record_id,report_number,offense_start_datetime",
    ]


def test_fact_plan_has_one_shuffle_and_sort_per_feed_and_joins_only_map_index(
    spark, city_dir
):
    incidents = build_tagged_incidents(
        read_feeds(spark, city_dir, [CRIME]),
        read_map_index(spark, city_dir).checkpointed(),
    )
    operators = re.findall(
        r"\w+Join|\bExchange|\bSort\b", get_physical_plan(fact_rows(incidents))
    )
    assert operators == ["BroadcastHashJoin", "Sort", "Exchange"]


@pytest.mark.parametrize(
    "name",
    [
        "crime_row_repair",
        "all_incidents",
        "point_in_parcel",
        "fire_crime_nearby",
        "ordered_feed_pages",
        "daily_spikes",
    ],
)
def test_plan_avoids_python_udfs_nested_loop_joins_and_single_partition(
    spark, odd_dir, name
):
    plan = get_physical_plan(JOBS[name](spark, odd_dir))
    assert re.findall("Python|Cartesian|NestedLoop|SinglePartition", plan) == []
