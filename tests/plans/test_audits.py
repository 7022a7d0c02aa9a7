"""Test the audit jobs on small synthetic inputs with hand-computed expected results."""

from decimal import Decimal

import pytest

from geomart.feeds import CRIME, FIRE
from geomart.functions.earth import METRES_PER_DEGREE
from geomart.operators.shapes import parse_geometry
from geomart.plans.ingest.landed_files import diff_headers
from geomart.plans.mart.flat import current_incidents
from geomart.plans.quality.crime_records import hierarchy_conflicts
from geomart.plans.spatial.layers import rates_by_land_use
from geomart.sources.pages import pull_outcomes, resolve_pagination
from tests.support import (
    collect_row_counts,
    call,
    crime,
    create_feed_rows,
    page,
    polygon,
    create_raw_df,
    rectangle,
    make_shifted_crime_record,
)


def test_hierarchy_conflicts_include_second_offense_and_ignore_shifted_rows_without_latitude(
    spark,
):
    rows = [crime(1, "R1", sector="X"), crime(2, "R1"), crime(3, "R2")]
    rows += [
        make_shifted_crime_record(crime(4, "R3", latitude=None)),
        make_shifted_crime_record(crime(5, "R4", latitude="WITHHELD", group_a_b="B")),
    ]
    assert collect_row_counts(
        hierarchy_conflicts(create_raw_df(spark, CRIME.table, rows))
    ) == {("beat", "B1", "X", 1, "B", 4): 1}


def test_land_use_rates_count_identical_geometries_once_and_exclude_self_intersecting_parcels(
    spark,
):
    square = polygon(rectangle(0, -1, 2, 1))
    self_intersecting = polygon([[0, -1], [4, 1], [4, -1], [0, 1], [0, -1]])
    land_uses = [
        ("alone", square),
        ("shared", square),
        ("shared", square),
        ("crossed", self_intersecting),
    ]
    parcels = [
        {"parcel_id": n, "land_use": land_use, "geometry": geometry}
        for n, (land_use, geometry) in enumerate(land_uses)
    ]
    incidents_df = current_incidents(
        create_feed_rows(spark, [call(1, "F1", latitude=Decimal(0))])
    )
    rates_df = rates_by_land_use(
        incidents_df, parse_geometry(create_raw_df(spark, "parcels", parcels))
    ).orderBy("land_use")
    area_km2 = (2 * METRES_PER_DEGREE / 1000) ** 2
    assert [tuple(row) for row in rates_df.collect()] == [
        (land_use, count, pytest.approx(area_km2), 1, 0, pytest.approx(1 / area_km2))
        for land_use, count in (("alone", 1), ("shared", 2))
    ]


def test_duplicate_header_column_is_reported_as_extra(spark):
    header_line = {
        "file_name": "fire_1.csv",
        "line_no": 0,
        "line_text": ",".join([*FIRE.schema.names, "type"]),
    }
    assert collect_row_counts(
        diff_headers(create_raw_df(spark, "csv_lines", [header_line]))
    ) == {("fire_1.csv", "fire", "", "type", ""): 1}


def test_malformed_body_with_empty_array_prefix_does_not_complete_pull(spark):
    bodies = ["[]", "[],null] <html>", "[],null,null]", "[]]", "[],[]", "[] ,"]
    responses_df = create_raw_df(
        spark,
        "feed_pages",
        [page(n, 0, body, slice_id=n) for n, body in enumerate(bodies)],
    )
    outcomes = [
        row.outcome
        for row in pull_outcomes(resolve_pagination(responses_df))
        .orderBy("slice_id")
        .collect()
    ]
    assert outcomes == ["complete"] + ["bad_body"] * 5
