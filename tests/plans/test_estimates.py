"""Test approximate aggregates, samples and area shares against reference results."""

import json
import math

import pandas as pd
import pytest

from geomart.plans.mart.flat import incident_flat
from geomart.plans.mart.sql import FLAT_INCIDENTS
from geomart.plans.reports import estimates, sql
from geomart.plans.spatial.layers import parcel_neighborhood_overlay
from geomart.plans.spatial.sql import SHAPE_VALIDITY
from tests.geometry import bounds, estimate_overlap_shares
from tests.support import collect_row_counts, run_sql


@pytest.fixture
def data_dir(request):
    return request.getfixturevalue(request.param)


PARAMETRIZE_LARGE_AND_EDGE_CASE_DATA = pytest.mark.parametrize(
    "data_dir", ["large_city_dir", "odd_dir"], indirect=True
)
PARAMETRIZE_CITY_AND_EDGE_CASE_DATA = pytest.mark.parametrize(
    "data_dir", ["city_dir", "odd_dir"], indirect=True
)


def query_exact_rows(data_dir, query):
    return [tuple(row.values()) for row in run_sql(data_dir, query).to_pylist()]


@PARAMETRIZE_CITY_AND_EDGE_CASE_DATA
def test_approx_distinct_addresses_are_within_five_percent(spark, data_dir):
    actual = {
        row[:4]: row.addresses
        for row in estimates.approx_distinct_addresses(spark, data_dir).collect()
    }
    expected = {
        row[:4]: row[4]
        for row in query_exact_rows(data_dir, sql.EXACT_DISTINCT_ADDRESSES)
    }
    assert expected and actual == pytest.approx(expected, rel=0.05)


@PARAMETRIZE_LARGE_AND_EDGE_CASE_DATA
def test_lag_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    lags = {
        (feed, month): sorted_lags
        for feed, month, sorted_lags in query_exact_rows(
            data_dir, sql.SORTED_LANDING_LAGS
        )
    }
    actual = estimates.approx_landing_lag_quantiles(spark, data_dir).collect()
    assert sorted(row[:3] for row in actual) == sorted(
        (*group, pct) for group in lags for pct in (50, 90, 99)
    )
    for feed, month, pct, count, lag in actual:
        min_rank = max(math.floor(count * (pct - 0.5) / 100), 1)
        max_rank = math.ceil(count * (pct + 0.5) / 100)
        assert count == len(lags[feed, month])
        assert lags[feed, month][min_rank - 1] <= lag <= lags[feed, month][max_rank - 1]


@PARAMETRIZE_LARGE_AND_EDGE_CASE_DATA
def test_finds_all_frequent_addresses_with_counts_within_tolerance(spark, data_dir):
    exact_counts = {
        (feed, key): (count, total)
        for feed, key, count, total in query_exact_rows(
            data_dir, sql.EXACT_ADDRESS_COUNTS
        )
    }
    actual = estimates.approx_frequent_addresses(spark, data_dir).collect()
    assert (
        {row[:2] for row in actual}
        >= {
            key
            for key, (count, total) in exact_counts.items()
            if count >= 0.005 * total
        }
        > set()
    )
    for feed, key, estimated_count, feed_total in actual:
        count, total = exact_counts[feed, key]
        assert (
            feed_total == total
            and count >= 0.004 * total
            and abs(estimated_count - count) <= 0.001 * total
        )


@PARAMETRIZE_CITY_AND_EDGE_CASE_DATA
def test_stratified_sample_is_weighted_representative_and_deterministic(
    spark, data_dir
):
    sample_df = estimates.map_point_sample(spark, data_dir)
    assert collect_row_counts(sample_df) == collect_row_counts(
        estimates.sample_points(incident_flat(spark, data_dir).repartition(5))
    )
    sample_pdf = sample_df.toArrow().to_pandas()
    population_pdf = (
        run_sql(data_dir, FLAT_INCIDENTS).to_pandas().dropna(subset="feature_id")
    )
    joined_pdf = population_pdf.merge(sample_pdf, how="left", validate="1:1").assign(
        year=lambda pdf: pdf.datetime.dt.year
    )
    assert joined_pdf.weight.count() == len(sample_pdf)
    for _, stratum in joined_pdf.groupby(["incident_type", "district"], dropna=False):
        assert stratum.weight.count() == min(len(stratum), 200)
        assert stratum.weight.sum() == pytest.approx(len(stratum))
        for column in ("year", "neighborhood"):
            grouped_weights = stratum.groupby(column, dropna=False).weight
            assert (
                grouped_weights.sum() - grouped_weights.size()
            ).abs().max() <= 0.18 * len(stratum)


def load_valid_geometries(data_dir, layer, id_column):
    query = f"""
    SELECT {id_column}, geometry FROM {layer}
    WHERE {id_column} IN (SELECT shape_id FROM ({SHAPE_VALIDITY}) WHERE layer = '{layer}' AND verdict = 'ok')"""
    geometries = {
        shape_id: json.loads(geojson)
        for shape_id, geojson in query_exact_rows(data_dir, query)
    }
    return {
        n: [g["coordinates"]] if g["type"] == "Polygon" else g["coordinates"]
        for n, g in geometries.items()
    }


@PARAMETRIZE_CITY_AND_EDGE_CASE_DATA
def test_parcel_overlap_shares_match_point_sampling_estimate(spark, data_dir):
    features = load_valid_geometries(data_dir, "neighborhoods", "feature_id")
    bboxes = {feature_id: bounds(geometry) for feature_id, geometry in features.items()}
    expected = {}
    for parcel_id, parcel in load_valid_geometries(
        data_dir, "parcels", "parcel_id"
    ).items():
        min_corner, max_corner = bounds(parcel)
        candidate_ids = [
            n
            for n, bbox in bboxes.items()
            if (bbox[0] <= max_corner).all() and (min_corner <= bbox[1]).all()
        ]
        shares = estimate_overlap_shares(parcel, [features[n] for n in candidate_ids])
        expected |= {
            (parcel_id, n): share for n, share in zip(candidate_ids, shares) if share
        }
    actual = (
        parcel_neighborhood_overlay(spark, data_dir)
        .toPandas()
        .set_index(["parcel_id", "feature_id"])
        .share
    )
    assert actual.index.is_unique and len(expected) > 50
    assert (
        actual.rename_axis([None, None])
        .sub(pd.Series(expected), fill_value=0)
        .abs()
        .max()
        < 0.01
    )
