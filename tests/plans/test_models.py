"""Test the models on held-out data and injected patterns. The addresses and their typos are synthetic."""

import random
import shutil
from datetime import date, datetime, timedelta
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from geomart.functions.clock import timestamp_ntz_literal
from geomart.plans.mart.cleaning import crime_feed_clean
from geomart.plans.mart.flat import current_incidents, incident_flat
from geomart.plans.models import classifiers, clusters, emerging, forecast, places, sql
from geomart.sources.tables import read_feeds, table_path
from tests.support import collect_row_counts, call, crime, create_feed_rows, run_sql


def join_expected_columns(result_df, data_dir, query):
    """Join the result with a reference query's extra columns, asserting that their rows match one-to-one."""
    actual_pdf = result_df.toArrow().to_pandas()
    expected_pdf = run_sql(data_dir, query).to_pandas()
    joined_pdf = actual_pdf.merge(expected_pdf, validate="1:1")
    assert len(joined_pdf) == len(actual_pdf) == len(expected_pdf) > 0
    return joined_pdf


@pytest.mark.parametrize(
    "tables, least_accuracy",
    [("odd_dir", 0), ("city_dir", 0.8), ("large_city_dir", 0.9)],
)
def test_predicts_beats_for_held_out_reports(spark, request, tables, least_accuracy):
    data_dir = request.getfixturevalue(tables)
    predictions_pdf = join_expected_columns(
        classifiers.beat_from_location(spark, data_dir), data_dir, sql.HELD_OUT_BEATS
    )
    labelled_pdf = predictions_pdf.dropna(subset="beat")
    assert predictions_pdf.predicted_beat.notna().all()
    assert (labelled_pdf.predicted_beat == labelled_pdf.beat).mean() >= least_accuracy


@pytest.mark.parametrize("tables, most_loss", [("odd_dir", np.inf), ("city_dir", 0.96)])
def test_call_type_model_outperforms_class_prior_baseline(
    spark, request, tables, most_loss
):
    data_dir = request.getfixturevalue(tables)
    predictions_pdf = join_expected_columns(
        classifiers.call_type_model(spark, data_dir),
        data_dir,
        sql.HELD_OUT_CALLS_WITH_TYPE_SHARE,
    )
    log_loss = -np.log(
        predictions_pdf[["true_type_probability", "type_share"]].clip(lower=1e-4)
    ).mean()
    assert (
        predictions_pdf.true_type_probability.between(0, 1).all()
        and predictions_pdf.predicted_type.notna().all()
    )
    assert log_loss.true_type_probability <= most_loss * log_loss.type_share


def test_predictions_are_null_without_training_data(spark, odd_dir):
    early_cutoff = date(1900, 1, 1)
    beats_df = classifiers.predict_beats(crime_feed_clean(spark, odd_dir), early_cutoff)
    types_df = classifiers.predict_call_types(
        incident_flat(spark, odd_dir), early_cutoff
    )
    assert set(collect_row_counts(beats_df, "predicted_beat")) == {(None,)}
    assert set(
        collect_row_counts(types_df, "predicted_type", "true_type_probability")
    ) == {(None, 0)}


def test_held_out_labels_do_not_leak_into_classifiers(spark, odd_dir):
    def corrupt_held_out_labels(df, label_column):
        is_held_out = F.col("datetime") >= timestamp_ntz_literal(
            classifiers.TRAINING_CUTOFF
        )
        return df.withColumn(
            label_column,
            F.when(is_held_out, F.concat(label_column, F.lit("?"))).otherwise(
                F.col(label_column)
            ),
        )

    reports_df = crime_feed_clean(spark, odd_dir)
    flat_df = incident_flat(spark, odd_dir)
    beat_dfs = [
        classifiers.predict_beats(df).drop("beat")
        for df in (reports_df, corrupt_held_out_labels(reports_df, "beat"))
    ]
    assert collect_row_counts(beat_dfs[0]) == collect_row_counts(beat_dfs[1])
    type_dfs = [
        classifiers.predict_call_types(df)
        for df in (flat_df, corrupt_held_out_labels(flat_df, "category"))
    ]
    assert collect_row_counts(
        type_dfs[0], "incident_number", "predicted_type"
    ) == collect_row_counts(type_dfs[1], "incident_number", "predicted_type")
    assert set(collect_row_counts(type_dfs[1], "true_type_probability")) == {(0,)}


@pytest.mark.parametrize(
    "tables, most_error",
    [("odd_dir", np.inf), ("city_dir", 1.15), ("large_city_dir", 0.9)],
)
def test_forecast_error_is_bounded_relative_to_prior_year_mean_baseline(
    spark, request, tables, most_error
):
    data_dir = request.getfixturevalue(tables)
    weeks_pdf = join_expected_columns(
        forecast.weekly_demand_forecast(spark, data_dir),
        data_dir,
        sql.WEEKS_WITH_MEAN_BASELINE,
    )
    assert (weeks_pdf.forecast >= 0).all() and np.isfinite(weeks_pdf.forecast).all()
    assert ((weeks_pdf.forecast - weeks_pdf.actual) ** 2).sum() <= most_error * (
        (weeks_pdf.plain_mean - weeks_pdf.actual) ** 2
    ).sum()


def test_future_incidents_do_not_leak_into_forecast(spark, odd_dir):
    flat_df = incident_flat(spark, odd_dir)
    history_df = flat_df.where(
        F.col("datetime") < timestamp_ntz_literal(forecast.FIRST_FORECAST_WEEK)
    )
    with_future, without_future = (
        {r[:3]: r.forecast for r in forecast.forecast_weeks(df).collect()}
        for df in (flat_df, history_df)
    )
    assert with_future == pytest.approx(without_future)


@pytest.mark.parametrize("tables", ["odd_dir", "city_dir"])
def test_each_neighborhood_is_assigned_to_nearest_centroid(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    assignments = clusters.neighborhood_profile_clusters(spark, data_dir).collect()
    count_rows = run_sql(data_dir, sql.NEIGHBORHOOD_CATEGORY_COUNTS).to_pylist()
    counts = {tuple(row.values())[:4]: row["incidents"] for row in count_rows}
    categories = {key[2:] for key in counts}
    count_matrix = np.array(
        [
            [counts.get(row[:2] + category, 0) for category in categories]
            for row in assignments
        ]
    )
    assert [row.incidents for row in assignments] == count_matrix.sum(
        axis=1
    ).tolist() and count_matrix.sum() == sum(counts.values())

    profiles = count_matrix / count_matrix.sum(axis=1, keepdims=True)
    cluster_ids = np.array([row.cluster_id for row in assignments])
    assert set(cluster_ids) == set(range(6))
    distances = np.array(
        [
            np.linalg.norm(profiles - profiles[cluster_ids == n].mean(axis=0), axis=1)
            for n in range(6)
        ]
    )
    assert (distances.argmin(axis=0) == cluster_ids).all()
    assert [row.distance for row in assignments] == pytest.approx(
        distances.min(axis=0).tolist()
    )
    rerun_df = clusters.cluster_profiles(incident_flat(spark, data_dir).repartition(3))
    assert {row[:4] for row in rerun_df.collect()} == {row[:4] for row in assignments}


def test_address_variants_resolve_to_one_place_without_merging_similar_streets(spark):
    base_addresses = [
        f"{number} {street}"
        for number in range(100, 130)
        for street in ("Market St", "Marker St", "Café Ln")
    ]
    expected = {
        "101 MARKET ST": ("exact", "101 MARKET ST"),
        "101 MARKER ST": ("exact", "101 MARKER ST"),
        "101 MARKET STREET, REAR DOOR": ("standardized", "101 MARKET ST"),
        "101 CAFÉ LANE": ("standardized", "101 CAFE LN"),
        "101 MAKRET ST": ("respelled", "101 MARKET ST"),
        "1XX BLOCK OF MRKET ST": ("respelled", "1XX BLOCK OF MARKET ST"),
        "BY THE RIVER": ("unparsed", None),
    }
    calls = [
        call(n, f"F{n}", address=address)
        for n, address in enumerate([*base_addresses, *expected, None, " "])
    ]
    registry = places.build_place_registry(
        current_incidents(create_feed_rows(spark, calls))
    ).collect()
    rows_by_key = {row.address_key: row for row in registry}
    assert {
        key: (rows_by_key[key].match, rows_by_key[key].place) for key in expected
    } == expected
    assert sum(row.incidents for row in registry) == len(calls) - 2
    misspelled_row = rows_by_key["101 MAKRET ST"]
    assert (
        misspelled_row.block,
        misspelled_row.place_spellings,
        misspelled_row.place_incidents,
    ) == ("1XX BLOCK OF MARKET ST", 3, 4)


def test_spell_corrected_addresses_are_near_their_matched_street(spark, large_city_dir):
    registry_pdf = (
        places.address_matching(spark, large_city_dir)
        .dropna(subset=["longitude"])
        .toPandas()
    )
    registry_pdf[["longitude", "latitude"]] = registry_pdf[
        ["longitude", "latitude"]
    ].astype(float)
    corrected_pdf = registry_pdf[registry_pdf.match == "respelled"]
    reference_pdf = registry_pdf[registry_pdf.match != "respelled"]
    coords_by_street = {
        street: pdf[["longitude", "latitude"]].to_numpy()
        for street, pdf in reference_pdf.groupby("street")
    }
    distances_deg = [
        np.abs(coords_by_street[row.street] - [row.longitude, row.latitude])
        .max(axis=1)
        .min()
        for row in corrected_pdf.itertuples()
    ]
    assert len(distances_deg) > 100 and np.quantile(distances_deg, 0.95) < 0.02


def test_scan_detects_injected_clusters_three_cells_apart_and_ignores_citywide_increase(
    spark,
):
    rng = random.Random(0)
    last_day = datetime(2024, 12, 29)

    def generate_incident(days_ago, x=None, y=None):
        offsets = (
            Decimal(rng.randrange(1000) if coord is None else coord) / 10_000
            for coord in (x, y)
        )
        return last_day - timedelta(rng.choice(days_ago)), *(
            1 + degrees for degrees in offsets
        )

    def generate_background_incidents():
        return [generate_incident(range(700)) for _ in range(3000)] + [
            generate_incident(range(14)) for _ in range(600)
        ]

    fires = generate_background_incidents() + [
        generate_incident(range(28, 42), 525, 225) for _ in range(80)
    ]
    fires += [generate_incident(range(98, 112), 675, 225) for _ in range(25)]
    calls = [
        call(n, f"F{n}", datetime=time, longitude=x, latitude=y)
        for n, (time, x, y) in enumerate(fires)
    ]
    crimes = [
        crime(
            n,
            f"R{n}",
            offense_start_datetime=str(time),
            longitude=str(x),
            latitude=str(y),
        )
        for n, (time, x, y) in enumerate(generate_background_incidents())
    ]
    incidents_df = current_incidents(create_feed_rows(spark, calls, crimes))
    larger_cluster, smaller_cluster = (
        emerging.scan_for_clusters(incidents_df, last_day.date())
        .orderBy("p_value")
        .collect()
    )
    for cluster, x in ((larger_cluster, 1.0525), (smaller_cluster, 1.0675)):
        assert cluster.incident_type == "fire" and cluster.is_significant
        assert (
            cluster.west < x < cluster.east and cluster.south < 1.0225 < cluster.north
        )
    assert (larger_cluster.first_day, larger_cluster.last_day) == (
        date(2024, 11, 18),
        date(2024, 12, 1),
    )
    assert (smaller_cluster.first_day, smaller_cluster.last_day) == (
        date(2024, 9, 9),
        date(2024, 9, 22),
    )
    with_strongest_df = emerging.scan_for_clusters(
        incidents_df, last_day.date(), with_strongest=True
    )
    assert collect_row_counts(with_strongest_df, "incident_type", "is_significant") == {
        ("fire", True): 2,
        ("crime", False): 1,
    }


def test_results_cover_both_feeds_on_edge_case_data(spark, odd_dir):
    clusters_df = emerging.scan_feeds_for_clusters(
        read_feeds(spark, odd_dir), with_strongest=True
    )
    for result_df in (places.address_matching(spark, odd_dir), clusters_df):
        assert {row.incident_type for row in result_df.collect()} == {"fire", "crime"}


@pytest.mark.parametrize(
    "job", [classifiers.call_type_model, clusters.response_post_placement]
)
def test_fire_call_jobs_do_not_require_crime_table(spark, odd_dir, tmp_path, job):
    for name in ("fire_calls", "neighborhoods"):
        shutil.copy(table_path(odd_dir, name), tmp_path)
    assert job(spark, str(tmp_path)).count() > 0
