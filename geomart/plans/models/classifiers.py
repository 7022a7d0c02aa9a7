"""Classifiers that predict the police beat and the fire call type for a location."""

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import CountVectorizer, IndexToString, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geomart.feeds import FIRE
from geomart.functions.clock import timestamp_ntz_literal
from geomart.functions.columns import floor_div, is_true, zero_if_null, stack
from geomart.functions.earth import grid_cell, has_valid_coordinates
from geomart.operators.joins import skew_join
from geomart.plans.mart.cleaning import crime_feed_clean
from geomart.plans.mart.flat import is_from_feed, read_flat_incidents
from geomart.scratch import checkpointed

TRAINING_CUTOFF = date(2024, 7, 1)

# The grid resolution is about 25 metres. Votes are aggregated on lattices with these spacings, in cells:
# from 50 metres to 7 kilometres, plus a global fallback so that every location gets a prediction.
_CELLS_PER_DEGREE = 4096
_LATTICE_SPACINGS = [2, 4, 8, 16, 32, 64, 256, 2**21]

# By default, CountVectorizer limits its vocabulary to the 2 ** 18 most frequent terms.
_NUM_HASH_FEATURES = 2**31 - 1

_CELL_COLUMNS = ["cell_x", "cell_y"]
_NODE_COLUMNS = ["node_x", "node_y", "spacing"]


def _explode_to_lattice_nodes(cells: DataFrame) -> DataFrame:
    """Explode each cell to its four surrounding nodes on every lattice, with the bilinear weight in ``closeness``."""
    spacing = F.col("spacing")

    def node_index(axis: str) -> Column:
        return floor_div(f"cell_{axis}", spacing) + F.col(f"d{axis}")

    def axis_weight(axis: str) -> Column:
        return F.abs(
            1 - F.col(f"d{axis}") - (F.pmod(f"cell_{axis}", spacing) + 0.5) / spacing
        )

    return (
        cells.withColumn("spacing", F.explode(F.lit(_LATTICE_SPACINGS)))
        .select("*", stack(["dx", "dy"], (0, 0), (0, 1), (1, 0), (1, 1)))
        .withColumns(
            {
                "node_x": node_index("x"),
                "node_y": node_index("y"),
                "closeness": axis_weight("x") * axis_weight("y"),
            }
        )
        .drop("dx", "dy")
    )


def fit_beats(train_df: DataFrame) -> DataFrame:
    """Fit the beat model: the top-voted beat (``winner``) at every lattice node adjacent to a training example."""
    return (
        _explode_to_lattice_nodes(train_df.groupBy(*_CELL_COLUMNS, "beat").count())
        .groupBy(*_NODE_COLUMNS, "beat")
        .agg(F.sum(F.col("count") * F.col("closeness")).alias("votes"))
        .groupBy(*_NODE_COLUMNS)
        .agg(F.max(F.struct("votes", "beat")).alias("winner"))
    )


def _predict_cell_beats(cells: DataFrame, model: DataFrame) -> DataFrame:
    """Return the ``predicted_beat`` for each distinct cell."""
    weighted_votes = F.col("winner.votes") * F.col("closeness") / F.col("spacing") ** 3
    return (
        skew_join(
            _explode_to_lattice_nodes(checkpointed(cells)),
            model,
            _NODE_COLUMNS,
            "inner",
        )
        .groupBy(*_CELL_COLUMNS, "winner.beat")
        .agg(F.sum(weighted_votes).alias("score"))
        .groupBy(*_CELL_COLUMNS)
        .agg(F.max(F.struct("score", "beat"))["beat"].alias("predicted_beat"))
    )


def predict_beats(reports: DataFrame, cutoff: date = TRAINING_CUTOFF) -> DataFrame:
    """Train on labeled reports before ``cutoff`` and predict the beat for the rest, skipping invalid coordinates.

    This approximates a nearest-neighbor vote without a pairwise join. Each report votes at its surrounding lattice
    nodes, each node keeps its top beat, and each cell sums its nodes' votes with finer lattices weighted higher.
    """
    gridded_df = checkpointed(
        reports.filter(has_valid_coordinates()).select(
            "report_number",
            "beat",
            is_true(
                F.isnotnull("beat")
                & (F.col("datetime") < timestamp_ntz_literal(cutoff))
            ).alias("is_example"),
            grid_cell("longitude", _CELLS_PER_DEGREE).alias("cell_x"),
            grid_cell("latitude", _CELLS_PER_DEGREE).alias("cell_y"),
        )
    )
    train_df = gridded_df.filter(F.col("is_example"))
    holdout_df = gridded_df.filter(~F.col("is_example"))
    predictions = _predict_cell_beats(
        holdout_df.select(*_CELL_COLUMNS).distinct(), fit_beats(train_df)
    )
    return skew_join(holdout_df, predictions, _CELL_COLUMNS).select(
        "report_number", "beat", "predicted_beat"
    )


def _call_type_features() -> Column:
    """Return the feature tokens for the call type model: neighborhood, three-hour time bucket and month."""
    return F.array(
        F.to_json(F.struct("district", "neighborhood")),
        F.concat_ws(" ", F.lit("watch"), floor_div(F.hour("datetime"), 3)),
        F.concat_ws(" ", F.lit("month"), F.month("datetime")),
    )


def fit_call_types(train_df: DataFrame) -> PipelineModel:
    """Fit a naive Bayes model on the ``clues`` tokens that outputs per-type ``probability`` and ``predicted_type``."""
    model = Pipeline(
        stages=[
            StringIndexer(
                inputCol="fire_type", outputCol="label", handleInvalid="keep"
            ),
            CountVectorizer(
                inputCol="clues", outputCol="features", vocabSize=_NUM_HASH_FEATURES
            ),
            NaiveBayes(smoothing=0.5),
        ]
    ).fit(train_df)
    label_decoder = IndexToString(
        inputCol="prediction", outputCol="predicted_type", labels=model.stages[0].labels
    )
    return PipelineModel([*model.stages, label_decoder])


def predict_call_types(
    incidents: DataFrame, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Train on fire calls before ``cutoff``; return each later call's predicted type and true-type probability."""
    calls = checkpointed(
        incidents.filter(is_from_feed(FIRE) & F.col("located"))
        .dropna(subset=["datetime", "category"])
        .select(
            F.col("incident_key").alias("incident_number"),
            F.col("category").alias("fire_type"),
            _call_type_features().alias("clues"),
            (F.col("datetime") < timestamp_ntz_literal(cutoff)).alias("is_example"),
        )
    )
    train_df = calls.filter(F.col("is_example"))
    holdout_df = calls.filter(~F.col("is_example"))
    if train_df.isEmpty():
        scored_df = holdout_df.withColumn("predicted_type", F.lit(None).cast("string"))
        probability = F.lit(0.0)
    else:
        scored_df = fit_call_types(train_df).transform(holdout_df)
        probability = zero_if_null(
            F.get(vector_to_array(F.col("probability")), F.col("label").cast("int"))
        )
    return scored_df.select(
        "incident_number",
        "fire_type",
        "predicted_type",
        probability.alias("true_type_probability"),
    )


def beat_from_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the police beat of each recent or unlabeled crime report from earlier labeled locations."""
    return predict_beats(crime_feed_clean(spark, data_dir))


def call_type_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the type of each recent fire call from its location and time."""
    return predict_call_types(read_flat_incidents(spark, data_dir, [FIRE]))
