"""Score toxicity with convolutional networks, using rejection thresholds calibrated per language.

Labelled documents are split into folds, and one network is trained with each fold held out. This gives every labelled
document the out-of-fold score that calibration requires. New texts are scored with the ensemble mean.
"""

import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geomart.functions.columns import (
    array_sum,
    collection_literal,
    explode_range,
    let,
    named_struct,
)
from geomart.llm.columns import or_empty, pack_row, unpack_row, with_struct_fields
from geomart.llm.convolution import TextCNN, predict_logits, train_network
from geomart.llm.groups import bounded_sample
from geomart.llm.logistic import fit_logistic, logit, sigmoid
from geomart.operators.bloom import KeyFilter
from geomart.scratch import staged
from geomart.session import create_small_df

TRAINING_TEXTS_PER_LABEL = 4000
TRAINING_BYTES_PER_LABEL = 12 * 2**20
MAX_LANGUAGES = 1000

# A single text may use at most 1 / _MIN_TRAINING_TEXTS of a label's training byte budget.
_MIN_TRAINING_TEXTS = 50

_NUM_FOLDS = 3
_LOGIT_STEP = 0.125
_LOGIT_RANGE = 30.0

# L1 penalty per unit of threshold shift in log odds, so that languages with few labels keep the base threshold.
_THRESHOLD_SHIFT_PENALTY = 0.5


@dataclass(frozen=True)
class ToxicityModel:
    """A network ensemble with its Platt scaling parameters and per-language rejection thresholds."""

    networks: list[TextCNN]
    slope: float
    offset: float
    thresholds: dict[str, float]
    base_threshold: float


def _fold_id() -> Column:
    return F.pmod(F.xxhash64("doc_id"), F.lit(_NUM_FOLDS)).cast("int")


def _logits(networks: list[TextCNN]) -> Column:
    """Return an array column with each network's logit for ``text``."""

    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(
                predict_logits(networks, texts).T.tolist(), pa.list_(pa.float64())
            )

    return F.arrow_udf(score, "array<double>")(or_empty("text"))


def _training_sample(
    docs: DataFrame, labels: DataFrame, max_texts: int, max_bytes: int
) -> DataFrame:
    """Sample whole documents within both per-label limits, returning ``draw``, ``text``, ``toxic`` and ``fold``."""
    hashed_df = docs.select(
        "doc_id",
        or_empty("text").alias("text"),
        F.xxhash64("doc_id", "text").alias("draw"),
    )
    candidates_df = hashed_df.select(
        "doc_id", "draw", F.octet_length("text").alias("bytes")
    ).distinct()
    candidates_df = staged(candidates_df.join(labels, "doc_id"))
    selected_rows = []
    for toxic, total in candidates_df.groupBy("toxic").count().collect():
        remaining_bytes = max_bytes
        for row in bounded_sample(
            candidates_df.filter(F.col("toxic") == toxic),
            F.col("draw"),
            total,
            max_texts,
        ).collect():
            if row.bytes <= min(remaining_bytes, max_bytes / _MIN_TRAINING_TEXTS):
                remaining_bytes -= row.bytes
                selected_rows.append((row.draw, toxic))
    sample_df = hashed_df.join(
        F.broadcast(
            create_small_df(docs.sparkSession, selected_rows, "draw long, toxic int")
        ),
        "draw",
    )
    return sample_df.select(
        "draw", "text", "toxic", _fold_id().alias("fold")
    ).distinct()


def _train_fold_networks(sample_df: DataFrame, seed: int) -> list[TextCNN]:
    """Train one network per held-out fold, each in a separate task."""

    def train(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("draw")
        network = train_network(
            rows["text"].combine_chunks(),
            rows["toxic"].to_numpy(),
            [seed, key[0].as_py()],
        )
        return pa.table(
            {"without": pa.array(key), "arrays": [pickle.dumps(vars(network))]}
        )

    training_df = sample_df.withColumn(
        "without", explode_range(0, _NUM_FOLDS - 1)
    ).filter(F.col("without") != F.col("fold"))
    by_held_out_fold = training_df.repartitionById(_NUM_FOLDS, "without").groupBy(
        "without"
    )
    weights_by_fold = dict(
        by_held_out_fold.applyInArrow(train, "without int, arrays binary").collect()
    )
    untrained_network = train_network(
        pa.array([], pa.string()), np.empty(0, int), [seed]
    )
    return [
        (
            TextCNN(**pickle.loads(weights_by_fold[fold]))
            if fold in weights_by_fold
            else untrained_network
        )
        for fold in range(_NUM_FOLDS)
    ]


def _out_of_fold_score_counts(
    docs: DataFrame, labels: DataFrame, networks: list[TextCNN]
) -> DataFrame:
    """Count total and toxic labelled documents by ``lang`` and rounded out-of-fold ``logit``.

    A Bloom filter on the labelled ids skips inference for most unlabelled texts, and only scores are shuffled.
    """
    out_of_fold_logit = F.least(
        F.greatest(_logits(networks)[_fold_id()], F.lit(-_LOGIT_RANGE)),
        F.lit(_LOGIT_RANGE),
    )
    candidates_df = KeyFilter.of(labels, ["doc_id"]).likely(
        docs.select("doc_id", "text", "lang")
    )
    scored_df = candidates_df.select(
        "doc_id",
        "lang",
        (F.round(out_of_fold_logit / _LOGIT_STEP) * _LOGIT_STEP).alias("logit"),
    )
    grouped = scored_df.join(labels, "doc_id").groupBy("lang", "logit")
    return staged(
        grouped.agg(F.sum("toxic").alias("toxic"), F.count("*").alias("total"))
    )


def find_best_threshold(
    logits: np.ndarray, toxic_counts: np.ndarray, totals: np.ndarray, base: float
) -> float:
    """Return the lowest-cost threshold, where a false positive costs ``base`` and a false negative ``1 - base``."""
    shifts = np.arange(-6, 6, _LOGIT_STEP)
    rejected = logits >= logit(base) + shifts[:, None]
    costs = (
        base * rejected @ (totals - toxic_counts)
        + (1 - base) * ~rejected @ toxic_counts
        + _THRESHOLD_SHIFT_PENALTY * np.abs(shifts)
    )
    return round(float(sigmoid(logit(base) + shifts[costs.argmin()])), 6)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    base_threshold: float = 0.3,
    texts_per_label: int = TRAINING_TEXTS_PER_LABEL,
    bytes_per_label: int = TRAINING_BYTES_PER_LABEL,
    seed: int = 0,
) -> ToxicityModel:
    """Fit a model on the ``docs`` (``doc_id``, ``text``, ``lang``) that appear in ``labels`` (``doc_id``, ``toxic``).

    The networks are trained on a deterministic sample of at most ``texts_per_label`` documents and ``bytes_per_label``
    of text per label, excluding texts larger than 2% of that byte budget. Scores and thresholds are then calibrated
    on all labelled documents. The ``MAX_LANGUAGES`` languages with the most labels get their own threshold, and all
    others use ``base_threshold``.

    Labels with a null in either column are ignored, and a document with multiple labels is toxic if any of them is.
    With no labels, every text gets a low score.
    """
    labels = labels.select(
        "doc_id", (F.col("toxic").cast("int") > 0).cast("int").alias("toxic")
    ).dropna()
    labels = staged(labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic")))
    networks = _train_fold_networks(
        _training_sample(docs, labels, texts_per_label, bytes_per_label), seed
    )

    def to_sorted_arrays(table: pa.Table) -> list[np.ndarray]:
        return [
            table.sort_by("logit")[name].to_numpy()
            for name in ("logit", "toxic", "total")
        ]

    counts_df = _out_of_fold_score_counts(docs, labels, networks)
    pooled_df = counts_df.groupBy("logit").agg(
        F.sum("toxic").alias("toxic"), F.sum("total").alias("total")
    )
    logits, toxic_counts, totals = to_sorted_arrays(pooled_df.toArrow())
    slope, offset = fit_logistic(
        np.column_stack([logits, np.ones_like(logits)]),
        toxic_counts,
        totals,
        np.array([1.0, 0.0]),
    )

    languages_df = (
        counts_df.dropna().groupBy("lang").agg(F.sum("total").alias("labelled"))
    )
    languages_df = languages_df.orderBy(F.desc("labelled"), "lang").limit(MAX_LANGUAGES)
    language_counts = counts_df.join(F.broadcast(languages_df), "lang").toArrow()
    thresholds = {}
    for lang in language_counts["lang"].unique().to_pylist():
        logits, toxic_counts, totals = to_sorted_arrays(
            language_counts.filter(pc.field("lang") == lang)
        )
        thresholds[lang] = find_best_threshold(
            slope * logits + offset, toxic_counts, totals, base_threshold
        )
    return ToxicityModel(
        networks, float(slope), float(offset), thresholds, base_threshold
    )


def _toxicity_result(model: ToxicityModel) -> Column:
    log_odds = (
        array_sum(_logits(model.networks)) / len(model.networks) * model.slope
        + model.offset
    )
    threshold = F.coalesce(
        collection_literal(model.thresholds, "map<string,double>")[F.col("lang")],
        F.lit(model.base_threshold),
    )
    score = F.round(1 / (1 + F.exp(-log_odds)), 5)
    return let(
        score,
        lambda value: named_struct(
            score=value, threshold=threshold, rejected=value >= threshold
        ),
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add the ``score`` of each full ``text``, the ``threshold`` for its ``lang``, and a ``rejected`` flag.

    The score ranges from 0 to 1 and depends only on the text. A score at or above the threshold is rejected. Null text
    is scored as an empty string, and a null or unknown language uses the base threshold. Rows are scored independently
    without a shuffle, so null ids and duplicate rows need no special handling. Existing columns with the same names
    are overwritten, and empty input returns no rows.
    """
    return with_struct_fields(docs, _toxicity_result(model))


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Filter out the documents that ``score_toxicity`` rejects, leaving all columns unchanged."""
    return unpack_row(
        score_toxicity(docs.select(pack_row(), "text", "lang"), model).filter(
            ~F.col("rejected")
        )
    )
