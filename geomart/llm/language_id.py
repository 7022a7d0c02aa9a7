"""Language identification by minimum cross-entropy under character models, with a calibrated rejection threshold."""

import math
from collections.abc import Iterator
from dataclasses import dataclass, field, replace
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geomart.functions.columns import array_sum, collection_literal
from geomart.llm.arrays import batch_texts
from geomart.llm.columns import or_empty, with_struct_fields
from geomart.llm.kneser_ney import (
    MAX_NGRAMS,
    MAX_BATCH_BYTES,
    CharacterModel,
    count_ngrams,
    compute_cross_entropies,
    estimate_models,
    hash_ngrams,
    symbol_table,
)
from geomart.scratch import staged

UNDETERMINED = "und"

_NUM_FOLDS = 10
_SHARPNESS_GRID = [2 ** (step / 2) for step in range(-12, 3)]

# The cross-entropy spread for a text of n symbols is modelled as 1 / sqrt(n) plus a constant for topic variation.
_TOPIC_SPREAD = 0.05
_EXCESS_STEP = 0.05

_PREDICTION_SCHEMA = "language string, nearest string, score double, cross_entropy double, rejected boolean"


@dataclass(frozen=True)
class LanguageIdentifier:
    """Per-language character models and their calibration parameters.

    ``usual`` is each language's baseline cross-entropy on its own holdout texts. A text is rejected if it exceeds the
    baseline by more than ``most_excess`` times the expected spread. ``sharpness`` is the inverse temperature of the
    softmax that converts cross-entropy differences into probabilities.
    """

    table: np.ndarray
    models: dict[str, CharacterModel]
    usual: dict[str, float] = field(default_factory=dict)
    most_excess: float = math.inf
    sharpness: float = 1.0

    def measure(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's cross-entropy under every model, and its symbol count."""
        hashes = hash_ngrams(texts, self.table)
        return compute_cross_entropies(list(self.models.values()), hashes), np.maximum(
            hashes.lengths, 1
        )

    def judge(self, texts: pa.Array) -> pa.StructArray:
        """Predict the language of each text. See ``identify_languages`` for the output fields."""
        entropies, symbol_counts = self.measure(texts)
        unscorable = ~pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        if not self.models:
            entropies = np.zeros((len(texts), 1))
            unscorable = np.ones(len(texts), bool)
        languages = [*self.models, UNDETERMINED]
        best_idx = np.where(unscorable, len(self.models), entropies.argmin(axis=1))
        min_entropy = entropies.min(axis=1)
        odds = np.exp(
            self.sharpness
            * np.sqrt(symbol_counts)[:, None]
            * (min_entropy[:, None] - entropies)
        )
        baselines = np.array([self.usual.get(lang, math.inf) for lang in languages])
        rejected = unscorable | (
            (min_entropy - baselines[best_idx]) / (symbol_counts**-0.5 + _TOPIC_SPREAD)
            > self.most_excess
        )
        predictions = {
            "language": pa.array(languages).take(
                np.where(rejected, len(self.models), best_idx)
            ),
            "nearest": pa.array(languages).take(best_idx),
            "score": np.where(unscorable, 0.0, 1 / odds.sum(axis=1)),
            "cross_entropy": pa.array(min_entropy, mask=unscorable),
            "rejected": rejected,
        }
        return pa.record_batch(predictions).to_struct_array()


def _calibrate(
    identifier: LanguageIdentifier, holdout_df: DataFrame, rejection_rate: float
) -> LanguageIdentifier:
    """Calibrate the rejection threshold and probabilities on labelled texts held out from training."""

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in batch_texts(batch["text"], MAX_BATCH_BYTES):
                entropies, symbol_counts = identifier.measure(batch["text"][chunk])
                yield pa.record_batch(
                    {
                        "lang": batch["lang"][chunk],
                        "entropies": entropies.tolist(),
                        "symbols": symbol_counts,
                    }
                )

    lang_position = F.array_position(
        collection_literal(list(identifier.models), "array<string>"), F.col("lang")
    ).cast("int")
    holdout_df = holdout_df.filter(lang_position > 0).select("lang", "text")
    scored_df = staged(
        holdout_df.mapInArrow(
            score_batches, "lang string, entropies array<double>, symbols long"
        )
    )
    label_entropy = F.element_at("entropies", lang_position)
    min_entropy = F.array_min("entropies")
    sqrt_length = F.sqrt("symbols")
    baselines = dict(
        scored_df.groupBy("lang").agg(F.round(F.avg(label_entropy), 6)).collect()
    )
    if not baselines:
        return identifier

    scale = F.col("sharpness") * sqrt_length
    loss = scale * (label_entropy - min_entropy) + F.log(
        array_sum(F.transform("entropies", lambda h: F.exp(scale * (min_entropy - h))))
    )
    grid_df = scored_df.withColumn(
        "sharpness", F.explode(collection_literal(_SHARPNESS_GRID, "array<double>"))
    )
    losses_df = (
        grid_df.groupBy("sharpness")
        .agg(F.round(F.avg(loss), 4).alias("loss"))
        .select("loss", "sharpness")
    )

    excess = (
        label_entropy
        - collection_literal(baselines, "map<string,double>")[F.col("lang")]
    ) / (1 / sqrt_length + _TOPIC_SPREAD)
    buckets, counts = zip(
        *sorted(scored_df.groupBy(F.ceil(excess / _EXCESS_STEP)).count().collect())
    )
    min_accepted = (1 - rejection_rate) * sum(counts)
    cutoff_bucket = next(
        bucket
        for bucket, cumulative in zip(buckets, accumulate(counts))
        if cumulative >= min_accepted
    )
    return replace(
        identifier,
        usual=baselines,
        most_excess=cutoff_bucket * _EXCESS_STEP,
        sharpness=min(losses_df.collect())[1],
    )


def fit_identifier(
    docs_df: DataFrame, rejection_rate: float = 0.01, most_grams: int = MAX_NGRAMS
) -> LanguageIdentifier:
    """Train one model per ``lang`` value on the full ``text`` of every document.

    A 10% holdout set, split by text hash so that duplicates stay together, is scored with models trained on the other
    90%. The threshold is set to reject ``rejection_rate`` of the holdout. The final models are trained on all texts.

    Rows with a null language or no letters are skipped, duplicate rows count each time, and other columns are
    ignored. With no training data, the identifier labels every text as undetermined.
    """
    labelled_df = docs_df.filter(F.isnotnull("lang") & F.col("text").rlike(r"\p{L}"))
    labelled_df = labelled_df.select(
        "lang", "text", (F.xxhash64("text") % _NUM_FOLDS == 0).alias("unseen")
    )
    counts_df = staged(count_ngrams(labelled_df))
    is_holdout = F.col("unseen")
    uncalibrated = LanguageIdentifier(
        symbol_table(), estimate_models(counts_df.filter(~is_holdout), most_grams)
    )
    calibrated = _calibrate(
        uncalibrated, labelled_df.filter(is_holdout), rejection_rate
    )
    return replace(calibrated, models=estimate_models(counts_df, most_grams))


def identify_languages(docs_df: DataFrame, identifier: LanguageIdentifier) -> DataFrame:
    """Add ``language``, ``nearest``, ``score``, ``cross_entropy`` and ``rejected``, using only the full ``text``.

    ``nearest`` is the language with the lowest ``cross_entropy``, in bits per symbol, with ties broken by name.
    ``score`` is its probability among the trained languages. A text is ``rejected`` if even that language exceeds the
    calibrated threshold. ``language`` is ``und`` for rejected texts and equals ``nearest`` otherwise.

    Text that is null or has no letters is rejected, with ``und`` as its nearest language, score 0 and a null
    cross-entropy. Rows are processed independently without a shuffle, so null ids and duplicate rows need no special
    handling. Output columns overwrite existing columns of the same name, and empty input returns no rows.
    """

    def predict_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for chunk in batch_texts(texts, MAX_BATCH_BYTES):
                yield identifier.judge(texts[chunk])

    return with_struct_fields(
        docs_df, F.arrow_udf(predict_batches, _PREDICTION_SCHEMA)(or_empty("text"))
    )
