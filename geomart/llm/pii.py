"""Weakly supervised PII detection using only built-in DataFrame functions.

Regexes extract candidate spans in a single pass over the texts. Regex, gazetteer and context labelers vote on each
candidate. The votes are aggregated over the whole corpus and converted to soft labels by expectation-maximisation.
Those labels train the logistic span classifier that makes the final prediction. No hand-labelled spans are needed.
"""

import codecs
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geomart.functions.columns import (
    array_sum,
    collection_literal,
    is_true,
    let,
    zero_if_null,
    named_struct,
)
from geomart.llm.columns import or_empty, row_hash, unpack_row
from geomart.llm.groups import fetch_rows
from geomart.llm.label_model import fit_label_model
from geomart.llm.logistic import fit_logistic, logit
from geomart.llm.pii_kinds import (
    IMPERSONAL_CUES,
    PII_KINDS,
    PLACEHOLDERS,
    PiiKind,
    regex_alternation,
)
from geomart.operators.costly import with_costly_columns
from geomart.scratch import staged

LABELERS = (
    "shape",
    "check",
    "embedded",
    "monotonous",
    "gazetteer",
    "placeholder",
    "cue",
    "impersonal_cue",
)
SPAN_FEATURES = ("long", "has_digit", "has_capital", "assigned")

_CONTEXT_CHARS = 32


@dataclass(frozen=True)
class SpanClassifier:
    """Estimated labeler accuracies, plus weights for the PII kinds and for ``LABELERS`` and ``SPAN_FEATURES``."""

    accuracies: dict[str, float]
    kind_weights: list[float]
    feature_weights: list[float]


def _extract_candidates(kind_no: int, kind: PiiKind) -> Column:
    """Extract the kind's matches from ``text`` with their context and ``advance``, the distance between match ends."""

    def to_candidate(segment: Column) -> Column:
        return named_struct(
            kind_no=F.lit(kind_no),
            match=segment["match"],
            before=F.right(segment["gap"], F.lit(_CONTEXT_CHARS)),
            after=F.left(segment["next_gap"], F.lit(2)),
            advance=F.length(segment["gap"]) + F.length(segment["match"]),
        )

    def build_candidates(matches: Column) -> Column:
        def zip_with_gaps(gaps: Column) -> Column:
            gap, next_gap = (F.slice(gaps, start, F.size(matches)) for start in (1, 2))
            return F.arrays_zip(matches, gap, next_gap).cast(
                "array<struct<match:string,gap:string,next_gap:string>>"
            )

        return F.when(
            F.size(matches) > 0,
            F.transform(
                let(F.split("text", kind.pattern), zip_with_gaps), to_candidate
            ),
        )

    return let(F.regexp_extract_all("text", F.lit(kind.pattern), 0), build_candidates)


def _is_preceded_by(words: str) -> Column:
    """Return whether one of ``words`` precedes the span, with at most two short words in between."""
    return F.lower("before").rlike(
        r"(?<!\pL)"
        + regex_alternation(words)
        + r"(?:[^\pL0-9]+\pL{1,6}){0,2}[^\pL0-9]+$"
    )


def _labeler_votes(kind: PiiKind) -> Column:
    """Return the votes of the ``LABELERS`` on a span of this kind: 1 for positive, -1 for negative, 0 to abstain."""
    match, abstain = F.col("match"), F.lit(0)

    def vote(condition: Column, if_true: int, if_false: int = 0) -> Column:
        return zero_if_null(condition.cast("int") * (if_true - if_false) + if_false)

    votes = {
        "shape": vote(match.rlike(kind.shape), 1, -1) if kind.shape else abstain,
        "check": vote(kind.check(match), 1, -1) if kind.check else abstain,
        "embedded": vote(
            F.col("before").rlike(r"[\p{L}0-9/]\z")
            | F.col("after").rlike(r"^[\p{L}0-9@]"),
            -1,
        ),
        "monotonous": vote(match.rlike(r"^(?:(\w)(?:\W?\1)++|(\S++) \2)$"), -1),
        "gazetteer": (
            vote(match.rlike(kind.gazetteer), 1) if kind.gazetteer else abstain
        ),
        "placeholder": vote(
            F.lower(match).rlike(
                rf"(?<!\p{{L}}){regex_alternation(PLACEHOLDERS)}(?!\p{{L}})|xxxx"
            ),
            -1,
        ),
        "cue": vote(_is_preceded_by(kind.cues), 1),
        "impersonal_cue": vote(_is_preceded_by(IMPERSONAL_CUES), -1),
    }
    return F.array(*(votes[name] for name in LABELERS))


def _build_features() -> Column:
    """Concatenate a span's labeler votes and ``SPAN_FEATURES``, which let the classifier generalise beyond the votes."""
    match = F.col("match")
    votes = F.coalesce(
        *(
            F.when(F.col("kind_no") == kind_no, _labeler_votes(kind))
            for kind_no, kind in enumerate(PII_KINDS)
        )
    )
    span_features = [
        F.length(match) >= 16,
        match.rlike("[0-9]"),
        match.rlike(r"\p{Lu}"),
        F.col("before").rlike(r"[:=]\W*$"),
    ]
    return F.concat(votes, F.array(*(feature.cast("int") for feature in span_features)))


def find_candidate_spans(docs: DataFrame) -> DataFrame:
    """Return a materialized DataFrame with one row per candidate span and its ``features``.

    A document with no candidates gets one row without a span. ``serial`` is a surrogate key that identifies each
    document even if ids are null or duplicated.
    """
    texts = docs.select(
        "doc_id", row_hash(docs).alias("row_hash"), or_empty("text").alias("text")
    )
    flag_cols = {
        trigger: f"triggered_{n}"
        for n, trigger in enumerate(dict.fromkeys(kind.trigger for kind in PII_KINDS))
    }
    texts = with_costly_columns(
        texts,
        **{
            flag_col: F.col("text").rlike(trigger)
            for trigger, flag_col in flag_cols.items()
        },
    )
    candidate_arrays = (
        F.when(F.col(flag_cols[kind.trigger]), _extract_candidates(kind_no, kind))
        for kind_no, kind in enumerate(PII_KINDS)
    )
    spans = F.posexplode_outer(
        F.flatten(F.array_compact(F.array(*candidate_arrays)))
    ).alias("place", "span")
    doc_cols = ["serial", "doc_id", "row_hash"]
    candidates = texts.withColumn("serial", F.monotonically_increasing_id()).select(
        *doc_cols, spans
    )
    candidates = candidates.select(*doc_cols, "place", "span.*")
    features_df = candidates.withColumns(
        {"length": F.length("match"), "features": _build_features()}
    )
    return staged(features_df.drop("match", "before", "after"))


def fit_span_classifier(candidates: DataFrame) -> SpanClassifier:
    """Fit on all rows of ``find_candidate_spans``, collecting only counts of at most 9,216 feature vectors per kind."""
    feature_counts = sorted(
        candidates.filter(F.isnotnull("kind_no"))
        .groupBy("kind_no", "features")
        .count()
        .collect()
    )
    kinds, counts = (
        np.array([row[name] for row in feature_counts], int)
        for name in ("kind_no", "count")
    )
    features = np.array([row.features for row in feature_counts], float).reshape(
        -1, len(LABELERS) + len(SPAN_FEATURES)
    )
    votes = features[:, : len(LABELERS)]
    label_model = fit_label_model(votes, kinds, counts, len(PII_KINDS))
    prior = np.concatenate(
        [
            logit(label_model.rates),
            logit(label_model.accuracies),
            np.zeros(len(SPAN_FEATURES)),
        ]
    )
    inputs = np.hstack([np.eye(len(PII_KINDS))[kinds], features])
    weights = fit_logistic(
        inputs, counts * label_model.posterior(votes, kinds), counts, prior
    ).tolist()
    accuracies = dict(zip(LABELERS, label_model.accuracies.tolist()))
    return SpanClassifier(
        accuracies, weights[: len(PII_KINDS)], weights[len(PII_KINDS) :]
    )


def _classify_spans(
    candidates: DataFrame, classifier: SpanClassifier, threshold: float
) -> DataFrame:
    """Add ``start``, ``end``, ``probability``, ``base`` and ``accepted``. Windows are partitioned by document."""
    kind_no = F.col("kind_no")
    terms = F.zip_with(
        "features",
        collection_literal(classifier.feature_weights, "array<double>"),
        lambda x, w: x * w,
    )
    probability = 1 / (
        1
        + F.exp(
            -collection_literal(classifier.kind_weights, "array<double>")[kind_no]
            - array_sum(terms)
        )
    )
    is_base = collection_literal([kind.base for kind in PII_KINDS], "array<boolean>")[
        kind_no
    ]
    passes_check = F.col("features")[LABELERS.index("check")] >= 0
    end = F.sum("advance").over(
        Window.partitionBy("serial", "kind_no").orderBy("place")
    )
    spans = candidates.repartition("serial").withColumns(
        {"end": end, "probability": probability, "base": is_base}
    )
    is_positive = F.when(F.col("base"), passes_check).otherwise(
        F.col("probability") >= threshold
    )
    spans = spans.withColumns(
        {"start": F.col("end") - F.col("length"), "wanted": is_positive}
    )

    def preceding_window(*order_by: Column) -> Window:
        return (
            Window.partitionBy("serial")
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, -1)
        )

    max_prev_end = F.max(F.when(F.col("wanted"), F.col("end"))).over(
        preceding_window(F.col("start"), kind_no)
    )
    next_base_start = F.min(
        F.when(F.col("wanted") & F.col("base"), F.col("start"))
    ).over(preceding_window(F.desc("start"), kind_no))
    overlaps = is_true(max_prev_end > F.col("start")) | is_true(
        next_base_start < F.col("end")
    )
    return spans.withColumn("accepted", F.col("wanted") & (F.col("base") | ~overlaps))


def detect_pii(
    docs: DataFrame, classifier: SpanClassifier | None = None, threshold: float = 0.5
) -> DataFrame:
    """Return ``doc_id``, ``row_hash`` and the PII ``spans`` of each document, sorted by start, then ``PII_KINDS`` order.

    Each span has ``start`` and ``end`` (code point offsets, end exclusive), ``kind``, ``probability`` and ``base``.
    Base spans are the leftmost matches of e-mail addresses, IPv4 addresses, card numbers and international phone
    numbers that pass validation, and are always kept. A span of any other kind is kept if its probability is at least
    ``threshold`` and it overlaps neither a base span nor an earlier span. By default the classifier is fitted on
    ``docs``.

    Null and empty texts have no spans, and long texts are not truncated. Each input row produces one output row, even
    if its id is null or duplicated. Other columns only affect ``row_hash``. Empty input returns no rows.
    """
    candidates = find_candidate_spans(docs)
    classified = _classify_spans(
        candidates, classifier or fit_span_classifier(candidates), threshold
    )
    kind = collection_literal([kind.name for kind in PII_KINDS], "array<string>")[
        F.col("kind_no")
    ].alias("kind")
    accepted_spans = F.collect_list(
        F.when(
            F.col("accepted"),
            F.struct("start", "kind_no", "end", kind, "probability", "base"),
        )
    )
    spans = F.transform(
        F.sort_array(accepted_spans), lambda span: span.dropFields("kind_no")
    )
    return (
        classified.groupBy("serial", "doc_id", "row_hash")
        .agg(spans.alias("spans"))
        .drop("serial")
    )


def _mask_spans(text: Column, spans: Column) -> Column:
    """Replace each span with a marker. Runs in linear time because UTF-32 gives constant-time code point indexing.

    With starts and ends sorted separately, no span covers the text between one end and the next start.
    """
    prev_ends = F.array_prepend(F.sort_array(spans["end"]), F.lit(0).cast("long"))

    def mask_utf32(utf32_text: Column) -> Column:
        def render_segment(prev_end: Column, span: Column) -> Column:
            start_byte = 4 * prev_end
            end_byte = F.coalesce(4 * span["start"], F.octet_length(utf32_text))
            unmasked = F.substring(
                utf32_text,
                (start_byte + 1).cast("int"),
                F.greatest(end_byte - start_byte, F.lit(0)).cast("int"),
            )
            marker = or_empty(F.concat(F.lit("["), span["kind"], F.lit("]")))
            return F.concat(
                F.decode(F.concat(F.lit(codecs.BOM_UTF32_BE), unmasked), "UTF-32"),
                marker,
            )

        return F.array_join(F.zip_with(prev_ends, spans, render_segment), "")

    return F.when(
        F.size(spans) > 0, let(F.encode(text, "UTF-32"), mask_utf32)
    ).otherwise(text)


def redact_pii(docs: DataFrame, classifier: SpanClassifier | None = None) -> DataFrame:
    """Replace each PII span in the documents with a marker such as ``[email]``. Null texts stay null."""
    docs_with_spans = fetch_rows(docs, detect_pii(docs, classifier))
    redacted = _mask_spans(F.col("row.text"), F.col("spans"))
    return unpack_row(
        docs_with_spans.withColumn("row", F.col("row").withField("text", redacted))
    )
