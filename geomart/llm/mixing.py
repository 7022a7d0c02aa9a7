"""Mix sources to target weights by pivotal dependent rounding (Deville and Tillé, 1998; Srinivasan, 2001).

All documents in a source have the same expected number of copies, which is usually fractional. Rounding each one
independently would let the source's word count drift. Instead, pairs of documents exchange their probability of an
extra copy until one probability is 0 or 1. Each step preserves the pair's expected word count and, in expectation,
each document's own probability.
"""

import functools
import math
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geomart.functions.columns import (
    collection_literal,
    explode_range,
    floor_div,
    zero_if_null,
    sum_if,
)
from geomart.llm.columns import row_hash, unpack_row, word_count
from geomart.llm.groups import (
    fetch_rows,
    aggregate_salted_groups,
    join_group_aggregates,
    with_salt,
    with_shard,
)
from geomart.operators.numbering import with_row_number
from geomart.scratch import staged

Weights = Mapping[str | None, float] | Sequence[float]

FAN_IN = 256

# Each row is hashed into this range. The value determines its salt and its leaf in the reduction tree.
_HASH_RANGE = 2**62


def _source_weight(weights: Weights) -> Column:
    values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not values or min(values) < 0:
        raise ValueError("weights must be given and must not be negative")
    if not isinstance(weights, Mapping):
        return collection_literal(values, "array<double>")[
            (F.col("source_no") % len(values)).cast("int")
        ]
    weight_map = collection_literal(
        {source: value for source, value in weights.items() if source is not None},
        "map<string,double>",
    )
    return F.when(F.isnull("source"), float(weights.get(None, 0))).otherwise(
        zero_if_null(weight_map[F.col("source")])
    )


def _allocate_budget(sources: DataFrame, budget: float, max_copies: int) -> DataFrame:
    """Allocate ``budget`` in proportion to ``weight``, redistributing any excess over a source's cap to the rest."""
    weight = F.col("weight")
    cap = (F.col("source_size") * max_copies).cast("double")
    scale = 0.0
    while True:
        is_capped = weight * scale >= cap
        capped_total, uncapped_weight = sources.agg(
            sum_if(is_capped, cap), sum_if(~is_capped, weight)
        ).first()
        next_scale = (
            (budget - capped_total) / uncapped_weight if uncapped_weight else scale
        )
        if next_scale <= scale:
            return sources.withColumn("target", F.least(cap, weight * scale))
        scale = next_scale


def pivotal_sample(
    probabilities: Sequence[float], sizes: Sequence[int], draws: Sequence[float]
) -> list[float]:
    """Round all but at most one of the probabilities to 0 or 1, preserving their size-weighted sum.

    The current fractional item (the pivot) is paired with the next item. Mass moves to one of the two until its
    probability is 1 or the other's is 0, with odds that preserve both expectations. ``draws`` holds one uniform
    random number per item.
    """
    mass = [probability * size for probability, size in zip(probabilities, sizes)]
    pivot = None
    for current, draw in enumerate(draws):
        if pivot is None:
            pivot = current
            continue
        max_pivot_gain = min(sizes[pivot] - mass[pivot], mass[current])
        max_current_gain = min(sizes[current] - mass[current], mass[pivot])
        winner, loser = (
            (pivot, current)
            if draw * (max_pivot_gain + max_current_gain) < max_current_gain
            else (current, pivot)
        )
        pair_mass = mass[pivot] + mass[current]
        mass[winner] = min(pair_mass, sizes[winner])
        mass[loser] = min(pair_mass - mass[winner], sizes[loser])
        pivot = next(
            (item for item in (winner, loser) if 0 < mass[item] < sizes[item]), None
        )
    return [item_mass / size for item_mass, size in zip(mass, sizes)]


def _reduce_level(fractional_df: DataFrame, seed: int, level: int) -> DataFrame:
    """Run pivotal sampling within each tree node, longest documents first so the leftover one tends to be short."""

    def reduce_node(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("size", "descending"), ("row_hash", "ascending")])
        draws = np.random.default_rng(
            [seed, level, *(part.as_py() for part in key)]
        ).random(len(rows))
        probabilities = pivotal_sample(
            rows["chance"].to_pylist(), rows["size"].to_pylist(), draws.tolist()
        )
        return rows.set_column(
            rows.column_names.index("chance"),
            "chance",
            pa.array(probabilities, pa.float64()),
        )

    return fractional_df.groupBy("source_no", "node").applyInArrow(
        reduce_node, fractional_df.schema.toNullable()
    )


def _round_hierarchically(
    df: DataFrame, num_leaves: int, fan_in: int, seed: int
) -> DataFrame:
    """Round ``chance`` to 0 or 1 in all but at most one row per source.

    Each node passes at most one fractional row to its parent, so no task holds much more than ``fan_in`` rows of a
    source.
    """
    is_fractional = (F.col("chance") > 0) & (F.col("chance") < 1)
    df, rounded_dfs = staged(df), []
    while True:
        rounded_dfs.append(df.filter(~is_fractional))
        df = staged(
            _reduce_level(df.filter(is_fractional), seed, level=len(rounded_dfs))
        )
        if num_leaves <= 1:
            return functools.reduce(DataFrame.unionByName, rounded_dfs, df)
        df = df.withColumn("node", floor_div("node", fan_in))
        num_leaves = math.ceil(num_leaves / fan_in)


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
    fan_in: int = FAN_IN,
) -> DataFrame:
    """Compute how many copies of each document to include in the mix.

    Returns ``doc_id``, ``source``, ``size``, ``source_size``, ``target``, ``copies`` and ``row_hash`` for each input
    row. Sizes are word counts. A budget of ``share`` times the total word count is split across sources by weight,
    with each target capped at ``max_copies`` times the source's size. ``weights`` is either a mapping from source to
    weight (default 0) or a sequence assigned round-robin to the sources in code point order, nulls last. The last
    fractional document of each source is rounded to the nearest integer, so a source misses its target by at most
    half a document. Results are deterministic for a given ``seed``.

    A null source is treated as a separate source. Null and empty texts have size 0 and get no copies. Rows with null
    or duplicate ids and duplicate rows are treated as ordinary documents, and other columns are only used as
    tie-breakers. Empty input returns no rows.
    """
    if fan_in < 2:
        raise ValueError("fan_in must be at least 2")
    doc_sizes = staged(
        docs.select(
            "doc_id",
            "source",
            word_count("text").alias("size"),
            row_hash(docs).alias("row_hash"),
        )
    )
    doc_sizes = with_salt(
        with_shard(doc_sizes, "row_hash", F.lit(_HASH_RANGE)).withColumnRenamed(
            "shard", "ticket"
        ),
        "ticket",
    )
    sources = aggregate_salted_groups(
        doc_sizes,
        ["source"],
        source_size=F.sum("size"),
        leaves=F.ceil(F.count("*") / fan_in),
    )
    sources = with_row_number(
        sources, [F.asc_nulls_last("source")], "source_no"
    ).withColumn("weight", _source_weight(weights))
    total_words, num_leaves = sources.agg(
        zero_if_null(F.sum("source_size")), zero_if_null(F.max("leaves"))
    ).first()
    sources = _allocate_budget(sources, share * total_words, max_copies)

    expected_copies = F.when(
        F.col("size") > 0, F.col("target") / F.col("source_size")
    ).otherwise(0.0)
    unrounded_df = join_group_aggregates(doc_sizes, sources, ["source"]).withColumns(
        {
            "copies": F.floor(expected_copies),
            "chance": expected_copies - F.floor(expected_copies),
            "node": F.col("ticket") % F.col("leaves"),
        }
    )
    rounded_df = _round_hierarchically(
        unrounded_df.drop("ticket", "leaves", "weight"), num_leaves, fan_in, seed
    )
    copies = F.col("copies") + (F.col("chance") >= 0.5).cast("long")
    return rounded_df.select(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        copies.alias("copies"),
        "row_hash",
    )


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Return each document, with all its columns, repeated as many times as ``plan_mix`` specifies."""
    plan = plan_mix(docs, weights, share, max_copies, seed).filter(F.col("copies") > 0)
    return unpack_row(
        fetch_rows(docs, plan).select("row", explode_range(1, F.col("copies")))
    )
