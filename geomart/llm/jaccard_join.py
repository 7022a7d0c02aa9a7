"""Exact Jaccard similarity self-join on word shingles, using rarest-first prefix filtering.

1. Sort each shingle set by corpus frequency. Most sets share no prefix shingle and need no further processing.
2. Collapse documents into one equivalence class, of any size, if their sets differ only in shingles that occur once.
3. Join classes on their prefix shingles. Each such shingle is keyed by the first class containing it (``home``), so
   a set is shuffled once per ``home`` instead of once per shingle. Oversized groups are split into bounded tiles.
4. In each tile, filter and verify the pairs whose rarest common shingle has that ``home``, so each pair is verified
   once. A tile never emits the pairs, only one row per class with a link count and a spanning forest edge.
5. Merge the forests into connected components.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geomart.functions.columns import explode_range, zero_if_null, named_struct
from geomart.llm.columns import unpack_row
from geomart.llm.components import find_connected_components
from geomart.llm.groups import (
    fetch_rows,
    aggregate_salted_groups,
    join_group_aggregates,
    with_group_aggregates,
    with_salt,
)
from geomart.llm.prefix_filter import Tile
from geomart.llm.shingles import SHARD_BYTES, build_frequency_ordered_sets
from geomart.operators.kernels import component_roots
from geomart.scratch import staged

SHINGLES_PER_BLOCK = 2**17

# Short sets count as at least this many shingles, which bounds the number of sets, and thus pairs, per tile.
_MIN_LOAD = 256


def _group_by_digest(candidates_df: DataFrame) -> DataFrame:
    """Return one row per digest with its ``node`` id, ``members`` count and ``first`` member in sort order."""
    sort_key = named_struct(
        nameless=F.isnull("doc_id"),
        doc_id="doc_id",
        row_hash="row_hash",
        serial="serial",
    )
    shared_cols = ["n_shingles", "links_own_kind", "prefix", "shingles", "frequencies"]
    shared_aggs = {name: F.first(name) for name in shared_cols}
    return aggregate_salted_groups(
        candidates_df,
        ["digest"],
        node=F.min("serial"),
        members=F.count("*"),
        first=F.min(sort_key),
        **shared_aggs,
    )


def _assign_tiles(classes_df: DataFrame, shingles_per_block: int) -> DataFrame:
    """Replicate each class to its tiles. Tile ``(home, low, high)`` compares blocks ``low`` and ``high`` of a group."""
    load = F.greatest("n_shingles", F.lit(_MIN_LOAD)).alias("load")
    postings_df = classes_df.select(
        "node", load, F.posexplode("prefix").alias("place", "shingle")
    )
    keyed_postings_df = with_group_aggregates(
        postings_df, ["shingle"], "node", home=F.min("node"), holders=F.count("*")
    )
    assignments = keyed_postings_df.filter(F.col("holders") > 1).groupBy(
        "home", "node", "load"
    )
    assignments = staged(assignments.agg(F.collect_list("place").alias("places")))
    num_blocks = F.least(F.ceil(F.sum("load") / shingles_per_block), F.count("*"))
    return (
        with_group_aggregates(assignments, ["home"], "node", blocks=num_blocks)
        .join(classes_df, "node")
        .withColumns(
            {
                "block": F.pmod(F.hash("node"), "blocks"),
                "prefix_length": F.size("prefix"),
            }
        )
        .withColumn("other", explode_range(0, F.col("blocks") - 1))
        .withColumns(
            {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
        )
        .drop(
            "load",
            "blocks",
            "other",
            "digest",
            "first",
            "links_own_kind",
            "prefix",
            "salts",
        )
    )


def _verify_candidates(tiles_df: DataFrame, threshold: Fraction) -> DataFrame:
    """Return one row per tile and matched ``node``, with its matching document count (``links``) and tree ``root``."""

    def verify_tile(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        _, low, high = key
        table = table.sort_by("node")
        nodes = table["node"].to_numpy()
        class_sizes = table["members"].to_numpy()
        neighbors = list(
            Tile(table, threshold).links(
                sides=nodes if low == high else table["block"].to_numpy()
            )
        )
        src = np.repeat(np.arange(len(table)), [len(matches) for matches in neighbors])
        dst = np.concatenate(neighbors)
        link_counts = np.bincount(src, class_sizes[dst], len(table)) + np.bincount(
            dst, class_sizes[src], len(table)
        )
        roots = nodes[component_roots(src, dst, len(table))]
        return pa.table(
            {"node": nodes, "root": roots, "links": link_counts.astype(np.int64)}
        ).filter(link_counts > 0)

    return tiles_df.groupBy("home", "low", "high").applyInArrow(
        verify_tile, "node long, root long, links long"
    )


def _resolve_components(classes_df: DataFrame, matches_df: DataFrame) -> DataFrame:
    """Return each linked class with its per-member ``n_links`` and its component's representative (``leader``)."""
    forest_df = (
        matches_df.filter(F.col("node") != F.col("root"))
        .select("node", "root")
        .toDF("child", "parent")
    )
    intra_class_links = F.when(F.col("links_own_kind"), F.col("members") - 1).otherwise(
        0
    )
    linked_df = (
        classes_df.select(
            "digest", "salts", "node", "first", intra_class_links.alias("own_links")
        )
        .join(
            matches_df.groupBy("node").agg(F.sum("links").alias("links")),
            "node",
            "left",
        )
        .join(find_connected_components(forest_df), "node", "left")
        .withColumns(
            {
                "component": F.coalesce("component", "node"),
                "n_links": zero_if_null("links") + F.col("own_links"),
            }
        )
        .filter(F.col("n_links") > 0)
    )
    with_leader_df = with_group_aggregates(
        staged(linked_df), ["component"], "node", leader=F.min("first")
    )
    return with_leader_df.select("digest", "salts", "n_links", "leader")


def cluster_near_duplicates(
    docs_df: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    shard_bytes: int = SHARD_BYTES,
    shingles_per_block: int = SHINGLES_PER_BLOCK,
) -> DataFrame:
    """Cluster near-duplicate documents by Jaccard similarity.

    Returns ``doc_id``, ``n_shingles``, ``component_id``, ``n_links``, ``kept`` and ``row_hash`` for each document.

    Two documents are linked if the Jaccard similarity of their ``width``-word shingle sets is at least ``threshold``,
    using exact arithmetic on 64-bit hashes. ``component_id`` is the smallest id in the connected component, and one
    row with that id is marked ``kept`` per component. ``shard_bytes`` and ``shingles_per_block`` only control
    partitioning and never affect the result.

    Text that is null or has no words yields an empty set and no links. Text with fewer than ``width`` words is a
    single shingle, and long texts are not truncated. Every row is a document, so duplicate rows link to each other,
    while a shared id alone creates no link. Null ids sort last. Other columns only break ties, and empty input
    returns no rows.
    """
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError("width must be positive, and threshold above 0 and at most 1")
    exact_threshold = Fraction(threshold).limit_denominator(1_000_000)
    shingle_sets_df = staged(
        build_frequency_ordered_sets(docs_df, width, exact_threshold, shard_bytes)
    )
    candidates_df = with_salt(shingle_sets_df.filter(F.isnotnull("digest")), "serial")
    classes_df = staged(_group_by_digest(candidates_df))
    matches_df = staged(
        _verify_candidates(
            _assign_tiles(classes_df, shingles_per_block), exact_threshold
        )
    )

    clustered_df = join_group_aggregates(
        candidates_df, _resolve_components(classes_df, matches_df), ["digest"], "left"
    )
    is_singleton = F.isnull("n_links")
    return clustered_df.unionByName(
        shingle_sets_df.filter(F.isnull("digest")), allowMissingColumns=True
    ).select(
        "doc_id",
        "n_shingles",
        F.when(is_singleton, F.col("doc_id"))
        .otherwise(F.col("leader.doc_id"))
        .alias("component_id"),
        zero_if_null("n_links").alias("n_links"),
        (is_singleton | (F.col("leader.serial") == F.col("serial"))).alias("kept"),
        "row_hash",
    )


def drop_near_duplicates(
    docs_df: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep one document per cluster, as chosen by ``cluster_near_duplicates``, with all columns unchanged."""
    return unpack_row(
        fetch_rows(
            docs_df, cluster_near_duplicates(docs_df, width, threshold).filter("kept")
        )
    )
