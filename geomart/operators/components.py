"""Connected components of a graph represented as an edge list."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geomart.functions.columns import stack, named_struct
from geomart.operators.kernels import component_roots
from geomart.scratch import checkpointed, staged

EDGES_PER_TASK = 1_000_000


def _pick_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Assign each node a leader: the node with the lowest hash among itself and its neighbors."""
    a, b = F.col("a"), F.col("b")
    candidate = named_struct(rank=F.xxhash64(F.lit(seed), "other"), other="other")
    return (
        edges.select(stack(["node", "other"], (a, a), (a, b), (b, a), (b, b)))
        .groupBy("node")
        .agg(F.min(candidate)["other"].alias("leader"))
    )


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    """Replace each endpoint with its leader, dropping self-loops and duplicate edges."""
    return (
        edges.join(leaders.toDF("a", "of_a"), "a")
        .join(leaders.toDF("b", "of_b"), "b")
        .filter(F.col("of_a") != F.col("of_b"))
        .select(
            F.least("of_a", "of_b").alias("a"), F.greatest("of_a", "of_b").alias("b")
        )
        .distinct()
    )


def _label_small_graph(edges: DataFrame) -> DataFrame:
    def label_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = list(batches)
        if batches:
            endpoints = pa.concat_arrays(
                [batch[name] for name in ("a", "b") for batch in batches]
            ).dictionary_encode()
            a, b = endpoints.indices.to_numpy().reshape(2, -1)
            roots = component_roots(a, b, len(endpoints.dictionary))
            yield pa.record_batch(
                {
                    "node": endpoints.dictionary,
                    "component": endpoints.dictionary.take(roots),
                }
            )

    node_type = edges.schema["a"].dataType.simpleString()
    return edges.coalesce(1).mapInArrow(
        label_partition, f"node {node_type}, component {node_type}"
    )


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label every ``node`` of the edges ``(a, b)`` with its ``component``, identified by one of its nodes.

    Randomised contraction is applied until the edge count fits in a single task. Each iteration removes a constant
    fraction of the nodes, so even long paths take a logarithmic number of iterations (Bögeholz, Brand
    and Todor, "In-database connected component analysis", 2020).
    """
    edges = staged(edges.select("a", "b"))
    leader_mappings = []
    while edges.count() > edges_per_task:
        leader_mappings.append(staged(_pick_leaders(edges, seed=len(leader_mappings))))
        edges = staged(_contract_edges(edges, leader_mappings[-1]))
    labels = _label_small_graph(edges)
    for leaders in reversed(leader_mappings):
        joined = leaders.join(
            labels.withColumnRenamed("node", "leader"), "leader", "left"
        )
        labels = staged(
            joined.select("node", F.coalesce("component", "leader").alias("component"))
        )
    return labels


def with_component(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``component`` to rows with a unique ``node`` and checkpoint. An isolated node is its own component."""
    labelled = nodes.join(connected_components(edges), "node", "left")
    return checkpointed(
        labelled.withColumn("component", F.coalesce("component", "node"))
    )
