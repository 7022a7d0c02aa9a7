"""Count tables that are maintained incrementally by applying deltas instead of being recomputed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geomart.scratch import checkpointed
from geomart.sinks.releases import Draft, labels_of


def compute_count_deltas(
    old_rows: DataFrame, new_rows: DataFrame, count: str
) -> DataFrame:
    """Return deltas in the ``count`` column: -1 to retract each of ``old_rows`` and +1 for each of ``new_rows``."""
    return new_rows.withColumn(count, F.lit(1)).unionByName(
        old_rows.withColumn(count, F.lit(-1))
    )


def sum_deltas(deltas: DataFrame, count: str) -> DataFrame:
    """Sum ``count`` grouped by all other columns, dropping groups that sum to zero."""
    grouped = deltas.groupBy(*deltas.drop(count).columns)
    return grouped.agg(F.sum(count).alias(count)).filter(F.col(count) != 0)


def apply_count_deltas(
    draft: Draft,
    table_name: str,
    deltas: DataFrame,
    count: str,
    partition_expr: Column,
    **metadata_columns: Column
) -> set[str]:
    """Merge ``deltas`` into a count table partitioned by ``partition_expr`` and return the changed partitions.

    Only those partitions are read and overwritten. ``metadata_columns`` are set on all of their rows.
    """
    net_deltas = checkpointed(sum_deltas(deltas, count))
    changed_partitions = labels_of(net_deltas, partition_expr)
    existing_counts = draft.read(table_name, changed_partitions, like=net_deltas).drop(
        *metadata_columns
    )
    draft.replace_parts(
        table_name,
        changed_partitions,
        sum_deltas(net_deltas.unionByName(existing_counts), count).withColumns(
            metadata_columns
        ),
        partition_expr,
    )
    return changed_partitions
