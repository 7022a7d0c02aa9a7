"""Helpers that prevent expensive column expressions from being evaluated more than once.

Predicate pushdown inlines a projected expression into the filter, once per reference. Spark does not inline through
a generator, so these helpers use a single-row generator as an optimization barrier.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geomart.functions.columns import named_struct


def with_costly_columns(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are evaluated once per row, regardless of downstream transformations."""
    return df.select("*", F.inline(F.array(named_struct(**columns))))


def where_present(df: DataFrame, column: str) -> DataFrame:
    """Keep rows where an expensive computed column is not null, without re-evaluating it for the filter."""
    return df.withColumn(column, F.explode(F.array(column))).filter(F.isnotnull(column))
