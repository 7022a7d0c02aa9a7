"""Align DataFrames to a target schema."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from geomart.functions.columns import quoted
from geomart.functions.parsing import to_coordinate, to_wall_time
from geomart.schemas import COORDINATE, TEXT, WALL_TIME

_PARSERS = {WALL_TIME: to_wall_time, COORDINATE: to_coordinate}


def _missing_columns(df: DataFrame, names: Iterable[str]) -> list[str]:
    """Return the names missing from ``df``, compared case-insensitively to match Spark's column resolution."""
    existing_names = {name.lower() for name in df.columns}
    return [name for name in names if name.lower() not in existing_names]


def require_columns(
    df: DataFrame, names: Iterable[str], description: str = "input"
) -> DataFrame:
    """Return ``df`` unchanged, or raise ``ValueError`` if any required column is missing."""
    missing = _missing_columns(df, names)
    if missing:
        raise ValueError(f"{description} lacks the columns {missing}")
    return df


def rename_columns(df: DataFrame, renames: dict[str, str]) -> DataFrame:
    """Rename columns, preserving their order. A missing column raises an error instead of being silently ignored."""
    return require_columns(df, renames).withColumnsRenamed(renames)


def add_missing_columns(df: DataFrame, schema: StructType) -> DataFrame:
    """Append the ``schema`` columns missing from ``df`` as typed nulls, keeping all existing columns."""
    null = F.lit(None)
    return df.withColumns(
        {
            name: null.cast(schema[name].dataType)
            for name in _missing_columns(df, schema.names)
        }
    )


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select, reorder and cast columns to match ``schema`` exactly. All of its columns must be present."""
    return require_columns(df, schema.names).to(schema)


def parse_columns(df: DataFrame, schema: StructType) -> DataFrame:
    """Replace the string columns that ``schema`` declares as timestamps or coordinates with their parsed values."""
    string_columns = {field.name for field in df.schema if field.dataType == TEXT}
    fields_to_parse = [
        field
        for field in schema
        if field.name in string_columns and field.dataType in _PARSERS
    ]
    return df.withColumns(
        {
            field.name: _PARSERS[field.dataType](quoted(field.name))
            for field in fields_to_parse
        }
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns, matching columns by name."""
    return reduce(lambda a, b: a.unionByName(b), dfs)


def union_to_schema(dfs: Iterable[DataFrame], schema: StructType) -> DataFrame:
    """Conform each DataFrame to ``schema``, filling missing columns with nulls, and union the results."""
    return union_all(
        conform_to_schema(add_missing_columns(df, schema), schema) for df in dfs
    )
