"""Column helpers that let operators accept arbitrary input schemas without column name collisions."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geomart.functions.columns import ColumnOrName, quoted

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def or_empty(text: ColumnOrName) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def word_count(text: ColumnOrName) -> Column:
    """Count the words separated by ASCII whitespace; 0 for null."""
    return F.regexp_count(or_empty(text), F.lit(WORD_PATTERN)).cast("long")


def row_hash(df: DataFrame) -> Column:
    """Hash all columns, of any type, into a deterministic tiebreaker that is independent of partitioning."""
    columns = [F.col(quoted(name)) for name in df.columns]
    return F.xxhash64(
        *(
            part
            for column in columns
            for part in (column.isNull(), column.cast("string"))
        )
    )


def columns_except(df: DataFrame, names: Iterable[str]) -> list[str]:
    """Return the column names of ``df`` that are not in ``names``, ignoring case."""
    excluded = {name.lower() for name in names}
    return [name for name in df.columns if name.lower() not in excluded]


def with_struct_fields(df: DataFrame, struct_column: Column) -> DataFrame:
    """Expand an expensive struct into columns, replacing any of the same name. Later filters do not recompute it."""
    inlined = F.inline(F.array(struct_column))
    return df.select(
        *map(quoted, columns_except(df, df.select(inlined).columns)), inlined
    )


def pack_row() -> Column:
    """Pack all columns into a ``row`` struct to avoid collisions with an operator's intermediate columns."""
    return F.struct("*").alias("row")


def unpack_row(df: DataFrame, **new_columns: Column) -> DataFrame:
    """Unpack the ``row`` struct and append ``new_columns``, replacing any columns of the same name."""
    passthrough_columns = [
        F.col("row")[name].alias(name)
        for name in columns_except(df.select("row.*"), new_columns)
    ]
    return df.select(
        "row", *(column.alias(name) for name, column in new_columns.items())
    ).select(*passthrough_columns, *new_columns)
