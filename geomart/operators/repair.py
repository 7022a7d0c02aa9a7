"""Repair rows whose values are shifted into the wrong columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geomart.functions.columns import quoted


def rotate_columns_left(
    df: DataFrame, column_names: Sequence[str], condition: Column
) -> DataFrame:
    """Shift values one column to the left where ``condition`` is true, wrapping the first value to the last column."""
    columns = [F.col(quoted(name)) for name in column_names]
    shifts = zip(column_names, columns, [*columns[1:], columns[0]])
    return df.withColumns(
        {
            name: F.when(condition, source).otherwise(original)
            for name, original, source in shifts
        }
    )
