"""General-purpose helpers for building column expressions."""

import json
import operator
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Coerce a column or column name to a ``Column``, as Spark's built-in functions do."""
    return F.col(column) if isinstance(column, str) else column


def quoted(name: str) -> str:
    """Quote a column name so Spark treats it literally, even if it contains dots or backticks."""
    return "`" + name.replace("`", "``") + "`"


def collection_literal(value: Sequence | Mapping, data_type: str) -> Column:
    """Create an array or map literal in a single JVM call, whereas ``F.lit`` makes one call per element."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def named_struct(**fields: ColumnOrName) -> Column:
    """Create a struct with the given field names. Field order determines how the structs sort."""
    return F.struct(*(as_column(field).alias(name) for name, field in fields.items()))


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with AND."""
    return reduce(operator.and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR."""
    return reduce(operator.or_, conditions)


def sum_columns(columns: Iterable[Column]) -> Column:
    """Return the row-wise sum of the columns."""
    return reduce(operator.add, columns)


def array_sum(values: Column) -> Column:
    """Return the sum of an array of doubles."""
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def is_true(condition: Column) -> Column:
    """Evaluate a condition, treating null as false."""
    return F.coalesce(condition, F.lit(False))


def zero_if_null(column: ColumnOrName) -> Column:
    """Replace null with 0."""
    return F.coalesce(column, F.lit(0))


def sum_if(condition: Column, value: ColumnOrName) -> Column:
    """Aggregate function: sum ``value`` over the rows matching ``condition``, or return 0 if none match."""
    return zero_if_null(F.sum(F.when(condition, as_column(value))))


def first_matching_label(
    cases: Mapping[str, Column], otherwise: str | None = None
) -> Column:
    """Build a CASE WHEN expression that returns the first label whose condition is true."""
    (label, condition), *remaining_cases = cases.items()
    case_expr = F.when(condition, label)
    for label, condition in remaining_cases:
        case_expr = case_expr.when(condition, label)
    return case_expr.otherwise(otherwise)


def floor_div(dividend: ColumnOrName, divisor: Column | int) -> Column:
    """Perform exact integer floor division, rounding down for negative numbers too."""
    dividend = as_column(dividend)
    divisor = F.lit(divisor)
    return F.call_function("div", dividend - F.pmod(dividend, divisor), divisor)


def stack(column_names: Sequence[str], *rows: Sequence[object]) -> Column:
    """Generate the given rows of columns and literals, with the output columns named ``column_names``."""
    return F.stack(
        F.lit(len(rows)), *(F.lit(value) for row in rows for value in row)
    ).alias(*column_names)


def explode_range(start: Column | int, stop: Column | int) -> Column:
    """Generate one row per integer or date from ``start`` to ``stop`` inclusive, ascending or descending."""
    return F.explode(F.sequence(F.lit(start), F.lit(stop)))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate an expensive ``value`` only once, no matter how often ``body`` references it."""
    return F.transform(F.array(value), body)[0]
