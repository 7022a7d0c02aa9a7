"""Date and time arithmetic on wall-clock timestamps (``timestamp_ntz``).

``date_trunc``, ``date_format`` and ``timestampdiff`` convert naive timestamps through the session time zone,
which shifts values that fall in a DST gap. Nothing here depends on the session time zone or locale.
"""

from datetime import date, timedelta
from typing import Literal

from pyspark.sql import Column
from pyspark.sql import functions as F

from geomart.functions.columns import (
    ColumnOrName,
    as_column,
    collection_literal,
    floor_div,
)

Period = Literal["day", "month"]

MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

_EPOCH = date(1970, 1, 1)
_MICROSECOND_INTERVAL = "INTERVAL '0.000001' SECOND"
_WEEKDAYS = "Sunday Monday Tuesday Wednesday Thursday Friday Saturday".split()
_MONTHS = "January February March April May June July August September October November December".split()


def duration_to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // MICROSECOND


def timestamp_ntz_literal(value: date | None) -> Column:
    """Create a ``timestamp_ntz`` literal from a naive datetime, or from a date at midnight."""
    return F.lit(value.isoformat() if value else None).cast("timestamp_ntz")


def to_micros(time: ColumnOrName) -> Column:
    """Convert a timestamp to wall-clock microseconds since the epoch."""
    return F.call_function(
        "div",
        as_column(time) - timestamp_ntz_literal(_EPOCH),
        F.expr(_MICROSECOND_INTERVAL),
    )


def from_micros(micros: ColumnOrName) -> Column:
    """Convert epoch microseconds to a timestamp; the inverse of ``to_micros``."""
    return timestamp_ntz_literal(_EPOCH) + F.expr(_MICROSECOND_INTERVAL) * as_column(
        micros
    )


def time_bucket(micros: ColumnOrName, bucket_width: timedelta) -> Column:
    """Return the index of the fixed-width time bucket that contains ``micros``."""
    return floor_div(micros, duration_to_micros(bucket_width))


def elapsed(start: ColumnOrName, end: ColumnOrName, unit: timedelta) -> Column:
    """Return ``end`` minus ``start`` as a fractional number of the given unit."""
    return (to_micros(end) - to_micros(start)) / duration_to_micros(unit)


def day_of(time: ColumnOrName) -> Column:
    """Return the calendar date of a timestamp."""
    return as_column(time).cast("date")


def truncate_to_hour(time: ColumnOrName) -> Column:
    """Truncate a timestamp to the start of the hour."""
    return from_micros(time_bucket(to_micros(time), HOUR) * duration_to_micros(HOUR))


def month_start(time: ColumnOrName) -> Column:
    """Return the first day of the month as a date."""
    return F.trunc(day_of(time), "month")


def period_label(time: ColumnOrName, period: Period) -> Column:
    """Return the start date of the day or month as a partition label string. Null timestamps map to ``undated``."""
    return F.coalesce(
        {"day": day_of, "month": month_start}[period](time).cast("string"),
        F.lit("undated"),
    )


def explode_nearby_periods(
    time: ColumnOrName, tolerance: timedelta, period: Period
) -> Column:
    """Explode a timestamp into the labels of the periods within ``tolerance``, which must not exceed half a day."""
    margin = F.expr(_MICROSECOND_INTERVAL) * duration_to_micros(tolerance)
    return F.explode(
        F.array(
            period_label(as_column(time) - margin, period),
            period_label(as_column(time) + margin, period),
        )
    )


def calendar_fields(time: ColumnOrName) -> dict[str, Column]:
    """Return the date dimension attributes. Weekdays start at 1 for Sunday; weeks are ISO weeks."""
    time = as_column(time)
    return {
        "year": F.year(time),
        "month": F.month(time),
        "day": F.day(time),
        "hour": F.hour(time),
        "minute": F.minute(time),
        "second": F.second(time),
        "day_of_week": F.dayofweek(time),
        "week_of_year": F.weekofyear(time),
        "weekday_name": F.element_at(
            collection_literal(_WEEKDAYS, "array<string>"), F.dayofweek(time)
        ),
        "month_name": F.element_at(
            collection_literal(_MONTHS, "array<string>"), F.month(time)
        ),
        "quarter": F.quarter(time),
    }
