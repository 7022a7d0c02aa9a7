"""Parse timestamps, coordinates, numbers and JSON from strings. Malformed input returns null instead of raising."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from geomart.functions.columns import ColumnOrName, as_column, is_true, let
from geomart.schemas import COORDINATE, WALL_TIME

# yyyy[-MM[-dd[THH:mm[:ss[.fraction][zone]]]]]; the cast then validates the date and time zone.
_TIMESTAMP_PATTERN = (
    r"^\s*\d{4}(-\d\d(-\d\d([T ]\d\d:\d\d(:\d\d(\.\d+)?([A-Z+-]\S*)?)?)?)?)?\s*\z"
)
_MANTISSA_PATTERN = r"^\s*[+-]?(\d++\.?\d*+|\.\d++)"
_PLAIN_NUMBER_PATTERN = _MANTISSA_PATTERN + r"\s*\z"
_SCIENTIFIC_NUMBER_PATTERN = _MANTISSA_PATTERN + r"[eE][+-]?\d+\s*\z"

# The grammar of Python's float(): Unicode decimal digits, single underscore separators, nan and infinity.
_WHITESPACE_PATTERN = r"\p{IsWhite_Space}*+"
_DIGITS_PATTERN = r"\p{Nd}++(?:_\p{Nd}++)*+"
_FLOAT_PATTERN = (
    rf"^{_WHITESPACE_PATTERN}[+-]?(?:(?:{_DIGITS_PATTERN}(?:\.(?:{_DIGITS_PATTERN})?)?|\.{_DIGITS_PATTERN})(?:[eE][+-]?{_DIGITS_PATTERN})?"
    rf"|(?i:nan|inf|infinity)){_WHITESPACE_PATTERN}\z"
)

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def to_wall_time(text: ColumnOrName) -> Column:
    """Parse an ISO date or timestamp as ``timestamp_ntz``, ignoring any zone. Missing fields take their minimum."""
    text = as_column(text)
    return F.when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast(WALL_TIME))


def to_coordinate(text: ColumnOrName) -> Column:
    """A decimal number as ``decimal(25,20)``.

    Vanishingly small numbers are caught as doubles: scaling ``1e-99999999`` as a decimal takes minutes.
    """
    text = as_column(text)
    zero_if_tiny = F.when(F.abs(text.try_cast("double")) < 1e-21, "0").otherwise(text)
    number = F.when(text.rlike(_PLAIN_NUMBER_PATTERN), text).when(
        text.rlike(_SCIENTIFIC_NUMBER_PATTERN), zero_if_tiny
    )
    return number.try_cast(COORDINATE)


def is_number(text: ColumnOrName) -> Column:
    """Return whether the string is a valid floating-point literal; false for null."""
    return is_true(as_column(text).rlike(_FLOAT_PATTERN))


def regexp_extract_or_null(text: ColumnOrName, pattern: str, group: int) -> Column:
    """Like ``regexp_extract``, but return null instead of an empty string."""
    return F.nullif(F.regexp_extract(text, pattern, group), F.lit(""))


def from_strict_json(text: ColumnOrName, data_type: str) -> Column:
    """Like ``from_json``, but return null unless the entire input is exactly one valid JSON value.

    ``from_json`` ignores trailing content and coerces an object to a single-element array. Parsing the input as the
    first element of an array prevents both. The array is padded with more nulls than the input has commas, so input
    that closes the array early fails the length check.
    """
    null_count = F.octet_length(text) - F.octet_length(F.replace(text, F.lit(","))) + 1
    padded = F.concat(
        F.lit("["), text, F.repeat(F.lit(",null"), null_count), F.lit("]")
    )
    parsed = F.from_json(padded, f"array<{data_type}>", _STRICT_JSON_OPTIONS)
    return let(
        parsed, lambda values: F.when(F.size(values) == null_count + 1, values[0])
    )


def get_json_field(text: ColumnOrName, field: str, data_type: str) -> Column:
    """Extract a field from a JSON object; null if it is missing or has a different type."""
    return F.from_json(text, f"struct<`{field}`:{data_type}>", _STRICT_JSON_OPTIONS)[
        field
    ]
