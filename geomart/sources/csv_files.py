"""Read landed CSV extracts: a header line, then one record per line, with quotes escaped by doubling."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.readwriter import DataFrameReader
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from geomart.functions.columns import ColumnOrName, collection_literal
from geomart.operators.align import parse_columns
from geomart.operators.joins import lookup_join
from geomart.schemas import TEXT, to_string_schema, table
from geomart.scratch import checkpointed
from geomart.sources.first_lines import read_first_lines
from geomart.sources.landing import (
    FILE_PATH,
    ScanResult,
    is_own_extract,
    landed_file_name,
)

SUFFIX = ".csv"

# Matches the lines that Spark's CSV reader does not skip.
NON_BLANK_PATTERN = r"[^\x00-\x20]"

_CSV_OPTIONS = {"header": "true", "escape": '"', "mode": "PERMISSIVE"}
_QUOTED_FIELD_PATTERN = r'"(?:[^"]++|"")*+"'


def _unquote_field(field: Column) -> Column:
    inner = F.substr(field, F.lit(2), F.length(field) - 2)
    return F.when(
        field.like('"%"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def split_fields(line: ColumnOrName) -> Column:
    """Split a CSV line into an array of unquoted fields. Intended for header lines."""
    return F.transform(
        F.regexp_extract_all(
            F.concat(F.lit(","), line), F.lit(f",((?:{_QUOTED_FIELD_PATTERN})?[^,]*+)")
        ),
        _unquote_field,
    )


def count_fields(line: ColumnOrName) -> Column:
    """Count the fields in a CSV line."""
    return F.regexp_count(
        F.concat(F.lit(","), line), F.lit(f",(?:{_QUOTED_FIELD_PATTERN})?")
    )


def _list_files(spark: SparkSession, location: str) -> list[str]:
    return spark.read.text(location).inputFiles()


def header_differences(header: ColumnOrName, expected: Column) -> dict[str, Column]:
    """Return arrays of a header's ``missing``, ``extra`` (unexpected or duplicate) and ``moved`` columns."""
    mismatched_names = F.filter(
        expected, lambda name, position: ~name.eqNullSafe(F.get(header, position))
    )

    def is_extra(name: Column, position: Column) -> Column:
        return ~F.array_contains(expected, name) | (
            F.array_position(header, name) <= position
        )

    return {
        "missing": F.array_except(expected, header),
        "extra": F.filter(header, is_extra),
        "moved": F.array_intersect(mismatched_names, header),
    }


def find_header_mismatches(
    spark: SparkSession, paths: Sequence[str], schema: StructType
) -> DataFrame:
    """Return the ``file_path`` (in Spark's scan format) and ``header`` of files that do not match ``schema``."""
    path = F.regexp_replace("file_path", r"^(\w+):///", "$1:/")
    header = split_fields("line")
    headers = read_first_lines(spark, paths).select(
        path.alias("file_path"), header.alias("header")
    )
    return headers.filter(
        F.col("header") != collection_literal(schema.names, "array<string>")
    )


def _build_reader(
    spark: SparkSession, paths: Sequence[str], line_breaks: bool
) -> DataFrameReader:
    """Build a reader, enabling ``multiLine`` on request or for geomart's own extracts. It prevents file splitting."""
    return spark.read.option(
        "multiLine", line_breaks or bool(paths) and all(map(is_own_extract, paths))
    )


def _header_findings(mismatches: DataFrame) -> DataFrame:
    problem = F.concat(F.lit("its header is "), F.array_join("header", ","))
    return mismatches.select(
        landed_file_name("file_path").alias("file_name"), problem.alias("problem")
    ).distinct()


def read_by_position(
    reader: DataFrameReader | DataStreamReader, location: str, schema: StructType
) -> DataFrame:
    """Map fields to ``schema`` by position, ignoring the header. A malformed field is nulled, not its whole row."""
    df = reader.schema(to_string_schema(schema)).options(**_CSV_OPTIONS).csv(location)
    return parse_columns(df.select(landed_file_name().alias("file_name"), "*"), schema)


def scan_by_position(
    spark: SparkSession, location: str, schema: StructType, line_breaks: bool = False
) -> ScanResult:
    """Run ``read_by_position`` and validate the headers, since reordered columns would be swapped silently."""
    paths = _list_files(spark, location)
    df = read_by_position(_build_reader(spark, paths, line_breaks), location, schema)
    return ScanResult(
        df, _header_findings(find_header_mismatches(spark, paths, schema))
    )


def scan_by_header(
    spark: SparkSession, location: str, schema: StructType, line_breaks: bool = False
) -> ScanResult:
    """Read the columns of ``schema`` as strings, resolving them by name against each file's header.

    Spark would apply one file's header to every file. Instead, all files are scanned once by position, and rows
    from files with a different header are remapped using that file's layout. Missing columns are null.
    """
    paths = _list_files(spark, location)
    mismatches = checkpointed(find_header_mismatches(spark, paths, schema))
    num_fields = max(
        mismatches.agg(F.max(F.size("header"))).first()[0] or 0, len(schema)
    )
    positional_schema = table(
        **{f"field_{position}": TEXT for position in range(num_fields)}
    )
    positions = F.transform(
        collection_literal(schema.names, "array<string>"),
        lambda name: F.array_position("header", name) - 1,
    )
    layouts = mismatches.select(
        "file_path", positions.cast("array<int>").alias("layout")
    )
    fields, layout = F.col("fields"), F.col("layout")
    resolved_cols = (
        F.get(fields, F.coalesce(layout[position], F.lit(position)))
        for position in range(len(schema))
    )
    df = (
        _build_reader(spark, paths, line_breaks)
        .schema(positional_schema)
        .options(**_CSV_OPTIONS)
        .csv(location)
        .select(
            F.col(FILE_PATH).alias("file_path"),
            F.array(*positional_schema.names).alias("fields"),
        )
        .transform(lookup_join, layouts, ["file_path"])
        .select(landed_file_name("file_path"), *resolved_cols)
    )
    return ScanResult(df.toDF("file_name", *schema.names), _header_findings(mismatches))
