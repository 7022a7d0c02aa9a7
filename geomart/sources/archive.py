"""Restore landed files from their archive tables so that file-based jobs can reprocess them."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geomart.functions.columns import floor_div
from geomart.scratch import create_scratch_dir
from geomart.sources.csv_files import NON_BLANK_PATTERN

REVISED_MAP_FILE = "neighborhoods_revised.geojson"
LINES_PER_PART = 100_000


def restore_csv_files(
    lines: DataFrame, folder: str | None = None, lines_per_part: int = LINES_PER_PART
) -> str:
    """Rebuild CSV files from archived lines and return a glob pattern for their directories.

    Each file is split into part files that repeat its header, so a large file is not written by a single
    task. Spark's CSV reader skips blank lines, even in the header position, so those are written as one quoted
    field. ``folder`` defaults to a scratch directory.
    """
    folder = folder or f"{create_scratch_dir(lines.sparkSession, 'landing')}/extracts"
    partition_cols = ["part", "file_name"]
    text = F.col("line_text")
    is_header = F.col("line_no") == 0
    lines = lines.withColumn("part", floor_div("line_no", lines_per_part))
    headers = (
        lines.groupBy(*partition_cols)
        .agg(F.max(F.when(is_header, text).otherwise("")).alias("header"))
        .select(
            *partition_cols,
            F.max("header").over(Window.partitionBy("file_name")).alias("line_text"),
        )
    )
    output_line = F.when(text.rlike(NON_BLANK_PATTERN), text).otherwise(
        F.concat(F.lit('"'), text, F.lit('"'))
    )
    (
        lines.filter(~is_header & (text != ""))
        .unionByName(headers, allowMissingColumns=True)
        .repartition(*partition_cols)
        .sortWithinPartitions(*partition_cols, "line_no")
        .select(*partition_cols, output_line.alias("value"))
        .write.partitionBy(*partition_cols)
        .text(folder)
    )
    return f"{folder}/part=*"


def restore_map_files(documents: DataFrame, folder: str | None = None) -> str:
    """Rebuild map files from archived exports and return their directory."""
    folder = folder or f"{create_scratch_dir(documents.sparkSession, 'landing')}/maps"
    documents.select("file_name", "file_text").write.partitionBy("file_name").text(
        folder
    )
    return folder
