"""Read the first line of many files without scanning their full contents."""

import io
from collections.abc import Iterator, Sequence
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession

from geomart.filesystem import HadoopFileSystem
from geomart.session import create_small_df

# Up to this many files, reading on the driver is faster than launching a Spark job.
MOST_FILES_WITHOUT_JOB = 256

_FILES_PER_TASK = 256
_SCHEMA = "file_path string, line string"

# Spark's CSV reader treats a line containing only these characters as blank.
_BLANK_CHARS = "".join(map(chr, range(0x21)))


def _to_arrow_uri(path: str) -> str:
    return quote(path, "%/:@").replace("s3a://", "s3://", 1)


def _is_arrow_accessible(path: str) -> bool:
    try:
        fs, fs_path = FileSystem.from_uri(_to_arrow_uri(path))
        return fs.get_file_info(fs_path).is_file
    except (OSError, pa.ArrowException):
        return False


def _read_on_driver(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    fs = HadoopFileSystem(spark, paths[0]) if paths else None
    return create_small_df(
        spark,
        ((path, fs.first_line(unquote(path), skipping=_BLANK_CHARS)) for path in paths),
        _SCHEMA,
    )


def _read_on_executors(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    def read_first_line(uri: str) -> str | None:
        fs, fs_path = FileSystem.from_uri(uri)
        with io.TextIOWrapper(
            fs.open_input_stream(fs_path), "utf-8-sig", errors="replace"
        ) as lines:
            return next(
                (line.removesuffix("\n") for line in lines if line.strip(_BLANK_CHARS)),
                None,
            )

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lines = pa.array(
                map(read_first_line, batch["uri"].to_pylist()), pa.string()
            )
            yield pa.record_batch({"file_path": batch["file_path"], "line": lines})

    paths_df = create_small_df(
        spark,
        ((path, _to_arrow_uri(path)) for path in paths),
        "file_path string, uri string",
    )
    return paths_df.repartition(len(paths) // _FILES_PER_TASK + 1).mapInArrow(
        process_batches, _SCHEMA
    )


def read_first_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Return the ``file_path`` and first non-blank ``line`` for each file URI, omitting files that have none.

    Spark's built-in readers cannot stop after one line. Long file lists are read on the executors with Arrow.
    Short lists, and files in storage that only Hadoop can access, are read on the driver.
    """
    use_executors = len(paths) > MOST_FILES_WITHOUT_JOB and _is_arrow_accessible(
        paths[0]
    )
    return (_read_on_executors if use_executors else _read_on_driver)(
        spark, paths
    ).dropna()
