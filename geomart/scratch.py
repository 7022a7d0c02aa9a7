"""Materialize intermediate results on shared storage so that they survive executor loss."""

import functools
import tempfile

from pyspark.sql import DataFrame, SparkSession

from geomart.filesystem import HadoopFileSystem

# Dictionary encoding and statistics are not worth the write overhead for files that are read only a few times.
FAST_PARQUET_OPTIONS = {
    "parquet.enable.dictionary": "false",
    "parquet.column.statistics.enabled": "false",
    "parquet.size.statistics.enabled": "false",
}


@functools.cache
def _create_local_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="geomart-", ignore_cleanup_errors=True)


def get_shared_dir(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``. Only a single-machine session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.startswith("local"):
        return _create_local_temp_dir().name
    raise RuntimeError(
        "set spark.checkpoint.dir to a folder that every executor can reach"
    )


def create_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Create a temporary directory on shared storage that lasts for the lifetime of the application."""
    parent_dir = get_shared_dir(spark)
    return HadoopFileSystem(spark, parent_dir).make_temporary_folder(
        parent_dir, f"geomart-{prefix}"
    )


def checkpointed(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df``. Cheaper than ``staged`` for narrow rows that are read back in full."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_shared_dir(df.sparkSession))
    return df.checkpoint()


def staged(df: DataFrame, compression: str | None = None) -> DataFrame:
    """Materialize ``df`` as Parquet, which enables column pruning and gives the planner accurate size statistics."""
    path = f"{create_scratch_dir(df.sparkSession, 'stage')}/rows"
    df.write.options(**FAST_PARQUET_OPTIONS).parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)
