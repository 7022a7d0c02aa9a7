"""Spark session setup for the tests, and a helper that runs jobs in a worker process's session."""

import traceback
from pathlib import Path

import pyarrow as pa
from pyspark.sql import SparkSession

from geomart.catalog import JOBS
from geomart.session import get_session
from tests.support import run_sql


def start_session(folder: Path) -> SparkSession:
    spark_conf = {
        "spark.master": "local[*]",
        "spark.driver.host": "127.0.0.1",
        "spark.driver.bindAddress": "127.0.0.1",
        "spark.driver.memory": "2g",
        # The tests run thousands of tiny jobs, too short to benefit from the JVM's optimizing JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.shuffle.partitions": "8",
        "spark.buffer.pageSize": "1m",
        "spark.checkpoint.dir": str(folder / "shared"),
        "spark.sql.warehouse.dir": str(folder / "warehouse"),
        # Use a time zone with DST to catch wall-clock timestamps being converted through the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    spark = get_session("geomart tests", spark_conf)
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def job_and_sql_results(
    name: str, statement: str, data_dir: str
) -> tuple[pa.Table, pa.Table]:
    """Run a job and its reference SQL query, and return both results.

    Spark exceptions hold JVM objects that cannot be pickled, so only the traceback text is sent to the parent process.
    """
    try:
        return JOBS[name](SparkSession.active(), data_dir).toArrow(), run_sql(
            data_dir, statement
        )
    except Exception:
        raise RuntimeError(traceback.format_exc()) from None
