"""Read landing directories as streams and apply each micro-batch to stored tables exactly once.

Every job has a ``start_`` function that returns its running queries. Without an ``interval``, they process the
available data and stop, which suits scheduled runs; with one, they keep running. In both cases, restarting with
the same ``root`` resumes from the checkpoint.

Per-key state is kept in Spark's state store. Mutable tables are partitioned by ``period``, which must not change
for a given ``root``, and each micro-batch reads and overwrites only the affected partitions.
"""

import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from geomart.feeds import Feed
from geomart.filesystem import HadoopFileSystem
from geomart.schemas import RAW_TABLES
from geomart.scratch import checkpointed
from geomart.session import STATE_STORE_SETTINGS, partitions_for, setting
from geomart.sinks.releases import Draft, Release
from geomart.sources.tables import FeedRows

Queries = list[StreamingQuery]

# A backlog is processed in micro-batches of at most this size.
_MAX_BATCH_BYTES = 256 * 2**30
_POLL_SECONDS = 5

# Roughly 500,000 records, which one task sorts and merges with its state.
_LANDED_BYTES_PER_PARTITION = 32 * 2**20


def file_stream(spark: SparkSession) -> DataStreamReader:
    """Return a stream reader that recursively discovers files under a directory, in any arrival order."""
    return spark.readStream.options(
        recursiveFileLookup=True, maxBytesPerTrigger=_MAX_BATCH_BYTES
    )


def stream_feeds(spark: SparkSession, landing: str, feeds: Iterable[Feed]) -> FeedRows:
    """Read the Parquet files that land under ``landing/TABLE`` as one stream per feed."""

    def read_stream(table_name: str) -> DataFrame:
        return (
            file_stream(spark)
            .schema(RAW_TABLES[table_name])
            .parquet(f"{landing}/{table_name}")
        )

    return {feed: read_stream(feed.table) for feed in feeds}


@contextmanager
def state_sized_for(spark: SparkSession, landing: str) -> Iterator[None]:
    """Set the state partition count from the data size under ``landing`` for streams started in this context.

    State is stored off-heap unless the session overrides it. Spark locks in both settings when a stream first starts.
    """
    num_partitions = partitions_for(
        spark,
        HadoopFileSystem(spark, landing).size(landing),
        _LANDED_BYTES_PER_PARTITION,
    )
    with ExitStack() as stack:
        stack.enter_context(
            setting(spark, "spark.sql.shuffle.partitions", str(num_partitions))
        )
        for key, value in STATE_STORE_SETTINGS.items():
            stack.enter_context(setting(spark, key, spark.conf.get(key, value)))
        yield


def _build_writer(
    stream: DataFrame, checkpoint_dir: str, interval: str | None
) -> DataStreamWriter:
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return stream.writeStream.option("checkpointLocation", checkpoint_dir).trigger(
        **trigger
    )


def start_append_stream(
    stream: DataFrame, root: str, name: str, interval: str | None
) -> StreamingQuery:
    """Append a stream to the Parquet table ``root/name``, whose metadata log hides files from uncommitted batches."""
    return (
        _build_writer(stream, f"{root}/checkpoints/{name}", interval)
        .format("parquet")
        .start(f"{root}/{name}")
    )


def _materialize_batch(spark: SparkSession, batch: DataFrame) -> DataFrame:
    """Materialize a micro-batch once, rebalanced by data size instead of keeping the state partition count.

    The batch is moved to the caller's session because a stateful stream's session disables adaptive query execution.
    """
    view_name = f"batch_{uuid.uuid4().hex}"
    batch.createGlobalTempView(view_name)
    df = spark.table(f"global_temp.{view_name}")
    spark.catalog.dropGlobalTempView(view_name)
    return checkpointed(df.hint("rebalance"))


def start_foreach_batch(
    stream: DataFrame,
    root: str,
    apply_batch: Callable[[Draft, DataFrame], None],
    interval: str | None,
) -> StreamingQuery:
    """Update the tables under ``root`` with ``apply_batch``, publishing one release per micro-batch.

    ``apply_batch`` may read the batch any number of times. Batch n produces release n + 1. Writes are idempotent:
    if Spark replays a published batch after a restart, the tables are left unchanged.
    """
    spark = stream.sparkSession

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        if Release.numbered(spark, root, batch_id + 1) is None:
            if (previous_release := Release.numbered(spark, root, batch_id)) is None:
                raise LookupError(
                    f"the checkpoint is at batch {batch_id}, but {root} lacks the release before it"
                )
            draft = previous_release.draft()
            apply_batch(draft, _materialize_batch(spark, batch))
            draft.publish()
        else:
            # Spark only commits streaming state once the batch has been fully consumed.
            batch.write.format("noop").mode("overwrite").save()

    with setting(spark, "spark.sql.streaming.noDataMicroBatches.enabled", "false"):
        writer = _build_writer(stream, f"{root}/checkpoints/releases", interval)
        return writer.outputMode("update").foreachBatch(process_batch).start()


def await_queries(queries: Queries) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise."""
    try:
        while queries:
            queries = [
                query for query in queries if not query.awaitTermination(_POLL_SECONDS)
            ]
    finally:
        for query in queries:
            query.stop()
