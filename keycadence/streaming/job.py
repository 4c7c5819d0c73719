"""Base classes for streaming jobs, each with a location, a checkpoint and per-batch table writes.

After an interruption, Spark replays the last micro-batch with the same batch id. Jobs read their
tables as of the previous batch and overwrite the current batch's folder, so replays are
idempotent.

Lessons may arrive months late and must still be processed, so there is no watermark on their
timestamps. State is stored in RocksDB so that it can grow beyond executor memory.
"""

from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from keycadence.schemas import Schema
from keycadence.sources.batches import COMPACT_AFTER, BatchTable
from keycadence.workspace import scratch_scope, stage

_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Counting state rows for the progress report costs a lookup before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # No output depends on a watermark, so no-data micro-batches would only write empty tables.
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}
_query_start_lock = Lock()


@contextmanager
def _apply_state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset session configs. A query copies them when it starts."""
    defaults = dict(_STATE_STORE_DEFAULTS)
    if spark.conf.get("spark.dynamicAllocation.enabled", "false") == "false":
        # Each state partition is a RocksDB instance that commits every batch, so use one per core.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


@dataclass
class StreamJob(ABC):
    """A job that stores its checkpoint and tables under `location` and resumes from them."""

    spark: SparkSession
    location: str

    @abstractmethod
    def writer(self, *sources: DataFrame) -> DataStreamWriter:
        """Build the streaming plan and its sink."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output for all data processed so far."""

    def start(self, *sources: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query, triggering every `interval`, or with `availableNow` if none is given."""
        writer = self.writer(*sources).option(
            "checkpointLocation", f"{self.location}/checkpoint"
        )
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        with _query_start_lock, _apply_state_store_defaults(self.spark):
            return writer.trigger(**trigger).start()

    def run(self, *sources: DataFrame, interval: str | None = None) -> DataFrame:
        """Start the job, wait for it to terminate, and return its `result`."""
        self.start(*sources, interval=interval).awaitTermination()
        return self.result()


class TableJob(StreamJob):
    """A job that applies each micro-batch of one stream to its tables using `foreachBatch`."""

    output_mode = "append"

    def prepare(self, source: DataFrame) -> DataFrame:
        """Apply the transformations that run in the streaming plan, which may be stateful."""
        return source

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch: int) -> None:
        """Update the tables with one micro-batch of the prepared stream."""

    def writer(self, source: DataFrame) -> DataStreamWriter:
        def process_batch(batch_df: DataFrame, batch: int) -> None:
            with scratch_scope(self.spark):
                self.apply(batch_df, batch)

        stream_writer = self.prepare(source).writeStream
        return stream_writer.outputMode(self.output_mode).foreachBatch(process_batch)

    def table(
        self, name: str, schema: Schema, *key: str, by: Sequence[str] = ()
    ) -> BatchTable:
        """Return a table owned by this job, optionally sharded on the lookup columns `by`."""
        return BatchTable(
            self.spark, f"{self.location}/{name}", schema, key, COMPACT_AFTER, by
        )

    def hold(self, df: DataFrame) -> DataFrame:
        """Materialize a micro-batch so that its stateful plan runs only once.

        The result belongs to the job's session, which uses adaptive query execution.
        """
        return stage(df, self.spark)


class FeedJob(TableJob):
    """A job that consumes the lesson feed, which has at-least-once delivery."""

    def each_message_once(self, feed: DataFrame) -> DataFrame:
        """Deduplicate on `message_id`, dropping redeliveries no matter how late they arrive."""
        return feed.dropDuplicates(["message_id"])
