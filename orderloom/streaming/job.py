"""Base class, sinks and state store settings shared by the streaming jobs."""

import threading
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from orderloom.scratch import scratch_scope
from orderloom.sinks.batches import KeyedTable

# Changes may arrive weeks late and must still be applied, so no watermark evicts state. State is
# stored off-heap in RocksDB with changelog checkpointing, and row count tracking is disabled to
# avoid extra lookups. Values already set on the session take precedence.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_START_LOCK = threading.Lock()


@contextmanager
def _apply_state_settings(
    spark: SparkSession, partitions: int | None
) -> Iterator[None]:
    """Temporarily apply the state settings; each query copies the session config at startup."""
    with _START_LOCK:
        settings = {
            k: v for k, v in STATE_SETTINGS.items() if spark.conf.get(k, None) is None
        }
        if partitions:
            settings["spark.sql.shuffle.partitions"] = str(partitions)
        previous_settings = {key: spark.conf.get(key, None) for key in settings}
        for key, value in settings.items():
            spark.conf.set(key, value)
        try:
            yield
        finally:
            for key, value in previous_settings.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)


def _await_all(queries: list[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    running = queries
    try:
        while running:
            running = [
                query for query in running if not query.awaitTermination(timeout=1)
            ]
    finally:
        for query in queries:
            query.stop()


def to_table(df: DataFrame, path: str) -> DataStreamWriter:
    """Build a sink that appends each row to a Parquet table exactly once."""
    return df.writeStream.format("parquet").option("path", path)


def for_each_batch(
    df: DataFrame, handler: Callable[[int, DataFrame], object]
) -> DataStreamWriter:
    """Build a sink that calls ``handler(batch_id, batch_df)``; a restart may replay the last batch.

    For a stateful stream, ``handler`` must consume the entire batch exactly once, or the state is
    not committed.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(batch_df.sparkSession):
            handler(batch_id, batch_df)

    return df.writeStream.foreachBatch(process_batch)


def to_keyed_table(
    aggregates: DataFrame,
    table: KeyedTable,
    then: Callable[[int, DataFrame], None] | None = None,
) -> DataStreamWriter:
    """Build a sink that upserts streaming aggregation updates and passes them to ``then``."""

    def upsert_batch(batch_id: int, updates: DataFrame) -> None:
        if table.holds(batch_id):
            # The table skips a replayed batch, but it must still be consumed to commit the state.
            updates.write.format("noop").mode("append").save()
        upserted_df = table.upsert(batch_id, updates)
        if then:
            then(batch_id, upserted_df)

    return for_each_batch(aggregates, upsert_batch).outputMode("update")


class StreamJob(ABC):
    """Base class for resumable jobs that store their tables and checkpoints in ``folder``.

    Attributes:
        state_partitions: number of state store partitions, by default the session's shuffle
            partitions. Spark fixes this number on the first run and cannot change it later.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.state_partitions: int | None = None

    @abstractmethod
    def sinks(self, *streams: DataFrame) -> dict[str, DataStreamWriter]:
        """Return the job's unstarted stream writers, keyed by checkpoint name."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's result as of the last completed batch."""

    def start(self, *streams: DataFrame, **trigger: str | bool) -> list[StreamingQuery]:
        """Start or resume the job, with a trigger such as ``processingTime="1 minute"``."""
        sinks = self.sinks(*streams)
        with _apply_state_settings(self.spark, self.state_partitions):
            return [
                (sink.trigger(**trigger) if trigger else sink)
                .option("checkpointLocation", f"{self.folder}/checkpoints/{name}")
                .start()
                for name, sink in sinks.items()
            ]

    def catch_up(self, *streams: DataFrame) -> None:
        """Process all data that has arrived since the last run, then stop."""
        _await_all(self.start(*streams, availableNow=True))

    def follow(self, *streams: DataFrame, every: str) -> None:
        """Process a batch per interval, such as ``1 minute``, until stopped or a query fails."""
        _await_all(self.start(*streams, processingTime=every))
