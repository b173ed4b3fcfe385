"""Shared components for streaming jobs: sources, scheduling and result storage."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from postlake.schema import FEED_POST_SCHEMA
from postlake.session import settings
from postlake.sources import filesystem
from postlake.sources.journal import JournalEntry, Journal

# Keys are never evicted, so state is kept in RocksDB on executor disks rather than in memory,
# and only the changelog is written to the checkpoint.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class Schedule:
    """The trigger interval and number of state partitions for a streaming job.

    Without an ``interval`` such as '1 minute', the job processes all available data and stops.
    ``state_partitions`` is fixed on the first run, and defaults to one per core.
    """

    interval: str | None = None
    state_partitions: int | None = None

    def start(
        self, spark: SparkSession, writer: DataStreamWriter, checkpoint_dir: str
    ) -> StreamingQuery:
        """Start ``writer``, resuming from ``checkpoint_dir`` if a checkpoint exists."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        state_conf = {
            key: spark.conf.get(key, value)
            for key, value in _ROCKSDB_STATE_SETTINGS.items()
        }
        num_partitions = self.state_partitions or spark.sparkContext.defaultParallelism
        with settings(
            spark, {"spark.sql.shuffle.partitions": num_partitions, **state_conf}
        ):
            return (
                writer.trigger(**trigger)
                .option("checkpointLocation", checkpoint_dir)
                .start()
            )


AVAILABLE_NOW = Schedule()


class JournaledStreamingJob(ABC):
    """Base class for streaming jobs that store their checkpoint and results under ``path``.

    Each micro-batch is written as one journal entry. Writes are idempotent: if Spark replays an
    already committed micro-batch after a failure, it is not written again.
    """

    # Number of bootstrap entries the job writes before its first micro-batch.
    _opening_steps = 0

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._checkpoint = f"{path}/checkpoint"
        self._journal = Journal(spark, f"{path}/results")

    @abstractmethod
    def _record(self, batch_df: DataFrame, entry: JournalEntry) -> None:
        """Write the changes from a micro-batch to the open journal entry."""

    def _follow(self, stream_df: DataFrame, schedule: Schedule) -> StreamingQuery:
        writer = stream_df.writeStream.outputMode("update").foreachBatch(self._take)
        return schedule.start(self._spark, writer, self._checkpoint)

    def _take(self, batch_df: DataFrame, batch_id: int) -> None:
        # Batch IDs are only meaningful together with the ID of the query that assigned them.
        query_id = filesystem.read_text(self._spark, f"{self._checkpoint}/metadata")
        id_path = f"{self._journal.path}/_STREAM"
        number = self._opening_steps + batch_id
        expected = self._journal.next_number()
        if expected == self._opening_steps:
            filesystem.write_text(self._spark, id_path, query_id)
        if (
            number not in (expected - 1, expected)
            or filesystem.read_text(self._spark, id_path) != query_id
        ):
            raise RuntimeError(
                f"{self._checkpoint} does not belong to {self._journal.path}."
            )

        if number == expected:
            with self._journal.step(number) as entry:
                self._record(batch_df, entry)
        else:
            # Spark only commits its state store once the micro-batch is fully consumed.
            batch_df.write.format("noop").mode("append").save()


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        while [query for query in queries if not query.awaitTermination(timeout=1)]:
            pass
    finally:
        for query in queries:
            query.stop()


def read_line_stream(
    spark: SparkSession,
    path: str,
    line_end: str | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Stream ``(file_name, line)`` from plain or gzipped files arriving in a directory."""
    lines_df = _create_stream_reader(spark, max_files).text(path, lineSep=line_end)
    return lines_df.select("_metadata.file_path", "value").toDF("file_name", "line")


def read_feed_stream(
    spark: SparkSession, path: str, max_files: int | None = None
) -> DataFrame:
    """Stream feed rows from Parquet files arriving in a directory, oldest file first."""
    return (
        _create_stream_reader(spark, max_files).schema(FEED_POST_SCHEMA).parquet(path)
    )


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Deduplicate a stream on all columns. Requires the update output mode.

    ``dropDuplicates`` would shuffle all duplicates of a row to one task, whereas an aggregation
    combines them map-side first. A row is emitted only if its first and last batch timestamps
    match. These timestamps do not change when a micro-batch is replayed.
    """
    return (
        stream_df.withColumn("taken_at", current_timestamp())
        .groupBy(*stream_df.columns)
        .agg(
            F.min("taken_at").alias("first_taken"),
            F.max("taken_at").alias("last_taken"),
        )
        .filter(col("first_taken") == col("last_taken"))
        .select(*stream_df.columns)
    )


def _create_stream_reader(
    spark: SparkSession, max_files: int | None
) -> DataStreamReader:
    reader = spark.readStream
    return reader.option("maxFilesPerTrigger", max_files) if max_files else reader
