"""Counts of total and late-arriving feed records per export hour."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit
from pyspark.sql.streaming import StreamingQuery

from postlake.functions.values import hour_start, language
from postlake.operators.joins import join_lookup
from postlake.scratch import ScratchDirectory
from postlake.sources.journal import JournalEntry, KeyedStateStore
from postlake.streaming.base import (
    AVAILABLE_NOW,
    JournaledStreamingJob,
    Schedule,
    deduplicate_stream,
)

_HOURLY_GROUP_COLUMNS = ["hour_start", "lang"]


class HourlyActivity(JournaledStreamingJob):
    """Counts each ``feed_id`` once, by language and export hour, storing results under ``path``.

    A row is late if it was exported more than ``lateness`` before the latest row of any earlier
    export batch. A watermark would drop such rows; here they update the counts for their own hour.
    Lateness is based on ``batch_no``, so it does not depend on micro-batch boundaries.
    """

    def __init__(
        self, spark: SparkSession, path: str, lateness: timedelta = timedelta(hours=24)
    ) -> None:
        super().__init__(spark, path)
        self._lateness = lateness
        self._hours = KeyedStateStore(
            self._journal,
            "hours",
            "hour_start timestamp_ntz, lang string, deliveries bigint, late bigint",
            _HOURLY_GROUP_COLUMNS,
        )
        self._batches = KeyedStateStore(
            self._journal, "batches", "batch_no int, newest timestamp_ntz", ["batch_no"]
        )

    def start(
        self, feed_df: DataFrame, schedule: Schedule = AVAILABLE_NOW
    ) -> StreamingQuery:
        """Start counting a feed stream. Export batches must arrive in ascending order."""
        deduped_df = deduplicate_stream(
            feed_df.select("feed_id", "batch_no", "exported_at", "lang")
        )
        return self._follow(deduped_df, schedule)

    def read(self) -> DataFrame:
        """Return ``(hour_start, lang, deliveries, late)`` as of the last committed micro-batch."""
        return self._hours.read()

    def _record(self, batch_df: DataFrame, entry: JournalEntry) -> None:
        with ScratchDirectory(self._spark, "activity") as scratch:
            feed_df = scratch.settle(batch_df)
            max_export_times_df = (
                self._batches.read()
                .union(feed_df.select("batch_no", "exported_at"))
                .groupBy("batch_no")
                .agg(F.max("newest").alias("newest"))
            )
            export_batches_df = self._batches.write(entry, max_export_times_df)
            # The unpartitioned window covers only one row per export batch.
            prior_batches = Window.orderBy("batch_no").rowsBetween(
                Window.unboundedPreceding, -1
            )
            cutoff = F.max("newest").over(prior_batches) - lit(self._lateness)
            new_counts_df = scratch.settle(
                join_lookup(
                    feed_df,
                    export_batches_df.withColumn("deadline", cutoff),
                    ["batch_no"],
                )
                .groupBy(
                    hour_start(col("exported_at")).alias("hour_start"),
                    language(col("lang")).alias("lang"),
                )
                .agg(
                    count("*").alias("deliveries"),
                    count_if(col("exported_at") < col("deadline")).alias("late"),
                )
            )
            updated_counts_df = (
                self._hours.read(new_counts_df)
                .unionByName(new_counts_df)
                .groupBy(*_HOURLY_GROUP_COLUMNS)
                .agg(
                    F.sum("deliveries").alias("deliveries"), F.sum("late").alias("late")
                )
            )
            self._hours.write(entry, updated_counts_df)
