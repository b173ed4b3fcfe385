"""Tracking of the rows each update replaces, so stored aggregates can be updated incrementally."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from postlake.operators.feed import filter_newer_records, get_latest_records
from postlake.schema import POST_KEY, VERSION_COLUMNS
from postlake.scratch import ScratchDirectory
from postlake.sources.bucketed_copy import BucketedCopy
from postlake.sources.journal import JournalEntry, Journal, KeyedStateStore


class CurrentPosts:
    """The latest value of one column for every post, persisted in journal entries.

    The first entry snapshots the column from the full export, which is never read again. Later
    entries record the updates that supersede its rows. The snapshot is bucketed by post key, so it
    is never shuffled, regardless of the size of an update batch.
    """

    def __init__(self, journal: Journal, column: str, data_type: str) -> None:
        self._journal = journal
        self._column = column
        self._schema = f"blog_id bigint, post_id bigint, {column} {data_type}"
        versioned_schema = f"{self._schema}, exported_at timestamp_ntz, feed_id bigint"
        self._delivered = KeyedStateStore(
            journal, "delivered", versioned_schema, POST_KEY
        )

    def begin(self, entry: JournalEntry, posts: DataFrame) -> DataFrame:
        """Write the initial snapshot to the journal's first entry and read it back.

        Identical rows are stored once, with their count as ``weight``.
        """
        snapshot = self._exported(entry)
        snapshot.write(
            posts.groupBy(*POST_KEY, self._column).agg(count("*").alias("weight"))
        )
        return snapshot.read()

    def advance(
        self, entry: JournalEntry, updates: DataFrame, scratch: ScratchDirectory
    ) -> DataFrame:
        """Apply updates and return a changelog of the post key, the column and a ``weight``.

        Each new version has weight 1. The rows it replaces are retracted with their negated count:
        the previous update if there is one, otherwise the post's rows in the full export.
        Stale and replayed records produce no changes.
        """
        versions = updates.select(*POST_KEY, *VERSION_COLUMNS, self._column)
        latest = scratch.settle(get_latest_records(versions))
        existing = self._delivered.read(latest)
        upserted = self._delivered.write(entry, filter_newer_records(latest, existing))
        superseded = existing.join(upserted, list(POST_KEY), "left_semi")
        first_updates = upserted.join(existing, list(POST_KEY), "left_anti")
        snapshot_rows = self._exported(self._journal.first()).fetch(
            first_updates, scratch
        )
        columns = [*POST_KEY, self._column]
        return (
            snapshot_rows.withColumn("weight", -col("weight"))
            .union(superseded.select(*columns, lit(-1)))
            .union(upserted.select(*columns, lit(1)))
        )

    def _exported(self, first_entry: JournalEntry) -> BucketedCopy:
        schema = f"{self._schema}, weight bigint"
        return BucketedCopy(
            self._journal.spark, f"{first_entry.path}/exported", schema, POST_KEY
        )
