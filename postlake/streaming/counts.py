"""Running counts kept in Spark's state store and published after each micro-batch."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if
from pyspark.sql.streaming import StreamingQuery

from postlake.operators.words import count_words
from postlake.schema import POST_KEY
from postlake.sources.journal import JournalEntry, KeyedStateStore
from postlake.streaming.base import AVAILABLE_NOW, JournaledStreamingJob, Schedule


class _PublishedCounts(JournaledStreamingJob):
    """Upserts the counts updated by each micro-batch into a store under ``path``."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, key: tuple[str, ...]
    ) -> None:
        super().__init__(spark, path)
        self._counts = KeyedStateStore(self._journal, "counts", schema, key)

    def _record(self, batch_df: DataFrame, entry: JournalEntry) -> None:
        self._counts.write(entry, batch_df)


class RunningWordCounts(_PublishedCounts):
    """Running word counts over all text processed so far."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path, "word string, n bigint", ("word",))

    def start(
        self, lines_df: DataFrame, schedule: Schedule = AVAILABLE_NOW
    ) -> StreamingQuery:
        """Start counting the words in a stream's ``line`` column."""
        return self._follow(count_words(lines_df, "line"), schedule)

    def read(self, threshold: int = 1) -> DataFrame:
        """Return ``(word, n)`` for words with a count of at least ``threshold``."""
        return self._counts.read().filter(col("n") >= threshold)


class RunningPostCounts(_PublishedCounts):
    """Running row counts per post key. Duplicates are detected however late they arrive."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(
            spark, path, "blog_id bigint, post_id bigint, n_rows bigint", POST_KEY
        )

    def start(
        self, feed_df: DataFrame, schedule: Schedule = AVAILABLE_NOW
    ) -> StreamingQuery:
        """Start counting a feed stream. State is keyed by post to avoid skew from large blogs."""
        return self._follow(
            feed_df.groupBy(*POST_KEY).agg(count("*").alias("n_rows")), schedule
        )

    def read(self) -> DataFrame:
        """Return per-blog counts of distinct ``posts``, ``repeated_keys`` and ``extra_rows``."""
        row_count = col("n_rows")
        return (
            self._counts.read()
            .groupBy("blog_id")
            .agg(
                count("*").alias("posts"),
                count_if(row_count > 1).alias("repeated_keys"),
                F.sum(row_count - 1).alias("extra_rows"),
            )
        )

    def repeated_keys(self) -> DataFrame:
        """Return ``(blog_id, post_id, n_rows)`` for duplicate keys."""
        return self._counts.read().filter(col("n_rows") > 1)
