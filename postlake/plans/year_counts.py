"""Materialized post counts per blog and year, updated incrementally from the feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from postlake.operators.blogs import yearly_totals
from postlake.operators.cleaning import cast_posts
from postlake.plans.current_posts import CurrentPosts
from postlake.scratch import ScratchDirectory
from postlake.sources.journal import Journal, KeyedStateStore

_GROUP_COLUMNS = ["blog_id", "year"]


class BlogYearCounts:
    """Counts for the full export ``posts`` and all later deliveries, stored under ``path``."""

    def __init__(self, posts: DataFrame, path: str) -> None:
        self._posts = posts
        self._journal = Journal(posts.sparkSession, path)
        self._years = CurrentPosts(self._journal, "year", "int")
        self._counts = KeyedStateStore(
            self._journal,
            "counts",
            "blog_id bigint, year int, posts bigint",
            _GROUP_COLUMNS,
        )

    def build(self) -> None:
        """Compute the initial counts if none exist. Only this step reads the full export."""
        if self._journal.is_empty():
            with self._journal.step() as entry:
                years = self._years.begin(entry, cast_posts(self._posts))
                self._counts.write(
                    entry, _sum_counts(years.withColumnRenamed("weight", "posts"))
                )

    def refresh(self, deliveries: DataFrame) -> None:
        """Count each delivered post under its latest version's year, retracting any earlier count.

        Only changed counts are written. Late rows and replays are no-ops, and a failed refresh
        leaves the counts unchanged.
        """
        self.build()
        with ScratchDirectory(
            self._journal.spark, "year-counts"
        ) as scratch, self._journal.step() as entry:
            post_deltas = self._years.advance(entry, cast_posts(deliveries), scratch)
            count_deltas = scratch.settle(
                _sum_counts(post_deltas.withColumnRenamed("weight", "posts")).filter(
                    col("posts") != 0
                )
            )
            self._counts.write(
                entry,
                _sum_counts(self._counts.read(count_deltas).unionByName(count_deltas)),
            )

    def read(self) -> DataFrame:
        """Return the nonzero counts as ``(blog_id, year, posts)``."""
        return self._counts.read().filter(col("posts") > 0)

    def per_year(self) -> DataFrame:
        """Return each year's active blogs, posts and mean posts per blog from the stored counts."""
        return yearly_totals(self.read())


def _sum_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy(*_GROUP_COLUMNS).agg(F.sum("posts").alias("posts"))
