"""The share of likes from non-authors, updated as posts change and users become authors."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, explode, lit
from pyspark.sql.streaming import StreamingQuery

from postlake.operators.likes import compute_like_totals
from postlake.plans.current_posts import CurrentPosts
from postlake.scratch import ScratchDirectory
from postlake.sources.journal import JournalEntry, KeyedStateStore
from postlake.streaming.base import AVAILABLE_NOW, JournaledStreamingJob, Schedule


class RunningLikeShare(JournaledStreamingJob):
    """Maintains the non-author like share for the full export ``posts`` and all later updates.

    Each post contributes the likers of its latest version. Once seen as an author, a user stays
    one, and their earlier likes are reclassified. Likes are stored per user under ``path``, so a
    micro-batch only has to update the users it affects.
    """

    _opening_steps = 1

    def __init__(self, posts: DataFrame, path: str) -> None:
        super().__init__(posts.sparkSession, path)
        self._posts = posts
        journal = self._journal
        self._lists = CurrentPosts(journal, "liker_ids", "array<bigint>")
        self._users = KeyedStateStore(
            journal,
            "users",
            "user_id bigint, likes bigint, is_author boolean",
            ["user_id"],
        )
        self._totals = KeyedStateStore(
            journal, "totals", "is_author boolean, likes bigint", ["is_author"]
        )

    def start(
        self, feed_df: DataFrame, schedule: Schedule = AVAILABLE_NOW
    ) -> StreamingQuery:
        """Start consuming a feed stream. Only the first run bootstraps from the full export."""
        if self._journal.is_empty():
            with self._journal.step() as entry:
                likes_df = _to_like_rows(self._lists.begin(entry, self._posts))
                users_df = self._users.write(
                    entry,
                    _aggregate_by_user(likes_df.union(_to_author_rows(self._posts))),
                )
                self._totals.write(entry, _aggregate_by_author_flag(users_df))
        return self._follow(feed_df, schedule)

    def read(self) -> DataFrame:
        """Return ``(likes, non_author_likes, ratio)`` as of the last committed micro-batch."""
        return compute_like_totals(self._totals.read())

    def _record(self, batch_df: DataFrame, entry: JournalEntry) -> None:
        """Apply each user's delta to their stored row, and adjust the totals by the difference."""
        with ScratchDirectory(self._spark, "like-share") as scratch:
            likes_df = _to_like_rows(self._lists.advance(entry, batch_df, scratch))
            deltas_df = scratch.settle(
                _aggregate_by_user(likes_df.union(_to_author_rows(batch_df)))
            )
            previous_df = self._users.read(deltas_df)
            updated_df = self._users.write(
                entry, _aggregate_by_user(previous_df.unionByName(deltas_df))
            )
            totals_with_deltas_df = (
                self._totals.read()
                .union(previous_df.select("is_author", -col("likes")))
                .union(updated_df.select("is_author", "likes"))
            )
            self._totals.write(entry, _aggregate_by_author_flag(totals_with_deltas_df))


def _to_like_rows(posts: DataFrame) -> DataFrame:
    return posts.select(
        explode("liker_ids").alias("user_id"),
        col("weight").alias("likes"),
        lit(False).alias("is_author"),
    )


def _to_author_rows(posts: DataFrame) -> DataFrame:
    return posts.filter(col("author_id").isNotNull()).select(
        "author_id", lit(0), lit(True)
    )


def _aggregate_by_user(df: DataFrame) -> DataFrame:
    return df.groupBy("user_id").agg(
        F.sum("likes").alias("likes"), bool_or("is_author").alias("is_author")
    )


def _aggregate_by_author_flag(df: DataFrame) -> DataFrame:
    return df.groupBy("is_author").agg(F.sum("likes").alias("likes"))
