"""Data quality checks for an export: duplicate post keys and missing or inconsistent values."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    col,
    count_if,
    lit,
    when,
    zeroifnull,
)

from postlake.functions.hashes import post_fingerprint
from postlake.functions.values import list_length
from postlake.operators.cleaning import cast_posts
from postlake.schema import POST_KEY
from postlake.scratch import ScratchDirectory

_MAX_EXAMPLE_KEYS = 10


class DuplicateKeysError(ValueError):
    """Raised when ``count`` post keys are duplicated; ``examples`` holds the smallest of them."""

    def __init__(
        self, count: int, examples: list[tuple[int | None, int | None]]
    ) -> None:
        super().__init__(count, examples)
        self.count = count
        self.examples = examples

    def __str__(self) -> str:
        return f"{self.count} (blog_id, post_id) keys repeat, such as {self.examples}."


def repeated_keys(posts: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Return duplicate post keys with their row count in ``n_rows``.

    If given, ``within`` adds columns to the grouping key. Null keys are treated as equal.
    """
    key_counts = posts.groupBy(*within, *POST_KEY).agg(F.count("*").alias("n_rows"))
    return key_counts.filter(col("n_rows") > 1)


def require_unique_keys(posts: DataFrame) -> None:
    """Raise ``DuplicateKeysError`` if any post key is duplicated, even on identical rows.

    The input is scanned once, whether validation passes or fails.
    """
    with ScratchDirectory(posts.sparkSession, "repeated-keys") as scratch:
        duplicates, count = scratch.settle_counted(
            repeated_keys(posts).select(*POST_KEY)
        )
        if count:
            examples = duplicates.orderBy(*POST_KEY).take(_MAX_EXAMPLE_KEYS)
            raise DuplicateKeysError(count, [tuple(key) for key in examples])


def find_duplicate_keys(feed: DataFrame) -> DataFrame:
    """Return the feed's duplicate keys; ``versions`` above 1 means their rows conflict."""
    return (
        feed.groupBy(*POST_KEY, post_fingerprint())
        .agg(
            F.count("*").alias("n_rows"),
            F.min("batch_no").alias("first_batch"),
            F.max("batch_no").alias("last_batch"),
        )
        .groupBy(*POST_KEY)
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.count("*").alias("versions"),
            F.min("first_batch").alias("first_batch"),
            F.max("last_batch").alias("last_batch"),
        )
        .filter(col("n_rows") > 1)
    )


def audit_values(posts: DataFrame) -> DataFrame:
    """Count the rows that fail each of eight checks: ``(check_name, failed, checked)``.

    Only the duplicate key check compares rows, so only the key columns are shuffled.
    """
    likers = col("liker_ids")
    non_null_ids = array_compact(likers)
    failure_conditions = {
        "no_lang": col("lang").isNull(),
        "no_author": col("author_id").isNull(),
        "bad_date": col("published_at").isNull(),
        "bad_comment_count": col("comment_count").isNull(),
        "like_count_differs": ~col("like_count").eqNullSafe(list_length(likers)),
        "null_liker": list_length(non_null_ids) < list_length(likers),
        "repeated_liker": list_length(array_distinct(non_null_ids))
        < list_length(non_null_ids),
    }
    value_checks = (
        cast_posts(posts)
        .agg(
            F.count("*").alias("checked"),
            *(
                count_if(condition).alias(name)
                for name, condition in failure_conditions.items()
            ),
        )
        .unpivot("checked", list(failure_conditions), "check_name", "failed")
    )
    row_count = col("count")
    key_check = (
        posts.groupBy(*POST_KEY)
        .count()
        .agg(
            lit("repeated_key").alias("check_name"),
            zeroifnull(F.sum(when(row_count > 1, row_count))).alias("failed"),
            zeroifnull(F.sum(row_count)).alias("checked"),
        )
    )
    return key_check.unionByName(value_checks)
