"""Operators for the daily feed of full post snapshots, which may be duplicated or arrive late."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    bool_or,
    broadcast,
    col,
    count_if,
    explode,
    lit,
    struct,
    when,
)

from postlake.functions.hashes import post_fingerprint
from postlake.functions.values import ids_or_empty
from postlake.operators.grouping import max_row_per_group, min_row_per_group
from postlake.operators.joins import MAX_BROADCAST_KEYS, join_lookup
from postlake.schema import POST_KEY, VERSION_COLUMNS


def list_batch_numbers(feed: DataFrame) -> list[int]:
    """Return the feed's batch numbers in arrival order. Each export run produces one batch."""
    return sorted(row.batch_no for row in feed.select("batch_no").distinct().collect())


def split_into_runs(feed: DataFrame, num_runs: int) -> list[DataFrame]:
    """Split the feed into ``num_runs`` DataFrames of consecutive, complete batches."""
    batches = list_batch_numbers(feed)
    bounds = [len(batches) * run // num_runs for run in range(num_runs + 1)]
    return [
        feed.filter(col("batch_no").isin(batches[lo:hi]))
        for lo, hi in zip(bounds, bounds[1:])
    ]


def get_latest_records(feed: DataFrame) -> DataFrame:
    """Return the most recently exported record for each post, regardless of arrival order."""
    return max_row_per_group(feed, POST_KEY, VERSION_COLUMNS)


def get_first_arrivals(feed: DataFrame) -> DataFrame:
    """Return the first record received for each post."""
    return min_row_per_group(feed, POST_KEY, ["batch_no", "feed_id"])


def filter_newer_records(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Return ``incoming`` records that are missing from ``existing`` or have a newer version.

    ``incoming`` must have one row per post. An existing row without a version is treated as older
    than any incoming record.
    """
    version = struct(*VERSION_COLUMNS)
    existing_versions = (
        existing.groupBy(*POST_KEY)
        .agg(F.max(version).alias("held_version"))
        .join(incoming, list(POST_KEY), "left_semi")
    )
    existing_version = col("held_version")
    return (
        incoming.join(existing_versions, list(POST_KEY), "left")
        .filter(existing_version.isNull() | (version > existing_version))
        .select(*incoming.columns)
    )


def preview_changes(
    posts: DataFrame, feed: DataFrame, max_broadcast_keys: int = MAX_BROADCAST_KEYS
) -> DataFrame:
    """Classify each feed post as 'new', 'changed' or 'unchanged', and count likers gained and lost.

    Both sides are exploded into one row for the post's fingerprint and one row per liker. Grouping
    these rows shows which side contains each, even if ``posts`` has duplicate keys.

    For a small feed, the keys are broadcast so that only matching posts are fingerprinted. For a
    larger feed, all posts are fingerprinted before the join to avoid shuffling their text columns.
    """
    compare_cols = [*POST_KEY, post_fingerprint().alias("fingerprint"), "liker_ids"]
    incoming = get_latest_records(feed.select(*compare_cols, *VERSION_COLUMNS))
    keys = feed.select(*POST_KEY).distinct()
    if feed.count() <= max_broadcast_keys:
        existing = posts.join(broadcast(keys), list(POST_KEY), "left_semi").select(
            *compare_cols
        )
    else:
        existing = join_lookup(posts.select(*compare_cols), keys, POST_KEY, "left_semi")

    is_liker = col("liker_id").isNotNull()
    in_existing = col("was")
    in_feed = col("feed_id").isNotNull()
    comparison = (
        incoming.unionByName(existing, allowMissingColumns=True)
        .withColumn("liker_id", explode(_liker_ids_with_null()))
        .groupBy(*POST_KEY, "liker_id", when(~is_liker, col("fingerprint")))
        .agg(F.max("feed_id").alias("feed_id"), bool_or(~in_feed).alias("was"))
    )
    status = (
        when(~bool_or(in_existing), "new")
        .when(bool_or(~is_liker & in_existing & in_feed), "unchanged")
        .otherwise("changed")
    )
    return comparison.groupBy(*POST_KEY).agg(
        F.max("feed_id").alias("feed_id"),
        status.alias("status"),
        count_if(is_liker & ~in_existing).alias("likers_gained"),
        count_if(is_liker & ~in_feed).alias("likers_lost"),
    )


def _liker_ids_with_null() -> Column:
    return array_append(ids_or_empty(col("liker_ids")), lit(None).cast("long"))
