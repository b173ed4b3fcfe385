"""Reconcile the table against an export and report mismatched partitions and posts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when, xxhash64

from postlake.operators.cleaning import flatten_posts
from postlake.schema import FLAT_POST_SCHEMA, PARTITION_COLUMNS, POST_KEY
from postlake.sources.post_table import Partition, PostTable, in_partitions


def compare_partitions(posts: DataFrame, table: PostTable) -> DataFrame:
    """Return ``export_rows``, ``table_rows`` and an ``equal`` flag for each partition.

    Both sides are aggregated map-side, so no posts are shuffled.
    """
    return _compare_checksums(flatten_posts(posts), table.read(), *PARTITION_COLUMNS)


def diff_posts(posts: DataFrame, table: PostTable) -> DataFrame:
    """List, per partition, the posts that are 'missing' from the table, 'extra' or 'changed'.

    A post that moved is missing from one partition and extra in another. Keys are compared only
    within the partitions where ``compare_partitions`` finds a mismatch.
    """
    with table.scanning():
        mismatched = compare_partitions(posts, table).filter(~col("equal"))
        partitions = [
            Partition(*row) for row in mismatched.select(*PARTITION_COLUMNS).collect()
        ]
    exported = flatten_posts(posts).filter(in_partitions(partitions))
    difference = (
        when(col("table_rows") == 0, "missing")
        .when(col("export_rows") == 0, "extra")
        .otherwise("changed")
    )
    return (
        _compare_checksums(
            exported, table.read_partitions(partitions), *PARTITION_COLUMNS, *POST_KEY
        )
        .filter(~col("equal"))
        .select(*PARTITION_COLUMNS, *POST_KEY, difference.alias("difference"))
    )


def _compare_checksums(
    exported: DataFrame, stored: DataFrame, *group_columns: str
) -> DataFrame:
    """Compare row counts and order-independent checksums (sums of row hashes) per group."""
    side = col("side")
    exported, stored = (
        df.select(*group_columns, lit(sign).alias("side"), _row_hash().alias("hash"))
        for df, sign in ((exported, 1), (stored, -1))
    )
    return (
        exported.union(stored)
        .groupBy(*group_columns)
        .agg(
            count_if(side > 0).alias("export_rows"),
            count_if(side < 0).alias("table_rows"),
            ((F.sum(side) == 0) & (F.sum(side * col("hash")) == 0)).alias("equal"),
        )
    )


def _row_hash() -> Column:
    """Hash a flattened post, casting to decimal so that sums cannot overflow.

    Spark's hash skips nulls, so a null flag for each column is hashed as well.
    """
    null_flags = (col(name).isNull() for name in FLAT_POST_SCHEMA.names)
    return xxhash64(*FLAT_POST_SCHEMA.names, *null_flags).cast("decimal(20,0)")
