"""Compaction of the small files produced by appends into fewer, larger files."""

import math
from collections.abc import Mapping
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, pmod, xxhash64

from postlake.operators.joins import broadcast_if_small, join_null_safe
from postlake.schema import PARTITION_COLUMNS, POST_KEY
from postlake.sources.datasets import materialise_small_result, create_literal_df
from postlake.sources.post_table import Partition, PostTable


def get_partition_file_stats(table: PostTable) -> DataFrame:
    """Count the ``files`` and ``bytes`` in each partition without reading any data columns."""
    return (
        table.read()
        .select(*PARTITION_COLUMNS, "_metadata.file_path", "_metadata.file_size")
        .distinct()
        .groupBy(*PARTITION_COLUMNS)
        .agg(count("*").alias("files"), F.sum("file_size").alias("bytes"))
    )


def summarise_partition_contents(stored_posts: DataFrame) -> DataFrame:
    """Compute per-partition statistics for reconciling a table before and after a job."""
    return stored_posts.groupBy(*PARTITION_COLUMNS).agg(
        count("*").alias("n_rows"),
        count_distinct(*POST_KEY).alias("posts"),
        count_distinct("blog_id").alias("blogs"),
        F.sum("like_count").alias("likes"),
        F.sum("comment_count").alias("comments"),
        F.min("date_gmt").alias("first_day"),
        F.max("date_gmt").alias("last_day"),
    )


def compact(table: PostTable) -> DataFrame:
    """Rewrite fragmented partitions into files of about ``table.file_bytes``.

    A partition is compacted only if that cuts its file count by at least a third, so a few small
    appends do not trigger a rewrite of a large partition. No rows are lost, even if the job is
    interrupted. Returns ``get_partition_file_stats`` from before compaction.
    """
    with table.open().scanning():
        stats_before = materialise_small_result(get_partition_file_stats(table))
        target_file_counts = {}
        for lang, year, file_count, total_bytes in stats_before.collect():
            target_count = math.ceil(total_bytes / table.file_bytes)
            if 3 * target_count <= 2 * file_count:
                target_file_counts[Partition(lang, year)] = target_count
        if target_file_counts:
            table.replace_partitions(
                target_file_counts,
                _repartition_by_file_count(table, target_file_counts),
            )
    return stats_before


def _repartition_by_file_count(
    table: PostTable, file_counts: Mapping[Partition, int]
) -> DataFrame:
    """Read the partitions in ``file_counts`` and shuffle each to one task per target file.

    Target files get consecutive IDs within each partition, and rows are repartitioned by file ID.
    """
    spark = table.spark
    file_offsets = accumulate(file_counts.values(), initial=0)
    layout = create_literal_df(
        spark,
        [
            (*partition, n, offset)
            for (partition, n), offset in zip(file_counts.items(), file_offsets)
        ],
        "lang string, year int, n_files int, first_file int",
    )
    # Hashing a row's location instead of its values also spreads duplicates, and is safe to retry.
    row_hash = xxhash64("_metadata.file_path", "_metadata.row_index")
    rows = table.read_partitions(file_counts).withColumn("lot", row_hash)
    file_id = (col("first_file") + pmod("lot", "n_files")).cast("int")
    large_file_count = sum(n for n in file_counts.values() if n > 1)
    task_count = max(
        large_file_count, min(len(file_counts), spark.sparkContext.defaultParallelism)
    )
    joined = join_null_safe(
        rows, broadcast_if_small(layout, len(file_counts)), PARTITION_COLUMNS
    )
    return joined.repartitionById(task_count, file_id)
