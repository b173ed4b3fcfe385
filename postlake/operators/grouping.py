"""Aggregate, select and rank rows per group without shuffling an entire group to one task."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    grouping,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    when,
)

from postlake.operators.joins import join_null_safe
from postlake.scratch import settle


def aggregate_with_subtotals(
    df: DataFrame, grouping_sets: Sequence[Sequence[str]], aggs: Sequence[Column]
) -> DataFrame:
    """Aggregate by each of the ``grouping_sets`` (most granular first) and add a grand total.

    ``level`` names the grouping columns, such as 'lang_year'; rolled-up columns are null. Unlike
    a cube or rollup, this returns the 'all' row even for empty input.
    """
    keys = grouping_sets[0]
    level = concat_ws("_", *(when(grouping(name) == 0, name) for name in keys))
    subtotals = df.groupingSets(grouping_sets, *keys).agg(level.alias("level"), *aggs)
    grand_total = df.agg(lit("all").alias("level"), *aggs)
    totals = subtotals.unionByName(grand_total, allowMissingColumns=True)
    return totals.select("level", *keys, *grand_total.columns[1:])


def max_row_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order_by`` values in each group. Nulls sort lowest."""
    return _select_row_per_group(df, keys, order_by, max_by)


def min_row_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the smallest ``order_by`` values in each group. Nulls sort lowest."""
    return _select_row_per_group(df, keys, order_by, min_by)


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with a 1-based row number in ``place``.

    Up to the window group limit threshold, Spark applies the limit in each task before the
    shuffle. Above it, this falls back to range-partitioned row numbering.
    """
    threshold = int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )
    if limit <= threshold:
        row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
        return df.withColumn("place", row_number).filter(col("place") <= limit)
    top_rows = add_row_numbers(df, keys, order_by).filter(col("place") <= limit)
    return top_rows.withColumn("place", col("place").cast("int"))


def add_row_numbers(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Add a 1-based row number per group as ``place``, scaling to groups of any size.

    Rows are range-partitioned in sort order. Each row number is the position within the partition
    plus the group's row count in preceding partitions. ``keys`` may be empty.
    """
    partition_keys = [*keys, "slice"]
    partitioned = settle(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "slice", spark_partition_id()
        )
    )
    running_count = F.sum("count").over(Window.partitionBy(*keys).orderBy("slice"))
    offsets = (
        partitioned.groupBy(*partition_keys)
        .count()
        .select(*partition_keys, (running_count - col("count")).alias("offset"))
    )
    local_row_number = F.row_number().over(
        Window.partitionBy(*partition_keys).orderBy(*order_by)
    )
    return (
        join_null_safe(partitioned, offsets, partition_keys)
        .withColumn("place", col("offset") + local_row_number)
        .drop("slice", "offset")
    )


def _select_row_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_func: Callable[[Column, Column], Column],
) -> DataFrame:
    """Select one row per group. Unlike a window, an aggregate reduces rows before the shuffle."""
    payload = struct(*(name for name in df.columns if name not in keys))
    return (
        df.groupBy(*keys)
        .agg(agg_func(payload, struct(*order_by)).alias("picked"))
        .select(*(name if name in keys else f"picked.{name}" for name in df.columns))
    )
