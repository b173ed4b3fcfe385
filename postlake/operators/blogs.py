"""Blog posting volume and frequency metrics."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    desc,
    desc_nulls_last,
    expr,
    first,
    floor,
    inline,
    lag,
    lead,
    lit,
    percentile,
    row_number,
    stddev_samp,
    struct,
    when,
    zeroifnull,
)

from postlake.functions.values import epoch_seconds
from postlake.operators.cleaning import cast_dated_posts, cast_posts
from postlake.operators.grouping import top_n_per_group
from postlake.operators.joins import join_null_safe

# About twelve days. Caps the number of distinct timestamps sorted in one window partition.
_SECONDS_PER_SLICE = 2**20


def count_rows_per_id(df: DataFrame, id_col: str, count_col: str = "rows") -> DataFrame:
    """Count rows per value of ``id_col``, including null, into the column ``count_col``."""
    return df.groupBy(id_col).agg(count("*").alias(count_col))


def rows_per_id_stats(
    df: DataFrame, id_col: str, weight: str | None = None
) -> DataFrame:
    """Summarise group sizes in one row: count, mean, sample stddev, min and max.

    For pre-aggregated input, ``weight`` names the count column to sum instead of counting rows.
    """
    size = F.sum(weight) if weight else count("*")
    groups = df.groupBy(id_col).agg(size.alias("group_size"))
    return groups.agg(
        count("*").alias("count"),
        avg("group_size").alias("mean"),
        stddev_samp("group_size").alias("stddev"),
        F.min("group_size").alias("min"),
        F.max("group_size").alias("max"),
    )


def describe_rows_per_id(
    df: DataFrame, id_col: str, weight: str | None = None
) -> DataFrame:
    """Unpivot ``rows_per_id_stats`` into five rows of ``(place, summary, value)``."""
    stats = rows_per_id_stats(df, id_col, weight)
    stat_structs = [
        struct(
            lit(position).alias("place"),
            lit(name).alias("summary"),
            col(name).cast("double").alias("value"),
        )
        for position, name in enumerate(stats.columns, start=1)
    ]
    return stats.select(inline(array(*stat_structs)))


def blog_size_stats(posts: DataFrame) -> DataFrame:
    """Return the number of blogs and the mean, stddev, min and max of posts per blog."""
    return rows_per_id_stats(posts, "blog_id").toDF(
        "blogs", "mean_posts", "stddev_posts", "min_posts", "max_posts"
    )


def blog_size_histogram(posts: DataFrame) -> DataFrame:
    """Count blogs by size, with the cumulative share of blogs and of posts.

    The distinct sizes sum to at most the total of N posts, so the unpartitioned window processes
    fewer than sqrt(2N) rows.
    """
    histogram = count_rows_per_id(
        count_rows_per_id(posts, "blog_id", "blog_size"), "blog_size", "blogs"
    )
    cumulative_window = Window.orderBy("blog_size")
    full_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    sums = {
        "blog_share_upto": F.sum("blogs"),
        "post_share_upto": expr("sum(blogs * blog_size)"),
    }
    return histogram.withColumns(
        {
            name: total.over(cumulative_window) / total.over(full_window)
            for name, total in sums.items()
        }
    )


def blog_year_counts(posts: DataFrame) -> DataFrame:
    """Count posts per blog and year; posts without a parseable date have a null year."""
    return cast_posts(posts).groupBy("blog_id", "year").agg(count("*").alias("posts"))


def with_yearly_change(counts: DataFrame) -> DataFrame:
    """Add the year-over-year change to ``blog_year_counts``; a missing prior year counts as 0."""
    prev_year_window = (
        Window.partitionBy("blog_id").orderBy("year").rangeBetween(-1, -1)
    )
    change = col("posts") - zeroifnull(F.sum("posts").over(prev_year_window))
    return counts.withColumn("posts_change", when(col("year").isNotNull(), change))


def yearly_totals(counts: DataFrame) -> DataFrame:
    """Aggregate ``blog_year_counts`` by year. The mean is over the blogs that posted that year."""
    return (
        counts.groupBy("year")
        .agg(count("*").alias("blogs"), F.sum("posts").alias("posts"))
        .withColumn("mean_posts", col("posts") / col("blogs"))
    )


def yearly_means(posts: DataFrame) -> DataFrame:
    """Return the mean posts per active blog for each year, ranked newest first with nulls last."""
    rank = row_number().over(Window.orderBy(desc_nulls_last("year")))
    return (
        yearly_totals(blog_year_counts(posts))
        .select(
            "year",
            rank.alias("place"),
            col("mean_posts").alias("mean_posts_per_blog_per_year"),
        )
        .orderBy(desc_nulls_last("year"))
    )


def latest_yearly_means(posts: DataFrame, years: int = 10) -> DataFrame:
    """Return the first ``years`` rows of ``yearly_means``."""
    return yearly_means(posts).filter(col("place") <= years)


def top_blogs_by_post_count(posts: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top blogs by post count per language and year, with their share of its posts."""
    group_cols = ["lang", "year"]
    counts = (
        cast_posts(posts).groupBy(*group_cols, "blog_id").agg(count("*").alias("posts"))
    )
    totals = counts.groupBy(*group_cols).agg(F.sum("posts").alias("total"))
    top_blogs = top_n_per_group(counts, group_cols, [desc("posts"), "blog_id"], limit)
    return join_null_safe(top_blogs, totals, group_cols).select(
        *group_cols,
        "place",
        "blog_id",
        "posts",
        (col("posts") / col("total")).alias("share")
    )


def cohort_retention(posts: DataFrame) -> DataFrame:
    """Compute yearly retention for cohorts of blogs grouped by the year of their first post."""
    cohort_size = first("active_blogs").over(
        Window.partitionBy("first_year").orderBy("year")
    )
    return (
        blog_year_counts(posts)
        .filter(col("year").isNotNull())
        .withColumn("first_year", F.min("year").over(Window.partitionBy("blog_id")))
        .groupBy("first_year", "year")
        .agg(count("*").alias("active_blogs"), F.sum("posts").alias("posts"))
        .select(
            "first_year",
            "year",
            cohort_size.alias("cohort_blogs"),
            "active_blogs",
            "posts",
        )
        .withColumn("retention", col("active_blogs") / col("cohort_blogs"))
    )


def posting_gaps(posts: DataFrame) -> DataFrame:
    """Return each blog's first and last post times, and its exact median and max gap in seconds.

    A blog's timestamps are bucketed into fixed-length slices that are sorted independently. Gaps
    occur between identical timestamps, within a slice, or across slices. They are then counted by
    length. Since they sum to the blog's lifetime, even ten thousand years yield fewer than a
    million distinct lengths, which bounds the cost of the median.
    """
    timestamp_counts = (
        cast_dated_posts(posts)
        .groupBy("blog_id", "published_at")
        .agg(count("*").alias("posts"))
        .withColumn("second", epoch_seconds(col("published_at")))
        .withColumn("slice", floor(col("second") / _SECONDS_PER_SLICE))
    )
    slice_window = Window.partitionBy("blog_id", "slice").orderBy("second")
    gaps = timestamp_counts.withColumns(
        {
            "gap": col("second") - lag("second").over(slice_window),
            "ends_slice": lead("second").over(slice_window).isNull(),
        }
    )
    # Keep each slice's first and last timestamp as separate rows; aggregate the rest by gap length.
    is_boundary = col("gap").isNull() | col("ends_slice")
    gap_counts = gaps.groupBy(
        "blog_id", when(is_boundary, col("second")).alias("edge"), "gap"
    ).agg(
        count("*").alias("times"),
        F.sum("posts").alias("posts"),
        F.min("published_at").alias("first_at"),
        F.max("published_at").alias("last_at"),
    )
    prev_boundary = lag("edge").over(Window.partitionBy("blog_id").orderBy("edge"))
    distinct_timestamp_gaps = struct(
        coalesce("gap", col("edge") - prev_boundary).alias("gap"),
        col("times").alias("posts"),
    )
    duplicate_timestamp_gaps = struct(
        when(col("posts") > col("times"), 0).cast("long").alias("gap"),
        (col("posts") - col("times")).alias("posts"),
    )
    return (
        gap_counts.withColumn(
            "pauses", array(distinct_timestamp_gaps, duplicate_timestamp_gaps)
        )
        .select("blog_id", "first_at", "last_at", inline("pauses"))
        .groupBy("blog_id")
        .agg(
            F.sum("posts").alias("posts"),
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            percentile("gap", 0.5, col("posts")).alias("median_gap"),
            F.max("gap").alias("max_gap"),
        )
    )
