"""Post, like and comment metrics by language and over time."""

from datetime import date, datetime, time

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    greatest,
    lit,
    stack,
    try_divide,
    unix_date,
    when,
    zeroifnull,
)

from postlake.operators.cleaning import cast_dated_posts, cast_posts
from postlake.operators.grouping import aggregate_with_subtotals
from postlake.operators.joins import join_lookup

_METRICS = ("posts", "likes", "comments")


def filter_by_period(
    posts: DataFrame,
    start: date | datetime,
    end: date | datetime,
    lang: str | None = None,
) -> DataFrame:
    """Return typed posts between ``start`` and ``end`` inclusive, optionally for one language.

    A date bound covers the whole day; a datetime bound is interpreted as GMT.

    Valid timestamp strings sort chronologically, so the filter compares the raw strings. The
    predicate is pushed down to the scan, and only matching timestamps are parsed.
    """
    start_str, end_str = (
        str(
            bound
            if isinstance(bound, datetime)
            else datetime.combine(bound, time_of_day)
        )
        for bound, time_of_day in ((start, time.min), (end, time.max))
    )
    if lang is not None:
        posts = posts.filter(col("lang") == lang)
    return cast_dated_posts(posts.filter(col("date_gmt").between(start_str, end_str)))


def posts_per_language(
    posts: DataFrame, start: date | datetime, end: date | datetime
) -> DataFrame:
    """Count posts per language within a period."""
    return (
        filter_by_period(posts, start, end)
        .groupBy("lang")
        .agg(count("*").alias("posts"))
    )


def total_comments(
    posts: DataFrame, start: date | datetime, end: date | datetime, lang: str
) -> DataFrame:
    """Sum comment counts for one language and period; null if there are no values to sum."""
    return filter_by_period(posts, start, end, lang).agg(
        F.sum("comment_count").alias("comments")
    )


def likes_per_comment(posts: DataFrame) -> DataFrame:
    """Return total likes, total comments and their ratio, which is null when undefined."""
    return _with_ratio(cast_posts(posts).agg(*_totals()).drop("posts"))


def totals_by_language_and_year(posts: DataFrame) -> DataFrame:
    """Aggregate posts, blogs, likes and comments by language and year, by each alone, and overall.

    ``level`` distinguishes subtotals from groups with a null language or year. Rows are
    pre-aggregated per blog, so only those partial sums are expanded across the four levels.
    """
    per_blog = cast_posts(posts).groupBy("lang", "year", "blog_id").agg(*_totals())
    aggs = [
        zeroifnull(F.sum("posts")).alias("posts"),
        count_distinct("blog_id").alias("blogs"),
        F.sum("likes").alias("likes"),
        F.sum("comments").alias("comments"),
    ]
    return _with_ratio(
        aggregate_with_subtotals(per_blog, [["lang", "year"], ["lang"], ["year"]], aggs)
    )


def daily_trend(posts: DataFrame, days: int = 28) -> DataFrame:
    """Count posts per language and day, with a trailing mean and a running total.

    The mean is over calendar days, so days without posts count as zero.
    """
    window = Window.partitionBy("lang").orderBy(unix_date("post_day"))
    return (
        cast_dated_posts(posts)
        .groupBy("lang", "post_day")
        .agg(count("*").alias("posts"))
        .withColumns(
            {
                f"mean_{days}d": F.sum("posts").over(window.rangeBetween(1 - days, 0))
                / days,
                "posts_so_far": F.sum("posts").over(window),
            }
        )
    )


def aggregate_range_requests(posts: DataFrame, requests: DataFrame) -> DataFrame:
    """Aggregate posts, likes and comments for each ``(request_id, lang, date_from, date_to)``.

    Both dates are inclusive. A null date is unbounded, and a null language matches all languages.

    To avoid a range join, posts are aggregated into daily running totals. Each result is the
    running total on the end date minus the running total on the day before the start date.
    """
    join_key = ["any_lang", "lang", "day"]
    start = coalesce(unix_date("date_from").cast("long"), lit(-(2**31)))
    end = coalesce(unix_date("date_to").cast("long"), lit(2**31))
    # For a reversed range, both endpoints are clamped to the same day and cancel out.
    endpoints = requests.select(
        "request_id",
        col("lang").isNull().alias("any_lang"),
        coalesce("lang", lit("")).alias("lang"),
        stack(lit(2), start - 1, lit(-1), greatest(end, start - 1), lit(1)).alias(
            "day", "sign"
        ),
    )
    daily_totals = (
        cast_dated_posts(posts)
        .groupBy("lang", unix_date("post_day").alias("day"))
        .agg(*_totals())
        .withColumn("any_lang", explode(lit([True, False])))
        .withColumn("lang", when(col("any_lang"), "").otherwise(col("lang")))
        .filter(col("lang").isNotNull())
    )
    window = Window.partitionBy("any_lang", "lang").orderBy("day")
    running_totals = (
        daily_totals.unionByName(endpoints.select(*join_key), allowMissingColumns=True)
        .groupBy(*join_key)
        .agg(*(zeroifnull(F.sum(name)).alias(name) for name in _METRICS))
        .withColumns({name: F.sum(name).over(window) for name in _METRICS})
    )
    return (
        join_lookup(endpoints, running_totals, join_key)
        .groupBy("request_id")
        .agg(*(F.sum(col("sign") * col(name)).alias(name) for name in _METRICS))
    )


def _totals() -> list[Column]:
    return [
        count("*").alias("posts"),
        F.sum("like_count").alias("likes"),
        F.sum("comment_count").alias("comments"),
    ]


def _with_ratio(totals: DataFrame) -> DataFrame:
    return totals.withColumn("ratio", try_divide("likes", "comments"))
