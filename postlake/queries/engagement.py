"""Queries on posts, likes and comments by language and period."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from postlake.operators import engagement
from postlake.queries import sql
from postlake.schema import POST_KEY
from postlake.sources.datasets import read_dataset


def posts_between(spark: SparkSession, data_dir: str) -> DataFrame:
    """List posts and their timestamps from 15 December 2011 to 31 January 2012, inclusive."""
    posts = read_dataset(spark, data_dir, "posts")
    posts_in_period = engagement.filter_by_period(
        posts, date(2011, 12, 15), date(2012, 1, 31)
    )
    return posts_in_period.select(*POST_KEY, "lang", "published_at")


POSTS_BETWEEN_SQL = f"""
SELECT blog_id, post_id, lang, published_at FROM {sql.typed()}
WHERE published_at >= '2011-12-15' AND published_at < '2012-02-01'
"""


def posts_by_lang_in_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count posts published in 2010 by language."""
    posts = read_dataset(spark, data_dir, "posts")
    return engagement.posts_per_language(posts, date(2010, 1, 1), date(2010, 12, 31))


POSTS_BY_LANG_IN_RANGE_SQL = f"""
SELECT lang, count(*) AS posts FROM {sql.typed()}
WHERE published_at BETWEEN '2010-01-01 00:00:00' AND '2010-12-31 23:59:59' GROUP BY lang
"""


def comments_lang_day_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the comments on English posts from January 2012, including all of 31 January."""
    posts = read_dataset(spark, data_dir, "posts")
    return engagement.total_comments(posts, date(2012, 1, 1), date(2012, 1, 31), "en")


COMMENTS_LANG_DAY_RANGE_SQL = f"""
SELECT sum(comment_count)::BIGINT AS "comments" FROM {sql.typed()}
WHERE lang = 'en' AND post_day BETWEEN '2012-01-01' AND '2012-01-31'
"""


def comments_lang_ts_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the comments on English posts from 2012-01-01 00:00 to 2012-01-31 00:00, inclusive."""
    posts = read_dataset(spark, data_dir, "posts")
    return engagement.total_comments(
        posts, datetime(2012, 1, 1), datetime(2012, 1, 31), "en"
    )


COMMENTS_LANG_TS_RANGE_SQL = f"""
SELECT sum(comment_count)::BIGINT AS "comments" FROM {sql.typed()}
WHERE lang = 'en' AND published_at BETWEEN '2012-01-01 00:00:00' AND '2012-01-31 00:00:00'
"""


def like_comment_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ratio of likes to comments across the whole export."""
    return engagement.likes_per_comment(read_dataset(spark, data_dir, "posts"))


_TOTALS = """
    sum(like_count)::BIGINT AS likes, sum(comment_count)::BIGINT AS "comments",
    sum(like_count) / nullif(sum(comment_count), 0) AS ratio
"""
LIKE_COMMENT_RATIO_SQL = f"SELECT {_TOTALS} FROM {sql.typed()}"


def engagement_by_lang_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate posts, blogs, likes and comments by language and year, with all subtotals."""
    return engagement.totals_by_language_and_year(
        read_dataset(spark, data_dir, "posts")
    )


ENGAGEMENT_BY_LANG_YEAR_SQL = f"""
SELECT ['lang_year', 'lang', 'year', 'all'][grouping(lang, "year") + 1] AS "level", lang, "year",
       count(*) AS posts, count(DISTINCT blog_id) AS blogs, {_TOTALS}
FROM {sql.typed()} GROUP BY CUBE (lang, "year")
"""


def daily_posts_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily posts per language, with a 28-day moving average and a running total."""
    return engagement.daily_trend(read_dataset(spark, data_dir, "posts"), days=28)


DAILY_POSTS_TREND_SQL = f"""
SELECT *, sum(posts) OVER (by_day RANGE INTERVAL 27 DAYS PRECEDING) / 28 AS mean_28d,
       (sum(posts) OVER by_day)::BIGINT AS posts_so_far
FROM (SELECT lang, post_day, count(*) AS posts FROM {sql.typed()}
      WHERE post_day IS NOT NULL GROUP BY ALL)
WINDOW by_day AS (PARTITION BY lang ORDER BY post_day)
"""


def range_request_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return post, like and comment totals for each requested language and date range."""
    return engagement.aggregate_range_requests(
        read_dataset(spark, data_dir, "posts"),
        read_dataset(spark, data_dir, "range_requests"),
    )


RANGE_REQUEST_TOTALS_SQL = f"""
SELECT request_id, count(post_day) AS posts, coalesce(sum(like_count), 0)::BIGINT AS likes,
       coalesce(sum(comment_count), 0)::BIGINT AS "comments"
FROM range_requests asked LEFT JOIN {sql.typed()} post
  ON (asked.lang IS NULL OR asked.lang = post.lang)
 AND post_day BETWEEN coalesce(date_from, post_day) AND coalesce(date_to, post_day)
GROUP BY request_id
"""
