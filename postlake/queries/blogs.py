"""Queries on blog posting activity."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from postlake.operators import blogs
from postlake.queries import sql
from postlake.sources.datasets import read_dataset

_DESCRIBED_IDS = ("blog_id", "author_id", "lang")
_BLOG_YEARS = (
    f'(SELECT blog_id, "year", count(*) AS posts FROM {sql.typed()} GROUP BY ALL)'
)


def post_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in the export."""
    return read_dataset(spark, data_dir, "posts").agg(count("*").alias("posts"))


POST_COUNT_SQL = "SELECT count(*) AS posts FROM posts"


def posts_per_blog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count posts per blog."""
    return blogs.count_rows_per_id(
        read_dataset(spark, data_dir, "posts"), "blog_id", "posts"
    )


POSTS_PER_BLOG_SQL = "SELECT blog_id, count(*) AS posts FROM posts GROUP BY blog_id"


def posts_per_blog_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize posts per blog in one row: blog count, mean, standard deviation, min and max."""
    return blogs.blog_size_stats(read_dataset(spark, data_dir, "posts"))


POSTS_PER_BLOG_STATS_SQL = f"""
SELECT count(*) AS blogs, avg(posts) AS mean_posts, stddev_samp(posts) AS stddev_posts,
       min(posts) AS min_posts, max(posts) AS max_posts
FROM ({POSTS_PER_BLOG_SQL})
"""


def rows_per_id_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Describe in five lines each how the rows spread over blogs, authors and language codes."""
    posts = read_dataset(spark, data_dir, "posts")
    summaries = (
        blogs.describe_rows_per_id(posts, name).select(
            lit(name).alias("id_column"), "*"
        )
        for name in _DESCRIBED_IDS
    )
    return reduce(DataFrame.unionByName, summaries)


ROWS_PER_ID_DESCRIBE_SQL = " UNION ALL ".join(f"""
    SELECT '{name}' AS id_column, unnest([1, 2, 3, 4, 5]) AS place,
           unnest(['count', 'mean', 'stddev', 'min', 'max']) AS summary,
           unnest([count(*), avg(n), stddev_samp(n), min(n), max(n)]) AS "value"
    FROM (SELECT count(*) AS n FROM posts GROUP BY {name})
    """ for name in _DESCRIBED_IDS)


def posts_per_blog_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of posts per blog, with cumulative shares of blogs and posts."""
    return blogs.blog_size_histogram(read_dataset(spark, data_dir, "posts"))


POSTS_PER_BLOG_HISTOGRAM_SQL = f"""
SELECT *, sum(blogs) OVER so_far / sum(blogs) OVER () AS blog_share_upto,
       sum(blogs * blog_size) OVER so_far / sum(blogs * blog_size) OVER () AS post_share_upto
FROM (SELECT posts AS blog_size, count(*) AS blogs FROM ({POSTS_PER_BLOG_SQL}) GROUP BY ALL)
WINDOW so_far AS (ORDER BY blog_size)
"""


def posts_per_blog_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count posts per blog and year, with the year-over-year change."""
    return blogs.with_yearly_change(
        blogs.blog_year_counts(read_dataset(spark, data_dir, "posts"))
    )


POSTS_PER_BLOG_YEAR_SQL = f"""
SELECT now.*, if(now.year IS NULL, NULL, now.posts - coalesce(earlier.posts, 0)) AS posts_change
FROM {_BLOG_YEARS} now
LEFT JOIN {_BLOG_YEARS} earlier ON earlier.blog_id = now.blog_id AND earlier.year = now.year - 1
"""


def mean_posts_per_blog_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean posts per active blog for each year, latest year first."""
    return blogs.yearly_means(read_dataset(spark, data_dir, "posts"))


MEAN_POSTS_PER_BLOG_PER_YEAR_SQL = f"""
SELECT "year", (row_number() OVER (ORDER BY "year" DESC NULLS LAST))::INTEGER AS place,
       avg(posts) AS mean_posts_per_blog_per_year
FROM {_BLOG_YEARS} GROUP BY "year"
"""


def mean_posts_last_10_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean posts per active blog for the latest ten years, as shown in the report."""
    return blogs.latest_yearly_means(read_dataset(spark, data_dir, "posts"), years=10)


MEAN_POSTS_LAST_10_YEARS_SQL = (
    f"FROM ({MEAN_POSTS_PER_BLOG_PER_YEAR_SQL}) WHERE place <= 10"
)


def top_blogs_per_lang_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten blogs by post count for each language and year."""
    return blogs.top_blogs_by_post_count(
        read_dataset(spark, data_dir, "posts"), limit=10
    )


TOP_BLOGS_PER_LANG_YEAR_SQL = f"""
SELECT lang, "year", (row_number() OVER (peers ORDER BY posts DESC, blog_id))::INTEGER AS place,
       blog_id, posts, posts / sum(posts) OVER peers AS "share"
FROM (SELECT lang, "year", blog_id, count(*) AS posts FROM {sql.typed()} GROUP BY ALL)
WINDOW peers AS (PARTITION BY lang, "year")
QUALIFY place <= 10
"""


def blog_posting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each blog's first and last post times and its median and max gap between posts."""
    return blogs.posting_gaps(read_dataset(spark, data_dir, "posts"))


BLOG_POSTING_GAPS_SQL = f"""
SELECT blog_id, count(*) AS posts, min(published_at) AS first_at, max(published_at) AS last_at,
       median(gap) AS median_gap, max(gap) AS max_gap
FROM (
    SELECT *, date_diff('second', lag(published_at) OVER in_order, published_at) AS gap
    FROM {sql.typed()} WHERE published_at IS NOT NULL
    WINDOW in_order AS (PARTITION BY blog_id ORDER BY published_at))
GROUP BY blog_id
"""


def blog_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly blog retention, with cohorts defined by the year of the first post."""
    return blogs.cohort_retention(read_dataset(spark, data_dir, "posts"))


BLOG_COHORT_RETENTION_SQL = f"""
WITH years AS (FROM {_BLOG_YEARS} WHERE "year" IS NOT NULL),
     starts AS (SELECT blog_id, min("year") AS first_year FROM years GROUP BY ALL),
     cohorts AS (SELECT first_year, count(*) AS cohort_blogs FROM starts GROUP BY ALL)
SELECT first_year, "year", cohort_blogs, count(*) AS active_blogs, sum(posts)::BIGINT AS posts,
       count(*) / cohort_blogs AS retention
FROM years JOIN starts USING (blog_id) JOIN cohorts USING (first_year)
GROUP BY first_year, "year", cohort_blogs
"""
