"""Queries that run the table jobs against a temporary table and return what they store."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from postlake.operators.cleaning import flatten_posts
from postlake.operators.feed import split_into_runs
from postlake.plans import analysis, loading, merging, reconciliation, table_queries
from postlake.plans.erasure import erase_users
from postlake.plans.publishing import publish, read_published_posts
from postlake.plans.year_counts import BlogYearCounts
from postlake.queries import engagement, reports, sql
from postlake.schema import FLAT_POST_SCHEMA, POST_KEY
from postlake.scratch import ScratchDirectory
from postlake.sources.datasets import create_literal_df, read_dataset
from postlake.sources.post_table import PostTable


def post_table_sample_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write partition directories, register a table over them, and run the sample SQL queries."""
    table = PostTable.temporary(spark)
    table.write_folders(flatten_posts(read_dataset(spark, data_dir, "posts")))
    return table_queries.run_sample_queries(table.declare())


POST_TABLE_SAMPLE_QUERIES_SQL = f"""
SELECT 'posts_2010' AS query_name, lang, posts::DOUBLE AS "value"
FROM ({engagement.POSTS_BY_LANG_IN_RANGE_SQL})
UNION ALL
SELECT 'comments_en_2012_01', 'en', "comments" FROM ({engagement.COMMENTS_LANG_DAY_RANGE_SQL})
UNION ALL
SELECT 'likes_per_comment', NULL, ratio FROM ({engagement.LIKE_COMMENT_RATIO_SQL})
"""


def post_table_range_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the posts, then read 2011-12-15 to 2012-01-31, which spans two year partitions."""
    table = _create_loaded_table(spark, data_dir)
    posts = table.read_days(date(2011, 12, 15), date(2012, 1, 31))
    return posts.select(
        *POST_KEY, "lang", "year", "date_gmt", "url", "title", "like_count"
    )


POST_TABLE_RANGE_READ_SQL = f"""
SELECT blog_id, post_id, lang, "year", date_gmt, url, title, like_count
FROM {sql.flattened()} WHERE date_gmt BETWEEN '2011-12-15' AND '2012-01-31'
"""


def post_table_json_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the posts, export the table as gzipped JSON Lines, and return the exported rows."""
    table = _create_loaded_table(spark, data_dir)
    return loading.export_table(
        table, f"{ScratchDirectory(spark, 'export').path}/posts"
    )


POST_TABLE_JSON_EXPORT_SQL = f"""
SELECT {sql.POST_FIELDS} FROM (
    SELECT * REPLACE (post_day::VARCHAR AS date_gmt,
                      [id FOR id IN liker_ids IF id IS NOT NULL] AS liker_ids,
                      [id FOR id IN commenter_ids IF id IS NOT NULL] AS commenter_ids)
    FROM {sql.typed()})
"""


def post_batch_gated_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feed batch by batch and report which batches were rejected for duplicate keys."""
    feed = read_dataset(spark, data_dir, "post_feed")
    rejected_keys_path = f"{ScratchDirectory(spark, 'refusals').path}/keys"
    return loading.load_batches(feed, PostTable.temporary(spark), rejected_keys_path)


POST_BATCH_GATED_LOAD_SQL = """
SELECT *, if(duplicate_keys = 0, 'loaded', 'refused') AS status,
       (sum(if(duplicate_keys = 0, n_rows, 0)) OVER (ORDER BY batch_no))::BIGINT AS table_rows
FROM (
    SELECT batch_no, sum(copies)::BIGINT AS n_rows, count(*) FILTER (copies > 1) AS duplicate_keys
    FROM (SELECT batch_no, count(*) AS copies FROM post_feed GROUP BY batch_no, blog_id, post_id)
    GROUP BY batch_no)
"""


def raw_export_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a raw export's valid lines, quarantine the rest, and return each line's outcome."""
    lines = read_dataset(spark, data_dir, "post_lines")
    quarantine_path = f"{ScratchDirectory(spark, 'quarantine').path}/lines"
    return loading.load_raw_lines(lines, PostTable.temporary(spark), quarantine_path)


_CLASSIFIED_LINES = f"""(
    SELECT *, coalesce(fault, if(
        line_id = min(line_id) OVER (PARTITION BY fault, blog_id, post_id), 'loaded', 'duplicate'
    )) AS outcome
    FROM (
        SELECT *, CASE WHEN blank THEN 'blank' WHEN doc IS NULL THEN 'malformed'
                       WHEN mistyped THEN 'mistyped'
                       WHEN blog_id IS NULL OR post_id IS NULL THEN 'no_key' END AS fault
        FROM {sql.parsed_lines()})
)"""
RAW_EXPORT_LOAD_SQL = f"""
WITH judged AS {sql.typed(_CLASSIFIED_LINES)}
SELECT line_id, outcome, blog_id, post_id, lang, "year", comment_count
FROM judged WHERE outcome = 'loaded'
UNION ALL BY NAME
SELECT line_id, outcome FROM judged WHERE outcome <> 'loaded'
"""


def post_table_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the posts, upsert the feed in two runs, and return the resulting table."""
    return (
        _create_merged_table(spark, data_dir, runs=2)
        .read()
        .select(*FLAT_POST_SCHEMA.names, "feed_id")
    )


POST_TABLE_UPSERT_SQL = f"""
SELECT {", ".join(FLAT_POST_SCHEMA.names)}, feed_id FROM {sql.flattened(sql.CURRENT_POSTS)}
"""


def post_table_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the loaded posts, merge the feed, republish, and return the published rows."""
    table = _create_loaded_table(spark, data_dir)
    scratch = ScratchDirectory(spark, "publication")
    scratch.remove(publish(table, scratch.path))
    merging.merge_deliveries(read_dataset(spark, data_dir, "post_feed"), table)
    scratch.remove(publish(table, scratch.path))
    return read_published_posts(spark, scratch.path)


POST_TABLE_PUBLISH_SQL = f"""
SELECT {", ".join(FLAT_POST_SCHEMA.names)} FROM {sql.flattened(sql.CURRENT_POSTS)}
"""

_ERASED_USER_IDS = (58, 101, 105)


def post_table_erase_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the posts, permanently erase three users' data, and return the remaining rows."""
    scratch = ScratchDirectory(spark, "table")
    table = _create_loaded_table(spark, data_dir, scratch)
    users = create_literal_df(
        spark, [(user_id,) for user_id in _ERASED_USER_IDS], "user_id bigint"
    )
    scratch.remove(erase_users(table, users))
    return table.read().select(*FLAT_POST_SCHEMA.names)


_POSTS_AFTER_ERASURE = f"""(
    SELECT * REPLACE ([id FOR id IN liker_ids IF id NOT IN {_ERASED_USER_IDS}] AS liker_ids,
                      [id FOR id IN commenter_ids IF id NOT IN {_ERASED_USER_IDS}] AS commenter_ids)
    FROM posts WHERE author_id IS NULL OR author_id NOT IN {_ERASED_USER_IDS}
)"""
POST_TABLE_ERASE_USERS_SQL = f"""
SELECT {", ".join(FLAT_POST_SCHEMA.names)} FROM {sql.flattened(_POSTS_AFTER_ERASURE)}
"""


def post_table_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the posts, merge the feed, and return the differences between table and export."""
    posts = read_dataset(spark, data_dir, "posts")
    return reconciliation.diff_posts(posts, _create_merged_table(spark, data_dir))


def _rows_by_partition_and_key(source: str) -> str:
    return f"""(
    SELECT lang, "year", blog_id, post_id, list_sort(list(({", ".join(FLAT_POST_SCHEMA.names)}))) AS held
    FROM {sql.flattened(source)} GROUP BY ALL
)"""


POST_TABLE_RECONCILIATION_SQL = f"""
SELECT lang, "year", blog_id, post_id, if(count(*) = 1, min(if_alone), 'changed') AS difference
FROM (SELECT *, 'missing' AS if_alone FROM {_rows_by_partition_and_key("posts")}
      UNION ALL SELECT *, 'extra' FROM {_rows_by_partition_and_key(sql.CURRENT_POSTS)})
GROUP BY lang, "year", blog_id, post_id HAVING count(DISTINCT held) = count(*)
"""


def post_table_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the posts, merge the feed, and return summary metrics for the resulting table."""
    return analysis.report_on_table(
        _create_merged_table(spark, data_dir),
        f"{ScratchDirectory(spark, 'report').path}/report.md",
    )


POST_TABLE_REPORT_SQL = f"""
WITH stored AS (
    SELECT * REPLACE ([id FOR id IN liker_ids IF id IS NOT NULL] AS liker_ids)
    FROM {sql.CURRENT_POSTS})
SELECT section, "label", "value"
FROM (WITH posts AS (FROM stored) FROM ({reports.POST_REPORT_SQL}))
"""


def blog_year_counts_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build post counts per blog and year, refresh them from the feed, and return yearly means."""
    counts = BlogYearCounts(
        read_dataset(spark, data_dir, "posts"), ScratchDirectory(spark, "counts").path
    )
    counts.build()
    counts.refresh(read_dataset(spark, data_dir, "post_feed"))
    return counts.per_year()


BLOG_YEAR_COUNTS_REFRESH_SQL = f"""
SELECT "year", count(DISTINCT blog_id) AS blogs, count(*) AS posts, count(*) / blogs AS mean_posts
FROM {sql.typed(sql.CURRENT_POSTS)} GROUP BY "year"
"""


def _create_loaded_table(
    spark: SparkSession, data_dir: str, scratch: ScratchDirectory | None = None
) -> PostTable:
    table = PostTable.temporary(spark, scratch)
    loading.append_all_posts(read_dataset(spark, data_dir, "posts"), table)
    return table


def _create_merged_table(
    spark: SparkSession, data_dir: str, runs: int = 1
) -> PostTable:
    table = _create_loaded_table(spark, data_dir)
    for feed_records in split_into_runs(
        read_dataset(spark, data_dir, "post_feed"), runs
    ):
        merging.merge_deliveries(feed_records, table)
    return table
