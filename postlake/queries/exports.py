"""Queries that profile the exports: data quality, duplicate keys, raw fields and changes."""

from pyspark.sql import DataFrame, SparkSession

from postlake.operators import cleaning, feed, quality, raw_lines
from postlake.queries import sql
from postlake.schema import EXPORTED_POST_SCHEMA, FLAT_POST_SCHEMA, POST_KEY
from postlake.sources.datasets import read_dataset


def posts_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each post's timestamp and comment count; invalid values become null."""
    posts = cleaning.cast_posts(read_dataset(spark, data_dir, "posts"))
    return posts.select(*POST_KEY, "published_at", "post_day", "year", "comment_count")


POSTS_TYPED_SQL = f"""
SELECT blog_id, post_id, published_at, post_day, "year", comment_count FROM {sql.typed()}
"""


def posts_flat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten posts to scalar columns, with ID arrays as comma-separated strings."""
    return cleaning.flatten_posts(read_dataset(spark, data_dir, "posts")).select(
        *FLAT_POST_SCHEMA.names
    )


POSTS_FLAT_SQL = f"SELECT {', '.join(FLAT_POST_SCHEMA.names)} FROM {sql.flattened()}"


def post_value_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows with missing, invalid or inconsistent values."""
    return quality.audit_values(read_dataset(spark, data_dir, "posts"))


POST_VALUE_AUDIT_SQL = f"""
SELECT check_name, failed, checked FROM (
    UNPIVOT (
        SELECT count(*) AS checked,
               count(*) FILTER (copies > 1) AS repeated_key,
               count(*) FILTER (lang IS NULL) AS no_lang,
               count(*) FILTER (author_id IS NULL) AS no_author,
               count(*) FILTER (published_at IS NULL) AS bad_date,
               count(*) FILTER (comment_count IS NULL) AS bad_comment_count,
               count(*) FILTER (like_count IS DISTINCT FROM coalesce(len(liker_ids), 0))
                   AS like_count_differs,
               count(*) FILTER (list_count(liker_ids) < len(liker_ids)) AS null_liker,
               count(*) FILTER (list_unique(liker_ids) < list_count(liker_ids)) AS repeated_liker
        FROM (SELECT *, count(*) OVER (PARTITION BY blog_id, post_id) AS copies FROM {sql.typed()}))
    ON COLUMNS(* EXCLUDE (checked)) INTO NAME check_name VALUE failed)
"""


def duplicate_post_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate post keys in the feed, with the number of distinct versions of each."""
    return quality.find_duplicate_keys(read_dataset(spark, data_dir, "post_feed"))


DUPLICATE_POST_KEYS_SQL = f"""
SELECT blog_id, post_id, count(*) AS n_rows, count(DISTINCT ({sql.POST_FIELDS})) AS versions,
       min(batch_no) AS first_batch, max(batch_no) AS last_batch
FROM post_feed GROUP BY blog_id, post_id HAVING n_rows > 1
"""


def post_feed_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview how merging the feed would change each delivered post and its likers."""
    return feed.preview_changes(
        read_dataset(spark, data_dir, "posts"),
        read_dataset(spark, data_dir, "post_feed"),
    )


_POST_UNCHANGED = " AND ".join(
    f"was.{name} IS NOT DISTINCT FROM now.{name}" for name in EXPORTED_POST_SCHEMA.names
)
POST_FEED_CHANGES_SQL = f"""
SELECT blog_id, post_id, feed_id, status,
       (list_unique(old_likers || new_likers) - list_unique(old_likers))::BIGINT AS likers_gained,
       (list_unique(old_likers || new_likers) - list_unique(new_likers))::BIGINT AS likers_lost
FROM (
    SELECT now.blog_id, now.post_id, now.feed_id, coalesce(now.liker_ids, []) AS new_likers,
           flatten(list(coalesce(was.liker_ids, []))) AS old_likers,
           CASE WHEN count(was.post_id) = 0 THEN 'new'
                WHEN bool_or({_POST_UNCHANGED}) THEN 'unchanged' ELSE 'changed' END AS status
    FROM {sql.LATEST_FEED_RECORDS} now
    LEFT JOIN posts was ON was.blog_id = now.blog_id AND was.post_id = now.post_id
    GROUP BY 1, 2, 3, 4)
"""


def json_field_kinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences of each JSON type per raw file and field."""
    return raw_lines.count_field_kinds(read_dataset(spark, data_dir, "post_lines"))


JSON_FIELD_KINDS_SQL = r"""
SELECT file_name, field, kind, count(*) AS n_lines, min(line_id) AS first_line_id
FROM (
    SELECT file_name, line_id, "key" AS field,
           CASE "type" WHEN 'NULL' THEN 'null' WHEN 'BOOLEAN' THEN 'boolean'
                       WHEN 'VARCHAR' THEN 'string' WHEN 'ARRAY' THEN 'list'
                       WHEN 'OBJECT' THEN 'object' ELSE 'number' END AS kind
    FROM post_lines, json_each(if(json_valid(line) AND regexp_matches(line, '^\s*\{'), line, '{}'))
    QUALIFY row_number() OVER (PARTITION BY line_id, "key" ORDER BY id DESC) = 1)
GROUP BY ALL
"""
