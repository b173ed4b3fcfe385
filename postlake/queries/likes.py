"""Queries on post likes and likers."""

from pyspark.sql import DataFrame, SparkSession

from postlake.operators import likes
from postlake.queries import sql
from postlake.schema import POST_KEY
from postlake.sources.datasets import read_dataset

_LIKER_IS_AUTHOR = f"coalesce(liker_id IN {sql.AUTHORS}, false)"


def non_author_like_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of likes from users who have never authored a post."""
    return likes.compute_non_author_share(read_dataset(spark, data_dir, "posts"))


NON_AUTHOR_LIKE_RATIO_SQL = f"""
SELECT count(*) AS likes, count(*) FILTER (NOT {_LIKER_IS_AUTHOR}) AS non_author_likes,
       non_author_likes / nullif(likes, 0) AS ratio,
       (20000 * non_author_likes + likes) // nullif(2 * likes, 0) / 100 AS pct
FROM {sql.likes()}
"""


def posts_with_likers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return posts whose ``liker_ids`` is not null."""
    liked_df = likes.liked_posts(read_dataset(spark, data_dir, "posts"))
    return liked_df.select(*POST_KEY, "liker_ids", "like_count")


POSTS_WITH_LIKERS_SQL = """
SELECT blog_id, post_id, liker_ids, like_count FROM posts WHERE liker_ids IS NOT NULL
"""


def likes_exploded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per like, flagging whether the liker is an author."""
    return likes.likes_with_authorship(read_dataset(spark, data_dir, "posts"))


LIKES_EXPLODED_SQL = f"""
SELECT *, {_LIKER_IS_AUTHOR} AS liker_is_author
FROM (SELECT blog_id, post_id, author_id, generate_subscripts(liker_ids, 1)::INTEGER AS place,
             unnest(liker_ids) AS liker_id
      FROM posts)
"""


def non_author_likes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per like from users who have never authored a post."""
    return likes.likes_by_non_authors(read_dataset(spark, data_dir, "posts"))


NON_AUTHOR_LIKES_SQL = f"""
SELECT * EXCLUDE (liker_is_author) FROM ({LIKES_EXPLODED_SQL}) WHERE NOT liker_is_author
"""


def non_author_likers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the likes, distinct posts liked and distinct blogs liked per non-author liker."""
    return likes.find_non_author_likers(read_dataset(spark, data_dir, "posts"))


NON_AUTHOR_LIKERS_SQL = f"""
SELECT liker_id, count(*) AS likes, count(DISTINCT (blog_id, post_id)) AS posts_liked,
       count(DISTINCT blog_id) AS blogs_liked
FROM ({NON_AUTHOR_LIKES_SQL}) WHERE liker_id IS NOT NULL GROUP BY liker_id
"""


def like_sources_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count likes by year and source: self, same-blog author, other author or non-author."""
    return likes.count_likes_by_source(read_dataset(spark, data_dir, "posts"))


LIKE_SOURCES_BY_YEAR_SQL = f"""
SELECT "year", source, count(*) AS likes, likes / sum(likes) OVER (PARTITION BY "year") AS "share"
FROM (
    SELECT "year", CASE
        WHEN liker_id = author_id THEN 'self'
        WHEN EXISTS (FROM posts WHERE blog_id = liked.blog_id AND author_id = liker_id)
            THEN 'same_blog'
        WHEN {_LIKER_IS_AUTHOR} THEN 'other_author'
        ELSE 'non_author' END AS source
    FROM {sql.likes(sql.typed())} liked)
GROUP BY "year", source
"""


def mutual_author_likes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of authors who have liked each other's posts."""
    return likes.find_mutual_likes(read_dataset(spark, data_dir, "posts"))


MUTUAL_AUTHOR_LIKES_SQL = f"""
WITH given AS (SELECT liker_id, author_id, count(*) AS n FROM {sql.likes()} GROUP BY ALL)
SELECT forth.liker_id AS author_a, forth.author_id AS author_b,
       forth.n AS likes_a_to_b, back.n AS likes_b_to_a
FROM given forth JOIN given back
  ON back.liker_id = forth.author_id AND back.author_id = forth.liker_id
WHERE forth.liker_id < forth.author_id
"""


def top_liked_posts_per_blog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most-liked posts per blog."""
    return likes.rank_posts_by_likes(read_dataset(spark, data_dir, "posts"), limit=3)


TOP_LIKED_POSTS_PER_BLOG_SQL = """
SELECT blog_id, (row_number() OVER (blog ORDER BY likes DESC, post_id))::INTEGER AS place,
       post_id, likes, likes / sum(likes) OVER blog AS "share"
FROM (SELECT blog_id, post_id, len(liker_ids) AS likes FROM posts WHERE likes > 0)
WINDOW blog AS (PARTITION BY blog_id)
QUALIFY place <= 3
"""
