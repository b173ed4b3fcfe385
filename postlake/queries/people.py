"""Queries on authors and audiences."""

from pyspark.sql import DataFrame, SparkSession

from postlake.operators import people
from postlake.queries import sql
from postlake.sources.datasets import read_dataset


def distinct_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each author's latest name and login, with post and blog counts."""
    return people.build_author_directory(read_dataset(spark, data_dir, "posts"))


DISTINCT_AUTHORS_SQL = f"""
SELECT author_id, author, author_login, count(*) OVER own AS posts,
       count(DISTINCT blog_id) OVER own AS blogs
FROM {sql.typed()} WHERE author_id IS NOT NULL
WINDOW own AS (PARTITION BY author_id)
QUALIFY row_number() OVER (own ORDER BY published_at DESC NULLS LAST, blog_id DESC, post_id DESC,
                           author DESC NULLS LAST, author_login DESC NULLS LAST) = 1
"""


def user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count posts written, likes given, posts commented on and likes received per user."""
    return people.build_user_profiles(read_dataset(spark, data_dir, "posts"))


USER_ACTIVITY_SQL = """
WITH wrote AS (
    SELECT author_id AS user_id, count(*) AS n, sum(len(liker_ids)) AS received
    FROM posts GROUP BY ALL
), liked AS (
    SELECT user_id, count(*) AS n FROM (SELECT unnest(liker_ids) AS user_id FROM posts) GROUP BY ALL
), commented AS (
    SELECT user_id, count(*) AS n
    FROM (SELECT unnest(list_distinct(commenter_ids)) AS user_id FROM posts) GROUP BY ALL
)
SELECT user_id, coalesce(wrote.n, 0) AS posts_written, coalesce(liked.n, 0) AS likes_given,
       coalesce(commented.n, 0) AS posts_commented, coalesce(received, 0)::BIGINT AS likes_received
FROM wrote FULL JOIN liked USING (user_id) FULL JOIN commented USING (user_id)
WHERE user_id IS NOT NULL
"""


def user_role_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users for each combination of the author, liker and commenter roles."""
    return people.count_role_combinations(read_dataset(spark, data_dir, "posts"))


USER_ROLE_MIX_SQL = f"""
SELECT posts_written > 0 AS is_author, likes_given > 0 AS is_liker,
       posts_commented > 0 AS is_commenter, count(*) AS users,
       users / sum(users) OVER () AS user_share
FROM ({USER_ACTIVITY_SQL}) GROUP BY 1, 2, 3
"""


def blog_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each blog's likers, commenters, their overlap, and returning and non-author likers."""
    return people.summarise_blog_audiences(read_dataset(spark, data_dir, "posts"))


BLOG_AUDIENCE_SQL = f"""
WITH liking AS (
    SELECT blog_id, liker_id AS user_id, count(DISTINCT post_id) AS posts_liked
    FROM {sql.likes()} WHERE liker_id IS NOT NULL GROUP BY ALL
), commenting AS (SELECT DISTINCT blog_id, unnest(commenter_ids) AS user_id FROM posts)
SELECT blog_id, count(liking.user_id) AS likers, count(commenting.user_id) AS commenters,
       count(*) FILTER (liking.user_id = commenting.user_id) AS likers_commenting,
       count(*) FILTER (posts_liked > 1) AS returning_likers,
       count(liking.user_id) FILTER (liking.user_id NOT IN {sql.AUTHORS}) AS non_author_likers
FROM liking FULL JOIN commenting USING (blog_id, user_id)
RIGHT JOIN (SELECT DISTINCT blog_id FROM posts) USING (blog_id)
GROUP BY blog_id
"""
