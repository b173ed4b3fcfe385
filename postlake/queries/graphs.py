"""Graph queries on relationships between users and between blogs."""

from pyspark.sql import DataFrame, SparkSession

from postlake.graphs import communities, influence, like_core, networks, similarity
from postlake.queries import sql
from postlake.sources.datasets import read_dataset


def user_influence_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score users by likes received, weighting each like by the liker's own influence."""
    return influence.compute_influence_scores(read_dataset(spark, data_dir, "posts"))


def blog_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of blogs linked by shared authors."""
    return networks.find_author_networks(read_dataset(spark, data_dir, "posts"))


BLOG_NETWORKS_SQL = """
WITH RECURSIVE writing AS (SELECT DISTINCT blog_id, author_id FROM posts),
reachable AS (
    SELECT blog_id, blog_id AS reached FROM writing
    UNION
    SELECT reachable.blog_id, there.blog_id
    FROM reachable JOIN writing here ON here.blog_id = reached
    JOIN writing there ON there.author_id = here.author_id
), members AS (SELECT blog_id, min(reached) AS network_id FROM reachable GROUP BY blog_id)
SELECT * FROM members JOIN (
    SELECT network_id, count(DISTINCT blog_id) AS network_blogs, count(*) AS network_posts
    FROM members JOIN posts USING (blog_id) GROUP BY network_id) USING (network_id)
"""


def mutual_like_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the k-core (k = 3) of the graph of mutual likes between authors."""
    return like_core.find_mutual_like_core(
        read_dataset(spark, data_dir, "posts"), min_partners=3
    )


def similar_blogs_by_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find blog pairs with at least three shared likers and Jaccard similarity of at least 0.2."""
    return similarity.find_similar_audiences(read_dataset(spark, data_dir, "posts"))


SIMILAR_BLOGS_BY_AUDIENCE_SQL = f"""
WITH audience AS (
    SELECT blog_id, liker_id, count(*) OVER (PARTITION BY blog_id) AS size
    FROM {sql.likes()} WHERE liker_id IS NOT NULL GROUP BY blog_id, liker_id)
SELECT a.blog_id AS blog_a, b.blog_id AS blog_b, count(*) AS shared,
       shared / (a.size + b.size - shared) AS jaccard
FROM audience a JOIN audience b ON a.liker_id = b.liker_id AND a.blog_id < b.blog_id
GROUP BY a.blog_id, b.blog_id, a.size, b.size
HAVING shared >= 3 AND 5 * shared >= a.size + b.size - shared
"""


def reader_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities in the bipartite graph of blogs and their likers."""
    return communities.assign_communities(read_dataset(spark, data_dir, "posts"))
