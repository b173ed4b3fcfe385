"""Blog recommendations using community-based collaborative filtering on likes.

Blogs liked by the same users form a community. The model assumes that a user picks a community in
proportion to their past likes, smoothed with a global popularity prior, and then picks a blog in
it in proportion to its number of likers. A blog's score is the probability of it being picked.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, explode, least, lit, sequence

from postlake.graphs.communities import find_communities
from postlake.models.holdout import is_held_out_link
from postlake.operators.grouping import add_row_numbers, top_n_per_group
from postlake.operators.joins import join_lookup
from postlake.operators.likes import get_blog_likers
from postlake.scratch import ScratchDirectory, settle
from postlake.session import estimate_shuffle_partitions

log = logging.getLogger(__name__)

_LINK = ["user_id", "blog_id"]

# A high resolution gives small communities, which capture user preferences better than broad ones.
DEFAULT_RESOLUTION = 3.0
# Weight of the global popularity prior, as a pseudo-count of blogs liked by the user.
_GENERAL_TASTE = 1
_PLACES_PER_CHUNK = 10_000


@dataclass(frozen=True)
class RecommendationEvaluation:
    """Recommendations, with holdout hit counts for the model and for a popularity baseline."""

    recommendations: DataFrame
    hits: int
    popularity_hits: int


def recommend_blogs(
    links: DataFrame, places: int = 10, resolution: float = DEFAULT_RESOLUTION
) -> DataFrame:
    """Recommend to each user the top ``places`` blogs that they have not yet liked.

    ``links`` must contain distinct ``(user_id, blog_id)`` pairs. ``resolution`` is passed to
    ``find_communities``. Returns ``(user_id, place, blog_id, score)``.
    """
    with ScratchDirectory(links.sparkSession, "recommendations") as scratch:
        return settle(
            _select_top_k(
                _score_candidates(links, places, resolution, scratch), "score", places
            )
        )


def check_recommendations(
    posts: DataFrame, places: int = 10, resolution: float = DEFAULT_RESOLUTION
) -> RecommendationEvaluation:
    """Build recommendations from 80% of the links and count the hits on the holdout set."""
    with ScratchDirectory(posts.sparkSession, "recommendations") as scratch:
        links = scratch.settle(get_blog_likers(posts))
        train_df = links.filter(~is_held_out_link())
        holdout_df = links.filter(is_held_out_link())
        candidates = scratch.settle(
            _score_candidates(train_df, places, resolution, scratch)
        )
        recommendations = settle(_select_top_k(candidates, "score", places))
        hits, popularity_hits = (
            top_k.join(holdout_df, _LINK, "left_semi").count()
            for top_k in (recommendations, _select_top_k(candidates, "likers", places))
        )
    log.info(
        "Held-out links recommended: %d; by popularity alone: %d", hits, popularity_hits
    )
    return RecommendationEvaluation(recommendations, hits, popularity_hits)


def _score_candidates(
    links: DataFrame, places: int, resolution: float, scratch: ScratchDirectory
) -> DataFrame:
    """Generate and score the small set of candidate blogs that can reach each user's top k.

    Blogs within a community rank in the same order for every user, as do all blogs outside a
    user's communities. If a user already likes n blogs in such a ranking, its top n + ``places``
    include the best remaining ones. The result is exact although most blogs are never scored.
    """
    links, n_links = scratch.settle_counted(links)
    communities = find_communities(links, scratch, resolution)
    blogs = communities.blogs.select(
        "blog_id", "community", col("links").alias("likers")
    )
    users = communities.users.select("user_id", col("links").alias("liked"))
    preferences = (
        join_lookup(links, blogs.select("blog_id", "community"), ["blog_id"])
        .groupBy("user_id", "community")
        .agg(count("*").alias("liked"))
    )

    def get_top_blogs(user_counts: DataFrame, partition_cols: list[str]) -> DataFrame:
        ranked_blogs = add_row_numbers(
            blogs, partition_cols, [desc("likers"), "blog_id"]
        )
        n_partitions = estimate_shuffle_partitions(links.sparkSession, n_links)
        candidate_ranks = _explode_ranks(
            user_counts, col("liked") + places, n_partitions
        )
        return join_lookup(
            candidate_ranks, scratch.settle(ranked_blogs), [*partition_cols, "place"]
        )

    volumes = blogs.groupBy("community").agg(F.sum("likers").alias("volume"))
    community_candidates = get_top_blogs(
        join_lookup(preferences, volumes, ["community"]), ["community"]
    ).select(*_LINK, "likers", (col("liked") / col("volume")).alias("pull"))
    global_candidates = get_top_blogs(users, []).select(
        *_LINK, "likers", lit(0.0).alias("pull")
    )
    candidates = (
        community_candidates.unionByName(global_candidates)
        .groupBy(*_LINK)
        .agg(F.max("likers").alias("likers"), F.max("pull").alias("pull"))
        .join(links, _LINK, "left_anti")
    )
    global_prior = _GENERAL_TASTE / blogs.agg(F.sum("likers")).scalar()
    score = (
        col("likers") * (col("pull") + global_prior) / (col("liked") + _GENERAL_TASTE)
    )
    return join_lookup(candidates, users, ["user_id"]).select(
        *_LINK, "likers", score.alias("score")
    )


def _explode_ranks(df: DataFrame, last: Column, n_partitions: int) -> DataFrame:
    """Explode each row into ``place`` 1 to ``last``, repartitioning in chunks to avoid skew."""
    chunk_size = lit(_PLACES_PER_CHUNK)
    start = col("first_place")
    return (
        df.withColumn("first_place", explode(sequence(lit(1), last, chunk_size)))
        .repartition(n_partitions, "user_id", "first_place")
        .withColumn(
            "place", explode(sequence(start, least(start + chunk_size - 1, last)))
        )
    )


def _select_top_k(candidates: DataFrame, order_col: str, places: int) -> DataFrame:
    top_k = top_n_per_group(
        candidates, ["user_id"], [desc(order_col), "blog_id"], places
    )
    return top_k.select("user_id", "place", "blog_id", "score")
