"""Community detection on the bipartite graph of blogs and their likers.

An edge connects a user to a blog they like. Communities are chosen to optimise bipartite modularity
(Barber, 2007): the fraction of edges within communities minus the fraction expected under a random
null model. Without that correction, a few very popular blogs would put everyone in one community.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lit,
    stack,
    struct,
    zeroifnull,
)

from postlake.operators.grouping import max_row_per_group
from postlake.operators.joins import join_lookup
from postlake.operators.likes import get_blog_likers
from postlake.scratch import ScratchDirectory, settle

log = logging.getLogger(__name__)

DEFAULT_TOLERANCE = 0.01


@dataclass(frozen=True)
class Communities:
    """``users`` and ``blogs`` hold each id with its degree (``links``) and its ``community``."""

    users: DataFrame
    blogs: DataFrame
    modularity: float


def assign_communities(
    posts: DataFrame, resolution: float = 1.0, tolerance: float = DEFAULT_TOLERANCE
) -> DataFrame:
    """Assign every blog and liker to one community; see ``find_communities``.

    Returns ``(member_kind, member_id, community_id, links, links_inside)``, where ``member_kind``
    is 'blog' or 'user' and ``community_id`` is the community's smallest blog id. A blog with no
    likes forms a singleton community.
    """
    with ScratchDirectory(posts.sparkSession, "communities") as scratch:
        pairs = scratch.settle(get_blog_likers(posts))
        result = find_communities(pairs, scratch, resolution, tolerance)
        endpoints = stack(
            lit(2), lit("blog"), "blog_id", "other", lit("user"), "user_id", "own"
        )
        members = (
            _with_communities(pairs, result.users, result.blogs)
            .select(
                "own", "other", endpoints.alias("member_kind", "member_id", "community")
            )
            .groupBy("member_kind", "member_id", "community")
            .agg(
                count("*").alias("links"),
                count_if(col("own") == col("other")).alias("links_inside"),
            )
        )
        community_ids = result.blogs.groupBy("community").agg(
            F.min("blog_id").alias("community_id")
        )
        assignments = join_lookup(members, community_ids, ["community"]).select(
            "member_kind", "member_id", "community_id", "links", "links_inside"
        )
        isolated = (
            posts.select("blog_id")
            .distinct()
            .join(result.blogs, "blog_id", "left_anti")
        )
        singletons = isolated.select(lit("blog"), "blog_id", "blog_id", lit(0), lit(0))
        return settle(assignments.union(singletons))


def find_communities(
    pairs: DataFrame,
    scratch: ScratchDirectory,
    resolution: float = 1.0,
    tolerance: float = DEFAULT_TOLERANCE,
) -> Communities:
    """Detect communities in the graph of distinct ``(blog_id, user_id)`` pairs.

    Each blog starts in its own community and each user joins the one with the highest gain. Each
    iteration merges densely connected communities, then reassigns all blogs and then all users.
    One side is fixed while the other is updated, so those updates can run in parallel. Iteration
    stops when modularity improves by less than ``tolerance``, which is guaranteed to happen
    because modularity cannot exceed 1.

    Edge counts must exceed ``resolution`` times the null model's expectation, so a higher
    resolution produces smaller communities (Reichardt and Bornholdt, 2006).
    """
    if min(resolution, tolerance) <= 0:
        raise ValueError("resolution and tolerance must be positive.")
    edges = pairs
    for node_col in ("blog_id", "user_id"):
        degrees = pairs.groupBy(node_col).agg(count("*").alias(f"{node_col}_links"))
        edges = join_lookup(edges, degrees, [node_col])
    edges, num_edges = scratch.settle_measured(edges, greatest(count("*"), lit(1)))
    null_model_scale = resolution / num_edges

    def assign_users(blogs: DataFrame) -> Communities:
        assignments = _assign_best_community(
            edges, "user_id", "blog_id", blogs, null_model_scale
        )
        users, gain = scratch.settle_measured(assignments, zeroifnull(F.sum("gain")))
        return Communities(users, blogs, gain / num_edges)

    blog_degrees = pairs.groupBy("blog_id").agg(count("*").alias("links"))
    best = assign_users(blog_degrees.withColumn("community", col("blog_id")))
    while True:
        merged = scratch.settle(_merge(edges, best, null_model_scale))
        blogs = scratch.settle(
            _assign_best_community(
                edges, "blog_id", "user_id", merged, null_model_scale
            )
        )
        candidate = assign_users(blogs)
        log.info("Modularity %.3f, after %.3f.", candidate.modularity, best.modularity)
        improvement = candidate.modularity - best.modularity
        if improvement > 0:
            best = candidate
        if improvement < tolerance:
            return best


def _assign_best_community(
    edges: DataFrame,
    node_col: str,
    neighbour_col: str,
    neighbours: DataFrame,
    null_model_scale: float,
) -> DataFrame:
    """Assign each node to the community with the highest ``gain`` (actual minus expected edges)."""
    volumes = neighbours.groupBy("community").agg(F.sum("links").alias("volume"))
    neighbour_communities = join_lookup(
        neighbours.select(neighbour_col, "community"), volumes, ["community"]
    )
    candidates = (
        join_lookup(edges, neighbour_communities, [neighbour_col])
        .groupBy(
            node_col, col(f"{node_col}_links").alias("links"), "community", "volume"
        )
        .count()
        .withColumn(
            "gain", col("count") - col("links") * (col("volume") * null_model_scale)
        )
        .drop("count", "volume")
    )
    return max_row_per_group(candidates, [node_col], ["gain", "community"])


def _merge(
    edges: DataFrame, current: Communities, null_model_scale: float
) -> DataFrame:
    """Merge each community into its highest-gain neighbour and return the user assignments.

    A merge only happens if that neighbour is larger and the gain is positive.
    """
    user_degrees = current.users.select("community", col("links").alias("of_users"))
    blog_degrees = current.blogs.select("community", col("links").alias("of_blogs"))
    user_volume, blog_volume = (
        zeroifnull(F.sum(name)) for name in ("of_users", "of_blogs")
    )
    size = struct(
        (user_volume + blog_volume).alias("links"),
        "community",
        user_volume.alias("of_users"),
        blog_volume.alias("of_blogs"),
    )
    sizes = (
        user_degrees.unionByName(blog_degrees, allowMissingColumns=True)
        .groupBy("community")
        .agg(size)
    )

    cross_edges = (
        _with_communities(edges, current.users, current.blogs)
        .filter(col("own") != col("other"))
        .select(stack(lit(2), "own", "other", "other", "own").alias("own", "other"))
        .groupBy("own", "other")
        .count()
    )
    for endpoint in ("own", "other"):
        cross_edges = join_lookup(
            cross_edges, sizes.toDF(endpoint, f"{endpoint}_size"), [endpoint]
        )
    own = col("own_size")
    other = col("other_size")
    expected = own.of_users * (other.of_blogs * null_model_scale) + other.of_users * (
        own.of_blogs * null_model_scale
    )
    candidates = cross_edges.select(
        col("own").alias("community"),
        "other",
        (col("count") - expected).alias("gain"),
        (other > own).alias("is_larger"),
    )
    merges = max_row_per_group(candidates, ["community"], ["gain", "other"]).filter(
        col("is_larger") & (col("gain") > 0)
    )
    joined = join_lookup(
        current.users, merges.select("community", "other"), ["community"], "left"
    )
    return joined.select(
        "user_id", "links", coalesce("other", "community").alias("community")
    )


def _with_communities(
    edges: DataFrame, users: DataFrame, blogs: DataFrame
) -> DataFrame:
    """Add the user's community (``own``) and the blog's community (``other``) to each edge."""
    user_labels = users.select("user_id", col("community").alias("own"))
    blog_labels = blogs.select("blog_id", col("community").alias("other"))
    return join_lookup(
        join_lookup(edges, user_labels, ["user_id"]), blog_labels, ["blog_id"]
    )
