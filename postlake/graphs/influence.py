"""Rank users by running PageRank on the like graph.

A user's score is the rank received through likes plus an equal share of a virtual teleport node,
which collects all rank not propagated along a like. Most likers never post and so have no incoming
edges. Their outgoing edges are merged into the teleport node's up front, so only authors take part
in the iterations.

In the ``transitions`` below, a null ``source`` or ``target`` represents the teleport node.
"""

from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    stack,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from postlake.operators.joins import join_lookup, join_null_safe
from postlake.operators.likes import get_like_edges
from postlake.scratch import ScratchDirectory, settle
from postlake.session import estimate_shuffle_partitions

_CHECKPOINT_INTERVAL = 5


def compute_influence_scores(
    posts: DataFrame,
    iterations: int = 20,
    damping: float = 0.85,
    links_per_slice: int = 100_000,
) -> DataFrame:
    """Compute PageRank for every user who gives or receives a like, excluding self-likes.

    Scores start uniform and sum to 1. In each iteration, users distribute a ``damping`` fraction
    of their score to the authors they like, weighted by like count. The remainder, and the entire
    score of dangling nodes (users who like nobody), is redistributed uniformly.
    """
    with ScratchDirectory(posts.sparkSession, "influence") as scratch:
        likes = scratch.settle(
            get_like_edges(posts).groupBy("liker_id", "author_id").count()
        )
        users, num_users = scratch.settle_counted(_count_likes_per_user(likes))
        transitions, num_transitions = scratch.settle_counted(
            _build_transitions(likes, users, num_users, damping)
        )
        salted = _salt_transitions(transitions, links_per_slice, scratch)
        ranks = _follow(
            salted,
            estimate_shuffle_partitions(posts.sparkSession, num_transitions),
            iterations,
            scratch,
        )

        teleport_rank = ranks.filter(col("target").isNull()).select("amount").scalar()
        score = teleport_rank / num_users + zeroifnull("amount")
        user_ranks = users.join(
            ranks.withColumnRenamed("target", "user_id"), "user_id", "left"
        )
        return settle(user_ranks.select("user_id", score.alias("score")))


def _count_likes_per_user(likes: DataFrame) -> DataFrame:
    """Count the likes each user has ``given`` and ``received``."""
    outgoing = likes.select(
        col("liker_id").alias("user_id"), col("count").alias("given")
    )
    incoming = likes.select(
        col("author_id").alias("user_id"), col("count").alias("received")
    )
    return (
        outgoing.unionByName(incoming, allowMissingColumns=True)
        .groupBy("user_id")
        .agg(*(zeroifnull(F.sum(name)).alias(name) for name in ("given", "received")))
    )


def _build_transitions(
    likes: DataFrame, users: DataFrame, num_users: int, damping: float
) -> DataFrame:
    """Compute the transition probability (``share``) from each ``source`` to each ``target``.

    All users share the teleport node equally, so its transitions are the average of theirs.
    """
    teleport_node = lit(None).cast("long")
    likers = join_lookup(
        likes.withColumnRenamed("liker_id", "user_id"), users, ["user_id"]
    )
    to_authors = likers.select(
        "user_id",
        "received",
        col("author_id").alias("target"),
        (damping * col("count") / col("given")).alias("own_share"),
    )
    teleport_prob = when(col("given") > 0, 1 - damping).otherwise(1.0)
    user_transitions = to_authors.union(
        users.select("user_id", "received", teleport_node, teleport_prob)
    )
    source_shares = stack(
        lit(2), "user_id", "own_share", teleport_node, col("own_share") / num_users
    )
    return (
        user_transitions.select(
            "received", "target", source_shares.alias("source", "share")
        )
        .filter(col("source").isNull() | (col("received") > 0))
        .groupBy("source", "target")
        .agg(F.sum("share").alias("share"))
    )


def _salt_transitions(
    transitions: DataFrame, links_per_slice: int, scratch: ScratchDirectory
) -> DataFrame:
    """Salt the transitions of high-degree sources to spread skewed keys across tasks.

    ``outlet`` is the salted join key: the source and its salt (``slice``). ``slices`` is the
    target's number of salt buckets, to which its rank is replicated in the next iteration.
    """
    hot_keys = scratch.settle(
        transitions.groupBy("source")
        .agg(ceil(count("*") / links_per_slice).alias("slices"))
        .filter(col("slices") > 1)
    )
    for endpoint in ("source", "target"):
        transitions = join_null_safe(
            transitions,
            hot_keys.toDF(endpoint, f"{endpoint}_slices"),
            [endpoint],
            "left",
        )
    salt = pmod(xxhash64("target"), "source_slices")
    return transitions.fillna(1, ["source_slices", "target_slices"]).select(
        struct("source", salt.alias("slice")).alias("outlet"),
        "target",
        col("target_slices").alias("slices"),
        "share",
    )


def _follow(
    transitions: DataFrame,
    num_partitions: int,
    iterations: int,
    scratch: ScratchDirectory,
) -> DataFrame:
    """Run power iteration and return the final rank (``amount``) of each ``target``.

    All rank starts at the teleport node. The transitions are partitioned and sorted once, so each
    iteration shuffles only the ranks.
    """
    transitions = (
        transitions.repartition(num_partitions, "outlet")
        .sortWithinPartitions("outlet")
        .persist()
    )
    try:
        teleport_node = (
            transitions.filter(col("target").isNull())
            .select("target", "slices")
            .distinct()
        )
        ranks = scratch.settle(teleport_node.withColumn("amount", lit(1.0)))
        for batch in batched(range(iterations), _CHECKPOINT_INTERVAL):
            for _ in batch:
                ranks = _propagate_scores(ranks, transitions)
            ranks = scratch.settle(ranks)
        return ranks
    finally:
        transitions.unpersist()


def _propagate_scores(ranks: DataFrame, transitions: DataFrame) -> DataFrame:
    return (
        ranks.withColumn("slice", explode(sequence(lit(0), col("slices") - 1)))
        .select(
            struct(col("target").alias("source"), "slice").alias("outlet"), "amount"
        )
        .join(transitions, "outlet")
        .groupBy("target", "slices")
        .agg(F.sum(col("amount") * col("share")).alias("amount"))
    )
