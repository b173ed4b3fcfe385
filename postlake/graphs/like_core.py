"""The k-core of the graph of mutual likes between authors."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit, stack

from postlake.operators.joins import join_lookup
from postlake.operators.likes import find_mutual_likes
from postlake.scratch import ScratchDirectory, settle

# Pruning rounds between checkpoints. Pruning authors is cheap compared with writing out the
# remaining edges.
_CHECKPOINT_INTERVAL = 4


def find_mutual_like_core(posts: DataFrame, min_partners: int = 3) -> DataFrame:
    """Find the k-core: the largest author set where each has at least ``min_partners`` partners in it.

    Partners are authors who like each other's posts. Pruning authors below the threshold can push
    others below it, so pruning repeats until convergence.
    Returns ``(author_id, partners_in_core, partners)``.
    """
    with ScratchDirectory(posts.sparkSession, "like-core") as scratch:
        both_directions = stack(lit(2), "author_a", "author_b", "author_b", "author_a")
        all_edges = scratch.settle(
            find_mutual_likes(posts).select(
                both_directions.alias("author_id", "partner_id")
            )
        )
        has_min_degree = col("partners") >= min_partners
        edges = all_edges
        while not _count_partners(edges).filter(~has_min_degree).isEmpty():
            candidates = _count_partners(edges).filter(has_min_degree)
            for _ in range(_CHECKPOINT_INTERVAL - 1):
                candidates = _count_partners(
                    _filter_by_authors(edges, "partner_id", candidates)
                ).filter(has_min_degree)
            candidates = scratch.settle(candidates)
            edges = scratch.settle(
                _filter_by_authors(
                    _filter_by_authors(edges, "author_id", candidates),
                    "partner_id",
                    candidates,
                )
            )
        core = _count_partners(edges).withColumnRenamed("partners", "partners_in_core")
        return settle(core.join(_count_partners(all_edges), "author_id"))


def _count_partners(edges: DataFrame) -> DataFrame:
    return edges.groupBy("author_id").agg(count("*").alias("partners"))


def _filter_by_authors(
    edges: DataFrame, join_key: str, authors: DataFrame
) -> DataFrame:
    author_ids = authors.select(col("author_id").alias(join_key))
    return join_lookup(edges, author_ids, [join_key], "left_semi")
