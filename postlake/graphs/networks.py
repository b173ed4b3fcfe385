"""Blog networks: connected components of blogs linked by shared authors."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    min_by,
    xxhash64,
)

from postlake.operators.joins import join_lookup
from postlake.scratch import ScratchDirectory, settle


def find_author_networks(posts: DataFrame) -> DataFrame:
    """Return each blog with its network id (the network's smallest blog id) and network size.

    Each of an author's blogs is linked to the one with the smallest id, which connects them all
    without generating every pair.
    """
    with ScratchDirectory(posts.sparkSession, "networks") as scratch:
        post_counts = scratch.settle(posts.groupBy("blog_id", "author_id").count())
        blog_authors = post_counts.filter(col("author_id").isNotNull())
        min_blog_ids = blog_authors.groupBy("author_id").agg(
            F.min("blog_id").alias("other")
        )
        edges = join_lookup(blog_authors, min_blog_ids, ["author_id"]).select(
            col("blog_id").alias("node"), "other"
        )
        components = connected_components(edges, scratch).toDF("blog_id", "component")
        blogs = scratch.settle(
            post_counts.groupBy("blog_id")
            .agg(F.sum("count").alias("posts"))
            .join(components, "blog_id", "left")
            .withColumn("component", coalesce("component", "blog_id"))
        )
        networks = blogs.groupBy("component").agg(
            F.min("blog_id").alias("network_id"),
            count("*").alias("network_blogs"),
            F.sum("posts").alias("network_posts"),
        )
        return settle(
            join_lookup(blogs, networks, ["component"]).drop("component", "posts")
        )


def connected_components(edges: DataFrame, scratch: ScratchDirectory) -> DataFrame:
    """Label each node in the ``(node, other)`` edge list with its component's representative.

    Returns ``(node, component)``; a node missing from the result is its own representative.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). Each iteration rehashes the
    nodes, maps each to the lowest-hash node in its neighbourhood and drops the resulting
    self-loops. The graph shrinks by a constant factor on average, so even a long chain takes a
    logarithmic number of iterations, each cheaper than the last.
    """
    mappings: list[DataFrame] = []
    edges, num_edges = scratch.settle_counted(_normalise_edges(edges))
    while num_edges:
        mappings.append(
            scratch.settle(_find_contraction_targets(edges, seed=len(mappings)))
        )
        contracted = _relabel_nodes(
            _relabel_nodes(edges, "node", mappings[-1]), "other", mappings[-1]
        )
        edges, num_edges = scratch.settle_counted(_normalise_edges(contracted))

    # Compose the mappings in reverse, so neither join side is larger than that iteration's graph.
    labels = mappings.pop() if mappings else edges.toDF("node", "component")
    for mapping in reversed(mappings):
        labels = _relabel_nodes(mapping, "component", labels)
    return labels.select("node", "component")


def _normalise_edges(edges: DataFrame) -> DataFrame:
    endpoints = ("node", "other")
    ordered = edges.select(
        least(*endpoints).alias("node"), greatest(*endpoints).alias("other")
    )
    return ordered.filter(col("node") != col("other")).distinct()


def _find_contraction_targets(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the lowest-hash node within two hops.

    The second hop costs an extra join but contracts an entire star in a single iteration.
    """
    endpoints = array("node", "other")
    one_hop = edges.withColumn("component", explode(endpoints)).withColumn(
        "node", explode(endpoints)
    )
    min_hash_node = min_by("component", xxhash64(lit(seed), "component")).alias(
        "component"
    )
    neighbours = one_hop.filter(col("node") != col("component")).select(
        "node", "component"
    )
    candidates = _relabel_nodes(
        neighbours, "component", one_hop.groupBy("node").agg(min_hash_node)
    )
    return candidates.groupBy("node").agg(min_hash_node)


def _relabel_nodes(df: DataFrame, node_col: str, mapping: DataFrame) -> DataFrame:
    joined = join_lookup(df, mapping.toDF(node_col, "target"), [node_col], "left")
    return joined.withColumn(node_col, coalesce("target", node_col)).select(*df.columns)
