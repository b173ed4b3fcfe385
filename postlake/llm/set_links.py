"""Exact connected components within candidate groups of likely similar sets.

A group that fits in one block is compared by a single task. A larger group may contain any
fraction of the corpus, and is processed in three steps:

1. It is hash-partitioned into blocks with two different salts. The edges within those blocks
   already connect nearly all of a near-duplicate cluster, at a cost linear in its size.
2. Only edges between different components still matter. Two sets with such an edge share one of
   the few rarest shingles that each has in common with other components (prefix filtering; Bayardo,
   Ma and Srikant, 2007). Each rare shingle therefore gets a small bucket (``room``) of those
   members. All frequent shingles share one bucket, which holds only the sets closest to the
   cluster's centre.
3. The blocks of each bucket are compared pairwise, skipping pairs within its largest component.

Tasks emit a spanning forest of their edges, never the full list of pairs.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from postlake.graphs.networks import connected_components
from postlake.llm.arrays import (
    component_labels,
    flatten_lists,
    parent_indices,
    run_offsets,
    rebatch_by_key,
)
from postlake.llm.workers import Batches, map_batches
from postlake.operators.joins import join_lookup, adaptive_broadcasts_only
from postlake.scratch import ScratchDirectory

_MEMBER = ("home", "member", "component", "size")

# A shingle is rare if it occurs in at most this fraction of its candidate group.
_RARE_SHARE = 1 / 32
# Number of entries of the set-shingle incidence matrix to multiply at a time.
_MATRIX_ENTRIES = 2**22


@dataclass(frozen=True)
class BlockSize:
    """Limits on the average number of sets and shingles per block. A task processes two blocks."""

    sets: int = 512
    shingles: int = 1_000_000

    def blocks_for(self, size: Column) -> Column:
        """Aggregate set sizes into the number of blocks required, ignoring nulls."""
        by_shingles = least(ceil(F.sum(size) / self.shingles), count(size))
        return greatest(ceil(count(size) / self.sets), by_shingles)


def find_linked_components(
    sets: DataFrame,
    known_edges: DataFrame,
    percent: int,
    block: BlockSize,
    scratch: ScratchDirectory,
) -> DataFrame:
    """Cluster ``(home, member, doc_id, shingles)`` rows within each candidate group ``home``.

    Returns ``(doc_id, component)`` for every id with an edge, either from a Jaccard similarity of
    at least ``percent`` or from the ``(node, other)`` rows of ``known_edges``.
    """
    with adaptive_broadcasts_only(sets.sparkSession):
        sets = scratch.settle(sets.withColumn("size", F.size("shingles").cast("long")))
    groups, n_large = scratch.settle_measured(
        sets.groupBy("home").agg(
            count("*").alias("members"), block.blocks_for(col("size")).alias("blocks")
        ),
        count_if(col("blocks") > 1),
    )
    salts = sequence(lit(1), least(col("blocks"), lit(2)))
    block_id = pmod(xxhash64("member", "deal"), col("blocks"))
    partitioned = (
        join_lookup(sets, groups, ["home"])
        .withColumn("deal", explode(salts))
        .withColumn("tile", xxhash64("home", "deal", block_id))
    )
    edges = _links_in_tiles(partitioned, percent).union(known_edges)
    components = scratch.settle(
        connected_components(edges, scratch).toDF("doc_id", "component")
    )
    if not n_large:
        return components

    large_group_sets = join_lookup(sets, groups.filter(col("blocks") > 1), ["home"])
    labelled = scratch.settle(
        join_lookup(large_group_sets, components, ["doc_id"], "left").withColumn(
            "component", coalesce("component", "doc_id")
        )
    )
    # Near-duplicate sets compress so well that their files look small enough to broadcast.
    with adaptive_broadcasts_only(sets.sparkSession):
        buckets = scratch.settle(
            _bucket_by_prefix(
                scratch.settle(_build_prefixes(labelled, percent, scratch))
            )
        )
        tiles = labelled.join(_assign_tiles(buckets, block), ["home", "member"])
        cross_edges = scratch.settle(
            _links_in_tiles(tiles.withColumn("doc_id", col("component")), percent)
        )
    merges = connected_components(cross_edges, scratch).toDF("component", "merged")
    merged = join_lookup(components, merges, ["component"], "left")
    # Ids with no edge in the first pass were treated as singleton components.
    newly_linked = merges.toDF("doc_id", "component").join(
        components, "doc_id", "left_anti"
    )
    return scratch.settle(
        newly_linked.union(merged.select("doc_id", coalesce("merged", "component")))
    )


def _build_prefixes(
    sets: DataFrame, percent: int, scratch: ScratchDirectory
) -> DataFrame:
    """Return each member's prefix: the shingles that can be the rarest in a cross-component match.

    Shingle 0 is a placeholder for all frequent shingles. Members with too little overlap with all
    other components combined are omitted.
    """
    occurrences = sets.select(*_MEMBER, "members", explode("shingles").alias("shingle"))
    shared_shingles = (
        occurrences.groupBy("home", "shingle")
        .agg(count("*").alias("holders"), _spans_components())
        .filter("spans_components")
    )
    is_rare = col("holders") <= _RARE_SHARE * col("members")
    rare = sort_array(collect_list(when(is_rare, struct("holders", "shingle"))))[
        "shingle"
    ]
    candidates = scratch.settle(
        join_lookup(occurrences, shared_shingles, ["home", "shingle"])
        .groupBy(*_MEMBER)
        .agg(count("*").alias("shared"), rare.alias("rare"))
        .filter(100 * col("shared") >= percent * col("size"))
    )
    min_sizes = candidates.groupBy("home").agg(F.min("size").alias("smallest"))
    min_match_size = greatest("smallest", ceil(percent * col("size") / 100))
    min_overlap = ceil(percent * (col("size") + min_match_size) / (100 + percent))
    prefix_length = greatest(col("shared") - min_overlap + 1, lit(0))
    prefix = F.slice(array_append("rare", lit(0).cast("long")), 1, prefix_length)
    return join_lookup(candidates, min_sizes, ["home"]).select(
        *_MEMBER, explode(prefix).alias("shingle")
    )


def _bucket_by_prefix(prefixes: DataFrame) -> DataFrame:
    """Bucket members by prefix shingle, deduplicating buckets with identical members."""
    buckets = (
        prefixes.groupBy("home", "shingle")
        .agg(bit_xor(xxhash64("home", "member")).alias("room"), _spans_components())
        .filter("spans_components")
    )
    return (
        join_lookup(prefixes, buckets, ["home", "shingle"])
        .select("room", *_MEMBER)
        .distinct()
    )


def _spans_components() -> Column:
    return (F.min("component") != F.max("component")).alias("spans_components")


def _assign_tiles(members: DataFrame, block: BlockSize) -> DataFrame:
    """Assign bucket members to the block pairs (tiles) to compare: ``(home, member, tile)``."""
    largest = (
        members.groupBy("room", "component")
        .count()
        .groupBy("room")
        .agg(F.max(struct("count", "component"))["component"].alias("largest"))
    )
    members = join_lookup(members, largest, ["room"])
    is_minor = col("component") != col("largest")
    block_counts = members.groupBy("room").agg(
        block.blocks_for(when(is_minor, col("size"))).alias("loose"),
        block.blocks_for(when(~is_minor, col("size"))).alias("core"),
    )
    # Blocks of minor components ("loose") are numbered first and paired with all other blocks.
    # Blocks of the largest component ("core") are paired only with minor blocks.
    n_minor = col("loose")
    n_core = col("core")
    member_hash = xxhash64("member")
    block_id = when(is_minor, pmod(member_hash, n_minor)).otherwise(
        n_minor + pmod(member_hash, n_core)
    )
    partners = sequence(lit(0), when(is_minor, n_minor + n_core).otherwise(n_minor) - 1)
    tile = xxhash64("room", least(block_id, "partner"), greatest(block_id, "partner"))
    return (
        join_lookup(members, block_counts, ["room"])
        .withColumn("partner", explode(partners))
        .filter(block_id != col("partner"))
        .select("home", "member", tile.alias("tile"))
    )


def _links_in_tiles(sets: DataFrame, percent: int) -> DataFrame:
    tiles = sets.select("tile", "doc_id", "shingles").repartition("tile")
    tiles = tiles.sortWithinPartitions("tile")
    return map_batches(
        tiles, _link_similar_sets, "node long, other long", percent=percent
    )


def _link_similar_sets(batches: Batches, percent: int) -> Batches:
    for batch in rebatch_by_key(batches, "tile"):
        shingles, offsets = flatten_lists(batch["shingles"])
        labels = np.arange(len(batch))
        tile_offsets = run_offsets(batch["tile"].to_numpy()).tolist()
        for start, end in zip(tile_offsets, tile_offsets[1:]):
            set_offsets = offsets[start : end + 1]
            overlap = _intersection_sizes(
                shingles[set_offsets[0] : set_offsets[-1]], set_offsets
            )
            sizes = np.diff(set_offsets)
            similar = np.triu(
                (100 + percent) * overlap >= percent * np.add.outer(sizes, sizes), 1
            )
            labels[start:end] = start + component_labels(
                end - start, *np.nonzero(similar)
            )
        ids = batch["doc_id"].to_numpy()
        non_root = ids != ids[labels]
        yield pa.record_batch({"node": ids[non_root], "other": ids[labels[non_root]]})


def _intersection_sizes(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute the intersection size of each pair of distinct sets as a binary matrix product."""
    n_sets = len(offsets) - 1
    order = np.argsort(shingles)
    doc_freqs = np.diff(run_offsets(shingles[order]))
    rows = parent_indices(offsets)[order[(doc_freqs > 1).repeat(doc_freqs)]]
    doc_freqs = doc_freqs[doc_freqs > 1]
    columns = np.arange(len(doc_freqs)).repeat(doc_freqs)

    overlap = np.zeros((n_sets, n_sets))
    chunk_size = max(1, _MATRIX_ENTRIES // n_sets)
    for start in range(0, len(doc_freqs), chunk_size):
        chunk = slice(*np.searchsorted(columns, [start, start + chunk_size]))
        incidence = np.zeros(
            (n_sets, min(chunk_size, len(doc_freqs) - start)), np.float32
        )
        incidence[rows[chunk], columns[chunk] - start] = 1
        overlap += incidence @ incidence.T
    return overlap
