"""Cluster near-duplicate documents by the Jaccard similarity of their word shingles.

Documents with identical shingle sets are deduplicated first. Chosen-path trees over MinHash
signatures then generate candidate groups, and only those candidates are re-read to verify matches
on their full sets. Other texts are shuffled only if they are false positives in a Bloom filter of
the candidates.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    min_by,
    struct,
    to_json,
    xxhash64,
)

from postlake.llm.arrays import to_list_array, split_text_batches
from postlake.llm.chosen_path import ChosenPathForest, find_candidate_groups
from postlake.llm.encoding import select_id_and_text
from postlake.llm.set_links import BlockSize, find_linked_components
from postlake.llm.shingles import shingle_sets, signature
from postlake.llm.workers import Batches, map_batches
from postlake.operators.joins import (
    broadcast_if_small,
    join_lookup,
    adaptive_broadcasts_only,
    prefilter_by_keys,
)
from postlake.scratch import ScratchDirectory, settle


@dataclass(frozen=True)
class NearDuplicateConfig:
    """Similarity and partitioning settings for near-duplicate detection."""

    shingle_words: int = 5
    # Jaccard threshold: two documents match if 100 * intersection >= percent * union.
    percent: int = 80
    # Minimum probability of finding a pair whose similarity is exactly at the threshold.
    recall: float = 0.9999
    leaf_size: int = 128
    block: BlockSize = BlockSize()

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or not 0 < self.percent <= 100
            or not 0 < self.recall < 1
        ):
            raise ValueError(
                "Needed: shingle_words >= 1, 0 < percent <= 100 and 0 < recall < 1."
            )


def cluster_near_duplicates(
    docs: DataFrame, config: NearDuplicateConfig = NearDuplicateConfig()
) -> DataFrame:
    """Cluster ``(doc_id, text)`` rows, returning ``(doc_id, n_shingles, component_id, kept)``.

    ``component_id`` is the smallest id in the row's connected component, and ``kept`` marks that
    document. Words are split on ASCII whitespace, with A to Z lower-cased. Shingles are compared
    as 64-bit hashes, and texts are never truncated.

    A text that is null or has no words has no shingles and no matches. A row with a null id also
    has no matches; it is kept, with a null component. Rows that share an id are treated as one
    document with the matches of all its texts, and get the same ``component_id`` and ``kept``.
    """
    with ScratchDirectory(docs.sparkSession, "near-duplicates") as scratch:
        return settle(_build_clusters(docs, config, scratch))


def drop_near_duplicates(
    docs: DataFrame, config: NearDuplicateConfig = NearDuplicateConfig()
) -> DataFrame:
    """Keep one row per cluster found by ``cluster_near_duplicates``, preserving all columns.

    If several rows share the kept id, the one with the smallest row hash is retained.
    """
    spark = docs.sparkSession
    with ScratchDirectory(spark, "near-duplicates") as scratch:
        id_counts = (
            _build_clusters(docs, config, scratch)
            .dropna()
            .groupBy("doc_id", "kept")
            .count()
        )
        duplicate_ids, counts = ScratchDirectory(spark, "result").settle_measured(
            id_counts.filter(~col("kept") | (col("count") > 1)).drop("count"),
            array(count("*"), count_if("kept")),
        )
    n_duplicates, n_repeated = counts
    keyed_docs = docs.select(col("doc_id").cast("long"), struct("*").alias("row"))
    deduped = join_lookup(
        keyed_docs,
        broadcast_if_small(duplicate_ids, n_duplicates),
        ["doc_id"],
        "left_anti",
    )
    if n_repeated:
        repeated_kept_ids = broadcast_if_small(duplicate_ids.filter("kept"), n_repeated)
        canonical_row = min_by("row", xxhash64(to_json("row"))).alias("row")
        repeated_rows = join_lookup(
            keyed_docs, repeated_kept_ids, ["doc_id"], "left_semi"
        )
        deduped = deduped.union(repeated_rows.groupBy("doc_id").agg(canonical_row))
    return deduped.select("row.*")


def _build_clusters(
    docs: DataFrame, config: NearDuplicateConfig, scratch: ScratchDirectory
) -> DataFrame:
    texts = select_id_and_text(docs).withColumn("member", xxhash64("doc_id", "text"))
    schema = "doc_id long, member long, n_shingles long, fingerprint binary, signature binary"
    sketches = scratch.settle(
        map_batches(texts, _compute_signatures, schema, width=config.shingle_words)
    )

    valid_sketches = sketches.filter(isnotnull("doc_id") & (col("n_shingles") > 0))
    unique_sketches = scratch.settle(
        valid_sketches.groupBy("fingerprint", "signature").agg(
            F.min("member").alias("member"),
            F.min("doc_id").alias("other"),
            (count("*") > 1).alias("copied"),
        )
    )
    duplicated = unique_sketches.filter("copied").select("fingerprint", "other")
    exact_edges = join_lookup(valid_sketches, duplicated, ["fingerprint"]).select(
        "doc_id", "other"
    )

    forest = ChosenPathForest(config.percent / 100, config.recall, config.leaf_size)
    signatures = unique_sketches.select("member", "signature")
    # Each signature explodes into dozens of paths, so file size underestimates the broadcast size.
    with adaptive_broadcasts_only(docs.sparkSession):
        groups = scratch.settle(find_candidate_groups(signatures, forest, scratch))
    merged_groups = scratch.settle(_merge_overlapping_groups(groups))
    prefiltered = prefilter_by_keys(texts, merged_groups, "member")
    candidates = join_lookup(
        prefiltered, merged_groups.select("member"), ["member"], "left_semi"
    ).distinct()
    schema = "member long, doc_id long, shingles array<long>"
    shingled = map_batches(
        candidates, _compute_shingle_sets, schema, width=config.shingle_words
    )

    shingled = shingled.join(merged_groups, "member")
    labels = find_linked_components(
        shingled, exact_edges, config.percent, config.block, scratch
    )
    min_ids = labels.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    clusters = join_lookup(labels, min_ids, ["component"])
    component_id = coalesce("component_id", "doc_id")
    return join_lookup(
        sketches.select("doc_id", "n_shingles"), clusters, ["doc_id"], "left"
    ).select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("doc_id")).alias("kept"),
    )


def _merge_overlapping_groups(groups: DataFrame) -> DataFrame:
    """Merge overlapping groups so that most shingle sets are shuffled to only one group.

    Returns ``(home, member)``, where ``home`` is the smallest leader of any member of the original
    group. This single round of label propagation merges a cluster of duplicates without collapsing
    a long chain of groups into one.
    """
    min_leaders = groups.groupBy("member").agg(F.min("leader").alias("home"))
    labels = (
        groups.join(min_leaders, "member")
        .groupBy("leader")
        .agg(F.min("home").alias("home"))
    )
    return join_lookup(groups, labels, ["leader"]).select("home", "member").distinct()


def _compute_signatures(batches: Batches, width: int) -> Batches:
    for batch in split_text_batches(batches, "text"):
        shingles, offsets = shingle_sets(batch["text"], width)
        doc_shingles = np.split(shingles, offsets[1:-1])
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "member": batch["member"],
                "n_shingles": np.diff(offsets),
                "fingerprint": list(map(xxhash.xxh3_128_digest, doc_shingles)),
                "signature": list(map(signature, doc_shingles)),
            }
        )


def _compute_shingle_sets(batches: Batches, width: int) -> Batches:
    for batch in split_text_batches(batches, "text"):
        shingles = to_list_array(*shingle_sets(batch["text"], width))
        yield batch.select(["member", "doc_id"]).append_column("shingles", shingles)
