"""Candidate groups of similar sets via the chosen-path join (Christiani, Pagh and Sivertsen, 2018).

All sets start at the root of each tree. A node has several branches, each of which samples a few
MinHash tokens and groups the sets that match on them. Small nodes are compared pairwise; larger
ones are split again. A large node whose members are so similar that splitting does not shrink it
is *dense*, and is emitted as a single group for exact comparison.

Trees are built level by level using counts and joins on narrow rows, so a node is only collected
into one task once it is known to be small. Candidate pairs are never materialised as rows.
"""

import math
from dataclasses import dataclass
from functools import cached_property, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    col,
    collect_list,
    count,
    count_if,
    explode,
    inline,
    isnull,
    lit,
    pmod,
    sequence,
    struct,
    substring,
    xxhash64,
)

from postlake.llm.arrays import component_labels, flatten_bytes, rebatch_by_key
from postlake.llm.shingles import SIGNATURE_TOKENS
from postlake.llm.workers import Batches, map_batches
from postlake.operators.joins import join_lookup
from postlake.scratch import ScratchDirectory

_MAX_TREES = 256
# Fraction of the false-negative budget allotted to comparing signatures instead of full sets.
_SKETCH_SHARE = 0.01


@dataclass(frozen=True)
class ChosenPathForest:
    """Parameters of a forest that finds a pair of given ``similarity`` with probability ``recall``.

    The bound holds at any tree depth. The false-negative rate is far lower for more similar pairs
    and for pairs that reach a leaf early, as nearly all do.
    """

    similarity: float
    recall: float = 0.9999
    leaf_size: int = 128

    @cached_property
    def stride(self) -> int:
        """Tokens sampled per branch, chosen so that about half of the true pairs survive it."""
        return max(1, round(math.log(0.5) / math.log(min(self.similarity, 0.95))))

    @cached_property
    def branches(self) -> int:
        """Branching factor at which even a low-agreement true pair survives once on average."""
        low_agreement = (
            self._agreement_quantile((1 - self.recall) / 4) / SIGNATURE_TOKENS
        )
        return max(
            2, math.ceil(max(low_agreement, 1 / SIGNATURE_TOKENS) ** -self.stride)
        )

    @cached_property
    def min_agreement(self) -> int:
        """Minimum number of matching tokens for two leaf members to get an exact comparison."""
        return self._agreement_quantile((1 - self.recall) * _SKETCH_SHARE)

    @cached_property
    def trees(self) -> int:
        """Minimum number of trees for the target recall, given that all use the same signature."""
        agreements = np.arange(SIGNATURE_TOKENS + 1)
        collision_prob = (agreements / SIGNATURE_TOKENS) ** self.stride
        # The extinction probability of a branching process is the least fixed point of this step.
        miss_prob = np.zeros(len(agreements))
        for _ in range(1000):
            miss_prob = (1 - collision_prob * (1 - miss_prob)) ** self.branches
        miss_prob[agreements < self.min_agreement] = 1
        for n_trees in range(1, _MAX_TREES + 1):
            if self._agreement_chances @ miss_prob**n_trees <= 1 - self.recall:
                return n_trees
        raise ValueError(
            f"A recall of {self.recall} is out of reach at so low a similarity."
        )

    @cached_property
    def _agreement_chances(self) -> np.ndarray:
        n, p = SIGNATURE_TOKENS, self.similarity
        return np.array(
            [math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)]
        )

    def _agreement_quantile(self, probability: float) -> int:
        return int(np.searchsorted(self._agreement_chances.cumsum(), probability))


def find_candidate_groups(
    signatures: DataFrame, forest: ChosenPathForest, scratch: ScratchDirectory
) -> DataFrame:
    """Group similar ``(member, signature)`` rows and return ``(leader, member)``.

    ``leader`` is the group's smallest member ID. Groups may overlap, and most members are in none.
    """
    roots = [_parent_struct(lit(tree), lit(None)) for tree in range(forest.trees)]
    frontier = signatures.withColumn("nodes", array(*roots))
    is_large = col("size") > forest.leaf_size
    assignments, n_active = scratch.settle_measured(
        _assign_to_children(frontier, _child_sizes(frontier, forest), forest),
        count_if(is_large),
    )
    levels = [assignments]

    while n_active:
        active = assignments.filter(is_large)
        nodes = collect_list(_parent_struct(col("node"), col("size"))).alias("nodes")
        frontier = scratch.settle(
            frontier.drop("nodes").join(active.groupBy("member").agg(nodes), "member")
        )
        sizes = _child_sizes(frontier, forest)
        # Splitting any non-dense node reduces its active row count, so work shrinks at each level.
        dense_nodes = (
            sizes.filter(is_large)
            .groupBy("parent", "parent_size")
            .agg(F.sum("size").alias("still_open"))
            .filter(col("still_open") >= col("parent_size"))
            .select("parent")
        )
        dense_members = join_lookup(
            active, dense_nodes.toDF("node"), ["node"], "left_semi"
        ).drop("size")
        children = _assign_to_children(
            frontier, join_lookup(sizes, dense_nodes, ["parent"], "left_anti"), forest
        )
        assignments, n_active = scratch.settle_measured(
            children.unionByName(dense_members, allowMissingColumns=True),
            count_if(is_large),
        )
        levels.append(assignments)

    # Members of dense nodes have a null size.
    assignments = reduce(DataFrame.unionByName, levels)
    matches = _find_similar_in_leaves(assignments.filter(~is_large), signatures, forest)
    return matches.union(
        assignments.filter(isnull("size")).select("leader", "member")
    ).distinct()


def _parent_struct(node: Column, size: Column) -> Column:
    return struct(
        node.cast("long").alias("parent"), size.cast("long").alias("parent_size")
    )


def _expand_frontier(frontier: DataFrame, forest: ChosenPathForest) -> DataFrame:
    """Explode each member into one row per node and branch. A node's ID is a hash of its path."""
    positions = (
        pmod(F.hash("parent", "branch", lit(step)), SIGNATURE_TOKENS)
        for step in range(forest.stride)
    )
    tokens = (substring("signature", 2 * position + 1, 2) for position in positions)
    return (
        frontier.select("member", "signature", inline("nodes"))
        .withColumn("branch", explode(sequence(lit(1), lit(forest.branches))))
        .withColumn("node", xxhash64("parent", "branch", *tokens))
        .drop("signature", "branch")
    )


def _child_sizes(frontier: DataFrame, forest: ChosenPathForest) -> DataFrame:
    return (
        _expand_frontier(frontier, forest)
        .groupBy("node", "parent", "parent_size")
        .agg(count("*").alias("size"), F.min("member").alias("leader"))
        .filter(col("size") > 1)
    )


def _assign_to_children(
    frontier: DataFrame, sizes: DataFrame, forest: ChosenPathForest
) -> DataFrame:
    """Return ``(node, member, size, leader)`` for each member of the child nodes in ``sizes``."""
    children = _expand_frontier(frontier, forest).select("node", "member")
    return join_lookup(children, sizes.select("node", "size", "leader"), ["node"])


def _find_similar_in_leaves(
    leaves: DataFrame, signatures: DataFrame, forest: ChosenPathForest
) -> DataFrame:
    """Compare signatures within each leaf. Many leaves are identical, so deduplicate them first."""
    members = array_sort(collect_list("member")).alias("members")
    deduped = leaves.groupBy("node").agg(members).select("members").distinct()
    rows = (
        deduped.select(
            xxhash64("members").alias("leaf"), explode("members").alias("member")
        )
        .join(signatures, "member")
        .repartition("leaf")
        .sortWithinPartitions("leaf", "member")
    )
    schema = "leader long, member long"
    return map_batches(
        rows, _compare_signatures, schema, min_agreement=forest.min_agreement
    )


def _compare_signatures(batches: Batches, min_agreement: int) -> Batches:
    for batch in rebatch_by_key(batches, "leaf"):
        leaf_ids = batch["leaf"].to_numpy()
        members = batch["member"].to_numpy()
        tokens = (
            flatten_bytes(batch["signature"])[0]
            .view("<u2")
            .reshape(-1, SIGNATURE_TOKENS)
        )
        # Compare each row with those 1, 2, ... rows later in its leaf, vectorised across leaves.
        rows = np.arange(len(batch))
        distance = 0
        edges = []
        while len(rows):
            distance += 1
            rows = rows[rows + distance < len(batch)]
            rows = rows[leaf_ids[rows] == leaf_ids[rows + distance]]
            agreement = (tokens[rows] == tokens[rows + distance]).sum(
                axis=1, dtype=np.int16
            )
            matches = rows[agreement >= min_agreement]
            edges.append([matches, matches + distance])
        labels = component_labels(len(batch), *np.hstack(edges))
        in_group = np.bincount(labels)[labels] > 1
        yield pa.record_batch(
            {"leader": members[labels[in_group]], "member": members[in_group]}
        )
