"""Best-fit decreasing bin packing of documents into training sequences of several capacities.

Pieces are assigned, longest first, to the open sequence with the tightest fit, regardless of its
capacity. If none has space, a new sequence is opened with the capacity that minimises the expected
cost per token. Finally, each sequence is shrunk to the cheapest capacity that holds its contents.
"""

from bisect import bisect_left, bisect_right, insort
from collections import defaultdict
from collections.abc import Mapping
from itertools import accumulate
from operator import neg

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
)

from postlake.llm.encoding import count_training_tokens
from postlake.llm.workers import prepare_workers, get_shuffle_partitions
from postlake.operators.grouping import add_row_numbers
from postlake.scratch import ScratchDirectory

# Training cost per sequence for each allowed length. Attention cost is quadratic in the length, and
# for a hidden size of 4,096 it equals all other compute when the length is six times that size.
SEQUENCE_COSTS = {
    length: length + length**2 / 24_576 for length in (512, 1024, 2048, 4096, 8192)
}

_PLACEMENT_SCHEMA = """
    doc_id long, piece long, token_start long, n_tokens long,
    sequence_id long, capacity long, position long
"""


def pack_documents(
    docs: DataFrame, tokenizer: str, costs: Mapping[int, float] = SEQUENCE_COSTS
) -> DataFrame:
    """Pack ``(doc_id, text)`` rows by their byte-level BPE token counts; see ``pack_lengths``.

    An end token is appended to every text, so a null or empty text yields a one-token piece.
    """
    return pack_lengths(count_training_tokens(docs, tokenizer), costs)


def pack_lengths(
    lengths: DataFrame,
    costs: Mapping[int, float] = SEQUENCE_COSTS,
    max_pool_size: int = 50_000,
) -> DataFrame:
    """Pack ``(doc_id, n_tokens)`` rows into sequences whose capacities are the keys of ``costs``.

    A document is split only if it exceeds the largest capacity. Returns one row per piece:
    ``doc_id``, the zero-based ``piece`` index, its ``token_start`` in the document, ``n_tokens``,
    ``sequence_id``, the sequence's ``capacity`` and the piece's ``position`` in the sequence.

    Pieces are distributed round-robin into pools of at most ``max_pool_size``, which are packed
    independently. Each pool is a representative sample, so it packs as tightly as the full dataset.
    The result does not depend on the input partitioning.

    Duplicate rows and null ids are packed like any other row, and equal lengths are ordered by id.
    A null or non-positive length yields one zero-token piece that is not assigned to a sequence.
    """
    if not costs or min(costs) < 1 or max_pool_size < 1:
        raise ValueError(
            "At least one length is needed, and all sizes must be positive."
        )
    spark = lengths.sparkSession
    max_length = max(costs)
    n_tokens = greatest(col("n_tokens").cast("long"), lit(0))
    starts = sequence(lit(0), greatest(n_tokens - 1, lit(0)), lit(max_length))
    split_docs = lengths.select(
        col("doc_id").cast("long"),
        n_tokens.alias("n_tokens"),
        explode(starts).alias("token_start"),
    ).withColumn(
        "n_tokens", least(col("n_tokens") - col("token_start"), lit(max_length))
    )

    with ScratchDirectory(spark, "pieces") as scratch:
        # Identical rows are interchangeable, so a non-deterministic tie-breaker is safe.
        tie_breaker = monotonically_increasing_id()
        pieces, n_pieces = scratch.settle_counted(
            split_docs.withColumn("tie", tie_breaker)
        )
        numbered = add_row_numbers(
            pieces, [], ["n_tokens", "doc_id", "token_start", "tie"]
        )
    n_pools = max(1, -(-n_pieces // max_pool_size))
    pooled = numbered.select(
        *split_docs.columns, (col("place") % n_pools).alias("pool")
    )

    def pack_pool(pool: pa.Table) -> pa.Table:
        return _pack_pool(pool, n_pools, costs)

    prepare_workers(spark)
    by_pool = pooled.repartition(
        min(n_pools, get_shuffle_partitions(spark)), "pool"
    ).groupBy("pool")
    return by_pool.applyInArrow(pack_pool, _PLACEMENT_SCHEMA)


def pack_best_fit(
    lengths: list[int], costs: Mapping[int, float]
) -> list[tuple[int, int, int]]:
    """Pack pieces by best fit and return ``(sequence_id, capacity, position)`` for each.

    ``lengths`` must be positive and sorted in descending order.
    """
    prefix_sums = [0, *accumulate(lengths)]
    gap_sizes: list[int] = []
    sequences_by_gap: dict[int, list[int]] = defaultdict(list)
    used_tokens: list[int] = []
    placements = []
    total_free = 0

    for index, length in enumerate(lengths):
        best_fit_index = bisect_left(gap_sizes, length)
        if best_fit_index < len(gap_sizes):
            gap = gap_sizes[best_fit_index]
            seq_id = sequences_by_gap[gap].pop()
            if not sequences_by_gap[gap]:
                del gap_sizes[best_fit_index]
        else:
            _, gap = min(
                (
                    cost
                    / _expected_fill(capacity, index, lengths, prefix_sums, total_free),
                    capacity,
                )
                for capacity, cost in costs.items()
                if capacity >= length
            )
            seq_id = len(used_tokens)
            used_tokens.append(0)
            total_free += gap
        placements.append((seq_id, used_tokens[seq_id]))
        used_tokens[seq_id] += length
        total_free -= length
        if not sequences_by_gap[gap - length]:
            insort(gap_sizes, gap - length)
        sequences_by_gap[gap - length].append(seq_id)

    by_cost = sorted(costs, key=lambda capacity: (costs[capacity], capacity))
    capacities = [
        next(capacity for capacity in by_cost if capacity >= n) for n in used_tokens
    ]
    return [(seq_id, capacities[seq_id], position) for seq_id, position in placements]


def _expected_fill(
    capacity: int,
    index: int,
    lengths: list[int],
    prefix_sums: list[int],
    total_free: int,
) -> int:
    """Estimate the final token count of a new sequence opened for the piece at ``index``.

    Consecutive pieces are added while they fit. The remaining gap counts as filled only to the
    extent that short enough pieces are left after filling the free space in the open sequences.
    """
    end = bisect_right(prefix_sums, prefix_sums[index] + capacity) - 1
    base_fill = prefix_sums[end] - prefix_sums[index]
    gap = capacity - base_fill
    short_piece_tokens = (
        prefix_sums[-1] - prefix_sums[bisect_left(lengths, -gap, end, key=neg)]
    )
    return base_fill + min(gap, max(0, short_piece_tokens - total_free))


def _pack_pool(pool: pa.Table, n_pools: int, costs: Mapping[int, float]) -> pa.Table:
    pool = pool.sort_by(
        [
            ("n_tokens", "descending"),
            ("doc_id", "ascending"),
            ("token_start", "ascending"),
        ]
    )
    lengths = pool["n_tokens"].to_numpy()
    is_empty = lengths == 0
    placements = np.zeros((len(pool), 3), np.int64)
    placements[~is_empty] = np.reshape(
        pack_best_fit(lengths[~is_empty].tolist(), costs), (-1, 3)
    )
    seq_ids, capacities, positions = placements.T
    return pa.table(
        {
            "doc_id": pool["doc_id"],
            "piece": pool["token_start"].to_numpy() // max(costs),
            "token_start": pool["token_start"],
            "n_tokens": lengths,
            "sequence_id": pa.array(
                seq_ids * n_pools + pool["pool"].to_numpy(), mask=is_empty
            ),
            "capacity": pa.array(capacities, mask=is_empty),
            "position": pa.array(positions, mask=is_empty),
        }
    )
