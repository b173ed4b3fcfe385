"""Exact top-k maximum inner product search over one block of candidates, in NumPy.

Candidates are scanned in descending norm order, so a query terminates early once the product of the
norms falls below its k-th score (LEMP; Teflioudi, Gemulla and Mykytiuk, 2015). Until then, only the
leading components after a rotation are multiplied, and Cauchy-Schwarz bounds the residual
(FEXIPRO; Li, Chan, Yiu and Mamoulis, 2017). Only pairs that survive pruning are scored exactly.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np

NO_SCORE = np.iinfo(np.int64).min

# Fraction of the squared norm added to every squared residual. It raises each upper bound by that
# fraction of the product of the norms, which far exceeds any floating-point rounding error.
_BOUND_TOLERANCE = 1e-3
_QUERY_BATCH_SIZE = 512
_FIRST_STRIP, _WIDEST_STRIP = 64, 4096


@dataclass(frozen=True)
class Vectors:
    """Integer vectors with their ids, L2 norms, and the projections used for upper bounds."""

    ids: np.ndarray
    components: np.ndarray
    lengths: np.ndarray
    # The leading rotated components, followed by the norm of the remaining ones. The inner product
    # of two such rows is therefore the partial sum plus the upper bound on its residual.
    outlines: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray, components: np.ndarray, axes: np.ndarray) -> Self:
        """Precompute norms and projections, given the leading axes as orthonormal columns."""
        values = components.astype(float)
        sq_norms = np.square(values).sum(axis=1)
        leading = values[:, : len(axes)] @ axes
        residuals = np.sqrt(
            (1 + _BOUND_TOLERANCE) * sq_norms - np.square(leading).sum(axis=1)
        )
        projections = np.column_stack([leading, residuals]).astype(np.float32)
        return cls(ids, components, np.sqrt(sq_norms), projections)

    def __getitem__(self, rows: np.ndarray | slice) -> Self:
        return type(self)(*(column[rows] for column in vars(self).values()))


@dataclass(frozen=True)
class Hits:
    """The top-k pairs in no particular order, and the number of pairs scored exactly."""

    query_ids: np.ndarray
    ids: np.ndarray
    scores: np.ndarray
    n_scored: int


def search(
    queries: Vectors,
    min_scores: np.ndarray,
    candidates: Vectors,
    k: int,
    skip_own: bool,
) -> Hits:
    """Find each query's top ``k`` candidates that reach its minimum score; lower ids win ties."""
    candidates = candidates[np.lexsort((candidates.ids, -candidates.lengths))]
    scores = np.full((len(min_scores), min(k, len(candidates.ids))), NO_SCORE)
    ids = np.zeros_like(scores)
    start, n_scored = 0, 0

    # Each chunk is as large as all previous ones combined, so about k candidates improve the top k.
    while start < len(candidates.ids):
        chunk = candidates[start : start + np.clip(start, _FIRST_STRIP, _WIDEST_STRIP)]
        start += len(chunk.ids)
        thresholds = np.maximum(min_scores, scores[:, -1])
        active = np.flatnonzero(
            (1 + _BOUND_TOLERANCE) * queries.lengths * chunk.lengths[0] >= thresholds
        )
        if not len(active):
            break
        for batch in np.split(
            active, range(_QUERY_BATCH_SIZE, len(active), _QUERY_BATCH_SIZE)
        ):
            bounds = queries.outlines[batch] @ chunk.outlines.T
            rows, columns = np.divmod(
                np.flatnonzero(bounds >= thresholds[batch, None].astype(np.float32)),
                len(chunk.ids),
            )
            rows, hit_ids = batch[rows], chunk.ids[columns]
            exact = _inner_products(queries.components, rows, chunk.components, columns)
            n_scored += len(exact)
            is_better = (exact >= thresholds[rows]) & (
                (exact > scores[rows, -1]) | (hit_ids < ids[rows, -1])
            )
            if skip_own:
                is_better &= hit_ids != queries.ids[rows]
            _merge_top_k(
                scores, ids, rows[is_better], exact[is_better], hit_ids[is_better]
            )

    filled = scores != NO_SCORE
    return Hits(
        queries.ids.repeat(filled.sum(axis=1)), ids[filled], scores[filled], n_scored
    )


def _inner_products(
    left: np.ndarray, left_rows: np.ndarray, right: np.ndarray, right_rows: np.ndarray
) -> np.ndarray:
    products = np.empty(len(left_rows), np.int64)
    batch_size = max(1, 2**18 // max(1, left.shape[1]))
    for start in range(0, len(left_rows), batch_size):
        batch = slice(start, start + batch_size)
        products[batch] = np.einsum(
            "ij,ij->i", left[left_rows[batch]], right[right_rows[batch]]
        )
    return products


def _merge_top_k(
    scores: np.ndarray,
    ids: np.ndarray,
    rows: np.ndarray,
    new_scores: np.ndarray,
    new_ids: np.ndarray,
) -> None:
    """Merge new hits into the sorted rows of ``scores`` and ``ids``, in place."""
    updated_rows, k = np.unique(rows), scores.shape[1]
    rows = np.concatenate([updated_rows.repeat(k), rows])
    new_scores = np.concatenate([scores[updated_rows].ravel(), new_scores])
    new_ids = np.concatenate([ids[updated_rows].ravel(), new_ids])
    order = np.lexsort((new_ids, ~new_scores, rows))
    top_k = order[np.searchsorted(rows[order], updated_rows)[:, None] + np.arange(k)]
    scores[updated_rows], ids[updated_rows] = new_scores[top_k], new_ids[top_k]
