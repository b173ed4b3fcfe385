"""Exact top-k maximum inner product search over any number of queries and candidates.

Candidates are partitioned into blocks by descending norm, and queries are hash-partitioned into
lanes. A task processes one (lane, block) tile at a time. The first block gives each query a score
threshold, which prunes blocks whose norms are too small to beat it. Neither side is broadcast or
collected.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    forall,
    from_json,
    get,
    greatest,
    isnotnull,
    lit,
    log2,
    monotonically_increasing_id,
    pmod,
    sequence,
    transform,
    when,
    xxhash64,
)

from postlake.llm.arrays import flatten_lists
from postlake.llm.pruned_search import NO_SCORE, Vectors, search
from postlake.llm.workers import Batches, map_batches
from postlake.operators.grouping import top_n_per_group
from postlake.scratch import ScratchDirectory

# Norms are bucketed into log-scale bands: this many per doubling of the squared norm, up to 2**62.
_BANDS_PER_BIT = 16
_BANDS = 62 * _BANDS_PER_BIT + 1
# Dimensions beyond this limit always go into the residual, capping the rotation matrix at 8 MB.
_MAX_ROTATED = 1024


@dataclass(frozen=True)
class SearchConfig:
    """Partitioning and pruning settings. None of them affects the search result."""

    # Reduced automatically if there would otherwise be fewer blocks than cores.
    block_rows: int = 32_768
    lane_rows: int = 8_192
    # Partial sums use the fewest principal axes that capture this fraction of the squared norms.
    head_energy: float = 0.85


def quantise(embedding: Column, scale: float) -> Column:
    """Quantise each component x to floor(scale * x). Return null if any is null or non-finite."""
    is_finite = forall(
        embedding, lambda x: coalesce(F.abs(x) < float("inf"), lit(False))
    )
    return when(
        is_finite, transform(embedding, lambda x: floor(scale * x.cast("double")))
    )


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    skip_own: bool = True,
    layout: SearchConfig = SearchConfig(),
) -> DataFrame:
    """Return the top ``k`` candidates per query as ``(query_id, rank, vec_id, score)``.

    Both inputs need a ``vec_id`` and an integer ``vector``. Scores are exact, and ties go to the
    smaller id. A query with fewer than ``k`` candidates returns all of them. ``skip_own`` excludes
    candidates with the same id as the query.

    Rows with a null id, vector or component are dropped. Short or empty vectors are zero-padded.
    Duplicate candidates are ranked separately, while queries are deduplicated by id, keeping the
    lexicographically greatest vector. Raises ``ValueError`` if a norm is large enough for a score
    to overflow.
    """
    if k < 1:
        raise ValueError("k must be positive.")
    spark = candidates.sparkSession
    scratch = ScratchDirectory(spark, "search")
    queries = (
        _filter_valid_vectors(queries)
        .groupBy("vec_id")
        .agg(F.max("vector").alias("vector"))
    )
    queries, (n_queries, max_query_band) = scratch.settle_measured(
        queries.withColumn("square", _squared_norm()),
        array(count("*"), F.max(_band(col("square")))),
    )
    # Use a surrogate row id, since both ids and vectors may be heavily duplicated.
    row_id = monotonically_increasing_id()
    candidates = scratch.settle(
        _filter_valid_vectors(candidates).withColumns(
            {"band": _band(_squared_norm()), "serial": row_id}
        )
    )
    band_counts = dict(candidates.groupBy("band").count().collect())
    if max([max_query_band or 0, *band_counts]) >= _BANDS:
        raise ValueError("Scores may not fit into 64 bits; scale the vectors down.")
    axes = spark.sparkContext.broadcast(_principal_axes(candidates, layout.head_energy))

    # Give each band a range of positions, in descending order, and hash its rows into that range.
    band_sizes = np.array([band_counts.get(band, 0) for band in range(_BANDS)])
    cumulative_sizes = band_sizes[::-1].cumsum()[::-1]
    band = col("band")
    offset_in_band = pmod(xxhash64("serial"), _lookup(band_sizes, band))
    position = _lookup(cumulative_sizes - band_sizes, band) + offset_in_band
    rows_per_core = (
        1 + int(cumulative_sizes[0]) // spark.sparkContext.defaultParallelism
    )
    block_rows = min(layout.block_rows, rows_per_core)
    n_lanes = max(1, -(-n_queries // layout.lane_rows))
    candidates = candidates.select(
        "vec_id", "vector", floor(position / block_rows).alias("block")
    ).withColumn("lane", explode(sequence(lit(0), lit(n_lanes - 1))))
    queries = queries.withColumn("lane", pmod(F.hash("vec_id"), lit(n_lanes)))

    is_first_block = col("block") == 0
    seed_queries = queries.withColumns(
        {"block": lit(0).cast("long"), "floor": lit(NO_SCORE)}
    )
    seed_hits = scratch.settle(
        _hits(seed_queries, candidates.filter(is_first_block), axes, k, skip_own)
    )

    thresholds = seed_hits.groupBy(col("query_id").alias("vec_id")).agg(
        when(count("*") == k, F.min("score")).alias("floor")
    )
    min_sq_norm = when(col("floor") > 0, F.pow("floor", 2) / col("square")).otherwise(
        0.0
    )
    # Include one extra band so that rounding errors cannot prune a valid candidate.
    n_eligible = _lookup(cumulative_sizes, greatest(_band(min_sq_norm) - 1, lit(0)))
    probes = (
        queries.join(thresholds, "vec_id", "left")
        .withColumn("floor", coalesce("floor", lit(NO_SCORE)))
        .withColumn("last_block", floor((n_eligible - 1) / block_rows))
        .filter(col("last_block") > 0)
        .withColumn("block", explode(sequence(lit(1), "last_block")))
    )
    hits = seed_hits.union(
        _hits(probes, candidates.filter(~is_first_block), axes, k, skip_own)
    )
    top_hits = top_n_per_group(hits, ["query_id"], [desc("score"), "vec_id"], k)
    return top_hits.select("query_id", col("place").alias("rank"), "vec_id", "score")


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    vectors = df.select(col("vec_id").cast("long"), col("vector").cast("array<long>"))
    return vectors.filter(isnotnull("vec_id") & forall("vector", isnotnull))


def _squared_norm() -> Column:
    return aggregate("vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x)


def _band(sq_norm: Column) -> Column:
    return ceil(_BANDS_PER_BIT * log2(sq_norm + 1))


def _lookup(table: np.ndarray, band: Column) -> Column:
    return get(from_json(lit(str(table.tolist())), "array<long>"), band.cast("int"))


def _principal_axes(vectors: DataFrame, energy_ratio: float) -> np.ndarray:
    """Return the leading right singular vectors, as eigenvectors of the summed Gram matrix."""
    entries = (
        map_batches(
            vectors.select("vector"),
            _gram_entries,
            "row long, column long, value double",
        )
        .groupBy("row", "column")
        .agg(F.sum("value").alias("value"))
        .toArrow()
    )
    rows, columns, values = (column.to_numpy() for column in entries.columns)
    gram = np.zeros((rows.max(initial=-1) + 1,) * 2)
    gram[rows, columns] = values
    eigenvalues, axes = np.linalg.eigh(gram)
    n_axes = (
        np.searchsorted(eigenvalues[::-1].cumsum(), energy_ratio * eigenvalues.sum())
        + 1
    )
    return axes[:, ::-1][:, :n_axes]


def _gram_entries(batches: Batches) -> Batches:
    gram = np.zeros((0, 0))
    for batch in batches:
        matrix = _to_matrix(batch["vector"], len(gram))[:, :_MAX_ROTATED].astype(float)
        gram = np.pad(gram, (0, matrix.shape[1] - len(gram))) + matrix.T @ matrix
    rows, columns = np.tril_indices(len(gram))
    yield pa.record_batch(
        {"row": rows, "column": columns, "value": gram[rows, columns]}
    )


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, min_width: int) -> np.ndarray:
    values, offsets = flatten_lists(vectors)
    widths = np.diff(offsets)
    matrix = np.zeros((len(vectors), widths.max(initial=min_width)), np.int64)
    matrix[np.arange(matrix.shape[1]) < widths[:, None]] = values
    return matrix


def _hits(
    queries: DataFrame, candidates: DataFrame, axes: Broadcast, k: int, skip_own: bool
) -> DataFrame:
    def search_tile(query_table: pa.Table, candidate_table: pa.Table) -> pa.Table:
        if not (len(query_table) and len(candidate_table)):
            return pa.table(
                dict.fromkeys(["query_id", "vec_id", "score"], np.empty(0, np.int64))
            )
        combined = pa.concat_tables(
            [query_table, candidate_table], promote_options="permissive"
        )
        components = _to_matrix(combined["vector"], len(axes.value))
        vectors = Vectors.of(combined["vec_id"].to_numpy(), components, axes.value)
        thresholds = query_table["floor"].to_numpy()
        hits = search(
            vectors[: len(query_table)],
            thresholds,
            vectors[len(query_table) :],
            k,
            skip_own,
        )
        return pa.table(
            {"query_id": hits.query_ids, "vec_id": hits.ids, "score": hits.scores}
        )

    tile_keys = ("lane", "block")
    grouped_queries = queries.select(*tile_keys, "vec_id", "vector", "floor").groupBy(
        *tile_keys
    )
    schema = "query_id long, vec_id long, score long"
    return grouped_queries.cogroup(candidates.groupBy(*tile_keys)).applyInArrow(
        search_tile, schema
    )
