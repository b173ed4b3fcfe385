"""Join helpers for skewed or nullable keys."""

from collections.abc import Sequence
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    ceil,
    col,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from postlake.session import settings

# Maximum number of post keys to broadcast; this many use about 200 MB per executor.
MAX_BROADCAST_KEYS = 2_000_000

# Bloom filter size in 64-bit words. The false positive rate is about 5% with a million keys.
_FILTER_WORDS = 2**17

_ESTIMATED_LIMIT = "spark.sql.autoBroadcastJoinThreshold"
_MEASURED_LIMIT = "spark.sql.adaptive.autoBroadcastJoinThreshold"


def broadcast_if_small(
    keys: DataFrame, count: int, limit: int = MAX_BROADCAST_KEYS
) -> DataFrame:
    """Add a broadcast hint if the key ``count`` is within ``limit``; otherwise let Spark decide."""
    return broadcast(keys) if count <= limit else keys


def adaptive_broadcasts_only(spark: SparkSession) -> AbstractContextManager[None]:
    """Apply the broadcast threshold only to runtime sizes for joins executed in this context.

    By default, Spark also uses estimates based on source file sizes. Exploded or highly
    compressed data can be many times larger in memory.
    """
    threshold = spark.conf.get(_MEASURED_LIMIT, None) or spark.conf.get(
        _ESTIMATED_LIMIT
    )
    return settings(spark, {_ESTIMATED_LIMIT: -1, _MEASURED_LIMIT: threshold})


def prefilter_by_keys(df: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Filter ``df`` on ``key`` with a Bloom filter built from ``keys``, without shuffling ``df``.

    Use this to prune wide rows before an exact join. All matching rows are kept, along with some
    false positives. The broadcast filter has a bounded size, so more keys raise the false positive
    rate rather than memory usage.
    """
    word_idx = pmod(xxhash64(key), lit(_FILTER_WORDS))
    one = lit(1).cast("long")
    bit_positions = (pmod(F.hash(key, lit(seed)), lit(64)) for seed in range(2))
    first_bit, second_bit = (
        call_function("shiftleft", one, pos) for pos in bit_positions
    )
    mask = first_bit.bitwiseOR(second_bit)
    bloom = keys.groupBy(word_idx.alias("filter_word")).agg(
        bit_or(mask).alias("filter_bits")
    )
    matches = (word_idx == col("filter_word")) & (
        col("filter_bits").bitwiseAND(mask) == mask
    )
    return df.join(broadcast(bloom), matches, "left_semi")


def join_lookup(
    df: DataFrame, lookup: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a potentially skewed ``df`` to a ``lookup`` with few rows per key.

    Adaptive query execution (AQE) broadcasts the lookup if its runtime size is small, and otherwise
    splits skewed partitions across tasks. However, it skips skew handling when the join shares its
    partitioning with an adjacent operator, such as an aggregation on the same key. Wrapping the
    join key in an identity expression before and after the join prevents that reuse.
    """
    identity_exprs = {name: greatest(name, name) for name in key}
    return df.join(lookup.withColumns(identity_exprs), list(key), how).withColumns(
        identity_exprs
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``key`` using null-safe equality, keeping the left side's key columns."""
    aliases = {name: f"right_{name}" for name in key}
    conditions = [col(name).eqNullSafe(col(alias)) for name, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def join_in_tiles(
    left: DataFrame, right: DataFrame, key: Sequence[str], rows_per_slice: int
) -> DataFrame:
    """Run a salted many-to-many join for keys that may be skewed on both sides.

    AQE detects skew from a join's input size, so it misses output fan-out. Each side's rows for a
    key are therefore hashed into salt buckets, and each pair of buckets is joined separately.
    """
    salted_key = [*key, "left_slice", "right_slice"]
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_buckets = ceil(F.count("*") / rows_per_slice)
    bucket_counts = (
        left.groupBy(*key)
        .agg(num_buckets.alias("left_slice"))
        .join(right.groupBy(*key).agg(num_buckets.alias("right_slice")), list(key))
    )

    def salt(df: DataFrame, salt_col: str, other_salt_col: str) -> DataFrame:
        return (
            join_lookup(df, bucket_counts, key)
            .withColumn(salt_col, pmod(xxhash64(*df.columns), col(salt_col)))
            .withColumn(
                other_salt_col, explode(sequence(lit(0), col(other_salt_col) - 1))
            )
            .repartition(num_partitions, *salted_key)
        )

    joined = salt(left, *salted_key[-2:]).join(
        salt(right, *reversed(salted_key[-2:])), salted_key
    )
    return joined.drop("left_slice", "right_slice")
