"""Sketch-based approximations of aggregates that need a large shuffle to compute exactly."""

import math
from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    bit_or,
    broadcast,
    call_function,
    col,
    count,
    count_if,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    pmod,
    posexplode_outer,
    shiftright,
    spark_partition_id,
    when,
    xxhash64,
    zeroifnull,
)

from postlake.functions.values import list_length
from postlake.functions.words import words
from postlake.operators.cleaning import cast_posts
from postlake.operators.grouping import aggregate_with_subtotals
from postlake.operators.joins import join_lookup
from postlake.sources.datasets import create_literal_df

# 2^14 HyperLogLog registers: at most 8 KiB per sketch, and a standard error below 1 percent.
_HLL_LG_CONFIG_K = 14

# With this many counters, the frequent-items error is at most 3.5 / 65536 of the total word count.
_WORD_COUNTERS = 2**16
_WORD_ERROR = 3.5 / _WORD_COUNTERS
# Per-task sketches are first merged into this many groups, so no single task receives them all.
_MERGE_GROUPS = 512

# Split-block Bloom filter with eight 64-bit words per block. Each author sets one bit in each word
# of one block. At twelve authors per block, the false positive rate is about five per million.
_BLOCK_WORDS = [f"bits_{word}" for word in range(8)]
_AUTHORS_PER_BLOCK = 12
# Broadcast threshold for the filter: 128 MiB of bits, enough for 25 million authors.
_MAX_BROADCAST_BLOCKS = 2**21


def build_user_sketches(posts: DataFrame) -> DataFrame:
    """Count ``posts`` and build ``authors`` and ``likers`` HLL sketches per language and year."""
    is_first_row_of_post = zeroifnull("position") == 0
    author_id = when(is_first_row_of_post, col("author_id"))
    exploded_likers = posexplode_outer("liker_ids").alias("position", "liker_id")
    return (
        cast_posts(posts)
        .select("lang", "year", "author_id", exploded_likers)
        .groupBy("lang", "year")
        .agg(
            count_if(is_first_row_of_post).alias("posts"),
            hll_sketch_agg(author_id, _HLL_LG_CONFIG_K).alias("authors"),
            hll_sketch_agg("liker_id", _HLL_LG_CONFIG_K).alias("likers"),
        )
    )


def merge_user_sketches(sketches: DataFrame) -> DataFrame:
    """Merge ``build_user_sketches`` output per language and year, per language, and overall.

    A user in several sketches is counted once, so sketches from different exports can be merged.
    """
    aggregations = [
        zeroifnull(F.sum("posts")).alias("posts"),
        hll_sketch_estimate(hll_union_agg("authors")).alias("authors"),
        hll_sketch_estimate(hll_union_agg("likers")).alias("likers"),
    ]
    return aggregate_with_subtotals(
        sketches, [["lang", "year"], ["lang"]], aggregations
    )


def compute_size_quantiles(
    posts: DataFrame, percentiles: Sequence[int] = (25, 50, 75, 90, 99)
) -> DataFrame:
    """Compute quantiles of posts per blog, likes per post and likes per liker over ``n`` values.

    Each measure is reduced to a histogram of sizes. The distinct sizes sum to at most the N posts
    or likes, so there are fewer than sqrt(2N) + 1 bins. The histogram is exact, and smaller than
    the per-task quantile sketches of a large scan, which a single task would have to merge.
    """
    likers = posts.select(explode("liker_ids").alias("liker_id")).dropna()
    measures = {
        "posts_per_blog": posts.groupBy("blog_id").count(),
        "likes_per_post": posts.select(list_length(col("liker_ids")).alias("count")),
        "likes_per_liker": likers.groupBy("liker_id").count(),
    }
    histograms = (
        sizes.groupBy(lit(name), col("count").alias("size")).count()
        for name, sizes in measures.items()
    )
    # Zero-count placeholder bins keep empty measures in the result.
    placeholder_bins = create_literal_df(
        posts.sparkSession,
        [(name, None, 0) for name in measures],
        "measure string, size bigint, times bigint",
    )
    frequency_sum = F.sum("times")
    measure_window = Window.partitionBy("measure")
    reaches_percentile = 100 * col("up_to_here") >= col("percent") * col("n")
    return (
        reduce(DataFrame.union, histograms, placeholder_bins)
        .withColumn("n", frequency_sum.over(measure_window))
        .withColumn("up_to_here", frequency_sum.over(measure_window.orderBy("size")))
        .withColumn("percent", explode(lit(list(percentiles))))
        .groupBy("measure", "percent", "n")
        .agg(F.min(when(reaches_percentile, col("size"))).alias("value"))
    )


def find_heavy_hitter_words(posts: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Find every word that makes up at least ``min_share`` of all words, in a single pass.

    Each task keeps a fixed number of counters regardless of vocabulary size. ``n_estimate`` never
    underestimates, and overestimates by at most 0.006 percent of ``total_words``, which is exact.
    """
    if not 4 * _WORD_ERROR <= min_share <= 1:
        raise ValueError(f"min_share must lie between {4 * _WORD_ERROR:.5f} and 1.")
    max_words = math.ceil(1 / (min_share - _WORD_ERROR))
    # Spark sizes the sketch to the next power of two that holds the tracked items at 75% load.
    max_tracked = lit(_WORD_COUNTERS // 2)
    merge_aggs = [
        call_function("approx_top_k_combine", col("sketch"), max_tracked).alias(
            "sketch"
        ),
        F.sum("total_words").alias("total_words"),
    ]
    top_words = call_function("approx_top_k_estimate", col("sketch"), lit(max_words))
    return (
        posts.select(explode(words(col("content"))).alias("word"))
        .groupBy(pmod(spark_partition_id(), lit(_MERGE_GROUPS)).alias("merge_group"))
        .agg(
            call_function("approx_top_k_accumulate", col("word"), max_tracked).alias(
                "sketch"
            ),
            count("*").alias("total_words"),
        )
        # Use a single group instead of a global aggregate: input with no text yields zero
        # sketches, which Spark cannot combine.
        .groupBy(col("merge_group") >= 0)
        .agg(*merge_aggs)
        .select(inline(top_words).alias("word", "n_estimate"), "total_words")
        .filter(col("n_estimate") >= col("total_words") * (min_share - _WORD_ERROR / 2))
    )


def build_author_bloom_filter(posts: DataFrame, block_count: int) -> DataFrame:
    """Build a Bloom filter of author IDs, with one row per ``block``."""
    author_id = col("author_id")
    return (
        posts.filter(author_id.isNotNull())
        .groupBy(_bloom_block_index(author_id, block_count))
        .agg(
            *(
                bit_or(mask).alias(word)
                for word, mask in _bloom_bit_masks(author_id).items()
            )
        )
    )


def estimate_non_author_share(
    posts: DataFrame, max_broadcast_blocks: int = _MAX_BROADCAST_BLOCKS
) -> DataFrame:
    """Estimate each language's share of likes from non-authors using a Bloom filter of author IDs.

    The filter takes about five bytes per author and has no false negatives. If it is small enough
    to broadcast, likes are not shuffled. Otherwise, likes are pre-aggregated per liker and shuffled
    by block.
    """
    author_count = posts.agg(approx_count_distinct("author_id")).first()[0]
    block_count = 1 + author_count // _AUTHORS_PER_BLOCK
    liker_id = col("liker_id")
    bloom_filter = build_author_bloom_filter(posts, block_count)
    likes = cast_posts(posts).select("lang", explode("liker_ids").alias("liker_id"))
    if block_count <= max_broadcast_blocks:
        likes = likes.withColumn("count", lit(1))
        bloom_filter = broadcast(bloom_filter)
    else:
        likes = likes.groupBy("lang", "liker_id").count()

    bit_checks = (
        col(word).bitwiseAND(mask) != 0
        for word, mask in _bloom_bit_masks(liker_id).items()
    )
    is_author = reduce(and_, bit_checks, liker_id.isNotNull())
    non_author_likes = F.sum(when(is_author, 0).otherwise(col("count")))
    return (
        join_lookup(
            likes.select("*", _bloom_block_index(liker_id, block_count)),
            bloom_filter,
            ["block"],
            "left",
        )
        .groupBy("lang")
        .agg(
            F.sum("count").alias("likes"),
            (non_author_likes / F.sum("count")).alias("ratio"),
        )
    )


def _bloom_block_index(user_id: Column, block_count: int) -> Column:
    return pmod(xxhash64(user_id), lit(block_count)).alias("block")


def _bloom_bit_masks(user_id: Column) -> dict[str, Column]:
    """Return a single-bit mask for each word of a block, using six bits each of a second hash."""
    mask_hash = xxhash64(user_id, lit("bits"))
    one = lit(1).cast("long")
    offsets = (
        shiftright(mask_hash, 6 * i).bitwiseAND(63) for i in range(len(_BLOCK_WORDS))
    )
    masks = (call_function("shiftleft", one, offset.cast("int")) for offset in offsets)
    return dict(zip(_BLOCK_WORDS, masks, strict=True))
