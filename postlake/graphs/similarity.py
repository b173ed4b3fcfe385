"""Blog audience similarity, measured as the Jaccard index of the blogs' likers."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    log2,
    sequence,
    struct,
    when,
)

from postlake.operators.joins import join_in_tiles, join_lookup
from postlake.operators.likes import get_blog_likers
from postlake.scratch import ScratchDirectory, settle

_PAIR = ["one", "other", "both_sizes"]

# Require one extra prefix match for every this many likers of required overlap. This prunes large
# blogs that share a liker by chance without comparing their full audiences.
_LIKERS_PER_WITNESS = 8
# Size bands per doubling of audience size. Only likers of more than _FEW_BLOGS blogs use banding.
_BANDS_PER_DOUBLING = 4
_FEW_BLOGS = 32


def find_similar_audiences(
    posts: DataFrame,
    min_jaccard: Fraction = Fraction(1, 5),
    min_shared: int = 3,
    blogs_per_slice: int = 1000,
) -> DataFrame:
    """Find all blog pairs whose likers meet both ``min_jaccard`` and ``min_shared`` (inclusive).

    Returns ``(blog_a, blog_b, shared, jaccard)``. The result is exact.

    A self-join on the liker would be quadratic for the most active likers. Positional filtering
    (Xiao et al., 2008) avoids that. Each blog's likers are ordered by ascending activity, and a
    liker generates a candidate pair only if both blogs have enough remaining likers to meet the
    thresholds. Likers after the last prefix match are then looked up for the candidates only.
    """
    if not 0 < min_jaccard <= 1 or min_shared < 1:
        raise ValueError(
            "min_jaccard must lie in (0, 1], and min_shared be at least 1."
        )
    shared = col("shared")
    both_sizes = col("both_sizes")
    min_overlap = _min_required_overlap(both_sizes, min_jaccard, min_shared)
    with ScratchDirectory(posts.sparkSession, "similar-blogs") as scratch:
        pruned_likers = scratch.settle(
            _prune_likers(scratch.settle(get_blog_likers(posts)), min_shared)
        )
        likers = scratch.settle(_with_remaining_likers(pruned_likers))
        candidates = scratch.settle(
            generate_candidate_pairs(likers, min_jaccard, min_shared, blogs_per_slice)
            .filter(
                (col("a") < col("b"))
                & (_max_prefix_overlap(col("left")) >= min_overlap)
            )
            .groupBy(
                col("a.blog_id").alias("one"),
                col("b.blog_id").alias("other"),
                both_sizes,
            )
            .agg(
                count("*").alias("shared"),
                F.max("reach").alias("counted_to"),
                F.max("left").alias("at_most"),
            )
            .filter(
                (shared * _LIKERS_PER_WITNESS > min_overlap)
                & (col("at_most") >= min_overlap)
            )
        )
        return settle(
            candidates.select(*_PAIR, "shared")
            .union(_find_suffix_matches(candidates, likers, blogs_per_slice))
            .groupBy(*_PAIR)
            .agg(F.sum("shared").alias("shared"))
            .filter(shared >= min_overlap)
            .select(
                least("one", "other").alias("blog_a"),
                greatest("one", "other").alias("blog_b"),
                "shared",
                (shared / (both_sizes - shared)).alias("jaccard"),
            )
        )


def generate_candidate_pairs(
    likers: DataFrame, min_jaccard: Fraction, min_shared: int, blogs_per_slice: int
) -> DataFrame:
    """Join each liker's blogs ``a`` with their blogs ``b`` in the same or a higher size band.

    A blog of size n with s remaining likers can only match sizes up to s + s / min_jaccard - n.
    Both bands are part of the join key, so blogs in bands beyond that are never paired.
    """
    num = min_jaccard.numerator
    denom = min_jaccard.denominator
    size = col("size")
    max_overlap = _max_prefix_overlap(col("left"))
    min_size = ceil(size * num / denom)
    max_size = floor(
        least(max_overlap * (num + denom) / num - size, size * denom / num)
    )

    def size_band(blog_size: Column) -> Column:
        band = floor(_BANDS_PER_DOUBLING * log2(blog_size))
        return when(col("reach") > _FEW_BLOGS, band).otherwise(0)

    def explode_bands(
        side: str, other_side: str, low: Column, high: Column
    ) -> DataFrame:
        return likers.filter((max_overlap >= min_shared) & (low <= high)).select(
            "user_id",
            "reach",
            struct("size", "blog_id", "left").alias(side),
            size_band(size).alias(f"{side}_band"),
            explode(sequence(size_band(low), size_band(high))).alias(
                f"{other_side}_band"
            ),
        )

    smaller = explode_bands("a", "b", size, max_size)
    larger = explode_bands("b", "a", min_size, least(size, max_size))
    join_keys = ["user_id", "reach", "a_band", "b_band"]
    return join_in_tiles(smaller, larger, join_keys, blogs_per_slice).withColumns(
        {"both_sizes": col("a.size") + col("b.size"), "left": least("a.left", "b.left")}
    )


def _prune_likers(likers: DataFrame, min_shared: int) -> DataFrame:
    """Add the blog's ``size`` and the liker's ``reach``, and drop rows that cannot match."""
    blog_sizes = likers.groupBy("blog_id").agg(count("*").alias("size"))
    user_reach = likers.groupBy("user_id").agg(count("*").alias("reach"))
    with_size = join_lookup(
        likers, blog_sizes.filter(col("size") >= min_shared), ["blog_id"]
    )
    return join_lookup(with_size, user_reach.filter(col("reach") > 1), ["user_id"])


def _with_remaining_likers(likers: DataFrame) -> DataFrame:
    """Add ``left``, the number of the blog's likers whose ``reach`` is at least this liker's.

    The window runs over counts grouped by reach. Distinct reach values sum to at most the row
    count N, so even the largest blog's window partition has fewer than sqrt(2N) rows.
    """
    remaining = F.sum("count").over(
        Window.partitionBy("blog_id").orderBy(desc("reach"))
    )
    counts = (
        likers.groupBy("blog_id", "reach")
        .count()
        .withColumn("left", remaining)
        .drop("count")
    )
    return join_lookup(likers, counts, ["blog_id", "reach"])


def _find_suffix_matches(
    candidates: DataFrame, likers: DataFrame, rows_per_slice: int
) -> DataFrame:
    """Return one row per shared liker with a higher reach than all of the pair's prefix matches."""
    likers_a = likers.select(col("blog_id").alias("one"), "user_id", "reach")
    likers_b = likers.select(col("blog_id").alias("other"), "user_id")
    probes = join_in_tiles(candidates, likers_a, ["one"], rows_per_slice)
    probes = probes.filter(col("reach") > col("counted_to"))
    return join_lookup(probes, likers_b, ["other", "user_id"], "left_semi").select(
        *_PAIR, lit(1)
    )


def _min_required_overlap(
    both_sizes: Column, min_jaccard: Fraction, min_shared: int
) -> Column:
    """Return the minimum number of likers that two blogs must share."""
    num = min_jaccard.numerator
    denom = min_jaccard.denominator
    return greatest(lit(min_shared), ceil(both_sizes * num / (num + denom)))


def _max_prefix_overlap(left: Column) -> Column:
    """Return the largest required overlap for which this liker is still in the prefix."""
    return floor(left * _LIKERS_PER_WITNESS / (_LIKERS_PER_WITNESS - 1))
