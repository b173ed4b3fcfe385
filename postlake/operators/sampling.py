"""Reproducible sampling of posts and sample-based estimates."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    least,
    lit,
    pmod,
    regexp_replace,
    sqrt,
    xxhash64,
)

from postlake.functions.hashes import draw
from postlake.functions.values import list_length
from postlake.operators.cleaning import cast_posts
from postlake.operators.grouping import top_n_per_group
from postlake.operators.joins import join_null_safe
from postlake.schema import POST_KEY
from postlake.sources import filesystem

DEFAULT_SIZE = 100
DEFAULT_SEED = 42

_HASH_BUCKETS = 2**53


def sample_rows(
    rows: DataFrame, size: int = DEFAULT_SIZE, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return a Bernoulli sample of about ``size`` rows, or all rows if there are fewer.

    The sample is reproducible as long as the input partitioning is unchanged.
    """
    return rows.sample(fraction=_sampling_fraction(size, rows.count()), seed=seed)


def sample_by_key(
    posts: DataFrame, size: int = DEFAULT_SIZE, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample about ``size`` posts by hashing the post key.

    The result is independent of row order and partitioning. Rows with the same key are sampled
    together, and a larger sample is a superset of every smaller one.
    """
    return posts.filter(draw(seed, *POST_KEY) < _sampling_fraction(size, posts.count()))


def sample_blogs(
    posts: DataFrame, size: int = DEFAULT_SIZE, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return all posts of about ``size`` blogs, sampled uniformly regardless of post count."""
    blog_count = posts.select("blog_id").distinct().count()
    return posts.filter(draw(seed, "blog_id") < _sampling_fraction(size, blog_count))


def sample_per_language(
    posts: DataFrame, size: int = DEFAULT_SIZE, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return a stratified sample of ``size`` post keys per language, with a sampling ``weight``."""
    post_keys = cast_posts(posts).select("lang", *POST_KEY).distinct()
    weight = count("*") / least(count("*"), lit(max(size, 1)))
    weights = post_keys.groupBy("lang").agg(weight.alias("weight"))
    sampled = top_n_per_group(
        post_keys, ["lang"], [draw(seed, *POST_KEY), *POST_KEY], size
    )
    return join_null_safe(sampled, weights, ["lang"]).select(
        "lang", "place", *POST_KEY, "weight"
    )


def sample_dataset(
    spark: SparkSession, path: str, chance: float, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample each row of the Parquet posts dataset at ``path`` with probability ``chance``.

    Rows are selected by a hash of the post key, relative file path and row index. Duplicates are
    therefore sampled independently, and the same files yield the same sample regardless of dataset
    location or cluster size.
    """
    depth = len(re.split("/+", filesystem.qualify_path(spark, path)))
    relative_path = regexp_replace(
        "_metadata.file_path", rf"\A(?:[^/]*/*){{{depth}}}", ""
    )
    row_hash = xxhash64(lit(seed), relative_path, "_metadata.row_index", *POST_KEY)
    return spark.read.parquet(path).filter(
        pmod(row_hash, lit(_HASH_BUCKETS)) < round(chance * _HASH_BUCKETS)
    )


def sample_dataset_rows(
    spark: SparkSession, path: str, size: int = DEFAULT_SIZE, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Run ``sample_dataset`` with the sampling fraction that yields about ``size`` rows."""
    return sample_dataset(
        spark, path, _sampling_fraction(size, spark.read.parquet(path).count()), seed
    )


def estimate_counts(sample: DataFrame, one_in: int) -> DataFrame:
    """Estimate population counts and their standard errors from a one-in-``one_in`` sample."""
    measures = {
        "posts": lit(True),
        "en_posts": col("lang") == "en",
        "liked_posts": list_length(col("liker_ids")) > 0,
        "commented_posts": list_length(col("commenter_ids")) > 0,
    }
    estimate = col("sampled") * one_in
    return (
        sample.agg(
            *(count_if(condition).alias(name) for name, condition in measures.items())
        )
        .unpivot([], list(measures), "measure", "sampled")
        .withColumns({"estimate": estimate, "std_error": sqrt(estimate * (one_in - 1))})
    )


def _sampling_fraction(size: int, population: int) -> float:
    if size < 0:
        raise ValueError(f"A sample cannot have {size} members.")
    return min(1.0, size / max(population, 1))
