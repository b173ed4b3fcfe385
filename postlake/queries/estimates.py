"""Approximate queries based on sketches or sampling."""

from pyspark.sql import DataFrame, SparkSession

from postlake.operators import sampling, sketches
from postlake.plans.people_counts import (
    write_user_sketches,
    estimate_users_from_sketches,
)
from postlake.scratch import ScratchDirectory
from postlake.sources.datasets import dataset_path, read_dataset


def approx_distinct_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write user sketches per language and year, then merge them to estimate distinct users."""
    path = ScratchDirectory(spark, "people").path
    write_user_sketches(read_dataset(spark, data_dir, "posts"), path)
    return estimate_users_from_sketches(spark, path)


def approx_blog_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quartiles and tail quantiles of posts per blog and likes per post and per liker."""
    return sketches.compute_size_quantiles(read_dataset(spark, data_dir, "posts"))


def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter words (at least 0.1% of all occurrences) in bounded memory."""
    posts = read_dataset(spark, data_dir, "posts", spread=True)
    return sketches.find_heavy_hitter_words(posts, min_share=0.001)


def approx_non_author_like_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the share of likes from non-authors per language, using a Bloom filter."""
    return sketches.estimate_non_author_share(read_dataset(spark, data_dir, "posts"))


def sample_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate total, English, liked and commented post counts from a 10% sample."""
    sample = sampling.sample_dataset(
        spark, dataset_path(data_dir, "posts"), chance=1 / 10
    )
    return sampling.estimate_counts(sample, one_in=10)
