"""Persist mergeable user sketches per language and year for approximate distinct counts."""

from pyspark.sql import DataFrame, SparkSession

from postlake.operators import sketches

_SKETCH_SCHEMA = "lang string, year int, posts bigint, authors binary, likers binary"


def write_user_sketches(posts: DataFrame, path: str) -> None:
    """Append an export's user sketches to ``path``, keeping those of earlier exports."""
    sketches.build_user_sketches(posts).write.mode("append").parquet(path)


def estimate_users_from_sketches(spark: SparkSession, path: str) -> DataFrame:
    """Estimate distinct authors and likers from the sketches in ``path`` without reading posts."""
    return sketches.merge_user_sketches(spark.read.schema(_SKETCH_SCHEMA).parquet(path))
