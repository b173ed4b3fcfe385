"""Conversions between the export, typed and storage schemas for posts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, year

from postlake.functions import values
from postlake.schema import (
    EXPORTED_POST_SCHEMA,
    ID_LIST_COLUMNS,
    STORED_POST_SCHEMA,
    VERSION_COLUMNS,
)


def cast_posts(posts: DataFrame) -> DataFrame:
    """Cast the string fields of exported posts to typed values; unparseable ones become null.

    Casts ``comment_count`` to an integer and replaces an empty ``lang`` with null. Adds
    ``published_at``, ``post_day`` and ``year``, all derived from a single parse of ``date_gmt`` so
    that they are always consistent.
    """
    return posts.withColumns(
        {
            "lang": values.language(col("lang")),
            "comment_count": values.whole_number(col("comment_count")),
            "published_at": values.clock_time(col("date_gmt")),
        }
    ).withColumns(
        {"post_day": col("published_at").cast("date"), "year": year("published_at")}
    )


def cast_dated_posts(posts: DataFrame) -> DataFrame:
    """Apply ``cast_posts`` and keep only posts with a parseable publication timestamp."""
    return cast_posts(posts).filter(col("published_at").isNotNull())


def flatten_posts(posts: DataFrame) -> DataFrame:
    """Convert exported or delivered posts to the table's flat storage schema."""
    missing_version_cols = {
        name: lit(None).cast(STORED_POST_SCHEMA[name].dataType)
        for name in VERSION_COLUMNS
        if name not in posts.columns
    }
    id_strings = {name: values.join_ids(col(name)) for name in ID_LIST_COLUMNS}
    return (
        cast_posts(posts)
        .withColumns(
            {"date_gmt": col("post_day"), **id_strings, **missing_version_cols}
        )
        .select(*STORED_POST_SCHEMA.names)
    )


def unflatten_posts(stored_posts: DataFrame) -> DataFrame:
    """Restore the export columns from stored posts, with id arrays and ``yyyy-MM-dd`` dates."""
    id_arrays = {name: values.split_ids(col(name)) for name in ID_LIST_COLUMNS}
    restored = stored_posts.withColumns(
        {"date_gmt": col("date_gmt").cast("string"), **id_arrays}
    )
    return restored.select(*EXPORTED_POST_SCHEMA.names)


def to_export_schema(stored_posts: DataFrame) -> DataFrame:
    """Convert stored posts to the export schema that all operators accept, with full timestamps."""
    restored = unflatten_posts(stored_posts.withColumn("date_gmt", col("published_at")))
    return restored.withColumn("comment_count", col("comment_count").cast("string"))
