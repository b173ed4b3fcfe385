"""Post schemas for the export, the daily feed and the stored table."""

from collections.abc import Collection

from pyspark.sql.types import (
    ArrayType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Post IDs are only unique within a blog, so the key is composite.
POST_KEY = ("blog_id", "post_id")
PARTITION_COLUMNS = ("lang", "year")
ID_LIST_COLUMNS = ("liker_ids", "commenter_ids")

# One export record. comment_count is a string because exports usually quote it.
EXPORTED_POST_SCHEMA = StructType(
    [
        StructField("blog_id", LongType()),
        StructField("post_id", LongType()),
        StructField("lang", StringType()),
        StructField("url", StringType()),
        StructField("date_gmt", StringType()),
        StructField("title", StringType()),
        StructField("content", StringType()),
        StructField("author", StringType()),
        StructField("author_login", StringType()),
        StructField("author_id", LongType()),
        StructField("liker_ids", ArrayType(LongType())),
        StructField("like_count", IntegerType()),
        StructField("commenter_ids", ArrayType(LongType())),
        StructField("comment_count", StringType()),
    ]
)

# One daily feed record: a full snapshot of the post as of exported_at.
FEED_POST_SCHEMA = StructType(
    [
        StructField("feed_id", LongType()),
        StructField("batch_no", IntegerType()),
        StructField("exported_at", TimestampNTZType()),
        *EXPORTED_POST_SCHEMA,
    ]
)

# Columns that order the versions of a post; greater values are newer.
VERSION_COLUMNS = ("exported_at", "feed_id")

# Maps exported fields to their replacements in the flat schema. Other fields are stored unchanged.
_FLAT_FIELD_MAPPING = {
    "date_gmt": [
        StructField("year", IntegerType()),
        StructField("date_gmt", DateType()),
    ],
    "liker_ids": [StructField("liker_ids", StringType())],
    "commenter_ids": [StructField("commenter_ids", StringType())],
    "comment_count": [StructField("comment_count", IntegerType())],
}

# A post with only scalar columns and date_gmt truncated to a date.
FLAT_POST_SCHEMA = StructType(
    [
        flat_field
        for field in EXPORTED_POST_SCHEMA
        for flat_field in _FLAT_FIELD_MAPPING.get(field.name, [field])
    ]
)

# One table row. Adds the full timestamp, since date_gmt drops the time of day, and the version
# columns of posts from the feed. Posts from a full export have a null version.
STORED_POST_SCHEMA = StructType(
    [
        *FLAT_POST_SCHEMA,
        StructField("published_at", TimestampNTZType()),
        *(FEED_POST_SCHEMA[name] for name in VERSION_COLUMNS),
    ]
)


def select_exported_fields(names: Collection[str]) -> StructType:
    """Return the named fields of ``EXPORTED_POST_SCHEMA``, in schema order."""
    return StructType([field for field in EXPORTED_POST_SCHEMA if field.name in names])
