"""Read and write exports as plain or gzipped JSON Lines files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.types import StructType

from postlake.operators import raw_lines
from postlake.schema import EXPORTED_POST_SCHEMA
from postlake.sources.text_files import read_lines

# JSON treats a carriage return as whitespace, so only a line feed ends a record.
LINE_END = "\n"


def read_export(
    spark: SparkSession, path: str, schema: StructType = EXPORTED_POST_SCHEMA
) -> DataFrame:
    """Read an export with an explicit schema, returning one row per non-blank line.

    Every line goes through ``parse_posts``, so the result does not depend on how lines are split
    across files. ``unreadable_line`` holds the raw text of a malformed line if no part of its post
    key can be parsed, and is null otherwise. ``mistyped`` flags posts in which a value was set to
    null because of a type mismatch.
    """
    parse_error = col("fault")
    missing_key = col("blog_id").isNull() & col("post_id").isNull()
    return _read_parsed_lines(spark, path, schema).select(
        *schema.names,
        when(missing_key & parse_error.isNotNull(), col("line")).alias(
            "unreadable_line"
        ),
        (~missing_key & parse_error.isNotNull()).alias("mistyped"),
    )


def filter_post_rows(df: DataFrame) -> DataFrame:
    """Drop unparseable lines and diagnostic columns from the output of ``read_export``."""
    return df.filter(col("unreadable_line").isNull()).drop(
        "unreadable_line", "mistyped"
    )


def read_posts(
    spark: SparkSession, path: str, schema: StructType = EXPORTED_POST_SCHEMA
) -> DataFrame:
    """Read the posts in an export, skipping unparseable lines."""
    return filter_post_rows(read_export(spark, path, schema))


def scan_export(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per non-blank line, flagging lines that do not match the export schema.

    In addition to the post columns, the result has a ``corrupt`` flag and the raw text of each
    corrupt line in ``corrupt_line``.
    """
    is_corrupt = col("fault").isNotNull()
    return _read_parsed_lines(spark, path, EXPORTED_POST_SCHEMA).select(
        *EXPORTED_POST_SCHEMA.names,
        is_corrupt.alias("corrupt"),
        when(is_corrupt, col("line")).alias("corrupt_line"),
    )


def infer_fields(spark: SparkSession, path: str) -> DataFrame:
    """Infer an export's schema from its data, returning ``(field, data_type, filled)``."""
    return raw_lines.infer_field_types(read_lines(spark, path, LINE_END))


def write_export(df: DataFrame, path: str, compression: str = "gzip") -> None:
    """Write ``df`` as JSON Lines to a new directory, omitting null fields."""
    df.write.json(path, compression=compression)


def _read_parsed_lines(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    lines_df = read_lines(spark, path, LINE_END).filter(~raw_lines.is_blank())
    return raw_lines.parse_posts(lines_df, schema)
