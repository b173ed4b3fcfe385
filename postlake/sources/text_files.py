"""Read plain or compressed UTF-8 text files line by line."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, monotonically_increasing_id

from postlake.operators.joins import join_lookup
from postlake.scratch import settle
from postlake.sources import filesystem

# These compression formats are not splittable, so each file is read by a single task.
_UNSPLITTABLE = r"\.(gz|deflate|zst|lz4|snappy)\z"

# Below this size, processing a file in one task is faster than shuffling its lines.
_WORTH_DEALING_BYTES = 8 * 2**20


def read_lines(
    spark: SparkSession, path: str, line_end: str | None = None
) -> DataFrame:
    """Return one row per line, in the column ``line``. By default CR, LF and CRLF end a line."""
    text_df = spark.read.text(path, lineSep=line_end)
    if (oversized := build_oversized_file_filter(text_df)) is None:
        return as_lines(text_df)
    return as_lines(text_df.filter(~oversized)).union(
        _repartition_lines(text_df.filter(oversized))
    )


def as_lines(text_df: DataFrame) -> DataFrame:
    """Select the ``value`` column of a text file scan as ``line``."""
    return text_df.select(col("value").alias("line"))


def build_oversized_file_filter(text_df: DataFrame) -> Column | None:
    """Return a predicate matching the files that would cause straggler tasks.

    These files are unsplittable and larger than twice the input size per core; a single gzipped
    export is the usual case. Spark applies the predicate to the file listing, so it reads no data.
    Return None if there are no such files.
    """
    total_bytes = filesystem.input_bytes(text_df)
    num_cores = text_df.sparkSession.sparkContext.defaultParallelism
    max_bytes = max(2 * total_bytes // num_cores, _WORTH_DEALING_BYTES)
    if total_bytes <= max_bytes:
        return None
    metadata = col("_metadata")
    oversized = metadata["file_name"].rlike(_UNSPLITTABLE) & (
        metadata["file_size"] > max_bytes
    )
    # A scan with no files has no partitions, which is known at planning time without running a job.
    return oversized if text_df.filter(oversized).rdd.getNumPartitions() else None


def _repartition_lines(text_df: DataFrame) -> DataFrame:
    """Like ``as_lines``, but repartition across all cores so that scan tasks only decompress.

    Partitioning by row ID also spreads duplicates, and avoids the sort in a round-robin shuffle.
    """
    return as_lines(text_df).repartition(monotonically_increasing_id())


def read_numbered_lines(
    spark: SparkSession, path: str, line_end: str | None = None
) -> DataFrame:
    """Return ``(line_id, file_name, line)``, numbered from 1 by file name and position in the file.

    This avoids a global sort of the text. A task reads each file split in order, so a line's
    number is its position in the split plus the line count of all preceding splits.
    """
    split_key = ["file_name", "piece_start"]
    lines_df = settle(
        spark.read.text(path, lineSep=line_end).select(
            col("_metadata.file_path").alias("file_name"),
            col("_metadata.file_block_start").alias("piece_start"),
            monotonically_increasing_id().alias("serial"),
            col("value").alias("line"),
        )
    )
    # The unpartitioned window covers only one row per file split, i.e. per scan task.
    preceding_lines = F.sum("lines").over(Window.orderBy(*split_key)) - col("lines")
    offsets_df = settle(
        lines_df.groupBy(*split_key)
        .agg(count("*").alias("lines"), F.min("serial").alias("first_serial"))
        .select(*split_key, (preceding_lines + 1 - col("first_serial")).alias("shift"))
    )
    return join_lookup(lines_df, offsets_df, split_key).select(
        (col("serial") + col("shift")).alias("line_id"), "file_name", "line"
    )
