"""Jobs that load exports into the table and export the table's contents."""

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, count_if, lit, when

from postlake.operators import raw_lines
from postlake.operators.cleaning import flatten_posts, cast_posts, unflatten_posts
from postlake.operators.feed import get_first_arrivals
from postlake.operators.joins import broadcast_if_small, join_lookup, join_null_safe
from postlake.operators.quality import (
    DuplicateKeysError,
    repeated_keys,
    require_unique_keys,
)
from postlake.schema import EXPORTED_POST_SCHEMA, POST_KEY, select_exported_fields
from postlake.scratch import ScratchDirectory, settle
from postlake.session import preserve_observations
from postlake.sources import filesystem, json_lines
from postlake.sources.datasets import create_literal_df
from postlake.sources.post_table import PostTable
from postlake.sources.text_files import build_oversized_file_filter

log = logging.getLogger(__name__)

_TEXT_COLUMNS = ("url", "title", "content", "author", "author_login")
_METADATA_SCHEMA = select_exported_fields(
    set(EXPORTED_POST_SCHEMA.names) - set(_TEXT_COLUMNS)
)


class ParsedExport(NamedTuple):
    """An export's ``posts``, their metadata without text (``outline``), and parse error counts.

    Unreadable lines contain no post. Mistyped lines contain a post in which a type mismatch set a
    value to null. The counts are None if the export has not been read yet.
    """

    posts: DataFrame
    outline: DataFrame
    unreadable_lines: int | None
    mistyped_lines: int | None


@contextmanager
def open_export(
    spark: SparkSession, path: str, store_outline: bool = True
) -> Iterator[ParsedExport]:
    """Open a JSON-lines export for repeated queries within a ``with`` block.

    Every query on JSON has to decompress and scan it in full. A single pass therefore materialises
    the much smaller metadata (``outline``), which serves all validation and statistics. Text
    columns are included only if a single task would otherwise have to decompress them again.

    Callers that read the metadata exactly once can disable ``store_outline``. Parse errors are then
    counted during that read, and exiting the context blocks until it completes.
    """
    has_oversized_files = build_oversized_file_filter(spark.read.text(path)) is not None
    parsed = json_lines.read_export(
        spark, path, EXPORTED_POST_SCHEMA if has_oversized_files else _METADATA_SCHEMA
    )
    track_errors = (
        _materialise_with_error_counts
        if store_outline or has_oversized_files
        else _observe_parse_errors
    )
    with track_errors(parsed) as (rows, error_counts):
        post_rows = json_lines.filter_post_rows(rows)
        posts = post_rows if has_oversized_files else json_lines.read_posts(spark, path)
        yield ParsedExport(posts, post_rows.drop(*_TEXT_COLUMNS), *error_counts)


def load_export(input_path: str, table: PostTable) -> None:
    """Load a JSON-lines export into the table using ``load_posts``."""
    # After validation, the keys are only reread to compare them against an existing table.
    table_exists = filesystem.exists(table.spark, table.location)
    with open_export(table.spark, input_path, store_outline=table_exists) as export:
        load_posts(export.posts, table, export.outline)


def load_posts(
    posts: DataFrame, table: PostTable, metadata: DataFrame | None = None
) -> None:
    """Append the posts that are not yet in the table, creating it if needed.

    The load is idempotent: rerunning completes an interrupted load and is a no-op after a finished
    one. Duplicate post keys raise ``DuplicateKeysError`` before anything is created.
    Keys are read from ``metadata`` if it is provided.
    """
    keys = (posts if metadata is None else metadata).select(*POST_KEY)
    require_unique_keys(keys)
    _append_missing(posts, keys, table)


def append_all_posts(posts: DataFrame, table: PostTable) -> None:
    """Append every row without checking keys, creating the table if needed."""
    table.declare().append(flatten_posts(posts))


def append_new_posts(updates: DataFrame, table: PostTable) -> None:
    """Append the first record received for each post not yet in the table, ignoring the rest."""
    _append_missing(
        get_first_arrivals(updates), updates.select(*POST_KEY).distinct(), table
    )


def load_batches(feed: DataFrame, table: PostTable, rejects_path: str) -> DataFrame:
    """Append the feed batch by batch, rejecting entire batches that have duplicate post keys.

    The duplicate keys are written to the new directory ``rejects_path``. Returns one row per batch,
    with its ``status`` and the table's row count after that batch.

    Keys are not compared across batches. Records loaded by a previous run are skipped based on
    ``feed_id``, so an interrupted run is safe to retry.
    """
    spark = table.spark
    duplicates = repeated_keys(feed, within=["batch_no"])
    duplicates.write.parquet(rejects_path)
    duplicate_counts = (
        spark.read.schema(duplicates.schema)
        .parquet(rejects_path)
        .groupBy("batch_no")
        .count()
    )
    batch_sizes = feed.groupBy("batch_no").agg(count("*").alias("n_rows"))
    batches = sorted(
        batch_sizes.join(duplicate_counts, "batch_no", "left")
        .fillna({"count": 0})
        .collect()
    )

    is_first_run = table.declare().is_empty()
    with table.scanning():
        table_row_count = 0 if is_first_run else table.read().count()
    batch_results = []
    for batch_no, row_count, duplicate_key_count in batches:
        if duplicate_key_count:
            log.warning(
                "Refused batch %d; its repeated keys are in %s.", batch_no, rejects_path
            )
        else:
            batch = feed.filter(col("batch_no") == batch_no)
            if is_first_run:
                table.append(flatten_posts(batch))
                table_row_count += row_count
            else:
                table_row_count += _append_missing_to_nonempty(
                    batch, batch.select("feed_id"), table
                )
        status = "refused" if duplicate_key_count else "loaded"
        batch_results.append(
            (batch_no, row_count, duplicate_key_count, status, table_row_count)
        )
    return create_literal_df(
        spark,
        batch_results,
        "batch_no int, n_rows bigint, duplicate_keys bigint, status string, table_rows bigint",
    )


def load_raw_lines(
    lines: DataFrame, table: PostTable, quarantine_path: str
) -> DataFrame:
    """Load the valid ``(line_id, file_name, line)`` rows and return an audit row for every line.

    ``outcome`` is the first match among 'blank', 'malformed', 'mistyped', 'no_key', 'duplicate'
    (an earlier valid line has the same key) and 'loaded'. Non-blank rejected lines are written to
    the new directory ``quarantine_path`` with their file name, text and reason. Audit rows for
    loaded lines also include the key and the typed values.
    """
    outcome = col("outcome")
    with ScratchDirectory(table.spark, "raw-lines") as scratch:
        parsed = scratch.settle(
            raw_lines.parse_posts(lines).withColumn(
                "fault", coalesce("fault", when(~raw_lines.has_key(), "no_key"))
            )
        )
        # Restricting the lookup to duplicate keys usually avoids shuffling the posts.
        first_lines, duplicate_key_count = scratch.settle_counted(
            parsed.filter(col("fault").isNull())
            .groupBy(*POST_KEY)
            .agg(F.min("line_id").alias("first_line_id"), count("*").alias("n_lines"))
            .filter(col("n_lines") > 1)
        )
        first_lines = broadcast_if_small(first_lines, duplicate_key_count)
        duplicate_outcome = when(col("line_id") > col("first_line_id"), "duplicate")
        classified = join_lookup(parsed, first_lines, POST_KEY, "left").withColumn(
            "outcome", coalesce("fault", duplicate_outcome, lit("loaded"))
        )

        rejected = classified.filter(~outcome.isin("loaded", "blank"))
        rejected.select(
            "line_id", "file_name", "line", outcome.alias("reason")
        ).write.parquet(quarantine_path)
        valid_posts = classified.filter(outcome == "loaded")
        _append_missing(valid_posts, valid_posts.select(*POST_KEY), table)

        audit_columns = (*POST_KEY, "lang", "year", "comment_count")
        values = (
            when(outcome == "loaded", col(name)).alias(name) for name in audit_columns
        )
        return settle(cast_posts(classified).select("line_id", "outcome", *values))


def export_table(table: PostTable, output_path: str) -> DataFrame:
    """Write the table to a new directory as gzipped JSON lines, and read the output back."""
    posts = unflatten_posts(table.read())
    with table.scanning():
        json_lines.write_export(posts, output_path)
    return json_lines.read_posts(table.spark, output_path, posts.schema)


@contextmanager
def _materialise_with_error_counts(
    rows: DataFrame,
) -> Iterator[tuple[DataFrame, list[int]]]:
    """Yield a temporary materialised copy of an export's rows, and its parse error counts."""
    with ScratchDirectory(rows.sparkSession, "export") as scratch:
        materialised, error_counts = scratch.settle_measured(
            rows, _parse_error_counts()
        )
        _log_parse_errors(error_counts)
        yield materialised, error_counts


@contextmanager
def _observe_parse_errors(rows: DataFrame) -> Iterator[tuple[DataFrame, list[None]]]:
    """Count parse errors as rows are read and log them on exit, even on ``DuplicateKeysError``."""
    observation = Observation()
    try:
        with preserve_observations(rows.sparkSession):
            yield rows.observe(observation, _parse_error_counts().alias("faults")), [
                None,
                None,
            ]
    except DuplicateKeysError:
        _log_parse_errors(observation.get["faults"])
        raise
    _log_parse_errors(observation.get["faults"])


def _parse_error_counts() -> Column:
    return array(count("unreadable_line"), count_if("mistyped"))


def _log_parse_errors(error_counts: list[int]) -> None:
    if any(error_counts):
        log.warning(
            "%d lines hold no post, and %d a value of the wrong type.", *error_counts
        )


def _append_missing(posts: DataFrame, keys: DataFrame, table: PostTable) -> None:
    """Append the ``posts`` that are not yet in the table. Their ``keys`` must be unique."""
    if table.declare().is_empty():
        table.append(flatten_posts(posts))
    else:
        _append_missing_to_nonempty(posts, keys, table)


def _append_missing_to_nonempty(
    posts: DataFrame, keys: DataFrame, table: PostTable
) -> int:
    """Append missing posts to a non-empty table, and return the number of rows added.

    Missing posts are identified by key alone. Full rows are joined only if the table contains some
    but not all of them. The keys of a small batch are broadcast to avoid shuffling all the keys of
    a large table.
    """
    rows = flatten_posts(posts)
    with ScratchDirectory(table.spark, "append") as scratch, table.scanning():
        incoming_keys, incoming_count = scratch.settle_counted(keys)
        incoming_keys = broadcast_if_small(incoming_keys, incoming_count)
        existing_keys = table.read().select(keys.columns).distinct()
        key_overlap = join_null_safe(
            existing_keys, incoming_keys, keys.columns, "left_semi"
        )
        matched_keys, matched_count = scratch.settle_counted(key_overlap)
        log.info(
            "%s already holds %d of the %d posts.",
            table.name,
            matched_count,
            incoming_count,
        )
        if matched_count:
            rows = join_null_safe(
                rows,
                broadcast_if_small(matched_keys, matched_count),
                keys.columns,
                "left_anti",
            )
        if matched_count < incoming_count:
            table.append(rows)
    return incoming_count - matched_count
