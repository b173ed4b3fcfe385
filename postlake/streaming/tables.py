"""Streaming ingestion and upserts into a posts table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit
from pyspark.sql.streaming import StreamingQuery

from postlake.operators import raw_lines
from postlake.operators.cleaning import flatten_posts
from postlake.plans.merging import merge_deliveries
from postlake.schema import (
    PARTITION_COLUMNS,
    POST_KEY,
    STORED_POST_SCHEMA,
    select_exported_fields,
)
from postlake.session import settings
from postlake.sources.post_table import PostTable, get_rebalance_settings
from postlake.streaming.base import AVAILABLE_NOW, Schedule


class PostIngest:
    """Ingests raw JSON lines exactly once into flat Parquet, partitioned by language and year.

    A line is stored if it is a single JSON object with a valid post key; other fields become null
    on a type mismatch. Keys are not deduplicated. All other non-blank lines are quarantined.

    Spark's file sink records each committed micro-batch's files in a metadata log in the output
    directory. Readers use that log, so files from failed attempts are never visible.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._path = path

    def start(
        self, lines_df: DataFrame, schedule: Schedule = AVAILABLE_NOW
    ) -> list[StreamingQuery]:
        """Start the ingestion and quarantine queries for a stream of ``(file_name, line)``.

        The quarantine query parses only the post key.
        """
        lines_df = lines_df.filter(~raw_lines.is_blank())
        valid_df = raw_lines.parse_posts(lines_df).filter(raw_lines.has_key())
        posts_df = flatten_posts(valid_df).hint("rebalance", *PARTITION_COLUMNS)
        rejected_df = (
            raw_lines.parse_posts(lines_df, select_exported_fields(POST_KEY))
            .filter(~raw_lines.has_key())
            .select(
                "file_name", "line", coalesce("fault", lit("no_key")).alias("reason")
            )
        )
        writers = {
            "posts": posts_df.writeStream.partitionBy(*PARTITION_COLUMNS),
            "quarantine": rejected_df.writeStream,
        }
        with settings(self._spark, get_rebalance_settings()):
            return [
                schedule.start(
                    self._spark,
                    writer.format("parquet").option("path", f"{self._path}/{name}"),
                    f"{self._path}/checkpoints/{name}",
                )
                for name, writer in writers.items()
            ]

    def read(self) -> DataFrame:
        """Return the posts ingested so far."""
        posts_df = self._spark.read.schema(STORED_POST_SCHEMA).parquet(
            f"{self._path}/posts"
        )
        return posts_df.select(*STORED_POST_SCHEMA.names)

    def quarantined(self) -> DataFrame:
        """Return the lines quarantined so far as ``(file_name, line, reason)``."""
        reader = self._spark.read.schema("file_name string, line string, reason string")
        return reader.parquet(f"{self._path}/quarantine")


def start_merge_stream(
    feed_df: DataFrame,
    table: PostTable,
    checkpoint_dir: str,
    schedule: Schedule = AVAILABLE_NOW,
) -> StreamingQuery:
    """Upsert each micro-batch of a feed stream into the table, keeping each post's latest version.

    The versions stored in the table are the only state. The merge is idempotent: a micro-batch
    replayed after a failure contains no newer versions, so it is a no-op.
    """

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        merge_deliveries(batch_df, table)

    table.declare()
    return schedule.start(
        table.spark, feed_df.writeStream.foreachBatch(upsert_batch), checkpoint_dir
    )
