"""Helpers for reading and temporarily overriding the Spark session config."""

from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

_ROWS_PER_PARTITION = 20_000

_EXCLUDED_RULES = "spark.sql.adaptive.optimizer.excludedRules"
_EMPTY_STAGE_RULE = "org.apache.spark.sql.execution.adaptive.AQEPropagateEmptyRelation"


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    """Override the session config inside the block, then restore the previous values."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, str(value))
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def preserve_observations(spark: SparkSession) -> AbstractContextManager[None]:
    """Preserve metrics observed upstream of an empty shuffle for the duration of the block.

    AQE otherwise prunes the empty stage from the plan after it runs, discarding its observations.
    """
    rules = filter(None, [spark.conf.get(_EXCLUDED_RULES, None), _EMPTY_STAGE_RULE])
    return settings(spark, {_EXCLUDED_RULES: ",".join(rules)})


def get_scan_size_settings(spark: SparkSession, max_bytes: int) -> dict[str, int]:
    """Return config that caps scan partitions at ``max_bytes``, or the current limit if lower."""
    current_max_bytes = (
        spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    return {
        "spark.sql.files.maxPartitionBytes": min(current_max_bytes, max(max_bytes, 1))
    }


def estimate_shuffle_partitions(spark: SparkSession, row_count: int) -> int:
    """Estimate a partition count from the row count, capped at ``spark.sql.shuffle.partitions``.

    Use this when rows are far more expensive to process than their size suggests, since AQE sizes
    partitions by bytes alone.
    """
    return min(
        1 + row_count // _ROWS_PER_PARTITION,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
