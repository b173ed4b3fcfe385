"""Shared test helpers for building posts and comparing results with reference SQL."""

import gzip
import json
import math
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime, timedelta
from operator import itemgetter
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from postlake.schema import FEED_POST_SCHEMA, EXPORTED_POST_SCHEMA
from postlake.sources.datasets import create_literal_df

_DUCKDB_TYPES = {
    "bigint": "BIGINT",
    "int": "INTEGER",
    "double": "DOUBLE",
    "boolean": "BOOLEAN",
    "string": "VARCHAR",
    "date": "DATE",
    "timestamp_ntz": "TIMESTAMP",
    "array<bigint>": "BIGINT[]",
}


def post(blog_id: int | None, post_id: int | None, **fields: object) -> dict:
    """Build an exported post record, defaulting unspecified fields to null."""
    return (
        dict.fromkeys(EXPORTED_POST_SCHEMA.names)
        | {"blog_id": blog_id, "post_id": post_id}
        | fields
    )


def make_feed_row(
    feed_id: int, batch_no: int, offset_hours: float, snapshot: dict
) -> dict:
    """Build a feed row for a post snapshot exported ``offset_hours`` after the start of 2020."""
    exported_at = datetime(2020, 1, 1) + timedelta(hours=offset_hours)
    return {
        "feed_id": feed_id,
        "batch_no": batch_no,
        "exported_at": exported_at,
    } | snapshot


def create_posts_df(spark: SparkSession, posts: Iterable[dict]) -> DataFrame:
    return create_literal_df(
        spark,
        list(map(itemgetter(*EXPORTED_POST_SCHEMA.names), posts)),
        EXPORTED_POST_SCHEMA,
    )


def create_feed_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return create_literal_df(
        spark, list(map(itemgetter(*FEED_POST_SCHEMA.names), rows)), FEED_POST_SCHEMA
    )


def read_dataset_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def write_lines(path: Path, lines: Iterable[str | dict]) -> str:
    """Write one string or JSON-encoded dict per line, using gzip if the path ends in ``.gz``."""
    text = "".join(
        f"{line if isinstance(line, str) else json.dumps(line)}\n" for line in lines
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(
        gzip.compress(text.encode()) if path.suffix == ".gz" else text.encode()
    )
    return str(path)


def read_json_records(directory: Path) -> list[dict]:
    """Read and sort the records from a directory's plain and gzipped JSON Lines files."""
    texts = [file.read_bytes() for file in directory.glob("*.json")]
    texts += [
        gzip.decompress(file.read_bytes()) for file in directory.glob("*.json.gz")
    ]
    return sorted(
        (json.loads(line) for text in texts for line in text.splitlines()), key=str
    )


def local_path(location: str) -> Path:
    return Path(location.removeprefix("file:"))


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, with nulls first."""
    return in_order(df.select(*(columns or df.columns)).collect())


def in_order(rows: Iterable[Sequence]) -> list[tuple]:
    return sorted((tuple(row) for row in rows), key=_sort_key)


def get_final_plan(df: DataFrame) -> str:
    """Run the query and return the final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def counted_work(spark: SparkSession) -> Iterator[Counter]:
    """Yield counts of rows ``read``, ``shuffled`` and ``written``, populated on block exit."""
    context = spark.sparkContext._jsc.sc()
    metrics = Counter()
    first_stage_id = context.dagScheduler().nextStageId()
    yield metrics
    context.listenerBus().waitUntilEmpty()
    for stage_id in range(first_stage_id, context.dagScheduler().nextStageId()):
        stage = context.statusStore().lastStageAttempt(stage_id)
        metrics["read"] += stage.inputRecords()
        metrics["shuffled"] += stage.shuffleWriteRecords()
        metrics["written"] += stage.outputRecords()


def run_sql(statement: str, data_dir: str) -> duckdb.DuckDBPyConnection:
    """Run SQL in DuckDB, registering each Parquet dataset in ``data_dir`` as a view."""
    connection = duckdb.connect()
    for dataset in Path(data_dir).glob("*.parquet"):
        files = dataset / "*.parquet" if dataset.is_dir() else dataset
        connection.execute(
            f"CREATE VIEW {dataset.stem} AS FROM read_parquet('{files}')"
        )
    return connection.execute(statement)


def assert_matches_sql(df: DataFrame, statement: str, data_dir: str) -> None:
    """Assert that column names, types and rows match the SQL result, ignoring row order."""
    expected = run_sql(statement, data_dir)
    expected_schema = [
        (name, str(sql_type)) for name, sql_type, *_ in expected.description
    ]
    actual_schema = [(name, _DUCKDB_TYPES[data_type]) for name, data_type in df.dtypes]
    assert actual_schema == expected_schema, (actual_schema, expected_schema)
    assert_same_rows(df.collect(), expected.fetchall())


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that rows match, ignoring order and allowing for floating-point rounding."""
    actual = in_order(actual)
    expected = in_order(expected)
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), (row, expected_row)
    assert len(actual) == len(expected), (len(actual), len(expected))


def _values_match(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-10, abs_tol=1e-14)
    return one == other


def _sort_key(value: object) -> tuple:
    if isinstance(value, list | tuple):
        return True, [_sort_key(item) for item in value]
    return (False,) if value is None else (True, value)
