"""Helpers for running this package's NumPy and Arrow code in Spark's Python workers."""

import io
import zipfile
from collections.abc import Callable, Iterator
from functools import cache, partial
from importlib.util import find_spec
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8

import postlake
from postlake.scratch import ScratchDirectory
from postlake.sources import filesystem

Batches = Iterator[pa.RecordBatch]

# Several copies of each batch are held off-heap, and by default a batch can reach 64 MB.
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 2 * 2**20


def sanitise_text(column: str) -> Column:
    """Cast ``column`` to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def map_batches(
    df: DataFrame, func: Callable[..., Batches], schema: str, **kwargs: object
) -> DataFrame:
    """Apply ``func`` to each partition's Arrow batches, forwarding any keyword arguments."""
    prepare_workers(df.sparkSession)
    return df.mapInArrow(partial(func, **kwargs), schema)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions.

    Passing this explicitly to ``repartition`` stops adaptive query execution from coalescing
    partitions that are small but expensive to process.
    """
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@cache
def prepare_workers(spark: SparkSession) -> None:
    """Ensure workers can import this package, and set a small Arrow batch size if none is set."""
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, _BATCH_BYTES)
    if not _workers_have_package(spark):
        _ship_package(spark)


def _workers_have_package(spark: SparkSession) -> bool:
    def probe(batches: Batches) -> Batches:
        for _ in batches:
            yield pa.record_batch({"found": [find_spec("postlake") is not None]})

    return (
        spark.range(1, numPartitions=1)
        .mapInArrow(probe, "found boolean")
        .collect()[0]
        .found
    )


def _ship_package(spark: SparkSession) -> None:
    """Make postlake importable on all executors, including those added later."""
    package_dir = Path(postlake.__file__).parent
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for source in package_dir.rglob("*.py"):
            archive.writestr(
                str(source.relative_to(package_dir.parent)), source.read_bytes()
            )
    staging_dir = filesystem.qualify_path(spark, ScratchDirectory(spark, "code").path)
    jar_name = f"{staging_dir.rpartition('/')[2]}.jar"
    filesystem.write_bytes(spark, f"{staging_dir}/{jar_name}", buffer.getvalue())
    spark.sparkContext.addPyFile(f"{staging_dir}/{jar_name}")
    # Tasks in an isolated session only receive that session's artifacts, which must be JARs.
    if spark.conf.get("spark.sql.artifact.isolation.enabled").lower() == "true":
        spark._jsparkSession.addArtifact(buffer.getvalue(), jar_name)
