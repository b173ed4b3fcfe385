"""Helpers for reading Parquet datasets from a data directory and creating small DataFrames."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from postlake.sources import filesystem

# Spark's minimum split size is 4 MiB, and Parquet files can only be split at row group boundaries.
# Row groups rarely exceed 128 MiB.
_MIN_SPLIT_BYTES = 4 * 2**20
_ROW_GROUP_BYTES = 128 * 2**20


def dataset_path(data_dir: str, name: str) -> str:
    """Return the path of the named dataset."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_dataset(
    spark: SparkSession, data_dir: str, name: str, spread: bool = False
) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a single file or a directory.

    Set ``spread`` when downstream work, such as tokenisation, costs far more than the scan.
    A dataset whose few row groups would leave most cores idle is then repartitioned across all
    cores. Other datasets are never shuffled.
    """
    df = spark.read.parquet(dataset_path(data_dir, name))
    if spread and has_low_parallelism(df):
        return df.repartition(spark.sparkContext.defaultParallelism)
    return df


def has_low_parallelism(scan: DataFrame) -> bool:
    """Return whether a Parquet scan would use at most half of the cores. Reads no columns."""
    cores = scan.sparkSession.sparkContext.defaultParallelism
    size_bytes = filesystem.input_bytes(scan)
    if size_bytes <= cores // 2 * _MIN_SPLIT_BYTES:
        return True
    if size_bytes >= cores * _ROW_GROUP_BYTES:
        return False
    return scan.select(spark_partition_id()).distinct().count() <= cores // 2


def create_literal_df(
    spark: SparkSession, rows: Sequence[tuple], schema: StructType | str
) -> DataFrame:
    """Convert a small list of tuples to a DataFrame that can be read without a Python worker."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def materialise_small_result(df: DataFrame) -> DataFrame:
    """Collect a DataFrame known to be small to the driver and recreate it without its lineage."""
    return create_literal_df(df.sparkSession, df.collect(), df.schema)
