"""Intermediate results materialised on shared storage, where they survive executor loss.

They are written as Parquet rather than with ``DataFrame.checkpoint``, so later steps benefit from
column pruning and the planner has accurate size statistics when choosing a join strategy.
"""

import tempfile
import uuid
from collections.abc import Iterable
from typing import Any, Self

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from postlake.sources import filesystem


def get_scratch_root(spark: SparkSession) -> str:
    """Return the folder named by ``spark.checkpoint.dir``.

    Only a session whose executors all run on this machine may do without the setting.
    """
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if context.master.startswith("local"):
        return tempfile.gettempdir()
    raise RuntimeError(
        "Set spark.checkpoint.dir to a folder that every executor can reach."
    )


class ScratchDirectory:
    """A uniquely named temporary directory under the scratch root.

    It is deleted at the end of a ``with`` block, or otherwise on application exit. To stage files
    before a move, pass their destination as ``inside``. The directory is then created there, with
    an underscore prefix so that readers skip it.
    """

    def __init__(
        self, spark: SparkSession, purpose: str, inside: str | None = None
    ) -> None:
        name = f"postlake-{purpose}-{uuid.uuid4().hex}"
        self.path = (
            f"{inside}/_{name}" if inside else f"{get_scratch_root(spark)}/{name}"
        )
        self._spark = spark
        self._file_system, self._folder = filesystem.resolve_hadoop_path(
            spark, self.path
        )
        self._file_system.mkdirs(self._folder)
        self._file_system.deleteOnExit(self._folder)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        self._file_system.delete(self._folder, True)
        self._file_system.cancelDeleteOnExit(self._folder)

    def remove(self, paths: Iterable[str]) -> None:
        """Delete paths under this directory early. Raise ``ValueError`` for any path outside it."""
        scratch_prefix = f"{filesystem.qualify_path(self._spark, self.path)}/"
        for path in paths:
            if not filesystem.qualify_path(self._spark, path).startswith(
                scratch_prefix
            ):
                raise ValueError(f"{path} is not part of {self.path}.")
            self._file_system.delete(
                filesystem.resolve_hadoop_path(self._spark, path)[1], True
            )

    def settle(self, df: DataFrame) -> DataFrame:
        """Materialise ``df`` as Parquet in this directory and read it back to truncate lineage."""
        path = f"{self.path}/{uuid.uuid4().hex}"
        df.write.parquet(path)
        return df.sparkSession.read.schema(df.schema).parquet(path)

    def settle_measured(
        self, df: DataFrame, aggregate: Column
    ) -> tuple[DataFrame, Any]:
        """Like ``settle``, but also return an aggregate observed during the write."""
        observation = Observation()
        materialised_df = self.settle(df.observe(observation, aggregate.alias("value")))
        return materialised_df, observation.get["value"]

    def settle_counted(self, df: DataFrame) -> tuple[DataFrame, int]:
        """Like ``settle``, but also return the row count."""
        return self.settle_measured(df, count("*"))


def settle(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in a scratch directory that lasts until the application exits."""
    return ScratchDirectory(df.sparkSession, "result").settle(df)
