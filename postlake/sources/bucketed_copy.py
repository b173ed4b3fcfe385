"""Write-once bucketed storage for key lookups that do not shuffle the stored rows."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from postlake.operators.joins import MAX_BROADCAST_KEYS, broadcast_if_small
from postlake.scratch import ScratchDirectory
from postlake.sources import filesystem
from postlake.sources.catalog import create_scratch_database, sql_literal

_BUCKETS = "_buckets"


@dataclass(frozen=True)
class BucketedCopy:
    """A Parquet directory bucketed by ``key`` that needs no permanent catalog entry."""

    spark: SparkSession
    path: str
    schema: str
    key: Sequence[str]

    def write(self, df: DataFrame) -> None:
        """Write ``df``, using ``spark.sql.shuffle.partitions`` as the bucket count."""
        num_buckets = self.spark.conf.get("spark.sql.shuffle.partitions")
        writer = df.hint("rebalance", *self.key).write.bucketBy(
            int(num_buckets), *self.key
        )
        with self._table_name() as name:
            writer.saveAsTable(
                name, "parquet", path=filesystem.qualify_path(self.spark, self.path)
            )
        filesystem.write_text(self.spark, f"{self.path}/{_BUCKETS}", num_buckets)

    def read(self) -> DataFrame:
        """Return all rows."""
        return self.spark.read.schema(self.schema).parquet(self.path)

    def fetch(
        self,
        keys: DataFrame,
        scratch: ScratchDirectory,
        max_broadcast_keys: int = MAX_BROADCAST_KEYS,
    ) -> DataFrame:
        """Return rows matching ``keys``, using a broadcast join if small, else a bucketed join."""
        keys, key_count = scratch.settle_counted(keys.select(*self.key))
        with self._table_name() as name:
            self.spark.sql(f"""
                CREATE TABLE {name} ({self.schema}) USING parquet
                CLUSTERED BY ({", ".join(self.key)})
                INTO {int(filesystem.read_text(self.spark, f"{self.path}/{_BUCKETS}"))} BUCKETS
                LOCATION {sql_literal(filesystem.qualify_path(self.spark, self.path))}
            """)
            keys = broadcast_if_small(keys, key_count, max_broadcast_keys)
            return scratch.settle(
                self.spark.table(name).join(keys, list(self.key), "left_semi")
            )

    @contextmanager
    def _table_name(self) -> Iterator[str]:
        """Yield a table name in a temporary database that is dropped on exit.

        Spark reads bucketing metadata only from the catalog. The table is external, so dropping it
        leaves its files in place.
        """
        with ScratchDirectory(self.spark, "catalog") as scratch:
            database = create_scratch_database(self.spark, scratch.path)
            try:
                yield f"{database}.bucketed_copy"
            finally:
                self.spark.sql(f"DROP DATABASE {database} CASCADE")
