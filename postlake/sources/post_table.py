"""The posts table: a flat Parquet table in the catalog, partitioned by language and year."""

import atexit
import json
import re
import secrets
from collections import defaultdict
from collections.abc import Collection
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager
from datetime import date
from typing import NamedTuple, Self
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from postlake.schema import PARTITION_COLUMNS, STORED_POST_SCHEMA
from postlake.scratch import ScratchDirectory
from postlake.session import settings
from postlake.sources import filesystem
from postlake.sources.catalog import create_scratch_database, sql_literal
from postlake.sources.journal import JournalEntry, Journal

DEFAULT_NAME = "postlake.posts"
DEFAULT_FILE_BYTES = 256 * 2**20

# Files below this fraction of the table's target file size count as small files.
SMALL_FILE_SHARE = 1 / 8

_LAST_REWRITE = "postlake.last_rewrite"
_REWRITTEN_PARTITIONS = "_partitions.json"
_MAX_CONCURRENT_CATALOG_CALLS = 8

# Spark's partition directory naming: the null placeholder and the characters it percent-encodes.
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_PARTITION_ESCAPE_PATTERN = re.compile(r"""[\x01-\x1f"#%'*/:=?\[\\\]^{\x7f]""")


class Partition(NamedTuple):
    """A table partition, identified by language and year. Either value may be null."""

    lang: str | None
    year: int | None

    @property
    def spec(self) -> str:
        """The partition spec used in SQL statements."""
        return f"PARTITION (lang = {sql_literal(self.lang)}, year = {sql_literal(self.year)})"

    @property
    def folder(self) -> str:
        """The relative path of the Hive-style partition directory."""
        return f"lang={_encode_partition_value(self.lang)}/year={_encode_partition_value(self.year)}"


class PostTable:
    """An external catalog table of posts. Nothing is created until ``declare`` is called.

    Data files are never modified or deleted. Writes either append rows, or rewrite whole partitions
    under ``rewrites/`` and update their catalog locations once the rewrite is committed.
    The table must therefore be read by name, and supports only one writer at a time.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str = DEFAULT_NAME,
        location: str | None = None,
        file_bytes: int = DEFAULT_FILE_BYTES,
    ) -> None:
        """``name`` is ``database.table``; the location defaults to its place in the warehouse."""
        if not re.fullmatch(r"\w+\.\w+", name, re.ASCII):
            raise ValueError(f"Expected a name like database.table, got {name!r}.")
        self.database, table_name = name.lower().split(".")
        warehouse_dir = spark.conf.get("spark.sql.warehouse.dir")
        self.location = filesystem.qualify_path(
            spark, location or f"{warehouse_dir}/{self.database}.db/{table_name}"
        )
        self.spark = spark
        self.name = name
        self.file_bytes = file_bytes
        self._rewrites = Journal(spark, f"{self.location}/rewrites")

    @classmethod
    def temporary(
        cls, spark: SparkSession, scratch: ScratchDirectory | None = None
    ) -> Self:
        """Return an undeclared table in a new scratch database that is dropped on exit."""
        scratch_path = (scratch or ScratchDirectory(spark, "table")).path
        database = create_scratch_database(spark, scratch_path)
        atexit.register(_drop_scratch_database, spark, database)
        return cls(spark, f"{database}.posts", f"{scratch_path}/posts")

    @property
    def ddl(self) -> str:
        """The ``CREATE TABLE`` statement, derived from the table schema."""
        columns = ",\n".join(
            f"  {field.name} {field.dataType.simpleString().upper()}"
            for field in STORED_POST_SCHEMA
        )
        return (
            f"CREATE TABLE IF NOT EXISTS {self.name} (\n{columns}\n)\nUSING parquet\n"
            f"PARTITIONED BY ({', '.join(PARTITION_COLUMNS)})\n"
            f"LOCATION {sql_literal(self.location)}"
        )

    def declare(self) -> Self:
        """Create the database and table if missing, and sync the catalog with storage.

        This recovers partitions written externally or left unregistered by an interrupted load,
        and applies committed rewrites that the catalog does not fully reflect yet.
        """
        if not self.spark.catalog.tableExists(self.name):
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.database}")
            filesystem.make_folder(self.spark, self.location)
            self.spark.sql(self.ddl)
        metadata = json.loads(
            self.spark.sql(f"DESCRIBE EXTENDED {self.name} AS JSON").first()[0]
        )
        if filesystem.qualify_path(self.spark, metadata["location"]) != self.location:
            raise ValueError(
                f"{self.name} is stored at {metadata['location']}, not {self.location}."
            )
        last_rewrite = int(metadata.get("table_properties", {}).get(_LAST_REWRITE, -1))
        if (
            set(filesystem.find(self.spark, self.location, "lang=*/year=*"))
            - self._registered()
        ):
            # In some catalogs, partition recovery resets every partition to its original location.
            last_rewrite = -1
            self._note_last_rewrite(last_rewrite)
            self.spark.catalog.recoverPartitions(self.name)
        self._switch_to(self._rewrites.finished(after=last_rewrite))
        return self

    def open(self) -> Self:
        """Like ``declare``, but raise if the table location does not exist."""
        if not filesystem.exists(self.spark, self.location):
            raise FileNotFoundError(f"There is no table at {self.location}.")
        return self.declare()

    def is_empty(self) -> bool:
        """Return True if no partitions are registered in the catalog."""
        return not self._registered()

    def read(self) -> DataFrame:
        """Read the table by name, with columns in schema order."""
        return self.spark.table(self.name).select(*STORED_POST_SCHEMA.names)

    def read_days(self, start_date: date, end_date: date) -> DataFrame:
        """Read the posts in an inclusive date range, pruning partitions by year."""
        return self.read().filter(
            col("year").between(start_date.year, end_date.year)
            & col("date_gmt").between(start_date, end_date)
        )

    def read_partitions(self, partitions: Collection[Partition]) -> DataFrame:
        """Read the given partitions, pruning all others."""
        return self.read().filter(in_partitions(partitions))

    def files(self) -> dict[Partition, list[str]]:
        """List the URIs of each partition's current data files without opening them."""
        files_by_partition = defaultdict(list)
        for uri in self.read().inputFiles():
            lang, year = map(_decode_partition_value, unquote(uri).split("/")[-3:-1])
            partition = Partition(lang, None if year is None else int(year))
            # Match the format of _metadata.file_path, which omits an empty URI authority.
            files_by_partition[partition].append(uri.replace(":///", ":/", 1))
        return dict(files_by_partition)

    def scanning(self) -> AbstractContextManager[None]:
        """Return a context manager that tunes Spark for scanning many skewed partitions.

        By default Spark launches one listing task per directory, and overestimates the cost of
        opening small files so much that the large files are packed into the same few tasks.
        """
        num_cores = self.spark.sparkContext.defaultParallelism
        return settings(
            self.spark,
            {
                "spark.sql.sources.parallelPartitionDiscovery.parallelism": num_cores,
                "spark.sql.files.openCostInBytes": 2**18,
            },
        )

    def append(self, df: DataFrame) -> None:
        """Append rows to the table, which must already be declared."""
        columns = self.spark.table(self.name).columns
        with self._write_settings():
            sort_for_data_skipping(
                rebalance_partitions(df.select(*columns))
            ).write.insertInto(self.name)

    def write_folders(self, df: DataFrame) -> None:
        """Write the partition directories of a new table without updating the catalog."""
        self._write(rebalance_partitions(df), self.location)

    def replace_partitions(
        self, partitions: Collection[Partition], df: DataFrame
    ) -> None:
        """Overwrite ``partitions`` with ``df``; any of them with no rows in ``df`` becomes empty.

        Readers see the old files until the new ones are complete. Each task writes one file per
        table partition it holds rows for; use ``rebalance_partitions`` to get evenly sized files.
        """
        if not partitions:
            return
        with self._rewrites.step() as rewrite:
            self._write(df, rewrite.path)
            manifest_path = f"{rewrite.path}/{_REWRITTEN_PARTITIONS}"
            filesystem.write_text(
                self.spark, manifest_path, json.dumps(list(partitions))
            )
        self._switch_to([rewrite])

    def superseded_folders(self) -> list[str]:
        """List partition directories superseded by rewrites, and directories left by failed writes.

        The table no longer references them. They are safe to delete once all queries that started
        before the last rewrite have finished.
        """
        superseded = [f"{self.location}/_temporary", *self._rewrites.unfinished()]
        base_paths = {}
        for rewrite in self._rewrites.finished():
            for partition in self._rewritten_by(rewrite):
                superseded.append(
                    f"{base_paths.get(partition, self.location)}/{partition.folder}"
                )
                base_paths[partition] = rewrite.path
        return [path for path in superseded if filesystem.exists(self.spark, path)]

    def _write(self, df: DataFrame, path: str) -> None:
        sorted_df = sort_for_data_skipping(df.select(*STORED_POST_SCHEMA.names))
        with self._write_settings():
            sorted_df.write.partitionBy(*PARTITION_COLUMNS).parquet(path)

    def _write_settings(self) -> AbstractContextManager[None]:
        # Hadoop commits everything in the staging directory for this attempt ID. With the default
        # of 0, it would also commit files left behind by a killed write.
        attempt_conf = {
            "mapreduce.job.application.attempt.id": 1 + secrets.randbits(30)
        }
        return settings(
            self.spark, get_rebalance_settings(self.file_bytes) | attempt_conf
        )

    def _rewritten_by(self, rewrite: JournalEntry) -> list[Partition]:
        manifest = filesystem.read_text(
            self.spark, f"{rewrite.path}/{_REWRITTEN_PARTITIONS}"
        )
        return [Partition(*values) for values in json.loads(manifest)]

    def _registered(self) -> set[str]:
        return {
            folder
            for (folder,) in self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()
        }

    def _switch_to(self, rewrites: list[JournalEntry]) -> None:
        """Point partition locations at committed rewrites. All partitions stay available."""
        if not rewrites:
            return
        locations = {
            partition: f"LOCATION {sql_literal(f'{rewrite.path}/{partition.folder}')}"
            for rewrite in rewrites
            for partition in self._rewritten_by(rewrite)
        }
        registered = self._registered()
        clauses = [
            f"{p.spec} SET {loc}"
            for p, loc in locations.items()
            if p.folder in registered
        ]
        to_add = [
            f"{p.spec} {loc}"
            for p, loc in locations.items()
            if p.folder not in registered
        ]
        if to_add:
            clauses.append(f"ADD {' '.join(to_add)}")
        with ThreadPoolExecutor(_MAX_CONCURRENT_CATALOG_CALLS) as pool:
            list(pool.map(self._alter, clauses))
        self._note_last_rewrite(rewrites[-1].number)
        self.spark.catalog.refreshTable(self.name)

    def _note_last_rewrite(self, number: int) -> None:
        self._alter(f"SET TBLPROPERTIES ('{_LAST_REWRITE}' = '{number}')")

    def _alter(self, clause: str) -> None:
        self.spark.sql(f"ALTER TABLE {self.name} {clause}")


def in_partitions(partitions: Collection[Partition]) -> Column:
    """Return a predicate matching flattened posts in any number of given partitions."""
    partition_keys = [
        sql_literal(f"{'' if year is None else year}/{lang or ''}")
        for lang, year in partitions
    ]
    key_expr = "concat(ifnull(string(year), ''), '/', ifnull(lang, ''))"
    return expr(
        f"{key_expr} IN ({', '.join(partition_keys)})" if partition_keys else "false"
    )


def rebalance_partitions(df: DataFrame) -> DataFrame:
    """Rebalance rows by the partition columns; Spark splits skewed partitions across tasks."""
    return df.hint("rebalance", *PARTITION_COLUMNS)


def get_rebalance_settings(file_bytes: int = DEFAULT_FILE_BYTES) -> dict[str, int]:
    """Return the AQE settings that make ``rebalance_partitions`` target the given file size."""
    return {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": file_bytes,
        # Per-file overhead dominates small writes, so they also benefit from using all cores.
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": 1,
    }


def sort_for_data_skipping(df: DataFrame) -> DataFrame:
    """Sort each output file by date so that date filters can skip most Parquet pages.

    The partition columns come first because the writer would otherwise re-sort by them alone.
    """
    return df.sortWithinPartitions(*PARTITION_COLUMNS, "date_gmt")


def _encode_partition_value(value: str | int | None) -> str:
    if value is None:
        return _HIVE_DEFAULT_PARTITION
    return _PARTITION_ESCAPE_PATTERN.sub(
        lambda match: f"%{ord(match[0]):02X}", str(value)
    )


def _decode_partition_value(folder: str) -> str | None:
    encoded_value = folder.partition("=")[2]
    return None if encoded_value == _HIVE_DEFAULT_PARTITION else unquote(encoded_value)


def _drop_scratch_database(spark: SparkSession, database: str) -> None:
    if SparkSession.getActiveSession() is spark:
        spark.sql(f"DROP DATABASE IF EXISTS {database} CASCADE")
