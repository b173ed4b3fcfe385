"""Append-only storage for incrementally computed results.

Each journal entry writes to its own directory and commits by writing a marker file last. A failed
write leaves an uncommitted directory that readers ignore, so it is safe to retry. Only one writer
may run at a time.
"""

import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import LongType, StructField, StructType

from postlake.operators.grouping import max_row_per_group
from postlake.operators.joins import broadcast_if_small, join_null_safe
from postlake.sources import filesystem
from postlake.sources.datasets import create_literal_df

_FINISHED = "_FINISHED"


@dataclass(frozen=True, order=True)
class JournalEntry:
    """The sequence number and output directory of a journal entry."""

    number: int
    path: str


@dataclass(frozen=True)
class Journal:
    """An append-only log of numbered entries under one directory."""

    spark: SparkSession
    path: str

    def newest_first(self) -> Iterator[JournalEntry]:
        """Yield committed entries, newest first. Commit markers are checked lazily."""
        return self._marked(reversed(self._folders()))

    def first(self) -> JournalEntry:
        """Return the oldest committed entry. The journal must not be empty."""
        return next(self._marked(self._folders()))

    def finished(self, after: int = -1) -> list[JournalEntry]:
        """Return the committed entries with a sequence number above ``after``, oldest first."""
        return sorted(
            takewhile(lambda entry: entry.number > after, self.newest_first())
        )

    def unfinished(self) -> list[str]:
        """Return the directories of uncommitted entries, whether failed or in progress."""
        paths = {f"{self.path}/{name}" for name in self._folders()}
        return sorted(paths - {entry.path for entry in self.finished()})

    def next_number(self) -> int:
        """Return the last committed sequence number plus one, or 0 if the journal is empty."""
        return next((entry.number + 1 for entry in self.newest_first()), 0)

    def is_empty(self) -> bool:
        """Return True if no entry has been committed yet."""
        return self.next_number() == 0

    @contextmanager
    def step(self, number: int | None = None) -> Iterator[JournalEntry]:
        """Yield a new entry to write to, and commit it if the block succeeds."""
        number = self.next_number() if number is None else number
        entry = JournalEntry(
            number, f"{self.path}/{number:08d}-{uuid.uuid4().hex[:12]}"
        )
        yield entry
        filesystem.write_text(self.spark, f"{entry.path}/{_FINISHED}", "")

    def _folders(self) -> list[str]:
        return filesystem.find(self.spark, self.path, "[0-9]*")

    def _marked(self, dir_names: Iterable[str]) -> Iterator[JournalEntry]:
        for name in dir_names:
            if filesystem.exists(self.spark, f"{self.path}/{name}/{_FINISHED}"):
                yield JournalEntry(int(name.split("-")[0]), f"{self.path}/{name}")


class KeyedStateStore:
    """A journal-backed store of keyed rows with upsert semantics.

    Each entry stores a delta of changed rows, and the latest write for a key wins. A full snapshot
    is written every ``fold_after`` writes, which caps the number of directories a reader has to
    merge.
    """

    def __init__(
        self,
        journal: Journal,
        name: str,
        schema: str,
        key: Sequence[str],
        fold_after: int = 16,
    ) -> None:
        self._journal = journal
        self._name = name
        self._schema = StructType.fromDDL(schema)
        self._stored_schema = StructType(
            [*self._schema, StructField("step", LongType())]
        )
        self._key = list(key)
        self._fold_after = fold_after

    def read(self, keys_df: DataFrame | None = None) -> DataFrame:
        """Return the latest row per key, optionally limited to the distinct keys in ``keys_df``.

        ``keys_df`` is counted to decide whether to broadcast it, so it should be materialized.
        """
        paths = self._folders()
        df = self._read(paths)
        if keys_df is not None and paths:
            keys_df = broadcast_if_small(keys_df.select(*self._key), keys_df.count())
            df = join_null_safe(df, keys_df, self._key, "left_semi")
        if len(paths) > 1:
            df = max_row_per_group(df, self._key, ["step"])
        return df.drop("step")

    def write(self, entry: JournalEntry, updates_df: DataFrame) -> DataFrame:
        """Upsert rows, one per key, in the open ``entry`` and return them read back from storage.

        The rows are not visible to ``read`` until the entry is committed.
        """
        df = updates_df.select(*self._schema.names, lit(entry.number).alias("step"))
        df = df.to(self._stored_schema)
        paths, subdir = self._folders(), "changed"
        if len(paths) >= self._fold_after:
            df = max_row_per_group(
                self._read(paths).unionByName(df), self._key, ["step"]
            )
            subdir = "all"
        output_path = f"{entry.path}/{self._name}/{subdir}"
        df.write.parquet(output_path)
        return (
            self._read([output_path]).filter(col("step") == entry.number).drop("step")
        )

    def _folders(self) -> list[str]:
        spark, paths = self._journal.spark, []
        for entry in self._journal.newest_first():
            store_dir = f"{entry.path}/{self._name}"
            if filesystem.exists(spark, f"{store_dir}/all"):
                return [*paths, f"{store_dir}/all"]
            if filesystem.exists(spark, f"{store_dir}/changed"):
                paths.append(f"{store_dir}/changed")
        return paths

    def _read(self, paths: list[str]) -> DataFrame:
        spark = self._journal.spark
        if not paths:
            return create_literal_df(spark, [], self._stored_schema)
        return spark.read.schema(self._stored_schema).parquet(*paths)
