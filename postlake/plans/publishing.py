"""Publish the table for other engines as plain Parquet, partitioned by language and year.

The table's own folders retain replaced rows, and only the catalog tracks which are current. A
publication needs no catalog or log: each file name encodes a fingerprint of the source files and
the number of files in its set.
"""

import re
import uuid
from collections import defaultdict
from collections.abc import Mapping, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, lit, xxhash64

from postlake.schema import FLAT_POST_SCHEMA, PARTITION_COLUMNS
from postlake.scratch import ScratchDirectory
from postlake.session import get_scan_size_settings, settings
from postlake.sources import filesystem
from postlake.sources.datasets import create_literal_df
from postlake.sources.post_table import (
    SMALL_FILE_SHARE,
    Partition,
    PostTable,
    get_rebalance_settings,
    rebalance_partitions,
    sort_for_data_skipping,
)

HIVE_DEFINITION = "_table.hql"

_FILE_NAME = re.compile(
    r"(?P<attempt>(?P<source>\w+)-\w+)-\d+-of-(?P<files>\d+)\.parquet"
)


def publish(table: PostTable, path: str) -> list[str]:
    """Incrementally publish changed partitions to ``path``.

    Returns the superseded files and folders. The publication matches the table once the caller
    deletes them, and may contain duplicates until then. Rerunning completes an interrupted publish
    and is a no-op if the publication is up to date.
    """
    spark, path = table.spark, filesystem.qualify_path(table.spark, path)
    is_new = not filesystem.exists(spark, f"{path}/{HIVE_DEFINITION}")
    if is_new and filesystem.find(spark, path, "*"):
        raise FileExistsError(f"{path} holds something other than a publication.")
    with table.open().scanning():
        table_files = table.files()
        fingerprints = _fingerprint_partitions(spark, table_files)
        if is_new:
            filesystem.write_text(
                spark, f"{path}/{HIVE_DEFINITION}", build_hive_ddl(table, path)
            )
        files = _list_files_by_folder(spark, path)
        outdated = {
            p: fp
            for p, fp in fingerprints.items()
            if not _find_complete_file_set(files[p.folder], fp)
        }
        if outdated:
            fragmented = {p for p in outdated if _is_fragmented(table, table_files[p])}
            _publish_partitions(table, outdated, fragmented, path)

    files = _list_files_by_folder(spark, path)
    # An empty partition has no published file set, so its folder is superseded.
    current = {
        p.folder: fp
        for p, fp in fingerprints.items()
        if _find_complete_file_set(files[p.folder], fp)
    }
    lang_folders = {folder.split("/")[0] for folder in current}
    superseded = (
        set(filesystem.find(spark, path, "{lang=*,_postlake-*}")) - lang_folders
    )
    for folder in filesystem.find(spark, path, "lang=*/year=*"):
        if folder in current:
            stale = set(files[folder]) - set(
                _find_complete_file_set(files[folder], current[folder])
            )
            superseded |= {f"{folder}/{name}" for name in stale}
        elif folder.split("/")[0] in lang_folders:
            superseded.add(folder)
    return sorted(f"{path}/{name}" for name in superseded)


def read_published_posts(spark: SparkSession, path: str) -> DataFrame:
    """Read the published posts directly from Parquet, without a catalog."""
    return (
        spark.read.schema(FLAT_POST_SCHEMA)
        .parquet(path)
        .select(*FLAT_POST_SCHEMA.names)
    )


def build_hive_ddl(table: PostTable, path: str) -> str:
    """Return HiveQL that creates an external table at ``path`` and syncs its partitions."""
    column_defs = {
        f.name: f"`{f.name}` {f.dataType.simpleString().upper()}"
        for f in FLAT_POST_SCHEMA
    }
    partitions = ", ".join(column_defs.pop(name) for name in PARTITION_COLUMNS)
    columns = ",\n  ".join(column_defs.values())
    location = re.sub(r"['\\]", r"\\\g<0>", path)
    return (
        f"CREATE EXTERNAL TABLE IF NOT EXISTS {table.name}_published (\n  {columns}\n)\n"
        f"PARTITIONED BY ({partitions})\nSTORED AS PARQUET\nLOCATION '{location}';\n\n"
        f"MSCK REPAIR TABLE {table.name}_published SYNC PARTITIONS;\n"
    )


def _fingerprint_partitions(
    spark: SparkSession, files: Mapping[Partition, Sequence[str]]
) -> dict[Partition, str]:
    """Fingerprint each partition by hashing its file URIs, relying on files being immutable."""
    files_df = create_literal_df(
        spark,
        [(*partition, uris) for partition, uris in files.items()],
        "lang string, year int, uris array<string>",
    )
    digest = aggregate(
        "uris", lit(0).cast("long"), lambda acc, uri: acc.bitwiseXOR(xxhash64(uri))
    )
    fingerprints = files_df.select(*PARTITION_COLUMNS, F.hex(digest))
    return {Partition(lang, year): fp for lang, year, fp in fingerprints.collect()}


def _is_fragmented(table: PostTable, uris: Sequence[str]) -> bool:
    """Return whether a partition has multiple files with a small average size."""
    if len(uris) == 1:
        return False
    total_bytes = filesystem.folder_bytes(
        table.spark, unquote(uris[0]).rpartition("/")[0]
    )
    return total_bytes / len(uris) < table.file_bytes * SMALL_FILE_SHARE


def _list_files_by_folder(spark: SparkSession, path: str) -> dict[str, list[str]]:
    files = defaultdict(list)
    for file in filesystem.find(spark, path, "lang=*/year=*/*.parquet"):
        folder, _, name = file.rpartition("/")
        files[folder].append(name)
    return files


def _find_complete_file_set(file_names: Sequence[str], fingerprint: str) -> list[str]:
    """Return the files of one completed write attempt for ``fingerprint``, or an empty list."""
    attempts = defaultdict(list)
    for match in filter(None, map(_FILE_NAME.fullmatch, file_names)):
        attempts[match["attempt"]].append(match[0])
        if match["source"] == fingerprint and len(attempts[match["attempt"]]) == int(
            match["files"]
        ):
            return attempts[match["attempt"]]
    return []


def _publish_partitions(
    table: PostTable,
    fingerprints: Mapping[Partition, str],
    fragmented: set[Partition],
    path: str,
) -> None:
    """Write the partitions to a hidden staging directory, then move each file to its final path.

    Only ``fragmented`` partitions are shuffled; the others do not need compaction.
    """
    spark = table.spark
    attempt_id = uuid.uuid4().hex[:12]
    rows_to_copy, rows_to_compact = (
        table.read_partitions(partitions).select(*FLAT_POST_SCHEMA.names)
        for partitions in (fingerprints.keys() - fragmented, fragmented)
    )
    rows = sort_for_data_skipping(
        rows_to_copy.unionByName(rebalance_partitions(rows_to_compact))
    )
    # Parquet is more compact than shuffle data, so halve the scan size to balance the sort tasks.
    task_size_settings = get_rebalance_settings(
        table.file_bytes
    ) | get_scan_size_settings(spark, table.file_bytes // 2)
    with ScratchDirectory(spark, "publication", inside=path) as staging:
        staging_path = f"{staging.path}/rows"
        with settings(spark, task_size_settings):
            rows.write.partitionBy(*PARTITION_COLUMNS).parquet(staging_path)
        files = _list_files_by_folder(spark, staging_path)
        for partition, fingerprint in fingerprints.items():
            folder, file_names = partition.folder, files[partition.folder]
            if file_names:
                filesystem.make_folder(spark, f"{path}/{folder}")
            for number, name in enumerate(file_names, start=1):
                target_name = (
                    f"{fingerprint}-{attempt_id}-{number}-of-{len(file_names)}.parquet"
                )
                filesystem.move(
                    spark,
                    f"{staging_path}/{folder}/{name}",
                    f"{path}/{folder}/{target_name}",
                )
