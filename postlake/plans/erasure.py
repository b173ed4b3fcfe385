"""User data erasure: delete users' posts and remove their IDs from all other posts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    lit,
    size,
    struct,
    when,
    xxhash64,
)

from postlake.functions.values import join_ids, ids_or_empty, split_ids
from postlake.operators.joins import broadcast_if_small, join_lookup
from postlake.schema import ID_LIST_COLUMNS, PARTITION_COLUMNS
from postlake.scratch import ScratchDirectory
from postlake.sources.post_table import Partition, PostTable, rebalance_partitions

# The file and row index distinguish a stored row from its duplicates.
_ROW_LOCATION_COLUMNS = ["file", "row"]


def erase_users(table: PostTable, users: DataFrame) -> list[str]:
    """Rewrite the partitions that reference any ``user_id`` in ``users``.

    Deletes their posts and removes their IDs from all lists; like and comment counts are unchanged.
    Only ID columns are scanned to find the affected partitions. Each is swapped to its new files
    once they are complete, so an interrupted run loses no data and can be finished by rerunning.

    Returns the directories that the table no longer reads. They may still contain these users'
    data, so erasure is only permanent once the caller has deleted them.
    """
    with ScratchDirectory(table.spark, "erasure") as scratch, table.open().scanning():
        user_ids, user_count = scratch.settle_counted(
            users.select("user_id").dropna().distinct()
        )
        id_arrays = (ids_or_empty(split_ids(col(name))) for name in ID_LIST_COLUMNS)
        exploded_ids = explode(concat(array("author_id"), *id_arrays)).alias("user_id")
        user_refs = _add_row_location(table.read()).select(
            *_ROW_LOCATION_COLUMNS, *PARTITION_COLUMNS, exploded_ids
        )
        affected, (partitions, id_count) = scratch.settle_measured(
            join_lookup(
                user_refs,
                broadcast_if_small(user_ids, user_count),
                ["user_id"],
                "left_semi",
            )
            .groupBy(*_ROW_LOCATION_COLUMNS, *PARTITION_COLUMNS)
            .agg(collect_set("user_id").alias("erased")),
            struct(collect_set(struct(*PARTITION_COLUMNS)), F.sum(size("erased"))),
        )
        partitions = [Partition(*values) for values in partitions]
        ids_to_erase = broadcast_if_small(
            affected.select(*_ROW_LOCATION_COLUMNS, "erased"), id_count or 0
        )
        remaining = (
            _add_row_location(table.read_partitions(partitions))
            .join(ids_to_erase, _ROW_LOCATION_COLUMNS, "left")
            .filter(~_is_erased(col("author_id")))
            .withColumns(
                {name: _remove_erased_ids(col(name)) for name in ID_LIST_COLUMNS}
            )
        )
        table.replace_partitions(partitions, rebalance_partitions(remaining))
    return table.superseded_folders()


def _add_row_location(stored_posts: DataFrame) -> DataFrame:
    location = xxhash64("_metadata.file_path"), col("_metadata.row_index")
    return stored_posts.withColumns(
        dict(zip(_ROW_LOCATION_COLUMNS, location, strict=True))
    )


def _is_erased(user_id: Column) -> Column:
    return coalesce(array_contains("erased", user_id), lit(False))


def _remove_erased_ids(ids: Column) -> Column:
    remaining_ids = F.filter(split_ids(ids), lambda user_id: ~_is_erased(user_id))
    return when(col("erased").isNull(), ids).otherwise(join_ids(remaining_ids))
