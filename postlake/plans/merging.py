"""Upsert feed deliveries into the post table."""

from collections import defaultdict
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, collect_set, count_if, lit, struct, when

from postlake.operators.cleaning import flatten_posts
from postlake.operators.feed import get_latest_records
from postlake.operators.joins import MAX_BROADCAST_KEYS, broadcast_if_small, join_lookup
from postlake.schema import PARTITION_COLUMNS, POST_KEY, VERSION_COLUMNS
from postlake.scratch import ScratchDirectory
from postlake.sources.post_table import (
    SMALL_FILE_SHARE,
    Partition,
    PostTable,
    rebalance_partitions,
    in_partitions,
)


class MergeResult(NamedTuple):
    """The partitions a merge rewrote and those it only appended to."""

    rewritten: set[Partition]
    extended: set[Partition]


class _MergePlan(NamedTuple):
    """The affected partitions by change type, and the keys used to filter the writes."""

    places: dict[str, set[Partition]]
    newer_keys: DataFrame
    outdated_keys: DataFrame
    n_newer: int


def merge_deliveries(
    deliveries: DataFrame,
    table: PostTable,
    max_broadcast_keys: int = MAX_BROADCAST_KEYS,
) -> MergeResult:
    """Upsert the latest record for each delivered post.

    A record replaces all stored rows with its key, across partitions if the language or year has
    changed, unless the table already has the same or a newer version. Late rows and replays are
    therefore no-ops. Only partitions with replaced rows are rewritten. Other partitions are
    scanned for keys and versions only, and new rows are appended to them.

    The append runs first, so a failure between the two writes loses no posts. A post that moved
    may appear in both partitions until the merge is rerun.

    Stored keys are not shuffled if the incoming keys are few enough to broadcast. Likewise, posts
    in large files are not shuffled if the replaced keys can be broadcast.
    """
    stored = table.declare().read()
    with ScratchDirectory(table.spark, "merge") as scratch, table.scanning():
        incoming, n_incoming = scratch.settle_counted(
            flatten_posts(get_latest_records(deliveries))
        )
        incoming_keys = broadcast_if_small(
            incoming.select(*POST_KEY), n_incoming, max_broadcast_keys
        )
        plan = _build_merge_plan(
            _classify_changes(incoming, _get_stored_versions(stored, incoming_keys)),
            scratch,
            max_broadcast_keys,
        )
        to_rewrite = plan.places["replaced"]
        to_append = (plan.places["new"] | plan.places["newer"]) - to_rewrite
        if to_append:
            table.append(_select_rows_to_upsert(incoming, to_append, plan))

        existing_rows = table.read_partitions(to_rewrite)
        is_small_file = col("_metadata.file_size") < int(
            table.file_bytes * SMALL_FILE_SHARE
        )
        needs_shuffle = is_small_file | lit(plan.n_newer > max_broadcast_keys)
        rows_to_copy, rows_to_shuffle = (
            join_lookup(
                existing_rows.filter(condition), plan.newer_keys, POST_KEY, "left_anti"
            )
            for condition in (~needs_shuffle, needs_shuffle)
        )
        merged = rebalance_partitions(
            rows_to_shuffle.unionByName(
                _select_rows_to_upsert(incoming, to_rewrite, plan)
            )
        )
        table.replace_partitions(to_rewrite, rows_to_copy.unionByName(merged))
    return MergeResult(to_rewrite, to_append)


def _get_stored_versions(stored: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the latest stored version of each given key per partition, as ``held_version``.

    If the keys are broadcast, Spark pushes the semi join below the aggregation.
    """
    return (
        stored.groupBy(*POST_KEY, *PARTITION_COLUMNS)
        .agg(F.max(struct(*VERSION_COLUMNS)).alias("held_version"))
        .join(keys, list(POST_KEY), "left_semi")
    )


def _classify_changes(incoming: DataFrame, stored_versions: DataFrame) -> DataFrame:
    """Label each post key and partition with its ``change`` type.

    An incoming record is 'new' to the table, 'newer' than the stored rows (which are labeled
    'replaced'), or 'outdated'. A record that is already stored still counts as 'newer' if an
    interrupted merge left older rows behind.
    """
    key_columns = [*POST_KEY, *PARTITION_COLUMNS]
    incoming_versions = incoming.select(
        *key_columns, struct(*VERSION_COLUMNS).alias("offered_version")
    )
    post_window = Window.partitionBy(*POST_KEY)
    incoming_version = F.max("offered_version").over(post_window)
    min_stored = F.min("held_version").over(post_window)
    max_stored = F.max("held_version").over(post_window)
    is_incoming = col("offered_version").isNotNull()
    replaces_stored = (min_stored < incoming_version) & (max_stored <= incoming_version)
    change = (
        when(min_stored.isNull(), "new")
        .when(is_incoming & replaces_stored, "newer")
        .when(is_incoming, "outdated")
        .when(replaces_stored, "replaced")
    )
    return (
        stored_versions.unionByName(incoming_versions, allowMissingColumns=True)
        .select(*key_columns, change.alias("change"))
        .dropna(subset="change")
    )


def _build_merge_plan(
    changes: DataFrame, scratch: ScratchDirectory, max_broadcast_keys: int
) -> _MergePlan:
    """Build the plan in one pass. New posts match no stored row, so their keys are omitted."""
    is_newer = col("change") == "newer"
    is_outdated = col("change") == "outdated"
    observation = Observation()
    partition_changes = collect_set(struct("change", *PARTITION_COLUMNS))
    keys, (n_newer, n_outdated) = scratch.settle_measured(
        changes.observe(observation, partition_changes.alias("kinds"))
        .filter(is_newer | is_outdated)
        .select(*POST_KEY, "change"),
        array(count_if(is_newer), count_if(is_outdated)),
    )
    partitions_by_change = defaultdict(set)
    for change, *partition_values in observation.get["kinds"]:
        partitions_by_change[change].add(Partition(*partition_values))
    newer_keys, outdated_keys = (
        broadcast_if_small(
            keys.filter(condition).select(*POST_KEY), count, max_broadcast_keys
        )
        for condition, count in ((is_newer, n_newer), (is_outdated, n_outdated))
    )
    return _MergePlan(partitions_by_change, newer_keys, outdated_keys, n_newer)


def _select_rows_to_upsert(
    incoming: DataFrame, partitions: set[Partition], plan: _MergePlan
) -> DataFrame:
    """Return the incoming rows for ``partitions``, excluding outdated rows and null keys."""
    rows = incoming.filter(in_partitions(partitions)).dropna(subset=POST_KEY)
    if partitions.isdisjoint(plan.places["outdated"]):
        return rows
    return join_lookup(rows, plan.outdated_keys, POST_KEY, "left_anti")
