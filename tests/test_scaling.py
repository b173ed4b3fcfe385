"""Tests for query plans under skew (one key has a third of the rows) and without broadcasts."""

import random
from functools import partialmethod
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    concat,
    count_if,
    desc,
    explode,
    expr,
    length,
    lit,
    sequence,
    spark_partition_id,
    when,
)

from postlake.operators import feed, likes, report, sketches
from postlake.operators.cleaning import flatten_posts
from postlake.operators.grouping import add_row_numbers
from postlake.operators.joins import (
    join_lookup,
    adaptive_broadcasts_only,
    prefilter_by_keys,
)
from postlake.plans.compaction import get_partition_file_stats
from postlake.plans.loading import open_export
from postlake.plans.year_counts import BlogYearCounts
from postlake.queries import named_queries
from postlake.queries.tables import BLOG_YEAR_COUNTS_REFRESH_SQL
from postlake.scratch import ScratchDirectory, get_scratch_root
from postlake.session import settings
from postlake.sources import json_lines, text_files
from postlake.sources.bucketed_copy import BucketedCopy
from postlake.sources.datasets import read_dataset
from tests.awkward_data import MALFORMED_LINES, generate_datasets
from tests.support import (
    assert_matches_sql,
    get_final_plan,
    local_path,
    create_posts_df,
    collect_sorted_rows,
    write_lines,
)

# Lower Spark's size thresholds so that the test data behaves like a large input.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 2000,
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": 2000,
    "spark.sql.shuffle.partitions": 64,
}


@pytest.mark.parametrize(
    "operator", [likes.likes_with_authorship, likes.likes_by_non_authors]
)
@pytest.mark.parametrize("busy_liker", [-7, None])
def test_skewed_liker_id_triggers_skew_join(spark, typical_dir, operator, busy_liker):
    skewed_ids = array_repeat(lit(busy_liker).cast("long"), 20)
    posts_df = read_dataset(spark, typical_dir, "posts").repartition(8)
    posts_df = posts_df.withColumn("liker_ids", concat("liker_ids", skewed_ids))
    expected = collect_sorted_rows(operator(posts_df))
    with settings(spark, LARGE_SCALE_CONF):
        assert "skew=true" in get_final_plan(operator(posts_df))
        assert collect_sorted_rows(operator(posts_df)) == expected


def test_skew_join_applies_between_aggregations_on_join_key(spark):
    df = spark.range(30_000).select("id", expr("if(id % 3 = 0, 0, id) AS key"))
    joined_df = join_lookup(df, df.groupBy("key").count(), ["key"])
    totals_df = joined_df.groupBy("key").agg(F.sum(col("id") + col("count")))
    with settings(spark, LARGE_SCALE_CONF):
        assert "skew=true" in get_final_plan(totals_df)


def test_adaptive_broadcast_uses_runtime_size(spark):
    def build_join(max_id):
        right_df = spark.range(1).select(
            explode(sequence("id", lit(max_id))).alias("id")
        )
        return spark.range(100_000).join(right_df, "id")

    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "100k"}):
        with adaptive_broadcasts_only(spark):
            assert "Broadcast" in get_final_plan(build_join(100))
            assert "Broadcast" not in get_final_plan(build_join(20_000))
        assert "Broadcast" in get_final_plan(build_join(20_000))


def test_key_prefilter_keeps_all_matches_with_few_false_positives(spark):
    filtered_df = prefilter_by_keys(
        spark.range(2_000_000), spark.range(0, 2_000_000, 2), "id"
    )
    true_positives, false_positives = filtered_df.agg(
        *(count_if(col("id") % 2 == n) for n in range(2))
    ).first()
    assert true_positives == 1_000_000 and false_positives < 60_000


@pytest.mark.parametrize("read", [json_lines.read_export, text_files.read_lines])
def test_large_gzip_file_is_repartitioned(spark, tmp_path, monkeypatch, read):
    write_lines(
        tmp_path / "day=1" / "large.jsonl.gz",
        generate_datasets()["posts"] + MALFORMED_LINES,
    )
    write_lines(tmp_path / "day=1" / "small.jsonl.gz", generate_datasets()["posts"][:1])
    write_lines(tmp_path / "day=2" / "plain.jsonl", MALFORMED_LINES)
    expected = collect_sorted_rows(read(spark, str(tmp_path)))

    monkeypatch.setattr(text_files, "_WORTH_DEALING_BYTES", 1000)
    with settings(
        spark,
        LARGE_SCALE_CONF | {"spark.sql.adaptive.coalescePartitions.enabled": False},
    ):
        repartitioned_df = read(spark, str(tmp_path))
        assert collect_sorted_rows(repartitioned_df) == expected
        max_partition_rows = (
            repartitioned_df.groupBy(spark_partition_id())
            .count()
            .agg(F.max("count"))
            .first()[0]
        )
    assert max_partition_rows < len(expected) / 8


@pytest.mark.parametrize(
    ("name", "n_files", "is_found"),
    [("gz", 1, True), ("gz", 7, False), ("txt", 1, False)],
)
def test_detects_oversized_files_without_spark_job(
    spark, tmp_path, monkeypatch, name, n_files, is_found
):
    monkeypatch.setattr(text_files, "_WORTH_DEALING_BYTES", 1)
    for day in range(n_files):
        write_lines(
            tmp_path / f"day={day}" / f"posts.{name}", generate_datasets()["posts"][:3]
        )
    write_lines(tmp_path / "day=0" / "empty.txt", [])
    lines_df = spark.read.text(str(tmp_path))
    scheduler = spark.sparkContext._jsc.sc().dagScheduler()
    jobs_before = scheduler.numTotalJobs()
    assert (text_files.build_oversized_file_filter(lines_df) is not None) == is_found
    assert scheduler.numTotalJobs() == jobs_before


@pytest.mark.parametrize(
    ("name", "n_files", "is_dealt"),
    [("gz", 1, True), ("gz", 1, False), ("gz", 7, False), ("txt", 2, False)],
)
def test_parsed_posts_and_error_counts_are_independent_of_file_layout(
    spark, tmp_path, monkeypatch, name, n_files, is_dealt
):
    # Synthetic lines, most of them intentionally invalid.
    lines = [
        '{"blog_id": 1, "post_id": 1}',
        '\ufeff{"blog_id": 1,\r"post_id": 2}',
        '[{"blog_id": 2, "post_id": 1}, {"blog_id": 2, "post_id": 2}]',
        '{"blog_id": 3, "post_id": 1}{"blog_id": 3, "post_id": 2}',
        '{"blog_id": "7", "post_id": 2}',
        '{"blog_id": 1, "post_id": 3, "like_count": "5"}',
        "\ufeff",
    ]
    for file_index in range(n_files):
        write_lines(tmp_path / f"{file_index}.{name}", lines[file_index::n_files])
    monkeypatch.setattr(text_files, "_WORTH_DEALING_BYTES", 1 if is_dealt else 10**6)
    with open_export(spark, str(tmp_path)) as export:
        assert collect_sorted_rows(export.posts, "blog_id", "post_id") == [
            (None, 2),
            (1, 1),
            (1, 2),
            (1, 3),
        ]
        assert (export.unreadable_lines, export.mistyped_lines) == (2, 2)


@pytest.mark.parametrize(
    ("name", "is_copied"), [("one.jsonl.gz", True), ("one.jsonl", False)]
)
def test_post_text_is_staged_only_for_large_compressed_files(
    spark, tmp_path, monkeypatch, name, is_copied
):
    monkeypatch.setattr(text_files, "_WORTH_DEALING_BYTES", 1000)
    posts = generate_datasets()["posts"]
    with open_export(
        spark, write_lines(tmp_path / name, [*posts, "made-up damage"])
    ) as export:
        assert collect_sorted_rows(export.posts) == collect_sorted_rows(
            create_posts_df(spark, posts)
        )
        assert collect_sorted_rows(export.outline) == collect_sorted_rows(
            export.posts, *export.outline.columns
        )
        assert export.unreadable_lines == 1
        assert (
            all(file.endswith(".parquet") for file in export.posts.inputFiles())
            == is_copied
        )


@pytest.mark.parametrize(
    ("rows_per_group", "is_shuffled"), [(10**6, True), (10, False)]
)
def test_only_unsplittable_dataset_is_repartitioned(
    spark, tmp_path, rows_per_group, is_shuffled
):
    cores = spark.sparkContext.defaultParallelism
    random_data = pa.table(
        {"text": [random.randbytes(2**16) for _ in range(64 * cores)]}
    )
    pq.write_table(
        random_data, tmp_path / "noise.parquet", row_group_size=rows_per_group
    )
    df = read_dataset(spark, str(tmp_path), "noise", spread=True).select(length("text"))
    assert ("Exchange" in get_final_plan(df)) == is_shuffled


def test_non_author_share_matches_with_and_without_broadcast(spark, typical_dir):
    posts_df = read_dataset(spark, typical_dir, "posts")
    with settings(spark, LARGE_SCALE_CONF):
        broadcast_join_df = sketches.estimate_non_author_share(posts_df)
        shuffle_join_df = sketches.estimate_non_author_share(
            posts_df, max_broadcast_blocks=1
        )
        assert "BroadcastHashJoin" in get_final_plan(broadcast_join_df)
        assert "Broadcast" not in get_final_plan(shuffle_join_df)
        assert collect_sorted_rows(broadcast_join_df) == collect_sorted_rows(
            shuffle_join_df
        )


def test_change_preview_matches_with_and_without_broadcast(spark, awkward_dir):
    posts_df, feed_df = (
        read_dataset(spark, awkward_dir, name) for name in ("posts", "post_feed")
    )
    with settings(spark, LARGE_SCALE_CONF):
        shuffle_join_df = feed.preview_changes(posts_df, feed_df, max_broadcast_keys=1)
        assert "Broadcast" not in get_final_plan(shuffle_join_df)
        assert collect_sorted_rows(shuffle_join_df) == collect_sorted_rows(
            feed.preview_changes(posts_df, feed_df)
        )


@pytest.fixture
def settled_plans(monkeypatch):
    """Capture the query plan of every intermediate result materialized during the test."""
    plans = []
    original_settle = ScratchDirectory.settle

    def record_plan_and_materialize(scratch, df):
        plans.append(get_final_plan(df))
        return original_settle(scratch, df)

    monkeypatch.setattr(ScratchDirectory, "settle", record_plan_and_materialize)
    return plans


@pytest.mark.parametrize("max_broadcast_keys", [0, 1000])
def test_refresh_does_not_shuffle_bucketed_copy(
    spark, awkward_dir, monkeypatch, settled_plans, max_broadcast_keys
):
    fetch = partialmethod(BucketedCopy.fetch, max_broadcast_keys=max_broadcast_keys)
    monkeypatch.setattr(BucketedCopy, "fetch", fetch)
    counts = BlogYearCounts(
        read_dataset(spark, awkward_dir, "posts"), ScratchDirectory(spark, "test").path
    )
    counts.build()
    with settings(spark, LARGE_SCALE_CONF):
        for feed_df in feed.split_into_runs(
            read_dataset(spark, awkward_dir, "post_feed"), 2
        ):
            counts.refresh(feed_df)
    assert_matches_sql(counts.per_year(), BLOG_YEAR_COUNTS_REFRESH_SQL, awkward_dir)

    # The bucketed copy is the join's left side, so every operator above its scan applies to it.
    fetch_plans = [
        p.partition(".bucketed_copy") for p in settled_plans if ".bucketed_copy" in p
    ]
    assert len(fetch_plans) == 2
    for bucketed_side_plan, _, keys_side_plan in fetch_plans:
        assert "Exchange" not in bucketed_side_plan
        assert ("BroadcastExchange" in keys_side_plan) == bool(max_broadcast_keys)


@pytest.mark.parametrize(
    "name",
    [
        "top_blogs_per_lang_year",
        "top_words_per_lang",
        "rising_words_per_year",
        "sample_posts_per_lang",
    ],
)
def test_rankings_scan_once_and_apply_group_limit_before_shuffle(
    spark, typical_dir, name
):
    with settings(spark, LARGE_SCALE_CONF):
        plan = get_final_plan(named_queries()[name](spark, typical_dir))
    assert any(
        "WindowGroupLimit" in line and "Partial" in line for line in plan.splitlines()
    )
    assert plan.count("FileScan") == 1


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("posts_per_blog_stats", "blog_id:bigint"),
        ("mean_posts_per_blog_per_year", "blog_id:bigint,date_gmt:string"),
        ("non_author_like_ratio", "author_id:bigint,liker_ids:array<bigint>"),
        ("like_comment_ratio", "like_count:int,comment_count:string"),
    ],
)
def test_summary_metrics_prune_columns_and_scan_once(spark, typical_dir, name, columns):
    plan = get_final_plan(named_queries()[name](spark, typical_dir))
    assert f"ReadSchema: struct<{columns}>" in plan
    assert plan.count("FileScan") == 1
    assert "Join" not in plan


def test_date_and_language_filters_are_pushed_down(spark, typical_dir):
    with settings(spark, {"spark.sql.maxMetadataStringLength": 1000}):
        plan = get_final_plan(
            named_queries()["comments_lang_day_range"](spark, typical_dir)
        )
    assert "EqualTo(lang,en)" in plan
    assert "GreaterThanOrEqual(date_gmt,2012-01-01 00:00:00)" in plan
    assert "LessThanOrEqual(date_gmt,2012-01-31 23:59:59" in plan


@pytest.mark.parametrize(
    "name",
    [
        "word_counts",
        "top_words_per_lang",
        "approx_frequent_words",
        "engagement_by_post_length",
    ],
)
def test_text_is_tokenized_once(spark, typical_dir, name):
    assert (
        get_final_plan(named_queries()[name](spark, typical_dir)).count("split(") == 1
    )


def test_skewed_partition_is_written_by_multiple_tasks(spark, typical_dir, table):
    posts_df = read_dataset(spark, typical_dir, "posts").repartition(8)
    table.file_bytes = 100_000
    table.declare().append(
        flatten_posts(posts_df).withColumns({"lang": lit("en"), "year": lit(2012)})
    )
    assert get_partition_file_stats(table).first().files >= 4


@pytest.mark.parametrize("group", [[], ["kind"]])
def test_row_numbers_are_consecutive_across_partitions(spark, group):
    df = spark.range(3000).withColumn("kind", when(col("id") < 100, "rare"))
    with settings(spark, LARGE_SCALE_CONF):
        numbered_rows = collect_sorted_rows(
            add_row_numbers(df, group, [desc("id")]), "id", "place"
        )
    assert numbered_rows == [
        (n, (100 if group and n < 100 else 3000) - n) for n in range(3000)
    ]


def test_scratch_directory_uses_shared_root_and_removes_only_itself(spark):
    other_scratch = ScratchDirectory(spark, "test")
    with ScratchDirectory(spark, "test") as scratch:
        assert scratch.settle(spark.range(3)).count() == 3
        assert local_path(scratch.path).parent == local_path(get_scratch_root(spark))
    assert not local_path(scratch.path).exists()
    assert local_path(other_scratch.path).exists()


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///work/"}, sparkContext=cluster_context
    )
    assert get_scratch_root(configured_session) == "hdfs:///work"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(conf={}, sparkContext=cluster_context))


def test_settings_are_restored(spark):
    overrides = {
        "spark.sql.shuffle.partitions": 3,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": 9,
    }
    original_conf = spark.conf.getAll
    with pytest.raises(InterruptedError), settings(spark, overrides):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "3"
        raise InterruptedError
    assert spark.conf.getAll == original_conf


def test_summary_computes_posts_per_blog_once(spark, typical_dir):
    metrics_df = report.compute_summary_metrics(
        read_dataset(spark, typical_dir, "posts")
    )
    plan = get_final_plan(metrics_df.filter(col("section") != "likes"))
    assert plan.count("FileScan parquet") == 1
    assert "ReusedExchange" in plan
