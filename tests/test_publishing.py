"""Tests for publishing the table to other query engines and for erasing user data."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, substring_index, xxhash64

from postlake.plans import loading
from postlake.plans.erasure import erase_users
from postlake.plans.merging import merge_deliveries
from postlake.plans.publishing import HIVE_DEFINITION, publish, read_published_posts
from postlake.schema import FLAT_POST_SCHEMA
from postlake.scratch import ScratchDirectory
from postlake.session import settings
from postlake.sources import filesystem
from postlake.sources.datasets import create_literal_df
from postlake.sources.post_table import PostTable
from tests.support import (
    counted_work,
    make_feed_row,
    create_feed_df,
    local_path,
    post,
    create_posts_df,
    collect_sorted_rows,
)
from tests.test_post_table import (
    SPECIAL_CHARS_LANG,
    list_data_files,
    make_dated_post,
    fail,
    reopen_in_new_catalog,
)


@pytest.fixture
def scratch(spark):
    return ScratchDirectory(spark, "test")


def list_parquet_files(path):
    return set(local_path(path).rglob("*.parquet"))


def test_publish_syncs_table_changes_and_preserves_unchanged_files(
    spark, table, scratch
):
    posts = [
        make_dated_post(1, SPECIAL_CHARS_LANG),
        make_dated_post(2),
        make_dated_post(3, year=2010),
        post(1, 4),
    ]
    loading.append_all_posts(
        create_posts_df(spark, [*posts, make_dated_post(5, "007")]), table
    )
    assert publish(table, scratch.path) == []
    files_before = list_parquet_files(scratch.path)

    updates = [
        make_dated_post(1, "fr"),
        make_dated_post(2, title="new"),
        make_dated_post(3),
    ]
    merge_deliveries(
        create_feed_df(
            spark, [make_feed_row(n, 1, 0, record) for n, record in enumerate(updates)]
        ),
        table,
    )
    scratch.remove(publish(table, scratch.path))
    assert collect_sorted_rows(
        read_published_posts(spark, scratch.path)
    ) == collect_sorted_rows(table.read(), *FLAT_POST_SCHEMA.names)
    files_after = list_parquet_files(scratch.path)
    root = local_path(scratch.path)
    assert len(files_before & files_after) == 2
    assert (
        len(files_after)
        == len(list(root.glob("lang=*")))
        == len(list(root.glob("*/year=*")))
        == 4
    )
    assert (
        publish(table, scratch.path) == []
        and list_parquet_files(scratch.path) == files_after
    )
    assert (
        "PARTITIONED BY (`lang` STRING, `year` INT)"
        in (root / HIVE_DEFINITION).read_text()
    )


def test_rerun_completes_interrupted_publish(spark, table, scratch, monkeypatch):
    posts = [make_dated_post(n, lang) for n in range(3) for lang in ("de", "en")]
    loading.append_all_posts(create_posts_df(spark, posts), table)
    successful_moves = iter([filesystem.move] * 4)
    with settings(spark, {"spark.sql.files.maxRecordsPerFile": 1}):
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(
                filesystem, "move", lambda *args: next(successful_moves, fail)(*args)
            )
            publish(table, scratch.path)
        superseded_paths = publish(table, scratch.path)
    assert (
        len(superseded_paths) == 1 and publish(table, scratch.path) == superseded_paths
    )
    scratch.remove(superseded_paths)
    assert collect_sorted_rows(
        read_published_posts(spark, scratch.path)
    ) == collect_sorted_rows(table.read(), *FLAT_POST_SCHEMA.names)


def test_publish_reads_changed_rows_once_without_shuffle(spark, table, scratch):
    posts = [
        make_dated_post(1),
        make_dated_post(1),
        make_dated_post(2, SPECIAL_CHARS_LANG),
        post(None, None, lang=""),
    ]
    loading.append_all_posts(create_posts_df(spark, posts), table)
    for n_rows in (len(posts), 0):
        with counted_work(spark) as metrics:
            assert publish(table, scratch.path) == []
        assert (metrics["read"], metrics["shuffled"]) == (n_rows, 0)
    assert collect_sorted_rows(
        read_published_posts(spark, scratch.path)
    ) == collect_sorted_rows(table.read(), *FLAT_POST_SCHEMA.names)


@pytest.mark.parametrize(
    ("file_bytes", "shuffled", "n_files"), [(10**8, 6, 2), (10**4, 0, 4)]
)
def test_publish_compacts_only_small_files(
    spark, table, scratch, file_bytes, shuffled, n_files
):
    loading.append_all_posts(create_posts_df(spark, [make_dated_post(7, "de")]), table)
    for days in ((6, 3), (5, 2), (4, 1)):
        posts = [
            post(1, n, lang=SPECIAL_CHARS_LANG, date_gmt=f"2012-05-0{n} 07:08:09")
            for n in days
        ]
        loading.append_all_posts(create_posts_df(spark, posts), table)
    table.file_bytes = file_bytes
    with counted_work(spark) as metrics:
        publish(table, scratch.path)
    days = [
        pq.ParquetFile(f).read()["date_gmt"].to_pylist()
        for f in list_parquet_files(scratch.path)
    ]
    assert (metrics["read"], metrics["shuffled"], len(days)) == (7, shuffled, n_files)
    assert all(file_days == sorted(file_days) for file_days in days)
    assert collect_sorted_rows(
        read_published_posts(spark, scratch.path)
    ) == collect_sorted_rows(table.read(), *FLAT_POST_SCHEMA.names)


def test_published_file_names_start_with_source_path_hash(spark, scratch, tmp_path):
    table = PostTable(spark, "named_sources.posts", str(tmp_path / "it's 100% odd"))
    posts = [
        post(1, 1),
        *(
            make_dated_post(1, lang)
            for lang in (SPECIAL_CHARS_LANG, "%41+", "007", "EN", "en")
        ),
    ]
    for _ in range(2):
        loading.append_all_posts(create_posts_df(spark, posts), table)
    publish(table, scratch.path)
    files_df = table.read().select("lang", "year", "_metadata.file_path").distinct()
    expected_df = files_df.groupBy("lang", "year").agg(
        F.hex(bit_xor(xxhash64("file_path")))
    )
    source_hash = substring_index("_metadata.file_name", "-", 1).alias("source")
    published_df = read_published_posts(spark, scratch.path).select(
        "lang", "year", source_hash
    )
    assert collect_sorted_rows(published_df.distinct()) == collect_sorted_rows(
        expected_df
    )


def test_publish_skips_empty_partitions(spark, table, scratch):
    assert publish(table.declare(), scratch.path) == []
    loading.append_all_posts(create_posts_df(spark, [make_dated_post(1)]), table)
    empty_df = table.read().drop("lang", "year").limit(0)
    empty_df.write.parquet(f"{table.location}/lang=de/year=2012")
    for _ in range(2):
        assert publish(table, scratch.path) == []
        assert filesystem.find(spark, scratch.path, "lang=*") == ["lang=en"]


def test_publish_and_remove_reject_unrelated_directories(spark, table, scratch):
    loading.append_all_posts(create_posts_df(spark, [make_dated_post(1)]), table)
    with pytest.raises(FileExistsError, match="other than a publication"):
        publish(table, table.location)
    for path in (table.location, f"{scratch.path}/..", f"{scratch.path}2"):
        with pytest.raises(ValueError, match="is not part of"):
            scratch.remove([path])
    assert table.read().count() == 1


def test_erasure_purges_users_from_all_files_after_interruption(
    spark, scratch, monkeypatch
):
    table = PostTable.temporary(spark, scratch)
    posts = [
        make_dated_post(1, "de", author_id=58),
        *[
            make_dated_post(
                2, liker_ids=[1580, 58, 7, 58, 7], commenter_ids=[58], like_count=5
            )
        ]
        * 2,
        make_dated_post(3, "fr", author_id=7),
        make_dated_post(4, "it", liker_ids=[58]),
        post(1, 5, commenter_ids=[-3]),
    ]
    loading.append_all_posts(create_posts_df(spark, posts), table)
    merge_deliveries(
        create_feed_df(spark, [make_feed_row(1, 1, 0, make_dated_post(4, "it"))]), table
    )
    users_df = create_literal_df(
        spark, [(58,), (58,), (-3,), (999,), (None,)], "user_id bigint"
    )
    rows_before = collect_sorted_rows(table.read())
    files_before = list_data_files(table)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(filesystem, "write_text", fail)
        erase_users(table, users_df.filter("user_id = 58"))
    assert collect_sorted_rows(table.read()) == rows_before

    scratch.remove(erase_users(table, users_df))
    for post_table in (table, reopen_in_new_catalog(table)):
        assert collect_sorted_rows(
            post_table.read(), "post_id", "liker_ids", "commenter_ids", "like_count"
        ) == [
            *[(2, "1580,7,7", "", 5)] * 2,
            (3, None, None, None),
            (4, None, None, None),
            (5, None, "", None),
        ]
    assert len(files_before & list_data_files(table)) == 2
    assert (
        sum(
            pq.read_metadata(file).num_rows
            for file in list_parquet_files(table.location)
        )
        == 5
    )
    assert erase_users(table, users_df) == []
