"""Tests for PostTable and the jobs that load, merge and compact it."""

import random
import shutil
import uuid
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest

from postlake.operators.cleaning import to_export_schema, flatten_posts
from postlake.operators.quality import DuplicateKeysError
from postlake.plans import compaction, loading, reconciliation
from postlake.plans.merging import merge_deliveries
from postlake.plans.table_queries import run_statement
from postlake.plans.year_counts import BlogYearCounts
from postlake.sources import filesystem
from postlake.sources.datasets import create_literal_df
from postlake.sources.post_table import PostTable
from tests.awkward_data import generate_datasets
from tests.support import (
    counted_work,
    make_feed_row,
    create_feed_df,
    get_final_plan,
    in_order,
    local_path,
    post,
    create_posts_df,
    collect_sorted_rows,
    write_lines,
)

SPECIAL_CHARS_LANG = "a/b=c 'd' ${e}%\\"


def make_dated_post(post_id, lang="en", year=2012, **fields):
    return post(1, post_id, lang=lang, date_gmt=f"{year}-05-06 07:08:09", **fields)


def list_data_files(table):
    return {
        path
        for (path,) in table.read().select("_metadata.file_path").distinct().collect()
    }


def reopen_in_new_catalog(table):
    """Register the table's location under a new name to simulate a fresh session catalog."""
    return PostTable(
        table.spark, f"{table.database}.t{uuid.uuid4().hex}", table.location
    ).declare()


def fail(*_):
    raise InterruptedError("stopped by the test")


def test_load_writes_flattened_posts_to_new_database(spark, tmp_path):
    table = PostTable(spark, "first_load.posts")
    first_post = make_dated_post(
        1, title=' "é"\r\n', liker_ids=[3, None, 3], comment_count=" 7"
    )
    loading.load_export(
        write_lines(tmp_path / "in.jsonl.gz", [first_post, post(1, 2, lang="")]), table
    )
    columns = (
        "lang",
        "year",
        "date_gmt",
        "published_at",
        "title",
        "liker_ids",
        "comment_count",
    )
    assert collect_sorted_rows(spark.table("first_load.posts"), *columns) == [
        (None,) * 7,
        (
            "en",
            2012,
            date(2012, 5, 6),
            datetime(2012, 5, 6, 7, 8, 9),
            ' "é"\r\n',
            "3,3",
            7,
        ),
    ]
    assert (local_path(table.location) / "lang=en" / "year=2012").is_dir()


def test_rejected_load_creates_no_database_or_files(spark):
    table = PostTable(spark, "refused_load.posts")
    with pytest.raises(DuplicateKeysError):
        loading.load_posts(create_posts_df(spark, [post(1, 1), post(1, 1)]), table)
    assert not spark.catalog.databaseExists("refused_load")
    assert not local_path(table.location).exists()


def test_initial_load_skips_staging_copy_and_is_idempotent(
    spark, table, tmp_path, caplog
):
    posts = [make_dated_post(1), post(1, None), post(None, None)]
    # Synthetic records, intentionally invalid.
    invalid_lines = [
        '{"like_count": "5"}',
        '{"blog_id": 1, "po',
        post(1, 2, like_count="5"),
    ]
    export_path = write_lines(tmp_path / "in.jsonl.gz", posts + invalid_lines)
    with counted_work(spark) as metrics:
        loading.load_export(export_path, table)
    loading.load_export(export_path, table)
    assert collect_sorted_rows(table.read()) == collect_sorted_rows(
        flatten_posts(create_posts_df(spark, [*posts, post(1, 2)]))
    )
    assert (
        caplog.messages
        == ["2 lines hold no post, and 1 a value of the wrong type."] * 2
    )
    assert (metrics["read"], metrics["written"]) == (2 * 6, 4)


def test_rejected_export_is_read_once_and_reports_errors(
    spark, table, tmp_path, caplog
):
    lines = [post(1, 2), *[post(1, 1), post(None, None), "made-up damage"] * 3]
    with counted_work(spark) as metrics, pytest.raises(DuplicateKeysError) as exc_info:
        loading.load_export(write_lines(tmp_path / "in.jsonl", lines), table)
    assert (exc_info.value.count, exc_info.value.examples) == (
        2,
        [(None, None), (1, 1)],
    )
    assert caplog.messages == ["3 lines hold no post, and 0 a value of the wrong type."]
    assert (
        not spark.catalog.tableExists(table.name)
        and not local_path(table.location).exists()
    )
    assert metrics["read"] == len(lines) + exc_info.value.count


@pytest.mark.parametrize("lines", [[], [" "], ["made-up damage"] * 2])
def test_export_without_posts_creates_empty_table(table, tmp_path, caplog, lines):
    loading.load_export(write_lines(tmp_path / "in.jsonl", lines), table)
    assert table.read().isEmpty()
    assert ("2 lines hold no post" in caplog.text) == (len(lines) == 2)


def test_rejects_conflicting_location_and_invalid_table_name(spark, table, tmp_path):
    table.declare()
    with pytest.raises(ValueError, match="is stored at"):
        PostTable(spark, table.name, str(tmp_path)).declare()
    with pytest.raises(ValueError, match="database.table"):
        PostTable(spark, "posts; DROP TABLE posts")


def test_reading_missing_location_fails_without_side_effects(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no table"):
        run_statement(
            PostTable(spark, "absent.posts", str(tmp_path / "typo")), "FROM posts"
        )
    assert not spark.catalog.databaseExists("absent")
    assert not list(tmp_path.iterdir())


def test_location_supports_spaces_and_quotes(spark, tmp_path):
    table = PostTable(spark, "odd_location.posts", str(tmp_path / "it's 100% odd"))
    loading.load_posts(create_posts_df(spark, [make_dated_post(1)]), table)
    merge_deliveries(
        create_feed_df(spark, [make_feed_row(1, 1, 0, make_dated_post(2))]), table
    )
    assert collect_sorted_rows(reopen_in_new_catalog(table).read(), "post_id") == [
        (1,),
        (2,),
    ]


def test_rerun_completes_partially_committed_load(spark, table):
    posts = [
        make_dated_post(1),
        make_dated_post(2),
        make_dated_post(3, "de"),
        post(1, 4),
        post(1, None),
    ]
    # Simulate a killed load: some files were moved into place but not registered in the catalog,
    # and a completed task's output remains in Hadoop's _temporary directory.
    table.write_folders(flatten_posts(create_posts_df(spark, [posts[0], posts[4]])))
    table_dir = local_path(table.location)
    shutil.copytree(
        table_dir / "lang=en", table_dir / "_temporary/0/task_1_0001_m_000000/lang=en"
    )

    loading.load_posts(create_posts_df(spark, posts), table)
    assert collect_sorted_rows(table.read()) == collect_sorted_rows(
        flatten_posts(create_posts_df(spark, posts))
    )
    files = list_data_files(table)
    loading.load_posts(create_posts_df(spark, posts), table)
    assert list_data_files(table) == files


def test_files_are_sorted_by_date_and_range_read_prunes_partitions(spark, table):
    days = [
        date(year, month, 15) for year in (2010, 2011, 2012) for month in range(1, 13)
    ]
    shuffled_days = random.Random(1).sample(days, len(days))
    posts = [
        post(1, n, lang="en", date_gmt=f"{day} 23:59:59")
        for n, day in enumerate(shuffled_days)
    ]
    loading.append_all_posts(create_posts_df(spark, posts), table)

    files = sorted(local_path(table.location).glob("*/*/*.parquet"))
    assert [
        day for file in files for day in pq.read_table(file)["date_gmt"].to_pylist()
    ] == days
    # Corrupt the 2010 file so that the read below fails unless that partition is pruned.
    files[0].write_bytes(b"not parquet")
    in_range_df = table.read_days(date(2011, 12, 15), date(2012, 1, 15))
    assert collect_sorted_rows(in_range_df, "date_gmt") == [
        (date(2011, 12, 15),),
        (date(2012, 1, 15),),
    ]
    assert "GreaterThanOrEqual(date_gmt" in get_final_plan(in_range_df)


def test_sql_date_range_needs_no_year_filter_and_includes_full_end_date(spark, table):
    timestamps = ["2010-01-01 00:00:00", "2010-12-31 23:59:59", "2012-01-31 23:59:59"]
    posts = [
        post(1, n, lang="en", date_gmt=ts, comment_count="2")
        for n, ts in enumerate(timestamps)
    ]
    loading.load_posts(
        create_posts_df(spark, [*posts, post(2, 1, like_count=9)]), table
    )
    in_2010 = "date_gmt BETWEEN '2010-01-01 00:00:00' AND '2010-12-31 23:59:59'"
    in_january = "date_gmt BETWEEN '2012-01-01' AND '2012-01-31'"
    expected = {
        f"SELECT lang, count(*) FROM posts WHERE {in_2010} GROUP BY lang": [("en", 2)],
        f"SELECT sum(comment_count) FROM posts WHERE lang = 'en' AND {in_january}": [
            (2,)
        ],
        f"SELECT sum(like_count) / sum(comment_count) FROM {table.name}": [(1.5,)],
    }
    assert {sql: run_statement(table, sql).collect() for sql in expected} == expected
    assert spark.catalog.currentDatabase() == "default"


def test_reconciliation_detects_missing_duplicated_moved_and_changed_posts(
    spark, table
):
    common_posts = [make_dated_post(1, "de"), make_dated_post(2), make_dated_post(3)]
    source_posts = [
        *common_posts,
        make_dated_post(4),
        make_dated_post(5, SPECIAL_CHARS_LANG),
        post(1, 6, title="text"),
    ]
    target_posts = [
        *common_posts,
        make_dated_post(3),
        make_dated_post(5, "fr"),
        post(1, 6, content="text"),
    ]
    loading.append_all_posts(create_posts_df(spark, target_posts), table)

    source_df = create_posts_df(spark, source_posts)
    assert collect_sorted_rows(
        reconciliation.compare_partitions(source_df, table).drop("year")
    ) == [
        (None, 1, 1, False),
        (SPECIAL_CHARS_LANG, 1, 0, False),
        ("de", 1, 1, True),
        ("en", 3, 3, False),
        ("fr", 0, 1, False),
    ]
    diff_df = reconciliation.diff_posts(source_df, table)
    assert collect_sorted_rows(diff_df, "post_id", "lang", "difference") == [
        (3, "en", "changed"),
        (4, "en", "missing"),
        (5, SPECIAL_CHARS_LANG, "missing"),
        (5, "fr", "extra"),
        (6, None, "changed"),
    ]
    assert reconciliation.diff_posts(
        create_posts_df(spark, target_posts), table
    ).isEmpty()


def test_export_table_round_trips_posts(spark, table, tmp_path):
    posts_df = create_posts_df(spark, generate_datasets()["posts"])
    loading.append_all_posts(posts_df, table)
    exported_df = loading.export_table(table, str(tmp_path / "export"))
    unchanged_columns = [
        "blog_id",
        "post_id",
        "url",
        "title",
        "content",
        "author",
        "author_id",
        "like_count",
    ]
    expected_df = posts_df.selectExpr(
        *unchanged_columns, "array_compact(liker_ids)", "array_compact(commenter_ids)"
    )
    assert collect_sorted_rows(
        exported_df, *unchanged_columns, "liker_ids", "commenter_ids"
    ) == collect_sorted_rows(expected_df)
    assert ("1500-03-01",) in collect_sorted_rows(exported_df, "date_gmt")


def test_flattened_posts_round_trip_through_export_schema(spark):
    flat_df = flatten_posts(create_posts_df(spark, generate_datasets()["posts"]))
    assert to_export_schema(flat_df).dtypes == create_posts_df(spark, []).dtypes
    assert collect_sorted_rows(
        flatten_posts(to_export_schema(flat_df))
    ) == collect_sorted_rows(flat_df)


def test_rejects_only_batch_with_duplicate_keys(spark, table, tmp_path):
    batches = {1: [1, 2], 2: [3, 3, 4], 3: [1]}
    feed_rows = [
        make_feed_row(10 * batch_no + n, batch_no, 0, make_dated_post(n))
        for batch_no in batches
        for n in batches[batch_no]
    ]
    outcomes_df = loading.load_batches(
        create_feed_df(spark, feed_rows), table, str(tmp_path / "keys")
    )
    assert collect_sorted_rows(outcomes_df) == [
        (1, 2, 0, "loaded", 2),
        (2, 3, 1, "refused", 2),
        (3, 1, 0, "loaded", 3),
    ]
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / "keys"))) == [
        (2, 1, 3, 2)
    ]


def test_replayed_batches_are_loaded_once(spark, table, tmp_path):
    feed_rows = [make_feed_row(n, n // 2, 0, make_dated_post(n % 2)) for n in range(6)]
    loading.append_all_posts(create_feed_df(spark, feed_rows[:3]), table)
    outcomes_df = loading.load_batches(
        create_feed_df(spark, feed_rows), table, str(tmp_path / "keys")
    )
    assert collect_sorted_rows(outcomes_df, "batch_no", "table_rows") == [
        (0, 3),
        (1, 4),
        (2, 6),
    ]
    assert collect_sorted_rows(table.read(), "feed_id") == [(n,) for n in range(6)]


def test_quarantines_invalid_lines_and_loads_valid_lines(spark, table, tmp_path):
    # Synthetic lines with intentional errors.
    outcome_by_line = {
        '{"blog_id": 1, "post_id": 1, "like_count": "2"}': "mistyped",
        '{"blog_id": 1, "post_id": 1, "title": "first sound one"}': "loaded",
        '{"blog_id": 1, "post_id": 1, "title": "later"}': "duplicate",
        '{"blog_id": 1}': "no_key",
        '{"blog_id": 1, "po': "malformed",
        " ": "blank",
    }
    rows = [(line_id, "a.jsonl", line) for line_id, line in enumerate(outcome_by_line)]
    lines_df = create_literal_df(
        spark, rows, "line_id bigint, file_name string, line string"
    )
    outcomes_df = loading.load_raw_lines(lines_df, table, str(tmp_path / "quarantine"))
    assert collect_sorted_rows(outcomes_df, "line_id", "outcome") == list(
        enumerate(outcome_by_line.values())
    )
    assert collect_sorted_rows(table.read(), "title") == [("first sound one",)]
    rejected_rows = [
        (*row, outcome_by_line[row[2]]) for row in rows if row[0] not in (1, 5)
    ]
    assert (
        collect_sorted_rows(spark.read.parquet(str(tmp_path / "quarantine")))
        == rejected_rows
    )


def test_appends_only_first_record_for_each_new_key(spark, table):
    loading.append_all_posts(
        create_posts_df(spark, [make_dated_post(1), make_dated_post(1)]), table
    )
    first_run = [(5, 1, 1), (9, 1, 2), (9, 1, 2), (3, 2, 2)]
    second_run = [(8, 3, 3), (7, 3, 3), (1, 3, 2)]
    for run in (first_run, second_run, first_run):
        rows = [
            make_feed_row(feed_id, batch_no, 0, make_dated_post(n))
            for feed_id, batch_no, n in run
        ]
        loading.append_new_posts(create_feed_df(spark, rows), table)
    assert collect_sorted_rows(table.read(), "post_id", "feed_id") == [
        (1, None),
        (1, None),
        (2, 9),
        (3, 7),
    ]


def test_merge_moves_posts_and_preserves_unaffected_partitions(spark, table):
    posts = [
        make_dated_post(1, SPECIAL_CHARS_LANG),
        post(1, 1),
        make_dated_post(2, title="old"),
        make_dated_post(3, "de"),
    ]
    loading.append_all_posts(create_posts_df(spark, posts), table)
    unaffected_files = {path for path in list_data_files(table) if "lang=de" in path}

    def merge(*rows):
        return merge_deliveries(create_feed_df(spark, rows), table)

    first_batch = [
        make_feed_row(1, 1, 5, make_dated_post(1, "fr", 2013)),
        make_feed_row(2, 1, 5, make_dated_post(2)),
    ]
    assert merge(*first_batch) == (
        {(SPECIAL_CHARS_LANG, 2012), (None, None), ("en", 2012)},
        {("fr", 2013)},
    )
    assert merge(
        *first_batch, make_feed_row(9, 2, 4, make_dated_post(1, title="late"))
    ) == (set(), set())
    assert merge(make_feed_row(3, 3, 5, make_dated_post(2, title="same time"))) == (
        {("en", 2012)},
        set(),
    )
    # Appending to an emptied partition must not restore its deleted rows.
    loading.append_all_posts(
        create_posts_df(
            spark, [make_dated_post(4, SPECIAL_CHARS_LANG), make_dated_post(5, "it")]
        ),
        table,
    )

    for post_table in (table, reopen_in_new_catalog(table)):
        assert collect_sorted_rows(
            post_table.read(), "post_id", "lang", "year", "title", "feed_id"
        ) == [
            (1, "fr", 2013, None, 1),
            (2, "en", 2012, "same time", 3),
            (3, "de", 2012, None, None),
            (4, SPECIAL_CHARS_LANG, 2012, None, None),
            (5, "it", 2012, None, None),
        ]
    assert unaffected_files < list_data_files(table)


def test_insert_only_merge_preserves_existing_files(spark, table):
    loading.append_all_posts(
        create_posts_df(
            spark, [make_dated_post(1), make_dated_post(2, "de"), post(1, 3)]
        ),
        table,
    )
    merge_deliveries(
        create_feed_df(spark, [make_feed_row(1, 1, 0, make_dated_post(1))]), table
    )
    files = list_data_files(table)
    new_posts = [
        make_dated_post(4),
        make_dated_post(5, "de"),
        make_dated_post(6, "fr"),
        post(1, 7),
    ]
    feed_df = create_feed_df(
        spark,
        [make_feed_row(n, 2, 0, record) for n, record in enumerate(new_posts, start=2)],
    )
    for _ in range(2):
        assert not merge_deliveries(feed_df, table).rewritten
        assert files < list_data_files(table) and len(
            list_data_files(table) - files
        ) == len(new_posts)
    assert collect_sorted_rows(reopen_in_new_catalog(table).read(), "post_id") == [
        (n,) for n in range(1, 8)
    ]


def test_replay_repairs_merge_interrupted_between_writes(spark, table, monkeypatch):
    loading.append_all_posts(
        create_posts_df(spark, [make_dated_post(n) for n in (1, 2, 3)]), table
    )
    upserts = [
        make_dated_post(1, "de"),
        make_dated_post(2, title="edited"),
        make_dated_post(4, "de"),
    ]
    feed_df = create_feed_df(
        spark, [make_feed_row(n, 1, 0, record) for n, record in enumerate(upserts)]
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(PostTable, "replace_partitions", fail)
        merge_deliveries(feed_df, table)
    assert collect_sorted_rows(table.read(), "post_id") == [
        (1,),
        (1,),
        (2,),
        (3,),
        (4,),
    ]

    merge_deliveries(feed_df, table)
    assert collect_sorted_rows(table.read(), "post_id", "lang", "title") == [
        (1, "de", None),
        (2, "en", "edited"),
        (3, "en", None),
        (4, "de", None),
    ]
    assert merge_deliveries(feed_df, table) == (set(), set())


def test_merge_does_not_materialize_or_reread_new_keys(spark, table):
    loading.append_all_posts(create_posts_df(spark, [make_dated_post(0)]), table)
    upserts = [make_dated_post(0), *(make_dated_post(n, "de") for n in range(1, 100))]
    feed_df = create_feed_df(
        spark, [make_feed_row(n, 1, 0, record) for n, record in enumerate(upserts)]
    )
    with counted_work(spark) as metrics:
        merge_deliveries(feed_df, table)
    # Upserts are read up to four times: to look up existing rows, compare, append and rewrite.
    assert metrics["read"] <= 4 * len(upserts) + 3
    assert metrics["written"] == 2 * len(upserts) + 1
    assert collect_sorted_rows(table.read()) == collect_sorted_rows(
        flatten_posts(feed_df)
    )


@pytest.mark.parametrize("max_broadcast_keys", [0, 100])
def test_merge_ignores_stale_and_null_key_records(spark, table, max_broadcast_keys):
    unchanged_posts = [make_dated_post(None), make_dated_post(1), make_dated_post(1)]
    loading.append_all_posts(
        create_posts_df(
            spark,
            [*unchanged_posts, make_dated_post(2), make_dated_post(2), post(1, 2)],
        ),
        table,
    )
    existing_rows = [
        make_feed_row(n, 1, 5, make_dated_post(min(n, 5))) for n in (3, 4, 5, 6)
    ]
    loading.append_all_posts(create_feed_df(spark, existing_rows), table)
    upsert_rows = [
        make_feed_row(7, 2, 6, make_dated_post(2)),
        make_feed_row(8, 2, 6, make_dated_post(8, "de")),
    ]
    ignored_rows = [
        make_feed_row(9, 2, 4, make_dated_post(3, title="late")),
        make_feed_row(10, 2, 4, make_dated_post(4, "de")),
        existing_rows[-1],
        make_feed_row(11, 2, 6, make_dated_post(None, title="keyless")),
        make_feed_row(12, 2, 6, make_dated_post(1, "de") | {"blog_id": None}),
    ]
    assert merge_deliveries(create_feed_df(spark, []), table, max_broadcast_keys) == (
        set(),
        set(),
    )
    merge_result = merge_deliveries(
        create_feed_df(spark, 2 * (upsert_rows + ignored_rows)),
        table,
        max_broadcast_keys,
    )
    assert merge_result == ({("en", 2012), (None, None)}, {("de", 2012)})
    expected_dfs = flatten_posts(
        create_posts_df(spark, unchanged_posts)
    ), flatten_posts(create_feed_df(spark, existing_rows + upsert_rows))
    assert collect_sorted_rows(table.read()) == in_order(
        row for df in expected_dfs for row in df.collect()
    )


@pytest.fixture
def fragmented(spark, table):
    """Return a table with a small partition and a large single-key partition, three files each."""
    for _ in range(3):
        large_posts = [
            make_dated_post(1, content=random.randbytes(500).hex()) for _ in range(100)
        ]
        loading.append_all_posts(
            create_posts_df(spark, [*large_posts, post(2, 1)]).coalesce(1), table
        )
    return table


@pytest.mark.parametrize(
    ("file_bytes", "max_broadcast_keys", "files_after"),
    [(200_000, 100, 4), (10**8, 100, 1), (10**8, 0, 1)],
)
def test_merge_copies_large_files_and_compacts_small_files(
    spark, fragmented, file_bytes, max_broadcast_keys, files_after
):
    unchanged_rows = collect_sorted_rows(fragmented.read())
    loading.append_all_posts(
        create_posts_df(spark, [make_dated_post(7, title="old")]), fragmented
    )
    fragmented.file_bytes = file_bytes
    feed_df = create_feed_df(
        spark, [make_feed_row(1, 1, 0, make_dated_post(7, title="new"))]
    )
    merge_deliveries(feed_df, fragmented, max_broadcast_keys)
    assert collect_sorted_rows(fragmented.read()) == in_order(
        unchanged_rows + collect_sorted_rows(flatten_posts(feed_df))
    )
    assert sum("lang=en" in path for path in list_data_files(fragmented)) == files_after

    feed_df = create_feed_df(
        spark, [make_feed_row(2, 2, 0, make_dated_post(1, title="only"))]
    )
    merge_deliveries(feed_df, fragmented, max_broadcast_keys)
    assert collect_sorted_rows(fragmented.read().filter("lang = 'en'"), "title") == [
        ("new",),
        ("only",),
    ]


def test_merge_with_many_inserts_does_not_shuffle_large_files(spark, fragmented):
    loading.append_all_posts(
        create_posts_df(spark, [make_dated_post(7, title="old")]), fragmented
    )
    fragmented.file_bytes = 200_000
    feed_df = create_feed_df(
        spark, [make_feed_row(n, 1, 0, make_dated_post(n)) for n in range(7, 12)]
    )
    with counted_work(spark) as metrics:
        merge_deliveries(feed_df, fragmented, max_broadcast_keys=2)
    assert metrics["shuffled"] < 100
    assert fragmented.read().filter("lang = 'en'").count() == 305


def test_compaction_writes_files_of_target_size(spark, fragmented):
    loading.append_all_posts(
        create_posts_df(spark, [make_dated_post(7, "de")]), fragmented
    )
    rows = collect_sorted_rows(fragmented.read())
    files = list_data_files(fragmented)
    fragmented.file_bytes = 200_000

    stats_before_df = compaction.compact(fragmented)
    stats_after_df = compaction.get_partition_file_stats(fragmented)
    assert collect_sorted_rows(stats_before_df, "lang", "files") == [
        (None, 3),
        ("de", 1),
        ("en", 3),
    ]
    assert collect_sorted_rows(stats_after_df, "lang", "files") == [
        (None, 1),
        ("de", 1),
        ("en", 2),
    ]
    assert collect_sorted_rows(fragmented.read()) == rows

    superseded_dirs = map(local_path, fragmented.superseded_folders())
    superseded_files = {
        file for directory in superseded_dirs for file in directory.glob("*.parquet")
    }
    assert superseded_files == set(map(local_path, files - list_data_files(fragmented)))
    assert len(superseded_files) == 6


def test_compaction_skips_large_partition_after_one_small_append(spark, fragmented):
    fragmented.file_bytes = 120_000
    compaction.compact(fragmented)
    loading.append_all_posts(create_posts_df(spark, [make_dated_post(7)]), fragmented)
    files = list_data_files(fragmented)
    compaction.compact(fragmented)
    assert list_data_files(fragmented) == files


@pytest.mark.parametrize("step", [(filesystem, "write_text"), (PostTable, "_alter")])
def test_interrupted_compaction_preserves_rows_and_can_be_retried(
    fragmented, monkeypatch, step
):
    rows = collect_sorted_rows(fragmented.read())
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(*step, fail)
        compaction.compact(fragmented)
    assert collect_sorted_rows(fragmented.read()) == rows
    assert collect_sorted_rows(reopen_in_new_catalog(fragmented).read()) == rows

    compaction.compact(fragmented)
    assert collect_sorted_rows(fragmented.read()) == rows
    assert len(list_data_files(fragmented)) == 2


def test_year_counts_track_date_changes_across_refreshes(spark, tmp_path):
    posts_df = create_posts_df(
        spark,
        [
            make_dated_post(1, year=2010),
            make_dated_post(1, year=2010),
            make_dated_post(2),
        ],
    )

    def refresh_counts(*rows):
        counts = BlogYearCounts(posts_df, str(tmp_path))
        counts.refresh(create_feed_df(spark, rows))
        return collect_sorted_rows(counts.read(), "year", "posts")

    year_update = make_feed_row(1, 1, 5, make_dated_post(1))
    assert refresh_counts(year_update, make_feed_row(2, 1, 5, post(1, 3))) == [
        (None, 1),
        (2012, 2),
    ]
    stale_update = make_feed_row(3, 2, 1, make_dated_post(1, year=1999))
    date_backfill = make_feed_row(4, 2, 6, make_dated_post(3))
    assert refresh_counts(year_update, stale_update, date_backfill) == [(2012, 3)]


def test_year_counts_refresh_does_not_require_original_export(spark, tmp_path):
    BlogYearCounts(
        create_posts_df(spark, [make_dated_post(1), make_dated_post(2)]), str(tmp_path)
    ).build()
    counts = BlogYearCounts(create_posts_df(spark, []), str(tmp_path))
    counts.refresh(
        create_feed_df(spark, [make_feed_row(1, 1, 0, make_dated_post(1, year=2013))])
    )
    assert collect_sorted_rows(counts.read(), "year", "posts") == [(2012, 1), (2013, 1)]
