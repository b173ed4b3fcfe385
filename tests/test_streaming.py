"""Tests for the streaming jobs across restarts, failures and different micro-batch boundaries."""

import shutil
from collections import Counter
from contextlib import contextmanager
from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException

from postlake.sources.datasets import create_literal_df
from postlake.sources.journal import Journal, KeyedStateStore
from postlake.streaming.activity import HourlyActivity
from postlake.streaming.base import (
    Schedule,
    await_all,
    read_feed_stream,
    read_line_stream,
)
from postlake.streaming.counts import RunningPostCounts, RunningWordCounts
from postlake.streaming.like_share import RunningLikeShare
from postlake.streaming.tables import PostIngest, start_merge_stream
from tests.awkward_data import generate_datasets
from tests.support import (
    make_feed_row,
    create_feed_df,
    post,
    create_posts_df,
    collect_sorted_rows,
    write_lines,
)

SMALL_SCHEDULE = Schedule(state_partitions=2)


@pytest.fixture
def arrive(spark, tmp_path):
    """Provide a function that appends feed rows to the input directory and returns its stream."""

    def append_rows(*rows):
        create_feed_df(spark, rows).coalesce(1).write.mode("append").parquet(
            str(tmp_path / "inbox")
        )
        return read_feed_stream(spark, str(tmp_path / "inbox"))

    return append_rows


@contextmanager
def failing(monkeypatch, moment):
    """Inject an error just before or after a journal commit and expect the stream to fail."""
    original_step = Journal.step

    @contextmanager
    def failing_step(journal, number=None):
        with original_step(journal, number) as entry:
            yield entry
            if moment == "before":
                raise InterruptedError("stopped by the test")
        raise InterruptedError("stopped by the test")

    with monkeypatch.context() as patch:
        patch.setattr(Journal, "step", failing_step)
        with pytest.raises(StreamingQueryException, match="stopped by the test"):
            yield


def test_state_store_keeps_latest_value_per_key_across_compactions(spark, tmp_path):
    journal = Journal(spark, str(tmp_path))
    schema = "name string, n int"
    store = KeyedStateStore(journal, "counts", schema, ["name"], fold_after=2)
    expected = {}
    for updates in [{"a": 1, None: 1}, {"a": None}, {"b": 3}, {}, {None: 5}]:
        with journal.step() as entry:
            store.write(entry, create_literal_df(spark, list(updates.items()), schema))
        expected |= updates
        assert dict(store.read().collect()) == expected
    assert len({path.rsplit("/", 1)[0] for path in store.read().inputFiles()}) == 1
    assert store.read(create_literal_df(spark, [(None,)], "name string")).collect() == [
        (None, 5)
    ]


@pytest.mark.parametrize("moment", ["before", "after"])
def test_words_are_counted_exactly_once_after_failure(
    spark, tmp_path, monkeypatch, moment
):
    def run_stream():
        counts = RunningWordCounts(spark, str(tmp_path / "counts"))
        counts.start(
            read_line_stream(spark, str(tmp_path / "inbox")), SMALL_SCHEDULE
        ).awaitTermination()
        return collect_sorted_rows(counts.read(threshold=2))

    write_lines(tmp_path / "inbox" / "1.txt", ["Twice twice, split"])
    with failing(monkeypatch, moment):
        run_stream()
    write_lines(tmp_path / "inbox" / "2.txt.gz", ["Split. once"])
    assert run_stream() == [("split", 2), ("twice", 2)]


def test_stream_fails_when_checkpoint_does_not_match_results(spark, tmp_path):
    def run_stream(output_dir):
        counts = RunningWordCounts(spark, str(tmp_path / output_dir))
        counts.start(
            read_line_stream(spark, str(tmp_path / "inbox")), SMALL_SCHEDULE
        ).awaitTermination()

    write_lines(tmp_path / "inbox" / "1.txt", ["word"])
    run_stream("counts")
    shutil.copytree(tmp_path / "counts" / "results", tmp_path / "copy" / "results")
    with pytest.raises(StreamingQueryException, match="does not belong"):
        run_stream("copy")


def test_processing_time_trigger_keeps_query_active(spark, tmp_path):
    write_lines(tmp_path / "inbox" / "1.txt", ["word"])
    counts = RunningWordCounts(spark, str(tmp_path / "counts"))
    query = counts.start(
        read_line_stream(spark, str(tmp_path / "inbox")), Schedule("1 second", 1)
    )
    try:
        query.processAllAvailable()
        assert query.isActive
        assert collect_sorted_rows(counts.read()) == [("word", 1)]
    finally:
        query.stop()


def test_ingest_writes_keyed_lines_exactly_once_and_quarantines_invalid_lines(
    spark, tmp_path
):
    def run_stream():
        ingest = PostIngest(spark, str(tmp_path / "out"))
        for query in ingest.start(
            read_line_stream(spark, str(tmp_path / "inbox")), SMALL_SCHEDULE
        ):
            query.awaitTermination()
        return ingest

    # Synthetic, intentionally invalid records.
    rejected = {
        '{"blog_id": "1", "post_id": 2}': "mistyped",
        "{}": "no_key",
        "{": "malformed",
    }
    valid_post = post(1, 1, lang="007", date_gmt="2012-01-01 00:00:00", comment_count=3)
    write_lines(tmp_path / "inbox" / "1.jsonl", [valid_post, " ", *rejected])
    run_stream()
    # Simulate an orphan file left by a failed micro-batch attempt.
    data_file = next(tmp_path.glob("out/posts/*/*/*.parquet"))
    shutil.copy(data_file, data_file.with_name("part-orphan.parquet"))
    write_lines(
        tmp_path / "inbox" / "2.jsonl.gz", [valid_post, post(1, 3, like_count="many")]
    )

    ingest = run_stream()
    assert collect_sorted_rows(
        ingest.read(), "post_id", "lang", "year", "like_count", "comment_count"
    ) == [
        (1, "007", 2012, None, 3),
        (1, "007", 2012, None, 3),
        (3, None, None, None, None),
    ]
    assert collect_sorted_rows(ingest.quarantined(), "line", "reason") == sorted(
        rejected.items()
    )


def test_merge_stream_keeps_latest_record_after_each_micro_batch(
    table, arrive, tmp_path
):
    def process_rows(*rows):
        start_merge_stream(
            arrive(*rows), table, str(tmp_path / "checkpoint"), SMALL_SCHEDULE
        ).awaitTermination()
        return collect_sorted_rows(table.read(), "post_id", "feed_id", "lang")

    initial_rows = [
        make_feed_row(1, 1, 900, post(1, 1, lang="en")),
        make_feed_row(2, 1, 900, post(1, 2, lang="en")),
    ]
    assert process_rows(*initial_rows, *initial_rows) == [(1, 1, "en"), (2, 2, "en")]
    stale_update = make_feed_row(3, 2, 0, post(1, 1))
    late_insert = make_feed_row(4, 2, 0, post(1, 3, lang="en"))
    partition_change = make_feed_row(5, 2, 901, post(1, 2))
    assert process_rows(stale_update, late_insert, partition_change) == [
        (1, 1, "en"),
        (2, 5, None),
        (3, 4, "en"),
    ]


@pytest.mark.parametrize("cut", [1, 3])
def test_lateness_uses_feed_batch_regardless_of_micro_batch_boundaries(
    spark, arrive, tmp_path, cut
):
    rows = [
        make_feed_row(1, 1, 30, post(1, 1)),
        make_feed_row(2, 1, 0.5, post(1, 1)),
        make_feed_row(3, 2, 99, post(1, 1)),
        make_feed_row(3, 2, 99, post(1, 1)),
        make_feed_row(4, 2, 6, post(1, 1, lang="en")),
        make_feed_row(5, 2, 0.9, post(1, 1, lang="")),
        make_feed_row(6, 5, 30, post(1, 1)),
    ]
    for micro_batch in (rows[:cut], rows[cut:]):
        activity = HourlyActivity(spark, str(tmp_path / "activity"))
        activity.start(arrive(*micro_batch), SMALL_SCHEDULE).awaitTermination()
    assert collect_sorted_rows(activity.read()) == [
        (datetime(2020, 1, 1, 0), None, 2, 1),
        (datetime(2020, 1, 1, 6), "en", 1, 0),
        (datetime(2020, 1, 2, 6), None, 2, 1),
        (datetime(2020, 1, 5, 3), None, 1, 0),
    ]


@pytest.mark.parametrize("moment", ["before", "after"])
def test_replayed_micro_batch_counts_rows_exactly_once(
    spark, arrive, tmp_path, monkeypatch, moment
):
    def process_feed_ids(*feed_ids):
        activity = HourlyActivity(spark, str(tmp_path / "activity"))
        rows = (make_feed_row(feed_id, 1, 0, post(1, 1)) for feed_id in feed_ids)
        activity.start(arrive(*rows), SMALL_SCHEDULE).awaitTermination()
        return activity.read().first().deliveries

    with failing(monkeypatch, moment):
        process_feed_ids(1, 1, 2)
    assert process_feed_ids(2, 3, 3) == 3


def test_await_all_stops_remaining_queries_on_failure(spark, tmp_path):
    write_lines(tmp_path / "inbox" / "1.txt", ["word"])
    lines_df = read_line_stream(spark, str(tmp_path / "inbox"))
    streams = {
        "sound": lines_df,
        "failing": lines_df.selectExpr("raise_error('stopped by the test')"),
    }
    queries = [
        Schedule("1 second").start(
            spark, df.writeStream.format("noop"), str(tmp_path / name)
        )
        for name, df in streams.items()
    ]
    with pytest.raises(StreamingQueryException, match="stopped by the test"):
        await_all(queries)
    assert not any(query.isActive for query in queries)


def test_duplicate_keys_are_detected_across_micro_batches(spark, arrive, tmp_path):
    feed = generate_datasets()["post_feed"]
    for micro_batch in (feed[:40], feed[40:]):
        counts = RunningPostCounts(spark, str(tmp_path / "counts"))
        counts.start(arrive(*micro_batch), SMALL_SCHEDULE).awaitTermination()
    expected = []
    for blog_id in {row["blog_id"] for row in feed}:
        row_counts = Counter(
            row["post_id"] for row in feed if row["blog_id"] == blog_id
        ).values()
        expected.append(
            (
                blog_id,
                len(row_counts),
                sum(n > 1 for n in row_counts),
                sum(row_counts) - len(row_counts),
            )
        )
    assert collect_sorted_rows(counts.read()) == sorted(expected)
    key_counts = Counter((row["blog_id"], row["post_id"]) for row in feed)
    assert collect_sorted_rows(counts.repeated_keys()) == sorted(
        (*key, n) for key, n in key_counts.items() if n > 1
    )


def test_like_share_reflects_post_updates_and_new_authors(
    spark, arrive, tmp_path, monkeypatch
):
    duplicate_post = post(1, 1, author_id=1, liker_ids=[1, 2])
    posts_df = create_posts_df(
        spark, [duplicate_post, duplicate_post, post(1, 2, liker_ids=[3, 3, None, 4])]
    )

    def process_rows(*rows):
        share = RunningLikeShare(posts_df, str(tmp_path / "share"))
        share.start(arrive(*rows), SMALL_SCHEDULE).awaitTermination()
        return share.read().first()

    assert process_rows(make_feed_row(1, 1, 5, post(1, 1, liker_ids=[1]))) == (
        5,
        4,
        0.8,
    )
    stale_update = make_feed_row(2, 2, 1, post(1, 1, author_id=3, liker_ids=[7, 8, 9]))
    with failing(monkeypatch, "before"):
        process_rows(
            stale_update, make_feed_row(3, 2, 6, post(1, 1, liker_ids=[3, 5, 5, 5]))
        )
    assert process_rows() == (8, 5, 0.625)
