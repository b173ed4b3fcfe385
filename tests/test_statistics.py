"""Tests for the statistics operators, using inputs small enough to verify by hand."""

import hashlib
import random
import statistics
from datetime import date, datetime, timedelta
from itertools import pairwise

import pytest

from postlake.operators import blogs, engagement, likes, quality, report, sampling
from postlake.sources.datasets import create_literal_df
from tests.support import assert_same_rows, post, create_posts_df, collect_sorted_rows


def create_posts_by_year_df(spark, blog_year_pairs):
    return create_posts_df(
        spark,
        (
            post(blog_id, post_id, date_gmt=f"{year}-06-01 12:00:00")
            for post_id, (blog_id, year) in enumerate(blog_year_pairs)
        ),
    )


def test_describe_rows_per_id_accepts_any_column(spark):
    letters_df = create_literal_df(
        spark, list(zip([1, 1, 1, 2, 2, 3], "ABCABC")), "id int, letter string"
    )
    assert collect_sorted_rows(blogs.describe_rows_per_id(letters_df, "id")) == [
        (1, "count", 3.0),
        (2, "mean", 2.0),
        (3, "stddev", 1.0),
        (4, "min", 1.0),
        (5, "max", 3.0),
    ]


def test_stddev_is_null_for_single_blog(spark):
    stats_df = blogs.blog_size_stats(create_posts_df(spark, [post(1, 1), post(1, 2)]))
    assert collect_sorted_rows(stats_df) == [(1, 2.0, None, 2, 2)]


def test_yearly_means_exclude_inactive_blogs_and_sort_by_year_descending(spark):
    posts_df = create_posts_by_year_df(
        spark,
        [(1, 2020), (1, 2020), (1, 2021), (2, 2021), (2, 2021), (3, 2022), (3, "none")],
    )
    expected = [(2022, 1, 1.0), (2021, 2, 1.5), (2020, 3, 2.0), (None, 4, 1.0)]
    assert blogs.yearly_means(posts_df).collect() == expected
    assert blogs.latest_yearly_means(posts_df, years=3).collect() == expected[:3]


def test_posting_gaps_are_exact_within_and_across_time_buckets(spark):
    rng = random.Random(3)
    timestamps_by_blog = {
        blog_id: sorted(
            datetime(1969, 12, 1) + timedelta(seconds=rng.randrange(span))
            for _ in range(count)
        )
        for blog_id, (count, span) in enumerate(
            [(400, 10**7), (101, 50), (2, 10**9), (3, 1), (1, 9)]
        )
    }
    posts = [
        post(blog_id, 1, date_gmt=str(ts))
        for blog_id in timestamps_by_blog
        for ts in timestamps_by_blog[blog_id]
    ]
    expected = []
    for blog_id, timestamps in timestamps_by_blog.items():
        gaps = [
            (later - earlier).total_seconds() for earlier, later in pairwise(timestamps)
        ]
        gap_stats = (statistics.median(gaps), max(gaps)) if gaps else (None, None)
        expected.append(
            (blog_id, len(timestamps), timestamps[0], timestamps[-1], *gap_stats)
        )
    assert_same_rows(
        blogs.posting_gaps(create_posts_df(spark, posts)).collect(), expected
    )


def test_period_filter_includes_full_end_date_but_stops_at_end_timestamp(spark):
    timestamps = ["2011-12-31 23:59:59", "2012-01-31 00:00:00", "2012-01-31 23:59:59"]
    posts_df = create_posts_df(
        spark, [post(1, n, date_gmt=ts) for n, ts in enumerate(timestamps)]
    )
    by_date_df = engagement.filter_by_period(
        posts_df, date(2012, 1, 1), date(2012, 1, 31)
    )
    by_timestamp_df = engagement.filter_by_period(
        posts_df, date(2012, 1, 1), datetime(2012, 1, 31)
    )
    assert collect_sorted_rows(by_date_df, "post_id") == [(1,), (2,)]
    assert collect_sorted_rows(by_timestamp_df, "post_id") == [(1,)]


def test_non_author_share_matches_authors_across_all_posts(spark):
    posts = [
        post(1, 1, author_id=1, liker_ids=[2, 3]),
        post(2, 2, author_id=2, liker_ids=[3, 4]),
    ]
    assert collect_sorted_rows(
        likes.compute_non_author_share(create_posts_df(spark, posts))
    ) == [(4, 3, 0.75, 75.0)]


def test_null_liker_id_does_not_match_null_author_id(spark):
    posts = [post(1, 1, liker_ids=[None, 5, 5], like_count=90), post(1, 2, author_id=5)]
    assert collect_sorted_rows(
        likes.compute_non_author_share(create_posts_df(spark, posts))
    ) == [(3, 1, 1 / 3, 33.33)]


def test_same_post_id_in_different_blogs_is_not_a_duplicate(spark):
    quality.require_unique_keys(create_posts_df(spark, [post(1, 1), post(2, 1)]))


def test_duplicate_keys_error_reports_count_and_examples(spark):
    posts = [
        post(1, 1),
        post(1, 1, title="other"),
        post(2, 2),
        post(3, None),
        post(3, None),
    ]
    with pytest.raises(quality.DuplicateKeysError, match=r"2 .* repeat") as exc_info:
        quality.require_unique_keys(create_posts_df(spark, posts))
    assert (exc_info.value.count, exc_info.value.examples) == (2, [(1, 1), (3, None)])


def test_summary_renders_as_markdown(spark):
    posts = [post(1, n, date_gmt="2020-01-01 00:00:00", author_id=1) for n in range(3)]
    posts += [post(2, 1, liker_ids=[1, 2, 3]), post(2, 2), post(3, 1)]
    assert collect_sorted_rows(
        report.render_summary_lines(
            report.compute_summary_metrics(create_posts_df(spark, posts))
        )
    ) == [
        (1, "posts_per_blog", "summary", "|summary|Posts Per Blog|"),
        (2, "posts_per_blog", "---", "|---|---|"),
        (3, "posts_per_blog", "count", "|count|3|"),
        (4, "posts_per_blog", "mean", "|mean|2.0|"),
        (5, "posts_per_blog", "stddev", "|stddev|1.0|"),
        (6, "posts_per_blog", "min", "|min|1|"),
        (7, "posts_per_blog", "max", "|max|3|"),
        (8, "yearly_mean", "year", "|year|mean_posts_per_blog_per_year|"),
        (9, "yearly_mean", "---", "|---|---|"),
        (10, "yearly_mean", "2020", "|2020|3.0|"),
        (11, "yearly_mean", "", "||1.5|"),
        (12, "likes", None, "Percentage of likes from non-authors: 66.67%"),
    ]


def test_null_metrics_render_as_empty_strings(spark):
    lines_df = report.render_summary_lines(
        report.compute_summary_metrics(create_posts_df(spark, []))
    )
    lines = [row.line for row in sorted(lines_df.collect())]
    assert lines[2:7] == ["|count|0|", "|mean||", "|stddev||", "|min||", "|max||"]
    assert lines[9:] == ["Percentage of likes from non-authors: %"]


def test_markdown_table_escapes_special_characters(spark):
    df = create_literal_df(
        spark, [("a|b\\\nc", None), ("cut", 1)], "`first.name` string, n int"
    )
    assert report.render_markdown_table(df, limit=1) == [
        "|first.name|n|",
        "|---|---|",
        r"|a\|b\\ c||",
    ]


def test_key_samples_are_partition_independent_and_nested(spark):
    posts_df = create_posts_df(spark, [post(n % 7, n) for n in range(600)])
    small_sample = collect_sorted_rows(sampling.sample_by_key(posts_df.coalesce(1), 30))
    assert 15 <= len(small_sample) <= 45
    assert small_sample == collect_sorted_rows(
        sampling.sample_by_key(posts_df.repartition(8), 30)
    )
    assert set(small_sample) < set(
        collect_sorted_rows(sampling.sample_by_key(posts_df, 90))
    )
    assert small_sample != collect_sorted_rows(
        sampling.sample_by_key(posts_df, 30, seed=7)
    )


@pytest.mark.parametrize(
    "draw", [sampling.sample_rows, sampling.sample_by_key, sampling.sample_blogs]
)
def test_sample_size_larger_than_input_returns_all_rows(spark, draw):
    posts_df = create_posts_df(spark, [post(1, 1), post(1, 1), post(2, 1)])
    assert collect_sorted_rows(draw(posts_df, 100)) == collect_sorted_rows(posts_df)


def test_large_per_language_samples_follow_hash_order(spark):
    posts_df = create_posts_df(
        spark, [post(1, n, lang="en") for n in range(1500)] + [post(2, 1, lang="")]
    )
    hash_order = sorted(
        range(1500), key=lambda n: hashlib.md5(f"42:1:{n}".encode()).hexdigest()
    )
    expected = [
        ("en", rank, 1, n, 1.25) for rank, n in enumerate(hash_order[:1200], start=1)
    ]
    assert collect_sorted_rows(sampling.sample_per_language(posts_df, 1200)) == [
        (None, 1, 2, 1, 1.0),
        *expected,
    ]
