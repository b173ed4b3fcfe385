"""Tests for the named queries against hand-computed results on a small dataset."""

from datetime import date
from math import log

import pytest

from postlake.queries import named_queries
from tests import awkward_data
from tests.support import assert_same_rows, make_feed_row, post

_FIELDS = "lang date_gmt author_id author liker_ids like_count commenter_ids comment_count content"
_POSTS = [
    post(*key, **dict(zip(_FIELDS.split(), values, strict=True)))
    for key, *values in [
        (
            (1, 1),
            "en",
            "2010-12-10 08:00:00",
            1,
            "Old",
            [1, 2, 9],
            3,
            [9, 9],
            "2",
            "Tea, cake.",
        ),
        (
            (1, 2),
            "en",
            "2011-01-06 23:59:59",
            2,
            "Bo",
            [9, 9, None],
            2,
            [8],
            " 1 ",
            "tea " * 5,
        ),
        (
            (1, 3),
            "en",
            "2011-01-07 00:00:00",
            1,
            "New",
            [3],
            1,
            None,
            "n/a",
            "jam " * 6,
        ),
        ((1, 4), "", "2011-02-30 00:00:00", 1, "Lost", [7], None, [], None, None),
        ((2, 1), "de", "2010-05-01 12:00:00", 3, "Cy", [9], 1, [1], "4", "cake"),
        ((2, 1), "de", "2010-05-01 12:00:00", 3, "Cy", [9], 1, [1], "4", "cake"),
        ((3, 1), None, "2013-01-01 00:00:00", None, None, None, 0, None, "0", ""),
    ]
]
_FEED = [
    make_feed_row(1, 1, 5, _POSTS[0] | {"liker_ids": [9, 5, 6, 6]}),
    make_feed_row(2, 2, 4, _POSTS[0]),
    make_feed_row(3, 1, 0, _POSTS[4]),
    make_feed_row(4, 3, 0, _POSTS[4]),
    make_feed_row(5, 3, 0, post(4, 1, liker_ids=[1, None])),
]
_REQUESTS = [
    (1, None, None, None),
    (2, "en", date(2010, 12, 10), date(2011, 1, 6)),
    (3, "de", date(2011, 1, 1), date(2010, 1, 1)),
    (4, "", None, None),
    (5, None, date(2011, 1, 7), None),
]

EXPECTED_RESULTS = {
    "engagement_by_lang_year": [
        ("lang_year", "en", 2010, 1, 1, 3, 2, 1.5),
        ("lang_year", "en", 2011, 2, 1, 3, 1, 3.0),
        ("lang_year", "de", 2010, 2, 1, 2, 8, 0.25),
        ("lang_year", None, None, 1, 1, None, None, None),
        ("lang_year", None, 2013, 1, 1, 0, 0, None),
        ("lang", "en", None, 3, 1, 6, 3, 2.0),
        ("lang", "de", None, 2, 1, 2, 8, 0.25),
        ("lang", None, None, 2, 2, 0, 0, None),
        ("year", None, None, 1, 1, None, None, None),
        ("year", None, 2010, 3, 2, 5, 10, 0.5),
        ("year", None, 2011, 2, 1, 3, 1, 3.0),
        ("year", None, 2013, 1, 1, 0, 0, None),
        ("all", None, None, 7, 3, 8, 11, 8 / 11),
    ],
    "daily_posts_trend": [
        ("en", date(2010, 12, 10), 1, 1 / 28, 1),
        ("en", date(2011, 1, 6), 1, 2 / 28, 2),
        ("en", date(2011, 1, 7), 1, 2 / 28, 3),
        ("de", date(2010, 5, 1), 2, 2 / 28, 2),
        (None, date(2013, 1, 1), 1, 1 / 28, 1),
    ],
    "range_request_totals": [
        (1, 6, 8, 11),
        (2, 2, 5, 3),
        (3, 0, 0, 0),
        (4, 0, 0, 0),
        (5, 2, 1, 0),
    ],
    "blog_cohort_retention": [
        (2010, 2010, 2, 2, 3, 1.0),
        (2010, 2011, 2, 1, 2, 0.5),
        (2013, 2013, 1, 1, 1, 1.0),
    ],
    "posts_per_blog_histogram": [
        (1, 1, 1 / 3, 1 / 7),
        (2, 1, 2 / 3, 3 / 7),
        (4, 1, 1.0, 1.0),
    ],
    "posts_per_blog_year": [
        (1, None, 1, None),
        (1, 2010, 1, 1),
        (1, 2011, 2, 1),
        (2, 2010, 2, 2),
        (3, 2013, 1, 1),
    ],
    "like_sources_by_year": [
        (None, "non_author", 1, 1.0),
        (2010, "self", 1, 0.2),
        (2010, "same_blog", 1, 0.2),
        (2010, "non_author", 3, 0.6),
        (2011, "other_author", 1, 0.25),
        (2011, "non_author", 3, 0.75),
    ],
    "non_author_likers": [(7, 1, 1, 1), (9, 5, 3, 2)],
    "top_liked_posts_per_blog": [
        (1, 1, 1, 3, 3 / 8),
        (1, 2, 2, 3, 3 / 8),
        (1, 3, 3, 1, 1 / 8),
        (2, 1, 1, 1, 0.5),
        (2, 2, 1, 1, 0.5),
    ],
    "blog_audience": [(1, 5, 2, 1, 1, 2), (2, 1, 1, 0, 0, 1), (3, 0, 0, 0, 0, 0)],
    "user_activity": [
        (1, 3, 1, 2, 5),
        (2, 1, 1, 0, 3),
        (3, 2, 1, 0, 2),
        (7, 0, 1, 0, 0),
        (8, 0, 0, 1, 0),
        (9, 0, 5, 1, 0),
    ],
    "user_role_mix": [
        (True, True, True, 1, 1 / 6),
        (True, True, False, 2, 2 / 6),
        (False, True, False, 1, 1 / 6),
        (False, False, True, 1, 1 / 6),
        (False, True, True, 1, 1 / 6),
    ],
    "distinct_authors": [
        (1, "New", None, 3, 1),
        (2, "Bo", None, 1, 1),
        (3, "Cy", None, 2, 1),
    ],
    "rising_words_per_year": [(2011, 1, "jam", 6, 0, 6.0), (2011, 2, "tea", 5, 1, 2.5)],
    "blog_keywords": [
        (1, 1, "jam", 6, 6 * log(2)),
        (1, 2, "tea", 6, 6 * log(2)),
        (1, 3, "cake", 1, 0.0),
        (2, 1, "cake", 2, 0.0),
    ],
    "engagement_by_post_length": [
        (0, 2, 0.0, 0.0),
        (1, 2, 1.0, 4.0),
        (2, 1, 3.0, 2.0),
        (4, 2, 1.5, 1.0),
    ],
    "post_value_audit": [
        ("repeated_key", 2, 7),
        ("no_lang", 2, 7),
        ("no_author", 1, 7),
        ("bad_date", 1, 7),
        ("bad_comment_count", 2, 7),
        ("like_count_differs", 2, 7),
        ("null_liker", 1, 7),
        ("repeated_liker", 1, 7),
    ],
    "post_feed_changes": [
        (1, 1, 1, "changed", 2, 2),
        (2, 1, 4, "unchanged", 0, 0),
        (4, 1, 5, "new", 1, 0),
    ],
    "duplicate_post_keys": [(1, 1, 2, 2, 1, 2), (2, 1, 2, 1, 1, 3)],
    "topic_words": [("en", 1, 1.0, ["jam", "tea", "cake"]), ("de", 1, 1.0, ["cake"])],
}


@pytest.fixture(scope="module")
def example_dir(tmp_path_factory):
    column_names = awkward_data.SCHEMAS["range_requests"].names
    requests = [dict(zip(column_names, request, strict=True)) for request in _REQUESTS]
    datasets = {"posts": _POSTS, "post_feed": _FEED, "range_requests": requests}
    return awkward_data.write(tmp_path_factory.mktemp("example"), datasets)


@pytest.mark.parametrize("name", EXPECTED_RESULTS)
def test_named_query_returns_expected_rows(spark, example_dir, name):
    assert_same_rows(
        named_queries()[name](spark, example_dir).collect(), EXPECTED_RESULTS[name]
    )


def test_report_renders_expected_metrics(spark, example_dir):
    report_rows = sorted(
        named_queries()["post_analysis_report"](spark, example_dir).collect()
    )
    assert [row.line_no for row in report_rows] == list(range(1, 15))
    expected_prefixes = [
        *("|summary|Posts Per Blog|", "|---|---|", "|count|3|"),
        *("|mean|2.33333333", "|stddev|1.52752523", "|min|1|", "|max|4|"),
        *("|year|mean_posts_per_blog_per_year|", "|---|---|"),
        *("|2013|1.0|", "|2011|2.0|", "|2010|1.5|", "||1.0|"),
        "Percentage of likes from non-authors: 70.00%",
    ]
    assert [
        row.line[: len(prefix)] for row, prefix in zip(report_rows, expected_prefixes)
    ] == expected_prefixes
