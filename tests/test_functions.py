import hashlib
import re
from datetime import datetime
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from postlake.functions import values
from postlake.functions.hashes import draw, post_fingerprint
from postlake.functions.words import tokenize_post, words
from postlake.sources.datasets import create_literal_df
from tests.support import post, create_posts_df


def apply_column_function(spark, function, inputs, data_type="string"):
    df = create_literal_df(spark, [(value,) for value in inputs], f"value {data_type}")
    return [result for (result,) in df.select(function(col("value"))).collect()]


def assert_maps(spark, function, expected, data_type="string"):
    assert (
        dict(zip(expected, apply_column_function(spark, function, expected, data_type)))
        == expected
    )


def test_timestamp_parsing_requires_valid_values_in_exact_format(spark):
    invalid_inputs = [
        None,
        "",
        "0000-00-00 00:00:00",
        "0000-01-01 00:00:00",
        "2011-02-29 00:00:00",
        "2010-01-30",
        "2010-1-30 14:48:55",
        "2010-01-30T14:48:55",
        "2010-01-30 24:00:00",
        "2010-01-30 23:59:60",
        " 2010-01-30 14:48:55",
        "2010-01-30 14:48:55\n",
        "2010-01-30 14:48:55.5",
    ]
    valid_cases = {
        "2012-02-29 23:59:59": datetime(2012, 2, 29, 23, 59, 59),
        "1582-10-10 00:00:00": datetime(1582, 10, 10),
        # This time falls in a daylight saving gap in the session time zone.
        "2012-03-11 02:30:00": datetime(2012, 3, 11, 2, 30),
    }
    assert_maps(spark, values.clock_time, valid_cases | dict.fromkeys(invalid_inputs))


def test_integer_parsing_accepts_only_signed_32_bit_values(spark):
    invalid_inputs = [None, "", " ", "n/a", "1,204", "1.0", "1e3", "2147483648"]
    invalid_inputs += ["\t7", "7\n", "- 1", "٣"]
    valid_cases = {
        " 7": 7,
        "3 ": 3,
        "012": 12,
        "-1": -1,
        "+5": 5,
        "-2147483648": -(2**31),
    }
    assert_maps(spark, values.whole_number, valid_cases | dict.fromkeys(invalid_inputs))


def test_timestamp_arithmetic_ignores_session_time_zone(spark):
    dst_gap = datetime(2012, 3, 11, 2, 30, 5, 17)
    pre_epoch = datetime(1969, 12, 31, 23, 59, 59)
    hours = {dst_gap: datetime(2012, 3, 11, 2), pre_epoch: datetime(1969, 12, 31, 23)}
    assert_maps(spark, values.hour_start, hours, "timestamp_ntz")
    assert_maps(
        spark,
        values.epoch_seconds,
        {dst_gap: 1331433005, pre_epoch: -1},
        "timestamp_ntz",
    )


def test_id_arrays_round_trip_through_strings_dropping_null_elements(spark):
    id_arrays = [None, [], [None], [3, None, 3, -(2**63)]]
    serialized = apply_column_function(
        spark, values.join_ids, id_arrays, "array<bigint>"
    )
    assert serialized == [None, "", "", "3,3,-9223372036854775808"]
    assert apply_column_function(spark, values.split_ids, serialized) == [
        None,
        [],
        [],
        [3, 3, -(2**63)],
    ]


@pytest.mark.parametrize(
    ("part", "whole", "expected"),
    [
        (3, 4, "75.00"),
        (2, 3, "66.67"),
        (23, 160, "14.38"),
        (201, 20_000, "1.01"),
        (0, 0, None),
    ],
)
def test_percentage_rounds_half_up(spark, part, whole, expected):
    result = apply_column_function(
        spark, lambda count: values.percentage(count, lit(whole)), [part], "bigint"
    )
    assert result == [expected and Decimal(expected)]


def test_words_strips_one_trailing_comma_then_one_period(spark):
    expected = {
        None: None,
        " . , ., ": [],
        "W., w,. w... w,,": ["w", "w,", "w..", "w,"],
        "a\tb c.\r\nd,\ne!": ["a\tb c", "d", "e!"],
    }
    assert_maps(spark, words, expected)


@settings(max_examples=10, deadline=None, database=None)
@given(st.lists(st.text("aBİΣß ,.\r\n\t 🙂", max_size=20), min_size=30, max_size=60))
def test_words_matches_reference_tokenizer(spark, texts):
    def reference_tokenize(text):
        tokens = (token.lower() for token in re.split("[ \r\n]", text))
        return list(
            filter(
                None, (token.removesuffix(",").removesuffix(".") for token in tokens)
            )
        )

    assert apply_column_function(spark, words, texts) == [
        reference_tokenize(text) for text in texts
    ]


def test_tokenize_post_extracts_words_and_cjk_character_pairs(spark):
    posts_df = create_posts_df(
        spark, [post(1, 1, title="Día 12!", content="x-ray日本語。"), post(1, 2)]
    )
    terms = [tokens for (tokens,) in posts_df.select(tokenize_post()).collect()]
    assert terms == [["día", "x", "ray", "日本", "語"], []]


def test_tokenize_post_handles_very_long_tokens(spark):
    posts_df = create_posts_df(spark, [post(1, 1, content="aé" * 200_000)])
    assert posts_df.select(tokenize_post()).first()[0] == ["aé" * 200_000]


def test_draw_scales_md5_prefix_to_unit_interval(spark):
    digests = {
        id_: hashlib.md5(f"42:{id_}".encode()).hexdigest() for id_ in (0, -7, 2**63 - 1)
    }
    expected = {id_: int(digest[:8], 16) / 2**32 for id_, digest in digests.items()}
    assert_maps(spark, lambda id_: draw(42, id_), expected, "bigint")


def test_fingerprints_distinguish_null_empty_case_and_order(spark):
    distinct_posts = [post(1, 1, title=title) for title in (None, "", " ", "a", "A")]
    distinct_posts += [
        post(1, 1, liker_ids=ids) for ids in ([], [None], [1, 2], [2, 1])
    ]
    distinct_posts += [post(1, 1, content="a"), post(1, 1, commenter_ids=[1, 2])]
    fingerprints_df = create_posts_df(spark, distinct_posts * 2).select(
        post_fingerprint()
    )
    assert fingerprints_df.distinct().count() == len(distinct_posts)
