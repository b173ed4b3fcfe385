"""Tests for JSON Lines ingestion. All input is synthetic, and much is deliberately malformed."""

import json

import pytest

from postlake.operators.raw_lines import count_field_kinds, infer_field_types
from postlake.schema import EXPORTED_POST_SCHEMA
from postlake.session import settings
from postlake.sources import json_lines
from postlake.sources.datasets import create_literal_df
from postlake.sources.text_files import read_numbered_lines
from tests.awkward_data import MALFORMED_LINES, generate_datasets
from tests.support import (
    assert_same_rows,
    create_posts_df,
    collect_sorted_rows,
    write_lines,
)

EDGE_CASE_LINES = [
    '{"blog_id": "x", "blog_id": 2, "title": "a", "title": "b"}',
    '{"blog_id": 2, "blog_id": "x"}',
    '{"blog_id": 2, "blog_id": null}',
    '{"blog_id": 9223372036854775808, "post_id": -9223372036854775808}',
    '{"post_id": 1e2, "liker_ids": [1, 2.0], "commenter_ids": [[1]], "lang": 12}',
    '{"post_id": true, "liker_ids": [1, {"post_id": 7}], "commenter_ids": 5, "url": ""}',
    '{"blog_id": 1,\r"post_id": 2}\r',
    '{"blog_id": 1, "post_id": 2,}',
    '{"blog_id": 01}',
    '{"blog_id": 1}]',
]


def scanned_by_hand(line):
    try:
        record = json.loads(line)
    except ValueError:
        record = None
    if not isinstance(record, dict):
        return (*[None] * len(EXPORTED_POST_SCHEMA), True, line)

    def fits_int_type(value, bits):
        limit = 2 ** (bits - 1)
        return value is None or (type(value) is int and -limit <= value < limit)

    row, is_corrupt = [], False
    for field in EXPORTED_POST_SCHEMA:
        value, data_type = record.get(field.name), field.dataType.simpleString()
        if value is None or data_type == "string":
            row.append(
                value if value is None or isinstance(value, str) else json.dumps(value)
            )
            continue
        if data_type == "array<bigint>":
            is_valid = isinstance(value, list) and all(
                fits_int_type(item, 64) for item in value
            )
        else:
            is_valid = fits_int_type(value, 32 if data_type == "int" else 64)
        row.append(value if is_valid else None)
        is_corrupt |= not is_valid
    return (*row, is_corrupt, line if is_corrupt else None)


def create_lines_df(spark, lines):
    rows = [(line_id, "file", line) for line_id, line in enumerate(lines, start=1)]
    return create_literal_df(
        spark, rows, "line_id bigint, file_name string, line string"
    )


def test_scan_export_matches_strict_json_parser(spark, tmp_path):
    valid_lines = [json.dumps(row) for row in generate_datasets()["posts"][:50]]
    write_lines(tmp_path / "plain.jsonl", valid_lines + MALFORMED_LINES)
    write_lines(tmp_path / "packed.jsonl.gz", EDGE_CASE_LINES)
    lines = [
        line for line in valid_lines + MALFORMED_LINES + EDGE_CASE_LINES if line.strip()
    ]
    parsed_df = json_lines.scan_export(spark, str(tmp_path))
    assert_same_rows(parsed_df.collect(), map(scanned_by_hand, lines))


def test_numeric_literals_in_string_columns_are_preserved_verbatim(spark, tmp_path):
    numbers = [
        "1.50",
        "1e3",
        "12345678901234567890.123456789",
        "-0",
        "-0.0",
        "2E+400",
        "7" * 30,
    ]
    lookalike_fields = (
        r""""url": "\"lang\": 1.50,", "content": ": 2.50}", "post_id": -0"""
    )
    lines = [
        f'{{"title":{n}, {lookalike_fields}, "\\u006cang" : {n} }}' for n in numbers
    ]
    parsed_df = json_lines.scan_export(
        spark, write_lines(tmp_path / "export.jsonl", lines)
    )
    assert collect_sorted_rows(
        parsed_df, "title", "lang", "url", "content", "post_id", "corrupt"
    ) == [
        (number, number, '"lang": 1.50,', ": 2.50}", 0, False)
        for number in sorted(numbers)
    ]


def test_export_round_trip_is_lossless(spark, tmp_path):
    posts_df = create_posts_df(spark, generate_datasets()["posts"])
    json_lines.write_export(posts_df, str(tmp_path / "export"))
    assert list(tmp_path.glob("export/*.json.gz"))
    assert collect_sorted_rows(
        json_lines.read_posts(spark, str(tmp_path / "export"))
    ) == collect_sorted_rows(posts_df)


def test_reader_nulls_type_mismatches_and_separates_malformed_lines(spark, tmp_path):
    lines = [
        '{"blog_id": 1, "post_id": 2, "like_count": "3"}',
        '{"blog_id": 1, "post',
        "",
        "oops",
    ]
    path = write_lines(tmp_path / "export.jsonl", lines)
    assert collect_sorted_rows(
        json_lines.read_posts(spark, path), "post_id", "like_count"
    ) == [(2, None)]
    malformed_lines = collect_sorted_rows(
        json_lines.read_export(spark, path), "unreadable_line"
    )
    assert malformed_lines == [(None,), ("oops",), ('{"blog_id": 1, "post',)]


def test_schema_inference_finds_common_type_for_each_field(spark):
    cases = {
        ("1", "-20000000000", "null"): "bigint",
        ("1", "2.0"): "double",
        ("1e3",): "double",
        ("1", '"2"'): "string",
        ("1", '""'): "string",
        ("true", "false"): "boolean",
        ("true", "1"): "string",
        ("{}", '{"a": 1, "a": 2}'): "struct",
        ("null",): "string",
        ("[]", "[null]"): "array<string>",
        ("[]", "[1, null]"): "array<bigint>",
        ("[1]", "[2, 0.5]"): "array<double>",
        ('[1, "2"]',): "array<string>",
        ("[1, true]",): "array<string>",
        ('[{"a": 1}, {"b": "c"}]', '[{"a": 1, "a": 2}]'): "array<struct>",
        ("[[1], []]", "[null]"): "array<array<bigint>>",
        ("[[1]]", "[1]"): "array<string>",
        ("[]", "1"): "string",
    }
    lines = [
        f'{{"f{n}": {value}}}' for n, values in enumerate(cases) for value in values
    ]
    lines += [
        '{"F0": "another field"}',
        '[{"f0": "no object"}]',
        '{"f0": "x"} trailing',
        "",
    ]
    expected = [
        (f"f{n}", data_type, sum(value != "null" for value in values))
        for n, (values, data_type) in enumerate(cases.items())
    ]
    actual = infer_field_types(create_lines_df(spark, lines)).collect()
    assert_same_rows(actual, [*expected, ("F0", "string", 1)])


def test_last_duplicate_json_key_determines_field_type(spark):
    lines = [
        '{"a": 1, "a": "1", "say \\"hi\\" ": [], "": null}',
        '{"a": "[", "A": {"b": 1, "b": 2}, "c": false}',
        '{"a": -1.5}',
        '{"a": 1',
    ]
    assert collect_sorted_rows(
        count_field_kinds(create_lines_df(spark, lines)).drop("file_name")
    ) == [
        ("", "null", 1, 1),
        ("A", "object", 1, 2),
        ("a", "number", 1, 3),
        ("a", "string", 2, 1),
        ("c", "boolean", 1, 2),
        ('say "hi" ', "list", 1, 1),
    ]


@pytest.mark.parametrize("bytes_per_task", [200, 10**6])
def test_lines_are_numbered_in_input_order(spark, tmp_path, bytes_per_task):
    lines = [f"line {number}" for number in range(1, 201)]
    for name, part in {
        "a.txt": lines[:20],
        "b.txt.gz": lines[20:50],
        "c.txt": lines[50:],
    }.items():
        write_lines(tmp_path / name, part)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": bytes_per_task}):
        numbered_df = read_numbered_lines(spark, str(tmp_path))
    assert collect_sorted_rows(numbered_df, "line_id", "line") == list(
        enumerate(lines, start=1)
    )
