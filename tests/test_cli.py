"""End-to-end CLI tests covering console output and written files."""

from pathlib import Path

import pytest

from postlake.cli import JOBS, main
from postlake.queries import named_queries
from tests.support import (
    make_feed_row,
    create_feed_df,
    local_path,
    post,
    write_lines,
    read_json_records,
)
from tests.test_jobs import POSTS


@pytest.fixture
def printed(spark, tmp_path, capsys):
    """Provide a CLI runner that returns printed rows and resolves /paths under ``tmp_path``."""

    def run(command, *extra_args):
        args = (f"{tmp_path}{arg}" if arg[0] == "/" else arg for arg in command.split())
        assert main([*args, *extra_args]) == 0
        return capsys.readouterr().out.splitlines()[2:]

    write_lines(tmp_path / "posts.jsonl", POSTS)
    snapshots = [POSTS[0] | {"liker_ids": [1]}, post(9, 1, author_id=3)]
    feed_df = create_feed_df(
        spark, [make_feed_row(n, 1, 0, row) for n, row in enumerate(snapshots)]
    )
    feed_df.write.parquet(str(tmp_path / "feed"))
    return run


def test_cli_table_lifecycle(spark, tmp_path, capsys):
    def run(job, *paths):
        table_args = [
            "--table",
            "from_shell.posts",
            "--location",
            str(tmp_path / "table"),
        ]
        return main([job, *(str(tmp_path / path) for path in paths), *table_args])

    write_lines(tmp_path / "twice.jsonl", POSTS * 2)
    write_lines(tmp_path / "posts.jsonl", POSTS)
    write_lines(tmp_path / "damaged.jsonl", [post(4, 1), post(4, 1), "made-up damage"])
    feed_df = create_feed_df(
        spark, [make_feed_row(1, 1, 0, POSTS[0] | {"title": "edited"})]
    )
    feed_df.write.parquet(str(tmp_path / "feed"))

    assert run("load", "twice.jsonl") == 1
    assert run("analyse", "posts.jsonl", "report.md") == 0
    assert run("salvage", "damaged.jsonl", "quarantine") == 0
    assert "|duplicate|1|\n|loaded|1|\n|malformed|1|" in capsys.readouterr().out
    assert run("merge", "feed") == run("compact") == run("export", "out") == 0
    titles = [record.get("title") for record in read_json_records(tmp_path / "out")]
    assert titles == ["edited", *[None] * 6]


def test_cli_prints_or_writes_result(spark, typical_dir, tmp_path, capsys):
    assert main(["words", write_lines(tmp_path / "a.txt", ["b a b"]), "2"]) == 0
    assert capsys.readouterr().out == "|word|n|\n|---|---|\n|b|2|\n"
    assert (
        main(["query", typical_dir, "post_count", "--output", str(tmp_path / "count")])
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "count")).first().posts > 0


def test_verify_append_and_query_commands(printed, tmp_path, caplog):
    table_flags = "--table checked.dataset --location /table"
    printed(f"load /posts.jsonl {table_flags}")
    printed(f"verify /posts.jsonl {table_flags}")
    printed(f"append /feed {table_flags}")
    assert printed(f"sql {table_flags}", "SELECT count(*) FROM dataset") == ["|7|"]

    printed(f"report /report.md {table_flags}")
    assert "|count|4|" in (tmp_path / "report.md").read_text()
    assert "only the likes that have a user id" in (tmp_path / "report.md").read_text()
    printed(f"snapshot /now/posts.parquet {table_flags}")
    printed("convert /posts.jsonl /before/posts.parquet")
    assert printed("query /before post_count") + printed("query /now post_count") == [
        "|6|",
        "|7|",
    ]

    table_args = ["--table", "checked.dataset", "--location", str(tmp_path / "table")]
    assert main(["verify", str(tmp_path / "posts.jsonl"), *table_args]) == 1
    assert "|||9|1|extra|" in caplog.text
    assert printed(f"load-batches /feed /refusals {table_flags}") == [
        "|1|2|0|loaded|8|"
    ]
    feed_ids_sql = (
        "SELECT feed_id FROM dataset WHERE feed_id IS NOT NULL ORDER BY feed_id"
    )
    assert printed(f"sql {table_flags}", feed_ids_sql) == ["|0|", "|1|"]


def test_sample_trial_and_schema_commands(printed, tmp_path, caplog):
    printed("sample /posts.jsonl /sample")
    assert len(read_json_records(tmp_path / "sample")) == len(POSTS)
    printed("trial /posts.jsonl /sample /report.md")
    assert "non-authors: 75.00%" in (tmp_path / "report.md").read_text()
    assert printed("schema /posts.jsonl --show 2") == [
        "|author|string|0|",
        "|author_id|bigint|2|",
    ]
    assert "Only the first 2 rows" in caplog.text


@pytest.mark.parametrize(
    ("command", "expected"),
    [
        (
            "year-counts /posts.jsonl /feed",
            ["||2|2|1.0|", "|2010|1|2|2.0|", "|2012|2|3|1.5|"],
        ),
        ("stream-likes /posts.jsonl /feed", ["|3|1|0.3333333333333333|"]),
        ("stream-posts /feed", ["|1|1|0|0|", "|9|1|0|0|"]),
        (
            "stream-hours /feed",
            ["|2020-01-01 00:00:00|en|1|0|", "|2020-01-01 00:00:00||1|0|"],
        ),
    ],
)
def test_incremental_commands_update_aggregates(printed, command, expected):
    assert sorted(printed(f"{command} /state")) == sorted(expected)


@pytest.mark.parametrize(
    ("model", "line"),
    [
        ("language", "- Accuracy: none"),
        ("likes", "- Error of a constant: none"),
        ("recommendations", "- Hits of popularity: 0"),
    ],
)
def test_evaluate_writes_model_metrics_to_report(printed, tmp_path, model, line):
    printed("convert /posts.jsonl /data/posts.parquet")
    printed(f"evaluate /data {model} /scores.md")
    assert line in (tmp_path / "scores.md").read_text().splitlines()


def test_erase_and_publish_list_superseded_partitions_without_deleting(
    printed, tmp_path, capsys
):
    def run_and_get_paths(job, path):
        table_args = ["--table", "erased.posts", "--location", str(tmp_path / "table")]
        assert main([job, str(tmp_path / path), *table_args]) == 0
        return [local_path(line) for line in capsys.readouterr().out.splitlines()]

    write_lines(tmp_path / "users.txt", ["1"])
    assert (
        run_and_get_paths("load", "posts.jsonl")
        == run_and_get_paths("publish", "public")
        == []
    )
    superseded = run_and_get_paths("erase", "users.txt") + run_and_get_paths(
        "publish", "public"
    )
    assert superseded == [
        tmp_path / name / "lang=en/year=2010" for name in ("table", "public")
    ]
    assert all(partition_dir.exists() for partition_dir in superseded)


def test_streaming_ingest_merge_and_word_count(spark, printed, tmp_path):
    write_lines(tmp_path / "inbox" / "1.jsonl", POSTS)
    printed("stream-ingest /inbox /ingested")
    assert spark.read.parquet(str(tmp_path / "ingested" / "posts")).count() == len(
        POSTS
    )
    printed("stream-merge /feed /merging --table streamed.posts --location /table")
    assert spark.table("streamed.posts").count() == 2
    write_lines(tmp_path / "texts" / "1.txt", ["c b a b c c"])
    assert printed("stream-words /texts /counts 2 --state-partitions 2") == [
        "|c|3|",
        "|b|2|",
    ]


@pytest.mark.parametrize(
    ("document", "names"), [("README.md", JOBS), ("docs/queries.md", named_queries())]
)
def test_every_job_and_query_is_documented(document, names):
    text = (Path(__file__).parents[1] / document).read_text()
    assert [name for name in names if f"| `{name}` |" not in text] == []
