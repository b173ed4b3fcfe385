"""End-to-end tests for the analysis, sampling and word count jobs."""

import logging

import pytest

from postlake.operators.quality import DuplicateKeysError
from postlake.plans.analysis import analyse_export, analyse_sample
from postlake.plans.sampling import write_random_sample
from postlake.plans.word_count import count_words_in_files
from postlake.session import settings
from postlake.sources.json_lines import read_posts
from tests.awkward_data import generate_datasets
from tests.support import (
    assert_same_rows,
    post,
    create_posts_df,
    collect_sorted_rows,
    write_lines,
    read_json_records,
)

POSTS = [
    post(
        1, 1, lang="en", date_gmt="2010-12-31 23:59:59", author_id=1, liker_ids=[2, 3]
    ),
    post(
        1, 2, lang="", date_gmt="2010-01-01 00:00:00", like_count=9, comment_count="2"
    ),
    post(1, 3, lang="EN", date_gmt="2012-01-05 00:00:00", comment_count="1"),
    post(2, 1, lang="en", date_gmt="2012-01-31 23:59:59", comment_count="3"),
    post(2, 2, lang="en", date_gmt="2012-02-01 00:00:00", comment_count="n/a"),
    post(3, 1, date_gmt="2012-01-10", author_id=2, liker_ids=[3, None]),
]


def test_analysis_loads_table_and_reports_all_metrics(spark, table, tmp_path):
    lines = [POSTS[0] | {"like_count": "5"}, *POSTS[1:], "made-up damage", "more of it"]
    export_path = write_lines(tmp_path / "posts.jsonl.gz", lines)
    metrics_df = analyse_export(spark, export_path, str(tmp_path / "report.md"), table)
    posts_per_blog_stats = {
        "count": 3.0,
        "mean": 2.0,
        "stddev": 1.0,
        "min": 1.0,
        "max": 3.0,
    }
    assert_same_rows(
        metrics_df.collect(),
        [
            *(
                ("posts_per_blog", label, value)
                for label, value in posts_per_blog_stats.items()
            ),
            ("yearly_mean", "2012", 1.5),
            ("yearly_mean", "2010", 2.0),
            ("yearly_mean", None, 1.0),
            ("likes", "non_author_pct", 75.0),
            ("posts_2010", "en", 1.0),
            ("posts_2010", None, 1.0),
            ("comments", "en_2012_01", 3.0),
            ("ratio", "likes_per_comment", 1.5),
        ],
    )
    assert table.read().count() == len(POSTS)
    report = (tmp_path / "report.md").read_text()
    assert f"Input: `{export_path}`" in report
    assert (
        "## Posts per blog\n\n|summary|Posts Per Blog|\n|---|---|\n|count|3|\n|mean|2.0|"
        in report
    )
    assert "Percentage of likes from non-authors: 75.00%" in report
    assert "Input lines that held no post: 2" in report
    assert "Posts in which a value of the wrong type became null: 1" in report
    assert "PARTITIONED BY (lang, year)" in report
    assert "|likes_per_comment||1.5|" in report


def test_analysis_writes_nothing_on_duplicate_keys(spark, table, tmp_path):
    export_path = write_lines(tmp_path / "posts.jsonl", [*POSTS, POSTS[0]])
    with pytest.raises(DuplicateKeysError):
        analyse_export(spark, export_path, str(tmp_path / "report.md"), table)
    assert not spark.catalog.tableExists(table.name)
    assert not (tmp_path / "report.md").exists()


def test_sample_analysis_reuses_existing_sample(spark, tmp_path):
    export_path = write_lines(
        tmp_path / "posts.jsonl.gz", [post(n, 1) for n in range(300)]
    )
    sample_dir = str(tmp_path / "sample")
    report_path = str(tmp_path / "report.md")
    first_run = collect_sorted_rows(
        analyse_sample(spark, export_path, sample_dir, report_path, size=20)
    )
    assert (
        "posts_per_blog",
        "count",
        len(read_json_records(tmp_path / "sample")),
    ) in first_run
    assert (
        collect_sorted_rows(
            analyse_sample(spark, "no such export", sample_dir, report_path, size=200)
        )
        == first_run
    )
    assert sample_dir in (tmp_path / "report.md").read_text()


def test_sample_analysis_rejects_empty_sample_directory(spark, tmp_path):
    with pytest.raises(FileExistsError, match="holds no sample"):
        analyse_sample(spark, "never read", str(tmp_path), str(tmp_path / "report.md"))


def test_sampling_is_deterministic_at_any_parallelism_and_keeps_unknown_fields(
    spark, tmp_path
):
    records = [{"n": n, "tags": ["a", None]} for n in range(2000)]
    for part in range(20):
        write_lines(tmp_path / "in" / f"{part}.jsonl.gz", records[part::20])

    def run_sampling(parallelism, seed):
        output_dir = tmp_path / f"sample-{parallelism}-{seed}"
        with settings(spark, {"spark.sql.leafNodeDefaultParallelism": parallelism}):
            assert write_random_sample(
                spark, str(tmp_path / "in"), str(output_dir), 100, seed
            )
        return read_json_records(output_dir)

    sample = run_sampling(parallelism=1, seed=42)
    assert 50 <= len(sample) == len({record["n"] for record in sample}) <= 150
    assert all(record in records for record in sample)
    assert (
        sample
        == run_sampling(parallelism=7, seed=42)
        != run_sampling(parallelism=7, seed=43)
    )


def test_duplicate_rows_are_sampled_independently(spark, tmp_path):
    export_path = write_lines(tmp_path / "copies.jsonl", [post(1, 1)] * 1000)
    write_random_sample(spark, export_path, str(tmp_path / "sample"), 100)
    assert 50 <= len(read_json_records(tmp_path / "sample")) <= 150


@pytest.mark.parametrize("count", [0, 1, 240])
def test_sampling_all_rows_preserves_values(spark, tmp_path, count):
    posts = generate_datasets()["posts"][:count]
    export_path = write_lines(tmp_path / "posts.jsonl.gz", posts)
    sample_dir = str(tmp_path / "sample")
    write_random_sample(spark, export_path, sample_dir, size=1000)
    assert collect_sorted_rows(read_posts(spark, sample_dir)) == collect_sorted_rows(
        create_posts_df(spark, posts)
    )


def test_sampling_does_not_overwrite_existing_output_directory(spark, tmp_path, caplog):
    with caplog.at_level(logging.WARNING):
        assert not write_random_sample(spark, "never read", str(tmp_path))
    assert "left as it is" in caplog.text
    assert not list(tmp_path.iterdir())

    (tmp_path / "_temporary").mkdir()
    with pytest.raises(FileExistsError, match="never finished"):
        write_random_sample(spark, "never read", str(tmp_path))


def test_word_count_sorts_descending_and_applies_inclusive_threshold(spark, tmp_path):
    write_lines(tmp_path / "a.txt", ["Hello world"])
    write_lines(tmp_path / "b.txt.gz", ["", "Goodbye, world."])
    word_counts = count_words_in_files(spark, str(tmp_path), threshold=1).collect()
    assert word_counts == [("world", 2), ("goodbye", 1), ("hello", 1)]
    assert count_words_in_files(spark, str(tmp_path), threshold=2).collect() == [
        ("world", 2)
    ]
