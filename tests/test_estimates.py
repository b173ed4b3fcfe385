"""Tests that approximate results stay within their documented error bounds."""

import math
import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import expr

from postlake.operators import sampling, sketches
from postlake.plans.people_counts import (
    write_user_sketches,
    estimate_users_from_sketches,
)
from postlake.queries import estimates, samples, sql
from postlake.schema import EXPORTED_POST_SCHEMA
from postlake.session import settings
from tests.awkward_data import SCHEMAS
from tests.support import (
    read_dataset_rows,
    post,
    create_posts_df,
    collect_sorted_rows,
    run_sql,
)


def generate_posts(spark, n_rows, **expressions):
    """Generate posts from per-column SQL expressions over the row number ``id``."""
    columns = (
        expr(expressions.get(field.name, "NULL")).cast(field.dataType).alias(field.name)
        for field in EXPORTED_POST_SCHEMA
    )
    return spark.range(n_rows).select(*columns)


def test_distinct_user_counts_are_within_five_percent_at_every_rollup_level(
    spark, data_dir
):
    groups = defaultdict(list)
    for lang, year, *users in run_sql(
        f'SELECT lang, "year", author_id, liker_ids FROM {sql.typed()}', data_dir
    ).fetchall():
        for group in (
            ("lang_year", lang, year),
            ("lang", lang, None),
            ("all", None, None),
        ):
            groups[group].append(users)
    totals = estimates.approx_distinct_people(spark, data_dir).collect()
    actual = {row[:3]: row[3:] for row in totals}
    assert actual.keys() == groups.keys() | {("all", None, None)}
    for group, (n_posts, *estimated) in actual.items():
        authors = {author for author, _ in groups[group]}
        likers = {liker for _, likers in groups[group] for liker in likers or []}
        assert n_posts == len(groups[group])
        for estimate, users in zip(estimated, (authors - {None}, likers - {None})):
            assert abs(estimate - len(users)) <= (
                max(2, 0.05 * len(users)) if users else 0
            )


def test_merges_sketches_from_multiple_exports(spark, tmp_path):
    first_df = generate_posts(
        spark, 100_000, author_id="id", liker_ids="array(id, -id - 1)"
    )
    second_df = generate_posts(spark, 100_000, author_id="id + 50000")
    for export_df in (first_df, second_df):
        write_user_sketches(export_df, str(tmp_path))
    total = (
        estimate_users_from_sketches(spark, str(tmp_path))
        .filter("level = 'all'")
        .first()
    )
    assert total.posts == 200_000
    assert (total.authors, total.likers) == pytest.approx((150_000, 200_000), rel=0.03)


def test_quantiles_are_within_rank_error_bound(spark, data_dir):
    posts = read_dataset_rows(data_dir, "posts")
    likers = Counter(
        user for row in posts for user in row["liker_ids"] or [] if user is not None
    )
    measures = {
        "posts_per_blog": sorted(Counter(row["blog_id"] for row in posts).values()),
        "likes_per_post": sorted(len(row["liker_ids"] or []) for row in posts),
        "likes_per_liker": sorted(likers.values()),
    }
    actual = collect_sorted_rows(estimates.approx_blog_quantiles(spark, data_dir))
    percentiles = (25, 50, 75, 90, 99)
    assert [row[:2] for row in actual] == [
        (name, p) for name in sorted(measures) for p in percentiles
    ]
    for measure, percentile, n, value in actual:
        values = measures[measure]
        assert n == len(values)
        assert value in (values or [None])
        assert bisect_left(values, value) <= (percentile / 100 + 0.001) * n + 1
        assert bisect_right(values, value) >= (percentile / 100 - 0.001) * n - 1


def assert_heavy_hitters(rows, exact):
    total = exact.total()
    assert {row.word for row in rows} >= {
        word for word, n in exact.items() if n >= 0.001 * total
    }
    for word, estimate, total_words in rows:
        assert total_words == total
        assert exact[word] >= 0.0008 * total
        assert 0 <= estimate - exact[word] <= 0.0002 * total


def test_finds_all_heavy_hitter_words(spark, data_dir):
    words_sql = sql.words("posts", "content")
    counts = run_sql(f"SELECT word, count(*) FROM {words_sql} GROUP BY word", data_dir)
    actual = estimates.approx_frequent_words(spark, data_dir).collect()
    assert_heavy_hitters(actual, Counter(dict(counts.fetchall())))


def test_finds_heavy_hitters_when_vocabulary_exceeds_sketch_capacity(spark):
    words = [f"rare{n}" for n in range(397_080)]
    words += ["above"] * 2201 + ["boundary"] * 400 + ["below"] * 319
    random.Random(5).shuffle(words)
    posts = [post(1, n, content=" ".join(words[n::40])) for n in range(40)]
    actual = sketches.find_heavy_hitter_words(create_posts_df(spark, posts)).collect()
    assert_heavy_hitters(actual, Counter(words))
    assert len(actual) == 2


def test_non_author_like_ratio_is_within_tolerance(spark, data_dir):
    posts = read_dataset_rows(data_dir, "posts")
    authors = {row["author_id"] for row in posts} - {None}
    likes = defaultdict(list)
    for row in posts:
        for liker in row["liker_ids"] or []:
            likes[row["lang"] or None].append(liker not in authors)
    actual = estimates.approx_non_author_like_ratio(spark, data_dir).collect()
    assert {row.lang: row.likes for row in actual} == {
        lang: len(likes[lang]) for lang in likes
    }
    for lang, n_likes, ratio in actual:
        assert ratio == pytest.approx(sum(likes[lang]) / n_likes, abs=0.01)


def test_author_filter_has_no_false_negatives_and_few_false_positives(spark):
    posts_df = generate_posts(
        spark,
        200_000,
        author_id="id",
        lang="if(id < 100000, 'authors', 'others')",
        liker_ids="array(if(id < 100000, 2 * id, -id))",
    )
    ratios = dict(
        collect_sorted_rows(
            sketches.estimate_non_author_share(posts_df), "lang", "ratio"
        )
    )
    assert ratios["authors"] == 0
    assert ratios["others"] > 0.9999


def test_sample_estimates_are_within_tolerance_and_independent_of_partitioning(
    spark, data_dir
):
    posts = read_dataset_rows(data_dir, "posts")
    exact = {
        "posts": len(posts),
        "en_posts": sum(row["lang"] == "en" for row in posts),
        "liked_posts": sum(bool(row["liker_ids"]) for row in posts),
        "commented_posts": sum(bool(row["commenter_ids"]) for row in posts),
    }
    actual = collect_sorted_rows(estimates.sample_estimates(spark, data_dir))
    assert [measure for measure, *_ in actual] == sorted(exact)
    for measure, n_sampled, estimate, std_error in actual:
        assert (estimate, std_error) == (10 * n_sampled, math.sqrt(90 * n_sampled))
        assert abs(estimate - exact[measure]) <= 30 + 15 * math.sqrt(exact[measure])
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 50_000}):
        assert (
            collect_sorted_rows(estimates.sample_estimates(spark, data_dir)) == actual
        )


def test_files_with_same_name_are_sampled_independently(spark, tmp_path):
    for name in ("here", "some where/else"):
        for partition in range(125):
            file = (
                tmp_path / name / "posts.parquet" / f"part={partition}" / "rows.parquet"
            )
            file.parent.mkdir(parents=True)
            pq.write_table(
                pa.Table.from_pylist([post(1, 1)] * 20, SCHEMAS["posts"]), file
            )

    def collect_sample(name):
        sample_df = sampling.sample_dataset(
            spark, str(tmp_path / name / "posts.parquet"), 0.1
        )
        return collect_sorted_rows(sample_df, "part", "_metadata.row_index")

    assert collect_sample("here") == collect_sample("some where/else")
    assert {row_index for _, row_index in collect_sample("here")} == set(range(20))
    estimates_df = estimates.sample_estimates(spark, str(tmp_path / "here"))
    assert (
        abs(estimates_df.filter("measure = 'posts'").first().estimate - 2500)
        <= 30 + 15 * 50
    )


def test_bernoulli_sample_is_independent_of_parallelism(spark, tmp_path):
    posts_df = generate_posts(spark, 5000, blog_id="id", post_id="1").repartition(20)
    posts_df.write.parquet(str(tmp_path / "posts.parquet"))

    def collect_sample(parallelism):
        with settings(spark, {"spark.sql.leafNodeDefaultParallelism": parallelism}):
            return collect_sorted_rows(
                samples.sample_bernoulli(spark, str(tmp_path)), "blog_id"
            )

    assert collect_sample(2) == collect_sample(16)
    assert 70 <= len(set(collect_sample(2))) <= 130
