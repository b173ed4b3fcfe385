"""Tests for the ML models, including evaluation on held-out data."""

import math
import random
import re
from collections import Counter, defaultdict
from statistics import fmean

import pytest

from postlake.models import language, like_forecast, recommendations, topics
from postlake.queries import models
from postlake.sources.datasets import create_literal_df, read_dataset
from tests.support import (
    read_dataset_rows,
    in_order,
    post,
    create_posts_df,
    collect_sorted_rows,
)


def is_held_out(row):
    return row["post_id"] % 5 == 0


def test_detects_language_of_held_out_and_unlabelled_posts(
    spark, data_dir, typical_dir
):
    posts = read_dataset_rows(data_dir, "posts")
    evaluation = language.evaluate_language_detector(
        read_dataset(spark, data_dir, "posts")
    )
    predictions = collect_sorted_rows(evaluation.predictions)
    unseen_posts = [row for row in posts if is_held_out(row) or not row["lang"]]
    keys = [
        (row["blog_id"], row["post_id"], row["lang"] or None) for row in unseen_posts
    ]
    assert [row[:3] for row in predictions] == in_order(keys)
    training_labels = {
        row["lang"] for row in posts if row["lang"] and not is_held_out(row)
    }
    assert {row[3] for row in predictions} <= training_labels
    if data_dir == typical_dir:
        eval_keys = {
            key
            for key, row in zip(keys, unseen_posts)
            if row["lang"] and row["content"]
        }
        accuracy = fmean(
            row[2] == row[3] for row in predictions if row[:3] in eval_keys
        )
        assert evaluation.accuracy == pytest.approx(accuracy)
        assert accuracy > 0.9


def test_held_out_language_labels_do_not_leak_into_training(spark):
    posts = [
        post(1, 1, lang="de", content="und der die"),
        post(1, 2, lang="en", title="and the"),
        post(1, -5, lang="fr", content="der die das das das"),
        post(1, 6, lang="", title="The"),
    ]
    evaluation = language.evaluate_language_detector(create_posts_df(spark, posts))
    assert collect_sorted_rows(evaluation.predictions) == [
        (1, -5, "fr", "de"),
        (1, 6, None, "en"),
    ]
    assert (evaluation.judged, evaluation.accuracy) == (1, 0.0)


@pytest.mark.parametrize(("learned", "expected"), [(None, None), ("en", "en")])
def test_language_detector_handles_zero_or_one_training_label(spark, learned, expected):
    posts_df = create_posts_df(
        spark, [post(1, 1, lang=learned), post(1, 5, lang="de", content="der")]
    )
    assert collect_sorted_rows(
        language.evaluate_language_detector(posts_df).predictions
    )[-1] == (1, 5, "de", expected)


def test_like_forecast_outperforms_mean_baseline(spark, data_dir, typical_dir):
    posts = read_dataset_rows(data_dir, "posts")
    forecast = like_forecast.forecast_likes(read_dataset(spark, data_dir, "posts"))
    predictions = collect_sorted_rows(forecast.predictions)
    like_counts = [
        (row["blog_id"], row["post_id"], len(row["liker_ids"] or [])) for row in posts
    ]
    assert [row[:3] for row in predictions] == sorted(
        row for row in like_counts if row[1] % 5 == 0
    )
    assert all(0 <= row[3] < math.inf for row in predictions)
    if data_dir == typical_dir:
        mean = fmean(math.log1p(row[2]) for row in like_counts if row[1] % 5)
        rmse = math.sqrt(
            fmean((math.log1p(row[2]) - row[3]) ** 2 for row in predictions)
        )
        baseline_rmse = math.sqrt(
            fmean((math.log1p(row[2]) - mean) ** 2 for row in predictions)
        )
        assert (forecast.rmse, forecast.baseline_rmse) == pytest.approx(
            (rmse, baseline_rmse)
        )
        assert rmse < 0.9 * baseline_rmse


def test_held_out_engagement_does_not_leak_into_forecast(spark, awkward_dir):
    posts = read_dataset_rows(awkward_dir, "posts")
    overrides = {
        "liker_ids": [1] * 99,
        "like_count": 99,
        "commenter_ids": [],
        "comment_count": "9",
    }
    modified_posts = [
        row | overrides if is_held_out(row) else row for row in reversed(posts)
    ]
    before, after = (
        collect_sorted_rows(
            like_forecast.forecast_likes(create_posts_df(spark, rows)).predictions.drop(
                "likes"
            )
        )
        for rows in (posts, modified_posts)
    )
    assert before == after


def test_duplicate_training_posts_do_not_bias_like_model(spark):
    rng = random.Random(8)
    posts = [
        post(n % 4, n, liker_ids=[7] * (3 * (n % 4) + rng.randrange(2)))
        for n in range(80)
    ]
    popular_post = post(0, 99, liker_ids=[7] * 500)
    new_posts_df = create_posts_df(spark, [post(blog, 100) for blog in (0, 3, 55)])
    without_duplicates, with_duplicates = (
        collect_sorted_rows(
            like_forecast.fit_like_model(create_posts_df(spark, rows)).predict(
                new_posts_df
            )
        )
        for rows in ([*posts, popular_post], posts + [popular_post] * 40)
    )
    assert without_duplicates == with_duplicates
    unpopular_pred, unseen_pred, popular_pred = (
        pred for *_, pred in without_duplicates
    )
    assert unpopular_pred < unseen_pred < popular_pred


@pytest.mark.parametrize("training_likes", [[], [0], [3], [3, 3]])
def test_like_forecast_handles_empty_or_minimal_training_data(spark, training_likes):
    posts = [post(1, 1, liker_ids=[7] * likes) for likes in training_likes] + [
        post(2, 5)
    ]
    predicted = like_forecast.forecast_likes(
        create_posts_df(spark, posts)
    ).predictions.first()[3]
    assert predicted == pytest.approx(
        math.log1p(max(training_likes, default=0)), abs=1e-5
    )


def test_recommends_top_ten_unseen_blogs_and_beats_popularity_baseline(
    spark, data_dir, typical_dir
):
    posts = read_dataset_rows(data_dir, "posts")
    edges = {
        (u, row["blog_id"])
        for row in posts
        for u in row["liker_ids"] or []
        if u is not None
    }
    held_out = {(user, blog) for user, blog in edges if user % 5 == blog % 5}
    liked = defaultdict(set)
    liker_counts = Counter(blog for _, blog in edges - held_out)
    for user, blog in edges - held_out:
        liked[user].add(blog)

    evaluation = recommendations.check_recommendations(
        read_dataset(spark, data_dir, "posts")
    )
    recs_by_user = defaultdict(list)
    for user, *rec in collect_sorted_rows(evaluation.recommendations):
        recs_by_user[user].append(rec)
    assert recs_by_user.keys() == {
        user for user in liked if liker_counts.keys() - liked[user]
    }
    for user, recs in recs_by_user.items():
        ranks, blogs, scores = zip(*recs)
        candidates = liker_counts.keys() - liked[user]
        assert ranks == tuple(range(1, min(10, len(candidates)) + 1))
        assert len(set(blogs) & candidates) == len(blogs)
        assert (
            list(scores) == sorted(scores, reverse=True)
            and 0 < scores[-1] <= scores[0] <= 1
        )

    ranking = sorted(liker_counts, key=lambda blog: (-liker_counts[blog], blog))
    baseline = {
        (u, blog)
        for u in liked
        for blog in [b for b in ranking if b not in liked[u]][:10]
    }
    recommended = {
        (user, blog) for user in recs_by_user for _, blog, _ in recs_by_user[user]
    }
    assert evaluation.hits == len(recommended & held_out)
    assert evaluation.popularity_hits == len(baseline & held_out)
    if data_dir == typical_dir:
        assert evaluation.hits > 1.5 * evaluation.popularity_hits


def test_recommendations_match_brute_force_scoring(spark, monkeypatch):
    rng = random.Random(6)
    edges = {(u, u % 4 * 15 + rng.randrange(18)) for u in range(80) for _ in range(5)}
    edges |= {(-1, blog) for blog in range(60)}
    community_by_blog = {}
    original_find_communities = recommendations.find_communities

    def find_communities_spy(*args):
        result = original_find_communities(*args)
        community_by_blog.update(result.blogs.select("blog_id", "community").collect())
        return result

    monkeypatch.setattr(recommendations, "find_communities", find_communities_spy)
    monkeypatch.setattr(recommendations, "_PLACES_PER_CHUNK", 4)
    edges_df = create_literal_df(spark, sorted(edges), "user_id bigint, blog_id bigint")
    actual = collect_sorted_rows(recommendations.recommend_blogs(edges_df, places=3))

    liker_counts = Counter(b for _, b in edges)
    volume = Counter(community_by_blog[b] for _, b in edges)
    for user in {user for user, _ in edges}:
        likes_by_community = Counter(
            community_by_blog[blog] for liker, blog in edges if liker == user
        )
        affinity = {
            c: likes_by_community[c] / volume[c] + 1 / len(edges) for c in volume
        }
        scores = {
            blog: n
            * affinity[community_by_blog[blog]]
            / (likes_by_community.total() + 1)
            for blog, n in liker_counts.items()
            if (user, blog) not in edges
        }
        top_scores = pytest.approx(sorted(scores.values(), reverse=True)[:3])
        assert [score for liker, _, _, score in actual if liker == user] == top_scores
        assert [
            scores[blog] for liker, _, blog, _ in actual if liker == user
        ] == top_scores


def test_recovers_planted_topics_in_each_language(spark):
    rng = random.Random(7)
    topic_vocab = {
        stem: [stem + char for char in "abcdefghijkl"] for stem in ("sea", "law", "pie")
    }
    posts = [
        post(
            n,
            1,
            lang=lang,
            url=stem,
            content=" ".join(["the"] * 9 + rng.choices(words, k=15)),
        )
        for lang in ("en", None)
        for n, (stem, words) in enumerate(list(topic_vocab.items()) * 40)
    ]
    mixed_post = post(
        999, 1, lang="en", content=" ".join(topic_vocab["sea"] + topic_vocab["law"])
    )
    result = topics.discover_topics(
        create_posts_df(spark, [*posts, mixed_post]), topics=3
    )

    labelled = {
        (row.lang, row.blog_id): row for row in result.labelled_posts().collect()
    }
    for row in posts:
        label = labelled[row["lang"], row["blog_id"]]
        assert label.topic_share > 0.9
        assert set(label.topic_words) < set(topic_vocab[row["url"]])
    assert sorted(labelled["en", 999].topic_mix) == pytest.approx(
        [0, 0.5, 0.5], abs=0.02
    )
    assert [row.share for row in result.subjects.collect()] == pytest.approx(
        [1 / 3] * 6, abs=0.01
    )


def test_topic_distribution_of_each_post_sums_to_one_or_is_null(spark, data_dir):
    posts = read_dataset_rows(data_dir, "posts")
    actual = models.post_topics(spark, data_dir).collect()
    keys = [(row["blog_id"], row["post_id"], row["lang"] or None) for row in posts]
    assert in_order(row[:3] for row in actual) == in_order(keys)
    rows_with_topics = [row for row in actual if row.topic_mix is not None]
    assert len(rows_with_topics) >= 0.8 * len(posts)
    for row in rows_with_topics:
        assert sum(row.topic_mix) == pytest.approx(1)
        assert row.topic_mix[row.topic - 1] == row.topic_share == max(row.topic_mix)
        assert row.topic_words


def _make_synthetic_word(number):
    return "".join(chr(ord("a") + int(digit)) for digit in f"{number:05}")


def test_recovers_rare_term_topic_despite_many_invalid_language_codes(
    spark, monkeypatch
):
    rng = random.Random(9)
    common_terms = [
        [_make_synthetic_word(n) for n in range(start, 6000, 2)] for start in (0, 1)
    ]
    rare_terms = [f"rare{_make_synthetic_word(n)}" for n in range(12)]
    # Each of the 6,000 common terms has a higher document frequency than any rare term.
    texts = [" ".join(common_terms[n % 2][n % 3 :: 3]) for n in range(60)]
    posts = [post(n % 2, n, lang="en", content=text) for n, text in enumerate(texts)]
    posts += [
        post(2, n, lang="en", content=" ".join(rng.choices(rare_terms, k=300)))
        for n in range(5)
    ]
    noise_posts = [
        post(3, n, lang=f"x{n}", content="just one post") for n in range(100)
    ]

    def collect_topics(rows):
        return topics.discover_topics(
            create_posts_df(spark, rows), topics=3
        ).subjects.collect()

    without_noise = collect_topics(posts)
    assert any(set(row.topic_words) < set(rare_terms) for row in without_noise)
    monkeypatch.setattr(topics, "_ROWS_PER_FIT", 6100)
    with_noise = collect_topics(posts + noise_posts)
    assert sorted(row.topic_words for row in with_noise if row.lang == "en") == sorted(
        row.topic_words for row in without_noise
    )
    assert sum(
        set(row.topic_words) == {"just", "one", "post"} for row in with_noise
    ) == len(noise_posts)


def test_topic_model_size_does_not_grow_with_vocabulary(spark, monkeypatch):
    model_sizes = set()
    original_divide_terms = topics._divide_terms

    def divide_terms_spy(corpus, model):
        model_sizes.add(len(model))
        return original_divide_terms(corpus, model)

    monkeypatch.setattr(topics, "_divide_terms", divide_terms_spy)
    text = " ".join(map(_make_synthetic_word, range(5000)))
    result = topics.discover_topics(
        create_posts_df(spark, [post(1, 1, content=text)]), features=64
    )
    assert model_sizes == {64} and result.subjects.count() == 1


def test_language_detector_uses_requested_buckets_or_rejects_oversized_model(spark):
    posts_df = create_posts_df(
        spark, [post(1, n, lang=f"x{n}", content="word") for n in range(300)]
    )
    assert language.fit_detector(posts_df, buckets=512).stages[1].numFeatures == 512
    with pytest.raises(ValueError, match="300 language codes"):
        language.fit_detector(posts_df, buckets=2**17)


def test_language_detector_falls_back_to_class_priors_without_text(spark):
    posts = [post(1, n, lang="de" if n == 1 else "en") for n in (1, 2, 3, 4)] + [
        post(1, 5)
    ]
    evaluation = language.evaluate_language_detector(
        create_posts_df(spark, posts).coalesce(1)
    )
    assert collect_sorted_rows(evaluation.predictions) == [(1, 5, None, "en")]


@pytest.mark.parametrize(
    ("query", "columns"),
    [
        (models.post_language_model, "blog_id post_id lang predicted_lang"),
        (models.post_like_forecast, "blog_id post_id likes predicted_log_likes"),
        (models.blog_recommendations, "user_id place blog_id score"),
    ],
)
def test_model_query_returns_expected_columns_and_writes_report(
    spark, awkward_dir, tmp_path, monkeypatch, query, columns
):
    monkeypatch.setattr(models, "_report_path", lambda _: str(tmp_path / "scores.md"))
    result_df = query(spark, awkward_dir)
    assert result_df.columns == columns.split() and not result_df.isEmpty()
    assert (
        len(re.findall(r"^- .+: [\d.]+$", (tmp_path / "scores.md").read_text(), re.M))
        == 2
    )
