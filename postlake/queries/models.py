"""Queries backed by ML models. Holdout evaluation metrics are written to a report."""

from pyspark.sql import DataFrame, SparkSession

from postlake.models import topics
from postlake.plans import evaluation
from postlake.scratch import ScratchDirectory
from postlake.sources.datasets import read_dataset


def post_language_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language from the text for unlabelled posts and a 20% holdout set."""
    posts = read_dataset(spark, data_dir, "posts", spread=True)
    return evaluation.evaluate_languages(posts, _report_path(spark))


def post_like_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict like counts for a 20% holdout set from blog, author, post length and year."""
    posts = read_dataset(spark, data_dir, "posts")
    return evaluation.evaluate_like_forecast(posts, _report_path(spark))


def blog_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten blogs per liker, training on 80% of the liker-blog interactions."""
    posts = read_dataset(spark, data_dir, "posts")
    return evaluation.evaluate_recommendations(posts, _report_path(spark))


def post_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each post's topic distribution and the top words of its dominant topic."""
    posts = read_dataset(spark, data_dir, "posts", spread=True)
    return topics.discover_topics(posts).labelled_posts()


def topic_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each language's topics with their top words and share of that language's text."""
    return topics.discover_topics(
        read_dataset(spark, data_dir, "posts", spread=True)
    ).subjects


def _report_path(spark: SparkSession) -> str:
    return f"{ScratchDirectory(spark, 'report').path}/scores.md"
