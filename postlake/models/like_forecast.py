"""Predict a post's like count from features available at publication time.

The target is ln(1 + likes) because like counts are heavily skewed: a few posts get thousands of
times more likes than the rest.
"""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    greatest,
    least,
    length,
    lit,
    log1p,
    median,
    sqrt,
    year,
    zeroifnull,
)

from postlake.functions.values import clock_time, list_length
from postlake.models.holdout import is_held_out_post
from postlake.operators.joins import join_lookup
from postlake.schema import POST_KEY
from postlake.scratch import ScratchDirectory, settle

log = logging.getLogger(__name__)

# The features are the target encodings of these columns, plus the post's length and year.
_ENTITY_COLUMNS = ("blog_id", "author_id")
_FEATURES = (
    *(f"{entity_col}_record" for entity_col in _ENTITY_COLUMNS),
    "log_length",
    "years_from_typical",
)

# Pseudo-count that smooths target encodings toward the mean, stabilising entities with few posts.
_PRIOR_POSTS = 3
# Dates further than this from the median year are likely errors; clip them to avoid biasing the fit.
_MAX_YEARS_FROM_MEDIAN = 10
_RIDGE_PENALTY = 1e-3
# Floating-point sums vary slightly between runs; rounding the weights keeps them reproducible.
_WEIGHT_DECIMALS = 6


@dataclass(frozen=True)
class _TrainingStats:
    """Training set statistics: mean target, median year and per-entity target aggregates."""

    mean: float
    typical_year: float | None
    records: Mapping[str, DataFrame]

    def add_features(self, df: DataFrame, in_training: bool) -> DataFrame:
        """Add the target encodings and the clipped offset from the median year.

        Training rows use leave-one-out encoding to prevent target leakage.
        """
        n_posts = col("record_posts")
        target_sum = col("record_total")
        if in_training:
            n_posts = n_posts - 1
            target_sum = target_sum - col("log_likes")
        encoding = zeroifnull(
            (target_sum.cast("double") - n_posts * self.mean) / (n_posts + _PRIOR_POSTS)
        )
        for entity_col, target_stats in self.records.items():
            df = (
                join_lookup(df, target_stats, [entity_col], "left")
                .withColumn(f"{entity_col}_record", encoding)
                .drop("record_posts", "record_total")
            )
        year_offset = zeroifnull(col("post_year") - lit(self.typical_year))
        limit = lit(_MAX_YEARS_FROM_MEDIAN)
        return df.withColumn(
            "years_from_typical", greatest(-limit, least(year_offset, limit))
        )


@dataclass(frozen=True)
class LikeModel:
    """Ridge regression on post length, publication year and target-encoded blog and author."""

    history: _TrainingStats
    intercept: float
    weights: Mapping[str, float]

    def predict(self, posts: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """Give each post's key, the columns to ``keep``, and its ``predicted_log_likes``.

        A blog or author that training never saw counts as ordinary.
        """
        features_df = self.history.add_features(
            _select_model_inputs(posts, *keep), in_training=False
        )
        terms = (col(name) * weight for name, weight in self.weights.items())
        prediction = greatest(lit(0.0), sum(terms, lit(self.intercept)))
        return features_df.select(
            *POST_KEY, *keep, prediction.alias("predicted_log_likes")
        )


@dataclass(frozen=True)
class LikeForecast:
    """Holdout predictions, their RMSE and the RMSE of a constant baseline."""

    predictions: DataFrame
    rmse: float | None
    baseline_rmse: float | None


def fit_like_model(posts: DataFrame) -> LikeModel:
    """Fit the model, deduplicating the posts first so that duplicates carry no extra weight."""
    # Cast to decimal so that sums do not depend on row order.
    target = log1p(_like_count()).cast("decimal(8,6)")
    inputs = _select_model_inputs(posts.withColumn("log_likes", target), "log_likes")
    with ScratchDirectory(posts.sparkSession, "like-model") as scratch:
        examples = scratch.settle(inputs.distinct())
        count, mean, median_year = examples.agg(
            F.count("*"),
            zeroifnull(avg("log_likes")).cast("double"),
            median("post_year"),
        ).first()
        entity_stats = {
            entity_col: settle(_aggregate_target_stats(examples, entity_col))
            for entity_col in _ENTITY_COLUMNS
        }
        stats = _TrainingStats(mean, median_year, entity_stats)
        if not count:
            return LikeModel(stats, 0.0, {})
        train_df = stats.add_features(examples, in_training=True).select(
            *_FEATURES, "log_likes"
        )
        intercept, *weights = _fit_ridge(scratch.settle(train_df))
    return LikeModel(stats, intercept, dict(zip(_FEATURES, weights, strict=True)))


def forecast_likes(posts: DataFrame) -> LikeForecast:
    """Train on 80% of the posts and evaluate on the holdout set.

    The predictions are ``(blog_id, post_id, likes, predicted_log_likes)``. The baseline always
    predicts the training mean. That mean and both RMSEs are computed on deduplicated rows.
    """
    posts = posts.withColumn("likes", _like_count())
    train_df = posts.filter(~is_held_out_post())
    holdout_df = posts.filter(is_held_out_post())
    predictions = settle(fit_like_model(train_df).predict(holdout_df, keep=["likes"]))

    deduplicated = train_df.select(*POST_KEY, "likes").distinct()
    mean = deduplicated.agg(avg(log1p("likes"))).first()[0] or 0.0
    prediction_cols = (col("predicted_log_likes"), lit(mean))
    rmse_exprs = (sqrt(avg((pred - log1p("likes")) ** 2)) for pred in prediction_cols)
    rmse, baseline_rmse = predictions.distinct().agg(*rmse_exprs).first()
    log.info(
        "Held-out error of ln(1 + likes): %s; of a constant: %s", rmse, baseline_rmse
    )
    return LikeForecast(predictions, rmse, baseline_rmse)


def _like_count() -> Column:
    return list_length(col("liker_ids"))


def _select_model_inputs(posts: DataFrame, *keep: str) -> DataFrame:
    """Select the key, entity and ``keep`` columns, and derive the post's year and log length."""
    return posts.select(
        *dict.fromkeys([*POST_KEY, *_ENTITY_COLUMNS, *keep]),
        year(clock_time(col("date_gmt"))).alias("post_year"),
        log1p(zeroifnull(length("content"))).alias("log_length"),
    )


def _aggregate_target_stats(examples: DataFrame, entity_col: str) -> DataFrame:
    return (
        examples.filter(col(entity_col).isNotNull())
        .groupBy(entity_col)
        .agg(
            F.count("*").alias("record_posts"), F.sum("log_likes").alias("record_total")
        )
    )


def _fit_ridge(train_df: DataFrame) -> list[float]:
    """Fit a ridge regression and return the intercept, followed by one weight per feature."""
    vectors = VectorAssembler(
        inputCols=list(_FEATURES), outputCol="features"
    ).transform(train_df)
    model = LinearRegression(
        labelCol="log_likes", regParam=_RIDGE_PENALTY, solver="normal"
    ).fit(vectors)
    return [
        round(float(w), _WEIGHT_DECIMALS)
        for w in (model.intercept, *model.coefficients)
    ]
