"""Jobs that fit a model, evaluate it on held-out data and write a Markdown report.

Each job returns the model's predictions.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame

from postlake.models import language, like_forecast, recommendations
from postlake.sources import filesystem


def evaluate_languages(posts: DataFrame, report_path: str) -> DataFrame:
    """Report language detection accuracy on held-out posts."""
    result = language.evaluate_language_detector(posts)
    metrics = {
        "Held-out posts with a code and a text": result.judged,
        "Accuracy": result.accuracy,
    }
    return _write_evaluation_report(
        result.predictions, report_path, "Language detection", metrics
    )


def evaluate_like_forecast(posts: DataFrame, report_path: str) -> DataFrame:
    """Report the RMSE of ln(1 + likes) for the model and a constant baseline."""
    forecast = like_forecast.forecast_likes(posts)
    metrics = {
        "Error of the model": forecast.rmse,
        "Error of a constant": forecast.baseline_rmse,
    }
    return _write_evaluation_report(
        forecast.predictions, report_path, "Like forecast", metrics
    )


def evaluate_recommendations(posts: DataFrame, report_path: str) -> DataFrame:
    """Report hits on held-out likes for the recommender and a popularity baseline."""
    result = recommendations.check_recommendations(posts)
    metrics = {
        "Hits of the model": result.hits,
        "Hits of popularity": result.popularity_hits,
    }
    return _write_evaluation_report(
        result.recommendations, report_path, "Blog recommendations", metrics
    )


EVALUATIONS: dict[str, Callable[[DataFrame, str], DataFrame]] = {
    "language": evaluate_languages,
    "likes": evaluate_like_forecast,
    "recommendations": evaluate_recommendations,
}


def _write_evaluation_report(
    predictions: DataFrame, path: str, title: str, metrics: Mapping[str, float | None]
) -> DataFrame:
    lines = [
        f"- {name}: {'none' if value is None else round(value, 4)}\n"
        for name, value in metrics.items()
    ]
    filesystem.write_text(
        predictions.sparkSession, path, "".join([f"# {title}\n\n", *lines])
    )
    return predictions
