"""Text-based language detection, used to impute missing language codes and check existing ones."""

import logging
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, col, count, lit, spark_partition_id, stack

from postlake.functions.words import tokenize_post
from postlake.models.holdout import is_held_out_post
from postlake.operators.cleaning import cast_posts
from postlake.schema import POST_KEY
from postlake.scratch import settle

log = logging.getLogger(__name__)

DEFAULT_BUCKETS = 2**16
# The model has one weight per language and hash bucket. It is sent to every executor, so models
# with more than this many weights (256 MiB) are rejected.
MAX_WEIGHTS = 2**25

# A task's partial sums are as large as the model, so salt each language into this many groups.
_PARTS_PER_LANGUAGE = 1024

# Light smoothing, since most buckets are empty for a language with few posts.
_SMOOTHING = 0.01


@dataclass(frozen=True)
class LanguageEvaluation:
    """Predictions, with the count and accuracy of those that have a language code and content."""

    predictions: DataFrame
    judged: int
    accuracy: float | None


def fit_detector(
    posts: DataFrame, buckets: int = DEFAULT_BUCKETS
) -> PipelineModel | None:
    """Fit naive Bayes on posts with a language code, or return None if there are none.

    Each language gets ``buckets`` hash buckets, regardless of the number of languages.
    """
    labelled = cast_posts(posts).filter(col("lang").isNotNull())
    n_languages = labelled.select("lang").distinct().count()
    if n_languages * buckets > MAX_WEIGHTS:
        raise ValueError(
            f"{n_languages} language codes with {buckets} buckets each exceed {MAX_WEIGHTS} "
            "weights. Clean the codes, or ask for fewer buckets."
        )
    if not n_languages:
        return None
    indexer = StringIndexer(
        inputCol="lang", outputCol="label", stringOrderType="alphabetAsc"
    )
    indexer_model = indexer.fit(labelled)
    hashing_tf = HashingTF(inputCol="terms", outputCol="features", numFeatures=buckets)
    examples = indexer_model.transform(labelled).select(
        "label", tokenize_post().alias("terms")
    )
    term_sums = (
        hashing_tf.transform(examples)
        .withColumn("part", spark_partition_id() % _PARTS_PER_LANGUAGE)
        .groupBy("label", "part")
        .agg(Summarizer.sum(col("features")).alias("summed"), count("*").alias("posts"))
    )
    # For naive Bayes, n posts are equivalent to one post with all their terms plus n - 1 empty ones.
    weighted_rows = stack(lit(2), "summed", lit(1.0), "features", col("posts") - 1.0)
    train_df = hashing_tf.transform(
        term_sums.withColumn("terms", array().cast("array<string>"))
    ).select("label", weighted_rows.alias("features", "weight"))
    classifier = NaiveBayes(
        smoothing=_SMOOTHING, weightCol="weight", probabilityCol="", rawPredictionCol=""
    )
    label_decoder = IndexToString(
        inputCol="prediction", outputCol="predicted_lang", labels=indexer_model.labels
    )
    return PipelineModel([hashing_tf, classifier.fit(train_df), label_decoder])


def detect_languages(posts: DataFrame, detector: PipelineModel | None) -> DataFrame:
    """Add ``predicted_lang`` based only on title and content; null if ``detector`` is None."""
    if detector is None:
        return posts.withColumn("predicted_lang", lit(None).cast("string"))
    predictions = detector.transform(posts.withColumn("terms", tokenize_post()))
    return predictions.select(*posts.columns, "predicted_lang")


def evaluate_language_detector(
    posts: DataFrame, buckets: int = DEFAULT_BUCKETS
) -> LanguageEvaluation:
    """Train on 80% of the posts, then predict on the holdout set and all unlabelled posts."""
    detector = fit_detector(posts.filter(~is_held_out_post()), buckets)
    unseen_posts = cast_posts(posts).filter(is_held_out_post() | col("lang").isNull())
    is_evaluable = col("lang").isNotNull() & (col("content") != "")
    predictions = settle(
        detect_languages(unseen_posts, detector).select(
            *POST_KEY, "lang", "predicted_lang", is_evaluable.alias("judged")
        )
    )
    is_correct = (col("lang") == col("predicted_lang")).cast("int")
    n_evaluated, accuracy = (
        predictions.filter("judged").agg(count("*"), avg(is_correct)).first()
    )
    log.info("Language accuracy on %d held-out posts: %s", n_evaluated, accuracy)
    return LanguageEvaluation(predictions.drop("judged"), n_evaluated, accuracy)
