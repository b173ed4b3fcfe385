"""Per-language topic modelling of posts.

A topic is a distribution over terms, and a post is a mixture of its language's topics
(probabilistic latent semantic analysis; Hofmann, 1999). Languages are fitted together in the same
passes over the posts, so a dominant language is spread over all tasks and a rare one needs no
separate job.

Terms are hashed into a separate, fixed-size feature space per language. This bounds each
language's model size without truncating its vocabulary by frequency rank. The terms themselves
stay in Spark and are joined to their feature weights to label the topics.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial, reduce
from itertools import groupby
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_max,
    array_position,
    arrays_zip,
    col,
    collect_list,
    count,
    desc,
    explode,
    floor,
    inline,
    least,
    lit,
    pmod,
    posexplode,
    sort_array,
    struct,
    transform,
    xxhash64,
    zeroifnull,
)

from postlake.functions.words import tokenize_post
from postlake.models import topic_tasks
from postlake.operators.cleaning import cast_posts
from postlake.operators.grouping import top_n_per_group
from postlake.operators.joins import broadcast_if_small, join_null_safe
from postlake.schema import POST_KEY
from postlake.scratch import ScratchDirectory, settle

DEFAULT_FEATURES = 2**18
# The model has one row of weights per feature in use and is broadcast to every executor. Languages
# are added to a batch until it reaches this many rows, and each batch is fitted separately. This
# keeps the model below 80 MB.
_ROWS_PER_FIT = 2**19
# Document frequency bounds: rarer or more common terms do not discriminate between topics.
_MIN_POSTS_PER_TERM = 3
_MAX_SHARE_PER_TERM = 0.5
_MIN_POSTS_PER_TOPIC = 20
_TERM_PRIOR = 0.01

# Topics that merge during fitting rarely separate again, so start with twice the requested number
# and prune. This schedule is the fraction of extra topics retained after each iteration.
_EXTRA_SUBJECTS_LEFT = (1, 1, 2 / 3, 1 / 3, 1 / 6, 0, 0, 0)

_POST_COLUMNS = "blog_id bigint, post_id bigint, lang string"


@dataclass(frozen=True)
class Topics:
    """Fitted topics and per-post topic mixtures. Topics are numbered from 1 within each language.

    ``subjects`` is ``(lang, topic, share, topic_words)``, with the topic's share of its
    language's text. ``mixes`` is ``(blog_id, post_id, lang, topic_mix)``, one row per post; the
    mixture sums to 1, or is null for a post with no in-vocabulary terms.
    """

    subjects: DataFrame
    mixes: DataFrame

    def labelled_posts(self) -> DataFrame:
        """Return each post's dominant ``topic``, its share and top words, and the full mixture."""
        share = array_max("topic_mix")
        posts = self.mixes.withColumns(
            {
                "topic": array_position("topic_mix", share).cast("int"),
                "topic_share": share,
            }
        )
        return join_null_safe(posts, self.subjects, ["lang", "topic"], "left").select(
            *POST_KEY, "lang", "topic", "topic_share", "topic_words", "topic_mix"
        )


@dataclass(frozen=True)
class _LanguageBlock:
    """One language's slice of model rows and its target number of topics."""

    terms: slice
    topics: int


def discover_topics(
    posts: DataFrame,
    topics: int = 12,
    features: int = DEFAULT_FEATURES,
    words: int = 10,
    seed: int = 42,
) -> Topics:
    """Fit up to ``topics`` topics per language, or fewer for languages with few posts."""
    posts = cast_posts(posts)

    def hash_term(term: Column) -> Column:
        return xxhash64("lang", pmod(xxhash64(term), lit(features)))

    with ScratchDirectory(posts.sparkSession, "topics") as scratch:
        terms = scratch.settle(
            posts.select("lang", explode(array_distinct(tokenize_post())).alias("term"))
            .groupBy("lang", "term")
            .agg(count("*").alias("posts"))
            .withColumn("feature", hash_term(col("term")))
        )
        selected_features = scratch.settle(
            _select_informative_features(posts, terms, topics)
        )
        # This unpartitioned window only processes one row per language.
        row_offset = F.sum("count").over(Window.orderBy("lang")) - col("count")
        language_batches, (n_languages, max_batch_id) = scratch.settle_measured(
            selected_features.groupBy("lang")
            .count()
            .withColumn("fit", floor(row_offset / _ROWS_PER_FIT)),
            array(count("*"), zeroifnull(F.max("fit"))),
        )
        posts, selected_features = (
            join_null_safe(
                df, broadcast_if_small(language_batches, n_languages), ["lang"], "left"
            )
            for df in (posts, selected_features)
        )

        weights, mixtures = [], []
        for batch_id in range(max_batch_id + 1):
            in_batch = zeroifnull("fit") == batch_id
            hashed_terms = transform(tokenize_post(), hash_term).alias("features")
            documents = posts.filter(in_batch).select(*POST_KEY, "lang", hashed_terms)
            batch_weights, batch_mixtures = _fit_topic_model(
                documents, selected_features.filter(in_batch), topics, seed, scratch
            )
            weights.append(batch_weights)
            mixtures.append(batch_mixtures)
        topic_summaries = settle(
            _describe_topics(terms, reduce(DataFrame.union, weights), words)
        )
    return Topics(topic_summaries, reduce(DataFrame.union, mixtures))


def _select_informative_features(
    posts: DataFrame, terms: DataFrame, topics: int
) -> DataFrame:
    """Filter features by document frequency, keeping all of them for single-topic languages."""
    corpus_sizes = posts.groupBy("lang").agg(count("*").alias("size"))
    doc_frequencies = terms.groupBy("lang", "feature").agg(
        F.max("posts").alias("widest"), F.sum("posts").alias("feature_posts")
    )
    n_topics = least(lit(topics), F.ceil(col("size") / _MIN_POSTS_PER_TOPIC))
    is_informative = col("widest").between(
        _MIN_POSTS_PER_TERM, col("size") * _MAX_SHARE_PER_TERM
    )
    return (
        join_null_safe(doc_frequencies, corpus_sizes, ["lang"])
        .filter(is_informative | (n_topics == 1))
        .select("lang", "feature", "feature_posts", n_topics.alias("topics"))
    )


def _fit_topic_model(
    documents: DataFrame,
    features: DataFrame,
    topics: int,
    seed: int,
    scratch: ScratchDirectory,
) -> tuple[DataFrame, DataFrame]:
    """Return each feature's expected counts per topic (``received``) and the posts' mixtures.

    Uses expectation-maximisation (EM). In each iteration the tasks allocate their posts' term
    counts to topics, and Spark sums them by feature and topic to form the next model.
    """
    spark = documents.sparkSession
    vocabulary = features.toArrow().sort_by(
        [("lang", "ascending"), ("feature", "ascending")]
    )
    with _scoped_broadcast(
        documents, vocabulary["feature"].combine_chunks()
    ) as vocabulary_bc:
        schema = f"{_POST_COLUMNS}, term_ids array<int>, counts array<int>"
        corpus = scratch.settle(
            documents.mapInArrow(partial(topic_tasks.encode, vocabulary_bc), schema)
        )

    languages = _build_language_blocks(vocabulary)
    topic_term_counts = _initialise_topics(corpus, len(vocabulary), 2 * topics, seed)
    for extra_fraction in _EXTRA_SUBJECTS_LEFT if languages else ():
        topic_term_counts = _divide_terms(
            corpus, _normalise_topic_terms(topic_term_counts, languages)
        )
        topic_term_counts = _select_distinct_topics(
            topic_term_counts, languages, extra_fraction
        )

    with _scoped_broadcast(
        corpus, _normalise_topic_terms(topic_term_counts, languages)
    ) as model_bc:
        schema = f"{_POST_COLUMNS}, topic_mix array<double>"
        mixtures = settle(
            corpus.mapInArrow(partial(topic_tasks.find_mixes, model_bc), schema)
        )
    weights = vocabulary.select(["feature", "feature_posts"]).append_column(
        "received", pa.array(list(topic_term_counts), pa.list_(pa.float64()))
    )
    return scratch.settle(spark.createDataFrame(weights)), mixtures


@contextmanager
def _scoped_broadcast(rows: DataFrame, value: object) -> Iterator[Broadcast]:
    """Broadcast ``value`` using the SparkContext of ``rows``, and destroy the broadcast on exit."""
    broadcast = rows.sparkSession.sparkContext.broadcast(value)
    try:
        yield broadcast
    finally:
        broadcast.destroy()


def _build_language_blocks(vocabulary: pa.Table) -> list[_LanguageBlock]:
    languages, start = [], 0
    for _, terms in groupby(vocabulary["lang"].to_pylist()):
        end = start + len(list(terms))
        languages.append(
            _LanguageBlock(slice(start, end), vocabulary["topics"][start].as_py())
        )
        start = end
    return languages


def _initialise_topics(
    corpus: DataFrame, n_terms: int, n_topics: int, seed: int
) -> np.ndarray:
    """Initialise the counts by hashing each blog to one topic, as blogs tend to cover few topics.

    A small amount of random noise seeds the topics that were not assigned any blog.
    """
    topic_id = pmod(xxhash64(lit(seed), "blog_id"), lit(n_topics))
    sums = (
        corpus.select(
            topic_id.alias("subject"), inline(arrays_zip("term_ids", "counts"))
        )
        .groupBy("term_ids", "subject")
        .sum("counts")
        .toArrow()
    )
    term_ids, topic_ids, counts = (column.to_numpy() for column in sums.columns)
    topic_term_counts = np.zeros((n_terms, n_topics))
    topic_term_counts[term_ids, topic_ids] = counts
    noise = np.random.default_rng(seed).exponential(0.1, topic_term_counts.shape)
    return topic_term_counts + noise * topic_term_counts.mean(axis=1, keepdims=True)


def _normalise_topic_terms(
    topic_term_counts: np.ndarray, languages: list[_LanguageBlock]
) -> np.ndarray:
    """Smooth the counts and normalise each topic's term weights to sum to 1 per language."""
    model = np.zeros(topic_term_counts.shape, np.float32)
    for language in languages:
        counts = topic_term_counts[language.terms]
        smoothed = counts + _TERM_PRIOR
        model[language.terms] = smoothed / smoothed.sum(axis=0) * counts.any(axis=0)
    return model


def _divide_terms(corpus: DataFrame, model: np.ndarray) -> np.ndarray:
    """Run one E-step over the corpus and return the expected counts per term and topic."""
    topic_cols = [f"topic_{topic}" for topic in range(model.shape[1])]
    schema = ", ".join(["id bigint", *(f"{name} double" for name in topic_cols)])
    with _scoped_broadcast(corpus, model) as model_bc:
        sums = (
            corpus.select("term_ids", "counts")
            .mapInArrow(partial(topic_tasks.sum_received, model_bc, topic_cols), schema)
            .groupBy("id")
            .sum(*topic_cols)
            .toArrow()
        )
    topic_term_counts = np.zeros(model.shape)
    topic_term_counts[sums["id"].to_numpy()] = np.column_stack(sums.columns[1:])
    return topic_term_counts


def _select_distinct_topics(
    topic_term_counts: np.ndarray,
    languages: list[_LanguageBlock],
    extra_fraction: float,
) -> np.ndarray:
    """Keep each language's most distinctive topics: its target number plus ``extra_fraction`` more.

    Topics are ranked by their token count times their KL divergence from the language's overall
    term distribution. Two redundant topics rank lower, as each has only half of the tokens.
    """
    pruned_counts = np.zeros_like(topic_term_counts)
    for language in languages:
        counts = topic_term_counts[language.terms]
        background = np.outer(counts.sum(axis=1), counts.sum(axis=0)) / counts.sum()
        lift = np.divide(counts, background, out=np.ones_like(counts), where=counts > 0)
        scores = np.where(
            counts.any(axis=0), (counts * np.log(lift)).sum(axis=0), -np.inf
        )
        top_topics = np.argsort(-scores, stable=True)[
            : ceil(language.topics * (1 + extra_fraction))
        ]
        pruned_counts[language.terms, : len(top_topics)] = counts[:, top_topics]
    return pruned_counts[:, pruned_counts.any(axis=0)]


def _describe_topics(terms: DataFrame, weights: DataFrame, words: int) -> DataFrame:
    """Label each topic with terms that are both frequent in it and rare in other topics.

    Terms that hash to the same feature split its weights in proportion to document frequency.
    """
    topic_key = ["lang", "topic"]
    feature_count = col("col")
    term_count = feature_count * col("posts") / col("feature_posts")
    topic_terms = (
        terms.join(weights, "feature")
        .withColumn("of_feature", aggregate("received", lit(0.0), Column.__add__))
        .select("*", posexplode("received"))
        .filter(feature_count > 0)
        .select(
            "lang",
            (col("pos") + 1).alias("topic"),
            "term",
            term_count.alias("amount"),
            (term_count * (feature_count / col("of_feature")) ** 2).alias("typicality"),
        )
    )
    top_words = (
        top_n_per_group(topic_terms, topic_key, [desc("typicality"), "term"], words)
        .groupBy(*topic_key)
        .agg(
            sort_array(collect_list(struct("place", "term")))["term"].alias(
                "topic_words"
            )
        )
    )
    topic_totals = topic_terms.groupBy(*topic_key).agg(F.sum("amount").alias("amount"))
    share = col("amount") / F.sum("amount").over(Window.partitionBy("lang"))
    labelled_topics = join_null_safe(topic_totals, top_words, topic_key)
    return labelled_topics.select(*topic_key, share.alias("share"), "topic_words")
