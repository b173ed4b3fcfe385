"""Bayesian language identification from a page's text, declared language and host.

    P(language | all) ~ P(text | language) * P(declared | language) * P(language | host)

The reliability of declared languages is estimated from the corpus. Host priors are leave-one-out
estimates with hierarchical smoothing: a host's other pages are smoothed towards the domain's other
hosts, then the TLD's other domains, and finally the TLD's country and the whole corpus. The text
likelihood therefore dominates for long texts, while short texts rely more on the metadata.

Texts are read once and never shuffled. All sums use map-side aggregation.
"""

from collections.abc import Collection
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    array_repeat,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    get,
    greatest,
    isnotnull,
    isnull,
    lit,
    lower,
    nullif,
    regexp_extract,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from postlake.llm.addresses import extract_domain, extract_host, extract_tld
from postlake.llm.arrays import text_slices
from postlake.llm.site_templates import extract_article_from_markup
from postlake.llm.trigram_model import UNDETERMINED, TrigramModel
from postlake.llm.workers import prepare_workers, sanitise_text
from postlake.operators.joins import broadcast_if_small, join_lookup
from postlake.scratch import ScratchDirectory, settle
from postlake.sources.datasets import create_literal_df

# Country-code TLDs of countries with one dominant language, keyed by that language.
_COUNTRY_SUFFIXES = {
    "ar": "ae eg jo sa",
    "cs": "cz",
    "da": "dk",
    "de": "at de li",
    "el": "gr",
    "en": "au ie nz uk us",
    "es": "ar cl es mx pe uy ve",
    "fi": "fi",
    "fr": "fr mc",
    "hu": "hu",
    "it": "it",
    "ja": "jp",
    "ko": "kr",
    "nl": "nl",
    "pl": "pl",
    "pt": "br pt",
    "ro": "ro",
    "ru": "ru",
    "sv": "se",
    "tr": "tr",
    "uk": "ua",
    "vi": "vn",
    "zh": "cn tw",
}
_DECLARATIONS = (
    r"""(?i)<html\s[^<>]*?\blang\s*=\s*["']?([a-z]{2,3})(?![a-z])""",
    r"""(?i)<meta\s(?=[^<>]*?content-language)[^<>]*?\bcontent\s*=\s*["']?([a-z]{2,3})(?![a-z])""",
)

# Prior assumptions, and their weight against the observed data as a pseudo-count of pages.
_DECLARATION_ACCURACY = 0.8
_COUNTRY_SHARE = 0.7
_PRIOR_PAGES = 5.0
# Keeps every language possible, even on a host with many pages in a single language.
_PRIOR_SMOOTHING = 0.001


@dataclass(frozen=True)
class LanguagePolicy:
    """Filter criteria: text must contain letters and confidently match a known, accepted language."""

    min_confidence: float = 0.9
    # None accepts every language known to the model.
    accepted: Collection[str] | None = None


def extract_page_evidence(pages: DataFrame) -> DataFrame:
    """Extract the article text, host and declared language from ``(page_id, url, html)``."""
    declared_codes = (regexp_extract("html", pattern, 1) for pattern in _DECLARATIONS)
    return pages.select(
        col("page_id").alias("key"),
        extract_article_from_markup(pages.sparkSession, "html").alias("text"),
        extract_host(col("url")).alias("host"),
        coalesce(*(nullif(code, lit("")) for code in declared_codes)).alias("declared"),
    )


def extract_document_evidence(docs: DataFrame, key: Column | None = None) -> DataFrame:
    """Map ``(doc_id, text, source)`` to the evidence schema, taking the host from ``source``."""
    return docs.select(
        (col("doc_id") if key is None else key).alias("key"),
        "text",
        extract_host(col("source")).alias("host"),
        lit(None).cast("string").alias("declared"),
    )


def identify_languages(
    evidence: DataFrame, model: TrigramModel, policy: LanguagePolicy = LanguagePolicy()
) -> DataFrame:
    """Predict the language of each ``(key, text, host, declared)`` row.

    Returns ``key``, the most likely ``lang``, its probability as ``confidence``, the text-only
    prediction ``text_lang``, and ``kept``. Languages unknown to the model are labelled 'und', and
    ties go to the first language in the model's order.

    A null host or declared language is ignored. If the text is null, empty or has no letters, the
    language is inferred from metadata alone, ``text_lang`` is null and the row is not kept. Texts
    are never truncated. Duplicate rows and rows with null keys each produce an output row and
    contribute to the statistics.
    """
    spark = evidence.sparkSession
    languages = model.languages
    declared = lower("declared")
    scored = settle(
        evidence.select(
            "key",
            "host",
            when(declared.isin(*languages) | declared.isNull(), declared)
            .otherwise(UNDETERMINED)
            .alias("declared"),
            _text_likelihoods(evidence, model).alias("by_text"),
        )
    )
    corpus_prior, declared_probs = _corpus_statistics(scored, languages)
    # Safe to broadcast: one row per language, so at most MAX_LANGUAGES rows.
    declared_probs = broadcast(
        create_literal_df(
            spark, declared_probs, "declared string, by_declared array<double>"
        )
    )
    ones, zeros = (array_repeat(lit(value), len(languages)) for value in (1.0, 0.0))
    page_votes = (
        scored.join(declared_probs, "declared", "left")
        .withColumn(
            "own",
            _elementwise_product(
                coalesce("by_text", ones), coalesce("by_declared", ones)
            ),
        )
        .withColumn(
            "vote",
            when(isnull("by_text"), zeros).otherwise(
                _normalise(_elementwise_product(col("own"), corpus_prior))
            ),
        )
    )

    host_stats = _host_statistics(page_votes, corpus_prior, languages)
    host_prior = _smoothed_prior(col("host_votes"), col("vote"), col("domain_prior"))
    prior = transform(
        coalesce(host_prior, corpus_prior), lambda p: p + _PRIOR_SMOOTHING
    )
    posteriors = join_lookup(page_votes, host_stats, ["host"], "left").withColumn(
        "posterior", _normalise(_elementwise_product(col("own"), prior))
    )
    accepted = model.known if policy.accepted is None else policy.accepted
    return posteriors.select(
        "key",
        _most_likely_language("posterior", languages).alias("lang"),
        F.round(array_max("posterior"), 6).alias("confidence"),
        _most_likely_language("by_text", languages).alias("text_lang"),
    ).withColumn(
        "kept",
        isnotnull("text_lang")
        & col("lang").isin(*accepted)
        & (col("confidence") >= policy.min_confidence),
    )


def filter_by_language(
    docs: DataFrame, model: TrigramModel, policy: LanguagePolicy = LanguagePolicy()
) -> DataFrame:
    """Return the ``(doc_id, text, source)`` rows kept by ``identify_languages``, with all columns."""
    key = struct(
        "doc_id",
        xxhash64(sanitise_text("text"), sanitise_text("source")).alias("content"),
    )
    predictions = identify_languages(
        extract_document_evidence(docs, key), model, policy
    )
    rejected, n_rejected = ScratchDirectory(docs.sparkSession, "result").settle_counted(
        predictions.filter(~col("kept")).select("key.*").distinct()
    )
    keyed_docs = docs.select(key.alias("key"), struct("*").alias("row"))
    rejected_keys = broadcast_if_small(
        rejected.select(struct("*").alias("key")), n_rejected
    )
    return keyed_docs.join(rejected_keys, "key", "left_anti").select("row.*")


def _text_likelihoods(evidence: DataFrame, model: TrigramModel) -> Column:
    prepare_workers(evidence.sparkSession)
    model_bc = evidence.sparkSession.sparkContext.broadcast(model)

    @arrow_udf("array<double>")
    def likelihoods(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [model_bc.value.likelihoods(texts[s]) for s in text_slices(texts)]
        )

    return likelihoods(sanitise_text("text"))


def _corpus_statistics(
    scored: DataFrame, languages: tuple[str, ...]
) -> tuple[Column, list[tuple]]:
    """Return the corpus language prior and P(declared | language) for each declared language."""
    n = len(languages)
    with_text = scored.filter(isnotnull("by_text"))
    counts_by_declared = dict(
        with_text.groupBy("declared").agg(_elementwise_sum("by_text", n)).collect()
    )
    totals = np.sum([np.ones(n), *counts_by_declared.values()], axis=0)
    prior = _DECLARATION_ACCURACY * np.eye(n) + (1 - _DECLARATION_ACCURACY) / n
    observed_counts = np.array(
        [counts_by_declared.get(lang, np.zeros(n)) for lang in languages]
    )
    smoothed_counts = observed_counts + _PRIOR_PAGES * prior
    declared_probs = smoothed_counts / smoothed_counts.sum(axis=0)
    return lit((totals / totals.sum()).tolist()), list(
        zip(languages, declared_probs.tolist())
    )


def _host_statistics(
    page_votes: DataFrame, corpus_prior: Column, languages: tuple[str, ...]
) -> DataFrame:
    """Return ``(host, host_votes, domain_prior)``. The prior excludes the host's own votes."""
    n = len(languages)
    hosts = settle(
        page_votes.filter(isnotnull("host"))
        .groupBy("host")
        .agg(_elementwise_sum("vote", n).alias("host_votes"))
        .withColumn("domain", extract_domain(col("host")))
    )
    domains = (
        hosts.groupBy("domain")
        .agg(_elementwise_sum("host_votes", n).alias("domain_votes"))
        .withColumn("suffix", extract_tld(col("domain")))
    )
    suffixes = (
        domains.groupBy("suffix")
        .agg(_elementwise_sum("domain_votes", n).alias("suffix_votes"))
        .withColumn("country_prior", _country_prior(corpus_prior, languages))
    )
    suffix_prior = _smoothed_prior(
        col("suffix_votes"), col("domain_votes"), col("country_prior")
    )
    domains = join_lookup(domains, suffixes, ["suffix"]).withColumn(
        "suffix_prior", suffix_prior
    )
    domain_prior = _smoothed_prior(
        col("domain_votes"), col("host_votes"), col("suffix_prior")
    )
    hosts = join_lookup(hosts, domains, ["domain"])
    return settle(
        hosts.select("host", "host_votes", domain_prior.alias("domain_prior"))
    )


def _country_prior(corpus_prior: Column, languages: tuple[str, ...]) -> Column:
    language_tlds = (_COUNTRY_SUFFIXES.get(lang, "").split() for lang in languages)
    is_dominant = array(
        *(col("suffix").isin(*tlds).cast("double") for tlds in language_tlds)
    )
    return _normalise(
        zip_with(
            is_dominant,
            corpus_prior,
            lambda a, b: _COUNTRY_SHARE * a + (1 - _COUNTRY_SHARE) * b,
        )
    )


def _smoothed_prior(votes: Column, own_votes: Column, parent_prior: Column) -> Column:
    """Return a group's leave-one-out language distribution, smoothed towards ``parent_prior``."""
    other_votes = zip_with(
        votes, own_votes, lambda total, own: greatest(total - own, lit(0.0))
    )
    return _normalise(
        zip_with(other_votes, parent_prior, lambda n, p: n + _PRIOR_PAGES * p)
    )


def _elementwise_product(left: Column, right: Column) -> Column:
    return zip_with(left, right, lambda a, b: a * b)


def _normalise(values: Column) -> Column:
    """Scale the values to sum to 1. The input is wrapped in an array so it is evaluated once."""

    def divide_by_sum(weights: Column) -> Column:
        return aggregate(
            weights,
            lit(0.0),
            lambda acc, x: acc + x,
            lambda total: transform(weights, lambda x: x / total),
        )

    return transform(array(values), divide_by_sum)[0]


def _elementwise_sum(column: str, length: int) -> Column:
    return array(*(F.sum(col(column)[index]) for index in range(length)))


def _most_likely_language(column: str, languages: tuple[str, ...]) -> Column:
    max_position = array_position(column, array_max(column)).cast("int")
    return get(lit(list(languages)), max_position - 1)
