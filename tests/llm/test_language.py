"""Tests for language identification. All texts and URLs are synthetic."""

import random

import pytest
from pyspark.sql.functions import avg, col

from postlake.llm import addresses, trigram_model
from postlake.llm.language import (
    LanguagePolicy,
    extract_document_evidence,
    identify_languages,
    filter_by_language,
    extract_page_evidence,
)
from postlake.llm.trigram_model import fit_trigram_model
from postlake.sources.datasets import create_literal_df, read_dataset
from tests.llm.corpora import make_pages_df, generate_text, with_conflicting_columns
from tests.support import collect_sorted_rows

LANGUAGES = ("de", "en", "fr")
# A word that occurs equally often in the training data for every language.
LANGUAGE_NEUTRAL_WORD = "taxi"


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = [
        (f"{generate_text(rng, 300, lang)} {LANGUAGE_NEUTRAL_WORD}", lang)
        for lang in LANGUAGES
        for _ in range(10)
    ]
    rows += [(None, "it"), ("123", "es"), ("text", None), ("text", "")]
    return fit_trigram_model(create_literal_df(spark, rows, "text string, lang string"))


@pytest.fixture(scope="module")
def verdicts(spark, model):
    """Classify the test cases alongside regular pages and return predictions by case name."""
    rng = random.Random(2)
    hosts = {
        "a.one.org": "de",
        "b.two.org": "fr",
        "c.three.org": "en",
        "d.four.test": "de",
    }
    rows = [
        (None, generate_text(rng, 40, lang), host, lang)
        for host, lang in [*hosts.items()] * 60
    ]
    # Simulate a template that declares English regardless of the page's language.
    rows += [
        (None, generate_text(rng, 40, lang), None, "en")
        for lang in LANGUAGES
        for _ in range(200)
    ]
    rows += [
        ("nothing", LANGUAGE_NEUTRAL_WORD, None, None),
        ("host", LANGUAGE_NEUTRAL_WORD, "b.two.org", None),
        ("domain", LANGUAGE_NEUTRAL_WORD, "new.two.org", None),
        ("learnt suffix", LANGUAGE_NEUTRAL_WORD, "new.test", None),
        ("country", LANGUAGE_NEUTRAL_WORD, "new.fr", None),
        ("declared", LANGUAGE_NEUTRAL_WORD, None, "FR"),
        ("declared by default", LANGUAGE_NEUTRAL_WORD, "a.one.org", "en"),
        ("long text", generate_text(rng, 50_000, "fr"), "a.one.org", "de"),
        ("unknown", "съешь ещё этих мягких французских булок", "a.one.org", "ru"),
        ("no letters", "12 + 3", "a.one.org", None),
        ("null", None, None, "fr"),
    ]
    evidence = create_literal_df(
        spark, rows, "key string, text string, host string, declared string"
    )
    predictions = identify_languages(
        with_conflicting_columns(evidence), model
    ).collect()
    assert len(predictions) == len(rows)
    return {row.key: row for row in predictions}


@pytest.mark.parametrize(
    ("case", "lang"),
    [
        ("host", "fr"),
        ("domain", "fr"),
        ("learnt suffix", "de"),
        ("country", "fr"),
        ("declared", "fr"),
    ],
)
def test_each_evidence_type_resolves_ambiguous_text(verdicts, case, lang):
    assert verdicts[case].lang == lang
    assert verdicts[case].confidence > 0.7 > verdicts["nothing"].confidence
    assert not verdicts["nothing"].kept


def test_declared_language_is_weighted_by_reliability(verdicts):
    assert verdicts["declared by default"].lang == "de"


def test_long_text_outweighs_other_evidence(verdicts):
    assert verdicts["long text"][1:] == ("fr", 1.0, "fr", True)


def test_rejects_unknown_languages_and_texts_without_letters(verdicts):
    predictions = [verdicts[case] for case in ("unknown", "no letters", "null")]
    assert [(row.lang, row.text_lang, row.kept) for row in predictions] == [
        ("und", "und", False),
        ("de", None, False),
        ("fr", None, False),
    ]


def test_accuracy_on_held_out_documents(spark, typical_dir):
    docs = read_dataset(spark, typical_dir, "documents")
    model = fit_trigram_model(docs.filter("doc_id % 2 = 0"), rows_per_language=40)
    evidence = extract_document_evidence(docs.filter("doc_id % 2 = 1"), key=col("lang"))
    is_correct = (col("key") == col("lang")) & col("kept")
    assert (
        identify_languages(evidence, model).agg(avg(is_correct.cast("int"))).first()[0]
        > 0.99
    )


def test_filter_drops_rejected_documents_and_preserves_accepted(spark, model):
    rng = random.Random(3)
    accepted = [
        (1, generate_text(rng, 30), None),
        (None, generate_text(rng, 30, "fr"), "a"),
    ] * 2
    rejected = [
        (1, generate_text(rng, 30, "de"), None),
        (None, None, None),
        (None, "", "a"),
        (2, "7", "a"),
    ]

    def make_df(rows):
        schema = "doc_id long, text string, source string"
        return with_conflicting_columns(create_literal_df(spark, rows, schema))

    result = filter_by_language(
        make_df(accepted + rejected), model, LanguagePolicy(accepted=["en", "fr"])
    )
    assert collect_sorted_rows(result) == collect_sorted_rows(make_df(accepted))
    assert model.known == LANGUAGES


def test_rejects_too_many_language_codes(spark):
    training_df = spark.range(trigram_model.MAX_LANGUAGES + 1).selectExpr(
        "'a' AS text", "string(id) lang"
    )
    with pytest.raises(ValueError, match="language codes"):
        fit_trigram_model(training_df)


def test_extracts_declared_language_from_html(spark):
    pages = {
        '<HTML class="x" LANG="de-AT">': "de",
        "<html xml:lang=fr>": "fr",
        "<html><meta content='es' http-equiv='Content-Language'>": "es",
        '<html lang="english"><p lang="it">': None,
    }
    rows = [(n, None, page) for n, page in enumerate(pages)]
    result = collect_sorted_rows(
        extract_page_evidence(make_pages_df(spark, rows)), "key", "declared"
    )
    assert result == list(enumerate(pages.values()))


def test_extracts_host_domain_and_tld_from_url(spark):
    expected = [
        (None, None, None, None),
        ("/path", None, None, None),
        (
            "HTTPS://u:p@Blog.Example.org.:80/a@b",
            "blog.example.org",
            "example.org",
            "org",
        ),
        ("a.example.co.uk/x", "a.example.co.uk", "example.co.uk", "uk"),
        ("source7", "source7", "source7", ""),
    ]
    urls = create_literal_df(spark, [row[:1] for row in expected], "url string")
    host = addresses.extract_host(col("url"))
    parts = urls.select(
        "url", host, addresses.extract_domain(host), addresses.extract_tld(host)
    )
    assert (
        collect_sorted_rows(parts.toDF("url", "host", "domain", "suffix")) == expected
    )
