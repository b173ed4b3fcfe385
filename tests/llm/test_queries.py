"""Tests for each built-in query on typical, edge-case and empty datasets."""

import html
import os
import re
import subprocess
import sys
from hashlib import sha256
from pathlib import Path
from textwrap import dedent

import pytest
from sentencepiece import SentencePieceProcessor

import postlake
from postlake.llm import queries
from postlake.llm.__main__ import main
from postlake.llm.tokenizer_files import PIECE_BPE, tokenizer_path
from tests.support import (
    assert_matches_sql,
    read_dataset_rows,
    in_order,
    collect_sorted_rows,
)


def read_corpus_texts(corpus_dir):
    docs = read_dataset_rows(corpus_dir, "documents")
    return sorted((doc["doc_id"], doc["text"] or "") for doc in docs)


@pytest.mark.parametrize(
    "name", ["near_duplicate_components", "archived_pages", "best_matching_vectors"]
)
def test_query_matches_reference_sql(spark, corpus_dir, name):
    statement = getattr(queries, f"{name.upper()}_SQL")
    assert_matches_sql(getattr(queries, name)(spark, corpus_dir), statement, corpus_dir)


def test_base_repetition_metrics_match_reference_sql(spark, corpus_dir):
    metrics_df = queries.repetition_verdicts(spark, corpus_dir)
    base_metrics_df = metrics_df.select(metrics_df.columns[:7])
    assert_matches_sql(
        base_metrics_df, queries.REPETITION_BASE_MEASURES_SQL, corpus_dir
    )
    assert metrics_df.filter("kept AND base_failed").isEmpty()


def test_token_counts_match_sentencepiece(spark, corpus_dir, tokenizer_dir):
    tokenizer = SentencePieceProcessor(
        model_file=tokenizer_path(PIECE_BPE, tokenizer_dir)
    )
    counts = [
        (n, len(text.encode()), len(tokenizer.encode(text)))
        for n, text in read_corpus_texts(corpus_dir)
    ]
    actual = collect_sorted_rows(
        queries.token_counts(spark, corpus_dir).drop("n_chunks")
    )
    assert actual == [(*row, row[2] > 4096) for row in counts]


def test_bpe_digests_match_reference_tokenizer(spark, corpus_dir, library):
    def digest(text):
        return sha256(text.encode()).hexdigest()

    encoded = [
        (n, library.encode(text).ids, text) for n, text in read_corpus_texts(corpus_dir)
    ]
    expected = [
        (n, len(ids), digest(",".join(map(str, ids))), digest(t))
        for n, ids, t in encoded
    ]
    assert collect_sorted_rows(queries.bpe_digests(spark, corpus_dir)) == expected


def test_shards_and_packed_sequences_contain_all_tokens(
    spark, corpus_dir, training_ids
):
    token_counts = {
        n: len(training_ids(text)) for n, text in read_corpus_texts(corpus_dir)
    }
    shard_rows = queries.training_shards(spark, corpus_dir).collect()
    packed_rows = queries.packed_sequences(spark, corpus_dir).collect()
    assert {
        doc_id for row in shard_rows for doc_id in row.doc_ids
    } == token_counts.keys()
    assert {row.doc_id for row in packed_rows} == token_counts.keys()
    for rows in (shard_rows, packed_rows):
        assert sum(row.n_tokens for row in rows) == sum(token_counts.values())


def test_extracted_text_matches_article_element(spark, corpus_dir):
    expected = []
    for page in read_dataset_rows(corpus_dir, "pages"):
        article_html = (
            (page["html"] or "").split("<article>")[-1].split("</article>")[0]
        )
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article_html)).split())
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert collect_sorted_rows(
        queries.page_articles(spark, corpus_dir).drop("n_deleted")
    ) == in_order(expected)


def test_detects_language_of_every_document_and_page(spark, corpus_dir):
    labels = {
        (row["doc_id"], None): row["lang"]
        for row in read_dataset_rows(corpus_dir, "documents")
    }
    for page in read_dataset_rows(corpus_dir, "pages"):
        lang_match = re.search("/(de|en|es|fr)/", page["url"] or "")
        labels[None, page["page_id"]] = lang_match and lang_match[1]
    actual = queries.corpus_languages(spark, corpus_dir).collect()
    assert in_order(row[:2] for row in actual) == in_order(labels)
    errors = [
        row for row in actual if labels[row[:2]] and labels[row[:2]].lower() != row.lang
    ]
    assert len(errors) <= 0.005 * len(actual)


def test_cli_lists_queries_and_writes_result(spark, odd_corpus_dir, tmp_path, capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert "near_duplicate_components" in capsys.readouterr().out
    main(["repetition_verdicts", odd_corpus_dir, str(tmp_path / "out")])
    assert spark.read.parquet(str(tmp_path / "out")).count() == len(
        read_corpus_texts(odd_corpus_dir)
    )


@pytest.mark.parametrize("is_isolated", [True, False])
def test_ships_package_to_workers_when_not_installed(
    odd_corpus_dir, tmp_path, is_isolated
):
    script = f"""
        import sys
        sys.path.append({str(Path(postlake.__file__).parents[1])!r})
        from pyspark.sql import SparkSession
        from postlake.llm.queries import repetition_verdicts
        builder = SparkSession.builder.master("local[1]").config("spark.ui.enabled", False)
        spark = builder.config("spark.sql.artifact.isolation.enabled", {is_isolated}).getOrCreate()
        assert repetition_verdicts(spark, {odd_corpus_dir!r}).collect()
    """
    run_kwargs = {"cwd": tmp_path, "env": os.environ | {"PYTHONPATH": ""}}
    subprocess.run(
        [sys.executable, "-c", dedent(script)], check=True, timeout=300, **run_kwargs
    )
