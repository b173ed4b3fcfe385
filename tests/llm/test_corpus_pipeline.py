"""Tests for the pipeline from documents to packed sequences."""

import random

import pytest

import corpus_pipeline
from postlake.llm import queries
from postlake.scratch import ScratchDirectory
from postlake.sources.datasets import read_dataset
from tests.llm import corpora
from tests.llm.corpora import edited, generate_text, with_conflicting_columns
from tests.llm.test_near_duplicates import expected_clusters
from tests.llm.test_repetition import expected_metrics
from tests.support import read_dataset_rows, collect_sorted_rows
from tests.test_recovery import simulate_executor_loss

pytestmark = pytest.mark.usefixtures("tokenizer_dir")


def test_each_stage_drops_only_expected_documents(spark, tmp_path):
    rng = random.Random(1)
    clean = [
        (n, generate_text(rng, 150, lang), lang)
        for n, lang in enumerate(["en", "de", "fr"] * 10)
    ]
    clean += [
        (30, generate_text(rng, 20_000), None),
        (None, generate_text(rng, 60), None),
    ]
    # Synthetic cases: an unknown script, no letters, repetition and duplicates.
    dropped_by_stage = {
        "language_id": ["это совсем другой язык " * 20, "1 2 3", "", None],
        "quality_rules": [generate_text(rng, 20), f"{generate_text(rng, 10)} " * 12],
        "near_dedup": [clean[0][1], edited(rng, clean[1][1], 2), clean[3][1].upper()],
    }
    cases = [
        (stage, text) for stage, texts in dropped_by_stage.items() for text in texts
    ]
    rows = [
        *clean,
        clean[5],
        *((n, text, None) for n, (_, text) in enumerate(cases, start=100)),
    ]
    corpora.write(tmp_path, {"documents": [(*row, None, None) for row in rows]})

    docs = with_conflicting_columns(read_dataset(spark, str(tmp_path), "documents"))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        filtered = ScratchDirectory(spark, "test").settle(
            stage(spark, docs, str(tmp_path))
        )
        before, after = set(collect_sorted_rows(docs)), set(
            collect_sorted_rows(filtered)
        )
        assert filtered.dtypes == docs.dtypes and after <= before
        assert {row[0] for row in before - after} == {
            n for n, case in enumerate(cases, start=100) if case[0] == name
        }
        docs = filtered
    assert docs.count() == len(clean)
    packed = corpus_pipeline.packed(spark, docs, str(tmp_path))
    assert set(collect_sorted_rows(packed, "doc_id")) == set(
        collect_sorted_rows(docs, "doc_id")
    )


def test_pipeline_matches_brute_force(spark, corpus_dir, training_ids):
    texts = {
        row["doc_id"]: row["text"] or ""
        for row in read_dataset_rows(corpus_dir, "documents")
    }
    non_repetitive = [
        (n, text) for n, text in texts.items() if expected_metrics(text)[6]
    ]
    deduplicated_ids = [
        doc_id for doc_id, _, _, is_kept in expected_clusters(non_repetitive) if is_kept
    ]
    expected = [
        (doc_id, len(training_ids(texts[doc_id]))) for doc_id in deduplicated_ids
    ]
    packed = corpus_pipeline.run(spark, corpus_dir)
    assert collect_sorted_rows(packed.groupBy("doc_id").sum("n_tokens")) == expected


@pytest.mark.parametrize(
    "job", [corpus_pipeline.run, queries.training_shards, queries.token_counts]
)
def test_job_recovers_from_executor_loss_after_each_step(
    spark, odd_corpus_dir, monkeypatch, job
):
    expected = collect_sorted_rows(job(spark, odd_corpus_dir))
    materialize = ScratchDirectory.settle

    def materialize_with_executor_loss(scratch, df):
        materialized = materialize(scratch, df)
        simulate_executor_loss(spark)
        return materialized

    monkeypatch.setattr(ScratchDirectory, "settle", materialize_with_executor_loss)
    assert collect_sorted_rows(job(spark, odd_corpus_dir)) == expected
