"""Four-stage pipeline from raw documents to packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the output of the previous stage and
``sf_dir`` is the dataset directory. All but the last stage filter ``docs`` without modifying rows.

The first stage drops null and empty texts, and the third deduplicates, keeping the smallest id.
Nulls in other columns never cause a row to be dropped, provided some rows of the dataset have a
``lang`` to train on. Texts are never truncated, extra columns are passed through, and empty input
produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from postlake.llm.language import filter_by_language
from postlake.llm.near_duplicates import drop_near_duplicates
from postlake.llm.packing import pack_documents
from postlake.llm.repetition import drop_repetitive
from postlake.llm.tokenizer_files import BYTE_BPE, tokenizer_path
from postlake.llm.trigram_model import fit_trigram_model
from postlake.scratch import ScratchDirectory, settle
from postlake.sources.datasets import read_dataset


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents confidently classified as one of the dataset's labelled languages."""
    return filter_by_language(
        docs, fit_trigram_model(read_dataset(spark, sf_dir, "documents"))
    )


def without_repetition(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short or highly repetitive."""
    return drop_repetitive(docs)


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents that share 80% of their five-word shingles, keeping the first."""
    return drop_near_duplicates(docs)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into training sequences, splitting long documents into chunks."""
    return pack_documents(docs, tokenizer_path(BYTE_BPE))


STAGES = [
    ("language_id", known_languages),
    ("quality_rules", without_repetition),
    ("near_dedup", without_near_duplicates),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on ``documents.parquet``, materialising each stage's output as Parquet."""
    *filter_stages, (_, final_stage) = STAGES
    docs = read_dataset(spark, sf_dir, "documents", spread=True)
    with ScratchDirectory(spark, "corpus") as scratch:
        for _, stage in filter_stages:
            docs = scratch.settle(stage(spark, docs, sf_dir))
        return settle(final_stage(spark, docs, sf_dir))
