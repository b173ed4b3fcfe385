"""The word count job."""

from pyspark.sql import DataFrame, SparkSession

from postlake.operators.words import find_frequent_words
from postlake.sources.text_files import read_lines


def count_words_in_files(spark: SparkSession, path: str, threshold: int) -> DataFrame:
    """List words that occur at least ``threshold`` times in text files, most frequent first."""
    return find_frequent_words(read_lines(spark, path), "line", threshold)
