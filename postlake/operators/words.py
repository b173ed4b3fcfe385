"""Word counts for texts and posts. Tokenisation is defined in ``postlake.functions.words``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    avg,
    coalesce,
    col,
    concat,
    count,
    count_if,
    desc,
    explode,
    floor,
    least,
    lit,
    ln,
    posexplode,
    size,
    zeroifnull,
)

from postlake.functions.values import list_length
from postlake.functions.words import words, case_sensitive_words
from postlake.operators.cleaning import cast_dated_posts, cast_posts
from postlake.operators.grouping import top_n_per_group
from postlake.operators.joins import join_lookup, join_null_safe
from postlake.scratch import ScratchDirectory


def count_words(
    df: DataFrame, text_column: str, group_by: Sequence[str] = ()
) -> DataFrame:
    """Return the count ``n`` of each ``word`` in a text column, overall or per group."""
    return (
        df.select(*group_by, explode(words(col(text_column))).alias("word"))
        .groupBy(*group_by, "word")
        .agg(count("*").alias("n"))
    )


def find_frequent_words(df: DataFrame, text_column: str, threshold: int) -> DataFrame:
    """Return the words that occur at least ``threshold`` times, most frequent first."""
    return (
        count_words(df, text_column)
        .filter(col("n") >= threshold)
        .orderBy(desc("n"), "word")
    )


def find_frequent_words_with_doc_counts(
    df: DataFrame, text_column: str, threshold: int
) -> DataFrame:
    """Count words that occur at least ``threshold`` times, with document frequency in ``docs``.

    Each document's distinct words are prepended to its full word array, so a single aggregation
    computes both counts without needing a document ID.
    """
    combined_words = concat("distinct_words", "words")
    exploded = (
        df.select(words(col(text_column)).alias("words"))
        .withColumn("distinct_words", array_distinct("words"))
        .withColumn("n_distinct", size("distinct_words"))
        .select("n_distinct", posexplode(combined_words).alias("position", "word"))
    )
    in_distinct_prefix = col("position") < col("n_distinct")
    return (
        exploded.groupBy("word")
        .agg(
            count_if(~in_distinct_prefix).alias("n"),
            count_if(in_distinct_prefix).alias("docs"),
        )
        .filter(col("n") >= threshold)
    )


def rank_words_by_language(posts: DataFrame, limit: int = 20) -> DataFrame:
    """Rank each language's words by frequency, with their share of its total word count."""
    counts = count_words(cast_posts(posts), "content", ["lang"])
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
    top_words = top_n_per_group(counts, ["lang"], [desc("n"), "word"], limit)
    return join_null_safe(top_words, totals, ["lang"]).select(
        "lang", "place", "word", "n", (col("n") / col("total")).alias("share")
    )


def rank_words_by_growth(
    posts: DataFrame, limit: int = 20, min_count: int = 5
) -> DataFrame:
    """Rank each year's words by year-over-year ``growth``: count / (previous year's count + 1).

    A year is included only if the previous calendar year has words to compare against.
    """
    counts = count_words(cast_dated_posts(posts), "content", ["year"])
    previous_year_window = (
        Window.partitionBy("word").orderBy("year").rangeBetween(-1, -1)
    )
    word_growth = (
        counts.withColumn("n_before", zeroifnull(F.sum("n").over(previous_year_window)))
        .filter(col("n") >= min_count)
        .withColumn("growth", col("n") / (col("n_before") + 1))
    )
    # Selecting distinct years would suffice, but summing the counts lets Spark reuse them here.
    comparable_years = (
        counts.groupBy((col("year") + 1).alias("year"))
        .agg(F.sum("n").alias("words_before"))
        .filter(col("words_before") > 0)
    )
    top_words = top_n_per_group(word_growth, ["year"], [desc("growth"), "word"], limit)
    return join_null_safe(top_words, comparable_years, ["year"]).select(
        "year", "place", "word", "n", "n_before", "growth"
    )


def rank_words_by_tfidf(posts: DataFrame, limit: int = 5) -> DataFrame:
    """Rank each blog's words by TF-IDF: count * ln(total blogs / blogs containing the word).

    Scores are compared at six decimal places, so floating-point noise does not affect the ranking.
    Most words occur in only one blog; excluding them keeps the document frequency lookup small.
    """
    scratch = ScratchDirectory(posts.sparkSession, "keywords")
    counts = scratch.settle(count_words(posts, "content", ["blog_id"]))
    doc_frequencies = scratch.settle(
        counts.groupBy("word").count().filter(col("count") > 1)
    )
    blog_count = counts.select("blog_id").distinct().agg(count("*")).scalar()
    score = col("n") * ln(blog_count / coalesce("count", lit(1)))
    scored = join_lookup(counts, doc_frequencies, ["word"], "left").withColumn(
        "score", score
    )
    quantised_score = floor(col("score") * 1e6 + 0.5)
    top_words = top_n_per_group(
        scored, ["blog_id"], [quantised_score.desc(), "word"], limit
    )
    return top_words.select("blog_id", "place", "word", "n", "score")


def compute_engagement_by_length(posts: DataFrame) -> DataFrame:
    """Compute mean likes and comments per word count bucket, starting at 0, 1, 2, 4, 8, ..."""
    length = col("length")
    highest_bit = F.pow(2, F.length(F.bin(length)) - 1).cast("long")
    return (
        cast_posts(posts)
        .withColumn("length", list_length(case_sensitive_words(col("content"))))
        .withColumn("min_words", least(length, highest_bit))
        .groupBy("min_words")
        .agg(
            count("*").alias("posts"),
            avg("like_count").alias("mean_likes"),
            avg("comment_count").alias("mean_comments"),
        )
    )
