"""Queries on word usage in documents and posts."""

from pyspark.sql import DataFrame, SparkSession

from postlake.operators import words
from postlake.queries import sql
from postlake.sources.datasets import read_dataset

_POST_WORDS = sql.words(sql.typed(), "content")


def word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total count and document frequency of words that occur at least five times."""
    documents = read_dataset(spark, data_dir, "documents", spread=True)
    return words.find_frequent_words_with_doc_counts(documents, "text", threshold=5)


WORD_COUNTS_SQL = f"""
SELECT word, count(*) AS n, count(DISTINCT row_no) AS docs
FROM {sql.words("(SELECT text, row_number() OVER () AS row_no FROM documents)", "text")}
GROUP BY word HAVING n >= 5
"""


def top_words_per_lang(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most frequent words per language."""
    posts = read_dataset(spark, data_dir, "posts", spread=True)
    return words.rank_words_by_language(posts, limit=20)


TOP_WORDS_PER_LANG_SQL = f"""
SELECT lang, (row_number() OVER (peers ORDER BY n DESC, word))::INTEGER AS place, word, n,
       n / sum(n) OVER peers AS "share"
FROM (SELECT lang, word, count(*) AS n FROM {_POST_WORDS} GROUP BY ALL)
WINDOW peers AS (PARTITION BY lang)
QUALIFY place <= 20
"""


def rising_words_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 words per year by year-over-year growth in frequency."""
    posts = read_dataset(spark, data_dir, "posts", spread=True)
    return words.rank_words_by_growth(posts, limit=20, min_count=5)


RISING_WORDS_PER_YEAR_SQL = f"""
WITH counts AS (SELECT "year", word, count(*) AS n FROM {_POST_WORDS} GROUP BY ALL)
SELECT "year", (row_number() OVER by_growth)::INTEGER AS place, word, n, n_before, growth
FROM (
    SELECT now.*, coalesce(earlier.n, 0) AS n_before, now.n / (n_before + 1) AS growth
    FROM counts now
    LEFT JOIN counts earlier ON earlier.word = now.word AND earlier.year = now.year - 1
    WHERE now.n >= 5 AND now.year - 1 IN (SELECT "year" FROM counts))
WINDOW by_growth AS (PARTITION BY "year" ORDER BY growth DESC, word)
QUALIFY place <= 20
"""


def blog_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five words per blog by TF-IDF score."""
    return words.rank_words_by_tfidf(
        read_dataset(spark, data_dir, "posts", spread=True), limit=5
    )


BLOG_KEYWORDS_SQL = f"""
WITH counts AS (SELECT blog_id, word, count(*) AS n FROM {_POST_WORDS} GROUP BY ALL)
SELECT blog_id, (row_number() OVER by_score)::INTEGER AS place, word, n, score
FROM (
    SELECT *, n * ln(count(DISTINCT blog_id) OVER () / count(*) OVER (PARTITION BY word)) AS score
    FROM counts)
WINDOW by_score AS (PARTITION BY blog_id ORDER BY round(score, 6) DESC, word)
QUALIFY place <= 5
"""


def engagement_by_post_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean likes and comments per post, grouped by word-count bucket."""
    return words.compute_engagement_by_length(
        read_dataset(spark, data_dir, "posts", spread=True)
    )


ENGAGEMENT_BY_POST_LENGTH_SQL = rf"""
SELECT if(n_words > 0, pow(2, floor(log2(greatest(n_words, 1)))), 0)::BIGINT AS min_words,
       count(*) AS posts, avg(like_count) AS mean_likes, avg(comment_count) AS mean_comments
FROM (
    SELECT *, len([token FOR token IN string_split_regex(content, '[ \r\n]')
                   IF token NOT IN ('', ',', '.', '.,')]) AS n_words
    FROM {sql.typed()})
GROUP BY min_words
"""
