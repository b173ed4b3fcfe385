"""Queries that run each operator on a full dataset with standard settings: ``(spark, data_dir)``.

``data_dir`` contains ``documents.parquet``, ``pages.parquet`` and ``embeddings.parquet``, and
``$TOKENIZER_DIR`` the vocabularies. Where plain SQL can express a result or its leading columns, a
DuckDB reference query is defined alongside it, written for clarity rather than scale.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_join,
    char_length,
    col,
    length,
    lit,
    sha2,
    size,
    when,
)

from postlake.llm.encoding import decode_documents, encode_documents
from postlake.llm.inner_products import quantise, top_inner_products
from postlake.llm.language import (
    extract_document_evidence,
    identify_languages,
    extract_page_evidence,
)
from postlake.llm.near_duplicates import NearDuplicateConfig, cluster_near_duplicates
from postlake.llm.packing import pack_documents
from postlake.llm.repetition import measure_repetition
from postlake.llm.site_templates import extract_main_text
from postlake.llm.token_counts import count_tokens
from postlake.llm.tokenizer_files import BYTE_BPE, PIECE_BPE, tokenizer_path
from postlake.llm.training_order import write_training_order
from postlake.llm.trigram_model import fit_trigram_model
from postlake.llm.warc_reader import read_warc
from postlake.llm.warc_writer import PAGE_ID, REFERS_TO_PAGE_ID, write_warc
from postlake.scratch import ScratchDirectory
from postlake.sources.datasets import read_dataset

CONTEXT_TOKENS = 4096


def training_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as shuffled shards of token ids, and return one row per sequence."""
    path = f"{ScratchDirectory(spark, 'training').path}/shards"
    return write_training_order(
        _read_documents(spark, data_dir), tokenizer_path(BYTE_BPE), path
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tokens per document, and flag documents that exceed the model's context window."""
    counts = count_tokens(_read_documents(spark, data_dir), tokenizer_path(PIECE_BPE))
    over_limit = (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit")
    return counts.select("doc_id", "n_bytes", "n_tokens", over_limit, "n_chunks")


NEAR_DUPLICATE_COMPONENTS_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), placed AS (
    SELECT doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM worded
), shingles AS (
    SELECT DISTINCT doc_id, concat_ws(' ', word, lead(word) OVER w, lead(word, 2) OVER w) AS shingle
    FROM placed
    WINDOW w AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place <= greatest(n - 2, 1)
), sizes AS (
    SELECT doc_id, count(shingle) AS n FROM worded LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), common AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS n
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
), links AS (
    SELECT one, other FROM common c JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * c.n >= 85 * (a.n + b.n - c.n)
), reached(doc_id, goal) AS (
    SELECT doc_id, doc_id FROM worded
    UNION SELECT doc_id, other FROM reached JOIN links ON one = goal
)
SELECT doc_id, n AS n_shingles, min(goal) AS component_id, doc_id = min(goal) AS kept
FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, n
"""


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose three-word shingle sets have at least 85% Jaccard similarity."""
    config = NearDuplicateConfig(shingle_words=3, percent=85)
    return cluster_near_duplicates(_read_documents(spark, data_dir), config)


def corpus_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of every page and document; each row has a doc_id or a page_id.

    The documents' language codes are used only as training labels, never as input to a prediction.
    """
    docs = _read_documents(spark, data_dir)
    null_id = lit(None).cast("long")
    evidence = extract_document_evidence(docs).withColumn("key", array("key", null_id))
    evidence = evidence.union(
        extract_page_evidence(_read_pages(spark, data_dir)).withColumn(
            "key", array(null_id, "key")
        )
    )
    predictions = identify_languages(evidence, fit_trigram_model(docs))
    id_columns = col("key")[0].alias("doc_id"), col("key")[1].alias("page_id")
    return predictions.select(*id_columns, "*").drop("key")


ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, unhex(sha1(payload))::BIT::VARCHAR AS bits,
        min(page_id) OVER (PARTITION BY payload) AS original_id
    FROM pages
)
SELECT page_id, strlen(payload) AS payload_bytes,
    array_to_string([
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[1 + ('0b' || substr(bits, 5 * i + 1, 5))::INTEGER]
        FOR i IN range(32)
    ], '') AS payload_digest,
    if(page_id = original_id, 'response', 'revisit') AS record_type,
    nullif(original_id, page_id) AS refers_to
FROM payloads
"""


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as WARC archives, read them back, and return each record's metadata."""
    path = f"{ScratchDirectory(spark, 'archives').path}/pages"
    write_warc(_read_pages(spark, data_dir), path)
    headers = col("headers")
    is_revisit = col("record_type") == "revisit"
    content_length = col("http_headers")["content-length"].cast("long")
    return read_warc(spark, path).select(
        headers[PAGE_ID.lower()].cast("long").alias("page_id"),
        when(is_revisit, content_length)
        .otherwise(length("payload"))
        .alias("payload_bytes"),
        "payload_digest",
        "record_type",
        headers[REFERS_TO_PAGE_ID.lower()].cast("long").alias("refers_to"),
    )


BEST_MATCHING_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(64 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 20 = 0
)
SELECT query_id, (row_number() OVER w)::INTEGER AS rank, vec_id, score
FROM scored
WINDOW w AS (PARTITION BY query_id ORDER BY score DESC, vec_id)
QUALIFY rank <= 20
"""


def best_matching_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 matches by inner product for every 20th embedding, excluding itself."""
    vector = quantise(col("embedding"), scale=64).alias("vector")
    vectors = read_dataset(spark, data_dir, "embeddings").select("vec_id", vector)
    return top_inner_products(vectors.filter(col("vec_id") % 20 == 0), vectors, k=20)


def bpe_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, returning digests of the token ids and decoded text."""
    tokenizer = tokenizer_path(BYTE_BPE)
    decoded = decode_documents(
        encode_documents(_read_documents(spark, data_dir), tokenizer), tokenizer
    )
    ids_csv = array_join(col("token_ids").cast("array<string>"), ",")
    return decoded.select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(ids_csv, 256).alias("ids_sha256"),
        sha2("text", 256).alias("decoded_sha256"),
    )


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the article text of every page, with site boilerplate removed."""
    articles = extract_main_text(_read_pages(spark, data_dir))
    n_chars = char_length("text").cast("long").alias("n_chars")
    return articles.select("page_id", "url", "text", n_chars, "n_deleted")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into training sequences of 512 to 8,192 tokens."""
    return pack_documents(_read_documents(spark, data_dir), tokenizer_path(BYTE_BPE))


REPETITION_BASE_MEASURES_SQL = r"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS whole,
        regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS words,
        [l FOR l IN string_split(whole, chr(10)) IF regexp_matches(l, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), windows AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER w || ' ' || lead(word, 2) OVER w AS three
    FROM placed
    WINDOW w AS (PARTITION BY doc_id ORDER BY place)
), repeated AS (
    SELECT doc_id, place FROM windows WHERE three IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY doc_id, three) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT place + step) AS n FROM repeated, range(3) t(step) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words,
    length(regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(n, 0) AS n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM texts LEFT JOIN covered USING (doc_id)
"""


def repetition_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute repetition metrics per document, and flag whether it is suitable for training."""
    metrics = measure_repetition(_read_documents(spark, data_dir))
    n_spans = size("repeated_spans").cast("long")
    return metrics.withColumn("n_repeated_spans", n_spans).drop("repeated_spans")


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "documents", spread=True)


def _read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "pages", spread=True)
