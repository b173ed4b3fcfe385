"""Main text extraction from web pages by site-level boilerplate removal.

The first pass hashes every block-level subtree of every page, and Spark counts pages per host and
hash. The second pass removes recurring subtrees. Boilerplate that frequency cannot detect, such as
reader comments or the menu of a single-page host, is then identified from its markup.

Pages are parsed twice rather than stored, and only hashes are shuffled. Counts use map-side
aggregation, so the input may be arbitrarily skewed by host.
"""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    arrow_udf,
    col,
    collect_list,
    count,
    explode,
    greatest,
    isnotnull,
    isnull,
    lit,
    size,
    when,
)

from postlake.llm.addresses import extract_host
from postlake.llm.arrays import split_text_batches
from postlake.llm.article import SiteTemplate, article_text
from postlake.llm.html_tree import parse, text_hash
from postlake.llm.workers import Batches, map_batches, prepare_workers, sanitise_text
from postlake.operators.joins import broadcast_if_small, join_lookup
from postlake.scratch import ScratchDirectory


@dataclass(frozen=True)
class RecurrenceThreshold:
    """The minimum number and fraction of a host's pages that must contain a subtree."""

    pages: int
    share: float


# A subtree is boilerplate if it appears on many pages; prose only if it appears on nearly all.
MANY_PAGES = RecurrenceThreshold(pages=3, share=0.05)
NEARLY_ALL_PAGES = RecurrenceThreshold(pages=6, share=0.75)


def find_site_templates(
    pages: DataFrame,
    recurring_threshold: RecurrenceThreshold = MANY_PAGES,
    pervasive_threshold: RecurrenceThreshold = NEARLY_ALL_PAGES,
) -> DataFrame:
    """Find recurring subtrees in ``(url, html)`` rows, returning ``(host, recurring, pervasive)``.

    Pages are deduplicated by article, so a duplicated article is not mistaken for boilerplate. The
    number of hashes per host is at most its average number of subtrees per page, divided by
    ``recurring_threshold.share``.
    """
    host_pages = _with_host(pages).filter(isnotnull("host")).select("host", "html")
    hashed = map_batches(
        host_pages, _hash_subtrees, "host string, article long, subtrees array<long>"
    )
    deduped = hashed.groupBy("host", "article").agg(F.min("subtrees").alias("subtrees"))
    # Append a null subtree to every page, so that its count is the host's total page count.
    counts = ScratchDirectory(pages.sparkSession, "subtrees").settle(
        deduped.select(
            "host", explode(array_append("subtrees", lit(None).cast("long")))
        )
        .groupBy("host", col("col").alias("subtree"))
        .agg(count("*").alias("pages"))
        .filter(col("pages") >= recurring_threshold.pages)
    )
    hosts = counts.filter(isnull("subtree")).select(
        "host", col("pages").alias("host_pages")
    )

    def meets_threshold(threshold: RecurrenceThreshold) -> Column:
        return col("pages") >= greatest(
            lit(threshold.pages), threshold.share * col("host_pages")
        )

    return (
        join_lookup(counts.filter(isnotnull("subtree")), hosts, ["host"])
        .filter(meets_threshold(recurring_threshold))
        .groupBy("host")
        .agg(
            collect_list("subtree").alias("recurring"),
            collect_list(
                when(meets_threshold(pervasive_threshold), col("subtree"))
            ).alias("pervasive"),
        )
    )


def extract_main_text(
    pages: DataFrame,
    recurring_threshold: RecurrenceThreshold = MANY_PAGES,
    pervasive_threshold: RecurrenceThreshold = NEARLY_ALL_PAGES,
) -> DataFrame:
    """Extract articles from ``(page_id, url, html)`` rows as ``(page_id, url, text, n_deleted)``.

    The text is the article's blocks in page order, with character references decoded and whitespace
    collapsed to single spaces. ``n_deleted`` counts the subtrees removed as site template.

    Null or empty html and template-only pages yield empty text. Pages are parsed in full regardless
    of length, nesting depth or malformed markup. If the url is null or has no host, extraction uses
    markup alone. Duplicate rows and null ids are preserved.
    """
    templates, n_hashes = ScratchDirectory(
        pages.sparkSession, "templates"
    ).settle_measured(
        find_site_templates(pages, recurring_threshold, pervasive_threshold),
        F.sum(size("recurring")),
    )
    joined = join_lookup(
        _with_host(pages, col("page_id").cast("long")),
        broadcast_if_small(templates, n_hashes or 0),
        ["host"],
        "left",
    )
    return map_batches(
        joined,
        _extract_articles,
        "page_id long, url string, text string, n_deleted long",
    )


def extract_article_from_markup(spark: SparkSession, html_column: str) -> Column:
    """Extract article text from ``html_column`` using markup alone, without site templates."""
    prepare_workers(spark)

    @arrow_udf("string")
    def extract_article(pages: pa.Array) -> pa.Array:
        return pa.array(
            (article_text(parse(page.as_py()))[0] for page in pages), pa.string()
        )

    return extract_article(sanitise_text(html_column))


def _with_host(pages: DataFrame, *extra_columns: Column) -> DataFrame:
    url = col("url").cast("string")
    return pages.select(
        *extra_columns,
        url,
        extract_host(url).alias("host"),
        sanitise_text("html").alias("html")
    )


def _hash_subtrees(batches: Batches) -> Batches:
    for batch in split_text_batches(batches, "html"):
        articles, subtrees = [], []
        for elements in map(parse, batch["html"].to_pylist()):
            articles.append(text_hash(article_text(elements)[0]))
            subtrees.append(
                sorted({element.digest for element in elements if element.chars})
            )
        subtrees = pa.array(subtrees, pa.list_(pa.int64()))
        yield pa.record_batch(
            {"host": batch["host"], "article": articles, "subtrees": subtrees}
        )


def _extract_articles(batches: Batches) -> Batches:
    for batch in split_text_batches(batches, "html"):
        templates: dict[str | None, SiteTemplate] = {}
        articles = []
        hosts = batch["host"].to_pylist()
        htmls = batch["html"].to_pylist()
        for row, (host, html) in enumerate(zip(hosts, htmls)):
            if host not in templates:
                hashes = (
                    batch[name][row].as_py() or ()
                    for name in ("recurring", "pervasive")
                )
                templates[host] = SiteTemplate(*map(frozenset, hashes))
            articles.append(article_text(parse(html), templates[host]))
        texts, n_deleted = map(pa.array, zip(*articles))
        yield pa.record_batch(
            [batch["page_id"], batch["url"], texts, n_deleted],
            ["page_id", "url", "text", "n_deleted"],
        )
