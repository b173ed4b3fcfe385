"""The main job: load a JSON-lines export into the table and write a Markdown report."""

import time
from collections.abc import Mapping, Sequence
from textwrap import dedent

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from postlake.operators import report
from postlake.operators.cleaning import to_export_schema
from postlake.operators.sampling import DEFAULT_SEED, DEFAULT_SIZE
from postlake.plans.loading import load_posts, open_export
from postlake.plans.sampling import write_key_sample
from postlake.plans.table_queries import SAMPLE_QUERIES, run_sample_queries
from postlake.sources import filesystem
from postlake.sources.datasets import materialise_small_result
from postlake.sources.post_table import PostTable

_HEADINGS = {
    "posts_per_blog": "Posts per blog",
    "yearly_mean": "Mean posts per active blog, last ten years",
    "likes": "Likes from people who do not write",
}
_LIKES_NOTE = (
    "The table keeps only the likes that have a user id, and the percentage is of those. A report "
    "on an export also counts the others, as likes from non-authors, and may give a higher one."
)


def analyse_export(
    spark: SparkSession,
    input_path: str,
    report_path: str,
    table: PostTable | None = None,
) -> DataFrame:
    """Validate an export, load it into the table, and write a report.

    Returns the report's metrics as ``(section, label, value)``. Blog sizes, yearly means and likes
    come from the export; the last three sections are the sample queries, run against the table.
    Duplicate post keys raise ``DuplicateKeysError`` before the table or report is written.
    """
    table = table or PostTable(spark)
    with open_export(spark, input_path) as export:
        start_time = time.monotonic()
        load_posts(export.posts, table, export.outline)
        load_end_time = time.monotonic()
        with table.scanning():
            query_results = materialise_small_result(run_sample_queries(table))
        query_end_time = time.monotonic()
        metrics = materialise_small_result(
            report.compute_summary_metrics(export.outline)
        )

    table_section = [
        *_render_sql_block(table.ddl),
        f"- Input lines that held no post: {export.unreadable_lines}",
        f"- Posts in which a value of the wrong type became null: {export.mistyped_lines}",
        f"- Checking keys and loading: {load_end_time - start_time:.1f} s",
        f"- Answering the sample queries: {query_end_time - load_end_time:.1f} s",
    ]
    appendix = {"Stored table": table_section} | {
        f"Sample query `{name}`": _render_query_section(name, query_results, table)
        for name in SAMPLE_QUERIES
    }
    write_report(
        report.render_summary_lines(metrics), input_path, report_path, appendix
    )
    return metrics.select("section", "label", "value").unionByName(
        _to_metric_rows(query_results)
    )


def analyse_sample(
    spark: SparkSession,
    input_path: str,
    sample_path: str,
    report_path: str,
    table: PostTable | None = None,
    size: int = DEFAULT_SIZE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Run ``analyse_export`` on a sample of about ``size`` posts.

    The sample is drawn only if ``sample_path`` does not exist, so later runs skip the full export.
    If ``table`` is omitted, the posts are loaded into a temporary table.
    """
    is_new = write_key_sample(spark, input_path, sample_path, size, seed)
    if not is_new and not spark.read.text(sample_path).inputFiles():
        raise FileExistsError(f"{sample_path} exists but holds no sample.")
    return analyse_export(
        spark, sample_path, report_path, table or PostTable.temporary(spark)
    )


def report_on_table(table: PostTable, report_path: str) -> DataFrame:
    """Write a summary of the table's current state, and return ``(section, label, value)``.

    Likes without a user ID are not stored, so they are not counted. The report notes this.
    """
    with table.open().scanning():
        metrics = materialise_small_result(
            report.compute_summary_metrics(to_export_schema(table.read()))
        )
    write_report(
        report.render_summary_lines(metrics),
        table.name,
        report_path,
        {"Note": [_LIKES_NOTE]},
    )
    return metrics.select("section", "label", "value")


def write_report(
    summary_lines: DataFrame,
    input_path: str,
    report_path: str,
    appendix: Mapping[str, Sequence[str]] | None = None,
) -> None:
    """Write ``render_summary_lines`` output by section, followed by the ``appendix`` sections."""
    sections = {}
    for row in sorted(summary_lines.collect()):
        sections.setdefault(_HEADINGS[row.section], []).append(row.line)
    report_lines = ["# Blog post analysis", "", f"Input: `{input_path}`"]
    for heading, body in {**sections, **(appendix or {})}.items():
        report_lines += ["", f"## {heading}", "", *body]
    filesystem.write_text(
        summary_lines.sparkSession, report_path, "\n".join(report_lines) + "\n"
    )


def _render_query_section(
    name: str, query_results: DataFrame, table: PostTable
) -> list[str]:
    """Render a sample query and its result, which has at most one row per language partition."""
    statement = (
        dedent(SAMPLE_QUERIES[name]).strip().replace("IDENTIFIER(:table)", table.name)
    )
    value = report.format_decimal(col("value"), min_decimals=0)
    result = query_results.filter(col("query_name") == name).withColumn("value", value)
    header, separator, *body = report.render_markdown_table(result, limit=None)
    return [*_render_sql_block(statement), header, separator, *sorted(body)]


def _to_metric_rows(query_results: DataFrame) -> DataFrame:
    name = col("query_name")
    is_comments = name == "comments_en_2012_01"
    is_ratio = name == "likes_per_comment"
    section = when(is_comments, "comments").when(is_ratio, "ratio").otherwise(name)
    label = when(is_comments, "en_2012_01").when(is_ratio, name).otherwise(col("lang"))
    return query_results.select(section.alias("section"), label.alias("label"), "value")


def _render_sql_block(sql: str) -> list[str]:
    return ["```sql", sql, "```", ""]
