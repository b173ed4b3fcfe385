"""Compute summary metrics as a single table and render them as Markdown."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array_position,
    call_function,
    coalesce,
    col,
    concat_ws,
    format_string,
    lit,
    regexp_replace,
    row_number,
    translate,
    when,
)

from postlake.functions.values import percentage
from postlake.operators import blogs, likes
from postlake.sources.datasets import create_literal_df

# Summary report text: the headers of its two tables and the closing sentence template.
TABLE_HEADERS = {
    "posts_per_blog": ("summary", "Posts Per Blog"),
    "yearly_mean": ("year", "mean_posts_per_blog_per_year"),
}
LIKES_SENTENCE = "Percentage of likes from non-authors: %s%%"

SECTIONS = (*TABLE_HEADERS, "likes")


def compute_summary_metrics(posts: DataFrame) -> DataFrame:
    """Compute blog size statistics, the ten latest yearly means and the non-author share of likes.

    Each metric is a row ``(section, place, label, value, text)``, where ``text`` is the value
    formatted for the report. Size statistics and yearly means share the same counts per blog and
    year, so Spark computes those only once.
    """
    value, label = col("value"), col("label")
    size_stats = (
        blogs.describe_rows_per_id(
            blogs.blog_year_counts(posts), "blog_id", weight="posts"
        )
        .withColumnRenamed("summary", "label")
        .withColumn(
            "text",
            when(label.isin("mean", "stddev"), format_decimal(value)).otherwise(
                format_count(value)
            ),
        )
    )
    yearly_means = (
        blogs.latest_yearly_means(posts)
        .select(
            "place",
            col("year").cast("string").alias("label"),
            col("mean_posts_per_blog_per_year").alias("value"),
        )
        .withColumn("text", format_decimal(value))
    )
    like_share = likes.compute_non_author_share(posts).select(
        lit(1).alias("place"),
        lit("non_author_pct").alias("label"),
        (col("ratio") * 100).alias("value"),
        percentage(col("non_author_likes"), col("likes")).cast("string").alias("text"),
    )
    sections = (
        metrics.select(lit(section).alias("section"), "*")
        for section, metrics in zip(
            SECTIONS, (size_stats, yearly_means, like_share), strict=True
        )
    )
    return reduce(DataFrame.unionByName, sections)


def render_summary_lines(metrics: DataFrame) -> DataFrame:
    """Render ``compute_summary_metrics`` output as Markdown.

    Returns at most 20 rows of ``(line_no, section, first_cell, line)``.
    """
    section = col("section")
    text = coalesce("text", lit(""))
    is_table_row = section.isin(*TABLE_HEADERS)
    body = metrics.filter(section.isin(*SECTIONS)).select(
        "section",
        "place",
        when(is_table_row, coalesce("label", lit(""))).alias("first_cell"),
        when(is_table_row, render_markdown_row(["label", "text"]))
        .otherwise(format_string(LIKES_SENTENCE, text))
        .alias("line"),
    )
    header_rows = [
        (name, position, cells[0], f"|{'|'.join(cells)}|")
        for name, header in TABLE_HEADERS.items()
        for position, cells in ((-1, header), (0, ["---"] * len(header)))
    ]
    window = Window.orderBy(array_position(lit(list(SECTIONS)), section), "place")
    return (
        create_literal_df(metrics.sparkSession, header_rows, body.schema)
        .unionByName(body)
        .select(
            row_number().over(window).alias("line_no"), "section", "first_cell", "line"
        )
    )


def render_markdown_table(df: DataFrame, limit: int | None = 10) -> list[str]:
    """Render the column names and first ``limit`` rows of a DataFrame as a Markdown table.

    Rows are collected to the driver, so use ``limit=None`` only for results known to be small.
    """
    limited_df = df if limit is None else df.limit(limit)
    body = limited_df.select(render_markdown_row(df.columns)).collect()
    header_rows = [df.columns, ["---"] * len(df.columns)]
    return [f"|{'|'.join(cells)}|" for cells in header_rows] + [
        line for (line,) in body
    ]


def render_markdown_row(columns: Sequence[str]) -> Column:
    """Render columns as a Markdown table row.

    Nulls become empty cells, line breaks become spaces, and pipes and backslashes are escaped.
    """
    texts = (coalesce(col(f"`{name}`").cast("string"), lit("")) for name in columns)
    cells = (
        regexp_replace(translate(text, "\r\n", "  "), r"[\\|]", r"\\$0")
        for text in texts
    )
    return concat_ws("|", lit(""), *cells, lit(""))


def format_decimal(value: Column, min_decimals: int = 1) -> Column:
    """Format a number without scientific notation, such as ``2.0`` or ``10.4166``."""
    pattern = "0." + ("0" * min_decimals).ljust(18, "#")
    return call_function("format_number", value, lit(pattern))


def format_count(value: Column) -> Column:
    """Format a count as an integer string."""
    return value.cast("long").cast("string")
