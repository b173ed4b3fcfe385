"""Summary metrics for an export, as a DataFrame and as a Markdown report."""

from pyspark.sql import DataFrame, SparkSession

from postlake.operators import report
from postlake.plans.analysis import write_report
from postlake.queries import blogs, likes
from postlake.scratch import ScratchDirectory
from postlake.sources.datasets import read_dataset


def post_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return posts-per-blog statistics, recent yearly means and the non-author share of likes."""
    return report.compute_summary_metrics(read_dataset(spark, data_dir, "posts")).drop(
        "text"
    )


POST_REPORT_SQL = f"""
SELECT 'posts_per_blog' AS section, place, summary AS "label", "value"
FROM ({blogs.ROWS_PER_ID_DESCRIBE_SQL}) WHERE id_column = 'blog_id'
UNION ALL
SELECT 'yearly_mean', place, "year"::VARCHAR, mean_posts_per_blog_per_year
FROM ({blogs.MEAN_POSTS_LAST_10_YEARS_SQL})
UNION ALL
SELECT 'likes', 1, 'non_author_pct', 100 * ratio FROM ({likes.NON_AUTHOR_LIKE_RATIO_SQL})
"""


def post_analysis_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the summary as a Markdown file in a scratch directory and return its lines."""
    scratch = ScratchDirectory(spark, "report")
    metrics = report.compute_summary_metrics(read_dataset(spark, data_dir, "posts"))
    lines = scratch.settle(report.render_summary_lines(metrics))
    write_report(lines, f"{data_dir}/posts.parquet", f"{scratch.path}/report.md")
    return lines.orderBy("line_no")
