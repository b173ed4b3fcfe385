"""Reproducible samples of the export."""

from pyspark.sql import DataFrame, SparkSession

from postlake.operators import sampling
from postlake.plans.sampling import write_blog_sample
from postlake.queries import sql
from postlake.scratch import ScratchDirectory
from postlake.sources.datasets import dataset_path, read_dataset
from postlake.sources.json_lines import read_posts

_OUTPUT_COLUMNS = (
    "blog_id",
    "post_id",
    "lang",
    "date_gmt",
    "title",
    "author_id",
    "like_count",
)

KEY_SAMPLE = f"""(
    FROM posts WHERE {sql.draw("blog_id", "post_id")} < (SELECT 100 / count(*) FROM posts)
)"""


def sample_bernoulli(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a Bernoulli sample of about 100 rows."""
    return sampling.sample_dataset_rows(spark, dataset_path(data_dir, "posts")).select(
        *_OUTPUT_COLUMNS
    )


def sample_posts_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample about 100 posts by key hash, independent of row order and partitioning."""
    return sampling.sample_by_key(read_dataset(spark, data_dir, "posts")).select(
        *_OUTPUT_COLUMNS
    )


SAMPLE_POSTS_BY_KEY_SQL = f"SELECT {', '.join(_OUTPUT_COLUMNS)} FROM {KEY_SAMPLE}"


def sample_posts_per_lang(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a stratified sample of up to 100 posts per language, weighted by stratum size."""
    return sampling.sample_per_language(read_dataset(spark, data_dir, "posts"))


SAMPLE_POSTS_PER_LANG_SQL = f"""
SELECT lang, (row_number() OVER (peers ORDER BY lot, blog_id, post_id))::INTEGER AS place,
       blog_id, post_id, count(*) OVER peers / least(count(*) OVER peers, 100) AS weight
FROM (SELECT DISTINCT lang, blog_id, post_id, {sql.draw("blog_id", "post_id")} AS lot
      FROM {sql.typed()})
WINDOW peers AS (PARTITION BY lang)
QUALIFY place <= 100
"""


def sample_whole_blogs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all posts from about 100 sampled blogs as JSON Lines and read them back."""
    path = f"{ScratchDirectory(spark, 'blog-sample').path}/sample"
    write_blog_sample(read_dataset(spark, data_dir, "posts"), path)
    return read_posts(spark, path).select(*_OUTPUT_COLUMNS)


SAMPLE_WHOLE_BLOGS_SQL = f"""
SELECT {", ".join(_OUTPUT_COLUMNS)} FROM posts
WHERE {sql.draw("blog_id")} < (SELECT 100 / count(DISTINCT blog_id) FROM posts)
"""
