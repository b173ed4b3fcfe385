"""Write samples of an export as JSON Lines for trial runs.

Each job returns whether it wrote a sample. If the output folder already exists, the job logs a
warning and leaves it untouched.
"""

import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from postlake.functions.json_values import STRICT_JSON
from postlake.operators import sampling
from postlake.operators.raw_lines import is_blank
from postlake.operators.sampling import DEFAULT_SEED, DEFAULT_SIZE
from postlake.scratch import ScratchDirectory
from postlake.session import settings
from postlake.sources import filesystem, json_lines
from postlake.sources.text_files import as_lines

log = logging.getLogger(__name__)

# Spark seeds sampling per partition, and input splits normally depend on the number of available
# cores. These settings make the splits depend only on the files.
_FIXED_PARTITIONING = {
    "spark.sql.files.minPartitionNum": 64,
    "spark.sql.files.maxPartitionBytes": 128 * 2**20,
    "spark.sql.files.openCostInBytes": 4 * 2**20,
}


def write_random_sample(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    size: int = DEFAULT_SIZE,
    seed: int = DEFAULT_SEED,
) -> bool:
    """Write a Bernoulli sample of about ``size`` records, reproducible for given files and seed.

    Lines are counted and sampled as text, and only the sampled lines are parsed. The schema is
    inferred, so any JSON Lines input works and no fields are dropped.
    """

    def build_sample(scratch: ScratchDirectory) -> DataFrame:
        lines = as_lines(spark.read.text(input_path, lineSep=json_lines.LINE_END))
        sample_path = f"{scratch.path}/drawn"
        with settings(spark, _FIXED_PARTITIONING):
            sample = sampling.sample_rows(lines.filter(~is_blank()), size, seed)
            sample.hint("rebalance").write.text(sample_path)
        records = spark.read.options(lineSep=json_lines.LINE_END, **STRICT_JSON).json(
            sample_path
        )
        # If no line has any fields, the inferred schema is empty and cannot be written.
        return records if records.columns else json_lines.read_posts(spark, sample_path)

    with ScratchDirectory(spark, "sample") as scratch:
        return _write_if_absent(spark, output_path, partial(build_sample, scratch))


def write_key_sample(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    size: int = DEFAULT_SIZE,
    seed: int = DEFAULT_SEED,
) -> bool:
    """Write about ``size`` posts sampled by key, independent of row order and file layout."""
    return _write_if_absent(
        spark,
        output_path,
        lambda: sampling.sample_by_key(
            json_lines.read_posts(spark, input_path), size, seed
        ),
    )


def write_blog_sample(
    posts: DataFrame,
    output_path: str,
    size: int = DEFAULT_SIZE,
    seed: int = DEFAULT_SEED,
) -> bool:
    """Write all posts of about ``size`` sampled blogs, so that per-blog metrics stay valid."""
    return _write_if_absent(
        posts.sparkSession,
        output_path,
        lambda: sampling.sample_blogs(posts, size, seed),
    )


def _write_if_absent(
    spark: SparkSession, path: str, build_sample: Callable[[], DataFrame]
) -> bool:
    if filesystem.exists(spark, f"{path}/_temporary"):
        raise FileExistsError(f"{path} holds a sample that was never finished.")
    if filesystem.exists(spark, path):
        log.warning("%s exists and is left as it is; no sample was drawn.", path)
        return False
    # Each scan task outputs only a few rows, so rebalance to avoid writing many small files.
    json_lines.write_export(build_sample().hint("rebalance"), path, compression="none")
    return True
