"""Tests that jobs return the same results when all executor state is lost mid-run."""

import pytest

from postlake.queries import named_queries
from postlake.scratch import ScratchDirectory
from tests.support import assert_same_rows


def simulate_executor_loss(spark):
    """Drop all shuffle outputs and cached blocks, as Spark does when an executor is lost."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in list(spark.sparkContext._jsc.getPersistentRDDs().keys()):
        spark_env.blockManager().master().removeRdd(rdd_id, True)


@pytest.mark.parametrize(
    "name",
    ["user_influence_rank", "blog_networks", "post_table_upsert", "blog_keywords"],
)
def test_job_recovers_from_executor_loss_after_each_materialization(
    spark, awkward_dir, monkeypatch, name
):
    query = named_queries()[name]
    original_settle = ScratchDirectory.settle
    expected = query(spark, awkward_dir).collect()

    def materialize_with_executor_loss(scratch, df):
        materialized_df = original_settle(scratch, df)
        simulate_executor_loss(spark)
        return materialized_df

    monkeypatch.setattr(ScratchDirectory, "settle", materialize_with_executor_loss)
    result_df = query(spark, awkward_dir)
    for _ in range(2):
        assert_same_rows(result_df.collect(), expected)
        simulate_executor_loss(spark)
