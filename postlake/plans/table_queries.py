"""Ad-hoc SQL on the stored table."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from postlake.sources.post_table import PostTable

# Typical queries that the table layout is optimized for. Filtering on the year as well as the
# date enables partition pruning.
SAMPLE_QUERIES = {
    "posts_2010": """
        SELECT lang, count(*) AS value
        FROM IDENTIFIER(:table)
        WHERE year = 2010
        GROUP BY lang
    """,
    "comments_en_2012_01": """
        SELECT 'en' AS lang, sum(comment_count) AS value
        FROM IDENTIFIER(:table)
        WHERE lang = 'en' AND year = 2012 AND date_gmt < DATE '2012-02-01'
    """,
    "likes_per_comment": """
        SELECT string(NULL) AS lang, try_divide(sum(like_count), sum(comment_count)) AS value
        FROM IDENTIFIER(:table)
    """,
}


def run_statement(table: PostTable, statement: str) -> DataFrame:
    """Plan a SQL query in the table's database, so the unqualified table name resolves.

    A filter on ``date_gmt`` alone still opens the files of all years, though their statistics let
    Spark skip the data. Adding a filter on ``year`` prunes those partitions entirely.
    """
    catalog = table.open().spark.catalog
    previous_database = catalog.currentDatabase()
    catalog.setCurrentDatabase(table.database)
    try:
        return table.spark.sql(statement)
    finally:
        catalog.setCurrentDatabase(previous_database)


def run_named_queries(
    table: PostTable, queries: Mapping[str, str]
) -> dict[str, DataFrame]:
    """Plan each SQL query, binding ``IDENTIFIER(:table)`` to the table name."""
    return {
        name: table.spark.sql(query, {"table": table.name})
        for name, query in queries.items()
    }


def run_sample_queries(table: PostTable) -> DataFrame:
    """Return the union of all ``SAMPLE_QUERIES`` results as ``(query_name, lang, value)``."""
    results = (
        df.select(lit(name).alias("query_name"), "lang", col("value").cast("double"))
        for name, df in run_named_queries(table, SAMPLE_QUERIES).items()
    )
    return reduce(DataFrame.unionByName, results)
