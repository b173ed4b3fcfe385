"""Helpers for catalog DDL statements."""

import re
import uuid

from pyspark.sql import SparkSession

from postlake.sources import filesystem


def sql_literal(value: str | int | None) -> str:
    """Format a value as a SQL literal, escaping quotes, backslashes and variable references."""
    if value is None:
        return "NULL"
    if isinstance(value, int):
        return str(value)
    return "'" + re.sub(r"[\\'$]", lambda match: f"\\u{ord(match[0]):04x}", value) + "'"


def create_scratch_database(spark: SparkSession, scratch_path: str) -> str:
    """Create a uniquely named database in a scratch directory and return its name."""
    database = f"postlake_{uuid.uuid4().hex}"
    location = sql_literal(filesystem.qualify_path(spark, scratch_path))
    spark.sql(f"CREATE DATABASE {database} LOCATION {location}")
    return database
