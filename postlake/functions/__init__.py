"""Column expressions. All use Spark built-ins, so there is no Python UDF overhead."""
