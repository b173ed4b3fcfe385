"""Parse export strings into typed values. Invalid input becomes null instead of raising an error.

Timestamps are timezone-naive GMT values, so nothing here depends on the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    array_size,
    coalesce,
    expr,
    hour,
    lit,
    make_dt_interval,
    nullif,
    split,
    try_divide,
    when,
)

# Delimiter for user id lists in the flat table.
ID_SEPARATOR = ","

# Casts are lenient about format, so these patterns validate the input: a timestamp formatted
# exactly as yyyy-MM-dd HH:mm:ss (year 0 is invalid), and an optionally signed, space-padded integer.
_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"
_INTEGER_PATTERN = r"\A *[+-]?\d+ *\z"


def clock_time(text: Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss``. Other formats and invalid dates return null."""
    return when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def whole_number(text: Column) -> Column:
    """Parse a 32-bit integer, such as ``' 7'``, ``'012'`` or ``'-1'``, but not ``'1,204'``."""
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast("int"))


def language(code: Column) -> Column:
    """Convert an empty language code to null, matching how partition values are handled."""
    return nullif(code, lit(""))


def epoch_seconds(time: Column) -> Column:
    """Convert a timezone-naive timestamp to seconds since the Unix epoch."""
    return (time - expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")).cast("long")


def hour_start(time: Column) -> Column:
    """Truncate a timestamp to the hour. ``date_trunc`` would apply the session time zone."""
    return time.cast("date").cast("timestamp_ntz") + make_dt_interval(hours=hour(time))


def list_length(ids: Column) -> Column:
    """Return the array size including null elements, or 0 for a null array."""
    return coalesce(array_size(ids), lit(0)).cast("long")


def ids_or_empty(ids: Column) -> Column:
    """Replace a null id array with an empty array."""
    return coalesce(ids, array().cast("array<bigint>"))


def join_ids(ids: Column) -> Column:
    """Join the non-null ids of an array into a delimited string. A null array returns null."""
    return array_join(ids.cast("array<string>"), ID_SEPARATOR)


def split_ids(text: Column) -> Column:
    """Invert ``join_ids``. An empty string returns an empty array, and null returns null."""
    return array_remove(split(text, ID_SEPARATOR), "").cast("array<bigint>")


def percentage(count: Column, total: Column) -> Column:
    """Return ``count`` as a percentage of ``total``, rounded half up to two decimal places.

    Both are integer counts. Uses decimal division because floating-point error could cause an
    exact half to round down.
    """
    unrounded = try_divide(
        count.cast("decimal(17,0)") * 100, total.cast("decimal(17,0)")
    )
    return F.round(unrounded, 2)
