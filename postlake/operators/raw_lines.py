"""Parse and profile raw, possibly malformed export lines. ``lines`` must have a ``line`` column."""

from functools import cache, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode_outer,
    inline,
    inline_outer,
    lit,
    lower,
    map_entries,
    map_keys,
    regexp_count,
    regexp_extract,
    repeat,
    replace,
    schema_of_variant,
    size,
    sort_array,
    struct,
    transform,
    try_parse_json,
    upper,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType, VariantType

from postlake.functions import json_values
from postlake.schema import EXPORTED_POST_SCHEMA


def is_blank() -> Column:
    """True if the line is empty or contains only whitespace."""
    line = col("line")
    return ~(
        line.startswith("{") | line.rlike(rf"(?U)[^\s{json_values.BYTE_ORDER_MARK}]")
    )


def has_key() -> Column:
    """True if both post key columns of a parsed line are non-null."""
    return col("blog_id").isNotNull() & col("post_id").isNotNull()


def parse_posts(
    lines: DataFrame, schema: StructType = EXPORTED_POST_SCHEMA
) -> DataFrame:
    """Parse lines, adding the ``schema`` columns (strings, integers or id arrays) and ``fault``.

    ``fault`` is 'blank' for a blank line, 'malformed' for anything but a single JSON object,
    'mistyped' if a value does not match its integer or array type, and null otherwise. A mistyped
    value becomes null without affecting other columns. An unquoted number in a string column is
    preserved verbatim. Unknown fields are ignored, and duplicate fields use the last occurrence.
    """
    strict_parse, validated = _build_parse_columns(schema)
    parsed = lines.withColumn("post", explode_outer(strict_parse))
    return parsed.select(*lines.columns, inline_outer(validated))


def count_field_kinds(lines: DataFrame) -> DataFrame:
    """Count lines by ``file_name``, field and JSON type.

    ``first_line_id`` identifies an example line. Use this to find files whose values would be
    parsed as null under the declared schema.
    """
    return (
        _explode_top_level_fields(lines)
        .groupBy("file_name", "field", "kind")
        .agg(count("*").alias("n_lines"), F.min("line_id").alias("first_line_id"))
    )


def infer_field_types(lines: DataFrame) -> DataFrame:
    """Infer a common type for each top-level field, falling back to 'string'.

    ``filled`` is the field's non-null count. Unlike Spark's schema inference, this skips lines that
    are not a single object, treats field names as case-sensitive, and infers ``""`` as a string.

    Each value is reduced to its array nesting depth and leaf type. A field gets a type other than
    'string' when its values are compatible in both.
    """
    leaf = col("leaf")
    depth = col("depth")
    leaf_types = col("leaves")
    type_counts = (
        _explode_top_level_fields(lines)
        .groupBy("field", _infer_value_type().alias("shape"))
        .agg(count("value").alias("filled"))
    )
    field_stats = (
        _add_nesting_columns(type_counts)
        .groupBy("field")
        .agg(
            F.sum("filled").alias("filled"),
            array_join(sort_array(collect_set(leaf)), " ").alias("leaves"),
            coalesce(F.min(when(leaf.isNotNull(), depth)), F.max(depth)).alias("depth"),
            F.max(depth).alias("deepest"),
        )
    )
    base_type = (
        when(depth < col("deepest"), "string")
        .when(leaf_types.isin("bigint", "double", "boolean", "struct"), leaf_types)
        .when(leaf_types == "bigint double", "double")
        .otherwise("string")
    )
    data_type = concat(repeat(lit("array<"), depth), base_type, repeat(lit(">"), depth))
    return field_stats.select("field", data_type.alias("data_type"), "filled")


@cache
def _build_parse_columns(schema: StructType) -> tuple[Column, Column]:
    """Build expressions to parse a conforming line into ``post`` and derive its columns and fault.

    A line is reparsed only if it does not conform or its numbers may have been altered. The second
    pass reads integers and id arrays as variants, which preserve the original JSON type.
    """
    line, post = col("line"), col("post")
    string_cols = [field.name for field in schema if field.dataType == StringType()]
    int_cols = [name for name in schema.names if name not in string_cols]
    variant_schema = StructType(
        [
            StructField(n, StringType() if n in string_cols else VariantType())
            for n in schema.names
        ]
    )

    def validate(record: Column) -> Column:
        values = {name: record[name] for name in schema.names} | {
            name: json_values.integer_value(record[name], schema[name].dataType)
            for name in int_cols
        }
        errors = (
            json_values.is_present(record[name]) & values[name].isNull()
            for name in int_cols
        )
        parse_fault = when(is_blank(), "blank").otherwise("malformed")
        is_mistyped = reduce(or_, errors, lit(False))
        values["fault"] = when(record.isNull(), parse_fault).when(
            is_mistyped, "mistyped"
        )
        return struct(*(value.alias(name) for name, value in values.items()))

    fallback_parse = json_values.parse_object(
        json_values.quote_numbers(line, string_cols), variant_schema
    )
    maybe_altered = json_values.may_have_altered_numbers(
        line, [post[name] for name in string_cols]
    )
    valid_post = array(post.withField("fault", lit(None).cast("string")))
    reparsed = when(post.isNull() | maybe_altered, transform(fallback_parse, validate))
    return json_values.parse_conforming_object(line, schema), reparsed.otherwise(
        valid_post
    )


def _explode_top_level_fields(lines: DataFrame) -> DataFrame:
    """Explode each object into one row per field with ``field``, ``kind`` and the raw ``value``."""
    entries = map_entries("fields")
    keys = map_keys("fields")

    def is_last_occurrence(entry: Column, index: Column) -> Column:
        return ~array_contains(F.slice(keys, index + 2, size(keys)), entry["key"])

    has_unique_keys = size(array_distinct(keys)) == size(keys)
    deduplicated = when(has_unique_keys, entries).otherwise(
        F.filter(entries, is_last_occurrence)
    )
    return (
        lines.withColumn(
            "fields", explode_outer(json_values.parse_raw_fields(col("line")))
        )
        .select(*lines.columns, inline(deduplicated))
        .withColumns(
            {
                "field": json_values.field_name(col("key")),
                "kind": json_values.json_type(col("value")),
            }
        )
    )


def _infer_value_type() -> Column:
    """Infer the type of a field's value, such as 'ARRAY<BIGINT>'. Only arrays need parsing."""
    kind, value = col("kind"), col("value")
    # Variants reject objects with duplicate keys, the only valid JSON they cannot represent.
    array_prefix = replace(regexp_extract(value, r"\A\[*", 0), lit("["), lit("ARRAY<"))
    array_type = coalesce(
        schema_of_variant(try_parse_json(value)), concat(array_prefix, lit("OBJECT"))
    )
    return (
        when(kind == "null", "VOID")
        .when(
            kind == "number", when(value.rlike("[.eE]"), "DOUBLE").otherwise("BIGINT")
        )
        .when(kind == "list", array_type)
        .otherwise(upper(kind))
    )


def _add_nesting_columns(df: DataFrame) -> DataFrame:
    """Add ``depth`` and ``leaf``: 2 and 'bigint' for ``[[1], []]``, 1 and null for ``[null]``."""
    shape = col("shape")
    prefix, base_type = (
        regexp_extract(shape, r"\A((?:ARRAY<)*)([A-Z]+)", idx) for idx in (1, 2)
    )
    leaf = (
        when(base_type.isin("BIGINT", "BOOLEAN"), lower(base_type))
        .when(base_type.isin("DECIMAL", "DOUBLE"), "double")
        .when(base_type == "OBJECT", "struct")
        .when(base_type != "VOID", "string")
    )
    return df.withColumns({"depth": regexp_count(prefix, lit("<")), "leaf": leaf})
