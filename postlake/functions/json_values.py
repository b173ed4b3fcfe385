"""Strict parsing of individual JSON lines."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    from_json,
    get,
    is_variant_null,
    lit,
    ltrim,
    octet_length,
    regexp_replace,
    replace,
    schema_of_variant,
    size,
    substr,
    substring,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, DataType, MapType, StringType, StructType

# Spark accepts single quotes and NaN by default; neither is valid JSON.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
BYTE_ORDER_MARK = "\ufeff"

_LONGEST_DOUBLE = len("-1.2345678901234567E-308")


def parse_object(line: Column, schema: StructType | MapType) -> Column:
    """Parse a line into a one-element array: its object, or null if not exactly one JSON value.

    ``from_json`` stops after the first value and ignores trailing content, such as a second
    concatenated record. To detect this, the line is parsed as the first of two array elements.
    Passing the result to ``explode_outer`` also stops Spark from re-parsing in downstream filters.

    A byte-order mark is skipped on any line, since concatenating files can leave one mid-file.
    """
    parsed = from_json(_wrap_in_json_array(line), ArrayType(schema), STRICT_JSON)
    return transform(array(parsed), _unwrap_single_value)


def parse_conforming_object(line: Column, schema: StructType) -> Column:
    """Like ``parse_object``, but the element is also null if any value violates the schema."""
    wrapper_schema = (
        StructType().add("values", ArrayType(schema)).add("unfit", StringType())
    )
    wrapped = concat(lit('{"values":'), _wrap_in_json_array(line), lit("}"))
    parsed = from_json(
        wrapped, wrapper_schema, STRICT_JSON | {"columnNameOfCorruptRecord": "unfit"}
    )
    return transform(
        array(parsed),
        lambda row: when(row["unfit"].isNull(), _unwrap_single_value(row["values"])),
    )


def may_have_altered_numbers(line: Column, string_values: Sequence[Column]) -> Column:
    """Check whether any of a line's ``string_values`` may be a reformatted unquoted number.

    Spark round-trips such numbers through a double: ``1.50`` becomes ``1.5`` and ``-0`` becomes
    ``0``.
    """
    is_double, is_zero = lit(False), lit(False)
    for value in string_values:
        # Signs, digits and quotes all sort before the colon.
        is_number = (octet_length(value) <= _LONGEST_DOUBLE) & (value < ":")
        is_double |= is_number & (value.contains(".") | value.contains("Infinity"))
        is_zero |= value.eqNullSafe("0")
    return coalesce(is_double | is_zero & line.rlike(r"-0\s*[,}]"), lit(False))


def quote_numbers(line: Column, field_names: Sequence[str]) -> Column:
    """Quote numeric literals in the given fields that parsing would otherwise reformat."""
    # In JSON, an unescaped quote followed by a letter always opens a string.
    key_pattern = rf"""(?<!\\)"(?:{"|".join(field_names)}|\w*\\u[\w\\]*)"\s*:\s*"""
    number_pattern = r"-?(?:0|[1-9]\d*)(?=[.eE])(?:\.\d+)?(?:[eE][+-]?\d+)?|-0"
    return regexp_replace(
        line, rf"({key_pattern})({number_pattern})(?=\s*[,}}])", '$1"$2"'
    )


def parse_raw_fields(line: Column) -> Column:
    """Like ``parse_object``, but parse all top-level fields into a map, regardless of name or type.

    Decode the entries with ``field_name`` and ``json_type``. A space is inserted after every quote
    before parsing. It is ignored outside strings and marks the start of each string, so ``"7"``
    and ``7`` remain distinguishable when both are read as strings.
    """
    marked_line = replace(line, lit('"'), lit('" '))
    return parse_object(marked_line, MapType(StringType(), StringType()))


def field_name(raw_key: Column) -> Column:
    """Restore the original field name from a ``parse_raw_fields`` key."""
    return replace(substr(raw_key, lit(2)), lit('" '), lit('"'))


def json_type(raw_value: Column) -> Column:
    """Return the JSON type name of a ``parse_raw_fields`` value."""
    first_char = substring(raw_value, 1, 1)
    return (
        when(raw_value.isNull(), "null")
        .when(first_char == " ", "string")
        .when(first_char == "[", "list")
        .when(first_char == "{", "object")
        .when(first_char.isin("t", "f"), "boolean")
        .otherwise("number")
    )


def is_present(value: Column) -> Column:
    """Check whether a variant is neither SQL NULL nor a JSON ``null``."""
    return value.isNotNull() & ~is_variant_null(value)


def integer_value(value: Column, data_type: DataType) -> Column:
    """Extract an integer or an array of integers from a variant, without type coercion.

    Returns null for quoted numbers, fractions and values that overflow ``data_type``.
    """
    allowed_types = (
        ["ARRAY<BIGINT>", "ARRAY<VOID>"]
        if isinstance(data_type, ArrayType)
        else ["BIGINT"]
    )
    return when(schema_of_variant(value).isin(allowed_types), value.try_cast(data_type))


def _wrap_in_json_array(line: Column) -> Column:
    without_bom = when(
        line.startswith(BYTE_ORDER_MARK), ltrim(line, lit(BYTE_ORDER_MARK))
    )
    return concat(lit("["), without_bom.otherwise(line), lit(",null]"))


def _unwrap_single_value(values: Column) -> Column:
    return when(size(values) == 2, get(values, 0))
