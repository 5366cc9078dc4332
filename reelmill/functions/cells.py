"""Functions for JSON values whose type varies by row, stored as ``VARIANT`` cells.

JSON null is a regular variant value. SQL null means the value is missing, e.g. for an absent key.
"""

from uuid import uuid4

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    concat,
    expr,
    from_json,
    get,
    is_variant_null,
    lit,
    schema_of_variant,
    substring,
    to_json,
    try_parse_json,
    try_variant_get,
    when,
)

from reelmill.functions.binding import let

# Maps the first two letters of a variant's SQL type name to its JSON type.
_JSON_TYPE_MAP_SQL = """map('VO', 'null', 'ST', 'string', 'AR', 'list', 'OB', 'object', 'BO', 'boolean',
                'BI', 'number', 'DE', 'number', 'DO', 'number')"""

_END_SENTINEL = uuid4().hex


def parse_json_as(text: Column, data_type: str) -> Column:
    """Parse a string as ``data_type``, returning null unless it is exactly one JSON value of that type.

    Spark ignores anything after the first value, so the input is wrapped in an array and followed by a random
    sentinel. The sentinel is the second element only if the input is exactly one value.
    """

    def extract_value(parsed: Column) -> Column:
        is_single_value = try_variant_get(parsed, "$[1]", "string") == _END_SENTINEL
        return when(is_single_value, try_variant_get(parsed, "$[0]", data_type))

    return let(
        try_parse_json(concat(lit("["), text, lit(f',"{_END_SENTINEL}"]'))),
        extract_value,
    )


def parse_json_array(text: Column) -> Column:
    """Like ``parse_json_as``, but return one variant per element, so the array can exceed the variant size limit."""

    def extract_elements(parsed: Column) -> Column:
        return when(
            get(get(parsed, 1), 0).try_cast("string") == _END_SENTINEL, parsed[0]
        )

    strict_options = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    wrapped_json = concat(lit("["), text, lit(f',["{_END_SENTINEL}"]]'))
    return let(
        from_json(wrapped_json, "array<array<variant>>", strict_options),
        extract_elements,
    )


def kind_of(cell: Column) -> Column:
    """Return a variant's JSON type: ``string``, ``list``, ``number``, ``boolean``, ``object`` or ``null``."""
    return expr(_JSON_TYPE_MAP_SQL)[substring(schema_of_variant(cell), 1, 2)]


def is_integer(cell: Column) -> Column:
    """Return whether a variant is an integer written without a decimal point, even if it exceeds 64 bits."""
    return schema_of_variant(cell).rlike(r"^(BIGINT|DECIMAL\((19|[23]\d),0\))")


def has_value(cell: Column) -> Column:
    """Return whether a variant is neither SQL null nor JSON null."""
    return cell.isNotNull() & ~is_variant_null(cell)


def as_string(cell: Column) -> Column:
    """Return the value of a string variant, or null for any other type."""
    return when(schema_of_variant(cell) == "STRING", cell.cast("string"))


def as_list(cell: Column) -> Column:
    """Cast a list variant to a string array, or wrap a string in a one-element array. Other types return null."""
    is_string = schema_of_variant(cell) == "STRING"
    return when(is_string, array(cell.cast("string"))).otherwise(
        cell.try_cast("array<string>")
    )


def join_list(cell: Column) -> Column:
    """Join a list's elements with single spaces. Strings are returned unchanged and other types return null."""
    # The lambda makes Spark's codegen split the projection into several short methods. Otherwise a wide record
    # produces a single method that is too large for the JVM to JIT-compile and runs much slower.
    return let(cell, lambda value: array_join(as_list(value), " "))


def to_comparison_key(cell: Column) -> Column:
    """Serialize a variant to a string equality key, since Spark cannot group or compare variants directly."""
    return to_json(cell)
