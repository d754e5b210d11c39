"""JSON parsing as VARIANT, to distinguish missing fields from nulls and numbers from strings."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    json_array_length,
    lit,
    lower,
    regexp_extract,
    schema_of_variant,
    to_json,
    try_parse_json,
    try_variant_get,
    when,
)

from meterlake.functions import ColumnOrName, as_column
from meterlake.functions.text import number


def wrap_in_envelope(text: ColumnOrName) -> Column:
    """Wrap the text as the ``doc`` field of a JSON object, followed by a ``sealed`` sentinel.

    Spark's JSON parsers stop after the first value and ignore trailing content. They reach
    ``sealed`` only if there is none, or if it consists of extra fields, which `is_single_value`
    rules out.
    """
    return concat(lit('{"doc":'), text, lit(',"sealed":true}'))


def is_single_value(text: ColumnOrName) -> Column:
    """Check whether wrapping the text in a JSON array yields exactly one element."""
    return json_array_length(concat(lit("["), text, lit("]"))) == 1


def _parse_complete_json(text: ColumnOrName, opening_bracket: str) -> Column:
    envelope = try_parse_json(wrap_in_envelope(text)).try_cast(
        "struct<doc: variant, sealed: boolean>"
    )
    has_opening_bracket = as_column(text).rlike(rf"^[ \t\r\n]*\{opening_bracket}")
    return when(
        envelope["sealed"] & has_opening_bracket & is_single_value(text),
        envelope["doc"],
    )


def parse_json_object(text: ColumnOrName) -> Column:
    """Parse the text as a variant; null unless it is a single complete JSON object."""
    return _parse_complete_json(text, "{")


def parse_json_array(text: ColumnOrName) -> Column:
    """Parse the text as an array of variants; null unless it is a single complete JSON array."""
    return _parse_complete_json(text, "[").try_cast("array<variant>")


def member(document: ColumnOrName, key: str) -> Column:
    """Extract an object field: SQL null if it is missing, a variant null if it is JSON null."""
    return try_variant_get(document, f"$.{key}", "variant")


def json_type(value: ColumnOrName) -> Column:
    """Return 'object', 'array', 'string', 'boolean', 'number' or 'null'; SQL null if missing."""
    variant_type = lower(regexp_extract(schema_of_variant(value), "^[A-Z]+", 0))
    return (
        when(variant_type.isin("bigint", "decimal", "double"), "number")
        .when(variant_type == "void", "null")
        .otherwise(variant_type)
    )


def json_text(value: ColumnOrName) -> Column:
    """Return a string's content, or the JSON text of any other non-null value."""
    return as_column(value).try_cast("string")


def json_number(value: ColumnOrName, dtype: str) -> Column:
    """Cast a JSON number to ``dtype``; null for other JSON types or on overflow."""
    return number(to_json(value), dtype)
