"""Strict parsers for text fields. Invalid input yields null instead of raising an error."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    concat,
    format_string,
    lit,
    nullif,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    substring_index,
    transform,
    when,
)

from meterlake.functions import ColumnOrName, as_column

# The characters with the Unicode property White_Space.
WHITE_SPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
SPACE = r"\p{IsWhite_Space}"

_INTEGER = r"^[+-]?[0-9]+\z"
_NUMBER = r"^[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?0*[0-9]{1,4})?\z"
_ISO_LOCAL_DATETIME = (
    r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?"
)
_OFFSET = r"(?:Z|[+-][0-9]{2}:[0-9]{2})?"
ISO_TIME = _ISO_LOCAL_DATETIME + _OFFSET

_INSIDE_QUOTES = r'[^"]*+(?:""[^"]*+)*+'
_QUOTED_FIELD = rf'{SPACE}*+"({_INSIDE_QUOTES})(?:"{SPACE}*+|\z)'
_FIELD_AFTER_COMMA = rf",({_QUOTED_FIELD}(?=,|\z)|[^,]*+)"
# Fast path: most lines are printable ASCII without quotes or spaces and only need a split.
_PLAIN_LINE = r"^[!#-~]*+\z"

_HTML_ENTITIES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", '"': "&quot;", "'": "&#39;"}


def trimmed(text: ColumnOrName) -> Column:
    """Strip leading and trailing Unicode whitespace."""
    return btrim(text, lit(WHITE_SPACE))


def has_content(text: ColumnOrName) -> Column:
    """Check for any non-whitespace character. Much cheaper than trimming a long line."""
    return as_column(text).rlike(f"[^{SPACE}]")


def non_empty(text: ColumnOrName) -> Column:
    """Convert empty strings to null."""
    return nullif(text, lit(""))


def non_blank(text: ColumnOrName) -> Column:
    """Trim the text, returning null if the result is empty."""
    return non_empty(trimmed(text))


def whole_number(text: ColumnOrName) -> Column:
    """Parse an optional sign followed by ASCII digits as a 32-bit integer."""
    text = as_column(text)
    return when(text.rlike(_INTEGER), text.try_cast("int"))


def number(text: ColumnOrName, data_type: str) -> Column:
    """Parse a decimal number as ``data_type``, rounding half up. Return null on overflow."""
    text = as_column(text)
    return when(text.rlike(_NUMBER), text.try_cast(data_type))


def iso_time(text: ColumnOrName) -> Column:
    """Parse an ISO timestamp as ``timestamp_ntz``. Any UTC offset is dropped, not applied."""
    return regexp_extract(text, rf"^{_ISO_LOCAL_DATETIME}(?={_OFFSET}\z)", 0).try_cast(
        "timestamp_ntz"
    )


def gateway_host(gateway: ColumnOrName) -> Column:
    """Extract the host from ``host:port``. Only valid where `gateway_port` is not null."""
    return substring_index(gateway, ":", 1)


def gateway_port(gateway: ColumnOrName) -> Column:
    """Extract the port, returning null unless the text is a host, one colon and an integer."""
    return regexp_extract(gateway, r"^[^:]++:([+-]?[0-9]+)\z", 1).try_cast("int")


def format_gateway_address() -> Column:
    """Format the ``host`` and ``port`` columns as ``host:port``."""
    return concat("host", lit(":"), col("port").cast("string"))


def base_name(path: ColumnOrName) -> Column:
    """Return the part of the path after the last slash."""
    return substring_index(path, "/", -1)


def format_dated_name(pattern: str, date: ColumnOrName) -> Column:
    """Replace ``%s`` in the pattern with a date or timestamp formatted as YYYYMMDD."""
    iso_date = as_column(date).cast("date").cast("string")
    return format_string(pattern, replace(iso_date, lit("-")))


def csv_fields(line: ColumnOrName) -> Column:
    """Split a CSV line into unquoted, trimmed fields.

    The schema varies from line to line, so callers need the field count, which ``from_csv``
    does not expose. An unterminated quote consumes the rest of the line.
    """
    line = as_column(line)
    quoted_pattern = rf"^{_QUOTED_FIELD}\z"

    def unquote(field: Column) -> Column:
        inner = replace(regexp_extract(field, quoted_pattern, 1), lit('""'), lit('"'))
        return when(field.rlike(quoted_pattern), inner).otherwise(field)

    split_fields = split(line, ",")
    raw_fields = regexp_extract_all(concat(lit(","), line), lit(_FIELD_AFTER_COMMA), 1)
    untrimmed = when(line.contains('"'), transform(raw_fields, unquote)).otherwise(
        split_fields
    )
    return when(line.rlike(_PLAIN_LINE), split_fields).otherwise(
        transform(untrimmed, trimmed)
    )


def csv_quoted(text: ColumnOrName) -> Column:
    """Format a CSV field, quoting it only if it contains a comma, a quote or a line break."""
    text = coalesce(text, lit(""))
    quoted = concat(lit('"'), replace(text, lit('"'), lit('""')), lit('"'))
    return when(text.rlike('[,"\r\n]'), quoted).otherwise(text)


def format_fixed_point(value: ColumnOrName, scale: int) -> Column:
    """Format with exactly ``scale`` decimals, rounding half up, with no grouping or signed zero."""
    return as_column(value).try_cast(f"decimal(38,{scale})").cast("string")


def escape_html(text: ColumnOrName) -> Column:
    """Escape text for use in HTML content and attribute values."""
    escaped = as_column(text)
    for character, entity in _HTML_ENTITIES.items():
        escaped = replace(escaped, lit(character), lit(entity))
    return escaped
