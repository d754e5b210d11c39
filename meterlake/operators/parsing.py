"""Helpers that parse each row exactly once.

In a plain projection, the optimizer inlines the parsing expression into every downstream filter,
and the generated method soon exceeds the JVM's compilation size limit. Parsing inside a generator
avoids both problems, which makes a filtered scan of the day files about three times as fast.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, struct, transform

from meterlake.functions import ColumnOrName

Parser = Callable[[Column], Mapping[str, Column]]


def _to_struct(columns: Mapping[str, Column]) -> Column:
    return struct(*(column.alias(name) for name, column in columns.items()))


def with_parsed(rows: DataFrame, source: ColumnOrName, parse: Parser) -> DataFrame:
    """Apply ``parse`` to ``source`` and append the resulting columns."""
    records = transform(array(source), lambda value: _to_struct(parse(value)))
    return rows.select("*", inline(records))


def explode_and_parse(items: ColumnOrName, parse: Parser) -> Column:
    """Explode an array into rows with a 1-based ``item_no`` and the columns from ``parse``."""

    def parse_item(item: Column, index: Column) -> Column:
        return _to_struct({"item_no": index + 1, **parse(item)})

    return inline(transform(items, parse_item))
