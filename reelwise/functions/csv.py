"""Strict parsing of a single CSV line.

Spark's built-in CSV reader accepts unclosed quotes and padded or suffixed numbers. Deliveries containing
them must be rejected, so lines are validated with these expressions instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    when,
)

from reelwise.functions.numeric import column

_FIELD = r'(?:"(?:[^"]++|"")*+"|(?:[^",]++(?:"[^",]*+"[^",]*+)*+)?+)'
_RECORD = rf"\A{_FIELD}(?:,{_FIELD})*+\z"
_INTEGER = r"\A[+-]?[0-9]++\z"
_DECIMAL = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"
_NUMERIC_PATTERNS = {"int": _INTEGER, "bigint": _INTEGER, "double": _DECIMAL}


def split_raw_fields(line: Column | str) -> Column:
    """Split a line into fields, keeping quotes; null if one is unclosed. Quote pairs in unquoted fields are literal."""
    line = column(line)
    fields = regexp_extract_all(concat(line, lit(",")), lit(f"({_FIELD}),"), 1)
    return when(~line.contains('"'), split(line, ",", -1)).when(
        line.rlike(_RECORD), fields
    )


def unquote(field: Column) -> Column:
    """Strip a raw field's enclosing quotes and unescape doubled quotes; null if the field is empty."""
    unescaped = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return (
        when(field.isin("", '""'), None)
        .when(field.startswith('"'), unescaped)
        .otherwise(field)
    )


def parse_as(text: Column, data_type: str) -> Column:
    """Parse ``text`` as a string, int, bigint or double; null if it is invalid for that type."""
    if data_type == "string":
        return text
    return when(text.rlike(_NUMERIC_PATTERNS[data_type]), text.try_cast(data_type))
