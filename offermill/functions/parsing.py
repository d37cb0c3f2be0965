"""Field splitting and type parsing for the CSV feeds."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DecimalType,
    FractionalType,
    IntegralType,
    StringType,
)

_INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"
_NUMBER_PATTERN = r"\A[+-]?[0-9]++(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?\z"
# Possessive quantifiers avoid a regex stack overflow on long quoted fields.
_QUOTED_FIELD_PATTERN = r'"(?:[^"\\]++|\\"?)*+"'


def parse_field(text: Column, data_type: DataType) -> Column:
    """Cast a field to ``data_type``; malformed or out-of-range values become null.

    Stricter than Spark's CSV conversion, which reads ``1,5`` as 15 and accepts non-ASCII digits.
    Decimals are parsed directly from the text and rounded half away from zero.
    """
    if isinstance(data_type, StringType):
        return text
    if isinstance(data_type, IntegralType):
        return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast(data_type))
    if isinstance(data_type, DecimalType):
        # A decimal cast rejects 0e50 and is very slow on 1e-99999999, so normalize both to zero.
        normalized = F.when(text.try_cast("double") == 0, "0").otherwise(text)
        return F.when(text.rlike(_NUMBER_PATTERN), normalized.try_cast(data_type))
    if isinstance(data_type, FractionalType):
        return F.when(text.rlike(_NUMBER_PATTERN), text.try_cast(data_type))
    return text.try_cast(data_type)


def is_blank(line: Column) -> Column:
    """Return whether a line is empty or contains only spaces."""
    return F.trim(line) == ""


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters only."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def split_fields(line: Column, sep: str = ",") -> Column:
    """Split a line into any number of fields. Quoted fields may contain separators and \\" escapes.

    Spark's CSV parser does not report a line's field count, and fails on very wide lines.
    """
    if not sep or '"' in sep or "\n" in sep:
        raise ValueError("a separator cannot be empty or hold a quote or a line feed")
    sep_pattern = "".join(char if char.isalnum() else f"\\{char}" for char in sep)
    unquoted_pattern = f"[^{sep_pattern}]*+" if len(sep) == 1 else "(?s:.*?)"
    field_pattern = F.lit(f"({_QUOTED_FIELD_PATTERN}|{unquoted_pattern}){sep_pattern}")
    raw_fields = F.regexp_extract_all(F.concat(line, F.lit(sep)), field_pattern)
    return F.when(line.contains('"'), F.transform(raw_fields, _unquote)).otherwise(
        F.split(line, sep_pattern)
    )


def _unquote(field: Column) -> Column:
    content = field.substr(F.lit(2), F.length(field) - 2)
    return F.when(
        field.like('"%"'), F.replace(content, F.lit('\\"'), F.lit('"'))
    ).otherwise(field)
