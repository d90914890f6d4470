"""Parsers for decimal number strings. Each returns null if the value is out of range."""

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    greatest,
    least,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    rpad,
    substring_index,
    when,
)

_OVERFLOW_DIGITS = 20


def is_finite(value: Column) -> Column:
    """Check that a value is neither infinite nor NaN, which Spark orders above every number."""
    return F.abs(value) <= sys.float_info.max


def parse_finite_double(text: Column) -> Column:
    value = text.try_cast("double")
    return when(is_finite(value), value)


def parse_truncated_long(text: Column) -> Column:
    """Parse a long, truncating toward zero. Uses string operations because doubles cannot represent every long."""
    digits = regexp_replace(text, r"\A-?[0.]*|\.|[eE].*", "")
    scale = length(regexp_extract(text, r"\.([0-9]+)", 1))
    exponent = regexp_extract(text, r"[eE](.+)", 1).try_cast("double")
    integer_length = least(
        greatest(length(digits) - scale + exponent, lit(0)), lit(_OVERFLOW_DIGITS)
    )
    sign = when(text.startswith("-"), "-0").otherwise("0")
    expanded = concat(sign, rpad(digits, integer_length.cast("int"), "0"))
    has_exponent = text.contains("e") | text.contains("E")
    return (
        when(has_exponent, expanded)
        .otherwise(substring_index(text, ".", 1))
        .try_cast("bigint")
    )
