"""Typing of CSV field texts into report values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from kiln.sources.csv import MISSING_TOKENS

# A decimal number: optional sign, digits with an optional fraction (or a bare
# fraction), optional exponent.
DECIMAL_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"
# An integer: its minus sign and its digits without leading zeros are captured.
INTEGER_PATTERN = r"^(?:\+|(-))?0*(\d+)$"


def is_missing(field: Column) -> Column:
    """True for a null field, an empty field or a missing-value token."""
    return field.isNull() | field.isin(*MISSING_TOKENS)


def decimal_value(field: Column) -> Column:
    """The field as a double when it is a decimal number (spaces around it are
    ignored) that a double can hold, else null."""
    t = F.trim(field)
    number = F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))
    return F.when(F.abs(number) < F.lit(float("inf")), number)


def json_number(value: Column) -> Column:
    """A double as JSON number text; whole numbers are written as integers."""
    return F.when(value.isNull(), F.lit("null")) \
        .when(value % 1 == 0, F.format_string("%.0f", value + F.lit(0.0))) \
        .otherwise(value.cast("string"))


def json_string(text: Column) -> Column:
    """A string as a quoted, escaped JSON string literal."""
    # to_json of a one-element array escapes the text; drop the brackets.
    return F.regexp_extract(F.to_json(F.array(text)), r"(?s)^\[(.*)\]$", 1)


def json_leaf(field: Column) -> Column:
    """A CSV field as JSON text: integer, number, null or string."""
    t = F.trim(field)
    integer = F.regexp_replace(t, INTEGER_PATTERN, "$1$2")
    number = t.rlike(DECIMAL_PATTERN)
    return (F.when(is_missing(field), F.lit("null"))
            .when(t.rlike(INTEGER_PATTERN), integer)
            .when(number, json_number(decimal_value(field)))
            .otherwise(json_string(field)))
