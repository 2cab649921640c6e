"""Parsing raw text fields: decimal numbers and comma-separated purchase log lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional sign, digits, and an optional fraction: "12", "-3.5", "27.75".
DECIMAL_TEXT = r"\A[+-]?[0-9]+(\.[0-9]+)?\z"

# Exact money type: prices are summed as decimals and only the result becomes a double.
MONEY = "decimal(38,6)"


def is_decimal_text(c: Column) -> Column:
    """True when the text (already trimmed by the caller if needed) is a decimal number."""
    return c.rlike(DECIMAL_TEXT)


def split_fields(c: Column, sep: str = ",") -> Column:
    """Split at every separator; quotes are not honoured and empty pieces are kept."""
    return F.split(c, sep, -1)


# Status of a purchase log line, checked in this order.
EMPTY, SHORT, BAD_PRICE, EXTRA_FIELDS, OK = "empty", "short", "bad_price", "extra_fields", "ok"


def purchase_line_status(line: Column) -> Column:
    """One status per line: empty, short, bad_price, extra_fields or ok."""
    fields = split_fields(line)
    price = F.trim(F.get(fields, 2))
    return (
        F.when(line == "", F.lit(EMPTY))
        .when(F.size(fields) < 3, F.lit(SHORT))
        .when(~is_decimal_text(price), F.lit(BAD_PRICE))
        .when(F.size(fields) > 3, F.lit(EXTRA_FIELDS))
        .otherwise(F.lit(OK))
    )
