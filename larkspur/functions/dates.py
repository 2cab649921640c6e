"""The release-year rule, as a column expression and as a SQL function.

The year is the last four characters of a date text read as an integer when they are an
optional sign followed by digits, else the sentinel 1900.  It is not date parsing: '95'
gives 95, while '1995-01-01', 'n/a', null, empty and padded texts give 1900.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

YEAR_SENTINEL = 1900
_SIGNED_DIGITS = r"\A[+-]?[0-9]+\z"


def extract_year(c: Column, default: int = YEAR_SENTINEL) -> Column:
    tail = F.right(c, F.lit(4))
    return F.when(tail.rlike(_SIGNED_DIGITS), tail.cast("int")).otherwise(F.lit(default))


def default_if_empty(c: Column, default: int = YEAR_SENTINEL) -> Column:
    """A year column with empty or non-numeric values replaced by the sentinel."""
    return F.coalesce(c.try_cast("int"), F.lit(default))


def register_sql_functions(spark: SparkSession) -> None:
    """Make ``release_year(text)`` and ``year_or_default(text)`` callable from SQL.

    They are SQL-bodied functions, inlined into the plan like any built-in expression.
    """
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION release_year(d STRING) RETURNS INT RETURN "
        r"CASE WHEN right(d, 4) RLIKE '\\A[+-]?[0-9]+\\z' THEN CAST(right(d, 4) AS INT) "
        f"ELSE {YEAR_SENTINEL} END")
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION year_or_default(y STRING) RETURNS INT RETURN "
        f"coalesce(try_cast(y AS INT), {YEAR_SENTINEL})")
