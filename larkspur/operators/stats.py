"""Descriptive statistics, top-k and ordering operators.

Every aggregate here is a hash aggregate with a map-side partial step; top-k uses Spark's
bounded ``orderBy().limit()``; nothing collects rows to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larkspur.functions.parsing import MONEY


def row_count(df: DataFrame) -> DataFrame:
    """One row: ``n``, the number of rows."""
    return df.agg(F.count(F.lit(1)).alias("n"))


def distinct_count(df: DataFrame, col: str) -> DataFrame:
    """One row: ``n_distinct``, the exact number of distinct non-null values of ``col``."""
    return df.agg(F.count_distinct(col).alias("n_distinct"))


def total_amount(df: DataFrame, col: str) -> DataFrame:
    """One row: ``total``, the exact decimal sum of a money text or number column (0 on empty input)."""
    amount = F.trim(F.col(col).cast("string")).try_cast(MONEY)
    return df.agg(F.coalesce(F.sum(amount), F.lit(0)).cast("double").alias("total"))


def value_counts(df: DataFrame, col: str) -> DataFrame:
    """Rows per value of ``col`` (null is a value): (col, count)."""
    return df.groupBy(col).agg(F.count(F.lit(1)).alias("count"))


def min_max_mean(df: DataFrame, col: str) -> DataFrame:
    """One row: minimum, maximum and mean of ``col``, ignoring nulls."""
    return df.agg(F.min(col).alias("min"), F.max(col).alias("max"), F.avg(col).alias("mean"))


def group_count_mean(df: DataFrame, keys: Sequence[str], count_col: str, mean_col: str,
                     count_name: str = "count", mean_name: str = "mean") -> DataFrame:
    """Per key: non-null count of ``count_col`` and the mean of ``mean_col`` read as a number,
    rounded half up to a whole number (text that is not a number is ignored)."""
    return df.groupBy(*keys).agg(
        F.count(count_col).alias(count_name),
        F.round(F.avg(F.col(mean_col).try_cast("double")), 0).alias(mean_name))


def pivot_sum(df: DataFrame, key: str, on: str, value: str, values: Sequence) -> DataFrame:
    """One row per key and one column per listed value of ``on``, holding the sum of ``value``.

    Duplicate rows add up; an absent cell is null.  The values are given, so no extra job
    discovers them and the output width is known.
    """
    return df.groupBy(key).pivot(on, list(values)).agg(F.sum(value))


def most_frequent(df: DataFrame, col: str, k: int = 1) -> DataFrame:
    """The ``k`` most frequent non-null values with their counts; ties go to the smaller value."""
    counts = value_counts(df.where(F.col(col).isNotNull()), col)
    return counts.orderBy(F.desc("count"), F.asc(col)).limit(k)


def first_rows(df: DataFrame, n: int, order: Sequence[str] | None = None) -> DataFrame:
    """The first ``n`` rows; deterministic only when ``order`` is given."""
    return (df.orderBy(*order) if order else df).limit(n)


def sorted_dates(df: DataFrame, col: str, fmt: str = "yyyy-MM-dd") -> DataFrame:
    """Distinct date texts in ``fmt``, oldest first, as (col, date); nulls are left out, other texts that are no dates are an error."""
    parsed = F.coalesce(F.try_to_date(F.col(col), fmt), F.raise_error(F.concat(F.lit("not a date: "), F.col(col))).cast("date"))
    return df.where(F.col(col).isNotNull()).select(col, parsed.alias("date")).distinct().orderBy("date")


def sort_by_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """A global sort by ``keys`` (range-partitioned, so no single task sorts everything)."""
    return df.orderBy(*keys)


def distinct_values(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Distinct combinations of ``cols``."""
    return df.select(*cols).distinct()
