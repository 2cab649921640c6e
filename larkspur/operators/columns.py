"""Column operators: selecting, filtering on markers and sentinels, casts and renames."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def select_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Keep the named columns, in the given order (the scan then reads only those)."""
    return df.select(*cols)


def drop_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    return df.drop(*cols)


def filter_equals(df: DataFrame, col: str, value, as_type: str = "double") -> DataFrame:
    """Rows whose ``col``, trimmed and read as ``as_type``, equals ``value``; text that does not
    convert never matches."""
    return df.where(F.trim(F.col(col)).try_cast(as_type) == F.lit(value))


def rows_with_marker(df: DataFrame, col: str, marker: str = "?") -> DataFrame:
    """Rows whose ``col`` is exactly the missing-value marker."""
    return df.where(F.col(col) == marker)


def split_on_sentinel(df: DataFrame, col: str, sentinel=1900) -> tuple[DataFrame, DataFrame]:
    """(rows equal to the sentinel, all other rows); null counts as not the sentinel."""
    is_sentinel = F.col(col).eqNullSafe(F.lit(sentinel))
    return df.where(is_sentinel), df.where(~is_sentinel)


def replace_marker(df: DataFrame, cols: Sequence[str], marker: str = "?", value: float = 0.0) -> DataFrame:
    """Read the columns as doubles, with the marker replaced by ``value`` (other bad text gives null)."""
    return df.withColumns({
        c: F.when(F.col(c).cast("string") == marker, F.lit(value)).otherwise(F.col(c).try_cast("double"))
        for c in cols})


def rename_by_position(df: DataFrame, cols: Sequence[str], prefix: str = "before_") -> DataFrame:
    """Rename an ordered list of columns to ``prefix`` + 1..n."""
    return df.withColumnsRenamed({c: f"{prefix}{i}" for i, c in enumerate(cols, start=1)})
