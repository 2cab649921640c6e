"""Array and map helpers on columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def split_to_array(c: Column, pattern: str = ",") -> Column:
    """Regex split with no trimming; empty pieces, trailing ones included, are kept."""
    return F.split(c, pattern, -1)


def explode_array(df: DataFrame, keys, col: str, out: str = "element", position: str | None = None) -> DataFrame:
    """One row per element (with its 0-based position when ``position`` is named); a null or
    empty array gives no row."""
    keys = list(keys)
    if position:
        return df.select(*keys, F.posexplode(col).alias(position, out))
    return df.select(*keys, F.explode(col).alias(out))


def contains_element(c: Column, value) -> Column:
    """Array membership; null for a null array, or for no match when an element is null."""
    return F.array_contains(c, value)


def map_lookup(c: Column, key: str) -> Column:
    """The value under ``key``, or null when the map is null, lacks the key or maps it to null."""
    return F.try_element_at(c, F.lit(key))
