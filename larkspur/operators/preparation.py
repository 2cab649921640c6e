"""Feature preparation that is learned once, saved as tables, and applied to rows that arrive later."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larkspur.operators.features import frequency_ranks, number_or_null

INDEXES, NUMBERS = "indexes", "numbers"


def _number(c: str) -> Column:
    return F.nanvl(number_or_null(F.col(c)), F.lit(None).cast("double"))


def learn_preparation(known: DataFrame, categories: Sequence[str], numbers: Sequence[str], path: str) -> None:
    """Save under ``path`` the frequency index of each value in ``categories`` and the mean of each of ``numbers``.

    The indexes stay a table, so a column may have any number of values.  The most frequent one
    gets 0, ties go to the smaller text.  ``path`` must not hold a preparation yet.
    """
    ranked = {c: frequency_ranks(known, c) for c in categories}
    tables = [ranks.select(F.lit(c).alias("column"), F.col("value").cast("string").alias("value"), "index") for c, (ranks, _) in ranked.items()]
    if tables:
        reduce(DataFrame.unionByName, tables).write.partitionBy("column").parquet(f"{path}/{INDEXES}")
    means = known.agg(*(F.avg(_number(c)) for c in numbers)).first() if numbers else []
    rows = [(c, float(k)) for c, (_, k) in ranked.items()] + list(zip(numbers, means))
    known.sparkSession.createDataFrame(rows, "column string, number double").coalesce(1).write.parquet(f"{path}/{NUMBERS}")


def apply_preparation(df: DataFrame, categories: Sequence[str], numbers: Sequence[str], path: str) -> DataFrame:
    """Replace ``categories`` by their saved indexes and fill gaps in ``numbers`` with the saved means, all as doubles.

    Null, and a value that wasn't known when the preparation was learned, gets the number of
    known values.  A row's result depends on no other row of ``df``.
    """
    spark = df.sparkSession
    number = {r.column: r.number for r in spark.read.parquet(f"{path}/{NUMBERS}").collect()}  # one for each column
    if categories and any(number[c] for c in categories):
        indexes = spark.read.schema("value string, index long, column string").parquet(f"{path}/{INDEXES}")
        for c in categories:
            known = indexes.where(F.col("column") == c).select(F.col("value").alias("__key"), F.col("index").alias("__index"))
            # null matches nothing; its key is spread by row, so that a mostly empty column isn't gathered in one task
            key = F.coalesce(F.col(c).cast("string"), F.xxhash64(*df.columns).cast("string"))
            df = (df.withColumns({"__key": key, "__null": F.col(c).isNull()})
                  .join(known.withColumn("__null", F.lit(False)), ["__key", "__null"], "left")
                  .withColumn(c, F.coalesce(F.col("__index"), F.lit(number[c])).cast("double")).drop("__key", "__null", "__index"))
    else:
        df = df.withColumns({c: F.lit(0.0) for c in categories})
    return df.withColumns({c: F.coalesce(_number(c), F.lit(number[c]).cast("double")) for c in numbers})
