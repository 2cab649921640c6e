"""Daily amounts per product turned into one wide row per product (table ``daily_amounts``)."""

from __future__ import annotations

import logging
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur.operators.columns import rename_by_position
from larkspur.operators.forecast import forecast_days
from larkspur.session import scratch_dir
from larkspur.sources.tables import read_table

log = logging.getLogger("larkspur.daily")

# Date texts accepted in the log, tried in this order.
DATE_FORMATS = ["yyyy-MM-dd", "yyyy/MM/dd", "dd-MM-yyyy"]


def parse_day(c: Column) -> Column:
    """The first of ``DATE_FORMATS`` that parses the trimmed text, else null."""
    t = F.trim(c)
    return F.coalesce(*[F.try_to_date(t, fmt) for fmt in DATE_FORMATS])


def product_key(c: Column) -> Column:
    """Products compared without surrounding spaces and case."""
    return F.lower(F.trim(c))


def daily_wide(long: DataFrame, key: str, day: str, value: str, prefix: str = "before_",
               max_days: int | None = None) -> DataFrame:
    """One row per key with ``<prefix>1..n``: the summed value on each day present in the table.

    Day 1 is the oldest day present anywhere (not calendar days), absent cells are null and
    repeated rows add up.  The distinct days are found first (bounded by the pivot limit, so
    the width of the output is checked before anything is collected) and passed to the
    pivot, which then runs as one aggregate with a column per day.
    """
    spark = long.sparkSession
    limit = max_days or int(spark.conf.get("spark.sql.pivotMaxValues"))
    days = [r[0] for r in long.select(day).distinct().orderBy(day).limit(limit + 1).collect()]
    if len(days) > limit:
        raise ValueError(f"more than {limit} distinct days; raise spark.sql.pivotMaxValues")
    wide = long.groupBy(key).pivot(day, days).agg(F.sum(value))
    return rename_by_position(wide, [str(d) for d in days], prefix)


def _amounts(spark: SparkSession, base_dir: str) -> DataFrame:
    """``product, day, amount`` of the rows with a usable date and amount."""
    rows = read_table(spark, base_dir, "daily_amounts")
    return (rows.select(product_key(F.col("product")).alias("product"),
                        parse_day(F.col("dt")).alias("day"), F.col("amount").cast("bigint").alias("amount"))
            .where(F.col("day").isNotNull() & F.col("amount").isNotNull()))


def daily_wide_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per normalised product, the summed amount on each logged day, oldest day first.

    Rows without a usable date or amount are left out.
    """
    return daily_wide(_amounts(spark, base_dir), "product", "day", "amount")


def daily_amount_forecast(spark: SparkSession, base_dir: str, horizon: int = 7) -> DataFrame:
    """``product, kind, day, actual, forecast``: each product's next days, and its last days as a test.

    Kind 'future' forecasts the ``horizon`` days after the last logged one; kind 'test' forecasts
    the last ``horizon`` days from the days before them, beside what was logged.  ``forecast`` is
    null for a product without an earlier row.  The mean absolute error of the test goes to the
    log of ``larkspur.daily``.
    """
    path = scratch_dir(spark, "daily-totals")
    _amounts(spark, base_dir).groupBy("product", "day").agg(F.sum("amount").alias("amount")).write.parquet(path)
    totals = spark.read.parquet(path)
    first, last = totals.agg(F.min("day"), F.max("day")).first()
    if last is None:
        return spark.createDataFrame([], "product string, kind string, day date, actual bigint, forecast double")
    cut = last - timedelta(days=horizon)
    ahead = F.explode(F.array(*(F.lit(cut + timedelta(days=i + 1)) for i in range(horizon)))).alias("day")
    known = forecast_days(totals, "product", "day", "amount", first, cut, horizon)
    test = (totals.select("product").distinct().select("product", ahead)
            .join(totals, ["product", "day"], "left").join(known, ["product", "day"], "left")
            .select("product", F.lit("test").alias("kind"), "day", F.coalesce("amount", F.lit(0)).alias("actual"), "forecast"))
    future = forecast_days(totals, "product", "day", "amount", first, last, horizon).select(
        "product", F.lit("future").alias("kind"), "day", F.lit(None).cast("bigint").alias("actual"), "forecast")
    log.info("mean absolute error on the last %s days: %s", horizon, test.agg(F.avg(F.abs(F.col("actual") - F.col("forecast")))).first()[0])
    return test.unionByName(future)
