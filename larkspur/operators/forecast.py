"""Daily forecasts for many series at once, from sums that one aggregate gathers."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def forecast_days(rows: DataFrame, key: str, day: str, amount: str, first: date, last: date,
                  horizon: int = 7, history: int = 56) -> DataFrame:
    """``key, day, forecast`` for the ``horizon`` days after ``last``, learned from the days up to it.

    ``rows`` hold one amount for each key and day; days without a row count as 0.  The forecast is
    the mean of the last ``history`` days (from ``first`` on), moved towards the mean of its weekday
    by the share 1 - 1/F, where F compares the variance between weekdays with that within them: a
    series without a weekly pattern keeps its plain mean.  Keys without a row up to ``last`` are absent.
    """
    start = max(first, last - timedelta(days=history - 1))
    days = [start + timedelta(days=i) for i in range((last - start).days + 1)]
    held = [sum(d.weekday() == w for d in days) for w in range(7)]
    ahead = [last + timedelta(days=i + 1) for i in range(horizon)]

    value = F.when(F.col(day) >= F.lit(start), F.col(amount).cast("double")).otherwise(0.0)
    totals = rows.where(F.col(day) <= F.lit(last)).groupBy(key).agg(
        F.sum(value * value).alias("squares"), *(F.sum(F.when(F.weekday(day) == w, value).otherwise(0.0)).alias(f"sum_{w}") for w in range(7)))
    mean = sum(F.col(f"sum_{w}") for w in range(7)) / max(len(days), 1)
    known = [w for w in range(7) if held[w]]
    between = sum((F.col(f"sum_{w}") / held[w] - F.col("mean")) ** 2 * held[w] for w in known) / max(len(known) - 1, 1)
    within = (F.col("squares") - sum(F.col(f"sum_{w}") ** 2 / held[w] for w in known)) / max(len(days) - len(known), 1)
    share = F.when(between > 0, F.greatest(F.lit(0.0), 1 - within / between)).otherwise(0.0) if len(days) > 7 else F.lit(0.0)
    fitted = totals.withColumn("mean", mean).withColumn("share", share)

    def expected(d: date):
        pattern = F.col(f"sum_{d.weekday()}") / held[d.weekday()] - F.col("mean") if held[d.weekday()] else F.lit(0.0)
        return F.greatest(F.lit(0.0), F.col("mean") + F.col("share") * pattern)

    return fitted.select(key, F.inline(F.array(*(F.struct(F.lit(d).alias("day"), expected(d).alias("forecast")) for d in ahead))))
