"""The raw purchase log: one ``user,product,price`` text line per row.

Each line is split at every comma with quotes not honoured, so a quoted comma splits the
product.  A line is a purchase when it has at least three fields and its third field, with
surrounding spaces removed, is a decimal number; later fields are ignored.  Other non-empty
lines are quarantined with their status as the reason; empty lines are skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larkspur.functions.parsing import EMPTY, EXTRA_FIELDS, MONEY, OK, purchase_line_status, split_fields


def parse_purchase_log(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``status``, ``user``, ``product`` and ``price`` (exact decimal) to every line."""
    line = F.col(line_col)
    fields = split_fields(line)
    return lines.select(
        line.alias("line"),
        purchase_line_status(line).alias("status"),
        F.get(fields, 0).alias("user"),
        F.get(fields, 1).alias("product"),
        F.trim(F.get(fields, 2)).try_cast(MONEY).alias("price"),
    )


def purchases_only(parsed: DataFrame) -> DataFrame:
    """Lines that are purchases: (user, product, price)."""
    return (parsed.where(F.col("status").isin(OK, EXTRA_FIELDS))
            .select("user", "product", "price"))


def quarantined_lines(parsed: DataFrame) -> DataFrame:
    """Non-empty lines that are not purchases, with the reason (their status)."""
    return (parsed.where(~F.col("status").isin(OK, EXTRA_FIELDS, EMPTY))
            .select("line", F.col("status").alias("reason")))


def read_purchase_lines(spark, path: str) -> DataFrame:
    """A raw comma-separated purchase log as one ``line`` per text line."""
    return spark.read.text(path).withColumnRenamed("value", "line")
