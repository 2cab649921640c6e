"""The purchase summary kept current while the purchase log arrives as a stream of lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur.plans.purchases import PURCHASE_LINES_SQL
from larkspur.sources.purchase_log import parse_purchase_log, purchases_only, quarantined_lines
from larkspur.sources.tables import table_path
from larkspur.streaming.common import (
    append_until_drained, current_view, default_folders, run_until_drained, stream_parquet, write_batch,
)


def purchase_summary_stream(spark: SparkSession, source: str, out_dir: str | None = None,
                            checkpoint: str | None = None,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Running purchases and exact revenue per product; non-purchase lines go to a quarantine.

    Two queries share the source: a stateful aggregate written as a change log to
    ``out_dir/summary`` and a stateless one appending quarantined lines to
    ``out_dir/quarantine`` through the exactly-once file sink.  Repeated lines count each
    time.  Returns the current summary.
    """
    out_dir, checkpoint = default_folders(spark, "purchase-stream", out_dir, checkpoint)
    parsed = parse_purchase_log(stream_parquet(spark, source, max_files_per_trigger))
    summary = (purchases_only(parsed).groupBy("product")
               .agg(F.count(F.lit(1)).alias("n_purchases"), F.sum("price").alias("revenue")))
    append_until_drained(quarantined_lines(parsed), f"{out_dir}/quarantine", f"{checkpoint}/quarantine")
    run_until_drained(summary, f"{checkpoint}/summary",
                      lambda df, b: write_batch(df, f"{out_dir}/summary", b), mode="update")
    current = current_view(spark, f"{out_dir}/summary", ["product"])
    return current.select("product", "n_purchases", F.col("revenue").cast("double").alias("revenue"))


def purchase_stream_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return purchase_summary_stream(spark, table_path(base_dir, "purchases"))


PURCHASE_STREAM_SUMMARY_SQL = PURCHASE_LINES_SQL + """
SELECT product, count(*) AS n_purchases, CAST(sum(price) AS DOUBLE) AS revenue FROM bought GROUP BY product
"""
