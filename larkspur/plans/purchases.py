"""Jobs over the raw purchase log (table ``purchases``, one text ``line`` per row).

Money is summed as exact decimals and turned into a double only at the end.  Every grouping
is a hash aggregate with a map-side partial step, so a best-selling product or a very busy
user costs no more than any other key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur.session import scratch_dir
from larkspur.sources.sinks import write_version
from larkspur.sources.purchase_log import parse_purchase_log, purchases_only, quarantined_lines
from larkspur.sources.tables import read_table


def read_purchase_log(spark: SparkSession, base_dir: str) -> DataFrame:
    return parse_purchase_log(read_table(spark, base_dir, "purchases"))


def summarize_purchases(purchases: DataFrame) -> DataFrame:
    """One row: purchases, unique_users, revenue, top_product, top_count.

    The top product is the one with most purchases, ties going to the smallest text, taken
    with a bounded top-1 over the per-product counts.  Totals and distinct users come from
    one aggregate, the top product from another; the two one-row results are stacked.
    """
    totals = purchases.agg(F.count(F.lit(1)).alias("purchases"), F.sum("price").alias("revenue"),
                           F.count_distinct("user").alias("unique_users"))
    top = (purchases.groupBy("product").agg(F.count(F.lit(1)).alias("n"))
           .orderBy(F.desc("n"), F.asc("product")).limit(1)
           .select(F.col("product").alias("top_product"), F.col("n").alias("top_count")))
    stacked = totals.unionByName(top, allowMissingColumns=True)
    return stacked.agg(
        F.coalesce(F.max("purchases"), F.lit(0)).cast("bigint").alias("purchases"),
        F.coalesce(F.max("unique_users"), F.lit(0)).cast("bigint").alias("unique_users"),
        F.coalesce(F.max("revenue").cast("double"), F.lit(0.0)).alias("revenue"),
        F.max("top_product").alias("top_product"),
        F.max("top_count").cast("bigint").alias("top_count"),
    )


def purchase_summary(spark: SparkSession, base_dir: str,
                     quarantine_path: str | None = None) -> DataFrame:
    """Summarise the purchase log in one row, writing the quarantined lines with their reason.

    The quarantine is written as a new version under ``quarantine_path`` (see
    ``write_version``), or to a fresh folder under the session's checkpoint folder.
    """
    parsed = read_purchase_log(spark, base_dir)
    quarantine_path = quarantine_path or scratch_dir(spark, "purchase-quarantine")
    write_version(quarantined_lines(parsed), quarantine_path)
    return summarize_purchases(purchases_only(parsed))


def purchase_product_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per product: purchases, exact revenue and distinct buyers."""
    purchases = purchases_only(read_purchase_log(spark, base_dir))
    return purchases.groupBy("product").agg(
        F.count(F.lit(1)).alias("n_purchases"),
        F.sum("price").cast("double").alias("revenue"),
        F.count_distinct("user").alias("n_users"),
    )


def purchase_user_spend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per user: purchases, exact spend, distinct products and the largest price."""
    purchases = purchases_only(read_purchase_log(spark, base_dir))
    return purchases.groupBy("user").agg(
        F.count(F.lit(1)).alias("n_purchases"),
        F.sum("price").cast("double").alias("spend"),
        F.count_distinct("product").alias("n_products"),
        F.max("price").cast("double").alias("max_price"),
    )


def purchase_line_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines per parse status, with the number of distinct line texts, to watch feed quality."""
    parsed = read_purchase_log(spark, base_dir)
    return parsed.groupBy("status").agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("line").alias("n_distinct"))


def purchase_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Non-empty log lines that are not purchases: each distinct line once, with its reason and
    how often it occurs, so feed problems can be traced to their source lines."""
    quarantined = quarantined_lines(read_purchase_log(spark, base_dir))
    return quarantined.groupBy("line", "reason").agg(F.count(F.lit(1)).alias("n"))


# The parse rules in SQL, shared by the statements below.
PURCHASE_LINES_SQL = r"""
WITH split_lines AS (
  SELECT line, string_split(line, ',') AS f FROM purchases
), status_lines AS (
  SELECT line, f,
         CASE WHEN line = '' THEN 'empty'
              WHEN len(f) < 3 THEN 'short'
              WHEN NOT regexp_full_match(trim(f[3]), '[+-]?[0-9]+(\.[0-9]+)?') THEN 'bad_price'
              WHEN len(f) > 3 THEN 'extra_fields'
              ELSE 'ok' END AS status
  FROM split_lines
), bought AS (
  SELECT f[1] AS "user", f[2] AS product, TRY_CAST(trim(f[3]) AS DECIMAL(38,6)) AS price
  FROM status_lines WHERE status IN ('ok', 'extra_fields')
)
"""

PURCHASE_SUMMARY_SQL = PURCHASE_LINES_SQL + """
, per_product AS (SELECT product, count(*) AS n FROM bought GROUP BY product)
SELECT (SELECT count(*) FROM bought) AS purchases,
       (SELECT count(DISTINCT "user") FROM bought) AS unique_users,
       (SELECT CAST(coalesce(sum(price), 0) AS DOUBLE) FROM bought) AS revenue,
       (SELECT product FROM per_product ORDER BY n DESC, product LIMIT 1) AS top_product,
       (SELECT n FROM per_product ORDER BY n DESC, product LIMIT 1) AS top_count
"""

PURCHASE_PRODUCT_COUNTS_SQL = PURCHASE_LINES_SQL + """
SELECT product, count(*) AS n_purchases, CAST(sum(price) AS DOUBLE) AS revenue,
       count(DISTINCT "user") AS n_users
FROM bought GROUP BY product
"""

PURCHASE_USER_SPEND_SQL = PURCHASE_LINES_SQL + """
SELECT "user", count(*) AS n_purchases, CAST(sum(price) AS DOUBLE) AS spend,
       count(DISTINCT product) AS n_products, CAST(max(price) AS DOUBLE) AS max_price
FROM bought GROUP BY "user"
"""

PURCHASE_LINE_VALIDATION_SQL = PURCHASE_LINES_SQL + """
SELECT status, count(*) AS n, count(DISTINCT line) AS n_distinct
FROM status_lines GROUP BY status
"""

PURCHASE_QUARANTINE_SQL = PURCHASE_LINES_SQL + """
SELECT line, status AS reason, count(*) AS n
FROM status_lines WHERE status IN ('short', 'bad_price')
GROUP BY line, status
"""
