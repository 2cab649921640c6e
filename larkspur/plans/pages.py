"""Jobs over labelled web pages (table ``page_examples``) that are not model fits.

"Prepared" pages are the pages with a label, with the 21 numeric features below read as
doubles: text that is not a number (such as the marker '?'), null and NaN become 0.0, while
-1 stays -1.0.  The label becomes a double.
"""

from __future__ import annotations

import math
import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur.functions.text import tokenize
from larkspur.operators.features import (
    apply_buckets, fit_quantile_buckets, frequency_ranks, keyed_split_is_train,
    number_or_zero, numeric_columns, quantile_boundaries, vector_categories,
)
from larkspur.operators.metrics import prediction_metrics, roc_auc
from larkspur.operators.text_search import search_texts
from larkspur.session import scratch_dir
from larkspur.sources.delimited import infer_types_by_round_trip
from larkspur.sources.tables import read_table

# The 21 page features in vector slot order.
PAGE_FEATURES = [
    "avglinksize", "commonlinkratio_1", "commonlinkratio_2", "commonlinkratio_3",
    "commonlinkratio_4", "compression_ratio", "embed_ratio", "framebased", "frameTagRatio",
    "hasDomainLink", "html_ratio", "image_ratio", "is_news", "lengthyLinkDomain",
    "linkwordscore", "news_front_page", "non_markup_alphanum_characters", "numberOfLinks",
    "numwords_in_url", "parametrizedLinkRatio", "spelling_errors_ratio",
]
# Identifier and free-text columns that are never features.
PAGE_NON_FEATURES = ["url", "urlid", "boilerplate", "alchemy_category", "alchemy_category_score"]
# Text columns checked for the missing-value marker.
PAGE_TEXT_COLUMNS = ["url", "boilerplate", "alchemy_category", "alchemy_category_score",
                     "is_news", "news_front_page"]
MISSING_MARKER = "?"
SPLIT_SEED = 42


def read_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "page_examples")


def prepared_columns(pages: DataFrame, features=PAGE_FEATURES) -> DataFrame:
    """Labelled pages with one double column per feature (named as the feature) and a double label."""
    return pages.where(F.col("label").isNotNull()).select(
        "urlid", *[number_or_zero(F.col(c)).alias(c) for c in features],
        F.col("label").cast("double").alias("label"))


def prepare_page_examples(pages: DataFrame, features=PAGE_FEATURES) -> DataFrame:
    """Labelled pages as (urlid, features array of doubles in slot order, label double)."""
    wide = prepared_columns(pages, features)
    return wide.select("urlid", F.array(*features).alias("features"), "label")


def page_numeric_features(spark: SparkSession, base_dir: str) -> DataFrame:
    return prepare_page_examples(read_pages(spark, base_dir))


def _rows_per_slot(one_row: DataFrame, fields: list[str], names: list[str]) -> DataFrame:
    """Turn one wide row with ``<field>_<i>`` columns into one row per slot i."""
    structs = [F.struct(F.lit(i).alias("slot"), F.lit(n).alias("feature"),
                        *[F.col(f"{f}_{i}").alias(f) for f in fields])
               for i, n in enumerate(names)]
    return one_row.select(F.inline(F.array(*structs)))


def page_feature_describe(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per prepared feature: rows, mean, sample standard deviation, minimum and maximum (one pass)."""
    wide = prepared_columns(read_pages(spark, base_dir))
    aggs = []
    for i, c in enumerate(PAGE_FEATURES):
        aggs += [F.count(c).alias(f"n_{i}"), F.avg(c).alias(f"mean_{i}"),
                 F.stddev_samp(c).alias(f"stddev_{i}"), F.min(c).alias(f"min_{i}"),
                 F.max(c).alias(f"max_{i}")]
    return _rows_per_slot(wide.agg(*aggs), ["n", "mean", "stddev", "min", "max"], PAGE_FEATURES)


def page_marker_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per text column: rows holding exactly '?', null rows and all rows (one pass)."""
    pages = read_pages(spark, base_dir)
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for i, c in enumerate(PAGE_TEXT_COLUMNS):
        aggs += [F.count_if(F.col(c) == MISSING_MARKER).alias(f"n_marker_{i}"),
                 F.count_if(F.col(c).isNull()).alias(f"n_null_{i}")]
    row = pages.agg(*aggs)
    structs = [F.struct(F.lit(c).alias("column"), F.col(f"n_marker_{i}").alias("n_marker"),
                        F.col(f"n_null_{i}").alias("n_null"), F.col("n_rows").alias("n_rows"))
               for i, c in enumerate(PAGE_TEXT_COLUMNS)]
    return row.select(F.inline(F.array(*structs)))


def page_unknown_category_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pages whose category is exactly the marker '?' (pushed down to the Parquet scan)."""
    pages = read_pages(spark, base_dir)
    return (pages.where(F.col("alchemy_category") == MISSING_MARKER)
            .select("urlid", "url", "alchemy_category_score", "label"))


def page_category_label_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per stored category ('?' included): pages, labelled pages, evergreen share and mean score."""
    pages = read_pages(spark, base_dir)
    labelled = F.col("label").isNotNull()
    score = F.nanvl(F.col("alchemy_category_score").try_cast("double"), F.lit(None).cast("double"))
    return pages.groupBy("alchemy_category").agg(
        F.count(F.lit(1)).alias("n_pages"),
        F.count_if(labelled).alias("n_labelled"),
        (F.count_if(F.col("label") == 1) / F.when(F.count_if(labelled) > 0, F.count_if(labelled)))
        .alias("evergreen_share"),
        F.avg(score).alias("mean_score"),
    )


def page_label_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Label to class index, most frequent first, ties to the smaller label text."""
    pages = read_pages(spark, base_dir).where(F.col("label").isNotNull())
    ranks, _ = frequency_ranks(pages.select(F.col("label").cast("string").alias("label")), "label")
    return ranks.select(F.col("value").cast("int").alias("label"),
                        F.col("index").cast("double").alias("label_index"), "n")


def page_vector_index(spark: SparkSession, base_dir: str, max_categories: int = 20) -> DataFrame:
    """Categorical prepared features (at most 20 distinct values) and their category indexes."""
    prepared = prepare_page_examples(read_pages(spark, base_dir))
    return vector_categories(prepared, "features", PAGE_FEATURES, max_categories)


def bucket_rows(splits_per_column: list[list[float]], names: list[str]) -> list[tuple]:
    """(slot, feature, bucket, low, high) rows from boundary lists; bucket k is low <= x < high."""
    rows = []
    for slot, (name, splits) in enumerate(zip(names, splits_per_column)):
        for b in range(len(splits) - 1):
            rows.append((slot, name, b, float(splits[b]), float(splits[b + 1])))
    return rows


def page_quantile_buckets(spark: SparkSession, base_dir: str, num_buckets: int = 100,
                          relative_error: float = 0.001) -> DataFrame:
    """Up to 100 equal-count buckets per prepared feature, learned with rank error 0.001 * n."""
    wide = prepared_columns(read_pages(spark, base_dir))
    splits = quantile_boundaries(wide, PAGE_FEATURES, num_buckets, relative_error)
    return spark.createDataFrame(bucket_rows(splits, PAGE_FEATURES),
                                 "slot int, feature string, bucket int, low double, high double")


def page_bucket_label_rates(spark: SparkSession, base_dir: str, num_buckets: int = 100,
                            relative_error: float = 0.001) -> DataFrame:
    """The evergreen share in each equal-count bucket of every column that is stored as a number.

    A page adds one to one bucket of each column; only these counts are shuffled.
    """
    pages = read_pages(spark, base_dir).where(F.col("label").isNotNull())
    names = numeric_columns(pages, without=["label", "urlid"])
    wide = pages.select("label", *(number_or_zero(F.col(c)).alias(c) for c in names))
    fitted = fit_quantile_buckets(wide, names, num_buckets, relative_error)
    # a column with one bucket has a second, padded boundary at the largest double
    splits = [[-math.inf, math.inf] if s[1] == sys.float_info.max else s for s in fitted.getSplitsArray()]
    counts = (apply_buckets(fitted, wide).withColumnsRenamed({f"{c}_bucket": c for c in names})
              .unpivot("label", names, "feature", "bucket").groupBy("feature", F.col("bucket").cast("int").alias("bucket"))
              .agg(F.count("*").alias("n_pages"), F.count_if(F.col("label") == 1).alias("n_evergreen")))
    buckets = spark.createDataFrame(bucket_rows(splits, names), "slot int, feature string, bucket int, low double, high double")
    count = lambda c: F.coalesce(c, F.lit(0)).alias(c)
    return (buckets.join(counts, ["feature", "bucket"], "left")
            .select("feature", "bucket", "low", "high", count("n_pages"), count("n_evergreen"))
            .withColumn("evergreen_share", F.try_divide("n_evergreen", "n_pages")))


def page_keyed_split(spark: SparkSession, base_dir: str, train_ratio: float = 0.8,
                     seed: int = SPLIT_SEED) -> DataFrame:
    """About 80/20 train/test by a hash of (seed, urlid): independent of partitioning and order."""
    pages = read_pages(spark, base_dir).where(F.col("label").isNotNull())
    is_train = keyed_split_is_train(F.col("urlid"), train_ratio, seed)
    return pages.select("urlid", F.when(is_train, "train").otherwise("test").alias("split"))


def page_prediction_metrics(spark: SparkSession, base_dir: str, threshold: float = 2.5) -> DataFrame:
    """Confusion counts, accuracy, MSE and R2 of the stand-in rule avglinksize > 2.5 on labelled pages."""
    pages = read_pages(spark, base_dir).where(F.col("label").isNotNull())
    scored = pages.select(F.when(F.col("avglinksize") > threshold, 1.0).otherwise(0.0).alias("prediction"),
                          F.col("label").cast("double").alias("label"))
    return prediction_metrics(scored)


def page_roc_auc(spark: SparkSession, base_dir: str, score: str = "commonlinkratio_1") -> DataFrame:
    """Exact ROC AUC of a page column as a score against the label, on labelled pages."""
    pages = read_pages(spark, base_dir).where(F.col("label").isNotNull())
    return roc_auc(pages, score, "label")


def page_inferred_types(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the pages as headed tab-separated text, read them back inferring types, list the types."""
    out_dir = out_dir or scratch_dir(spark, "page-examples-tsv")
    return infer_types_by_round_trip(read_pages(spark, base_dir), out_dir)


# A double that is finite or infinite is a number; NaN is neither (checked this way because
# isnan does not recognise every NaN bit pattern stored in Parquet).
_NUMBER_SQL = "CASE WHEN isfinite({v}) OR isinf({v}) THEN {v} END"
_PREPARED_SQL = "coalesce(" + _NUMBER_SQL.format(v="TRY_CAST({c} AS DOUBLE)") + ", 0.0)"


def page_related_pages(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """``url, rank, related_url, score``: the ``k`` other pages whose bodies best answer each page's title."""
    text = F.from_json("boilerplate", "title string, body string")
    words = lambda part: tokenize(F.coalesce(text[part], F.lit("")))
    pages = read_pages(spark, base_dir).select("url", words("title").alias("title"), words("body").alias("body"))
    found = search_texts(pages, k, "url", "title", "body")
    return found.select(F.col("key").alias("url"), "rank", F.col("found").alias("related_url"), "score")


PAGE_NUMERIC_FEATURES_SQL = (
    "SELECT urlid, [" + ", ".join(_PREPARED_SQL.format(c=c) for c in PAGE_FEATURES)
    + "] AS features, CAST(label AS DOUBLE) AS label FROM page_examples WHERE label IS NOT NULL")

PAGE_FEATURE_DESCRIBE_SQL = "WITH p AS (SELECT " + ", ".join(
    f"{_PREPARED_SQL.format(c=c)} AS {c}" for c in PAGE_FEATURES) + \
    " FROM page_examples WHERE label IS NOT NULL)\n" + "\nUNION ALL\n".join(
    f"SELECT {i} AS slot, '{c}' AS feature, count({c}) AS n, avg({c}) AS mean, stddev_samp({c}) AS stddev, "
    f"min({c}) AS min, max({c}) AS max FROM p" for i, c in enumerate(PAGE_FEATURES))

PAGE_MARKER_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS \"column\", count(*) FILTER (WHERE {c} = '?') AS n_marker, "
    f"count(*) FILTER (WHERE {c} IS NULL) AS n_null, count(*) AS n_rows FROM page_examples"
    for c in PAGE_TEXT_COLUMNS)

PAGE_UNKNOWN_CATEGORY_ROWS_SQL = """
SELECT urlid, url, alchemy_category_score, label FROM page_examples WHERE alchemy_category = '?'
"""

PAGE_CATEGORY_LABEL_RATES_SQL = """
SELECT alchemy_category, count(*) AS n_pages, count(label) AS n_labelled,
       CAST(count(*) FILTER (WHERE label = 1) AS DOUBLE) / nullif(count(label), 0) AS evergreen_share,
       avg(CASE WHEN isfinite(TRY_CAST(alchemy_category_score AS DOUBLE))
                  OR isinf(TRY_CAST(alchemy_category_score AS DOUBLE))
                THEN TRY_CAST(alchemy_category_score AS DOUBLE) END) AS mean_score
FROM page_examples GROUP BY alchemy_category
"""

PAGE_LABEL_INDEX_SQL = """
SELECT label, CAST(row_number() OVER (ORDER BY count(*) DESC, CAST(label AS VARCHAR)) - 1 AS DOUBLE) AS label_index,
       count(*) AS n
FROM page_examples WHERE label IS NOT NULL GROUP BY label
"""

PAGE_KEYED_SPLIT_SQL = """
SELECT urlid,
       CASE WHEN ('0x' || substr(md5(concat_ws(':', '42', CAST(urlid AS VARCHAR))), 1, 8))::BIGINT
                 < CAST(0.8 * 4294967296 AS BIGINT) THEN 'train' ELSE 'test' END AS split
FROM page_examples WHERE label IS NOT NULL
"""

PAGE_PREDICTION_METRICS_SQL = """
WITH s AS (
  SELECT CASE WHEN avglinksize > 2.5 THEN 1.0 ELSE 0.0 END AS p, CAST(label AS DOUBLE) AS y
  FROM page_examples WHERE label IS NOT NULL
)
SELECT count(*) AS n,
       count(*) FILTER (WHERE p = 1 AND y = 1) AS tp, count(*) FILTER (WHERE p = 0 AND y = 0) AS tn,
       count(*) FILTER (WHERE p = 1 AND y = 0) AS fp, count(*) FILTER (WHERE p = 0 AND y = 1) AS fn,
       CAST(count(*) FILTER (WHERE p = y) AS DOUBLE) / nullif(count(*), 0) AS accuracy,
       avg((p - y) ^ 2) AS mse,
       CASE WHEN sum((y - (SELECT avg(y) FROM s)) ^ 2) > 0
            THEN 1 - sum((p - y) ^ 2) / sum((y - (SELECT avg(y) FROM s)) ^ 2) END AS r2
FROM s
"""

PAGE_ROC_AUC_SQL = """
WITH s AS (SELECT commonlinkratio_1 AS score, label FROM page_examples WHERE label IS NOT NULL),
ranked AS (SELECT score, label, rank() OVER (ORDER BY score) AS lo, count(*) OVER (PARTITION BY score) AS ties FROM s),
c AS (SELECT count(*) FILTER (WHERE label = 1) AS n_pos, count(*) FILTER (WHERE label = 0) AS n_neg FROM s)
SELECT c.n_pos, c.n_neg,
       CASE WHEN c.n_pos > 0 AND c.n_neg > 0 THEN
         (sum(lo + (ties - 1) / 2.0) FILTER (WHERE label = 1) - c.n_pos * (c.n_pos + 1) / 2.0) / (c.n_pos * c.n_neg)
       END AS auc
FROM ranked, c GROUP BY c.n_pos, c.n_neg
"""

PAGE_VECTOR_INDEX_SQL = "WITH p AS (SELECT " + ", ".join(
    f"{_PREPARED_SQL.format(c=c)} AS {c}" for c in PAGE_FEATURES) + \
    " FROM page_examples WHERE label IS NOT NULL), v AS (\n" + "\nUNION\n".join(
    f"SELECT DISTINCT {i} AS slot, '{c}' AS feature, {c} AS value FROM p" for i, c in enumerate(PAGE_FEATURES)) + \
    """)
SELECT CAST(slot AS INTEGER) AS slot, feature, value,
       CAST(row_number() OVER (PARTITION BY slot ORDER BY value <> 0.0, value) - 1 AS INTEGER) AS category
FROM v WHERE slot IN (SELECT slot FROM v GROUP BY slot HAVING count(*) <= 20)
"""
