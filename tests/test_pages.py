import math

import pytest
from pyspark.sql import functions as F
from larkspur.plans import pages as PG
from tests.oracle import assert_same_rows, duck_rows

EXACT = [
    ("page_numeric_features", PG.page_numeric_features, PG.PAGE_NUMERIC_FEATURES_SQL),
    ("page_feature_describe", PG.page_feature_describe, PG.PAGE_FEATURE_DESCRIBE_SQL),
    ("page_marker_counts", PG.page_marker_counts, PG.PAGE_MARKER_COUNTS_SQL),
    ("page_unknown_category_rows", PG.page_unknown_category_rows, PG.PAGE_UNKNOWN_CATEGORY_ROWS_SQL),
    ("page_category_label_rates", PG.page_category_label_rates, PG.PAGE_CATEGORY_LABEL_RATES_SQL),
    ("page_label_index", PG.page_label_index, PG.PAGE_LABEL_INDEX_SQL),
    ("page_keyed_split", PG.page_keyed_split, PG.PAGE_KEYED_SPLIT_SQL),
    ("page_prediction_metrics", PG.page_prediction_metrics, PG.PAGE_PREDICTION_METRICS_SQL),
    ("page_roc_auc", PG.page_roc_auc, PG.PAGE_ROC_AUC_SQL),
    ("page_vector_index", PG.page_vector_index, PG.PAGE_VECTOR_INDEX_SQL),
]


@pytest.mark.parametrize("name,job,sql", EXACT, ids=[e[0] for e in EXACT])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_page_jobs_match_sql(spark, data_root, folder, name, job, sql):
    base = f"{data_root}/{folder}"
    assert_same_rows(job(spark, base), sql, base)


def test_inferred_types(spark, sf001, tmp_out):
    got = {r.column: r.inferred_type for r in PG.page_inferred_types(spark, sf001, tmp_out + "/tsv").collect()}
    assert got["alchemy_category_score"] == "string"
    assert got["is_news"] == "string" and got["news_front_page"] == "string"
    assert got["label"] == "int" and got["urlid"] == "int" and got["framebased"] == "int"
    assert got["avglinksize"] == "double" and got["spelling_errors_ratio"] == "double"
    assert got["url"] == "string" and got["boilerplate"] == "string"
    positions = [r.position for r in PG.page_inferred_types(spark, sf001, tmp_out + "/tsv2").collect()]
    assert positions == list(range(1, 28))


def test_quantile_buckets_laws(spark, sf001):
    rows = PG.page_quantile_buckets(spark, sf001).collect()
    by_slot = {}
    for r in rows:
        by_slot.setdefault(r.slot, []).append(r)
    assert sorted(by_slot) == list(range(21))
    _, values = duck_rows("SELECT " + ", ".join(
        PG._PREPARED_SQL.format(c=c) for c in PG.PAGE_FEATURES) + " FROM page_examples WHERE label IS NOT NULL", sf001)
    n = len(values)
    for slot, buckets in by_slot.items():
        buckets.sort(key=lambda r: r.bucket)
        assert buckets[0].low == -math.inf and buckets[-1].high == math.inf
        assert len(buckets) <= 100
        col = sorted(v[slot] for v in values)
        for j, b in enumerate(buckets[1:], start=1):
            assert b.low == buckets[j - 1].high and b.low > buckets[j - 1].low
            assert b.low in col
        if len(set(col)) == 1:
            assert [(b.low, b.high) for b in buckets] == [(-math.inf, col[0]), (col[0], math.inf)]


def test_keyed_split_ignores_partitioning(spark, sf001):
    from larkspur.operators.features import keyed_split_is_train
    pages = spark.read.parquet(sf001 + "/page_examples.parquet").select("urlid")
    a = {r.urlid: r.t for r in pages.select("urlid", keyed_split_is_train(F.col("urlid")).alias("t")).collect()}
    b = {r.urlid: r.t for r in pages.repartition(7).orderBy(F.rand(3))
         .select("urlid", keyed_split_is_train(F.col("urlid")).alias("t")).collect()}
    assert a == b
    ids = spark.range(20000).withColumnRenamed("id", "urlid")
    share = ids.agg(F.avg(keyed_split_is_train(F.col("urlid")).cast("double"))).collect()[0][0]
    assert 0.79 <= share <= 0.81


def _quality(out):
    row = out.agg(F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("acc"),
                  F.avg("label").alias("share1"), F.count(F.lit(1)).alias("n")).collect()[0]
    return row.acc, max(row.share1, 1 - row.share1), row.n


def test_bucket_label_rates_count_every_page(spark, sf001):
    rows = PG.page_bucket_label_rates(spark, sf001).collect()
    prepared = PG.page_numeric_features(spark, sf001).collect()
    features = {r.feature for r in rows}
    assert features == set(PG.PAGE_FEATURES) - {"is_news", "news_front_page"}
    for r in rows:
        slot = PG.PAGE_FEATURES.index(r.feature)
        inside = [p.label for p in prepared if r.low <= p.features[slot] < r.high]
        assert (r.n_pages, r.n_evergreen) == (len(inside), sum(inside))
        assert r.evergreen_share == (sum(inside) / len(inside) if inside else None)
