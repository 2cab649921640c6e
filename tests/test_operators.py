import pandas as pd
import pytest
from pyspark.sql import functions as F

from larkspur.functions.collections import contains_element, explode_array, map_lookup, split_to_array
from larkspur.operators import columns as C
from larkspur.operators import stats as S
from larkspur.plans import daily as D
from larkspur.sources.corpus import read_corpus, write_corpus


def test_stats_on_hand_made_rows(spark):
    df = spark.createDataFrame([("a", "1.10", 3), ("b", "2.20", None), ("a", " 3.30", 5), (None, "x", 1)],
                               "k string, price string, v int")
    assert S.row_count(df).first().n == 4
    assert S.distinct_count(df, "k").first().n_distinct == 2
    assert S.total_amount(df, "price").first().total == 6.6
    assert {(r.k, r["count"]) for r in S.value_counts(df, "k").collect()} == {("a", 2), ("b", 1), (None, 1)}
    assert tuple(S.min_max_mean(df, "v").first()) == (1, 5, 3.0)
    top = S.most_frequent(df, "k", 1).collect()
    assert [(r.k, r["count"]) for r in top] == [("a", 2)]
    tie = spark.createDataFrame([("z",), ("y",), ("z",), ("y",)], "k string")
    assert S.most_frequent(tie, "k").first().k == "y"
    g = S.group_count_mean(spark.createDataFrame([("m", "1"), ("m", "2"), ("m", "x")], "k string, age string"),
                           ["k"], "age", "age").first()
    assert (g["count"], g["mean"]) == (3, 2.0)  # 1.5 rounds half up
    assert S.total_amount(df.limit(0), "price").first().total == 0.0


def test_pivot_and_dates(spark):
    sales = spark.createDataFrame(
        [("p", 1000, "2021-01-02"), ("p", 3000, "2021-01-02"), ("q", 5, "2021-01-01")],
        "product string, amount int, dt string")
    dates = [r.dt for r in S.sorted_dates(sales, "dt").collect()]
    assert dates == ["2021-01-01", "2021-01-02"]
    wide = C.rename_by_position(S.pivot_sum(sales, "product", "dt", "amount", dates), dates)
    got = {r.product: (r.before_1, r.before_2) for r in wide.collect()}
    assert got == {"p": (None, 4000), "q": (5, None)}
    with pytest.raises(Exception, match="not a date: bad"):
        S.sorted_dates(sales.unionByName(sales.limit(1).withColumn("dt", F.lit("bad"))), "dt").collect()


def test_column_operators(spark):
    df = spark.createDataFrame([("1", "?", 1900), (" 1.0", "2.5", 1995), ("one", None, None)],
                               "a string, b string, y int")
    assert C.filter_equals(df, "a", 1.0).count() == 2
    assert C.rows_with_marker(df, "b").count() == 1
    sentinel, rest = C.split_on_sentinel(df, "y")
    assert sentinel.count() == 1 and rest.count() == 2
    assert [r.b for r in C.replace_marker(df, ["b"]).collect()] == [0.0, 2.5, None]


def test_collection_helpers(spark):
    df = spark.createDataFrame([("a", "x,,y,", {"k": "v"}), ("b", None, None)], "n string, s string, m map<string,string>")
    arr = df.select("n", split_to_array(F.col("s")).alias("arr"), map_lookup(F.col("m"), "k").alias("v"))
    rows = {r.n: (r.arr, r.v) for r in arr.collect()}
    assert rows == {"a": (["x", "", "y", ""], "v"), "b": (None, None)}
    exploded = explode_array(arr, ["n"], "arr", position="pos").collect()
    assert [(r.pos, r.element) for r in exploded] == [(0, "x"), (1, ""), (2, "y"), (3, "")]
    assert [r.c for r in arr.select(contains_element(F.col("arr"), "y").alias("c")).collect()] == [True, None]


def test_corpus_round_trip(spark, tmp_out):
    rows = [("top", " no folder \r\n"), ("a/1", "é\n\n"), ("a/b c/%20#?1", "deep"), ("a/b c/_2", None), ("a/.3.gz", "not packed")]
    rows += [(f"many/{i}", "x" * i) for i in range(300)]
    assert write_corpus(spark.createDataFrame(rows, "path string, text string"), tmp_out + "/posts") == len(rows)
    got = {r.path: (r["class"], r.text) for r in read_corpus(spark, "file:" + tmp_out + "/posts").collect()}
    assert got == {p: (("/" + p).split("/")[-2], t or "") for p, t in rows}


def test_daily_wide_features_match_a_brute_force(spark, sf001):
    got = D.daily_wide_features(spark, sf001).toPandas().set_index("product").sort_index()
    raw = pd.read_parquet(sf001 + "/daily_amounts.parquet")
    raw["product"] = raw["product"].str.strip().str.lower()

    def day(t):
        if t is None:
            return None
        t = t.strip()
        for fmt in ("%Y-%m-%d", "%Y/%m/%d", "%d-%m-%Y"):
            try:
                return pd.to_datetime(t, format=fmt).date()
            except ValueError:
                pass
        return None
    raw["day"] = raw["dt"].map(day)
    raw = raw.dropna(subset=["day", "amount"])
    days = sorted(raw["day"].unique())
    want = raw.groupby(["product", "day"])["amount"].sum().unstack("day").reindex(columns=days)
    want.columns = [f"before_{i}" for i in range(1, len(days) + 1)]
    want = want.sort_index()
    assert list(got.columns) == list(want.columns)
    assert list(got.index) == list(want.index)
    pd.testing.assert_frame_equal(got.astype("float64"), want.astype("float64"), check_names=False)


def test_daily_wide_rejects_too_many_days(spark):
    long = spark.createDataFrame([("p", i, 1) for i in range(5)], "product string, day int, amount int")
    with pytest.raises(ValueError):
        D.daily_wide(long, "product", "day", "amount", max_days=3)


def test_versions_are_added_never_removed(spark, tmp_out):
    import os

    from larkspur.sources.sinks import latest_version, write_version
    assert latest_version(spark, tmp_out + "/t") is None
    a = write_version(spark.createDataFrame([(1,)], "x int"), tmp_out + "/t")
    b = write_version(spark.createDataFrame([(2,)], "x int"), tmp_out + "/t")
    assert latest_version(spark, tmp_out + "/t").endswith(os.path.basename(b))
    assert os.path.exists(a.replace("file:", "")) and [r.x for r in spark.read.parquet(b).collect()] == [2]
