"""Forecasts, groups of users and related pages against their laws and plain re-statements."""

import math
import os
from collections import Counter
from datetime import date, timedelta

import numpy as np
import pandas as pd
from larkspur.operators.clusters import group_vectors
from larkspur.operators.forecast import forecast_days
from larkspur.plans.daily import daily_amount_forecast
from larkspur.plans.pages import page_related_pages
from larkspur.plans.recommendations import user_taste_clusters


def test_forecast_beats_last_week(spark, data_root):
    rows = daily_amount_forecast(spark, os.path.join(data_root, "sf0.1")).toPandas()
    assert (rows.groupby("product").size() == 14).all() and not rows.duplicated(["product", "kind", "day"]).any()
    assert (rows["forecast"].dropna() >= 0).all() and rows.loc[rows["kind"] == "future", "actual"].isna().all()
    raw = pd.read_parquet(os.path.join(data_root, "sf0.1", "daily_amounts.parquet")).dropna(subset=["amount", "dt"])
    raw["day"] = pd.to_datetime(raw["dt"].str.strip(), format="%Y-%m-%d", errors="coerce").fillna(
        pd.to_datetime(raw["dt"].str.strip(), format="%Y/%m/%d", errors="coerce")).fillna(
        pd.to_datetime(raw["dt"].str.strip(), format="%d-%m-%Y", errors="coerce"))
    totals = raw.groupby([raw["product"].str.strip().str.lower(), "day"])["amount"].sum()
    test = rows[rows["kind"] == "test"]
    day = pd.to_datetime(test["day"])
    amount = lambda days: np.array([totals.get(key, 0) for key in zip(test["product"], days)])
    assert (amount(day) == test["actual"]).all()
    assert (test["forecast"] - test["actual"]).abs().mean() <= 0.9 * np.abs(amount(day - timedelta(days=7)) - test["actual"]).mean()


def test_weekly_pattern_is_followed(spark):
    first = date(2024, 1, 1)
    rows = [("weekly", first + timedelta(days=i), 100 if i % 7 == 5 else 10) for i in range(28)]
    rows += [("once", first, 28), ("later", first + timedelta(days=30), 5)]
    df = spark.createDataFrame(rows, "name string, day date, amount long")
    got = {(r.name, (r.day - first).days): r.forecast for r in forecast_days(df, "name", "day", "amount", first, first + timedelta(days=27)).collect()}
    assert {k: round(v, 6) for k, v in got.items() if k[0] == "weekly"} == {("weekly", i): 100 if i % 7 == 5 else 10 for i in range(28, 35)}
    assert all(v >= 0 for v in got.values()) and {k[0] for k in got} == {"weekly", "once"}
    one = forecast_days(df.where("name = 'once'"), "name", "day", "amount", first, first).collect()
    assert [r.forecast for r in one] == [28.0] * 7
    assert forecast_days(df, "name", "day", "amount", first, first - timedelta(days=1)).count() == 0


def test_user_groups(spark, sf001):
    rows = user_taste_clusters(spark, sf001).toPandas().sort_values("user_id")
    points, own = np.array(rows["shares"].tolist()), rows["cluster"].to_numpy()
    sizes = np.bincount(own, minlength=5)
    assert points.shape[1] == 19 and len(sizes) == 5 and (np.diff(sizes) <= 0).all() and sizes[-1] > 0
    centres = np.array([points[own == c].mean(0) for c in range(5)])
    apart = np.sqrt(((points[:, None] - centres) ** 2).sum(2))
    assert np.allclose(apart[np.arange(len(own)), own], rows["distance"], atol=1e-6)
    assert (apart.argmin(1) != own).mean() <= 0.01
    again = user_taste_clusters(spark, sf001).toPandas().sort_values("user_id")
    assert (again["cluster"].to_numpy() == own).all() and (again["distance"].to_numpy() == rows["distance"].to_numpy()).all()


def test_groups_of_few_and_equal_vectors(spark):
    df = spark.createDataFrame([(i, [float(i % 3), 0.0]) for i in range(7)], "id int, v array<double>")
    rows = group_vectors(df, 5, "v").collect()
    assert len(rows) == 7 and len({(r.cluster, r.v[0]) for r in rows}) == 3 and all(r.distance == 0 for r in rows)
    far = spark.createDataFrame([(i, [float(i)]) for i in (0, 0, 0, 1, 100, 200, 300, 400)], "id int, v array<double>")
    assert {r.id: r.cluster for r in group_vectors(far, 5, "v", sample=5).collect()}.keys() == {0, 1, 100, 200, 300, 400}
    assert len({r.cluster for r in group_vectors(far, 5, "v", sample=5).collect()}) == 5
    assert group_vectors(df.where("false"), 5, "v").count() == 0


def _search(texts, k):
    """Every text scored for every query."""
    count, mean = len(texts), sum(len(w) for _, _, w in texts) / len(texts)
    held = Counter(w for _, _, words in texts for w in set(words))
    found = {}
    for key, query, _ in texts:
        scores = []
        for other, _, words in texts:
            times = Counter(words)
            parts = [math.log(1 + (count - held[w] + 0.5) / (held[w] + 0.5)) * 2.2 * times[w] / (times[w] + 0.3 + 0.9 * len(words) / mean)
                     for w in set(query) if times[w]]
            if other != key and parts:
                scores.append((-round(sum(parts), 6), other))
        found |= {(key, rank): (other, -s) for rank, (s, other) in enumerate(sorted(scores)[:k], 1)}
    return found


def _assert_same(got, want):
    assert got.keys() == want.keys()
    for place, (_, score) in want.items():
        assert abs(got[place][1] - score) <= 2e-6
    assert sum(got[p][0] == want[p][0] for p in want) >= 0.999 * len(want)  # a last digit may turn a tie
