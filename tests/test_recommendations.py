"""Recommendations against their laws and plain re-statements."""

import math
import os

import numpy as np
import pandas as pd

from larkspur.operators import tastes
from larkspur.operators.ratings import latest_per_pair, valid_ratings
from larkspur.operators.tastes import fit_tastes, recommend, similar_films
from larkspur.plans.recommendations import movie_similar_movies, rating_holdout_predictions, user_movie_recommendations


def _current(base_dir):
    rows = pd.read_parquet(os.path.join(base_dir, "ratings.parquet"))
    rows = rows[rows["rating"].between(1, 5)].sort_values(["rated_at", "rating"]).drop_duplicates(["user_id", "movie_id"], keep="last")
    return rows.astype({"rating": int})


def _similar(rows, k=10):
    """Every pair of films, compared by all of their users."""
    films = {m: dict(zip(g["user_id"], g["rating"])) for m, g in rows.groupby("movie_id")}
    norm = {m: math.sqrt(sum(r * r for r in g.values())) for m, g in films.items()}
    found = set()
    for m, own in films.items():
        near = []
        for other, theirs in films.items():
            common = own.keys() & theirs.keys()
            if other != m and common:
                near.append((-round(sum(own[u] * theirs[u] for u in common) / (norm[m] * norm[other]), 6), other, len(common)))
        found |= {(m, rank, other, -s, n) for rank, (s, other, n) in enumerate(sorted(near)[:k], 1)}
    return found


def test_similar_movies(spark, sf0001):
    assert {tuple(r) for r in movie_similar_movies(spark, sf0001).collect()} == _similar(_current(sf0001))


def test_similar_films_of_users_with_many_films(spark):
    rows = pd.DataFrame([(u, m, 1 + (u * m) % 5) for u in range(6) for m in range(60) if u == 0 or m % (u + 1) == 0],
                        columns=["user_id", "movie_id", "rating"])
    got = similar_films(spark.createDataFrame(rows), piece=7)
    assert {tuple(r) for r in got.collect()} == _similar(rows)
    assert similar_films(spark.createDataFrame(rows).where("false")).count() == 0


def test_recommendations_keep_their_laws(spark, sf001):
    got = user_movie_recommendations(spark, sf001).toPandas()
    again = user_movie_recommendations(spark, sf001).toPandas()
    order = ["user_id", "rank"]
    assert got.sort_values(order, ignore_index=True).equals(again.sort_values(order, ignore_index=True))
    rows = _current(sf001)
    rated = rows.groupby("user_id")["movie_id"].agg(set)
    films = rows["movie_id"].nunique()
    for user, mine in got.sort_values(order).groupby("user_id"):
        assert mine["rank"].tolist() == list(range(1, min(10, films - len(rated[user])) + 1))
        assert mine["movie_id"].is_unique and not rated[user] & set(mine["movie_id"])
        assert (mine["predicted_rating"].diff().dropna() <= 0).all()
    assert set(got["user_id"]) == {u for u, m in rated.items() if len(m) < films}
    valid = pd.read_parquet(os.path.join(sf001, "ratings.parquet"))
    valid = valid[valid["rating"].between(1, 5)]
    assert got["movie_id"].map(valid.groupby("movie_id")["rating"].mean()).mean() > valid["rating"].mean() + 0.3
    own = valid.groupby("user_id")["rating"].agg(["mean", "size"])
    own = own[own["size"] >= 20].join(got.groupby("user_id")["predicted_rating"].mean())
    assert own["mean"].corr(own["predicted_rating"]) > 0.5


def test_blocks_change_no_recommendation(spark, sf0001):
    current = latest_per_pair(valid_ratings(spark.read.parquet(os.path.join(sf0001, "ratings.parquet")))).persist()
    model = fit_tastes(current, turns=1)
    whole, cut = recommend(model, current), recommend(model, current, users_at_once=20, films_at_once=5)
    assert {tuple(r) for r in whole.collect()} == {tuple(r) for r in cut.collect()}
    current.unpersist()


def test_held_out_ratings_are_predicted_better_than_by_the_film(spark, sf001, tmp_out):
    got = rating_holdout_predictions(spark, sf001).toPandas()
    rows = pd.read_parquet(os.path.join(sf001, "ratings.parquet"))
    rows = rows[rows["rating"].between(1, 5)].drop_duplicates().sort_values(["user_id", "rated_at", "movie_id", "rating"])
    test = rows.groupby("user_id").cumcount() < 10
    assert len(got) == test.sum()
    train = rows[~test]
    known = got["user_id"].isin(train["user_id"]) & got["movie_id"].isin(train["movie_id"])
    assert (got["prediction"].notna() == known).all()
    film = got["movie_id"].map(train.groupby("movie_id")["rating"].mean())
    error = lambda p: ((p - got["rating"])[known] ** 2).mean() ** 0.5
    assert error(got["prediction"]) < error(film)

    # ratings changed for the test: held-out values must not matter
    changed = spark.createDataFrame(rows.assign(rating=rows["rating"].where(~test, 3).astype(int)))
    changed.write.parquet(os.path.join(tmp_out, "ratings.parquet"))
    keys = ["user_id", "movie_id", "rated_at"]
    other = rating_holdout_predictions(spark, tmp_out).toPandas()
    both = got.drop_duplicates(keys, keep=False).merge(other.drop_duplicates(keys, keep=False), on=keys)
    assert len(both) > 0.9 * len(got)
    assert ((both["prediction_x"] == both["prediction_y"]) | both["prediction_x"].isna() & both["prediction_y"].isna()).all()


def test_films_without_promise_are_not_scored_for_every_user(spark, monkeypatch):
    random = np.random.default_rng(4)
    schema = "id long, bias long, taste array<long>"
    made = lambda n, bias: [(i, bias(i), random.integers(-900, 900, 3).tolist()) for i in range(n)]
    users, films = made(30, lambda i: 10 * i), made(200, lambda i: 4000 - i if i % 10 == 0 else -4000)
    rated = [(u, 10 * f) for u in range(30) for f in range(u % 3 * 4)] + [(29, 10 * f) for f in range(20)]
    kept, written = {}, tastes._written
    monkeypatch.setattr(tastes, "_written", lambda df, name: kept.setdefault(name, written(df, name)))
    model = tastes.Tastes(spark.createDataFrame(users, schema), spark.createDataFrame(films, schema), 12000)
    got = recommend(model, spark.createDataFrame(rated, "user_id long, movie_id long"), k=5, films_at_once=20)
    want = set()
    for u, bias, taste in users:
        scores = sorted((-(np.dot(taste, t) + 4096 * (12000 + bias + b)), f) for f, b, t in films if (u, f) not in rated)
        want |= {(u, rank, f, max(1.0, min(5.0, float(-s / 4096 ** 2)))) for rank, (s, f) in enumerate(scores[:5], 1)}
    assert {tuple(r) for r in got.collect()} == want
    # only the user who rated all good films looks further
    assert {r.user_id for r in kept["first-films"].where("size(blocks) > 0").collect()} == {29}
