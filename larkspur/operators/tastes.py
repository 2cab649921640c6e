"""Matrix factorisation of ratings: how much users and films deviate, and what tastes they share.

A rating is predicted as the mean of all ratings, plus what is typical of the film and of the
user, plus the product of their taste vectors.  The vectors are fitted by alternating least
squares.  All sums run over whole numbers (values times ``UNIT``), so they don't depend on the
order of rows, reruns give the same model, and a user with a large share of all ratings is
summed up in every task before rows are shuffled.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larkspur.operators.best_matches import ENTRIES, best_matches
from larkspur.operators.numbering import number_rows
from larkspur.session import scratch_dir

# tasks get these functions by value, so executors need no copy of the package
cloudpickle.register_pickle_by_value(sys.modules[__name__])

UNIT = 4096


class Tastes(NamedTuple):
    """``users`` and ``films``: ``id, bias, taste`` in units of 1/UNIT; ``mean``: that of all ratings, likewise."""

    users: DataFrame
    films: DataFrame
    mean: int


def _written(df: DataFrame, name: str) -> DataFrame:
    path = scratch_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _solved(rows: DataFrame, key: str, rank: int, penalty: float) -> DataFrame:
    """The taste of each ``key`` that fits the column ``rest`` best, given the other side's ``taste``."""
    taste = [F.col("taste")[i] for i in range(rank)]
    squares = [(i, j) for i in range(rank) for j in range(i + 1)]
    sums = rows.groupBy(key).agg(F.count("*").alias("n"), *(F.sum(taste[i] * taste[j]).alias(f"s{i}_{j}") for i, j in squares),
                                 *(F.sum(taste[i] * F.col("rest")).alias(f"t{i}") for i in range(rank)))

    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            left = np.zeros((len(batch), rank, rank))
            for i, j in squares:
                left[:, i, j] = left[:, j, i] = batch[f"s{i}_{j}"] / UNIT ** 2
            left += np.eye(rank) * penalty
            right = batch[[f"t{i}" for i in range(rank)]].to_numpy() / UNIT ** 2
            found = np.linalg.solve(left, right[:, :, None])[:, :, 0]
            yield pd.DataFrame({"id": batch[key], "taste": list(np.rint(found * UNIT).astype(np.int64))})

    return sums.mapInPandas(solve, "id long, taste array<long>")


def fit_tastes(ratings: DataFrame, rank: int = 6, turns: int = 4, penalty: float = 8.0, damping: float = 8.0) -> Tastes:
    """Learn from ``user_id, movie_id, rating``, one row for each pair.

    ``penalty`` holds the tastes of users and films with few ratings near zero, ``damping``
    their biases.  Without ratings the model is empty.
    """
    total = ratings.agg(F.sum("rating"), F.count("*")).first()
    mean = round(UNIT * total[0] / total[1]) if total[1] else 0
    rows = ratings.select("user_id", "movie_id", (F.col("rating") * UNIT - mean).cast("long").alias("rest"))
    bias = lambda rows, key: _written(rows.groupBy(key).agg(
        F.rint(F.sum("rest") / (F.count("*") + damping)).cast("long").alias("bias")).withColumnRenamed(key, "id"), "biases")
    films = bias(rows, "movie_id")
    rows = rows.join(films, F.col("movie_id") == F.col("id")).select("user_id", "movie_id", (F.col("rest") - F.col("bias")).alias("rest"))
    users = bias(rows, "user_id")
    rows = _written(rows.join(users, F.col("user_id") == F.col("id")).select(
        "user_id", "movie_id", (F.col("rest") - F.col("bias")).alias("rest")), "rating-rests")

    start = F.array(*(F.pmod(F.xxhash64("id", F.lit(i)), F.lit(UNIT)) - UNIT // 2 for i in range(rank)))
    film_tastes, user_tastes = films.select("id", start.alias("taste")), None
    for _ in range(turns):
        user_tastes = _written(_solved(rows.join(film_tastes, F.col("movie_id") == F.col("id")), "user_id", rank, penalty), "user-tastes")
        film_tastes = _written(_solved(rows.join(user_tastes, F.col("user_id") == F.col("id")), "movie_id", rank, penalty), "film-tastes")
    return Tastes(users.join(user_tastes, "id"), films.join(film_tastes, "id"), mean)


def predict_ratings(pairs: DataFrame, model: Tastes) -> DataFrame:
    """``pairs`` with ``prediction``, from 1 to 5; null where the model knows the user or the film not."""
    user = model.users.select(F.col("id").alias("user_id"), F.col("bias").alias("__user"), F.col("taste").alias("__liked"))
    film = model.films.select(F.col("id").alias("movie_id"), F.col("bias").alias("__film"), F.col("taste").alias("__offered"))
    match = F.aggregate(F.zip_with("__liked", "__offered", lambda a, b: a * b), F.lit(0).cast("long"), lambda a, b: a + b)
    value = (F.lit(model.mean) + F.col("__user") + F.col("__film")) / UNIT + match / UNIT ** 2
    found = pairs.join(film, "movie_id", "left").join(user, "user_id", "left")
    return found.select(*pairs.columns, F.when(value.isNotNull(), F.greatest(F.lit(1.0), F.least(F.lit(5.0), value))).alias("prediction"))


def _best(users: pd.DataFrame, films: pd.DataFrame, k: int, mean: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row of the user, place of the film and score of the ``k`` best of ``films``, sorted by id, that aren't ``known``."""
    # whole numbers far below 2^53, so doubles are exact and equal films tie
    scores = (np.stack(users["taste"]) @ np.stack(films["taste"]).T.astype(float)
              + UNIT * (mean + users["bias"].to_numpy()[:, None] + films["bias"].to_numpy()))
    ids = films["id"].to_numpy()
    for row, known in enumerate(users["known"]):
        if known is not None:
            scores[row, np.searchsorted(ids, known)] = -np.inf
    least = np.partition(scores, -k, axis=1)[:, -k:].min(axis=1) if k < len(ids) else np.full(len(scores), -np.inf)
    user, film = np.nonzero((scores >= least[:, None]) & (scores > -np.inf))
    order = np.lexsort((film, -scores[user, film], user))
    order = order[np.arange(len(order)) - np.searchsorted(user, user[order]) < k]
    return user[order], film[order], scores[user[order], film[order]]


def recommend(model: Tastes, rated: DataFrame, k: int = 10, users_at_once: int = 10_000, films_at_once: int = 4096) -> DataFrame:
    """``user_id, rank, movie_id, predicted_rating``: the ``k`` best films that each user hasn't rated.

    ``rated``: ``user_id, movie_id`` of the pairs to leave out.  Films lie in blocks, the most
    promising first.  All users meet the first block.  Then a user meets only those blocks whose
    ranges of biases and tastes leave room for a film as good as the ``k`` found, so no better
    film is missed.  Ties go to the smaller film id.
    """
    length = F.sqrt(F.aggregate("taste", F.lit(0).cast("long"), lambda a, v: a + v * v))
    usual = model.users.agg(F.avg(length)).first()[0] or 0.0
    promise = F.rint(-UNIT * F.col("bias") - usual * length).cast("long")
    films, _ = number_rows(model.films.select("id", "bias", "taste", promise.alias("promise")), ["promise", "id"], name="place")
    films = _written(films.select("id", "bias", "taste", F.floor((F.col("place") - 1) / films_at_once).alias("block")), "film-blocks")
    front = films.where("block = 0").select("id", "bias", "taste").toPandas().sort_values("id")
    # no product of two tastes exceeds that of their lengths, so what a user of some length can find in a block is bounded too
    lengths = [usual * x for x in (0.5, 0.75, 1.0, 1.25, 1.5, 2.0, 3.0)]
    rank, mean = len(front["taste"].iloc[0]) if len(front) else 0, model.mean
    ranges = films.where("block > 0").groupBy("block").agg(
        F.max("bias"), *(f(F.col("taste")[i]) for f in (F.min, F.max) for i in range(rank)),
        *(F.max(UNIT * F.col("bias") + x * length) for x in lengths)).collect()
    ranges = np.array(ranges, dtype=float).reshape(-1, 2 + 2 * rank + len(lengths))
    block, top_bias, low, high, reach = (x.T for x in np.split(ranges, np.cumsum([1, 1, rank, rank]), axis=1))
    block, reach = block[0].astype(int), np.vstack([reach, np.full(len(ranges), np.inf)])

    def first(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for a in range(0, len(batch), 500):
                some = batch.iloc[a:a + 500]
                user, film, score = _best(some, front, k, mean)
                ends = np.searchsorted(user, np.arange(1, len(some)))
                least = np.full(len(some), -np.inf)
                full = np.bincount(user, minlength=len(some)) == k
                least[full] = score[np.searchsorted(user, np.flatnonzero(full), side="right") - 1]
                taste = np.stack(some["taste"]).astype(float)
                most = np.maximum(taste, 0) @ high + np.minimum(taste, 0) @ low + UNIT * top_bias
                most = np.minimum(most, reach[np.searchsorted(lengths, np.linalg.norm(taste, axis=1))] + 1)  # 1 for rounding
                most += UNIT * (mean + some["bias"].to_numpy()[:, None])
                yield some[["user_id", "bias", "taste"]].assign(
                    films=np.split(front["id"].to_numpy()[film], ends), scores=np.split(score.astype(np.int64), ends),
                    blocks=[block[m] for m in most >= least[:, None]])

    movies = films.select(F.col("id").alias("movie_id"), "block")
    known = rated.join(F.broadcast(movies.where("block = 0")), "movie_id").groupBy("user_id").agg(F.collect_set("movie_id").alias("known"))
    users = _written(model.users.withColumnRenamed("id", "user_id").join(known, "user_id", "left").mapInPandas(
        first, "user_id long, bias long, taste array<long>, films array<long>, scores array<long>, blocks array<long>"), "first-films")

    further = users.select("user_id", "bias", "taste", F.explode("blocks").alias("block"))
    lanes = F.broadcast(further.groupBy("block").agg(F.ceil(F.count("*") / users_at_once).alias("lanes")))
    known = (rated.join(movies.join(lanes, "block").select("movie_id", "block"), "movie_id")
             .groupBy("user_id", "block").agg(F.collect_set("movie_id").alias("known")))
    further = (further.join(known, ["user_id", "block"], "left").join(lanes, "block")
               .withColumn("lane", F.pmod(F.xxhash64("user_id"), "lanes")))
    offered = films.join(lanes, "block").withColumn("lane", F.explode(F.sequence(F.lit(0).cast("long"), F.col("lanes") - 1)))

    def later(users: pd.DataFrame, films: pd.DataFrame) -> pd.DataFrame:
        films, found = films.sort_values("id"), [pd.DataFrame({"user_id": [], "movie_id": [], "predicted": []}, dtype="int64")]
        for a in range(0, len(users) if len(films) else 0, 500):
            some = users.iloc[a:a + 500]
            user, film, score = _best(some, films, k, mean)
            found.append(pd.DataFrame({"user_id": some["user_id"].to_numpy()[user], "movie_id": films["id"].to_numpy()[film],
                                       "predicted": score.astype(np.int64)}))
        return pd.concat(found)

    found = (further.groupBy("lane", "block").cogroup(offered.groupBy("lane", "block"))
             .applyInPandas(later, "user_id long, movie_id long, predicted long"))
    found = found.unionByName(users.select("user_id", F.inline(F.arrays_zip("films", "scores"))).toDF("user_id", "movie_id", "predicted"))
    order = Window.partitionBy("user_id").orderBy(F.desc("predicted"), "movie_id")
    value = F.greatest(F.lit(1.0), F.least(F.lit(5.0), F.col("predicted") / UNIT ** 2))
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("user_id", "rank", "movie_id", value.alias("predicted_rating")))


def similar_films(ratings: DataFrame, k: int = 10, piece: int = ENTRIES) -> DataFrame:
    """``movie_id, rank, similar_id, similarity, n_common``: the ``k`` films with the nearest ratings by cosine.

    ``ratings``: one row for each ``user_id, movie_id``.  Only films that some user rated both
    are similar.  Films are compared in blocks with about ``piece`` ratings.  Similarities are rounded
    to 6 digits; ties go to the smaller id.
    """
    rated = F.collect_list(F.struct("user_id", "rating"))
    films = _written(ratings.groupBy(F.col("movie_id").alias("id")).agg(
        rated.alias("rated"), F.sqrt(F.sum((F.col("rating") * F.col("rating")).cast("long"))).alias("norm"))
        .select("id", F.col("rated.user_id").alias("features"), F.col("rated.rating").alias("weights"), "norm"), "rated-films")
    found = best_matches(films, films, k, piece).withColumn("similarity", F.round(F.col("total") / F.col("norms"), 6))
    order = Window.partitionBy("id").orderBy(F.desc("similarity"), "other")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select(F.col("id").alias("movie_id"), "rank", F.col("other").alias("similar_id"), "similarity", F.col("common").alias("n_common")))
