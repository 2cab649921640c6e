"""What ratings tell about tastes: films for each user, films like a film, held-out predictions, groups of users."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur.operators.clusters import group_vectors
from larkspur.operators.ratings import RATING_COLUMNS, clean_ratings, latest_per_pair, valid_ratings
from larkspur.operators.tastes import fit_tastes, predict_ratings, recommend, similar_films
from larkspur.plans.movies import genre_columns
from larkspur.plans.ratings import holdout_per_user, read_ratings
from larkspur.session import scratch_dir
from larkspur.sources.tables import read_table

log = logging.getLogger("larkspur.recommendations")


def _current(spark: SparkSession, base_dir: str) -> DataFrame:
    path = scratch_dir(spark, "current-ratings")
    latest_per_pair(valid_ratings(read_ratings(spark, base_dir))).write.parquet(path)
    return spark.read.parquet(path)


def user_movie_recommendations(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` films that each user hasn't rated and is predicted to like most, with titles (null if unknown)."""
    current = _current(spark, base_dir)
    best = recommend(fit_tastes(current), current.select("user_id", "movie_id"), k)
    titles = read_table(spark, base_dir, "movies").groupBy("movie_id").agg(F.min("title").alias("title"))
    return best.join(titles, "movie_id", "left").select("user_id", "rank", "movie_id", "title", "predicted_rating")


def movie_similar_movies(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` films whose current ratings are most like those of each film, by the users they share."""
    return similar_films(_current(spark, base_dir), k)


def rating_holdout_predictions(spark: SparkSession, base_dir: str, held_out: int = 10) -> DataFrame:
    """Each user's first ``held_out`` ratings, predicted by a model of all others.

    ``prediction`` is null where the user or the film has no other rating.  The root mean
    squared error goes to the log of ``larkspur.recommendations``.
    """
    split = scratch_dir(spark, "held-out")
    holdout_per_user(clean_ratings(read_ratings(spark, base_dir)), 1, held_out, max_test=2 ** 62).write.parquet(split)
    rows = spark.read.parquet(split)
    model = fit_tastes(latest_per_pair(rows.where("not is_test")))
    path = scratch_dir(spark, "predictions")
    predict_ratings(rows.where("is_test").select(*RATING_COLUMNS), model).write.parquet(path)
    found = spark.read.parquet(path)
    error = found.agg(F.sqrt(F.avg((F.col("prediction") - F.col("rating")) ** 2))).first()[0]
    log.info("root mean squared error on %s held-out ratings a user: %s", held_out, error)
    return found


def user_taste_clusters(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """``user_id, cluster, shares, distance``: users in ``k`` groups by the genres of the films they rate.

    ``shares`` has for each genre, in the order of the film table, the share of the user's
    current ratings whose film has it.  Cluster 0 is the largest.
    """
    films = read_table(spark, base_dir, "movies")
    genres = genre_columns(films)
    shares = F.array(*(F.avg(F.when(F.col(g) == 1, 1.0).otherwise(0.0)) for g in genres))
    path = scratch_dir(spark, "genre-shares")
    (_current(spark, base_dir).select("user_id", "movie_id").join(films.select("movie_id", *genres), "movie_id")
     .groupBy("user_id").agg(shares.alias("shares")).write.parquet(path))
    return group_vectors(spark.read.parquet(path), k, "shares").select("user_id", "cluster", "shares", "distance")
