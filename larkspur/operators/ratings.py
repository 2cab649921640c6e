"""Cleaning and reducing rating events (user_id, movie_id, rating, rated_at)."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RATING_COLUMNS = ["user_id", "movie_id", "rating", "rated_at"]
#: About so many rows meet in one task when exact repeats are collapsed.
ROWS_AT_ONCE = 1 << 18
NULL_RATING, OUT_OF_RANGE = "null rating", "rating out of range"


def is_valid_rating(rating: Column | None = None) -> Column:
    """A rating is valid when it is an integer from 1 to 5 (null is not)."""
    return (F.col("rating") if rating is None else rating).between(1, 5)


def valid_ratings(ratings: DataFrame) -> DataFrame:
    return ratings.where(is_valid_rating()).select(*RATING_COLUMNS)


def clean_ratings(ratings: DataFrame) -> DataFrame:
    """Valid rows with exact repeats collapsed; re-ratings stay as separate rows.

    There are as many tasks as the rows need, so that a task's memory doesn't grow with the table.
    The rows of a user and film lie together, and can be grouped by them without another shuffle.
    """
    tasks = math.ceil(ratings.count() / ROWS_AT_ONCE) or 1
    return valid_ratings(ratings).repartition(tasks, "user_id", "movie_id").distinct()


def quarantine_ratings(ratings: DataFrame) -> DataFrame:
    """Invalid rows, once per distinct row, with the reason."""
    reason = F.when(F.col("rating").isNull(), F.lit(NULL_RATING)).otherwise(F.lit(OUT_OF_RANGE))
    return (ratings.where(~F.coalesce(is_valid_rating(), F.lit(False)))
            .select(*RATING_COLUMNS).distinct().withColumn("reason", reason))


def latest_key(rated_at: Column, rating: Column) -> Column:
    """One long that orders rows by rated_at, then rating: rated_at * 8 + rating.

    Valid ratings (1 to 5) fit in the low three bits, so the maximum of this key is the latest
    row with ties going to the larger rating, and a plain ``max`` over a long keeps the
    reduction a code-generated hash aggregate (a struct maximum would need a sort).
    """
    return F.shiftleft(rated_at.cast("long"), 3) + rating.cast("long")


def latest_per_pair(rows: DataFrame, count_events: bool = False) -> DataFrame:
    """One row per (user_id, movie_id) of valid rows: the rating with the largest rated_at,
    ties to the larger rating.

    A hash aggregate with a map-side partial step, so many re-ratings of one pair, or one
    user with a large share of all rows, are reduced before the shuffle.
    """
    aggs = [F.max(latest_key(F.col("rated_at"), F.col("rating"))).alias("__latest")]
    if count_events:
        aggs.append(F.count(F.lit(1)).alias("n_events"))
    out = rows.groupBy("user_id", "movie_id").agg(*aggs)
    cols = ["user_id", "movie_id",
            F.col("__latest").bitwiseAND(F.lit(7)).cast("int").alias("rating"),
            F.shiftright(F.col("__latest"), 3).alias("rated_at")]
    if count_events:
        cols.append("n_events")
    return out.select(*cols)


def upsert_latest(current: DataFrame, batch: DataFrame) -> DataFrame:
    """Merge a batch into a current-ratings table keyed by (user_id, movie_id).

    Per pair the row with the largest rated_at among table and batch wins, ties to the larger
    rating; new pairs are inserted and no pair is deleted.  Merging the same batch again gives
    the same table.
    """
    both = current.select(*RATING_COLUMNS).unionByName(batch.select(*RATING_COLUMNS))
    return latest_per_pair(both).select(*RATING_COLUMNS)


def per_movie_stats(clean: DataFrame) -> DataFrame:
    """Per film over clean ratings: n_ratings, n_raters, rating_sum, min_rating, max_rating."""
    pairs = clean.groupBy("movie_id", "user_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("rating").alias("sum"), F.min("rating").alias("min"), F.max("rating").alias("max"))
    return pairs.groupBy("movie_id").agg(
        F.sum("n").alias("n_ratings"),
        F.count("user_id").alias("n_raters"),
        F.sum("sum").alias("rating_sum"),
        F.min("min").alias("min_rating"),
        F.max("max").alias("max_rating"),
    )
