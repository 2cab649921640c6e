"""Streaming rating jobs: clean ingest, running per-film counts and daily counts.

Rows arrive mostly in time order but up to 20 days late.  Exact repeats are dropped with
a stateful de-duplication keyed by the whole row.  The ingest and the film counts take rows
of any age, so their state grows with the distinct ratings and is kept on disk.  The daily
counts drop a day's state once no row of that day may arrive any more.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur.operators.ratings import NULL_RATING, OUT_OF_RANGE, RATING_COLUMNS, is_valid_rating
from larkspur.sources.tables import table_path
from larkspur.streaming.common import (
    append_until_drained, current_view, default_folders, run_until_drained, stream_parquet, write_batch,
)

#: A day stays open until 20 days after its end, for its first second too.
ALLOWED_LATENESS = "21 days 1 second"
SECONDS_PER_DAY = 86400


def deduplicated_ratings(stream: DataFrame, lateness: str | None = None) -> DataFrame:
    """Rating rows with exact repeats dropped across micro-batches.

    With a ``lateness``, rows that come later than that are dropped, and so is their state.
    """
    timed = stream.select(*RATING_COLUMNS).withColumn("event_time", F.timestamp_seconds("rated_at"))
    if lateness:
        timed = timed.withWatermark("event_time", lateness)
    return timed.dropDuplicates(RATING_COLUMNS + ["event_time"])


def ingest_rating_stream(spark: SparkSession, source: str, out_dir: str | None = None,
                         checkpoint: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Append valid ratings (``kind=clean``) and invalid ones with a reason (``kind=quarantine``)
    to ``out_dir`` through the exactly-once file sink.

    Restarting from the same checkpoint continues where the last run stopped; the clean table
    equals the batch clean ingest of everything that arrived.  Returns the clean table.
    """
    out_dir, checkpoint = default_folders(spark, "rating-stream-ingest", out_dir, checkpoint)
    rows = deduplicated_ratings(stream_parquet(spark, source, max_files_per_trigger))
    valid = F.coalesce(is_valid_rating(), F.lit(False))
    reason = F.when(F.col("rating").isNull(), F.lit(NULL_RATING)).otherwise(F.lit(OUT_OF_RANGE))
    tagged = rows.drop("event_time").select(
        *RATING_COLUMNS, F.when(valid, F.lit(None).cast("string")).otherwise(reason).alias("reason"),
        F.when(valid, F.lit(CLEAN)).otherwise(F.lit(QUARANTINE)).alias("kind"))
    append_until_drained(tagged, out_dir, checkpoint, partition_by=["kind"])
    return ingested_table(spark, out_dir, CLEAN).select(*RATING_COLUMNS)


CLEAN, QUARANTINE = "clean", "quarantine"


def ingested_table(spark: SparkSession, out_dir: str, kind: str) -> DataFrame:
    """The clean or the quarantine part of the ingested stream (read through the sink's log)."""
    return spark.read.parquet(out_dir).where(F.col("kind") == kind).drop("kind")


def movie_counts_stream(spark: SparkSession, source: str, out_dir: str | None = None,
                        checkpoint: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Running per-film count and sum of valid ratings (repeats once); returns the current table."""
    out_dir, checkpoint = default_folders(spark, "rating-stream-movie-counts", out_dir, checkpoint)
    rows = deduplicated_ratings(stream_parquet(spark, source, max_files_per_trigger))
    counts = (rows.where(is_valid_rating()).groupBy("movie_id")
              .agg(F.count(F.lit(1)).alias("n_ratings"), F.sum("rating").alias("rating_sum")))
    run_until_drained(counts, checkpoint, lambda df, b: write_batch(df, out_dir, b), mode="update")
    current = current_view(spark, out_dir, ["movie_id"])
    return current.select("movie_id", "n_ratings", "rating_sum",
                          (F.col("rating_sum") / F.col("n_ratings")).alias("mean_rating"))


def daily_windows_stream(spark: SparkSession, source: str, out_dir: str | None = None,
                         checkpoint: str | None = None, max_files_per_trigger: int | None = None,
                         lateness: str = ALLOWED_LATENESS) -> DataFrame:
    """Valid ratings per UTC day of rating time; a day's state is dropped once the watermark passes it.

    Updated days are written each batch, so the drained result holds every day, and days
    older than the watermark are final.  Returns the current table.
    """
    out_dir, checkpoint = default_folders(spark, "rating-stream-daily", out_dir, checkpoint)
    rows = deduplicated_ratings(stream_parquet(spark, source, max_files_per_trigger), lateness)
    per_day = (rows.where(is_valid_rating())
               .groupBy(F.window("event_time", "1 day"))
               .agg(F.count(F.lit(1)).alias("n_ratings"), F.sum("rating").alias("rating_sum")))
    day = F.date_from_unix_date(F.floor(F.unix_seconds(F.col("window.start")) / SECONDS_PER_DAY).cast("int"))
    per_day = per_day.select(day.alias("day"), "n_ratings", "rating_sum")
    run_until_drained(per_day, checkpoint, lambda df, b: write_batch(df, out_dir, b), mode="update")
    current = current_view(spark, out_dir, ["day"])
    return current.select("day", "n_ratings", (F.col("rating_sum") / F.col("n_ratings")).alias("mean_rating"))


def rating_stream_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    return ingest_rating_stream(spark, table_path(base_dir, "ratings"))


def rating_stream_movie_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return movie_counts_stream(spark, table_path(base_dir, "ratings"))


def rating_stream_daily_windows(spark: SparkSession, base_dir: str) -> DataFrame:
    return daily_windows_stream(spark, table_path(base_dir, "ratings"))


RATING_STREAM_MOVIE_COUNTS_SQL = """
WITH clean AS (
  SELECT DISTINCT user_id, movie_id, rating, rated_at FROM ratings WHERE rating BETWEEN 1 AND 5
)
SELECT movie_id, count(*) AS n_ratings, CAST(sum(rating) AS BIGINT) AS rating_sum, avg(rating) AS mean_rating
FROM clean GROUP BY movie_id
"""

RATING_STREAM_DAILY_WINDOWS_SQL = """
WITH clean AS (
  SELECT DISTINCT user_id, movie_id, rating, rated_at FROM ratings WHERE rating BETWEEN 1 AND 5
)
SELECT DATE '1970-01-01' + CAST(floor(rated_at / 86400) AS INTEGER) AS day, count(*) AS n_ratings,
       avg(rating) AS mean_rating
FROM clean GROUP BY 1
"""

RATING_STREAM_INGEST_SQL = """
SELECT DISTINCT user_id, movie_id, rating, rated_at FROM ratings WHERE rating BETWEEN 1 AND 5
"""
