"""Jobs over the film catalogue (table ``movies``) and its join with ratings.

``movies`` has one row per film with 19 ``g_*`` genre flags.  Rating statistics are first
aggregated per film (a partial aggregate, so a very popular film costs no more than any
other) and only then joined to the catalogue, so the join moves one row per film.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur.functions.dates import YEAR_SENTINEL, extract_year, register_sql_functions
from larkspur.operators.ratings import clean_ratings, per_movie_stats
from larkspur.plans.ratings import read_ratings
from larkspur.sources.tables import read_table

GENRE_PREFIX = "g_"


def genre_columns(movies: DataFrame) -> list[str]:
    """The genre flag columns, in table order."""
    return [c for c in movies.columns if c.startswith(GENRE_PREFIX)]


def unpivot_genres(df: DataFrame, ids: list[str], genres: list[str]) -> DataFrame:
    """One row per (ids..., genre) with the flag as ``flag``; genre names lose the prefix."""
    long = df.unpivot(ids, genres, "genre", "flag")
    return long.withColumn("genre", F.substring("genre", len(GENRE_PREFIX) + 1, 1000))


def release_year_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Films per release year, unusable dates under 1900, using the year rule from SQL."""
    register_sql_functions(spark)
    movies = read_table(spark, base_dir, "movies")
    return spark.sql(
        "SELECT release_year(release_date) AS year, count(*) AS n FROM {movies} "
        "GROUP BY release_year(release_date)", movies=movies)


def valid_year_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count and sum of release years other than the 1900 sentinel, and the sentinel count."""
    year = extract_year(F.col("release_date"))
    movies = read_table(spark, base_dir, "movies").select(year.alias("year"))
    valid = F.col("year") != YEAR_SENTINEL
    return movies.agg(
        F.count_if(valid).alias("n_valid"),
        F.sum(F.when(valid, F.col("year"))).cast("bigint").alias("year_sum"),
        F.count_if(~valid).alias("n_sentinel"),
    )


def movie_genre_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Films carrying each genre flag, every genre present even with 0."""
    movies = read_table(spark, base_dir, "movies")
    genres = genre_columns(movies)
    sums = movies.agg(*[F.coalesce(F.sum(F.when(F.col(g) == 1, 1).otherwise(0)), F.lit(0))
                        .cast("bigint").alias(g) for g in genres])
    return unpivot_genres(sums, [], genres).select("genre", F.col("flag").alias("n_movies"))


def movie_duplicate_titles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Titles stored under two or more ids, with the ids in ascending order.

    One aggregate per title (its id set is part of the output), so the films table is
    scanned once.
    """
    movies = read_table(spark, base_dir, "movies").select("title", "movie_id")
    per_title = movies.groupBy("title").agg(F.array_sort(F.collect_set("movie_id")).alias("movie_ids"))
    return (per_title.withColumn("n_ids", F.size("movie_ids").cast("bigint"))
            .where(F.col("n_ids") >= 2).select("title", "n_ids", "movie_ids"))


def movie_rating_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every film with its title, release year and clean-rating statistics (zeros when unrated)."""
    stats = per_movie_stats(clean_ratings(read_ratings(spark, base_dir)))
    movies = read_table(spark, base_dir, "movies").select("movie_id", "title", "release_date")
    joined = movies.join(stats, "movie_id", "left")
    return joined.select(
        "movie_id", "title", extract_year(F.col("release_date")).alias("release_year"),
        F.coalesce("n_ratings", F.lit(0)).cast("bigint").alias("n_ratings"),
        F.coalesce("n_raters", F.lit(0)).cast("bigint").alias("n_raters"),
        (F.col("rating_sum") / F.col("n_ratings")).alias("mean_rating"),
        "min_rating", "max_rating",
    )


def _rated_movies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per rated film present in the catalogue: n (clean ratings), s (their sum), and the catalogue row."""
    per_film = (clean_ratings(read_ratings(spark, base_dir)).groupBy("movie_id")
                .agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("s")))
    return per_film.join(read_table(spark, base_dir, "movies"), "movie_id")


def genre_rating_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per genre: rated films, their ratings and mean rating; a rating counts under each flag."""
    movies_schema = read_table(spark, base_dir, "movies")
    genres = genre_columns(movies_schema)
    rated = _rated_movies(spark, base_dir).select("movie_id", "n", "s", *genres)
    long = unpivot_genres(rated, ["movie_id", "n", "s"], genres).where(F.col("flag") == 1)
    # every genre appears, also when no rated film carries it
    zeros = spark.createDataFrame([(g[len(GENRE_PREFIX):], 0, 0, 0) for g in genres],
                                  "genre string, films long, n long, s long")
    stats = long.select("genre", F.lit(1).cast("long").alias("films"), "n", "s").unionByName(zeros)
    return stats.groupBy("genre").agg(
        F.sum("films").alias("n_movies"),
        F.sum("n").alias("n_ratings"),
        (F.sum("s") / F.when(F.sum("n") > 0, F.sum("n"))).alias("mean_rating"),
    )


def release_year_rating_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per release year with ratings: rated films, ratings and mean rating."""
    rated = _rated_movies(spark, base_dir)
    return (rated.withColumn("year", extract_year(F.col("release_date")))
            .groupBy("year").agg(
                F.count(F.lit(1)).alias("n_movies"),
                F.sum("n").alias("n_ratings"),
                (F.sum("s") / F.sum("n")).alias("mean_rating")))


# A title ending in a four-digit year in parentheses, e.g. "Heat (1995)".
TITLE_YEAR = r"\((\d{4})\)\s*$"


def movie_title_years(spark: SparkSession, base_dir: str) -> DataFrame:
    """Films whose title year disagrees with the release-year rule, to flag catalogue errors.

    Only titles ending in "(YYYY)" are checked.  reason is 'no usable date' when the
    release date gives the 1900 sentinel, else 'mismatch'.
    """
    movies = read_table(spark, base_dir, "movies").select("movie_id", "title", "release_date")
    title_year = F.regexp_extract(F.col("title"), TITLE_YEAR, 1)
    checked = movies.select(
        "movie_id", "title", "release_date",
        F.when(title_year != "", title_year.cast("int")).alias("title_year"),
        extract_year(F.col("release_date")).alias("release_year"))
    flagged = checked.where(F.col("title_year").isNotNull() & (F.col("title_year") != F.col("release_year")))
    reason = F.when(F.col("release_year") == YEAR_SENTINEL, F.lit("no usable date")).otherwise(F.lit("mismatch"))
    return flagged.withColumn("reason", reason)


YEAR_RULE_SQL = ("CASE WHEN regexp_full_match(right({c}, 4), '[+-]?[0-9]+') "
                 "THEN CAST(right({c}, 4) AS INTEGER) ELSE 1900 END")

RELEASE_YEAR_COUNTS_SQL = f"""
SELECT {YEAR_RULE_SQL.format(c='release_date')} AS year, count(*) AS n FROM movies GROUP BY 1
"""

VALID_YEAR_SUMMARY_SQL = f"""
WITH y AS (SELECT {YEAR_RULE_SQL.format(c='release_date')} AS year FROM movies)
SELECT count(*) FILTER (WHERE year <> 1900) AS n_valid,
       CAST(sum(year) FILTER (WHERE year <> 1900) AS BIGINT) AS year_sum,
       count(*) FILTER (WHERE year = 1900) AS n_sentinel
FROM y
"""

MOVIE_GENRE_COUNTS_SQL = """
WITH flags AS (
  UNPIVOT (SELECT movie_id, COLUMNS('^g_') FROM movies) ON COLUMNS('^g_') INTO NAME genre VALUE flag
)
SELECT substr(genre, 3) AS genre, count(*) FILTER (WHERE flag = 1) AS n_movies FROM flags GROUP BY genre
"""

MOVIE_DUPLICATE_TITLES_SQL = """
SELECT title, count(DISTINCT movie_id) AS n_ids, list_sort(list(DISTINCT movie_id)) AS movie_ids
FROM movies GROUP BY title HAVING count(DISTINCT movie_id) >= 2
"""

_CLEAN = """
WITH clean AS (
  SELECT DISTINCT user_id, movie_id, rating, rated_at FROM ratings WHERE rating BETWEEN 1 AND 5
)
"""

MOVIE_RATING_STATS_SQL = _CLEAN + f"""
, stats AS (
  SELECT movie_id, count(*) AS n_ratings, count(DISTINCT user_id) AS n_raters, avg(rating) AS mean_rating,
         min(rating) AS min_rating, max(rating) AS max_rating
  FROM clean GROUP BY movie_id
)
SELECT m.movie_id, m.title, {YEAR_RULE_SQL.format(c='m.release_date')} AS release_year,
       coalesce(s.n_ratings, 0) AS n_ratings, coalesce(s.n_raters, 0) AS n_raters,
       s.mean_rating, s.min_rating, s.max_rating
FROM movies m LEFT JOIN stats s ON s.movie_id = m.movie_id
"""

GENRE_RATING_STATS_SQL = _CLEAN + """
, per_film AS (SELECT movie_id, count(*) AS n, sum(rating) AS s FROM clean GROUP BY movie_id)
, flags AS (
  UNPIVOT (SELECT movie_id, COLUMNS('^g_') FROM movies) ON COLUMNS('^g_') INTO NAME genre VALUE flag
)
SELECT substr(f.genre, 3) AS genre,
       count(p.movie_id) FILTER (WHERE f.flag = 1) AS n_movies,
       CAST(coalesce(sum(p.n) FILTER (WHERE f.flag = 1), 0) AS BIGINT) AS n_ratings,
       CAST(sum(p.s) FILTER (WHERE f.flag = 1) AS DOUBLE) / sum(p.n) FILTER (WHERE f.flag = 1) AS mean_rating
FROM flags f LEFT JOIN per_film p ON p.movie_id = f.movie_id
GROUP BY f.genre
"""

RELEASE_YEAR_RATING_STATS_SQL = _CLEAN + f"""
, per_film AS (SELECT movie_id, count(*) AS n, sum(rating) AS s FROM clean GROUP BY movie_id)
SELECT {YEAR_RULE_SQL.format(c='m.release_date')} AS year, count(*) AS n_movies,
       CAST(sum(p.n) AS BIGINT) AS n_ratings, CAST(sum(p.s) AS DOUBLE) / sum(p.n) AS mean_rating
FROM per_film p JOIN movies m ON m.movie_id = p.movie_id
GROUP BY 1
"""

MOVIE_TITLE_YEARS_SQL = f"""
WITH checked AS (
  SELECT movie_id, title, release_date,
         TRY_CAST(regexp_extract(title, '\\((\\d{{4}})\\)\\s*$', 1) AS INTEGER) AS title_year,
         {YEAR_RULE_SQL.format(c='release_date')} AS release_year
  FROM movies
)
SELECT movie_id, title, release_date, title_year, release_year,
       CASE WHEN release_year = 1900 THEN 'no usable date' ELSE 'mismatch' END AS reason
FROM checked WHERE title_year IS NOT NULL AND title_year <> release_year
"""
