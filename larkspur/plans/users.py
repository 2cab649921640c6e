"""Jobs over the user table (``users``: user_id, age, gender, occupation, zip_code; all text but the id)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur.operators.ratings import clean_ratings
from larkspur.plans.ratings import read_ratings
from larkspur.sources.tables import read_table

PROFILE_DIMENSIONS = ("gender", "occupation", "zip_code")


def user_profile(spark: SparkSession, base_dir: str,
                 dims: tuple[str, ...] = PROFILE_DIMENSIONS) -> DataFrame:
    """Users in total and per stored value of each dimension, in one pass with grouping sets.

    ``grouping()`` tells a real null value from a rolled-up dimension, so null stays a value.
    """
    users = read_table(spark, base_dir, "users")
    dimension = "CASE " + " ".join(
        f"WHEN grouping({d}) = 0 THEN '{d}'" for d in dims) + " ELSE 'all' END"
    value = "CASE " + " ".join(f"WHEN grouping({d}) = 0 THEN {d}" for d in dims) + " END"
    sets = ", ".join(f"({d})" for d in dims) + ", ()"
    return spark.sql(
        f"SELECT {dimension} AS dimension, {value} AS value, count(*) AS n "
        f"FROM {{users}} GROUP BY GROUPING SETS ({sets})", users=users)


def user_zip_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Users whose zip code, trimmed, is not five ASCII digits, with the reason."""
    users = read_table(spark, base_dir, "users").select("user_id", "zip_code")
    z = F.trim(F.col("zip_code"))
    reason = (F.when(F.col("zip_code").isNull() | (z == ""), F.lit("missing"))
              .when(z.rlike(r"\A[0-9]{5}-[0-9]{4}\z"), F.lit("plus4"))
              .when(z.rlike("[A-Za-z]"), F.lit("letters"))
              .otherwise(F.lit("other")))
    plain = F.coalesce(z.rlike(r"\A[0-9]{5}\z"), F.lit(False))
    return users.where(~plain).select("user_id", "zip_code", reason.alias("reason"))


def usable_age(age: F.Column) -> F.Column:
    """The age as an int when, trimmed, it is ASCII digits with a value from 1 to 120; else null."""
    a = F.trim(age)
    value = a.try_cast("bigint")
    return F.when(a.rlike(r"\A[0-9]+\z") & value.between(1, 120), value.cast("int"))


def user_age_bands(spark: SparkSession, base_dir: str) -> DataFrame:
    """Users per ten-year age band; unusable ages form the null band."""
    ages = read_table(spark, base_dir, "users").select(usable_age(F.col("age")).alias("age"))
    band = (F.floor(F.col("age") / 10) * 10).cast("int")
    return ages.groupBy(band.alias("band_start")).agg(
        F.count(F.lit(1)).alias("n"), F.avg("age").alias("mean_age"))


def normalized_occupation(c: F.Column) -> F.Column:
    return F.lower(F.trim(c))


def occupation_rating_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per normalised occupation: users with ratings, their clean ratings and mean rating.

    Ratings are reduced to one row per user before the join, so the join moves one row per
    user however active a user is.
    """
    per_user = (clean_ratings(read_ratings(spark, base_dir)).groupBy("user_id")
                .agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("s")))
    users = read_table(spark, base_dir, "users").select("user_id", "occupation")
    return (per_user.join(users, "user_id")
            .groupBy(normalized_occupation(F.col("occupation")).alias("occupation"))
            .agg(F.count(F.lit(1)).alias("n_users"), F.sum("n").alias("n_ratings"),
                 (F.sum("s") / F.sum("n")).alias("mean_rating")))


USER_PROFILE_SQL = """
SELECT CASE WHEN grouping(gender) = 0 THEN 'gender' WHEN grouping(occupation) = 0 THEN 'occupation'
            WHEN grouping(zip_code) = 0 THEN 'zip_code' ELSE 'all' END AS dimension,
       CASE WHEN grouping(gender) = 0 THEN gender WHEN grouping(occupation) = 0 THEN occupation
            WHEN grouping(zip_code) = 0 THEN zip_code END AS value,
       count(*) AS n
FROM users GROUP BY GROUPING SETS ((gender), (occupation), (zip_code), ())
"""

USER_ZIP_VALIDATION_SQL = """
SELECT user_id, zip_code,
       CASE WHEN zip_code IS NULL OR trim(zip_code) = '' THEN 'missing'
            WHEN regexp_full_match(trim(zip_code), '[0-9]{5}-[0-9]{4}') THEN 'plus4'
            WHEN regexp_matches(trim(zip_code), '[A-Za-z]') THEN 'letters'
            ELSE 'other' END AS reason
FROM users
WHERE NOT coalesce(regexp_full_match(trim(zip_code), '[0-9]{5}'), false)
"""

USER_AGE_BANDS_SQL = """
WITH a AS (
  SELECT CASE WHEN regexp_full_match(trim(age), '[0-9]+') AND TRY_CAST(trim(age) AS BIGINT) BETWEEN 1 AND 120
              THEN TRY_CAST(trim(age) AS INTEGER) END AS age
  FROM users
)
SELECT CAST(floor(age / 10) * 10 AS INTEGER) AS band_start, count(*) AS n, avg(age) AS mean_age
FROM a GROUP BY 1
"""

OCCUPATION_RATING_STATS_SQL = """
WITH clean AS (
  SELECT DISTINCT user_id, movie_id, rating, rated_at FROM ratings WHERE rating BETWEEN 1 AND 5
), per_user AS (SELECT user_id, count(*) AS n, sum(rating) AS s FROM clean GROUP BY user_id)
SELECT lower(trim(u.occupation)) AS occupation, count(*) AS n_users, CAST(sum(p.n) AS BIGINT) AS n_ratings,
       CAST(sum(p.s) AS DOUBLE) / sum(p.n) AS mean_rating
FROM per_user p JOIN users u ON u.user_id = p.user_id
GROUP BY 1
"""
