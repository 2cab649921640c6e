import pytest
from pyspark.sql import functions as F

from larkspur.functions.dates import extract_year, register_sql_functions
from larkspur.plans import movies as M
from larkspur.plans import users as U
from tests.oracle import assert_same_rows

EXACT = [
    ("release_year_counts", M.release_year_counts, M.RELEASE_YEAR_COUNTS_SQL),
    ("valid_year_summary", M.valid_year_summary, M.VALID_YEAR_SUMMARY_SQL),
    ("movie_genre_counts", M.movie_genre_counts, M.MOVIE_GENRE_COUNTS_SQL),
    ("movie_duplicate_titles", M.movie_duplicate_titles, M.MOVIE_DUPLICATE_TITLES_SQL),
    ("movie_rating_stats", M.movie_rating_stats, M.MOVIE_RATING_STATS_SQL),
    ("genre_rating_stats", M.genre_rating_stats, M.GENRE_RATING_STATS_SQL),
    ("release_year_rating_stats", M.release_year_rating_stats, M.RELEASE_YEAR_RATING_STATS_SQL),
    ("movie_title_years", M.movie_title_years, M.MOVIE_TITLE_YEARS_SQL),
    ("user_profile", U.user_profile, U.USER_PROFILE_SQL),
    ("user_zip_validation", U.user_zip_validation, U.USER_ZIP_VALIDATION_SQL),
    ("user_age_bands", U.user_age_bands, U.USER_AGE_BANDS_SQL),
    ("occupation_rating_stats", U.occupation_rating_stats, U.OCCUPATION_RATING_STATS_SQL),
]


@pytest.mark.parametrize("name,job,sql", EXACT, ids=[e[0] for e in EXACT])
def test_jobs_match_sql_on_tables(spark, sf001, name, job, sql):
    assert_same_rows(job(spark, sf001), sql, sf001)


@pytest.mark.parametrize("name,job,sql", EXACT, ids=[e[0] for e in EXACT])
def test_jobs_match_sql_on_odd_rows(spark, data_root, name, job, sql):
    odd = data_root + "/odd"
    assert_same_rows(job(spark, odd), sql, odd)


def test_year_rule_cases(spark):
    texts = ["01-Jan-1995", "95", None, "", "n/a", "1995-01-01", "x 995", " 01-Jan-1995 ", "-995"]
    df = spark.createDataFrame([(t,) for t in texts], "d string")
    got = [r.y for r in df.select(extract_year(F.col("d")).alias("y")).collect()]
    assert got == [1995, 95, 1900, 1900, 1900, 1900, 1900, 1900, -995]
    register_sql_functions(spark)
    by_sql = [r.y for r in spark.sql("SELECT release_year(d) AS y FROM {t}", t=df).collect()]
    assert by_sql == got


def test_zip_reasons(spark, tmp_out):
    # made-up postal codes for the test
    rows = [(1, "02138"), (2, "12345-6789"), (3, "K2P4X"), (4, None), (5, ""), (6, "1234"), (7, " 02138 ")]
    users = spark.createDataFrame(rows, "user_id long, zip_code string")
    users.write.mode("overwrite").parquet(tmp_out + "/users.parquet")
    out = {r.user_id: r.reason for r in U.user_zip_validation(spark, tmp_out).collect()}
    assert out == {2: "plus4", 3: "letters", 4: "missing", 5: "missing", 6: "other"}


def test_age_usability(spark):
    ages = ["34", " 34", "34.0", "-1", "n/a", "", None, "0", "120", "121", "7"]
    df = spark.createDataFrame([(a,) for a in ages], "age string")
    got = [r.a for r in df.select(U.usable_age(F.col("age")).alias("a")).collect()]
    assert got == [34, 34, None, None, None, None, None, None, 120, None, 7]


def test_title_years_on_hand_made_rows(spark, tmp_out):
    # made-up films for the test
    rows = [(1, "Heat (1995)", "01-Jan-1995"), (2, "Cold (1996)", "01-Jan-1995"), (3, "No Year", "01-Jan-1990"),
            (4, "Late (2001)", None), (5, "Odd (20011)", "x"), (6, "Pad (1999) ", "01-Jan-2000")]
    spark.createDataFrame(rows, "movie_id long, title string, release_date string") \
        .write.parquet(tmp_out + "/movies.parquet")
    got = {r.movie_id: (r.title_year, r.release_year, r.reason) for r in M.movie_title_years(spark, tmp_out).collect()}
    assert got == {2: (1996, 1995, "mismatch"), 4: (2001, 1900, "no usable date"), 6: (1999, 2000, "mismatch")}
