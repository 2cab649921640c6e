"""Jobs over rating events (table ``ratings``: user_id, movie_id, rating, rated_at).

The table is dirty as received: null or out-of-range ratings, exact repeated rows, re-ratings
of a pair at a later time, late arrivals, and one user holding a large share of all rows.
"Valid" means a rating from 1 to 5; "clean" means valid with exact repeats collapsed.

Grouping by user or film always goes through a hash aggregate with a map-side partial step,
so the hot user is reduced before any shuffle.  Orderings that must number rows (the
hold-out and k-fold splits) use ``number_rows``, which never puts one user in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larkspur.operators.numbering import number_rows
from larkspur.operators.ratings import (
    RATING_COLUMNS, clean_ratings, latest_per_pair, quarantine_ratings, upsert_latest, valid_ratings,
)
from larkspur.session import scratch_dir
from larkspur.sources.sinks import new_version_path, write_fold_splits, write_sorted_splits, write_version
from larkspur.sources.tables import read_table

# Global time order of ratings, made total by the remaining columns.
TIME_ORDER = ["rated_at", "user_id", "movie_id", "rating"]
# Order of one user's ratings.
USER_ORDER = ["rated_at", "movie_id", "rating"]
# Start of the later batch in the upsert job: 2019-07-29 00:00 UTC.
UPSERT_CUTOFF = 1564358400


def read_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "ratings").select(*RATING_COLUMNS)


def flat_ratings(ratings: DataFrame, users: DataFrame, movies: DataFrame) -> DataFrame:
    """Every rating row with what is known of its user and its film; unknown ids give nulls."""
    return (ratings.join(users, "user_id", "left")
            .join(movies.select("movie_id", "title", "release_date", "imdb_url"), "movie_id", "left")
            .select(*RATING_COLUMNS, "age", "gender", "occupation", "zip_code", "title", "release_date", "imdb_url"))


def rating_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Histogram of rating values as received (null its own value) with totals on every row.

    One scan builds the histogram; the totals are derived from it with a window over the
    histogram rows, whose number is the number of distinct rating values.
    """
    hist = read_ratings(spark, base_dir).groupBy("rating").agg(F.count(F.lit(1)).alias("n"))
    everything = Window.partitionBy()
    rated_n = F.when(F.col("rating").isNotNull(), F.col("n"))
    return hist.select(
        "rating", "n",
        F.sum("n").over(everything).alias("total_rows"),
        F.coalesce(F.sum(rated_n).over(everything), F.lit(0)).cast("bigint").alias("rated_rows"),
        F.min("rating").over(everything).alias("min_rating"),
        F.max("rating").over(everything).alias("max_rating"),
        (F.sum(F.col("rating") * F.col("n")).over(everything)
         / F.sum(rated_n).over(everything)).alias("mean_rating"),
    )


def rating_ingest_clean(spark: SparkSession, base_dir: str, clean_path: str | None = None,
                        quarantine_path: str | None = None) -> DataFrame:
    """Clean ratings table; invalid rows go to a quarantine with a reason.

    Each run writes both tables as new versions under ``clean_path`` and ``quarantine_path``
    (see ``write_version``), so a rerun replaces the current tables rather than appending to
    them, and the written clean table is returned.  Without paths they go to a fresh folder
    under the session's checkpoint folder.
    """
    ratings = read_ratings(spark, base_dir)
    if clean_path is None or quarantine_path is None:
        folder = scratch_dir(spark, "rating-ingest")
        clean_path = clean_path or f"{folder}/clean"
        quarantine_path = quarantine_path or f"{folder}/quarantine"
    write_version(quarantine_ratings(ratings), quarantine_path)
    return spark.read.parquet(write_version(clean_ratings(ratings), clean_path))


def rating_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Invalid rating rows, once per distinct row, with the reason ('null rating' or
    'rating out of range'): the companion of the clean ingest."""
    return quarantine_ratings(read_ratings(spark, base_dir))


def rating_latest_per_pair(spark: SparkSession, base_dir: str) -> DataFrame:
    """One current rating per (user, film) with the number of valid events for the pair."""
    return latest_per_pair(valid_ratings(read_ratings(spark, base_dir)), count_events=True)


def rating_upsert_merge(spark: SparkSession, base_dir: str, table_dir: str | None = None,
                        cutoff: int = UPSERT_CUTOFF) -> DataFrame:
    """Store a base of current ratings before ``cutoff``, then upsert the later rows into it.

    The base is the first version of the table under ``table_dir`` and the merged table the
    next one (``latest_version`` gives the current table); a fresh folder under the session's
    checkpoint folder is used when none is given.
    """
    valid = valid_ratings(read_ratings(spark, base_dir))
    table_dir = table_dir or scratch_dir(spark, "current-ratings")
    base_path = write_version(latest_per_pair(valid.where(F.col("rated_at") < cutoff)), table_dir)
    batch = valid.where(F.col("rated_at") >= cutoff)
    merged_path = write_version(upsert_latest(spark.read.parquet(base_path), batch), table_dir)
    return spark.read.parquet(merged_path)


def user_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per user over clean ratings: counts, distinct films, mean rating, first and last time."""
    clean = clean_ratings(read_ratings(spark, base_dir))
    pairs = clean.groupBy("user_id", "movie_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("rating").alias("sum"), F.min("rated_at").alias("first"), F.max("rated_at").alias("last"))
    return pairs.groupBy("user_id").agg(
        F.sum("n").alias("n_ratings"),
        F.count("movie_id").alias("n_movies"),
        (F.sum("sum") / F.sum("n")).alias("mean_rating"),
        F.min("first").alias("first_at"),
        F.max("last").alias("last_at"),
    )


def _with_titles(spark: SparkSession, base_dir: str, per_movie: DataFrame) -> DataFrame:
    """Attach titles to per-film rows: a join of two film-sized tables, done before any top-k
    so the rating aggregation runs once."""
    movies = read_table(spark, base_dir, "movies").select("movie_id", "title")
    return per_movie.join(movies, "movie_id", "left")


def most_rated_movies(spark: SparkSession, base_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` films with most clean ratings, ties to the smaller id, with titles."""
    counts = (clean_ratings(read_ratings(spark, base_dir))
              .groupBy("movie_id").agg(F.count(F.lit(1)).alias("n_ratings")))
    order = [F.desc("n_ratings"), F.asc("movie_id")]
    top = _with_titles(spark, base_dir, counts).orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"),
                      "movie_id", "title", "n_ratings")


def exact_mean_key(total: str, count: str) -> F.Column:
    """A decimal that orders total/count exactly for counts below 10^12.

    The quotient keeps 24 fractional digits, while two different means with such counts
    differ by at least 10^-24 * 10^2; equal fractions give equal keys.  A double would not
    separate nearby means of very large counts.
    """
    return F.col(total).cast("decimal(38,24)") / F.col(count).cast("decimal(12,0)")


def top_rated_movies(spark: SparkSession, base_dir: str, k: int = 50,
                     min_raters: int = 20) -> DataFrame:
    """The ``k`` best mean-rated films among those with at least ``min_raters`` current raters."""
    current = latest_per_pair(valid_ratings(read_ratings(spark, base_dir)))
    per_movie = (current.groupBy("movie_id")
                 .agg(F.count(F.lit(1)).alias("n_raters"), F.sum("rating").alias("rating_sum"))
                 .where(F.col("n_raters") >= min_raters)
                 .withColumn("mean_key", exact_mean_key("rating_sum", "n_raters")))
    order = [F.desc("mean_key"), F.desc("n_raters"), F.asc("movie_id")]
    top = _with_titles(spark, base_dir, per_movie).orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "movie_id", "title",
                      "n_raters", (F.col("rating_sum") / F.col("n_raters")).alias("mean_rating"))


def movie_distinct_raters_approx(spark: SparkSession, base_dir: str,
                                 precision: int = 14) -> DataFrame:
    """Estimated distinct raters per film with HyperLogLog sketches merged across tasks.

    2^``precision`` registers give a standard error of about 0.8 %; small counts are near exact.
    """
    valid = valid_ratings(read_ratings(spark, base_dir))
    return valid.groupBy("movie_id").agg(
        F.greatest(F.hll_sketch_estimate(F.hll_sketch_agg("user_id", precision)), F.lit(1)).cast("bigint")
        .alias("approx_raters"))


def user_activity_quantiles_approx(spark: SparkSession, base_dir: str,
                                   accuracy: int = 10000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentiles of clean ratings per user, and the exact maximum."""
    per_user = (clean_ratings(read_ratings(spark, base_dir))
                .groupBy("user_id").agg(F.count(F.lit(1)).alias("c")))
    q = F.percentile_approx("c", [0.5, 0.9, 0.99], accuracy)
    return per_user.agg(F.count(F.lit(1)).alias("n_users"), q.alias("q"), F.max("c").alias("max_count")) \
        .select("n_users", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                F.col("q")[2].alias("p99"), "max_count")


def holdout_per_user(clean: DataFrame, start: int = 1, stop: int = 10,
                     max_test: int = 100_000) -> DataFrame:
    """Mark each user's ``start``..``stop``-th ratings in time order as test, at most ``max_test`` overall.

    ``pos`` numbers a user's rows by (rated_at, movie_id, rating).  Candidate rows are then
    taken in global time order and only the first ``max_test`` become test: when the cap
    binds, the ``max_test``-th candidate's time key is found once and every candidate up to
    it is test, so the rows pass through the numbering only once more.
    """
    numbered, total = number_rows(clean, USER_ORDER, ["user_id"], name="pos")
    numbered = numbered.withColumn("pos", F.col("pos").cast("int"))
    in_range = F.col("pos").between(start, stop)
    is_test = in_range
    if total > max_test and numbered.where(in_range).count() > max_test:
        ranked, _ = number_rows(numbered.where(in_range).select(*TIME_ORDER), TIME_ORDER, name="__rank")
        last = ranked.where(F.col("__rank") == max_test).select(*TIME_ORDER).first()
        types = dict(clean.select(*TIME_ORDER).dtypes)
        bound = F.struct(*[F.lit(last[c]).cast(types[c]).alias(c) for c in TIME_ORDER])
        is_test = in_range & (F.struct(*TIME_ORDER) <= bound)
    return numbered.select(*RATING_COLUMNS, "pos", is_test.alias("is_test"))


def rating_holdout_per_user(spark: SparkSession, base_dir: str, start: int = 1, stop: int = 10,
                            max_test: int = 100_000, out_dir: str | None = None) -> DataFrame:
    """Per-user hold-out split of clean ratings; writes the train and test sets sorted by user and
    film to a new version folder under ``out_dir`` (a fresh folder under the checkpoint folder
    when not given)."""
    split = holdout_per_user(clean_ratings(read_ratings(spark, base_dir)), start, stop, max_test)
    target = new_version_path(out_dir) if out_dir else scratch_dir(spark, "rating-holdout")
    write_sorted_splits(split, "is_test", target, ["user_id", "movie_id"], RATING_COLUMNS)
    return split


def kfold_blocks(clean: DataFrame, k: int = 5) -> DataFrame:
    """Cut rows in global time order into ``k`` contiguous folds differing in size by at most one."""
    numbered, n = number_rows(clean, TIME_ORDER, name="row_rank")
    fold = F.expr(f"(row_rank - 1) * {k} div {max(n, 1)} + 1").cast("int")
    return numbered.withColumn("fold", fold).select(*RATING_COLUMNS, "row_rank", "fold")


def rating_kfold_blocks(spark: SparkSession, base_dir: str, k: int = 5,
                        out_dir: str | None = None) -> DataFrame:
    """Five time-ordered folds; writes the five train/test pairs sorted by user and film to
    ``<version>/side=test/fold=i`` and ``<version>/side=train/fold=i``, a new version folder
    under ``out_dir`` (a fresh folder under the checkpoint folder when not given)."""
    folds = kfold_blocks(clean_ratings(read_ratings(spark, base_dir)), k)
    target = new_version_path(out_dir) if out_dir else scratch_dir(spark, "rating-kfold")
    write_fold_splits(folds, "fold", k, target, ["user_id", "movie_id"], RATING_COLUMNS)
    return folds


def rating_kfold_baseline_rmse(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """Per fold, error of predicting each rating by the film's mean over the other folds.

    Everything is computed from counts per (film, fold, rating value): at most k * 5 rows per
    film, so the row-level table is never joined back.  Films unseen in the other folds fall
    back to the overall mean of the other folds.
    """
    folds = kfold_blocks(clean_ratings(read_ratings(spark, base_dir)), k)
    cells = folds.groupBy("movie_id", "fold", "rating").agg(F.count(F.lit(1)).alias("c"))
    film_fold = Window.partitionBy("movie_id", "fold")
    film = Window.partitionBy("movie_id")
    cells = (cells
             .withColumn("n_mf", F.sum("c").over(film_fold))
             .withColumn("s_mf", F.sum(F.col("c") * F.col("rating")).over(film_fold))
             .withColumn("n_m", F.sum("c").over(film))
             .withColumn("s_m", F.sum(F.col("c") * F.col("rating")).over(film)))
    per_fold = cells.groupBy("fold").agg(
        F.sum("c").alias("n_f"), F.sum(F.col("c") * F.col("rating")).alias("s_f"))
    all_folds = Window.partitionBy()  # k rows
    fallback = per_fold.select(
        "fold", F.try_divide(F.sum("s_f").over(all_folds) - F.col("s_f"),
                             F.sum("n_f").over(all_folds) - F.col("n_f")).alias("fallback_mean"))
    others_n = F.col("n_m") - F.col("n_mf")
    scored = (cells.join(F.broadcast(fallback), "fold")
              .withColumn("uses_fallback", others_n == 0)
              .withColumn("pred", F.when(others_n > 0, (F.col("s_m") - F.col("s_mf")) / others_n)
                          .otherwise(F.col("fallback_mean")))
              .withColumn("err", F.col("rating") - F.col("pred")))
    return scored.groupBy("fold").agg(
        F.sum("c").alias("n_test"),
        F.sum(F.when(F.col("uses_fallback"), F.col("c")).otherwise(0)).cast("bigint").alias("n_fallback"),
        F.sqrt(F.sum(F.col("c") * F.col("err") * F.col("err")) / F.sum("c")).alias("rmse"),
        (F.sum(F.col("c") * F.abs(F.col("err"))) / F.sum("c")).alias("mae"),
    )


CLEAN_RATINGS_SQL = """
WITH clean AS (
  SELECT DISTINCT user_id, movie_id, rating, rated_at FROM ratings WHERE rating BETWEEN 1 AND 5
)
"""

LATEST_PER_PAIR_SQL = """
WITH latest AS (
  SELECT user_id, movie_id, rating, rated_at,
         row_number() OVER (PARTITION BY user_id, movie_id ORDER BY rated_at DESC, rating DESC) AS rn,
         count(*) OVER (PARTITION BY user_id, movie_id) AS n_events
  FROM ratings WHERE rating BETWEEN 1 AND 5
)
"""

RATING_PROFILE_SQL = """
SELECT rating, count(*) AS n,
       (SELECT count(*) FROM ratings) AS total_rows,
       (SELECT count(rating) FROM ratings) AS rated_rows,
       (SELECT min(rating) FROM ratings) AS min_rating,
       (SELECT max(rating) FROM ratings) AS max_rating,
       (SELECT avg(rating) FROM ratings) AS mean_rating
FROM ratings GROUP BY rating
"""

RATING_INGEST_CLEAN_SQL = CLEAN_RATINGS_SQL + "SELECT * FROM clean"

RATING_LATEST_PER_PAIR_SQL = LATEST_PER_PAIR_SQL + """
SELECT user_id, movie_id, rating, rated_at, n_events FROM latest WHERE rn = 1
"""

RATING_UPSERT_MERGE_SQL = LATEST_PER_PAIR_SQL + """
SELECT user_id, movie_id, rating, rated_at FROM latest WHERE rn = 1
"""

USER_ACTIVITY_SQL = CLEAN_RATINGS_SQL + """
SELECT user_id, count(*) AS n_ratings, count(DISTINCT movie_id) AS n_movies,
       avg(rating) AS mean_rating, min(rated_at) AS first_at, max(rated_at) AS last_at
FROM clean GROUP BY user_id
"""

MOST_RATED_MOVIES_SQL = CLEAN_RATINGS_SQL + """
, counts AS (SELECT movie_id, count(*) AS n FROM clean GROUP BY movie_id)
, ranked AS (SELECT movie_id, n, row_number() OVER (ORDER BY n DESC, movie_id) AS rnk FROM counts)
SELECT CAST(r.rnk AS INTEGER) AS rank, r.movie_id, m.title, r.n AS n_ratings
FROM ranked r LEFT JOIN movies m ON m.movie_id = r.movie_id
WHERE r.rnk <= 20
"""

TOP_RATED_MOVIES_SQL = LATEST_PER_PAIR_SQL + """
, per_movie AS (
  SELECT movie_id, count(*) AS n_raters, sum(rating) AS s FROM latest WHERE rn = 1
  GROUP BY movie_id HAVING count(*) >= 20
)
, ranked AS (
  SELECT *, row_number() OVER (
      ORDER BY CAST(s AS HUGEINT) * CAST('100000000000000000000' AS HUGEINT) // n_raters DESC,
               n_raters DESC, movie_id) AS rnk
  FROM per_movie
)
SELECT CAST(r.rnk AS INTEGER) AS rank, r.movie_id, m.title, r.n_raters,
       CAST(r.s AS DOUBLE) / r.n_raters AS mean_rating
FROM ranked r LEFT JOIN movies m ON m.movie_id = r.movie_id
WHERE r.rnk <= 50
"""

KFOLD_SQL = CLEAN_RATINGS_SQL + """
, folded AS (
  SELECT *, row_number() OVER (ORDER BY rated_at, user_id, movie_id, rating) AS row_rank,
         count(*) OVER () AS n_all
  FROM clean
)
"""

RATING_KFOLD_BLOCKS_SQL = KFOLD_SQL + """
SELECT user_id, movie_id, rating, rated_at, row_rank,
       CAST((row_rank - 1) * 5 // n_all + 1 AS INTEGER) AS fold
FROM folded
"""

RATING_KFOLD_BASELINE_RMSE_SQL = KFOLD_SQL + """
, f AS (SELECT user_id, movie_id, rating, CAST((row_rank - 1) * 5 // n_all + 1 AS INTEGER) AS fold FROM folded)
, fold_ids AS (SELECT DISTINCT fold FROM f)
, film AS (
  SELECT t.fold, x.movie_id, avg(x.rating) AS m FROM fold_ids t JOIN f x ON x.fold <> t.fold
  GROUP BY t.fold, x.movie_id
)
, overall AS (
  SELECT t.fold, avg(x.rating) AS m FROM fold_ids t JOIN f x ON x.fold <> t.fold GROUP BY t.fold
)
SELECT t.fold, count(*) AS n_test, count(*) FILTER (WHERE film.m IS NULL) AS n_fallback,
       sqrt(avg((t.rating - coalesce(film.m, o.m)) ^ 2)) AS rmse,
       avg(abs(t.rating - coalesce(film.m, o.m))) AS mae
FROM f t
LEFT JOIN film ON film.fold = t.fold AND film.movie_id = t.movie_id
JOIN overall o ON o.fold = t.fold
GROUP BY t.fold
"""

RATING_HOLDOUT_PER_USER_SQL = CLEAN_RATINGS_SQL + """
, numbered AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY rated_at, movie_id, rating) AS pos FROM clean
)
, candidates AS (
  SELECT user_id, movie_id, rating, rated_at,
         row_number() OVER (ORDER BY rated_at, user_id, movie_id, rating) AS crank
  FROM numbered WHERE pos BETWEEN 1 AND 10
)
SELECT n.user_id, n.movie_id, n.rating, n.rated_at, CAST(n.pos AS INTEGER) AS pos,
       coalesce(c.crank <= 100000, false) AS is_test
FROM numbered n
LEFT JOIN candidates c
  ON c.user_id = n.user_id AND c.movie_id = n.movie_id AND c.rating = n.rating AND c.rated_at = n.rated_at
"""

RATING_QUARANTINE_SQL = """
SELECT DISTINCT user_id, movie_id, rating, rated_at,
       CASE WHEN rating IS NULL THEN 'null rating' ELSE 'rating out of range' END AS reason
FROM ratings WHERE rating IS NULL OR rating NOT BETWEEN 1 AND 5
"""


RATING_HISTORY_FEATURES_SQL = """
SELECT user_id, movie_id, rating, rated_at,
       count(*) OVER by_user AS user_count, avg(rating) OVER by_user AS user_mean,
       count(*) OVER by_movie AS movie_count, avg(rating) OVER by_movie AS movie_mean,
       rated_at - max(rated_at) OVER by_user AS user_gap, count(*) OVER by_pair > 0 AS rated_before
FROM (SELECT DISTINCT user_id, movie_id, rating, rated_at FROM ratings WHERE rating BETWEEN 1 AND 5)
WINDOW by_user AS (PARTITION BY user_id ORDER BY rated_at RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
       by_movie AS (PARTITION BY movie_id ORDER BY rated_at RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
       by_pair AS (PARTITION BY user_id, movie_id ORDER BY rated_at RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
"""


def _with_history(rows: DataFrame, clean: DataFrame, who: str, name: str) -> DataFrame:
    """Add count, sum and latest time of the earlier ratings in ``clean`` with the same ``who``, as ``<name>_count`` and so on.

    Whole weeks are added up first, so a user or film with very many rows is spread over its
    weeks, and only one row for each of them is ordered in one place.  What was before a week
    then comes first among the rows of that week, so the rows are shuffled only once.
    """
    week = F.floor(F.col("rated_at") / (7 * 86400)).alias("__week")
    timed = F.when(F.col("rated_at").isNotNull(), F.col("rating"))
    totals = clean.groupBy(who, week).agg(
        F.count("rated_at").alias("__n"), F.sum(timed).alias("__sum"), F.max("rated_at").alias("__last"))
    past = Window.partitionBy(who).orderBy("__week").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select(who, "__week", *(f(c).over(past).alias(c) for f, c in ((F.sum, "__n"), (F.sum, "__sum"), (F.max, "__last"))))
    together = rows.select("*", week).unionByName(totals.where("__n is not null"), allowMissingColumns=True)
    before = Window.partitionBy(who, "__week").orderBy("rated_at").rangeBetween(Window.unboundedPreceding, -1)
    either = lambda c: F.coalesce(c, F.lit(0))
    return together.select(
        *rows.columns, "__n", either(F.sum(F.coalesce("__n", F.col("rated_at").isNotNull().cast("long"))).over(before)).alias(f"{name}_count"),
        either(F.sum(F.coalesce("__sum", timed)).over(before)).alias(f"{name}_sum"),
        F.max(F.coalesce("__last", "rated_at")).over(before).alias(f"{name}_last")).where("__n is null").drop("__n")


def rating_history_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each valid rating with what was known before its second: counts and means of its user and film,
    the time since the user's last rating, and whether the user had rated the film."""
    clean = clean_ratings(read_ratings(spark, base_dir))
    first = F.min("rated_at").over(Window.partitionBy("user_id", "movie_id"))
    rows = clean.withColumn("rated_before", F.coalesce(first < F.col("rated_at"), F.lit(False)))
    known = _with_history(_with_history(rows, clean, "user_id", "user"), clean, "movie_id", "movie")
    mean = lambda name: F.when(F.col(f"{name}_count") > 0, F.col(f"{name}_sum") / F.col(f"{name}_count")).alias(f"{name}_mean")
    return known.select(
        "user_id", "movie_id", "rating", "rated_at", "user_count", mean("user"), "movie_count", mean("movie"),
        (F.col("rated_at") - F.col("user_last")).alias("user_gap"), "rated_before")
