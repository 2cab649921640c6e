import pytest
from pyspark.sql import functions as F

from larkspur.operators import ratings as ratings_operators
from larkspur.operators.ratings import clean_ratings, latest_per_pair, upsert_latest
from larkspur.plans import ratings as R
from tests.oracle import assert_same_rows, duck_rows

EXACT = [
    ("rating_profile", R.rating_profile, R.RATING_PROFILE_SQL),
    ("rating_ingest_clean", R.rating_ingest_clean, R.RATING_INGEST_CLEAN_SQL),
    ("rating_quarantine", R.rating_quarantine, R.RATING_QUARANTINE_SQL),
    ("rating_latest_per_pair", R.rating_latest_per_pair, R.RATING_LATEST_PER_PAIR_SQL),
    ("rating_upsert_merge", R.rating_upsert_merge, R.RATING_UPSERT_MERGE_SQL),
    ("user_activity", R.user_activity, R.USER_ACTIVITY_SQL),
    ("most_rated_movies", R.most_rated_movies, R.MOST_RATED_MOVIES_SQL),
    ("top_rated_movies", R.top_rated_movies, R.TOP_RATED_MOVIES_SQL),
    ("rating_kfold_blocks", R.rating_kfold_blocks, R.RATING_KFOLD_BLOCKS_SQL),
    ("rating_kfold_baseline_rmse", R.rating_kfold_baseline_rmse, R.RATING_KFOLD_BASELINE_RMSE_SQL),
    ("rating_history_features", R.rating_history_features, R.RATING_HISTORY_FEATURES_SQL),
    ("rating_holdout_per_user", R.rating_holdout_per_user, R.RATING_HOLDOUT_PER_USER_SQL),
]


@pytest.mark.parametrize("name,job,sql", EXACT, ids=[e[0] for e in EXACT])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_rating_jobs_match_sql(spark, data_root, folder, name, job, sql):
    base = f"{data_root}/{folder}"
    assert_same_rows(job(spark, base), sql, base)


def test_distinct_raters_estimate_within_five_percent(spark, sf001):
    got = {r.movie_id: r.approx_raters for r in R.movie_distinct_raters_approx(spark, sf001).collect()}
    _, exact = duck_rows("SELECT movie_id, count(DISTINCT user_id) FROM ratings "
                         "WHERE rating BETWEEN 1 AND 5 GROUP BY movie_id", sf001)
    assert set(got) == {m for m, _ in exact}
    for movie, n in exact:
        assert got[movie] >= 1 and abs(got[movie] - n) <= 0.05 * n


def test_activity_quantiles_within_rank_error(spark, sf001):
    row = R.user_activity_quantiles_approx(spark, sf001).collect()[0]
    _, counts = duck_rows("SELECT count(*) FROM (SELECT DISTINCT * FROM ratings WHERE rating BETWEEN 1 AND 5) "
                          "GROUP BY user_id ORDER BY 1", sf001)
    c = [x[0] for x in counts]
    n = len(c)
    assert row.n_users == n and row.max_count == max(c)
    for frac, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
        assert value in c
        lo = sum(1 for x in c if x < value)
        hi = sum(1 for x in c if x <= value)
        target = frac * n
        assert lo - 0.001 * n - 1 <= target <= hi + 0.001 * n + 1


def _ratings(spark, rows):
    return spark.createDataFrame(rows, "user_id long, movie_id long, rating int, rated_at long")


def test_latest_per_pair_ties_and_hot_user(spark):
    rows = [(13, 1, 3, 100), (13, 1, 5, 100), (13, 1, 4, 90), (13, 1, 4, 90)] + \
           [(13, 2, r % 5 + 1, t) for r, t in zip(range(500), range(500))] + [(7, 1, 2, 50)]
    out = {(r.user_id, r.movie_id): (r.rating, r.rated_at)
           for r in latest_per_pair(_ratings(spark, rows)).collect()}
    assert out[(13, 1)] == (5, 100)
    assert out[(13, 2)] == (499 % 5 + 1, 499)
    assert out[(7, 1)] == (2, 50)


def test_upsert_is_idempotent_and_keeps_old_pairs(spark):
    base = _ratings(spark, [(1, 1, 3, 10), (1, 2, 4, 10), (2, 1, 5, 10)])
    batch = _ratings(spark, [(1, 1, 1, 20), (1, 1, 2, 20), (3, 3, 3, 30), (2, 1, 4, 5)])
    once = upsert_latest(base, batch)
    twice = upsert_latest(once, batch)
    want = {(1, 1, 2, 20), (1, 2, 4, 10), (2, 1, 5, 10), (3, 3, 3, 30)}
    assert {tuple(r) for r in once.collect()} == want
    assert {tuple(r) for r in twice.collect()} == want


def test_holdout_cap_and_short_users(spark):
    rows = [(u, m, 3, 1000 * u + m) for u in range(1, 6) for m in range(1, 6 if u != 5 else 2)]
    split = R.holdout_per_user(_ratings(spark, rows), start=2, stop=3, max_test=5).collect()
    test = [r for r in split if r.is_test]
    assert len(test) == 5
    assert all(2 <= r.pos <= 3 for r in test)
    # user 5 has one row, fewer than start
    assert not any(r.is_test for r in split if r.user_id == 5)
    # the cap keeps the earliest candidates in time order
    assert max(r.rated_at for r in test) < min(r.rated_at for r in split if 2 <= r.pos <= 3 and not r.is_test)


def test_kfold_sizes_differ_by_at_most_one(spark):
    rows = [(u, m, 4, u * 100 + m) for u in range(1, 8) for m in range(1, 4)]  # 21 rows, not divisible by 5
    folds = R.kfold_blocks(clean_ratings(_ratings(spark, rows)), 5)
    sizes = sorted(r["count"] for r in folds.groupBy("fold").count().collect())
    assert sum(sizes) == 21 and sizes[-1] - sizes[0] <= 1
    ordered = sorted(folds.collect(), key=lambda r: r.row_rank)
    assert [r.fold for r in ordered] == sorted(r.fold for r in ordered)


def test_holdout_and_kfold_write_sorted_sets(spark, sf0001, tmp_out):
    from larkspur.sources.sinks import latest_version
    folds = R.rating_kfold_blocks(spark, sf0001, out_dir=tmp_out + "/folds")
    written = latest_version(spark, tmp_out + "/folds") or ""
    n = clean_ratings(R.read_ratings(spark, sf0001)).count()
    for i in range(1, 6):
        test = spark.read.parquet(f"{written}/side=test/fold={i}")
        train = spark.read.parquet(f"{written}/side=train/fold={i}")
        for part in (test, train):
            keys = [(r.user_id, r.movie_id) for r in part.collect()]
            assert keys == sorted(keys)
        assert test.count() + train.count() == n
        assert test.count() == folds.where(F.col("fold") == i).count()
        assert train.join(test, ["user_id", "movie_id", "rating", "rated_at"]).count() == 0
    split = R.rating_holdout_per_user(spark, sf0001, out_dir=tmp_out + "/holdout")
    written = latest_version(spark, tmp_out + "/holdout")
    test = spark.read.parquet(written + "/split=test")
    keys = [(r.user_id, r.movie_id) for r in test.collect()]
    assert keys == sorted(keys) and len(keys) == split.where("is_test").count()
    assert spark.read.parquet(written + "/split=train").count() == split.where("NOT is_test").count()


def test_ingest_rerun_replaces(spark, sf0001, tmp_out):
    import os
    from larkspur.sources.sinks import latest_version
    first = R.rating_ingest_clean(spark, sf0001, tmp_out + "/clean", tmp_out + "/quarantine").count()
    versions = sorted(os.listdir(tmp_out + "/clean"))
    second = R.rating_ingest_clean(spark, sf0001, tmp_out + "/clean", tmp_out + "/quarantine").count()
    assert first == second
    # the rerun adds a newer version and keeps the earlier one; the current table has one copy
    assert set(versions) < set(os.listdir(tmp_out + "/clean"))
    current = spark.read.parquet(latest_version(spark, tmp_out + "/clean"))
    assert current.count() == first == current.distinct().count()
    q = spark.read.parquet(latest_version(spark, tmp_out + "/quarantine"))
    assert {r.reason for r in q.select("reason").distinct().collect()} <= {"null rating", "rating out of range"}
    distinct_in = R.read_ratings(spark, sf0001).distinct().count()
    assert first + q.count() == distinct_in


def test_holdout_with_a_binding_cap_matches_sql(spark, sf001):
    split = R.holdout_per_user(clean_ratings(R.read_ratings(spark, sf001)), 1, 10, max_test=1000)
    sql = R.RATING_HOLDOUT_PER_USER_SQL.replace("<= 100000", "<= 1000")
    assert_same_rows(split, sql, sf001)
    assert split.where("is_test").count() == 1000


def test_distinct_raters_are_close_for_small_films(spark, tmp_out):
    rows = spark.range(24_000).selectExpr("id % 2000 AS movie_id", "id * 7919 AS user_id", "3 AS rating", "id AS rated_at")
    rows.where("pmod(xxhash64(user_id), 3) > 0").write.parquet(f"{tmp_out}/ratings.parquet")
    exact = spark.read.parquet(f"{tmp_out}/ratings.parquet").groupBy("movie_id").agg(F.count_distinct("user_id").alias("n"))
    off = R.movie_distinct_raters_approx(spark, tmp_out).join(exact, "movie_id").where("abs(approx_raters - n) > 0.05 * n")
    assert off.count() == 0


def test_more_rows_are_cleaned_by_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(ratings_operators, "ROWS_AT_ONCE", 10)
    rows = [(u, m, 1 + (u + m) % 5, 100 * m + n) for u in range(6) for m in range(7) for n in range(2)]
    clean = clean_ratings(_ratings(spark, rows + rows))
    assert clean.rdd.getNumPartitions() == 17
    assert sorted(map(tuple, clean.collect())) == sorted(rows)


def test_films_rated_again_count_once_for_a_user(spark, tmp_out):
    rows = [(1, 7, 5, 30), (1, 7, 2, 10), (1, 7, 2, 10), (1, 8, 5, 20), (2, 7, 1, 5)]
    _ratings(spark, rows).write.parquet(f"{tmp_out}/ratings.parquet")
    activity = R.user_activity(spark, tmp_out)
    assert {tuple(r) for r in activity.collect()} == {(1, 3, 2, 4.0, 10, 30), (2, 1, 1, 1.0, 5, 5)}
    # only what is known of each pair is shuffled to its user, not all rows once more to count films
    assert activity._jdf.queryExecution().executedPlan().toString().count("Exchange ") == 2
    stats = ratings_operators.per_movie_stats(clean_ratings(_ratings(spark, rows)))
    assert {tuple(r) for r in stats.collect()} == {(7, 3, 2, 8, 1, 5), (8, 1, 1, 5, 5, 5)}
    assert stats._jdf.queryExecution().executedPlan().toString().count("Exchange ") == 2


def test_history_over_weeks(spark, tmp_out):
    week = 7 * 86400
    rows = [(1, 7, 5, 10), (1, 8, 4, 10), (1, 7, 2, week), (1, 9, 3, 3 * week + 5), (1, 9, 1, 3 * week + 6), (2, 7, 1, 3 * week + 6)]
    _ratings(spark, rows).write.parquet(f"{tmp_out}/ratings.parquet")
    history = R.rating_history_features(spark, tmp_out)
    assert {tuple(r)[:2] + tuple(r)[3:] for r in history.collect()} == {
        (1, 7, 10, 0, None, 0, None, None, False), (1, 8, 10, 0, None, 0, None, None, False),
        (1, 7, week, 2, 4.5, 1, 5.0, week - 10, True), (1, 9, 3 * week + 5, 3, 11 / 3, 0, None, 2 * week + 5, False),
        (1, 9, 3 * week + 6, 4, 3.5, 1, 3.0, 1, True), (2, 7, 3 * week + 6, 0, None, 2, 3.5, None, False)}
    # all rows are shuffled three times: by pair, user and film; the rest are sums
    assert history._jdf.queryExecution().executedPlan().toString().count("Exchange ") <= 9
