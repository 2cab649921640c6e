"""Plan checks: no row-at-a-time Python, and no window without partitioning over unbounded input."""

import pytest

from larkspur.plans import daily, movies, pages, passengers, posts, purchases, ratings, singers, users

JOBS = {
    "purchase_summary": purchases.purchase_summary,
    "purchase_product_counts": purchases.purchase_product_counts,
    "purchase_user_spend": purchases.purchase_user_spend,
    "purchase_line_validation": purchases.purchase_line_validation,
    "purchase_quarantine": purchases.purchase_quarantine,
    "rating_quarantine": ratings.rating_quarantine,
    "rating_profile": ratings.rating_profile,
    "rating_ingest_clean": ratings.rating_ingest_clean,
    "rating_latest_per_pair": ratings.rating_latest_per_pair,
    "user_activity": ratings.user_activity,
    "most_rated_movies": ratings.most_rated_movies,
    "top_rated_movies": ratings.top_rated_movies,
    "movie_distinct_raters_approx": ratings.movie_distinct_raters_approx,
    "user_activity_quantiles_approx": ratings.user_activity_quantiles_approx,
    "rating_holdout_per_user": ratings.rating_holdout_per_user,
    "rating_kfold_blocks": ratings.rating_kfold_blocks,
    "rating_kfold_baseline_rmse": ratings.rating_kfold_baseline_rmse,
    "movie_rating_stats": movies.movie_rating_stats,
    "release_year_counts": movies.release_year_counts,
    "valid_year_summary": movies.valid_year_summary,
    "movie_genre_counts": movies.movie_genre_counts,
    "movie_duplicate_titles": movies.movie_duplicate_titles,
    "movie_title_years": movies.movie_title_years,
    "genre_rating_stats": movies.genre_rating_stats,
    "release_year_rating_stats": movies.release_year_rating_stats,
    "user_profile": users.user_profile,
    "user_zip_validation": users.user_zip_validation,
    "user_age_bands": users.user_age_bands,
    "occupation_rating_stats": users.occupation_rating_stats,
    "page_numeric_features": pages.page_numeric_features,
    "page_feature_describe": pages.page_feature_describe,
    "page_marker_counts": pages.page_marker_counts,
    "page_category_label_rates": pages.page_category_label_rates,
    "page_label_index": pages.page_label_index,
    "page_vector_index": pages.page_vector_index,
    "page_keyed_split": pages.page_keyed_split,
    "page_prediction_metrics": pages.page_prediction_metrics,
    "passenger_class_sex_stats": passengers.passenger_class_sex_stats,
    "passenger_survival_rates": passengers.passenger_survival_rates,
    "passenger_features": passengers.passenger_features,
    "singer_song_explode": singers.singer_song_explode,
    "song_popularity": singers.song_popularity,
    "post_class_counts": posts.post_class_counts,
    "post_class_ids": posts.post_class_ids,
    "post_tokens": posts.post_tokens,
    "post_clean_tokens": posts.post_clean_tokens,
    "corpus_token_counts": posts.corpus_token_counts,
    "post_word_occurrences": posts.post_word_occurrences,
    "daily_wide_features": daily.daily_wide_features,
}

ROW_AT_A_TIME_PYTHON = {"BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"}
# Unpartitioned windows are allowed only over inputs bounded by a parameter or a small domain:
# a top-k, the histogram of rating values, or the k folds.
BOUNDED_KEYS = {"rating", "fold"}


def _nodes(plan):
    yield plan
    children = plan.children()
    for i in range(children.size()):
        yield from _nodes(children.apply(i))


def _bounded(node):
    for n in _nodes(node):
        name = n.nodeName()
        if name in ("TakeOrderedAndProject", "GlobalLimit", "CollectLimit"):
            return True
        if name == "HashAggregate":
            keys = n.groupingExpressions()
            names = {keys.apply(i).toAttribute().name() for i in range(keys.size())}
            return bool(names) and names <= BOUNDED_KEYS
    return False


@pytest.mark.parametrize("name", sorted(JOBS))
def test_plan_has_no_row_python_and_no_global_window_over_rows(spark, sf0001, name):
    plan = JOBS[name](spark, sf0001)._jdf.queryExecution().sparkPlan()
    names = [n.nodeName() for n in _nodes(plan)]
    assert not ROW_AT_A_TIME_PYTHON & set(names), names
    for n in _nodes(plan):
        if n.nodeName() == "Window" and n.partitionSpec().isEmpty():
            assert _bounded(n.child()), f"unpartitioned window over unbounded input in {name}"


def test_checker_flags_bad_plans(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F
    rows = spark.range(100)
    slow = F.udf(lambda x: x + 1, "long")
    plan = rows.select(slow("id"))._jdf.queryExecution().sparkPlan()
    assert "BatchEvalPython" in {n.nodeName() for n in _nodes(plan)}
    global_window = rows.withColumn("r", F.row_number().over(Window.orderBy("id")))
    plan = global_window._jdf.queryExecution().sparkPlan()
    windows = [n for n in _nodes(plan) if n.nodeName() == "Window"]
    assert windows and windows[0].partitionSpec().isEmpty() and not _bounded(windows[0].child())
