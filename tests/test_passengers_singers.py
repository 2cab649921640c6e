import tempfile

import pytest

from larkspur.plans import passengers as PS
from larkspur.plans import singers as S
from tests.oracle import assert_same_rows

EXACT = [
    ("passenger_class_sex_stats", PS.passenger_class_sex_stats, PS.PASSENGER_CLASS_SEX_STATS_SQL),
    ("passenger_survival_rates", PS.passenger_survival_rates, PS.PASSENGER_SURVIVAL_RATES_SQL),
    ("passenger_feature_columns", PS.passenger_feature_columns, PS.PASSENGER_FEATURE_COLUMNS_SQL),
    ("passenger_features", PS.passenger_features, PS.PASSENGER_FEATURES_SQL),
    ("passenger_new_features", PS.passenger_new_features, PS.PASSENGER_NEW_FEATURES_SQL),
    ("singer_song_explode", S.singer_song_explode, S.SINGER_SONG_EXPLODE_SQL),
    ("singer_has_song", S.singer_has_song, S.SINGER_HAS_SONG_SQL),
    ("singer_map_lookup", S.singer_map_lookup, S.SINGER_MAP_LOOKUP_SQL),
    ("song_popularity", S.song_popularity, S.SONG_POPULARITY_SQL),
]


@pytest.mark.parametrize("name,job,sql", EXACT, ids=[e[0] for e in EXACT])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_jobs_match_sql(spark, data_root, folder, name, job, sql):
    base = f"{data_root}/{folder}"
    assert_same_rows(job(spark, base), sql, base)


def _write(spark, rows, schema, name):
    base = tempfile.mkdtemp(prefix=f"case-{name}-")
    spark.createDataFrame(rows, schema).write.mode("overwrite").parquet(f"{base}/{name}.parquet")
    return base


def test_song_pieces_keep_spaces_and_empties(spark):
    # made-up singers for the test
    rows = [("a", "x, y,", {"good_song": "x"}), ("b", "", None), ("c", None, {"bad_song": None}),
            ("d", " maremdaba nekeremli,maremdaba nekeremli", {"best_song": "z"})]
    base = _write(spark, rows, "name string, songs string, song_picks map<string,string>", "singers")
    exploded = sorted((r.name, r.pos, r.song) for r in S.singer_song_explode(spark, base).collect())
    assert exploded == [("a", 0, "x"), ("a", 1, " y"), ("a", 2, ""), ("b", 0, ""),
                        ("d", 0, " maremdaba nekeremli"), ("d", 1, "maremdaba nekeremli")]
    has = {r.name: r.has_song for r in S.singer_has_song(spark, base).collect()}
    assert has == {"a": False, "b": False, "c": None, "d": True}
    picks = {r.name: (r.good_song, r.bad_song) for r in S.singer_map_lookup(spark, base).collect()}
    assert picks == {"a": ("x", None), "b": (None, None), "c": (None, None), "d": (None, None)}
    pop = {r.song: (r.n_mentions, r.n_singers) for r in S.song_popularity(spark, base).collect()}
    assert pop == {"x": (1, 1), "y": (1, 1), "maremdaba nekeremli": (2, 1)}


def test_frequency_index_ties_and_nulls(spark):
    # made-up passengers for the test
    rows = [(str(i), "1", "1", f"N{i}", sex, "30", "0", "0", t, "7.25", c, e)
            for i, (sex, t, c, e) in enumerate([
                ("male", "B", None, "S"), ("female", "A", None, "S"), (None, "B", "C1", None),
                ("male", "A", "C2", "Q"), ("Male", "Z", None, "S")])]
    cols = "PassengerId,Survived,Pclass,Name,Sex,Age,SibSp,Parch,Ticket,Fare,Cabin,Embarked"
    base = _write(spark, rows, ", ".join(f"{c} string" for c in cols.split(",")), "passengers")
    out = {r.PassengerId: r for r in PS.passenger_features(spark, base).collect()}
    # A and B tie at two rows: A (smaller text) gets 0
    assert [out[str(i)].Ticket_encode_imputed for i in range(5)] == [1.0, 0.0, 1.0, 0.0, 2.0]
    # null cabin gets k = 2
    assert [out[str(i)].Cabin_encode_imputed for i in range(5)] == [2.0, 2.0, 0.0, 1.0, 2.0]
    assert [out[str(i)].sex_imputed for i in range(5)] == [1.0, 0.0, 0.0, 1.0, 0.0]


def test_survival_predictions(spark, data_root):
    from larkspur.plans.passengers import passenger_survival_predictions

    rows = passenger_survival_predictions(spark, data_root + "/sf0.1").collect()
    people = spark.read.parquet(data_root + "/sf0.1/passengers.parquet")
    assert len(rows) == people.count()
    assert all((r.prediction == 1.0) == (r.probability > 0.5) and (r.survived is None) == (r.split == "unlabelled") for r in rows)
    test = [r for r in rows if r.split == "test"]
    share = sum(r.survived for r in test) / len(test)
    assert sum(r.survived == r.prediction for r in test) / len(test) >= max(share, 1 - share) + 0.1
    again = passenger_survival_predictions(spark, data_root + "/sf0.1").collect()
    assert sorted(map(tuple, again), key=str) == sorted(map(tuple, rows), key=str)


def test_saved_preparation_serves_later_rows(spark, tmp_out):
    from larkspur.operators.preparation import apply_preparation, learn_preparation

    schema = "id int, kind string, size string"
    known = spark.createDataFrame([(1, "b", "1"), (2, "b", "?"), (3, "a", "4"), (4, "a", None), (5, "c", "NaN"), (6, None, "1")], schema)
    learn_preparation(known, ["kind"], ["size"], tmp_out + "/own")
    later = spark.createDataFrame([(7, "a", None), (8, "c", "9"), (9, None, "x"), (10, "new", "-1")], schema)
    got = {tuple(r) for r in apply_preparation(later, ["kind"], ["size"], tmp_out + "/own").collect()}
    assert got == {(7, 0.0, 2.0), (8, 2.0, 9.0), (9, 3.0, 2.0), (10, 3.0, -1.0)}
    learn_preparation(known.where("false"), ["kind"], ["size"], tmp_out + "/none")
    assert {tuple(r) for r in apply_preparation(later.limit(1), ["kind"], ["size"], tmp_out + "/none").collect()} == {(7, 0.0, None)}
