import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from larkspur.operators.numbering import number_rows


def _skewed(spark, n=3000, seed=7):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        # one group holds about a third of the rows; a null group and many small groups
        g = 1 if rnd.random() < 0.34 else (None if rnd.random() < 0.05 else rnd.randint(2, 60))
        rows.append((g, rnd.randint(0, 500), i))
    return spark.createDataFrame(rows, "g long, t long, id long")


def test_grouped_numbers_match_a_window(spark):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "37")
    try:
        df = _skewed(spark)
        numbered, total = number_rows(df, ["t", "id"], ["g"], name="pos", num_partitions=11)
        assert total == 3000
        w = Window.partitionBy("g").orderBy("t", "id")
        want = df.withColumn("pos", F.row_number().over(w))
        got = {(r.id, r.pos) for r in numbered.collect()}
        assert got == {(r.id, r.pos) for r in want.collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_global_numbers_match_a_window(spark):
    df = _skewed(spark)
    numbered, total = number_rows(df, ["t", "g", "id"], name="rank", num_partitions=7)
    assert total == 3000
    want = df.withColumn("rank", F.row_number().over(Window.orderBy("t", "g", "id")))
    assert {(r.id, r["rank"]) for r in numbered.collect()} == {(r.id, r["rank"]) for r in want.collect()}


def test_numbering_handles_empty_input_and_more_partitions_than_rows(spark):
    empty = spark.createDataFrame([], "g long, t long")
    numbered, total = number_rows(empty, ["t"], ["g"], num_partitions=4)
    assert total == 0 and numbered.count() == 0
    tiny = spark.createDataFrame([(1, 5), (1, 3), (2, 1)], "g long, t long")
    numbered, total = number_rows(tiny, ["t"], ["g"], name="n", num_partitions=16)
    assert sorted((r.g, r.t, r.n) for r in numbered.collect()) == [(1, 3, 1), (1, 5, 2), (2, 1, 1)]


def test_numbers_survive_a_union_of_filtered_branches(spark):
    df = _skewed(spark)
    numbered, _ = number_rows(df, ["t", "id"], ["g"], name="pos", num_partitions=5)
    both = numbered.where("pos <= 10").unionByName(numbered.where("pos > 10"))
    w = Window.partitionBy("g").orderBy("t", "id")
    want = {(r.id, r.pos) for r in df.withColumn("pos", F.row_number().over(w)).collect()}
    assert {(r.id, r.pos) for r in both.collect()} == want
    numbered, _ = number_rows(df, ["t", "g", "id"], name="rank", num_partitions=5)
    both = numbered.where("rank <= 10").unionByName(numbered.where("rank > 10"))
    want = {(r.id, r["rank"]) for r in df.withColumn("rank", F.row_number().over(Window.orderBy("t", "g", "id"))).collect()}
    assert {(r.id, r["rank"]) for r in both.collect()} == want


def test_numbering_property_with_two_group_columns(spark):
    from hypothesis import HealthCheck, given, settings
    from hypothesis import strategies as st

    row = st.tuples(st.one_of(st.none(), st.integers(0, 3)), st.sampled_from(["a", "b", None]),
                    st.integers(0, 20))

    @settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
    @given(rows=st.lists(row, min_size=0, max_size=60), parts=st.integers(1, 9), batch=st.integers(1, 7))
    def check(rows, parts, batch):
        data = [(g1, g2, t, i) for i, (g1, g2, t) in enumerate(rows)]
        df = spark.createDataFrame(data, "g1 int, g2 string, t int, id long")
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(batch))
        try:
            numbered, total = number_rows(df, ["t", "id"], ["g1", "g2"], name="pos", num_partitions=parts)
            got = {(r.id, r.pos) for r in numbered.collect()}
        finally:
            spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
        w = Window.partitionBy("g1", "g2").orderBy("t", "id")
        want = {(r.id, r.pos) for r in df.withColumn("pos", F.row_number().over(w)).collect()}
        assert total == len(data) and got == want

    check()
