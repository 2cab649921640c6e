from pyspark.sql import functions as F

from larkspur.plans import purchases as P
from larkspur.sources.purchase_log import parse_purchase_log, purchases_only, quarantined_lines
from tests.oracle import assert_same_rows


def test_purchase_summary_matches_sql(spark, sf001):
    assert_same_rows(P.purchase_summary(spark, sf001), P.PURCHASE_SUMMARY_SQL, sf001)


def test_product_counts_match_sql(spark, sf001):
    assert_same_rows(P.purchase_product_counts(spark, sf001), P.PURCHASE_PRODUCT_COUNTS_SQL, sf001)


def test_user_spend_matches_sql(spark, sf001):
    assert_same_rows(P.purchase_user_spend(spark, sf001), P.PURCHASE_USER_SPEND_SQL, sf001)


def test_line_validation_matches_sql(spark, sf001):
    assert_same_rows(P.purchase_line_validation(spark, sf001), P.PURCHASE_LINE_VALIDATION_SQL, sf001)


def _log(spark, lines):
    return spark.createDataFrame([(x,) for x in lines], "line string")


def test_line_statuses_and_quarantine(spark):
    lines = ["", "ann,mug", "bob,mug,n/a", "cy,mug,1.50,extra", "dee,\"teal mug, large\",2.00",
             "eve,plate, 3.25 ", "fay,plate,12,5", "gus,plate,free", "hal,cup,-0.5"]
    parsed = parse_purchase_log(_log(spark, lines))
    status = {r.line: r.status for r in parsed.collect()}
    assert status[""] == "empty"
    assert status["ann,mug"] == "short"
    assert status["bob,mug,n/a"] == "bad_price"
    assert status["cy,mug,1.50,extra"] == "extra_fields"
    # the quoted comma splits the product, so the third field is " large\"" -> bad price
    assert status["dee,\"teal mug, large\",2.00"] == "bad_price"
    assert status["eve,plate, 3.25 "] == "ok"
    assert status["fay,plate,12,5"] == "extra_fields"
    assert status["gus,plate,free"] == "bad_price"
    assert status["hal,cup,-0.5"] == "ok"
    reasons = {r.line: r.reason for r in quarantined_lines(parsed).collect()}
    assert set(reasons) == {"ann,mug", "bob,mug,n/a", "dee,\"teal mug, large\",2.00", "gus,plate,free"}
    bought = {r.user: float(r.price) for r in purchases_only(parsed).collect()}
    assert bought == {"cy": 1.5, "eve": 3.25, "fay": 12.0, "hal": -0.5}


def test_summary_ties_and_empty_input(spark):
    rows = ["a,zeta,1.10", "b,alpha,2.20", "c,zeta,3.30", "d,alpha,4.40", "a,beta,0.01"]
    out = P.summarize_purchases(purchases_only(parse_purchase_log(_log(spark, rows)))).collect()[0]
    assert (out.purchases, out.unique_users, out.top_product, out.top_count) == (5, 4, "alpha", 2)
    assert abs(out.revenue - 11.01) < 1e-9
    empty = P.summarize_purchases(purchases_only(parse_purchase_log(_log(spark, ["", "x,y"])))).collect()[0]
    assert tuple(empty) == (0, 0, 0.0, None, None)


def test_revenue_is_exact_to_the_cent(spark):
    rows = ["u,p,0.10"] * 1000 + ["u,p,0.20"] * 1000
    out = P.summarize_purchases(purchases_only(parse_purchase_log(_log(spark, rows)))).collect()[0]
    assert out.revenue == 300.0


def test_quarantine_written(spark, sf0001, tmp_out):
    path = tmp_out + "/quarantine"
    from larkspur.sources.sinks import latest_version
    P.purchase_summary(spark, sf0001, quarantine_path=path).collect()
    q = spark.read.parquet(latest_version(spark, path))
    assert q.where(F.col("reason").isin("short", "bad_price")).count() == q.count() > 0


def test_quarantine_query_matches_sql(spark, data_root):
    for folder in ("sf0.01", "odd"):
        base = f"{data_root}/{folder}"
        assert_same_rows(P.purchase_quarantine(spark, base), P.PURCHASE_QUARANTINE_SQL, base)


def test_line_status_property(spark):
    import re

    from hypothesis import HealthCheck, given, settings
    from hypothesis import strategies as st

    def expected(line):
        fields = line.split(",")  # Python keeps trailing empty pieces, like the log format
        if line == "":
            return "empty"
        if len(fields) < 3:
            return "short"
        if not re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", fields[2].strip(" ")):
            return "bad_price"
        return "extra_fields" if len(fields) > 3 else "ok"

    # made-up log lines built from the characters that matter to the parser
    lines = st.lists(st.text(alphabet="ab,\" .-+019", max_size=14), min_size=1, max_size=40)

    @settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
    @given(lines)
    def check(batch):
        got = {r.line: r.status for r in parse_purchase_log(_log(spark, batch)).collect()}
        assert got == {x: expected(x) for x in batch}

    check()
