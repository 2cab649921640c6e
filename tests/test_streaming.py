import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from larkspur.streaming import purchases_stream as PST
from larkspur.streaming import ratings_stream as RS
from tests.oracle import assert_same_rows, rows_of

PURCHASE_STREAM_SQL = PST.PURCHASE_STREAM_SUMMARY_SQL


def _land(table: pa.Table, folder: str, start: int, stop: int, pieces: int):
    """Write rows [start, stop) of a table as ordered files in a landing folder."""
    import os
    os.makedirs(folder, exist_ok=True)
    step = max((stop - start) // pieces, 1)
    for i, lo in enumerate(range(start, stop, step)):
        hi = min(lo + step, stop)
        pq.write_table(table.slice(lo, hi - lo), f"{folder}/part-{start:09d}-{i:04d}.parquet")


@pytest.mark.parametrize("name,job,sql", [
    ("rating_stream_ingest", RS.rating_stream_ingest, RS.RATING_STREAM_INGEST_SQL),
    ("rating_stream_movie_counts", RS.rating_stream_movie_counts, RS.RATING_STREAM_MOVIE_COUNTS_SQL),
    ("rating_stream_daily_windows", RS.rating_stream_daily_windows, RS.RATING_STREAM_DAILY_WINDOWS_SQL),
    ("purchase_stream_summary", PST.purchase_stream_summary, PURCHASE_STREAM_SQL),
])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stream_jobs_equal_batch_results(spark, data_root, folder, name, job, sql):
    base = f"{data_root}/{folder}"
    assert_same_rows(job(spark, base), sql, base)


def test_rating_streams_survive_restarts_in_many_batches(spark, sf001, tmp_out):
    table = pq.read_table(f"{sf001}/ratings.parquet")
    n = table.num_rows
    land, out, cp = tmp_out + "/landing", tmp_out + "/out", tmp_out + "/cp"
    # first run sees the first 40% of arrivals, split into files; the restart sees the rest
    cut = int(n * 0.4)
    _land(table, land, 0, cut, 4)
    RS.ingest_rating_stream(spark, land, out + "/ingest", cp + "/ingest", max_files_per_trigger=1)
    RS.movie_counts_stream(spark, land, out + "/counts", cp + "/counts", max_files_per_trigger=2)
    RS.daily_windows_stream(spark, land, out + "/days", cp + "/days", max_files_per_trigger=1)
    _land(table, land, cut, n, 6)
    clean = RS.ingest_rating_stream(spark, land, out + "/ingest", cp + "/ingest", max_files_per_trigger=1)
    counts = RS.movie_counts_stream(spark, land, out + "/counts", cp + "/counts", max_files_per_trigger=2)
    days = RS.daily_windows_stream(spark, land, out + "/days", cp + "/days", max_files_per_trigger=1)
    assert_same_rows(clean, RS.RATING_STREAM_INGEST_SQL, sf001)
    assert_same_rows(counts, RS.RATING_STREAM_MOVIE_COUNTS_SQL, sf001)
    assert_same_rows(days, RS.RATING_STREAM_DAILY_WINDOWS_SQL, sf001)
    quarantine = RS.ingested_table(spark, out + "/ingest", RS.QUARANTINE)
    assert {r.reason for r in quarantine.select("reason").distinct().collect()} == {"null rating", "rating out of range"}
    assert quarantine.count() == quarantine.distinct().count()
    # a run with nothing new changes nothing
    again = RS.ingest_rating_stream(spark, land, out + "/ingest", cp + "/ingest")
    assert sorted(rows_of(again)) == sorted(rows_of(clean))


def test_purchase_stream_restart(spark, sf001, tmp_out):
    table = pq.read_table(f"{sf001}/purchases.parquet")
    land = tmp_out + "/landing"
    _land(table, land, 0, 1000, 3)
    PST.purchase_summary_stream(spark, land, tmp_out + "/out", tmp_out + "/cp", max_files_per_trigger=1)
    _land(table, land, 1000, table.num_rows, 3)
    out = PST.purchase_summary_stream(spark, land, tmp_out + "/out", tmp_out + "/cp", max_files_per_trigger=1)
    assert_same_rows(out, PURCHASE_STREAM_SQL, sf001)
    quarantine = spark.read.parquet(tmp_out + "/out/quarantine")
    assert quarantine.count() > 0 and set(quarantine.columns) >= {"line", "reason"}


def test_replayed_batch_does_not_double_count(spark, tmp_out):
    from larkspur.streaming.common import current_view, write_batch
    first = spark.createDataFrame([(1, 2, 7), (2, 1, 3)], "movie_id long, n_ratings long, rating_sum long")
    write_batch(first, tmp_out + "/log", 0)
    second = spark.createDataFrame([(1, 3, 11)], "movie_id long, n_ratings long, rating_sum long")
    write_batch(second, tmp_out + "/log", 1)
    write_batch(second, tmp_out + "/log", 1)  # the same batch replayed after a failure
    got = {tuple(r) for r in current_view(spark, tmp_out + "/log", ["movie_id"]).collect()}
    assert got == {(1, 3, 11), (2, 1, 3)}


def test_late_ratings_count(spark, data_root, tmp_out):
    """Files of rows out of time order, one for each batch, give what one batch gives."""
    table = pq.read_table(f"{data_root}/odd/ratings.parquet")
    _land(table, tmp_out + "/landing", 0, table.num_rows, 6)
    clean = RS.ingest_rating_stream(spark, tmp_out + "/landing", tmp_out + "/a", tmp_out + "/b", max_files_per_trigger=1)
    counts = RS.movie_counts_stream(spark, tmp_out + "/landing", tmp_out + "/c", tmp_out + "/d", max_files_per_trigger=1)
    assert_same_rows(clean, RS.RATING_STREAM_INGEST_SQL, f"{data_root}/odd")
    assert_same_rows(counts, RS.RATING_STREAM_MOVIE_COUNTS_SQL, f"{data_root}/odd")


def test_late_row_of_an_open_day_counts(spark, tmp_out):
    day = 86400
    for n, at in enumerate([10 * day, 31 * day - 1, 10 * day + 5]):  # the last one is late, its day still open
        os.makedirs(tmp_out + "/landing", exist_ok=True)
        pq.write_table(pa.table({"user_id": [n], "movie_id": [1], "rating": pa.array([3], pa.int32()), "rated_at": [at]}),
                       f"{tmp_out}/landing/{n}.parquet")
        os.utime(f"{tmp_out}/landing/{n}.parquet", (1000 + n, 1000 + n))
    days = RS.daily_windows_stream(spark, tmp_out + "/landing", tmp_out + "/a", tmp_out + "/b", max_files_per_trigger=1)
    assert sorted(r.n_ratings for r in days.collect()) == [1, 2]
