"""Row numbers in a total order, overall or restarting per group, without one task per group.

A window ``row_number() OVER (PARTITION BY g ORDER BY o)`` sends every row of a group to one
task, so a group holding a third of the table becomes one enormous task.  Here the rows are
range-partitioned on the full sort key instead, so a large group spans many partitions:

1. ``repartitionByRange`` on (groups, order) and sort within partitions, then a reliable
   ``checkpoint`` so that every later pass sees exactly the same partitions, also after a
   lost executor;
2. a summary with one row per partition (row count, first and last group, and the length of
   the first and last run of equal groups), collected to the driver: its size is bounded by
   the number of partitions, not by the data;
3. a running offset per partition: in sorted partitions only a partition's first group can
   continue from earlier partitions, so one offset per partition is enough;
4. a final narrow pass that numbers rows locally and adds the partition's offset.

Without groups the last two steps stay in the JVM (``monotonically_increasing_id`` plus a
broadcast of the per-partition offsets); with groups they run as an Arrow batch pass.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larkspur.session import ensure_checkpoint_dir

_PART = "__part"

# The Arrow passes below run in Python workers; shipping this module's functions by value
# lets them run on executors where the package is not installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _sorted_partitions(df: DataFrame, keys: Sequence[str], num_partitions: int | None) -> DataFrame:
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
              .withColumn(_PART, F.spark_partition_id()))
    return ranged.checkpoint(eager=True)


def _same_as_previous(columns: list[pa.Array]) -> np.ndarray:
    """For rows 1..n-1, whether the group equals the row before (null equals null)."""
    length = len(columns[0])
    same = np.ones(max(length - 1, 0), dtype=bool)
    for col in columns:
        cur, prev = col.slice(1), col.slice(0, length - 1)
        eq = pc.fill_null(pc.equal(cur, prev), False)
        both_null = pc.and_(pc.is_null(cur), pc.is_null(prev))
        same &= pc.or_(eq, both_null).to_numpy(zero_copy_only=False)
    return same


def _row_key(batch: pa.RecordBatch, groups: Sequence[str], i: int) -> tuple:
    return tuple(batch.column(g)[i].as_py() for g in groups)


def _summaries(groups: Sequence[str]):
    """Arrow pass: one summary row per partition."""
    def run(batches):
        part = None
        n = 0
        first_key = last_key = None
        first_run = last_run = 0
        first_run_open = True
        for batch in batches:
            m = batch.num_rows
            if m == 0:
                continue
            part = batch.column(_PART)[0].as_py()
            cols = [batch.column(g) for g in groups]
            same = _same_as_previous(cols)
            head_key = _row_key(batch, groups, 0)
            continues = n > 0 and head_key == last_key
            if n == 0:
                first_key = head_key
            breaks = np.flatnonzero(~same)  # row i+1 starts a new run
            first_break = breaks[0] + 1 if breaks.size else m
            last_start = breaks[-1] + 1 if breaks.size else 0
            if first_run_open:
                if n == 0 or continues:
                    first_run += first_break
                    first_run_open = breaks.size == 0
                else:
                    first_run_open = False
            if breaks.size == 0 and continues:
                last_run += m
            else:
                last_run = m - last_start
            last_key = _row_key(batch, groups, m - 1)
            n += m
        if n:
            yield _summary_batch(part, n, first_run, last_run, first_key, last_key)
    return run


def _summary_batch(part, n, first_run, last_run, first_key, last_key):
    import pickle

    return pa.RecordBatch.from_arrays(
        [pa.array([part], pa.int32()), pa.array([n], pa.int64()),
         pa.array([first_run], pa.int64()), pa.array([last_run], pa.int64()),
         pa.array([pickle.dumps(first_key) if n else None], pa.binary()),
         pa.array([pickle.dumps(last_key) if n else None], pa.binary())],
        names=["part", "n", "first_run", "last_run", "first_key", "last_key"])


_SUMMARY_SCHEMA = T.StructType([
    T.StructField("part", T.IntegerType()), T.StructField("n", T.LongType()),
    T.StructField("first_run", T.LongType()), T.StructField("last_run", T.LongType()),
    T.StructField("first_key", T.BinaryType()), T.StructField("last_key", T.BinaryType()),
])


def _group_offsets(summary_rows) -> dict[int, int]:
    """Rows of each partition's first group that lie in earlier partitions."""
    import pickle

    offsets: dict[int, int] = {}
    carry_key, carry_n = None, 0
    have_carry = False
    for row in sorted(summary_rows, key=lambda r: r.part):
        if not row.n:
            continue
        first_key = pickle.loads(row.first_key)
        last_key = pickle.loads(row.last_key)
        offset = carry_n if have_carry and first_key == carry_key else 0
        offsets[row.part] = offset
        if row.first_run == row.n:  # the whole partition is one group
            carry_key, carry_n = last_key, offset + row.n
        else:
            carry_key, carry_n = last_key, row.last_run
        have_carry = True
    return offsets


def _number_within_groups(groups: Sequence[str], name: str, offsets: dict[int, int]):
    def run(batches):
        offset = 0
        prev_key, prev_num = None, 0
        started = False
        for batch in batches:
            m = batch.num_rows
            if m == 0:
                continue
            if not started:
                offset = offsets.get(batch.column(_PART)[0].as_py(), 0)
            cols = [batch.column(g) for g in groups]
            same = _same_as_previous(cols)
            new_run = np.empty(m, dtype=bool)
            new_run[1:] = ~same
            head_key = _row_key(batch, groups, 0)
            new_run[0] = not (started and head_key == prev_key)
            idx = np.arange(m, dtype=np.int64)
            run_start = np.maximum.accumulate(np.where(new_run, idx, 0))
            numbers = idx - run_start + 1
            if not new_run[0]:
                numbers[run_start == 0] += prev_num
            elif not started:
                numbers[run_start == 0] += offset
            prev_key = _row_key(batch, groups, m - 1)
            prev_num = int(numbers[-1])
            started = True
            yield batch.append_column(name, pa.array(numbers, pa.int64()))
    return run


def number_rows(df: DataFrame, order: Sequence[str], groups: Sequence[str] = (),
                name: str = "row_number", num_partitions: int | None = None) -> tuple[DataFrame, int]:
    """Number rows 1, 2, ... in ``order``, restarting for each value of ``groups``.

    ``order`` (with ``groups``) must be a total order over the rows, so the numbers are
    reproducible.  Returns the numbered rows (a ``bigint`` column ``name``) and the row count.
    """
    groups, order = list(groups), list(order)
    keys = groups + order
    ranged = _sorted_partitions(df, keys, num_partitions)
    if not groups:
        counts = ranged.groupBy(_PART).count().collect()
        running, rows = 0, []
        for r in sorted(counts, key=lambda r: r[_PART]):
            rows.append((r[_PART], running))
            running += r["count"]
        offsets = df.sparkSession.createDataFrame(rows, f"{_PART} int, __offset long")
        mono = F.monotonically_increasing_id()
        local = mono - F.shiftleft(F.spark_partition_id().cast("long"), 33)
        numbered = (ranged.withColumn("__local", local)
                    .join(F.broadcast(offsets), _PART)
                    .withColumn(name, F.col("__local") + F.col("__offset") + 1)
                    .drop(_PART, "__local", "__offset"))
        return numbered, running
    summary = ranged.mapInArrow(_summaries(groups), _SUMMARY_SCHEMA).collect()
    total = sum(r.n for r in summary)
    offsets = _group_offsets(summary)
    schema = T.StructType(ranged.schema.fields + [T.StructField(name, T.LongType(), False)])
    numbered = ranged.mapInArrow(_number_within_groups(groups, name, offsets), schema).drop(_PART)
    return numbered, total
