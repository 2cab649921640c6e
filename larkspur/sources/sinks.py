"""Writers: versioned tables, sorted train/test sets, predictions as headed CSV, fitted models.

Nothing here removes existing data.  A job that must "replace" its output writes each run
to a new version folder under the table location (``v<time>-<id>``); the newest version is
the current table, so a rerun replaces what readers see without deleting the old version.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

VERSION_PREFIX = "v"


def new_version_path(base: str) -> str:
    """A fresh, time-ordered version folder under ``base``."""
    return f"{base.rstrip('/')}/{VERSION_PREFIX}{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"


def write_version(df: DataFrame, base: str) -> str:
    """Write ``df`` as Parquet to a new version folder under ``base`` and return its path."""
    path = new_version_path(base)
    df.write.mode("errorifexists").parquet(path)
    return path


def latest_version(spark: SparkSession, base: str) -> str | None:
    """The newest completed version folder under ``base`` (one holding ``_SUCCESS``), if any."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(base)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return None
    names = sorted(st.getPath().getName() for st in fs.listStatus(root)
                   if st.isDirectory() and st.getPath().getName().startswith(VERSION_PREFIX)
                   and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")))
    return f"{base.rstrip('/')}/{names[-1]}" if names else None


def write_sorted_splits(df: DataFrame, flag: str, out_dir: str, sort_by: Sequence[str],
                        columns: Sequence[str]) -> None:
    """Write rows with ``flag`` true to ``out_dir/split=test`` and the rest to ``out_dir/split=train``.

    One range-partitioned sort by (split, keys) writes both sets, each sorted by the keys, so
    no single task holds a set.  ``out_dir`` must not exist yet.
    """
    split = F.when(F.col(flag), F.lit("test")).otherwise(F.lit("train"))
    (df.select(*columns, split.alias("split")).orderBy("split", *sort_by)
     .write.mode("errorifexists").partitionBy("split").parquet(out_dir))


def write_fold_splits(df: DataFrame, fold: str, k: int, out_dir: str, sort_by: Sequence[str],
                      columns: Sequence[str]) -> None:
    """Write the k train/test pairs of a fold assignment, each set sorted by ``sort_by``.

    Test set i is fold i, written to ``out_dir/side=test/<fold>=i``; train set i is every
    other fold, written to ``out_dir/side=train/<fold>=i``.  Train rows are repeated once per
    split they train (k - 1 times), which is exactly the data the train sets hold, and one
    range-partitioned sort writes all 2k sets.  ``out_dir`` must not exist yet.
    """
    test = df.select(*columns, F.lit("test").alias("side"), F.col(fold))
    others = F.filter(F.sequence(F.lit(1), F.lit(k)), lambda i: i != F.col(fold))
    train = df.select(*columns, F.lit("train").alias("side"), F.explode(others).alias(fold))
    (test.unionByName(train).orderBy("side", fold, *sort_by)
     .write.mode("errorifexists").partitionBy("side", fold).parquet(out_dir))


def write_predictions(df: DataFrame, path: str, columns: Sequence[str] = ("prediction", "label"),
                      single_file: bool = False) -> None:
    """Write (prediction, label) as comma-separated text with a header; fails if ``path`` exists."""
    out = df.select(*columns)
    if single_file:
        out = out.coalesce(1)
    out.write.mode("errorifexists").option("header", True).csv(path)


def save_model(model, path: str) -> None:
    """Save a fitted model or pipeline; fails if ``path`` exists."""
    model.save(path)
