"""Shared streaming plumbing: file sources, batch-id change logs and their current view."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur.session import scratch_dir

BATCH_COLUMN = "batch_id"


def _is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(hpath).isDirectory()


def stream_parquet(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read Parquet as a stream: a folder of files (new files arrive over time) or one file.

    The schema is taken from the data once; files are picked up by their time of modification.
    State of the streams is kept in RocksDB, on the executors' disks, not in their heaps.
    """
    spark.conf.set("spark.sql.streaming.stateStore.providerClass",
                   "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_directory(spark, path):
        return reader.parquet(path)
    parent, name = path.rstrip("/").rsplit("/", 1)
    return reader.option("pathGlobFilter", name).parquet(parent)


def write_batch(df: DataFrame, out_dir: str, batch_id: int) -> None:
    """Append one micro-batch's rows to a change log, tagged with the batch id.

    A replayed batch appends identical rows under the same id; ``current_view`` treats them
    as one.
    """
    df.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("long")).write.mode("append").parquet(out_dir)


def run_until_drained(stream: DataFrame, checkpoint: str,
                      on_batch: Callable[[DataFrame, int], None], mode: str = "append") -> None:
    """Process everything available now, in as many micro-batches as the source gives, then stop."""
    query = (stream.writeStream.outputMode(mode).foreachBatch(on_batch)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def append_until_drained(stream: DataFrame, out_dir: str, checkpoint: str,
                         partition_by: Sequence[str] = ()) -> None:
    """Append a stream to Parquet with Spark's exactly-once file sink, until drained.

    Read ``out_dir`` itself (not a subfolder) so the sink's commit log decides which files
    belong to the table.
    """
    writer = (stream.writeStream.format("parquet").outputMode("append")
              .option("path", out_dir).option("checkpointLocation", checkpoint)
              .trigger(availableNow=True))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.start().awaitTermination()


def current_view(spark: SparkSession, change_dir: str, keys: Sequence[str]) -> DataFrame:
    """The newest row per key across a change log written by ``write_batch``."""
    changes = spark.read.parquet(change_dir)
    values = [c for c in changes.columns if c not in keys and c != BATCH_COLUMN]
    latest = changes.groupBy(*keys).agg(
        F.max_by(F.struct(*values), F.col(BATCH_COLUMN)).alias("__row"))
    return latest.select(*keys, *[F.col(f"__row.{c}").alias(c) for c in values])


def default_folders(spark: SparkSession, name: str, out_dir: str | None, checkpoint: str | None):
    base = scratch_dir(spark, name) if out_dir is None or checkpoint is None else None
    return out_dir or f"{base}/out", checkpoint or f"{base}/checkpoint"
