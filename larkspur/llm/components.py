"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larkspur.session import scratch_dir


def _stars(links: DataFrame, larger: bool) -> DataFrame:
    """Link the neighbours of each node to the smallest of them and the node itself.

    ``larger``: only its larger neighbours, else the node and its smaller ones.
    """
    if larger:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        hubs = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("hub"))
        moved = both.join(hubs, "a").where("b > a").select(F.col("hub").alias("a"), "b")
    else:
        hubs = links.groupBy("b").agg(F.min("a").alias("hub"))
        joined = links.join(hubs, "b")
        moved = joined.select(F.col("hub").alias("a"), F.explode(F.array("a", "b")).alias("b"))
    return moved.where("a < b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``id, component`` for every id in ``links`` (``a``, ``b``); the component is its smallest id.

    Alternates between linking larger and smaller neighbours to the smallest one until nothing
    changes.  Each turn writes its links, so lost executors cost one turn at most.
    """
    spark = links.sparkSession
    links = links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a < b").distinct()
    before = None
    while True:
        path = scratch_dir(spark, "links")
        links.write.parquet(path)
        links = spark.read.parquet(path)
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
        links = _stars(_stars(links, larger=True), larger=False)
    return links.select(F.col("b").alias("id"), F.col("a").alias("component")).unionByName(
        links.select(F.col("a").alias("id"), F.col("a").alias("component"))).distinct()
