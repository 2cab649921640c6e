"""Exact duplicates by deterministic naming: equal blocks share an integer, then equal pairs do.

A text is cut into blocks of a fixed size.  Equal blocks anywhere get one integer name, then
equal pairs of neighbouring names get one, and so on until a text has a single name.  Names
are equal only for equal texts; no hash decides.  Texts whose length and checksum occur once
can't have a copy and aren't named.
"""

from __future__ import annotations

import string

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larkspur.session import scratch_dir


def find_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", block: int = 4096) -> DataFrame:
    """One row for each row of ``docs``: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Texts are equal when identical after lower-casing A-Z; a null text is an empty one.  Of
    equal texts the row with the largest id stays (a null id is the smallest; of repeated
    ids one row stays).  ``text_sha256`` is that of the lower-cased text.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(doc_id).alias("doc_id"), F.translate(
        F.coalesce(F.col(text), F.lit("")), string.ascii_uppercase, string.ascii_lowercase).alias("text"))
    keyed = texts.withColumns({"size": F.length("text"), "key": F.xxhash64("text")})
    keys_path = scratch_dir(spark, "text-keys")
    keyed.select("doc_id", "size", "key", F.sha2("text", 256).alias("text_sha256")).write.parquet(keys_path)
    keys = spark.read.parquet(keys_path)
    crowded = keys.groupBy("size", "key").count().where("count > 1").select("size", "key")
    alone = keys.join(crowded, ["size", "key"], "left_anti").select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"),
        F.lit(True).alias("kept"), "text_sha256")

    # each row and each block gets a number of its own; written once, so the numbers hold
    blocks_path = scratch_dir(spark, "text-blocks")
    (keyed.join(crowded, ["size", "key"], "left_semi")
     .select("doc_id", "size", "text", F.monotonically_increasing_id().alias("row"))
     .select("doc_id", "size", "row", F.sha2("text", 256).alias("text_sha256"), F.when(F.length("text") == 0, F.array(F.lit(""))).otherwise(
         F.regexp_extract_all("text", F.lit(f"(?s).{{1,{block}}}"), F.lit(0))).alias("blocks"))
     .select("doc_id", "size", "row", "text_sha256", F.size("blocks").alias("names"), F.posexplode("blocks").alias("place", "left"))
     .withColumns({"cell": F.monotonically_increasing_id(), "right": F.lit(None).cast("long")})
     .write.parquet(blocks_path))
    cells = spark.read.parquet(blocks_path)
    longest = cells.agg(F.max("names")).first()[0] or 1

    # a name is the smallest cell number among all places of the same content
    named = None
    while True:
        names = cells.groupBy("left", "right").agg(F.min("cell").alias("name"))
        level = cells.join(names, cells["left"].eqNullSafe(names["left"]) & cells["right"].eqNullSafe(names["right"])) \
            .select("size", "row", "names", "place", "cell", "name")
        if longest > 1:
            level_path = scratch_dir(spark, "text-names")
            level.write.parquet(level_path)
            level = spark.read.parquet(level_path)
        done = level.where("names = 1").select("row", "size", "name")
        named = done if named is None else named.unionByName(done)
        if longest == 1:
            break
        longest = (longest + 1) // 2
        cells = (level.where("names > 1").groupBy("size", "row", F.floor(F.col("place") / 2).alias("place"))
                 .agg(F.ceil(F.max("names") / 2).alias("names"), F.min("cell").alias("cell"),
                      F.max(F.when(F.col("place") % 2 == 0, F.col("name"))).alias("left"),
                      F.max(F.when(F.col("place") % 2 == 1, F.col("name"))).alias("right")))

    heads = spark.read.parquet(blocks_path).where("place = 0").select("row", "doc_id", "text_sha256").join(named, "row")
    groups = heads.groupBy("size", "name").agg(F.max(F.struct("doc_id", "row")).alias("keep"),
                                               F.count("*").alias("group_size"))
    copies = heads.join(groups, ["size", "name"]).select(
        "doc_id", F.col("keep.doc_id").alias("keep_id"), "group_size",
        (F.col("row") == F.col("keep.row")).alias("kept"), "text_sha256")
    return alone.unionByName(copies)


def drop_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one row of each group of equal texts, the one with the largest id.

    A repeated id counts once for each of its texts.
    """
    dropped = find_copies(docs, doc_id, text).where(~F.col("doc_id").eqNullSafe(F.col("keep_id"))).select(
        F.col("doc_id").alias("dropped_id"), F.col("text_sha256").alias("dropped_sha"))
    lowered = F.translate(F.coalesce(F.col(text), F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return docs.join(dropped, F.col(doc_id).eqNullSafe(dropped["dropped_id"])
                     & (F.sha2(lowered, 256) == dropped["dropped_sha"]), "left_anti").dropDuplicates([doc_id, text])
