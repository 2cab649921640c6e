"""Conversations as a trie of their turns, with totals over subtrees by centroid decomposition.

Conversations that begin alike share nodes.  Totals over subtrees would need as many steps as
the longest conversation has turns.  Instead each component of the trie is split at its
centroid, so what remains has half the weight at most: the parts below the centroid and the
part above.  What the parts below add up to is then added along the path from the centroid to
the top of its component.  Large components are split by joins, small ones within a task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larkspur.operators.numbering import number_rows
from larkspur.session import scratch_dir

#: Turns between two stored prefix hashes of one conversation.
BLOCK = 1024


def subtree_totals(parent: list[int], weight: list[int], values: np.ndarray) -> np.ndarray:
    """For each node the sum of ``values`` over its subtree; ``parent`` is -1 for a top.

    ``weight``: a positive number for each subtree, larger than those of its children together.
    """
    children: list[list[int]] = [[] for _ in parent]
    for node, above in enumerate(parent):
        if above >= 0:
            children[above].append(node)
    weight, gone, splits = list(weight), [False] * len(parent), []
    tops = [node for node, above in enumerate(parent) if above < 0]
    while tops:
        top = centroid = tops.pop()
        while True:
            heavy = [c for c in children[centroid] if not gone[c] and 2 * weight[c] >= weight[top]]
            if not heavy:
                break
            centroid = heavy[0]
        below = [c for c in children[centroid] if not gone[c]]
        splits.append((centroid, top, below))
        gone[centroid] = True
        tops += below
        if centroid != top:
            tops.append(top)
            less, node = weight[centroid], centroid
            while node != top:
                node = parent[node]
                weight[node] -= less
    totals = np.zeros_like(values)
    for centroid, top, below in reversed(splits):
        total = totals[centroid] = values[centroid] + totals[below].sum(axis=0)
        while centroid != top:
            centroid = parent[centroid]
            totals[centroid] += total
    return totals


def _small_totals(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Totals within components, whose nodes come together."""
    def totals(rows: pd.DataFrame) -> pd.DataFrame:
        place = {key: i for i, key in enumerate(rows["node"])}
        inside = rows["above"].where(rows["node"] != rows["part"], "")  # the top's parent lies in another component
        found = subtree_totals([place.get(key, -1) for key in inside], rows["weight"].tolist(), rows[["leaves", "saved"]].to_numpy(np.int64))
        return pd.DataFrame({"node": rows["node"].to_numpy(), "leaves": found[:, 0], "saved": found[:, 1]})

    waiting = []
    for batch in batches:
        last = batch["part"].iloc[-1] if len(batch) else None
        whole = batch["part"] != last
        if len(batch) and (whole.any() or waiting and waiting[-1]["part"].iloc[-1] != last):
            yield totals(pd.concat([*waiting, batch[whole]]))
            waiting, batch = [], batch[~whole]
        if len(batch):
            waiting.append(batch)
    if waiting:
        yield totals(pd.concat(waiting))


def _list_hashes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The hash of the comma-joined ids of each node; rows come sorted, so no list is held."""
    node = state = None
    for batch in batches:
        rows = []
        for key, ids in batch.groupby("node", sort=False)["conv_id"]:
            text = ",".join(map(str, ids.tolist())).encode()
            if key == node:
                state.update(b"," + text)
            else:
                if state:
                    rows.append((node, state.hexdigest()))
                node, state = key, hashlib.sha256(text)
        yield pd.DataFrame(rows, columns=["node", "ends_sha256"])
    if state:
        yield pd.DataFrame([(node, state.hexdigest())], columns=["node", "ends_sha256"])


def _written(df: DataFrame, name: str) -> DataFrame:
    path = scratch_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def number_turns(talks: DataFrame) -> DataFrame:
    """``conv_id, place, turn_hash, other_hash, size``: the turns numbered from 1 by ``turn``, null first; no texts."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    turns = talks.select("conv_id", "turn", F.xxhash64(role, text).alias("turn_hash"), F.xxhash64(text, F.lit(1), role).alias("other_hash"),
                         F.octet_length(text).cast("long").alias("size"))
    return number_rows(turns, ["turn", "turn_hash", "other_hash", "size"], ["conv_id"], name="place")[0].drop("turn")


def path_nodes(turns: DataFrame) -> DataFrame:
    """``conv_id, depth, node, above, size`` for turns with their ``depth``: the hash of all turns up to this one, and up to the one before.

    Hashes are combined by exclusive or, within blocks of turns and then over blocks, so a long
    conversation is spread over tasks.
    """
    names = ["turn_hash", "other_hash"]
    placed = turns.withColumns({c: F.xxhash64("depth", c) for c in names}).withColumn("block", F.floor(F.col("depth") / BLOCK))
    so_far = Window.partitionBy("conv_id", "block").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = placed.groupBy("conv_id", "block").agg(*(F.bit_xor(c).alias(c) for c in names)).select(
        "conv_id", "block", *(F.coalesce(F.bit_xor(c).over(before), F.lit(0)).alias(f"{c}_before") for c in names))
    joined = placed.withColumns({f"{c}_here": F.bit_xor(c).over(so_far) for c in names}).join(blocks, ["conv_id", "block"])
    upto = [F.col(f"{c}_here").bitwiseXOR(F.col(f"{c}_before")) for c in names]
    return joined.select("conv_id", "depth", F.concat(*(F.hex(x) for x in upto)).alias("node"),
                         F.concat(*(F.hex(x.bitwiseXOR(F.col(c))) for x, c in zip(upto, names))).alias("above"), "size")


def add_subtree_totals(nodes: DataFrame, paths: DataFrame, most: int = 100_000) -> DataFrame:
    """``node, leaves, saved`` summed over the subtree of each row of ``nodes``.

    ``nodes``: also ``above`` (the parent), ``depth``, ``conv_id`` (some conversation through the
    node) and ``weight`` as in ``subtree_totals``.  ``paths``: the node of every conversation
    at every depth.  ``most``: nodes of a component that are handled within one task.
    """
    state = _written(nodes.withColumn("part", F.lit("")), "trie-parts")
    splits = []
    while True:
        sizes = state.groupBy("part").agg(F.count("*").alias("n"), F.max("weight").alias("all")).where(F.col("n") > most)
        heavy = state.join(sizes, "part").where(F.col("weight") * 2 >= F.col("all"))
        centroids = _written(heavy.groupBy("part").agg(
            F.min(F.struct("weight", "node", "depth", "conv_id")).alias("c"), F.min("depth").alias("top"))
            .select("part", "top", F.col("c.node").alias("centroid"), F.col("c.weight").alias("less"), F.col("c.depth").alias("at"),
                    F.col("c.conv_id").alias("through")), "trie-centroids")
        if centroids.isEmpty():
            break
        # the nodes above each centroid, and which child of it a node lies under
        above = _written(paths.join(centroids, (F.col("conv_id") == F.col("through")) & F.col("depth").between(F.col("top"), F.col("at") - 1))
                         .select("node", "less", "centroid"), "trie-above")
        child = paths.select("conv_id", (F.col("depth") - 1).alias("at"), F.col("node").alias("child"), F.col("above").alias("centroid"))
        placed = (state.join(centroids.select("part", "centroid", "at"), "part", "left")
                  .join(child, ["conv_id", "at", "centroid"], "left").join(above.select("node", F.col("less").alias("minus")), "node", "left"))
        part = (F.when(F.col("node") == F.col("centroid"), F.concat(F.lit("of "), "node"))
                .when(F.col("depth") > F.col("at"), F.coalesce("child", "part")).otherwise(F.col("part")))
        state = _written(placed.select("node", "above", "depth", "conv_id", "leaves", "saved", part.alias("part"),
                                       (F.col("weight") - F.coalesce("minus", F.lit(0))).alias("weight")), "trie-parts")
        below = state.join(centroids.select(F.col("centroid").alias("above")), "above").where("node = part").select("node", F.col("above").alias("centroid"))
        splits.append((below, above, centroids))
    # a component is known by its top; the part that held a centroid keeps its name, so its top is looked up
    tops = state.groupBy("part").agg(F.min(F.struct("depth", "node")).alias("top")).select("part", F.col("top.node").alias("name"))
    totals = _written(state.join(tops, "part").select("node", "above", F.col("name").alias("part"), "weight", "leaves", "saved")
                      .repartition("part").sortWithinPartitions("part").mapInPandas(_small_totals, "node string, leaves long, saved long"), "trie-totals")
    for below, above, centroids in reversed(splits):
        under = below.join(totals, "node").groupBy("centroid").agg(F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved"))
        own = centroids.select(F.col("centroid").alias("node")).join(totals, "node").select(F.col("node").alias("centroid"), "leaves", "saved")
        sums = _written(own.unionByName(under).groupBy("centroid").agg(F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved")), "trie-sums")
        more = (above.select("node", "centroid").join(sums, "centroid").drop("centroid")
                .unionByName(under.withColumnRenamed("centroid", "node")))
        totals = _written(totals.unionByName(more).groupBy("node").agg(F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved")), "trie-totals")
    return totals


def build_trie(conv_ids: DataFrame, turns: DataFrame, most: int = 100_000) -> DataFrame:
    """One row for each distinct beginning of conversations, also the empty one.

    ``conv_ids``: each conversation once.  ``turns``: ``conv_id, depth, turn_hash, other_hash,
    size`` with depths from 1 without gaps.  Returns ``conv_id`` (the smallest through the
    node), ``depth``, ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves``,
    ``saved_tokens`` (bytes that sharing the turns of the subtree saves) and ``ends_sha256``
    (of the comma-joined ids of conversations that end here).  Without conversations there is no row.
    """
    paths = _written(path_nodes(turns), "trie-paths")
    root = F.lit("00")
    lengths = conv_ids.join(paths.groupBy("conv_id").agg(F.max(F.struct("depth", "node")).alias("last")), "conv_id", "left").select(
        "conv_id", F.coalesce("last.depth", F.lit(0)).cast("long").alias("length"), F.coalesce("last.node", root).alias("node"))
    lengths = _written(lengths, "trie-lengths")
    steps = paths.join(lengths.select("conv_id", "length"), "conv_id").unionByName(lengths.select(
        "conv_id", "length", F.lit(0).cast("long").alias("depth"), root.alias("node"), F.lit("").alias("above"), F.lit(0).cast("long").alias("size")))
    nodes = steps.groupBy("node", "above", "depth").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.max("size").alias("size"),
        F.sum(F.col("length") - F.col("depth") + 1).alias("weight"))
    nodes = _written(nodes, "trie-nodes")
    children = nodes.groupBy("above").agg(F.count("*").alias("n_children")).withColumnRenamed("above", "node")
    nodes = _written(nodes.join(children, "node", "left").fillna(0, ["n_children"]), "trie-nodes")
    totals = add_subtree_totals(nodes.select(
        "node", "above", "depth", "conv_id", "weight", (F.col("n_children") == 0).cast("long").alias("leaves"),
        ((F.col("n_convs") - 1) * F.col("size")).alias("saved")), paths.select("conv_id", "depth", "node", "above"), most)
    ends = (lengths.select("node", "conv_id").repartition("node").sortWithinPartitions("node", "conv_id")
            .mapInPandas(_list_hashes, "node string, ends_sha256 string"))
    parents = nodes.select(F.col("node").alias("above"), F.col("conv_id").alias("parent_conv_id"))
    return (nodes.join(parents, "above", "left").join(totals, "node").join(ends, "node", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", F.col("leaves").alias("n_leaves"), F.col("saved").alias("saved_tokens"),
        F.coalesce("ends_sha256", F.lit(hashlib.sha256(b"").hexdigest())).alias("ends_sha256")))


def branched(talks: DataFrame, family: int = 5, shared: int = 9) -> tuple[DataFrame, DataFrame]:
    """Conversations that begin like the first of their family, as ids and turns for ``build_trie``.

    Conversation c begins with the first h turns of c - c % ``family`` and goes on with its own
    turns after its first h; h is the checksum of c modulo ``shared``.
    """
    turns = _written(number_turns(talks.where("conv_id is not null")), "turns")
    head = F.crc32(F.col("conv_id").cast("string").cast("binary")) % shared
    sizes = turns.groupBy("conv_id").agg(F.max("place").alias("length"))
    first = F.col("conv_id") - F.pmod("conv_id", F.lit(family))
    convs = sizes.select("conv_id", first.alias("first_id"), head.alias("head")).join(
        sizes.select(F.col("conv_id").alias("first_id"), "length"), "first_id", "left").select(
        "conv_id", "first_id", "head", F.least("head", F.coalesce("length", F.lit(0))).alias("taken"))
    hashes = ["turn_hash", "other_hash", "size"]
    own = turns.join(convs, "conv_id").where("place > head").select("conv_id", (F.col("place") - F.col("head") + F.col("taken")).alias("depth"), *hashes)
    begun = (turns.where(F.col("place") < shared).withColumnRenamed("conv_id", "first_id").join(convs, "first_id")
             .where("place <= head").select("conv_id", F.col("place").alias("depth"), *hashes))
    return sizes.select("conv_id"), own.unionByName(begun)
