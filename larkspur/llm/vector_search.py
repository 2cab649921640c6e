"""Exact top-k search by inner product, with a KD-tree for each shard of the vectors.

Each partition is cut into shards of a bounded size, and each shard becomes one row that holds
its KD-tree: median splits down to small leaves, every node with a tight bounding box.  The
query vectors form blocks.  Each block first meets one shard, which gives every query a kth
score to beat; this bound then goes along to all other shards.  Within a shard the nodes are
visited best first by the largest inner product that their box allows, until none can beat
the kth score.
"""

from __future__ import annotations

import heapq
import pickle
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larkspur.session import scratch_dir

LEAF = 256
SHARD_ROWS, BLOCK_ROWS = 8192, 1024
#: Products and sums of whole numbers below this are exact in double precision.
EXACT = 2.0 ** 53


class KdTree:
    """Vectors in leaf order; for each node its box, its rows and its children."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.arange(len(ids))
        self.low, self.high, self.rows, self.children = [], [], [], []
        self._split(vectors, order, 0, len(ids))
        self.low, self.high = np.array(self.low), np.array(self.high)
        self.ids, self.vectors = ids[order], vectors[order]

    def _split(self, vectors: np.ndarray, order: np.ndarray, first: int, last: int) -> int:
        own = vectors[order[first:last]]
        low, high = own.min(axis=0), own.max(axis=0)
        node = len(self.rows)
        self.low.append(low)
        self.high.append(high)
        self.rows.append((first, last))
        self.children.append(())
        if last - first > LEAF and (high > low).any():
            widest = int((high.astype(float) - low).argmax())
            half = (last - first) // 2
            order[first:last] = order[first:last][np.argpartition(own[:, widest], half)]
            self.children[node] = (self._split(vectors, order, first, first + half),
                                   self._split(vectors, order, first + half, last))
        return node

    def search(self, query_ids: np.ndarray, queries: np.ndarray, floors: np.ndarray, k: int) -> Iterator[tuple]:
        """(query id, vector id, score) of the k best for each query that can be among its k best overall."""
        largest = max(np.abs(queries).max(initial=0), 1) * float(np.abs(self.vectors).max(initial=0)) * queries.shape[1]
        kind = np.float64 if largest < EXACT else np.int64
        queries, vectors = queries.astype(kind), self.vectors.astype(kind)
        most = (np.maximum(queries, 0) @ self.high.astype(kind).T) + (np.minimum(queries, 0) @ self.low.astype(kind).T)
        for q, (query_id, query) in enumerate(zip(query_ids, queries)):
            bound, floor = most[q], floors[q]
            nodes = [(-bound[0], 0)]
            scores, ids = np.zeros(0, dtype=kind), np.zeros(0, dtype=np.int64)
            while nodes and -nodes[0][0] >= floor:
                _, node = heapq.heappop(nodes)
                for child in self.children[node]:
                    heapq.heappush(nodes, (-bound[child], child))
                if self.children[node]:
                    continue
                first, last = self.rows[node]
                found = vectors[first:last] @ query
                good = (found >= floor) & (self.ids[first:last] != query_id)
                scores = np.concatenate((scores, found[good]))
                ids = np.concatenate((ids, self.ids[first:last][good]))
                if len(ids) >= k:
                    best = np.lexsort((ids, -scores))[:k]
                    scores, ids = scores[best], ids[best]
                    floor = max(floor, scores[-1])
            yield from ((int(query_id), int(i), int(s)) for i, s in zip(ids, scores))


def _as_blocks(rows: DataFrame, size: int, tree: bool, more: str = "") -> DataFrame:
    """Each partition's vectors in rows of up to ``size`` vectors of one dimension: ``dimension, content``."""
    def gather(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting: dict[int, list[pd.DataFrame]] = {}

        def pack(dimension: int) -> pd.DataFrame:
            own = pd.concat(waiting.pop(dimension))
            ids, vectors = own["id"].to_numpy(), np.stack(own["vector"].to_numpy())
            content = KdTree(ids, vectors) if tree else (ids, vectors, own["floor"].to_numpy())
            return pd.DataFrame({"dimension": [dimension], "content": [pickle.dumps(content)]})

        for batch in batches:
            for dimension, own in batch.groupby(batch["vector"].map(len)):
                for at in range(0, len(own), size):
                    waiting.setdefault(dimension, []).append(own.iloc[at:at + size])
                    if sum(map(len, waiting[dimension])) >= size:
                        yield pack(dimension)
        for dimension in list(waiting):
            yield pack(dimension)

    return rows.mapInPandas(gather, "dimension int, content binary")


def _search(pairs: DataFrame, k: int) -> DataFrame:
    """Search each row's ``tree`` for the queries of its ``block``."""
    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for tree, block in zip(batch["tree"], batch["block"]):
                found = list(pickle.loads(tree).search(*pickle.loads(block), k))
                yield pd.DataFrame(found, columns=["query_id", "id", "score"])

    return pairs.select("tree", "block").mapInPandas(search, "query_id long, id long, score long")


def _best(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def search_top_k(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """``query_id, rank, id, score``: for each query the k vectors with the largest inner product.

    ``vectors`` has ``id`` and ``vector`` (array of long); rows with a null id or vector take
    no part.  Queries are the rows for which ``is_query`` holds; a query doesn't meet rows of
    its own id, nor vectors of another length.  Ties go to the smaller id.  Repeated rows
    are candidates each; a repeated query id is searched once, with its smallest vector.
    Scores are exact while they fit in a long.
    """
    spark = vectors.sparkSession
    lanes = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = vectors.where("id is not null and vector is not null").select("id", "vector")
    path = scratch_dir(spark, "vector-trees")
    (_as_blocks(rows, SHARD_ROWS, tree=True).withColumn("shard", F.monotonically_increasing_id()).write.parquet(path))
    trees = spark.read.parquet(path).withColumnRenamed("content", "tree")
    queries = rows.where(is_query).groupBy("id").agg(F.min("vector").alias("vector"))
    blocks_of = lambda queries: _as_blocks(queries, BLOCK_ROWS, tree=False).withColumnRenamed("content", "block")

    # one shard for each dimension is enough for a first bound; a shard has a bounded size
    first = trees.groupBy("dimension").agg(F.min_by("tree", "shard").alias("tree"))
    seen = _search(blocks_of(queries.withColumn("floor", F.lit(float("-inf")))).join(first, "dimension"), k)
    floors = _best(seen, k).where(F.col("rank") == k).select(F.col("query_id").alias("id"), F.col("score").cast("double").alias("kth"))
    bounded = queries.join(floors, "id", "left").select("id", "vector", F.coalesce("kth", F.lit(float("-inf"))).alias("floor"))

    # the shards are dealt over lanes, and every block of queries visits every lane
    blocks = blocks_of(bounded).withColumn("lane", F.explode(F.sequence(F.lit(0), F.lit(lanes - 1))))
    found = _search(trees.withColumn("lane", (F.xxhash64("shard") % lanes + lanes) % lanes)
                    .join(blocks, ["dimension", "lane"]), k)
    return _best(found, k).select("query_id", "rank", "id", "score")
