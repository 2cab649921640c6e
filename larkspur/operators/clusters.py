"""Grouping rows by vectors: k-means over the distinct vectors, with the same result on every run."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larkspur.session import scratch_dir

#: Components are summed as whole numbers of this part, so sums don't depend on the order of rows.
UNIT = 2.0 ** -30


def _first_centres(vectors: np.ndarray, weights: np.ndarray, k: int, tries: int = 20) -> np.ndarray:
    """The best of ``tries`` k-means runs from spread starting points."""
    rng = np.random.default_rng(1)
    best, lowest = vectors[:k], np.inf
    for _ in range(tries):
        centres = vectors[rng.choice(len(vectors), 1, p=weights / weights.sum())]
        while len(centres) < k:
            far = ((vectors[:, None] - centres) ** 2).sum(2).min(1) * weights
            if not far.sum():
                break
            centres = np.vstack([centres, vectors[rng.choice(len(vectors), p=far / far.sum())]])
        for _ in range(100):
            squares = ((vectors[:, None] - centres) ** 2).sum(2)
            nearest = squares.argmin(1)
            moved = np.array([np.average(vectors[nearest == c], axis=0, weights=weights[nearest == c]) if (nearest == c).any()
                              else vectors[(squares.min(1) * weights).argmax()] for c in range(len(centres))])
            if np.allclose(moved, centres, rtol=0, atol=1e-12):
                break
            centres = moved
        error = (squares.min(1) * weights).sum()
        if error < lowest:
            best, lowest = centres, error
    return best


def _square(vector: Column, centre: list[float]) -> Column:
    gaps = F.zip_with(vector, F.array(*map(F.lit, centre)), lambda x, c: (x - c) * (x - c))
    return F.aggregate(gaps, F.lit(0.0), lambda total, gap: total + gap)


def _nearest(vector: Column, centres: list[list[float]]) -> Column:
    """``square, cluster`` of the nearest centre, the first of equally near ones."""
    return F.array_min(F.array(*(F.struct(_square(vector, c).alias("square"), F.lit(i).alias("cluster")) for i, c in enumerate(centres))))


def group_vectors(rows: DataFrame, k: int, vector: str, sample: int = 20_000, turns: int = 100) -> DataFrame:
    """``rows`` with ``cluster`` (0 is the largest) and ``distance`` to the mean of the cluster.

    Starting centres come from at most ``sample`` distinct vectors, chosen by a hash; every turn
    after that reads all of them, until no centre moves.  A cluster that loses all its vectors
    starts again at the vector farthest from its centre, so there are ``k`` clusters if there are
    as many different vectors (else one for each).  Vectors are equally long, without nulls.
    """
    path = scratch_dir(rows.sparkSession, "distinct-vectors")
    rows.groupBy(vector).agg(F.count("*").alias("times")).write.parquet(path)
    distinct = rows.sparkSession.read.parquet(path)
    chosen = distinct.orderBy(F.xxhash64(vector), vector).limit(sample).collect()
    if not chosen:
        return rows.withColumn("cluster", F.lit(0)).withColumn("distance", F.lit(0.0))
    centres = _first_centres(np.array([r[vector] for r in chosen]), np.array([float(r.times) for r in chosen]), k).tolist()

    wholes = [F.sum(F.col("times") * F.round(F.get(vector, F.lit(i)) / UNIT).cast("long")) for i in range(len(centres[0]))]
    for _ in range(turns):
        found = distinct.select(vector, "times", _nearest(F.col(vector), centres).alias("near")).groupBy("near.cluster").agg(
            F.sum("times").alias("size"), F.array(*wholes).alias("sums"), F.max(F.struct("near.square", vector)).alias("far")).collect()
        found = {r.cluster: r for r in found}
        means = [[s * UNIT / found[c].size for s in found[c].sums] if c in found else None for c in range(len(centres))]
        if None in means:
            means[means.index(None)] = list(max(r.far for r in found.values())[vector])
            centres = [m or c for m, c in zip(means, centres)]
        elif np.allclose(means, centres, rtol=0, atol=1e-9):
            break
        else:
            centres, assigned = means, centres
    else:
        centres = assigned  # the clusters that the last means belong to
    order = sorted(range(len(centres)), key=lambda c: (-found[c].size if c in found else 0, means[c]))
    near = _nearest(F.col(vector), [centres[c] for c in order])
    own = F.element_at(F.array(*(F.array(*map(F.lit, means[c])) for c in order)), F.col("cluster") + 1)
    gaps = F.zip_with(vector, own, lambda x, c: (x - c) * (x - c))
    return rows.withColumn("cluster", near.cluster).withColumn(
        "distance", F.sqrt(F.aggregate(gaps, F.lit(0.0), lambda total, gap: total + gap)))
