"""Near-duplicate documents: a Jaccard join on word shingles with PartEnum signatures.

A document is the set of its shingles.  Sets of similar size fall in one band and get the same
partitions of all possible shingles.  Two sets of a band that are similar enough differ in so
few shingles that they agree on whole parts of these partitions.  The content of each
enumerated part is a signature; sets that share none are never compared.  Whatever shares one
is compared exactly, so signatures decide what is compared, not what is linked.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larkspur.llm.components import connected_components
from larkspur.llm.hashing import Words, mix, runs_of_texts, window_hashes
from larkspur.session import scratch_dir

SHINGLE = 5
#: Similarity in percent from which documents are linked.
LEAST = 80
#: Signatures for each set and band, and shingles in a part for the largest sets of a band.  At
#: the threshold two sets agree on a part with a chance of exp(-0.225 * 4.5) = 0.36 at least,
#: so all parts differ with a chance below 0.64^40 = 2e-8; a few hundredths above it, below 1e-12.
SIGNATURES, PART = 40, 4.5
#: 64-bit words of the sketch of a set.
SKETCH = 16


def shingle_sets(texts: list[str]) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text, lower-cased for A-Z; fewer words make one shingle."""
    for first, last in runs_of_texts(texts):
        words = Words(texts[first:last], lower=True)
        windows = window_hashes(words.hashes, SHINGLE)
        for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
            if b - a >= SHINGLE:
                yield np.unique(windows[a:b - SHINGLE + 1])
            else:
                yield window_hashes(words.hashes[a:b], b - a) + np.uint64(b - a) if b > a else np.zeros(0, dtype=np.uint64)


def bands(size: int) -> range:
    """Bands of the sizes that the smaller of two linked sets can have when the larger has ``size``; band b starts at 2^b."""
    return range(max(-(-size * LEAST // 100), 1).bit_length() - 1, size.bit_length())


def signatures(shingles: np.ndarray) -> np.ndarray:
    """The content hashes of the enumerated parts, for each band of the set."""
    found = []
    for band in bands(len(shingles)):
        parts = max(2, round((2 << band) / PART))
        turns = -(-SIGNATURES // parts)
        salt = mix(np.arange(1, turns + 1, dtype=np.uint64) * np.uint64(0x51ED270B) + np.uint64(band))[:, None]
        scrambled = mix(shingles[None, :] ^ salt)
        part = (scrambled >> np.uint64(32)) % np.uint64(parts) + np.arange(turns, dtype=np.uint64)[:, None] * np.uint64(parts)
        wanted = part < SIGNATURES
        sums = np.zeros(SIGNATURES, dtype=np.uint64)
        np.add.at(sums, part[wanted].astype(np.int64), mix(scrambled[wanted]))
        there = np.flatnonzero(sums)
        found.append(mix(sums[there] + mix(there.astype(np.uint64) + np.uint64(band << 8))))
    return np.concatenate(found)


def sketch(shingles: np.ndarray) -> np.ndarray:
    """For each of some cells whether the set has an odd number of shingles in it, as bits.

    Sets differ in at least as many shingles as their sketches differ in bits.
    """
    odd = np.bincount((mix(shingles) >> np.uint64(8)).astype(np.int64) % (64 * SKETCH), minlength=64 * SKETCH) % 2
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _described(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        sets = list(shingle_sets(batch["text"].tolist()))
        yield pd.DataFrame({
            "doc_id": batch["doc_id"], "n_shingles": [len(s) for s in sets],
            "low": [int(s.sum(dtype=np.uint64).view(np.int64)) for s in sets],
            "high": [int(mix(s).sum(dtype=np.uint64).view(np.int64)) for s in sets],
            "sketch": [sketch(s) for s in sets],
            "signatures": [signatures(s).view(np.int64) if len(s) > 3 else np.zeros(0, dtype=np.int64) for s in sets]})


def _shingled(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield pd.DataFrame({"doc_id": batch["doc_id"], "shingles": [s.view(np.int64) for s in shingle_sets(batch["text"].tolist())]})


def can_link(a: str, b: str) -> Column:
    """Whether the sizes and sketches of two sets leave room for enough similarity."""
    size_a, size_b = F.col(f"{a}.size"), F.col(f"{b}.size")
    apart = sum((F.bit_count(F.col(f"{a}.s{i}").bitwiseXOR(F.col(f"{b}.s{i}"))) for i in range(SKETCH)), F.lit(0))
    return ((F.least(size_a, size_b) * 100 >= F.greatest(size_a, size_b) * LEAST)
            & (apart * (100 + LEAST) <= (size_a + size_b) * (100 - LEAST)))


def linked(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (``a``, ``b``) of ids whose texts are similar enough, by the exact intersection of their sets."""
    spark = pairs.sparkSession
    pairs_path, sets_path = scratch_dir(spark, "near-pairs"), scratch_dir(spark, "shingle-sets")
    pairs.write.parquet(pairs_path)
    pairs = spark.read.parquet(pairs_path)
    ids = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    texts.join(ids, "doc_id").mapInPandas(_shingled, "doc_id long, shingles array<long>").write.parquet(sets_path)
    sets = spark.read.parquet(sets_path)
    common = F.size(F.array_intersect("left", "right"))
    return (pairs.join(sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("right")), "b")
            .join(sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("left")), "a")
            .where(common * 100 >= (F.size("left") + F.size("right") - common) * LEAST).select("a", "b"))


def find_near_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, n_shingles, component_id``: the smallest id that links lead to, for each row of ``docs``.

    Documents link when their sets of 5-word shingles share at least 80 % of their union.  A
    text without words links with nothing.  Each row that repeats an id takes the component of
    its own text; a null id takes that of an equal set, if there is one.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    path = scratch_dir(spark, "shingle-signatures")
    texts.mapInPandas(_described, "doc_id long, n_shingles long, low long, high long, sketch array<long>, "
                                  "signatures array<long>").write.parquet(path)
    described = spark.read.parquet(path)

    # equal sets are one class, and only its smallest id goes on
    same = ["n_shingles", "low", "high"]
    classes = described.where("n_shingles > 0").groupBy(same).agg(F.min("doc_id").alias("class_id"))
    firsts = described.join(classes.where("class_id is not null").withColumnRenamed("class_id", "doc_id"), [*same, "doc_id"])
    signed = firsts.select("doc_id", F.explode("signatures").alias("signature"))
    hubs = signed.groupBy("signature").agg(F.min("doc_id").alias("hub"), F.count("*").alias("n")).where("n > 1").drop("n")
    members_path = scratch_dir(spark, "shared-signatures")
    signed.join(hubs, "signature").write.parquet(members_path)
    members = spark.read.parquet(members_path)
    profile = firsts.select("doc_id", F.struct(F.col("n_shingles").alias("size"),
                                               *(F.col("sketch")[i].alias(f"s{i}") for i in range(SKETCH))).alias("profile"))
    profile_of = lambda name: profile.select(F.col("doc_id").alias(name), F.col("profile").alias(f"{name}_set"))

    # first each document with the first ones of its signatures: this links most groups of copies
    first = (members.where("doc_id > hub").select(F.col("hub").alias("a"), F.col("doc_id").alias("b")).distinct()
             .join(profile_of("b"), "b").join(profile_of("a"), "a").where(can_link("a_set", "b_set")).select("a", "b"))
    links_path = scratch_dir(spark, "first-links")
    linked(first, texts).write.parquet(links_path)
    links = spark.read.parquet(links_path)

    def apart(links: DataFrame) -> DataFrame:
        """The members of the signatures that documents of several components share."""
        found = connected_components(links)
        placed = members.join(found, F.col("doc_id") == F.col("id"), "left").select(
            "signature", "doc_id", F.coalesce("component", "doc_id").alias("component"))
        several = (placed.groupBy("signature").agg(F.min("component").alias("least"), F.max("component").alias("most"))
                   .where("least < most").select("signature"))
        return placed.join(several, "signature")

    # then what is still apart with another member of each signature, so with many members of its group
    placed = apart(links)
    other = placed.groupBy("signature").agg(F.min(F.struct(
        F.xxhash64("doc_id", "signature").alias("order"), "doc_id", "component")).alias("other"))
    second = (placed.join(other, "signature").where(F.col("component") != F.col("other.component"))
              .select(F.least("doc_id", "other.doc_id").alias("a"), F.greatest("doc_id", "other.doc_id").alias("b")).distinct()
              .join(profile_of("b"), "b").join(profile_of("a"), "a").where(can_link("a_set", "b_set")).select("a", "b"))
    more_path = scratch_dir(spark, "second-links")
    links.unionByName(linked(second, texts)).write.parquet(more_path)
    links = spark.read.parquet(more_path)

    # last all pairs that share a signature and are still apart; the join itself rules out most of them
    placed = apart(links)
    side = lambda name: placed.withColumnsRenamed({"doc_id": name, "component": f"{name}_component"}).join(profile_of(name), name)
    rest = (side("a").join(side("b"), "signature")
            .where((F.col("a") < F.col("b")) & (F.col("a_component") != F.col("b_component")) & can_link("a_set", "b_set"))
            .select("a", "b").distinct())
    component = connected_components(links.unionByName(linked(rest, texts)))

    joined = classes.join(component, F.col("class_id") == F.col("id"), "left").select(
        *same, F.coalesce("component", "class_id").alias("component_id"))
    return described.join(joined, same, "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
