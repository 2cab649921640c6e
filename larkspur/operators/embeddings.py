"""Word vectors: skip-gram training, nearest words by cosine, and mean document vectors.

The vocabulary is a distributed table at every step, so it may grow with the corpus: a task
knows the words of the texts that it learns from, and no more.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larkspur.session import scratch_dir

# tasks get these functions by value, so executors need no copy of the package
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Vectors are kept in units of 2^-24, so that sums don't depend on the order of rows.
UNIT = 2 ** 24
#: A model of its own is learned from about so many words of text, then the models are averaged.
WORDS_AT_ONCE = 1 << 20
#: So many words of text share one step of learning, and so many words that they are told apart from.
STEP, OTHERS = 1024, 64
#: The vectors of so many most frequent words are sent to every task that embeds documents.
FREQUENT = 50_000


class WordVectors(NamedTuple):
    """``words``: ``word, n, units``, the word's occurrences and its vector in units of 1/UNIT."""

    words: DataFrame
    size: int

    def getVectors(self) -> DataFrame:
        """``word, vector``, as fitted models of ``pyspark.ml`` give them."""
        return self.words.select("word", array_to_vector(F.transform("units", lambda v: v / F.lit(float(UNIT)))).alias("vector"))


def _start(words: np.ndarray, size: int, seed: int) -> np.ndarray:
    """Small vectors that depend on nothing but the word and the seed, so all tasks start alike."""
    hashes = pd.util.hash_array(words)[:, None] + np.arange(seed * size, (seed + 1) * size).astype(np.uint64)
    return ((pd.util.hash_array(hashes.ravel()) / 2.0 ** 64 - 0.5) / size).reshape(-1, size).astype(np.float32)


def _learn(word: np.ndarray, text: np.ndarray, vectors: np.ndarray, window: int, turns: int, seed: int, rate: float = 0.025) -> None:
    """Skip-gram with negative sampling: move ``vectors`` so that they tell the words nearby.

    ``word`` and ``text`` number the word and the text at each place.
    """
    random = np.random.default_rng(seed)
    context = np.zeros_like(vectors)
    chance = np.cumsum(np.bincount(word, minlength=len(vectors)) ** 0.75)
    sure = lambda x: 1 / (1 + np.exp(-x))

    def add(matrix: np.ndarray, rows: np.ndarray, change: np.ndarray, pairs: np.ndarray, rate: float) -> None:
        order = np.argsort(rows, kind="stable")
        first = np.flatnonzero(np.diff(rows[order], prepend=-1))
        # a frequent word goes part of the way in the mean direction of its pairs, not far beyond
        rates = rate / np.maximum(1, 4 * rate * np.add.reduceat(pairs[order], first))
        matrix[rows[order][first]] += np.add.reduceat(change[order], first) * rates[:, None].astype(np.float32)

    places = len(word) * turns
    for done in range(0, places, STEP):
        at = done % len(word)
        here, there = word[at:at + STEP], text[at:at + STEP]
        now = max(rate * (1 - done / places), rate * 1e-4)
        inner, outer = vectors[here], context[here]
        to_inner, to_outer = np.zeros_like(inner), np.zeros_like(outer)
        reach, pairs = random.integers(1, window + 1, len(here)), np.zeros(len(here), np.float32)
        for d in range(1, min(window, len(here) - 1) + 1):
            for a, b in ((slice(None, -d), slice(d, None)), (slice(d, None), slice(None, -d))):
                near = ((there[a] == there[b]) & (reach[a] >= d)).astype(np.float32)
                pull = (near * (1 - sure(np.einsum("ij,ij->i", inner[a], outer[b]))))[:, None]
                to_inner[a] += pull * outer[b]
                to_outer[b] += pull * inner[a]
                pairs[a] += near
        others = np.searchsorted(chance, random.random(OTHERS) * chance[-1], side="right")
        apart = context[others]
        push = sure(inner @ apart.T) * (pairs * np.float32(5 / OTHERS))[:, None]  # as if five for each pair
        to_inner -= push @ apart
        add(vectors, here, to_inner, 6 * pairs, now)
        add(context, np.concatenate([here, others]), np.concatenate([to_outer, -(push.T @ inner)]),
            np.concatenate([pairs, np.full(OTHERS, pairs.sum() * 5 / OTHERS, np.float32)]), now)


def _models(size: int, window: int, turns: int, seed: int):
    """Arrow pass: ``word, n, units`` for the words of each stretch of texts, ``units`` times ``n``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(0)
            ends = np.cumsum(pc.fill_null(pc.list_value_length(texts), 0).to_numpy(zero_copy_only=False))
            cuts = np.flatnonzero(np.diff(ends // WORDS_AT_ONCE, append=-1)) + 1
            for a, b in zip([0, *cuts], cuts):
                part = texts.slice(a, b - a)
                coded = pc.dictionary_encode(part.flatten())
                if not len(coded):
                    continue
                words, word = coded.dictionary, coded.indices.to_numpy()
                vectors = _start(words.to_numpy(zero_copy_only=False), size, seed)
                _learn(word, pc.list_parent_indices(part).to_numpy(), vectors, window, turns, seed)
                n = np.bincount(word, minlength=len(words))
                units = np.rint(vectors * float(UNIT)).astype(np.int64) * n[:, None]
                lists = pa.ListArray.from_arrays(np.arange(0, units.size + 1, size, dtype=np.int32), units.ravel())
                yield pa.RecordBatch.from_arrays([words.cast(pa.string()), pa.array(n), lists], names=["word", "n", "units"])
    return run


def _frequent_only(texts: DataFrame, min_count: int) -> DataFrame:
    """``words`` without those that occur less than ``min_count`` times, the others in their order."""
    path = scratch_dir(texts.sparkSession, "texts")
    texts.withColumn("row", F.monotonically_increasing_id()).write.parquet(path)
    places = texts.sparkSession.read.parquet(path).select("row", F.posexplode("words").alias("at", "word"))
    kept = places.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count).select("word")
    return (places.join(kept, "word").groupBy("row").agg(F.array_sort(F.collect_list(F.struct("at", "word"))).alias("found"))
            .select(F.col("found.word").alias("words")))


def train_word2vec(df: DataFrame, col: str, size: int = 16, min_count: int = 0, window: int = 5,
                   max_iter: int = 1, seed: int = 42, num_partitions: int | None = None) -> WordVectors:
    """Skip-gram word vectors over token arrays, for words with at least ``min_count`` occurrences.

    Each task learns from its own texts, ``max_iter`` times over, and a word's vector is the mean
    of what the tasks found, weighted by its occurrences there.  There are as many tasks as the
    corpus needs unless ``num_partitions`` says otherwise.  The same texts give the same vectors.
    """
    texts = df.select(F.col(col).alias("words"))
    if min_count > 1:
        texts = _frequent_only(texts, min_count)
    if not num_partitions:
        total = texts.agg(F.sum(F.greatest(F.size("words"), F.lit(0)))).first()[0] or 0
        num_partitions = max(1, math.ceil(total / WORDS_AT_ONCE))
    # spread and ordered by what the texts say, whatever their order in the table
    texts = texts.withColumn("key", F.xxhash64("words")).repartition(num_partitions, "key").sortWithinPartitions("key").select("words")
    found = texts.mapInArrow(_models(size, window, max_iter, seed), "word string, n long, units array<long>")
    path = scratch_dir(df.sparkSession, "word-vectors")
    mean = F.array(*(F.rint(F.col(f"s{i}") / F.col("n")).cast("long") for i in range(size)))
    (found.groupBy("word").agg(F.sum("n").alias("n"), *(F.sum(F.col("units")[i]).alias(f"s{i}") for i in range(size)))
     .select("word", "n", mean.alias("units")).write.parquet(path))
    return WordVectors(df.sparkSession.read.parquet(path), size)


def _dot(a, b):
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda acc, v: acc + v)


def similar_words(model: WordVectors, word: str, k: int = 5) -> DataFrame:
    """The ``k`` words nearest to ``word`` by cosine similarity, the word itself excluded.

    Cosine is computed over the vocabulary table in parallel and the top ``k`` taken with a
    bounded top-k; ties go to the smaller word.  An unknown word is an error.
    """
    vectors = model.getVectors().select("word", vector_to_array("vector").alias("v"))
    query = vectors.where(F.col("word") == word).select("v").take(1)
    if not query:
        raise ValueError(f"word {word!r} is not in the vocabulary")
    q = F.array(*[F.lit(float(x)) for x in query[0].v])
    norm = F.sqrt(_dot(F.col("v"), F.col("v"))) * F.sqrt(_dot(q, q))
    scored = (vectors.where(F.col("word") != word)
              .withColumn("similarity", F.when(norm > 0, _dot(F.col("v"), q) / norm))
              .where(F.col("similarity").isNotNull()))
    order = [F.desc("similarity"), F.asc("word")]
    top = scored.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "word",
                      F.least(F.greatest("similarity", F.lit(-1.0)), F.lit(1.0)).alias("similarity"))


def embed_documents(model: WordVectors, df: DataFrame, col: str, out: str = "vector") -> DataFrame:
    """Each row's vector: the mean of its tokens' vectors, repeats counted; no tokens gives zeros.

    Frequent words, most of any text, are looked up where the text lies; only the others are
    shuffled to meet their vectors.
    """
    path = scratch_dir(df.sparkSession, "documents")
    df.withColumn("__row", F.monotonically_increasing_id()).write.parquet(path)
    rows = df.sparkSession.read.parquet(path)
    tokens = rows.select("__row", F.explode(col).alias("word"))
    words = model.words.select("word", "units")
    frequent = F.broadcast(model.words.orderBy(F.desc("n"), "word").limit(FREQUENT).select("word", "units"))
    found = tokens.join(frequent, "word").unionByName(tokens.join(frequent.select("word"), "word", "left_anti").join(words, "word"))
    sums = found.groupBy("__row").agg(*(F.sum(F.col("units")[i]).alias(f"__s{i}") for i in range(model.size)))
    mean = F.array(*(F.coalesce(F.col(f"__s{i}") / F.size(col) / F.lit(float(UNIT)), F.lit(0.0)) for i in range(model.size)))
    return rows.join(sums, "__row", "left").select(*df.columns, mean.alias(out))
