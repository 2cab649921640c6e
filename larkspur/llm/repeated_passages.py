"""Removing passages that already occur in an earlier document, found by recompression.

Words are symbols.  In each round some neighbours are merged into one symbol: whether a pair
merges depends only on the two symbols, and its name is a hash of theirs, so equal passages
get equal symbols in all documents, except near their ends.  Every window of consecutive words
therefore picks the same symbol inside it wherever it occurs; that symbol with the words
around it is the window's anchor.  Only windows with an anchor that other documents share are
compared in full.  Neighbours of the same name never merge, so a run of one word stays a run.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larkspur.llm.hashing import BASE, Words, mix, runs_of_texts, window_hashes

WINDOW = 13
#: After two rounds a symbol has up to 4 words, and what it is depends on 3 more on either side.
ROUNDS, AROUND = 2, 3
CONTEXT = 2 * AROUND + 1
NONE = np.uint64(2 ** 64 - 1)


def recompress(names: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The symbols of some documents after all rounds: names, first words, and numbers of words.

    ``first``: where each document's words begin.
    """
    starts = np.arange(len(names))
    heads = np.zeros(len(names) + 1, dtype=bool)
    heads[first] = True
    for turn in range(ROUNDS):
        left = (mix(names + np.uint64(turn + 1)) & np.uint64(1)).astype(bool)
        merges = np.flatnonzero(left[:-1] & ~left[1:] & ~heads[starts[1:]])
        names = names.copy()
        names[merges] = mix(names[merges] * BASE + names[merges + 1])
        keep = np.ones(len(names), dtype=bool)
        keep[merges + 1] = False
        names, starts = names[keep], starts[keep]
    return names, starts, np.diff(starts, append=len(heads) - 1)


class Passages:
    """The windows of some documents: their hashes, first words, documents and anchors."""

    def __init__(self, texts: list[str]):
        self.words = words = Words(texts)
        count = max(len(words.hashes) - WINDOW + 1, 0)
        owner = np.repeat(np.arange(len(texts)), np.diff(words.first))
        self.at = np.flatnonzero(owner[:count] == owner[WINDOW - 1:])
        self.owner = owner[self.at]

    def anchors(self) -> np.ndarray:
        """For each window the hash of the words around its symbol with the smallest name."""
        hashes = self.words.hashes
        if not len(self.at):
            return np.zeros(0, dtype=np.uint64)
        names, starts, sizes = recompress(hashes, self.words.first)
        order, size = np.full(len(hashes), NONE), np.full(len(hashes), WINDOW)
        order[starts], size[starts] = mix(names), sizes
        best, place = np.full(len(self.at), NONE), np.zeros(len(self.at), dtype=np.int64)
        for offset in range(AROUND, WINDOW - AROUND):
            there = self.at + offset
            better = (order[there] < best) & (size[there] <= WINDOW - AROUND - offset)
            best[better], place[better] = order[there[better]], there[better]
        return window_hashes(hashes, CONTEXT)[place - AROUND]

    def hashes(self) -> np.ndarray:
        return window_hashes(self.words.hashes, WINDOW)[self.at]


def _shared_rows(ids: np.ndarray, keys: np.ndarray) -> pd.DataFrame:
    """One row for each document and key: ``slot, key, doc_id, seen``.

    Of the documents in this batch with the same key, only the first must be compared with
    those of other batches, under the slot ``key``.  The others have been ``seen`` to repeat
    it; they get slots of their own, so a passage that many documents share meets in no task.
    """
    order = np.lexsort((ids, keys))
    ids, keys = ids[order], keys[order]
    fresh = np.ones(len(keys), dtype=bool)
    fresh[1:] = (keys[1:] != keys[:-1]) | (ids[1:] != ids[:-1])
    ids, keys = ids[fresh], keys[fresh]
    seen = np.zeros(len(keys), dtype=bool)
    seen[1:] = keys[1:] == keys[:-1]
    slots = np.where(seen, mix(keys + mix(ids.astype(np.uint64))), keys)
    return pd.DataFrame({"slot": slots.view(np.int64), "key": keys.view(np.int64), "doc_id": ids, "seen": seen,
                         "more": np.append(seen[1:], False)[:len(seen)]})


_ROWS = "slot long, key long, doc_id long, seen boolean, more boolean"


def _anchor_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        ids, keys = [], []
        for first, last in runs_of_texts(batch["text"]):
            found = Passages(batch["text"].iloc[first:last].tolist())
            anchors = found.anchors()
            new = np.ones(len(anchors), dtype=bool)  # neighbouring windows mostly share their anchor
            new[1:] = (anchors[1:] != anchors[:-1]) | (found.owner[1:] != found.owner[:-1])
            ids.append(batch["doc_id"].to_numpy()[first:last][found.owner[new]])
            keys.append(anchors[new])
        yield _shared_rows(np.concatenate(ids), np.concatenate(keys))


def _window_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The windows whose anchor is among the document's shared ones (column ``keys``)."""
    for batch in batches:
        ids, keys = [], []
        for first, last in runs_of_texts(batch["text"]):
            found = Passages(batch["text"].iloc[first:last].tolist())
            known = batch["keys"].iloc[first:last]
            owners = np.repeat(np.arange(last - first), known.map(len))
            shared = mix(np.concatenate(known.tolist()).view(np.uint64)) + owners.astype(np.uint64)
            picked = np.isin(mix(found.anchors()) + found.owner.astype(np.uint64), shared)
            ids.append(batch["doc_id"].to_numpy()[first:last][found.owner[picked]])
            keys.append(found.hashes()[picked])
        yield _shared_rows(np.concatenate(ids), np.concatenate(keys))


def _kept_texts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Cut the windows in ``keys`` out of each text."""
    for batch in batches:
        for first, last in runs_of_texts(batch["text"]):
            own = batch.iloc[first:last]
            found = Passages(own["text"].tolist())
            words = found.words
            removed = np.zeros(len(words.hashes) + 1, dtype=np.int64)
            known = own["keys"].map(lambda k: np.zeros(0, dtype=np.int64) if k is None else k)
            copied = np.flatnonzero(own["copied"].to_numpy()[found.owner])
            np.add.at(removed, found.at[copied], 1)
            np.add.at(removed, found.at[copied] + WINDOW, -1)
            if known.map(len).any():
                owners = np.repeat(np.arange(last - first), known.map(len))
                repeats = mix(np.concatenate(known.tolist()).view(np.uint64)) + owners.astype(np.uint64)
                cut = found.at[np.isin(mix(found.hashes()) + found.owner.astype(np.uint64), repeats)]
                np.add.at(removed, cut, 1)
                np.add.at(removed, cut + WINDOW, -1)
            keep = np.cumsum(removed)[:-1] == 0
            texts, counts = [], []
            for i in range(last - first):
                a, b = words.first[i], words.first[i + 1]
                own_keep = keep[a:b]
                spans = zip(words.starts[a:b][own_keep].tolist(), words.ends[a:b][own_keep].tolist())
                texts.append(b" ".join([words.data[s:e] for s, e in spans]).decode("utf-8", "surrogatepass"))
                counts.append((b - a, b - a - int(own_keep.sum())))
            yield pd.DataFrame({"doc_id": own["doc_id"].to_numpy(), "n_words": [n for n, _ in counts],
                                "n_removed": [r for _, r in counts], "kept": texts}).astype({"doc_id": object})


def remove_repeated_passages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, n_words, n_removed, kept``: each text without what an earlier document has.

    A word goes if any window of 13 consecutive words over it also occurs in a document with a
    smaller id; windows are judged on the texts as given.  ``kept`` has the other words with
    one space between them.  A null text counts as empty.  Rows with a null id keep all their
    words; rows that repeat an id count as one document.
    """
    # without a needless alias, which would keep the joins below from sharing one shuffle of the texts
    key = F.col(doc_id) if doc_id == "doc_id" else F.col(doc_id).alias("doc_id")
    texts = docs.select(key, F.coalesce(F.col(text), F.lit("")).alias("text"))
    known = texts.where("doc_id is not null")
    same = Window.partitionBy("slot")

    # a copy of a whole document loses all its windows, so only the first one goes on
    marked = (known.groupBy("doc_id").agg(F.min(F.md5("text")).alias("whole"), F.max(F.md5("text")).alias("other"))
              .where("whole = other").drop("other"))  # an id with several texts goes on with all of them
    firsts = marked.groupBy("whole").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"))
    copies = (marked.join(firsts.where("first_id < last_id"), "whole").where("doc_id > first_id")
              .select("doc_id", "whole"))

    # all joins with texts are by id, so the texts are shuffled once
    fresh = known.join(copies, "doc_id", "left_anti")
    anchors = fresh.mapInPandas(_anchor_rows, _ROWS)
    shared = (anchors.withColumn("n", F.count("*").over(same)).where("seen or more or n > 1")
              .groupBy("doc_id").agg(F.collect_list("key").alias("keys")))
    windows = known.join(shared, "doc_id").mapInPandas(_window_rows, _ROWS)
    repeats = (windows.withColumn("first_id", F.min("doc_id").over(same)).where("seen or first_id < doc_id")
               .groupBy("doc_id").agg(F.collect_list("key").alias("keys")))
    found = repeats.join(copies, "doc_id", "full")
    judged = known.join(found, "doc_id", "left").select(
        "doc_id", "text", "keys", F.col("whole").isNotNull().alias("copied"))
    without_id = texts.where("doc_id is null").select(
        "doc_id", "text", F.lit(None).cast("array<long>").alias("keys"), F.lit(False).alias("copied"))
    return judged.unionByName(without_id).mapInPandas(
        _kept_texts, "doc_id long, n_words long, n_removed long, kept string")
