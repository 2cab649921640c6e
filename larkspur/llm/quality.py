"""A text quality classifier: hashed word and character n-gram vectors, averaged, then a softmax.

Every word and every character n-gram within a word has a learned vector in a hashed table.
A document is the mean of its vectors; a softmax layer turns it into class probabilities.
Training is plain stochastic gradient descent on a bounded sample of labelled documents.
For two classes the table folds into one number per slot, so scoring is one mean over the
whole text and needs a table of fixed size, whatever the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larkspur.llm.hashing import BASE, mix, runs_of_texts, stretch_hashes

GRAMS = (3, 4, 5)


def text_features(texts: list[str], slots: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each run of texts: the slot of each feature occurrence, and the index of its text.

    Features are the words, a mark for each word that repeats the one before it, and the
    character n-grams of words with one blank at either end.
    """
    for first, last in runs_of_texts(texts):
        run = texts[first:last]
        joined = " " + " ".join(run) + " "
        codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
        blank = (codes == 32) | ((codes >= 9) & (codes <= 13))
        codes = np.where(blank, np.uint32(32), codes)
        text_ends = np.cumsum([len(t) + 1 for t in run])
        edges = np.flatnonzero(np.diff(blank, prepend=True))
        starts, ends = edges[0::2], edges[1::2]
        words = stretch_hashes(codes, starts, ends)
        again = np.flatnonzero(words[1:] == words[:-1]) + 1
        hashes, places = [words, np.full(len(again), 1, dtype=np.uint64)], [starts, starts[again]]
        scrambled = mix(codes.astype(np.uint64) + np.uint64(7))
        inner = np.cumsum(blank)  # blanks up to here
        for n in GRAMS:
            if len(codes) < n:
                continue
            count = len(codes) - n + 1
            gram = np.zeros(count, dtype=np.uint64)
            for i in range(n):
                gram = gram * BASE + scrambled[i:i + count]
            whole = inner[n - 2:n - 2 + count] == inner[:count]  # no blank but at the ends
            at = np.flatnonzero(whole)
            hashes.append(gram[at])
            places.append(at)
        place = np.concatenate(places)
        yield ((mix(np.concatenate(hashes)) >> np.uint64(20)) % np.uint64(slots)).astype(np.int64), \
            np.searchsorted(text_ends, place, side="right").clip(max=len(run) - 1) + first


@dataclass
class QualityModel:
    """``weights``: each slot's part in the log-odds of label 1; ``bias``: the log-odds without any."""

    weights: np.ndarray
    bias: float

    def score(self, texts: list[str]) -> np.ndarray:
        total, count = np.zeros(len(texts)), np.zeros(len(texts))
        for slots, owner in text_features(texts, len(self.weights)):
            total += np.bincount(owner, self.weights[slots], minlength=len(texts))
            count += np.bincount(owner, minlength=len(texts))
        return 1 / (1 + np.exp(-np.clip(total / np.maximum(count, 1) + self.bias, -500, 500)))


def train(features: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, slots: int, size: int = 8,
          epochs: int = 5, rate: float = 1.0, seed: int = 7) -> QualityModel:
    """Fit vectors and softmax by stochastic gradient descent.

    ``features``: for each text its slots and their shares of it.  Without any, the model
    scores every text 0.5.
    """
    random = np.random.default_rng(seed)
    vectors = random.uniform(-1 / size, 1 / size, (slots, size)).astype(np.float32)
    output, bias = np.zeros((2, size), dtype=np.float32), np.zeros(2, dtype=np.float32)
    steps, done = epochs * len(labels), 0
    for _ in range(epochs):
        for i in random.permutation(len(labels)):
            at, share = features[i]
            step, done = rate * (1 - done / steps), done + 1
            mean = share @ vectors[at]
            scores = np.exp((logits := output @ mean + bias) - logits.max())
            error = scores / scores.sum()
            error[labels[i]] -= 1
            back = error @ output
            output -= step * np.outer(error, mean)
            bias -= step * 0.1 * error
            # a slot's step isn't shrunk by the length of the text, only by its share relative to the mean share
            vectors[at] -= step * np.outer(share * len(share), back) / np.sqrt(len(share))
    return QualityModel((vectors @ (output[1] - output[0])).astype(np.float32), float(bias[1] - bias[0]))


def read_features(texts: list[str], slots: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each text its distinct slots and their shares."""
    found = [(np.zeros(0, dtype=np.int32), np.zeros(0, dtype=np.float32))] * len(texts)
    for slot, owner in text_features(texts, slots):
        pairs, counts = np.unique(owner * slots + slot, return_counts=True)
        owners, first = np.unique(pairs // slots, return_index=True)
        for i, at, n in zip(owners, np.split(pairs % slots, first[1:]), np.split(counts, first[1:])):
            found[i] = at.astype(np.int32), (n / n.sum()).astype(np.float32)
    return found


def fit_quality(labelled: DataFrame, text: str = "text", label: str = "label", slots: int = 1 << 18) -> QualityModel:
    """Learn from a bounded table of texts with labels 0 and 1; rows without a label are left out.

    The tasks turn whole texts into features.  One task gathers these for training, up to ``slots``
    numbers for each row, so the caller must bound the number of rows.  Only the fitted weights,
    one for each slot, reach the driver program.
    """
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = read_features(batch["text"].tolist(), slots)
            yield pd.DataFrame({"slots": [x for x, _ in found], "shares": [x for _, x in found], "label": batch["label"]})

    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        features, labels = [], []
        for batch in batches:
            filled = batch[batch["slots"].map(len) > 0]
            features += zip(filled["slots"], filled["shares"])
            labels += filled["label"].tolist()
        model = train(features, np.array(labels, dtype=np.int64), slots)
        yield pd.DataFrame({"weights": [model.weights.tobytes()], "bias": [model.bias]})

    rows = labelled.select(F.coalesce(F.col(text), F.lit("")).alias("text"), F.col(label).cast("int").alias("label"))
    found = (rows.where("label in (0, 1)").mapInPandas(read, "slots array<int>, shares array<float>, label int")
             .withColumn("place", F.monotonically_increasing_id())  # the order of training, whatever order rows arrive in
             .repartition(1).sortWithinPartitions("place").mapInPandas(fit, "weights binary, bias double").first())
    if found is None:  # no task runs without rows
        return train([], np.zeros(0, dtype=np.int64), slots)
    return QualityModel(np.frombuffer(found["weights"], dtype=np.float32), found["bias"])


def score_quality(docs: DataFrame, model: QualityModel, text: str = "text", score: str = "score") -> DataFrame:
    """Add ``score``, the probability of label 1, from the whole text; a null text counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        return pd.Series(shared.value.score(texts.tolist()))

    return docs.withColumn(score, scored(F.coalesce(F.col(text), F.lit(""))))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int = 2000) -> DataFrame:
    """Texts and labels of at most ``rows`` documents, chosen by a hash of their id."""
    chosen = (labels.select("doc_id", F.col(label).alias("label")).where("doc_id is not null and label is not null")
              .orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(rows))
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label")
