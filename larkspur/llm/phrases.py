"""Collocations: phrases whose words occur together far more often than apart, by Rabin-Karp fingerprints.

Tasks hash every run of up to three words with prefix polynomials and count equal fingerprints.
One shuffle adds the counts up and keeps for each fingerprint two of the documents it occurs in.
Only what is frequent gets its text back, from those documents; where two texts turn up for one
fingerprint, the counts are taken again by text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larkspur.llm.hashing import mix, runs_of_texts, stretch_hashes
from larkspur.session import scratch_dir

LONGEST = 3
#: What a byte does: 0 belongs to a word, 1 separates words, 2 ends a piece of text.
ROLES = np.zeros(256, dtype=np.uint8)
ROLES[list(b" \t")] = 1
ROLES[list(b".,;:!?\n\x0b\x0c\r")] = 2
SIZE = np.uint64(3)
#: Ranges of fingerprints for each shuffle partition; a task adds up one range at a time.
PARTS = 16


class Phrases:
    """The phrases of some texts.

    ``prints``, ``first``: for each length the fingerprints, with the number of words in the low
    two bits, and the first words.  ``owner``: the text of each word.  ``words``, ``whole``: for
    each text its number of words, and the fingerprint that stands for all words of its language.
    """

    def __init__(self, texts: list[str], salts: np.ndarray):
        self.data = ("\n".join(texts) + "\n").encode("utf-8", "surrogatepass").lower()  # A-Z only
        codes = np.frombuffer(self.data, dtype=np.uint8)
        roles = ROLES[codes]
        edges = np.flatnonzero(np.diff(roles > 0, prepend=True))
        self.starts, self.ends = edges[0::2], edges[1::2]
        words = stretch_hashes(codes, self.starts, self.ends)
        pieces = np.cumsum(roles == 2)[self.starts]
        sizes = [len(t) if t.isascii() else len(t.encode("utf-8", "surrogatepass")) for t in texts]
        owner = np.searchsorted(np.cumsum(np.array(sizes, dtype=np.int64) + 1), self.starts, side="right")
        self.words = np.bincount(owner, minlength=len(texts))
        self.whole = mix(salts) & ~SIZE
        self.prints, self.first = [], []
        for size in range(1, LONGEST + 1):
            at = np.flatnonzero(pieces[:len(pieces) - size + 1] == pieces[size - 1:]) if len(pieces) >= size else edges[:0]
            hashes = mix(stretch_hashes(words, at, at + size) + salts[owner[at]])
            self.prints.append((hashes & ~SIZE) | np.uint64(size))
            self.first.append(at)
        self.owner = owner

    def text(self, at: int, size: int) -> str:
        return b" ".join(self.data[a:b] for a, b in zip(self.starts[at:at + size], self.ends[at:at + size])).decode("utf-8", "surrogatepass")


def _salts(langs: pd.Series) -> np.ndarray:
    """A number for each language, so that equal phrases of two languages differ."""
    known = {lang: stretch_hashes(np.frombuffer(lang.encode("utf-8", "surrogatepass") + b"\0", dtype=np.uint8), np.array([0]),
                                  np.array([len(lang.encode("utf-8", "surrogatepass"))]))[0] for lang in langs.unique()}
    return langs.map(known).to_numpy(np.uint64)


def _counted(batches: Iterator[pd.DataFrame], parts: int) -> Iterator[pd.DataFrame]:
    """Fingerprints with their number of occurrences and a document that has them, packed by ranges of fingerprints.

    Most phrases are rare, so a row for each would mostly be overhead.  ``data`` holds the
    differences between fingerprints, their bytes column by column, then counts and documents.
    """
    width = np.uint64((1 << 64) // parts + 1)
    for batch in batches:
        salts = _salts(batch["lang"])
        for first, last in runs_of_texts(batch["text"], 1 << 21):
            found = Phrases(batch["text"].iloc[first:last].tolist(), salts[first:last])
            places = batch["place"].to_numpy(np.int32)[first:last]
            prints = np.concatenate((*found.prints, found.whole))
            places = np.concatenate((places[found.owner[np.concatenate(found.first)]], places))
            times = np.concatenate((np.ones(len(prints) - len(found.whole), dtype=np.int64), found.words))
            order = np.argsort(prints)
            prints = prints[order]
            heads = np.flatnonzero(np.diff(prints, prepend=~prints[:1]))
            prints, places, times = prints[heads], places[order[heads]], np.add.reduceat(times[order], heads)
            edges = np.flatnonzero(np.diff(prints // width, prepend=np.uint64(parts)))
            rows = []
            for a, b in zip(edges.tolist(), [*edges[1:].tolist(), len(prints)]):
                steps = np.diff(prints[a:b], prepend=np.uint64(0)).view(np.uint8).reshape(-1, 8).T
                packed = steps.tobytes() + times[a:b].astype(np.int32).tobytes() + places[a:b].tobytes()
                rows.append((int(prints[a] // width), b - a, pa.compress(packed, "zstd", asbytes=True)))
            yield pd.DataFrame(rows, columns=["part", "size", "data"])


def _added(batches: Iterator[pd.DataFrame], least: int) -> Iterator[pd.DataFrame]:
    """Add up the counts of each part; rows come sorted by part."""
    def summed(rows: list[tuple[int, bytes]]) -> pd.DataFrame:
        prints, times, places = [], [], []
        for n, data in rows:
            data = np.frombuffer(pa.decompress(data, 16 * n, "zstd", asbytes=True), dtype=np.uint8)
            prints.append(np.cumsum(np.ascontiguousarray(data[:8 * n].reshape(8, n).T).view(np.uint64)[:, 0], dtype=np.uint64))
            times.append(data[8 * n:12 * n].view(np.int32))
            places.append(data[12 * n:].view(np.int32))
        prints, times, places = np.concatenate(prints), np.concatenate(times).astype(np.int64), np.concatenate(places)
        order = np.argsort(prints)
        prints, places = prints[order], places[order]
        heads = np.flatnonzero(np.diff(prints, prepend=~prints[:1]))
        found = pd.DataFrame({"phrase": prints[heads].view(np.int64), "n": np.add.reduceat(times[order], heads),
                              "one": np.minimum.reduceat(places, heads), "other": np.maximum.reduceat(places, heads)})
        return found[found["n"] >= least]

    part, waiting = None, []
    for batch in batches:
        for now, size, data in zip(batch["part"], batch["size"], batch["data"]):
            if now != part and waiting:
                yield summed(waiting)
                waiting = []
            part = now
            waiting.append((size, data))
    if waiting:
        yield summed(waiting)


def _worded(batches: Iterator[pd.DataFrame], spread: np.ndarray | None = None) -> Iterator[pd.DataFrame]:
    """The occurrences of the fingerprints in ``wanted``, or of those in ``spread``, counted by their words."""
    for batch in batches:
        salts = _salts(batch["lang"])
        for first, last in runs_of_texts(batch["text"], 1 << 21):
            own = batch.iloc[first:last]
            found = Phrases(own["text"].tolist(), salts[first:last])
            if spread is None:
                owners = np.repeat(np.arange(last - first), own["wanted"].map(len)).astype(np.uint64)
                wanted = mix(np.concatenate(own["wanted"].tolist()).view(np.uint64)) + owners
            every = np.isin(found.whole, spread) if spread is not None else np.isin(
                mix(found.whole) + np.arange(last - first).astype(np.uint64), wanted)
            yield pd.DataFrame({"phrase": found.whole.view(np.int64), "lang": own["lang"].to_numpy(), "words": "", "n": found.words})[every]
            for size, prints, at in zip(range(1, LONGEST + 1), found.prints, found.first):
                if spread is None:
                    hit = np.flatnonzero(np.isin(mix(prints) + found.owner[at].astype(np.uint64), wanted))
                else:
                    hit = np.flatnonzero(np.isin(prints, spread))
                rows = pd.DataFrame({"phrase": prints[hit].view(np.int64), "lang": own["lang"].to_numpy()[found.owner[at[hit]]],
                                     "words": [found.text(i, size) for i in at[hit].tolist()]})
                yield rows.groupby(["phrase", "lang", "words"], as_index=False).size().rename(columns={"size": "n"})


_WORDED = "phrase long, lang string, words string, n long"


def count_phrases(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", lang: str = "lang", least: int = 10) -> DataFrame:
    """``lang, words, n``: the phrases of up to three words that occur ``least`` times in a language, and how often.

    Overlapping occurrences count.  ``words`` are lower-cased (A-Z) and joined by spaces; the
    row with no words at all holds the number of words in the language.  See ``find_collocations``
    for what a word is.
    """
    spark = docs.sparkSession
    texts = docs.select(F.hash(doc_id, text).alias("place"), F.coalesce(F.col(lang), F.lit("und")).alias("lang"),
                        F.coalesce(F.col(text), F.lit("")).alias("text"))
    counts_path, worded_path = scratch_dir(spark, "phrase-counts"), scratch_dir(spark, "phrase-words")
    parts = PARTS * int(spark.conf.get("spark.sql.shuffle.partitions"))
    (texts.mapInPandas(lambda batches: _counted(batches, parts), "part int, size int, data binary")
     .repartition("part").sortWithinPartitions("part")
     .mapInPandas(lambda batches: _added(batches, least), "phrase long, n long, one int, other int").write.parquet(counts_path))
    counts = spark.read.parquet(counts_path)

    places = (counts.select("phrase", F.explode(F.array_distinct(F.array("one", "other"))).alias("place"))
              .groupBy("place").agg(F.collect_list("phrase").alias("wanted")))
    texts.join(places, "place").mapInPandas(_worded, _WORDED).select("phrase", "lang", "words").distinct().write.parquet(worded_path)
    worded = spark.read.parquet(worded_path)
    # fingerprints of 62 bits that two phrases share: far fewer than phrases, and each is one number here
    shared = [r.phrase for r in worded.groupBy("phrase").count().where("count > 1").select("phrase").collect()]
    found = worded.join(counts, "phrase").select("phrase", "lang", "words", "n")
    if shared:
        prints = np.array(shared, dtype=np.int64).view(np.uint64)
        again = (texts.mapInPandas(lambda batches: _worded(batches, prints), _WORDED).groupBy("phrase", "lang", "words")
                 .agg(F.sum("n").alias("n")).where(F.col("n") >= least))
        found = found.join(F.broadcast(spark.createDataFrame([(p,) for p in shared], "phrase long")), "phrase", "left_anti").unionByName(again)
    return found.select("lang", "words", "n")


def find_collocations(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", lang: str = "lang",
                      least: int = 10, covered: int = 50, top: int = 2000) -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score``: the ``top`` phrases of each language that hold together best.

    Texts are lower-cased (A-Z) and end at ``.,;:!?`` and line ends; words are what blanks and
    tabs separate.  A phrase has two or three words and occurs ``a`` times, at least ``least``.
    Cut in two, its parts occur ``l`` and ``r`` times; the score is 1000000 a^2 / (l r), rounded
    down, for the cut with the lowest.  ``n``: words in the language.  A phrase inside a longer
    one that has ``covered`` percent of its occurrences is left out.  Ties go to the larger
    ``a``, then the smaller phrase.  A null language counts as ``und``, a null text as empty;
    repeated rows count each time.
    """
    spark = docs.sparkSession
    path = scratch_dir(spark, "phrases")
    count_phrases(docs, doc_id, text, lang, least).write.parquet(path)
    counts = spark.read.parquet(path).withColumn("size", F.size(F.split("words", " ")))
    phrases = counts.where("size > 1")
    words = F.split("words", " ")
    part = lambda start, length: F.array_join(F.slice(words, start, length), " ")
    cuts = phrases.select("lang", "words", F.col("n").alias("a"), "size", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
    cuts = cuts.select("lang", "words", "a", "k", part(F.lit(1), F.col("k")).alias("left"),
                       part(F.col("k") + 1, F.col("size") - F.col("k")).alias("right"))
    times = lambda name, n: counts.select("lang", F.col("words").alias(name), F.col("n").alias(n))
    wide = lambda name: F.col(name).cast("decimal(18,0)")
    scored = (cuts.join(times("left", "l"), ["lang", "left"]).join(times("right", "r"), ["lang", "right"])
              .withColumns({"above": wide("a") * wide("a") * F.lit(1_000_000).cast("decimal(7,0)"), "below": wide("l") * wide("r")})
              .withColumn("score", F.expr("above div below"))
              .groupBy("lang", "words", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")))
    inner = (phrases.where("size > 2").select("lang", "n", F.explode(F.array(part(F.lit(1), F.lit(2)), part(F.lit(2), F.lit(2)))).alias("words"))
             .groupBy("lang", "words").agg(F.max("n").alias("longer")))
    kept = (scored.join(inner, ["lang", "words"], "left").where(F.coalesce(F.col("longer") * 100 < F.col("a") * covered, F.lit(True)))
            .select("lang", F.col("words").alias("phrase"), "a", "cut.l", "cut.r", "cut.score"))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    totals = counts.where("words = ''").select("lang", "n")
    return (kept.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top).join(totals, "lang")
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))
