"""Removing byte strings that already occur in an earlier document, by way of a Burrows-Wheeler transform.

Every string of 50 bytes holds an anchor, the 16 bytes in it with the smallest hash, so equal
strings have equal anchors.  Stretches of text around anchors that several documents have are
brought together by anchor.  There their suffixes are sorted, and breadth-first backward
extension on the Burrows-Wheeler transform finds how much each suffix shares with the one
before it: first the places where nothing is shared, from these those with one shared byte,
and so on.  It stops at 50 bytes; suffixes that no boundary separates by then share a string.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larkspur.llm.hashing import BASE_INVERSE, mix, powers, running_sums, runs_of_texts, stretch_hashes

LENGTH, GRAM = 50, 16
#: Strings in one stretch at most: as many as a mask of 64 bits can tell apart.
MOST = 60
#: Bytes sorted at a time.
BLOCK = 200_000
#: Bytes of text whose stretches a task holds at a time, and those it cuts into stretches at once.
PART, RUN = 1 << 22, 1 << 18


def suffix_order(codes: np.ndarray) -> np.ndarray:
    """The places of ``codes`` in the order of the 64 bytes that follow; the end continues at the beginning."""
    key = codes.astype(np.uint64)
    for width in (1, 2, 4):
        key = (key << np.uint64(8 * width)) | np.roll(key, -width)
    for width in (8, 16, 32, 64):
        order = np.argsort(key)
        if width == 64:
            return order
        ranks = np.empty(len(codes), dtype=np.uint64)
        ranks[order] = np.cumsum(np.diff(key[order], prepend=key[order[:1]]) != 0)
        key = (ranks << np.uint64(32)) | np.roll(ranks, -width)


def boundaries(codes: np.ndarray, order: np.ndarray, length: int = LENGTH) -> np.ndarray:
    """Whether each suffix in ``order`` shares fewer than ``length`` bytes with the one before it (at most 64).

    Two neighbours that begin with the same byte share one more than what follows that byte.
    So each turn looks at the strings one byte longer than the boundaries found last, read
    backwards from the transform.
    """
    before = codes[order - 1]
    source = np.argsort(before, kind="stable")  # where the suffix without its first byte stands
    target = np.empty(len(order), dtype=np.int64)
    target[source] = np.arange(len(order))
    heads = before[source]
    found = np.ones(len(order), dtype=bool)
    found[1:] = heads[1:] != heads[:-1]
    new = np.flatnonzero(found)
    # neighbours whose rests are no neighbours: a boundary anywhere between the rests counts
    wide = np.flatnonzero(np.diff(source, prepend=source[:1]) != 1)
    wide = wide[~found[wide]]
    for _ in range(length - 1):
        new = new[new > 0]
        new = target[new[before[new] == before[new - 1]]]
        passed = np.cumsum(found, dtype=np.int32)
        split = passed[source[wide]] > passed[source[wide - 1]]
        new = new[~found[new]]
        found[new] = True
        late = wide[split]
        late = late[~found[late]]
        found[late] = True
        new, wide = np.concatenate((new, late)), wide[~split]
        if not len(new):
            break
    return found


class Stretches:
    """The stretches of some texts around their anchors, as arrays.

    ``first``, ``count``: where a stretch begins in ``codes``, and how many strings of 50 bytes
    it has.  ``owner``: the index of its text.  ``anchors``, ``names``: hashes of the anchor and
    of the whole stretch.  ``text_starts``: where each text begins, with the total at the end.
    """

    def __init__(self, parts: list[bytes]):
        self.codes = codes = np.frombuffer(b"".join(parts), dtype=np.uint8)
        sizes = np.array([len(p) for p in parts], dtype=np.int64)
        self.text_starts = np.concatenate(([0], np.cumsum(sizes)))
        counts = np.maximum(sizes - LENGTH + 1, 0)
        if not counts.any():
            self.first = self.count = self.owner = np.zeros(0, dtype=np.int64)
            self.anchors, self.sums = np.zeros(0, dtype=np.uint64), None
            return
        self.sums = sums = running_sums(codes)
        least = mix((sums[GRAM:] - sums[:-GRAM]) * powers(BASE_INVERSE, len(codes) + 1)[:len(codes) - GRAM + 1])
        reach = LENGTH - GRAM + 1
        width = 1
        while width * 2 <= reach:
            least = np.minimum(least[:-width], least[width:])
            width *= 2
        least = np.minimum(least[:len(least) - (reach - width)], least[reach - width:])
        starts = np.ones(len(least), dtype=bool)
        starts[1:] = least[1:] != least[:-1]
        inside = np.zeros(len(least) + 1, dtype=np.int32)
        full = counts > 0
        np.add.at(inside, self.text_starts[:-1][full], 1)
        np.add.at(inside, (self.text_starts[:-1] + counts)[full], -1)
        starts[self.text_starts[:-1][full]] = True
        inside = np.cumsum(inside[:-1]) > 0
        ends = np.ones(len(least), dtype=bool)
        ends[:-1] = starts[1:] | ~inside[1:]
        first = np.flatnonzero(starts & inside)
        count = np.flatnonzero(ends & inside) - first + 1
        pieces = -(-count // MOST)  # equal bytes can make a stretch longer than a mask
        part = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        self.first = np.repeat(first, pieces) + part * MOST
        self.count = np.minimum(np.repeat(count, pieces) - part * MOST, MOST)
        self.owner = np.searchsorted(self.text_starts, self.first, side="right") - 1
        self.anchors = least[self.first] & ~np.uint64(0xFFFF)  # 48 bits tell enough apart and take less room

    @cached_property
    def names(self) -> np.ndarray:
        return stretch_hashes(self.codes, self.first, self.first + self.count + LENGTH - 1, self.sums)


def _first_of(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order by ``keys``, the last one first, and whether each row in it is the first with its keys."""
    order = np.lexsort(keys)
    fresh = np.ones(len(order), dtype=bool)
    fresh[1:] = np.any([k[order][1:] != k[order][:-1] for k in keys], axis=0)
    return order, fresh


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts as compressed UTF-8, since they are the bulk of what is shuffled."""
    for whole in batches:
        for at in range(0, whole.num_rows, 500):
            batch = whole.slice(at, 500)
            data = [t.encode("utf-8", "surrogatepass") for t in batch["text"].to_pylist()]
            packed = [pa.compress(d, "zstd", asbytes=True) for d in data]
            yield pa.record_batch([batch["doc_id"], pa.array(map(len, data), pa.int64()), pa.array(packed, pa.binary())],
                                  names=["doc_id", "size", "packed"])


def _parts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Batches of packed texts in parts of at most PART bytes of text, since each byte can bring a row."""
    for batch in batches:
        for first, last in runs_of_texts([range(n) for n in batch["size"].tolist()], PART):
            yield batch.iloc[first:last]


def _runs(batch: pd.DataFrame) -> Iterator[tuple[int, int, list[bytes]]]:
    """Parts of a batch of packed texts: the first row, the one after the last, and their bytes."""
    sizes = batch["size"].tolist()
    for first, last in runs_of_texts([range(n) for n in sizes], RUN):
        yield first, last, [pa.decompress(p, n, "zstd", asbytes=True) for p, n in zip(batch["packed"].iloc[first:last], sizes[first:last])]


def _of_texts(batch: pd.DataFrame, known: bool = False) -> Iterator[tuple[Stretches, np.ndarray, np.ndarray]]:
    """The stretches of a batch, the positions of those wanted, and their documents' ids.

    ``known``: only stretches whose anchors are in the column ``anchors``.
    """
    for first, last, texts in _runs(batch):
        found = Stretches(texts)
        at = np.arange(len(found.first))
        if known:
            lists = batch["anchors"].iloc[first:last]
            shared = mix(np.concatenate(lists.tolist()).view(np.uint64)) + np.repeat(np.arange(last - first), lists.map(len)).astype(np.uint64)
            at = np.flatnonzero(np.isin(mix(found.anchors) + found.owner.astype(np.uint64), shared))
        yield found, at, batch["doc_id"].to_numpy()[first:last][found.owner[at]]


def _own_slots(keys: np.ndarray, ids: np.ndarray) -> np.ndarray:
    return mix(keys + mix(ids.astype(np.uint64))).view(np.int64)


_ANCHORS = "slot long, doc_id long, anchor long"


def _anchor_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row for each document and anchor, with ``anchor`` where the batch shows that it is shared.

    The slot is the anchor for the first of a batch's documents with it.  The others get slots
    of their own, so no task meets all documents with a common anchor.
    """
    for batch in _parts(batches):
        found = [(s.anchors, ids) for s, _, ids in _of_texts(batch)]
        if not found:
            continue
        anchors, ids = (np.concatenate(x) for x in zip(*found))
        order, fresh = _first_of(ids, anchors)
        ids, anchors = ids[order][fresh], anchors[order][fresh]
        later = np.zeros(len(ids) + 1, dtype=bool)
        later[1:-1] = anchors[1:] == anchors[:-1]
        slots = np.where(later[:-1], _own_slots(anchors, ids), anchors.view(np.int64))
        yield pd.DataFrame({"slot": slots, "doc_id": ids, "anchor": pd.arrays.IntegerArray(
            anchors.view(np.int64), mask=~(later[:-1] | later[1:]))})


_NAMES = "slot long, doc_id long, anchor long, name long, gone boolean, mixed boolean"


def _name_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The names of the stretches around shared anchors.

    ``gone``: an earlier document of the batch has the same stretch.  ``mixed``: the anchor has
    several stretches in the batch.  Slots as above.
    """
    for batch in _parts(batches):
        found = [(s.anchors[at], s.names[at], ids) for s, at, ids in _of_texts(batch, known=True)]
        if not found:
            continue
        anchors, names, ids = (np.concatenate(x) for x in zip(*found))
        order, fresh = _first_of(ids, names, anchors)
        anchors, names, ids = (x[order][fresh] for x in (anchors, names, ids))
        new_anchor, new_name = np.ones((2, len(ids)), dtype=bool)
        new_anchor[1:] = anchors[1:] != anchors[:-1]
        new_name[1:] = new_anchor[1:] | (names[1:] != names[:-1])
        several = np.bincount(np.cumsum(new_anchor) - 1, new_name) > 1
        yield pd.DataFrame({
            "slot": np.where(new_anchor, anchors.view(np.int64), _own_slots(names, ids)), "doc_id": ids,
            "anchor": pd.arrays.IntegerArray(anchors.view(np.int64), mask=new_anchor), "name": names.view(np.int64), "gone": ~new_name,
            "mixed": several[np.cumsum(new_anchor) - 1]})


_STRETCHES = "slot long, doc_id long, name long, at int, data binary"


def _stretch_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The stretches around ``anchors``, and each string by itself around those that are also in ``crowded``.

    ``at``: the place of a single string within its stretch.  Where an earlier document of the
    batch has the same bytes, ``data`` is null: all strings of the row are repeated.  ``name`` is
    0 where it follows from ``data``.
    """
    for batch in _parts(batches):
        rows = []
        crowds = [c for c in batch["crowded"] if len(c)]
        crowded = np.unique(np.concatenate(crowds)).view(np.uint64) if crowds else np.zeros(0, dtype=np.uint64)
        for found, at, ids in _of_texts(batch, known=True):
            alone = np.isin(found.anchors[at], crowded)
            rep = np.where(alone, found.count[at], 1)
            place = np.where(np.repeat(alone, rep), np.arange(rep.sum()) - np.repeat(np.cumsum(rep) - rep, rep), 0)
            first, count = np.repeat(found.first[at], rep) + place, np.repeat(np.where(alone, 1, found.count[at]), rep)
            ends = first + count + LENGTH - 1
            parts = stretch_hashes(found.codes, first, ends, found.sums)
            data = found.codes.tobytes()
            rows.append(pd.DataFrame({
                "slot": np.where(np.repeat(alone, rep), parts, np.repeat(found.anchors[at], rep)).view(np.int64),
                "doc_id": np.repeat(ids, rep), "name": np.repeat(found.names[at], rep).view(np.int64),
                "at": pd.arrays.IntegerArray(place.astype(np.int32), mask=~np.repeat(alone, rep)),
                "data": [data[a:b] for a, b in zip(first.tolist(), ends.tolist())], "part": parts}))
        if rows:
            rows = pd.concat(rows, ignore_index=True).drop_duplicates(["doc_id", "name", "at"])
            gone = rows.groupby("part")["doc_id"].transform("min") < rows["doc_id"]
            yield rows.assign(data=rows["data"].where(~gone, None), slot=rows["slot"].where(~gone, rows["doc_id"]),
                              name=rows["name"].where(gone | rows["at"].notna(), 0)).drop(columns="part")


def repeated_strings(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """For each row a mask of its strings that a row of a smaller ``doc_id`` also has, and the name of its stretch."""
    distinct = rows.sort_values("doc_id").drop_duplicates("data")  # with the smallest id of each
    codes = np.frombuffer(b"\0" + b"\0".join(distinct["data"]), dtype=np.uint8)
    count = distinct["data"].map(len).to_numpy() - LENGTH + 1
    starts = np.cumsum(count.astype(np.int64) + LENGTH) - count - LENGTH + 1
    place = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    order = suffix_order(codes)
    same = np.empty(len(codes), dtype=np.int64)
    same[order] = np.cumsum(boundaries(codes, order))
    string = same[np.repeat(starts, count) + place]
    least = np.full(len(codes) + 1, np.iinfo(np.int64).max)
    np.minimum.at(least, string, np.repeat(distinct["doc_id"].to_numpy(), count))

    index = pd.Index(distinct["data"]).get_indexer(rows["data"])
    own = count[index]
    place = np.arange(own.sum()) - np.repeat(np.cumsum(own) - own, own)
    string = string[np.repeat((np.cumsum(count) - count)[index], own) + place]
    bits = np.where(least[string] < np.repeat(rows["doc_id"].to_numpy(), own), np.int64(1) << place, 0)
    names = stretch_hashes(codes, starts, starts + count + LENGTH - 1).view(np.int64)[index]
    return (np.add.reduceat(bits, np.cumsum(own) - own) << rows["at"].fillna(0).to_numpy(np.int64),
            np.where(rows["name"] == 0, names, rows["name"]))


_MASKS = "doc_id long, name long, mask long"


def _mask_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Compare stretches that come sorted by slot, some slots at a time."""
    def masks(rows: list[pd.DataFrame]) -> pd.DataFrame:
        rows = pd.concat(rows)
        mask, name = repeated_strings(rows)
        return pd.DataFrame({"doc_id": rows["doc_id"].to_numpy(), "name": name, "mask": mask})[mask != 0]

    waiting, size = [], 0
    for batch in batches:
        gone = batch["data"].isna()
        yield batch.loc[gone, ["doc_id", "name"]].assign(
            mask=np.where(batch["at"][gone].isna(), np.int64(-1), np.int64(1) << batch["at"][gone].fillna(0).to_numpy(np.int64)))
        batch = batch[~gone]
        while len(batch):
            take = int(np.searchsorted(batch["data"].map(len).cumsum(), BLOCK - size)) + 1
            if size >= BLOCK:  # only the slot that came last may go on
                take = int((batch["slot"] == waiting[-1]["slot"].iloc[-1]).sum())
            waiting.append(batch.iloc[:take])
            if size >= BLOCK and take < len(batch):
                yield masks(waiting)
                waiting, size = [], 0
            else:
                size += int(batch["data"].iloc[:take].map(len).sum())
            batch = batch.iloc[take:]
    if waiting:
        yield masks(waiting)


def _kept_bytes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Cut the strings in ``masks`` out of each text, or all strings of a ``copied`` one."""
    for batch in batches:
        for first, last, texts in _runs(batch):
            own = batch.iloc[first:last]
            found = Stretches(texts)
            mask = np.where(own["copied"].to_numpy()[found.owner], np.int64(-1), np.int64(0))
            known = own["names"].map(lambda k: np.zeros(0, dtype=np.int64) if k is None else k)
            if known.map(len).any():
                names = np.concatenate(known.tolist()).view(np.uint64)
                names = mix(names) + np.repeat(np.arange(last - first), known.map(len)).astype(np.uint64)
                masks = np.concatenate([m for m in own["masks"] if m is not None])
                order, fresh = _first_of(names)
                masks = np.bitwise_or.reduceat(masks[order], np.flatnonzero(fresh))
                names = names[order][fresh]
                wanted = mix(found.names) + found.owner.astype(np.uint64)
                at = np.searchsorted(names, wanted).clip(max=len(names) - 1)
                mask |= np.where(names[at] == wanted, masks[at], 0)
            covered = np.zeros(len(found.codes) + 1, dtype=np.int32)
            cutting = np.flatnonzero(mask)
            begin, count, mask = found.first[cutting], found.count[cutting], mask[cutting]
            for i in range(MOST if len(cutting) else 0):
                cut = begin[(i < count) & (mask >> i & 1 == 1)] + i
                covered[cut] += 1
                covered[cut + LENGTH] -= 1
            gone = np.cumsum(covered[:-1]) > 0
            rows = []
            for a, b in zip(found.text_starts[:-1].tolist(), found.text_starts[1:].tolist()):
                cut = gone[a:b]
                rows.append((b - a, int(cut.sum()), int(cut[:1].sum() + (cut[1:] & ~cut[:-1]).sum()), found.codes[a:b][~cut].tobytes()))
            yield pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept"]).assign(
                doc_id=own["doc_id"].to_numpy()).astype({"doc_id": object})


def remove_repeated_strings(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", most: int = 100_000) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept``: each text, as UTF-8, without what an earlier document has.

    A byte goes if any 50 bytes over it also occur in a document with a smaller id; they are
    judged on the texts as given.  ``n_spans`` counts the stretches cut out, ``kept`` holds the
    other bytes (binary: a cut may fall inside a character).  A null text counts as empty.
    Rows with a null id keep all bytes; rows that repeat an id count as one document.

    ``most``: documents whose different stretches around one anchor are sorted in one task.
    Those of a more common anchor are cut into single strings, spread over all tasks.
    """
    # one plan without intermediate tables, so that all joins share one shuffle of the texts
    texts = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    packed = texts.mapInArrow(_packed, "doc_id long, size long, packed binary")
    known = packed.where("doc_id is not null")

    # a copy of a whole text loses all its strings, so only the first one goes on
    marked = (texts.where("doc_id is not null").groupBy("doc_id").agg(F.min(F.md5("text")).alias("whole"), F.max(F.md5("text")).alias("other"))
              .where("whole = other").drop("other"))  # an id with several texts goes on with all of them
    firsts = marked.groupBy("whole").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"))
    copies = (marked.join(firsts.where("first_id < last_id"), "whole").where("doc_id > first_id")
              .select("doc_id", F.lit(True).alias("copied")))

    anchors = known.join(copies, "doc_id", "left_anti").mapInPandas(_anchor_rows, _ANCHORS)
    same = Window.partitionBy("slot")
    shared = (anchors.withColumn("n", F.count("*").over(same)).where("anchor is not null or n > 1")
              .groupBy("doc_id").agg(F.collect_list(F.coalesce("anchor", "slot")).alias("anchors")))
    # where all documents have the same stretch around an anchor, its name says enough
    names = (known.join(shared, "doc_id").mapInPandas(_name_rows, _NAMES)
             .withColumn("mixed", ~F.col("gone") & (F.max("mixed").over(same) | (F.min("name").over(same) < F.max("name").over(same))))
             .withColumn("least", F.min("doc_id").over(same)).where("mixed or gone or least < doc_id")
             .select("doc_id", "mixed", F.when(F.col("mixed"), F.coalesce("anchor", "slot")).otherwise(F.col("name")).alias("key")))
    mixed = names.where("mixed")
    # counted by a column that the others need too, so that they share the shuffle of the names
    crowded = (mixed.groupBy("key").agg(F.count("doc_id").alias("n")).where(F.col("n") > most)
               .select("key", F.lit(True).alias("crowded")))
    wanted = mixed.join(crowded, "key", "left").groupBy("doc_id").agg(
        F.collect_set("key").alias("anchors"), F.collect_set(F.when(F.col("crowded"), F.col("key"))).alias("crowded"))
    masks = (known.join(wanted, "doc_id").mapInPandas(_stretch_rows, _STRETCHES).repartition("slot").sortWithinPartitions("slot")
             .mapInPandas(_mask_rows, _MASKS))
    whole = names.where("not mixed").select("doc_id", F.col("key").alias("name"), F.lit(-1).cast("long").alias("mask"))
    found = (masks.unionByName(whole).groupBy("doc_id")
             .agg(F.collect_list(F.struct("name", "mask")).alias("found"))
             .select("doc_id", F.col("found.name").alias("names"), F.col("found.mask").alias("masks")).join(copies, "doc_id", "full"))
    judged = known.join(found, "doc_id", "left").select("doc_id", "size", "packed", "names", "masks", F.coalesce("copied", F.lit(False)).alias("copied"))
    nothing = F.lit(None).cast("array<long>")
    without_id = packed.where("doc_id is null").select(
        "doc_id", "size", "packed", nothing.alias("names"), nothing.alias("masks"), F.lit(False).alias("copied"))
    return judged.unionByName(without_id).mapInPandas(
        _kept_bytes, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
