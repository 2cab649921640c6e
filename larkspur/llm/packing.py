"""Packing documents into training sequences of a fixed length, with few cuts and hardly any padding.

Each partition is packed as it streams by, with a fixed number of open windows.  A document
longer than a window fills windows of its own first; what remains goes to the open window in
which it leaves the least room.  If it fits in none, the fullest one is topped up with the
head of the document and closed.  The windows still open at the end of a partition are
merged with those of neighbouring partitions, so that at most one window of each merged
group stays short.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larkspur.llm.byte_pairs import SPLIT_PATTERN, Encoder, read_ranks
from larkspur.session import scratch_dir

PIECE = "start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
#: Partitions whose open windows are merged in one task.
MERGED_PARTITIONS = 64


class Packer:
    """Places pieces (doc id, start, ids, tokens of the document) in windows of ``length`` tokens."""

    def __init__(self, length: int, open_windows: int, first_id: int):
        self.length, self.most, self.next_id = length, open_windows, first_id
        self.windows: list[tuple[int, list[tuple]]] = []  # tokens so far, pieces

    def add(self, doc_id, start: int, ids: np.ndarray, tokens: int) -> Iterator[tuple]:
        """Place a piece, cut where it must be; gives the rows of the windows that this fills."""
        while len(ids) >= self.length:
            yield from self._close([(doc_id, start, ids[:self.length], tokens)])
            start, ids = start + self.length, ids[self.length:]
        while len(ids):
            fitting = [(-used, i) for i, (used, _) in enumerate(self.windows) if used + len(ids) <= self.length]
            if fitting:
                at = min(fitting)[1]
            elif len(self.windows) < self.most:
                at = len(self.windows)
                self.windows.append((0, []))
            else:
                at = max(range(len(self.windows)), key=lambda i: self.windows[i][0])
            used, pieces = self.windows[at]
            part = ids[:self.length - used]
            pieces.append((doc_id, start, part, tokens))
            self.windows[at] = used + len(part), pieces
            if used + len(part) == self.length:
                self.windows.pop(at)
                yield from self._close(pieces)
            start, ids = start + len(part), ids[len(part):]

    def rest(self) -> Iterator[tuple]:
        """The rows of the windows that are still open."""
        for _, pieces in self.windows:
            yield from self._close(pieces)
        self.windows = []

    def _close(self, pieces: list[tuple]) -> Iterator[tuple]:
        offset = 0
        for doc_id, start, ids, tokens in pieces:
            yield doc_id, start, len(ids), tokens, self.next_id, offset, ids.tobytes()
            offset += len(ids)
        self.next_id += 1


def pack_documents(docs: DataFrame, ranks_path: str, doc_id: str = "doc_id", text: str = "text",
                   length: int = 1024, open_windows: int = 32, end_id: int = 0) -> DataFrame:
    """One row for each piece of a document: ``doc_id, start, length, doc_tokens, sequence_id, offset, ids``.

    A document is the ids of its text followed by ``end_id``; a null text counts as empty and
    gives ``end_id`` alone.  ``start`` is the piece's place in the document, ``offset`` its
    place in the sequence; ``ids`` holds little-endian unsigned 32-bit integers.  Repeated
    rows are packed once each.  Other columns are ignored.
    """
    spark = docs.sparkSession
    ranks = spark.sparkContext.broadcast(read_ranks(ranks_path))
    columns = ["doc_id", *(c.split()[0] for c in PIECE.split(", "))]
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    schema = f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, {PIECE}"

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = tiktoken.Encoding("pieces", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks.value, special_tokens={})
        encoder = Encoder(ranks.value, known.encode_ordinary)
        partition = TaskContext.get().partitionId()
        packer = Packer(length, open_windows, partition << 33)
        for batch in batches:
            encoded = zip(batch["doc_id"], encoder.encode(batch["text"].tolist()))
            made = [row for doc, ids in encoded for row in
                    packer.add(doc, 0, np.append(ids, np.uint32(end_id)), len(ids) + 1)]
            yield pd.DataFrame(made, columns=columns).assign(merge_group=None)
        yield pd.DataFrame(list(packer.rest()), columns=columns).assign(merge_group=partition // MERGED_PARTITIONS)

    def merge(group: pd.DataFrame) -> pd.DataFrame:
        packer = Packer(length, 1, (1 << 62) + (int(group["merge_group"].iloc[0]) << 33))
        group = group.sort_values(["sequence_id", "offset"])
        made = [row for r in group.itertuples() for row in
                packer.add(r.doc_id, r.start, np.frombuffer(r.ids, dtype=np.uint32), r.doc_tokens)]
        return pd.DataFrame([*made, *packer.rest()], columns=columns)

    # written once: both the closed windows and the merge below read it
    path = scratch_dir(spark, "packed")
    (rows.mapInPandas(pack, f"{schema}, merge_group long")
     .write.option("compression", "zstd").parquet(path))
    packed = spark.read.parquet(path)
    merged = packed.where("merge_group is not null").groupBy("merge_group").applyInPandas(merge, schema)
    return packed.where("merge_group is null").drop("merge_group").unionByName(merged)
