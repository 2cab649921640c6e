"""Byte-level BPE: whole pre-tokens by a minimal perfect hash, all others by a heap over linked bytes.

A text is cut into pre-tokens by the rules of ``SPLIT_PATTERN``.  A pre-token that is itself
an entry of the vocabulary is found through a minimal perfect hash over all entries: one
probe, no collisions, as many slots as entries.  Any other pre-token is merged bottom-up: its
bytes form a linked list, and a heap gives the pair of neighbours with the lowest rank.
Both tiers work on whole batches of texts; memory follows the longest text, not the table.
"""

from __future__ import annotations

import base64
import heapq
import os
from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larkspur.llm.hashing import mix, runs_of_texts, stretch_hashes

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LETTER, NUMBER, SPACE, OTHER = 1, 2, 3, 4
#: Pre-tokens whose merges one worker remembers before it starts anew, and the most ids for them.
REMEMBERED, REMEMBERED_IDS = 600_000, 4_000_000
#: Characters encoded at a time.
RUN = 1 << 19


def read_ranks(path: str) -> dict[bytes, int]:
    """The vocabulary of a rank file: a base64 token and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def default_ranks_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


class PerfectHash:
    """A minimal perfect hash from distinct 64-bit keys to 0..n-1 (hash, displace, settle single keys directly)."""

    def __init__(self, keys: np.ndarray):
        self.size, self.groups = len(keys), max(1, len(keys) // 3)
        self.shift = np.zeros(self.groups, dtype=np.int64)
        self.keys = np.zeros(self.size, dtype=np.uint64)
        group = (keys % np.uint64(self.groups)).astype(np.int64)
        order = np.argsort(group, kind="stable")
        counts = np.bincount(group, minlength=self.groups)
        begin = np.concatenate(([0], np.cumsum(counts)))
        taken = np.zeros(self.size, dtype=bool)
        for g in np.argsort(-counts, kind="stable"):
            own = keys[order[begin[g]:begin[g + 1]]]
            if len(own) < 2:
                break
            for tried in range(0, 1 << 24, 64):
                slots = self._slots(own[None, :], np.arange(tried, tried + 64)[:, None])
                ordered = np.sort(slots, axis=1)
                good = ~taken[slots].any(axis=1) & (ordered[:, 1:] != ordered[:, :-1]).all(axis=1)
                if good.any():
                    break
            else:
                raise ValueError("keys must be distinct")
            at = int(good.argmax())
            self.shift[g] = tried + at
            taken[slots[at]] = True
            self.keys[slots[at]] = own
        single = np.flatnonzero(counts == 1)
        free = np.flatnonzero(~taken)
        self.shift[single] = -1 - free[:len(single)]
        self.keys[free[:len(single)]] = keys[order[begin[single]]]

    def _slots(self, keys: np.ndarray, shift: np.ndarray) -> np.ndarray:
        moved = mix(keys + shift.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))
        return (moved % np.uint64(self.size)).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each key, or -1 for a key that isn't in the set."""
        shift = self.shift[(keys % np.uint64(self.groups)).astype(np.int64)]
        slots = np.where(shift < 0, -1 - shift, self._slots(keys, np.maximum(shift, 0)))
        return np.where(self.keys[slots] == keys, slots, -1)


def merge_bytes(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Merge neighbours by lowest rank, leftmost first, until no pair is in the vocabulary.

    The token at ``i`` is ``piece[i:end[i]]``; its right neighbour starts where it ends.
    """
    size = len(piece)
    end, before = list(range(1, size + 1)), list(range(-1, size))
    find, push = ranks.get, heapq.heappush
    heap = [(rank, i, i + 2) for i in range(size - 1) if (rank := find(piece[i:i + 2])) is not None]
    heapq.heapify(heap)
    while heap:
        _, i, stop = heapq.heappop(heap)
        j = end[i]
        if not j or j >= size or end[j] != stop:
            continue  # one of the two has been merged with another since
        end[i], end[j] = stop, 0
        before[stop] = i
        if stop < size and (rank := find(piece[i:end[stop]])) is not None:
            push(heap, (rank, i, end[stop]))
        if before[i] >= 0 and (rank := find(piece[before[i]:stop])) is not None:
            push(heap, (rank, before[i], stop))
    ids, i = [], 0
    while i < size:
        ids.append(ranks[piece[i:end[i]]])
        i = end[i]
    return ids


def character_classes() -> np.ndarray:
    """For each code point whether it is a letter, a number, white space or something else."""
    text = "".join(map(chr, range(0xD800))) + " " * 0x800 + "".join(map(chr, range(0xE000, 0x110000)))
    classes = np.full(0x110000, OTHER, dtype=np.uint8)
    for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (SPACE, r"\s+")):
        for found in regex.finditer(pattern, text):
            classes[found.start():found.end()] = kind
    classes[0xD800:0xE000] = OTHER
    return classes


def token_starts(codes: np.ndarray, kinds: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    """Where the pre-tokens of SPLIT_PATTERN begin; ``text_starts`` are the offsets of (non-empty) texts.

    A run of one kind is a pre-token and takes a blank before it along; of longer white space
    the last character stands apart; after an apostrophe some endings are cut off.
    """
    n = len(codes)
    begins = np.zeros(n + 4, dtype=bool)  # a new text, and so is what follows the last one
    begins[text_starts] = True
    begins[n:] = True
    change = np.ones(n + 1, dtype=bool)
    change[1:n] = kinds[1:] != kinds[:-1]
    change |= begins[:n + 1]
    start = np.zeros(n + 4, dtype=bool)
    start[:n + 1] = change
    space = kinds == SPACE
    last = np.flatnonzero(space & change[1:] & ~begins[1:n + 1])  # ends white space that text follows
    start[last] = True
    start[last[codes[last] == 32] + 1] = False
    quotes = np.flatnonzero((codes == 39) & start[:n])
    if len(quotes):
        quotes = quotes[~begins[quotes + 1]]
        padded = np.concatenate((codes, np.zeros(3, dtype=codes.dtype)))
        one, two = padded[quotes + 1], np.where(begins[quotes + 2], 0, padded[quotes + 2])
        short = np.isin(one, [ord(c) for c in "stmd"])
        long = ((one == ord("r")) | (one == ord("v"))) & (two == ord("e")) | (one == ord("l")) & (two == ord("l"))
        start[quotes[short | long] + 1] = False
        start[quotes[short] + 2] = True
        start[quotes[long] + 3] = True
    return np.flatnonzero(start[:n])


class Encoder:
    """Encodes batches of texts to ids.  ``merge`` handles pre-tokens that aren't in the vocabulary."""

    def __init__(self, ranks: dict[bytes, int], merge: Callable[[str], list[int]] | None = None):
        self.ranks = ranks
        self.merge = merge or (lambda piece: merge_bytes(piece.encode("utf-8"), ranks))
        whole = []
        for token, rank in ranks.items():
            try:
                whole.append((token.decode("utf-8"), rank))
            except UnicodeDecodeError:
                pass  # part of a character: never a whole pre-token
        codes = np.frombuffer("".join(t for t, _ in whole).encode("utf-32-le"), dtype=np.uint32)
        ends = np.cumsum([len(t) for t, _ in whole])
        keys = stretch_hashes(codes, np.concatenate(([0], ends[:-1])), ends)
        self.table = PerfectHash(keys)
        self.ids = np.zeros(len(whole), dtype=np.uint32)
        self.ids[self.table.find(keys)] = [rank for _, rank in whole]
        self.classes = character_classes()
        self._forget()

    def encode(self, texts: list[str]) -> Iterator[np.ndarray]:
        """The ids of each text, in order."""
        for first, last in runs_of_texts(texts, RUN):
            yield from self._encode_run(texts[first:last])

    def _encode_run(self, texts: list[str]) -> list[np.ndarray]:
        joined = "".join(texts)
        sizes = np.array([len(t) for t in texts])
        text_ends = np.cumsum(sizes)
        if not joined:
            return [np.zeros(0, dtype=np.uint32) for _ in texts]
        codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
        starts = token_starts(codes, self.classes[codes], (text_ends - sizes)[sizes > 0])
        ends = np.append(starts[1:], len(codes))
        keys = stretch_hashes(codes, starts, ends)
        slots = self.table.find(keys)
        missed = np.flatnonzero(slots < 0)
        distinct, example, which = np.unique(keys[missed], return_index=True, return_inverse=True)
        example = missed[example]
        offsets, lengths = self._merged(distinct, joined, starts[example], ends[example])
        count, source = np.ones(len(starts), dtype=np.int64), slots
        count[missed], source[missed] = lengths[which], offsets[which]
        begin = np.cumsum(count) - count
        ids = self.pool[np.repeat(source - begin, count) + np.arange(begin[-1] + count[-1])]
        tokens_before = np.append(begin, len(ids))[np.searchsorted(starts, text_ends)]
        return np.split(ids, tokens_before[:-1])

    def _forget(self) -> None:
        """Every pre-token takes its ids from ``pool``: the single ids of the table, then the merged ones.

        ``known``: fingerprints of merged pre-tokens, ascending; ``offsets``, ``lengths``: where their ids are.
        """
        self.pool = self.ids
        self.known = np.zeros(0, dtype=np.uint64)
        self.offsets = self.lengths = np.zeros(0, dtype=np.int64)

    def _merged(self, keys: np.ndarray, joined: str, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where in ``pool`` the ids of the pre-tokens ``joined[start:end]`` are, by their ascending fingerprints, and how many."""
        if len(self.known) > REMEMBERED or len(self.pool) > len(self.ids) + REMEMBERED_IDS:
            self._forget()
        at = np.searchsorted(self.known, keys)
        new = np.flatnonzero(self.known[at.clip(max=len(self.known) - 1)] != keys) if len(self.known) else np.arange(len(keys))
        if len(new):
            parts = [array("I", self.merge(joined[s:e])) for s, e in zip(starts[new].tolist(), ends[new].tolist())]
            lengths = np.array([len(p) for p in parts], dtype=np.int64)
            at = at[new]
            self.offsets = np.insert(self.offsets, at, len(self.pool) + np.cumsum(lengths) - lengths)
            self.lengths = np.insert(self.lengths, at, lengths)
            self.known = np.insert(self.known, at, keys[new])
            self.pool = np.concatenate((self.pool, np.frombuffer(b"".join(parts), dtype=np.uint32)))
        at = np.searchsorted(self.known, keys)
        return self.offsets[at], self.lengths[at]


class Decoder:
    """Turns ids back into bytes."""

    def __init__(self, ranks: dict[bytes, int]):
        self.tokens = np.empty(max(ranks.values()) + 1, dtype=object)
        for token, rank in ranks.items():
            self.tokens[rank] = token

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(self.tokens[ids].tolist())


def encode_texts(docs: DataFrame, ranks_path: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """Add the column ``ids`` (binary, little-endian unsigned 32-bit) to ``docs``; a null text counts as empty.

    The rank file is read once where the session runs and sent along: it has a fixed size.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))

    @F.pandas_udf("binary")
    def encoded(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = Encoder(ranks.value)
        for texts in batches:
            yield pd.Series([x.tobytes() for x in encoder.encode(texts.tolist())], dtype=object)

    return docs.withColumn(ids, encoded(F.coalesce(F.col(text), F.lit(""))))


def decode_ids(encoded: DataFrame, ranks_path: str, ids: str = "ids", data: str = "decoded") -> DataFrame:
    """Add the column ``data`` (binary) with the bytes that the ids stand for."""
    ranks = encoded.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))

    @F.pandas_udf("binary")
    def decoded(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        decoder = Decoder(ranks.value)
        for rows in batches:
            yield pd.Series([decoder.decode(np.frombuffer(x, dtype=np.uint32)) for x in rows], dtype=object)

    return encoded.withColumn(data, decoded(F.col(ids)))
