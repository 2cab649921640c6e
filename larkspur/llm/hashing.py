"""Vectorised 64-bit fingerprints of words and other stretches of text, for use inside Spark tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

BASE = np.uint64(0x9E3779B97F4A7C15)
#: The odd factor that undoes a multiplication with BASE modulo 2^64.
BASE_INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))
_powers: dict[int, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that any of their bits can be used."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(factor: np.uint64, n: int) -> np.ndarray:
    """factor^0 ... factor^(n-1) modulo 2^64, kept between calls."""
    have = _powers.get(int(factor))
    if have is None or len(have) < n:
        have = np.full(max(n, 1 << 20), factor, dtype=np.uint64)
        have[0] = 1
        _powers[int(factor)] = have = np.multiply.accumulate(have)
    return have[:n]


def running_sums(codes: np.ndarray) -> np.ndarray:
    """The sums before each place of ``codes`` and at the end, from which any stretch can be hashed."""
    sums = np.zeros(len(codes) + 1, dtype=np.uint64)
    np.cumsum((codes.astype(np.uint64) + np.uint64(1)) * powers(BASE, len(codes)), out=sums[1:])
    return sums


def stretch_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray, sums: np.ndarray | None = None) -> np.ndarray:
    """One fingerprint for each stretch ``codes[start:end]``, equal for equal content wherever it lies.

    ``sums``: the running sums of ``codes``, where they are known already.
    """
    sums = running_sums(codes) if sums is None else sums
    return mix((sums[ends] - sums[starts]) * powers(BASE_INVERSE, len(codes) + 1)[starts]
               + (ends - starts).astype(np.uint64))


def runs_of_texts(texts: Iterable[str], most: int = 1 << 20) -> Iterator[tuple[int, int]]:
    """Cut a batch into runs [first, last) of at most ``most`` characters; a longer text is a run of its own."""
    first = size = 0
    last = -1
    for last, text in enumerate(texts):
        if size and size + len(text) > most:
            yield first, last
            first, size = last, 0
        size += len(text)
    if last >= first:
        yield first, last + 1


class Words:
    """The words (stretches without blanks, tabs and line ends) of some texts, as arrays.

    ``hashes``: a fingerprint for each word.  ``first``: where each text's words begin, with
    the total at the end.  ``starts``, ``ends``: byte offsets into ``data``, the texts in UTF-8.
    """

    def __init__(self, texts: list[str], lower: bool = False):
        self.data = ("\n".join(texts) + "\n").encode("utf-8", "surrogatepass")
        codes = np.frombuffer(self.data, dtype=np.uint8)
        if lower:
            codes = codes + np.where((codes >= 65) & (codes <= 90), np.uint8(32), np.uint8(0))
        blank = (codes == 32) | ((codes >= 9) & (codes <= 13))
        edges = np.flatnonzero(np.diff(blank, prepend=True))
        self.starts, self.ends = edges[0::2], edges[1::2]
        self.hashes = stretch_hashes(codes, self.starts, self.ends)
        sizes = [len(t) if t.isascii() else len(t.encode("utf-8", "surrogatepass")) for t in texts]
        text_starts = np.concatenate(([0], np.cumsum(np.array(sizes, dtype=np.int64) + 1)))
        self.first = np.searchsorted(self.starts, text_starts)


def window_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """A fingerprint for each run of ``length`` consecutive words; none if there are fewer words."""
    n = len(words) - length + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    total = np.zeros(n, dtype=np.uint64)
    for i in range(length):
        total = (total + words[i:i + n]) * BASE
    return mix(total)
