"""Words of many texts at once, as numpy arrays of positions and 64-bit hashes.

Texts are laid end to end, each followed by a newline, and handled in blocks, so the
working memory follows the block size (or the longest word) and not the input.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
#: Bytes of text handled at once.
BLOCK = 1 << 20
CHUNK = 4 << 20


class Powers:
    """Powers of an odd 64-bit base and of its inverse, grown on demand."""

    def __init__(self, base: int) -> None:
        self.base, self.inverse = base, pow(base, -1, 1 << 64)
        self.up = self.down = np.ones(1, np.uint64)

    def __call__(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, 2 * len(self.up), BLOCK + 1)
            self.up, self.down = (
                np.multiply.accumulate(np.r_[np.uint64(1), np.full(size - 1, b, np.uint64)])
                for b in (self.base, self.inverse)
            )
        return self.up[:n], self.down[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits (a bijection)."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


class Hasher:
    """Hashes of words and of runs of words; different seeds are independent."""

    def __init__(self, seed: int) -> None:
        rng = np.random.Generator(np.random.PCG64(seed))
        bases = rng.integers(1 << 60, 1 << 63, 2, dtype=np.uint64)
        self.bytes = rng.integers(1, 1 << 63, 256, dtype=np.uint64)
        self.of_bytes, self.of_words = (Powers(int(b) // 8 * 8 + 5) for b in bases)

    def words(self, block: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        up, down = self.of_bytes(len(block))
        total = np.zeros(len(block) + 1, np.uint64)
        np.cumsum(self.bytes[block] * up, out=total[1:])
        return mix((total[ends] - total[starts]) * down[starts])

    def windows(self, hashes: np.ndarray, size: int) -> np.ndarray:
        """The hash of each run of ``size`` consecutive words, by the run's first word."""
        n = len(hashes) - size + 1
        if n <= 0:
            return np.zeros(0, np.uint64)
        up = self.of_words(size)[0]
        out = np.zeros(n, np.uint64)
        for j in range(size):
            out += hashes[j:j + n] * up[j]
        return mix(out)


FIRST, SECOND = Hasher(1), Hasher(2)


@dataclass
class Texts:
    """Texts laid end to end with the places of their words."""

    data: np.ndarray  # bytes, a newline after each text
    text_starts: np.ndarray  # where each text begins
    starts: np.ndarray  # words: first byte
    ends: np.ndarray  # words: byte after the last
    text: np.ndarray  # words: number of their text
    counts: np.ndarray  # texts: number of words
    hashes: tuple[np.ndarray, ...]  # words: one array per hasher

    @property
    def firsts(self) -> np.ndarray:
        """The number of each text's first word."""
        return np.cumsum(self.counts) - self.counts

    def runs(self, hasher: Hasher, size: int, which: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of runs of words that lie in one text, and the number of their first word."""
        h = hasher.windows(self.hashes[which], size)
        at = np.flatnonzero(self.text[size - 1:] == self.text[:len(h)]) if len(h) else np.zeros(0, np.int64)
        return h[at], at


def read_texts(texts: list[bytes | None], hashers: tuple[Hasher, ...] = (FIRST,), lower: bool = False) -> Texts:
    """Find and hash the words of the texts; a null text has none."""
    texts = [t or b"" for t in texts]
    data = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
    if lower:
        data = LOWER[data]
    sizes = np.fromiter(map(len, texts), np.int64, len(texts)) + 1
    text_starts = np.cumsum(sizes) - sizes
    starts, ends, hashes = [], [], [[] for _ in hashers]
    at = 0
    while at < len(data):
        to = min(at + BLOCK, len(data))
        while not SPACE[data[to - 1]]:  # a block ends with a space; the data do as well
            gap = np.flatnonzero(SPACE[data[to:to + BLOCK]])
            to = to + int(gap[0]) + 1 if len(gap) else min(to + BLOCK, len(data))
        block = data[at:to]
        edge = np.flatnonzero(np.diff(SPACE[block], prepend=True))  # word starts and ends in turn
        s, e = edge[::2], edge[1::2]
        starts.append(s + at)
        ends.append(e + at)
        for out, hasher in zip(hashes, hashers, strict=True):
            out.append(hasher.words(block, s, e))
        at = to
    starts, ends = np.concatenate(starts), np.concatenate(ends)
    counts = np.diff(np.searchsorted(starts, np.r_[text_starts, len(data)]))
    return Texts(data, text_starts, starts, ends, np.repeat(np.arange(len(texts)), counts), counts,
                 tuple(np.concatenate(h) for h in hashes))


def chunks(batches: Iterator[pa.RecordBatch], column: str = "text",
           size: int = CHUNK) -> Iterator[tuple[pa.RecordBatch, list[bytes | None]]]:
    """Cut batches into slices of about ``size`` bytes of text, at least one row each."""
    for batch in batches:
        texts = batch.column(column).cast(pa.large_binary()).to_pylist() if batch.num_rows else []
        at = 0
        while at < len(texts):
            to, held = at, 0
            while to < len(texts) and (to == at or held + len(texts[to] or b"") <= size):
                held += len(texts[to] or b"")
                to += 1
            yield batch.slice(at, to - at), texts[at:to]
            at = to
