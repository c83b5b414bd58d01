"""What the token codecs share: words worked out once, and the bytes that ids stand for."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa

#: Bytes of words and their ids that a table holds before it starts anew; a dictionary entry counts as so many.
TABLE_BYTES, ENTRY_BYTES = 64 << 20, 150

#: Values that are gathered at once.
SLAB = 1 << 20


def take(flat: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The runs of ``flat`` that begin at ``starts`` and have these ``sizes``, one after the other."""
    ends = np.cumsum(sizes)
    total = int(ends[-1]) if len(ends) else 0
    out = np.empty(total, flat.dtype)
    # In slabs, as the places take eight bytes for each value.
    cuts = np.unique(np.r_[0, np.searchsorted(ends, np.arange(SLAB, total, SLAB)), len(ends)]).tolist()
    for a, b in zip(cuts, cuts[1:], strict=False):
        n, first = sizes[a:b], int(ends[a] - sizes[a])
        out[first:int(ends[b - 1])] = flat[np.repeat(starts[a:b] - (ends[a:b] - n), n) + np.arange(first, int(ends[b - 1]))]
    return out


class Numbers(dict):
    """Numbers words in the order they are first asked for, and lists the new ones."""

    def __init__(self) -> None:
        super().__init__()
        self.new: list[str | bytes] = []

    def __missing__(self, word: str | bytes) -> int:
        self[word] = number = len(self)
        self.new.append(word)
        return number


class WordTable:
    """Ids of words; each distinct word is encoded once while the table stays within its bytes.

    ``encode`` takes a list of words and returns their ids, end to end, and how many each has.
    """

    def __init__(self, encode: Callable[[list], tuple[np.ndarray, np.ndarray]]) -> None:
        self.encode, self.limit = encode, TABLE_BYTES
        self.clear()

    def clear(self) -> None:
        self.numbers, self.held = Numbers(), 0
        self.ids, self.starts, self.sizes = np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def __call__(self, words: list) -> tuple[np.ndarray, np.ndarray]:
        """The ids of the words, end to end, and how many each word has."""
        if self.held > self.limit:
            self.clear()
        numbers = np.fromiter(map(self.numbers.__getitem__, words), np.int64, len(words))
        if self.numbers.new:
            new, self.numbers.new = self.numbers.new, []
            ids, sizes = self.encode(new)
            self.starts = np.r_[self.starts, np.cumsum(sizes) - sizes + len(self.ids)]
            self.ids, self.sizes = np.r_[self.ids, ids.astype(np.int32)], np.r_[self.sizes, sizes]
            self.held += 4 * len(ids) + sum(map(len, new)) + ENTRY_BYTES * len(new)
        return take(self.ids, self.starts[numbers], self.sizes[numbers]), self.sizes[numbers]


class TokenBytes:
    """The bytes of every id of a vocabulary, laid end to end."""

    def __init__(self, tokens: list[bytes]) -> None:
        self.sizes = np.fromiter(map(len, tokens), np.int64, len(tokens))
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.flat = np.frombuffer(b"".join(tokens), np.uint8)

    def texts(self, ids: np.ndarray, counts: np.ndarray, lead: bytes = b"") -> pa.Array:
        """The texts of runs of ids with these counts, without ``lead`` in front; bytes that are no text are replaced."""
        data = take(self.flat, self.starts[ids], self.sizes[ids])
        ends = np.r_[0, np.cumsum(self.sizes[ids])][np.r_[0, np.cumsum(counts)]]
        whole = data.tobytes()
        parts = [whole[a:b].removeprefix(lead) for a, b in zip(ends.tolist(), ends[1:].tolist(), strict=False)]
        return pa.array([p.decode("utf-8", "replace") for p in parts], pa.string())


def id_lists(ids: np.ndarray, counts: np.ndarray) -> pa.Array:
    """Runs of ids with these counts as an array of lists."""
    return pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(counts)].astype(np.int32)), pa.array(ids.astype(np.int32)))


def per_text(sizes: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Sums of the sizes of words over texts that have these numbers of words."""
    total = np.r_[0, np.cumsum(sizes)]
    ends = np.r_[0, np.cumsum(words)]
    return total[ends[1:]] - total[ends[:-1]]
