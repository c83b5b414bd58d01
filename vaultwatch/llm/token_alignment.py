"""How the tokens of two tokenizers line up in each text.

Both tokenize the same bytes, so their tokens are two rows of rising ends.  One state vector holds
a pair of pointers for every document of a batch, and each step advances all of them: the token
that ends first moves on, and where both end together there is a cut and a link.  Finished
documents leave the vector.  Long documents are dealt out to several places in it, as the ends
between two bytes do not depend on those before.

Of two tokens that end together, one ends with the other.  So the vocabularies alone tell which
pairs of ids can ever be linked, some hundred thousand, whatever the size of the corpus.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultwatch.llm import byte_codec, piece_codec
from vaultwatch.llm.token_tables import TokenBytes, take
from vaultwatch.llm.words import chunks

#: Bytes of a document that one place of the state vector works through.
LANE = 2048
#: Bytes of text that are aligned together, and of each table of known words: two tokenizers share a worker's memory.
BLOCK, TABLE_BYTES = 3 << 20, 32 << 20


def merge(a: np.ndarray, b: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The tokens of either side that end together, given all ends and where the documents start."""
    if not len(a):
        return a, b
    lanes = np.unique(np.r_[starts, np.arange(0, a[-1], LANE)])
    at_a, at_b = np.searchsorted(a, lanes, side="right"), np.searchsorted(b, lanes, side="right")
    stop = np.r_[at_a[1:], len(a)]
    link = np.full(len(a), -1)
    while len(at_a):
        end_a, end_b = a[at_a], b[at_b]
        both = end_a == end_b
        link[at_a[both]] = at_b[both]
        at_a, at_b = at_a + (end_a <= end_b), at_b + (end_b <= end_a)
        going = (at_a < stop) & (at_b < len(b))
        if not going.all():
            at_a, at_b, stop = at_a[going], at_b[going], stop[going]
    cuts = np.flatnonzero(link >= 0)
    return cuts, link[cuts]


class Aligner:
    """Two tokenizers with the pairs of their ids that can be linked."""

    def __init__(self, tokenizer: str, model: str) -> None:
        self.a, self.b = byte_codec.ByteCodec(tokenizer, special=False), piece_codec.PieceModel(model)
        for table in (self.a.known, self.a.stretches, self.b.words, self.b.stretches):
            table.limit = TABLE_BYTES
        left, right = ([t.flat[s:s + n].tobytes() for s, n in zip(t.starts.tolist(), t.sizes.tolist(), strict=True)]
                       for t in (self.a.tokens, self.b.tokens))
        self.n_right = len(right)
        self.pairs = np.unique(np.r_[np.fromiter((i * self.n_right + j for i, j in endings(left, right)), np.int64),
                                     np.fromiter((i * self.n_right + j for j, i in endings(right, left)), np.int64)])
        # Ids as text, each with every mark that may follow it.
        self.written = TokenBytes([b"%d%b" % (i, mark) for i in range(max(len(left), len(right))) for mark in (b",", b"|", b";", b"")])

    def __call__(self, texts: list[bytes]) -> dict[str, pa.Array]:
        """For each text: tokens of either side, groups, the groups as text, and links as numbers of pairs."""
        plain = [t.decode() for t in texts]
        b, n_b = self.b.encode(plain, end=False)
        want = b"".join(b" " + t for t in texts if t)
        sizes = np.array([len(t) + 1 if t else 0 for t in texts], np.int64)
        # The pieces' bytes are those of the text, but where a text holds the mark for spaces itself.
        same = sizes > 0
        for i, t in enumerate(plain):
            if piece_codec.SPACE in t:
                same[i] = False
        b = b[np.repeat(same, n_b)]
        data = take(self.b.tokens.flat, self.b.tokens.starts[b], self.b.tokens.sizes[b])
        if not np.array_equal(data, np.frombuffer(want, np.uint8)[np.repeat(same, sizes)]):
            raise ValueError("the pieces of a text do not add up to it")
        a, n_a = self.a([" " + t if s else "" for t, s in zip(plain, same.tolist(), strict=True)])
        n_b, sizes = n_b * same, sizes * same
        starts = (np.cumsum(sizes) - sizes)[same]
        cut_a, cut_b = merge(np.cumsum(self.a.tokens.sizes[a]), np.cumsum(self.b.tokens.sizes[b]), starts)
        links = np.searchsorted(self.pairs, a[cut_a] * self.n_right + b[cut_b]).astype("<i4")
        until_a, until_b = np.cumsum(n_a), np.cumsum(n_b)
        ends = np.searchsorted(cut_a, until_a)
        # A group's tokens of the first side stand before those of the second, each with the mark that follows it.
        mark_a, mark_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
        mark_a[cut_a], mark_b[cut_b] = 1, 2
        mark_b[until_b[same] - 1] = 3
        width_a, width_b = np.diff(cut_a, prepend=-1), np.diff(cut_b, prepend=-1)
        first = np.repeat(np.tile([True, False], len(cut_a)), np.column_stack([width_a, width_b]).ravel())
        order = np.empty(len(first), np.int64)
        order[first], order[~first] = 4 * a + mark_a, 4 * b + mark_b
        written = take(self.written.flat, self.written.starts[order], self.written.sizes[order])
        places = np.r_[0, np.cumsum(self.written.sizes[order])][np.r_[0, until_a + until_b]]
        return {"n_a": pa.array(n_a), "n_b": pa.array(n_b), "n_groups": pa.array(np.diff(ends, prepend=0)),
                "groups": binary(written, places).cast(pa.string()), "links": binary(links, 4 * np.r_[0, ends])}


def binary(data: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Byte strings that lie end to end in ``data``."""
    return pa.Array.from_buffers(pa.binary(), len(ends) - 1, [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(data))])


def endings(longer: list[bytes], shorter: list[bytes]) -> Iterator[tuple[int, int]]:
    """Pairs of tokens of which the first ends with the second, or equals it."""
    ids = defaultdict(list)
    for i, token in enumerate(shorter):
        if token:
            ids[token].append(i)
    for i, token in enumerate(longer):
        for start in range(len(token)):
            for j in ids.get(token[start:], ()):
                yield i, j


@cache
def load(tokenizer: str, model: str) -> Aligner:
    """One aligner per worker, which keeps the words it has seen, within a bound."""
    return Aligner(tokenizer, model)


def align(docs: DataFrame, tokenizer: str, model: str) -> DataFrame:
    """How a byte-level tokenizer and a piece model line up in each whole text with a space before it.

    Returns a row per input row: ``doc_id``, numbers of tokens ``n_a, n_b``, ``n_groups`` (stretches
    between places where both end a token), ``groups`` (``a1,a2|b1;a3|b2,b3``) and ``links``, the
    linked pairs as numbers for :func:`rate`.  Null and empty texts, and those whose pieces do not
    give the text back, have no tokens.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = load(tokenizer, model)
        for batch, texts in chunks(batches, size=BLOCK):
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id")} | aligner([t or b"" for t in texts]))

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, n_a bigint, n_b bigint, n_groups bigint, groups string, links binary")


def rate(aligned: DataFrame, tokenizer: str, model: str) -> DataFrame:
    """``aligned``, a stored table, with how common its links are in all of it.

    A pair's count is the number of links that hold it.  ``n_best`` counts a document's links whose
    pair is the most common one of its second id, ties included; ``count_sum`` adds up their counts.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(load(tokenizer, model).pairs), np.int64)
        for batch in batches:
            for links in batch.column("links"):
                np.add.at(total, np.frombuffer(links.as_buffer(), "<i4"), 1)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"pair": held, "n": total[held]})

    # One row per pair of ids that can be linked: bounded by the vocabularies.
    found = aligned.select("links").mapInArrow(count, "pair bigint, n bigint").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    pairs = load(tokenizer, model).pairs
    counts = np.zeros(len(pairs), np.int64)
    counts[found.column("pair").to_numpy()] = found.column("n").to_numpy()
    right = pairs % load(tokenizer, model).n_right
    highest = np.zeros(int(right.max(initial=0)) + 1, np.int64)
    np.maximum.at(highest, right, counts)
    known = aligned.sparkSession.sparkContext.broadcast((counts, counts == highest[right]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, best = known.value
        for batch in batches:
            links = [np.frombuffer(x.as_buffer(), "<i4") for x in batch.column("links")]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([int(best[x].sum()) for x in links], pa.int64()), pa.array([int(counts[x].sum()) for x in links], pa.int64())],
                names=[*batch.schema.names, "n_best", "count_sum"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in aligned.schema)
    return aligned.mapInArrow(run, f"{schema}, n_best bigint, count_sum bigint")
