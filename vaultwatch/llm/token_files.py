"""Token ids of a corpus in binary shards with Elias-Fano document boundaries.

A shard holds the ids of consecutive documents, concatenated, and where each document ends.
The ends are a rising sequence, so each is split in two: the low bits are stored as they are,
the high bits as the gaps between set bits of one bit string.  That takes about two bits and
the low bits per document, and the end of any document is found by selecting its set bit.

Layout, little endian: magic ``EFT1``; id width in bytes (u32); documents, ids, low bits per
end (u64 each); low bits; high bits; ids.  Bit strings fill whole bytes, lowest bit first.
"""

from __future__ import annotations

import itertools
import json
import os
import re
import struct
import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vaultwatch.llm.storage import settle
from vaultwatch.llm.token_tables import WordTable, id_lists, per_text
from vaultwatch.llm.words import chunks

MAGIC, HEADER = b"EFT1", struct.Struct("<4sIQQQ")
#: Ids after which a shard ends with the document at hand.
SHARD_IDS = 1 << 18
SELECT_STEP = 256


def pack_ends(ends: np.ndarray, total: int) -> tuple[int, bytes, bytes]:
    """Elias-Fano code of rising ends up to ``total``: low bits per end, low part, high part."""
    n = len(ends)
    width = max(0, (total // n).bit_length() - 1) if n else 0
    low = ((ends[:, None] >> np.arange(width)) & 1).astype(np.uint8)
    high = np.zeros(n + (total >> width) + 1, np.uint8)
    high[(ends >> width) + np.arange(n)] = 1
    return width, np.packbits(low, bitorder="little").tobytes(), np.packbits(high, bitorder="little").tobytes()


def write_shard(ids: np.ndarray, sizes: np.ndarray) -> bytes:
    """A shard of documents with the given numbers of ids."""
    wide = int(ids.max(initial=0)) > 0xFFFF
    width, low, high = pack_ends(np.cumsum(sizes, dtype=np.int64), len(ids))
    head = HEADER.pack(MAGIC, 4 if wide else 2, len(sizes), len(ids), width)
    return b"".join([head, low, high, ids.astype("<u4" if wide else "<u2").tobytes()])


class Shard:
    """Documents of a shard by their number, read in place."""

    def __init__(self, data: bytes) -> None:
        magic, id_bytes, self.n, total, self.width = HEADER.unpack_from(data)
        if magic != MAGIC:
            raise ValueError("not a token shard")
        at = HEADER.size
        n_low, n_high = -(-self.n * self.width // 8), -(-(self.n + (total >> self.width) + 1) // 8)
        self.low = np.frombuffer(data, np.uint8, n_low, at)
        self.high = np.frombuffer(data, np.uint8, n_high, at + n_low)
        self.ids = np.frombuffer(data, f"<u{id_bytes}", total, at + n_low + n_high)
        # Set bits before every block of bytes: selecting looks into one block.
        ones = np.add.reduceat(np.bitwise_count(self.high), np.arange(0, n_high, SELECT_STEP), dtype=np.int64)
        self.before = np.cumsum(ones) - ones

    def end(self, i: int) -> int:
        """Where document ``i`` ends, counted in ids; -1 gives 0."""
        if i < 0:
            return 0
        block = int(np.searchsorted(self.before, i, side="right")) - 1
        bits = np.unpackbits(self.high[block * SELECT_STEP:(block + 1) * SELECT_STEP], bitorder="little")
        place = block * SELECT_STEP * 8 + int(np.flatnonzero(bits)[i - self.before[block]])
        first = i * self.width
        held = int.from_bytes(self.low[first // 8:(first + self.width + 7) // 8].tobytes(), "little")
        return (place - i) << self.width | (held >> first % 8) & ((1 << self.width) - 1)

    def ends(self) -> np.ndarray:
        """The ends of all documents."""
        place = np.flatnonzero(np.unpackbits(self.high, bitorder="little"))[:self.n]
        low = np.unpackbits(self.low, bitorder="little")[:self.n * self.width].reshape(self.n, self.width)
        return ((place - np.arange(self.n)) << self.width) + low @ (1 << np.arange(self.width, dtype=np.int64))

    def document(self, i: int) -> np.ndarray:
        return self.ids[self.end(i - 1):self.end(i)]


class WordEncoder:
    """Token ids of texts, for tokenizers that drop white space, so that each word stands alone.

    Where the tokenizer lowers letters and marks the ends of words, ASCII letters are lowered and
    the marks after a word cut off beforehand: far fewer distinct words are then left to encode.
    """

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer, normalizers, pre_tokenizers

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.whole = Tokenizer.from_file(path)
        alone, spaced = (self.whole.encode(t, add_special_tokens=False).ids for t in ("a", " \n a \t\r\n  a "))
        if spaced != alone * 2:
            raise ValueError("only tokenizers that drop white space are supported")
        self.known = WordTable(self.encode_words)
        settings = json.loads(self.whole.to_str())
        self.special = [t["content"].lower().encode() for t in settings["added_tokens"]]
        suffix = settings["model"].get("end_of_word_suffix")
        self.lowers = bool(suffix) and "Lowercase" in json.dumps(settings["normalizer"])
        if self.lowers:
            self.plain = Tokenizer.from_file(path)
            self.plain.normalizer = normalizers.Sequence([])
            self.plain.pre_tokenizer = pre_tokenizers.Sequence(
                [pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
            vocabulary = self.whole.get_vocab()
            self.ends = np.zeros(max(vocabulary.values()) + 1, bool)
            self.ends[[i for token, i in vocabulary.items() if token.endswith(suffix)]] = True

    def split(self, text: bytes) -> list[bytes]:
        if self.lowers:
            low = text.lower()
            if not any(token in low for token in self.special):
                return MARKS.sub(rb"\1 \2", low).split()
        return text.split()

    def encode_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of words and how many each has; words of small letters go many to a call, as their last tokens show their ends."""
        plain = np.array([self.lowers and PLAIN.fullmatch(w.decode()) is not None for w in words], bool)
        known = list(itertools.compress(words, plain.tolist()))
        ids = [np.zeros(0, np.int64)]
        ids += [self.plain.encode(b" ".join(known[at:at + 1000]).decode(), add_special_tokens=False).ids for at in range(0, len(known), 1000)]
        ids = np.concatenate(ids).astype(np.int64)
        sizes = np.zeros(len(words), np.int64)
        if len(ids):
            sizes[plain] = np.diff(np.flatnonzero(self.ends[ids]) + 1, prepend=0)
        rest = self.whole.encode_batch_fast([w.decode() for w in itertools.compress(words, (~plain).tolist())], add_special_tokens=False)
        sizes[~plain] = [len(found.ids) for found in rest]
        own = np.repeat(plain, sizes)
        out = np.empty(len(own), np.int64)
        out[own], out[~own] = ids, list(itertools.chain.from_iterable(found.ids for found in rest))
        return out, sizes

    def __call__(self, texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of texts, end to end, and how many each has."""
        words = [self.split(t or b"") for t in texts]
        ids, sizes = self.known(list(itertools.chain.from_iterable(words)))
        return ids, per_text(sizes, np.fromiter(map(len, words), np.int64, len(words)))


#: Small letters that are composed as they are; ASCII marks between a word and white space.
PLAIN = re.compile("[a-zß-öø-ÿ]+")
MARKS = re.compile(rb"([a-z])([!-&(-/:-@[-`{-~]+)(?![^ \t-\r])")


@cache
def encoder(path: str) -> WordEncoder:
    """One encoder per worker, which keeps the words it has seen from task to task, within a bound."""
    return WordEncoder(path)


def write(docs: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Write the token ids of the documents, in order of ``doc_id``, as a table of shards.

    A row of the table is a shard: ``part, shard`` (their order), ``doc_ids``, ``n_ids`` and
    ``data``.  Each document ends with ``end_id``; a null text has only that.  Rows without
    ``doc_id`` come first, repeated rows are documents of their own.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encode = encoder(tokenizer)
        part, shard = TaskContext.get().partitionId(), 0
        doc_ids, ids, sizes, held = [], [], [], 0

        def done() -> pa.RecordBatch:
            data = write_shard(np.concatenate(ids), np.concatenate(sizes))
            return pa.RecordBatch.from_arrays(
                [pa.array([part], pa.int32()), pa.array([shard], pa.int32()), pa.array([list(itertools.chain(*doc_ids))], pa.list_(pa.int64())),
                 pa.array([held], pa.int64()), pa.array([data], pa.binary())], names=["part", "shard", "doc_ids", "n_ids", "data"])

        for batch, texts in chunks(batches):
            found, counts = encode(texts)
            doc_ids.append(batch.column("doc_id").to_pylist())
            ids.append(np.insert(found, np.cumsum(counts), end_id).astype(np.uint32))
            sizes.append(counts + 1)
            held += len(ids[-1])
            if held >= SHARD_IDS:
                yield done()
                shard += 1
                doc_ids, ids, sizes, held = [], [], [], 0
        if doc_ids:
            yield done()

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(run, "part int, shard int, doc_ids array<bigint>, n_ids bigint, data binary").write.option(
        "compression", "zstd").parquet(path)


def read(spark: SparkSession, path: str) -> DataFrame:
    """The documents of written shards: ``doc_id``, ``start`` (ids of all documents before it), ``ids`` and ``crc32``.

    The checksum is that of the document's ids as little-endian unsigned 32-bit integers.
    """
    shards = spark.read.parquet(path)
    # Shards are summed up within their part, then parts, of which there is one per task that wrote.
    parts = shards.groupBy("part").agg(F.sum("n_ids").alias("held"))
    before_part = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("held").over(before_part), F.lit(0)).alias("before"))
    before = Window.partitionBy("part").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    starts = shards.select("part", "shard", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("inside")).join(parts, "part")
    starts = settle(starts.select("part", "shard", (F.col("before") + F.col("inside")).alias("first")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                shard = Shard(batch.column("data")[i].as_buffer())
                doc_ids, first = batch.column("doc_ids")[i].values, batch.column("first")[i].as_py()
                ends = shard.ends()
                for at in range(0, shard.n, 1000):
                    to = min(at + 1000, shard.n)
                    bounds = np.r_[shard.end(at - 1), ends[at:to]]
                    ids = shard.ids[bounds[0]:bounds[-1]].astype("<u4")
                    cuts = 4 * (bounds - bounds[0])
                    sums = [zlib.crc32(ids.view(np.uint8)[a:b]) for a, b in zip(cuts.tolist(), cuts[1:].tolist(), strict=False)]
                    yield pa.RecordBatch.from_arrays(
                        [doc_ids.slice(at, to - at), pa.array(bounds[:-1] + first), id_lists(ids, np.diff(bounds)), pa.array(sums, pa.int64())],
                        names=["doc_id", "start", "ids", "crc32"])

    return shards.join(starts, ["part", "shard"]).select("doc_ids", "data", "first").mapInArrow(
        run, "doc_id bigint, start bigint, ids array<int>, crc32 bigint")
