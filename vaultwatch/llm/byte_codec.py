"""Byte-level BPE encoding and decoding with an index of pair occurrences.

The words that a partition has not met before are laid end to end as bytes.  An index maps each
pair of neighbours that may merge to all places where it stands.  Pairs are applied in the order
of their ranks, each at all of its places at once; the pairs that a merge makes with its new
neighbours join the lists of their own ranks.  A merge can only make pairs of later ranks, so
one walk over the ranks is enough, however long a word is.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from vaultwatch.llm.token_tables import TokenBytes, WordTable, id_lists, per_text
from vaultwatch.llm.words import chunks

#: Where the tokenizer cuts a text into words.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: A space within white space: only there does a cut before each space change the words.
INNER_SPACE = regex.compile(r"\s \s")
SPACED = regex.compile(r"\s*\S+|\s+")
#: Marks of stretches that don't follow a space, and of special tokens; no text holds them.
BARE, SPECIAL = "\ud800", "\ud801"
#: Bytes of text that are encoded together.
BLOCK = 8 << 20


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in the vocabulary: itself if printable, else one from 256 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class ByteCodec:
    """Ids of texts by a byte-level BPE vocabulary.  With ``special``, special tokens in a text get their ids."""

    def __init__(self, path: str, special: bool = True) -> None:
        with open(path, encoding="utf-8") as file:
            settings = json.load(file)
        model, cutter = settings["model"], settings["pre_tokenizer"]
        if (model["type"] != "BPE" or settings["normalizer"] or cutter["type"] != "ByteLevel" or cutter["add_prefix_space"]
                or not cutter["use_regex"] or model.get("ignore_merges") or model.get("end_of_word_suffix")
                or any(t["single_word"] or t["lstrip"] or t["rstrip"] for t in settings["added_tokens"])):
            raise ValueError("only byte-level BPE without normalisation or added spaces is supported")
        vocabulary, letters = model["vocab"], byte_letters()
        self.special = {t["content"]: t["id"] for t in settings["added_tokens"]} if special else {}
        self.specials = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.gap = max([*vocabulary.values(), *(t["id"] for t in settings["added_tokens"])]) + 1  # stands between words
        tokens = [b""] * self.gap
        for token, i in vocabulary.items():
            tokens[i] = bytes(letters[c] for c in token) if all(c in letters for c in token) else token.encode()
        for token in settings["added_tokens"]:
            tokens[token["id"]] = token["content"].encode()
        self.tokens = TokenBytes(tokens)
        self.of_byte = np.zeros(256, np.int64)
        for letter, byte in letters.items():
            self.of_byte[byte] = vocabulary[letter]
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self.merges = np.array([[vocabulary[a], vocabulary[b], vocabulary[a + b]] for a, b in merges], np.int64).reshape(-1, 3)
        made = np.full(self.gap, -1)
        np.maximum.at(made, self.merges[:, 2], np.arange(len(merges)))
        if (made[self.merges[:, :2]] >= np.arange(len(merges))[:, None]).any():
            raise ValueError("a pair ranks before the merges that make its parts")
        keys = self.merges[:, 0] * (self.gap + 1) + self.merges[:, 1]
        self.by_key = np.argsort(keys)
        self.keys = np.r_[keys[self.by_key], -1]
        self.known = WordTable(self.encode_words)
        self.stretches = WordTable(self.encode_stretches)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which pairs may merge, and the ranks of those."""
        key = left * (self.gap + 1) + right
        at = np.searchsorted(self.keys[:-1], key)
        held = np.flatnonzero(self.keys[at] == key)
        return held, self.by_key[at[held]]

    def merge(self, symbols: np.ndarray) -> np.ndarray:
        """Apply all merges; gaps stand before, between and after the words, and what is merged away is -1."""
        right, left = np.arange(1, len(symbols) + 1), np.arange(-1, len(symbols) - 1)
        index: dict[int, list[np.ndarray]] = {}

        def add(at: np.ndarray) -> None:
            held, ranks = self.ranks(symbols[at], symbols[right[at]])
            if not len(held):
                return
            order = np.argsort(ranks, kind="stable")
            at, ranks = at[held[order]], ranks[order]
            first = [0, *(np.flatnonzero(ranks[1:] != ranks[:-1]) + 1).tolist()]
            for rank, a, b in zip(ranks[first].tolist(), first, [*first[1:], len(at)], strict=True):
                index.setdefault(rank, []).append(at[a:b])

        add(np.arange(len(symbols) - 1))
        for rank, (a, b, whole) in enumerate(self.merges.tolist()):
            if rank not in index:
                continue
            held = index.pop(rank)
            at = held[0] if len(held) == 1 else np.concatenate(held)
            at = at[(symbols[at] == a) & (symbols[right[at]] == b)]
            if a == b and len(at) > 1:  # of a run of equal neighbours every other pair merges, from the left
                at = np.sort(at)
                new = np.r_[True, right[at[:-1]] != at[1:]]
                place = np.arange(len(at))
                at = at[(place - place[new][np.cumsum(new) - 1]) % 2 == 0]
            if not len(at):
                continue
            gone = right[at]
            after = right[gone]
            symbols[at], symbols[gone] = whole, -1
            right[at], left[after] = after, at
            # Where two merged pairs are neighbours, the pair they form is listed once, by the second one.
            add(np.concatenate([left[at], at[symbols[after] != whole]]))
        return symbols

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of single words, and how many each has."""
        data = [w.encode() for w in words]
        sizes = np.fromiter(map(len, data), np.int64, len(data))
        starts = np.cumsum(sizes + 1) - sizes
        symbols = np.full(int(sizes.sum()) + len(data) + 1, self.gap)
        inside = np.ones(len(symbols), bool)
        inside[np.r_[0, starts + sizes]] = False
        symbols[inside] = self.of_byte[np.frombuffer(b"".join(data), np.uint8)]
        symbols = self.merge(symbols)
        kept = inside & (symbols >= 0)
        return symbols[kept], np.add.reduceat(kept, starts, dtype=np.int64) if len(data) else sizes

    def encode_stretches(self, stretches: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of stretches of text from one space to the next, and how many each has."""
        words = [[s] if s[:1] == SPECIAL else WORDS.findall(s[1:] if s[:1] == BARE else " " + s) for s in stretches]
        ids, sizes = self.known([w for part in words for w in part if w[:1] != SPECIAL])
        if any(s[:1] == SPECIAL for s in stretches):
            plain = np.array([w[:1] != SPECIAL for part in words for w in part])
            all_sizes = np.ones(len(plain), np.int64)
            all_sizes[plain] = sizes
            own = np.repeat(~plain, all_sizes)
            every = np.empty(len(own), np.int64)
            every[~own], every[own] = ids, [self.special[s[1:]] for s in stretches if s[:1] == SPECIAL]
            ids, sizes = every, all_sizes
        return ids, per_text(sizes, np.fromiter(map(len, words), np.int64, len(words)))

    def cut(self, text: str) -> list[str]:
        """Stretches of a text: what follows a space, or marked as bare."""
        if not text:
            return []
        if self.specials and self.specials.search(text):
            parts = self.specials.split(text)
            return [s for i, part in enumerate(parts) for s in ([SPECIAL + part] if i % 2 else self.cut(part))]
        if INNER_SPACE.search(text):
            return [s[1:] if s[0] == " " else BARE + s for s in SPACED.findall(text)]
        first, *rest = text.split(" ")
        return [BARE + first, *rest] if first else rest

    def __call__(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of texts, end to end, and how many each has."""
        cuts = [self.cut(t) for t in texts]
        ids, sizes = self.stretches([s for c in cuts for s in c])
        return ids, per_text(sizes, np.fromiter(map(len, cuts), np.int64, len(cuts)))


@cache
def load(path: str, special: bool = True) -> ByteCodec:
    """One codec per worker, which keeps the words it has seen from task to task, within a bound."""
    return ByteCodec(path, special)


def encode(docs: DataFrame, tokenizer: str, decoded: bool = False) -> DataFrame:
    """``doc_id, ids``: the ids of each whole text, special tokens in it included; a null text is empty.

    With ``decoded``, ``text`` is what the ids decode to, and ``packed`` the ids as little-endian
    unsigned 32-bit integers, in the same pass.  Repeated rows are encoded each for itself, and
    empty input gives an empty result.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = load(tokenizer)
        for batch, texts in chunks(batches, size=BLOCK):
            ids, counts = codec([(t or b"").decode() for t in texts])
            columns = {"doc_id": batch.column("doc_id"), "ids": id_lists(ids, counts)}
            if decoded:
                columns["text"] = codec.tokens.texts(ids, counts)
                ends = pa.array(np.r_[0, 4 * np.cumsum(counts)].astype(np.int32)).buffers()[1]
                columns["packed"] = pa.Array.from_buffers(pa.binary(), len(counts), [None, ends, pa.py_buffer(ids.astype("<u4"))])
            yield pa.RecordBatch.from_pydict(columns)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, ids array<int>" + ", text string, packed binary" * decoded)


def decode(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """``doc_id, text``: what the ``ids`` stand for, special tokens included; null ids give an empty text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = load(tokenizer)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                ids = part.column("ids")
                counts = ids.value_lengths().fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
                texts = codec.tokens.texts(ids.flatten().to_numpy(zero_copy_only=False).astype(np.int64), counts)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), texts], names=["doc_id", "text"])

    kind = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "ids").mapInArrow(run, f"doc_id {kind}, text string")
