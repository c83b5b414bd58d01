"""SentencePiece BPE encoding and decoding, exact, by backtracking over longest matches.

A merge-type tokenizer joins the best pair of neighbours until none is left.  Its result is
the one sequence of pieces in which every two neighbours are compatible: merging their joined
text anew gives the two again.  So the longest matches of an Aho-Corasick automaton are tried
first, for all new words of a block in one pass.  A word whose neighbours are all compatible is
done.  Any other is walked from left to right with the longest piece that fits the one before
it; where nothing fits, the place is marked as failed in a bit field and the walk goes back one
piece.  Two letters that follow each other in no piece are a sure cut, so texts fall into short
words, and each distinct word is encoded once.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache, cached_property
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from vaultwatch.llm.token_tables import TokenBytes, WordTable, id_lists, per_text
from vaultwatch.llm.words import chunks

SPACE = "▁"
#: Pairs of pieces whose compatibility a worker keeps at hand, and rows that are merged at once.
KNOWN_PAIRS, ROWS = 4_000_000, 1 << 14
NORMAL, BYTE = 1, 6
#: Words with all spaces before them but the first; a text is cut so where it has runs of spaces.
SPACED = re.compile(" ( *[^ ]*)")
#: Bytes of text that are encoded together.
BLOCK = 8 << 20


class PieceModel:
    """A BPE model with byte fallback whose pieces hold spaces only in front."""

    def __init__(self, path: str) -> None:
        from sentencepiece import sentencepiece_model_pb2 as proto

        with open(path, "rb") as file:
            model = proto.ModelProto.FromString(file.read())
        normal = model.normalizer_spec
        if (model.trainer_spec.model_type != 2 or normal.name != "identity" or normal.remove_extra_whitespaces
                or not normal.add_dummy_prefix or any(p.type == 4 for p in model.pieces)):
            raise ValueError("only BPE models without text normalisation or user-defined pieces are supported")
        self.end_id = next(i for i, p in enumerate(model.pieces) if p.piece == "</s>")
        self.ids = {p.piece: i for i, p in enumerate(model.pieces) if p.type == NORMAL}
        if any(SPACE in p.lstrip(SPACE) or "\n" in p for p in self.ids):
            raise ValueError("pieces that reach across words are not supported")
        self.bytes = [i for i, p in enumerate(model.pieces) if p.type == BYTE]
        texts = [p.piece.replace(SPACE, " ").encode() if p.type == NORMAL else b"" for p in model.pieces]
        for value, i in enumerate(self.bytes):
            texts[i] = bytes([value])
        self.tokens = TokenBytes(texts)
        #: Stands for a letter that is no piece: nothing merges with it.
        self.unknown = n = len(model.pieces)
        self.lengths = np.array([*(len(p.piece) for p in model.pieces), 1], np.int64)
        self.scores = np.array([*(p.score for p in model.pieces), -np.inf], np.float32)
        self.pairs, self.fitting = np.array([-1]), np.zeros(1, bool)  # the last one is no pair
        self.words, self.stretches = WordTable(self.encode_words), WordTable(self.encode_stretches)
        letters = np.array([[ord(a), ord(b)] for p in self.ids for a, b in zip(p, p[1:], strict=False)], np.uint32).reshape(-1, 2)
        self.joint = np.zeros(1 << 22, bool)  # places of letter pairs that stand in a piece; others may share a place
        self.joint[self.place(letters[:, 0], letters[:, 1])] = True
        # Every way to make a piece of two others, by left * (n + 1) + right.
        made = {self.ids[p[:i]] * (n + 1) + self.ids[p[i:]]: whole for p, whole in self.ids.items()
                for i in range(1, len(p)) if p[:i] in self.ids and p[i:] in self.ids}
        self.halves = np.array([*sorted(made), 1 << 62])
        self.whole = np.array([*(made[k] for k in self.halves[:-1].tolist()), n])

    @staticmethod
    def place(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return (left * np.uint32(0x9E3779B1) + right * np.uint32(0x85EBCA77)) >> np.uint32(10)

    @cached_property
    def letters(self) -> list[list[int]]:
        """The ids of the letters of each piece."""
        out: list[list[int]] = [[]] * self.unknown
        for piece, i in self.ids.items():
            out[i] = [self.ids.get(c, self.unknown) for c in piece]
        return out

    @cached_property
    def finder(self) -> ahocorasick.Automaton:
        """Finds all pieces in a word; workers that only decode never build it."""
        finder = ahocorasick.Automaton()
        ids = np.array(list(self.ids.values()))
        alone = np.concatenate([self.merge([self.letters[i] for i in ids[at:at + ROWS]])[:, 0] for at in range(0, len(ids), ROWS)])
        for (piece, i), left in zip(self.ids.items(), alone.tolist(), strict=True):
            if i == left:
                finder.add_word(piece, i)
        finder.make_automaton()
        return finder

    def join(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The piece that two neighbours make, or ``unknown``."""
        key = left * (self.unknown + 1) + right
        at = np.searchsorted(self.halves, key)
        return np.where(self.halves[at] == key, self.whole[at], self.unknown)

    def merge(self, texts: list[list[int]]) -> np.ndarray:
        """Merge the letters of short texts, a row each, by the best pair, the leftmost of equals, again and again."""
        wide = max(map(len, texts)) + 2
        rows = np.array([t + [self.unknown] * (wide - len(t)) for t in texts])
        joined = self.join(rows[:, :-1], rows[:, 1:])
        done, place, column = rows.copy(), np.arange(len(rows)), np.arange(wide)
        while len(rows):
            score = self.scores[joined]
            best = score.argmax(axis=1)
            line = np.arange(len(rows))
            open_ = score[line, best] > -np.inf
            done[place[~open_]] = rows[~open_]
            rows, joined, place, best, line = rows[open_], joined[open_], place[open_], best[open_], line[:open_.sum()]
            rows[line, best] = joined[line, best]
            shift = np.minimum(column + (column > best[:, None]), wide - 1)
            rows = np.take_along_axis(rows, shift, 1)
            joined = np.take_along_axis(joined, np.minimum(shift[:, :-1], wide - 2), 1)
            joined[line, best] = self.join(rows[line, best], rows[line, best + 1])
            before = np.maximum(best - 1, 0)
            joined[line, before] = self.join(rows[line, before], rows[line, before + 1])
        return done

    def fit(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether neighbouring pieces stay apart when their text is merged anew."""
        pairs = left * (self.unknown + 1) + right
        at = np.searchsorted(self.pairs[:-1], pairs)
        missing = self.pairs[at] != pairs
        if missing.any():
            new = np.unique(pairs[missing])
            halves = np.column_stack(np.divmod(new, self.unknown + 1))
            fits = (halves == self.unknown).any(axis=1)
            asked = np.flatnonzero(~fits)
            for some in np.split(asked, range(ROWS, len(asked), ROWS)):
                if len(some):
                    merged = self.merge([self.letters[a] + self.letters[b] for a, b in halves[some].tolist()])
                    fits[some] = (merged[:, :2] == halves[some]).all(axis=1)
            if len(self.pairs) > KNOWN_PAIRS:
                self.pairs, self.fitting = self.pairs[-1:], self.fitting[-1:]
                return self.fit(left, right)
            place = np.searchsorted(self.pairs[:-1], new)
            self.pairs, self.fitting = np.insert(self.pairs, place, new), np.insert(self.fitting, place, fits)
            at = np.searchsorted(self.pairs[:-1], pairs)
        return self.fitting[at]

    def walk(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of words by backtracking, all words a step at a time, and how many each has."""
        text = "\n".join(words) + "\n"
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        begin = np.cumsum(sizes + 1) - sizes - 1
        found = np.fromiter(chain.from_iterable(self.finder.iter(text)), np.int64).reshape(-1, 2)
        start, ids = found[:, 0] + 1 - self.lengths[found[:, 1]], found[:, 1]
        bare = np.ones(len(text), bool)  # places where no piece of one letter stands
        bare[start[self.lengths[ids] == 1]] = False
        start, ids = np.r_[np.flatnonzero(bare), start], np.r_[np.full(bare.sum(), self.unknown), ids]
        order = np.lexsort((self.lengths[ids], start))
        start, ids = start[order], ids[order]
        end = start + self.lengths[ids]
        first = np.searchsorted(start, np.arange(len(text) + 2))
        via = np.full(len(text) + 1, -1)  # the match by which a word's walk reached each place
        failed = np.zeros(len(text) + 1, bool)
        at, stop = begin.copy(), begin + sizes
        choice = first[at + 1] - 1  # the longest match is tried first
        while len(at):
            left = choice >= first[at]
            back = at[~left]
            failed[back] = True
            good = left.copy()
            good[left] = ~failed[end[choice[left]]]
            later = good & (via[at] >= 0)
            good[later] = self.fit(ids[via[at[later]]], ids[choice[later]])
            last = via[back]
            via[back] = -1
            ahead = end[choice[good]]
            via[ahead] = choice[good]
            choice[left & ~good] -= 1
            at[good], choice[good] = ahead, first[ahead + 1] - 1
            at[~left], choice[~left] = start[last], last - 1
            going = at < stop
            at, stop, choice = at[going], stop[going], choice[going]
        used = np.zeros(len(ids), bool)
        at, to = begin + sizes, begin
        while len(at):
            at, to = at[at > to], to[at > to]
            used[via[at]] = True
            at = start[via[at]]
        ids, start = ids[used], start[used]
        counts = np.diff(np.searchsorted(start, np.r_[begin, len(text)]))
        unknown = np.flatnonzero(ids == self.unknown)
        if len(unknown):  # these letters are spelled in bytes
            spelled = [text[i].encode() for i in start[unknown].tolist()]
            width = np.ones(len(ids), np.int64)
            width[unknown] = [len(b) for b in spelled]
            counts = per_text(width, counts)
            ids = np.repeat(ids, width)
            ids[ids == self.unknown] = np.array(self.bytes)[np.frombuffer(b"".join(spelled), np.uint8)]
        return ids, counts

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of words and how many each has."""
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        starts = np.cumsum(sizes + 1) - sizes - 1
        found = np.fromiter(chain.from_iterable(self.finder.iter_long("\n".join(words))), np.int64).reshape(-1, 2)
        ends, ids = found[:, 0], found[:, 1]
        word = np.searchsorted(starts, ends, side="right") - 1
        done = np.bincount(word, self.lengths[ids], len(words)).astype(np.int64) == sizes
        inner = np.flatnonzero(word[1:] == word[:-1])
        done[word[inner[~self.fit(ids[inner], ids[inner + 1])]]] = False
        counts = np.bincount(word, minlength=len(words))
        rest = np.flatnonzero(~done)
        walked, counts[rest] = self.walk([words[i] for i in rest.tolist()])
        own = np.repeat(done, counts)
        out = np.empty(len(own), np.int64)
        out[own], out[~own] = ids[done[word]], walked
        return out, counts

    def encode_stretches(self, stretches: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of what stands between spaces, each given without the one space before it, and how many each has."""
        text = SPACE + SPACE.join(stretches).replace(" ", SPACE)
        starts = np.cumsum(np.fromiter(map(len, stretches), np.int64, len(stretches)) + 1)
        points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        cut = np.ones(len(text) + 1, bool)
        cut[1:-1] = ~self.joint[self.place(points[:-1], points[1:])]
        cut[starts] = True
        at = np.flatnonzero(cut).tolist()
        ids, sizes = self.words([text[a:b] for a, b in zip(at, at[1:], strict=False)])
        return ids, per_text(sizes, np.diff(np.searchsorted(at, np.r_[0, starts])))

    def encode(self, texts: list[str], end: bool = True) -> tuple[np.ndarray, np.ndarray]:
        """Ids of texts, end to end, each with the end id if ``end``, and how many each has."""
        texts = [t.replace(SPACE, " ") for t in texts]
        cuts = [SPACED.findall(" " + t) if "  " in t or t[:1] == " " else t.split(" ") if t else [] for t in texts]
        ids, sizes = self.stretches([w for c in cuts for w in c])
        counts = per_text(sizes, np.fromiter(map(len, cuts), np.int64, len(cuts)))
        if end:
            ids = np.insert(ids, np.cumsum(counts), self.end_id)
            counts = counts + 1
        return ids, counts


@cache
def load(path: str) -> PieceModel:
    """One model per worker, which keeps the words it has seen from task to task, within a bound."""
    return PieceModel(path)


def encode(docs: DataFrame, model: str, decoded: bool = False) -> DataFrame:
    """``doc_id, ids``: the ids of each whole text with the end id; a null text is empty.

    With ``decoded``, ``text`` is what the ids decode to, in the same pass.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = load(model)
        for batch, texts in chunks(batches, size=BLOCK):
            ids, counts = pieces.encode([(t or b"").decode() for t in texts])
            columns = {"doc_id": batch.column("doc_id"), "ids": id_lists(ids, counts)}
            if decoded:
                columns["text"] = pieces.tokens.texts(ids, counts, b" ")
            yield pa.RecordBatch.from_pydict(columns)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, ids array<int>" + ", text string" * decoded)


def decode(encoded: DataFrame, model: str) -> DataFrame:
    """``encoded`` with the ``text`` that its ``ids`` stand for; null ids give an empty text."""
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = load(model)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                ids = part.column("ids")
                counts = ids.value_lengths().fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
                texts = pieces.tokens.texts(ids.flatten().to_numpy(zero_copy_only=False).astype(np.int64), counts, b" ")
                yield pa.RecordBatch.from_arrays([*part.columns, texts], names=[*part.schema.names, "text"])

    return encoded.mapInArrow(run, f"{schema}, text string")
