"""Removal of long passages that earlier documents hold, by a compacted De Bruijn graph.

The words of the corpus are read as a De Bruijn graph: every run of ``WINDOW`` words is an
edge, and a text is a walk along edges.  Walks are cut into short paths at points that the
words themselves choose (the ``ANCHOR`` words of smallest hash within an edge), so a passage
is cut into the same paths wherever it stands.  Each path goes through the shuffle as one
row in place of its edges, and meets the smallest document that walks it.  Only where
documents share an anchor but not the path around it, as at the ends of a copied passage,
is the path expanded into its edges, which are then matched singly.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vaultwatch.llm.words import FIRST, SECOND, Texts, chunks, mix, read_texts

#: Words of an edge, and of the anchor that the edges of a path have in common.
WINDOW, ANCHOR = 13, 6
#: What a task knows of a path: nothing yet; nothing, but other paths here share its anchor;
#: that an earlier document has it; that an earlier document shares its anchor.
OPEN, SHARED, WHOLE, PART = range(4)
MATCHES = "anchor bigint, path bigint, doc_id bigint, state tinyint"


def cut(t: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Edges and their paths: first word of each edge, number of its path; anchor and hash of each path."""
    n = len(t.text) - WINDOW + 1
    edges = np.flatnonzero(t.text[WINDOW - 1:] == t.text[:n]) if n > 0 else np.zeros(0, np.int64)
    if not len(edges):
        return edges, edges, np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    short = FIRST.windows(t.hashes[0], ANCHOR)
    least, place = short[edges], edges.copy()
    for ahead in range(1, WINDOW - ANCHOR + 1):
        other = short[edges + ahead]
        smaller = other < least
        np.copyto(least, other, where=smaller)
        np.copyto(place, edges + ahead, where=smaller)
    new = np.ones(len(edges), bool)
    new[1:] = np.diff(place) != 0
    first = np.flatnonzero(new)
    start = edges[first]
    end = edges[np.r_[first[1:], len(edges)] - 1] + WINDOW
    up, down = SECOND.of_words(len(t.text))
    total = np.r_[np.uint64(0), np.cumsum(t.hashes[1] * up)]
    path = mix((total[end] - total[start]) * down[start] + (end - start).astype(np.uint64))
    return edges, np.cumsum(new) - 1, least[first], path


def meet(anchor: np.ndarray, path: np.ndarray, doc: np.ndarray) -> pa.RecordBatch:
    """What the documents at hand tell of each other; only the first one with an anchor stays open.

    Rows that are settled here get an anchor of their own, so a passage in very many
    documents sends few rows to the task where it meets.
    """
    order = np.lexsort((doc, path, anchor))
    anchor, path, doc = anchor[order], path[order], doc[order]
    same_anchor, same_path = np.diff(anchor) == 0, np.diff(path) == 0
    again = np.r_[False, same_anchor & same_path & (np.diff(doc) == 0)] if len(doc) else np.zeros(0, bool)
    anchor, path, doc = anchor[~again], path[~again], doc[~again]
    state = np.zeros(len(doc), np.int8)
    if len(doc):
        new = np.r_[True, np.diff(anchor) != 0]
        group = np.cumsum(new) - 1
        first = np.minimum.reduceat(doc, np.flatnonzero(new))[group]
        new_path = new | np.r_[True, np.diff(path) != 0]
        path_first = doc[np.flatnonzero(new_path)][np.cumsum(new_path) - 1]
        state[doc > first] = PART
        state[path_first < doc] = WHOLE
        shared = np.zeros(int(group[-1]) + 1, bool)
        shared[group[state == PART]] = True
        state[(state == OPEN) & shared[group]] = SHARED
        settled = state >= WHOLE
        anchor[settled] = mix(path[settled] ^ mix(doc[settled].view(np.uint64)))
    return pa.RecordBatch.from_arrays(
        [pa.array(anchor.view(np.int64)), pa.array(path.view(np.int64)), pa.array(doc), pa.array(state)],
        names=["anchor", "path", "doc_id", "state"])


def within(t: Texts, text: np.ndarray, values: np.ndarray, lists: pa.Array) -> np.ndarray:
    """Whether each value is in the list that belongs to its text."""
    lists = lists.fill_null([]) if lists.null_count else lists
    known = lists.flatten().to_numpy(zero_copy_only=False).view(np.uint64)
    owner = np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy()))
    salt = mix(np.arange(1, len(t.counts) + 1, dtype=np.uint64))
    return np.isin(values ^ salt[text], known ^ salt[owner])


def walk(docs: DataFrame) -> DataFrame:
    """The paths of each document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in chunks(batches):
            t = read_texts(texts, (FIRST, SECOND))
            edges, number, anchor, path = cut(t)
            at = edges[np.flatnonzero(np.diff(number, prepend=-1))]
            yield meet(anchor, path, batch.column("doc_id").to_numpy()[t.text[at]])

    return docs.select("doc_id", "text").mapInArrow(run, MATCHES)


def expand(docs: DataFrame) -> DataFrame:
    """The edges of those paths of each document that are listed in ``part``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Filtered here and not before, so that the texts are shuffled once for both readers.
        some = (b.filter(pc.greater(pc.list_value_length(b.column("part")), 0)) for b in batches)
        for batch, texts in chunks(some):
            t = read_texts(texts, (FIRST, SECOND))
            edges, number, _, path = cut(t)
            at = edges[np.flatnonzero(np.diff(number, prepend=-1))]
            edges = edges[within(t, t.text[at], path, batch.column("part"))[number]]
            one, two = (x.windows(h, WINDOW)[edges] if len(edges) else np.zeros(0, np.uint64)
                        for x, h in zip((FIRST, SECOND), t.hashes, strict=True))
            yield meet(one, two, batch.column("doc_id").to_numpy()[t.text[edges]])

    return docs.select("doc_id", "text", "part").mapInArrow(run, MATCHES)


def matched(rows: DataFrame) -> DataFrame:
    """Per document the paths that an earlier document has (``whole``) and those to expand (``part``)."""
    anchor, path = Window.partitionBy("anchor"), Window.partitionBy("anchor", "path")
    rows = (
        rows.repartition("anchor")
        .withColumn("path_first", F.min("doc_id").over(path))
        .withColumn("differ", (F.min("path").over(anchor) < F.max("path").over(anchor)) | (F.max("state").over(anchor) == SHARED))
    )
    whole = (F.col("state") == WHOLE) | (F.col("path_first") < F.col("doc_id"))
    part = ~whole & ((F.col("state") == PART) | F.col("differ"))
    return rows.where(whole | part).groupBy("doc_id").agg(
        F.collect_list(F.when(whole, F.col("path"))).alias("whole"), F.collect_list(F.when(part, F.col("path"))).alias("part"))


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Each document without the words of passages that a document of smaller id holds.

    A passage is any run of 13 words; what is removed is judged on the texts as given.
    Returns ``doc_id, n_words, n_removed, text`` with a row per input row, the kept words
    joined by single spaces.  A null text has no words.  Rows with equal ``doc_id`` do not
    remove each other's words; a row without ``doc_id`` keeps all of its own and removes none.
    """
    docs = docs.select("doc_id", "text")
    paths = matched(walk(docs.where("doc_id is not null")))
    docs = docs.join(paths, "doc_id", "left")
    edges = matched(expand(docs)).select("doc_id", F.col("whole").alias("edges"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in chunks(batches):
            t = read_texts(texts, (FIRST, SECOND))
            covered = np.zeros(len(t.text) + 1, np.int64)
            edge, number, _, path = cut(t)
            if len(edge):
                at = edge[np.flatnonzero(np.diff(number, prepend=-1))]
                gone = within(t, t.text[at], path, batch.column("whole"))[number]
                gone |= within(t, t.text[edge], SECOND.windows(t.hashes[1], WINDOW)[edge], batch.column("edges"))
                np.add.at(covered, edge[gone], 1)
                np.add.at(covered, edge[gone] + WINDOW, -1)
            kept = np.cumsum(covered)[:-1] == 0
            n_kept = np.bincount(t.text[kept], minlength=len(texts))
            out = []
            for text, first, n, k in zip(texts, t.firsts, t.counts, n_kept, strict=True):
                words = (text or b"").split()
                out.append(b" ".join(words if n == k else compress(words, kept[first:first + n].tolist())))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(t.counts), pa.array(t.counts - n_kept), pa.array(out, pa.binary()).cast(pa.string())],
                names=["doc_id", "n_words", "n_removed", "text"])

    return docs.select("doc_id", "text", "whole").join(edges, "doc_id", "left").mapInArrow(
        run, "doc_id bigint, n_words bigint, n_removed bigint, text string")
