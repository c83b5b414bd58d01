"""Near-duplicate documents by an LSH forest.

Documents are sets of word shingles.  A document's signature is sorted in several orders, each
beginning with another of its values.  Documents that share the first value of an order form a
region, within which the longest common prefixes stand together: in a small region all documents
meet, in a crowded one those that also share the values that follow, as many as it takes.
Neighbours that look alike on the whole signature form families.  Within a family every document
is compared with every other on the full shingle sets, so the links are exact and no text meets
texts of other families.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultwatch.llm.components import Forest, smallest_reachable
from vaultwatch.llm.storage import settle
from vaultwatch.llm.words import FIRST, SECOND, Texts, chunks, read_texts

SHINGLE = 5
#: Links join documents that share at least this many hundredths of their shingles.
PERCENT = 75
#: Values of a signature, and the orders that it is sorted in.
VALUES, ORDERS = 64, 16
#: Places on either side up to which a document meets others of its region in each order.
REACH = 64
#: Equal values that make two documents of a region one family; a pair at the threshold has 48 +- 3.5.
ALIKE = 29
#: Shingles that one task compares at once; larger families are dealt out in pairs of parts.
FAMILY_PART = 1 << 20

#: The values of a signature by order: all begin at different values and go on in different steps.
PLACES = (np.arange(ORDERS)[:, None] * (VALUES // ORDERS) + np.arange(VALUES) * (2 * np.arange(ORDERS)[:, None] + 1)) % VALUES

_RNG = np.random.Generator(np.random.PCG64(3))
FACTORS = _RNG.integers(1, 1 << 63, VALUES, dtype=np.uint64) | np.uint64(1)
SHIFTS = _RNG.integers(1, 1 << 63, VALUES, dtype=np.uint64)


def shingles(t: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each text, text after text: hashes, their texts, and sizes of the sets."""
    h, at = t.runs(FIRST, SHINGLE)
    text = t.text[at]
    short = np.flatnonzero((t.counts > 0) & (t.counts < SHINGLE))
    if len(short):
        whole = [FIRST.windows(t.hashes[0][f:f + c], c)[0] for f, c in zip(t.firsts[short], t.counts[short], strict=True)]
        h, text = np.r_[h, np.array(whole, np.uint64)], np.r_[text, short]
    order = np.lexsort((h, text))
    h, text = h[order], text[order]
    new = np.ones(len(h), bool)
    new[1:] = (np.diff(h) != 0) | (np.diff(text) != 0)
    h, text = h[new], text[new]
    return h, text, np.bincount(text, minlength=len(t.counts))


def signatures(h: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The smallest of each function's values over each set: a row of 32-bit values per set that isn't empty."""
    sizes = sizes[sizes > 0]
    out = np.zeros((len(sizes), VALUES), np.uint32)
    firsts = np.cumsum(sizes) - sizes
    if len(sizes):
        for i in range(VALUES):
            out[:, i] = np.minimum.reduceat((h * FACTORS[i] + SHIFTS[i]) >> np.uint64(32), firsts)
    return out


def sketch(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, same_hi, same_lo, signature``: equal words in order give equal ``same``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in chunks(batches):
            t = read_texts(texts, (FIRST, SECOND), lower=True)
            h, _, sizes = shingles(t)
            found = signatures(h, sizes)
            packed = np.full(len(texts), None, object)
            packed[sizes > 0] = [row.tobytes() for row in found]
            same = []
            for which, hasher in enumerate((FIRST, SECOND)):
                place = np.arange(len(t.text)) - t.firsts[t.text]
                up = hasher.of_words(int(t.counts.max(initial=0)) + 1)[0]
                total = np.r_[np.uint64(0), np.cumsum(t.hashes[which] * up[place])]
                same.append((total[t.firsts + t.counts] - total[t.firsts]).view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()), pa.array(sizes.astype(np.int64)), pa.array(same[0]),
                 pa.array(same[1]), pa.array(packed, pa.binary())],
                names=["doc_id", "n_shingles", "same_hi", "same_lo", "signature"])

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id bigint, n_shingles bigint, same_hi bigint, same_lo bigint, signature binary")


def regions(sketches: DataFrame) -> DataFrame:
    """``doc_id, region, low``: a row per order of a document, with the low bytes of its signature in that order."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            sig = np.frombuffer(b"".join(batch.column("signature").to_pylist()), np.uint32).reshape(-1, VALUES)
            for i, places in enumerate(PLACES):
                region = sig[:, places[0]].astype(np.int64) | (i << 32)
                low = pa.array([r.tobytes() for r in sig[:, places].astype(np.uint8)], pa.binary())
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(region), low], names=["doc_id", "region", "low"])

    return sketches.select("doc_id", "signature").mapInArrow(run, "doc_id bigint, region bigint, low binary")


def join_alike(region: np.ndarray, low: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that join sorted rows of one region that look alike and stand at most ``REACH`` apart.

    Two such rows are compared unless other links join them already.
    """
    forest, a, b = Forest(len(region)), [], []
    x = np.arange(len(region))
    for gap in range(1, REACH + 1):
        x = x[x + gap < len(region)]
        x = x[region[x] == region[x + gap]]
        if not len(x):
            break
        roots = forest.roots()
        apart = x[roots[x] != roots[x + gap]]
        for i in apart[(low[apart] == low[apart + gap]).sum(axis=1) >= ALIKE].tolist():
            if forest.join(i, i + gap):
                a.append(i)
                b.append(i + gap)
    return np.array(a, np.int64), np.array(b, np.int64)


def neighbours(sketches: DataFrame) -> DataFrame:
    """Links ``a, b`` that join documents that are neighbours in some order and look alike.

    The work is at most ``ORDERS * REACH`` comparisons a document, however crowded its regions are.
    Of a pair that shares a crowded value, an order finds what shares the next rare value as well;
    the orders differ in every value, so a pair at the threshold has many chances.
    """
    rows = regions(sketches)
    held = rows.groupBy("region").agg(F.count(F.lit(1)).alias("held")).where("held > 1")
    crowded = F.col("held") > REACH
    # Only a crowded region may be spread over tasks, in order; what its cuts separate meets in other orders.
    rows = rows.join(held, "region").select(
        "doc_id", "region", "low", F.when(crowded, F.col("low")).alias("prefix"), F.when(crowded, F.col("doc_id")).alias("tie"))
    rows = rows.repartitionByRange("region", "prefix", "tie").sortWithinPartitions("region", "low", "doc_id").select("doc_id", "region", "low")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = (batch.column("doc_id").to_numpy(), batch.column("region").to_numpy(),
                    np.frombuffer(b"".join(batch.column("low").to_pylist()), np.uint8).reshape(-1, VALUES))
            if last:
                rows = tuple(np.concatenate(x) for x in zip(last, rows, strict=True))
            ids, region, low = rows
            a, b = join_alike(region, low)
            yield pa.RecordBatch.from_arrays([pa.array(np.maximum(ids[a], ids[b])), pa.array(np.minimum(ids[a], ids[b]))], names=["a", "b"])
            last = tuple(x[-REACH:] for x in rows)

    return rows.mapInArrow(run, "a bigint, b bigint").distinct()


def rare_first(number: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rarest shingles of each set, as many as must hold one of every set alike: shingles and their sets.

    Sets that are alike share at least ``PERCENT`` hundredths of either, so they cannot differ in all of these.
    """
    owner = np.repeat(np.arange(len(sizes)), sizes)
    order = np.lexsort((number, np.bincount(number)[number], owner))
    place = np.arange(len(number)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    rare = place <= (sizes - -(-PERCENT * sizes // 100))[owner]
    return number[order][rare], owner[rare]


def compare_sets(ids: np.ndarray, h: np.ndarray, sizes: np.ndarray) -> tuple[list[int], list[int]]:
    """Links that join the documents whose sets are alike: exact, but none within what is joined.

    A document meets those that share one of its rare shingles, so a passage that all of them
    hold doesn't make each meet all others.
    """
    if not len(ids):
        return [], []
    _, number = np.unique(h, return_inverse=True)
    firsts = np.cumsum(sizes) - sizes
    rare, owner = rare_first(number, sizes)
    rare_starts = np.searchsorted(owner, np.arange(len(ids) + 1))
    holders = owner[np.argsort(rare, kind="stable")]
    held = np.bincount(rare, minlength=int(number.max(initial=0)) + 1)
    held_from = np.cumsum(held) - held
    forest, has = Forest(len(ids)), np.zeros(len(held), bool)
    waiting = np.ones(len(ids), bool)
    a, b = [], []
    for x in np.argsort(-sizes, kind="stable"):
        waiting[x] = False
        others = np.flatnonzero(waiting & (forest.roots() != forest.find(x)))
        if not len(others):
            continue
        own = rare[rare_starts[x]:rare_starts[x + 1]]
        n = held[own]
        if n.sum() < sizes[others].sum():
            shares = np.zeros(len(ids), bool)
            shares[holders[np.repeat(held_from[own] - np.cumsum(n) + n, n) + np.arange(n.sum())]] = True
            others = others[shares[others]]
            if not len(others):
                continue
        n = sizes[others]
        starts = np.cumsum(n) - n
        has[number[firsts[x]:firsts[x] + sizes[x]]] = True
        common = np.add.reduceat(has[number[np.repeat(firsts[others] - starts, n) + np.arange(n.sum())]], starts, dtype=np.int64)
        has[number[firsts[x]:firsts[x] + sizes[x]]] = False
        for y in others[100 * common >= PERCENT * (n + sizes[x] - common)]:
            if forest.join(int(x), int(y)):
                a.append(int(ids[x]))
                b.append(int(ids[y]))
    return a, b


def confirm(docs: DataFrame, families: DataFrame) -> DataFrame:
    """Links ``a, b`` between documents of a family, on their full sets."""
    parts = families.groupBy("family").agg(F.sum("n_shingles").alias("held"))
    members = families.join(parts, "family").withColumn("parts", F.ceil(F.col("held") / FAMILY_PART))
    part = F.pmod(F.xxhash64("doc_id"), F.col("parts"))
    # A document meets its own part and all others: parts (i, j) with i <= j.
    members = members.withColumn("part", part).select(
        "doc_id", "family", F.explode(F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda other: F.struct(
            F.least(other, F.col("part")).alias("low"), F.greatest(other, F.col("part")).alias("high")))).alias("pair"))
    # Sorted on both sides at every size: the members grow with the corpus, so none is broadcast.
    texts = docs.select("doc_id", "text").join(members.hint("merge"), "doc_id")

    def run(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        ids, found, sizes = [], [], []
        for batch, block in chunks(rows.to_batches()):
            h, _, n = shingles(read_texts(block, lower=True))
            ids.append(batch.column("doc_id").to_numpy())
            found.append(h)
            sizes.append(n)
        a, b = compare_sets(*(np.concatenate(x) for x in (ids, found, sizes)))
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return (texts.select("doc_id", "text", "family", "pair.low", "pair.high")
            .groupBy("family", "low", "high").applyInArrow(run, "a bigint, b bigint"))


def group(docs: DataFrame) -> DataFrame:
    """The near-duplicate group of every document: ``doc_id, n_shingles, component_id, kept``.

    Letters A to Z count as lower case.  A text of fewer than five words is one shingle,
    a text without words (or null) is linked with nothing.  Documents are linked if they
    share at least 75% of their shingles, and a group is what links reach; its smallest
    ``doc_id`` names it and is the one kept.  Rows that repeat a ``doc_id`` count as one
    group; a row without ``doc_id`` is a group of its own.
    """
    found = settle(sketch(docs))
    known = found.where("doc_id is not null and n_shingles > 0")
    first = known.groupBy("same_hi", "same_lo").agg(F.min("doc_id").alias("first"))
    copies = settle(known.select("doc_id", "same_hi", "same_lo").join(first, ["same_hi", "same_lo"])
                    .where("doc_id <> first").select(F.col("doc_id").alias("a"), F.col("first").alias("b")))
    single = settle(known.join(copies.select(F.col("a").alias("doc_id")), "doc_id", "left_anti"))
    families = smallest_reachable(neighbours(single))
    families = families.join(single.select("doc_id", "n_shingles"), families["node"] == single["doc_id"]).select(
        "doc_id", F.col("component").alias("family"), "n_shingles")
    links = confirm(docs, settle(families))
    reached = smallest_reachable(links.union(copies))
    return (
        found.join(reached, found["doc_id"] == reached["node"], "left")
        .select(found["doc_id"], "n_shingles", F.coalesce("component", found["doc_id"]).alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )


def keep_first(docs: DataFrame) -> DataFrame:
    """One document of each near-duplicate group, with all its columns; repeated ids stay once."""
    kept = group(docs).where("kept").select("doc_id")
    once = docs.where("doc_id is not null").dropDuplicates(["doc_id"])
    return once.join(kept, "doc_id", "left_semi").select(*docs.columns).union(docs.where("doc_id is null"))
