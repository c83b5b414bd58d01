"""A Merkle tree over a table of documents, with a proof for every row.

The documents of a source are the leaves of one tree, in order of ``doc_id``; the roots of the
sources are the leaves of another.  Up to 16 neighbours make a node.  Builders take aligned runs
of 4096 leaves and append each node to a log the moment it is complete, so children stand before
their parent.  Where a node stands follows from the sizes of the subtrees before it, so siblings
are read by position and no index is stored.  The roots of the runs are leaves of the next
layer, which is built in the same way.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vaultwatch.llm.storage import settle
from vaultwatch.operators.ordering import with_position

#: Children of a node, and levels that one builder completes.
FANOUT, LEVELS = 16, 3
COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
PATH = "array<struct<before: string, after: string>>"


def digest(*columns: Column) -> Column:
    """The digest of a row: each value with its length in bytes, nulls as a dash."""
    parts = [F.coalesce(F.concat(F.octet_length(c.cast("string")), F.lit(":"), c.cast("string")), F.lit("-")) for c in columns]
    return F.sha2(F.concat(*parts), 256)


def hashed(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def position(level: np.ndarray | int, number: np.ndarray, leaves: int) -> np.ndarray:
    """Where the log of a tree holds node ``number`` of ``level``: behind all nodes that were complete before it."""
    last = np.minimum((number + 1) * FANOUT**level, leaves) - 1
    return last + sum(last // FANOUT**k for k in range(1, 8)) + level


def height(size: int, levels: int) -> int:
    """Levels that a builder puts above leaves of a tree of ``size`` leaves: all of its own, unless the root comes first."""
    return next((k for k in range(levels) if size <= FANOUT**k), levels)


def write_log(leaves: list[str], levels: int) -> bytes:
    """The nodes of a tree in the order in which they are completed; the root is the last."""
    log: list[str] = []
    waiting: list[list[str]] = [[] for _ in range(levels + 1)]
    for i, leaf in enumerate(leaves, 1):
        log.append(leaf)
        waiting[0].append(leaf)
        for level in range(levels):
            if i % FANOUT ** (level + 1) and i < len(leaves):
                break
            log.append(hashed("".join(waiting[level])))
            waiting[level].clear()
            waiting[level + 1].append(log[-1])
    return bytes.fromhex("".join(log))


def read_levels(log: bytes, leaves: int, levels: int) -> list[list[str]]:
    """The nodes of each level below the root, looked up in the log by position."""
    text, out = log.hex(), []
    for level in range(levels):
        at = position(level, np.arange(-(-leaves // FANOUT**level)), leaves) * 64
        out.append([text[a:a + 64] for a in at.tolist()])
    return out


def siblings(levels: list[list[str]], leaf: int) -> list[tuple[str, str]]:
    """The digests before and after a leaf's own branch, level by level."""
    out = []
    for nodes in levels:
        first = leaf // FANOUT * FANOUT
        out.append(("".join(nodes[first:leaf]), "".join(nodes[leaf + 1:first + FANOUT])))
        leaf //= FANOUT
    return out


def fold(leaf: str, path: list[tuple[str, str]]) -> str:
    """The root that a leaf and the siblings of its branch give."""
    for before, after in path:
        leaf = hashed(before + leaf + after)
    return leaf


class Manifest(NamedTuple):
    """``leaves``: rows with ``tree, number`` and digests; ``layers`` and ``tops``: logs of sources and of their roots."""

    levels: int
    leaves: DataFrame
    layers: list[DataFrame]
    tops: list[DataFrame]


def grow(nodes: DataFrame, levels: int) -> list[DataFrame]:
    """Logs of trees whose leaves are ``tree, number, size`` (leaves of the tree) and ``digest``, layer by layer."""

    def run(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("number")
        size = rows.column("size")[0].as_py()
        log = write_log(rows.column("digest").to_pylist(), height(size, levels))
        return pa.table({"tree": [key[0].as_py()], "part": [key[1].as_py()], "size": [size], "leaves": [rows.num_rows],
                         "log": pa.array([log], pa.binary()), "root": [log[-32:].hex()]})

    layers, span = [], FANOUT**levels
    while True:
        parts = nodes.select("tree", F.floor(F.col("number") / span).alias("part"), "number", "size", "digest")
        layers.append(settle(parts.groupBy("tree", "part").applyInArrow(
            run, "tree bigint, part bigint, size bigint, leaves bigint, log binary, root string")))
        above = layers[-1].where(F.col("size") > span)
        if not above.take(1):
            return layers
        nodes = above.select("tree", F.col("part").alias("number"), F.ceil(F.col("size") / span).alias("size"), F.col("root").alias("digest"))


def build(docs: DataFrame, claimed: Column | None = None, levels: int = LEVELS) -> Manifest:
    """The manifest of ``docs``.

    ``claimed`` is the digest that a row is said to have now; by default it is its own.  A builder
    completes ``levels`` levels.  Leaves with
    equal ``doc_id`` are ordered by their digest; one without ``doc_id`` comes first, and rows
    without source are a source of their own, before the others.
    """
    own = digest(*(docs[c] for c in COLUMNS))
    rows = settle(docs.select("source", "doc_id", own.alias("digest"), (own if claimed is None else claimed).alias("claimed")))
    trees = rows.groupBy("source").agg(F.count(F.lit(1)).alias("size"))
    trees = settle(with_position(trees, [F.col("source").asc_nulls_first()], "tree").select(
        F.col("source").alias("of"), "size", (F.col("tree") - 1).cast("bigint").alias("tree")))
    order = ["tree", "doc_id", "digest", "claimed"]
    rows = rows.join(trees, F.col("source").eqNullSafe(F.col("of"))).select("size", *order)
    rows = settle(rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("row", F.monotonically_increasing_id()))
    # A leaf's number: its place among the rows of its tree in one partition, and the rows of the partitions before.
    task = F.shiftright("row", 33).alias("task")
    held = rows.groupBy("tree", task).agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("held"))
    before = F.sum("held").over(Window.partitionBy("tree").orderBy("task")) - F.col("held")
    held = held.select("tree", "task", (before - F.col("first")).alias("shift"))
    leaves = settle(rows.withColumn("task", task).join(held, ["tree", "task"]).select(
        "tree", (F.col("row") + F.col("shift")).alias("number"), "size", "doc_id", "digest", "claimed"))
    layers, span = grow(leaves, levels), FANOUT**levels
    roots = layers[0].where(F.col("size") <= span).select("tree", "root")
    for layer in layers[1:]:
        roots = roots.union(layer.where(F.col("size") <= span).select("tree", "root"))
    tops = roots.select(F.lit(0).cast("bigint").alias("tree"), F.col("tree").alias("number"), F.col("root").alias("digest"))
    return Manifest(levels, leaves, layers, grow(tops.withColumn("size", F.lit(trees.count())), levels))


def branches(parts: DataFrame, levels: int) -> DataFrame:
    """``tree, part, path``: the siblings from each leaf of these logs, themselves parts of a lower layer, up to the root."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                nodes = read_levels(row["log"], row["leaves"], height(row["size"], levels))
                above = [(p["before"], p["after"]) for p in row["path"]]
                paths = [[dict(zip(("before", "after"), p, strict=True)) for p in siblings(nodes, i) + above] for i in range(row["leaves"])]
                yield pa.RecordBatch.from_pydict({
                    "tree": [row["tree"]] * len(paths), "part": [row["part"] * FANOUT**levels + i for i in range(len(paths))],
                    "path": pa.array(paths, pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())])))})

    return parts.select("tree", "part", "size", "leaves", "log", "path").mapInArrow(run, f"tree bigint, part bigint, path {PATH}")


def prove(manifest: Manifest) -> DataFrame:
    """The proof of every document, and the root that its claimed digest leads to.

    Returns ``doc_id, leaf, subroot`` (of its source), ``root, proof`` (digests of all siblings from
    the leaf to the root, left to right) and ``folded_root``.
    """
    levels, span, above = manifest.levels, FANOUT**manifest.levels, None
    for layer in reversed(manifest.tops):
        layer = layer.withColumn("path", F.array().cast(PATH)) if above is None else layer.join(above, ["tree", "part"])
        above = settle(branches(layer, levels))
    # The one part that is a whole tree goes on with its source's branch, others with that of the layer above.
    whole = above.select(F.col("part").alias("tree"), F.lit(0).cast("bigint").alias("part"), F.lit(True).alias("whole"), "path")
    above = whole
    for layer in reversed(manifest.layers):
        parts = layer.withColumn("whole", F.col("size") <= span).join(above, ["tree", "part", "whole"])
        if layer is not manifest.layers[0]:
            above = settle(branches(parts, levels)).withColumn("whole", F.lit(False)).select(whole.columns).union(whole)

    def run(key: tuple[pa.Scalar, ...], rows: pa.Table, logs: pa.Table) -> pa.Table:
        log = logs.to_pylist()[0]
        nodes = read_levels(log["log"], log["leaves"], height(log["size"], levels))
        above = [(p["before"], p["after"]) for p in log["path"]]
        leaves, claimed = rows.column("digest").to_pylist(), rows.column("claimed").to_pylist()
        paths = [siblings(nodes, i % span) + above for i in rows.column("number").to_pylist()]
        inside = len(paths[0]) - len(above) + log["path_in_source"]
        return pa.table({
            "doc_id": rows.column("doc_id"), "leaf": leaves, "subroot": [fold(leaves[0], paths[0][:inside])] * len(leaves),
            "root": [fold(leaves[0], paths[0])] * len(leaves), "proof": ["".join(a + b for a, b in p) for p in paths],
            "folded_root": [fold(c, p) for c, p in zip(claimed, paths, strict=True)]})

    # Branches above a source's root are the same for all its parts.
    shared = whole.select("tree", F.size("path").alias("shared"))
    parts = parts.join(shared, "tree").withColumn("path_in_source", F.size("path") - F.col("shared"))
    leaves = manifest.leaves.withColumn("part", F.floor(F.col("number") / span))
    kind = leaves.schema["doc_id"].dataType.simpleString()
    return leaves.groupBy("tree", "part").cogroup(parts.groupBy("tree", "part")).applyInArrow(
        run, f"doc_id {kind}, leaf string, subroot string, root string, proof string, folded_root string")
