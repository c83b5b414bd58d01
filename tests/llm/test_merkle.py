"""The Merkle manifest against a plain tree built in memory."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tests.conftest import spark
from vaultwatch.llm import merkle

H = lambda *parts: sha256("".join(parts).encode()).hexdigest()
SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars int"


def leaf(row: tuple) -> str:
    doc_id, text, lang, source, n = row
    return H(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, lang, n, text)))


def proofs(nodes: list[str], fanout: int = 16) -> tuple[str, list[list[str]]]:
    """The root, and the siblings of each leaf on the way up."""
    found, place = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, at in enumerate(place):
            first = at // fanout * fanout
            found[i] += [n for j, n in enumerate(nodes[first:first + fanout], first) if j != at]
        nodes = [H(*nodes[i:i + fanout]) for i in range(0, len(nodes), fanout)]
        place = [at // fanout for at in place]
    return nodes[0], found


@pytest.mark.parametrize("levels", [1, 3])
def test_every_proof_equals_that_of_a_plain_tree(spark, levels):
    # Builders of one level put up to three layers on these sources.
    sizes = {None: 1, "": 2, "a": 275, "é": 16, "Z": 17, "b": 256, "c": 1} | {f"s{i}": 1 for i in range(12)}
    rows = [(i * 7 + len(s or "x"), None if i % 9 == 4 else f"Text {i} é" * (i % 3), None if i % 4 else "en", s, i if i % 5 else None)
            for s, n in sizes.items() for i in range(n)]
    docs = spark.createDataFrame(rows, SCHEMA).withColumn("tree", F.lit("a name in use")).repartition(5)
    claimed = F.when(F.col("doc_id") % 3 == 0, F.lit("0" * 64)).otherwise(merkle.digest(*(F.col(c) for c in merkle.COLUMNS)))
    found = {r.leaf: r for r in merkle.prove(merkle.build(docs, claimed, levels)).collect()}
    sources = sorted(sizes, key=lambda s: (s is not None, (s or "").encode()))
    trees = []
    for source in sources:
        mine = sorted((r for r in rows if r[3] == source), key=lambda r: r[0])
        trees.append((mine, *proofs([leaf(r) for r in mine])))
    root, tops = proofs([t[1] for t in trees])
    assert len(found) == len(rows)
    for (mine, subroot, inner), top in zip(trees, tops, strict=True):
        for row, path in zip(mine, inner, strict=True):
            got = found[leaf(row)]
            assert (got.doc_id, got.subroot, got.root, got.proof) == (row[0], subroot, root, "".join(path + top))
            assert (got.folded_root == root) == (row[0] % 3 != 0)


def test_repeated_rows_missing_ids_and_empty_tables(spark):
    rows = [(None, "x", "en", "a", 1), (None, "x", "en", "a", 1), (3, "y", "en", "a", 1)]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = merkle.prove(merkle.build(docs)).collect()
    assert sorted((r.doc_id or 0, r.folded_root == r.root) for r in found) == [(0, True), (0, True), (3, True)]
    assert {r.root for r in found} == {H(*(leaf(r) for r in rows))}
    assert merkle.prove(merkle.build(docs.where("false"))).count() == 0
    alone = merkle.prove(merkle.build(docs.where("doc_id = 3"))).first()
    assert (alone.leaf, alone.proof) == (alone.root, "")


def test_a_log_is_read_by_position():
    for leaves in (1, 15, 16, 17, 300, 4096):
        digests = [H(str(i)) for i in range(leaves)]
        top = merkle.height(leaves, 3)
        levels = merkle.read_levels(merkle.write_log(digests, top), leaves, top)
        for below, above in zip(levels, levels[1:], strict=False):
            assert above == [H(*below[i:i + 16]) for i in range(0, len(below), 16)]
        assert not levels or levels[0] == digests
