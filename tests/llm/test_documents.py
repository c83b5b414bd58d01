"""Document operators against plain definitions, on small rows that the tests make up."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest

from tests.conftest import spark
from vaultwatch.llm import compression_quality, near_dedup, quality_rules, secret_scan, source_mix, substring_dedup
from vaultwatch.llm.components import Forest

SCHEMA = "doc_id bigint, text string, lang string, source string, kept string, size int, row int, family int"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def words(text: str | None) -> list[str]:
    return WORD.findall(text or "")


def make(seed: int) -> list[tuple]:
    """Texts with copies, near copies, shared passages and odd rows; the last columns clash with internal names."""
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(400)] + ["Zwölf", "é", "x y"]
    new = lambda n: [rng.choice(vocabulary) for _ in range(n)]
    passage, base = new(30), new(120)
    texts = [" ".join(new(rng.randint(1, 90))) for _ in range(30)]
    texts += [" ".join(new(20) + passage + new(rng.randint(0, 20))) for _ in range(12)]
    for edits in range(14):
        copy = list(base)
        for _ in range(edits // 2):
            copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
        texts.append("\n".join(copy) if edits % 3 == 0 else " ".join(copy).upper() if edits % 3 == 1 else " ".join(copy))
    texts += [None, "", " \t\n", "one", "one", "one two three four", "a " * 3000, "a " * 2999, texts[0], texts[0]]
    rng.shuffle(texts)
    return [(i * 3, t, rng.choice(["en", None]), rng.choice(["s1", "s2", "ü", None]), "x", 1, 2, 3) for i, t in enumerate(texts)]


def smallest(nodes: list[int], linked) -> dict[int, int]:
    up = {n: n for n in nodes}

    def find(x: int) -> int:
        while up[x] != x:
            x = up[x]
        return x

    for i, a in enumerate(nodes):
        for b in nodes[:i]:
            if linked(a, b):
                x, y = sorted((find(a), find(b)))
                up[y] = x
    return {n: find(n) for n in nodes}


@pytest.mark.parametrize("seed", [1, 2])
def test_near_duplicate_groups_equal_all_pairs(spark, seed):
    rows = make(seed)
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    sets = {}
    for doc_id, text, *_ in rows:
        w = words((text or "").translate(lower))
        sets[doc_id] = {tuple(w[i:i + 5]) for i in range(len(w) - 4)} or ({tuple(w)} if w else set())
    expected = smallest(list(sets), lambda a, b: bool(sets[a] and sets[b]) and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]))
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    found = near_dedup.group(docs).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == {
        i: (len(s), expected[i], expected[i] == i) for i, s in sets.items()}
    kept = near_dedup.keep_first(docs.union(docs.limit(3)).union(spark.createDataFrame([(None, "a b", *rows[0][2:])], SCHEMA)))
    assert kept.columns == docs.columns
    assert sorted((r.doc_id is not None, r.doc_id) for r in kept.collect() if r.doc_id is not None) == sorted(
        (True, i) for i in sets if expected[i] == i)


def test_documents_alike_meet_in_crowded_regions(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "REACH", 16)
    rng = np.random.default_rng(9)
    # All share the values that name regions; 2i and 2i + 1 share most others too, but not those that follow.
    sigs = rng.integers(0, 1 << 32, (400, near_dedup.VALUES), dtype=np.uint32)
    sigs[1::2] = sigs[::2]
    own = near_dedup.VALUES // near_dedup.ORDERS
    sigs[:, ::own] = 7
    sigs[:, 1::own] = rng.integers(0, 1 << 32, (400, near_dedup.ORDERS), dtype=np.uint32)
    rows = [(i, bytearray(s.tobytes())) for i, s in enumerate(sigs)]
    found = near_dedup.neighbours(spark.createDataFrame(rows, "doc_id bigint, signature binary")).collect()
    assert sorted((r.a, r.b) for r in found) == [(i + 1, i) for i in range(0, 400, 2)]


@pytest.mark.parametrize("share", [0.3, 0.5])
def test_pairs_are_found_among_many_documents_with_one_passage(share):
    """Signatures of 20,000 documents with a common passage, and 1,000 pairs at the threshold among them."""
    rng = np.random.default_rng(5)
    n, pairs = 20_000, 1_000
    sigs = rng.integers(0, 1 << 32, (n, near_dedup.VALUES), dtype=np.uint32)
    passage = rng.integers(0, 1 << 32, near_dedup.VALUES, dtype=np.uint32)
    from_passage = rng.random(sigs.shape) < share
    # Of a pair's values three quarters are equal, those from the passage among them.
    equal = rng.random((pairs, near_dedup.VALUES)) < (0.75 - share) / (1 - share)
    from_passage[1:2 * pairs:2] = from_passage[:2 * pairs:2]
    sigs[1:2 * pairs:2] = np.where(equal, sigs[:2 * pairs:2], sigs[1:2 * pairs:2])
    sigs = np.where(from_passage, passage, sigs)
    met = np.zeros(pairs, bool)
    for places in near_dedup.PLACES:
        low = sigs[:, places].astype(np.uint8)
        order = np.lexsort((*low.T[::-1], sigs[:, places[0]]))
        at = np.empty(n, np.int64)
        at[order] = np.arange(n)
        first, second = at[:2 * pairs:2], at[1:2 * pairs:2]
        met |= (abs(first - second) <= near_dedup.REACH) & (sigs[:2 * pairs:2, places[0]] == sigs[1:2 * pairs:2, places[0]])
    assert met.mean() > 0.999


@pytest.mark.parametrize("passage", [0, 30])
def test_sets_with_a_common_passage_are_linked_as_by_all_pairs(passage):
    rng = random.Random(passage)
    sets = []
    for _ in range(150):
        own = {rng.randrange(100, 10**6) for _ in range(rng.randint(1, 40))}
        if sets and rng.random() < 0.5:
            near = rng.choice(sets)
            own = set(rng.sample(sorted(near), max(1, len(near) * rng.randint(70, 100) // 100)))
        sets.append(own | set(range(passage)))
    groups = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if 4 * len(a & b) >= 3 * len(a | b) and groups[i] != groups[j]:
                old, new = sorted((groups[i], groups[j]), reverse=True)
                groups = [new if g == old else g for g in groups]
    links = near_dedup.compare_sets(
        np.arange(len(sets)), np.array([x for s in sets for x in sorted(s)], np.uint64), np.array([len(s) for s in sets]))
    found = Forest(len(sets))
    for a, b in zip(*links, strict=True):
        found.join(a, b)
    assert found.roots().tolist() == groups
    assert 1 < len(set(groups)) < len(sets)


@pytest.mark.parametrize("seed", [3, 4])
def test_repeated_passages_go_where_an_earlier_document_has_them(spark, seed):
    rows = make(seed)
    first: dict[tuple, int] = {}
    for doc_id, text, *_ in rows:
        w = words(text)
        for i in range(len(w) - 12):
            first.setdefault(tuple(w[i:i + 13]), doc_id)
    expected = {}
    for doc_id, text, *_ in rows:
        w = words(text)
        gone = {i + j for i in range(len(w) - 12) if first[tuple(w[i:i + 13])] < doc_id for j in range(13)}
        expected[doc_id] = (len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone))
    docs = spark.createDataFrame([*rows, (None, rows[0][1], *rows[0][2:])], SCHEMA).repartition(4)
    found = {r.doc_id: (r.n_words, r.n_removed, r.text) for r in substring_dedup.remove_repeats(docs).collect()}
    assert found.pop(None) == (len(words(rows[0][1])), 0, " ".join(words(rows[0][1])))
    assert found == expected


def test_mix_meets_its_targets(spark):
    rows = make(5)
    docs = spark.createDataFrame(rows, SCHEMA)
    found = source_mix.plan(docs).select("row.doc_id", "row.source", "size", "source_size", "target", "taken")
    got = found.collect()
    assert sorted(got, key=str) == sorted(found.collect(), key=str)
    total = sum(len(words(r[1])) for r in rows)
    assert {r.doc_id: r.size for r in got} == {r[0]: len(words(r[1])) for r in rows}
    by_source = {}
    for r in got:
        assert 0 <= r.taken <= 2 * r.size
        by_source.setdefault(r.source, []).append(r)
    level = None
    weights = dict(zip(sorted((s for s in by_source if s is not None)), (3, 1, 2), strict=False)) | {None: 3}
    for source, held in by_source.items():
        target = held[0].target
        assert held[0].source_size == sum(r.size for r in held)
        assert abs(sum(r.taken for r in held) - target) <= 1
        if target < 2 * held[0].source_size - 1e-6:  # sources below their cap share one level
            assert level is None or abs(level - target / weights[source]) < 1e-6
            level = target / weights[source]
    assert abs(sum(held[0].target for held in by_source.values()) - 1.5 * total) < 1e-6
    drawn = source_mix.draw(docs)
    assert drawn.columns == docs.columns
    assert sum(len(words(r.text)) for r in drawn.collect()) == sum(r.taken for r in got)


def test_a_document_taken_in_part_keeps_its_lines(spark):
    text = "  é one\n\ntwo\tthree  four\nfive six 😀 eight nine"
    docs = spark.createDataFrame([(1, text, "en", "s", "x", 1, 2, 3)], SCHEMA)
    drawn = sorted(r.text for r in source_mix.draw(docs, share=1.5).collect())
    assert drawn == ["  é one\n\ntwo\tthree  four", text]


def test_secrets_and_their_owners(spark):
    # Credentials below are made up for this test.
    live, copied = "Zx81kQp0Ls7vN3dR5tYw9aBc", "Ex4mpleKeyFromTheManual00"
    texts = [
        ("s1", f"é 😀 password = \"abcdef0123456789\" and token=short, token: secret: abcdefabcdef AKIA{'A1' * 7} AKIA123"),
        ("s1", f"key {live}"), ("s2", copied), ("s3", copied), ("s4", copied), (None, None), ("s1", ""), ("s1", "API_KEY='0123456789ab'0123456789abcdef0"),
    ]
    docs = spark.createDataFrame([(i, t, "en", s, "x", 1, 2, 3) for i, (s, t) in enumerate(texts)], SCHEMA)
    found = {r.doc_id: r.secrets for r in secret_scan.scan(docs).collect()}
    assert len(found) == len(texts)
    pattern = re.compile(secret_scan.KINDS["assign"][0], re.ASCII)
    for i, (_, text) in enumerate(texts):
        text = text or ""
        expected = [(m.start(), "assign", m.end()) for m in pattern.finditer(text) if len(m[2]) >= 12]
        expected += [(m.start(), "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
        expected += [(m.start(), "hex", m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
        assert sorted((s.start, s.kind, s.end) for s in found[i] if s.kind != "key") == sorted(expected)
    assert [(s.kind, s.live) for s in found[1]] == [("key", True)]
    assert not found[2] and not found[3] and not found[4]
    masked = {r.doc_id: r.text for r in secret_scan.mask(docs).collect()}
    assert masked[1] == "key [secret]" and masked[2] == copied and masked[5] is None
    assert masked[0].startswith("é 😀 [secret]\" and token=short") and "AKIAA1" not in masked[0]


def test_rows_without_or_with_equal_ids_are_masked_by_their_own_text(spark):
    # Credentials below are made up for this test.
    secret = "password=abcdefgh01234567"
    texts = [(None, f"a {secret}"), (None, f"some longer text {secret} end"), (None, "clean words that stay as they are"),
             (1, f"b {secret}"), (1, f"another text {secret}"), (1, f"b {secret}")]
    docs = spark.createDataFrame([(i, t, "en", "s", "x", 1, 2, 3) for i, t in texts], SCHEMA)
    found = sorted((r.doc_id or 0, r.text) for r in secret_scan.mask(docs).collect())
    assert found == sorted((i or 0, t.replace(secret, "[secret]")) for i, t in texts)


def test_quality_counts_and_guaranteed_cutoffs(spark):
    counts = {r.doc_id: r for r in quality_rules.count(spark.createDataFrame(make(6), SCHEMA), ["doc_id"]).collect()}
    for doc_id, text, *_ in make(6):
        w = words(text)
        places: dict[tuple, list[int]] = {}
        for i in range(len(w) - 2):
            places.setdefault(tuple(w[i:i + 3]), []).append(i)
        repeated = {i + j for at in places.values() if len(at) > 1 for i in at for j in range(3)}
        lines = [x for x in (text or "").split("\n") if words(x)]
        r = counts[doc_id]
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (
            len(w), sum(map(len, w)), len(lines) - len(set(lines)), len(repeated))
    rng = random.Random(7)
    good = [" ".join(f"w{rng.randrange(9999)}" for _ in range(60)) for _ in range(700)]
    bad = [" ".join(f"w{rng.randrange(9999)}###" for _ in range(60)) for _ in range(200)]
    docs = spark.createDataFrame([(i, t, "en", "s", "x", 1, 2, 3) for i, t in enumerate(good + bad)], SCHEMA)
    labels = spark.createDataFrame([(i, int(i < 700)) for i in range(900)], "doc_id bigint, quality int")
    verdicts = {r.doc_id: r.kept for r in quality_rules.judge(docs, labels).collect()}
    assert all(verdicts[i] == (i < 700) for i in verdicts)
    few = quality_rules.judge(docs, labels.where("doc_id % 30 = 0"))  # too few labels to promise anything
    assert few.where("kept").count() == 900
    assert quality_rules.keep_good(docs, labels).columns == docs.columns


def test_binomial_tail_equals_the_sum():
    from math import comb

    for n, p in ((10, 0.3), (200, 0.01), (500, 0.05)):
        for k in (0, 1, n // 20, n // 2, n):
            exact = sum(comb(n, i) * p**i * (1 - p) ** (n - i) for i in range(k + 1))
            assert quality_rules.binomial_tail(k, n, p) == pytest.approx(exact, rel=1e-9)


def test_compression_tells_unseen_documents_apart(spark):
    rng = random.Random(8)
    syllables = ["an", "ther", "ing", "on", "ed", "is", "wa", "th"]
    word = lambda: "".join(rng.choice(syllables) for _ in range(rng.randint(1, 4)))
    good = [" ".join(word() for _ in range(80)) for _ in range(300)]
    bad = [" ".join(word().upper() + "!!" for _ in range(80)) for _ in range(300)]
    rows = [(i, t, "en", "s", "x", 1, 2, 3) for i, t in enumerate([t for pair in zip(good, bad, strict=True) for t in pair] + [None, ""])]
    docs = spark.createDataFrame(rows, SCHEMA)
    labels = spark.createDataFrame([(i, 1 - i % 2) for i in range(0, 400)], "doc_id bigint, quality int")
    scores = {r.doc_id: r.score for r in compression_quality.score(docs, labels).collect()}
    assert len(scores) == len(rows) and all(0 <= s <= 1 for s in scores.values())
    assert sum((scores[i] >= 0.5) == (i % 2 == 0) for i in range(400, 600)) >= 190
    only_good = compression_quality.score(docs, labels.where("quality = 1"))
    assert {r.score for r in only_good.collect()} == {1.0}
    assert {r.score for r in compression_quality.score(docs, labels.where("false")).collect()} == {0.5}


def test_empty_tables(spark):
    docs, labels = spark.createDataFrame([], SCHEMA), spark.createDataFrame([], "doc_id bigint, quality int")
    assert near_dedup.group(docs).count() == 0
    assert near_dedup.keep_first(docs).count() == 0
    assert substring_dedup.remove_repeats(docs).count() == 0
    assert source_mix.plan(docs).count() == 0
    assert secret_scan.mask(docs).count() == 0
    assert quality_rules.keep_good(docs, labels).count() == 0
    assert compression_quality.score(docs, labels).count() == 0


def test_digest_of_kept_words_is_that_of_the_text(spark):
    docs = spark.createDataFrame([(1, "a  b\nc", "en", "s", "x", 1, 2, 3)], SCHEMA)
    text = substring_dedup.remove_repeats(docs).first().text
    assert hashlib.sha256(text.encode()).hexdigest() == hashlib.sha256(b"a b c").hexdigest()


def test_bad_documents_may_all_be_long(spark):
    rng = random.Random(12)
    # Made up for the test: good prose in short texts, junk in texts of more than 60,000 characters.
    good = [" ".join(rng.choice(["the", "river", "ran", "past", "our", "old", "house", "and", "fields"]) for _ in range(80)) for _ in range(40)]
    bad = ["".join(rng.choice("#$%&XQZ 0987") for _ in range(200)) * 310 for _ in range(40)]
    docs = spark.createDataFrame(list(enumerate(good + bad)), "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, int(i < 40)) for i in range(80)], "doc_id bigint, quality int")
    scores = {r.doc_id: r.score for r in compression_quality.score(docs, labels).collect()}
    assert min(scores[i] for i in range(40)) > max(scores[i] for i in range(40, 80))


def test_a_key_in_many_repositories_of_one_owner_is_a_copy(spark):
    key = "Zx81kQp0Ls7vN3dR5tYw9aBc"  # made up for the test
    docs = spark.createDataFrame([(i, f"key {key}", "one", f"r{i}") for i in range(9)], "doc_id bigint, text string, source string, lang string")
    assert all(not r.secrets for r in secret_scan.scan(docs).collect())
    assert all(r.secrets[0].live for r in secret_scan.scan(docs.where("doc_id < 5")).collect())
