"""Token files, the piece codec, near-duplicate vectors, revisits and components."""

from __future__ import annotations

import os
import random
import time
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.conftest import spark
from vaultwatch.llm import byte_codec, piece_codec, revisits, token_files, vector_dedup
from vaultwatch.llm.components import smallest_reachable
from vaultwatch.llm.storage import new_path

PARTS = [" ", "  ", "\n", "a", "The", "'s", "ing", "X", "1", "23", "é", "É", "ß", "日本", "😀", "\t", ".", "),", "</s>", "<|endoftext|>",
         "<|ENDOFTEXT|>", "▁", "́", "Σ", "\x00", "≠"]


@pytest.fixture(scope="module")
def tokenizer_dir():
    path = os.environ.get("TOKENIZER_DIR")
    if not path:
        pytest.skip("TOKENIZER_DIR is not set")
    return path


def made_up_texts(seed: int, n: int) -> list[str | None]:
    rng = random.Random(seed)
    return [None, "", *("".join(rng.choice(PARTS) for _ in range(rng.randint(0, 40))) for _ in range(n)), "the thing, " * 5000]


@pytest.mark.parametrize("n", [0, 1, 7, 3000])
def test_shard_selects_every_document(n):
    rng = np.random.default_rng(n)
    sizes = rng.integers(1, 500, n)
    ids = rng.integers(0, 1 << (17 if n == 7 else 15), sizes.sum()).astype(np.uint32)
    shard = token_files.Shard(token_files.write_shard(ids, sizes))
    ends = np.cumsum(sizes)
    assert (shard.ends() == ends).all()
    for i in range(0, n, max(1, n // 50)):
        assert (shard.document(i) == ids[ends[i] - sizes[i]:ends[i]]).all()
    assert len(shard.low) + len(shard.high) <= n * (3 + shard.width) / 8 + 3


def test_token_files_hold_what_the_library_encodes(spark, tokenizer_dir):
    from tokenizers import Tokenizer

    name = f"{tokenizer_dir}/word_bpe_49k.json"
    texts = made_up_texts(1, 400)
    docs = spark.createDataFrame([(7 * i, t) for i, t in enumerate(texts)], "doc_id bigint, text string").repartition(6)
    path = new_path(spark)
    token_files.write(docs, path, name, 1)
    found = {r.doc_id: r for r in token_files.read(spark, path).collect()}
    library, start = Tokenizer.from_file(name), 0
    for i, text in enumerate(texts):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 1]
        assert (found[7 * i].start, list(found[7 * i].ids)) == (start, ids)
        start += len(ids)
    path = new_path(spark)
    token_files.write(docs.where("false"), path, name, 1)
    assert token_files.read(spark, path).count() == 0


def test_pieces_equal_the_library(spark, tokenizer_dir):
    import sentencepiece

    name = f"{tokenizer_dir}/piece_bpe_32k.model"
    library = sentencepiece.SentencePieceProcessor(model_file=name)
    texts = made_up_texts(2, 1500)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = {r.doc_id: r for r in piece_codec.decode(piece_codec.encode(docs, name), name).collect()}
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_eos=True)
        assert list(found[i].ids) == ids
        assert found[i].text == library.decode(ids)


    assert piece_codec.encode(docs.where("false"), name).count() == 0
    one_pass = {r.doc_id: (r.ids, r.text) for r in piece_codec.encode(docs, name, decoded=True).collect()}
    assert one_pass == {i: (r.ids, r.text) for i, r in found.items()}


def test_long_runs_of_spaces_take_little_time(tokenizer_dir):
    import sentencepiece

    name, text = f"{tokenizer_dir}/piece_bpe_32k.model", "a" + " " * 100_000 + "b"
    pieces = piece_codec.PieceModel(name)
    pieces.encode(["warm up"])
    start = time.perf_counter()
    ids, _ = pieces.encode([text])
    assert time.perf_counter() - start < 10
    assert ids.tolist() == sentencepiece.SentencePieceProcessor(model_file=name).encode(text, add_eos=True)


def test_byte_level_ids_equal_the_library(spark, tokenizer_dir):
    from tokenizers import Tokenizer

    name = f"{tokenizer_dir}/byte_bpe_50k.json"
    library = Tokenizer.from_file(name)
    texts = made_up_texts(6, 1500) + [" " * 50_000, "ab" * 30_000, "a" * 10_001, "\t \t x \n  y", "\x85\u3000 \u180e"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").withColumn("ids", F.lit("a name in use"))
    encoded = byte_codec.encode(docs, name, decoded=True)
    found = {r.doc_id: r for r in encoded.collect()}
    again = {r.doc_id: r.text for r in byte_codec.decode(encoded, name).collect()}
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert list(found[i].ids) == ids
        assert bytes(found[i].packed) == np.array(ids, "<u4").tobytes()
        assert found[i].text == again[i] == library.decode(ids, skip_special_tokens=False)
    assert byte_codec.encode(docs.where("false"), name).count() == 0


def test_vector_groups_equal_all_pairs(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(6, 24))
    rows = []
    for i in range(300):
        noise = rng.normal(size=24) * rng.choice([0.1, 0.25, 0.4])
        rows.append((i, [float(x) for x in (centres[i % 6] + noise) * 10.0 ** rng.integers(-3, 3)], int(i % 3)))
    rows += [(300 + i, rows[0][1], 0) for i in range(5)] + [(310, rows[0][1], None), (311, None, 0), (312, [0.0] * 24, 0),
             (313, [float("nan")] * 24, 0), (314, [float("inf")] * 24, 0), (315, [None] * 24, 0), (316, [], 0)]
    usable = [(i, np.array(v) / np.linalg.norm(v), label) for i, v, label in rows if i <= 309]
    links = {(a, b) for a, v, x in usable for b, w, y in usable if a != b and x == y and v @ w >= 0.93}
    up = {i: i for i, *_ in rows}
    for _ in rows:
        for a, b in links:
            up[a] = min(up[a], up[b])
    vectors = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int").repartition(4)
    found = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in vector_dedup.group(vectors).collect()}
    assert found == {i: (sum(a == i for a, _ in links), up[i], up[i] == i) for i, *_ in rows}
    assert vector_dedup.group(vectors.where("false")).count() == 0


def test_vectors_of_several_widths_are_grouped_by_width(spark):
    rows = [(0, [1.0, 0.0, 0.0], 0), (1, [1.0, 0.1, 0.0], 0), (2, [1.0, 0.0], 0), (3, [2.0, 0.1], 0), (4, [1.0, 0.0, 0.0, 0.0], 0),
            (5, [0.0, 1.0, 0.0], 0), (6, [3.0], 0), (7, [5.0], 0)]
    vectors = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int").coalesce(1)
    found = {r.vec_id: (r.n_links, r.component_id) for r in vector_dedup.group(vectors).collect()}
    assert found == {0: (1, 0), 1: (1, 0), 2: (1, 2), 3: (1, 2), 4: (0, 4), 5: (0, 5), 6: (1, 6), 7: (1, 6)}


def test_components_of_paths_stars_and_rings(spark):
    rng = random.Random(4)
    links = [(i, i + 1) for i in range(100, 160)] + [(200, 201 + i) for i in range(50)] + [(300 + i, 300 + (i + 1) % 9) for i in range(9)] + [(5, 5)]
    rng.shuffle(links)
    found = {r.node: r.component for r in smallest_reachable(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert found == {i: i // 100 * 100 for pair in links for i in pair if i != 5}


def test_revisits_find_the_latest_earlier_response(spark):
    start = datetime(2026, 1, 1)
    at = lambda hours: start + timedelta(hours=hours)
    page = "HTTP://Example.org:80/a?b=2&utm_source=x&a=1#top"
    rows = [
        (1, page, at(0), False, {"ETag": "1", "Content-Length": "90", "Server": "old"}),
        (2, "http://example.org/a?a=1&b=2", at(0.5), True, {"etag": "1", "Content-Length": "0", "server": "new"}),
        (3, page, at(5), True, {"ETag": "2"}),
        (4, page, at(6), False, {"ETag": "2", "Last-Modified": "m"}),
        (5, page, at(6), True, {"Last-Modified": "m"}),
        (6, page, at(9), True, None),
        (7, "http://example.org/other", at(9), True, {}),
        (8, None, at(9), True, {}),
        (9, page, None, True, {}),
        (10, "http://example.org/weak", at(0), False, {"ETag": 'W/"1"'}),
        (11, "http://example.org/weak", at(1), True, {"ETag": '"1"'}),
    ]
    captures = spark.createDataFrame(rows, "record_id bigint, url string, captured timestamp, revisit boolean, headers map<string,string>")
    found = {r.record_id: r for r in revisits.resolve(captures).collect()}
    assert {i: (r.refers_to, r.outcome) for i, r in found.items()} == {
        2: (1, "resolved"), 3: (1, "changed"), 5: (4, "resolved"), 6: (4, "resolved"), 7: (None, "missing"), 8: (None, "missing"), 9: (None, "missing"), 11: (10, "resolved")}
    assert found[2].headers == {"etag": "1", "content-length": "90", "server": "new"}
    assert found[2].url == "http://example.org/a?a=1&b=2"
    assert revisits.resolve(captures.where("false")).count() == 0
