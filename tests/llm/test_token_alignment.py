"""Alignment of two tokenizers against a plain walk over the libraries' tokens."""

from __future__ import annotations

import os
import random
from collections import Counter

import pytest

from tests.conftest import spark
from tests.llm.test_codecs_and_vectors import made_up_texts, tokenizer_dir
from vaultwatch.llm import token_alignment
from vaultwatch.llm.byte_codec import byte_letters
from vaultwatch.llm.storage import settle


def plain_groups(a: list[tuple[int, bytes]], b: list[tuple[int, bytes]]) -> list[tuple[list[int], list[int]]]:
    """Tokens between the places where both sides end one."""
    ends = []
    for side in (a, b):
        total = 0
        ends.append({(total := total + len(data)): i for i, (_, data) in enumerate(side)})
    out, x, y = [], 0, 0
    for end in sorted(ends[0].keys() & ends[1].keys()):
        i, j = ends[0][end] + 1, ends[1][end] + 1
        out.append(([t for t, _ in a[x:i]], [t for t, _ in b[y:j]]))
        x, y = i, j
    return out


def test_alignment_equals_a_plain_walk(spark, tokenizer_dir):
    import sentencepiece
    from tokenizers import Tokenizer

    paths = f"{tokenizer_dir}/byte_bpe_50k.json", f"{tokenizer_dir}/piece_bpe_32k.model"
    left, right = Tokenizer.from_file(paths[0]), sentencepiece.SentencePieceProcessor(model_file=paths[1])
    left.encode_special_tokens = True
    letters = byte_letters()

    def spell(i: int) -> bytes:
        piece = right.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if right.is_byte(i) else piece.replace("▁", " ").encode()

    texts = made_up_texts(5, 500) + ["the thing " * 20_000]
    random.Random(1).shuffle(texts)
    want = {}
    for i, text in enumerate(texts):
        a = [(t, bytes(letters[c] for c in left.id_to_token(t))) for t in left.encode(" " + text, add_special_tokens=False).ids] if text else []
        b = [(t, spell(t)) for t in right.encode(text)] if text else []
        whole = (" " + text).encode() if text else b""
        want[i] = (a, b, plain_groups(a, b)) if b"".join(d for _, d in a) == whole == b"".join(d for _, d in b) else ([], [], [])
    counts = Counter((x[-1], y[-1]) for *_, groups in want.values() for x, y in groups)
    highest = Counter()
    for (_, y), n in counts.items():
        highest[y] = max(highest[y], n)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").repartition(3)
    aligned = settle(token_alignment.align(docs, *paths))
    found = {r.doc_id: r for r in token_alignment.rate(aligned, *paths).collect()}
    assert len(found) == len(texts)
    for i, (a, b, groups) in want.items():
        r, links = found[i], [(x[-1], y[-1]) for x, y in groups]
        text = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups)
        assert (r.n_a, r.n_b, r.n_groups, r.groups) == (len(a), len(b), len(groups), text)
        assert (r.n_best, r.count_sum) == (sum(counts[k] == highest[k[1]] for k in links), sum(counts[k] for k in links))
    none = settle(token_alignment.align(docs.where("false"), *paths))
    assert token_alignment.rate(none, *paths).count() == 0
