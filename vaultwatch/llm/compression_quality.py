"""Text quality from how well texts compress with a dictionary of good or of bad text.

Two zstandard dictionaries are trained, on labelled good and on labelled bad documents.  A text
that the good one compresses better resembles good text.  The difference of the compressed
sizes over their sum, together with how far the text compresses at all, is calibrated to the
chance that a document is good by a logistic curve.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultwatch.llm.storage import settle
from vaultwatch.llm.words import chunks

#: Bounds of the samples that are fitted on: documents per dictionary, characters of each of
#: them (longer ones give a stretch from anywhere in them), and documents of the calibration, for
#: which one label in four is set aside.  Every document is scored, whole.
PER_CLASS, LONGEST, CALIBRATION, ASIDE = 1000, 10_000, 20_000, 4
DICTIONARY_BYTES, LEVEL = 1 << 17, 3


def train(texts: list[bytes]) -> bytes:
    """A dictionary of the texts; of too few to train on, the texts themselves."""
    import zstandard

    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, texts, level=LEVEL, k=200, d=8).as_bytes()
    except zstandard.ZstdError:
        return b"\n".join(texts)[-DICTIONARY_BYTES:]


def compressed_sizes(docs: DataFrame, good: bytes, bad: bytes) -> DataFrame:
    """``doc_id``, compressed sizes of the text with either dictionary, and its size in bytes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zstandard

        packers = []
        for data in (good, bad):
            known = zstandard.ZstdCompressionDict(data)
            known.precompute_compress(level=LEVEL)
            packers.append(zstandard.ZstdCompressor(level=LEVEL, dict_data=known, write_content_size=False, write_dict_id=False))
        for batch, texts in chunks(batches):
            sizes = [[len(p.compress(t or b"")) for t in texts] for p in packers]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(s, pa.int64()) for s in sizes), pa.array([len(t or b"") for t in texts], pa.int64())],
                names=["doc_id", "good", "bad", "size"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, good bigint, bad bigint, size bigint")


def features() -> list[Column]:
    return [(F.col("bad") - F.col("good")) / (F.col("bad") + F.col("good")), F.log(F.col("good") / (F.col("size") + 1))]


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1e-3) -> list[float]:
    """Weights of 1 and the columns of ``x`` by Newton's method; the penalty keeps separable data finite."""
    mean, spread = x.mean(axis=0), x.std(axis=0) + 1e-9
    a = np.c_[np.ones(len(x)), (x - mean) / spread]
    w = np.zeros(a.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(a @ w, -30, 30)))
        step = np.linalg.solve((a * (p * (1 - p))[:, None]).T @ a + penalty * np.eye(len(w)), a.T @ (y - p) - penalty * w)
        w += np.clip(step, -2, 2)
    slopes = w[1:] / spread
    return [float(w[0] - slopes @ mean), *map(float, slopes)]


def score(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, score``: the chance that a document is good, learned from ``labels`` alone.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad).  A null text is empty and scored
    like one; a document with several labels is bad if one of them says so.  If one class has no
    documents, every score is the share of good labels, or 0.5 without labels.
    """
    labels = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    turn = F.xxhash64("doc_id")
    aside = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(ASIDE)) == 0
    if labels.where(aside).select("quality").distinct().count() < 2:
        aside = F.lit(None)  # too few labels to spare any: both steps use all
    samples = []
    for quality in (1, 0):
        picked = labels.where((F.col("quality") == quality) & ~F.coalesce(aside, F.lit(False))).orderBy(turn).limit(PER_CLASS).select("doc_id")
        begin = F.pmod(turn, F.greatest(F.length("text") - LONGEST, F.lit(0)) + 1) + 1
        texts = docs.where(F.length("text") > 0).join(F.broadcast(picked), "doc_id").select(
            "doc_id", F.substring("text", begin.cast("int"), F.lit(LONGEST)).alias("text"))
        samples.append([r.text.encode() for r in texts.orderBy("doc_id").collect()])
    if not all(samples):
        share = labels.agg(F.avg("quality")).first()[0]
        return docs.select("doc_id", F.lit(0.5 if share is None else float(share)).alias("score"))
    sizes = settle(compressed_sizes(docs, *map(train, samples)))
    known = sizes.join(labels.where(F.coalesce(aside, F.lit(True))), "doc_id").orderBy(F.desc(turn)).limit(CALIBRATION)
    data = np.array(known.select(*features(), "quality").collect(), float).reshape(-1, 3)
    weights = fit_logistic(data[:, :2], data[:, 2])
    level = sum((w * f for w, f in zip(weights[1:], features(), strict=True)), F.lit(weights[0]))
    return sizes.select("doc_id", (1 / (1 + F.exp(-level))).alias("score"))
