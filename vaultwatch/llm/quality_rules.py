"""Quality rules whose cutoffs carry a guarantee.

Each rule rejects documents whose measure reaches a cutoff.  Cutoffs are chosen per
stratum (by default the language) on labelled documents: a cutoff may be used only if an
exact binomial test shows, with all tests of all strata and rules together at level
``error``, that the rules of a stratum reject at most a share ``risk`` of its good
documents.  Where labels are too few to show that, the rule is off.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vaultwatch.llm.storage import settle
from vaultwatch.llm.words import FIRST, SPACE, chunks, read_texts

SYMBOLS = np.zeros(256, bool)
SYMBOLS[list(b"#*$%&|<>")] = True
MARKS = np.zeros(256, bool)
MARKS[list(b"!?=~^_@+\\")] = True
UPPER = np.zeros(256, bool)
UPPER[65:91] = True
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_marks", "n_upper")
MIN_WORDS = 50
#: Measures, each growing with badness, as SQL over the counts.
RULES = {
    "symbols": "n_symbols / greatest(n_words, 1)",
    "marks": "n_marks / greatest(n_words, 1)",
    "capitals": "n_upper / greatest(word_chars, 1)",
    "repeated_lines": "n_dup_lines / greatest(n_lines, 1)",
    "repeated_words": "n_repeat_words / greatest(n_words, 1)",
}
#: Cutoffs lie on a grid of this many steps between 0 and 1, and at 1 for all beyond.
STEPS = 100


def measure(texts: list[bytes | None]) -> dict[str, np.ndarray]:
    """The counts of :data:`COUNTS` for each text."""
    t = read_texts(texts)
    lead = ((t.data & 0xC0) != 0x80) & ~SPACE[t.data]
    per_text = lambda flags: np.add.reduceat(flags, t.text_starts, dtype=np.int64)
    out = {"n_words": t.counts.astype(np.int64), "word_chars": per_text(lead)}
    out |= {k: per_text(table[t.data]) for k, table in (("n_symbols", SYMBOLS), ("n_marks", MARKS), ("n_upper", UPPER))}
    lines = [[x for x in (text or b"").split(b"\n") if x and not x.isspace()] for text in texts]
    out["n_lines"] = np.fromiter(map(len, lines), np.int64, len(lines))
    out["n_dup_lines"] = np.fromiter((len(x) - len(set(x)) for x in lines), np.int64, len(lines))
    h, at = t.runs(FIRST, 3)
    order = np.lexsort((h, t.text[at]))
    same = (np.diff(h[order]) == 0) & (np.diff(t.text[at][order]) == 0)
    twice = np.zeros(len(t.starts) + 2, bool)
    twice[at[order[1:][same]]] = twice[at[order[:-1][same]]] = True
    covered = twice[:-2].copy()
    covered[1:] |= twice[:-3]
    covered[2:] |= twice[:-4]
    out["n_repeat_words"] = np.bincount(t.text[covered], minlength=len(texts)).astype(np.int64)
    return out


def count(docs: DataFrame, keep: list[str]) -> DataFrame:
    """The columns ``keep`` and the counts of each document's whole text."""
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(*keep).schema]
                       + [f"{c} bigint" for c in COUNTS])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in chunks(batches):
            found = measure(texts)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(k) for k in keep), *(pa.array(found[c]) for c in COUNTS)], names=[*keep, *COUNTS])

    return docs.select(*keep, "text").mapInArrow(run, schema)


def binomial_tail(k: int, n: int, p: float) -> float:
    """P(X <= k) for X binomial (n, p): the incomplete beta function by its continued fraction."""
    if k >= n:
        return 1.0
    a, b, x = n - k, k + 1.0, 1.0 - p
    if x > (a + 1) / (a + b + 2):  # the fraction converges fast on the other side
        return 1.0 - _beta(b, a, p)
    return _beta(a, b, x)


def _beta(a: float, b: float, x: float) -> float:
    front = math.exp(math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b) + a * math.log(x) + b * math.log1p(-x))
    tiny = 1e-300
    c, d = 1.0, 1.0 / (1.0 - (a + b) * x / (a + 1) or tiny)
    f = d
    for m in range(1, 10_000_000):
        for step in (m * (b - m) * x / ((a + 2 * m - 1) * (a + 2 * m)),
                     -(a + m) * (a + b + m) * x / ((a + 2 * m) * (a + 2 * m + 1))):
            d = 1.0 / (1.0 + step * d or tiny)
            c = 1.0 + step / c or tiny
            f *= c * d
        if abs(c * d - 1.0) < 1e-14:
            break
    return front * f / a


def choose_cutoffs(counts: DataFrame, labels: DataFrame, stratum: str, risk: float, error: float) -> DataFrame:
    """A row per stratum and rule that may be used: ``stratum, rule, cutoff`` (in grid steps)."""
    good = labels.where("quality is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    grid = F.array(*(F.struct(F.lit(name).alias("rule"), step(sql).alias("step")) for name, sql in RULES.items()))
    tally = (
        counts.where(~base_failed()).select("doc_id", F.col(stratum).alias("stratum"), F.inline(grid))
        .join(good, "doc_id")
        .groupBy("stratum", "rule", "step")
        .agg(F.sum("quality").alias("good"), F.sum(1 - F.col("quality")).alias("bad"))
    )
    group = Window.partitionBy("stratum", "rule")
    above = group.orderBy(F.desc("step"))
    tally = tally.select(
        "stratum", "rule", F.col("step").alias("cutoff"), F.sum("good").over(group).alias("n"),
        F.sum("good").over(above).alias("lost"), F.sum("bad").over(above).alias("caught"), F.sum("bad").over(group).alias("n_bad"))
    tally = settle(tally)
    tests = max(1, tally.select("stratum", "rule").distinct().count())
    share = risk / len(RULES)

    @F.pandas_udf("double")
    def chance(lost: pd.Series, n: pd.Series) -> pd.Series:
        return pd.Series([binomial_tail(int(k), int(m), share) if m else 1.0 for k, m in zip(lost, n, strict=True)])

    # Within a rule the chance falls as the cutoff rises, so testing from the highest
    # cutoff down until the first failure needs no correction of its own.
    gain = F.col("caught") / F.col("n_bad") - 10 * F.col("lost") / F.col("n")
    return (
        tally.where("cutoff > 0 and caught > 0 and n > 0").withColumn("chance", chance("lost", "n"))
        .where(F.col("chance") <= error / tests).where(gain > 0)
        .groupBy("stratum", "rule").agg(F.max_by("cutoff", F.struct(gain, "cutoff")).alias("cutoff"))
    )


def step(sql: str):
    return F.floor(F.least(F.expr(sql), F.lit(1.0)) * STEPS)


def base_failed():
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def judge(docs: DataFrame, labels: DataFrame, stratum: str = "lang", risk: float = 0.05, error: float = 0.05) -> DataFrame:
    """Counts and verdict of every document.

    ``docs`` has ``doc_id``, ``text`` and the stratum column; ``labels`` has ``doc_id`` and
    ``quality`` (1 good, 0 bad).  Returns a row per input row with the counts,
    ``base_failed``, ``failed_rules`` and ``kept``.  A null text has no words and fails the
    base rule; a null stratum is a stratum of its own; documents labelled more than once
    count as bad if any label says so; without labels only the base rules reject.
    """
    counts = settle(count(docs, ["doc_id", stratum]))
    cutoffs = choose_cutoffs(counts, labels, stratum, risk, error)
    wide = cutoffs.groupBy("stratum").agg(F.map_from_entries(F.collect_list(F.struct("rule", "cutoff"))).alias("cutoffs"))
    failed = F.array_compact(F.array(*(
        F.when(step(sql) >= F.col("cutoffs")[name], F.lit(name)) for name, sql in RULES.items())))
    return (
        counts.join(wide, counts[stratum].eqNullSafe(wide["stratum"]), "left")
        .select(*counts.columns, base_failed().alias("base_failed"), failed.alias("failed_rules"))
        .withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0))
    )


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that pass, with all their columns."""
    kept = judge(docs, labels).where("kept").select("doc_id")
    return docs.join(kept, docs["doc_id"].eqNullSafe(kept["doc_id"]), "left_semi")
