"""Mixing document sources to target weights by capped water-filling.

Every source gets its weight's share of the mix, but at most ``max_epochs`` times its own
words; what a capped source cannot take is shared out again by weight until no source is
above its cap.  A source then repeats all its documents whole, and a seeded part of them once
more, of which one document per source is cut so that the words come out even.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vaultwatch.llm.storage import settle

WORD = r"[^\x20\x09-\x0D]+"
#: Groups that a source's documents are dealt into by their seeded order; running sums over
#: the groups of a source and over the documents of a group replace one over the source.
DEALS = 4096


def n_words(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def fill(sources: DataFrame, total: float) -> float:
    """The level at which ``sum(least(cap, level * weight))`` is ``total``; needs sum(cap) >= total."""
    level = 0.0
    while True:
        capped = F.col("cap") <= level * F.col("weight")
        full, free = sources.agg(F.sum(F.when(capped, F.col("cap"))), F.sum(F.when(~capped, F.col("weight")))).first()
        raised = (total - (full or 0.0)) / free if free else level
        if raised <= level:
            return level
        level = raised


def plan(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, max_epochs: float = 2.0,
         seed: int = 17) -> DataFrame:
    """What the mix takes of each document.

    Sources in code-point order, null last, take the ``weights`` in turn, repeating.  The mix
    has ``share`` times the words of all documents, which must not exceed ``max_epochs``.
    Returns a row per input row: ``row`` (the input row), ``size`` (its words, 0 for a null
    text), ``source_size``, ``target`` (words wanted of the source) and ``taken`` (words
    taken of the document, repeats counted).  Repeated rows are documents of their own.
    Reruns with one ``seed`` agree; empty input gives an empty result.
    """
    if not 0 <= share <= max_epochs:
        raise ValueError("share must lie between 0 and max_epochs")
    turn = F.xxhash64(F.lit(seed), "doc_id")
    sized = docs.select(
        F.struct(*(docs[c] for c in docs.columns)).alias("row"), F.coalesce("source", F.lit("")).alias("name"),
        F.col("source").isNull().alias("unnamed"), n_words(F.col("text")).alias("size"), turn.alias("turn"),
        F.pmod(turn, F.lit(DEALS)).alias("deal"), "doc_id")
    key = ["name", "unnamed"]
    deals = settle(sized.groupBy(*key, "deal").agg(F.sum("size").alias("held")))
    sources = deals.groupBy(*key).agg(F.sum("held").alias("source_size"))
    place = F.row_number().over(Window.orderBy("unnamed", "name")) - 1  # a row per source
    sources = settle(sources.withColumn("weight", F.element_at(
        F.array(*(F.lit(float(w)) for w in weights)), (place % len(weights) + 1).cast("int")))
        .withColumn("cap", max_epochs * F.col("source_size")))
    total = share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    level = fill(sources, total)
    sources = sources.select(*key, "source_size", F.least("cap", level * F.col("weight")).alias("target"))
    before = F.sum("held").over(Window.partitionBy(*key).orderBy("deal")) - F.col("held")
    deals = deals.join(sources, key).select(*key, "deal", "source_size", "target", before.alias("before"))
    deal = Window.partitionBy(*key, "deal").orderBy("turn", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    reached = F.col("before") + F.sum("size").over(deal) - F.col("size")
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    rest = F.round("target").cast("bigint") - whole * F.col("source_size")
    return sized.join(deals, [*key, "deal"]).select(
        "row", "size", "source_size", "target",
        (whole * F.col("size") + F.greatest(F.lit(0), F.least("size", rest - reached))).alias("taken"))


def draw(docs: DataFrame, **settings) -> DataFrame:
    """The documents of the mix, repeats as rows of their own; the settings are those of :func:`plan`.

    A document that is taken in part keeps its text as given up to the last word taken.
    Documents without words are not in the mix.
    """
    size, taken = F.col("size"), F.col("taken")
    copies = F.sequence(F.lit(1), F.ceil(taken / size).cast("int"))
    planned = plan(docs, **settings).where((taken > 0) & (size > 0)).withColumn("copy", F.explode(copies))
    last = taken - (F.col("copy") - 1) * size
    parts = F.split("row.text", WORD, -1), F.regexp_extract_all("row.text", F.lit(WORD), F.lit(0))  # spaces before each word, and words
    length = sum(F.aggregate(F.slice(x, 1, last.cast("int")), F.lit(0), lambda n, part: n + F.length(part)) for x in parts)
    text = F.when(last >= size, F.col("row.text")).otherwise(F.substring("row.text", F.lit(1), length))
    return planned.select(*((text if c == "text" else F.col("row")[c]).alias(c) for c in docs.columns))
