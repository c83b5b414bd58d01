"""From raw documents to token ids: filter, deduplicate, mask secrets, mix, encode.

Each stage works on all documents that the one before it kept.  Its result is written to the
shared folder of the session and read again, so a stage never depends on how its input was made.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from vaultwatch.llm import near_dedup, piece_codec, quality_rules, secret_scan, source_mix
from vaultwatch.llm.jobs import table
from vaultwatch.llm.storage import settle


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the quality rules; the cutoffs come from labelled documents."""
    return quality_rules.keep_good(docs, table(spark, tables_dir, "labels"))


def keep_first(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_dedup.keep_first(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with their secrets masked."""
    return secret_scan.mask(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents of the mix, repeats as rows of their own."""
    return source_mix.draw(docs)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document."""
    return piece_codec.encode(docs, f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model")


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", keep_first),
    ("secrets", mask_secrets),
    ("source mix", mix_sources),
    ("piece ids", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the table of documents: ``doc_id, ids``."""
    docs = table(spark, tables_dir, "documents")
    for _, stage in STAGES:
        docs = settle(stage(spark, docs, tables_dir))
    return docs
