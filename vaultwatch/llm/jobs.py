"""Ready-made corpus jobs ``(spark, tables_dir)`` with production settings."""

from __future__ import annotations

import os
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultwatch.llm import byte_codec as B
from vaultwatch.llm import compression_quality as C
from vaultwatch.llm import merkle as K
from vaultwatch.llm import near_dedup as N
from vaultwatch.llm import piece_codec as P
from vaultwatch.llm import quality_rules as Q
from vaultwatch.llm import secret_scan as X
from vaultwatch.llm import source_mix as M
from vaultwatch.llm import substring_dedup as S
from vaultwatch.llm import token_alignment as A
from vaultwatch.llm import token_files as E
from vaultwatch.llm import vector_dedup as V
from vaultwatch.llm.storage import new_path, settle


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents pass the quality rules, with the counts behind the verdict."""
    found = Q.judge(table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels"))
    return found.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                        "base_failed", "kept", "failed_rules")


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return N.group(table(spark, tables_dir, "documents"))


def without_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without passages that earlier documents hold."""
    found = S.remove_repeats(table(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words taken of every document when sources are mixed 3 : 1 : 2 at 150% of the corpus."""
    found = M.plan(table(spark, tables_dir, "documents"))
    return found.select("row.doc_id", "size", "source_size", "target", "taken")


def secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Places of the secrets in every document, with how many of them look live."""
    found = X.scan(table(spark, tables_dir, "documents"))
    base = F.filter("secrets", lambda s: s["kind"] != "key")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    return found.select(
        "doc_id", count("assign"), count("access"), count("hex"), F.sha2(X.listed(base), 256).alias("base_sha256"),
        X.listed(F.col("secrets")).alias("spans"), F.size(F.filter("secrets", lambda s: s["live"])).alias("n_live"))


def token_files(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Where every document's token ids lie in the written shards, with their checksum."""
    path = new_path(spark)
    E.write(table(spark, tables_dir, "documents"), path, tokenizer or f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json", 1)

    return E.read(spark, path).select("doc_id", "start", F.size("ids").cast("bigint").alias("n_tokens"), F.col("crc32").alias("ids_crc32"))


def piece_round_trip(spark: SparkSession, tables_dir: str, model: str | None = None) -> DataFrame:
    """Digests of every document's piece ids and of the text that they decode to."""
    model = model or f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model"
    found = P.encode(table(spark, tables_dir, "documents"), model, decoded=True)
    return found.select("doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
                        F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))


def byte_round_trip(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Digests of every document's byte-level ids and of the text that they decode to."""
    tokenizer = tokenizer or f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    found = B.encode(table(spark, tables_dir, "documents"), tokenizer, decoded=True)
    return found.select("doc_id", F.size("ids").cast("bigint").alias("n_tokens"), F.sha2("packed", 256).alias("ids_sha256"),
                        F.sha2("text", 256).alias("decoded_sha256"))


def manifest_proofs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in a Merkle manifest, and whether a copy with some texts in small letters still agrees."""
    docs = table(spark, tables_dir, "documents")
    tampered = F.when(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.translate("text", ascii_uppercase, ascii_lowercase)).otherwise(F.col("text"))
    found = K.prove(K.build(docs, K.digest(*(tampered if c == "text" else F.col(c) for c in K.COLUMNS))))
    return found.select("doc_id", "leaf", "subroot", "root", F.sha2("proof", 256).alias("proof_sha256"), "folded_root",
                        (F.col("folded_root") == F.col("root")).alias("verified"))


def token_alignment(spark: SparkSession, tables_dir: str, tokenizer: str | None = None, model: str | None = None) -> DataFrame:
    """How byte-level and piece tokens line up in every document, and how common its links are."""
    tokenizer = tokenizer or f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    model = model or f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model"
    groups = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    found = A.align(table(spark, tables_dir, "documents"), tokenizer, model)
    found = settle(found.select("doc_id", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"), groups.alias("groups_sha256"), "links"))
    return A.rate(found, tokenizer, model).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def compression_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality score of every document, learned without a fifth of the labels."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = table(spark, tables_dir, "labels").where(~held_out)
    found = C.score(table(spark, tables_dir, "documents"), labels)
    return found.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every embedding."""
    return V.group(table(spark, tables_dir, "embeddings"))
