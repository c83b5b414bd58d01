r"""Secrets in documents, with who else holds them across the corpus.

Three kinds of secrets are always reported: values assigned to a telling name, access key
ids, and long runs of hexadecimal digits.  Other key-like words are candidates only.  The
hashes of all candidates are counted by distinct owners and repositories over the whole
corpus: what many owners or many repositories hold is a copied example, what few hold looks
live, and only live candidates are reported as well (kind ``key``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vaultwatch.llm.storage import settle

#: Kind: pattern, group that holds the value, and pattern that a value must match.
KINDS = {
    "assign": (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, r"^.{12}"),
    "access": (r"AKIA[A-Z0-9]{14,}", 0, ""),
    "hex": (r"[0-9a-f]{16,}", 0, ""),
    "key": (r"[A-Za-z0-9_-]{24,}", 0, r"^(?=.*[0-9])(?=.*[a-z])(?=.*[A-Z])"),
}
BASE = ("assign", "access", "hex")
#: A secret that more owners or more repositories than this hold is a copied example.
MAX_OWNERS, MAX_REPOSITORIES = 2, 5
MASK = "[secret]"


def candidates(docs: DataFrame, owner: str, repository: list[str], names: list[str]) -> DataFrame:
    """A row per match: ``row`` (number of the input row), ``kind, start, end, hash`` and its holders."""

    def matches(kind: str) -> Column:
        pattern, group, _ = KINDS[kind]
        text, regex = F.col("text"), F.lit(pattern)
        # The text between matches gives their places, in characters.
        return F.when(text.rlike(pattern), F.struct(
            F.lit(kind).alias("kind"), F.transform(F.split(text, pattern, -1), F.length).alias("gap"),
            F.transform(F.regexp_extract_all(text, regex, F.lit(0)), F.length).alias("length"),
            F.regexp_extract_all(text, regex, F.lit(group)).alias("value")))

    found = settle(docs.select(
        F.monotonically_increasing_id().alias("row"), F.struct(*names).alias("names"), F.col(owner).alias("owner"),
        F.struct(*repository).alias("repository"), F.array_compact(F.array(*map(matches, KINDS))).alias("found")))
    so_far = Window.partitionBy("row", "kind").orderBy("pos")
    each = (
        found.select("row", "owner", "repository", F.explode("found").alias("found"))
        .select("row", "owner", "repository", "found.kind", F.posexplode(F.arrays_zip("found.gap", "found.length", "found.value")))
        .where("col.length is not null")
        .select("row", "owner", "repository", "kind", "pos", "col.*")
        .withColumn("end", F.sum(F.col("gap") + F.col("length")).over(so_far))
    )
    holds = F.lit(False)
    for kind, (_, _, rule) in KINDS.items():
        holds = holds | ((F.col("kind") == kind) & F.col("value").rlike(rule))
    each = each.where(holds).select("row", "owner", "repository", "kind", (F.col("end") - F.col("length")).alias("start"),
                                    "end", F.xxhash64("value").alias("hash"))
    return found.select("row", "names"), settle(each)


def scan(docs: DataFrame, owner: str = "source", repository: tuple[str, ...] = ("source", "lang"),
         names: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The secrets of every document.

    Returns a row per input row: the columns ``names``, ``secrets`` (array of ``start, rank, kind, end,
    live`` in order; places count characters, the end is exclusive) with ``live`` false for
    values that more than two owners or five repositories hold.  A null text has no secrets, a null owner is an
    owner like others, and repeated rows are scanned each for itself.
    """
    rows, each = candidates(docs, owner, list(repository), list(names))
    # Copies within an owner are merged before they meet, so a value in very many documents is one row per owner.
    held = each.select("hash", "owner", "repository").distinct().groupBy("hash").agg(
        F.countDistinct(F.struct("owner")).alias("owners"), F.count(F.lit(1)).alias("repositories"))
    live = (F.col("owners") <= MAX_OWNERS) & (F.col("repositories") <= MAX_REPOSITORIES)
    rank = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind"))
    secrets = (
        each.join(held, "hash").where(F.col("kind").isin(*BASE) | live).groupBy("row")
        .agg(F.sort_array(F.collect_list(F.struct("start", rank.alias("rank"), "kind", "end", live.alias("live")))).alias("secrets"))
    )
    return rows.join(secrets, "row", "left").select("names.*", F.coalesce("secrets", F.array().cast(
        secrets.schema["secrets"].dataType)).alias("secrets"))


def listed(secrets: Column) -> Column:
    """Secrets as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def masked(text: Column, secrets: Column) -> Column:
    """The text with each secret, or run of overlapping ones, replaced by a mark."""
    start = F.struct(F.lit(0).cast("bigint").alias("at"), F.lit("").alias("out"))

    def add(done: Column, s: Column) -> Column:
        gap = F.substring(text, (done["at"] + 1).cast("int"), (s["start"] - done["at"]).cast("int"))
        return F.struct(F.greatest(done["at"], s["end"]).alias("at"),
                        F.when(s["start"] < done["at"], done["out"]).otherwise(F.concat(done["out"], gap, F.lit(MASK))).alias("out"))

    return F.aggregate(secrets, start, add, lambda done: F.concat(
        done["out"], F.substring(text, (done["at"] + 1).cast("int"), F.length(text))))


def mask(docs: DataFrame) -> DataFrame:
    """The documents with their secrets masked, each row by its own text, also where ``doc_id`` repeats or is null."""
    # Equal texts have equal secrets; the id keeps a text in very many documents from meeting in one task.
    texts = docs.select("doc_id", "text", "source", "lang", F.sha2("text", 256).alias("digest"))
    found = scan(texts, names=("doc_id", "digest")).where(F.size("secrets") > 0)
    found = found.groupBy(F.col("doc_id").alias("of"), "digest").agg(F.first("secrets").alias("secrets"))
    row = docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("row"))
    joined = row.join(found, F.col("row.doc_id").eqNullSafe(F.col("of")) & (F.sha2("row.text", 256) == F.col("digest")), "left")
    text = F.when(F.col("secrets").isNull(), F.col("row.text")).otherwise(masked(F.col("row.text"), F.col("secrets")))
    return joined.select(*((text if c == "text" else F.col("row")[c]).alias(c) for c in docs.columns))
