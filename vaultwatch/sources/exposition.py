"""Exposition text files: one document per target, and archives of them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_exposition(lines: DataFrame, path: str) -> None:
    """Write one text file per target below ``path`` (``scrape_job=../instance=..``).

    Each target's lines are gathered into one task and written in ``line_no`` order;
    a rerun replaces the output.
    """
    (
        lines.repartition("scrape_job", "instance")
        .sortWithinPartitions("scrape_job", "instance", "line_no")
        .select("scrape_job", "instance", "line")
        .write.mode("overwrite")
        .partitionBy("scrape_job", "instance")
        .text(path)
    )


def read_target_files(spark: SparkSession, path: str) -> DataFrame:
    """The lines that :func:`write_exposition` wrote, each with its target; their order is not kept."""
    return spark.read.schema("line string, scrape_job string, instance string").option("lineSep", "\n").text(path)


def read_exposition_files(spark: SparkSession, path: str) -> DataFrame:
    """Archived documents as ``(file, line_no, line)``, one row per line.

    Each file is read whole (one collection's output) and split on ``\\n``; a
    trailing newline does not make an extra line.
    """
    docs = spark.read.option("wholetext", "true").text(path).select(
        F.input_file_name().alias("file"), F.col("value").alias("_doc")
    )
    body = F.regexp_replace(F.col("_doc"), r"\n\z", "")
    return docs.select("file", F.posexplode(F.split(body, "\n", -1)).alias("_i", "line")).select(
        "file", (F.col("_i") + 1).cast("int").alias("line_no"), "line"
    )
