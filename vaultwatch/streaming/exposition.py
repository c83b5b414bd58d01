"""Parsing collector text continuously as archived lines arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vaultwatch.operators.exposition import QUARANTINE_COLUMNS, SAMPLE_COLUMNS, parse_lines
from vaultwatch.sources.landing import replace_partitions

LANDED = (
    "file string, line_no int, line string, metric string, instance string, name string, level string, status string, value double, "
    "ts timestamp, valid boolean, batch_id long")


def stream_exposition_ingest(lines: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Parse each micro-batch of lines once and land it below ``path``, by whether lines are valid and by batch.

    A batch that reruns after a failure replaces its own partitions, and the file source's
    checkpoint hands every file to one batch only.  So no line is lost or emitted twice across
    restarts, and nothing is held on executors between batches.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        replace_partitions(parse_lines(batch).withColumn("batch_id", F.lit(batch_id).cast("long")), path, ["valid", "batch_id"])

    return (
        lines.writeStream.foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"processingTime": "30 seconds"}))
        .start()
    )


def landed_samples(spark: SparkSession, path: str) -> DataFrame:
    """The samples that the stream has landed."""
    return spark.read.schema(LANDED).parquet(path).where("valid").select(*SAMPLE_COLUMNS)


def landed_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """The lines that the stream has found to be no samples."""
    return spark.read.schema(LANDED).parquet(path).where("not valid").select(*QUARANTINE_COLUMNS)
