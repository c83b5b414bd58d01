"""Intermediate tables in the shared folder of the session."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from vaultwatch.session import scratch_path


def new_path(spark: SparkSession) -> str:
    """A folder below ``spark.checkpoint.dir`` that does not exist yet."""
    return scratch_path(spark, "tables", uuid.uuid4().hex)


def settle(df: DataFrame) -> DataFrame:
    """Write ``df`` to a new folder below ``spark.checkpoint.dir`` and read it back.

    The result no longer depends on executors or on how it was made.
    """
    path = new_path(df.sparkSession)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
