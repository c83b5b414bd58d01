"""Landing tables: partitioned Parquet writes that a rerun replaces, never doubles."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultwatch.functions.time import utc_day


def replace_table(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Write ``df`` as the whole table at ``path``, partitioned; a rerun replaces it."""
    df.write.mode("overwrite").partitionBy(*partition_by).parquet(path)


def replace_days(days: dict[dt.date, DataFrame], path: str) -> None:
    """Write the rows of each day as the whole table at ``path``, partitioned by ``day``; a rerun replaces it.

    Rows that are known to be of one day need no sort by day, which a partitioned write makes.
    """
    for df in list(days.values())[:1]:
        replace_table(df.limit(0).withColumn("day", F.lit(None).cast("date")), path, ["day"])
    for day, df in days.items():
        df.write.mode("overwrite").parquet(f"{path.rstrip('/')}/day={day.isoformat()}")


def replace_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Write ``df`` into the table at ``path``; partitions that it has rows for are replaced, others stay."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by).parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, asked of the Hadoop file system that serves it."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def append_new_rows(df: DataFrame, path: str, day: str) -> None:
    """Add the rows of ``df`` that the table at ``path``, partitioned by ``day``, does not hold yet.

    Rows are compared in all columns, nulls equal to nulls, with the stored days between
    the first and the last day of ``df``.  Stored files are never rewritten: a load that
    is repeated, overlaps an earlier one or follows a broken one adds only what is missing.
    """
    spark = df.sparkSession
    new = df.distinct()
    if path_exists(spark, path):
        first, last = df.agg(F.min(day), F.max(day)).first()
        stored = spark.read.schema(df.schema).parquet(path).where(F.col(day).between(F.lit(first), F.lit(last)))
        stored = stored.select(*[F.col(c).alias(f"stored_{c}") for c in df.columns])
        same = [F.col(c).eqNullSafe(F.col(f"stored_{c}")) for c in df.columns]
        new = new.join(stored, same, "left_anti")
    # Evens out the files: small days share a task, a large day is split over many.
    new.hint("rebalance", F.col(day)).write.mode("append").partitionBy(day).parquet(path)


def write_history(history: DataFrame, path: str) -> None:
    """Store timestamped samples by UTC day; stored rows are never doubled."""
    append_new_rows(history.withColumn("day", utc_day("ts")), path, "day")
