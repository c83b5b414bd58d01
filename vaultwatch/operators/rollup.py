"""Stored samples condensed to longer periods."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultwatch import schema as S

HOUR = 3_600_000_000


def period_start(time: str, micros: int) -> Column:
    """Start of the UTC period of that length that holds an instant."""
    return F.timestamp_micros((F.floor(F.unix_micros(time) / micros) * micros).cast("long"))


def hourly_rollup(history: DataFrame) -> DataFrame:
    """One row per series and UTC hour: number, extremes and sum of its samples, and the last one.

    Repeated rows are one sample.  NaN counts as a sample and can be the last value, but is left
    out of extremes and sum, which are null if there is nothing else.
    """
    hour = [*S.SERIES_KEY, "hour"]
    # Dealt out once: repeated rows and the samples of an hour meet in the same task.
    samples = history.select(*S.HISTORY_COLUMNS, period_start("ts", HOUR).alias("hour")).repartition(*hour).distinct()
    number = F.when(~F.isnan("value"), F.col("value"))
    return samples.groupBy(*hour).agg(
        F.count(F.lit(1)).alias("samples"), F.min(number).alias("min_value"), F.max(number).alias("max_value"), F.sum(number).alias("sum_value"),
        F.max("ts").alias("last_ts"), F.max_by("value", "ts").alias("last_value"))


def coarser(rollup: DataFrame, hours: int = 24) -> DataFrame:
    """Hourly rows merged to longer periods; the same as rolling up the samples themselves."""
    return rollup.groupBy(*S.SERIES_KEY, period_start("hour", hours * HOUR).alias("period")).agg(
        F.sum("samples").alias("samples"), F.min("min_value").alias("min_value"), F.max("max_value").alias("max_value"),
        F.sum("sum_value").alias("sum_value"), F.max("last_ts").alias("last_ts"), F.max_by("last_value", "last_ts").alias("last_value"))
