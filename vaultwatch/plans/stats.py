"""Statistics jobs: size quantiles, series cardinality, size forecasts and anomalies."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from vaultwatch.operators import stats as ST
from vaultwatch.plans.settings import DEFAULT, Settings
from vaultwatch.sources.tables import read_history, read_jobs


def approx_job_bytes_quantiles(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Median, 90th and 99th percentile of bytes per completed backup run, by level."""
    return ST.job_bytes_quantiles(read_jobs(spark, tables_dir))


def approx_series_cardinality(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Distinct series per target and hour."""
    return ST.series_cardinality(read_history(spark, tables_dir))


def job_bytes_forecast(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Next backup size per job level from a straight-line trend.

    Days count from the first of the report day's month; the forecast is for the
    midnight after the report day.
    """
    origin = settings.report_day.replace(day=1)
    at = (settings.report_day + dt.timedelta(days=1) - origin).days
    return ST.job_bytes_forecast(read_jobs(spark, tables_dir), dt.datetime.combine(origin, dt.time()), at)


def backup_size_anomalies(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Completed backup runs whose size or duration is far from their job level's median."""
    return ST.backup_size_anomalies(read_jobs(spark, tables_dir))


def job_duration_quantiles(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Median and 90th percentile of completed backup durations per job level."""
    return ST.job_duration_quantiles(read_jobs(spark, tables_dir))
