"""Jobs that turn the catalog export into metric samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultwatch.functions.time import format_epoch
from vaultwatch.operators import jobs as J
from vaultwatch.operators import metrics as M
from vaultwatch.plans.settings import DEFAULT, Settings
from vaultwatch.sources.tables import read_jobs


def latest_samples(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Five labelled samples per latest backup run."""
    return M.latest_samples(J.latest_jobs(read_jobs(spark, tables_dir)), settings.metric_prefix)


def summary_samples(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Two labelled samples per job level scheduled on the report day."""
    summary = J.jobs_summary(read_jobs(spark, tables_dir), settings.report_day)
    return M.summary_samples(summary, settings.metric_prefix)


def metric_snapshot(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """One full collection for the report day."""
    return M.metric_snapshot(read_jobs(spark, tables_dir), settings.report_day, settings.metric_prefix)


def describe_metrics(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Kind, label names, help and sample count of each metric of the snapshot."""
    return M.describe_metrics(metric_snapshot(spark, tables_dir, settings), settings.metric_prefix)


def duplicate_series(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Series the snapshot would emit more than once."""
    return M.duplicate_series(metric_snapshot(spark, tables_dir, settings))


def format_time(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Latest runs with their times as readable UTC text, unknown as null."""
    latest = J.latest_jobs(read_jobs(spark, tables_dir))
    return latest.select(
        "scrape_job", "instance", "name", "level", "status",
        *[format_epoch(F.col(c)).alias(c) for c in ("sched_time", "start_time", "end_time")],
    )
