"""Jobs over the catalog export (``jobs``): latest runs, day summaries, run checks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultwatch.operators import concurrency, health, restore, schedule
from vaultwatch.operators import changes as C
from vaultwatch.operators import jobs as J
from vaultwatch.plans.landing import default_out
from vaultwatch.plans.settings import DEFAULT, Settings
from vaultwatch.sources.tables import read_job_changes, read_jobs


def filter_backups(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Backup runs of the catalog, one row per run."""
    return J.filter_backups(J.distinct_runs(read_jobs(spark, tables_dir)))


def scheduled_on(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Runs scheduled on the report day, one row per run."""
    return J.scheduled_on(J.distinct_runs(read_jobs(spark, tables_dir)), settings.report_day)


def latest_start(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Newest start per job level over runs of all types."""
    return J.latest_start(read_jobs(spark, tables_dir))


def latest_jobs(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """The newest backup run of every job level, with epoch-second times."""
    return J.latest_jobs(read_jobs(spark, tables_dir))


def scheduled_names(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Jobs with a run scheduled on the report day."""
    return J.scheduled_names(read_jobs(spark, tables_dir), settings.report_day)


def active_job_runs(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Every run of the jobs scheduled on the report day."""
    return J.active_job_runs(read_jobs(spark, tables_dir), settings.report_day)


def jobs_summary(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Lifetime bytes and files per job level for the jobs scheduled on the report day."""
    return J.jobs_summary(read_jobs(spark, tables_dir), settings.report_day)


def job_epoch_times(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Every run's times as whole epoch seconds."""
    return J.job_epoch_times(read_jobs(spark, tables_dir))


def classify_status(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Every run's status with its dashboard class."""
    return J.classify_status(read_jobs(spark, tables_dir))


def validate_rows(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT,
                  out_dir: str | None = None) -> DataFrame:
    """Runs that cannot become metric samples, one row per broken rule.

    Below ``out_dir`` the job lands these rows (``rejects``), their number per reason
    (``counts``) and the runs that break no rule, unchanged (``valid``).
    """
    out = out_dir or default_out(spark, "validated", tables_dir)
    checked = J.validate_rows(read_jobs(spark, tables_dir))
    checked.valid.write.mode("overwrite").parquet(f"{out}/valid")
    checked.rejects.write.mode("overwrite").parquet(f"{out}/rejects")
    rejects = spark.read.parquet(f"{out}/rejects")
    rejects.groupBy("reject_reason").agg(F.count(F.lit(1)).alias("runs")).write.mode("overwrite").parquet(f"{out}/counts")
    return rejects


def stale_backups(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Job levels whose newest successful backup is older than the limit at the end of the report day."""
    end_of_day = dt.datetime.combine(settings.report_day + dt.timedelta(days=1), dt.time())
    return J.stale_backups(read_jobs(spark, tables_dir), end_of_day, settings.stale_after)


def run_concurrency(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """How many runs each director works on at once, hour by hour."""
    return concurrency.run_concurrency(read_jobs(spark, tables_dir))


def restore_chains(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """The runs needed to restore every backup job, in order, from the catalog with all changes applied."""
    runs = C.merge_job_changes(read_jobs(spark, tables_dir), read_job_changes(spark, tables_dir))
    return restore.restore_chains(runs)


def purge_plan(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Finished backup runs that can be purged, with the space each one frees, while every job stays restorable."""
    runs = C.merge_job_changes(read_jobs(spark, tables_dir), read_job_changes(spark, tables_dir))
    return restore.purge_plan(runs, settings.restorable_since)


def failure_streaks(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Periods in which a backup job kept failing, with the good runs before and after."""
    return health.failure_streaks(read_jobs(spark, tables_dir))


def overdue_runs(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Runs in progress at the period's end, and whether each takes longer than any earlier run of its kind."""
    versions = C.catalog_history(read_jobs(spark, tables_dir), read_job_changes(spark, tables_dir))
    return health.overdue_runs(versions, settings.period_end)


def schedule_plan(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """A start time for every backup job in the nightly window, so that each director works on few jobs at once."""
    return schedule.schedule_plan(read_jobs(spark, tables_dir), settings.backup_window_start, settings.backup_window)
