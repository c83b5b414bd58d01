"""Jobs that build stored history from the catalog, and those that look into its gaps and lost runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vaultwatch.operators import collection
from vaultwatch.operators import metrics as M
from vaultwatch.operators import replay as R
from vaultwatch.operators import series as S
from vaultwatch.plans.landing import default_out
from vaultwatch.plans.settings import DEFAULT, Settings
from vaultwatch.sources.landing import replace_days
from vaultwatch.sources.tables import read_history, read_jobs


def replay_grid(settings: Settings) -> S.Grid:
    return R.wall_clock_grid(settings.replay_first, settings.replay_last, settings.step)


def replay_snapshots(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT,
                     out_dir: str | None = None) -> DataFrame:
    """Samples that 30-second collection of the catalog would have stored in the replay window.

    The backfilled history is written below ``out_dir`` partitioned by UTC day, like
    collected history, and returned as read back.
    """
    out = out_dir or default_out(spark, "replay", tables_dir)
    jobs = read_jobs(spark, tables_dir)
    days = {day: R.replay_snapshots(jobs, ticks, settings.metric_prefix) for day, ticks in replay_grid(settings).by_day().items()}
    replace_days(days, out)
    columns = next(iter(days.values())).columns
    return spark.read.parquet(out).select(*columns)


def replay_status_counts(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """The status panel's counts computed on replayed history.

    The replay starts one lookback before the panel's first time, so the first
    windows are as full as they would be on collected history.
    """
    grid = replay_grid(settings)
    lead_in = R.wall_clock_grid(settings.replay_first - settings.lookback, settings.replay_last, settings.step)
    counted = [spec for spec in M.LATEST_METRICS if spec.source == "job_bytes"]
    history = R.replay_latest_samples(read_jobs(spark, tables_dir), lead_in, settings.metric_prefix, counted,
                                      stretches=settings.lookback >= 2 * settings.step)
    return S.status_counts(history, grid, settings.lookback, settings.metric_prefix + "latest_job_bytes_total")


def collection_outages(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """When each target went uncollected, and how often it failed to answer meanwhile."""
    return collection.collection_outages(read_history(spark, tables_dir), settings.longest_gap)


def recovered_runs(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """The runs that stored samples show, for times whose runs the catalog has purged."""
    return collection.recovered_runs(read_history(spark, tables_dir), settings.metric_prefix)
