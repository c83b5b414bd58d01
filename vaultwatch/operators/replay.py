"""Backfill of the samples that periodic collection of the catalog would have stored.

At each tick ``u`` a collection reports, per job level, the backup runs at the newest
start no later than ``u``, and per job scheduled on ``u``'s day the lifetime totals of
its runs scheduled no later than ``u``.  Runs keep their stored status and sizes; the
states a run passed through are not in the catalog and cannot be replayed.

Shuffles carry stretches of ticks, never single ticks.  A run is the newest of its job
level from its start until the next greater start, so it gives one stretch.  Totals change
only at schedule times: runs scheduled up to the first tick are summed once (partial
aggregation before the shuffle), later runs are bucketed by the first tick at or after
their schedule time, and a running sum per job level over those few change points gives
a stretch each.  Only the last step turns a stretch into its samples, one series after
the other, which Parquet stores in little space.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vaultwatch.functions.time import epoch_seconds, ntz_micros, zero_if_null
from vaultwatch.operators import jobs as J
from vaultwatch.operators import metrics as M
from vaultwatch.operators.series import Grid

_NAME = ["scrape_job", "instance", "name"]
_LEVEL = _NAME + ["level"]
_DAY_US = 86_400_000_000


def wall_clock_grid(first: dt.datetime, last: dt.datetime, step: dt.timedelta = dt.timedelta(seconds=30)) -> Grid:
    """A grid over catalog wall-clock times, which are read as UTC."""
    return Grid(first.replace(tzinfo=dt.timezone.utc), last.replace(tzinfo=dt.timezone.utc), step)


def replay_latest_runs(jobs: DataFrame, grid: Grid) -> DataFrame:
    """Backup runs with the first and last grid index, ``k`` and ``k_last``, at which they are newest."""
    runs = jobs.select("job_id", *_LEVEL, "type", "status", "sched_time", "start_time", "end_time", "job_bytes", "job_files").where(
        F.col("start_time").isNotNull() & F.col("name").isNotNull() & F.col("level").isNotNull()
    ).withColumn("_start", ntz_micros("start_time"))
    first, last = F.lit(grid.start_us), F.lit(grid.end_us)
    # Newest start at or before the first tick: ranked before the shuffle already, as in latest_runs.
    newest_first = Window.partitionBy(*_LEVEL).orderBy(F.col("_start").desc())
    before = runs.where(F.col("_start") <= first).withColumn("_rank", F.rank().over(newest_first)).where("_rank = 1").drop("_rank")
    during = runs.where((F.col("_start") > first) & (F.col("_start") <= last))
    candidates = before.unionByName(during).distinct()
    # The next greater start of the job level; tied runs share it.
    later = newest_first.rangeBetween(Window.unboundedPreceding, -1)
    until = F.coalesce(F.min("_start").over(later), F.lit(grid.end_us + 1))
    spans = candidates.withColumn("k", F.greatest(grid.first_at_or_after(F.col("_start")), F.lit(0))).withColumn(
        "k_last", grid.first_at_or_after(until) - 1)
    return J.filter_backups(spans).where(F.col("k") <= F.col("k_last")).drop("_start")


def _each_tick(samples: DataFrame, grid: Grid) -> DataFrame:
    """One sample with its ``ts`` for every tick from ``k`` to ``k_last``."""
    ticks = samples.select("*", F.explode(F.sequence("k", "k_last")).alias("_k"))
    return ticks.withColumn("ts", grid.tick(F.col("_k"))).drop("k", "k_last", "_k")


def replay_latest_samples(jobs: DataFrame, grid: Grid, prefix: str = M.DEFAULT_PREFIX,
                          specs=M.LATEST_METRICS, stretches: bool = False) -> DataFrame:
    """Latest-job samples of the metrics ``specs`` at every tick, with ``ts`` = the tick.

    With ``stretches``, the samples of one run and metric are one row: ``ts`` is the first
    tick and ``ts_last`` the last one.
    """
    rows = replay_latest_runs(jobs, grid)
    record = rows.select(
        "k", "k_last", *_LEVEL, "status",
        *[zero_if_null(epoch_seconds(c)).alias(c) for c in ("sched_time", "start_time", "end_time")],
        "job_bytes", "job_files",
    )
    samples = M.latest_samples(record, prefix, keep=("k", "k_last"), specs=specs)
    if stretches:
        return samples.withColumns({"ts": grid.tick(F.col("k")), "ts_last": grid.tick(F.col("k_last"))}).drop("k", "k_last")
    return _each_tick(samples, grid)


def replay_summary_samples(jobs: DataFrame, grid: Grid, prefix: str = M.DEFAULT_PREFIX) -> DataFrame:
    """Summary samples at every tick, with ``ts`` = the tick.

    At tick ``u`` the runs with ``sched_time <= u`` count; a job is reported when one of
    them is scheduled on ``u``'s calendar day.
    """
    runs = J.distinct_runs(jobs, _LEVEL + ["sched_time", "job_bytes", "job_files"]).where(
        F.col("sched_time").isNotNull() & F.col("name").isNotNull()
    )
    runs = runs.withColumn("_sched", ntz_micros("sched_time")).where(F.col("_sched") <= F.lit(grid.end_us))
    # First tick that sees the run (0 for runs scheduled before the replay).
    runs = runs.withColumn("k", F.greatest(grid.first_at_or_after(F.col("_sched")), F.lit(0)))
    deltas = runs.groupBy(*_LEVEL, "k").agg(
        F.sum("job_bytes").alias("_b"), F.count("job_bytes").alias("_nb"),
        F.sum("job_files").alias("_f"), F.count("job_files").alias("_nf"),
    )
    # Few change points per job level: at most one per tick, plus one for the past.
    upto = Window.partitionBy(*_LEVEL).orderBy("k").rowsBetween(Window.unboundedPreceding, 0)
    cum = deltas.select(
        *_LEVEL, "k",
        F.sum("_b").over(upto).alias("_b"), F.sum("_nb").over(upto).alias("_nb"),
        F.sum("_f").over(upto).alias("_f"), F.sum("_nf").over(upto).alias("_nf"),
        F.lead("k").over(Window.partitionBy(*_LEVEL).orderBy("k")).alias("_next"),
    )
    totals = cum.where(F.col("k") < grid.count).withColumn("k_last", F.coalesce(F.col("_next"), F.lit(grid.count)) - 1)
    # A job is active at tick u from its first run scheduled on u's day, until that day ends.
    day_runs = runs.where(F.col("_sched") >= F.lit(grid.start_us) - F.pmod(F.lit(grid.start_us), F.lit(_DAY_US)))
    day_runs = day_runs.withColumn("_day", F.col("_sched") - F.pmod(F.col("_sched"), F.lit(_DAY_US)))
    first_on_day = day_runs.groupBy(*_NAME, "_day").agg(F.min("k").alias("_from"))
    day_end = grid.first_at_or_after(F.col("_day") + F.lit(_DAY_US)) - 1
    active = totals.join(first_on_day, _NAME).withColumn("k", F.greatest("k", "_from")).withColumn(
        "k_last", F.least(F.col("k_last"), day_end)).where(F.col("k") <= F.col("k_last"))
    summary = active.select(
        "k", "k_last", *_LEVEL,
        F.when(F.col("_nb") > 0, F.col("_b")).alias("total_job_bytes"),
        F.when(F.col("_nf") > 0, F.col("_f")).alias("total_job_files"),
    )
    return _each_tick(M.summary_samples(summary, prefix, keep=("k", "k_last")), grid)


def replay_snapshots(jobs: DataFrame, grid: Grid, prefix: str = M.DEFAULT_PREFIX) -> DataFrame:
    """All samples 30-second collection of the catalog would have stored over ``grid``."""
    return replay_latest_samples(jobs, grid, prefix).unionByName(replay_summary_samples(jobs, grid, prefix))
