"""Operators over job runs: the latest backup per job and level, and lifetime totals.

A *job* is a name within one catalog: ``(scrape_job, instance, name)`` when the input
carries the catalog columns, else just ``name``.  A *job level* adds ``level``.  Run
copies (the same ``job_id`` exported twice) count once everywhere.

Scale notes.  The latest-run window ranks on ``start_time`` with ``rank() == 1``;
Catalyst turns that into a partial ``WindowGroupLimit`` before the shuffle, so a hot job
with a third of all runs ships only its newest rows per map task.  Lifetime totals are
aggregated first (partial aggregation before the shuffle) and only then matched to
the day's job names, so the semi-join sees one row per job level.
"""

from __future__ import annotations

import datetime as dt

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from vaultwatch.functions.status import status_class
from vaultwatch.functions.time import checked_sum, epoch_seconds, ntz_literal, zero_if_null
from vaultwatch.session import shuffle_tasks

CATALOG_KEY = ["scrape_job", "instance"]
LATEST_RECORD = [
    "name",
    "level",
    "status",
    "sched_time",
    "start_time",
    "end_time",
    "job_bytes",
    "job_files",
]
SUMMARY_RECORD = ["name", "level", "total_job_bytes", "total_job_files"]


#: What a metric snapshot needs to know of a run.
SNAPSHOT_COLUMNS = [*CATALOG_KEY, "name", "level", "type", "status", "sched_time", "start_time", "end_time", "job_bytes", "job_files"]


def job_key(df: DataFrame) -> list[str]:
    """Columns naming a job: the catalog columns when present, then ``name``."""
    return [c for c in CATALOG_KEY if c in df.columns] + ["name"]


def job_level_key(df: DataFrame) -> list[str]:
    """Columns naming a job level."""
    return job_key(df) + ["level"]


def distinct_runs(jobs: DataFrame, columns: list[str] | tuple[str, ...] | None = None) -> DataFrame:
    """One row per ``job_id``, keeping ``columns`` (all columns by default).

    Copies of a run are identical rows, so removing repeated rows of the projection
    (with ``job_id`` in it) is removing copies.  That is a hash aggregate on the
    projected columns with partial aggregation before the shuffle; projecting first
    keeps the shuffle to the columns the caller needs.
    """
    if columns is None:
        return jobs.distinct()
    cols = ["job_id"] + [c for c in columns if c != "job_id"]
    return jobs.select(*cols).distinct()


def filter_backups(jobs: DataFrame) -> DataFrame:
    """Runs of type ``'B'`` (backup), compared exactly."""
    return jobs.where(F.col("type") == "B")


def day_bounds(day: dt.date) -> tuple[Column, Column]:
    """``[day 00:00, next day 00:00)`` as wall-clock literals."""
    return ntz_literal(day), ntz_literal(day + dt.timedelta(days=1))


def scheduled_on(jobs: DataFrame, day: dt.date) -> DataFrame:
    """Runs whose schedule time falls on ``day`` (wall clock, no zone shift).

    Written as a range on ``sched_time`` so the bounds reach the Parquet scan.
    """
    lo, hi = day_bounds(day)
    return jobs.where((F.col("sched_time") >= lo) & (F.col("sched_time") < hi))


def latest_start(jobs: DataFrame) -> DataFrame:
    """Newest ``start_time`` per job level over runs of every type and status."""
    keys = job_level_key(jobs)
    return (
        jobs.where(F.col("start_time").isNotNull())
        .groupBy(*keys)
        .agg(F.max("start_time").alias("max_start_time"))
    )


def latest_runs(jobs: DataFrame) -> DataFrame:
    """Backup runs at the newest start of their job level, with all their columns.

    The newest start is taken over runs of every type; a job level whose newest run is
    not a backup gives nothing (no fallback to an older backup).  Runs tied at the
    newest start each give a row.  Runs with no start, name or level never qualify.
    """
    keys = job_level_key(jobs)
    newest_first = Window.partitionBy(*keys).orderBy(F.col("start_time").desc())
    ranked = jobs.where(
        F.col("start_time").isNotNull() & F.col("name").isNotNull() & F.col("level").isNotNull()
    ).withColumn("_start_rank", F.rank().over(newest_first))
    newest = ranked.where((F.col("_start_rank") == 1) & (F.col("type") == "B")).drop("_start_rank")
    # Copies share the job level, so this reuses the window's partitioning: no new shuffle.
    return newest.distinct()


#: Into how many parts :func:`leading_runs` deals the runs of one job level.
LEVEL_PARTS = 8


def leading_runs(jobs: DataFrame) -> DataFrame:
    """The runs among which :func:`latest_runs` finds its own, dealt evenly over all shuffle partitions.

    The runs of a job level are dealt into parts, and each part keeps those at its newest
    start, of every type.  So no task sorts a whole file split or all runs of a busy job, and
    the few runs left of each job level then meet in one partition.
    """
    keys = job_level_key(jobs)
    tasks = shuffle_tasks(jobs.sparkSession)
    parts = jobs.where(F.col("start_time").isNotNull()).withColumn("_part", F.pmod(F.hash("job_id"), F.lit(LEVEL_PARTS)))
    newest_first = Window.partitionBy(*keys, "_part").orderBy(F.col("start_time").desc())
    ranked = parts.repartition(tasks, *keys, "_part").withColumn("_part_rank", F.rank().over(newest_first))
    return ranked.where("_part_rank = 1").drop("_part", "_part_rank").repartition(tasks, *keys)


def latest_record(runs: DataFrame) -> DataFrame:
    """The exported latest-job record: times as epoch seconds, unknown as 0."""
    keys = job_level_key(runs)
    return runs.select(
        *keys,
        "status",
        *[zero_if_null(epoch_seconds(c)).alias(c) for c in ("sched_time", "start_time", "end_time")],
        "job_bytes",
        "job_files",
    )


def latest_jobs(jobs: DataFrame) -> DataFrame:
    """The newest backup run of every job level as the latest-job record."""
    keys = job_level_key(jobs)
    needed = jobs.select("job_id", *keys, "type", "status", "sched_time", "start_time", "end_time", "job_bytes", "job_files")
    return latest_record(latest_runs(needed))


def scheduled_names(jobs: DataFrame, day: dt.date) -> DataFrame:
    """Distinct jobs with a run of any type scheduled on ``day``."""
    return scheduled_on(jobs, day).select(*job_key(jobs)).distinct()


def active_job_runs(jobs: DataFrame, day: dt.date) -> DataFrame:
    """All runs, of any date, of the jobs that have a run scheduled on ``day``."""
    runs = distinct_runs(jobs)
    return runs.join(scheduled_names(jobs, day), job_key(jobs), "left_semi").select(*runs.columns)


def lifetime_totals(jobs: DataFrame, *also: Column) -> DataFrame:
    """Sums of ``job_bytes`` and ``job_files`` per job level over every run.

    Nulls are skipped and an all-null group gives null.  Sums are exact; a total
    beyond the 64-bit range fails the job instead of wrapping.  ``also`` names
    conditions on runs (aliased columns): true where any run of the job level meets them.

    Copies are removed after runs are dealt over all shuffle partitions: hardly any row has
    one, so doing it before as well would hold a whole file split for nothing.
    """
    keys = job_level_key(jobs)
    flags = jobs.select(*also).columns
    run = ["job_id", *keys, "job_bytes", "job_files"]
    runs = jobs.select(*run, *also).repartition(shuffle_tasks(jobs.sparkSession), "job_id")
    # One row per run, as in distinct_runs.
    runs = runs.groupBy(*run).agg(*[F.bool_or(c).alias(c) for c in flags]) if flags else runs.distinct()
    return runs.groupBy(*keys).agg(
        checked_sum("job_bytes", "total_job_bytes").alias("total_job_bytes"),
        checked_sum("job_files", "total_job_files").alias("total_job_files"),
        *[F.bool_or(c).alias(c) for c in flags],
    )


def jobs_summary(jobs: DataFrame, day: dt.date) -> DataFrame:
    """Lifetime bytes and files per job level, for jobs with a run scheduled on ``day``.

    The day only picks the jobs: every run of such a job is summed, whatever its date,
    level, type or status.  Whether a run falls on the day is noted in the same pass, so
    the runs are read once; a job then has one row per level to look at.

    These rows are few bytes in a shuffle, so adaptive execution would hand them all to one
    task, which then also makes and counts their samples.  A given number of partitions is
    kept as it is, and the window needs no further shuffle.
    """
    lo, hi = day_bounds(day)
    due = F.coalesce((F.col("sched_time") >= lo) & (F.col("sched_time") < hi), F.lit(False))
    totals = lifetime_totals(jobs, due.alias("_due"))
    job = job_key(jobs)
    tasks = shuffle_tasks(jobs.sparkSession)
    named = totals.where(" and ".join(f"{c} is not null" for c in job)).repartition(tasks, *job)
    return named.withColumn("_due", F.max("_due").over(Window.partitionBy(*job))).where("_due").drop("_due")


def job_epoch_times(jobs: DataFrame) -> DataFrame:
    """Schedule, start and end of every run as whole epoch seconds, unknown as 0."""
    return distinct_runs(jobs, ["sched_time", "start_time", "end_time"]).select(
        "job_id",
        zero_if_null(epoch_seconds("sched_time")).alias("sched_epoch"),
        zero_if_null(epoch_seconds("start_time")).alias("start_epoch"),
        zero_if_null(epoch_seconds("end_time")).alias("end_epoch"),
    )


def classify_status(jobs: DataFrame) -> DataFrame:
    """Each run's status with its dashboard class."""
    return distinct_runs(jobs, ["status"]).select("job_id", "status", status_class("status").alias("status_class"))


# Status letters of a backup that finished and wrote its data (with or without warnings).
SUCCESS_STATUSES = ("T", "W")


def stale_backups(jobs: DataFrame, as_of: dt.datetime, max_age: dt.timedelta) -> DataFrame:
    """Age of every job level's newest successful backup, and whether it is too old.

    Over backup runs scheduled no later than ``as_of`` (wall clock), the newest end of
    a run with status T or W that ended by ``as_of``; ``age_hours`` is the time since
    then, and ``stale`` is true when it exceeds ``max_age`` or the job level has no
    successful backup at all.  One aggregation with partial states per job level.
    """
    keys = job_level_key(jobs)
    cut = ntz_literal(as_of)
    runs = distinct_runs(jobs, keys + ["type", "status", "sched_time", "end_time"])
    runs = filter_backups(runs).where(F.col("sched_time") <= cut)
    ok = F.col("status").isin(*SUCCESS_STATUSES) & (F.col("end_time") <= cut)
    last = runs.groupBy(*keys).agg(F.max(F.when(ok, F.col("end_time"))).alias("last_success_end"))
    age = F.timestamp_diff("MICROSECOND", F.col("last_success_end"), cut) / F.lit(3_600_000_000.0)
    limit_h = max_age.total_seconds() / 3600.0
    return last.select(
        *keys, "last_success_end", age.alias("age_hours"),
        (F.col("last_success_end").isNull() | (age > F.lit(limit_h))).alias("stale"),
    )


REJECT_REASONS = ("null_status", "null_bytes", "null_files", "negative_bytes", "negative_files")


def reject_rules() -> dict[str, Column]:
    """Why a run cannot become metric samples, by reason name."""
    return {
        "null_status": F.col("status").isNull(),
        "null_bytes": F.col("job_bytes").isNull(),
        "null_files": F.col("job_files").isNull(),
        "negative_bytes": F.col("job_bytes") < 0,
        "negative_files": F.col("job_files") < 0,
    }


def _reject_reasons() -> Column:
    reasons = F.array(*[F.when(rule, F.lit(name)) for name, rule in reject_rules().items()])
    return F.filter(reasons, lambda r: r.isNotNull())


class Validation(NamedTuple):
    """Outcome of :func:`validate_rows`."""

    valid: DataFrame
    rejects: DataFrame
    counts: Observation


def validate_rows(jobs: DataFrame) -> Validation:
    """Split runs into those that can become metric samples and the rejected ones.

    ``valid`` holds the runs that break no rule, unchanged; ``rejects`` holds one
    ``(job_id, reject_reason)`` row per broken rule.  Null times, unknown letters, other
    types and the one-space level are all valid.  ``counts`` is filled with the number
    of rejected rows per reason once an action has run on ``rejects``.
    """
    runs = distinct_runs(jobs).withColumn("_reasons", _reject_reasons())
    valid = runs.where(F.size("_reasons") == 0).drop("_reasons")
    rejects = runs.where(F.size("_reasons") > 0).select(
        "job_id", F.explode("_reasons").alias("reject_reason")
    )
    counts = Observation("rejected_runs")
    rejects = rejects.observe(
        counts,
        *[F.sum(F.when(F.col("reject_reason") == name, 1).otherwise(0)).alias(name) for name in REJECT_REASONS],
    )
    return Validation(valid, rejects, counts)
