"""Jobs that keep failing, and runs that take too long."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vaultwatch.functions.status import class_letters
from vaultwatch.functions.time import ntz_literal, ntz_micros
from vaultwatch.operators.jobs import SUCCESS_STATUSES, distinct_runs, filter_backups, job_level_key


def failure_streaks(jobs: DataFrame) -> DataFrame:
    """Series of failed backup runs of a job level without a completed one between them.

    Runs are put in order day by day, so a job with very many runs is spread over tasks.  Of a day
    only its failures and its first and last completed runs go on, to be joined with other days.
    """
    key = job_level_key(jobs)
    failed, good = (F.col("status").isin(*class_letters(c)) for c in ("failed", "completed"))
    runs = filter_backups(distinct_runs(jobs, [*key, "type", "status", "start_time"])).where(F.col("start_time").isNotNull() & (failed | good))
    day = [*key, "day"]
    runs = runs.withColumn("day", F.to_date("start_time"))
    # A part is a completed run, if any, with the failures that follow it.
    parts = runs.withColumn("part", F.count(F.when(good, 1)).over(Window.partitionBy(*day).orderBy("start_time", "job_id")))
    run = F.when(failed, F.struct("start_time", "job_id"))
    parts = parts.groupBy(*day, "part").agg(
        F.max(F.when(good, F.col("start_time"))).alias("good"), F.count(run).alias("failed"), F.min(run).alias("first"), F.max(run).alias("last"))
    parts = parts.withColumn("next_good", F.lead("good").over(Window.partitionBy(*day).orderBy("part")))
    parts = parts.where("failed > 0 or part <= 1 or next_good is null")
    streak = F.count("good").over(Window.partitionBy(*key).orderBy("day", "part"))
    streaks = parts.withColumn("streak", streak).groupBy(*key, "streak").agg(
        F.max("good").alias("last_good"), F.sum("failed").alias("failed_runs"), F.min("first").alias("first"), F.max("last").alias("last"),
        F.min("next_good").alias("next_good"))
    recovered = F.coalesce("next_good", F.lead("last_good").over(Window.partitionBy(*key).orderBy("streak")))
    return streaks.withColumn("recovered_at", recovered).where("failed_runs > 0").select(
        *key, F.col("first.job_id").alias("first_job_id"), F.col("first.start_time").alias("first_failed"),
        F.col("last.start_time").alias("last_failed"), "failed_runs", "last_good", "recovered_at")


def overdue_runs(versions: DataFrame, at: dt.datetime) -> DataFrame:
    """Runs in progress at ``at`` (UTC), and whether each already takes longer than any completed run of its kind.

    ``versions`` is the catalog's history (see :func:`vaultwatch.operators.changes.catalog_history`),
    of which the rows valid at that moment are read.
    """
    kind = ["scrape_job", "instance", "name", "type", "level"]
    instant, now = F.lit(at.replace(tzinfo=dt.timezone.utc)), ntz_literal(at)
    runs = versions.where((F.col("valid_from").isNull() | (F.col("valid_from") <= instant)) & (F.col("valid_to").isNull() | (F.col("valid_to") > instant)))
    done = runs.where(F.col("status").isin(*SUCCESS_STATUSES) & (F.col("end_time") >= F.col("start_time")) & (F.col("end_time") <= now))
    longest = done.groupBy(*(F.col(c).alias(f"of_{c}") for c in kind)).agg(F.max(ntz_micros("end_time") - ntz_micros("start_time")).alias("longest"))
    active = runs.where((F.col("status") == "R") & (F.col("start_time") <= now)).withColumn("elapsed", ntz_micros(now) - ntz_micros("start_time"))
    return active.join(longest, [F.col(c).eqNullSafe(F.col(f"of_{c}")) for c in kind], "left").select(
        "job_id", *kind, "start_time", (F.col("elapsed") / 1e6).alias("elapsed_s"), (F.col("longest") / 1e6).alias("longest_s"),
        (F.col("elapsed") > F.col("longest")).alias("overdue"))
