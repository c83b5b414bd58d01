"""Statistics over runs and stored samples: quantiles, cardinality, trends, anomalies.

All are single aggregations with partial (map-side) states, so a job holding a third
of all runs costs one small state per map task, not one task holding its runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultwatch.functions.time import ntz_literal, ntz_micros
from vaultwatch.operators import jobs as J

_DAY_US = 86_400_000_000.0


def completed_backups(jobs: DataFrame) -> DataFrame:
    """Distinct backup runs that completed normally (status ``'T'``)."""
    cols = J.job_level_key(jobs) + ["type", "status", "start_time", "end_time", "job_bytes"]
    return J.filter_backups(J.distinct_runs(jobs, cols)).where(F.col("status") == "T")


def job_bytes_quantiles(jobs: DataFrame, quantiles=(0.5, 0.9, 0.99), accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of bytes per completed backup run, by level.

    ``percentile_approx`` keeps a mergeable sketch per level; with ``accuracy`` 10,000
    the rank error is at most n / 10,000, far inside 1% of n.
    """
    runs = completed_backups(jobs).where(F.col("job_bytes").isNotNull())
    qs = F.percentile_approx("job_bytes", list(quantiles), accuracy)
    per_level = runs.groupBy("level").agg(qs.alias("_values"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(q)) for q in quantiles]).alias("q"), F.col("_values").alias("v"))
    return per_level.select("level", F.explode(pairs).alias("_p")).select(
        "level", F.col("_p.q").alias("q"), F.col("_p.v").cast("long").alias("job_bytes_q")
    )


def job_duration_quantiles(jobs: DataFrame, quantiles=(0.5, 0.9), accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of run duration in seconds per job level, for backup windows.

    Over completed backup runs with a start and an end; one mergeable
    ``percentile_approx`` sketch per job level.
    """
    keys = J.job_level_key(jobs)
    runs = completed_backups(jobs).where(F.col("start_time").isNotNull() & F.col("end_time").isNotNull())
    seconds = (ntz_micros("end_time") - ntz_micros("start_time")) / F.lit(1e6)
    per_level = runs.withColumn("_d", seconds).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_runs"),
        F.percentile_approx("_d", list(quantiles), accuracy).alias("_values"),
    )
    pairs = F.arrays_zip(F.array(*[F.lit(float(q)) for q in quantiles]).alias("q"), F.col("_values").alias("v"))
    return per_level.select(*keys, "n_runs", F.explode(pairs).alias("_p")).select(
        *keys, "n_runs", F.col("_p.q").alias("q"), F.col("_p.v").alias("duration_s")
    )


def series_cardinality(history: DataFrame) -> DataFrame:
    """Distinct series per target and UTC hour.

    A series is ``(metric, name, level, status)`` within the target; null labels are
    values like any other.  Series are made distinct first, on all their labels, so a
    target with very many of them is spread over tasks and the count adds one row each.
    """
    hour_us = F.lit(3_600_000_000)
    hour = F.timestamp_micros(F.floor(F.unix_micros("ts") / hour_us).cast("long") * hour_us)
    series = history.select("scrape_job", "instance", hour.alias("hour"), "metric", "name", "level", "status").distinct()
    return series.groupBy("scrape_job", "instance", "hour").agg(
        F.count(F.lit(1)).cast("double").alias("series_estimate")
    )


def job_bytes_forecast(jobs: DataFrame, origin, at_days: float, min_runs: int = 3) -> DataFrame:
    """Next backup size per job level from a least-squares line over completed runs.

    ``x`` is the start time in days since ``origin`` (fractions kept) and ``y`` the
    bytes; ``regr_slope`` and ``regr_intercept`` fit ``y = a + b x`` with numerically
    stable, mergeable aggregates.  Job levels need ``min_runs`` runs at two or more
    distinct start times.
    """
    runs = completed_backups(jobs).where(F.col("start_time").isNotNull() & F.col("job_bytes").isNotNull())
    x = (ntz_micros("start_time") - ntz_micros(ntz_literal(origin))) / F.lit(_DAY_US)
    runs = runs.withColumn("_x", x).withColumn("_y", F.col("job_bytes").cast("double"))
    fit = runs.groupBy(*J.job_level_key(runs)).agg(
        F.count(F.lit(1)).alias("n_runs"),
        F.min("_x").alias("_x0"),
        F.max("_x").alias("_x1"),
        F.regr_slope("_y", "_x").alias("slope_per_day"),
        F.regr_intercept("_y", "_x").alias("_a"),
    )
    fit = fit.where((F.col("n_runs") >= min_runs) & (F.col("_x1") > F.col("_x0")))
    return fit.select(
        *J.job_level_key(runs), "n_runs", "slope_per_day",
        (F.col("_a") + F.col("slope_per_day") * F.lit(float(at_days))).alias("forecast_bytes"),
    )


def backup_size_anomalies(jobs: DataFrame, threshold: float = 3.5, min_runs: int = 5,
                          accuracy: int = 10_000, parts: int = 32) -> DataFrame:
    """Completed backup runs whose size or duration departs from their job level's norm.

    The norm is robust: per job level the median and the median absolute deviation
    (MAD) of bytes and of duration in seconds.  A run is flagged when its modified
    z-score ``0.6745 * |x - median| / MAD`` exceeds ``threshold`` (3.5 is the usual
    cut-off).  Where more than half of the runs are alike, the MAD is 0 and the mean
    absolute deviation takes its place: ``|x - median| / (1.2533 * mean deviation)``.
    Each measure is scored on its own, over the runs that have it, if they are
    ``min_runs`` or more.  A job level's runs are joined to its statistics in ``parts``
    parts, so one with very many runs is spread over tasks.
    """
    keys = J.job_level_key(jobs)
    duration = (ntz_micros("end_time") - ntz_micros("start_time")) / F.lit(1e6)
    runs = completed_backups(jobs).withColumn("duration_s", duration).withColumn("_part", F.pmod(F.xxhash64("job_id"), F.lit(parts)))
    measures = {"size": ("job_bytes", "bytes"), "duration": ("duration_s", "duration")}

    def with_stats(stats: DataFrame) -> DataFrame:
        spread = stats.withColumn("_part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long"))))
        return runs.join(spread, [*keys, "_part"])

    def off(column: str, name: str) -> Column:
        return F.abs(F.col(column) - F.col(f"{name}_median"))

    medians = runs.groupBy(*keys).agg(*[
        a for column, name in measures.values()
        for a in (F.count(column).alias(f"{name}_n"), F.percentile_approx(column, 0.5, accuracy).alias(f"{name}_median"))])
    spreads = with_stats(medians).groupBy(*keys).agg(*[
        a for column, name in measures.values()
        for a in (F.percentile_approx(off(column, name), 0.5, accuracy).alias(f"{name}_mad"), F.avg(off(column, name)).alias(f"{name}_mean"))])

    def score(column: str, name: str) -> Column:
        return F.when(F.col(f"{name}_n") >= min_runs, F.when(
            F.col(f"{name}_mad") > 0, F.lit(0.6745) * off(column, name) / F.col(f"{name}_mad")).when(
            F.col(f"{name}_mean") > 0, off(column, name) / (F.lit(1.2533) * F.col(f"{name}_mean")))).alias(f"{name}_score")

    scored = with_stats(medians.join(spreads, keys)).select(
        "job_id", *keys, "start_time", "job_bytes", "duration_s", "bytes_median", "duration_median",
        *[score(column, name) for column, name in measures.values()])
    reasons = F.array_compact(F.array(*[F.when(F.col(f"{name}_score") > threshold, F.lit(reason)) for reason, (_, name) in measures.items()]))
    return scored.withColumn("reasons", reasons).where(F.size("reasons") > 0)
