"""The dashboards' panel queries over stored samples.

Jobs dashboard: per-job lifetime bytes and files for one target, their current values
and ranking, and the cascading variables (collector group, instance, job name).
Overview dashboard: live series per status, and the failed-jobs table with each job's
schedule, start and end times.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultwatch.functions.time import format_epoch
from vaultwatch.operators.ordering import with_position
from vaultwatch.operators.series import Grid, instant_vector, select_series, time_range

LATEST_BYTES = "backup_latest_job_bytes_total"
SUMMARY_BYTES = "backup_summary_job_bytes_total"
SUMMARY_FILES = "backup_summary_job_files_total"
TIME_METRICS = {
    "sched_time": "backup_latest_job_sched_time",
    "start_time": "backup_latest_job_start_time",
    "end_time": "backup_latest_job_end_time",
}


def _target(scrape_job: str, instance: str):
    return (F.col("scrape_job") == scrape_job) & (F.col("instance") == instance)


def per_job_totals(history: DataFrame, grid: Grid, scrape_job: str, instance: str, metric: str,
                   lookback: dt.timedelta = dt.timedelta(minutes=5)) -> DataFrame:
    """Per grid time and job name, the sum over levels of a present summary series."""
    present = instant_vector(history, grid, lookback, metrics=[metric], where=_target(scrape_job, instance))
    return present.groupBy("eval_ts", "name").agg(F.sum("value").alias("value"))


def bytes_per_job(history: DataFrame, grid: Grid, scrape_job: str, instance: str,
                  lookback: dt.timedelta = dt.timedelta(minutes=5)) -> DataFrame:
    """Lifetime bytes of each job of one target, summed over levels, per grid time."""
    return per_job_totals(history, grid, scrape_job, instance, SUMMARY_BYTES, lookback)


def files_per_job(history: DataFrame, grid: Grid, scrape_job: str, instance: str,
                  lookback: dt.timedelta = dt.timedelta(minutes=5)) -> DataFrame:
    """Lifetime files of each job of one target, summed over levels, per grid time."""
    return per_job_totals(history, grid, scrape_job, instance, SUMMARY_FILES, lookback)


def current_values(series: DataFrame, keys: list[str] | tuple[str, ...] = ("name",)) -> DataFrame:
    """Last value of each result series: its value at its latest evaluation time."""
    return series.groupBy(*keys).agg(
        F.max("eval_ts").alias("eval_ts"), F.max_by("value", "eval_ts").alias("value")
    )


def rank_by_current(series: DataFrame) -> DataFrame:
    """Jobs ordered by current value, largest first, ties by name in code-point order."""
    current = current_values(series).select("name", F.col("value").alias("current_value"))
    return with_position(current, [F.col("current_value").desc_nulls_last(), F.col("name").asc()])


def panel_with_legend(series: DataFrame) -> DataFrame:
    """Panel rows with each job's current value and legend position on every row."""
    legend = rank_by_current(series)
    return series.join(legend, "name").select("eval_ts", "name", "value", "current_value", "position")


def label_values(history: DataFrame, metric: str, label: str, start: dt.datetime, end: dt.datetime,
                 **filters: str) -> DataFrame:
    """Distinct non-null values of ``label`` among samples of ``metric`` in the period."""
    df = select_series(time_range(history, start, end), metric, **filters)
    return df.where(F.col(label).isNotNull()).select(label).distinct()


def sorted_label_values(history: DataFrame, metric: str, label: str, start: dt.datetime, end: dt.datetime,
                        **filters: str) -> DataFrame:
    """:func:`label_values` with a 1-based position in code-point order."""
    values = label_values(history, metric, label, start, end, **filters)
    return with_position(values, [F.col(label).asc()])


def dashboard_variables(history: DataFrame, metric: str, start: dt.datetime, end: dt.datetime,
                        scrape_job: str, instance: str) -> DataFrame:
    """The cascading variables: groups, then instances of a group, then job names."""
    period = time_range(history, start, end).where(F.col("metric") == metric)
    jobs = period.select(F.lit("job").alias("variable"), F.col("scrape_job").alias("value"))
    instances = period.where(F.col("scrape_job") == scrape_job).select(
        F.lit("instance").alias("variable"), F.col("instance").alias("value")
    )
    names = period.where(_target(scrape_job, instance)).select(F.lit("name").alias("variable"), F.col("name").alias("value"))
    values = jobs.unionByName(instances).unionByName(names).where(F.col("value").isNotNull()).distinct()
    return with_position(values, [F.col("value").asc()], partition_by=["variable"])


def present_at(history: DataFrame, at: dt.datetime, lookback: dt.timedelta = dt.timedelta(minutes=5),
               metrics: list[str] | None = None, where=None) -> DataFrame:
    """Present series at one instant (an instant vector on a one-point grid)."""
    return instant_vector(history, Grid(at, at), lookback, metrics=metrics, where=where)


def count_series_by(history: DataFrame, at: dt.datetime, scrape_job: str, instance: str, status: str = "f",
                    labels: list[str] | tuple[str, ...] = ("name", "status", "level"),
                    lookback: dt.timedelta = dt.timedelta(minutes=5)) -> DataFrame:
    """Count present latest-bytes series of one target and status per label set."""
    present = present_at(history, at, lookback, [LATEST_BYTES], where=_target(scrape_job, instance))
    present = present.where(F.col("status") == status)
    return present.groupBy(*labels).agg(F.count(F.lit(1)).alias("series_count"))


def vector_multiply(left: DataFrame, right: DataFrame, on: list[str], left_value: str = "series_count",
                    right_value: str = "value") -> DataFrame:
    """Many-to-one match of ``left`` groups to single ``right`` series, multiplying values.

    Each left row must match at most one right series: if any matched left row meets two
    or more, evaluating the result raises an error instead of returning rows.  Left
    rows without a match give no row.
    """
    right_groups = right.groupBy(*on).agg(
        F.count(F.lit(1)).alias("_matches"), F.max(right_value).alias("_right")
    )
    # Checked in a filter, so that the error does not depend on which columns are read.  The
    # message names the left value too: a filter on the right side alone would run before the
    # join, and fail on repeated right series that no left row asks for.
    single = F.when(
        F.col("_matches") > 1,
        F.raise_error(F.concat(F.lit("many-to-many match: a left series with value "),
                               F.coalesce(F.col(left_value).cast("string"), F.lit("null")), F.lit(" matches "),
                               F.col("_matches").cast("string"), F.lit(" right series"))).cast("boolean"),
    ).otherwise(F.lit(True))
    joined = left.join(right_groups, on).where(single)
    return joined.select(*on, (F.col(left_value) * F.col("_right")).cast("double").alias("value"))


def failed_jobs(history: DataFrame, at: dt.datetime, status: str = "f",
                lookback: dt.timedelta = dt.timedelta(minutes=5), where=None) -> DataFrame:
    """One row per target and job level whose present latest-bytes series has ``status``.

    The three times come from the present time series of the same target, job level and
    status, null when absent.  One pass: the four metrics are read together and folded
    per job level, instead of three joins.
    """
    metrics = [LATEST_BYTES, *TIME_METRICS.values()]
    present = present_at(history, at, lookback, metrics, where).where(F.col("status") == status)
    keys = ["scrape_job", "instance", "name", "level"]
    folded = present.groupBy(*keys).agg(
        F.max(F.when(F.col("metric") == LATEST_BYTES, F.lit(1))).alias("_failed"),
        *[F.max(F.when(F.col("metric") == m, F.col("value"))).alias(c) for c, m in TIME_METRICS.items()],
    )
    return folded.where(F.col("_failed") == 1).drop("_failed")


def sort_failed_jobs(failed: DataFrame) -> DataFrame:
    """Failed-jobs rows ordered by end time (absent first), then name, level, target."""
    order = [F.col("end_time").asc_nulls_first(), F.col("name").asc(), F.col("level").asc(),
             F.col("scrape_job").asc(), F.col("instance").asc()]
    return with_position(failed, order)


def failure_report(failed: DataFrame) -> DataFrame:
    """The overview table: failed jobs with readable times, sorted by end time."""
    ranked = sort_failed_jobs(failed)
    return ranked.select(
        "position", "scrape_job", "instance", "name", "level",
        *[format_epoch(c).alias(c) for c in ("sched_time", "start_time", "end_time")],
    )
