"""Dashboard panels, variables and alert rules answered from stored samples."""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultwatch.operators import alerts as A
from vaultwatch.operators import panels as P
from vaultwatch.operators import series as S
from vaultwatch.plans.settings import DEFAULT, Settings
from vaultwatch.sources.tables import read_history


def _grid(settings: Settings) -> S.Grid:
    return S.Grid(settings.period_start, settings.period_end, settings.step)


def _evaluations(settings: Settings) -> S.Grid:
    return S.Grid(settings.alert_first, settings.alert_last, settings.alert_every)


def select_series(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Summary-bytes samples of the dashboard target."""
    return S.select_series(read_history(spark, tables_dir), P.SUMMARY_BYTES,
                           scrape_job=settings.scrape_job, instance=settings.instance)


def match_label(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Latest-bytes samples whose status is one of the failed letters."""
    return S.match_label(read_history(spark, tables_dir), "status", settings.failed_pattern, P.LATEST_BYTES)


def select_names(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Summary-bytes samples of the chosen job names."""
    return S.select_names(read_history(spark, tables_dir), settings.chosen_names, P.SUMMARY_BYTES)


def time_range(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Samples within the dashboard period."""
    return S.time_range(read_history(spark, tables_dir), settings.period_start, settings.period_end)


def instant_vector(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Every present series at each grid time of the dashboard period."""
    return S.instant_vector(read_history(spark, tables_dir), _grid(settings), settings.lookback)


def range_vector(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Latest-bytes samples assigned to each trailing five-minute window."""
    return S.range_vector(read_history(spark, tables_dir), _grid(settings), settings.lookback)


def series_rate(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Per-second rate of every latest-bytes series over trailing windows."""
    return S.series_rate(read_history(spark, tables_dir), _grid(settings), settings.lookback)


def status_counts(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Live latest-bytes series per grid time and status class."""
    return S.status_counts(read_history(spark, tables_dir), _grid(settings), settings.lookback)


def trailing_last(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Last status count per class within five minutes and twelve hours of each evaluation."""
    ev = _evaluations(settings)
    grid = A.counts_grid(ev, settings.alert_long)
    counts = S.status_counts(read_history(spark, tables_dir), grid, settings.lookback)
    last = A.trailing_last(counts, ev, settings.alert_short, settings.alert_long, by=["status_class"])
    return last.select("eval_ts", "status_class", F.col("last_short").alias("last_5m"),
                       F.col("last_long").alias("last_12h"))


def alert_condition(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """The waiting-jobs condition at every evaluation; null when there is no data."""
    ev = _evaluations(settings)
    history = read_history(spark, tables_dir)
    counts = A.class_counts(history, "waiting", ev, settings.alert_long, settings.lookback)
    conds = A.alert_conditions(counts, ev, settings.alert_short, settings.alert_long)
    schedule = A.evaluation_schedule(history, ev)
    return schedule.join(conds, "eval_ts", "left").select("eval_ts", "condition")


def _class_alert(spark, tables_dir, settings, status_cls, by=()):
    return A.alert_state_report(
        read_history(spark, tables_dir), status_cls, _evaluations(settings), settings.alert_short,
        settings.alert_long, settings.alert_hold, by=by, width=settings.lookback,
    )


def waiting_jobs_alert(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """The shipped alert rule: state of the waiting-jobs condition at each evaluation."""
    return _class_alert(spark, tables_dir, settings, "waiting")


def failed_jobs_alert(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """The same rule watching the failed class."""
    return _class_alert(spark, tables_dir, settings, "failed")


def alert_states(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Failed-class alert states per job name."""
    return _class_alert(spark, tables_dir, settings, "failed", by=["name"])


def count_series_by(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Present failed latest-bytes series of the target per name, status and level."""
    return P.count_series_by(read_history(spark, tables_dir), settings.period_end, settings.scrape_job,
                             settings.instance, "f", lookback=settings.lookback)


def bytes_per_job(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """The jobs dashboard's bytes panel."""
    return P.bytes_per_job(read_history(spark, tables_dir), _grid(settings), settings.scrape_job,
                           settings.instance, settings.lookback)


def files_per_job(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """The jobs dashboard's files panel."""
    return P.files_per_job(read_history(spark, tables_dir), _grid(settings), settings.scrape_job,
                           settings.instance, settings.lookback)


def current_values(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Last value of each job's bytes series in the period."""
    return P.current_values(bytes_per_job(spark, tables_dir, settings)).select("name", "eval_ts", "value")


def rank_by_current(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Jobs ranked by current lifetime bytes."""
    return P.rank_by_current(bytes_per_job(spark, tables_dir, settings))


def job_files_panel(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Files panel rows with each job's current value and legend position."""
    return P.panel_with_legend(files_per_job(spark, tables_dir, settings))


def label_values(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Instances of the dashboard's collector group."""
    return P.label_values(read_history(spark, tables_dir), P.SUMMARY_BYTES, "instance", settings.period_start,
                          settings.period_end, scrape_job=settings.scrape_job)


def sorted_job_names(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Job names of the dashboard target, in code-point order."""
    return P.sorted_label_values(read_history(spark, tables_dir), P.SUMMARY_BYTES, "name", settings.period_start,
                                 settings.period_end, scrape_job=settings.scrape_job, instance=settings.instance)


def dashboard_variables(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """The jobs dashboard's cascading variables with their positions."""
    return P.dashboard_variables(read_history(spark, tables_dir), P.SUMMARY_BYTES, settings.period_start,
                                 settings.period_end, settings.scrape_job, settings.instance)


def vector_multiply(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Failed-series counts of the target times the schedule time of the matching series."""
    history = read_history(spark, tables_dir)
    at = settings.period_end
    left = P.count_series_by(history, at, settings.scrape_job, settings.instance, "f", lookback=settings.lookback)
    right = P.present_at(history, at, settings.lookback, [P.TIME_METRICS["sched_time"]])
    return P.vector_multiply(left, right, ["name", "status", "level"])


def failed_jobs(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Jobs whose latest run failed with status f, with their three times."""
    return P.failed_jobs(read_history(spark, tables_dir), settings.period_end, "f", settings.lookback)


def sort_failed_jobs(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Failed jobs with their position by end time."""
    ranked = P.sort_failed_jobs(failed_jobs(spark, tables_dir, settings))
    return ranked.select("position", "scrape_job", "instance", "name", "level", "sched_time", "start_time", "end_time")


def failure_report(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """The overview table of failed jobs with readable times."""
    return P.failure_report(failed_jobs(spark, tables_dir, settings))
