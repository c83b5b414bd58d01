"""Queries over stored samples (``history``): selectors and time-series windows.

``history`` has the sample columns plus ``ts``, an instant.  A *series* is the metric
and its five labels; a *target* is ``(scrape_job, instance)``, whose samples of one
collection share one ``ts`` (a *snapshot*).  Evaluation times form a :class:`Grid`.

The windowed operators never join every sample with every grid time.  Each sample,
or each snapshot, is turned into the half-open range of grid times it answers, and
only that range is generated with ``sequence``.  Most samples answer one or a few
grid times, so the work stays proportional to the input plus the output.
"""

from __future__ import annotations

import dataclasses
import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vaultwatch.functions.status import status_class
from vaultwatch.functions.time import instant_micros, micros_instant

SERIES_KEY = ["metric", "scrape_job", "instance", "name", "level", "status"]
LABELS = ["scrape_job", "instance", "name", "level", "status"]
TARGET = ["scrape_job", "instance"]
SAMPLE_KEY = SERIES_KEY + ["ts"]
UTC = dt.timezone.utc
_US = 1_000_000


def _utc(t: dt.datetime) -> dt.datetime:
    return t.replace(tzinfo=UTC) if t.tzinfo is None else t.astimezone(UTC)


def to_micros(t: dt.datetime) -> int:
    """Epoch microseconds of an instant; a naive datetime is read as UTC."""
    delta = _utc(t) - dt.datetime(1970, 1, 1, tzinfo=UTC)
    return (delta.days * 86_400 + delta.seconds) * _US + delta.microseconds


def span_micros(d: dt.timedelta) -> int:
    return (d.days * 86_400 + d.seconds) * _US + d.microseconds


@dataclasses.dataclass(frozen=True)
class Grid:
    """Evaluation times ``start, start + step, ..., end`` (both ends included)."""

    start: dt.datetime
    end: dt.datetime
    step: dt.timedelta = dt.timedelta(seconds=30)

    @property
    def start_us(self) -> int:
        return to_micros(self.start)

    @property
    def step_us(self) -> int:
        return span_micros(self.step)

    @property
    def count(self) -> int:
        return (to_micros(self.end) - self.start_us) // self.step_us + 1

    @property
    def end_us(self) -> int:
        return self.start_us + (self.count - 1) * self.step_us

    def by_day(self) -> dict[dt.date, Grid]:
        """The part of the grid that lies on each UTC day, for days with a grid time."""
        days: dict[dt.date, list[dt.datetime]] = {}
        for i in range(self.count):
            t = _utc(self.start) + i * self.step
            days.setdefault(t.date(), []).append(t)
        return {day: Grid(times[0], times[-1], self.step) for day, times in days.items()}

    def tick(self, k: Column) -> Column:
        """The instant of grid index ``k``."""
        return micros_instant(F.lit(self.start_us) + k.cast("long") * F.lit(self.step_us))

    def first_at_or_after(self, us: Column) -> Column:
        """Smallest grid index whose time is ``>= us`` (may lie outside the grid)."""
        return _ceil_div(us - F.lit(self.start_us), self.step_us)

    def indices_between(self, lo_us: Column, hi_us: Column) -> Column:
        """Array of grid indices with ``lo_us <= t < hi_us``, clipped to the grid.

        Empty when the range holds no grid time; ``sequence`` is only called on an
        ordered pair, so it never counts down.
        """
        lo = F.greatest(self.first_at_or_after(lo_us), F.lit(0))
        hi = F.least(self.first_at_or_after(hi_us) - 1, F.lit(self.count - 1))
        return F.when(lo <= hi, F.sequence(lo, hi)).otherwise(F.array().cast("array<bigint>"))


def _ceil_div(a: Column, b: int) -> Column:
    """Integer ceiling of ``a / b`` for longs and ``b > 0``, exact."""
    rem = F.pmod(a, F.lit(b))
    return ((a - rem) / F.lit(b)).cast("long") + F.when(rem > 0, 1).otherwise(0)


# --- selectors -------------------------------------------------------------------


def select_series(history: DataFrame, metric: str | None = None, **labels: str) -> DataFrame:
    """Samples of a metric whose labels equal the given values exactly.

    A wanted value ``''`` matches an empty or absent label; any other value never
    matches a null label.
    """
    cond = F.lit(True)
    if metric is not None:
        cond = cond & (F.col("metric") == metric)
    for label, value in labels.items():
        if value == "":
            cond = cond & (F.coalesce(F.col(label), F.lit("")) == "")
        else:
            cond = cond & (F.col(label) == value)
    return history.where(cond)


def match_label(history: DataFrame, label: str, pattern: str, metric: str | None = None) -> DataFrame:
    """Samples whose ``label`` matches ``pattern`` as a whole value, case-sensitive.

    The pattern is anchored at both ends with ``\\A`` and ``\\z`` (``$`` would let a
    trailing newline through); an absent label is matched as the empty string.
    """
    anchored = r"\A(?:" + pattern + r")\z"
    df = history if metric is None else history.where(F.col("metric") == metric)
    return df.where(F.coalesce(F.col(label), F.lit("")).rlike(anchored))


def select_names(history: DataFrame, names: list[str] | tuple[str, ...] | None, metric: str | None = None) -> DataFrame:
    """Samples of the chosen job names; ``None`` stands for all names."""
    df = history if metric is None else history.where(F.col("metric") == metric)
    if names is None:
        return df
    return df.where(F.col("name").isin(list(names)))


def time_range(history: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Samples with ``start <= ts <= end``; the bounds reach the Parquet scan."""
    return history.where(
        (F.col("ts") >= F.lit(_utc(start)).cast("timestamp")) & (F.col("ts") <= F.lit(_utc(end)).cast("timestamp"))
    )


def _between_us(history: DataFrame, lo_us: int, hi_us: int) -> DataFrame:
    """Samples with ``lo_us < ts <= hi_us`` as instants, pushed down as ts bounds."""
    lo = micros_instant(F.lit(lo_us))
    hi = micros_instant(F.lit(hi_us))
    return history.where((F.col("ts") > lo) & (F.col("ts") <= hi))


def distinct_samples(history: DataFrame) -> DataFrame:
    """Stored samples with repeated rows (same series and ``ts``) counted once."""
    return history.dropDuplicates(SAMPLE_KEY)


# --- instant vectors ---------------------------------------------------------------


def snapshot_ticks(history: DataFrame, grid: Grid, lookback: dt.timedelta = dt.timedelta(minutes=5)) -> DataFrame:
    """For each target snapshot, the grid indices at which it is the newest one.

    A snapshot at ``s`` answers grid time ``t`` when it is the target's newest snapshot
    in ``(t - lookback, t]``: ``s <= t < min(next snapshot, s + lookback)``.  The
    result has one row per ``(scrape_job, instance, ts, k)``, about one per snapshot.
    """
    lb = span_micros(lookback)
    snaps = (
        _between_us(history, grid.start_us - lb, grid.end_us)
        .select(*TARGET, "ts")
        .distinct()
        .withColumn("_s", instant_micros("ts"))
    )
    by_target = Window.partitionBy(*TARGET).orderBy("_s")
    snaps = snaps.withColumn("_next", F.lead("_s").over(by_target))
    hi = F.least(F.coalesce(F.col("_next"), F.lit(grid.end_us + lb)), F.col("_s") + F.lit(lb))
    return snaps.select(*TARGET, "ts", F.explode(grid.indices_between(F.col("_s"), hi)).alias("k"))


def instant_vector(
    history: DataFrame,
    grid: Grid,
    lookback: dt.timedelta = dt.timedelta(minutes=5),
    metrics: list[str] | tuple[str, ...] | None = None,
    where: Column | None = None,
) -> DataFrame:
    """Value of every present series at each grid time, with ``lookback`` staleness.

    A series is present at ``t`` only if it is in its target's newest snapshot within
    ``(t - lookback, t]``; a series missing from that snapshot (its status changed, or
    the target was down and stored only ``up``) has no row even if it had a sample a
    minute earlier.  Snapshot times are found from all of a target's samples before
    ``metrics`` and ``where`` narrow the series.  ``where`` may only use target labels
    if it should also narrow the snapshots; otherwise use ``metrics`` and filter after.
    """
    lb = span_micros(lookback)
    rows = _between_us(history, grid.start_us - lb, grid.end_us)
    if where is not None:
        rows = rows.where(where)
    ticks = snapshot_ticks(rows, grid, lookback)
    samples = rows if metrics is None else rows.where(F.col("metric").isin(list(metrics)))
    samples = distinct_samples(samples)
    present = samples.join(ticks, TARGET + ["ts"])
    return present.select(grid.tick(F.col("k")).alias("eval_ts"), *SERIES_KEY, "value")


# --- range vectors -------------------------------------------------------------------


def range_vector(history: DataFrame, grid: Grid, width: dt.timedelta = dt.timedelta(minutes=5),
                 metric: str | None = "backup_latest_job_bytes_total") -> DataFrame:
    """Each distinct sample assigned to every window ``(t - width, t]`` holding it."""
    w = span_micros(width)
    df = _between_us(history, grid.start_us - w, grid.end_us)
    if metric is not None:
        df = df.where(F.col("metric") == metric)
    df = distinct_samples(df).withColumn("_us", instant_micros("ts"))
    ks = grid.indices_between(F.col("_us"), F.col("_us") + F.lit(w))
    out = df.select(*LABELS, "ts", "value", F.explode(ks).alias("k"))
    return out.select(grid.tick(F.col("k")).alias("eval_ts"), *LABELS, "ts", "value")


def series_rate(history: DataFrame, grid: Grid, width: dt.timedelta = dt.timedelta(minutes=5),
                metric: str = "backup_latest_job_bytes_total") -> DataFrame:
    """Per-second increase of each series over ``(t - width, t]``, with counter resets.

    ``increase`` is the last value minus the first plus the value before every drop.
    The gaps from the window edges to the first and last samples extrapolate the
    increase: each counts in full when under 1.1 average sample intervals, else as half
    an interval, and the leading gap is first capped where the counter would reach
    zero.  Series with fewer than two samples in a window give no row.
    """
    w = span_micros(width)
    df = _between_us(history, grid.start_us - w, grid.end_us).where(F.col("metric") == metric)
    # One shuffle by series serves both the removal of repeated rows and the window.
    df = df.repartition(*LABELS).dropDuplicates(SAMPLE_KEY).withColumn("_us", instant_micros("ts"))
    in_series = Window.partitionBy(*LABELS).orderBy("_us")
    df = df.withColumn("_prev_us", F.lag("_us").over(in_series)).withColumn(
        "_prev_v", F.lag("value").over(in_series)
    )
    ks = grid.indices_between(F.col("_us"), F.col("_us") + F.lit(w))
    ex = df.select(*LABELS, "_us", "value", "_prev_us", "_prev_v", F.explode(ks).alias("k"))
    t_us = F.lit(grid.start_us) + F.col("k").cast("long") * F.lit(grid.step_us)
    # A drop adds the value before it, but only when that value lies in the same window.
    reset_add = F.when(
        (F.col("_prev_us") > t_us - F.lit(w)) & (F.col("value") < F.col("_prev_v")), F.col("_prev_v")
    ).otherwise(F.lit(0.0))
    agg = ex.groupBy("k", *LABELS).agg(
        F.count(F.lit(1)).alias("n"),
        F.min("_us").alias("first_us"),
        F.max("_us").alias("last_us"),
        F.min_by("value", "_us").alias("first_v"),
        F.max_by("value", "_us").alias("last_v"),
        F.sum(reset_add).alias("resets"),
    ).where(F.col("n") >= 2)
    t_s = (F.lit(grid.start_us) + F.col("k").cast("long") * F.lit(grid.step_us)) / F.lit(_US)
    first_s = F.col("first_us") / F.lit(_US)
    last_s = F.col("last_us") / F.lit(_US)
    increase = F.col("last_v") - F.col("first_v") + F.col("resets")
    span = last_s - first_s
    avg = span / (F.col("n") - 1)
    lead_gap = first_s - (t_s - F.lit(w / _US))
    capped = F.when(
        (F.col("increase") > 0) & (F.col("first_v") >= 0),
        F.least(F.col("lead_gap"), F.col("span") * F.col("first_v") / F.col("increase")),
    ).otherwise(F.col("lead_gap"))
    trail_gap = t_s - last_s

    def counted(gap: Column) -> Column:
        return F.when(gap < F.lit(1.1) * F.col("avg"), gap).otherwise(F.col("avg") / 2)

    out = (
        agg.withColumn("increase", increase)
        .withColumn("span", span)
        .withColumn("avg", avg)
        .withColumn("lead_gap", lead_gap)
        .withColumn("trail_gap", trail_gap)
        .withColumn("lead_gap", capped)
        .withColumn(
            "rate",
            F.col("increase") * (F.col("span") + counted(F.col("lead_gap")) + counted(F.col("trail_gap")))
            / F.col("span") / F.lit(w / _US),
        )
    )
    return out.select(grid.tick(F.col("k")).alias("eval_ts"), *LABELS, "rate")


def live_series_ticks(history: DataFrame, grid: Grid, width: dt.timedelta = dt.timedelta(minutes=5),
                      metric: str = "backup_latest_job_bytes_total") -> DataFrame:
    """Grid indices at which each series has samples at two or more distinct times.

    With ``ts[i]`` the newest sample at or before ``t`` and ``ts[i-1]`` the one before,
    the window ``(t - width, t]`` holds two distinct times exactly when
    ``ts[i] <= t < min(ts[i+1], ts[i-1] + width)``.  So each sample yields one short
    range of grid times and every (series, t) pair appears at most once.

    A row with a ``ts_last`` stands for samples from ``ts`` to ``ts_last``, one per grid
    step, which may be half the width at most; rows of a series must not overlap.  After
    its first sample such a row is alive throughout, so it yields two ranges at most.
    """
    w, step = span_micros(width), grid.step_us
    stretches = "ts_last" in history.columns
    if stretches and 2 * step > w:
        raise ValueError("samples in stretches need a window of two steps at least")
    last = "ts_last" if stretches else "ts"
    df = history.where((F.col("ts") <= micros_instant(F.lit(grid.end_us))) & (F.col(last) > micros_instant(F.lit(grid.start_us - 2 * w))))
    df = df.where(F.col("metric") == metric)
    # One shuffle by series serves both the removal of repeated times and the window;
    # a series holds one sample per collection, so its partition is bounded by time.
    df = df.select(*LABELS, instant_micros("ts").alias("_us"), instant_micros(last).alias("_last")).repartition(*LABELS).distinct()
    in_series = Window.partitionBy(*LABELS).orderBy("_us")
    df = df.withColumn("_prev", F.lag("_last").over(in_series)).withColumn("_next", F.lead("_us").over(in_series))

    def alive(start: Column, before: Column, after: Column) -> Column:
        return grid.indices_between(start, F.least(F.coalesce(after, before + F.lit(w)), before + F.lit(w)))

    if not stretches:
        return df.where(F.col("_prev").isNotNull()).select(*LABELS, F.explode(alive(F.col("_us"), F.col("_prev"), F.col("_next"))).alias("k"))
    none, several = F.array().cast("array<bigint>"), F.col("_last") > F.col("_us")
    second = F.col("_us") + F.lit(step)
    first_alive = F.when(F.col("_prev").isNotNull(), alive(F.col("_us"), F.col("_prev"), F.when(several, second).otherwise(F.col("_next")))).otherwise(none)
    rest_alive = F.when(several, alive(second, F.col("_last") - F.lit(step), F.col("_next"))).otherwise(none)
    return df.select(*LABELS, F.explode(F.concat(first_alive, rest_alive)).alias("k"))


def status_counts(history: DataFrame, grid: Grid, width: dt.timedelta = dt.timedelta(minutes=5),
                  metric: str = "backup_latest_job_bytes_total", by: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """Per grid time and status class, the number of series alive in the window.

    A series is alive at ``t`` with samples at two or more distinct times in
    ``(t - width, t]``; the value of its rate does not matter.  A job whose status
    changes counts under both classes while both series qualify.  Letters without a
    class are not counted, and a class with no series gives no row.  ``by`` adds
    label columns to the grouping (e.g. ``["name"]``).
    """
    live = live_series_ticks(history, grid, width, metric).withColumn("status_class", status_class("status"))
    live = live.where(F.col("status_class").isNotNull())
    counts = live.groupBy("k", "status_class", *by).agg(F.count(F.lit(1)).alias("series_count"))
    return counts.select(grid.tick(F.col("k")).alias("eval_ts"), "status_class", *by, "series_count")
