"""The dashboard alert rule: trailing last values, the condition, and alert states.

The rule is evaluated every ``every`` seconds: it is true when the last count within
the short window or the last count within the long window exceeds the threshold; it
has no data when both windows are empty.  A true condition is ``pending`` until it has
held for ``hold``, then ``alerting``; a false one with data is ``ok``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vaultwatch.functions.status import class_letters
from vaultwatch.operators.series import Grid, span_micros, status_counts, to_micros
from vaultwatch.functions.time import instant_micros
from vaultwatch.session import checkpoint_root


def counts_grid(evaluations: Grid, long: dt.timedelta, step: dt.timedelta = dt.timedelta(seconds=30)) -> Grid:
    """Every ``step`` multiple (in UTC) that a long window of any evaluation can see."""
    st = span_micros(step)
    lo = to_micros(evaluations.start) - span_micros(long)
    first = (lo // st + 1) * st  # first multiple strictly after lo
    start = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=first)
    return Grid(start, evaluations.end, step)


def trailing_last(counts: DataFrame, evaluations: Grid, short: dt.timedelta = dt.timedelta(minutes=5),
                  long: dt.timedelta = dt.timedelta(hours=12), value: str = "series_count",
                  by: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """Per evaluation and group, the last value within the short and long windows.

    ``counts`` has ``eval_ts``, the ``by`` columns and ``value``; a missing row means no
    value.  Of the counts between two evaluations only the latest can matter, so the
    others go first.  Each that stays, at ``t``, answers the evaluations from ``t`` until
    the next count, and none at or after ``t + long``.  The next count is looked up within
    blocks of evaluations, so one group is spread over tasks; what a block's last count
    answers beyond it gives way to later counts in the aggregation that follows.  The
    latest count is also the short window's value when it lies in ``(e - short, e]``.
    Groups with no value in the long window give no row.
    """
    s_us, l_us = span_micros(short), span_micros(long)
    df = counts.select(*by, instant_micros("eval_ts").alias("_t"), F.col(value).alias("_v"))
    due = F.greatest(evaluations.first_at_or_after(F.col("_t")), F.lit(0))
    df = df.groupBy(*by, due.alias("_due")).agg(F.max_by("_v", "_t").alias("_v"), F.max("_t").alias("_t"))
    # Eight long windows a block: what goes beyond a block adds an eighth at most.
    block = F.floor(F.col("_due") / F.lit(8 * max(1, l_us // evaluations.step_us)))
    following = F.lead("_due").over(Window.partitionBy(*by, block).orderBy("_due"))
    until = F.lit(evaluations.start_us) + following * F.lit(evaluations.step_us)
    # ``least`` passes over the null of a block's last count.
    df = df.withColumn("_until", F.least(F.col("_t") + F.lit(l_us), until))
    ks = evaluations.indices_between(F.col("_t"), F.col("_until"))
    ex = df.select(*by, "_t", "_v", F.explode(ks).alias("k"))
    last = ex.groupBy("k", *by).agg(F.max("_t").alias("_t"), F.max_by("_v", "_t").alias("last_long"))
    e_us = F.lit(evaluations.start_us) + F.col("k").cast("long") * F.lit(evaluations.step_us)
    return last.select(
        evaluations.tick(F.col("k")).alias("eval_ts"),
        *by,
        F.when(F.col("_t") > e_us - F.lit(s_us), F.col("last_long")).alias("last_short"),
        "last_long",
    )


def class_counts(history: DataFrame, status_cls: str, evaluations: Grid,
                 long: dt.timedelta = dt.timedelta(hours=12), width: dt.timedelta = dt.timedelta(minutes=5),
                 by: list[str] | tuple[str, ...] = (), metric: str = "backup_latest_job_bytes_total") -> DataFrame:
    """Counts of live series of one status class at every 30 s the rule can see."""
    class_letters(status_cls)
    grid = counts_grid(evaluations, long)
    counts = status_counts(history, grid, width, metric, by=by)
    return counts.where(F.col("status_class") == status_cls).drop("status_class")


def condition(last_short: Column, last_long: Column, threshold: float = 0.0) -> Column:
    """True if either last value exceeds the threshold; null when both are absent."""
    either = F.coalesce(last_short > threshold, F.lit(False)) | F.coalesce(last_long > threshold, F.lit(False))
    return F.when(last_short.isNull() & last_long.isNull(), F.lit(None).cast("boolean")).otherwise(either)


def alert_conditions(counts: DataFrame, evaluations: Grid, short: dt.timedelta = dt.timedelta(minutes=5),
                     long: dt.timedelta = dt.timedelta(hours=12), threshold: float = 0.0,
                     by: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """Condition per evaluation (and group) from counts; only evaluations with data.

    Evaluations without any value in either window are absent here; join with the
    evaluation schedule to see them as no data.
    """
    last = trailing_last(counts, evaluations, short, long, by=by)
    return last.select("eval_ts", *by, condition(F.col("last_short"), F.col("last_long"), threshold).alias("condition"))


def evaluation_schedule(spark_df: DataFrame, evaluations: Grid) -> DataFrame:
    """One row per evaluation time, built from the grid parameters."""
    spark = spark_df.sparkSession
    return spark.range(evaluations.count).select(evaluations.tick(F.col("id")).alias("eval_ts"))


def alert_states(conditions: DataFrame, evaluations: Grid, hold: dt.timedelta = dt.timedelta(minutes=5),
                 by: list[str] | tuple[str, ...] = (), groups: DataFrame | None = None) -> DataFrame:
    """Alert state per evaluation and group from the conditions.

    ``conditions`` must cover the evaluations and the ``hold`` before the first one
    (see :func:`alert_state_report`).  ``no_data`` when the condition is null,
    ``alerting`` when it has been true at every evaluation within ``hold``, ``pending``
    when true otherwise, ``ok`` when false.  ``groups`` lists the groups to report (one
    row per group); with ``by`` empty there is one group.  The look back over the hold
    is one explode of each condition over the evaluations it can hold for, and one
    aggregation; the conditions are read once.
    """
    steps = span_micros(hold) // evaluations.step_us
    extended = Grid(
        evaluations.start - dt.timedelta(microseconds=steps * evaluations.step_us), evaluations.end, evaluations.step
    )
    spark = conditions.sparkSession
    if by:
        frame = _per_group_ticks(groups, by, extended)
    else:
        frame = spark.range(extended.count).select(F.col("id").alias("k"))
    index = ((instant_micros("eval_ts") - F.lit(extended.start_us)) / F.lit(extended.step_us)).cast("long")
    cond = conditions.select(*by, index.alias("_k0"), "condition")
    # Each condition is offered to its own evaluation and the ``steps`` after it; one
    # aggregation then gives the condition now and how many of the last steps + 1 held.
    ahead = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(steps).cast("long")))
    spread = cond.select(*by, "_k0", "condition", ahead.alias("_j")).select(
        *by, (F.col("_k0") + F.col("_j")).alias("k"), "_j", "condition"
    )
    folded = spread.groupBy(*by, "k").agg(
        F.max(F.when(F.col("_j") == 0, F.col("condition").cast("int"))).alias("_now"),
        F.sum(F.when(F.col("condition"), 1).otherwise(0)).alias("_held"),
    )
    joined = frame.join(folded, list(by) + ["k"], "left")
    state = (
        F.when(F.col("_now").isNull(), "no_data")
        .when(F.col("_now") == 0, "ok")
        .when(F.col("_held") == steps + 1, "alerting")
        .otherwise("pending")
    )
    out = joined.where(F.col("k") >= steps).withColumn("state", state)
    return out.select(extended.tick(F.col("k")).alias("eval_ts"), *by, "state")


def _per_group_ticks(groups: DataFrame, by, grid: Grid) -> DataFrame:
    # Each group carries the whole schedule: generated per group, no cross join.
    return groups.select(*by).distinct().select(*by, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(grid.count - 1).cast("long"))).alias("k"))


def alert_state_report(history: DataFrame, status_cls: str, evaluations: Grid,
                       short: dt.timedelta = dt.timedelta(minutes=5), long: dt.timedelta = dt.timedelta(hours=12),
                       hold: dt.timedelta = dt.timedelta(minutes=5), threshold: float = 0.0,
                       by: list[str] | tuple[str, ...] = (), width: dt.timedelta = dt.timedelta(minutes=5),
                       metric: str = "backup_latest_job_bytes_total") -> DataFrame:
    """States of the alert rule watching one status class, from stored samples.

    The condition at each evaluation counts live series of ``status_cls`` (see
    :func:`vaultwatch.operators.series.status_counts`).  With ``by``, every group
    that has any count is reported at every evaluation.
    """
    steps = span_micros(hold) // evaluations.step_us
    extended = Grid(
        evaluations.start - dt.timedelta(microseconds=steps * evaluations.step_us), evaluations.end, evaluations.step
    )
    counts = class_counts(history, status_cls, extended, long, width, by, metric)
    if by:
        # Read twice (groups and conditions); at most one row per group and grid time,
        # so it is materialised in the shared checkpoint folder instead of recomputed.
        checkpoint_root(history.sparkSession)
        counts = counts.checkpoint(eager=True)
    conds = alert_conditions(counts, extended, short, long, threshold, by)
    groups = counts.select(*by).distinct() if by else None
    return alert_states(conds, evaluations, hold, by, groups)
