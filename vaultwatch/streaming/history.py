"""Live pipelines over incoming samples: status counts, failed jobs, alert states.

Status counts use Structured Streaming's own event-time machinery: sliding windows of
five minutes every 30 seconds, a watermark for late samples, and two chained
aggregations (per series, then per status class) in append mode, so each window is
written once, when it is final.  Spark's ``window`` is closed at its start; a start
offset of one microsecond turns it into ``(t - 5 min, t]``, and ``eval_ts`` is the
window end minus that microsecond.  A series counts when its window holds two distinct
sample times, that is when its latest time is greater than its earliest, which needs
no distinct aggregate.

Event time only moves with input, and a filter placed after the watermark would be
pushed below it, so rows that are not wanted are folded into one presence group per
window instead of being filtered out; they move the watermark and are dropped from
the output.  Clock ticks (see
:func:`vaultwatch.streaming.runner.clock_stream`) merged in before the watermark let
windows close, and alerts move on, while targets are silent.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from vaultwatch import schema as S
from vaultwatch.functions.status import status_class
from vaultwatch.functions.time import utc_day
from vaultwatch.operators import alerts as A
from vaultwatch.operators import panels as P
from vaultwatch.operators.series import LABELS, SAMPLE_KEY, Grid, span_micros
from vaultwatch.streaming.runner import CLOCK_METRIC, ViewSink, complete_batches, delete_folder, read_folders


def _seconds(d: dt.timedelta) -> str:
    return f"{int(d.total_seconds())} seconds"


def status_count_windows(samples: DataFrame, width: dt.timedelta = dt.timedelta(minutes=5),
                         step: dt.timedelta = dt.timedelta(seconds=30), watermark: dt.timedelta = dt.timedelta(minutes=10),
                         metric: str = "backup_latest_job_bytes_total", keep_clock: bool = False) -> DataFrame:
    """Streaming counts of live series per window end and status class.

    With ``keep_clock`` every window holding any input (samples of other metrics and
    clock ticks included) also gives a row with a null class and a count of 0, so a
    consumer sees how far event time has advanced even when no series is alive; keep
    only ``series_count > 0`` for the counts themselves.
    """
    timed = samples.withWatermark("ts", _seconds(watermark))
    is_target = F.col("metric") == metric
    if keep_clock:
        # Every other row (clock ticks included) joins one presence group per window.
        timed = timed.select(
            F.when(is_target, F.col("metric")).otherwise(F.lit(CLOCK_METRIC)).alias("metric"),
            *[F.when(is_target, F.col(c)).alias(c) for c in LABELS],
            "ts",
        )
    else:
        timed = timed.where(is_target)
    win = F.window("ts", _seconds(width), _seconds(step), "1 microsecond").alias("window")
    per_series = timed.groupBy(win, "metric", *LABELS).agg(F.min("ts").alias("_lo"), F.max("ts").alias("_hi"))
    # Filters from here on refer to aggregate results, so none is pushed below the
    # watermark (a filter on grouping keys alone would be).
    live = per_series.where((F.col("_hi") > F.col("_lo")) | (F.col("metric") == CLOCK_METRIC))
    cls = F.when(F.col("metric") == metric, status_class("status"))
    counts = live.groupBy("window", cls.alias("status_class")).agg(
        F.sum(F.when((F.col("metric") == metric) & cls.isNotNull(), 1).otherwise(0)).cast("long").alias("series_count")
    )
    return counts.select(
        (F.col("window.end") - F.expr("INTERVAL 1 MICROSECOND")).alias("eval_ts"), "status_class", "series_count"
    )


def stream_status_counts(samples: DataFrame, sink_path: str, checkpoint: str,
                         width: dt.timedelta = dt.timedelta(minutes=5), step: dt.timedelta = dt.timedelta(seconds=30),
                         watermark: dt.timedelta = dt.timedelta(minutes=10),
                         trigger: dict | None = None) -> StreamingQuery:
    """Append each final window's counts per status class to a Parquet table."""
    counts = status_count_windows(samples, width, step, watermark, keep_clock=True)
    counts = counts.where(F.col("series_count") > 0)
    return (
        counts.writeStream.outputMode("append").format("parquet")
        .option("path", sink_path).option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"processingTime": "30 seconds"}))
        .start()
    )


def stream_alert_states(samples: DataFrame, status_cls: str, evaluations: Grid, store_path: str, sink_path: str,
                        checkpoint: str, short: dt.timedelta = dt.timedelta(minutes=5),
                        long: dt.timedelta = dt.timedelta(hours=12), hold: dt.timedelta = dt.timedelta(minutes=5),
                        width: dt.timedelta = dt.timedelta(minutes=5), lateness: dt.timedelta = dt.timedelta(minutes=10),
                        metric: str = "backup_latest_job_bytes_total", trigger: dict | None = None,
                        keep: dt.timedelta = dt.timedelta(days=1)) -> StreamingQuery:
    """Evaluate the alert rule on one status class as samples and clock ticks arrive.

    Each micro-batch stores its samples of ``metric`` (by UTC day) under ``store_path``, in one folder
    that is rewritten if the batch reruns.  The rule's clock is the newest event time less ``lateness``.
    A batch evaluates what the clock has passed since the batch before, and anew what its late samples
    can alter; all other states are taken from the view before.  Clock ticks move the clock while
    targets are silent, so evaluations advance to ``no_data``.

    A state is final once the clock is ``keep`` past it.  Samples that only final states needed are
    deleted; what an earlier start of the stream stored stays on disk, but is no longer read.
    """
    spark = samples.sparkSession
    store = store_path.rstrip("/")
    first, step = evaluations.start_us, evaluations.step_us
    steps = span_micros(hold) // step
    reach = steps * step + span_micros(long + width)
    view = "eval_ts timestamp, state string"
    stored_until = {}  # newest event time of each batch that this query has stored

    def evaluate(batch: DataFrame, batch_id: int) -> DataFrame:
        wanted = F.col("metric") == metric
        (batch.where(wanted).withColumn("day", utc_day("ts"))
         .write.mode("overwrite").partitionBy("day").parquet(f"{store}/samples/batch_id={batch_id}"))
        seen = batch.agg(F.unix_micros(F.max("ts")).alias("newest"), F.unix_micros(F.min(F.when(wanted, F.col("ts")))).alias("oldest")).first()
        stored_until[batch_id] = seen.newest or 0
        before = max((b for b in complete_batches(spark, sink_path) if b < batch_id), default=None)
        known = read_folders(spark, T.StructType.fromDDL(view), [] if before is None else [f"{sink_path.rstrip('/')}/batch_id={before}"])
        newest_known = known.agg(F.unix_micros(F.max("eval_ts"))).first()[0]
        # Evaluations by number: all before ``due`` are known, those before ``open`` are final.
        due = 0 if newest_known is None else (newest_known - first) // step + 1
        open_from = max(due - span_micros(keep) // step, 0)
        for old in [b for b, newest in stored_until.items() if b != batch_id and newest <= first + open_from * step - reach]:
            delete_folder(spark, f"{store}/samples/batch_id={old}")
            del stored_until[old]
        end = due if seen.newest is None else max(due, min(evaluations.count, (seen.newest - span_micros(lateness) - first) // step + 1))
        start = due if seen.oldest is None else min(due, max(-((first - seen.oldest) // step), open_from))
        if start >= end:
            return known
        at = lambda k: evaluations.start + k * evaluations.step
        part = Grid(at(start), at(end - 1), evaluations.step)
        # The schema is declared: a store that holds no sample yet has no file to take it from.
        stored = spark.read.schema(T.StructType([*S.HISTORY.fields, T.StructField("day", T.DateType())])).parquet(f"{store}/samples")
        lo = part.start - dt.timedelta(microseconds=reach)
        # Whole days outside the needed span are pruned by partition.
        stored = stored.where((F.col("day") >= F.lit(lo.date())) & (F.col("day") <= F.lit(part.end.date())))
        stored = stored.where((F.col("ts") > F.lit(lo)) & (F.col("ts") <= F.lit(part.end))).select(*S.HISTORY.fieldNames())
        states = A.alert_state_report(stored, status_cls, part, short, long, hold, width=width, metric=metric)
        return known.where(F.unix_micros("eval_ts") < part.start_us).union(states.select("eval_ts", "state"))

    current = {}

    def run(batch: DataFrame, batch_id: int) -> None:
        current["id"] = batch_id
        sink(batch, batch_id)

    sink = ViewSink(lambda batch: evaluate(batch, current["id"]), sink_path)
    return (
        samples.writeStream.foreachBatch(run)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"processingTime": "30 seconds"}))
        .start()
    )


def stream_failed_jobs(samples: DataFrame, at: dt.datetime, sink_path: str, checkpoint: str,
                       lookback: dt.timedelta = dt.timedelta(minutes=5), status: str = "f",
                       trigger: dict | None = None) -> StreamingQuery:
    """Keep the failed-jobs report as of ``at`` current as samples arrive.

    Only samples in ``(at - lookback, at]`` matter; the stream keeps them, once per
    series and time, in Spark's state store (complete mode over that bounded slice),
    and each trigger recomputes the report with the batch operator, so late samples
    inside the lookback are applied and a target silent for the whole lookback drops
    out.
    """
    lo = F.lit(at - lookback).cast("timestamp")
    hi = F.lit(at).cast("timestamp")
    window = samples.where((F.col("ts") > lo) & (F.col("ts") <= hi))
    distinct = window.groupBy(*SAMPLE_KEY).agg(F.max("value").alias("value"))
    def build(state: DataFrame) -> DataFrame:
        return P.failed_jobs(state, at, status, lookback)

    sink = ViewSink(build, sink_path)
    return (
        distinct.writeStream.outputMode("complete").foreachBatch(sink)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"processingTime": "30 seconds"}))
        .start()
    )
