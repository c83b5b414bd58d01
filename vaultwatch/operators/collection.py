"""What stored samples tell about their collection: gaps in it, and runs that the catalog no longer has."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vaultwatch.operators.metrics import LATEST_METRICS, metric_name
from vaultwatch.operators.series import TARGET, span_micros

JOB_LEVEL = [*TARGET, "name", "level"]


def collection_outages(history: DataFrame, longest: dt.timedelta = dt.timedelta(seconds=45)) -> DataFrame:
    """Stretches of more than ``longest`` in which a target was not read, with the failed tries in them.

    A target is read where its ``up`` sample is 1 and fails to answer where it is anything else.
    The first and last time of the table bound the stretches before a target's first read and after
    its last one.  A target has one row per collection, so its window stays small.
    """
    span = history.agg(F.min(F.unix_micros("ts")), F.max(F.unix_micros("ts"))).first()
    up = history.where("metric = 'up'").groupBy(*TARGET, F.unix_micros("ts").alias("at")).agg(F.max(F.col("value") == 1).alias("read"))
    bound = lambda place, at: F.struct(F.lit(place).alias("place"), F.lit(at).cast("long").alias("at"))
    # The table's bounds stand before and after all tries of every target.
    bounds = history.select(*TARGET).distinct().select(*TARGET, F.inline(F.array(bound(0, span[0]), bound(2, span[1]))), F.lit(None).cast("boolean").alias("read"))
    tries = up.select(*TARGET, F.lit(1).alias("place"), "at", "read").union(bounds)
    in_order = Window.partitionBy(*TARGET).orderBy("place", "at")
    ends = tries.withColumn("failed", F.count(F.when(~F.col("read"), 1)).over(in_order)).where("read is null or read")
    before = lambda c: F.lag(c).over(in_order)
    read_at = F.when(F.col("read"), F.timestamp_micros("at"))
    gaps = ends.select(
        *TARGET, before(read_at).alias("last_read"), read_at.alias("next_read"), (F.col("at") - before("at")).alias("gap"),
        (F.col("failed") - before("failed")).alias("failed_tries"))
    return gaps.where(F.col("gap") > span_micros(longest)).select(
        *TARGET, "last_read", "next_read", (F.col("gap") / 1e6).alias("gap_s"), "failed_tries")


def recovered_runs(history: DataFrame, prefix: str = "backup_") -> DataFrame:
    """The runs that stored samples show, each as it was last seen.

    The samples of a job level with one status and time are one observation of the run that started
    at its start-time sample; without a known start it shows no run.
    """
    value = {metric_name(m, prefix): m.source for m in LATEST_METRICS}
    seen = history.where(F.col("metric").isin(*value)).groupBy(*JOB_LEVEL, "status", "ts").agg(
        *(F.max(F.when(F.col("metric") == metric, F.col("value"))).alias(source) for metric, source in value.items()))
    seen = seen.where("start_time <> 0 and not isnan(start_time)")
    state = ["status", "sched_time", "end_time", "job_bytes", "job_files"]
    runs = seen.groupBy(*JOB_LEVEL, "start_time").agg(
        F.max_by(F.struct(*state), F.struct("ts", "status")).alias("newest"), F.min("ts").alias("first_seen"), F.max("ts").alias("last_seen"))
    return runs.select(*JOB_LEVEL, "start_time", *(f"newest.{c}" for c in state), "first_seen", "last_seen")
