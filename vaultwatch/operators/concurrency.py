"""How many runs a catalog's director works on at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vaultwatch.functions.time import ntz_micros
from vaultwatch.operators.jobs import CATALOG_KEY, distinct_runs

HOUR = 3_600_000_000


def run_concurrency(jobs: DataFrame) -> DataFrame:
    """Greatest number of simultaneous runs per catalog and hour, and the runs' time within it.

    A run is active from its start up to, but not including, its end; runs without a positive
    length are left out.  Starts and ends are swept in order of time, hour by hour, so a busy
    director is spread over as many tasks as it has hours.  Only the number of runs that are still
    active at the end of an hour is carried on, over one row per hour.
    """
    runs = distinct_runs(jobs, [*CATALOG_KEY, "start_time", "end_time"]).where("end_time > start_time")
    edge = lambda time, change: F.struct(F.col(time).alias("at"), F.lit(change).cast("long").alias("change"))
    edges = runs.select(*CATALOG_KEY, F.inline(F.array(edge("start_time", 1), edge("end_time", -1))))
    # Edges at one instant are one step: a run that ends as another starts doesn't overlap it.
    edges = edges.groupBy(*CATALOG_KEY, "at").agg(F.sum("change").alias("change"))
    edges = edges.withColumn("hour", F.expr("at - make_dt_interval(0, 0, minute(at), extract(SECOND FROM at))"))
    edges = edges.withColumn("gone", ntz_micros("at") - ntz_micros("hour"))
    hour = [*CATALOG_KEY, "hour"]
    active = F.sum("change").over(Window.partitionBy(*hour).orderBy("at").rowsBetween(Window.unboundedPreceding, 0))
    hours = edges.withColumn("active", active).groupBy(*hour).agg(
        F.sum("change").alias("change"), F.sum(F.col("change") * (HOUR - F.col("gone"))).alias("time"),
        F.max(F.struct("active", (-F.col("gone")).alias("early"), "at")).alias("top"), F.min("gone").alias("first"))
    in_order = Window.partitionBy(*CATALOG_KEY).orderBy("hour")
    hours = hours.withColumn("after", F.sum("change").over(in_order)).withColumn("next", F.lead("hour").over(in_order))
    before = F.col("after") - F.col("change")
    # Until the first edge of an hour the runs from before are active.
    at_start = (F.col("first") > 0) & (F.col("top.active") <= 0)
    busy = hours.select(
        *hour, F.when(at_start, before).otherwise(before + F.col("top.active")).alias("peak_runs"),
        F.when(at_start, F.col("hour")).otherwise(F.col("top.at")).alias("peak_at"), (before * HOUR + F.col("time")).alias("time"))
    # Hours without an edge, in which the same runs go on.
    between = F.expr("slice(sequence(hour, next - INTERVAL '1' HOUR, INTERVAL '1' HOUR), 2, 2147483647)")
    quiet = hours.where("after > 0 and next is not null").select(*CATALOG_KEY, F.explode(between).alias("hour"), "after")
    quiet = quiet.select(*hour, F.col("after").alias("peak_runs"), F.col("hour").alias("peak_at"), (F.col("after") * HOUR).alias("time"))
    return busy.where("peak_runs > 0").union(quiet).select(*hour, "peak_runs", "peak_at", (F.col("time") / 1e6).alias("run_seconds"))
