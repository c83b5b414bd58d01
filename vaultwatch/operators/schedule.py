"""Start times that spread the backup jobs of a director over its nightly window."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vaultwatch.functions.time import ntz_literal, ntz_micros
from vaultwatch.operators.jobs import CATALOG_KEY, distinct_runs, filter_backups
from vaultwatch.operators.series import span_micros

#: Jobs that one task plans at once; a director with more has several parts, planned side by side.
PART = 50_000


def usual_lengths(jobs: DataFrame) -> DataFrame:
    """``length`` of every backup job in microseconds: the shortest that nine tenths of its successful runs don't exceed."""
    job = [*CATALOG_KEY, "name"]
    runs = filter_backups(distinct_runs(jobs, [*job, "type", "status", "start_time", "end_time"])).where("status = 'T' and end_time > start_time")
    counts = runs.groupBy(*job, (ntz_micros("end_time") - ntz_micros("start_time")).alias("length")).agg(F.count(F.lit(1)).alias("runs"))
    of_job = Window.partitionBy(*job)
    counts = counts.withColumn("up_to", F.sum("runs").over(of_job.orderBy("length"))).withColumn("all", F.sum("runs").over(of_job))
    return counts.where("10 * up_to >= 9 * all").groupBy(*job).agg(F.min("length").alias("length"))


def schedule_plan(jobs: DataFrame, start: dt.datetime, window: dt.timedelta) -> DataFrame:
    """A start for every backup job within the window, so that each director works on few jobs at once.

    The jobs of a director fill lanes as long as the window, the longest jobs first, each in the first
    lane with room.  That takes at most one and a half times as many lanes as any plan needs.  A job
    that is longer than the window has no start.
    """
    room = span_micros(window)
    lengths = usual_lengths(jobs)
    parts = lengths.groupBy(*CATALOG_KEY).agg(F.ceil(F.count(F.lit(1)) / PART).alias("parts"))
    dealt = lengths.join(parts, CATALOG_KEY).withColumn("part", F.pmod(F.xxhash64("name"), F.col("parts"))).drop("parts")

    def fill(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["length", "name"], ascending=[False, True])
        free, lanes, begins = np.full(len(rows), room), 0, []
        for length in rows["length"]:
            if length > room:
                begins.append(None)
                continue
            lane = int((free[:lanes + 1] >= length).argmax())
            lanes = max(lanes, lane + 1)
            begins.append(room - int(free[lane]))
            free[lane] -= length
        return rows.assign(begin=pd.array(begins, "Int64"))[[*CATALOG_KEY, "name", "length", "begin"]]

    planned = dealt.groupBy(*CATALOG_KEY, "part").applyInPandas(fill, "scrape_job string, instance string, name string, length long, begin long")
    begin = ntz_literal(start) + F.make_dt_interval(secs=(F.col("begin") / F.lit(1_000_000).cast("decimal(10,0)")).cast("decimal(18,6)"))
    return planned.select(*CATALOG_KEY, "name", (F.col("length") / 1e6).alias("length_s"), begin.alias("planned_start"))
