"""Rollups merge, reloads replace what they hold, snapshots stay, and status streams resume."""

from __future__ import annotations

import dataclasses
import datetime as dt

from pyspark.sql import functions as F

from tests.conftest import normalized_rows, tables
from vaultwatch import schema as S
from vaultwatch.operators import rollup as R
from vaultwatch.plans import landing
from vaultwatch.plans.settings import DEFAULT
from vaultwatch.sources.tables import read_history

NOON = dt.datetime(2026, 3, 30, 12, tzinfo=dt.timezone.utc)


def test_hours_merge_to_days(spark):
    history = read_history(spark, tables("odd"))
    nan = history.limit(5).withColumn("value", F.lit(float("nan"))).withColumn("ts", F.expr("ts + INTERVAL '1' DAY"))
    history = history.union(nan)
    hourly = R.hourly_rollup(history)
    # Whole-day hours from the samples themselves.
    number = F.when(~F.isnan("value"), F.col("value"))
    want = history.distinct().groupBy(*S.SERIES_KEY, R.period_start("ts", 24 * R.HOUR).alias("period")).agg(
        F.count(F.lit(1)), F.min(number), F.max(number), F.sum(number), F.max("ts"), F.max_by("value", "ts"))
    assert normalized_rows(R.coarser(hourly).collect()) == normalized_rows(want.collect())


def test_a_reload_replaces_only_its_hours(spark, scratch):
    # Made up for the test: two hours of one series, then a reload of the second one.
    row = lambda hour, value: ("up", "prod", "host:1", None, None, None, value, NOON + dt.timedelta(hours=hour))
    found = []
    for i, rows in enumerate(([row(0, 1.0), row(1, 1.0)], [row(1, 7.0)])):
        spark.createDataFrame(rows, S.HISTORY).write.parquet(f"{scratch}/{i}/scrape_history.parquet")
        landed = landing.history_rollup(spark, f"{scratch}/{i}", out_dir=f"{scratch}/out")
        found.append([r.sum_value for r in landed.orderBy("hour").collect()])
    assert found == [[1.0, 1.0], [1.0, 7.0]]


def test_a_second_collection_keeps_the_first(spark, scratch):
    sizes = []
    for day in (30, 31, 31):
        settings = dataclasses.replace(DEFAULT, snapshot_ts=dt.datetime(2026, 3, day, tzinfo=dt.timezone.utc))
        sizes.append(landing.collect_metric_snapshot(spark, tables("odd"), settings, f"{scratch}/out").count())
    stored = spark.read.parquet(f"{scratch}/out/samples")
    assert [r["count"] for r in stored.groupBy("ts").count().collect()] == sizes[:2] == sizes[1:]
