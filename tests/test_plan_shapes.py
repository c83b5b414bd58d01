"""Physical plans: pushed filters, pruned columns, no single-partition window or cartesian product."""

from __future__ import annotations

import datetime as dt

from tests.conftest import tables
from vaultwatch.operators import jobs as J
from vaultwatch.plans import catalog, dashboards, metrics
from vaultwatch.sources.tables import read_jobs


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_latest_jobs_has_one_scan_and_one_exchange(spark):
    plan = plan_text(catalog.latest_jobs(spark, tables("sf0.01")))
    assert plan.count("FileScan parquet") == 1
    assert plan.count("Exchange hashpartitioning") == 1
    assert "WindowGroupLimit" in plan


def test_summary_reads_the_runs_once(spark):
    d = tables("sf0.01")
    assert plan_text(catalog.jobs_summary(spark, d)).count("FileScan parquet") == 1
    # The newest runs need other columns than the totals, so they have a scan of their own.
    assert plan_text(metrics.metric_snapshot(spark, d)).count("FileScan parquet") == 2


def test_day_filter_reaches_the_scan(spark):
    df = J.scheduled_on(read_jobs(spark, tables("sf0.01")), dt.date(2026, 3, 30))
    plan = plan_text(df)
    assert "PushedFilters: [IsNotNull(sched_time), GreaterThanOrEqual(sched_time" in plan


def test_projection_prunes_columns(spark):
    plan = plan_text(catalog.job_epoch_times(spark, tables("sf0.01")))
    assert "ReadSchema: struct<job_id:bigint,sched_time:timestamp_ntz,start_time:timestamp_ntz,end_time:timestamp_ntz>" in plan


def test_no_python_or_cartesian_in_batch_plans(spark):
    d = tables("sf0.01")
    for df in (metrics.metric_snapshot(spark, d), dashboards.status_counts(spark, d),
               dashboards.waiting_jobs_alert(spark, d), dashboards.failed_jobs(spark, d)):
        plan = plan_text(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
        assert "SinglePartition" not in plan


def test_period_filter_reaches_the_history_scan(spark):
    plan = plan_text(dashboards.instant_vector(spark, tables("sf0.01")))
    scans = [line for line in plan.split("\n") if "FileScan parquet" in line]
    assert scans and all("PushedFilters: [IsNotNull(ts), GreaterThan(ts," in line for line in scans)
