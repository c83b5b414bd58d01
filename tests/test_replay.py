"""Replayed history: stretches of ticks stand for the same samples as single ticks, and are what shuffles carry."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.conftest import spark_rows
from tests.test_plan_shapes import plan_text
from vaultwatch import schema as S
from vaultwatch.operators import replay as R
from vaultwatch.operators import series as Q
from vaultwatch.sources.landing import replace_days

NIGHT = dt.datetime(2026, 3, 30, 23, 50)
GRID = R.wall_clock_grid(NIGHT, NIGHT + dt.timedelta(minutes=20))


@pytest.fixture
def jobs(spark):
    # Made-up runs around midnight: two jobs whose status and type change, some with tied starts, one copy.
    rows = []
    for i in range(60):
        start = NIGHT + dt.timedelta(seconds=(i * 47) % 1500 - 300 - i % 2)
        rows.append((i, "prod", "a:1", f"job{i % 2}", "text", "BBBC"[i % 4], "FI"[i % 3 == 0], "TfR"[i % 3], None, None,
                     start, start, None, i, None if i % 5 == 0 else i, 0))
    rows += [(*rows[7][:1], *rows[7][1:]), (60, *rows[8][1:])]
    return spark.createDataFrame(rows, S.JOBS)


def test_stretches_count_like_single_ticks(spark, jobs):
    name = "backup_latest_job_bytes_total"
    for width in (dt.timedelta(minutes=1), dt.timedelta(minutes=5)):
        single, held = (Q.status_counts(R.replay_latest_samples(jobs, GRID, stretches=s), GRID, width, name) for s in (False, True))
        assert spark_rows(held) == spark_rows(single) != []


def test_ticks_are_made_after_the_last_shuffle(jobs):
    for samples in (R.replay_latest_samples(jobs, GRID), R.replay_summary_samples(jobs, GRID)):
        plan = plan_text(samples)
        assert plan.count("Generate explode") == 1
        assert plan.index("Generate explode") < plan.index("Exchange")


def test_days_are_landed_apart_and_replaced(spark, jobs, scratch):
    whole = R.replay_snapshots(jobs, GRID)
    for _ in range(2):
        replace_days({day: R.replay_snapshots(jobs, part) for day, part in GRID.by_day().items()}, f"{scratch}/t")
    landed = spark.read.parquet(f"{scratch}/t")
    assert spark_rows(landed.select(*whole.columns)) == spark_rows(whole)
    assert landed.where("day <> to_date(ts)").count() == 0 and landed.select("day").distinct().count() == 2
