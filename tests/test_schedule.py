"""Planned starts keep to the window and to the promised number of jobs at once."""

from __future__ import annotations

import collections
import datetime as dt
import math

import pytest

from tests.conftest import tables
from vaultwatch.operators import schedule
from vaultwatch.plans.settings import DEFAULT
from vaultwatch.sources.tables import read_jobs


@pytest.mark.parametrize("scale,part", [("sf0.01", 50_000), ("odd", 50_000), ("sf0.01", 40)])
def test_plan_keeps_its_promises(spark, monkeypatch, scale, part):
    monkeypatch.setattr(schedule, "PART", part)
    jobs = read_jobs(spark, tables(scale))
    lengths = collections.defaultdict(list)
    for r in jobs.distinct().where("type = 'B' and status = 'T' and end_time > start_time").collect():
        lengths[r.scrape_job, r.instance, r.name].append((r.end_time - r.start_time).total_seconds())
    plan = schedule.schedule_plan(jobs, DEFAULT.backup_window_start, DEFAULT.backup_window).collect()
    usual = {job: sorted(found)[math.ceil(len(found) * 9 / 10) - 1] for job, found in lengths.items()}
    assert {(r.scrape_job, r.instance, r.name): r.length_s for r in plan} == pytest.approx(usual)
    end = DEFAULT.backup_window_start + DEFAULT.backup_window
    directors = collections.defaultdict(list)
    for r in plan:
        assert (r.planned_start is None) == (r.length_s > 36_000)
        if r.planned_start:
            assert DEFAULT.backup_window_start <= r.planned_start <= end - dt.timedelta(seconds=r.length_s)
            directors[r.scrape_job, r.instance].append(r)
    assert directors
    for planned in directors.values():
        steps = sorted([(r.planned_start, 1) for r in planned] + [(r.planned_start + dt.timedelta(seconds=r.length_s), -1) for r in planned])
        active = most = 0
        for _, step in steps:
            active += step
            most = max(most, active)
        least = max(math.ceil(sum(r.length_s for r in planned) / 36_000), sum(r.length_s > 18_000 for r in planned))
        assert most <= 1.5 * least
