"""Operators against direct Python computations of their definitions on random data.

The catalogs and histories are made up for the test: few names and levels so that
ties, copies, null starts and non-backup newest runs all occur.
"""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest

from vaultwatch import schema as S
from vaultwatch.operators import jobs as J
from vaultwatch.operators import series as Q

UTC = dt.timezone.utc
DAY = dt.date(2024, 1, 30)


def random_catalog(seed: int, n: int = 300):
    rng = random.Random(seed)
    rows = []
    for job_id in range(1, n + 1):
        sched = dt.datetime(2024, 1, 28) + dt.timedelta(minutes=rng.randrange(0, 4 * 24 * 60, 30))
        start = None if rng.random() < 0.1 else sched + dt.timedelta(seconds=rng.choice([0, 0, 1, 2]))
        row = (job_id, rng.choice(["prod", "dr"]), "bdir:9625", rng.choice(["a", "A", "b"]), f"j{job_id}",
               rng.choice("BBBBBRC"), rng.choice(["F", "I", " "]), rng.choice(["T", "f", "R", None]), None, None,
               sched, start, None if start is None else start + dt.timedelta(minutes=5),
               rng.choice([None, rng.randint(0, 10**12)]), rng.choice([None, -1, rng.randint(0, 1000)]), 0)
        rows.append(row)
        if rng.random() < 0.05:
            rows.append(row)  # an exported copy of the same run
    rng.shuffle(rows)
    return rows


def brute_latest(rows):
    runs = {r[0]: r for r in rows}.values()
    newest = {}
    for r in runs:
        if r[11] is not None:
            key = (r[1], r[2], r[3], r[6])
            newest[key] = max(newest.get(key, r[11]), r[11])
    return sorted(r[0] for r in runs if r[11] is not None and r[11] == newest[(r[1], r[2], r[3], r[6])] and r[5] == "B")


def brute_summary(rows, day):
    runs = {r[0]: r for r in rows}.values()
    active = {(r[1], r[2], r[3]) for r in runs if r[10] is not None and r[10].date() == day}
    sums = defaultdict(lambda: [None, None])
    for r in runs:
        if (r[1], r[2], r[3]) in active:
            acc = sums[(r[1], r[2], r[3], r[6])]
            for i, v in ((0, r[13]), (1, r[14])):
                if v is not None:
                    acc[i] = v if acc[i] is None else acc[i] + v
    return sorted((k + tuple(v)) for k, v in sums.items())


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_latest_and_summary_match_definitions(spark, seed):
    rows = random_catalog(seed)
    df = spark.createDataFrame(rows, S.JOBS).repartition(5)
    assert sorted(r.job_id for r in J.latest_runs(df).collect()) == brute_latest(rows)
    got = sorted(tuple(r) for r in J.jobs_summary(df, DAY).collect())
    assert got == brute_summary(rows, DAY)


def random_history(seed: int):
    rng = random.Random(seed)
    t0 = dt.datetime(2024, 1, 30, tzinfo=UTC)
    rows = []
    for series in range(6):
        status = rng.choice(["T", "f", "F", "R", "Z", None])
        t = rng.randrange(0, 600)
        while t < 1800:
            rows.append(("backup_latest_job_bytes_total", "prod", "bdir:9625", f"s{series}", "F", status,
                         float(rng.randint(0, 100)), t0 + dt.timedelta(seconds=t, milliseconds=rng.randint(0, 40))))
            if rng.random() < 0.05:
                rows.append(rows[-1])  # a repeated sample
            t += rng.choice([30, 30, 30, 60, 400])
    rng.shuffle(rows)
    return t0, rows


def brute_counts(t0, rows, grid_end):
    classes = {"T": "completed", "f": "failed", "F": "waiting", "R": "running"}
    out = defaultdict(int)
    for t in range(0, grid_end + 1, 30):
        at = t0 + dt.timedelta(seconds=t)
        by_series = defaultdict(set)
        for r in rows:
            if at - dt.timedelta(seconds=300) < r[7] <= at:
                by_series[(r[3], r[5])].add(r[7])
        for (name, status), times in by_series.items():
            if len(times) >= 2 and status in classes:
                out[(t, classes[status])] += 1
    return dict(out)


@pytest.mark.parametrize("seed", [4, 5])
def test_status_counts_match_definition(spark, seed):
    t0, rows = random_history(seed)
    df = spark.createDataFrame(rows, S.HISTORY).repartition(3)
    got = Q.status_counts(df, Q.Grid(t0, t0 + dt.timedelta(seconds=2100)))
    got = {(int((r.eval_ts.replace(tzinfo=UTC) - t0).total_seconds()), r.status_class): r.series_count
           for r in got.collect()}
    assert got == brute_counts(t0, rows, 2100)
