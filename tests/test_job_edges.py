"""Job-level edge cases on a hand-built catalog of ten runs (dates in 2024).

Cases: a group whose newest run is a restore vanishes; tied newest runs both stay;
copies of a run count once; a run that never started is never latest; half seconds
round to even; the day picks jobs, but totals cover all their runs.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from vaultwatch import schema as S
from vaultwatch.operators import jobs as J

DAY = dt.date(2024, 1, 30)


def t(day, hh, mm=0, ss=0, us=0):
    return dt.datetime(2024, 1, day, hh, mm, ss, us)


RUNS = [
    # job_id, name, type, level, status, sched, start, end, bytes, files
    (1, "masked", "B", "F", "T", t(29, 1), t(29, 1), t(29, 2), 100, 10),
    (2, "masked", "R", "F", "T", t(30, 1), t(30, 1), t(30, 2), 7, 1),
    (3, "tie", "B", "I", "T", t(30, 3), t(30, 3), t(30, 3, 10), 20, 2),
    (4, "tie", "B", "I", "f", t(30, 3), t(30, 3), t(30, 3, 5), 30, 3),
    (5, "dup", "B", "I", "T", t(29, 4), t(29, 4), t(29, 4, 10), 1, 1),
    (6, "dup", "B", "I", "T", t(29, 4), t(29, 4), t(29, 4, 20), 2, 2),
    (7, "queued", "B", "F", "E", t(28, 5), t(28, 5), t(28, 5, 10), 50, 5),
    (8, "queued", "B", "I", "C", t(30, 0), None, None, 0, 0),
    (9, "live", "B", "I", "R", t(29, 23, 59, 59), t(30, 0, 0, 1, 500000), None, 9, 1),
    (10, "odd", "B", "D", "Z", t(31, 0), t(30, 6, 0, 0, 500000), t(30, 6, 10), 4, 4),
]


@pytest.fixture
def runs(spark):
    rows = [
        Row(job_id=r[0], scrape_job=None, instance=None, name=r[1], job=f"{r[1]}.{r[0]}", type=r[2], level=r[3],
            status=r[4], client=None, pool=None, sched_time=r[5], start_time=r[6], end_time=r[7],
            job_bytes=r[8], job_files=r[9], job_errors=0)
        for r in RUNS
    ]
    df = spark.createDataFrame(rows, S.JOBS).drop("scrape_job", "instance")
    # Run 3 is exported twice: a copy must not count twice.
    return df.unionByName(df.where("job_id = 3"))


def test_latest_runs_keep_ties_and_drop_masked(runs):
    got = sorted(r.job_id for r in J.latest_runs(runs).collect())
    assert got == [3, 4, 5, 6, 7, 9, 10]


def test_epoch_seconds_round_half_even_and_unknown_is_zero(runs):
    latest = {(r.name, r.level, r.status): r for r in J.latest_jobs(runs).collect()}
    live = latest[("live", "I", "R")]
    assert live.start_time == 1706572802 and live.end_time == 0
    assert latest[("odd", "D", "Z")].start_time == 1706594400


def test_summary_sums_all_runs_of_day_jobs(runs):
    got = sorted(tuple(r) for r in J.jobs_summary(runs, DAY).collect())
    assert got == [("masked", "F", 107, 11), ("queued", "F", 50, 5), ("queued", "I", 0, 0), ("tie", "I", 50, 5)]


def test_validate_rows_marks_each_reason(spark, runs):
    base = runs.where("job_id = 7")
    odd = [
        base.withColumn("job_id", F.lit(101)).withColumn("status", F.lit(None).cast("string")),
        base.withColumn("job_id", F.lit(102)).withColumn("job_bytes", F.lit(None).cast("long")),
        base.withColumn("job_id", F.lit(103)).withColumn("job_files", F.lit(-1).cast("long")),
    ]
    df = runs
    for o in odd:
        df = df.unionByName(o)
    result = J.validate_rows(df)
    got = sorted(tuple(r) for r in result.rejects.collect())
    assert got == [(101, "null_status"), (102, "null_bytes"), (103, "negative_files")]
    counts = result.counts.get
    assert counts["null_status"] == 1 and counts["negative_files"] == 1 and counts["negative_bytes"] == 0
    assert result.valid.count() == 10


def test_filter_order_matters(runs):
    # Filtering backups before the newest start would bring back the masked job.
    wrong = J.latest_runs(J.filter_backups(runs))
    assert {r.name for r in wrong.collect()} >= {"masked"}
    assert "masked" not in {r.name for r in J.latest_runs(runs).collect()}


def test_sum_overflow_fails_even_without_ansi(spark, runs):
    huge = runs.where("job_id = 1").withColumn("job_bytes", F.lit(2**62).cast("long"))
    many = huge.unionByName(huge.withColumn("job_id", F.lit(11).cast("long"))).unionByName(
        huge.withColumn("job_id", F.lit(12).cast("long")))
    previous = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        with pytest.raises(Exception, match="overflows"):
            J.jobs_summary(many.unionByName(runs.where("job_id = 2")), DAY).collect()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", previous)


def test_leading_runs_hold_every_latest_run(runs):
    # A busy job: many made-up runs at one start, older than the two newest ones, which tie.
    old = runs.where("job_id = 1").drop("job_id").crossJoin(runs.sparkSession.range(100, 400).select(F.col("id").alias("job_id")))
    busy = runs.unionByName(old.withColumn("name", F.lit("tie")).withColumn("level", F.lit("I")))
    leading = J.leading_runs(busy)
    assert sorted(r.job_id for r in J.latest_runs(leading).collect()) == [3, 4, 5, 6, 7, 9, 10]
    assert leading.where("name = 'tie'").count() < 302
