"""Series and alert cases on hand-built stored samples.

Times are seconds from T0 (a multiple of 300 s); samples come every 30 s.
"""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from vaultwatch import schema as S
from vaultwatch.operators import alerts as A
from vaultwatch.operators import panels as P
from vaultwatch.operators import series as Q

UTC = dt.timezone.utc
T0 = dt.datetime(2024, 1, 30, tzinfo=UTC)
BYTES = "backup_latest_job_bytes_total"


def at(s):
    return T0 + dt.timedelta(seconds=s)


def secs(ts):
    """Seconds from T0 of a collected timestamp (naive values are UTC)."""
    ts = ts.replace(tzinfo=UTC) if ts.tzinfo is None else ts
    return int((ts - T0).total_seconds())


def sample(s, status, value=100.0, name="job", level="F", metric=BYTES, instance="bdir:9625"):
    return (metric, "prod", instance, name, level, status, float(value), at(s))


def grid(a, b, step=30):
    return Q.Grid(at(a), at(b), dt.timedelta(seconds=step))


def hist(spark, rows):
    return spark.createDataFrame(rows, S.HISTORY)


def test_whole_value_match(spark):
    h = hist(spark, [sample(0, "f"), sample(0, "F", name="b"), sample(0, "xf", name="c"), sample(0, None, name="d")])
    assert [r.status for r in Q.match_label(h, "status", "f").collect()] == ["f"]
    assert sorted(r.status or "" for r in Q.match_label(h, "status", "f|").collect()) == ["", "f"]


def test_status_change_counts(spark):
    rows = [sample(s, "R") for s in (0, 30, 60)] + [sample(s, "T") for s in range(90, 601, 30)]
    counts = Q.status_counts(hist(spark, rows), grid(0, 600))
    by_t = {}
    for r in counts.collect():
        by_t.setdefault(secs(r.eval_ts), {})[r.status_class] = r.series_count
    assert 0 not in by_t
    assert all(by_t[t] == {"running": 1} for t in (30, 60, 90))
    assert all(by_t[t] == {"running": 1, "completed": 1} for t in range(120, 301, 30))
    assert all(by_t[t] == {"completed": 1} for t in range(330, 601, 30))


def test_staleness(spark):
    rows = [sample(0, "f"), sample(30, "f"), sample(60, "T")]
    rows += [("up", "prod", "bdir:9625", None, None, None, 1.0, at(s)) for s in (0, 30, 60)]
    iv = Q.instant_vector(hist(spark, rows), grid(0, 400), metrics=[BYTES]).collect()
    seen = {}
    for r in iv:
        seen.setdefault(secs(r.eval_ts), set()).add(r.status)
    assert seen[30] == {"f"} and seen[0] == {"f"}
    assert all(seen[t] == {"T"} for t in range(60, 331, 30))
    assert 360 not in seen


def test_target_down_hides_series(spark):
    rows = [sample(0, "f"), sample(30, "f")]
    rows += [("up", "prod", "bdir:9625", None, None, None, 0.0, at(60))]
    iv = Q.instant_vector(hist(spark, rows), grid(60, 60), metrics=[BYTES])
    assert iv.count() == 0


def test_steady_rate_and_reset(spark):
    steady = [sample(s, "T", 100 + (s - 30)) for s in range(30, 301, 30)]
    reset = [sample(240, "T", 100, name="r"), sample(270, "T", 10, name="r"), sample(300, "T", 40, name="r")]
    rates = {r.name: r.rate for r in Q.series_rate(hist(spark, steady + reset), grid(300, 300)).collect()}
    assert rates["job"] == pytest.approx(1.0)
    assert rates["r"] == pytest.approx(40 * 75 / 60 / 300)


def test_single_sample_gives_no_rate(spark):
    assert Q.series_rate(hist(spark, [sample(300, "T")]), grid(300, 300)).count() == 0


def test_collision_fails_multiply_but_failed_jobs_picks_target(spark):
    rows = []
    for inst in ("bdir:9625", "other:9625"):
        rows += [sample(300, "f", 5, instance=inst)]
        rows += [sample(300, "f", 1700000000, metric="backup_latest_job_sched_time", instance=inst)]
    h = hist(spark, rows)
    left = P.count_series_by(h, at(300), "prod", "bdir:9625")
    right = P.present_at(h, at(300), metrics=["backup_latest_job_sched_time"])
    with pytest.raises(Exception, match="many-to-many match"):
        P.vector_multiply(left, right, ["name", "status", "level"]).collect()
    one = P.failed_jobs(h, at(300), where=(F.col("instance") == "bdir:9625")).collect()
    assert len(one) == 1 and one[0].sched_time == 1700000000


def test_single_match_multiplies(spark):
    rows = [sample(300, "f", 5), sample(300, "f", 1700000000, metric="backup_latest_job_sched_time")]
    h = hist(spark, rows)
    left = P.count_series_by(h, at(300), "prod", "bdir:9625")
    right = P.present_at(h, at(300), metrics=["backup_latest_job_sched_time"])
    assert [r.value for r in P.vector_multiply(left, right, ["name", "status", "level"]).collect()] == [1.7e9]


def _waiting_history(spark):
    # A waiting series alive (two samples in its window) from 600 to 900 only.
    rows = [sample(s, "F", 100) for s in range(570, 901, 30)]
    return hist(spark, rows)


def test_alert_life(spark):
    counts = spark.createDataFrame([(at(s), 1) for s in range(600, 901, 30)], "eval_ts timestamp, series_count long")
    ev = grid(0, 44400, 300)
    ext = grid(-300, 44400, 300)
    states = A.alert_states(A.alert_conditions(counts, ext), ev)
    got = {secs(r.eval_ts): r.state for r in states.collect()}
    assert got[0] == "no_data" and got[300] == "no_data"
    assert got[600] == "pending"
    assert all(got[e] == "alerting" for e in range(900, 43801, 300))
    assert got[44100] == "no_data"


@pytest.mark.parametrize("by", [[], ["cls"]])
def test_last_values_equal_their_definition(spark, by):
    # Made-up counts with long gaps, over several times the long window.
    rng = random.Random(len(by))
    times = {30 * rng.randrange(-100, 400) for _ in range(60)} | {30 * rng.randrange(1200, 2000) for _ in range(20)}
    counts = [(at(t), cls, rng.randrange(9)) for t in times for cls in (["a", "b"] if by else ["a"]) if rng.random() < 0.7]
    ev, short, long = grid(0, 60000, 300), dt.timedelta(minutes=5), dt.timedelta(minutes=30)
    want = set()
    for e in range(0, 60001, 300):
        for cls in ("a", "b"):
            seen = [(t, v) for t, c, v in counts if c == cls and at(e) - long < t <= at(e)]
            if seen:
                t, v = max(seen)
                want.add((e, *([cls] if by else []), v if t > at(e) - short else None, v))
    df = spark.createDataFrame(counts, "eval_ts timestamp, cls string, series_count long")
    got = [(secs(r.eval_ts), *r[1:]) for r in A.trailing_last(df, ev, short, long, by=by).collect()]
    assert len(got) == len(want) and set(got) == want


def test_alert_watches_the_named_class(spark):
    h = _waiting_history(spark)
    ev = grid(0, 1800, 300)
    waiting = {secs(r.eval_ts): r.state
               for r in A.alert_state_report(h, "waiting", ev).collect()}
    failed = {r.state for r in A.alert_state_report(h, "failed", ev).collect()}
    assert failed == {"no_data"}
    assert waiting[600] == "pending" and waiting[900] == "alerting" and waiting[300] == "no_data"
    with pytest.raises(ValueError):
        A.alert_state_report(h, "errors", ev)


def test_multiply_fails_on_a_collision_whatever_is_read(spark):
    left = spark.createDataFrame([("a", 2)], "name string, series_count bigint")
    right = spark.createDataFrame([("a", 1.0), ("a", 2.0)], "name string, value double")
    with pytest.raises(Exception, match="many-to-many match"):
        P.vector_multiply(left, right, ["name"]).count()


def test_multiply_ignores_collisions_that_no_left_series_meets(spark):
    left = spark.createDataFrame([("a", 2)], "name string, series_count bigint")
    right = spark.createDataFrame([("a", 3.0), ("b", 1.0), ("b", 2.0)], "name string, value double")
    assert [tuple(r) for r in P.vector_multiply(left, right, ["name"]).collect()] == [("a", 6.0)]
