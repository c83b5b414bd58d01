"""Outages of made-up targets, and an alert stream that forgets what it no longer needs."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from vaultwatch import schema as S
from vaultwatch.operators.collection import collection_outages

NOON = dt.datetime(2026, 3, 30, 12, tzinfo=dt.timezone.utc)
DRAIN = {"availableNow": True}


def test_outages_of_each_kind(spark):
    up = lambda target, second, value: ("up", "prod", target, None, None, None, value, NOON + dt.timedelta(seconds=second))
    # Made up for the test: one target fails and goes unasked, one starts late, one is never read.
    rows = [up("a", s, 1.0) for s in (0, 30, 75, 200, 230, 400)] + [up("a", 90, 0.0), up("a", 120, float("nan")), up("a", 120, 0.0)]
    rows += [up("b", s, 1.0) for s in range(60, 390, 30)] + [up("c", 10, 0.0), up("c", 400, 0.0)]
    rows += [("scrape_duration_seconds", "prod", "d", None, None, None, 1.0, NOON)]
    found = collection_outages(spark.createDataFrame(rows + rows[:5], S.HISTORY)).select(
        "instance", *(F.unix_seconds(c) - int(NOON.timestamp()) for c in ("last_read", "next_read")), "gap_s", "failed_tries")
    assert sorted(map(tuple, found.collect()), key=str) == [
        ("a", 230, 400, 170.0, 0), ("a", 75, 200, 125.0, 2), ("b", None, 60, 60.0, 0), ("c", None, None, 400.0, 2), ("d", None, None, 400.0, 0)]
