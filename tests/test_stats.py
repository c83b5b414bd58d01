"""Statistics against brute-force answers computed on the collected rows."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd
import pytest

from tests.conftest import tables
from vaultwatch.operators.stats import backup_size_anomalies
from vaultwatch.plans import stats
from vaultwatch.sources.tables import read_history, read_jobs


def _runs(spark, scale):
    return read_jobs(spark, tables(scale)).toPandas().drop_duplicates("job_id")


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_quantiles_meet_rank_bound(spark, scale):
    runs = _runs(spark, scale)
    pop = runs[(runs["type"] == "B") & (runs["status"] == "T") & runs["job_bytes"].notna()]
    got = stats.approx_job_bytes_quantiles(spark, tables(scale)).toPandas()
    assert set(got["level"]) == set(pop["level"])
    assert sorted(got["q"].unique()) == [0.5, 0.9, 0.99]
    for row in got.itertuples():
        values = np.sort(pop.loc[pop["level"] == row.level, "job_bytes"].to_numpy())
        n = len(values)
        target, slack = math.ceil(row.q * n), math.ceil(0.01 * n)
        ranks = np.nonzero(values == row.job_bytes_q)[0] + 1
        assert any(target - slack <= r <= target + slack for r in ranks)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_cardinality_within_two_percent(spark, scale):
    h = read_history(spark, tables(scale)).toPandas()
    h["hour"] = h["ts"].dt.floor("h")
    key = h[["metric", "name", "level", "status"]].astype(str).agg("\x1f".join, axis=1)
    exact = h.assign(_k=key).groupby(["scrape_job", "instance", "hour"])["_k"].nunique()
    got = stats.approx_series_cardinality(spark, tables(scale)).toPandas()
    assert len(got) == len(exact)
    for row in got.itertuples():
        want = exact[(row.scrape_job, row.instance, pd.Timestamp(row.hour))]
        assert abs(row.series_estimate - want) <= 0.02 * want


def test_forecast_matches_least_squares(spark):
    runs = _runs(spark, "odd")
    t = runs[(runs["type"] == "B") & (runs["status"] == "T") & runs["start_time"].notna() & runs["job_bytes"].notna()]
    t = t.assign(x=(t["start_time"] - pd.Timestamp("2026-03-01")) / pd.Timedelta(days=1))
    got = stats.job_bytes_forecast(spark, tables("odd")).toPandas().set_index(["scrape_job", "instance", "name", "level"])
    expected = 0
    for key, g in t.groupby(["scrape_job", "instance", "name", "level"]):
        if len(g) < 3 or g["x"].nunique() < 2:
            assert key not in got.index
            continue
        expected += 1
        b, a = np.polyfit(g["x"].to_numpy(), g["job_bytes"].to_numpy(dtype=float), 1)
        row = got.loc[key]
        assert row["n_runs"] == len(g)
        assert row["slope_per_day"] == pytest.approx(b, rel=1e-6, abs=1e-3)
        assert row["forecast_bytes"] == pytest.approx(a + 30 * b, rel=1e-6, abs=1e-3)
    assert expected == len(got)


def test_anomalies_flag_far_runs(spark):
    runs = _runs(spark, "sf0.01")
    got = stats.backup_size_anomalies(spark, tables("sf0.01")).toPandas()
    assert len(got) > 0
    done = runs[(runs["type"] == "B") & (runs["status"] == "T") & runs["job_bytes"].notna()]
    for row in got.head(50).itertuples():
        peers = done[(done["scrape_job"] == row.scrape_job) & (done["instance"] == row.instance)
                     & (done["name"] == row.name) & (done["level"] == row.level)]["job_bytes"]
        assert len(peers) >= 5
        med = peers.median()
        mad = (peers - med).abs().median()
        if "size" in row.reasons:
            # The sketch's median is within one rank of the exact one.
            score = 0.6745 * abs(row.job_bytes - med) / mad if mad > 0 else abs(row.job_bytes - med) / 1.2533 / (peers - med).abs().mean()
            assert score > 3.0


def test_anomalies_need_neither_varying_sizes_nor_known_bytes(spark):
    start = dt.datetime(2026, 3, 1)
    rows = [(i, "a", "F", "B", "T", start, start + dt.timedelta(minutes=10), 100_000 if i == 7 else 100) for i in range(12)]
    rows += [(20 + i, "b", "F", "B", "T", start, start + dt.timedelta(minutes=600 if i == 3 else 10 + i % 2), None) for i in range(12)]
    runs = spark.createDataFrame(rows, "job_id bigint, name string, level string, type string, status string, "
                                 "start_time timestamp_ntz, end_time timestamp_ntz, job_bytes bigint")
    assert {r.job_id: r.reasons for r in backup_size_anomalies(runs).collect()} == {7: ["size"], 23: ["duration"]}


def test_duration_quantiles_meet_rank_bound(spark):
    runs = _runs(spark, "odd")
    done = runs[(runs["type"] == "B") & (runs["status"] == "T") & runs["start_time"].notna() & runs["end_time"].notna()]
    done = done.assign(d=(done["end_time"] - done["start_time"]).dt.total_seconds())
    got = stats.job_duration_quantiles(spark, tables("odd")).toPandas()
    keys = ["scrape_job", "instance", "name", "level"]
    groups = dict(list(done.groupby(keys)))
    assert len(got) == 2 * len(groups)
    for row in got.itertuples():
        values = np.sort(groups[(row.scrape_job, row.instance, row.name, row.level)]["d"].to_numpy())
        n = len(values)
        assert row.n_runs == n
        target, slack = math.ceil(row.q * n), math.ceil(0.01 * n)
        ranks = np.nonzero(np.isclose(values, row.duration_s, rtol=0, atol=1e-6))[0] + 1
        assert any(target - slack <= r <= target + slack for r in ranks)
