"""Exposition text: expected sample values, label escaping and the parse round trip."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from vaultwatch import schema as S
from vaultwatch.operators import exposition as X
from vaultwatch.plans import landing

DAY = dt.date(2020, 11, 19)


def epoch(s):
    return dt.datetime(1970, 1, 1) + dt.timedelta(seconds=s)


# Runs 2 and 4 are the latest runs behind the expected sample lines; runs 1 and 3
# make the lifetime totals add up to the expected summaries.
GOLDEN_RUNS = [
    (1, "app1-job", "B", "F", "T", 1604797200, 1604797202, 1604797900, 2887682096, 5005),
    (2, "app1-job", "B", "F", "T", 1605790438, 1605402002, 1605402670, 2585135999, 5135),
    (3, "app1-job", "B", "I", "T", 1605574800, 1605574801, 1605574830, 84182552, 314),
    (4, "app1-job", "B", "I", "T", 1605790438, 1605661201, 1605661203, 265559, 34),
]

EXPECTED = {
    ("backup_latest_job_bytes_total", "F"): "2.585135999e+09",
    ("backup_latest_job_bytes_total", "I"): "265559",
    ("backup_latest_job_end_time", "F"): "1.60540267e+09",
    ("backup_latest_job_end_time", "I"): "1.605661203e+09",
    ("backup_latest_job_files_total", "F"): "5135",
    ("backup_latest_job_files_total", "I"): "34",
    ("backup_latest_job_sched_time", "F"): "1.605790438e+09",
    ("backup_latest_job_sched_time", "I"): "1.605790438e+09",
    ("backup_latest_job_start_time", "F"): "1.605402002e+09",
    ("backup_latest_job_start_time", "I"): "1.605661201e+09",
    ("backup_summary_job_bytes_total", "F"): "5.472818095e+09",
    ("backup_summary_job_bytes_total", "I"): "8.4448111e+07",
    ("backup_summary_job_files_total", "F"): "10140",
    ("backup_summary_job_files_total", "I"): "348",
}


@pytest.fixture
def golden(spark):
    rows = [
        Row(job_id=r[0], scrape_job="prod", instance="bdir:9625", name=r[1], job=r[1], type=r[2], level=r[3],
            status=r[4], client=None, pool=None, sched_time=epoch(r[5]), start_time=epoch(r[6]),
            end_time=epoch(r[7]), job_bytes=r[8], job_files=r[9], job_errors=0)
        for r in GOLDEN_RUNS
    ]
    return spark.createDataFrame(rows, S.JOBS)


def test_parse_odd_lines(spark):
    # Made-up archive lines: escapes, CRLF, trailing spaces, label order, bad lines.
    f = "archive/2026-03-30/host-a.example_9625/20260330T060000Z.prom"
    lines = [
        '# HELP x y',
        '',
        'backup_latest_job_bytes_total{status="T",name="a\\"b\\\\n",level="F"} 1e+06\r',
        'backup_latest_job_files_total{level="I",name="räk\\nning"} 34   ',
        'up 1 1774850400000',
        'up{job="x" 1',
        'backup',
        'go_goroutines NaN',
        'x{a="1"} +Inf',
        'y{a="1"} abc',
    ]
    df = spark.createDataFrame([(f, i + 1, t) for i, t in enumerate(lines)], S.EXPOSITION_LINES)
    parsed = X.parse_exposition(df)
    rows = {r.line_no: r for r in parsed.samples.collect()}
    assert sorted(rows) == [3, 4, 5, 8, 9]
    assert rows[3].name == 'a"b\\n' and rows[3].status == "T" and rows[3].value == 1e6
    assert rows[4].name == "räk\nning" and rows[4].status is None
    assert rows[5].ts == dt.datetime(2026, 3, 30, 6, 0) and rows[5].instance == "host-a.example:9625"
    assert rows[3].ts == dt.datetime(2026, 3, 30, 6, 0)
    assert rows[9].value == float("inf")
    quarantined = sorted(r.line_no for r in parsed.quarantine.collect())
    assert quarantined == [6, 7, 10]
    assert parsed.counts.get["lines"] == 3


def test_random_label_values_round_trip(spark):
    # Made-up job names mixing escapes, quotes, newlines, braces, commas and non-ASCII text.
    rng = __import__("random").Random(5)
    alphabet = ['a', 'Z', '\\', '"', '\n', '{', '}', ',', '=', ' ', 'ä', '☃', 'n', '\\n']
    names = sorted({"".join(rng.choice(alphabet) for _ in range(rng.randint(1, 12))) for _ in range(60)})
    rows = [("backup_summary_job_files_total", "prod", "bdir:9625", n, "F", None, float(i)) for i, n in enumerate(names)]
    samples = spark.createDataFrame(rows, S.SAMPLES)
    lines = X.render_exposition(samples).lines.withColumn(
        "file", F.lit("archive/2026-03-30/bdir_9625/20260330T000000Z.prom")
    ).select("file", "line_no", "line")
    parsed = X.parse_exposition(lines)
    assert parsed.quarantine.count() == 0
    got = sorted((r.name, r.value) for r in parsed.samples.collect())
    assert got == sorted((n, float(i)) for i, n in enumerate(names))


def test_round_trip_compares_series_in_all_tasks(spark, scratch):
    # 300 made-up runs of as many jobs; the first has no status.
    start = F.lit(dt.datetime(2026, 3, 30, 1)).cast("timestamp_ntz")
    given = {"job_id": F.col("id"), "name": F.concat(F.lit("job-"), "id"), "status": F.when(F.col("id") > 0, F.lit("T")),
             "job_bytes": F.col("id"), "job_files": F.lit(1), "job_errors": F.lit(0), "type": F.lit("B"), "level": F.lit("F"),
             "sched_time": start, "start_time": start, "end_time": start}
    runs = spark.range(300).select(*(given.get(f.name, F.lit("made-up")).cast(f.dataType).alias(f.name) for f in S.JOBS))
    runs.write.parquet(f"{scratch}/jobs.parquet")
    back = landing.exposition_round_trip(spark, scratch, out_dir=f"{scratch}/out").withColumn("task", F.spark_partition_id()).collect()
    assert len(back) == 7 * 300 and all(r.survived and r.copies == 1 for r in back)
    assert {r.status for r in back if r.name == "job-0"} == {"", None}
    assert sorted(r.value for r in back if r.metric.endswith("summary_job_bytes_total")) == [float(i) for i in range(300)]
    assert len({r.task for r in back}) == int(spark.conf.get("spark.sql.shuffle.partitions"))
