"""Sources, landing and positions: schema checks, formats, reruns, distributed ranking."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.conftest import normalized_rows, spark_rows, tables
from vaultwatch import schema as S
from vaultwatch.operators.ordering import with_position
from vaultwatch.plans import catalog, landing
from vaultwatch.sources import jdbc
from vaultwatch.sources.landing import write_history
from vaultwatch.sources.tables import SchemaMismatch, read_declared, read_history, read_jobs, scan_jobs


def test_missing_or_mistyped_column_fails(spark, scratch):
    jobs = read_jobs(spark, tables("sf0.001"))
    jobs.drop("job_files").write.parquet(f"{scratch}/missing")
    jobs.withColumn("job_bytes", F.col("job_bytes").cast("string")).write.parquet(f"{scratch}/mistyped")
    with pytest.raises(SchemaMismatch, match="missing column job_files"):
        read_declared(spark, f"{scratch}/missing", S.JOBS)
    with pytest.raises(SchemaMismatch, match="job_bytes is string"):
        read_declared(spark, f"{scratch}/mistyped", S.JOBS)


@pytest.mark.parametrize("fmt", ["orc", "json", "csv"])
def test_other_formats_read_the_same_runs(spark, scratch, fmt):
    jobs = read_jobs(spark, tables("sf0.001"))
    # Text formats keep microseconds only with an explicit timestamp pattern.
    writer = jobs.write.format(fmt).option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
    if fmt == "csv":
        # Keep the one-space level: CSV writing trims values unless told not to.
        writer = (writer.option("header", "true").option("ignoreLeadingWhiteSpace", "false")
                  .option("ignoreTrailingWhiteSpace", "false"))
    writer.save(f"{scratch}/{fmt}")
    again = scan_jobs(spark, f"{scratch}/{fmt}", fmt)
    assert normalized_rows(again.collect()) == normalized_rows(jobs.collect())


def test_history_landing_never_doubles(spark, scratch):
    history = read_history(spark, tables("sf0.01"))
    first_half = history.where(F.col("ts") < F.lit(dt.datetime(2026, 3, 30, 9, tzinfo=dt.timezone.utc)))
    write_history(first_half, f"{scratch}/h")
    write_history(history, f"{scratch}/h")
    write_history(history, f"{scratch}/h")
    landed = spark.read.parquet(f"{scratch}/h")
    assert landed.count() == history.distinct().count()


def test_positions_match_a_total_order(spark):
    # Made-up names with ties in value, nulls, upper and lower case, and repeats.
    rng = random.Random(7)
    names = [f"{rng.choice(['a', 'B', 'c', 'D'])}-{i}" for i in range(500)]
    rows = [(n, rng.choice([None, 1.0, 2.0, 3.0, float(rng.randint(0, 50))])) for n in names]
    df = spark.createDataFrame(rows, "name string, value double").repartition(7)
    order = [F.col("value").desc_nulls_last(), F.col("name").asc()]
    got = {r.name: r.position for r in with_position(df, order).collect()}
    want = {r.name: r.p for r in df.select("name", F.row_number().over(Window.orderBy(*order)).alias("p")).collect()}
    assert got == want


def test_positions_restart_per_group(spark):
    rows = [(g, f"v{i:03d}") for g in ("job", "instance", "name") for i in range(40)]
    df = spark.createDataFrame(rows, "variable string, value string").repartition(5)
    got = with_position(df, [F.col("value").asc()], partition_by=["variable"]).collect()
    assert all(r.position == int(r.value[1:]) + 1 for r in got)


def test_results_do_not_depend_on_partitioning(spark):
    d = tables("odd")
    base = normalized_rows(catalog.latest_jobs(spark, d).collect())
    jobs = read_jobs(spark, d)
    from vaultwatch.operators import jobs as J

    shuffled = jobs.repartition(13, F.rand(3))
    assert normalized_rows(J.latest_jobs(shuffled).collect()) == base
    reversed_order = jobs.orderBy(F.col("job_id").desc()).coalesce(1)
    assert normalized_rows(J.latest_jobs(reversed_order).collect()) == base


def test_jdbc_query_joins_names_and_renames_columns():
    q = jdbc.catalog_query()
    assert q.startswith("(SELECT j.JobId AS job_id, j.Job AS job, j.Name AS name")
    assert "LEFT JOIN Client c ON c.ClientId = j.ClientId" in q and q.endswith(") catalog_runs")
    assert set(jdbc.CATALOG_COLUMNS) | {"scrape_job", "instance"} == set(S.RUN_COLUMNS)


def test_validation_and_archive_jobs_land_all_their_outputs(spark, scratch):
    runs = read_jobs(spark, tables("odd")).distinct()
    rejects = catalog.validate_rows(spark, tables("odd"), out_dir=f"{scratch}/checked")
    valid = spark.read.parquet(f"{scratch}/checked/valid")
    assert spark_rows(valid) == spark_rows(runs.join(rejects, "job_id", "left_anti").select(*valid.columns))
    counts = {r.reject_reason: r.runs for r in spark.read.parquet(f"{scratch}/checked/counts").collect()}
    assert counts == {r.reject_reason: r["count"] for r in rejects.groupBy("reject_reason").count().collect()} and counts
    landing.ingest_exposition_archive(spark, tables("odd"), out_dir=f"{scratch}/archive")
    total = spark.read.parquet(f"{scratch}/archive/quarantine_counts").selectExpr("sum(lines)").first()[0]
    assert total == spark.read.parquet(f"{scratch}/archive/quarantine").count() > 0


def test_landing_fails_if_one_file_of_an_export_lacks_a_column(spark, scratch):
    jobs = read_jobs(spark, tables("sf0.001"))
    jobs.coalesce(1).write.parquet(f"{scratch}/jobs.parquet")
    landing.ingest_catalog_export(spark, scratch, out_dir=f"{scratch}/whole")
    jobs.drop("job_files").coalesce(1).write.mode("append").parquet(f"{scratch}/jobs.parquet")
    with pytest.raises(SchemaMismatch, match="missing column job_files"):
        landing.ingest_catalog_export(spark, scratch, out_dir=f"{scratch}/partial")


def test_history_landing_keeps_stored_files(spark, scratch):
    # Made-up samples: two days, null labels, a value that is not a number, and a copy.
    noon = dt.datetime(2026, 3, 30, 12, tzinfo=dt.timezone.utc)
    rows = [("up", "prod", "host:1", None, None, None, value, noon + dt.timedelta(days=day))
            for day in (0, 1) for value in (None, 1.0, float("nan"), 1.0)]
    samples = spark.createDataFrame(rows, S.HISTORY)
    write_history(samples.where("value is null or ts < timestamp'2026-03-31'"), f"{scratch}/h")
    before = set(spark.read.parquet(f"{scratch}/h").inputFiles())
    write_history(samples, f"{scratch}/h")
    landed = spark.read.parquet(f"{scratch}/h")
    assert before < set(landed.inputFiles())
    assert landed.count() == 6
    write_history(samples, f"{scratch}/h")
    assert spark.read.parquet(f"{scratch}/h").count() == 6
