"""Jobs that land tables: catalog export, stored samples, metric snapshots, collector text.

Each job writes below ``out_dir`` (by default a folder per job under the session's
shared checkpoint folder) and returns the landed table as read back.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultwatch import schema as S
from vaultwatch.functions.time import calendar_day
from vaultwatch.operators import changes as C
from vaultwatch.operators import exposition as X
from vaultwatch.operators import jobs as J
from vaultwatch.operators import metrics as M
from vaultwatch.operators import rollup as R
from vaultwatch.plans.settings import DEFAULT, Settings
from vaultwatch.session import scratch_path, shuffle_tasks
from vaultwatch.sources import exposition as XS
from vaultwatch.sources.landing import replace_partitions, replace_table, write_history
from vaultwatch.sources.tables import check_files, read_exposition_lines, read_history, read_job_changes, read_jobs


def default_out(spark: SparkSession, job: str, tables_dir: str) -> str:
    """A stable folder per job and input, so reruns land in the same place."""
    tag = hashlib.sha1(tables_dir.encode("utf-8")).hexdigest()[:12]
    return scratch_path(spark, "landed", job, tag)


def ingest_catalog_export(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT,
                          out_dir: str | None = None) -> DataFrame:
    """Land the catalog export: one row per run, partitioned by schedule day.

    A file that lacks a column, or stores it with another type, fails the job.
    """
    out = out_dir or default_out(spark, "catalog", tables_dir)
    export = read_jobs(spark, tables_dir)
    check_files(export, S.JOBS)
    runs = export.withColumn("sched_day", calendar_day("sched_time"))
    # Range partitions on (day, run) give each task a contiguous slice of days, so the
    # write makes about one file per task and day slice, and a day holding a third of
    # all runs is split over many tasks.  Copies meet in one partition, so the
    # removal of copies needs no further shuffle.
    runs = J.distinct_runs(runs.repartitionByRange("sched_day", "job_id"))
    replace_table(runs, out, ["sched_day"])
    landed = spark.read.parquet(out)
    return landed.select(*runs.columns)


def ingest_scrape_history(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT,
                          out_dir: str | None = None) -> DataFrame:
    """Land stored samples by UTC day; repeated rows, reruns and overlapping loads add nothing."""
    out = out_dir or default_out(spark, "history", tables_dir)
    history = read_history(spark, tables_dir)
    write_history(history, out)
    return spark.read.parquet(out).select(*history.columns, "day")


def collect_metric_snapshot(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT,
                            out_dir: str | None = None) -> DataFrame:
    """Collect the report day's snapshot once and land it, one partition per ``ts``.

    Both parts of the snapshot read one landed copy of the runs, so a catalog that changes
    meanwhile cannot make them disagree.  Samples with
    a null status (latest metrics) or a null or negative value are listed in a
    ``rejected`` table next to the snapshot.
    """
    out = out_dir or default_out(spark, "snapshot", tables_dir)
    runs = J.distinct_runs(read_jobs(spark, tables_dir), J.SNAPSHOT_COLUMNS)
    runs.write.mode("overwrite").parquet(f"{out}/runs")
    snap = M.metric_snapshot(spark.read.parquet(f"{out}/runs"), settings.report_day, settings.metric_prefix)
    snap = M.attach_target(snap, ts=settings.snapshot_ts)
    # Earlier collections stay; one that is repeated replaces itself.
    replace_partitions(snap, f"{out}/samples", ["ts"])
    landed = spark.read.schema(snap.schema).parquet(f"{out}/samples").where(F.col("ts") == F.lit(settings.snapshot_ts))
    bad = landed.where(
        (F.col("metric").contains("_latest_") & F.col("status").isNull())
        | F.col("value").isNull() | (F.col("value") < 0)
    )
    bad.write.mode("overwrite").parquet(f"{out}/rejected")
    return landed.select("metric", "scrape_job", "instance", "name", "level", "status", "value", "ts")


def publish_exposition_files(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT,
                             out_dir: str | None = None) -> DataFrame:
    """Write each target's report-day snapshot as exposition text, one file per target."""
    out = out_dir or default_out(spark, "exposition", tables_dir)
    snap = M.metric_snapshot(read_jobs(spark, tables_dir), settings.report_day, settings.metric_prefix)
    # Lines and the repeated-series report both read the snapshot: collect it once.
    snap = snap.checkpoint(eager=True)
    rendered = X.render_exposition(snap, settings.metric_prefix)
    lines = rendered.lines.checkpoint(eager=True)
    XS.write_exposition(lines, f"{out}/files")
    rendered.repeated.write.mode("overwrite").parquet(f"{out}/repeated")
    return lines


def ingest_exposition_archive(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT,
                              out_dir: str | None = None) -> DataFrame:
    """Parse archived collector lines into samples; quarantine the lines that are not samples.

    Lines are parsed once and landed below ``out_dir`` as ``lines``, partitioned by whether
    they are valid.  The quarantined ones, few as a rule, are also listed on their own, with
    their number per file; the samples are returned as read back.
    """
    out = out_dir or default_out(spark, "archive", tables_dir)
    parsed = X.parse_lines(read_exposition_lines(spark, tables_dir))
    replace_table(parsed, f"{out}/lines", ["valid"])
    landed = spark.read.schema(parsed.schema).parquet(f"{out}/lines")
    landed.where(~F.col("valid")).select(*X.QUARANTINE_COLUMNS).write.mode("overwrite").parquet(f"{out}/quarantine")
    counts = spark.read.parquet(f"{out}/quarantine").groupBy("file").agg(F.count(F.lit(1)).alias("lines"))
    counts.write.mode("overwrite").parquet(f"{out}/quarantine_counts")
    return landed.where("valid").select(*X.SAMPLE_COLUMNS)


def catalog_history(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT, out_dir: str | None = None) -> DataFrame:
    """Land every version of every run with its period of validity; current versions are a partition of their own."""
    out = out_dir or default_out(spark, "versions", tables_dir)
    history = C.catalog_history(read_jobs(spark, tables_dir), read_job_changes(spark, tables_dir))
    replace_table(history.withColumn("current", F.col("valid_to").isNull()), out, ["current"])
    return spark.read.schema(history.schema).parquet(out).select(*history.columns)


def history_rollup(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT, out_dir: str | None = None) -> DataFrame:
    """Land stored samples as one row per series and hour; a reload replaces the hours that it holds."""
    out = out_dir or default_out(spark, "rollup", tables_dir)
    rollup = R.hourly_rollup(read_history(spark, tables_dir))
    number = F.floor(F.unix_seconds("hour") / 3600).cast("long")
    replace_partitions(rollup.withColumn("hour_no", number).hint("rebalance", "hour_no"), out, ["hour_no"])
    return spark.read.schema(rollup.schema).parquet(out).select(*rollup.columns)


def exposition_round_trip(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT, out_dir: str | None = None) -> DataFrame:
    """Which series of the report day's snapshot survive being written as text and parsed back, and with which value."""
    out = out_dir or default_out(spark, "round_trip", tables_dir)
    publish_exposition_files(spark, tables_dir, settings, out)
    stamp = settings.snapshot_ts.strftime("%Y%m%dT%H%M%SZ")
    lines = XS.read_target_files(spark, f"{out}/files").select(
        *(F.col(c).alias(f"from_{c}") for c in X.TARGET), F.lit(f"archive/day/target/{stamp}.prom").alias("file"), F.lit(0).alias("line_no"), "line")
    came = X.parse_lines(lines, keep=[f"from_{c}" for c in X.TARGET]).where("valid")
    came = came.withColumns({c: F.col(f"from_{c}") for c in X.TARGET})
    snap = M.metric_snapshot(read_jobs(spark, tables_dir), settings.report_day, settings.metric_prefix)
    status = F.when(F.col("metric").contains("_latest_"), F.coalesce("status", F.lit(""))).otherwise(F.col("status"))
    # As one value, the labels of a series also compare equal where both are null.
    series, tasks = F.struct(*S.SERIES_KEY).alias("series"), shuffle_tasks(spark)
    sent = snap.withColumn("status", status).select(series).repartition(tasks, "series")
    sent = sent.groupBy("series").agg(F.count(F.lit(1)).alias("copies"))
    came = came.select(series, "value", F.lit(True).alias("came")).repartition(tasks, "series")
    return sent.join(came, "series", "left").select(
        *(F.col(f"series.{c}") for c in S.SERIES_KEY), "copies", F.coalesce("came", F.lit(False)).alias("survived"), "value")
