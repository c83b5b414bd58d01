"""Which runs a restore of a backup job needs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vaultwatch.functions.status import class_letters
from vaultwatch.functions.time import ntz_literal
from vaultwatch.operators.jobs import SUCCESS_STATUSES, filter_backups, job_key

CHAIN_COLUMNS = ["job_id", "level", "pool", "start_time", "job_bytes", "job_files"]


def usable() -> Column:
    """Whether a run can be restored from."""
    return F.col("status").isin(*SUCCESS_STATUSES) & F.col("start_time").isNotNull()


def place() -> Column:
    """A run's place in the order of its job's runs."""
    return F.struct("start_time", "job_id")


def chain_marks(backups: DataFrame) -> DataFrame:
    """The newest usable full run of every job, and the newest differential run after it: ``full, diff``."""
    newest = lambda level: F.max(F.when(usable() & (F.col("level") == level), place()))
    marks = backups.groupBy(*job_key(backups)).agg(newest("F").alias("full"), newest("D").alias("diff"))
    return marks.withColumn("diff", F.when(F.col("diff") > F.col("full"), F.col("diff")))


def in_chain() -> Column:
    """Whether a run is needed to restore its job, given the marks of its job."""
    level = F.col("level")
    return usable() & (
        ((level == "F") & (place() == F.col("full"))) | ((level == "D") & (place() == F.col("diff")))
        | ((level == "I") & (place() > F.coalesce("diff", "full"))))


def restore_chains(runs: DataFrame) -> DataFrame:
    """The runs that restore every backup job's newest state, oldest first.

    A chain is the newest usable full run, the newest differential run after it, if any, and all
    incremental runs after those.  A job whose chain has no full run gives one row with position 0.
    The newest run per level is one aggregation per job, so a job with very many runs sends few
    rows; only the runs of a chain are sorted.
    """
    key = job_key(runs)
    backups = filter_backups(runs).where("name is not null")
    marks = chain_marks(backups)
    chained = backups.where(usable()).join(marks.where("full is not null"), key).where(in_chain())
    position = F.row_number().over(Window.partitionBy(*key).orderBy("start_time", "job_id"))
    broken = marks.where("full is null").select(*key, F.lit(0).alias("position"), *(F.lit(None).cast(runs.schema[c].dataType).alias(c) for c in CHAIN_COLUMNS))
    return chained.select(*key, position.alias("position"), *CHAIN_COLUMNS).union(broken)


def purge_plan(runs: DataFrame, since: dt.datetime) -> DataFrame:
    """Finished backup runs that no restore to ``since`` or any later moment needs.

    Those are the runs started before that moment, except for the chain that restores their job to it.
    """
    key = job_key(runs)
    finished = F.col("status").isin(*class_letters("completed"), *class_letters("failed"))
    backups = filter_backups(runs).where(F.col("name").isNotNull() & (F.col("start_time") < ntz_literal(since)))
    kept = F.coalesce(F.col("full").isNotNull() & in_chain(), F.lit(False))
    return backups.where(finished).join(chain_marks(backups), key).where(~kept).select("job_id", *key, "level", "pool", "start_time", "job_bytes")
