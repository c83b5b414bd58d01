"""Jobs over the catalog change feed (``job_changes``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vaultwatch.operators import changes as C
from vaultwatch.plans.settings import DEFAULT, Settings
from vaultwatch.sources.tables import read_job_changes, read_jobs


def latest_job_versions(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """The newest change of every run, deletes included."""
    return C.latest_job_versions(read_job_changes(spark, tables_dir))


def merged_catalog(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """The export with the whole change feed applied, computed in one batch."""
    return C.merge_job_changes(read_jobs(spark, tables_dir), read_job_changes(spark, tables_dir))
