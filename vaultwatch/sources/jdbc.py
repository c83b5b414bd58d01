"""Reading a job catalog straight from its database over JDBC.

The catalog keeps runs in a ``Job`` table keyed by ``JobId``, with client and pool
names in their own tables.  The read pushes one query to the database that joins those
names in and renames the columns, and Spark splits it into ``num_partitions`` ranges
of ``JobId`` read in parallel.  Bounds come from a one-row ``min``/``max`` query when
not given.  The rows are then typed like the file export and can be landed the same
way (see :func:`vaultwatch.plans.landing.ingest_catalog_export`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultwatch import schema as S

# Catalog column for each run column; the Job table's names.
CATALOG_COLUMNS = {
    "job_id": "j.JobId",
    "job": "j.Job",
    "name": "j.Name",
    "type": "j.Type",
    "level": "j.Level",
    "status": "j.JobStatus",
    "client": "c.Name",
    "pool": "p.Name",
    "sched_time": "j.SchedTime",
    "start_time": "j.StartTime",
    "end_time": "j.EndTime",
    "job_bytes": "j.JobBytes",
    "job_files": "j.JobFiles",
    "job_errors": "j.JobErrors",
}


def catalog_query(job_table: str = "Job", client_table: str = "Client", pool_table: str = "Pool") -> str:
    """The subquery read from the database: runs with client and pool names."""
    cols = ", ".join(f"{src} AS {dst}" for dst, src in CATALOG_COLUMNS.items())
    return (
        f"(SELECT {cols} FROM {job_table} j "
        f"LEFT JOIN {client_table} c ON c.ClientId = j.ClientId "
        f"LEFT JOIN {pool_table} p ON p.PoolId = j.PoolId) catalog_runs"
    )


def job_id_bounds(spark: SparkSession, url: str, properties: dict, job_table: str = "Job") -> tuple[int, int]:
    """Smallest and largest ``JobId``, from a one-row query run by the database."""
    row = spark.read.jdbc(url, f"(SELECT MIN(JobId) AS lo, MAX(JobId) AS hi FROM {job_table}) b",
                          properties=properties).first()
    return int(row["lo"] or 0), int(row["hi"] or 0)


def read_catalog_jdbc(spark: SparkSession, url: str, scrape_job: str, instance: str, properties: dict | None = None,
                      num_partitions: int = 64, bounds: tuple[int, int] | None = None, fetch_size: int = 10_000,
                      job_table: str = "Job", client_table: str = "Client", pool_table: str = "Pool") -> DataFrame:
    """The catalog's runs as a DataFrame with the export's sixteen columns.

    ``scrape_job`` and ``instance`` name the catalog, as a collector would label it.
    Times are read as wall-clock timestamps without zone.
    """
    props = {"fetchsize": str(fetch_size), "preferTimestampNTZ": "true", **(properties or {})}
    lo, hi = bounds if bounds is not None else job_id_bounds(spark, url, props, job_table)
    raw = spark.read.jdbc(
        url, catalog_query(job_table, client_table, pool_table), column="job_id",
        lowerBound=lo, upperBound=hi + 1, numPartitions=num_partitions, properties=props,
    )
    typed = {f.name: F.col(f.name).cast(f.dataType) for f in S.JOBS.fields if f.name in CATALOG_COLUMNS}
    typed["scrape_job"] = F.lit(scrape_job)
    typed["instance"] = F.lit(instance)
    return raw.select(*[typed[name].alias(name) for name in S.RUN_COLUMNS])
