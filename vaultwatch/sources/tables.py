"""Reading the Parquet tables with declared schemas.

A table is read with its declared schema, never an inferred one.  Before the read the
file's own schema is compared with the declaration, so a missing or mistyped column
fails the job instead of turning into nulls.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from vaultwatch import schema as S

DECLARED: dict[str, T.StructType] = {
    "jobs": S.JOBS,
    "job_changes": S.JOB_CHANGES,
    "scrape_history": S.HISTORY,
    "exposition_lines": S.EXPOSITION_LINES,
}


class SchemaMismatch(ValueError):
    """A source lacks a declared column or stores it with another type."""


def check_schema(actual: T.StructType, declared: T.StructType, source: str) -> None:
    """Raise :class:`SchemaMismatch` unless every declared column exists with its type."""
    have = {f.name: f.dataType for f in actual.fields}
    problems = []
    for field in declared.fields:
        if field.name not in have:
            problems.append(f"missing column {field.name}")
        elif have[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {have[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{source}: " + "; ".join(problems))


def read_declared(spark: SparkSession, path: str, declared: T.StructType, fmt: str = "parquet",
                  options: dict | None = None) -> DataFrame:
    """Read ``path`` with a declared schema after checking the stored one.

    Self-describing formats (Parquet, ORC) are checked against their stored schema.
    Text formats (CSV with a header, JSON lines) are read with the declared types,
    and a value that does not parse fails the read (``FAILFAST``).
    """
    if fmt in ("parquet", "orc"):
        check_schema(spark.read.format(fmt).load(path).schema, declared, path)
    reader = spark.read.schema(declared).format(fmt)
    if fmt == "csv":
        # Values are kept byte for byte: the one-space level is a value, not padding.
        reader = (reader.option("header", "true").option("ignoreLeadingWhiteSpace", "false")
                  .option("ignoreTrailingWhiteSpace", "false"))
    if fmt in ("csv", "json"):
        reader = reader.option("mode", "FAILFAST")
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return reader.load(path).select(*declared.fieldNames())


def check_files(df: DataFrame, declared: T.StructType) -> None:
    """Raise :class:`SchemaMismatch` if any Parquet file behind ``df`` departs from ``declared``.

    A reader fills a column that one file lacks with nulls, so each footer is looked at.
    Footers are read by Spark tasks, a few files at a time.
    """
    spark = df.sparkSession
    with ThreadPoolExecutor(16) as pool:
        for _ in pool.map(lambda file: check_schema(spark.read.parquet(file).schema, declared, file), df.inputFiles()):
            pass


def scan_jobs(spark: SparkSession, path: str, fmt: str = "parquet", options: dict | None = None) -> DataFrame:
    """A catalog export in any file format, with the jobs schema."""
    return read_declared(spark, path, S.JOBS, fmt, options)


def table_path(tables_dir: str, name: str) -> str:
    """Location of a named table inside a folder of Parquet tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one of the known tables from a folder of Parquet tables."""
    return read_declared(spark, table_path(tables_dir, name), DECLARED[name])


def read_jobs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "jobs")


def read_job_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "job_changes")


def read_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "scrape_history")


def read_exposition_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "exposition_lines")
