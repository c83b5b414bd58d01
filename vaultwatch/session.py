"""Session helpers: the shared scratch folder and a session for local runs."""

from __future__ import annotations

import os

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs cut lineage and keep stream state there, so it must be storage that every
    executor reaches.  An unset folder is an error, on one machine as on a cluster.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    raise RuntimeError("spark.checkpoint.dir must name a folder that all executors reach")


def scratch_path(spark: SparkSession, *parts: str) -> str:
    """A path below the shared checkpoint folder."""
    root = checkpoint_root(spark)
    return "/".join([root.rstrip("/")] + [p.strip("/") for p in parts])


def shuffle_tasks(spark: SparkSession) -> int:
    """The configured number of shuffle partitions.

    A shuffle that is given this number keeps it.  Others are gathered by adaptive execution
    into about one partition per core, whose tasks need more memory the larger the input is.
    """
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "vaultwatch") -> SparkSession:
    """A session for one machine: UTC, ANSI arithmetic, AQE on, no web UI."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        # Small inputs: let AQE keep enough partitions for every core even when a
        # shuffle carries little data before an explode multiplies it.
        .config("spark.sql.adaptive.coalescePartitions.minPartitionSize", "64KB")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.ansi.enabled", "true")
        # Checkpoint files of data no longer referenced are removed by Spark's cleaner.
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", os.environ.get("VAULTWATCH_DRIVER_MEMORY", "8g"))
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark
