"""Fixed schemas of the tables vaultwatch reads and writes.

Reads never infer types: each source is declared here and checked on load.
"""

from pyspark.sql import types as T

RUN_FIELDS = [
    T.StructField("job_id", T.LongType()),
    T.StructField("scrape_job", T.StringType()),
    T.StructField("instance", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("job", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("level", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("client", T.StringType()),
    T.StructField("pool", T.StringType()),
    T.StructField("sched_time", T.TimestampNTZType()),
    T.StructField("start_time", T.TimestampNTZType()),
    T.StructField("end_time", T.TimestampNTZType()),
    T.StructField("job_bytes", T.LongType()),
    T.StructField("job_files", T.LongType()),
    T.StructField("job_errors", T.IntegerType()),
]

# One row per job run, as exported from a catalog.
JOBS = T.StructType(RUN_FIELDS)
RUN_COLUMNS = [f.name for f in RUN_FIELDS]

# One row per delivered change of a run: the run's full new state.
CHANGE_FIELDS = [
    T.StructField("change_id", T.LongType()),
    T.StructField("op", T.StringType()),
    T.StructField("updated_at", T.TimestampType()),
]
JOB_CHANGES = T.StructType(CHANGE_FIELDS + RUN_FIELDS)
CHANGE_COLUMNS = [f.name for f in CHANGE_FIELDS] + RUN_COLUMNS

# Labelled metric samples; status is null for summary metrics.
SAMPLE_FIELDS = [
    T.StructField("metric", T.StringType()),
    T.StructField("scrape_job", T.StringType()),
    T.StructField("instance", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("level", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("value", T.DoubleType()),
]
SAMPLES = T.StructType(SAMPLE_FIELDS)
SAMPLE_COLUMNS = [f.name for f in SAMPLE_FIELDS]

# Stored samples with their collection time.
HISTORY = T.StructType(SAMPLE_FIELDS + [T.StructField("ts", T.TimestampType())])
HISTORY_COLUMNS = SAMPLE_COLUMNS + ["ts"]

# Series identity within stored samples.
SERIES_KEY = ["metric", "scrape_job", "instance", "name", "level", "status"]
TARGET_KEY = ["scrape_job", "instance"]

# Archived collector text, one row per line.
EXPOSITION_LINES = T.StructType(
    [
        T.StructField("file", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)
