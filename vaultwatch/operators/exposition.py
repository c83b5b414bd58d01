"""Collector text: rendering samples as exposition lines and parsing them back.

Rendering gives each target one document: metric families in ascending name order,
each a ``# TYPE`` header and its sample lines sorted by their text (code points).
Series that occur more than once in a target are left out (a collector rejects the
whole scrape otherwise) and reported separately.

Parsing reads archived lines, one row per line with its file and line number, into
samples.  Every non-blank, non-comment line that is not a valid sample goes to a
quarantine with its file, line number and text.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from vaultwatch.functions.exposition import escape_label_value, unescape_label_value, with_value_text
from vaultwatch.functions.time import ntz_micros
from vaultwatch.operators.metrics import ALL_METRICS, DEFAULT_PREFIX, metric_name
from vaultwatch.session import shuffle_tasks

TARGET = ["scrape_job", "instance"]
SERIES = ["metric", "name", "level", "status"]


def metric_kinds(prefix: str = DEFAULT_PREFIX) -> dict[str, str]:
    return {metric_name(s, prefix): s.kind for s in ALL_METRICS}


class Rendered(NamedTuple):
    lines: DataFrame
    repeated: DataFrame


def render_exposition(samples: DataFrame, prefix: str = DEFAULT_PREFIX) -> Rendered:
    """Exposition lines per target: ``(scrape_job, instance, line_no, line)``.

    ``repeated`` lists the series left out because they occur more than once in their
    target, with their number of copies.
    """
    dealt = samples.repartition(shuffle_tasks(samples.sparkSession), *TARGET, *SERIES)
    counted = dealt.groupBy(*TARGET, *SERIES).agg(
        F.count(F.lit(1)).alias("copies"), F.first("value").alias("value")
    )
    repeated = counted.where(F.col("copies") > 1).drop("value")
    single = with_value_text(counted.where(F.col("copies") == 1), "value", "_text")
    labels = F.concat(
        F.lit('level="'), escape_label_value(F.col("level")), F.lit('",name="'), escape_label_value(F.col("name")),
        F.lit('"'),
        F.when(F.col("status").isNotNull() | F.col("metric").contains("_latest_"),
               F.concat(F.lit(',status="'), escape_label_value(F.col("status")), F.lit('"'))).otherwise(F.lit("")),
    )
    sample_lines = single.select(
        *TARGET, "metric", F.lit(1).alias("_part"),
        F.concat(F.col("metric"), F.lit("{"), labels, F.lit("} "), F.col("_text")).alias("line"),
    )
    kinds = metric_kinds(prefix)
    kind = F.lit(None).cast("string")
    for m, k in kinds.items():
        kind = F.when(F.col("metric") == m, F.lit(k)).otherwise(kind)
    headers = single.select(*TARGET, "metric").distinct().select(
        *TARGET, "metric", F.lit(0).alias("_part"),
        F.concat(F.lit("# TYPE "), F.col("metric"), F.lit(" "), F.coalesce(kind, F.lit("untyped"))).alias("line"),
    )
    # One document per target is written by one task, so numbering within it is local.
    in_target = Window.partitionBy(*TARGET).orderBy("metric", "_part", "line")
    lines = headers.unionByName(sample_lines).select(
        *TARGET, F.row_number().over(in_target).cast("int").alias("line_no"), "line"
    )
    return Rendered(lines, repeated)


# Exposition grammar, as Java regular expressions.  Quoted values are written as
# unrolled loops (runs of plain characters between escapes), which Java matches
# without trying an alternative per character.
_NAME = r"[A-Za-z_:][A-Za-z0-9_:]*"
_LABEL_NAME = r"[A-Za-z_][A-Za-z0-9_]*"
_LABEL_VALUE = r'"[^"\\\n]*(?:\\[\\"n][^"\\\n]*)*"'
_LABEL = _LABEL_NAME + "=" + _LABEL_VALUE
_VALUE = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|[+-]?Inf|NaN"
SAMPLE_LINE = (
    r"\A(" + _NAME + r")(?:\{((?:" + _LABEL + r"(?:," + _LABEL + r")*,?)?)\})? (" + _VALUE + r")(?: (-?[0-9]+))?\z"
)
_PAIR = _LABEL_NAME + r'="[^"\\]*(?:\\.[^"\\]*)*"'
_FILE_TIME = r"/([0-9]{8}T[0-9]{6})Z\.[A-Za-z]+\z"
# Joins the parts of a matched line.
_SEP = "\u0001"


class Parsed(NamedTuple):
    samples: DataFrame
    quarantine: DataFrame
    counts: Observation


def _label(pairs, label: str):
    """The decoded value of ``label`` among ``name="value"`` pairs, or null."""
    prefix = label + '="'
    hit = F.filter(pairs, lambda p: p.startswith(prefix))
    raw = F.element_at(hit, 1)
    inner = F.substring(raw, F.lit(len(prefix) + 1), F.length(raw) - F.lit(len(prefix) + 1))
    return F.when(F.size(hit) > 0, unescape_label_value(inner))


_MAX_MILLIS = (2**63 - 1) // 1000


def _parse_value(text):
    return (
        F.when(text.isin("+Inf", "Inf"), F.lit(float("inf")))
        .when(text == "-Inf", F.lit(float("-inf")))
        .when(text == "NaN", F.lit(float("nan")))
        .otherwise(text.cast("double"))
    )


SAMPLE_COLUMNS = ["file", "line_no", "metric", "instance", "name", "level", "status", "value", "ts"]
QUARANTINE_COLUMNS = ["file", "line_no", "line"]


def parse_lines(lines: DataFrame, keep: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """Archived lines ``(file, line_no, line)`` with the sample that each ``valid`` one holds.

    Each line loses one trailing carriage return and then its trailing spaces; blank
    lines and ``#`` lines are skipped.  A sample gives ``metric``, the ``name``,
    ``level`` and ``status`` labels (null when absent; others are dropped), ``value``,
    and ``ts`` from its millisecond timestamp or else the time in the file name.
    ``instance`` is the path's third segment with its last ``_`` made ``:``.  Of other
    lines only ``file``, ``line_no`` and ``line`` are set; ``line`` is null on valid ones.
    The columns ``keep`` ride along.
    """
    clean = F.regexp_replace(F.regexp_replace(F.col("line"), r"\r\z", ""), r" +\z", "")
    df = lines.withColumn("_text", clean).where((F.col("_text") != "") & ~F.col("_text").startswith("#"))
    # One pass of the full grammar: a matching line becomes its four parts joined by
    # _SEP; any other line is left as it was.
    parts = F.regexp_replace(F.col("_text"), SAMPLE_LINE, f"$1{_SEP}$2{_SEP}$3{_SEP}$4")
    df = df.withColumn("_parts", parts)
    # A timestamp beyond what microseconds can hold makes the line invalid, not the job.
    last = F.substring_index("_parts", _SEP, -1)
    timed = (last == "") | F.coalesce(last.try_cast("bigint").between(-_MAX_MILLIS, _MAX_MILLIS), F.lit(False))
    df = df.withColumn("valid", (F.col("_parts") != F.col("_text")) & timed)
    # Name, value and milliseconds cannot hold the separator; the labels in the middle
    # are whatever lies between them.  Parts of invalid lines are null, and so is all
    # that is made from them.
    p = F.when(F.col("valid"), F.col("_parts"))
    df = df.select(
        *QUARANTINE_COLUMNS, *keep, "valid", p.alias("_parts"),
        F.substring_index(p, _SEP, 1).alias("_metric"),
        F.substring_index(F.substring_index(p, _SEP, -2), _SEP, 1).alias("_value"),
        F.substring_index(p, _SEP, -1).alias("_ms"),
    )
    middle = F.substring(
        F.col("_parts"), F.length("_metric") + 2,
        F.length("_parts") - F.length("_metric") - F.length("_value") - F.length("_ms") - 3
    )
    df = df.withColumn("_pairs", F.regexp_extract_all(middle, F.lit("(" + _PAIR + ")"), 1))
    ms = F.col("_ms")
    file_wall = F.to_timestamp_ntz(F.regexp_extract(F.col("file"), _FILE_TIME, 1), F.lit("yyyyMMdd'T'HHmmss"))
    ts = F.when(ms != "", F.timestamp_millis(ms.cast("long"))).when(ms == "", F.timestamp_micros(ntz_micros(file_wall)))
    segment = F.element_at(F.split(F.col("file"), "/"), 3)
    return df.select(
        *keep, "file", "line_no",
        F.when(~F.col("valid"), F.col("line")).alias("line"),
        "valid",
        F.col("_metric").alias("metric"),
        F.when(F.col("valid"), F.regexp_replace(segment, r"_([^_]*)\z", ":$1")).alias("instance"),
        _label(F.col("_pairs"), "name").alias("name"),
        _label(F.col("_pairs"), "level").alias("level"),
        _label(F.col("_pairs"), "status").alias("status"),
        _parse_value(F.col("_value")).alias("value"),
        ts.alias("ts"),
    )


def parse_exposition(lines: DataFrame) -> Parsed:
    """The samples of archived lines, and the lines that are none, as tables of their own."""
    parsed = parse_lines(lines)
    counts = Observation("quarantined_lines")
    quarantine = parsed.where(~F.col("valid")).select(*QUARANTINE_COLUMNS).observe(
        counts, F.count(F.lit(1)).alias("lines")
    )
    return Parsed(parsed.where("valid").select(*SAMPLE_COLUMNS), quarantine, counts)
