"""Not-modified revisits of a web archive, resolved to the full responses they stand for.

A crawler that finds a page unchanged stores a short revisit record without the page.  Each
revisit is joined as of its time to the latest earlier full response of the same canonical
address.  Its validators must agree with that response, and its headers update the stored ones
as far as a not-modified answer may.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Query parameters that name a campaign or a click, not a page.
TRACKING = r"^(utm_[^=]*|gclid|fbclid|msclkid|mc_eid)(=|$)"
#: Headers that describe the stored body or one connection: a not-modified answer leaves them alone.
FIXED_HEADERS = ("connection", "content-encoding", "content-length", "content-range", "content-type", "keep-alive",
                 "proxy-authenticate", "proxy-connection", "te", "trailer", "transfer-encoding", "upgrade")


def with_canonical_url(rows: DataFrame) -> DataFrame:
    """``url`` without fragment, default port and tracking parameters; scheme and host in small letters."""
    # Steps are columns of their own, so that each pattern runs once a row.
    rows = rows.withColumn("url", F.regexp_replace(F.trim("url"), "#.*$", ""))
    rows = rows.withColumn("site", F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://[^/?]*", 0))
    rows = rows.withColumn("rest", F.substring("url", F.length("site") + 1, F.length("url")))
    rows = rows.withColumn("path", F.substring_index("rest", "?", 1))
    query = F.split(F.substring("rest", F.length("path") + 2, F.length("rest")), "&")
    query = F.array_join(F.array_sort(F.filter(query, lambda p: (p != "") & ~p.rlike(TRACKING))), "&")
    rows = rows.withColumn("query", query)
    site = F.regexp_replace(F.lower("site"), r"^(http(?=://.*:80$)|https(?=://.*:443$))(://.*):[0-9]+$", "$1$2")
    return rows.withColumn("url", F.concat(
        site, F.when(F.col("path") == "", "/").otherwise(F.col("path")),
        F.when(F.col("query") == "", "").otherwise(F.concat(F.lit("?"), "query")))).drop("site", "rest", "path", "query")


def small_names(headers: Column) -> Column:
    """Headers with names in small letters; of names that differ in case only, one stays."""
    return F.aggregate(F.map_entries(headers), F.create_map().cast("map<string,string>"), lambda done, e: F.map_concat(
        F.map_filter(done, lambda k, _: k != F.lower(e["key"])), F.create_map(F.lower(e["key"]), e["value"])))


def resolve(captures: DataFrame) -> DataFrame:
    """The full response behind every revisit.

    ``captures`` has ``record_id, url, captured`` (a timestamp), ``revisit`` (false for full
    responses) and ``headers`` (a map).  Returns a row per revisit: ``record_id, url`` (canonical),
    ``refers_to`` (the response's ``record_id``), ``outcome`` and the merged ``headers``.  The
    outcome is ``resolved`` if ETag, or else Last-Modified, agree or the revisit has neither;
    ``changed`` if they differ (headers then stay the revisit's own); ``missing`` if there is no
    earlier response, or no address or time to find one by.  Of captures at one time, those of
    smaller ``record_id`` are earlier.  Repeated rows are resolved each for itself.
    """
    rows = with_canonical_url(captures.where("revisit is not null").select(
        "record_id", "url", "captured", "revisit",
        small_names(F.coalesce("headers", F.create_map().cast("map<string,string>"))).alias("headers")))
    full = F.when(~F.col("revisit") & F.col("captured").isNotNull(), F.struct("record_id", "headers"))
    # An address that holds very many captures is cut by the hour; hours hand on their last response.
    rows = rows.withColumn("hour", F.date_trunc("hour", "captured")).withColumn("full", full)
    hours = rows.where("url is not null and hour is not null").groupBy("url", "hour").agg(
        F.max_by("full", F.when(F.col("full").isNotNull(), F.struct("captured", "record_id"))).alias("last"))
    before = Window.partitionBy("url").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = hours.select("url", "hour", F.last("last", ignorenulls=True).over(before).alias("handed_on"))
    within = Window.partitionBy("url", "hour").orderBy("captured", "record_id").rowsBetween(Window.unboundedPreceding, -1)
    found = (
        rows.withColumn("near", F.when(F.col("url").isNotNull() & F.col("hour").isNotNull(), F.last("full", ignorenulls=True).over(within)))
        .where("revisit").join(hours, ["url", "hour"], "left").withColumn("source", F.coalesce("near", "handed_on"))
    )
    own, stored = F.col("headers"), F.col("source.headers")
    # A not-modified answer compares ETags weakly.
    etag = lambda headers: F.regexp_replace(headers["etag"], "^W/", "")
    agree = F.coalesce(etag(own) == F.coalesce(etag(stored), F.lit("")),
                       own["last-modified"] == F.coalesce(stored["last-modified"], F.lit("")), F.lit(True))
    outcome = F.when(F.col("source").isNull(), "missing").when(agree, "resolved").otherwise("changed")
    update = F.map_filter(own, lambda k, _: ~k.isin(*FIXED_HEADERS))
    merged = F.map_concat(F.map_filter(stored, lambda k, _: ~F.array_contains(F.map_keys(update), k)), update)
    return found.withColumn("outcome", outcome).select(
        "record_id", "url", F.col("source.record_id").alias("refers_to"), "outcome",
        F.when(F.col("outcome") == "resolved", merged).otherwise(own).alias("headers"))
