"""Completing "not modified" captures of a web crawl from earlier full responses.

A crawler that is told a page has not changed stores a revisit record without
a body.  Such a record is completed from the latest full response of the same
canonical URL fetched before it, if their validators agree; headers that came
with the "not modified" answer replace the stored ones, but for those that
describe the body.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Headers of a "not modified" answer that must not replace those of the stored response.
BODY_HEADERS = [
    "connection", "content-encoding", "content-length", "content-md5", "content-range", "content-type",
    "keep-alive", "trailer", "transfer-encoding",
]
# Query parameters that say where a visitor came from, not which page is asked for.
TRACKING = "utm_[a-z]+|gclid|fbclid|ref"


def canonical_url(url: Column) -> Column:
    """One form for the spellings of an address: no scheme, ``www.``, default port, tracking, fragment or last slash."""
    url = F.regexp_replace(F.trim(url), r"#.*$", "")
    host = F.regexp_replace(F.lower(F.regexp_extract(url, r"^(?:[A-Za-z][A-Za-z0-9+.-]*://)?([^/?]*)", 1)), r"^www\.|:(?:80|443)$", "")
    rest = F.regexp_replace(url, r"^(?:[A-Za-z][A-Za-z0-9+.-]*://)?[^/?]*", "")
    rest = F.regexp_replace(rest, rf"(?<=[?&])(?:{TRACKING})=[^&]*(?:&|$)", "")
    return F.concat(host, F.regexp_replace(rest, r"/?[?&]?$", ""))


def _headers(headers: Column) -> Column:
    """Header names in lower case; of a repeated name the last value counts."""
    entries = F.map_entries(F.coalesce(headers, F.create_map().cast("map<string,string>")))
    return F.aggregate(
        entries,
        F.create_map().cast("map<string,string>"),
        lambda found, e: F.map_concat(
            F.map_filter(found, lambda name, _: name != F.lower(e["key"])), F.create_map(F.lower(e["key"]), e["value"])
        ),
    )


def validated(revisit: Column, response: Column) -> Column:
    """Whether a revisit's validators fit a response: the strongest one that both have decides.

    That is the digest of the body, then the entity tag (weak tags count as equal), then
    the time of the last change.  Without a common validator the answer is false.
    """

    def same(value: str, change=lambda c: c) -> Column:
        return change(revisit[value]) == change(response[value])

    tag = same("etag", lambda c: F.regexp_replace(c, "^W/", ""))
    return F.coalesce(same("digest"), tag, same("last_modified"), F.lit(False))


def resolve_revisits(captures: DataFrame, bucket: str = "day") -> DataFrame:
    """Every revisit among ``captures`` with the response that completes it.

    ``captures`` has ``capture_id``, ``url``, ``fetched_at``, ``is_revisit``, ``digest`` and
    ``headers`` (a map); other columns are ignored.  Returns ``capture_id``, ``url``
    (canonical), ``fetched_at``, ``response_id``, ``response_at``, ``status`` and ``headers``.
    ``status`` is ``resolved``, ``changed`` (the validators of the latest response differ; its id is given, headers
    are the revisit's own) or ``missing`` (no earlier response, a null URL or a null time).  Of
    responses fetched at the same time the greatest id counts.  Bodies stay where they
    are, under ``response_id``.

    A much-visited page is not gathered in one task: captures are compared within a
    ``bucket`` of time, and each bucket is told the latest response before it.
    """
    headers = _headers(F.col("headers"))
    rows = captures.select(
        "capture_id", canonical_url(F.col("url")).alias("url"), "fetched_at", F.coalesce("is_revisit", F.lit(False)).alias("is_revisit"),
        "digest", headers.alias("headers"), F.date_trunc(bucket, "fetched_at").alias("bucket"),
    ).withColumns({"etag": F.col("headers")["etag"], "last_modified": F.col("headers")["last-modified"]})
    located = "url is not null and fetched_at is not null"
    response = F.when(
        ~F.col("is_revisit"), F.struct("fetched_at", "capture_id", "digest", "etag", "last_modified", F.to_json("headers").alias("headers"))
    )
    usable = rows.where(located).withColumn("response", response)
    latest = usable.where("response is not null").groupBy("url", "bucket").agg(F.max("response").alias("latest"))
    marks = latest.unionByName(
        usable.where("is_revisit").select("url", "bucket").distinct().withColumn("latest", F.lit(None).cast(latest.schema["latest"].dataType))
    ).groupBy("url", "bucket").agg(F.max("latest").alias("latest"))
    before = Window.partitionBy("url").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = marks.select("url", "bucket", F.last("latest", ignorenulls=True).over(before).alias("carried"))
    # Within a bucket, a response counts for revisits fetched later than itself.
    earlier = Window.partitionBy("url", "bucket").orderBy(F.unix_micros("fetched_at")).rangeBetween(Window.unboundedPreceding, -1)
    within = usable.withColumn("within", F.max("response").over(earlier)).where("is_revisit")
    found = within.join(carried, ["url", "bucket"], "left").withColumn("found", F.coalesce("within", "carried"))
    lost = rows.where("is_revisit").where(f"not ({located})").withColumn("found", F.lit(None).cast(latest.schema["latest"].dataType))
    columns = ["capture_id", "url", "fetched_at", "digest", "etag", "last_modified", "headers", "found"]
    both = found.select(*columns).union(lost.select(*columns))
    me = F.struct("digest", "etag", "last_modified")
    status = F.when(F.col("found").isNull(), "missing").when(validated(me, F.col("found")), "resolved").otherwise("changed")
    kept = F.from_json("found.headers", "map<string,string>")
    newer = F.map_filter("headers", lambda name, _: ~name.isin(BODY_HEADERS))
    merged = F.map_concat(F.map_filter(kept, lambda name, _: ~F.array_contains(F.map_keys(newer), name)), newer)
    return both.withColumn("status", status).select(
        "capture_id", "url", "fetched_at", F.col("found.capture_id").alias("response_id"), F.col("found.fetched_at").alias("response_at"),
        "status", F.when(F.col("status") == "resolved", merged).otherwise(F.col("headers")).alias("headers"),
    )
