"""Web archive captures that only say "not modified", filled in from earlier ones.

When a page has not changed, a crawler archives a revisit record without a
body.  Its content is that of the latest full response before it, found by an
as-of join on the canonical URL and confirmed by the validators (ETag or
Last-Modified) that both carry.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Headers that describe a body; a "not modified" answer must not change them.
BODY_HEADERS = ["content-encoding", "content-length", "content-range", "content-type", "transfer-encoding"]

_ORIGIN = r"^([A-Za-z][A-Za-z0-9+.-]*://[^/?]*)"


def canonical_url(url: Column) -> Column:
    """``url`` with lower-case scheme and host, no fragment or default port, and sorted parameters."""
    bare = F.regexp_replace(F.trim(url), r"(?s)#.*$", "")
    origin = F.lower(F.regexp_extract(bare, _ORIGIN, 1))
    origin = F.regexp_replace(F.regexp_replace(origin, r"^(http://.*):80$", "$1"), r"^(https://.*):443$", "$1")
    rest = F.regexp_replace(bare, _ORIGIN, "")
    path = F.regexp_extract(rest, r"(?s)^([^?]*)", 1)
    query = F.array_join(F.array_sort(F.split(F.regexp_extract(rest, r"(?s)\?(.*)$", 1), "&")), "&")
    return F.concat(origin, F.when(path == "", "/").otherwise(path),
                    F.when(query == "", "").otherwise(F.concat(F.lit("?"), query)))


def _header(headers: str, name: str) -> Column:
    """A header by its name in any case; null when missing."""
    return F.get(F.map_values(F.map_filter(headers, lambda key, _: F.lower(key) == name)), F.lit(0))


def _merged(old: str, new: str) -> Column:
    """Headers of the stored response, updated by those of the revisit that it may change."""
    update = F.map_filter(F.coalesce(new, F.create_map().cast("map<string,string>")),
                          lambda key, _: ~F.lower(key).isin(BODY_HEADERS))
    names = F.transform(F.map_keys(update), lambda key: F.lower(key))
    kept = F.map_filter(F.coalesce(old, F.create_map().cast("map<string,string>")),
                        lambda key, _: ~F.array_contains(names, F.lower(key)))
    return F.map_concat(kept, update)


def resolve_revisits(records: DataFrame, slice_seconds: int = 3600) -> DataFrame:
    """Give every revisit the body and headers of the response that it confirms.

    ``records`` has ``record_id`` (long), ``url``, ``captured_at``, ``kind``
    ("response" or "revisit"), ``headers`` (a map) and ``body``; other columns are
    ignored.  Responses without id, time, URL or body cannot be referred to.  Of
    several at one time the largest ``record_id`` is the latest, and one at the
    revisit's own time is not earlier.

    Returns one row per revisit: ``record_id``, ``url``, ``captured_at``,
    ``outcome``, ``response_id``, ``headers`` and ``body``.  ``outcome`` is
    "resolved"; "changed" when the records have different ETags, or without two
    ETags different Last-Modified dates; or "no response" when none came before.
    Only resolved revisits get a body, with the response's headers updated by
    their own except for those that describe a body.

    The search runs within slices of time per URL, and the last response of each
    slice is carried on to later ones, so a URL that is captured without pause is
    spread over many tasks.
    """
    at = F.unix_micros(F.col("captured_at").cast("timestamp"))
    keyed = records.select("record_id", "url", "captured_at", "kind", "headers", "body",
                           canonical_url(F.col("url")).alias("page"), at.alias("at"),
                           F.floor(at / (slice_seconds * 1_000_000)).alias("slice"))
    placed = F.col("page").isNotNull() & F.col("at").isNotNull()
    responses = keyed.where(placed & F.expr("kind = 'response' and body is not null and record_id is not null"))
    revisits = keyed.where("kind = 'revisit'").drop("body", "kind")

    own = F.struct("at", "record_id")
    events = revisits.where(placed).withColumn("response", F.when(F.lit(False), own)).unionByName(
        responses.select("page", "slice", "at", own.alias("response")), allowMissingColumns=True)
    before = Window.partitionBy("page", "slice").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    within = events.withColumn("latest", F.max("response").over(before)).where("response is null").drop("response")

    slices = events.groupBy("page", "slice").agg(F.max("response").alias("last"))
    earlier = Window.partitionBy("page").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = slices.select("page", "slice", F.max("last").over(earlier).alias("carried"))
    matched = (within.join(carried, ["page", "slice"])
               .withColumn("response_id", F.coalesce("latest", "carried")["record_id"])
               .select("record_id", "url", "captured_at", "headers", "response_id")
               .unionByName(revisits.where(~placed).select("record_id", "url", "captured_at", "headers"),
                            allowMissingColumns=True))

    stored = (responses.select(F.col("record_id").alias("_key"), F.col("headers").alias("old"), "body")
              .dropDuplicates(["_key"]))
    # Revisits without a response get a key of their own, so that they do not all meet in one task;
    # whatever it might match is not used.
    found = matched.withColumn("_key", F.coalesce("response_id", F.xxhash64("record_id"))).join(stored, "_key", "left")
    tags, dates = ([_header(h, name) for h in ("old", "headers")] for name in ("etag", "last-modified"))
    differ = F.coalesce(tags[0] != tags[1], dates[0] != dates[1], F.lit(False))
    outcome = F.when(F.col("response_id").isNull(), "no response").when(differ, "changed").otherwise("resolved")
    resolved = F.col("outcome") == "resolved"
    return found.withColumn("outcome", outcome).select(
        "record_id", "url", "captured_at", "outcome", "response_id",
        F.when(resolved, _merged("old", "headers")).otherwise(F.col("headers")).alias("headers"),
        F.when(resolved, F.col("body")).alias("body"))
