"""Decode the landed feed into typed records, and split it into purchases, ads and bad lines.

All functions take and return DataFrames and work unchanged on streams.  No
row is dropped or failed: a line that does not decode is flagged with the
first defect that applies (see :mod:`gemfeed.functions.feed_json`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gemfeed.functions import feed_json as fj

DECODED_COLUMNS = ["offset", "producer", "arrived_at", "line", "is_bad", "is_purchase",
                   "user_id", "gem_pack_id", "price", "event_time"]


def classify_lines(feed: DataFrame) -> DataFrame:
    """``feed`` plus ``reason`` and the decoded columns (null unless the line is valid).

    Each line is parsed exactly once.  The decoded record leaves a one-row
    ``inline`` generator, which filters on its fields cannot be pushed
    through; otherwise the optimizer would copy the parse into every
    predicate that reads a decoded column.
    """
    raw = list(feed.columns)
    parsed = feed.select(*raw, fj.parse_wrapped(F.col("line")).alias("_p"))
    with_reason = parsed.select(*raw, "_p", fj.defect_reason(F.col("line"), F.col("_p")).alias("reason"))
    fields = fj.decoded_fields(F.col("_p"), F.col("reason") == F.lit(fj.OK))
    record = F.struct(F.col("reason").alias("reason"),
                      (F.col("reason") != F.lit(fj.OK)).alias("is_bad"),
                      *[col.alias(name) for name, col in fields.items()])
    return with_reason.select(*raw, F.inline(F.array(record)))


def decode_feed(feed: DataFrame) -> DataFrame:
    """One row per feed row: the raw columns, ``is_bad`` and the typed fields."""
    return classify_lines(feed).select(*DECODED_COLUMNS)


def valid_events(feed: DataFrame) -> DataFrame:
    """Decoded rows of valid lines only (``is_bad`` false)."""
    return classify_lines(feed).where(F.col("reason") == F.lit(fj.OK)) \
        .select("offset", "producer", "arrived_at", "is_purchase", "user_id", "gem_pack_id",
                "price", "event_time")


def quarantine(feed: DataFrame) -> DataFrame:
    """Raw rows of lines that do not decode, with the reason, unchanged otherwise."""
    return classify_lines(feed).where(F.col("reason") != F.lit(fj.OK)) \
        .select("offset", "producer", "arrived_at", "line", "reason")


def quality_report(feed: DataFrame) -> DataFrame:
    """Lines per producer and defect reason (``'ok'`` for valid lines)."""
    return classify_lines(feed).groupBy("producer", "reason").agg(F.count(F.lit(1)).alias("lines"))


def purchases_from_events(events: DataFrame) -> DataFrame:
    return events.where(F.col("is_purchase")).select(
        "user_id", "gem_pack_id", "price",
        F.col("event_time").alias("purchase_time"),
        F.col("arrived_at").alias("process_time"))


def ads_from_events(events: DataFrame) -> DataFrame:
    return events.where(~F.col("is_purchase")).select(
        "user_id", "gem_pack_id",
        F.col("event_time").alias("ad_time"),
        F.col("arrived_at").alias("process_time"))


def typed_purchases(feed: DataFrame) -> DataFrame:
    """The ``purchases`` table: user, pack, price, event time and arrival time of every purchase."""
    return purchases_from_events(valid_events(feed))


def typed_ads(feed: DataFrame) -> DataFrame:
    """The ``ads`` table: user, pack, event time and arrival time of every ad impression."""
    return ads_from_events(valid_events(feed))


def register_views(feed: DataFrame, purchases_view: str = "purchases", ads_view: str = "ads",
                   print_schemas: bool = False) -> tuple[DataFrame, DataFrame]:
    """Name the typed tables for SQL, optionally printing their schemas first."""
    purchases = typed_purchases(feed)
    ads = typed_ads(feed)
    if print_schemas:
        purchases.printSchema()
        ads.printSchema()
    purchases.createOrReplaceTempView(purchases_view)
    ads.createOrReplaceTempView(ads_view)
    return purchases, ads


def encode_feed(feed: DataFrame) -> DataFrame:
    """Canonical JSON line for every valid row, keyed by its offset."""
    events = valid_events(feed)
    return events.select(
        "offset",
        fj.encode_event(F.col("user_id"), F.col("gem_pack_id"), F.col("is_purchase"),
                        F.col("price"), F.col("event_time")).alias("line"))


def split_feed(feed: DataFrame) -> DataFrame:
    """One row per feed row with ``kind`` purchase, ad or bad, in one table shape.

    Valid rows carry the decoded fields and no line; bad rows carry the raw
    line and the reason and no decoded fields.
    """
    c = classify_lines(feed)
    ok = F.col("reason") == F.lit(fj.OK)
    return c.select(
        F.when(~ok, F.lit("bad")).when(F.col("is_purchase"), F.lit("purchase"))
         .otherwise(F.lit("ad")).alias("kind"),
        "offset", "arrived_at", "user_id", "gem_pack_id", "price", "event_time",
        F.when(~ok, F.col("reason")).alias("reason"),
        F.when(~ok, F.col("line")).alias("line"),
    )


ROUTED_COLUMNS = ["kind", "offset", "producer", "arrived_at", "user_id", "gem_pack_id", "price",
                  "event_time", "reason", "line"]


def route_lines(feed: DataFrame, out: str) -> DataFrame:
    """Decode once and write purchases, ads and bad lines to ``out/kind=<kind>`` in one pass.

    Bad rows keep the raw line and the reason (the quarantine table); valid
    rows carry the typed fields for the purchases and ads tables.  Returns
    the written table.
    """
    c = classify_lines(feed)
    ok = F.col("reason") == F.lit(fj.OK)
    routed = c.select(
        F.when(~ok, F.lit("bad")).when(F.col("is_purchase"), F.lit("purchase")).otherwise(F.lit("ad"))
         .alias("kind"),
        "offset", "producer", "arrived_at", "user_id", "gem_pack_id", "price", "event_time",
        F.when(~ok, F.col("reason")).alias("reason"), F.when(~ok, F.col("line")).alias("line"))
    routed.write.mode("overwrite").partitionBy("kind").parquet(out)
    return feed.sparkSession.read.parquet(out).select(*ROUTED_COLUMNS)
