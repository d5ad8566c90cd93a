"""What players do over time: visits, buyer cohorts, ad fatigue, offers, the daily report, and losses to a watermark.

One user can hold a tenth of the feed.  No window here runs over all raw rows
of a user: rows are first merged into time slots, or ordered within a slot
only, and windows over whole users see one row per slot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gemfeed.functions.time import duration_micros, tumble_end, tumble_start, utc_day
from gemfeed.operators.joins import JOIN_KEYS, broadcast_if_small
from gemfeed.operators.windows import revenue_sum

HOUR = 3_600_000_000
SECOND = 1_000_000
WATERMARK_DELAYS = (0, 4, 60, 600, 3600, 7200, 86400, 172800)


def shop_visits(events: DataFrame, pause: str = "30 minutes") -> DataFrame:
    """Each user's events grouped into visits; a new one begins after more than ``pause`` without events.

    Events of one slot as long as the pause always share a visit, so they are
    merged before the slots are put in order.
    """
    micros = duration_micros(pause)
    at = F.unix_micros("event_time")
    slots = events.groupBy("user_id", F.floor(at / F.lit(max(1, micros))).alias("slot")).agg(
        F.min(at).alias("first"), F.max(at).alias("last"),
        F.count_if(~F.col("is_purchase")).alias("ads"), F.count_if("is_purchase").alias("purchases"),
        F.collect_set("gem_pack_id").alias("packs"), revenue_sum(F.when(F.col("is_purchase"), F.col("price"))).alias("revenue"))
    in_order = Window.partitionBy("user_id").orderBy("first")
    begins = F.coalesce(F.col("first") - F.lag("last").over(in_order) > F.lit(micros), F.lit(True))
    visits = slots.withColumn("begins", begins.cast("int")).withColumn("visit", F.sum("begins").over(in_order))
    return visits.groupBy("user_id", "visit").agg(
        F.timestamp_micros(F.min("first")).alias("visit_start"), F.timestamp_micros(F.max("last")).alias("visit_end"),
        F.sum("ads").alias("ads"), F.sum("purchases").alias("purchases"),
        F.size(F.array_distinct(F.flatten(F.collect_set("packs")))).cast("long").alias("packs"),
        F.sum("revenue").alias("revenue")).drop("visit")


def buyer_cohorts(purchases: DataFrame) -> DataFrame:
    """Per day of first purchase and days since: buyers who came back, their share, and what they spent."""
    days = purchases.groupBy("user_id", utc_day(F.col("process_time")).alias("day")).agg(revenue_sum(F.col("price")).alias("revenue"))
    first = F.min("day").over(Window.partitionBy("user_id"))
    ages = days.withColumn("cohort_day", first).groupBy("cohort_day", F.date_diff("day", "cohort_day").alias("age")).agg(
        F.count(F.lit(1)).alias("active_buyers"), F.sum("revenue").alias("revenue"))
    # Every buyer is active on the cohort's own day.
    buyers = F.max(F.when(F.col("age") == 0, F.col("active_buyers"))).over(Window.partitionBy("cohort_day"))
    return ages.withColumn("cohort_buyers", buyers).select(
        "cohort_day", "age", "cohort_buyers", "active_buyers",
        (F.col("active_buyers") / F.col("cohort_buyers")).alias("retention"), "revenue")


def ad_fatigue(events: DataFrame) -> DataFrame:
    """How often a purchase followed, by the number of ads that a user had seen for the pack since last buying it.

    An ad belongs to the next purchase of its user and pack.  That is looked
    up within the ad's hour, and else in a table of hours with purchases.
    """
    rows = events.select(*JOIN_KEYS, "is_purchase", F.unix_micros("event_time").alias("at")).withColumn("hour", F.floor(F.col("at") / F.lit(HOUR)))
    bought = F.when(F.col("is_purchase"), F.col("at"))
    keys = [*JOIN_KEYS, "hour"]
    onwards = Window.partitionBy(*keys).orderBy("at").rangeBetween(0, Window.unboundedFollowing)
    later_hours = Window.partitionBy(*JOIN_KEYS).orderBy("hour").rowsBetween(1, Window.unboundedFollowing)
    later = rows.groupBy(*keys).agg(F.min(bought).alias("first")).select(*keys, F.min("first").over(later_hours).alias("later"))
    ads = rows.withColumn("next", F.min(bought).over(onwards)).where(~F.col("is_purchase")).join(later, keys)
    runs = ads.groupBy(*JOIN_KEYS, F.coalesce("next", "later").alias("next")).agg(F.count(F.lit(1)).alias("ads_seen"))
    lengths = runs.groupBy("ads_seen").agg(F.count(F.lit(1)).alias("runs"), F.count("next").alias("sold"))
    # n ads make fewer than sqrt(2 n) different lengths, so one task can add them up.
    longer = Window.orderBy(F.desc("ads_seen")).rowsBetween(Window.unboundedPreceding, 0)
    return lengths.withColumn("reached", F.sum("runs").over(longer)).select(
        "ads_seen", "reached", "sold", (F.col("sold") / F.col("reached")).alias("sell_rate"))


def next_pack_offers(purchases: DataFrame, packs: DataFrame, k: int = 3) -> DataFrame:
    """For every buyer, the ``k`` active packs not yet bought that buyers of the same packs bought most.

    ``purchases`` is read several times; pass a stored table.
    """
    bought = purchases.select("user_id", "gem_pack_id").distinct()
    active = broadcast_if_small(packs.where("active").select(F.col("gem_pack_id").cast("long").alias("offer")).distinct())
    candidates = bought.select("user_id", F.col("gem_pack_id").alias("offer")).join(active, "offer")
    together = bought.join(candidates, "user_id").where("gem_pack_id != offer").groupBy("gem_pack_id", "offer").agg(
        F.count(F.lit(1)).alias("buyers"))
    scores = bought.join(broadcast_if_small(together), "gem_pack_id").groupBy("user_id", "offer").agg(F.sum("buyers").alias("score"))
    new = scores.join(candidates, ["user_id", "offer"], "left_anti")
    best = Window.partitionBy("user_id").orderBy(F.desc("score"), "offer")
    return new.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "user_id", "rank", F.col("offer").alias("gem_pack_id"), "score")


def daily_report(events: DataFrame, packs: DataFrame) -> DataFrame:
    """Ads, sales and revenue per pack and UTC day of arrival, and the revenue of purchases that an ad came before.

    ``events`` holds each event once, with ``process_time``.
    """
    first_ads = events.where(~F.col("is_purchase")).groupBy(*JOIN_KEYS).agg(F.min("event_time").alias("first_ad"))
    price = F.when(F.col("is_purchase"), F.col("price"))
    day = utc_day(F.col("process_time")).alias("day")
    # Users are merged first, which also tells viewers and buyers apart without a distinct count.
    per_user = events.join(first_ads, JOIN_KEYS, "left").groupBy(day, *JOIN_KEYS).agg(
        F.count_if(~F.col("is_purchase")).alias("ads"), F.count_if("is_purchase").alias("purchases"), F.sum(price).alias("revenue"),
        F.sum(F.when(F.col("first_ad") <= F.col("event_time"), price)).alias("credited"))
    report = per_user.groupBy("day", "gem_pack_id").agg(
        F.sum("ads").alias("ads"), F.count_if(F.col("ads") > 0).alias("viewers"),
        F.sum("purchases").alias("purchases"), F.count_if(F.col("purchases") > 0).alias("buyers"),
        revenue_sum(F.col("revenue")).alias("revenue"), revenue_sum(F.col("credited")).alias("credited_revenue"))
    names = packs.select(F.col("gem_pack_id").cast("long").alias("gem_pack_id"), "pack_name")
    return report.join(names, "gem_pack_id", "left").select(
        "day", "gem_pack_id", "pack_name", "ads", "viewers", "purchases", "buyers", "revenue", "credited_revenue")


def watermark_losses(purchases: DataFrame, delays: tuple[int, ...] = WATERMARK_DELAYS, size: str = "4 seconds") -> DataFrame:
    """Purchases and revenue that an event-time stream would drop with each watermark delay, in seconds.

    A purchase meets the latest purchase time among those that arrived before
    it.  This running maximum is taken within each second of arrival, on top of
    the maximum of all earlier seconds.  ``purchases`` is read twice.
    """
    end = F.unix_micros(tumble_end(tumble_start(F.col("purchase_time"), size), size))
    arrived = F.unix_micros("process_time")
    rows = purchases.groupBy(arrived.alias("arrived"), end.alias("end")).agg(
        F.max(F.unix_micros("purchase_time")).alias("latest"), F.count(F.lit(1)).alias("n"), revenue_sum(F.col("price")).alias("revenue"))
    rows = rows.withColumn("second", F.floor(F.col("arrived") / F.lit(SECOND)))
    seconds = purchases.groupBy(F.floor(arrived / F.lit(SECOND)).alias("second")).agg(F.max(F.unix_micros("purchase_time")).alias("latest"))
    # One row per second of the feed: 32 million a year.
    earlier = Window.orderBy("second").rowsBetween(Window.unboundedPreceding, -1)
    before = seconds.select("second", F.max("latest").over(earlier).alias("before"))
    so_far = Window.partitionBy("second").orderBy("arrived").rangeBetween(Window.unboundedPreceding, -1)
    behind = F.greatest(F.max("latest").over(so_far), "before") - F.col("end")
    met = rows.join(before, "second").withColumn("behind", behind)
    losses = []
    for delay in dict.fromkeys(delays):
        lost = F.col("behind") >= F.lit(delay * SECOND)
        losses.append(F.struct(F.lit(delay).cast("long").alias("delay_seconds"), F.coalesce(F.sum("n"), F.lit(0)).alias("purchases"),
                               F.coalesce(F.sum(F.when(lost, F.col("n"))), F.lit(0)).alias("lost_purchases"),
                               revenue_sum(F.when(lost, F.col("revenue"))).alias("lost_revenue")))
    return met.agg(F.array(*losses).alias("losses")).select(F.inline("losses"))
