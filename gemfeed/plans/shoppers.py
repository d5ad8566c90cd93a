"""Jobs on how players visit, buy and respond to ads, and the shop's daily report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gemfeed.functions.time import utc_day
from gemfeed.operators import decode, reports, shoppers
from gemfeed.plans.feed import events, feed, feed_events_once, purchases, with_decoded
from gemfeed.session import new_work_dir
from gemfeed.sources.tables import read_gem_packs
from gemfeed.streaming.batch_table import PART, BatchTable

REPORT_SCHEMA = ("day date, gem_pack_id bigint, pack_name string, ads bigint, viewers bigint, purchases bigint, "
                 "buyers bigint, revenue double, credited_revenue double")
BAD_LINES_SCHEMA = "day date, offset bigint, producer string, arrived_at timestamp, line string, reason string"


def _stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the work folder, for jobs that read it several times."""
    path = f"{new_work_dir(df.sparkSession, name)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def shop_visits(spark: SparkSession, root: str, pause: str = "30 minutes") -> DataFrame:
    """When users come, how long they stay and what they spend."""
    return shoppers.shop_visits(events(spark, root), pause)


def buyer_cohorts(spark: SparkSession, root: str) -> DataFrame:
    """Whether buyers come back in the days after their first purchase."""
    return shoppers.buyer_cohorts(purchases(spark, root))


def ad_fatigue(spark: SparkSession, root: str) -> DataFrame:
    """Whether ads still sell after many showings."""
    return shoppers.ad_fatigue(_stored(feed_events_once(spark, root).select("user_id", "gem_pack_id", "is_purchase", "event_time"), "ad-fatigue"))


def watermark_delay_losses(spark: SparkSession, root: str, delays: tuple[int, ...] = shoppers.WATERMARK_DELAYS) -> DataFrame:
    """What each watermark delay would cost the event-time revenue stream."""
    return shoppers.watermark_losses(_stored(purchases(spark, root).select("price", "purchase_time", "process_time"), "watermark-losses"), delays)


def next_pack_offers(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """The packs to advertise next to each buyer, as a stored table."""
    bought = _stored(purchases(spark, root).select("user_id", "gem_pack_id").distinct(), "buyers")
    return _stored(shoppers.next_pack_offers(bought, read_gem_packs(spark, root), k), "offers")


def _newest_days(rows: DataFrame) -> DataFrame:
    """Of each day, the rows of the last run that covered it."""
    newest = rows.groupBy("day").agg(F.max(PART).alias("newest"))
    return rows.join(F.broadcast(newest), "day").where(F.col(PART) == F.col("newest")).drop("newest")


def report_tables(spark: SparkSession, out: str) -> tuple[BatchTable, BatchTable]:
    """The report and the quarantined lines under ``out``; read them with ``merged()``."""
    return (BatchTable(spark, f"{out}/report", REPORT_SCHEMA, merge=_newest_days),
            BatchTable(spark, f"{out}/bad_lines", BAD_LINES_SCHEMA, merge=_newest_days))


def shop_daily_report(spark: SparkSession, root: str, out: str | None = None, days: list[str] | None = None) -> DataFrame:
    """Ads, sales and ad-credited revenue per pack and day, from raw lines decoded once.

    The report and the lines that don't decode are written under ``out``.
    ``days`` limits what is written to some dates (``2026-03-01``); a day that
    was written before is replaced, other days stay.  Returns the whole report.
    """
    report, bad_lines = report_tables(spark, out or new_work_dir(spark, "daily-report"))
    good = F.col("reason") == F.lit("ok")
    # Valid lines are only compared from here on, for which a digest does.
    lines = _stored(decode.classify_lines(feed(spark, root)).withColumn("line", F.when(good, F.sha2("line", 256)).otherwise(F.col("line"))),
                    "classified-lines")
    once = _stored(reports.events_once(lines), "events-once")
    wanted = F.lit(True) if days is None else F.col("day").isin([F.to_date(F.lit(day)) for day in days])
    bad = lines.where(~good).select(utc_day(F.col("arrived_at")).alias("day"), "offset", "producer", "arrived_at", "line", "reason")
    for table, rows in ((bad_lines, bad), (report, shoppers.daily_report(once, read_gem_packs(spark, root)))):
        run = 1 + max((part.last for part in table.parts()), default=0)
        table.write(rows.where(wanted), run)
    return report.merged()


_ONCE = """once AS (SELECT *, arrived_at AS process_time FROM events
                    QUALIFY row_number() OVER (PARTITION BY line ORDER BY "offset") = 1)"""

SHOP_VISITS_SQL = with_decoded("""
SELECT user_id, min(event_time) AS visit_start, max(event_time) AS visit_end,
       count(*) FILTER (WHERE NOT is_purchase)::BIGINT AS ads, count(*) FILTER (WHERE is_purchase)::BIGINT AS purchases,
       count(DISTINCT gem_pack_id)::BIGINT AS packs, coalesce(sum(price) FILTER (WHERE is_purchase), 0.0) AS revenue
FROM (SELECT *, sum(begins) OVER (PARTITION BY user_id ORDER BY event_time) AS visit
      FROM (SELECT *, CASE WHEN epoch_us(event_time) - epoch_us(lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time))
                                <= 1800000000 THEN 0 ELSE 1 END AS begins FROM events))
GROUP BY user_id, visit""")

BUYER_COHORTS_SQL = with_decoded("""
SELECT cohort_day, (day - cohort_day)::INTEGER AS age, any_value(cohort_buyers)::BIGINT AS cohort_buyers,
       count(DISTINCT user_id)::BIGINT AS active_buyers, count(DISTINCT user_id) / any_value(cohort_buyers) AS retention,
       coalesce(sum(price), 0.0) AS revenue
FROM (SELECT user_id, price, process_time::DATE AS day FROM purchases)
JOIN (SELECT user_id, min(process_time)::DATE AS cohort_day FROM purchases GROUP BY 1) USING (user_id)
JOIN (SELECT cohort_day, count(*) AS cohort_buyers
      FROM (SELECT min(process_time)::DATE AS cohort_day FROM purchases GROUP BY user_id) GROUP BY 1) USING (cohort_day)
GROUP BY 1, 2""")

AD_FATIGUE_SQL = with_decoded(f"""
, {_ONCE},
runs AS (SELECT next, count(*) AS ads_seen
         FROM (SELECT a.user_id, a.gem_pack_id, a."offset", min(p.event_time) AS next
               FROM once a LEFT JOIN once p ON p.is_purchase AND p.user_id = a.user_id AND p.gem_pack_id = a.gem_pack_id
                                            AND p.event_time >= a.event_time
               WHERE NOT a.is_purchase GROUP BY ALL)
         GROUP BY user_id, gem_pack_id, next)
SELECT n.ads_seen::BIGINT AS ads_seen, count(*)::BIGINT AS reached,
       count(r.next) FILTER (WHERE r.ads_seen = n.ads_seen)::BIGINT AS sold,
       count(r.next) FILTER (WHERE r.ads_seen = n.ads_seen) / count(*) AS sell_rate
FROM (SELECT DISTINCT ads_seen FROM runs) n JOIN runs r ON r.ads_seen >= n.ads_seen GROUP BY 1""")

WATERMARK_DELAY_LOSSES_SQL = with_decoded("""
, met AS (SELECT price, epoch_us(purchase_time) - epoch_us(purchase_time) % 4000000 + 4000000 AS window_end,
                 max(epoch_us(purchase_time)) OVER (ORDER BY epoch_us(process_time) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest
          FROM purchases)
SELECT delay_seconds, count(window_end)::BIGINT AS purchases,
       count(*) FILTER (WHERE latest - delay_seconds * 1000000 >= window_end)::BIGINT AS lost_purchases,
       coalesce(sum(price) FILTER (WHERE latest - delay_seconds * 1000000 >= window_end), 0.0) AS lost_revenue
FROM (SELECT unnest([0, 4, 60, 600, 3600, 7200, 86400, 172800])::BIGINT AS delay_seconds) LEFT JOIN met ON true GROUP BY 1""")

NEXT_PACK_OFFERS_SQL = with_decoded("""
, bought AS (SELECT DISTINCT user_id, gem_pack_id FROM purchases),
together AS (SELECT a.gem_pack_id AS pack, b.gem_pack_id AS offer, count(*) AS buyers
             FROM bought a JOIN bought b USING (user_id) GROUP BY 1, 2)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY sum(buyers) DESC, offer)::INTEGER AS rank,
       offer::BIGINT AS gem_pack_id, sum(buyers)::BIGINT AS score
FROM bought JOIN together ON pack = bought.gem_pack_id
WHERE offer IN (SELECT gem_pack_id FROM gem_packs WHERE active) AND (user_id, offer) NOT IN (SELECT (user_id, gem_pack_id) FROM bought)
GROUP BY user_id, offer QUALIFY rank <= 3""")

SHOP_DAILY_REPORT_SQL = with_decoded(f"""
, {_ONCE}
SELECT e.process_time::DATE AS day, e.gem_pack_id, any_value(g.pack_name) AS pack_name,
       count(*) FILTER (WHERE NOT is_purchase)::BIGINT AS ads, count(DISTINCT e.user_id) FILTER (WHERE NOT is_purchase)::BIGINT AS viewers,
       count(*) FILTER (WHERE is_purchase)::BIGINT AS purchases, count(DISTINCT e.user_id) FILTER (WHERE is_purchase)::BIGINT AS buyers,
       coalesce(sum(e.price) FILTER (WHERE is_purchase), 0.0) AS revenue,
       coalesce(sum(e.price) FILTER (WHERE is_purchase AND first_ad <= event_time), 0.0) AS credited_revenue
FROM once e LEFT JOIN gem_packs g ON g.gem_pack_id = e.gem_pack_id
LEFT JOIN (SELECT user_id, gem_pack_id, min(event_time) AS first_ad FROM once WHERE NOT is_purchase GROUP BY ALL) f
  ON f.user_id = e.user_id AND f.gem_pack_id = e.gem_pack_id
GROUP BY 1, 2""")
