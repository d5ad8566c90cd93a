"""Join-mode jobs: purchases matched to the ads the same user saw, and catalogue lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gemfeed.operators import joins, reports
from gemfeed.plans.feed import events, purchases, purchases_and_ads, with_decoded
from gemfeed.plans.revenue import tumble_start_sql
from gemfeed.sources.tables import read_gem_packs


def purchase_ad_join_all_time(spark: SparkSession, root: str) -> DataFrame:
    return joins.join_all_time(*purchases_and_ads(spark, root))


def purchase_ad_window_join(spark: SparkSession, root: str, size: str = "4 seconds") -> DataFrame:
    return joins.join_windowed(*purchases_and_ads(spark, root), size)


def purchase_ad_window_join_event_time(spark: SparkSession, root: str, size: str = "4 seconds") -> DataFrame:
    return joins.join_windowed(*purchases_and_ads(spark, root), size,
                               purchase_time_col="purchase_time", ad_time_col="ad_time")


def last_ad_before_purchase(spark: SparkSession, root: str) -> DataFrame:
    """Credits each purchase to the last ad that its user saw for the pack."""
    return joins.last_ad_before(*purchases_and_ads(spark, root))


def ad_to_purchase_conversion(spark: SparkSession, root: str, seconds: int = 4) -> DataFrame:
    """Share of ads that the same user followed with a purchase of the pack."""
    return joins.ad_conversion(*purchases_and_ads(spark, root), seconds)


def join_fanout_by_pack(spark: SparkSession, root: str) -> DataFrame:
    return joins.join_fanout(*purchases_and_ads(spark, root))


def pack_ad_match_rate(spark: SparkSession, root: str, size: str = "4 seconds") -> DataFrame:
    return joins.window_match_rate(*purchases_and_ads(spark, root), size)


def _purchases_with_offset(spark: SparkSession, root: str) -> DataFrame:
    return events(spark, root).where(F.col("is_purchase")).select(
        "offset", "user_id", "gem_pack_id", "price", F.col("event_time").alias("purchase_time"))


def purchase_price_lookup(spark: SparkSession, root: str) -> DataFrame:
    return joins.price_lookup(_purchases_with_offset(spark, root), read_gem_packs(spark, root))


def price_mismatches(spark: SparkSession, root: str) -> DataFrame:
    return joins.price_mismatches(purchase_price_lookup(spark, root))


def unknown_pack_events(spark: SparkSession, root: str) -> DataFrame:
    return reports.unknown_pack_events(events(spark, root), read_gem_packs(spark, root))


def catalogue_sales(spark: SparkSession, root: str) -> DataFrame:
    return joins.catalogue_sales(purchases(spark, root), read_gem_packs(spark, root))


# Reference SQL (DuckDB) for the jobs above, with their default parameters.
_P = "p.user_id, p.gem_pack_id, p.purchase_time, p.process_time AS purchase_process_time"
_A = "a.ad_time, a.process_time AS ad_process_time"

PURCHASE_AD_JOIN_ALL_TIME_SQL = with_decoded(f"""
SELECT {_P}, {_A} FROM purchases p LEFT JOIN ads a
  ON p.user_id = a.user_id AND p.gem_pack_id = a.gem_pack_id""")


def _window_join_sql(p_col: str, a_col: str) -> str:
    return with_decoded(f"""
SELECT p.window_start, {_P}, {_A}
FROM (SELECT *, {tumble_start_sql(p_col, 4_000_000)} AS window_start FROM purchases) p
LEFT JOIN (SELECT *, {tumble_start_sql(a_col, 4_000_000)} AS window_start FROM ads) a
  ON p.user_id = a.user_id AND p.gem_pack_id = a.gem_pack_id AND p.window_start = a.window_start""")


PURCHASE_AD_WINDOW_JOIN_SQL = _window_join_sql("process_time", "process_time")
PURCHASE_AD_WINDOW_JOIN_EVENT_TIME_SQL = _window_join_sql("purchase_time", "ad_time")

JOIN_FANOUT_BY_PACK_SQL = with_decoded("""
SELECT p.gem_pack_id, sum(p.np)::BIGINT AS purchases,
       sum(CASE WHEN coalesce(a.na, 0) > 0 THEN p.np ELSE 0 END)::BIGINT AS matched_purchases,
       sum(p.np * greatest(coalesce(a.na, 0), 1))::BIGINT AS join_rows
FROM (SELECT user_id, gem_pack_id, count(*) AS np FROM purchases GROUP BY ALL) p
LEFT JOIN (SELECT user_id, gem_pack_id, count(*) AS na FROM ads GROUP BY ALL) a
  ON p.user_id = a.user_id AND p.gem_pack_id = a.gem_pack_id
GROUP BY p.gem_pack_id""")

PACK_AD_MATCH_RATE_SQL = with_decoded(f"""
SELECT gem_pack_id, count(*)::BIGINT AS purchases,
       count(*) FILTER (WHERE matched)::BIGINT AS matched_purchases,
       (count(*) FILTER (WHERE matched))::DOUBLE / count(*) AS match_rate
FROM (SELECT p.gem_pack_id, EXISTS (
        SELECT 1 FROM ads a WHERE a.user_id = p.user_id AND a.gem_pack_id = p.gem_pack_id
          AND {tumble_start_sql('a.process_time', 4_000_000)} = {tumble_start_sql('p.process_time', 4_000_000)}
      ) AS matched FROM purchases p)
GROUP BY gem_pack_id""")

PURCHASE_PRICE_LOOKUP_SQL = with_decoded("""
SELECT p."offset", p.user_id, p.gem_pack_id, p.price, g.price AS list_price, g.pack_name, g.active,
       p.purchase_time
FROM purchases p LEFT JOIN gem_packs g ON p.gem_pack_id = g.gem_pack_id""")

PRICE_MISMATCHES_SQL = with_decoded("""
SELECT * FROM (
  SELECT p."offset", p.user_id, p.gem_pack_id, p.price, g.price AS list_price,
         CASE WHEN g.gem_pack_id IS NULL THEN 'unknown_pack'
              WHEN p.price IS NULL THEN 'null_price'
              WHEN p.price <> g.price THEN 'different_price' END AS reason
  FROM purchases p LEFT JOIN gem_packs g ON p.gem_pack_id = g.gem_pack_id)
WHERE reason IS NOT NULL""")

UNKNOWN_PACK_EVENTS_SQL = with_decoded("""
SELECT gem_pack_id, count(*) FILTER (WHERE is_purchase)::BIGINT AS purchases,
       count(*) FILTER (WHERE NOT is_purchase)::BIGINT AS ads, min(arrived_at) AS first_arrived_at
FROM events WHERE gem_pack_id NOT IN (SELECT gem_pack_id FROM gem_packs)
GROUP BY gem_pack_id""")

CATALOGUE_SALES_SQL = with_decoded("""
SELECT g.gem_pack_id, g.pack_name, g.active, coalesce(s.n, 0)::BIGINT AS purchases,
       coalesce(s.revenue, 0.0) AS revenue, coalesce(s.n, 0) * g.price AS list_revenue
FROM gem_packs g LEFT JOIN (
  SELECT gem_pack_id, count(*) AS n, sum(price) AS revenue FROM purchases GROUP BY gem_pack_id
) s ON g.gem_pack_id = s.gem_pack_id""")
