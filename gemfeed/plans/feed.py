"""Jobs over the landed feed: decoding, quality, duplicates and the typed tables.

Each job takes a session and the folder that holds the tables
(``<root>/feed_lines.parquet`` ...), and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gemfeed.operators import decode, reports
from gemfeed.session import new_work_dir
from gemfeed.sources.sinks import write_table, write_text_lines
from gemfeed.sources.tables import read_feed_lines


def feed(spark: SparkSession, root: str) -> DataFrame:
    return read_feed_lines(spark, root)


def events(spark: SparkSession, root: str) -> DataFrame:
    """Valid decoded events of the feed."""
    return decode.valid_events(feed(spark, root))


def purchases(spark: SparkSession, root: str) -> DataFrame:
    return decode.purchases_from_events(events(spark, root))


def ads(spark: SparkSession, root: str) -> DataFrame:
    return decode.ads_from_events(events(spark, root))


def decoded_once(spark: SparkSession, root: str) -> DataFrame:
    """Valid events decoded once and written as a Parquet table under the checkpoint root.

    Jobs that read purchases *and* ads (the joins) would otherwise parse
    every JSON line once per branch.  The written table holds typed columns
    only, is read back with column pruning, and cuts the lineage, so a lost
    executor re-reads it instead of re-parsing the feed.
    """
    path = f"{new_work_dir(spark, 'decoded-events')}/events"
    events(spark, root).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def purchases_and_ads(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Typed purchases and ads from one decode of the feed."""
    shared = decoded_once(spark, root)
    return decode.purchases_from_events(shared), decode.ads_from_events(shared)


def decode_feed(spark: SparkSession, root: str) -> DataFrame:
    """Every landed line with ``is_bad`` and its typed fields; bad lines are flagged, not failed."""
    return decode.decode_feed(feed(spark, root))


def feed_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Lines per producer and defect reason."""
    return decode.quality_report(feed(spark, root))


def route_feed(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the purchases, ads and quarantine tables under ``out`` (one decode) and return them."""
    out = out or f"{new_work_dir(spark, 'routed-feed')}/routed"
    return decode.route_lines(feed(spark, root), out)


def quarantine_bad_lines(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Lines that do not decode, unchanged, with the reason.

    The feed is routed once: the quarantine table is written under ``out``
    (``kind=bad``) next to the purchases and ads that continue
    (``kind=purchase`` and ``kind=ad``).
    """
    routed = route_feed(spark, root, out)
    return routed.where(routed["kind"] == "bad").select("offset", "producer", "arrived_at", "line", "reason")


def typed_purchases(spark: SparkSession, root: str) -> DataFrame:
    """The ``purchases`` table, also registered as the SQL view ``purchases``."""
    result = decode.typed_purchases(feed(spark, root))
    result.createOrReplaceTempView("purchases")
    return result


def typed_ads(spark: SparkSession, root: str) -> DataFrame:
    """The ``ads`` table, also registered as the SQL view ``ads``."""
    result = decode.typed_ads(feed(spark, root))
    result.createOrReplaceTempView("ads")
    return result


def encode_feed(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Canonical JSON line of every valid row, written as newline-delimited text files.

    The lines go to ``out/lines`` (text, the feed format) and, with their
    offsets, to ``out/encoded`` (Parquet), which is returned.
    """
    out = out or new_work_dir(spark, "encode_feed")
    return write_lines(decode.encode_feed(feed(spark, root)), out)


def write_lines(lines: DataFrame, out: str) -> DataFrame:
    """Write a DataFrame with a ``line`` column to ``out/encoded`` (Parquet) and ``out/lines`` (text).

    The Parquet copy is written first and the text files from it, so the
    lines are computed once; the Parquet copy is returned.
    """
    spark = lines.sparkSession
    write_table(lines, f"{out}/encoded")
    written = spark.read.parquet(f"{out}/encoded")
    write_text_lines(written, "line", f"{out}/lines")
    return written


def feed_head_budget(spark: SparkSession, root: str, n: int = 10000) -> DataFrame:
    """The first ``n`` valid events in arrival order."""
    return reports.feed_head(events(spark, root), n)


def feed_events_once(spark: SparkSession, root: str) -> DataFrame:
    """The feed's events without those that were landed or sent again."""
    return reports.events_once(decode.classify_lines(feed(spark, root)))


def redelivered_lines(spark: SparkSession, root: str) -> DataFrame:
    return reports.redelivered_lines(feed(spark, root))


def replayed_offsets(spark: SparkSession, root: str) -> DataFrame:
    return reports.replayed_offsets(feed(spark, root))


def producer_mix(spark: SparkSession, root: str) -> DataFrame:
    return reports.producer_mix(decode.classify_lines(feed(spark, root)))


def late_arrival_hourly(spark: SparkSession, root: str, threshold_seconds: float = 60.0) -> DataFrame:
    return reports.late_arrival_hourly(events(spark, root), threshold_seconds)


def producer_clock_skew_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Per producer and hour, how many events carried a time ahead of their arrival."""
    return reports.producer_clock_skew_hourly(events(spark, root))


def producer_lag_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return reports.producer_lag_quantiles(events(spark, root))


def heavy_users_approx(spark: SparkSession, root: str, share: float = 0.01) -> DataFrame:
    return reports.heavy_users(events(spark, root), share)


def user_pack_activity(spark: SparkSession, root: str) -> DataFrame:
    return reports.user_pack_activity(events(spark, root))


def top_spenders(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    return reports.top_spenders(purchases(spark, root), k)


def pack_buyers_daily(spark: SparkSession, root: str) -> DataFrame:
    return reports.pack_buyers_daily(purchases(spark, root))


def pack_ad_reach_daily(spark: SparkSession, root: str) -> DataFrame:
    return reports.pack_ad_reach_daily(ads(spark, root))


# Reference SQL (DuckDB) for the jobs above, over tables registered under their names.
# Every line decoded as the Spark decoder does: reason, is_bad and the typed fields.
DECODED_FEED_SQL = r"""
WITH trimmed AS (
  SELECT "offset", producer, arrived_at, line,
         trim(line, ' ' || chr(9) || chr(13) || chr(10)) AS t
  FROM feed_lines
), parsed AS (
  SELECT *, CASE WHEN json_valid('[' || t || ']') THEN json('[' || t || ']') END AS w
  FROM trimmed
), typed AS (
  SELECT *, json_type(w, '$[0]') AS k0,
         json_type(w, '$[0].userID') AS ku, json_type(w, '$[0].gemPackID') AS kg,
         json_type(w, '$[0].time') AS kt, json_type(w, '$[0].price') AS kp
  FROM parsed
), classified AS (
  SELECT *, CASE
      WHEN t = '' THEN 'empty'
      WHEN w IS NULL OR json_array_length(w) <> 1 THEN 'not_json'
      WHEN k0 <> 'OBJECT' THEN 'not_object'
      WHEN ku IS NULL OR kg IS NULL OR kt IS NULL THEN 'missing_field'
      WHEN ku NOT IN ('UBIGINT', 'BIGINT') OR kg NOT IN ('UBIGINT', 'BIGINT')
        OR kt NOT IN ('UBIGINT', 'BIGINT', 'DOUBLE')
        OR (kp IS NOT NULL AND kp NOT IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'NULL')) THEN 'bad_type'
      ELSE 'ok' END AS reason
  FROM typed
)
SELECT "offset", producer, arrived_at, line, reason, reason <> 'ok' AS is_bad,
       CASE WHEN reason = 'ok' THEN kp IS NOT NULL END AS is_purchase,
       CASE WHEN reason = 'ok' THEN json_extract(w, '$[0].userID')::BIGINT END AS user_id,
       CASE WHEN reason = 'ok' THEN json_extract(w, '$[0].gemPackID')::BIGINT END AS gem_pack_id,
       CASE WHEN reason = 'ok' THEN json_extract(w, '$[0].price')::DOUBLE END AS price,
       CASE WHEN reason = 'ok' THEN to_timestamp(0) + to_microseconds(
            trunc(json_extract(w, '$[0].time')::DOUBLE * 1000)::BIGINT * 1000) END AS event_time
FROM classified
"""


def with_decoded(select_sql: str) -> str:
    """Reference SQL with CTEs ``decoded``, ``events`` (valid rows), ``purchases`` and ``ads``."""
    return f"""
WITH decoded AS ({DECODED_FEED_SQL}),
events AS (SELECT * FROM decoded WHERE reason = 'ok'),
purchases AS (SELECT "offset", user_id, gem_pack_id, price, event_time AS purchase_time,
                     arrived_at AS process_time FROM events WHERE is_purchase),
ads AS (SELECT "offset", user_id, gem_pack_id, event_time AS ad_time,
               arrived_at AS process_time FROM events WHERE NOT is_purchase)
{select_sql}
"""


DECODE_FEED_SQL = with_decoded("""
SELECT "offset", producer, arrived_at, line, is_bad, is_purchase, user_id, gem_pack_id, price, event_time
FROM decoded""")

FEED_QUALITY_REPORT_SQL = with_decoded("""
SELECT producer, reason, count(*)::BIGINT AS lines FROM decoded GROUP BY ALL""")

QUARANTINE_BAD_LINES_SQL = with_decoded("""
SELECT "offset", producer, arrived_at, line, reason FROM decoded WHERE reason <> 'ok'""")

TYPED_PURCHASES_SQL = with_decoded("""
SELECT user_id, gem_pack_id, price, purchase_time, process_time FROM purchases""")

TYPED_ADS_SQL = with_decoded("""
SELECT user_id, gem_pack_id, ad_time, process_time FROM ads""")

FEED_HEAD_BUDGET_SQL = with_decoded("""
SELECT row_number() OVER (ORDER BY arrived_at, "offset")::BIGINT AS seq, "offset", arrived_at, user_id,
       gem_pack_id, is_purchase, price, event_time
FROM events ORDER BY arrived_at, "offset" LIMIT 10000""")

FEED_EVENTS_ONCE_SQL = with_decoded("""
SELECT "offset", producer, arrived_at AS process_time, user_id, gem_pack_id, is_purchase, price, event_time
FROM events QUALIFY row_number() OVER (PARTITION BY line ORDER BY "offset") = 1""")

REDELIVERED_LINES_SQL = """
SELECT line, count(DISTINCT "offset")::BIGINT AS copies, min("offset") AS first_offset,
       min(arrived_at) AS first_arrived_at
FROM feed_lines GROUP BY line HAVING count(DISTINCT "offset") >= 2"""

REPLAYED_OFFSETS_SQL = """
SELECT "offset", count(*)::BIGINT AS landings, min(arrived_at) AS arrived_at
FROM feed_lines GROUP BY "offset" HAVING count(*) >= 2"""

PRODUCER_MIX_SQL = with_decoded("""
SELECT producer, count(*)::BIGINT AS lines,
       count(*) FILTER (WHERE reason = 'ok')::BIGINT AS valid,
       count(*) FILTER (WHERE reason = 'ok' AND is_purchase)::BIGINT AS purchases,
       count(*) FILTER (WHERE reason = 'ok' AND NOT is_purchase)::BIGINT AS ads,
       CASE WHEN count(*) FILTER (WHERE reason = 'ok') > 0 THEN
         (count(*) FILTER (WHERE reason = 'ok' AND is_purchase))::DOUBLE
         / count(*) FILTER (WHERE reason = 'ok') END AS purchase_share
FROM decoded GROUP BY producer""")

LATE_ARRIVAL_HOURLY_SQL = with_decoded("""
SELECT to_timestamp(0) + to_microseconds(epoch_us(arrived_at) // 3600000000 * 3600000000) AS hour,
       count(*)::BIGINT AS events,
       count(*) FILTER (WHERE (epoch_ms(arrived_at) - epoch_ms(event_time)) / 1000.0 > 60)::BIGINT AS late,
       count(*) FILTER (WHERE (epoch_ms(arrived_at) - epoch_ms(event_time)) / 1000.0 < 0)::BIGINT AS early,
       max((epoch_ms(arrived_at) - epoch_ms(event_time)) / 1000.0) AS max_lag_seconds
FROM events GROUP BY 1""")

USER_PACK_ACTIVITY_SQL = with_decoded("""
SELECT user_id, gem_pack_id,
       count(*) FILTER (WHERE NOT is_purchase)::BIGINT AS ads,
       count(*) FILTER (WHERE is_purchase)::BIGINT AS purchases,
       coalesce(sum(price) FILTER (WHERE is_purchase), 0.0) AS revenue,
       min(event_time) AS first_event_time, max(event_time) AS last_event_time
FROM events GROUP BY ALL""")

TOP_SPENDERS_SQL = with_decoded("""
SELECT row_number() OVER (ORDER BY round(revenue, 2) DESC, user_id)::INTEGER AS rank, user_id, revenue, purchases
FROM (SELECT user_id, coalesce(sum(price), 0.0) AS revenue, count(*)::BIGINT AS purchases
      FROM purchases GROUP BY user_id)
ORDER BY rank LIMIT 100""")

PACK_BUYERS_DAILY_SQL = with_decoded("""
SELECT (process_time AT TIME ZONE 'UTC')::DATE AS day, gem_pack_id,
       count(DISTINCT user_id)::BIGINT AS buyers, count(*)::BIGINT AS purchases
FROM purchases GROUP BY ALL""")

HEAVY_USERS_SQL = with_decoded("""
SELECT user_id, count(*)::BIGINT AS lines FROM events GROUP BY user_id
HAVING count(*) > 0.01 * (SELECT count(*) FROM events)""")

PRODUCER_CLOCK_SKEW_HOURLY_SQL = with_decoded("""
SELECT producer, to_timestamp(0) + to_microseconds(epoch_us(arrived_at) // 3600000000 * 3600000000) AS hour,
       count(*)::BIGINT AS events,
       count(*) FILTER (WHERE epoch_ms(arrived_at) < epoch_ms(event_time))::BIGINT AS ahead,
       (count(*) FILTER (WHERE epoch_ms(arrived_at) < epoch_ms(event_time)))::DOUBLE / count(*) AS ahead_share,
       max((epoch_ms(event_time) - epoch_ms(arrived_at)) / 1000.0)
         FILTER (WHERE epoch_ms(arrived_at) < epoch_ms(event_time)) AS max_lead_seconds
FROM events GROUP BY 1, 2""")
