"""Dataset jobs: synthetic runs, the card trace replay and the merged event table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from gemfeed.functions.draws import check_probabilities
from gemfeed.functions.feed_json import encode_event
from gemfeed.operators import datasets as ds
from gemfeed.operators import windows
from gemfeed.plans.feed import events, with_decoded, write_lines
from gemfeed.session import new_work_dir
from gemfeed.sources.tables import read_feed_runs, read_txn_trace
from gemfeed.sources.trace import read_trace_csv, write_trace_csv

DEFAULT_SEED = 7


def run_settings_check(spark: SparkSession, root: str) -> DataFrame:
    return ds.run_settings_check(read_feed_runs(spark, root))


def synthetic_events(spark: SparkSession, root: str) -> DataFrame:
    return ds.synthetic_events(read_feed_runs(spark, root))


def synthetic_feed_export(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Synthetic events as feed lines, written as newline-delimited text files under ``out/lines``."""
    ev = synthetic_events(spark, root)
    from pyspark.sql import functions as F
    lines = ev.select("run_id", "event_no", encode_event(
        F.col("user_id"), F.col("gem_pack_id"), F.col("is_purchase"), F.col("price"),
        F.col("event_time")).alias("line"))
    return write_lines(lines, out or new_work_dir(spark, "synthetic_feed_export"))


def trace_csv_rows(spark: SparkSession, root: str) -> DataFrame:
    """The trace's rows, written as CSV files with a header and read back from them."""
    path = f"{new_work_dir(spark, 'trace_csv_rows')}/trace"
    write_trace_csv(read_txn_trace(spark, root), path)
    return read_trace_csv(spark, path)


def trace_csv_replay_revenue(spark: SparkSession, root: str, start: dt.datetime = ds.DEFAULT_TRACE_START,
                             size: str = "4 seconds") -> DataFrame:
    """Revenue per pack and window if every transaction of the trace's CSV file were a purchase."""
    sums = windows.window_aggregates(ds.trace_purchases(trace_csv_rows(spark, root), start), size=size)
    return sums.select("window_start", "window_end", "gem_pack_id", "revenue", "purchases")


def trace_clean(spark: SparkSession, root: str) -> DataFrame:
    return ds.trace_clean(read_txn_trace(spark, root))


def trace_tick_rows(spark: SparkSession, root: str) -> DataFrame:
    return ds.trace_tick_rows(read_txn_trace(spark, root))


def trace_horizon(spark: SparkSession, root: str) -> DataFrame:
    return ds.trace_horizon(read_txn_trace(spark, root))


def trace_tick_load(spark: SparkSession, root: str) -> DataFrame:
    return ds.trace_tick_load(read_txn_trace(spark, root))


def weighted_kind_label(spark: SparkSession, root: str, seed: int = DEFAULT_SEED, p_purchase: float = 0.5,
                        p_ad: float | None = None) -> DataFrame:
    return ds.weighted_kind_label(read_txn_trace(spark, root), seed, p_purchase, p_ad)


def trace_to_events(spark: SparkSession, root: str, seed: int = DEFAULT_SEED, p_purchase: float = 0.5,
                    p_ad: float | None = None, start: dt.datetime = ds.DEFAULT_TRACE_START) -> DataFrame:
    return ds.trace_to_events(read_txn_trace(spark, root), seed, p_purchase, p_ad, start)


def trace_feed_export(spark: SparkSession, root: str, out: str | None = None, seed: int = DEFAULT_SEED,
                      p_purchase: float = 0.5, p_ad: float | None = None,
                      start: dt.datetime = ds.DEFAULT_TRACE_START) -> DataFrame:
    """Trace events as feed lines, written as newline-delimited text files under ``out/lines``.

    Fails before reading anything when the probabilities do not sum to 1.
    """
    check_probabilities(p_purchase, 1.0 - p_purchase if p_ad is None else p_ad)
    from pyspark.sql import functions as F
    ev = trace_to_events(spark, root, seed, p_purchase, p_ad, start)
    lines = ev.select(encode_event(F.col("user_id"), F.col("gem_pack_id"), F.col("is_purchase"),
                                   F.col("price"), F.col("event_time")).alias("line"))
    return write_lines(lines, out or new_work_dir(spark, "trace_feed_export")).select("line")


def merge_event_sources(spark: SparkSession, root: str) -> DataFrame:
    return ds.merge_event_sources(events(spark, root), synthetic_events(spark, root))


# Reference SQL (DuckDB) for the jobs above.
RUN_SETTINGS_CHECK_SQL = """
SELECT run_id, reason IS NULL AS valid, reason,
       CASE WHEN reason IS NULL THEN producers::BIGINT * ((rate::BIGINT + producers - 1) // producers) END
         AS effective_rate
FROM (SELECT *, CASE
        WHEN budget <= 0 THEN 'bad_budget'
        WHEN rate <= 0 THEN 'bad_rate'
        WHEN producers <= 0 THEN 'bad_producers'
        WHEN NOT (p_purchase BETWEEN 0 AND 1) OR NOT (p_ad BETWEEN 0 AND 1)
          OR abs(p_purchase + p_ad - 1) > 1e-9 THEN 'bad_probabilities'
        WHEN salt IS NULL THEN 'no_salt' END AS reason
      FROM feed_runs)"""


def _draw_sql(field: str) -> str:
    return (f"(('0x' || substr(md5(salt::VARCHAR || ':{field}:' || i::VARCHAR), 1, 8))::BIGINT"
            f" / 4294967296.0)")


SYNTHETIC_EVENTS_BODY_SQL = f"""
SELECT run_id, i AS event_no, floor(10 * {_draw_sql('user')})::INTEGER AS user_id,
       floor(5 * {_draw_sql('pack')})::INTEGER AS gem_pack_id,
       {_draw_sql('kind')} < p_purchase AS is_purchase,
       CASE WHEN {_draw_sql('kind')} < p_purchase THEN floor(5 * {_draw_sql('pack')}) + 1.0 END AS price,
       started_at + to_microseconds((i * 1000 // effective_rate) * 1000) AS event_time
FROM (SELECT r.*, c.effective_rate FROM feed_runs r JOIN ({RUN_SETTINGS_CHECK_SQL}) c USING (run_id)
      WHERE c.valid) runs, range(runs.budget) t(i)"""

SYNTHETIC_EVENTS_SQL = SYNTHETIC_EVENTS_BODY_SQL

TRACE_CSV_ROWS_SQL = 'SELECT user_id, gem_pack_id, price, "time" FROM txn_trace'

TRACE_CLEAN_SQL = """
SELECT user_id, gem_pack_id, price, "time", reason IS NULL AS usable, reason
FROM (SELECT *, CASE WHEN user_id IS NULL OR gem_pack_id IS NULL THEN 'null_key'
                     WHEN "time" IS NULL THEN 'null_time'
                     WHEN "time" < 0 OR "time" <> floor("time") THEN 'not_tick' END AS reason
      FROM txn_trace)"""

TRACE_TICK_ROWS_SQL = """
SELECT user_id, gem_pack_id, price, "time", "time"::BIGINT AS tick FROM txn_trace
WHERE "time" IS NOT NULL AND "time" >= 0 AND "time" = floor("time")"""

TRACE_HORIZON_SQL = """
SELECT max("time") AS max_time,
       CASE WHEN max("time") >= 0 THEN floor(max("time"))::BIGINT + 1 ELSE 0 END AS ticks
FROM txn_trace"""

TRACE_TICK_LOAD_SQL = f"""
SELECT tick, count(*)::BIGINT AS rows, coalesce(sum(price), 0.0) AS amount
FROM ({TRACE_TICK_ROWS_SQL}) GROUP BY tick"""

TRACE_CSV_REPLAY_REVENUE_SQL = f"""
SELECT window_start, window_start + INTERVAL 4 SECOND AS window_end, gem_pack_id,
       coalesce(sum(price), 0.0) AS revenue, count(*) AS purchases
FROM (SELECT *, TIMESTAMPTZ '2026-03-02 00:00:00+00' + to_seconds("time"::BIGINT // 4 * 4) AS window_start
      FROM ({TRACE_CLEAN_SQL}) WHERE usable)
GROUP BY ALL"""

MERGE_EVENT_SOURCES_SQL = with_decoded(f"""
SELECT 'feed' AS source, NULL::BIGINT AS run_id, user_id, gem_pack_id, is_purchase, price, event_time
FROM events
UNION ALL
SELECT 'run' AS source, run_id, user_id::BIGINT, gem_pack_id::BIGINT, is_purchase, price, event_time
FROM ({SYNTHETIC_EVENTS_BODY_SQL})""")
