"""Aggregation-mode jobs: revenue per pack per tumbling window and the staleness of each result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gemfeed.operators import windows
from gemfeed.sources.sinks import write_table, write_text_lines
from gemfeed.plans.feed import events, purchases, with_decoded


def pack_window_revenue(spark: SparkSession, root: str, size: str = "4 seconds", offset: str | int = 0) -> DataFrame:
    return windows.window_revenue(purchases(spark, root), size, offset)


def pack_window_latest_times(spark: SparkSession, root: str, size: str = "4 seconds") -> DataFrame:
    return windows.window_latest_times(purchases(spark, root), size)


def pack_window_latency(spark: SparkSession, root: str, size: str = "4 seconds", emit_time=None) -> DataFrame:
    return windows.window_latency(purchases(spark, root), size, emit_time=emit_time)


def pack_window_result_json(spark: SparkSession, root: str) -> DataFrame:
    return windows.window_result_json(purchases(spark, root))


def pack_window_revenue_event_time(spark: SparkSession, root: str, size: str = "4 seconds",
                                   offset: str | int = 0) -> DataFrame:
    return windows.window_revenue_event_time(purchases(spark, root), size, offset)


def tumble_rows(spark: SparkSession, root: str, size: str = "4 seconds", offset: str | int = 0) -> DataFrame:
    return windows.tumble_rows(events(spark, root), size, offset)


def pack_revenue_hourly(spark: SparkSession, root: str) -> DataFrame:
    return windows.revenue_hourly(purchases(spark, root))


def pack_revenue_totals(spark: SparkSession, root: str) -> DataFrame:
    return windows.revenue_totals(purchases(spark, root))


def latency_hourly(spark: SparkSession, root: str) -> DataFrame:
    return windows.latency_hourly(windows.window_latency(purchases(spark, root)))


def latency_percentiles_approx(spark: SparkSession, root: str) -> DataFrame:
    return windows.latency_percentiles(windows.window_latency(purchases(spark, root)))


def pack_revenue_results(spark: SparkSession, root: str, size: str = "4 seconds",
                         time_col: str = "process_time") -> DataFrame:
    """Full window results (revenue, latest times, latencies at the window end) over the whole feed."""
    res = windows.window_results(purchases(spark, root), size, time_col=time_col)
    return res.select("window_start", "window_end", "gem_pack_id", "revenue", "max_event_time",
                      "max_process_time", "event_time_latency", "processing_time_latency")


def pack_revenue_backfill(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Batch rerun of the aggregation; with ``out`` it replaces ``out/results`` and ``out/json``.

    Writing uses overwrite mode, so running the job twice leaves one copy of
    the output, not two.
    """
    results = pack_revenue_results(spark, root)
    if out is None:
        from gemfeed.session import new_work_dir
        out = new_work_dir(spark, "pack_revenue_backfill")
    write_table(results, f"{out}/results")
    written = spark.read.parquet(f"{out}/results")
    json_rows = written.withColumn("emit_time", written["window_end"])
    write_text_lines(json_rows.select(windows.result_json(json_rows).alias("result")), "result", f"{out}/json")
    return written


# Reference SQL (DuckDB) for the jobs above, with their default parameters.
def tumble_start_sql(col: str, size_us: int) -> str:
    """Epoch-aligned tumbling window start of a timestamp column, as SQL."""
    us = f"epoch_us({col})"
    return f"(to_timestamp(0) + to_microseconds({us} - ((({us} % {size_us}) + {size_us}) % {size_us})))"


_FOUR_S = 4_000_000
_HOUR = 3_600_000_000

WINDOW_RESULTS_SQL_BODY = f"""
SELECT window_start, window_start + to_microseconds({_FOUR_S}) AS window_end, gem_pack_id,
       coalesce(sum(price), 0.0) AS revenue, count(*)::BIGINT AS purchases,
       greatest(max(purchase_time), to_timestamp(0)) AS max_event_time,
       max(process_time) AS max_process_time
FROM (SELECT *, {tumble_start_sql('process_time', _FOUR_S)} AS window_start FROM purchases)
GROUP BY window_start, gem_pack_id"""

_LATENCY = """
(epoch_ms(window_end) - epoch_ms(max_event_time)) / 1000.0 AS event_time_latency,
(epoch_ms(window_end) - epoch_ms(max_process_time)) / 1000.0 AS processing_time_latency"""

PACK_WINDOW_REVENUE_SQL = with_decoded(f"""
SELECT window_start, window_end, gem_pack_id, revenue FROM ({WINDOW_RESULTS_SQL_BODY})""")

PACK_WINDOW_LATEST_TIMES_SQL = with_decoded(f"""
SELECT window_start, window_end, gem_pack_id, max_event_time, max_process_time
FROM ({WINDOW_RESULTS_SQL_BODY})""")

PACK_WINDOW_LATENCY_SQL = with_decoded(f"""
SELECT window_start, gem_pack_id, window_end AS emit_time, {_LATENCY} FROM ({WINDOW_RESULTS_SQL_BODY})""")

PACK_REVENUE_RESULTS_SQL = with_decoded(f"""
SELECT window_start, window_end, gem_pack_id, revenue, max_event_time, max_process_time, {_LATENCY}
FROM ({WINDOW_RESULTS_SQL_BODY})""")

PACK_REVENUE_UPSERT_SQL = with_decoded(f"""
SELECT window_start, window_end, gem_pack_id, revenue, purchases, max_event_time, max_process_time
FROM ({WINDOW_RESULTS_SQL_BODY})""")

PACK_WINDOW_REVENUE_EVENT_TIME_SQL = with_decoded(f"""
SELECT window_start, window_start + to_microseconds({_FOUR_S}) AS window_end, gem_pack_id,
       coalesce(sum(price), 0.0) AS revenue, max(process_time) AS max_process_time
FROM (SELECT *, {tumble_start_sql('purchase_time', _FOUR_S)} AS window_start FROM purchases)
GROUP BY window_start, gem_pack_id""")

TUMBLE_ROWS_SQL = with_decoded(f"""
SELECT "offset", is_purchase, user_id, gem_pack_id, price, event_time, arrived_at AS process_time,
       {tumble_start_sql('arrived_at', _FOUR_S)} AS window_start,
       {tumble_start_sql('arrived_at', _FOUR_S)} + to_microseconds({_FOUR_S}) AS window_end
FROM events""")

PACK_REVENUE_HOURLY_SQL = with_decoded(f"""
SELECT {tumble_start_sql('process_time', _HOUR)} AS window_start, gem_pack_id,
       coalesce(sum(price), 0.0) AS revenue, count(*)::BIGINT AS purchases,
       count(*) FILTER (WHERE price IS NULL)::BIGINT AS null_prices
FROM purchases GROUP BY ALL""")

PACK_REVENUE_TOTALS_SQL = with_decoded("""
SELECT gem_pack_id, coalesce(sum(price), 0.0) AS revenue, count(*)::BIGINT AS purchases
FROM purchases GROUP BY gem_pack_id""")

LATENCY_HOURLY_SQL = with_decoded(f"""
SELECT {tumble_start_sql('window_end', _HOUR)} AS hour, count(*)::BIGINT AS results,
       avg(event_time_latency) AS avg_event_time_latency, max(event_time_latency) AS max_event_time_latency,
       avg(processing_time_latency) AS avg_processing_time_latency,
       max(processing_time_latency) AS max_processing_time_latency
FROM (SELECT window_end, {_LATENCY} FROM ({WINDOW_RESULTS_SQL_BODY}))
GROUP BY 1""")
