"""Tumbling-window revenue per gem pack, and how stale each window result is.

Inputs are typed purchase rows (``purchases_from_events``) with a time column
to window on: ``process_time`` (arrival, the default) or ``purchase_time``
(the event's own time).  Each group is one shuffle on (window, pack) after a
map-side partial aggregation, so a hot pack costs one partial row per task,
not one row per purchase.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gemfeed.functions.time import (floor_at_epoch, seconds_between, timestamp_to_epoch_seconds,
                                    tumble_end, tumble_start, utc_hour)

DEFAULT_SIZE = "4 seconds"


def tumble(df: DataFrame, time_col: str, size: str = DEFAULT_SIZE, offset: str | int = 0) -> DataFrame:
    """Attach ``window_start`` and ``window_end`` of the tumbling window holding ``time_col``."""
    start = tumble_start(F.col(time_col), size, offset)
    return df.withColumn("window_start", start).withColumn("window_end", tumble_end(F.col("window_start"), size))


def revenue_sum(price: Column) -> Column:
    """Sum of non-null prices, 0.0 when there are none."""
    return F.coalesce(F.sum(price), F.lit(0.0))


def window_aggregates(purchases: DataFrame, time_col: str = "process_time", size: str = DEFAULT_SIZE,
                      offset: str | int = 0) -> DataFrame:
    """Revenue, purchase count and the two latest times per window and pack."""
    windowed = tumble(purchases, time_col, size, offset)
    return windowed.groupBy("window_start", "window_end", "gem_pack_id").agg(
        revenue_sum(F.col("price")).alias("revenue"),
        F.count(F.lit(1)).alias("purchases"),
        F.count_if(F.col("price").isNull()).alias("null_prices"),
        F.max("purchase_time").alias("_max_event_time"),
        F.max("process_time").alias("max_process_time"),
    ).withColumn("max_event_time", floor_at_epoch(F.col("_max_event_time"))).drop("_max_event_time")


def window_revenue(purchases: DataFrame, size: str = DEFAULT_SIZE, offset: str | int = 0,
                   time_col: str = "process_time") -> DataFrame:
    agg = window_aggregates(purchases, time_col, size, offset)
    return agg.select("window_start", "window_end", "gem_pack_id", "revenue")


def window_latest_times(purchases: DataFrame, size: str = DEFAULT_SIZE, offset: str | int = 0,
                        time_col: str = "process_time") -> DataFrame:
    agg = window_aggregates(purchases, time_col, size, offset)
    return agg.select("window_start", "window_end", "gem_pack_id", "max_event_time", "max_process_time")


def with_latency(results: DataFrame, emit_time: Column | None = None) -> DataFrame:
    """Add ``emit_time`` (default: the window end) and the two latencies in seconds, unclamped."""
    emit = emit_time if emit_time is not None else F.col("window_end")
    return (results.withColumn("emit_time", emit)
            .withColumn("event_time_latency", seconds_between(F.col("emit_time"), F.col("max_event_time")))
            .withColumn("processing_time_latency",
                        seconds_between(F.col("emit_time"), F.col("max_process_time"))))


def window_results(purchases: DataFrame, size: str = DEFAULT_SIZE, offset: str | int = 0,
                   time_col: str = "process_time", emit_time: Column | None = None) -> DataFrame:
    """Full window result: revenue, counts, latest times and latencies."""
    return with_latency(window_aggregates(purchases, time_col, size, offset), emit_time)


def window_latency(purchases: DataFrame, size: str = DEFAULT_SIZE, offset: str | int = 0,
                   emit_time: Column | None = None) -> DataFrame:
    res = window_results(purchases, size, offset, emit_time=emit_time)
    return res.select("window_start", "gem_pack_id", "emit_time", "event_time_latency",
                      "processing_time_latency")


def result_json(results: DataFrame) -> Column:
    """The five-key JSON result the aggregation job writes for one window and pack."""
    return F.to_json(F.struct(
        F.col("gem_pack_id").alias("gemPackID"),
        F.col("revenue").alias("price"),
        timestamp_to_epoch_seconds(F.col("emit_time")).alias("end"),
        F.col("event_time_latency").alias("event time latency"),
        F.col("processing_time_latency").alias("processing time latency"),
    ), {"ignoreNullFields": "false"})


def window_result_json(purchases: DataFrame, size: str = DEFAULT_SIZE) -> DataFrame:
    res = window_results(purchases, size)
    return res.select("window_start", "gem_pack_id", result_json(res).alias("result"))


def window_revenue_event_time(purchases: DataFrame, size: str = DEFAULT_SIZE,
                              offset: str | int = 0) -> DataFrame:
    """Revenue per window of the event's own time; late rows still count."""
    agg = window_aggregates(purchases, "purchase_time", size, offset)
    return agg.select("window_start", "window_end", "gem_pack_id", "revenue", "max_process_time")


def tumble_rows(events: DataFrame, size: str = DEFAULT_SIZE, offset: str | int = 0) -> DataFrame:
    """Every valid purchase and ad with the bounds of its arrival-time window, without aggregating."""
    rows = events.select("offset", "is_purchase", "user_id", "gem_pack_id", "price", "event_time",
                         F.col("arrived_at").alias("process_time"))
    return tumble(rows, "process_time", size, offset)


def revenue_hourly(purchases: DataFrame) -> DataFrame:
    agg = window_aggregates(purchases, "process_time", "1 hour")
    return agg.select("window_start", "gem_pack_id", "revenue", "purchases", "null_prices")


def revenue_totals(purchases: DataFrame) -> DataFrame:
    return purchases.groupBy("gem_pack_id").agg(
        revenue_sum(F.col("price")).alias("revenue"), F.count(F.lit(1)).alias("purchases"))


def latency_hourly(latencies: DataFrame) -> DataFrame:
    """Per UTC hour of the window end: result count and mean and maximum of both latencies."""
    with_end = latencies.withColumn("hour", utc_hour(F.col("emit_time")))
    return with_end.groupBy("hour").agg(
        F.count(F.lit(1)).alias("results"),
        F.avg("event_time_latency").alias("avg_event_time_latency"),
        F.max("event_time_latency").alias("max_event_time_latency"),
        F.avg("processing_time_latency").alias("avg_processing_time_latency"),
        F.max("processing_time_latency").alias("max_processing_time_latency"),
    )


def latency_percentiles(latencies: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50/p95/p99 of event-time latency per pack (relative rank error 1/accuracy)."""
    return latencies.groupBy("gem_pack_id").agg(
        F.count(F.lit(1)).alias("windows"),
        F.percentile_approx("event_time_latency", [0.5, 0.95, 0.99], accuracy).alias("_q"),
    ).select("gem_pack_id", "windows", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"),
             F.col("_q")[2].alias("p99"))


def tumble_view_sql(spark, view: str, time_col: str = "process_time", size: str = DEFAULT_SIZE) -> DataFrame:
    """SQL over a registered view: every row with the tumbling window holding ``time_col``.

    Works on batch and streaming views; a watermark declared on the view
    before it was registered carries over to the result.
    """
    return spark.sql(f"SELECT *, window({time_col}, '{size}') AS window FROM {view}")
