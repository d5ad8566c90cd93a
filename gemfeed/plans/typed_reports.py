"""All joins and reports from the typed tables of one decode, each written as its own table, with control totals."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from gemfeed.operators import joins, reports, windows
from gemfeed.session import new_work_dir
from gemfeed.sources.tables import FEED_LINES, read_gem_packs, stream_table
from gemfeed.streaming import jobs
from gemfeed.streaming.batch_table import PART


def report_plans(purchases: DataFrame, ads: DataFrame, bought: DataFrame, packs: DataFrame) -> dict[str, Callable[[], DataFrame]]:
    """Every join and report by name, from the tables that ``feed_split_job`` writes.

    ``bought`` holds the ads of ``joins.ads_of_bought_packs``, which the joins that start from purchases read.
    """
    events = purchases.withColumnRenamed("purchase_time", "event_time").withColumn("is_purchase", F.lit(True)).unionByName(
        ads.withColumnRenamed("ad_time", "event_time").withColumn("is_purchase", F.lit(False)), allowMissingColumns=True)
    latencies = windows.window_latency(purchases)
    priced = lambda: joins.price_lookup(purchases, packs)
    return {
        "purchase_ad_join_all_time": lambda: joins.join_all_time(purchases, bought),
        "purchase_ad_window_join": lambda: joins.join_windowed(purchases, bought),
        "purchase_ad_window_join_event_time": lambda: joins.join_windowed(
            purchases, bought, purchase_time_col="purchase_time", ad_time_col="ad_time"),
        "last_ad_before_purchase": lambda: joins.last_ad_before(purchases, bought),
        "ad_to_purchase_conversion": lambda: joins.ad_conversion(purchases, ads),
        "purchase_price_lookup": priced,
        "price_mismatches": lambda: joins.price_mismatches(priced()),
        "unknown_pack_events": lambda: reports.unknown_pack_events(events, packs),
        "catalogue_sales": lambda: joins.catalogue_sales(purchases, packs),
        "join_fanout_by_pack": lambda: joins.join_fanout(purchases, bought),
        "pack_ad_match_rate": lambda: joins.window_match_rate(purchases, bought),
        "user_pack_activity": lambda: reports.user_pack_activity(events),
        "top_spenders": lambda: reports.top_spenders(purchases),
        "pack_buyers_daily": lambda: reports.pack_buyers_daily(purchases),
        "pack_ad_reach_daily": lambda: reports.pack_ad_reach_daily(ads),
        "heavy_users_approx": lambda: reports.heavy_users(events),
        "pack_window_revenue": lambda: windows.window_revenue(purchases),
        "pack_window_revenue_event_time": lambda: windows.window_revenue_event_time(purchases),
        "pack_revenue_hourly": lambda: windows.revenue_hourly(purchases),
        "pack_revenue_totals": lambda: windows.revenue_totals(purchases),
        "latency_hourly": lambda: windows.latency_hourly(latencies),
        "latency_percentiles_approx": lambda: windows.latency_percentiles(latencies),
        "late_arrival_hourly": lambda: reports.late_arrival_hourly(events, 60.0),
    }


def write_with_totals(report: DataFrame, path: str) -> dict[str, float | int | None]:
    """Write a report and return its number of rows and its revenue, counted while it is written."""
    revenue = F.coalesce(F.sum("revenue"), F.lit(0.0)) if "revenue" in report.columns else F.lit(None).cast("double")
    seen = Observation()
    report.observe(seen, F.count(F.lit(1)).alias("rows"), revenue.alias("revenue")).write.parquet(path, compression="zstd")
    return {"rows": seen.get["rows"], "revenue": seen.get["revenue"]}


def typed_split_tables_read(spark: SparkSession, root: str) -> DataFrame:
    """Decode the feed once into typed tables, refresh every join and report from them, and list control totals."""
    work = new_work_dir(spark, "typed_split_tables_read")
    jobs.feed_split_job(stream_table(spark, root, FEED_LINES), f"{work}/typed", f"{work}/checkpoint")
    purchases, ads, _ = (table.read().drop(PART) for table in jobs.split_tables(spark, f"{work}/typed"))
    joins.ads_of_bought_packs(purchases, ads).write.parquet(f"{work}/bought", compression="zstd")
    bought = spark.read.parquet(f"{work}/bought")
    totals = [(name, *write_with_totals(plan(), f"{work}/reports/{name}").values())
              for name, plan in report_plans(purchases, ads, bought, read_gem_packs(spark, root)).items()]
    return spark.createDataFrame(totals, "report string, rows bigint, revenue double")
