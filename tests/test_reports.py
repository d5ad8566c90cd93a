"""Approximate reports within their error bounds, user-code hooks, and top-k reports."""

from __future__ import annotations

import bisect
import datetime as dt

import pandas as pd
import pytest
from pyspark.sql import functions as F

from gemfeed.operators import decode, reports, windows
from gemfeed.operators import user_functions as uf
from gemfeed.plans import feed as feed_jobs
from gemfeed.plans import joins as join_jobs
from gemfeed.plans import revenue as revenue_jobs
from gemfeed.plans import typed_reports, user_code
from gemfeed.sources.tables import read_feed_lines
from helpers import UTC, close_rows, feed_frame, rows_of


def quantile_ok(values: list[float], q: float, v: float, eps: float = 0.01) -> bool:
    values = sorted(values)
    n = len(values)
    at_most = bisect.bisect_right(values, v)
    below = bisect.bisect_left(values, v)
    return at_most >= (q - eps) * n and below <= (q + eps) * n


def test_latency_percentiles_within_rank_error(spark, odd):
    result = revenue_jobs.latency_percentiles_approx(spark, odd).collect()
    lat = revenue_jobs.pack_window_latency(spark, odd).collect()
    by_pack: dict[int, list[float]] = {}
    for r in lat:
        by_pack.setdefault(r.gem_pack_id, []).append(r.event_time_latency)
    assert {r.gem_pack_id for r in result} == set(by_pack)
    for r in result:
        values = by_pack[r.gem_pack_id]
        assert r.windows == len(values)
        for q, v in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            assert quantile_ok(values, q, v), (r.gem_pack_id, q)


def test_producer_lag_quantiles_within_rank_error(spark, odd):
    result = feed_jobs.producer_lag_quantiles(spark, odd).collect()
    lags = reports.with_lag(feed_jobs.events(spark, odd)).select("producer", "lag").collect()
    by_producer: dict[str, list[float]] = {}
    for r in lags:
        by_producer.setdefault(r.producer, []).append(r.lag)
    for r in result:
        values = by_producer[r.producer]
        assert r.rows == len(values)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert quantile_ok(values, q, v)


def test_ad_reach_within_error(spark, odd):
    result = {(r.day, r.gem_pack_id): r for r in feed_jobs.pack_ad_reach_daily(spark, odd).collect()}
    ads = feed_jobs.ads(spark, odd).withColumn("day", F.to_date("process_time"))
    exact = {(r.day, r.gem_pack_id): r for r in ads.groupBy("day", "gem_pack_id").agg(
        F.count("*").alias("ads"), F.countDistinct("user_id").alias("reach")).collect()}
    assert set(result) == set(exact)
    for key, r in result.items():
        assert r.ads == exact[key].ads
        assert abs(r.reach - exact[key].reach) <= max(0.05 * exact[key].reach, 3)


@pytest.mark.parametrize("share", [0.01, 0.002])
def test_heavy_users_bounds(spark, odd, share):
    events = feed_jobs.events(spark, odd)
    n = events.count()
    exact = {r.user_id: r.n for r in events.groupBy("user_id").agg(F.count("*").alias("n")).collect()}
    got = {r.user_id: r.lines for r in reports.heavy_users(events, share).collect()}
    for user, count in exact.items():
        if count > share * n:
            assert user in got
        if count < (share - 0.001) * n:
            assert user not in got
    for user, lines in got.items():
        assert abs(lines - exact[user]) <= 0.001 * n


def test_top_spenders_ranks_ties_by_user(spark):
    # Purchases made up for the test: users 7 and 3 tie after rounding to cents.
    lines = ['{"userID": 7, "gemPackID": 0, "price": 10.004, "time": 1}',
             '{"userID": 3, "gemPackID": 0, "price": 10.001, "time": 2}',
             '{"userID": 5, "gemPackID": 0, "price": null, "time": 3}',
             '{"userID": 9, "gemPackID": 0, "price": 20.0, "time": 4}',
             '{"userID": 9, "gemPackID": 0, "price": -1.0, "time": 5}']
    purchases = decode.typed_purchases(feed_frame(spark, lines))
    top = [(r.rank, r.user_id, r.purchases) for r in reports.top_spenders(purchases, 3).collect()]
    assert top == [(1, 9, 2), (2, 3, 1), (3, 7, 1)]
    everyone = reports.top_spenders(purchases, 100).collect()
    assert [r.user_id for r in everyone] == [9, 3, 7, 5]
    assert everyone[-1].revenue == 0.0


def test_feed_head_takes_first_rows_by_arrival(spark, odd):
    head = feed_jobs.feed_head_budget(spark, odd, n=25).collect()
    events = feed_jobs.events(spark, odd).orderBy("arrived_at", "offset").limit(25).collect()
    assert [r.seq for r in head] == list(range(1, 26))
    assert [r.offset for r in head] == [r.offset for r in events]
    total = feed_jobs.events(spark, odd).count()
    assert feed_jobs.feed_head_budget(spark, odd, n=total + 10).count() == total


def test_user_window_function_equals_builtin_revenue(spark, odd):
    by_user = user_code.user_window_function(spark, odd)
    builtin = windows.window_aggregates(feed_jobs.purchases(spark, odd)).select(
        "window_start", "gem_pack_id", "revenue", "max_event_time", "max_process_time")
    assert close_rows(rows_of(by_user), rows_of(builtin.select(*by_user.columns)))


def test_user_map_filter_matches_column_expressions(spark, odd):
    got = user_code.user_map_filter(spark, odd)
    events = feed_jobs.events(spark, odd)
    cents = F.round(F.coalesce(F.col("price"), F.lit(0.0)) * 100).cast("bigint")
    expected = events.select("offset", "user_id", "gem_pack_id",
                             F.when(F.col("is_purchase"), "purchase").otherwise("ad").alias("kind"),
                             cents.alias("cents")).where("cents > 0")
    assert rows_of(got) == rows_of(expected)


def test_column_predicate_stays_in_the_jvm(spark, odd):
    events = feed_jobs.events(spark, odd)
    kept = uf.filter_rows(events, F.col("is_purchase"))
    assert "MapInPandas" not in kept._jdf.queryExecution().executedPlan().toString()
    assert kept.count() == events.where("is_purchase").count()


def test_reports_over_table_are_consistent(spark, odd):
    feed = read_feed_lines(spark, odd)
    classified = decode.classify_lines(feed)
    mix = reports.producer_mix(classified).collect()
    assert sum(r.lines for r in mix) == feed.count()
    for r in mix:
        assert r.purchases + r.ads == r.valid
    dup = reports.replayed_offsets(feed).collect()
    assert all(r.landings >= 2 for r in dup)
    late = reports.late_arrival_hourly(decode.valid_events(feed)).collect()
    assert sum(r.events for r in late) == decode.valid_events(feed).count()
    assert all(r.hour.replace(tzinfo=UTC).timestamp() % 3600 == 0 for r in late)


def test_numbering_gives_each_row_one_place(spark):
    rows = spark.range(600_000).select(F.pmod(F.xxhash64("id"), F.lit(1000)).alias("key"), "id", F.col("id").cast("string").alias("note"))
    got = reports.number_in_order(rows, ["key", "id"], partitions=16).toPandas()
    assert sorted(got["seq"]) == list(range(1, 600_001))
    ordered = got.sort_values("seq")
    assert ordered[["key", "id"]].values.tolist() == got.sort_values(["key", "id"])[["key", "id"]].values.tolist()


def test_head_larger_than_the_feed_holds_every_event(spark, odd):
    events = feed_jobs.events(spark, odd)
    total = events.count()
    assert sorted(r.seq for r in reports.feed_head(events, total + 5).collect()) == list(range(1, total + 1))




def test_cutoff_finds_the_nth_smallest(spark, monkeypatch):
    monkeypatch.setattr(reports, "SLICES", 7)
    values = sorted([3, 3, 3, -5, 10**15, 77, 78, 79, 80, 81, 3, 1000] * 3)
    table = spark.createDataFrame([(v,) for v in values], "v bigint")
    for n in (1, 2, 3, 4, 14, 15, 16, 20, 33, 34, 36):
        assert reports.cutoff(table, n) == values[n - 1], n
    assert reports.cutoff(table, 100) == 10**15 and reports.cutoff(table.where("false"), 5) is None


def test_window_function_reads_its_group_in_batches(spark):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "100")
    try:
        rows = spark.range(1050).selectExpr("timestamp_seconds(id % 2) as process_time", "timestamp_seconds(id) as purchase_time",
                                            "1L as gem_pack_id", "if(id = 7, null, 1.0D) as price")

        def count_batches(batches):
            sizes = [len(b) for b in batches]
            yield pd.DataFrame([{"batches": len(sizes), "rows": sum(sizes)}])

        counted = uf.apply_per_window_in_batches(rows, ["gem_pack_id"], "process_time", count_batches, "batches int, rows int").first()
        assert counted.rows == 1050 and counted.batches > 5
        got = uf.apply_per_window_in_batches(rows, ["gem_pack_id"], "process_time", uf.window_sum_in_batches, uf.WINDOW_SUM_SCHEMA).first()
        assert got.revenue == 1049.0 and got.max_event_time.replace(tzinfo=dt.timezone.utc).timestamp() == 1049
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_window_function_gets_small_groups_without_pandas_objects(spark):
    """Groups that go on in the next batch stay whole, null keys included, and each comes as plain records."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        rows = spark.range(200).selectExpr("timestamp_seconds(id) as process_time", "if(id % 3 = 0, null, id % 3) as gem_pack_id", "id")

        def kind_and_sum(batches):
            batches = list(batches)
            yield type(batches[0]).__name__, sum(int(b["id"].sum()) for b in batches)

        got = uf.apply_per_window_in_batches(rows, ["gem_pack_id"], "process_time", kind_and_sum, "kind string, total bigint", "1 minute", records=True)
        want = windows.tumble(rows, "process_time", "1 minute").groupBy("gem_pack_id", "window_start").agg(F.sum("id").alias("total"))
        assert sorted(map(tuple, got.collect())) == sorted(("ndarray", r.total) for r in want.collect())
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_reports_from_typed_tables_equal_those_from_the_feed(spark, sf0001):
    """Control totals of every report against the same report decoded from raw lines."""
    totals = {r.report: (r.rows, r.revenue) for r in typed_reports.typed_split_tables_read(spark, sf0001).collect()}
    assert len(totals) == 23
    for name in ("purchase_ad_join_all_time", "last_ad_before_purchase", "price_mismatches", "top_spenders", "pack_ad_reach_daily",
                 "latency_percentiles_approx", "late_arrival_hourly", "unknown_pack_events", "pack_window_revenue_event_time"):
        job = next(getattr(plans, name) for plans in (feed_jobs, join_jobs, revenue_jobs) if hasattr(plans, name))
        result = job(spark, sf0001)
        revenue = result.agg(F.sum("revenue")).first()[0] if "revenue" in result.columns else None
        assert totals[name][0] == result.count() and totals[name][1] == (revenue if revenue is None else pytest.approx(revenue))
    equal = [totals[n][1] for n in ("pack_revenue_totals", "pack_revenue_hourly", "user_pack_activity", "pack_window_revenue")]
    assert equal == pytest.approx([equal[0]] * 4)
