"""Windows and joins on small hand-written feeds, and the joins against a brute-force version."""

from __future__ import annotations

import datetime as dt
import itertools
import json
import random

from pyspark.sql import functions as F

from gemfeed.operators import decode, joins, windows
from helpers import UTC, feed_frame, rows_of

# A feed made up for the test; arrival time equals event time.
BOUNDARY_LINES = [
    '{"userID": 1, "gemPackID": 0, "time": 100.5}',
    '{"userID": 1, "gemPackID": 0, "price": 1.0, "time": 101.0}',
    '{"userID": 1, "gemPackID": 0, "time": 102.0}',
    '{"userID": 2, "gemPackID": 0, "price": 1.0, "time": 103.999}',
    '{"userID": 2, "gemPackID": 0, "time": 104.0}',
    '{"userID": 3, "gemPackID": 4, "price": 5.0, "time": 104.0}',
    '{"userID": 3, "gemPackID": 4, "price": 5.0, "time": 107.0}',
    '{"userID": 1, "gemPackID": 0, "price": 1.0, "time": 108.5}',
]
BOUNDARY_TIMES = [json.loads(line)["time"] for line in BOUNDARY_LINES]


def boundary_feed(spark):
    return feed_frame(spark, BOUNDARY_LINES, arrivals=BOUNDARY_TIMES)


def test_window_revenue_latest_times_and_latency(spark):
    purchases = decode.typed_purchases(boundary_feed(spark))
    res = windows.window_results(purchases, "4 seconds").orderBy("window_start").collect()
    got = [(r.window_start.replace(tzinfo=UTC).timestamp(), r.gem_pack_id, r.revenue,
            r.max_event_time.replace(tzinfo=UTC).timestamp(), round(r.event_time_latency, 6))
           for r in res]
    assert got == [(100.0, 0, 2.0, 103.999, 0.001), (104.0, 4, 10.0, 107.0, 1.0), (108.0, 0, 1.0, 108.5, 3.5)]


def test_offset_of_a_whole_size_equals_offset_zero(spark):
    purchases = decode.typed_purchases(boundary_feed(spark))
    a = rows_of(windows.window_revenue(purchases, "4 seconds", offset="4 seconds"))
    b = rows_of(windows.window_revenue(purchases, "4 seconds", offset=0))
    c = rows_of(windows.window_revenue(purchases, "4 seconds", offset="1 second"))
    assert a == b
    assert a != c


def test_window_sums_add_up_to_totals(spark, odd):
    from gemfeed.sources.tables import read_feed_lines
    purchases = decode.typed_purchases(read_feed_lines(spark, odd))
    totals = {r.gem_pack_id: r.revenue for r in windows.revenue_totals(purchases).collect()}
    for size in ("4 seconds", "1 hour", "1 day"):
        per_pack = windows.window_revenue(purchases, size).groupBy("gem_pack_id").agg(F.sum("revenue").alias("r"))
        for r in per_pack.collect():
            assert abs(r.r - totals[r.gem_pack_id]) < 1e-6 * max(1.0, abs(totals[r.gem_pack_id]))


def test_max_event_time_is_floored_at_epoch(spark):
    lines = ['{"userID": 1, "gemPackID": 0, "price": 1.0, "time": -50.0}']
    purchases = decode.typed_purchases(feed_frame(spark, lines, start=1000.0))
    row = windows.window_latest_times(purchases).collect()[0]
    assert row.max_event_time.replace(tzinfo=UTC).timestamp() == 0.0


def test_join_as_written_and_as_intended(spark):
    feed = boundary_feed(spark)
    p, a = decode.typed_purchases(feed), decode.typed_ads(feed)

    def pairs(df):
        return sorted((r.user_id, r.purchase_time.replace(tzinfo=UTC).timestamp(),
                       None if r.ad_time is None else r.ad_time.replace(tzinfo=UTC).timestamp())
                      for r in df.collect())
    all_time = pairs(joins.join_all_time(p, a))
    assert all_time == sorted([(1, 101.0, 100.5), (1, 101.0, 102.0), (2, 103.999, 104.0), (3, 104.0, None),
                               (3, 107.0, None), (1, 108.5, 100.5), (1, 108.5, 102.0)])
    windowed = pairs(joins.join_windowed(p, a, "4 seconds"))
    assert windowed == sorted([(1, 101.0, 100.5), (1, 101.0, 102.0), (2, 103.999, None), (3, 104.0, None),
                               (3, 107.0, None), (1, 108.5, None)])


def _random_side(rng, n, hot_user, hot_share, name):
    rows = []
    for i in range(n):
        user = hot_user if rng.random() < hot_share else rng.randrange(6)
        pack = rng.randrange(3) if rng.random() > 0.1 else None
        rows.append((user, pack, i, f"{name}{i % 5}"))
    return rows


def test_left_join_equals_brute_force_with_hot_key_nulls_and_repeats(spark):
    rng = random.Random(11)
    left_rows = _random_side(rng, 300, 99, 0.35, "l") + [(99, 1, 7, "l2")] * 3
    right_rows = _random_side(rng, 400, 99, 0.4, "r") + [(99, 1, 7, "r2")] * 2
    left = spark.createDataFrame(left_rows, "k1 int, k2 int, lv int, ls string")
    right = spark.createDataFrame(right_rows, "k1 int, k2 int, rv int, rs string")
    got = sorted((tuple(r) for r in joins.left_join_exact(left, right, ["k1", "k2"]).select(
        "k1", "k2", "lv", "ls", "rv", "rs").collect()), key=repr)
    expected = []
    for l_row in left_rows:
        matches = [r for r in right_rows if l_row[0] == r[0] and l_row[1] is not None and l_row[1] == r[1]]
        if matches:
            expected += [l_row + (r[2], r[3]) for r in matches]
        else:
            expected.append(l_row + (None, None))
    assert got == sorted(expected, key=repr)


def test_fanout_and_match_rate_agree_with_materialised_joins(spark, odd):
    from gemfeed.sources.tables import read_feed_lines
    feed = read_feed_lines(spark, odd)
    p, a = decode.typed_purchases(feed), decode.typed_ads(feed)
    joined = joins.join_all_time(p, a)
    by_pack = {r.gem_pack_id: r.n for r in joined.groupBy("gem_pack_id").agg(F.count("*").alias("n")).collect()}
    fanout = joins.join_fanout(p, a).collect()
    assert {r.gem_pack_id: r.join_rows for r in fanout} == by_pack
    windowed = joins.join_windowed(p, a, "4 seconds")
    matched = windowed.where(F.col("ad_time").isNotNull()).select(
        "gem_pack_id", "user_id", "purchase_time", "purchase_process_time").distinct()
    rate = {r.gem_pack_id: r for r in joins.window_match_rate(p, a).collect()}
    assert sum(r.purchases for r in rate.values()) == p.count()
    assert sum(r.matched_purchases for r in rate.values()) >= matched.count()


def test_window_join_matches_are_all_time_matches(spark, odd):
    from gemfeed.sources.tables import read_feed_lines
    feed = read_feed_lines(spark, odd)
    p, a = decode.typed_purchases(feed), decode.typed_ads(feed)
    cols = ["user_id", "gem_pack_id", "purchase_time", "purchase_process_time", "ad_time", "ad_process_time"]
    windowed = joins.join_windowed(p, a).where(F.col("ad_time").isNotNull()).select(*cols)
    all_time = joins.join_all_time(p, a).select(*cols)
    assert windowed.exceptAll(all_time).count() == 0


def test_price_lookup_keeps_unknown_packs_and_inactive_matches(spark):
    lines = ['{"userID": 1, "gemPackID": 0, "price": 1.0, "time": 1}',
             '{"userID": 1, "gemPackID": 77, "price": 3.0, "time": 2}',
             '{"userID": 1, "gemPackID": 1, "price": null, "time": 3}',
             '{"userID": 1, "gemPackID": 2, "price": 0.5, "time": 4}',
             '{"userID": 1, "gemPackID": 3, "price": 9.0, "time": 5}']
    packs = spark.createDataFrame([(0, "a", 1.0, 10, True), (1, "b", 2.0, 20, True), (2, "c", 3.0, 30, True),
                                   (3, "d", 9.0, 40, False)],
                                  "gem_pack_id int, pack_name string, price double, gems int, active boolean")
    events = decode.valid_events(feed_frame(spark, lines)).where("is_purchase").select(
        "offset", "user_id", "gem_pack_id", "price", F.col("event_time").alias("purchase_time"))
    priced = joins.price_lookup(events, packs)
    assert priced.count() == 5
    assert {r.gem_pack_id: r.active for r in priced.collect()}[3] is False
    reasons = {r.gem_pack_id: r.reason for r in joins.price_mismatches(priced).collect()}
    assert reasons == {77: "unknown_pack", 1: "null_price", 2: "different_price"}


def test_every_pair_counted_once_for_repeated_rows(spark):
    lines = ['{"userID": 5, "gemPackID": 1, "price": 2.0, "time": 10}'] * 3 + \
            ['{"userID": 5, "gemPackID": 1, "time": 11}'] * 4
    feed = feed_frame(spark, lines)
    out = joins.join_all_time(decode.typed_purchases(feed), decode.typed_ads(feed))
    assert out.count() == 12
    assert len(list(itertools.product(range(3), range(4)))) == 12


def test_window_join_shuffles_each_side_once(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        feed = boundary_feed(spark)
        joined = joins.join_windowed(decode.typed_purchases(feed), decode.typed_ads(feed))
        assert joined._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 2
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_joins_need_only_the_ads_of_bought_packs(spark):
    feed = feed_frame(spark, [*BOUNDARY_LINES, '{"userID": 9, "gemPackID": 0, "time": 101.0}', '{"userID": 1, "gemPackID": 4, "time": 101.0}'])
    purchases, ads = decode.typed_purchases(feed), decode.typed_ads(feed)
    bought = joins.ads_of_bought_packs(purchases, ads)
    assert {(r.user_id, r.gem_pack_id) for r in bought.collect()} == {(1, 0), (2, 0)} and bought.count() == ads.count() - 2
    for join in joins.join_all_time, joins.join_windowed, joins.last_ad_before, joins.join_fanout, joins.window_match_rate:
        assert rows_of(join(purchases, bought)) == rows_of(join(purchases, ads))


def test_hot_key_is_split_across_tasks(spark):
    """One key holding a third of both sides: adaptive execution splits it in the inner join."""
    settings = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    }
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        n = 6000
        hot = F.when(F.col("id") % 3 == 0, F.lit(7)).otherwise(F.col("id") % 500)
        left = spark.range(n).select(hot.alias("k"), F.col("id").alias("lv")).repartition(8) \
            .where((F.col("k") != 7) | (F.col("lv") < 90))
        right = spark.range(n).select(hot.alias("k"), F.col("id").alias("rv")).repartition(8)
        out = joins.left_join_exact(left, right, ["k"])
        rows = out._jdf.queryExecution().toRdd().count()
        plan = out._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin(skew=true)" in plan
        left_counts = {r.k: r.n for r in left.groupBy("k").agg(F.count("*").alias("n")).collect()}
        right_counts = {r.k: r.n for r in right.groupBy("k").agg(F.count("*").alias("n")).collect()}
        assert rows == sum(c * max(1, right_counts.get(k, 0)) for k, c in left_counts.items())
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def _made_up_events(spark):
    """Purchases and ads of few users over three hours, one of them busy, with repeats and equal times."""
    import random
    draw = random.Random(5)
    at = lambda: dt.datetime(2026, 3, 1, 22) + dt.timedelta(seconds=draw.randrange(10_800))
    rows = lambda n: [(0 if draw.random() < 0.6 else draw.randrange(5), draw.randrange(2), at(), at()) for _ in range(n)]
    bought, shown = rows(400), rows(900)
    bought, shown = bought + bought[:20], shown + shown[:20]
    columns = "user_id bigint, gem_pack_id bigint, {} timestamp, process_time timestamp"
    return (bought, shown, spark.createDataFrame(bought, columns.format("purchase_time")),
            spark.createDataFrame(shown, columns.format("ad_time")))


def test_last_ad_before_purchase_matches_brute_force(spark):
    bought, shown, purchases, ads = _made_up_events(spark)
    expected = []
    for user, pack, time, arrived in bought:
        seen = max(((t, p) for u, k, t, p in shown if (u, k) == (user, pack) and t <= time), default=(None, None))
        expected.append((user, pack, time, arrived, *seen))
    got = [tuple(r) for r in joins.last_ad_before(purchases, ads).collect()]
    assert sorted(map(str, got)) == sorted(map(str, expected))


def test_ad_conversion_matches_brute_force(spark):
    bought, shown, purchases, ads = _made_up_events(spark)
    for seconds in (4, 60, 7200):
        expected = {}
        for user, pack, time, _ in shown:
            hit = any((u, k) == (user, pack) and 0 <= (t - time).total_seconds() <= seconds for u, k, t, _ in bought)
            n, converted = expected.get((pack, time.date()), (0, 0))
            expected[pack, time.date()] = n + 1, converted + hit
        got = {(r.gem_pack_id, r.day): (r.ads, r.converted_ads) for r in joins.ad_conversion(purchases, ads, seconds).collect()}
        assert got == expected
