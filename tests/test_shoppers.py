"""Visits at the edge of a pause, hot users over slot borders, and daily reports that are run again."""

from __future__ import annotations

import datetime as dt

from gemfeed.operators import shoppers
from gemfeed.plans import shoppers as jobs
from helpers import UTC

START = dt.datetime(2026, 3, 1, 23, 0, tzinfo=UTC)
EVENTS = "user_id bigint, gem_pack_id bigint, is_purchase boolean, price double, event_time timestamp"


def events(spark, *rows):
    """Made-up events: user, pack, price (None for an ad) and seconds after the start."""
    return spark.createDataFrame([(u, p, price is not None, price, START + dt.timedelta(seconds=s)) for u, p, price, s in rows], EVENTS)


def test_a_visit_ends_after_more_than_the_pause(spark):
    frame = events(spark, (1, 1, None, 0), (1, 2, 2.0, 1800), (1, 1, None, 3600), (1, 1, None, 5400.001), (2, 1, -1.0, 5))
    rows = sorted((r.user_id, r.ads, r.purchases, r.packs, r.revenue) for r in shoppers.shop_visits(frame).collect())
    assert rows == [(1, 1, 0, 1, 0.0), (1, 2, 1, 2, 2.0), (2, 0, 1, 1, -1.0)]
    counts = [shoppers.shop_visits(frame, pause).count() for pause in ("0 seconds", "10 minutes", "30 minutes", "1 day")]
    assert counts == [5, 5, 3, 2]


def test_ads_count_towards_the_next_purchase_in_any_later_hour(spark):
    ads = [(1, 1, None, s) for s in (0, 10, 7200)]
    frame = events(spark, *ads, (1, 1, 3.0, 20_000), (1, 1, None, 20_000), (1, 1, None, 20_001), (1, 2, 1.0, 30_000), (2, 1, None, 0))
    rows = sorted(tuple(r) for r in shoppers.ad_fatigue(frame).collect())
    # Four ads led to the sale, the one at its very time included; one of each user led to none.
    assert rows == [(1, 3, 0, 0.0), (4, 1, 1, 1.0)]


def test_a_day_run_again_replaces_only_that_day(spark, tmp_dir):
    def line(user, seconds, price=None):
        end = "" if price is None else f', "price": {price}'
        return f'{{"userID": {user}, "gemPackID": 1, "time": {(START + dt.timedelta(seconds=seconds)).timestamp()}{end}}}'

    def land(name, lines):
        root = f"{tmp_dir}/{name}"
        rows = [(i, "gen-00", START + dt.timedelta(seconds=s), text) for i, (s, text) in enumerate(lines)]
        spark.createDataFrame(rows, "offset bigint, producer string, arrived_at timestamp, line string").write.parquet(f"{root}/feed_lines.parquet")
        spark.createDataFrame([(1, "one", 1.0, 10, True)], "gem_pack_id int, pack_name string, price double, gems int, active boolean"
                              ).write.parquet(f"{root}/gem_packs.parquet")
        return root

    first = [(0, line(1, 0)), (1, line(1, 1, 2.0)), (2, "no json"), (7200, line(2, 7200, 4.0))]
    out = f"{tmp_dir}/report"
    read = lambda frame: {str(r.day): (r.ads, r.purchases, r.revenue, r.credited_revenue) for r in frame.collect()}
    assert read(jobs.shop_daily_report(spark, land("a", first), out)) == {"2026-03-01": (1, 1, 2.0, 2.0), "2026-03-02": (0, 1, 4.0, 0.0)}
    more = [(s, text.replace("4.0", "5.0").replace("2.0", "3.0")) for s, text in first] + [(7300, "[]"), (7301, line(1, 1, 3.0))]
    again = jobs.shop_daily_report(spark, land("b", more), out, days=["2026-03-02"])
    assert read(again) == {"2026-03-01": (1, 1, 2.0, 2.0), "2026-03-02": (0, 1, 5.0, 0.0)}
    bad = jobs.report_tables(spark, out)[1].merged().collect()
    assert sorted((str(r.day), r.line) for r in bad) == [("2026-03-01", "no json"), ("2026-03-02", "[]")]


def test_purchases_are_lost_once_the_watermark_is_at_their_window_end(spark):
    at = lambda s: START + dt.timedelta(seconds=s)
    rows = [(1.0, at(8), at(10)), (2.0, at(3), at(10)), (3.0, at(3), at(11)), (None, at(0), at(12.5)), (5.0, at(7), at(13))]
    frame = spark.createDataFrame(rows, "price double, purchase_time timestamp, process_time timestamp")
    losses = [tuple(r) for r in shoppers.watermark_losses(frame, (0, 4, 5)).collect()]
    assert losses == [(0, 5, 3, 8.0), (4, 5, 2, 3.0), (5, 5, 0, 0.0)]
    assert [tuple(r) for r in shoppers.watermark_losses(frame.limit(0), (0,)).collect()] == [(0, 0, 0, 0.0)]
