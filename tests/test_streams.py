"""Streaming jobs: several micro-batches and restarts give the batch result, with no lost or repeated rows."""

from __future__ import annotations

import json
import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from gemfeed.operators import decode, joins, windows
from gemfeed.sources.tables import read_feed_lines, stream_table
from gemfeed.sources.text_feed import stream_text_feed
from gemfeed.streaming import jobs
from helpers import UTC, close_rows, feed_frame, rows_of


def land_in_parts(feed, folder: str, parts: int, first: int = 0, last: int | None = None) -> None:
    """Append ``feed`` rows to ``folder/feed_lines.parquet`` as one file per part, in offset order."""
    bounds = feed.agg(F.min("offset").alias("lo"), F.max("offset").alias("hi")).first()
    lo, hi = bounds.lo, bounds.hi
    step = (hi - lo) // parts + 1
    last = parts if last is None else last
    for k in range(first, last):
        chunk = feed.where((F.col("offset") >= lo + k * step) & (F.col("offset") < lo + (k + 1) * step))
        chunk.coalesce(1).write.mode("append").parquet(os.path.join(folder, "feed_lines.parquet"))


def source(spark, folder):
    return stream_table(spark, folder, "feed_lines", max_files_per_trigger=1)


def test_split_stream_resumes_without_loss_or_repeats(spark, odd, tmp_dir):
    feed = read_feed_lines(spark, odd)
    src, out, ck = f"{tmp_dir}/src", f"{tmp_dir}/out", f"{tmp_dir}/ck"
    land_in_parts(feed, src, 4, 0, 2)
    jobs.feed_split_job(source(spark, src), out, ck)
    land_in_parts(feed, src, 4, 2, 4)
    result = jobs.feed_split_job(source(spark, src), out, ck)
    expected = decode.split_feed(feed)
    assert result.count() == feed.count()
    assert rows_of(result) == rows_of(expected.select(*result.columns))
    batches = spark.read.parquet(f"{out}/purchases").select("batch_id").distinct().count()
    assert batches >= 3


def test_revenue_stream_and_upsert_equal_batch(spark, odd, tmp_dir):
    feed = read_feed_lines(spark, odd)
    src = f"{tmp_dir}/src"
    land_in_parts(feed, src, 3)
    expected = windows.window_results(decode.typed_purchases(feed))
    stream = jobs.revenue_job(source(spark, src), f"{tmp_dir}/rev", f"{tmp_dir}/rev_ck")
    assert close_rows(rows_of(stream), rows_of(expected.select(*stream.columns)))
    json_lines = spark.read.text(f"{tmp_dir}/rev/json").collect()
    keys = {tuple(sorted(json.loads(r.value))) for r in json_lines}
    assert keys == {("end", "event time latency", "gemPackID", "price", "processing time latency")}
    upsert = jobs.upsert_revenue_job(source(spark, src), f"{tmp_dir}/up", f"{tmp_dir}/up_ck")
    assert close_rows(rows_of(upsert), rows_of(windows.window_aggregates(decode.typed_purchases(feed))
                                               .select(*upsert.columns)))


def test_upsert_replay_of_a_batch_does_not_double(spark, odd, tmp_dir):
    feed = read_feed_lines(spark, odd)
    src = f"{tmp_dir}/src"
    land_in_parts(feed, src, 2)
    first = jobs.upsert_revenue_job(source(spark, src), f"{tmp_dir}/up", f"{tmp_dir}/up_ck")
    before = rows_of(first)
    # Remove the commit of the last batch so the restarted query replays it.
    commits = os.path.join(tmp_dir, "up_ck", "commits")
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    os.remove(os.path.join(commits, str(last)))
    if os.path.exists(os.path.join(commits, f".{last}.crc")):
        os.remove(os.path.join(commits, f".{last}.crc"))
    again = jobs.upsert_revenue_job(source(spark, src), f"{tmp_dir}/up", f"{tmp_dir}/up_ck")
    assert rows_of(again) == before


def test_changelog_folds_to_the_all_time_join(spark, tmp_dir):
    # A feed made up for the test, one line per micro-batch.
    lines = ['{"userID": 1, "gemPackID": 0, "price": 1.0, "time": 101.0}',
             '{"userID": 2, "gemPackID": 0, "price": 1.0, "time": 103.999}',
             '{"userID": 2, "gemPackID": 0, "time": 104.0}',
             '{"userID": 1, "gemPackID": 0, "time": 100.5}',
             '{"userID": 1, "gemPackID": 0, "time": 102.0}',
             '{"userID": 3, "gemPackID": 4, "price": 5.0, "time": 104.0}',
             '{"userID": 2, "gemPackID": 0, "time": 105.0}']
    feed = feed_frame(spark, lines, start=100.0)
    src = f"{tmp_dir}/src"
    land_in_parts(feed, src, len(lines))
    changes = jobs.all_time_join_changelog_job(source(spark, src), f"{tmp_dir}/out", f"{tmp_dir}/ck",
                                               print_schemas=False)
    retracted = changes.where("op = '-'").collect()
    assert sorted(r.user_id for r in retracted) == [1, 2]
    folded = jobs.fold_changelog(changes)
    expected = joins.join_all_time(decode.typed_purchases(feed), decode.typed_ads(feed))
    assert rows_of(folded) == rows_of(expected.select(*folded.columns))


def test_changelog_on_table_in_batches(spark, odd, tmp_dir):
    feed = read_feed_lines(spark, odd)
    src = f"{tmp_dir}/src"
    land_in_parts(feed, src, 3)
    changes = jobs.all_time_join_changelog_job(source(spark, src), f"{tmp_dir}/out", f"{tmp_dir}/ck",
                                               print_schemas=False)
    folded = jobs.fold_changelog(changes)
    expected = joins.join_all_time(decode.typed_purchases(feed), decode.typed_ads(feed))
    assert folded.count() == expected.count()
    assert folded.exceptAll(expected.select(*folded.columns)).count() == 0


def land_rows_late(feed, folder):
    """Land ``feed`` in three files, the oldest rows last, days behind the newest."""
    order = F.ntile(3).over(Window.orderBy(F.desc("arrived_at"), "offset", "line"))
    parts = feed.withColumn("part", order).persist()
    for part in (1, 2, 3):
        parts.where(F.col("part") == part).drop("part").coalesce(1).write.mode("append").parquet(
            f"{folder}/feed_lines.parquet")
    parts.unpersist()


def test_window_join_stream_equals_batch_when_rows_come_late(spark, odd, tmp_dir):
    feed = read_feed_lines(spark, odd)
    src, out, ck = f"{tmp_dir}/src", f"{tmp_dir}/out", f"{tmp_dir}/ck"
    land_rows_late(feed.where("offset % 2 = 0"), src)
    jobs.window_join_job(source(spark, src), out, ck, "1 minute")
    # The other half comes after a stop and falls in the same windows.
    land_rows_late(feed.where("offset % 2 = 1"), src)
    result = jobs.window_join_job(source(spark, src), out, ck, "1 minute")
    expected = joins.join_windowed(decode.typed_purchases(feed), decode.typed_ads(feed), "1 minute")
    assert expected.where("ad_time is not null").count() > 0
    assert rows_of(result) == rows_of(expected.select(*result.columns))


def test_one_json_result_per_window_over_several_files(spark, tmp_dir):
    # Three purchases made up for the test, in one window and three files.
    lines = [json.dumps({"userID": 1, "gemPackID": 0, "price": p, "time": 101.0}) for p in (1.0, 2.0, 4.0)]
    src, out = f"{tmp_dir}/src", f"{tmp_dir}/out"
    land_in_parts(feed_frame(spark, lines, start=100.0), src, 3)
    jobs.revenue_job(source(spark, src), out, f"{tmp_dir}/ck")
    written = [json.loads(r.value) for r in spark.read.text(f"{out}/json").collect()]
    assert [(w["gemPackID"], w["price"], w["end"]) for w in written] == [(0, 7.0, 104.0)]


def test_a_clock_far_ahead_closes_no_window(spark, tmp_dir):
    # Purchases made up for the test; the second is stamped in the year 3000.
    stamps = [101.0, 32_503_680_000.0, 105.0, 109.0, 300.0, 301.0]
    arrivals = [101.0, 102.0, 105.0, 109.0, 300.0, 301.0]
    lines = [json.dumps({"userID": 1, "gemPackID": 0, "price": 1.0, "time": t}) for t in stamps]
    src = f"{tmp_dir}/src"
    land_in_parts(feed_frame(spark, lines, arrivals=arrivals), src, len(lines))
    out = jobs.closed_window_revenue_job(source(spark, src), f"{tmp_dir}/out", f"{tmp_dir}/ck",
                                         time_col="purchase_time", watermark_delay="10 seconds")
    got = sorted((r.window_start.replace(tzinfo=UTC).timestamp(), r.revenue) for r in out.collect())
    assert got == [(100.0, 2.0), (104.0, 1.0), (108.0, 1.0)]


def test_landing_keeps_each_offset_once(spark, odd, tmp_dir):
    feed = read_feed_lines(spark, odd)
    src = f"{tmp_dir}/src"
    land_in_parts(feed, src, 3)
    # Land the first part again, as a landing restart would.
    land_in_parts(feed, src, 3, 0, 1)
    landed = jobs.landing_job(source(spark, src), f"{tmp_dir}/landed", f"{tmp_dir}/ck")
    assert landed.count() == feed.select("offset").distinct().count()
    assert rows_of(landed) == rows_of(feed.distinct())


def test_closed_windows_drop_rows_behind_the_watermark(spark, tmp_dir):
    # One purchase of pack 0 per micro-batch, made up for the test.
    times = [101, 120, 102, 103, 200]
    prices = [1.0, 1.0, 2.0, 4.0, 1.0]
    lines = [json.dumps({"userID": 1, "gemPackID": 0, "price": p, "time": t}) for t, p in zip(times, prices)]
    feed = feed_frame(spark, lines, arrivals=[float(t) for t in times])
    src = f"{tmp_dir}/src"
    land_in_parts(feed, src, len(lines))
    out = jobs.closed_window_revenue_job(source(spark, src), f"{tmp_dir}/out", f"{tmp_dir}/ck")
    got = sorted((r.window_start.replace(tzinfo=UTC).timestamp(), r.revenue) for r in out.collect())
    assert got == [(100.0, 3.0), (120.0, 1.0)]


def test_print_job_shows_every_valid_row(spark, odd, tmp_dir):
    feed = read_feed_lines(spark, odd)
    src, shown = f"{tmp_dir}/src", f"{tmp_dir}/shown"
    land_in_parts(feed, src, 2)

    def show(row):
        with open(shown, "a") as file:
            file.write(f"{row.offset}\n")

    out = jobs.decoded_print_job(source(spark, src), f"{tmp_dir}/out", f"{tmp_dir}/ck", show=show)
    offsets = sorted(r.offset for r in decode.valid_events(feed).collect())
    assert sorted(r.offset for r in out.collect()) == offsets
    with open(shown) as file:
        assert sorted(map(int, file)) == offsets


def test_text_lines_are_all_landed_and_summed(spark, tmp_dir):
    # Lines made up for the test: a repeated purchase, an empty line, a carriage return inside a bad line.
    bought = '{"userID": 1, "gemPackID": 2, "price": 3.0, "time": 101.5}'
    os.makedirs(f"{tmp_dir}/text")
    for name, lines in {"a": [bought, "", bought], "b": ["x\ry", bought + "\r"]}.items():
        with open(f"{tmp_dir}/text/{name}.txt", "w", newline="") as file:
            file.writelines(line + "\n" for line in lines)
    text = lambda: stream_text_feed(spark, f"{tmp_dir}/text", max_files_per_trigger=1)
    landed = jobs.landing_job(text(), f"{tmp_dir}/landed", f"{tmp_dir}/ck1")
    assert sorted(r.line for r in landed.collect()) == sorted([bought, "", bought, "x\ry", bought + "\r"])
    revenue = jobs.text_revenue_job(text(), f"{tmp_dir}/out", f"{tmp_dir}/ck2").collect()
    assert [(r.gem_pack_id, r.revenue, r.purchases) for r in revenue] == [(2, 9.0, 3)]


def test_windows_closed_by_the_clock_give_one_row_each(spark, odd, tmp_dir):
    feed = read_feed_lines(spark, odd)
    land_in_parts(feed, f"{tmp_dir}/src", 3)
    got = jobs.clock_closed_revenue_job(source(spark, f"{tmp_dir}/src"), f"{tmp_dir}/out", f"{tmp_dir}/ck", "1 hour")
    expected = windows.window_aggregates(decode.typed_purchases(feed), "process_time", "1 hour")
    cols = ["window_start", "gem_pack_id", "revenue", "purchases", "max_event_time", "max_process_time"]
    assert close_rows(rows_of(got, cols), rows_of(expected.where("window_end <= current_timestamp()"), cols))


def test_landing_keeps_rows_that_arrive_days_late(spark, tmp_dir):
    rows = [(i, "gen-00", f"2026-03-0{day} 10:00:00", f"line {i}") for i, day in enumerate([9, 1, 5, 2, 9, 1])]
    feed = spark.createDataFrame(rows, "offset bigint, producer string, at string, line string").selectExpr(
        "offset", "producer", "cast(at as timestamp) as arrived_at", "line")
    for low in (0, 2, 1, 4):  # overlapping ranges, out of order
        feed.where(f"offset between {low} and {low + 1}").coalesce(1).write.mode("append").parquet(f"{tmp_dir}/src/feed_lines.parquet")
        got = jobs.landing_job(source(spark, f"{tmp_dir}/src"), f"{tmp_dir}/out", f"{tmp_dir}/ck")
    assert rows_of(got) == rows_of(feed)
