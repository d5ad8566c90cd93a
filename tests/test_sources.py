"""Sources and views: text feeds (batch and stream), SQL views with windows, and the stream window hook."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from gemfeed.operators import decode, windows
from gemfeed.operators import user_functions as uf
from gemfeed.sources.tables import read_feed_lines, stream_table
from gemfeed.sources.text_feed import read_text_feed, stream_text_feed
from gemfeed.streaming import jobs
from gemfeed.streaming.common import run_until_done
from helpers import close_rows, rows_of


def test_text_feed_batch_and_stream_decode_like_the_table(spark, odd, tmp_dir):
    feed = read_feed_lines(spark, odd)
    text_dir = os.path.join(tmp_dir, "text")
    feed.select(F.col("line").alias("value")).write.text(text_dir)
    from_text = decode.valid_events(read_text_feed(spark, text_dir))
    expected = decode.valid_events(feed)
    cols = ["user_id", "gem_pack_id", "is_purchase", "price", "event_time"]
    assert rows_of(from_text, cols) == rows_of(expected, cols)
    stream = stream_text_feed(spark, text_dir, clock=F.current_timestamp())
    out = os.path.join(tmp_dir, "out")
    events = decode.valid_events(stream).select(*cols)
    run_until_done(events.writeStream.format("parquet").option("path", out), os.path.join(tmp_dir, "ck"))
    assert rows_of(spark.read.parquet(out), cols) == rows_of(expected, cols)


def test_sql_over_named_views_with_windows(spark, odd):
    purchases, ads = decode.register_views(read_feed_lines(spark, odd), print_schemas=True)
    counted = spark.sql("SELECT count(*) AS n FROM purchases").first().n
    assert counted == purchases.count()
    viewed = windows.tumble_view_sql(spark, "ads", "process_time", "4 seconds")
    starts = viewed.select(F.col("window.start").alias("s"), "process_time").collect()
    assert all(r.s <= r.process_time for r in starts)
    assert viewed.count() == ads.count()


def test_stream_views_inherit_watermark(spark, odd, tmp_dir):
    stream = stream_table(spark, odd, "feed_lines")
    jobs.register_stream_views(stream, print_schemas=False, watermark_delay="0 seconds")
    windowed = spark.sql("SELECT window(process_time, '1 hour') AS w, count(*) AS n FROM purchases GROUP BY 1")
    out = os.path.join(tmp_dir, "out")
    run_until_done(windowed.select("w.start", "n").writeStream.outputMode("append").format("parquet")
                   .option("path", out), os.path.join(tmp_dir, "ck"))
    emitted = spark.read.parquet(out)
    batch = decode.typed_purchases(read_feed_lines(spark, odd))
    hourly = windows.window_aggregates(batch, "process_time", "1 hour")
    # Append mode emits every window except the ones still open at the end.
    assert 0 < emitted.count() < hourly.count() + 1
    assert emitted.agg(F.sum("n")).first()[0] <= batch.count()


def test_stream_window_function_equals_batch_on_closed_windows(spark, odd, tmp_dir):
    feed = read_feed_lines(spark, odd)
    stream = decode.purchases_from_events(decode.valid_events(stream_table(spark, odd, "feed_lines")))
    applied = uf.apply_per_window_stream(stream, ["gem_pack_id"], "process_time", uf.window_sum_function,
                                         uf.WINDOW_SUM_SCHEMA, "1 hour")
    out = os.path.join(tmp_dir, "out")
    run_until_done(applied.writeStream.outputMode("append").format("parquet").option("path", out),
                   os.path.join(tmp_dir, "ck"))
    got = spark.read.parquet(out)
    expected = windows.window_aggregates(decode.typed_purchases(feed), "process_time", "1 hour").select(
        "window_start", "gem_pack_id", "revenue", "max_event_time", "max_process_time")
    closed = expected.join(got.select("window_start").distinct(), "window_start")
    assert got.count() > 0
    assert close_rows(rows_of(got), rows_of(closed.select(*got.columns)))
