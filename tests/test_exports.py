"""Jobs without reference SQL, checked by exact round trips and brute-force comparisons."""

from __future__ import annotations

import json
import os

from pyspark.sql import functions as F

from gemfeed.operators import datasets as ds
from gemfeed.operators import decode, windows
from gemfeed.plans import datasets as dataset_jobs
from gemfeed.plans import revenue as revenue_jobs
from gemfeed.sources.tables import read_feed_lines, read_feed_runs, read_txn_trace, stream_table
from gemfeed.streaming import jobs
from helpers import UTC, close_rows, rows_of


def _as_feed(lines_df):
    return lines_df.select(F.monotonically_increasing_id().alias("offset"), F.lit("export").alias("producer"),
                           F.lit("2026-03-02 00:00:00").cast("timestamp").alias("arrived_at"), "line")


def test_result_json_holds_the_window_results(spark, odd):
    results = {(r.window_start, r.gem_pack_id): r for r in revenue_jobs.pack_revenue_results(spark, odd).collect()}
    rows = revenue_jobs.pack_window_result_json(spark, odd).collect()
    assert len(rows) == len(results)
    for r in rows:
        obj = json.loads(r.result)
        assert set(obj) == {"gemPackID", "price", "end", "event time latency", "processing time latency"}
        want = results[(r.window_start, r.gem_pack_id)]
        assert obj["gemPackID"] == r.gem_pack_id
        assert abs(obj["price"] - want.revenue) <= 1e-9 * max(1.0, abs(want.revenue))
        assert abs(obj["end"] - want.window_end.replace(tzinfo=UTC).timestamp()) < 1e-6
        assert abs(obj["event time latency"] - want.event_time_latency) < 1e-6
        assert abs(obj["processing time latency"] - want.processing_time_latency) < 1e-6


def test_trace_export_decodes_to_trace_events(spark, odd, tmp_dir):
    out = os.path.join(tmp_dir, "trace_export")
    lines = dataset_jobs.trace_feed_export(spark, odd, out=out, seed=3, p_purchase=0.3)
    decoded = decode.valid_events(_as_feed(spark.read.text(f"{out}/lines").withColumnRenamed("value", "line")))
    assert decoded.count() == lines.count()
    events = ds.trace_to_events(read_txn_trace(spark, odd), seed=3, p_purchase=0.3)
    cols = ["user_id", "gem_pack_id", "is_purchase", "price", "event_time"]
    got = decoded.select(*[F.col(c).cast(events.schema[c].dataType) for c in cols])
    assert rows_of(got) == rows_of(events.select(*cols))


def test_synthetic_export_decodes_to_synthetic_events(spark, odd, tmp_dir):
    out = os.path.join(tmp_dir, "synthetic_export")
    exported = dataset_jobs.synthetic_feed_export(spark, odd, out=out)
    decoded = decode.classify_lines(exported.select(
        F.col("event_no").alias("offset"), F.col("run_id").cast("string").alias("producer"),
        F.lit(None).cast("timestamp").alias("arrived_at"), "line"))
    cols = ["user_id", "gem_pack_id", "is_purchase", "price", "event_time"]
    events = ds.synthetic_events(read_feed_runs(spark, odd))
    got = decoded.select(F.col("producer").cast("bigint").alias("run_id"), F.col("offset").alias("event_no"),
                         *[F.col(c).cast(events.schema[c].dataType) for c in cols])
    assert rows_of(got) == rows_of(events.select("run_id", "event_no", *cols))
    ads = [json.loads(r.line) for r in exported.join(events.where("NOT is_purchase"), ["run_id", "event_no"])
           .select("line").limit(50).collect()]
    assert all("price" not in obj for obj in ads)
    assert spark.read.text(f"{out}/lines").count() == events.count()


def test_backfill_twice_replaces_output(spark, odd, tmp_dir):
    out = os.path.join(tmp_dir, "backfill")
    first = rows_of(revenue_jobs.pack_revenue_backfill(spark, odd, out=out))
    second = revenue_jobs.pack_revenue_backfill(spark, odd, out=out)
    assert rows_of(second) == first
    assert spark.read.text(f"{out}/json").count() == len(first)


def test_event_time_stream_equals_batch_on_closed_windows(spark, odd, tmp_dir):
    stream = stream_table(spark, odd, "feed_lines")
    out = jobs.closed_window_revenue_job(stream, f"{tmp_dir}/out", f"{tmp_dir}/ck", time_col="purchase_time",
                                         watermark_delay="100000 days")
    # Nothing is late under such a delay, and no window closes within a single micro-batch.
    assert out.count() == 0
    out2 = jobs.closed_window_revenue_job(stream_table(spark, odd, "feed_lines"), f"{tmp_dir}/out2",
                                          f"{tmp_dir}/ck2", time_col="purchase_time", watermark_delay="2 hours")
    batch = windows.window_aggregates(decode.typed_purchases(read_feed_lines(spark, odd)), "purchase_time")
    emitted = rows_of(out2.select("window_start", "gem_pack_id", "revenue"))
    expected = batch.join(out2.select("window_start", "gem_pack_id"), ["window_start", "gem_pack_id"])
    assert close_rows(emitted, rows_of(expected.select("window_start", "gem_pack_id", "revenue")))
    assert len(emitted) > 0
