"""Synthetic runs, the trace replay and merged events: determinism, bounds and round trips."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from gemfeed.functions.draws import check_probabilities
from gemfeed.operators import datasets as ds
from gemfeed.operators import decode
from gemfeed.sources.tables import read_feed_runs, read_txn_trace
from gemfeed.sources.trace import read_trace_csv, write_trace_csv
from gemfeed.streaming.synthetic import synthetic_events_stream_job
from helpers import UTC, feed_frame, rows_of

RUN_SCHEMA = ("run_id bigint, started_at timestamp, budget bigint, rate int, producers int, "
              "max_queue_size int, p_purchase double, p_ad double, salt bigint, note string")


def runs_frame(spark, rows):
    return spark.createDataFrame(rows, RUN_SCHEMA)


START = dt.datetime(2026, 3, 2, tzinfo=UTC)


def test_run_checks_in_order(spark):
    runs = runs_frame(spark, [
        (1, START, 0, 3000, 16, 10, 0.5, 0.5, 1, None),
        (2, START, 10, -1, 16, 10, 0.5, 0.5, 1, None),
        (3, START, 10, 3000, 0, 10, 0.5, 0.5, 1, None),
        (4, START, 10, 3000, 16, 10, 0.6, 0.5, 1, None),
        (5, START, 10, 3000, 16, 10, 1 / 3, 2 / 3, 1, None),
        (6, START, 10, 3000, 16, 10, 0.5, 0.5, None, None),
        (7, START, 10, 3000, 16, 10, 1.2, -0.2, 1, None),
    ])
    got = {r.run_id: (r.valid, r.reason, r.effective_rate) for r in ds.run_settings_check(runs).collect()}
    assert got == {1: (False, "bad_budget", None), 2: (False, "bad_rate", None),
                   3: (False, "bad_producers", None), 4: (False, "bad_probabilities", None),
                   5: (True, None, 3008), 6: (False, "no_salt", None), 7: (False, "bad_probabilities", None)}


def test_synthetic_events_do_not_depend_on_partitioning(spark, odd):
    runs = read_feed_runs(spark, odd)
    a = ds.synthetic_events(runs, chunk_events=1000, partitions=7)
    b = ds.synthetic_events(runs, chunk_events=50_000, partitions=2)
    assert rows_of(a) == rows_of(b)
    valid = {r.run_id: r for r in ds.valid_runs(runs).collect()}
    counts = {r.run_id: r.n for r in a.groupBy("run_id").agg(F.count("*").alias("n")).collect()}
    assert counts == {k: v.budget for k, v in valid.items()}


def test_synthetic_draw_matches_definition(spark):
    import hashlib
    runs = runs_frame(spark, [(9, START, 50, 7, 3, 10, 0.3, 0.7, -42, None)])
    rows = ds.synthetic_events(runs).orderBy("event_no").collect()
    rate = 3 * math.ceil(7 / 3)
    for r in rows:
        def u(field):
            digest = hashlib.md5(f"-42:{field}:{r.event_no}".encode()).hexdigest()
            return int(digest[:8], 16) / 2**32
        assert r.is_purchase == (u("kind") < 0.3)
        assert r.user_id == math.floor(10 * u("user"))
        assert r.gem_pack_id == math.floor(5 * u("pack"))
        assert r.price == (r.gem_pack_id + 1.0 if r.is_purchase else None)
        expected = START + dt.timedelta(milliseconds=(r.event_no * 1000) // rate)
        assert r.event_time.replace(tzinfo=UTC) == expected


def test_synthetic_stream_equals_batch(spark, odd, tmp_dir):
    runs = read_feed_runs(spark, odd)
    streamed = synthetic_events_stream_job(runs, f"{tmp_dir}/out", f"{tmp_dir}/ck")
    assert rows_of(streamed) == rows_of(ds.synthetic_events(runs).select(*streamed.columns))


def test_synthetic_stream_resumes_without_repeats_or_gaps(spark, tmp_dir):
    runs = runs_frame(spark, [(1, START, 2500, 1000, 4, 10, 0.5, 0.5, 3, None),
                              (2, START, 700, 300, 2, 10, 0.9, 0.1, 4, None),
                              (3, START, 10, 0, 2, 10, 0.9, 0.1, 4, None)])
    out, ck = f"{tmp_dir}/out", f"{tmp_dir}/ck"
    partial = synthetic_events_stream_job(runs, out, ck, stop_after_batch=0)
    assert 0 < partial.count() < 3200
    added = runs_frame(spark, [(0, START, 900, 700, 2, 10, 0.5, 0.5, 5, None)])
    full = synthetic_events_stream_job(runs.unionByName(added), out, ck)
    assert full.count() == 3200
    assert rows_of(full) == rows_of(ds.synthetic_events(runs).select(*full.columns))


def test_synthetic_export_decodes_back(spark, odd):
    from gemfeed.plans.datasets import synthetic_feed_export
    lines = synthetic_feed_export(spark, odd)
    feed = lines.select(F.col("event_no").alias("offset"), F.lit("run").alias("producer"),
                        F.current_timestamp().alias("arrived_at"), "line", "run_id")
    decoded = decode.classify_lines(feed.drop("run_id").withColumn("offset", F.col("offset")))
    assert decoded.where("reason <> 'ok'").count() == 0
    assert decoded.count() == ds.synthetic_events(read_feed_runs(spark, odd)).count()


def test_trace_checks_ticks_and_horizon(spark):
    trace = spark.createDataFrame(
        [(1, 2, 3.0, 0.0), (1, 2, 3.0, 0.0), (None, 2, 1.0, 5.0), (1, None, 1.0, 5.0), (1, 2, None, 7.0),
         (1, 2, 1.0, None), (1, 2, 1.0, -3.0), (1, 2, 1.0, 2.5), (4, 4, -2.0, 9.0)],
        "user_id int, gem_pack_id int, price double, time double")
    reasons = [r.reason for r in ds.trace_clean(trace).collect()]
    assert reasons == [None, None, "null_key", "null_key", None, "null_time", "not_tick", "not_tick", None]
    ticks = sorted(r.tick for r in ds.trace_tick_rows(trace).collect())
    assert ticks == [0, 0, 5, 5, 7, 9]
    load = {r.tick: (r.rows, r.amount) for r in ds.trace_tick_load(trace).collect()}
    assert load == {0: (2, 6.0), 5: (2, 2.0), 7: (1, 0.0), 9: (1, -2.0)}
    horizon = ds.trace_horizon(trace).collect()[0]
    assert (horizon.max_time, horizon.ticks) == (9.0, 10)
    negative = spark.createDataFrame([(1, 1, 1.0, -2.5)], trace.schema)
    assert ds.trace_horizon(negative).collect()[0].ticks == 0
    empty = spark.createDataFrame([(1, 1, 1.0, None)], trace.schema)
    row = ds.trace_horizon(empty).collect()[0]
    assert (row.max_time, row.ticks) == (None, 0)


@pytest.mark.parametrize("p", [0.0, 0.3, 0.5, 1.0])
def test_weighted_label_share_and_determinism(spark, odd, p):
    trace = read_txn_trace(spark, odd)
    labelled = ds.weighted_kind_label(trace, seed=123, p_purchase=p)
    again = ds.weighted_kind_label(trace, seed=123, p_purchase=p)
    assert rows_of(labelled) == rows_of(again)
    distinct = labelled.distinct()
    n = distinct.count()
    assert distinct.groupBy(*trace.columns).agg(F.countDistinct("kind").alias("k")).where("k > 1").count() == 0
    share = distinct.where("kind = 'purchase'").count() / n
    assert abs(share - p) <= 4 * math.sqrt(p * (1 - p) / n) + 0.002


def test_probabilities_must_sum_to_one(spark):
    check_probabilities(1 / 3, 2 / 3)
    with pytest.raises(ValueError):
        check_probabilities(0.6, 0.5)
    with pytest.raises(ValueError):
        check_probabilities(1.5, -0.5)


def test_trace_to_events_keeps_keys_and_times(spark, odd):
    trace = read_txn_trace(spark, odd)
    events = ds.trace_to_events(trace, seed=5, p_purchase=0.5)
    usable = ds.trace_clean(trace).where("usable")
    expected = usable.select("user_id", "gem_pack_id",
                             F.timestamp_seconds(F.lit(int(ds.DEFAULT_TRACE_START.timestamp())) + F.col("time"))
                             .alias("event_time"))
    assert rows_of(events.select("user_id", "gem_pack_id", "event_time")) == rows_of(expected)
    assert events.where("NOT is_purchase AND price IS NOT NULL").count() == 0


def test_trace_csv_round_trip(spark, odd, tmp_dir):
    trace = read_txn_trace(spark, odd)
    write_trace_csv(trace, f"{tmp_dir}/trace")
    back = read_trace_csv(spark, f"{tmp_dir}/trace")
    assert rows_of(back) == rows_of(trace)


def test_merge_keeps_every_row(spark, odd):
    from gemfeed.sources.tables import read_feed_lines
    feed_events = decode.valid_events(read_feed_lines(spark, odd))
    run_events = ds.synthetic_events(read_feed_runs(spark, odd))
    merged = ds.merge_event_sources(feed_events, run_events)
    assert merged.count() == feed_events.count() + run_events.count()
    assert merged.where("source = 'feed' AND run_id IS NOT NULL").count() == 0


def test_feed_frame_helper_builds_rows(spark):
    assert feed_frame(spark, ["a", "b"]).count() == 2
