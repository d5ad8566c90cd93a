"""Column helpers: durations, epoch-aligned windows, UTC days, latencies and seeded draws."""

from __future__ import annotations

import datetime as dt
import hashlib
import os

import pytest
from pyspark.sql import functions as F

from gemfeed.functions.draws import uniform_draw
from gemfeed.functions.time import (duration_micros, epoch_seconds_to_timestamp, seconds_between, tumble_start,
                                    utc_day, utc_hour)
from gemfeed.session import checkpoint_root, new_work_dir
from helpers import UTC


@pytest.mark.parametrize("text,micros", [("4 seconds", 4_000_000), ("1 hour", 3_600_000_000),
                                         ("250 ms", 250_000), ("1 day", 86_400_000_000), (2.5, 2_500_000)])
def test_duration_parsing(text, micros):
    assert duration_micros(text) == micros


def test_bad_duration_is_refused():
    with pytest.raises(ValueError):
        duration_micros("four seconds")


def test_tumble_start_is_epoch_aligned_also_before_1970(spark):
    values = [-5.5, -4.0, -0.001, 0.0, 3.999, 4.0, 1_772_409_601.25]
    df = spark.createDataFrame([(v,) for v in values], "t double").select(
        "t", tumble_start(F.timestamp_micros((F.col("t") * 1e6).cast("long")), "4 seconds").alias("s"),
        tumble_start(F.timestamp_micros((F.col("t") * 1e6).cast("long")), "4 seconds", "1 second").alias("o"))
    for row in df.collect():
        start = row.s.replace(tzinfo=UTC).timestamp()
        assert start <= row.t < start + 4 and start % 4 == 0
        shifted = row.o.replace(tzinfo=UTC).timestamp()
        assert shifted <= row.t < shifted + 4 and (shifted - 1) % 4 == 0


def test_utc_day_and_hour_ignore_the_session_time_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        ts = dt.datetime(2026, 3, 2, 23, 30, tzinfo=UTC)
        row = spark.createDataFrame([(ts,)], "t timestamp").select(
            utc_day(F.col("t")).alias("d"), F.unix_micros(utc_hour(F.col("t"))).alias("h")).first()
        assert row.d == dt.date(2026, 3, 2)
        assert row.h == int(dt.datetime(2026, 3, 2, 23, tzinfo=UTC).timestamp() * 1_000_000)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_epoch_seconds_truncate_and_reject_out_of_range(spark):
    rows = spark.createDataFrame([(1700000000.1239,), (-1.0019,), (1e300,), (float("nan"),)], "s double") \
        .select(F.unix_millis(epoch_seconds_to_timestamp(F.col("s"))).alias("ms")).collect()
    assert [r.ms for r in rows] == [1700000000123, -1001, None, None]


def test_seconds_between_keeps_sign(spark):
    row = spark.createDataFrame([(dt.datetime(2026, 1, 1, 0, 0, 1, 500000, tzinfo=UTC),
                                  dt.datetime(2026, 1, 1, 0, 0, 3, tzinfo=UTC))], "a timestamp, b timestamp") \
        .select(seconds_between(F.col("a"), F.col("b")).alias("d")).first()
    assert row.d == -1.5


def test_uniform_draw_is_md5_prefix_over_two_to_the_32(spark):
    rows = spark.range(0, 200).select("id", uniform_draw(F.lit(-7), "user", F.col("id")).alias("u")).collect()
    for r in rows:
        digest = hashlib.md5(f"-7:user:{r.id}".encode()).hexdigest()
        assert r.u == int(digest[:8], 16) / 2**32
        assert 0.0 <= r.u < 1.0


def test_work_dirs_live_under_the_configured_checkpoint_root(spark):
    root = checkpoint_root(spark)
    assert root == spark.conf.get("spark.checkpoint.dir").rstrip("/")
    first, second = new_work_dir(spark, "job"), new_work_dir(spark, "job")
    assert first != second and first.startswith(root) and os.path.isdir(first)
