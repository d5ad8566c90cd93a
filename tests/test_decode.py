"""Decoding: every defect class on hand-written lines, and agreement with a brute-force decoder."""

from __future__ import annotations

import json
import math
import os

import pytest

from gemfeed.operators import decode
from gemfeed.sources.tables import read_feed_lines
from helpers import UTC, feed_frame, ts

# Lines made up for the test, one per defect class and edge case.
CASES = [
    ('{"userID": 3, "gemPackID": 2, "price": 3.0, "time": 1700000000.125}', "ok"),
    ('{"userID": 3, "gemPackID": 2, "time": 1700000000.5}', "ok"),
    (' \t{"userID": 1, "gemPackID": 0, "time": 1}\r ', "ok"),
    ('{"time": 5, "gemPackID": 1, "userID": 2, "v": 2, "os": "ios"}', "ok"),
    ('{"userID": 2, "gemPackID": 2, "time": 1, "price": null}', "ok"),
    ('{"userID": 2, "gemPackID": 2, "time": 1, "price": -4.5}', "ok"),
    ('{"userID": 2, "gemPackID": -7, "time": -0.0015}', "ok"),
    ('{"userID": 2, "gemPackID": 2, "time": 1.7e9}', "ok"),
    ('{"userID": 2, "gemPackID": 2, "time": 1, "meta": "caf\\u00e9 \\ud83d\\udc8e ' + "x" * 5000 + '"}', "ok"),
    ('{"userID": 2, "gemPackID": 2, "time": 1, "meta": {"a": [1, {"b": null}]}}', "ok"),
    ("", "empty"),
    ("  \t\r ", "empty"),
    ("oops", "not_json"),
    ('{"userI', "not_json"),
    ("﻿" + '{"userID": 2, "gemPackID": 2, "time": 1}', "not_json"),
    ('{"userID": 2, "gemPackID": 2, "time": 1} xx', "not_json"),
    ('{"userID": 2, "gemPackID": 2, "time": 1}}', "not_json"),
    ('{"userID": 2, "gemPackID": 2, "time": 1}, {"a": 1}', "not_json"),
    ("{'userID': 2, 'gemPackID': 2, 'time': 1}", "not_json"),
    ('{"userID": 2, "gemPackID": 2, "time": NaN}', "not_json"),
    ('{"userID": 2, "gemPackID": 2, "time": 01}', "not_json"),
    (" " + '{"userID": 2, "gemPackID": 2, "time": 1}', "not_json"),
    ("[1]", "not_object"),
    ("null", "not_object"),
    ("42", "not_object"),
    ('"text"', "not_object"),
    ('[{"userID": 2, "gemPackID": 2, "time": 1}]', "not_object"),
    ("{}", "missing_field"),
    ('{"UserID": 2, "gemPackID": 2, "time": 1}', "missing_field"),
    ('{"userID": 2, "gemPackID": 2}', "missing_field"),
    ('{"userID": 2.0, "gemPackID": 2, "time": 1}', "bad_type"),
    ('{"userID": 2e0, "gemPackID": 2, "time": 1}', "bad_type"),
    ('{"userID": "2", "gemPackID": 2, "time": 1}', "bad_type"),
    ('{"userID": null, "gemPackID": 2, "time": 1}', "bad_type"),
    ('{"userID": 2, "gemPackID": 2, "time": "1.5"}', "bad_type"),
    ('{"userID": 2, "gemPackID": 2, "time": "NaN"}', "bad_type"),
    ('{"userID": 2, "gemPackID": 2, "time": 1, "price": "x"}', "bad_type"),
    ('{"userID": 2, "gemPackID": 2, "time": 1, "price": "4.99"}', "bad_type"),
    ('{"userID": 2, "gemPackID": 2, "time": 1, "price": true}', "bad_type"),
    ('{"userID": 99999999999999999999, "gemPackID": 2, "time": 1}', "bad_type"),
]


def brute_force_decode(line: str):
    """Brute-force decoder with Python's json module: (reason, fields)."""
    t = line.strip(" \t\r\n")
    if t == "":
        return "empty", None

    def reject(token):
        raise ValueError(token)
    try:
        value = json.loads(t, parse_constant=reject)
    except ValueError:
        return "not_json", None
    if not isinstance(value, dict):
        return "not_object", None
    if not all(k in value for k in ("userID", "gemPackID", "time")):
        return "missing_field", None

    def is_int(x):
        return isinstance(x, int) and not isinstance(x, bool) and -(2**63) <= x < 2**63

    def is_num(x):
        return isinstance(x, (int, float)) and not isinstance(x, bool)
    if not (is_int(value["userID"]) and is_int(value["gemPackID"]) and is_num(value["time"])):
        return "bad_type", None
    if "price" in value and not (value["price"] is None or is_num(value["price"])):
        return "bad_type", None
    price = value.get("price")
    return "ok", (value["userID"], value["gemPackID"], "price" in value,
                  None if price is None else float(price), math.trunc(float(value["time"]) * 1000))


def _decoded_tuple(row):
    ms = None
    if row.event_time is not None:
        ms = round(row.event_time.replace(tzinfo=UTC).timestamp() * 1000)
    return row.user_id, row.gem_pack_id, row.is_purchase, row.price, ms


def test_hand_written_lines_get_their_reason(spark):
    df = decode.classify_lines(feed_frame(spark, [line for line, _ in CASES]))
    got = {r.offset: r for r in df.collect()}
    for k, (line, reason) in enumerate(CASES):
        assert got[k].reason == reason, line
        assert brute_force_decode(line)[0] == reason, line
        assert got[k].is_bad == (reason != "ok")
        if reason == "ok":
            assert _decoded_tuple(got[k]) == brute_force_decode(line)[1], line
        else:
            assert _decoded_tuple(got[k]) == (None, None, None, None, None)


def test_event_time_truncates_to_milliseconds(spark):
    lines = ['{"userID": 1, "gemPackID": 1, "time": 1700000000.1239}',
             '{"userID": 1, "gemPackID": 1, "time": -1.0019}']
    rows = decode.decode_feed(feed_frame(spark, lines)).orderBy("offset").collect()
    assert round(rows[0].event_time.replace(tzinfo=UTC).timestamp() * 1000) == 1700000000123
    assert round(rows[1].event_time.replace(tzinfo=UTC).timestamp() * 1000) == -1001


def test_decode_keeps_every_row_and_raw_columns(spark):
    lines = [line for line, _ in CASES]
    feed = feed_frame(spark, lines)
    out = decode.decode_feed(feed)
    assert out.columns == decode.DECODED_COLUMNS
    rows = out.orderBy("offset").collect()
    assert [r.line for r in rows] == lines
    assert rows[0].arrived_at.replace(tzinfo=UTC) == ts(1_772_409_600.0)


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_decoder_agrees_with_brute_force_on_table(spark, data_dir, folder):
    feed = read_feed_lines(spark, os.path.join(data_dir, folder))
    rows = decode.classify_lines(feed).collect()
    assert len(rows) == feed.count()
    for r in rows:
        reason, fields = brute_force_decode(r.line)
        assert r.reason == reason, r.line
        if reason == "ok":
            assert _decoded_tuple(r) == fields, r.line


def test_split_partitions_valid_lines(spark, odd):
    feed = read_feed_lines(spark, odd)
    purchases = decode.typed_purchases(feed).count()
    ads = decode.typed_ads(feed).count()
    valid = decode.valid_events(feed).count()
    bad = decode.quarantine(feed).count()
    assert purchases + ads == valid
    assert valid + bad == feed.count()


def test_quality_report_counts_every_line(spark, odd):
    feed = read_feed_lines(spark, odd)
    report = decode.quality_report(feed).collect()
    assert sum(r.lines for r in report) == feed.count()
    assert {r.reason for r in report} <= {"ok", "empty", "not_json", "not_object", "missing_field", "bad_type"}


def test_encode_round_trips_through_decode(spark, odd):
    feed = read_feed_lines(spark, odd)
    encoded = decode.encode_feed(feed)
    again = encoded.selectExpr("offset", "'x' AS producer", "timestamp'2026-01-01 00:00:00' AS arrived_at",
                               "line")
    redecoded = decode.decode_feed(again).select("offset", "is_bad", "user_id", "gem_pack_id", "is_purchase",
                                                 "price", "event_time")
    original = decode.valid_events(feed).select("offset", "user_id", "gem_pack_id", "is_purchase", "price",
                                                "event_time")
    assert redecoded.where("is_bad").count() == 0
    diff = redecoded.drop("is_bad").exceptAll(original)
    assert diff.count() == 0
    assert redecoded.count() == original.count()
    keys = {tuple(sorted(json.loads(r.line))) for r in encoded.collect()}
    assert keys <= {("gemPackID", "time", "userID"), ("gemPackID", "price", "time", "userID")}


def test_a_line_that_closes_the_parse_early_is_not_json(spark):
    event = '{"userID": 1, "gemPackID": 2, "time": 3}'
    bad = [event + "]", event + "] x", event + "],[1", "]", "],[", event + "," + event, "1,2"]
    lines = spark.createDataFrame([(i, x) for i, x in enumerate([event, " ", "7", *bad])], "offset bigint, line string").selectExpr(
        "offset", "'p' as producer", "timestamp'2026-03-01' as arrived_at", "line")
    reasons = [r.reason for r in decode.classify_lines(lines).orderBy("offset").collect()]
    assert reasons == ["ok", "empty", "not_object", *["not_json"] * len(bad)]
