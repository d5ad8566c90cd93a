"""Stored watermarks, results written while a stream runs, and what a micro-batch reads and writes."""

from __future__ import annotations

import json
from collections import Counter

from pyspark.sql import functions as F

from gemfeed.operators import decode, joins, windows
from gemfeed.operators.joins import JOIN_COLUMNS
from gemfeed.sources.tables import read_feed_lines
from gemfeed.streaming import jobs
from helpers import close_rows, feed_frame, rows_of
from test_streams import land_in_parts, land_rows_late, source


def purchases_at(spark, times, pack=0, price=1.0):
    """One purchase per arrival time, made up for the test."""
    lines = [json.dumps({"userID": 1, "gemPackID": pack, "price": price, "time": t}) for t in times]
    return feed_frame(spark, lines, arrivals=[float(t) for t in times])


def written(rows) -> Counter:
    return Counter((w["end"], w["gemPackID"], w["price"]) for w in (json.loads(r.value) for r in rows.collect()))


def test_watermarked_revenue_adds_up_over_a_stop(spark, odd, tmp_dir):
    feed = read_feed_lines(spark, odd)
    src, out, ck = f"{tmp_dir}/src", f"{tmp_dir}/out", f"{tmp_dir}/ck"
    land_rows_late(feed.where("offset % 2 = 0"), src)
    jobs.watermarked_revenue_job(source(spark, src), out, ck, delay="1 hour")
    land_rows_late(feed.where("offset % 2 = 1"), src)
    got = jobs.watermarked_revenue_job(source(spark, src), out, ck, delay="1 hour", input_ended=True).persist()
    assert got.where("kind = 'dropped'").count() > 0 and got.where("kind = 'result'").count() > 0
    assert got.groupBy("kind", "window_start", "gem_pack_id").count().where("count > 1").count() == 0
    total = got.groupBy("window_start", "window_end", "gem_pack_id").agg(F.sum("purchases").alias("purchases"), F.sum("revenue").alias("revenue"))
    expected = windows.window_aggregates(decode.typed_purchases(feed)).select(*total.columns)
    assert close_rows(rows_of(total), rows_of(expected))
    assert spark.read.text(f"{out}/json").count() == got.where("kind = 'result'").count()


def test_continuous_run_writes_json_and_a_resume_repeats_none(spark, tmp_dir):
    times = [101, 102, 105, 109, 113, 117, 121]
    src, out, ck = f"{tmp_dir}/src", f"{tmp_dir}/out", f"{tmp_dir}/ck"
    feed = purchases_at(spark, times)
    land_in_parts(feed, src, len(times), 0, 4)
    query = jobs.revenue_query(source(spark, src), out).option("checkpointLocation", ck).trigger(processingTime="1 second").start()
    query.processAllAvailable()
    assert written(spark.read.text(f"{out}/json")) == {(104.0, 0, 2.0): 1, (108.0, 0, 1.0): 1}
    query.stop()
    land_in_parts(feed, src, len(times), 4)
    for _ in range(2):  # the second run finds no new input
        got = jobs.revenue_job(source(spark, src), out, ck)
        assert set(written(spark.read.text(f"{out}/json")).values()) == {1}
        assert written(spark.read.text(f"{out}/json")) == written(jobs.current_json_results(spark, out))
    assert got.count() == 6 == sum(written(jobs.current_json_results(spark, out)).values())


def test_late_rows_revise_the_json_result(spark, odd, tmp_dir):
    feed = read_feed_lines(spark, odd)
    src, out, ck = f"{tmp_dir}/src", f"{tmp_dir}/out", f"{tmp_dir}/ck"
    for part in (0, 1):
        land_rows_late(feed.where(f"offset % 2 = {part}"), src)
        got = jobs.revenue_job(source(spark, src), out, ck, time_col="purchase_time")
    current = written(jobs.current_json_results(spark, out))
    results = windows.window_results(decode.typed_purchases(feed), time_col="purchase_time")
    want = written(results.select(windows.result_json(results).alias("value")))
    assert got.count() == len(want)
    assert {(e, p): round(v, 6) for e, p, v in current} == {(e, p): round(v, 6) for e, p, v in want}


def test_changelog_shows_each_change(spark, odd, tmp_dir):
    feed = read_feed_lines(spark, odd).where("offset % 5 = 0")
    src, shown = f"{tmp_dir}/src", f"{tmp_dir}/shown"
    land_in_parts(feed, src, 2)

    def show(row):
        with open(shown, "a") as file:
            file.write(f"{row.op}\n")

    changes = jobs.all_time_join_changelog_job(source(spark, src), f"{tmp_dir}/out", f"{tmp_dir}/ck", print_schemas=False, show=show)
    with open(shown) as file:
        assert Counter(line.strip() for line in file) == Counter(r.op for r in changes.collect())
    expected = joins.join_all_time(decode.typed_purchases(feed), decode.typed_ads(feed))
    assert rows_of(jobs.fold_changelog(changes)) == rows_of(expected)


def test_changes_are_summed_up_in_tasks_of_bounded_rows(spark, monkeypatch):
    monkeypatch.setattr(jobs, "CHANGES_PER_TASK", 100)
    times = [f"timestamp_seconds(id) AS {name}" for name in JOIN_COLUMNS[2:]]
    inserts = spark.range(900).selectExpr("'+' AS op", "id AS user_id", "1L AS gem_pack_id", *times)
    changes = inserts.unionByName(inserts.where("user_id < 50")).unionByName(inserts.where("user_id >= 850").withColumn("op", F.lit("-")))
    copies = jobs.count_copies(changes)
    assert copies.rdd.getNumPartitions() == 11
    assert {r.user_id: r.copies for r in copies.collect()} == {user: 2 if user < 50 else 1 for user in range(850)}
