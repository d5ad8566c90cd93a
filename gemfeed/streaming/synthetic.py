"""A stream of synthetic events for every valid run, paced at each run's effective rate.

The source is Spark's ``rate-micro-batch`` generator: micro-batch ``b``
carries the values ``b*R .. (b+1)*R - 1``, where ``R`` is the sum of the
valid runs' effective rates.  Each run owns a fixed slice of every batch, so
batch ``b`` holds events ``b*r .. (b+1)*r - 1`` of a run with rate ``r`` (one
second of its load); events past a run's budget are not emitted.  Values are
the same pure functions of (salt, event number) as the batch job, so pace,
restarts and partitioning never change them, and the checkpoint resumes at
the next batch without repeating or skipping event numbers.
"""

from __future__ import annotations

import datetime as dt
import time

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gemfeed.functions.feed_json import encode_event
from gemfeed.operators.datasets import event_columns, valid_runs
from gemfeed.streaming.common import start

# Most valid runs one stream lays out; the layout is broadcast to every micro-batch.
MAX_STREAM_RUNS = 100_000


def check_layout_size(runs: int) -> None:
    """Refuse to broadcast a layout of more runs than :data:`MAX_STREAM_RUNS`; split such run sets."""
    if runs > MAX_STREAM_RUNS:
        raise ValueError(f"{runs} runs in one stream; split them into streams of at most {MAX_STREAM_RUNS}")


def run_layout(runs: DataFrame) -> DataFrame:
    """Valid runs with their slice ``[lo, lo + effective_rate)`` of every micro-batch."""
    ok = valid_runs(runs).select("run_id", "started_at", "budget", "salt", "p_purchase", "effective_rate")
    upto = Window.orderBy("run_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return ok.withColumn("lo", F.sum("effective_rate").over(upto) - F.col("effective_rate"))


def kept_layout(runs: DataFrame, folder: str) -> DataFrame:
    """The layout stored in ``folder``, or the one of ``runs``, stored there first.

    Event numbers follow from the layout, so a resumed stream must go on with
    the one it began with, whatever runs have been added since.
    """
    spark = runs.sparkSession
    try:
        return spark.read.parquet(folder)
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
    run_layout(runs).write.parquet(folder)
    return spark.read.parquet(folder)


def synthetic_stream(spark, layout: DataFrame, total_rate: int, partitions: int | None = None,
                     seconds_per_batch: int = 1) -> DataFrame:
    """Streaming DataFrame of synthetic events laid out by ``layout`` (see :func:`run_layout`).

    Each micro-batch carries ``seconds_per_batch`` seconds of every run's
    load; values do not depend on it.
    """
    source = (spark.readStream.format("rate-micro-batch")
              .option("rowsPerBatch", total_rate * seconds_per_batch)
              .option("numPartitions", partitions or spark.sparkContext.defaultParallelism)
              .option("startTimestamp", 0)
              .option("advanceMillisPerBatch", 1000 * seconds_per_batch)
              .load())
    ticks = source.select((F.col("value") / F.lit(total_rate)).cast("bigint").alias("_b"),
                          F.pmod(F.col("value"), F.lit(total_rate)).alias("_o"))
    slices = F.broadcast(layout)
    placed = ticks.join(slices, (ticks["_o"] >= slices["lo"])
                        & (ticks["_o"] < slices["lo"] + slices["effective_rate"]))
    numbered = placed.withColumn("event_no", F.col("_b") * F.col("effective_rate") + F.col("_o") - F.col("lo")) \
        .where(F.col("event_no") < F.col("budget"))
    return event_columns(numbered)


def synthetic_events_stream_job(runs: DataFrame, out: str, checkpoint: str, pace: str = "0 seconds",
                                poll_seconds: float = 0.5, stop_after_batch: int | None = None) -> DataFrame:
    """Stream every valid run's events into ``out`` until each run has emitted its whole budget.

    ``pace`` is the trigger interval: ``"1 second"`` delivers each run at its
    effective rate in real time.  Runs are small settings rows, so their
    layout is computed first (a few rows) and broadcast to the stream.
    ``stop_after_batch`` stops early (after that batch id); running the job
    again with the same checkpoint resumes at the next batch, with the runs of
    the first start; runs added later need a stream of their own.
    """
    spark = runs.sparkSession
    layout = kept_layout(runs, f"{checkpoint}/runs").cache()
    totals = layout.agg(F.sum("effective_rate").alias("rate"), F.count(F.lit(1)).alias("runs"),
                        F.max(F.ceil(F.col("budget") / F.col("effective_rate"))).alias("batches")).first()
    check_layout_size(totals["runs"])
    if not totals["rate"]:
        layout.unpersist()
        return spark.createDataFrame([], "run_id bigint, event_no bigint, user_id int, gem_pack_id int, "
                                         "is_purchase boolean, price double, event_time timestamp")
    events = synthetic_stream(spark, layout, int(totals["rate"]))
    writer = events.writeStream.format("parquet").option("path", out)
    query = start(writer, checkpoint, {"processingTime": pace})
    try:
        last = int(totals["batches"]) - 1
        if stop_after_batch is not None:
            last = min(last, stop_after_batch)
        while query.isActive:
            progress = query.lastProgress
            if progress is not None and progress["batchId"] >= last:
                break
            if query.exception() is not None:
                raise RuntimeError(f"synthetic stream failed: {query.exception()}")
            time.sleep(poll_seconds)
    finally:
        query.stop()
        layout.unpersist()
    return spark.read.parquet(out)


def synthetic_feed_stream(spark, runs: DataFrame, started_now: bool = True,
                          partitions: int | None = None, seconds_per_batch: int = 1) -> tuple[DataFrame, int]:
    """A live ``feed_lines``-shaped stream of the runs' events, for load tests of the feed jobs.

    Each event is encoded as the producers send it and arrives when its
    micro-batch runs (``arrived_at`` is the batch's processing time), so the
    jobs see the same lines a live feed delivers.  With ``started_now`` every
    run's event clock starts when this function is called, as a live
    generator stamps events with the current time.  Returns the stream and
    its total rate in events per second.

    A micro-batch delivers the events of the ``seconds_per_batch`` seconds
    before it, as a live feed does, so the event clock starts one batch
    interval before now.
    """
    layout = run_layout(runs)
    if started_now:
        # A literal: current_timestamp() inside a stream is re-read at every micro-batch.
        start = dt.datetime.now(dt.timezone.utc) - dt.timedelta(seconds=seconds_per_batch)
        layout = layout.withColumn("started_at", F.lit(start).cast("timestamp"))
    layout = layout.cache()
    totals = layout.agg(F.sum("effective_rate").alias("rate"), F.count(F.lit(1)).alias("runs")).first()
    check_layout_size(totals["runs"])
    total = totals["rate"] or 0
    events = synthetic_stream(spark, layout, int(total), partitions, seconds_per_batch)
    lines = events.select(
        (F.col("run_id") * F.lit(1 << 40) + F.col("event_no")).alias("offset"),
        F.concat(F.lit("run-"), F.col("run_id").cast("string")).alias("producer"),
        F.current_timestamp().alias("arrived_at"),
        encode_event(F.col("user_id"), F.col("gem_pack_id"), F.col("is_purchase"), F.col("price"),
                     F.col("event_time")).alias("line"))
    return lines, int(total)
