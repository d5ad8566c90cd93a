"""Event datasets built from run settings or from a card transaction trace.

Synthetic events are a pure function of (salt, event number): every random
value is an MD5-based draw (:mod:`gemfeed.functions.draws`), so the output
does not depend on partitioning or on how often a task is retried.  Large
runs are cut into fixed-size chunks that are spread over tasks before they
are expanded, so one run with a huge budget never lands in a single task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gemfeed.functions.draws import check_probabilities, probabilities_ok, uniform_draw

# Users and packs drawn by the synthetic load: ids 0..9 and 0..4, price = pack id + 1.
SYNTHETIC_USERS = 10
SYNTHETIC_PACKS = 5
# Events expanded per chunk of a run.
CHUNK_EVENTS = 1_000_000
DEFAULT_TRACE_START = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def run_settings_check(runs: DataFrame) -> DataFrame:
    """Validate each run: first failing check as ``reason``, and the effective event rate of valid runs."""
    reason = (F.when(F.col("budget") <= 0, F.lit("bad_budget"))
              .when(F.col("rate") <= 0, F.lit("bad_rate"))
              .when(F.col("producers") <= 0, F.lit("bad_producers"))
              .when(~probabilities_ok(F.col("p_purchase"), F.col("p_ad")), F.lit("bad_probabilities"))
              .when(F.col("salt").isNull(), F.lit("no_salt")))
    checked = runs.withColumn("reason", reason)
    per_producer = F.expr("(cast(rate AS bigint) + producers - 1) div nullif(producers, 0)")
    return checked.select(
        "run_id", F.col("reason").isNull().alias("valid"), "reason",
        F.when(F.col("reason").isNull(), F.col("producers").cast("bigint") * per_producer)
         .alias("effective_rate"))


def valid_runs(runs: DataFrame) -> DataFrame:
    """Valid runs with their settings and effective rate."""
    checked = run_settings_check(runs).where(F.col("valid")).select("run_id", "effective_rate")
    return runs.join(checked, "run_id")


def synthetic_events(runs: DataFrame, chunk_events: int = CHUNK_EVENTS, partitions: int | None = None) -> DataFrame:
    """Events ``0 .. budget-1`` of every valid run: kind, user, pack, price and event time."""
    ok = valid_runs(runs).select("run_id", "started_at", "budget", "salt", "p_purchase", "effective_rate")
    chunks = ok.withColumn("_chunk", F.explode(F.sequence(
        F.lit(0).cast("bigint"), F.floor((F.col("budget") - 1) / F.lit(chunk_events)).cast("bigint"))))
    # Chunk rows are tiny, so only an explicit number keeps adaptive execution from merging them into one task.
    n_chunks = chunks.count() if partitions is None else partitions
    chunks = chunks.repartition(max(1, n_chunks))
    first = F.col("_chunk") * F.lit(chunk_events)
    last = F.least(first + F.lit(chunk_events), F.col("budget")) - F.lit(1)
    events = chunks.withColumn("event_no", F.explode(F.sequence(first, last)))
    return event_columns(events)


def event_columns(numbered: DataFrame) -> DataFrame:
    """Synthetic event fields of numbered events.

    ``numbered`` carries ``run_id``, ``event_no``, ``salt``, ``p_purchase``,
    ``started_at`` and ``effective_rate``.
    """
    i, salt = F.col("event_no"), F.col("salt")
    is_purchase = uniform_draw(salt, "kind", i) < F.col("p_purchase")
    user = F.floor(F.lit(SYNTHETIC_USERS) * uniform_draw(salt, "user", i)).cast("int")
    pack = F.floor(F.lit(SYNTHETIC_PACKS) * uniform_draw(salt, "pack", i)).cast("int")
    offset_ms = F.expr("(event_no * 1000) div effective_rate")
    return numbered.select(
        "run_id", "event_no", user.alias("user_id"), pack.alias("gem_pack_id"),
        is_purchase.alias("is_purchase"),
        F.when(is_purchase, pack.cast("double") + F.lit(1.0)).alias("price"),
        F.timestamp_micros(F.unix_micros(F.col("started_at")) + offset_ms * F.lit(1000)).alias("event_time"),
    )


def trace_clean(trace: DataFrame) -> DataFrame:
    """Every trace row with the first reason it cannot be replayed (null when usable)."""
    t = F.col("time")
    not_tick = (t < 0) | (F.pmod(t, F.lit(1.0)) != F.lit(0.0))
    reason = (F.when(F.col("user_id").isNull() | F.col("gem_pack_id").isNull(), F.lit("null_key"))
              .when(t.isNull(), F.lit("null_time"))
              .when(not_tick, F.lit("not_tick")))
    return trace.withColumn("reason", reason).select(
        "user_id", "gem_pack_id", "price", "time", F.col("reason").isNull().alias("usable"), "reason")


def on_tick(time: Column) -> Column:
    return time.isNotNull() & (time >= 0) & (F.pmod(time, F.lit(1.0)) == F.lit(0.0))


def trace_tick_rows(trace: DataFrame) -> DataFrame:
    """Trace rows whose time is a whole, non-negative number of seconds, with that tick."""
    return trace.where(on_tick(F.col("time"))).select(
        "user_id", "gem_pack_id", "price", "time", F.col("time").try_cast("bigint").alias("tick"))


def trace_horizon(trace: DataFrame) -> DataFrame:
    """Largest time in the trace and the number of one-second ticks a replay visits."""
    return trace.agg(F.max("time").alias("max_time")).select(
        "max_time",
        F.when(F.col("max_time") >= 0, F.col("max_time").try_cast("bigint") + F.lit(1))
         .otherwise(F.lit(0)).cast("bigint").alias("ticks"))


def trace_tick_load(trace: DataFrame) -> DataFrame:
    """Rows and amount per replay tick."""
    return trace_tick_rows(trace).groupBy("tick").agg(
        F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum("price"), F.lit(0.0)).alias("amount"))


def row_draw(seed: int | str, df: DataFrame) -> Column:
    """Uniform draw in [0, 1) from the seed and all of a row's values (identical rows draw alike)."""
    values = F.to_json(F.struct(*[F.col(c) for c in df.columns]), {"ignoreNullFields": "false"})
    return uniform_draw(F.lit(str(seed)), "kind", values)


def weighted_kind_label(trace: DataFrame, seed: int | str, p_purchase: float = 0.5,
                        p_ad: float | None = None) -> DataFrame:
    """Label every row ``'purchase'`` or ``'ad'`` with the given probabilities, reproducibly."""
    p_ad = 1.0 - p_purchase if p_ad is None else p_ad
    check_probabilities(p_purchase, p_ad)
    kind = F.when(row_draw(seed, trace) < F.lit(p_purchase), F.lit("purchase")).otherwise(F.lit("ad"))
    return trace.withColumn("kind", kind)


def trace_to_events(trace: DataFrame, seed: int | str, p_purchase: float = 0.5, p_ad: float | None = None,
                    start: dt.datetime = DEFAULT_TRACE_START) -> DataFrame:
    """Usable trace rows as feed events: a purchase keeps its price, an ad drops it; tick t is start + t s."""
    usable = trace_clean(trace).where(F.col("usable")).select("user_id", "gem_pack_id", "price", "time")
    labelled = weighted_kind_label(usable, seed, p_purchase, p_ad)
    is_purchase = F.col("kind") == F.lit("purchase")
    start_us = int(round(start.timestamp() * 1_000_000))
    return labelled.select(
        "user_id", "gem_pack_id", is_purchase.alias("is_purchase"),
        F.when(is_purchase, F.col("price")).alias("price"),
        F.timestamp_micros(F.lit(start_us) + (F.col("time") * F.lit(1_000_000)).try_cast("bigint"))
         .alias("event_time"))


def trace_purchases(trace: DataFrame, start: dt.datetime = DEFAULT_TRACE_START) -> DataFrame:
    """Usable trace rows as purchases that happen and arrive at ``start`` plus their tick in seconds."""
    at = F.timestamp_micros(F.lit(int(round(start.timestamp() * 1_000_000))) + (F.col("time") * F.lit(1_000_000)).try_cast("bigint"))
    return trace_clean(trace).where(F.col("usable")).select(
        "user_id", "gem_pack_id", "price", at.alias("purchase_time"), at.alias("process_time"))


def merge_event_sources(feed_events: DataFrame, run_events: DataFrame) -> DataFrame:
    """Union by name of decoded feed events and synthetic run events, keeping every row."""
    feed = feed_events.select(
        F.lit("feed").alias("source"), F.lit(None).cast("bigint").alias("run_id"),
        F.col("user_id").cast("bigint"), F.col("gem_pack_id").cast("bigint"),
        "is_purchase", "price", "event_time")
    runs = run_events.select(
        F.lit("run").alias("source"), F.col("run_id").cast("bigint"),
        F.col("user_id").cast("bigint"), F.col("gem_pack_id").cast("bigint"),
        "is_purchase", "price", "event_time")
    return feed.unionByName(runs, allowMissingColumns=True)
