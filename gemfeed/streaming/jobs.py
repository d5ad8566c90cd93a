"""The streaming jobs: split, print, land, aggregate and join the live feed.

Each ``*_job`` function takes a streaming DataFrame of feed rows (the
``feed_lines`` shape) and output/checkpoint folders, runs the query and
returns the final table read back as a batch DataFrame.  ``trigger`` defaults
to processing everything available and stopping; pass for example
``{"processingTime": "4 seconds"}`` to run continuously.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from gemfeed.functions.time import duration_micros, floor_at_epoch
from gemfeed.operators import decode, windows
from gemfeed.operators.joins import JOIN_COLUMNS, JOIN_KEYS, left_join_exact
from gemfeed.streaming.batch_table import PART, BatchTable
from gemfeed.streaming.common import each_batch, run_until_done

SPLIT_COLUMNS = ["kind", "offset", "arrived_at", "user_id", "gem_pack_id", "price", "event_time",
                 "reason", "line"]


# --- split, print, land -------------------------------------------------------------------------

def feed_split_job(feed_stream: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> DataFrame:
    """Write typed purchases, typed ads and quarantined bad lines as three tables under ``out``.

    The micro-batch is decoded once and written to ``out/purchases``,
    ``out/ads`` and ``out/quarantine``, each into the folder of its batch id.
    Returns the union of the three tables in one shape (``kind`` purchase, ad
    or bad).
    """
    purchases, ads, bad = split_tables(feed_stream.sparkSession, out)

    def write(batch: DataFrame, batch_id: int) -> None:
        of = lambda kind: batch.where(F.col("kind") == kind)
        purchases.write(of("purchase").select("offset", "arrived_at", "user_id", "gem_pack_id", "price",
                                              F.col("event_time").alias("purchase_time"), F.col("arrived_at").alias("process_time")), batch_id)
        ads.write(of("ad").select("offset", "arrived_at", "user_id", "gem_pack_id", F.col("event_time").alias("ad_time"),
                                  F.col("arrived_at").alias("process_time")), batch_id)
        bad.write(of("bad").select("offset", "arrived_at", "line", "reason"), batch_id)

    run_until_done(decode.split_feed(feed_stream).writeStream.foreachBatch(each_batch(write)), checkpoint, trigger)
    return read_split_tables(feed_stream.sparkSession, out)


def split_tables(spark: SparkSession, out: str) -> tuple[BatchTable, BatchTable, BatchTable]:
    """The tables of typed purchases, typed ads and bad lines that :func:`feed_split_job` writes."""
    row = "offset bigint, arrived_at timestamp"
    return (BatchTable(spark, f"{out}/purchases", f"{row}, user_id bigint, gem_pack_id bigint, price double, purchase_time timestamp, "
                                                  "process_time timestamp"),
            BatchTable(spark, f"{out}/ads", f"{row}, user_id bigint, gem_pack_id bigint, ad_time timestamp, process_time timestamp"),
            BatchTable(spark, f"{out}/quarantine", f"{row}, line string, reason string"))


def read_split_tables(spark: SparkSession, out: str) -> DataFrame:
    purchases, ads, bad = (table.read() for table in split_tables(spark, out))
    kinds = [purchases.withColumnRenamed("purchase_time", "event_time").withColumn("kind", F.lit("purchase")),
             ads.withColumnRenamed("ad_time", "event_time").withColumn("kind", F.lit("ad")), bad.withColumn("kind", F.lit("bad"))]
    rows = kinds[0].unionByName(kinds[1], allowMissingColumns=True).unionByName(kinds[2], allowMissingColumns=True)
    return rows.select(*SPLIT_COLUMNS)


def decoded_print_job(feed_stream: DataFrame, out: str, checkpoint: str, trigger: dict | None = None,
                      show: Callable[[Row], None] = print) -> DataFrame:
    """Print every decoded valid record as it arrives, and keep the records under ``out``.

    ``show`` runs once per record in the task that holds it, so records appear
    on the console of their executor and none passes through the driver.
    """
    events = decode.valid_events(feed_stream).select(
        "offset", "arrived_at", "user_id", "gem_pack_id", "price", "is_purchase", "event_time")
    printed = BatchTable(feed_stream.sparkSession, out, "offset bigint, arrived_at timestamp, user_id bigint, gem_pack_id bigint, "
                                                        "price double, is_purchase boolean, event_time timestamp")

    def show_and_keep(batch: DataFrame, batch_id: int) -> None:
        batch.foreach(show)
        printed.write(batch, batch_id)

    run_until_done(events.writeStream.foreachBatch(each_batch(show_and_keep)), checkpoint, trigger)
    return printed.read().drop(PART)


OFFSETS_PER_RANGE = 1_000_000


def landing_job(feed_stream: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> DataFrame:
    """Land raw rows into a table holding each offset once, even when ranges are re-delivered.

    Each micro-batch is merged into the table by offset, however late its
    rows are: those with an offset that an earlier batch landed are left out.
    Rows are stored by range of offsets, and only the ranges that a batch
    touches are read.  Lines without an offset, as text feeds have them, are
    all kept.
    """
    landed = BatchTable(feed_stream.sparkSession, out, "offset bigint, producer string, arrived_at timestamp, line string, offsets bigint",
                        ["offsets"])
    ranged = feed_stream.withColumn("offsets", F.floor(F.col("offset") / OFFSETS_PER_RANGE))

    def merge(batch: DataFrame, batch_id: int) -> None:
        landed.tidy(batch_id)
        rows = batch.where("offset is not null").dropDuplicates(["offset"])
        # One number per million offsets; as literals they prune the folders that are read.
        ranges = [row.offsets for row in batch.where("offset is not null").select("offsets").distinct().collect()]
        known = landed.read(before=batch_id).where(F.col("offsets").isin(ranges)).select("offset")
        rows = rows.join(known, "offset", "left_anti").select(*batch.columns).unionByName(batch.where("offset is null"))
        landed.write(rows.hint("rebalance", "offsets"), batch_id)

    run_until_done(ranged.writeStream.foreachBatch(each_batch(merge)), checkpoint, trigger)
    return landed.read().drop(PART, "offsets")


# --- aggregation mode ---------------------------------------------------------------------------

RESULT_COLUMNS = ["window_start", "window_end", "gem_pack_id", "revenue", "max_event_time",
                  "max_process_time", "event_time_latency", "processing_time_latency"]
AGGREGATE_SCHEMA = ("window_start timestamp, window_end timestamp, gem_pack_id bigint, revenue double, "
                    "purchases bigint, max_event_time timestamp, max_process_time timestamp")
GROUP = ["window_start", "window_end", "gem_pack_id"]


def merged_revenue_table(partials: DataFrame) -> DataFrame:
    """One row per window and pack from partial sums: sums add, maxima take the maximum."""
    return partials.groupBy(*GROUP).agg(
        F.sum("revenue").alias("revenue"), F.sum("purchases").alias("purchases"),
        F.max("max_event_time").alias("max_event_time"), F.max("max_process_time").alias("max_process_time"))


DAY = 86_400_000_000
NOTHING_READ = -2**62  # the watermark before the first row, in microseconds


def _day(time: str) -> Column:
    return F.floor(F.unix_micros(time) / DAY).cast("int")


def partial_sums(spark: SparkSession, out: str) -> BatchTable:
    """Partial sums per micro-batch, window and pack, stored by day of the window."""
    return BatchTable(spark, f"{out}/partials", f"{AGGREGATE_SCHEMA}, day int", ["day"],
                      merge=lambda rows: merged_revenue_table(rows).withColumn("day", _day("window_start")))


def _as_json(results: DataFrame) -> DataFrame:
    results = windows.with_latency(results)
    return results.select(windows.result_json(results).alias("value"))


def json_results(spark: SparkSession, out: str) -> BatchTable:
    """The JSON results that a revenue job writes, one object per line."""
    return BatchTable(spark, f"{out}/json", "value string", text=True)


def current_json_results(spark: SparkSession, out: str) -> DataFrame:
    """The latest JSON result of every window and pack (``value``).

    A window that got late rows after its result was written has an older one as well.
    """
    parsed = F.from_json("value", "gemPackID bigint, end double")
    return json_results(spark, out).read().groupBy(parsed.alias("key")).agg(F.max_by("value", PART).alias("value")).select("value")


def _stream_window_aggregate(purchases: DataFrame, size: str, time_col: str) -> DataFrame:
    w = F.window(F.col(time_col), size)
    return purchases.groupBy(w.alias("w"), "gem_pack_id").agg(
        windows.revenue_sum(F.col("price")).alias("revenue"),
        F.count(F.lit(1)).alias("purchases"),
        F.max("purchase_time").alias("max_event_time"),
        F.max("process_time").alias("max_process_time"),
    ).select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "gem_pack_id",
             "revenue", "purchases", floor_at_epoch(F.col("max_event_time")).alias("max_event_time"),
             "max_process_time")


def _write_open_windows(sums: BatchTable, results: BatchTable, still_open: Callable[[int], DataFrame]) -> None:
    """Write results for the windows that the end of the input left open, given the watermark.

    They get the number of the next micro-batch, which replaces them if the
    job is resumed with more input.
    """
    last = sums.parts()[-1:]
    if last and all(part.last <= last[0].last for part in results.parts()):
        results.write(_as_json(still_open(last[0].mark)), last[0].last + 1)


def revenue_query(feed_stream: DataFrame, out: str, size: str = "4 seconds", time_col: str = "process_time"):
    """The query of :func:`revenue_job` as a ready ``DataStreamWriter``."""
    spark = feed_stream.sparkSession
    purchases = decode.purchases_from_events(decode.valid_events(feed_stream))
    partials, results = partial_sums(spark, out), json_results(spark, out)
    # A clock that runs ahead must not close windows, so an event counts no later than its arrival.
    reached = F.least(F.col("max_event_time"), F.col("max_process_time")) if time_col == "purchase_time" else F.col("max_process_time")

    def write(batch: DataFrame, batch_id: int) -> None:
        partials.tidy(batch_id)
        before = partials.mark(batch_id, NOTHING_READ)
        sums = windows.window_aggregates(batch, time_col, size).drop("null_prices").withColumn("day", _day("window_start")).persist()
        seen = sums.agg(F.max(F.unix_micros(reached)).alias("latest"), F.collect_set("day").alias("days")).first()
        now = before if seen.latest is None else max(before, seen.latest)
        # Due are the windows that closed since the last micro-batch, and closed ones that got late rows.
        end, due = F.unix_micros("window_end"), sums
        if partials.parts(batch_id):
            earlier = partials.read(before=batch_id)
            closing = earlier.where((F.col("day") >= (before - duration_micros(size)) // DAY) & (end > before))
            revised = earlier.where(F.col("day").isin(seen.days) & (end <= before)).join(
                sums.where(end <= before).select("window_start").distinct(), "window_start", "left_semi")
            due = merged_revenue_table(sums.unionByName(closing.select(*sums.columns)).unionByName(revised.select(*sums.columns)))
        results.write(_as_json(due.where(end <= now)), batch_id)
        partials.write(sums.hint("rebalance", "day"), batch_id, now)
        sums.unpersist()

    return purchases.writeStream.foreachBatch(write)


def revenue_job(feed_stream: DataFrame, out: str, checkpoint: str, size: str = "4 seconds",
                time_col: str = "process_time", trigger: dict | None = None) -> DataFrame:
    """Aggregation mode: revenue per pack per tumbling window, written as five-key JSON results.

    A window's result is written to ``out/json`` once, when the feed has
    reached the window's end.  No row is lost for coming late: a window that
    gets rows after that is written again, and :func:`current_json_results`
    gives the latest result of each.  When the input is used up, the windows
    still open are written too; if the job is resumed, they stay open.

    Sums are kept as partial sums per micro-batch, so no state is held in memory.
    ``time_col`` is ``process_time`` (arrival, the default) or
    ``purchase_time`` (event time).  Returns the result per window and pack.
    """
    spark = feed_stream.sparkSession
    run_until_done(revenue_query(feed_stream, out, size, time_col), checkpoint, trigger)
    partials = partial_sums(spark, out)
    _write_open_windows(partials, json_results(spark, out), lambda mark: merged_revenue_table(
        partials.read().where(F.unix_micros("window_end") > mark)))
    return windows.with_latency(partials.merged()).select(*RESULT_COLUMNS)


def watermarked_revenue_job(feed_stream: DataFrame, out: str, checkpoint: str, size: str = "4 seconds", delay: str = "0 seconds",
                            trigger: dict | None = None, input_ended: bool = False) -> DataFrame:
    """Revenue per pack and arrival window in bounded state, with a report of what came too late.

    The watermark is the latest arrival read so far, less ``delay``.  It is
    stored with the sums of the windows still open, which each micro-batch
    reads, updates and writes anew; nothing older is ever read.  Once the
    watermark has passed a window's end, the window's one result is
    written, to ``out/results`` and as JSON to ``out/json``, and its sums
    are released.  Purchases that come later are summed up in
    ``out/dropped``, so results and dropped rows add up to the feed.

    ``input_ended`` says that no more input will come, so that the last
    windows are written as well.  If the job is resumed after all, they are
    open again and their results are replaced.

    Returns one row per ``kind`` (``result`` or ``dropped``), window and pack,
    with windows still open among the results.
    """
    spark = feed_stream.sparkSession
    table = lambda name: BatchTable(spark, f"{out}/{name}", AGGREGATE_SCHEMA)
    open_sums, results, dropped, written = table("open"), table("results"), table("dropped"), json_results(spark, out)
    end = F.unix_micros("window_end")

    def state(before: int | None = None) -> DataFrame:
        """The sums that the last micro-batch left open."""
        return open_sums.read_parts(open_sums.parts(before)[-1:]).drop(PART)

    def write(batch: DataFrame, batch_id: int) -> None:
        for past in (results, dropped, written):
            past.tidy(batch_id)
        before = open_sums.mark(batch_id, NOTHING_READ)
        latest = batch.agg(F.max(F.unix_micros("arrived_at"))).first()[0]
        now = before if latest is None else max(before, latest - duration_micros(delay))
        sums = windows.window_aggregates(decode.typed_purchases(batch), "process_time", size).drop("null_prices").persist()
        kept = merged_revenue_table(state(batch_id).unionByName(sums.where(end > before))).persist()
        closed = kept.where(end <= now)
        dropped.write(sums.where(end <= before), batch_id)
        results.write(closed, batch_id)
        written.write(_as_json(closed), batch_id)
        open_sums.write(kept.where(end > now), batch_id, now)
        kept.unpersist()
        sums.unpersist()

    run_until_done(feed_stream.writeStream.foreachBatch(write), checkpoint, trigger)
    if input_ended:
        _write_open_windows(open_sums, written, lambda mark: state())
    late = dropped.read().groupBy(*GROUP).agg(F.sum("purchases").alias("purchases"), F.sum("revenue").alias("revenue"))
    rows = results.read().drop(PART).unionByName(state()).withColumn("kind", F.lit("result")).unionByName(
        late.withColumn("kind", F.lit("dropped")), allowMissingColumns=True)
    return rows.select("kind", *GROUP, "purchases", "revenue")


def closed_window_revenue_job(feed_stream: DataFrame, out: str, checkpoint: str, size: str = "4 seconds",
                              time_col: str = "process_time", watermark_delay: str = "0 seconds",
                              trigger: dict | None = None, clock_lead: str = "1 minute") -> DataFrame:
    """Emit each window's revenue once, after the watermark passes its end.

    Rows behind the watermark are dropped (Spark reports them as
    ``numRowsDroppedByWatermark``); windows still open when the input ends
    are not emitted.  Uses Spark's exactly-once JSON file sink.

    No purchase happens after it arrives.  One stamped more than
    ``clock_lead`` ahead of its arrival counts at its arrival time instead, so
    that a wrong clock can't close the windows of all others.
    """
    purchases = decode.purchases_from_events(decode.valid_events(feed_stream))
    latest = F.col("process_time") + F.expr(f"INTERVAL {clock_lead}")
    stamped = F.when(F.col("purchase_time") > latest, F.col("process_time")).otherwise(F.col("purchase_time"))
    purchases = purchases.withColumn("purchase_time", stamped).withWatermark(time_col, watermark_delay)
    agg = windows.with_latency(_stream_window_aggregate(purchases, size, time_col)).drop("emit_time")
    writer = agg.writeStream.outputMode("append").format("json").option("path", out)
    run_until_done(writer, checkpoint, trigger)
    spark = feed_stream.sparkSession
    schema = ("window_start timestamp, window_end timestamp, gem_pack_id bigint, revenue double, "
              "purchases bigint, max_event_time timestamp, max_process_time timestamp, "
              "event_time_latency double, processing_time_latency double")
    return spark.read.schema(schema).json(out)


def upsert_revenue_job(feed_stream: DataFrame, out: str, checkpoint: str, size: str = "4 seconds",
                       trigger: dict | None = None, time_col: str = "process_time") -> DataFrame:
    """Keep a revenue table per window and pack current by merging each micro-batch's partial sums.

    Each micro-batch's partial aggregates are written under its batch id (a
    replayed batch replaces its own partials, never adds to them); the table
    is the merge of all partials on (window, pack): sums add, maxima take the
    maximum.  Late rows simply add a partial to an earlier window.
    """
    spark = feed_stream.sparkSession
    purchases = decode.purchases_from_events(decode.valid_events(feed_stream))
    partials = partial_sums(spark, out)

    def write(batch: DataFrame, batch_id: int) -> None:
        partials.tidy(batch_id)
        sums = windows.window_aggregates(batch, time_col, size).drop("null_prices")
        partials.write(sums.withColumn("day", _day("window_start")).hint("rebalance", "day"), batch_id)

    run_until_done(purchases.writeStream.foreachBatch(write), checkpoint, trigger)
    return partials.merged().drop("day")


def text_revenue_job(lines: DataFrame, out: str, checkpoint: str, size: str = "4 seconds",
                     trigger: dict | None = None) -> DataFrame:
    """Revenue per pack and window from a stream of text lines (``stream_text_feed``).

    Text carries no arrival time, so windows are taken on event time.
    """
    return upsert_revenue_job(lines, out, checkpoint, size, trigger, "purchase_time").select(
        "window_start", "window_end", "gem_pack_id", "revenue", "purchases")


def clock_closed_revenue_job(feed_stream: DataFrame, out: str, checkpoint: str, size: str = "4 seconds",
                             trigger: dict | None = None) -> DataFrame:
    """Revenue of the windows whose end has passed on the clock, one row per window and pack.

    The table is the one of :func:`upsert_revenue_job`, so an idle stream
    still shows its last windows, and a late row updates its window's row.
    """
    return upsert_revenue_job(feed_stream, out, checkpoint, size, trigger).where(
        F.col("window_end") <= F.current_timestamp())


# --- join mode ----------------------------------------------------------------------------------

def register_stream_views(feed_stream: DataFrame, print_schemas: bool = True,
                          watermark_delay: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Typed purchase and ad streams, named ``purchases`` and ``ads`` for SQL.

    With ``watermark_delay`` both declare ``process_time`` as their event-time
    column before they are named, so SQL over the views inherits it.
    """
    events = decode.valid_events(feed_stream)
    purchases = decode.purchases_from_events(events)
    ads = decode.ads_from_events(events)
    if watermark_delay is not None:
        purchases = purchases.withWatermark("process_time", watermark_delay)
        ads = ads.withWatermark("process_time", watermark_delay)
    if print_schemas:
        purchases.printSchema()
        ads.printSchema()
    purchases.createOrReplaceTempView("purchases")
    ads.createOrReplaceTempView("ads")
    return purchases, ads


KEY_BUCKETS = 64
CHANGES_SCHEMA = ("op string, user_id bigint, gem_pack_id bigint, purchase_time timestamp, purchase_process_time timestamp, "
                  "ad_time timestamp, ad_process_time timestamp")


def all_time_join_changelog_job(feed_stream: DataFrame, out: str, checkpoint: str, trigger: dict | None = None,
                                print_schemas: bool = True, show: Callable[[Row], None] | None = None) -> DataFrame:
    """Join mode as written: each purchase left-joined to every ad of its user and pack, over all time.

    A stream-stream outer join needs a time bound, which this join has not,
    so each micro-batch computes the change it causes against the history of
    earlier batches:

    * ``+`` new purchases left-joined to all ads so far, this batch included;
    * ``+`` earlier purchases joined to this batch's ads;
    * ``-`` the null-padded row of each earlier purchase whose first matching
      ad arrives in this batch.

    History is stored in ``KEY_BUCKETS`` buckets of the join keys, and a batch
    reads only the buckets of its own keys.  It is read for earlier batches
    only, so a replayed batch produces the same change again.  ``show``, for
    example ``print``, runs once per change, in the task that holds it.
    Returns the change rows (``op`` is ``+`` or ``-``).
    """
    spark = feed_stream.sparkSession
    register_stream_views(feed_stream, print_schemas)
    events = decode.valid_events(feed_stream).select(
        "is_purchase", *JOIN_KEYS, "event_time", "arrived_at", F.pmod(F.hash(*JOIN_KEYS), F.lit(KEY_BUCKETS)).alias("bucket"))
    history = BatchTable(spark, f"{out}/events", "is_purchase boolean, user_id bigint, gem_pack_id bigint, event_time timestamp, "
                                                 "arrived_at timestamp, bucket int", ["bucket"])
    changes = BatchTable(spark, f"{out}/changes", CHANGES_SCHEMA)

    def sides(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        named = lambda kind: [*JOIN_KEYS, F.col("event_time").alias(f"{kind}_time"), F.col("arrived_at").alias(f"{kind}_process_time")]
        return rows.where("is_purchase").select(*named("purchase")), rows.where("not is_purchase").select(*named("ad"))

    def write(batch: DataFrame, batch_id: int) -> None:
        history.tidy(batch_id)
        changes.tidy(batch_id)
        buckets = [row.bucket for row in batch.select("bucket").distinct().collect()]  # KEY_BUCKETS at most
        earlier = history.read(before=batch_id).where(F.col("bucket").isin(buckets))
        step = changelog_step(*sides(earlier), *sides(batch))
        if show is not None:
            step = step.persist()
            step.foreach(show)
        changes.write(step, batch_id)
        history.write(batch.hint("rebalance", "bucket"), batch_id)
        step.unpersist()

    run_until_done(events.writeStream.foreachBatch(each_batch(write)), checkpoint, trigger)
    return changes.read().drop(PART)


def changelog_step(old_p: DataFrame, old_a: DataFrame, new_p: DataFrame, new_a: DataFrame) -> DataFrame:
    """Change rows caused by new purchases and ads against earlier ones (see the job above)."""
    all_a = old_a.unionByName(new_a)
    inserts_new = left_join_exact(new_p, all_a, JOIN_KEYS)
    inserts_old = old_p.join(new_a, JOIN_KEYS, "inner")
    first_match = old_p.join(new_a.select(*JOIN_KEYS).distinct(), JOIN_KEYS, "left_semi") \
        .join(old_a.select(*JOIN_KEYS).distinct(), JOIN_KEYS, "left_anti")
    retractions = first_match.select(*new_p.columns, F.lit(None).cast("timestamp").alias("ad_time"),
                                     F.lit(None).cast("timestamp").alias("ad_process_time"))
    return (inserts_new.select(F.lit("+").alias("op"), *JOIN_COLUMNS)
            .unionByName(inserts_old.select(F.lit("+").alias("op"), *JOIN_COLUMNS))
            .unionByName(retractions.select(F.lit("-").alias("op"), *JOIN_COLUMNS)))


def fold_changelog(changes: DataFrame) -> DataFrame:
    """The join result a changelog describes: inserts minus retractions, as a multiset.

    Only null-padded rows are ever retracted, so only those are compared.
    """
    inserts = changes.where(F.col("op") == "+").select(*JOIN_COLUMNS)
    retractions = changes.where(F.col("op") == "-").select(*JOIN_COLUMNS)
    return inserts.where("ad_process_time is not null").unionByName(
        inserts.where("ad_process_time is null").exceptAll(retractions))


CHANGES_PER_TASK = 500_000


def count_copies(changes: DataFrame) -> DataFrame:
    """Each joined row of a changelog with ``copies``, its inserts minus its retractions, where any are left.

    Nearly every row is a group of its own, and stored changes are so well
    compressed that a task sized by bytes would hold tens of millions of
    them.  Tasks are sized by rows instead.
    """
    tasks = changes.count() // CHANGES_PER_TASK + 1
    copies = F.sum(F.when(F.col("op") == "+", 1).otherwise(-1))
    return changes.repartition(tasks, *JOIN_COLUMNS).groupBy(*JOIN_COLUMNS).agg(copies.alias("copies")).where("copies > 0")


WINDOW_ROWS_SCHEMA = ("window_start timestamp, is_purchase boolean, user_id bigint, gem_pack_id bigint, "
                      "event_time timestamp, arrived_at timestamp, hour int")
WINDOW_JOIN_SCHEMA = ("window_start timestamp, user_id bigint, gem_pack_id bigint, purchase_time timestamp, "
                      "purchase_process_time timestamp, ad_time timestamp, ad_process_time timestamp")


def _latest_windows(joined: DataFrame) -> DataFrame:
    """The rows of each window that were written last."""
    last = joined.groupBy("window_start").agg(F.max(PART).alias(PART))
    return joined.join(last, ["window_start", PART], "left_semi")


def joined_windows(spark: SparkSession, out: str) -> BatchTable:
    """The joined rows that :func:`window_join_job` writes, with older versions of its windows."""
    return BatchTable(spark, f"{out}/joined", WINDOW_JOIN_SCHEMA, merge=_latest_windows)


def window_join_job(feed_stream: DataFrame, out: str, checkpoint: str, size: str = "4 seconds",
                    trigger: dict | None = None) -> DataFrame:
    """Join mode as intended: purchases left-joined to ads of the same user, pack and arrival window.

    Each micro-batch joins the windows that it touches, and writes no others.
    Typed rows are kept by the hour of their window, so a row meets its window
    however late it comes, and hours that get no more rows are never read
    again.  Of each window, the join written last counts.  Arrival time is
    declared as the event time of both sides, so that progress reports show
    how far the feed has come.
    """
    spark = feed_stream.sparkSession
    events = decode.valid_events(feed_stream).withWatermark("arrived_at", size)
    rows = windows.tumble(events, "arrived_at", size).select(
        "window_start", "is_purchase", "user_id", "gem_pack_id", "event_time", "arrived_at",
        F.floor(F.unix_seconds("window_start") / 3600).cast("int").alias("hour"))
    history, joined = BatchTable(spark, f"{out}/rows", WINDOW_ROWS_SCHEMA, ["hour"]), joined_windows(spark, out)

    def write(batch: DataFrame, batch_id: int) -> None:
        history.tidy(batch_id)
        joined.tidy(batch_id)
        # One number per hour of arrivals: few, and as literals they prune the folders that are read.
        hours = [row.hour for row in batch.select("hour").distinct().collect()]
        earlier = history.read(before=batch_id).where(F.col("hour").isin(hours)).join(
            batch.select("window_start").distinct(), "window_start", "left_semi")
        touched = batch.unionByName(earlier.select(*batch.columns))
        keys = ["window_start", *JOIN_KEYS]
        purchases = touched.where("is_purchase").select(
            *keys, F.col("event_time").alias("purchase_time"), F.col("arrived_at").alias("purchase_process_time"))
        ads = touched.where("not is_purchase").select(
            *keys, F.col("event_time").alias("ad_time"), F.col("arrived_at").alias("ad_process_time"))
        joined.write(left_join_exact(purchases, ads, keys), batch_id)
        history.write(batch.hint("rebalance", "hour"), batch_id)

    run_until_done(rows.writeStream.foreachBatch(each_batch(write)), checkpoint, trigger)
    return joined.merged().select("window_start", *JOIN_COLUMNS)
