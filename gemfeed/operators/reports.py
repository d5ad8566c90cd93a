"""Reports over the decoded feed: spenders, buyers, activity, producers, lateness and duplicates.

Every report is a grouped aggregation with map-side partial aggregation, so a
hot key (one user with a tenth of the feed, one repeated empty line) adds one
partial row per task to the shuffle, not one row per input row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gemfeed.functions.time import seconds_between, utc_day, utc_hour
from gemfeed.operators.windows import revenue_sum
from gemfeed.session import new_work_dir


def top_spenders(purchases: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` users with the highest revenue (rounded to cents), ties to the smaller user id."""
    per_user = purchases.groupBy("user_id").agg(
        revenue_sum(F.col("price")).alias("revenue"), F.count(F.lit(1)).alias("purchases"))
    order = [F.round(F.col("revenue"), 2).desc(), F.col("user_id").asc()]
    ranked = number_in_order(per_user.orderBy(*order).limit(k), order)
    return ranked.orderBy("seq").select(F.col("seq").cast("int").alias("rank"), "user_id", "revenue", "purchases")


def pack_buyers_daily(purchases: DataFrame) -> DataFrame:
    """Distinct buyers and purchases per pack per UTC day of arrival."""
    return purchases.withColumn("day", utc_day(F.col("process_time"))).groupBy("day", "gem_pack_id").agg(
        F.count_distinct("user_id").alias("buyers"), F.count(F.lit(1)).alias("purchases"))


def pack_ad_reach_daily(ads: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Ad rows and approximate distinct users (HyperLogLog++) per pack per UTC day of arrival."""
    return ads.withColumn("day", utc_day(F.col("process_time"))).groupBy("day", "gem_pack_id").agg(
        F.count(F.lit(1)).alias("ads"), F.approx_count_distinct("user_id", rsd).alias("reach"))


def user_pack_activity(events: DataFrame) -> DataFrame:
    """Ads, purchases, revenue and first/last event time per user and pack."""
    return events.groupBy("user_id", "gem_pack_id").agg(
        F.count_if(~F.col("is_purchase")).alias("ads"),
        F.count_if(F.col("is_purchase")).alias("purchases"),
        revenue_sum(F.when(F.col("is_purchase"), F.col("price"))).alias("revenue"),
        F.min("event_time").alias("first_event_time"),
        F.max("event_time").alias("last_event_time"),
    )


def producer_mix(classified: DataFrame) -> DataFrame:
    """Per producer: all lines, valid lines, purchases, ads and the observed purchase share."""
    valid = F.col("reason") == F.lit("ok")
    agg = classified.groupBy("producer").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(valid).alias("valid"),
        F.count_if(valid & F.col("is_purchase")).alias("purchases"),
        F.count_if(valid & ~F.col("is_purchase")).alias("ads"),
    )
    return agg.withColumn("purchase_share",
                          F.when(F.col("valid") > 0, F.col("purchases") / F.col("valid")))


def with_lag(events: DataFrame) -> DataFrame:
    """``lag``: arrival minus event time in seconds (negative when the producer clock ran ahead)."""
    return events.withColumn("lag", seconds_between(F.col("arrived_at"), F.col("event_time")))


def late_arrival_hourly(events: DataFrame, threshold_seconds: float = 60.0) -> DataFrame:
    lagged = with_lag(events).withColumn("hour", utc_hour(F.col("arrived_at")))
    return lagged.groupBy("hour").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("lag") > F.lit(threshold_seconds)).alias("late"),
        F.count_if(F.col("lag") < F.lit(0.0)).alias("early"),
        F.max("lag").alias("max_lag_seconds"),
    )


def producer_clock_skew_hourly(events: DataFrame) -> DataFrame:
    """Per producer and UTC hour of arrival: valid rows, rows stamped ahead of arrival, their share
    and the largest lead in seconds (null when no row was ahead)."""
    lagged = with_lag(events).withColumn("hour", utc_hour(F.col("arrived_at")))
    ahead = F.col("lag") < F.lit(0.0)
    return lagged.groupBy("producer", "hour").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(ahead).alias("ahead"),
        F.max(F.when(ahead, -F.col("lag"))).alias("max_lead_seconds"),
    ).withColumn("ahead_share", F.col("ahead") / F.col("events")).select(
        "producer", "hour", "events", "ahead", "ahead_share", "max_lead_seconds")


def producer_lag_quantiles(events: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50/p90/p99 of arrival lag per producer (relative rank error 1/accuracy)."""
    return with_lag(events).groupBy("producer").agg(
        F.count(F.lit(1)).alias("rows"),
        F.percentile_approx("lag", [0.5, 0.9, 0.99], accuracy).alias("_q"),
    ).select("producer", "rows", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
             F.col("_q")[2].alias("p99"))


def heavy_users(events: DataFrame, share: float = 0.01) -> DataFrame:
    """Users with more than ``share`` of all valid rows, with their row counts.

    Per-user counts are exact: one pass over the events with map-side partial
    counts; the total comes from the same per-user counts, so the input is
    read once.
    """
    per_user = events.groupBy("user_id").agg(F.count(F.lit(1)).alias("lines"))
    total = per_user.agg(F.sum("lines").alias("_n"))
    return per_user.crossJoin(F.broadcast(total)) \
        .where(F.col("lines") > F.lit(share) * F.col("_n")).select("user_id", "lines")


def unknown_pack_events(events: DataFrame, packs: DataFrame) -> DataFrame:
    """Purchases and ads per pack id that the catalogue does not list."""
    per_pack = events.groupBy("gem_pack_id").agg(
        F.count_if(F.col("is_purchase")).alias("purchases"),
        F.count_if(~F.col("is_purchase")).alias("ads"),
        F.min("arrived_at").alias("first_arrived_at"),
    )
    known = packs.select(F.col("gem_pack_id").cast("bigint").alias("gem_pack_id"))
    return per_pack.join(known, "gem_pack_id", "left_anti")


def redelivered_lines(feed: DataFrame) -> DataFrame:
    """Line texts found under two or more distinct offsets, with copies and first offset and arrival.

    Rows are first reduced to distinct (line, offset) pairs, shuffled on both
    columns, so a line repeated millions of times is spread over many tasks;
    the per-line counts then aggregate partially before the second shuffle.
    """
    pairs = feed.groupBy("line", "offset").agg(F.min("arrived_at").alias("arrived_at"))
    per_line = pairs.groupBy("line").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min("offset").alias("first_offset"),
        F.min("arrived_at").alias("first_arrived_at"),
    )
    return per_line.where(F.col("copies") >= 2)


def replayed_offsets(feed: DataFrame) -> DataFrame:
    """Offsets landed more than once, with the number of landings and their arrival time."""
    return feed.groupBy("offset").agg(
        F.count(F.lit(1)).alias("landings"), F.min("arrived_at").alias("arrived_at")
    ).where(F.col("landings") >= 2)


def events_once(classified: DataFrame) -> DataFrame:
    """Each event of the feed once: of valid lines with the same text, the one with the smallest offset.

    Texts are compared by their SHA-256 digest, so no line is shuffled, and
    copies are merged within each task first.
    """
    columns = ["offset", "producer", F.col("arrived_at").alias("process_time"), "user_id", "gem_pack_id", "is_purchase", "price", "event_time"]
    events = classified.where(F.col("reason") == F.lit("ok"))
    first = F.min_by(F.struct(*columns), "offset").alias("first")
    return events.groupBy(F.unhex(F.sha2("line", 256)).alias("text")).agg(first).select("first.*")


def number_in_order(df: DataFrame, order: list, partitions: int | None = None) -> DataFrame:
    """Add ``seq``, the 1-based position of each row in ``order``, without a single-task window.

    Rows are range-partitioned on ``order`` (into as many partitions as their
    size needs, unless ``partitions`` is given), sorted within partitions and
    written once to the work folder, because range boundaries are sampled
    anew whenever they are computed.  A row's position is the number of rows
    in earlier partitions (one count per partition) plus its position inside
    its own.
    """
    spark = df.sparkSession
    path = f"{new_work_dir(spark, 'numbered')}/rows"
    df.repartitionByRange(*filter(None, [partitions]), *order).sortWithinPartitions(*order).select(
        "*", F.monotonically_increasing_id().alias("_id")).write.parquet(path)
    rows = spark.read.parquet(path).withColumn("_part", F.shiftright("_id", 33))
    sizes = rows.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    position = F.col("_id") - F.shiftleft(F.col("_part"), 33)
    return rows.join(F.broadcast(starts), "_part").withColumn(
        "seq", F.col("_start") + position + F.lit(1)).drop("_part", "_id", "_start")


SLICES = 10_000


def cutoff(values: DataFrame, n: int) -> int | None:
    """The ``n``-th smallest of the integers in ``values`` (one column), or the largest if there are fewer.

    The range that holds it is cut into ``SLICES`` and counted, again and
    again, until one value is left.  Only these counts reach the driver.
    """
    name = values.columns[0]
    low, high = values.agg(F.min(name), F.max(name)).first()
    while low is not None and low < high:
        width = (high - low) // SLICES + 1
        inside = values.where(F.col(name).between(low, high))
        counts = inside.groupBy(F.floor((F.col(name) - low) / width).alias("slice")).count().collect()
        for piece, count in sorted(map(tuple, counts)):
            last = piece
            if n <= count:
                break
            n -= count
        else:
            return high
        low, high = low + last * width, min(high, low + (last + 1) * width - 1)
    return high


def feed_head(events: DataFrame, n: int = 10000) -> DataFrame:
    """The first ``n`` valid events by arrival time, then offset, numbered from 1.

    Only events up to the arrival time of the last of them are sorted, and
    these are spread over tasks, so ``n`` may be of any size.
    """
    cols = ["offset", "arrived_at", "user_id", "gem_pack_id", "is_purchase", "price", "event_time"]
    path = f"{new_work_dir(events.sparkSession, 'arrivals')}/times"
    events.select(F.unix_micros("arrived_at").alias("at")).write.parquet(path)
    last = cutoff(events.sparkSession.read.parquet(path), n)
    head = events.select(*cols).where(F.col("arrived_at") <= F.timestamp_micros(F.lit(last).cast("long")))
    return number_in_order(head, ["arrived_at", "offset"]).where(F.col("seq") <= n).orderBy("seq").select("seq", *cols)
