"""Purchase-to-ad joins and the catalogue lookup.

The left join of purchases to ads is computed as

    inner join on the keys  UNION ALL  purchases with no ad key, null-padded

which is exactly a left outer join.  Written this way, adaptive execution can
split a skewed key on *both* sides of the inner join (a left outer join only
lets it split the left side), and the anti join reads the distinct ad keys,
which are pre-aggregated before they are shuffled.  One user holding a third
of all ads is then spread over many tasks instead of one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gemfeed.functions.time import utc_day
from gemfeed.operators.windows import tumble

JOIN_KEYS = ["user_id", "gem_pack_id"]
JOIN_COLUMNS = ["user_id", "gem_pack_id", "purchase_time", "purchase_process_time", "ad_time",
                "ad_process_time"]
# Largest dimension table that is shipped whole to every task.
BROADCAST_MAX_ROWS = 1_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``broadcast(df)`` when it has at most ``max_rows`` rows, else ``df`` for a shuffle join.

    Counting stops early: at most ``max_rows + 1`` rows are read.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def left_join_exact(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Multiset left outer equi-join on ``keys``, skew-safe (see the module note).

    ``right`` must not share non-key column names with ``left``; its non-key
    columns are null for left rows without a match.
    """
    right_cols = [c for c in right.columns if c not in keys]
    matched = left.join(right, keys, "inner")
    right_keys = right.select(*keys).distinct()
    unmatched = left.join(right_keys, keys, "left_anti").select(
        *left.columns, *[F.lit(None).cast(right.schema[c].dataType).alias(c) for c in right_cols])
    return matched.select(*left.columns, *right_cols).unionByName(unmatched)


def _purchase_side(purchases: DataFrame) -> DataFrame:
    return purchases.select("user_id", "gem_pack_id", "purchase_time",
                            F.col("process_time").alias("purchase_process_time"))


def _ad_side(ads: DataFrame) -> DataFrame:
    return ads.select("user_id", "gem_pack_id", "ad_time", F.col("process_time").alias("ad_process_time"))


def ads_of_bought_packs(purchases: DataFrame, ads: DataFrame) -> DataFrame:
    """The ads whose user bought their pack at any time: the only ones that a join from purchases to ads can meet."""
    return ads.select(*JOIN_KEYS, "ad_time", "process_time").join(purchases.select(*JOIN_KEYS).distinct(), JOIN_KEYS, "left_semi")


def join_all_time(purchases: DataFrame, ads: DataFrame) -> DataFrame:
    """Every purchase with every ad of the same user and pack, at any time; unmatched purchases null-padded."""
    return left_join_exact(_purchase_side(purchases), _ad_side(ads), JOIN_KEYS).select(*JOIN_COLUMNS)


def join_windowed(purchases: DataFrame, ads: DataFrame, size: str = "4 seconds",
                  purchase_time_col: str = "process_time", ad_time_col: str = "process_time") -> DataFrame:
    """Purchases with the ads of the same user and pack in the same tumbling window.

    Windows are taken on arrival time by default; pass ``purchase_time`` and
    ``ad_time`` to window on the events' own times.  One user, pack and window
    is too small a key to be skewed, so a plain outer join does, which shuffles
    each side once.
    """
    p = tumble(purchases, purchase_time_col, size).select(
        "window_start", "user_id", "gem_pack_id", "purchase_time",
        F.col("process_time").alias("purchase_process_time"))
    a = tumble(ads, ad_time_col, size).select(
        "window_start", "user_id", "gem_pack_id", "ad_time", F.col("process_time").alias("ad_process_time"))
    return p.join(a, ["window_start", *JOIN_KEYS], "left").select("window_start", *JOIN_COLUMNS)


def last_ad_before(purchases: DataFrame, ads: DataFrame) -> DataFrame:
    """Each purchase with the latest ad of its user and pack at or before it, or nulls.

    Rows are ordered within one user, pack and hour, so that a busy user is
    spread over many tasks; the last ad of earlier hours comes from a table
    with one row per user, pack and hour.  Both read the same shuffled rows,
    which hold only the two times of each event.
    """
    event = lambda rows, time, purchase: rows.select(*JOIN_KEYS, F.col(time).alias("_at"), "process_time", F.lit(purchase).alias("_purchase"))
    keys = [*JOIN_KEYS, "_hour"]
    rows = event(purchases, "purchase_time", True).unionByName(event(ads, "ad_time", False)).withColumn(
        "_hour", F.floor(F.unix_micros("_at") / F.lit(3_600_000_000))).where("_hour is not null").repartition(*keys)
    ad = F.when(~F.col("_purchase"), F.struct(F.col("_at").alias("ad_time"), F.col("process_time").alias("ad_process_time")))
    so_far = Window.partitionBy(*keys).orderBy(F.unix_micros("_at")).rangeBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy(*JOIN_KEYS).orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    before = rows.groupBy(*keys).agg(F.max(ad).alias("_last"), F.max("_purchase").alias("_bought")).select(
        *keys, "_bought", F.max("_last").over(earlier).alias("_before")).where("_bought").drop("_bought")
    found = rows.withColumn("_ad", F.max(ad).over(so_far)).where("_purchase").join(before, keys)
    last = F.coalesce("_ad", "_before")
    return found.select(*JOIN_KEYS, F.col("_at").alias("purchase_time"), F.col("process_time").alias("purchase_process_time"),
                        last["ad_time"].alias("ad_time"), last["ad_process_time"].alias("ad_process_time"))


def ad_conversion(purchases: DataFrame, ads: DataFrame, seconds: int = 4) -> DataFrame:
    """Per pack and UTC day, ads and the share that the same user followed with a purchase within ``seconds``.

    Time is cut into slices of at least an hour, which spreads a busy user over
    many tasks; purchases also stand in the slice before their own, where the
    ads may be that they follow.
    """
    reach = seconds * 1_000_000
    width = max(3_600_000_000, reach)
    slice_of = lambda micros: F.floor(micros / F.lit(width))
    shown = ads.select(*JOIN_KEYS, F.unix_micros("ad_time").alias("_at")).withColumns(
        {"_slice": slice_of(F.col("_at")), "_purchase": F.lit(0)})
    bought = purchases.select(*JOIN_KEYS, F.unix_micros("purchase_time").alias("_at"))
    bought = bought.withColumn("_slice", F.explode(F.array_distinct(F.array(slice_of(F.col("_at")), slice_of(F.col("_at") - reach)))))
    within = Window.partitionBy(*JOIN_KEYS, "_slice").orderBy("_at").rangeBetween(0, reach)
    rows = shown.unionByName(bought.withColumn("_purchase", F.lit(1))).withColumn("_followed", F.max("_purchase").over(within))
    return rows.where("_purchase = 0").groupBy("gem_pack_id", utc_day(F.timestamp_micros("_at")).alias("day")).agg(
        F.count("*").alias("ads"), F.sum("_followed").cast("bigint").alias("converted_ads")).withColumn(
        "conversion_rate", F.col("converted_ads") / F.col("ads"))


def _key_counts(df: DataFrame, keys: list[str], name: str) -> DataFrame:
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def join_fanout(purchases: DataFrame, ads: DataFrame) -> DataFrame:
    """Per pack: purchases, matched purchases and all-time join rows, from per-key counts only."""
    p = _key_counts(purchases, JOIN_KEYS, "np")
    a = _key_counts(ads, JOIN_KEYS, "na")
    joined = p.join(a, JOIN_KEYS, "left").fillna(0, ["na"])
    return joined.groupBy("gem_pack_id").agg(
        F.sum("np").alias("purchases"),
        F.sum(F.when(F.col("na") > 0, F.col("np")).otherwise(F.lit(0))).alias("matched_purchases"),
        F.sum(F.col("np") * F.greatest(F.col("na"), F.lit(1))).alias("join_rows"),
    )


def window_match_rate(purchases: DataFrame, ads: DataFrame, size: str = "4 seconds") -> DataFrame:
    """Per pack, the share of purchases with an ad of the same user and pack in the same arrival window."""
    keys = ["window_start", *JOIN_KEYS]
    p = _key_counts(tumble(purchases, "process_time", size), keys, "np")
    a = tumble(ads, "process_time", size).select(*keys).distinct().withColumn("has_ad", F.lit(True))
    joined = p.join(a, keys, "left")
    return joined.groupBy("gem_pack_id").agg(
        F.sum("np").alias("purchases"),
        F.sum(F.when(F.col("has_ad"), F.col("np")).otherwise(F.lit(0))).alias("matched_purchases"),
    ).withColumn("match_rate", F.col("matched_purchases") / F.col("purchases"))


def price_lookup(purchases_with_offset: DataFrame, packs: DataFrame) -> DataFrame:
    """Each purchase with its catalogue row (list price, name, active); unknown packs keep nulls."""
    catalogue = broadcast_if_small(packs.select(
        F.col("gem_pack_id").cast("bigint").alias("gem_pack_id"),
        F.col("price").alias("list_price"), "pack_name", "active"))
    return purchases_with_offset.join(catalogue, "gem_pack_id", "left").select(
        "offset", "user_id", "gem_pack_id", "price", "list_price", "pack_name", "active", "purchase_time")


def price_mismatches(priced: DataFrame) -> DataFrame:
    """Priced purchases whose price is missing, differs from the list price, or whose pack is unknown."""
    reason = (F.when(F.col("pack_name").isNull(), F.lit("unknown_pack"))
              .when(F.col("price").isNull(), F.lit("null_price"))
              .when(F.col("price") != F.col("list_price"), F.lit("different_price")))
    return priced.withColumn("reason", reason).where(F.col("reason").isNotNull()).select(
        "offset", "user_id", "gem_pack_id", "price", "list_price", "reason")


def catalogue_sales(purchases: DataFrame, packs: DataFrame) -> DataFrame:
    """Every catalogue pack with its purchases, revenue and list-price revenue (zeros when unsold)."""
    sold = purchases.groupBy("gem_pack_id").agg(
        F.count(F.lit(1)).alias("purchases"), F.sum("price").alias("revenue"))
    cat = packs.select("gem_pack_id", "pack_name", "active", F.col("price").alias("list_price"))
    joined = cat.join(sold, cat["gem_pack_id"].cast("bigint") == sold["gem_pack_id"], "left") \
        .select(cat["gem_pack_id"], "pack_name", "active", "list_price", "purchases", "revenue")
    return joined.select(
        "gem_pack_id", "pack_name", "active",
        F.coalesce(F.col("purchases"), F.lit(0)).cast("bigint").alias("purchases"),
        F.coalesce(F.col("revenue"), F.lit(0.0)).alias("revenue"),
        (F.coalesce(F.col("purchases"), F.lit(0)) * F.col("list_price")).alias("list_revenue"),
    )
