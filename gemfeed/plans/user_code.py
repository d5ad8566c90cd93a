"""Jobs that run user-written Python over the decoded feed.

The registered examples show the hooks at work over the whole feed: a row
transform that turns every valid event into a (user, pack, cents, kind) row
and keeps positive amounts, and a per-window function that recomputes window
revenue and latest times in Python, which must equal the built-in aggregate.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from gemfeed.operators import user_functions as uf
from gemfeed.plans.feed import events, purchases, with_decoded
from gemfeed.plans.revenue import WINDOW_RESULTS_SQL_BODY

CENTS_SCHEMA = "offset bigint, user_id bigint, gem_pack_id bigint, kind string, cents bigint"


def to_cents(batch: pd.DataFrame) -> pd.DataFrame:
    """Example row transform: price in whole cents (0 for ads and unknown prices) and the event kind."""
    cents = np.round(batch["price"].fillna(0.0).to_numpy() * 100).astype("int64")
    return pd.DataFrame({
        "offset": batch["offset"],
        "user_id": batch["user_id"],
        "gem_pack_id": batch["gem_pack_id"],
        "kind": np.where(batch["is_purchase"].astype(bool), "purchase", "ad"),
        "cents": cents,
    })


def positive_amount(batch: pd.DataFrame) -> pd.Series:
    """Example predicate: keep rows with a positive amount."""
    return batch["cents"] > 0


def user_map_filter(spark: SparkSession, root: str) -> DataFrame:
    mapped = uf.map_rows(events(spark, root), to_cents, CENTS_SCHEMA)
    return uf.filter_rows(mapped, positive_amount)


def user_window_function(spark: SparkSession, root: str, size: str = "4 seconds") -> DataFrame:
    return uf.apply_per_window_in_batches(purchases(spark, root), ["gem_pack_id"], "process_time",
                                          uf.window_sum_in_batches, uf.WINDOW_SUM_SCHEMA, size, records=True)


# Reference SQL (DuckDB): the per-window user function must reproduce the built-in window aggregate.
USER_WINDOW_FUNCTION_SQL = with_decoded(f"""
SELECT window_start, gem_pack_id, revenue, max_event_time, max_process_time
FROM ({WINDOW_RESULTS_SQL_BODY})""")
