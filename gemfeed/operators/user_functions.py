"""Hooks for user-written Python: row transforms, predicates and per-window functions.

Column expressions are always preferred; these hooks are for logic that
cannot be written as one.  Rows reach Python in Arrow batches
(``mapInPandas`` / ``applyInPandas``), never one row at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import groupby, islice, pairwise
from operator import itemgetter

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gemfeed.operators.windows import DEFAULT_SIZE, tumble

BatchFn = Callable[[pd.DataFrame], pd.DataFrame]
RESULTS_SENT_TOGETHER = 1_000
EPOCH = np.datetime64(0, "ns")
GroupFn = Callable[[Iterator[pd.DataFrame | np.ndarray]], Iterator[pd.DataFrame | tuple]]
PredicateFn = Callable[[pd.DataFrame], "pd.Series"]


def map_rows(df: DataFrame, fn: BatchFn, output_schema: T.StructType | str) -> DataFrame:
    """Apply ``fn`` to every Arrow batch of ``df``; ``fn`` returns rows of ``output_schema``."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield fn(batch)
    return df.mapInPandas(run, output_schema)


def filter_rows(df: DataFrame, predicate: Column | PredicateFn) -> DataFrame:
    """Keep rows matching ``predicate``: a Column (stays in the JVM) or a function of a pandas batch."""
    if isinstance(predicate, Column):
        return df.where(predicate)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch[predicate(batch).fillna(False).astype(bool)]
    return df.mapInPandas(run, df.schema)


def apply_per_window(df: DataFrame, keys: list[str], time_col: str, fn: BatchFn,
                     output_schema: T.StructType | str, size: str = DEFAULT_SIZE) -> DataFrame:
    """Hand all rows of one key and tumbling window to ``fn``, which returns any rows.

    ``fn`` receives a pandas DataFrame holding the group's rows plus
    ``window_start`` and ``window_end``.  It is held in memory as a whole; for
    groups that may be too large for that, use :func:`apply_per_window_in_batches`.
    """
    windowed = tumble(df, time_col, size)
    return windowed.groupBy(*keys, "window_start").applyInPandas(fn, output_schema)


def apply_per_window_in_batches(df: DataFrame, keys: list[str], time_col: str, fn: GroupFn, output_schema: T.StructType | str,
                                size: str = DEFAULT_SIZE, records: bool = False) -> DataFrame:
    """Like :func:`apply_per_window`, but ``fn`` gets the group's rows as an iterator of batches.

    Only one batch is in memory at a time, so a group may be of any size.
    ``fn`` yields DataFrames or single rows as tuples, before or after it has
    read all batches.  Small groups share a batch on their way to Python.

    A pandas object costs more than the work on a group of a few rows.  With
    ``records``, batches are NumPy arrays with named fields instead of
    DataFrames, which suits feeds with very many small groups.
    """
    names = [*keys, "window_start"]

    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[int, pd.DataFrame | np.ndarray]]:
        """Slices of the sorted batches, each with the number of its group."""
        group, last = 0, None
        for batch in batches:
            if batch.empty:
                continue
            starts = np.zeros(len(batch) - 1, dtype=bool)
            for name in names:
                values, missing = batch[name].to_numpy(), batch[name].isna().to_numpy()
                starts |= (values[1:] != values[:-1]) & ~(missing[1:] & missing[:-1])
            first, end = ([None if pd.isna(k) else k for k in (batch[name].iat[at] for name in names)] for at in (0, -1))
            group += first != last
            last = end
            rows = np.asarray(batch.to_records(index=False)) if records else batch.iloc
            edges = [0, *(np.flatnonzero(starts) + 1).tolist(), len(batch)]
            for number, (start, stop) in enumerate(pairwise(edges), group):
                yield number, rows[start:stop]
            group += len(edges) - 2

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        results = (result for _, group in groupby(pieces(batches), key=itemgetter(0))
                   for result in fn(rows for _, rows in group))
        while some := list(islice(results, RESULTS_SENT_TOGETHER)):
            yield pd.concat(some) if isinstance(some[0], pd.DataFrame) else pd.DataFrame(some)

    sorted_rows = tumble(df, time_col, size).repartition(*names).sortWithinPartitions(*names)
    return sorted_rows.mapInPandas(run, output_schema)


def apply_per_window_stream(df: DataFrame, keys: list[str], time_col: str, fn: BatchFn,
                            output_schema: T.StructType | str, size: str = DEFAULT_SIZE,
                            watermark_delay: str = "0 seconds") -> DataFrame:
    """Streaming form of :func:`apply_per_window`, for append-mode queries.

    Spark does not run grouped pandas functions on streams, so each key and
    window is first collected by a watermarked aggregation (state is released
    when the watermark passes the window's end) and the closed groups are then
    handed to ``fn`` in Arrow batches.
    """
    cols = list(df.columns)
    grouped = (df.withWatermark(time_col, watermark_delay)
               .groupBy(F.window(F.col(time_col), size).alias("_w"), *keys)
               .agg(F.collect_list(F.struct(*cols)).alias("_rows")))
    groups = grouped.select(F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end"),
                            "_rows")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start, end, rows in zip(batch["window_start"], batch["window_end"], batch["_rows"]):
                group = pd.DataFrame([dict(r) for r in rows], columns=cols)
                group["window_start"] = start
                group["window_end"] = end
                yield fn(group)
    return groups.mapInPandas(run, output_schema)


def window_sum_function(group: pd.DataFrame) -> pd.DataFrame:
    """Example window function: revenue and latest event and arrival time of one pack's window.

    It starts from zero, skips null prices and keeps duplicates, like the
    built-in window revenue.
    """
    prices = group["price"].dropna()
    epoch = pd.Timestamp(0, tz="UTC")

    def latest(col: str):
        values = pd.to_datetime(group[col], utc=True).dropna()
        return max(values.max(), epoch) if len(values) else None
    return pd.DataFrame([{
        "window_start": group["window_start"].iloc[0],
        "gem_pack_id": int(group["gem_pack_id"].iloc[0]),
        "revenue": float(prices.sum()) if len(prices) else 0.0,
        "max_event_time": latest("purchase_time"),
        "max_process_time": latest("process_time"),
    }])


def window_sum_in_batches(batches: Iterator[pd.DataFrame | np.ndarray]) -> Iterator[tuple]:
    """The same function for groups of any size: it keeps a running sum and the latest times."""
    revenue, event_time, process_time = 0.0, EPOCH, EPOCH
    for batch in batches:
        prices, event_times, process_times = (np.asarray(batch[name]) for name in ("price", "purchase_time", "process_time"))
        revenue += prices[prices == prices].sum()  # skips nulls
        event_time = np.fmax(event_time, np.fmax.reduce(event_times))
        process_time = np.fmax(process_time, np.fmax.reduce(process_times))
    yield np.asarray(batch["window_start"])[0], np.asarray(batch["gem_pack_id"])[0], revenue, event_time, process_time


WINDOW_SUM_SCHEMA = ("window_start timestamp, gem_pack_id bigint, revenue double, "
                     "max_event_time timestamp, max_process_time timestamp")
