"""Helpers for groups of rows: streaming whole groups through a task, and connected components."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Regroup sorted batches so that no group of equal ``key`` values is cut.

    The key column holds integers without nulls.  Each table holds one or
    more complete groups.
    """
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy()
        last = int(np.searchsorted(keys, keys[-1]))
        if held and held[-1].column(key)[-1].as_py() != keys[0]:
            yield pa.Table.from_batches(held)
            held = []
        if last:
            yield pa.Table.from_batches([*held, batch.slice(0, last)])
            held = []
        held.append(batch.slice(last))
    if held:
        yield pa.Table.from_batches(held)


def group_cuts(keys: np.ndarray) -> np.ndarray:
    """First row of every run of equal keys, and the end."""
    return np.concatenate([[0], np.flatnonzero(keys[1:] != keys[:-1]) + 1, [len(keys)]])


def connected_components(edges: DataFrame, folder: str) -> DataFrame:
    """``node`` and ``component``, the smallest node reachable, for the ends of all edges.

    ``edges`` holds integer columns ``a`` and ``b``.  Labels spread to
    neighbours and then jump to their label's label, so long chains need few
    passes.  Each pass is written below ``folder``; nothing is collected but
    the number of changed labels.
    """
    spark = edges.sparkSession
    edges.select("a", "b").unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct().write.parquet(
        f"{folder}/edges")
    both = spark.read.parquet(f"{folder}/edges")
    both.groupBy(F.col("a").alias("node")).agg(F.least(F.first("a"), F.min("b")).alias("component")).write.parquet(
        f"{folder}/labels-0")
    step = 0
    while True:
        labels = spark.read.parquet(f"{folder}/labels-{step}")
        near = both.join(labels, both["b"] == labels["node"]).groupBy(F.col("a").alias("node")).agg(
            F.min("component").alias("near"))
        spread = labels.join(near, "node").select("node", F.col("component").alias("old"),
                                                  F.least("component", "near").alias("mid"))
        parents = labels.select(F.col("node").alias("mid"), F.col("component").alias("up"))
        step += 1
        spread.join(parents, "mid").select("node", "old", F.least("mid", "up").alias("component")).write.parquet(
            f"{folder}/labels-{step}")
        done = spark.read.parquet(f"{folder}/labels-{step}")
        if done.where("old <> component").isEmpty():
            return done.select("node", "component")
