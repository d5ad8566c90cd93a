"""Batch and streaming readers for the Parquet tables of a data folder.

A data folder holds one Parquet file (or folder) per table, named
``<table>.parquet``.  Readers name the columns they need, so Parquet scans
read only those columns.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

FEED_LINES = "feed_lines"
TXN_TRACE = "txn_trace"
GEM_PACKS = "gem_packs"
FEED_RUNS = "feed_runs"

FEED_LINES_SCHEMA = T.StructType([
    T.StructField("offset", T.LongType()),
    T.StructField("producer", T.StringType()),
    T.StructField("arrived_at", T.TimestampType()),
    T.StructField("line", T.StringType()),
])

GEM_PACKS_SCHEMA = T.StructType([
    T.StructField("gem_pack_id", T.IntegerType()),
    T.StructField("pack_name", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("gems", T.IntegerType()),
    T.StructField("active", T.BooleanType()),
])

FEED_RUNS_SCHEMA = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("started_at", T.TimestampType()),
    T.StructField("budget", T.LongType()),
    T.StructField("rate", T.IntegerType()),
    T.StructField("producers", T.IntegerType()),
    T.StructField("max_queue_size", T.IntegerType()),
    T.StructField("p_purchase", T.DoubleType()),
    T.StructField("p_ad", T.DoubleType()),
    T.StructField("salt", T.LongType()),
    T.StructField("note", T.StringType()),
])

TXN_TRACE_SCHEMA = T.StructType([
    T.StructField("user_id", T.IntegerType()),
    T.StructField("gem_pack_id", T.IntegerType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("time", T.DoubleType()),
])

SCHEMAS = {
    FEED_LINES: FEED_LINES_SCHEMA,
    GEM_PACKS: GEM_PACKS_SCHEMA,
    FEED_RUNS: FEED_RUNS_SCHEMA,
    TXN_TRACE: TXN_TRACE_SCHEMA,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet`` with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(root, name))


def spread(df: DataFrame) -> DataFrame:
    """Spread a batch scan over all task slots when it yields fewer splits than there are slots.

    A large table already has one split per Parquet row group and is left
    alone; a small file written as one row group would otherwise decode in a
    single task.
    """
    try:
        slots = df.sparkSession.sparkContext.defaultParallelism
        splits = df.rdd.getNumPartitions()
    except Exception:
        # Sessions without RDD access (Spark Connect) plan scans remotely; leave them as they are.
        return df
    if splits < slots:
        return df.repartition(slots)
    return df


def read_feed_lines(spark: SparkSession, root: str) -> DataFrame:
    return spread(read_table(spark, root, FEED_LINES))


def read_gem_packs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, GEM_PACKS)


def read_feed_runs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, FEED_RUNS)


def read_txn_trace(spark: SparkSession, root: str) -> DataFrame:
    """The trace with its declared types: the first three columns by position, ``time`` by name."""
    raw = spark.read.parquet(table_path(root, TXN_TRACE))
    cols = raw.columns
    fields = TXN_TRACE_SCHEMA.fields
    by_position = [raw[f"`{c}`"].cast(f.dataType).alias(f.name) for c, f in zip(cols[:3], fields[:3])]
    return raw.select(*by_position, raw["`time`"].cast(fields[3].dataType).alias("time"))


def stream_table(spark: SparkSession, root: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a table as a file stream.

    The file source watches ``root`` and picks up files named
    ``<name>.parquet`` or files inside a ``<name>.parquet`` folder, so new
    files landed there become new micro-batches.  A folder receiving many
    files yields one split per file; a table stored as one file is spread
    over all task slots, as :func:`spread` does for batch reads.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = table_path(root, name)
    local = path.removeprefix("file:")
    if "://" not in path and os.path.isfile(local):
        single = reader.option("pathGlobFilter", f"{name}.parquet").parquet(root.rstrip("/"))
        return single.repartition(spark.sparkContext.defaultParallelism)
    return reader.parquet(path)
