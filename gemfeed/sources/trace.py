"""The card transaction trace as a CSV file.

The trace's first three columns are user, pack and amount, found by position;
the tick column is found by its header name ``time``.  Every value is cast to
the declared type; a value that does not convert becomes null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gemfeed.sources.tables import TXN_TRACE_SCHEMA


def read_trace_csv(spark: SparkSession, path: str, time_column: str = "time") -> DataFrame:
    raw = (spark.read.option("header", True).option("inferSchema", False)
           .option("mode", "PERMISSIVE").csv(path))
    cols = raw.columns
    if len(cols) < 3 or time_column not in cols:
        raise ValueError(f"trace at {path} needs three leading columns and a {time_column!r} column")
    by_position = [F.col(f"`{c}`") for c in cols[:3]]
    fields = TXN_TRACE_SCHEMA.fields
    return raw.select(
        *[col.try_cast(field.dataType).alias(field.name) for col, field in zip(by_position, fields[:3])],
        F.col(f"`{time_column}`").try_cast(fields[3].dataType).alias(fields[3].name),
    )


def write_trace_csv(trace: DataFrame, path: str) -> None:
    """Write a trace as CSV with a header, in the column order the reader expects."""
    trace.select("user_id", "gem_pack_id", "price", "time").write.mode("overwrite") \
        .option("header", True).csv(path)
