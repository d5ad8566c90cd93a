"""Newline-delimited text feeds: the raw form of the event feed.

A feed folder holds text files with one JSON object per line, as producers
send them.  ``read_text_feed`` and ``stream_text_feed`` give the same
``feed_lines`` shape as the landed table, so every job can start from either.
Only a line feed ends a line.  Text has no landing position, so ``offset`` is
null; ``arrived_at`` comes from an injectable clock (by default the file's
modification time, or the time of the micro-batch in a stream).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def _as_feed_lines(df: DataFrame, producer: str, arrived: Column) -> DataFrame:
    return df.select(F.lit(None).cast("long").alias("offset"), F.lit(producer).alias("producer"),
                     arrived.alias("arrived_at"), F.col("value").alias("line"))


def read_text_feed(spark: SparkSession, path: str, producer: str = "file",
                   clock: Column | None = None) -> DataFrame:
    """Batch read of a folder of newline-delimited feed files."""
    arrived = clock if clock is not None else F.col("_metadata.file_modification_time")
    return _as_feed_lines(spark.read.text(path, lineSep="\n"), producer, arrived)


def stream_text_feed(spark: SparkSession, path: str, producer: str = "file",
                     clock: Column | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of lines from files landing in ``path`` (replayable, unlike a socket)."""
    reader = spark.readStream.format("text").option("lineSep", "\n")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return _as_feed_lines(reader.load(path), producer, clock if clock is not None else F.current_timestamp())
