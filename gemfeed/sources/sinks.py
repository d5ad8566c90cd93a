"""Sinks: Parquet tables and newline-delimited text files."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_text_lines(df: DataFrame, column: str, path: str, mode: str = "overwrite") -> None:
    """Write a string column as newline-delimited text part files."""
    df.select(column).write.mode(mode).text(path)


def write_table(df: DataFrame, path: str, mode: str = "overwrite", partition_by: list[str] | None = None) -> None:
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
