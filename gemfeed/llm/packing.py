"""Packing of documents into training sequences of fixed length, by constrained best fit.

Documents are placed from the longest to the shortest.  Open bins are ordered
by the room they have left.  The search starts at the first bin with enough
room and goes on to the next larger one until the bin is compatible, so a
document lands in the tightest bin that may take it.

A bin never holds two copies of a text, and at most ``PER_SOURCE`` pieces of one
source.  It carries one bitmap of duplicate clusters and, for each of these
places, one bitmap of sources.

Documents are dealt at random into shards of about ``SHARD_BINS`` full bins, and
each shard is packed on its own, so a large source is spread over all shards.
Texts longer than a bin are cut; full pieces take a bin each.

Null and empty texts take no room and have no bin.  Repeated rows are copies of
each other.  A null source is a source of its own.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gemfeed.llm.groups import group_cuts, whole_groups
from gemfeed.llm.words import mix, slices, split_words
from gemfeed.session import new_work_dir

BIN_WORDS = 2048
PER_SOURCE = 4
SHARD_BINS = 4000
PACKED = "doc_id bigint, first_word bigint, n_words bigint, bin_id bigint, bin_offset bigint"


def pack(lengths: list[int], sources: list[int], clusters: list[int], size: int) -> list[tuple[int, int]]:
    """Bin and offset for each piece.  Pieces come longest first.

    Sources count from 0 and duplicate clusters from 1; cluster 0 stands for a piece without a copy.
    """
    open_bins: list[tuple[int, int]] = []  # room left, bin
    source_maps: list[list[int]] = []
    cluster_maps: list[int] = []
    placed = []
    for length, source, cluster in zip(lengths, sources, clusters):
        source_bit, cluster_bit = 1 << source, 1 << cluster >> 1  # cluster 0 has no bit
        at = bisect_left(open_bins, (length, -1))
        while at < len(open_bins) and (cluster_maps[open_bins[at][1]] & cluster_bit or source_maps[open_bins[at][1]][-1] & source_bit):
            at += 1
        if at < len(open_bins):
            room, bin_ = open_bins.pop(at)
        else:
            room, bin_ = size, len(cluster_maps)
            cluster_maps.append(0)
            source_maps.append([0] * PER_SOURCE)
        placed.append((bin_, size - room))
        cluster_maps[bin_] |= cluster_bit
        free = next(i for i, taken in enumerate(source_maps[bin_]) if not taken & source_bit)
        source_maps[bin_][free] |= source_bit
        if room > length:
            insort(open_bins, (room - length, bin_))
    return placed


def _repeats_only(values: np.ndarray) -> np.ndarray:
    """Numbers the values that occur more than once from 1; all others are 0."""
    _, at, counts = np.unique(values, return_inverse=True, return_counts=True)
    return np.where(counts > 1, np.cumsum(counts > 1), 0)[at]


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            words = split_words(part.column("text"), fold_case=True)
            place = np.arange(len(words.codes)) - words.offsets[words.text_index()]
            total = np.append(np.uint64(0), np.cumsum(mix(words.codes + place.astype(np.uint64)), dtype=np.uint64))
            cluster = total[words.offsets[1:]] - total[words.offsets[:-1]]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("source"), pa.array(np.diff(words.offsets), pa.int64()),
                 pa.array(cluster.view(np.int64))], ["doc_id", "source", "length", "cluster"])


def _pack_shards(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "shard"):
            cuts = group_cuts(table["shard"].to_numpy())
            for a, b in zip(cuts, cuts[1:]):
                part = table.slice(a, b - a).sort_by([("length", "descending"), ("doc_id", "ascending"), ("first_word", "ascending"), ("cluster", "ascending")])
                length, cluster = part["length"].to_numpy(), _repeats_only(part["cluster"].to_numpy())
                source = part["source"].combine_chunks().dictionary_encode("encode").indices.to_numpy()
                bins = np.array(pack(length.tolist(), source.tolist(), cluster.tolist(), size), dtype=np.int64)
                shard = part["shard"][0].as_py()
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"].combine_chunks(), part["first_word"].combine_chunks(), pa.array(length),
                     pa.array(bins[:, 0] + (shard << 32)), pa.array(bins[:, 1])],
                    ["doc_id", "first_word", "n_words", "bin_id", "bin_offset"])
    return run


def pack_documents(docs: DataFrame, bin_words: int = BIN_WORDS, id_column: str = "doc_id", text_column: str = "text",
                   source_column: str = "source") -> DataFrame:
    """One row per piece of a document: its words, and the bin and offset that they take."""
    spark = docs.sparkSession
    path = f"{new_work_dir(spark, 'packing')}/lengths"
    docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(source_column).cast("string").alias("source"),
                F.col(text_column).alias("text")).mapInArrow(
        _measure, "doc_id bigint, source string, length bigint, cluster bigint").write.parquet(path)
    rows = spark.read.parquet(path)
    shards = 1 + (rows.agg(F.sum("length")).first()[0] or 0) // (SHARD_BINS * bin_words)
    pieces = rows.where("length > 0").withColumn(
        "first_word", F.explode(F.sequence(F.lit(0).cast("long"), F.col("length") - 1, F.lit(bin_words).cast("long")))).select(
        "doc_id", "source", "cluster", "first_word", F.least(F.col("length") - F.col("first_word"), F.lit(bin_words)).alias("length"),
        F.pmod(F.xxhash64(F.coalesce("doc_id", "cluster"), "first_word"), F.lit(shards)).alias("shard"))
    packed = pieces.repartitionById(shards, F.col("shard").cast("int")).sortWithinPartitions("shard").mapInArrow(_pack_shards(bin_words), PACKED)
    nowhere = F.lit(None).cast("long")
    return packed.unionAll(rows.where("length = 0").select(
        "doc_id", F.lit(0).cast("long"), F.lit(0).cast("long"), nowhere, nowhere))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Training sequence and offset of every document's pieces."""
    return pack_documents(spark.read.parquet(f"{folder}/documents.parquet"))
