"""Benchmark items that leaked into documents, by SimHash windows and exact confirmation.

Each item of ``n`` words is compared with windows of ``n`` words of every
document; a shorter document is one window.  Case and punctuation don't count.

1. Windows without any five-word shingle of the benchmark have similarity 0 and
   are skipped.
2. The others get a 64-bit SimHash of their weighted shingles, from running
   sums.  A multi-index finds the items of that size within ``RADIUS`` bits:
   the fingerprint is cut into ``BLOCKS`` blocks, of which one at least must
   differ by ``RADIUS // BLOCKS`` bits or less, so none is missed.
3. A pair counts if the weighted Jaccard similarity of its shingle sets is at
   least ``SIMILAR``.  Shingles found in many items weigh less.

The benchmark is broadcast ``ITEMS_PER_PASS`` items at a time, with one pass
over the documents for each part.  Weights come from the whole benchmark, so
the number of passes doesn't change the result.

Items with fewer than five words can't be told from ordinary phrases and are
left out, like null texts.  Null and empty documents hold no item.  Repeated
items or documents give repeated rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gemfeed.llm.words import mix, slices, split_words, window_codes, windows_within

SHINGLE = 5
SIMILAR = 0.8
RADIUS = 20
BLOCKS = 8
ITEMS_PER_PASS = 20_000
BITS = np.arange(64, dtype=np.uint64)
RESULT = "doc_id bigint, item_id bigint, first_word bigint, n_words bigint, distance int, similarity double"


class FingerprintIndex:
    """Finds all stored 64-bit fingerprints within ``RADIUS`` bits of a query."""

    def __init__(self, prints: np.ndarray) -> None:
        self.prints = prints
        width = 64 // BLOCKS
        values = np.arange(1 << width, dtype=np.uint64)
        near = np.bitwise_count(values[:, None] ^ values[None, :]) <= RADIUS // BLOCKS
        self.shifts = [np.uint64(width * b) for b in range(BLOCKS)]
        self.mask = np.uint64((1 << width) - 1)
        # For each block and each of its values, which stored prints are near enough in it.
        self.tables = [near[:, (prints >> shift & self.mask).astype(np.int64)] for shift in self.shifts]

    def search(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Query position, stored position and distance of every match."""
        parts = [(np.zeros(0, np.int64),) * 3]
        step = max(1, 4_000_000 // len(self.prints))
        for at in range(0, len(queries), step):
            some = queries[at:at + step]
            candidates = reduce(np.logical_or, (
                table[(some >> shift & self.mask).astype(np.int64)] for table, shift in zip(self.tables, self.shifts)))
            q, s = np.nonzero(candidates)
            distance = np.bitwise_count(some[q] ^ self.prints[s])
            good = distance <= RADIUS
            parts.append((q[good] + at, s[good], distance[good].astype(np.int64)))
        return tuple(np.concatenate(x) for x in zip(*parts))


class Weights:
    """Weight of every shingle, from the number of items and the shingles that several of them hold."""

    def __init__(self, texts: DataFrame) -> None:
        def item_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                words = split_words(batch.column("text"), fold_case=True, drop_punctuation=True)
                shingles = window_codes(words.codes, SHINGLE)
                sets = [np.unique(shingles[a:b - SHINGLE + 1]).view(np.int64)
                        for a, b in zip(words.offsets, words.offsets[1:]) if b - a >= SHINGLE]
                yield pa.RecordBatch.from_arrays([pa.array(sets, pa.list_(pa.int64()))], ["shingles"])

        sets = texts.select("text").mapInArrow(item_sets, "shingles array<bigint>")
        items = sets.count()
        shared = sets.select(F.explode("shingles").alias("code")).groupBy("code").agg(F.count("*").alias("n")).where("n > 1").toArrow()
        codes = shared["code"].to_numpy().view(np.uint64)
        order = np.argsort(codes)
        self.codes, self.values = codes[order], np.log(1 + items / shared["n"].to_numpy()[order])
        self.others = float(np.log(1 + items))

    def of(self, shingles: np.ndarray) -> np.ndarray:
        if not len(self.codes):
            return np.full(len(shingles), self.others)
        at = np.minimum(np.searchsorted(self.codes, shingles), len(self.codes) - 1)
        return np.where(self.codes[at] == shingles, self.values[at], self.others)


class Benchmark:
    """Shingles, weights and fingerprints of a set of items."""

    def __init__(self, ids: list[int], texts: list[str], weights: Weights) -> None:
        self.weigh = weights.of
        words = split_words(pa.array(texts, pa.string()), fold_case=True, drop_punctuation=True)
        shingles = window_codes(words.codes, SHINGLE)
        spans = [(i, a, b) for i, (a, b) in enumerate(zip(words.offsets, words.offsets[1:])) if b - a >= SHINGLE]
        self.ids = [ids[i] for i, _, _ in spans]
        self.sets = [np.unique(shingles[a:b - SHINGLE + 1]) for _, a, b in spans]
        self.known = np.unique(np.concatenate([*self.sets, np.zeros(0, np.uint64)]))
        self.coarse = np.zeros(1 << 20, dtype=bool)
        self.coarse[self.known >> np.uint64(44)] = True
        sizes = np.array([b - a for _, a, b in spans])
        prints = np.array([self.prints(self.sums(shingles[a:b - SHINGLE + 1])[-1:])[0] for _, a, b in spans], np.uint64)
        self.by_size = {int(n): (np.flatnonzero(sizes == n), FingerprintIndex(prints[sizes == n])) for n in np.unique(sizes)}

    def holds(self, shingles: np.ndarray) -> np.ndarray:
        """Positions of benchmark shingles."""
        some = np.flatnonzero(self.coarse[shingles >> np.uint64(44)])
        at = np.minimum(np.searchsorted(self.known, shingles[some]), len(self.known) - 1)
        return some[self.known[at] == shingles[some]]

    def sums(self, shingles: np.ndarray) -> np.ndarray:
        """Running weighted sums of the shingles' bits, from 0."""
        signs = (mix(shingles)[:, None] >> BITS & np.uint64(1)).astype(np.float64) * 2 - 1
        return np.concatenate([np.zeros((1, 64)), np.cumsum(signs * self.weigh(shingles)[:, None], axis=0)])

    @staticmethod
    def prints(sums: np.ndarray) -> np.ndarray:
        return np.packbits(sums > 1e-9, axis=1, bitorder="little").view(np.uint64).reshape(-1)

    def similarity(self, window: np.ndarray, item: int) -> float:
        """Weighted Jaccard similarity of a window's shingles and an item."""
        window = np.unique(window)
        both = self.weigh(np.intersect1d(window, self.sets[item], assume_unique=True)).sum()
        return float(both / (self.weigh(window).sum() + self.weigh(self.sets[item]).sum() - both))

    def leaks(self, shingles: np.ndarray, hits: np.ndarray) -> list[tuple[int, int, int, int, float]]:
        """Best window of each item in one text: item, first word, words, distance, similarity.

        ``hits`` are the ascending positions of benchmark shingles in the text.
        """
        best: dict[int, tuple] = {}
        longest = max(self.by_size)
        for near in np.split(hits, np.flatnonzero(np.diff(hits) > longest) + 1):
            start = max(0, int(near[0]) - longest)
            region = shingles[start:int(near[-1]) + longest]
            sums, hit = self.sums(region), np.zeros(len(region) + 1, np.int64)
            hit[near - start + 1] = 1
            hit = np.cumsum(hit)
            for n, (items, index) in self.by_size.items():
                # Only a text shorter than the item has a smaller region, which then is the whole text.
                size = min(n - SHINGLE + 1, len(region))
                at = np.flatnonzero(hit[size:] > hit[:-size])
                if len(at):
                    query, stored, distance = index.search(self.prints(sums[at + size] - sums[at]))
                    for q, s, d in zip(at[query], items[stored], distance):
                        similar = self.similarity(region[q:q + size], s)
                        if similar >= SIMILAR and similar > best.get(s, (0,) * 5)[4]:
                            best[s] = int(s), int(q + start), size + SHINGLE - 1, int(d), similar
        return [best[s] for s in sorted(best)]


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document and benchmark item (``item_id``, ``text``) that it holds, with the best place."""
    spark = docs.sparkSession
    docs = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))

    def find(shared):
        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            items = shared.value
            for batch in batches:
                rows = []
                for part in slices(batch, "text"):
                    words = split_words(part.column("text"), fold_case=True, drop_punctuation=True)
                    shingles = window_codes(words.codes, SHINGLE)
                    hits = items.holds(shingles)
                    hits = hits[windows_within(words.offsets, SHINGLE)[hits]]
                    text = np.searchsorted(words.offsets, hits, side="right") - 1
                    for i in np.unique(text):
                        a, b = words.offsets[i], words.offsets[i + 1]
                        for item, *found in items.leaks(shingles[a:b - SHINGLE + 1], hits[text == i] - a):
                            rows.append((part.column("doc_id")[int(i)].as_py(), items.ids[item], *found))
                if rows:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(x, t) for x, t in zip(zip(*rows), [*[pa.int64()] * 4, pa.int32(), pa.float64()])],
                        ["doc_id", "item_id", "first_word", "n_words", "distance", "similarity"])
        return search

    texts = benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text").where("text is not null")
    passes = 1 + texts.count() // ITEMS_PER_PASS
    weights = Weights(texts)
    found = [spark.createDataFrame([], RESULT)]
    for turn in range(passes):
        rows = texts.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == turn).orderBy("item_id", "text").collect()
        items = Benchmark([r["item_id"] for r in rows], [r["text"] for r in rows], weights)
        if items.ids:
            found.append(docs.mapInArrow(find(spark.sparkContext.broadcast(items)), RESULT))
    return reduce(DataFrame.unionAll, found[1:] or found)


def leaked_items(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in the documents."""
    return find_leaks(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
