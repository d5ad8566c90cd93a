"""Word splitting and hashing of whole Arrow text columns with NumPy.

A word is a maximal run of characters other than the ASCII white space
characters.  Words are hashed straight from the column's UTF-8 bytes: every
byte is looked up in a table of random 64-bit values, and a word's code is
the polynomial of those values, taken from one running sum per slice.  Equal
words get equal codes in every task and every run, so codes can be shuffled,
compared and counted in place of the words.

Null texts count as empty.  Slices hold about ``SLICE_BYTES`` of text, so the
working memory does not depend on the batch size; one longer text forms a
slice of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2_000_000
RADIX = np.uint64(0x9E3779B97F4A7C15)
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_PUNCTUATION = np.arange(256) < 0x80
_PUNCTUATION[[*b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"]] = False


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit codes over all their bits (a bijection)."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _byte_values(fold_case: bool) -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64) * RADIX) | np.uint64(1)
    if fold_case:
        values[ord("A"):ord("Z") + 1] = values[ord("a"):ord("z") + 1]
    return values


_VALUES = {fold: _byte_values(fold) for fold in (False, True)}


def _powers(n: int, base: int) -> np.ndarray:
    """``base ** 0 .. base ** (n - 1)`` modulo 2**64, by repeated doubling."""
    out = np.ones(n, dtype=np.uint64)
    done, step = 1, base % 2**64
    while done < n:
        more = min(done, n - done)
        out[done:done + more] = out[:more] * np.uint64(step)
        step = step * step % 2**64
        done += more
    return out


_POWER_TABLES: dict[str, np.ndarray] = {}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the radix and of its inverse for at least ``n`` bytes."""
    if n > 4 * SLICE_BYTES:
        return _powers(n, int(RADIX)), _powers(n, pow(int(RADIX), -1, 2**64))
    if not _POWER_TABLES or len(_POWER_TABLES["up"]) < n:
        size = max(n, SLICE_BYTES + 65_536)
        _POWER_TABLES["up"] = _powers(size, int(RADIX))
        _POWER_TABLES["down"] = _powers(size, pow(int(RADIX), -1, 2**64))
    return _POWER_TABLES["up"], _POWER_TABLES["down"]


@dataclass
class Words:
    """The words of consecutive texts.

    ``codes`` holds one 64-bit code per word, ``offsets`` the first word of
    each text (one more entry than texts), ``starts`` and ``ends`` the byte
    range of each word in ``data``.
    """

    codes: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray

    def text_index(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a text column and the byte range of each text, from 0."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    if data is None or bounds[-1] == bounds[0]:
        return np.zeros(0, np.uint8), bounds - bounds[0]
    return np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]], bounds - bounds[0]


def split_words(column: pa.Array, fold_case: bool, drop_punctuation: bool = False) -> Words:
    """Words of every text.

    ``fold_case`` treats A-Z as a-z in the codes.  With ``drop_punctuation``
    every ASCII character but letters and digits separates words.
    """
    data, bounds = text_bytes(column)
    n = len(data)
    if n == 0:
        none = np.zeros(0, np.int64)
        return Words(np.zeros(0, np.uint64), np.zeros(len(bounds), np.int64), none, none, data)
    inside = ~(_PUNCTUATION if drop_punctuation else _SPACE)[data]
    # A word starts where the byte before is white space or another text's, and ends likewise.
    edge = np.zeros(n + 1, dtype=bool)
    edge[bounds] = True
    first = inside & edge[:n]
    first[1:] |= inside[1:] & ~inside[:-1]
    last = inside & edge[1:]
    last[:-1] |= inside[:-1] & ~inside[1:]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    up, down = _power_tables(n + 1)
    sums = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(_VALUES[fold_case][data] * up[:n], out=sums[1:])
    codes = mix((sums[ends] - sums[starts]) * down[starts])
    return Words(codes, np.searchsorted(starts, bounds), starts, ends, data)


def slices(batch: pa.RecordBatch, text: str) -> Iterator[pa.RecordBatch]:
    """Cut a batch into consecutive parts of about ``SLICE_BYTES`` of text each."""
    sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
    total = np.cumsum(sizes.astype(np.int64))
    at = 0
    while at < len(sizes):
        before = total[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(total, before + SLICE_BYTES, side="right")))
        yield batch.slice(at, to - at)
        at = to


def window_codes(codes: np.ndarray, size: int) -> np.ndarray:
    """A code for every ``size`` consecutive words, over the ends of texts too."""
    n = len(codes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = codes[:n].copy()
    for k in range(1, size):
        out *= RADIX
        out += codes[k:k + n]
    return mix(out)


def windows_within(offsets: np.ndarray, size: int) -> np.ndarray:
    """Marks the windows of ``window_codes`` that lie within one text."""
    total = int(offsets[-1])
    good = np.ones(max(0, total - size + 1), dtype=bool)
    for k in range(1, size):
        at = offsets[1:-1] - k
        good[at[(at >= 0) & (at < len(good))]] = False
    return good


def spread_labels(labels, label: str, limit: int, learn_from=None):
    """Ids and labels of at most ``limit`` labelled rows per class, chosen by the hash of their id.

    ``learn_from`` is an optional condition on ``doc_id`` for rows that may be
    used.  Each row also gets ``weight``, the number of labelled rows that it
    stands for.
    """
    from functools import reduce

    from pyspark.sql import functions as F
    rows = labels.select("doc_id", F.col(label).alias("label")).where(F.col("label").isin(0, 1) & F.col("doc_id").isNotNull())
    if learn_from is not None:
        rows = rows.where(learn_from)
    total = {r["label"]: r["n"] for r in rows.groupBy("label").agg(F.count("*").alias("n")).collect()}
    parts = [rows.where(F.col("label") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
             .withColumn("weight", F.lit(max(1.0, total.get(value, 0) / limit))) for value in (0, 1)]
    return reduce(lambda a, b: a.unionAll(b), parts).dropDuplicates(["doc_id"])
