"""Periodic runs: stretches of a text that say the same words over and over, and the text without the repeats.

A run is a stretch of consecutive words whose smallest period is ``q`` (words
``q`` apart are equal), at least ``MIN_REPEATS`` periods and ``MIN_WORDS``
words long, that no neighbouring word extends.

* Recursive frequency splitting narrows the text down.  Every word of a run
  stands in it ``MIN_REPEATS`` times or more, so a word that is rarer than that
  within its segment belongs to no run there and splits the segment.  The
  parts are counted anew, until nothing splits any more.  Ordinary prose is
  gone after a few passes.
* The lag scan finds the runs in what is left.  Lags up to ``w`` are read off
  windows of ``w`` words, for ``w`` = 1, 2, 4, ...: within a run of a period
  above ``w / 2`` and up to ``w``, such a window comes again exactly one period
  later and no sooner.  So a run shows as consecutive windows with the same
  distance to their next copy, and a long text costs little more than its length.

Null and empty texts have no words and no runs.  Repeated rows are treated on
their own, and other columns are not read.  Words are compared by 64-bit codes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gemfeed.llm.words import RADIX, Words, mix, slices, split_words

MIN_REPEATS = 4
MIN_WORDS = 6
RUNS = "doc_id bigint, n_words bigint, runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed string"


def _frequent(codes: np.ndarray, places: np.ndarray) -> np.ndarray:
    """The places left after splitting; ``places`` ascend, and each gap between them starts a new segment."""
    while len(places):
        segment = np.cumsum(np.diff(places, prepend=places[0]) != 1)
        # Counting by hash can only make a word look more frequent, which keeps it for the lag scan.
        bits = np.uint64(64 - max(10, int(len(places)).bit_length() + 1))
        slot = (mix(codes + segment.astype(np.uint64) * RADIX) >> bits).astype(np.int64)
        stays = (np.bincount(slot)[slot] >= MIN_REPEATS) & (np.bincount(segment)[segment] >= MIN_WORDS)
        left = int(stays.sum())
        # The last splits of a long text may free one word each; the lag scan is cheaper than they are.
        settled = len(places) - left <= len(places) // 64
        codes, places = codes[stays], places[stays]
        if settled:
            break
    return places


def find_runs(codes: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, length and period of every run; ``text`` numbers the text of each word, in order."""
    spread = np.arange(len(codes)) + text  # a free place between texts
    places = _frequent(codes, spread)
    found = [np.zeros((3, 0), np.int64)]
    if len(places):
        size = int(places[-1]) + 2
        words = places - text[np.searchsorted(spread, places)]
        keys, window = codes[words], 1
        while len(places):
            order = np.argsort(keys, kind="stable")
            ranked = keys[order]
            same = ranked[1:] == ranked[:-1]
            here, copy = places[order[:-1][same]], places[order[1:][same]]
            distance = np.zeros(size, np.int64)
            distance[here] = copy - here
            at = np.flatnonzero((distance > window // 2) & (distance <= window))
            if len(at):
                lag = distance[at]
                first = np.flatnonzero(np.append(True, (np.diff(at) != 1) | (np.diff(lag) != 0)))
                last = np.append(first[1:], len(at)) - 1
                period = lag[first]
                length = at[last] - at[first] + window + period
                good = length >= np.maximum(MIN_WORDS, MIN_REPEATS * period)
                found.append(np.stack([at[first], length, period])[:, good])
            # Windows of twice the size, where both halves come again.
            name = np.full(size + window, -1, np.int64)
            rank = np.cumsum(np.append(True, ~same))
            again = np.append(same, False) | np.append(False, same)
            name[places[order[again]]] = rank[again]
            left = np.flatnonzero(name[:size] >= 0)
            left = left[name[left + window] >= 0]
            keys, places = name[left] * (len(ranked) + 1) + name[left + window], left
            window *= 2
    start, length, period = np.concatenate(found, axis=1)
    start = start - text[np.searchsorted(spread, start)]
    order = np.lexsort((period, start))
    return start[order], length[order], period[order]


def join_words(words: Words, kept: np.ndarray) -> pa.Array:
    """The kept words of every text, joined by single spaces."""
    count = np.append(0, np.cumsum(kept))[words.offsets]
    starts, ends = words.starts[kept], words.ends[kept]
    inside = np.zeros(len(words.data) + 1, np.int8)
    inside[starts] += 1
    inside[ends] -= 1
    inside = np.cumsum(inside, dtype=np.int8)[:-1].astype(bool)
    follows = np.ones(len(ends), dtype=bool)
    follows[count[1:][np.diff(count) > 0] - 1] = False
    data = words.data.copy()
    data[ends[follows]] = 0x20
    inside[ends[follows]] = True
    sizes = np.append(0, np.cumsum(ends - starts + follows))
    return pa.LargeStringArray.from_buffers(len(count) - 1, pa.py_buffer(sizes[count].astype(np.int64)), pa.py_buffer(data[inside]))


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            words = split_words(part.column("text"), fold_case=False)
            start, length, period = find_runs(words.codes, words.text_index())
            repeats = np.zeros(len(words.codes) + 1, np.int64)
            np.add.at(repeats, start + period, 1)
            np.add.at(repeats, start + length, -1)
            per_text = np.searchsorted(start, words.offsets).astype(np.int32)
            own = np.searchsorted(words.offsets, start, side="right") - 1
            runs = pa.StructArray.from_arrays(
                [pa.array(x) for x in (start - words.offsets[own], length, period)], ["start", "length", "period"])
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(np.diff(words.offsets), pa.int64()), pa.ListArray.from_arrays(pa.array(per_text), runs),
                 join_words(words, np.cumsum(repeats[:-1]) == 0).cast(pa.string())], ["doc_id", "n_words", "runs", "collapsed"])


def periodic_runs(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per document: number of words, its ``runs`` (start in words from 0, length, period) and the ``collapsed`` text.

    Runs are listed by start, then period.  The collapsed text holds the words
    joined by single spaces, without those that repeat the first period of a run.
    """
    return docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text")).mapInArrow(_runs, RUNS)


def run_report(docs: DataFrame) -> DataFrame:
    """Per document: the number of runs, the one with most repeats, and digests of all runs and of the collapsed text."""
    best = F.aggregate("runs", F.try_element_at("runs", F.lit(1)), lambda best, x: F.when(
        x["length"] * best["period"] > best["length"] * x["period"], x).otherwise(best))
    line = lambda x: F.concat(F.concat_ws(",", *[x[c].cast("string") for c in ("start", "length", "period")]), F.lit("\n"))
    return periodic_runs(docs).withColumn("best", best).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.floor(F.lit(1000) * F.col("best.length") / F.col("best.period")).alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", line), ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
