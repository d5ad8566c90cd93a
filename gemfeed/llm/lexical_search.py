"""Ranked lexical search: the best documents for every item of a query set, over all documents.

Documents are ranked by the sum over the item's terms of a rarity weight times
a saturated term frequency, in whole numbers (see ``term_weight`` and
``_contributions``), so that results don't depend on how the work is cut.

Items of a query set share many terms.  Their evaluation shares the work:

* Sets of terms that several items have in common are mined by joining, again
  and again, the two nodes that most items hold both of.  This gives a graph
  in which every node is the sum of two earlier ones, and each item the sum of
  the few nodes that are left of it.
* For a chunk of documents, one accumulator per node is filled once, in the
  order of the graph, whichever items use it.

Texts are read twice, for statistics and for scores, and never shuffled.  Each
task keeps its best documents per item, and only these are ranked together.
Query sets are worked off in blocks of about ``BLOCK_BYTES`` of text, so what
is sent to the tasks has a fixed size.

Null and empty texts, of items or documents, have no terms: such items have no
results, such documents are never found.  Equal rows of the query set count
once; rows that share an id but not their text are ranked each on its own.
Repeated documents are each ranked.  A missing document id ranks behind all
others with the same score.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gemfeed.llm.words import slices, split_words

TOP = 10
BLOCK_BYTES = 1_000_000
CELLS = 4_000_000  # accumulators held at once: nodes times documents
PAIRED_NODES = 200
NO_ID = np.iinfo(np.int64).max


def term_weight(n_docs: int, holding: int) -> int:
    """Weight of a term that ``holding`` of ``n_docs`` documents have."""
    return math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding + 1)))


def share_sums(items: list[set[int]], first: int) -> tuple[list[tuple[int, int]], list[set[int]]]:
    """Nodes shared by items, as pairs of earlier nodes numbered from ``first``, and what is left of each item.

    An item with very many nodes offers only its most common ones for pairs.
    """
    holders: dict[int, set[int]] = defaultdict(set)
    for i, nodes in enumerate(items):
        for node in nodes:
            holders[node].add(i)
    items = [set(nodes) for nodes in items]

    def pairs(chosen: list[int], other: int | None = None) -> Counter:
        counted: Counter = Counter()
        for i in chosen:
            shared = [x for x in items[i] if len(holders[x]) > 1]
            if other is None:
                counted.update(combinations(sorted(heapq.nlargest(PAIRED_NODES, shared, key=lambda x: (len(holders[x]), x))), 2))
            else:
                counted.update((x, other) for x in shared if x != other)
        return counted

    waiting = [(-n, pair) for pair, n in pairs(list(range(len(items)))).items() if n > 1]
    heapq.heapify(waiting)
    steps: list[tuple[int, int]] = []
    while waiting:
        n, (a, b) = heapq.heappop(waiting)
        both = holders[a] & holders[b]
        if len(both) < -n:  # joined elsewhere since it was counted
            if len(both) > 1:
                heapq.heappush(waiting, (-len(both), (a, b)))
            continue
        node = first + len(steps)
        steps.append((a, b))
        for i in both:
            items[i] = items[i] - {a, b} | {node}
        holders[a], holders[b], holders[node] = holders[a] - both, holders[b] - both, both
        for pair, count in pairs(sorted(both), node).items():
            if count > 1:
                heapq.heappush(waiting, (-count, pair))
    return steps, items


def _item_codes(texts: list[str | None]) -> list[Counter]:
    """How often each item has each term, by the term's code."""
    words = split_words(pa.array(texts, pa.string()), fold_case=True, drop_punctuation=True)
    return [Counter(words.codes[a:b].tolist()) for a, b in zip(words.offsets, words.offsets[1:])]


def _term_counts(column: pa.Array, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Number of terms of every text; then text, place in ``vocabulary`` and count of every known term that it has."""
    words = split_words(column, fold_case=True, drop_punctuation=True)
    place = np.minimum(np.searchsorted(vocabulary, words.codes), len(vocabulary) - 1)
    known = vocabulary[place] == words.codes
    pair, count = np.unique(words.text_index()[known] * len(vocabulary) + place[known], return_counts=True)
    text, term = np.divmod(pair, len(vocabulary))
    return np.diff(words.offsets), text, term, count


def _statistics(docs: DataFrame, vocabulary: np.ndarray) -> tuple[int, int, np.ndarray]:
    """Documents with a term, number of all their terms, and for each term of the vocabulary the documents holding it."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holding, n_docs, n_terms = np.zeros(len(vocabulary), np.int64), 0, 0
        for batch in batches:
            for part in slices(batch, "text"):
                sizes, _, term, _ = _term_counts(part.column("text"), vocabulary)
                holding += np.bincount(term, minlength=len(vocabulary))
                n_docs, n_terms = n_docs + int((sizes > 0).sum()), n_terms + int(sizes.sum())
        seen = np.flatnonzero(holding)
        yield pa.RecordBatch.from_arrays([pa.array([-1, -2, *seen]), pa.array([n_docs, n_terms, *holding[seen]])], ["term", "n"])

    rows = docs.select("text").mapInArrow(count, "term bigint, n bigint").groupBy("term").agg(F.sum("n").alias("n"))
    found = {r.term: r.n for r in rows.collect()}  # as long as the block's vocabulary
    return found.get(-1, 0), found.get(-2, 0), np.array([found.get(k, 0) for k in range(len(vocabulary))], np.int64)


class _Plan:
    """How the items of a block are summed up from the terms of a document."""

    def __init__(self, items: list[Counter], vocabulary: np.ndarray, weights: np.ndarray) -> None:
        self.vocabulary, self.weights = vocabulary, weights
        place = {code: k for k, code in enumerate(vocabulary.tolist())}
        # A term that an item repeats is a node of its own: a multiple of the term.
        repeats = sorted({(place[code], n) for item in items for code, n in item.items() if n > 1 and code in place})
        number = {(k, 1): k for k in range(len(vocabulary))} | {x: len(vocabulary) + k for k, x in enumerate(repeats)}
        self.repeats = repeats
        sets = [{number[place[code], n] for code, n in item.items() if code in place} for item in items]
        self.steps, left = share_sums(sets, len(number))
        self.items = [np.array(sorted(nodes), np.int64) for nodes in left]
        self.nodes = len(number) + len(self.steps)

    def scores(self, text: np.ndarray, term: np.ndarray, value: np.ndarray, n: int) -> np.ndarray:
        """Score of each item (row) for each of ``n`` texts (column), given the value of each term that a text has."""
        sums = np.zeros((self.nodes, n), np.int64)
        sums[term, text] = value
        for k, (source, times) in enumerate(self.repeats, start=len(self.vocabulary)):
            np.multiply(sums[source], times, out=sums[k])
        for k, (a, b) in enumerate(self.steps, start=self.nodes - len(self.steps)):
            np.add(sums[a], sums[b], out=sums[k])
        return np.stack([sums[nodes].sum(axis=0) for nodes in self.items])


def _contributions(count: np.ndarray, weight: np.ndarray, size: np.ndarray, n_docs: int, n_terms: int) -> np.ndarray:
    """What terms add to the score of a text of ``size`` terms: long texts need more of them for the same effect."""
    length = 25 + 75 * size * n_docs // n_terms
    return weight * (1_000_000_000 * count // (1000 * count + 8 * length))


def _best(item: np.ndarray, score: np.ndarray, doc: np.ndarray, top: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``top`` entries of every item: highest score first, then smallest document id."""
    order = np.lexsort((doc, -score, item))
    item, score, doc = item[order], score[order], doc[order]
    keep = np.arange(len(item)) - np.searchsorted(item, item) < top
    return item[keep], score[keep], doc[keep]


def _search_block(docs: DataFrame, texts: list[str | None], top: int) -> DataFrame | None:
    """Each task's best documents (item, doc_id, score) for the items of one block, numbered from 0."""
    items = _item_codes(texts)
    vocabulary = np.array(sorted(set().union(*items)), np.uint64)
    if not len(vocabulary):
        return None
    n_docs, n_terms, holding = _statistics(docs, vocabulary)
    known = holding > 0
    if not known.any():
        return None
    weights = np.array([term_weight(n_docs, int(n)) for n in holding[known]], np.int64)
    plan = _Plan(items, vocabulary[known], weights)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        item, score, doc = (np.zeros(0, np.int64) for _ in range(3))
        least = np.ones(len(plan.items), np.int64)  # a document needs this score to be among the best so far
        chunk = max(1, CELLS // plan.nodes)
        for batch in batches:
            for part in slices(batch, "text"):
                ids = part.column("doc_id").fill_null(NO_ID).to_numpy()
                sizes, text, term, count = _term_counts(part.column("text"), plan.vocabulary)
                value = _contributions(count, plan.weights[term], sizes[text], n_docs, n_terms)
                for at in range(0, len(ids), chunk):
                    a, b = np.searchsorted(text, (at, at + chunk))
                    n = min(chunk, len(ids) - at)
                    scores = plan.scores(text[a:b] - at, term[a:b], value[a:b], n)
                    row, column = np.nonzero(scores >= least[:, None])
                    if len(row):
                        item, score, doc = _best(np.append(item, row), np.append(score, scores[row, column]),
                                                 np.append(doc, ids[at + column]), top)
                        full = np.bincount(item, minlength=len(least)) == top
                        last = np.searchsorted(item, np.arange(len(least)), side="right") - 1
                        least[full] = score[last[full]]
        yield pa.RecordBatch.from_arrays([pa.array(item), pa.array(doc, mask=doc == NO_ID), pa.array(score)], ["item", "doc_id", "score"])

    return docs.mapInArrow(search, "item bigint, doc_id bigint, score bigint")


def search_all(docs: DataFrame, queries: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` documents of every query: item_id, rank (from 1), doc_id and score.

    ``docs`` holds integer ``doc_id`` and ``text``, ``queries`` ``item_id`` and ``text``.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    queries = queries.select("item_id", "text").where("text is not null").distinct()
    size = queries.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // BLOCK_BYTES
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    spark, id_type = docs.sparkSession, queries.schema["item_id"].dataType.simpleString()
    found = spark.createDataFrame([], f"item_id {id_type}, item bigint, doc_id bigint, score bigint, block int")
    for k in range(blocks):
        rows = queries.where(block == k).collect()  # about BLOCK_BYTES of text
        part = _search_block(docs, [r.text for r in rows], top)
        if part is not None:
            names = spark.createDataFrame([(i, r.item_id) for i, r in enumerate(rows)], f"item bigint, item_id {id_type}")
            found = found.unionByName(part.join(F.broadcast(names), "item").withColumn("block", F.lit(k)))
    ranked = Window.partitionBy("block", "item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return found.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= top).select(
        "item_id", "rank", "doc_id", "score")


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best documents for every benchmark item."""
    return search_all(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
