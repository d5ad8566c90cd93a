"""Toxicity scores from the nearest labelled examples, with those examples as evidence.

Labelled documents become TF-IDF vectors over all of their words.  The less
chance explains that a word's examples are toxic, the more it weighs: ordinary
prose with one insult lies near other documents with that insult, not near
prose on the same subject.

A block-max inverted index holds the vectors: postings lie in blocks, and each
block knows its largest weight per word.  A search visits blocks from the
highest possible cosine down and stops when no block left can reach the current
nearest examples, so the result is the exact top.

The neighbours vote with their inverse distance as weight, and each example
counts for the labelled rows it stands for.  Documents that share no word with
any example score the share of toxic rows among the labelled ones.

The index is broadcast.  It is built from at most ``2 * SAMPLE_PER_CLASS``
examples of at most ``EXAMPLE_CHARS`` characters each, whatever the size of the
corpus.  Scored texts may have any length.

Null and empty texts score like texts that share no word.  Equal texts get
equal scores; ties between examples go to the one indexed first.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gemfeed.llm.words import slices, split_words, spread_labels, window_codes

SAMPLE_PER_CLASS = 1024
EXAMPLE_CHARS = 20_000
ERROR = 0.05
NEIGHBOURS = 25
BLOCK = 64


def _excess(toxic: np.ndarray, both: np.ndarray, expected: float) -> np.ndarray:
    """Chernoff bound, as a negative logarithm, on chance giving words this many toxic examples or more."""
    share = toxic / np.maximum(both, 1)
    with np.errstate(divide="ignore", invalid="ignore"):
        gap = share * np.log(share / expected) + np.where(share < 1, (1 - share) * np.log((1 - share) / (1 - expected)), 0)
    return np.where(share > expected, both * gap, 0)


def _ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The numbers of all ranges ``starts[i] .. ends[i] - 1``, one range after the other."""
    sizes = ends - starts
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


class BlockMaxIndex:
    """Unit vectors with exact top-k cosine search."""

    def __init__(self, owner: np.ndarray, word: np.ndarray, weight: np.ndarray) -> None:
        """One entry per vector and word that it holds, with word numbers and vectors counted from 0."""
        order = np.lexsort((owner, word))
        self.owner, self.weight = owner[order], weight[order]
        word, block = word[order], self.owner // BLOCK
        new = np.ones(len(order), bool)
        new[1:] = (word[1:] != word[:-1]) | (block[1:] != block[:-1])
        first = np.flatnonzero(new)
        # A piece holds the postings of one word in one block.
        self.pieces = np.append(first, len(order))
        self.block = block[first]
        self.highest = np.maximum.reduceat(self.weight, first) if len(first) else self.weight
        self.words = np.searchsorted(word[first], np.arange(word.max() + 2 if len(word) else 1))
        self.size = int(owner.max()) + 1 if len(owner) else 0

    def nearest(self, word: np.ndarray, weight: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Positions and cosines of the ``k`` nearest vectors with a cosine above 0, the nearest first."""
        piece = _ranges(self.words[word], self.words[word + 1])
        factor = np.repeat(weight, self.words[word + 1] - self.words[word])
        block = self.block[piece]
        bounds = np.bincount(block, factor * self.highest[piece], self.size // BLOCK + 1)
        order = np.argsort(-bounds, kind="stable")
        order = order[bounds[order] > 0]
        found, scores = np.zeros(0, np.int64), np.zeros(0)
        at, step = 0, 4
        while at < len(order):
            some = order[at:at + step]
            if len(scores) == k:
                some = some[bounds[some] >= scores[-1] - 1e-12]
                if not len(some):
                    break
            visited = np.zeros(len(bounds), bool)
            visited[some] = True
            inside = visited[block]
            starts, ends = self.pieces[piece[inside]], self.pieces[piece[inside] + 1]
            posting = _ranges(starts, ends)
            dots = np.bincount(self.owner[posting], np.repeat(factor[inside], ends - starts) * self.weight[posting])
            least = scores[-1] if len(scores) == k else np.partition(dots, -k)[-k] if len(dots) > k else 0
            hit = np.flatnonzero(dots >= max(least, 1e-12))
            found, scores = np.append(found, hit), np.append(scores, dots[hit])
            best = np.lexsort((found, -scores))[:k]
            found, scores = found[best], scores[best]
            at, step = at + step, 4 * step
        return found, scores


class ToxicityModel:
    """Words of the examples, their weights and the indexed examples."""

    def __init__(self, ids: list[int], labels: np.ndarray, weights: np.ndarray, texts: list[np.ndarray]) -> None:
        """``texts`` holds the word codes of each example, repeats included."""
        toxic = labels == 1
        n = np.array([max(1, (~toxic).sum()), max(1, toxic.sum())])
        distinct = [np.unique(t) for t in texts]
        self.words, place = np.unique(np.concatenate([*distinct, np.zeros(0, np.uint64)]), return_inverse=True)
        side = np.repeat(toxic, [len(d) for d in distinct]) if distinct else np.zeros(0, bool)
        seen = np.stack([np.bincount(place[side == value], minlength=len(self.words)) for value in (False, True)])
        total = seen.sum(axis=0)
        evidence = _excess(seen[1], total, n[1] / n.sum())
        self.telling = evidence > np.log(max(1, len(self.words)) / ERROR)
        self.unseen = float(np.log(1 + n.sum()) + 1)
        self.idf = (np.log((1 + n.sum()) / (1 + total)) + 1) * (1 + evidence)
        vectors = [self.vector(*np.unique(t, return_counts=True)) for t in texts]
        # Examples with the same leading word share blocks, so that few blocks can hold near ones.
        full = [i for i, (word, _) in enumerate(vectors) if len(word)]
        full.sort(key=lambda i: (vectors[i][0][np.argmax(vectors[i][1] * np.sqrt(total[vectors[i][0]]))], ids[i]))
        lengths = [len(vectors[i][0]) for i in full]
        self.index = BlockMaxIndex(np.repeat(np.arange(len(full)), lengths),
                                   np.concatenate([*(vectors[i][0] for i in full), np.zeros(0, np.int64)]),
                                   np.concatenate([*(vectors[i][1] for i in full), np.zeros(0)]))
        self.ids = [ids[i] for i in full]
        self.labels, self.weights = labels[full].astype(float), weights[full].astype(float)
        self.prior = float((weights @ labels + 0.05) / (weights.sum() + 1)) if len(texts) else 0.05
        self.memory: dict = {}

    def find(self, codes: np.ndarray) -> np.ndarray:
        """Word number of each code, -1 for words that no example has."""
        if not len(self.words):
            return np.full(len(codes), -1)
        at = np.minimum(np.searchsorted(self.words, codes), len(self.words) - 1)
        return np.where(self.words[at] == codes, at, -1)

    def vector(self, codes: np.ndarray, counts: np.ndarray, word: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Word numbers and weights of a text's unit TF-IDF vector, without the words that no example has."""
        word = self.find(codes) if word is None else word
        known = word >= 0
        weight = (1 + np.log(counts)) * (np.where(known, self.idf[word], self.unseen) if len(self.idf) else self.unseen)
        return word[known], weight[known] / max(np.linalg.norm(weight), 1e-12)

    def score(self, codes: np.ndarray, counts: np.ndarray, word: np.ndarray | None = None) -> tuple[float, int | None, float]:
        """Score of one text, and id and cosine of its nearest example.

        ``codes`` are the text's distinct words in ascending order, and
        ``word`` their numbers, where known.
        """
        key = blake2b(codes.tobytes() + counts.tobytes(), digest_size=16).digest()
        if key not in self.memory:
            if len(self.memory) > 50_000:
                self.memory.clear()
            near, cosines = self.index.nearest(*self.vector(codes, counts, word), NEIGHBOURS)
            votes = cosines / (1.01 - np.minimum(cosines, 1)) * self.weights[near]
            score = (votes @ self.labels[near] + 0.1 * self.prior) / (votes.sum() + 0.1)
            self.memory[key] = (float(score), self.ids[near[0]], float(cosines[0])) if len(near) else (self.prior, None, 0.0)
        return self.memory[key]


def _unlike(texts: list[np.ndarray]) -> list[int]:
    """Positions of texts that are no near copies of an earlier one, so that copies don't pass off their words as typical."""
    seen: set[tuple[int, int]] = set()
    kept = []
    for i, codes in enumerate(texts):
        shingles = window_codes(codes, min(5, len(codes))) if len(codes) else np.zeros(1, np.uint64)
        marks = {(turn, int((shingles * np.uint64(0x9E3779B97F4A7C15 + 2 * turn)).min())) for turn in range(4)}
        if not marks & seen:
            kept.append(i)
        seen |= marks
    return kept


def train(docs: DataFrame, labels: DataFrame, learn_from: Column | None = None,
          per_class: int = SAMPLE_PER_CLASS) -> ToxicityModel:
    """Fit on at most ``per_class`` labelled documents of each class, without those over ``EXAMPLE_CHARS`` characters.

    ``labels`` holds ``doc_id`` and ``toxic``; ``learn_from`` may restrict the
    rows by a condition on ``doc_id``.
    """
    rows = docs.select("doc_id", "text").join(F.broadcast(spread_labels(labels, "toxic", per_class, learn_from)), "doc_id").where(
        F.coalesce(F.length("text"), F.lit(0)) <= EXAMPLE_CHARS)

    def codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                words = split_words(part.column("text"), fold_case=True, drop_punctuation=True)
                values = [words.codes[a:b].tobytes() for a, b in zip(words.offsets, words.offsets[1:])]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("label"), part.column("weight"), pa.array(values, pa.binary())],
                    ["doc_id", "label", "weight", "codes"])

    found = rows.mapInArrow(codes, "doc_id bigint, label int, weight double, codes binary").toArrow().sort_by("doc_id")
    texts = [np.frombuffer(x, np.uint64) for x in found["codes"].to_pylist()]
    kept = _unlike(texts)
    return ToxicityModel([found["doc_id"][i].as_py() for i in kept], found["label"].to_numpy()[kept],
                         found["weight"].to_numpy()[kept], [texts[i] for i in kept])


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Score of every row from its whole text.

    ``nearest_doc_id`` and ``nearest_cosine`` name the closest labelled
    example; ``matched_words`` lists the text's words that set toxic examples apart.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = shared.value
        for batch in batches:
            for part in slices(batch, "text"):
                words = split_words(part.column("text"), fold_case=True, drop_punctuation=True)
                codes, first, place = np.unique(words.codes, return_index=True, return_inverse=True)
                number = found.find(codes)
                telling = np.flatnonzero(number >= 0)
                telling = telling[found.telling[number[telling]]]
                spelling = {int(i): bytes(words.data[words.starts[first[i]]:words.ends[first[i]]]).decode().lower() for i in telling}
                out, spelled = [], []
                for a, b in zip(words.offsets, words.offsets[1:]):
                    held, counts = np.unique(place[a:b], return_counts=True)
                    out.append(found.score(codes[held], counts, number[held]))
                    spelled.append(",".join(sorted(spelling[i] for i in np.intersect1d(held, telling, assume_unique=True).tolist())))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array([x[0] for x in out], pa.float64()),
                     pa.array([x[1] for x in out], pa.int64()), pa.array([x[2] for x in out], pa.float64()), pa.array(spelled, pa.string())],
                    ["doc_id", "score", "nearest_doc_id", "nearest_cosine", "matched_words"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        score, "doc_id bigint, score double, nearest_doc_id bigint, nearest_cosine double, matched_words string")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document; a quarter of the labels is held out for measuring accuracy."""
    docs, labels = spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    return score_toxicity(docs, train(docs, labels, ~held_out)).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"), "nearest_doc_id", "nearest_cosine", "matched_words")
