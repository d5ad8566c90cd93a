"""Quality classifier by nearest labelled neighbours in a latent space.

How a text is written shows its quality, not which words it uses, so the terms
are taken from its form: pairs of neighbouring character kinds (letter case,
digits, white space, every ASCII mark), words that repeat one of the words
just before, and phrases that occur again.  A labelled sample gives the term
matrix whose leading eigenvectors span the latent space.

Every document is projected there and compared with all labelled vectors by
exact cosine, one matrix product per block of documents.  The closest
``NEIGHBOURS`` vote with their similarity as weight.

The labelled vectors are broadcast.  Their number is at most
``2 * SAMPLE_PER_CLASS``, whatever the size of the corpus.

Null and empty texts, and all texts if there are no labels, score the share of
good documents among the labels (0.5 without labels).  Equal texts get equal
scores.  Ties between neighbours go to the smaller document id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gemfeed.llm.words import slices, split_words, spread_labels, window_codes, windows_within

SAMPLE_PER_CLASS = 2048
DIMENSIONS = 48
NEIGHBOURS = 15
SHARPNESS = 12


def _kinds() -> np.ndarray:
    """Character kind of every byte: one per ASCII mark, others shared."""
    kinds = np.zeros(256, dtype=np.int64)
    kinds[0x80:0xC0], kinds[0xC0:] = 1, 2
    kinds[[*b"0123456789"]] = 3
    kinds[ord("A"):ord("Z") + 1], kinds[ord("a"):ord("z") + 1] = 4, 5
    marks = [c for c in range(0x20, 0x7F) if not chr(c).isalnum()] + [ord("\n"), ord("\t")]
    kinds[marks] = np.arange(6, 6 + len(marks))
    return kinds


KINDS = _kinds()
N_KINDS = int(KINDS.max()) + 1
REPEATS = 6
N_TERMS = N_KINDS * N_KINDS + REPEATS


def form_terms(texts: pa.Array) -> np.ndarray:
    """Term frequencies of every text, as square roots of shares; all zero for an empty text."""
    words = split_words(texts, fold_case=False)
    n = len(texts)
    lengths = pa.compute.fill_null(pa.compute.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    owner = np.repeat(np.arange(n), lengths)
    kinds = KINDS[words.data]
    inner = owner[1:] == owner[:-1]
    pairs = (owner[:-1] * N_TERMS + kinds[:-1] * N_KINDS + kinds[1:])[inner]
    out = np.bincount(pairs, minlength=n * N_TERMS).reshape(n, N_TERMS).astype(np.float32)
    out /= np.maximum(lengths[:, None] - 1, 1)
    text, codes = words.text_index(), words.codes
    n_words = np.maximum(np.diff(words.offsets), 1)
    first = N_KINDS * N_KINDS
    for back in (1, 2, 3, 4):
        same = (codes[back:] == codes[:-back]) & (text[back:] == text[:-back])
        out[:, first + back - 1] = np.bincount(text[back:][same], minlength=n) / n_words
    for column, size in ((4, 3), (5, 8)):
        within = windows_within(words.offsets, size)
        owner_of = text[:len(within)][within].astype(np.uint64)
        keys = np.sort(window_codes(codes, size)[within] >> np.uint64(20) | owner_of << np.uint64(44))
        again = keys[1:][keys[1:] == keys[:-1]] >> np.uint64(44)
        out[:, first + column] = np.bincount(again.astype(np.int64), minlength=n) / n_words
    return np.sqrt(out)


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-9)


class NeighbourModel:
    """Labelled latent vectors and the projection into their space."""

    def __init__(self, ids: np.ndarray, terms: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> None:
        order = np.argsort(ids, kind="stable")
        terms, self.labels, self.weights = terms[order], labels[order].astype(np.float32), weights[order].astype(np.float32)
        total = float(self.weights.sum())
        self.prior = float(self.weights @ self.labels) / total if total else 0.5
        self.vectors = np.zeros((0, 0), np.float32)
        if total:
            self.idf = np.log((1 + len(terms)) / (1 + (terms > 0).sum(axis=0))).astype(np.float32) + 1
            x = _unit(terms * self.idf)
            self.centre = x.mean(axis=0)
            x = x - self.centre
            _, axes = np.linalg.eigh((x.T @ x).astype(np.float64))
            self.axes = axes[:, ::-1][:, :DIMENSIONS].astype(np.float32)
            self.vectors = _unit(x @ self.axes)

    def score(self, terms: np.ndarray) -> np.ndarray:
        """Similarity-weighted share of label 1 among each text's nearest labelled vectors."""
        out = np.full(len(terms), self.prior)
        full = terms.any(axis=1)
        if not len(self.vectors) or not full.any():
            return out
        latent = _unit((_unit(terms[full] * self.idf) - self.centre) @ self.axes)
        cosines = latent @ self.vectors.T
        k = min(NEIGHBOURS, cosines.shape[1])
        near = np.argpartition(-cosines, k - 1, axis=1)[:, :k]
        votes = np.maximum(np.take_along_axis(cosines, near, axis=1), 0) ** SHARPNESS * self.weights[near]
        out[full] = ((votes * self.labels[near]).sum(axis=1) + 1e-3 * self.prior) / (votes.sum(axis=1) + 1e-3)
        return out


def train(docs: DataFrame, labels: DataFrame, learn_from: Column | None = None,
          per_class: int = SAMPLE_PER_CLASS) -> NeighbourModel:
    """Fit on at most ``per_class`` labelled documents of each class.

    ``labels`` holds ``doc_id`` and ``quality``; ``learn_from`` may restrict
    the rows by a condition on ``doc_id``.
    """
    sample = spread_labels(labels, "quality", per_class, learn_from)
    rows = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")

    def terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                values = [x.tobytes() for x in form_terms(part.column("text"))]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("label"), part.column("weight"), pa.array(values, pa.binary())],
                    ["doc_id", "label", "weight", "terms"])

    found = rows.mapInArrow(terms, "doc_id bigint, label int, weight double, terms binary").toArrow()
    matrix = np.frombuffer(b"".join(found["terms"].to_pylist()), np.float32).reshape(-1, N_TERMS)
    return NeighbourModel(*(found["doc_id"].to_numpy(), matrix, found["label"].to_numpy(), found["weight"].to_numpy()))


def score_quality(docs: DataFrame, model: NeighbourModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher is better) for every row, from its whole text."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                scores = [shared.value.score(form_terms(part.column("text").slice(at, 500))) for at in range(0, len(part), 500)]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(np.concatenate(scores), pa.float64())],
                                                 ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(score, "doc_id bigint, score double")


def keep_good(docs: DataFrame, model: NeighbourModel, threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose text scores at least ``threshold``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                scores = [shared.value.score(form_terms(part.column("text").slice(at, 500))) for at in range(0, len(part), 500)]
                yield part.filter(pa.array(np.concatenate(scores) >= threshold))

    return docs.mapInArrow(keep, docs.schema)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document; a third of the labels is held out for measuring accuracy."""
    docs, labels = spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    return score_quality(docs, train(docs, labels, ~held_out)).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))
