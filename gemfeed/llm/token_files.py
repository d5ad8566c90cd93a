"""Token ids of a corpus in compact binary files that can be decoded in parallel.

Documents are tokenized in ascending id order.  Each file holds the ids of
consecutive documents, coded by a range asymmetric numeral system (rANS):

* One frequency table per file, counted over all its ids and scaled to
  ``2 ** SCALE``, is shared by all blocks.
* A block of ``BLOCK_IDS`` ids is coded in ``LANES`` interleaved streams, one
  array operation per step for all lanes.  Its header is a checkpoint: the
  lanes' states, so every block can be decoded on its own, and a checksum.

Tokenizing is fastest where texts repeat words: a text is cut where white space
follows another character, or punctuation a letter, which never splits a token
of a byte-level BPE vocabulary, and each distinct piece is encoded once per worker.

Null and empty texts hold just the end id.  Rows with equal ids follow each
other in the order of their texts' hashes; a null id comes first.
"""

from __future__ import annotations

import os
import string
import struct
import zlib
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gemfeed.llm import shared_files
from gemfeed.llm.words import slices, text_bytes
from gemfeed.session import new_work_dir

MAGIC = b"TOKRANS1"
SCALE = 20
LANES = 4096
BLOCK_IDS = 1 << 20
FILE_IDS = 8 << 20
END_ID = 2
CACHED_PIECES = 700_000
LOW = np.uint64(1 << 32)
WHITE = frozenset(b" \t\n\v\f\r")
LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))
WIDE = frozenset((0xC2, 0xE1, 0xE2, 0xE3))  # first bytes of all other white space characters


class PieceTokenizer:
    """Token ids of whole texts, from a cache of distinct pieces."""

    def __init__(self, path: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(path)
        # A byte-level vocabulary spells every byte as one character.
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        self.lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self.lengths[list(vocabulary.values())] = [len(token) for token in vocabulary]
        # Punctuation after a letter starts a new piece, but not where a special token holds the two.
        self.mark = np.isin(np.arange(256), list(string.punctuation.encode()))
        for token in self.tokenizer.get_added_tokens_decoder().values():
            self.mark[[b for a, b in pairwise(token.content.encode()) if LETTER[a]]] = False
        self.clear()

    def clear(self) -> None:
        self.known: dict[bytes, int] = {}
        self.starts, self.ids = np.zeros(1, np.int64), np.zeros(0, np.uint32)

    def _learn(self, pieces: list[bytes]) -> None:
        """Encode new pieces.  Those that start and end like words are joined, encoded at once and cut by their lengths."""
        words = [p for p in pieces if p[0] in WHITE and p[-1] not in WHITE and not WIDE & set(p[-3:])]
        joined = set(words)
        others = [p for p in pieces if p not in joined]
        groups = [words[at:at + 2000] for at in range(0, len(words), 2000)]
        encode = lambda texts: [np.array(x.ids, np.uint32) for x in self.tokenizer.encode_batch_fast(
            [t.decode() for t in texts], add_special_tokens=False)]
        sizes = []
        found = encode([b"".join(g) for g in groups])
        for group, ids in zip(groups, found):
            ends = np.searchsorted(np.cumsum(self.lengths[ids]), np.cumsum([len(p) for p in group])) + 1
            sizes.append(np.diff(ends, prepend=0))
        more = encode(others)
        sizes.append(np.array([len(x) for x in more], np.int64))
        self.known.update(zip(words + others, range(len(self.known), len(self.known) + len(pieces))))
        self.starts = np.append(self.starts, self.starts[-1] + np.cumsum(np.concatenate(sizes)))
        self.ids = np.concatenate([self.ids, *found, *more])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts and the number of ids of each."""
        data, bounds = text_bytes(texts)
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(texts), np.int64)
        space = (data == 0x20) | (data >= 0x09) & (data <= 0x0D)
        cut = np.zeros(len(data) + 1, dtype=bool)
        cut[1:-1] = space[1:] & ~space[:-1] | self.mark[data[1:]] & LETTER[data[:-1]]
        wide = np.isin(data, list(WIDE))
        for back in (2, 3):
            cut[back:-1] &= ~(wide[:-back] & (data[back - 1:-1] >= 0x80))
        cut[bounds] = True
        at = np.flatnonzero(cut)
        pieces = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(at) - 1, [None, pa.py_buffer(at), pa.py_buffer(data)]).dictionary_encode()
        distinct = pieces.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(self.known) > CACHED_PIECES:
            self.clear()
        new = [p for p in distinct if p not in self.known]
        if new:
            self._learn(new)
        number = np.fromiter(map(self.known.__getitem__, distinct), np.int64, len(distinct))[pieces.indices.to_numpy()]
        start, size = self.starts[number], self.starts[number + 1] - self.starts[number]
        total = np.append(0, np.cumsum(size))
        ids = self.ids[np.repeat(start - total[:-1], size) + np.arange(total[-1])]
        return ids, np.diff(total[np.searchsorted(at, bounds)])


_TOKENIZERS: dict[str, PieceTokenizer] = {}


def frequencies(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ids and their scaled frequencies, each at least 1, with sum ``2 ** SCALE``."""
    counted = np.bincount(ids)  # as long as the vocabulary at most
    symbols = np.flatnonzero(counted)
    counts = counted[symbols]
    room = (1 << SCALE) - len(symbols)
    if room < 0:
        raise ValueError(f"more than {1 << SCALE} distinct ids in one file")
    scaled = 1 + counts * room // max(1, counts.sum())
    if len(scaled):
        scaled[np.argmax(counts)] += (1 << SCALE) - scaled.sum()
    return symbols.astype(np.uint32), scaled.astype(np.uint32)


def encode_block(places: np.ndarray, scaled: np.ndarray) -> bytes:
    """Code the ids at ``places`` of the frequency table."""
    freq = scaled.astype(np.uint64)
    base = np.cumsum(freq) - freq
    state, words = np.full(LANES, LOW), []
    for at in range((len(places) - 1) // LANES * LANES, -1, -LANES):
        some = places[at:at + LANES]
        f, x = freq[some], state[:len(some)]
        full = x >= f << np.uint64(64 - SCALE)
        words.append((x[full] & np.uint64(0xFFFFFFFF)).astype(np.uint32))
        x = np.where(full, x >> np.uint64(32), x)
        high, low = np.divmod(x, f)
        state[:len(some)] = (high << np.uint64(SCALE)) + low + base[some]
    return state.tobytes() + b"".join(w.tobytes() for w in reversed(words))


def decode_block(data: bytes, n: int, scaled: np.ndarray, slots: np.ndarray) -> np.ndarray:
    """Places of the frequency table for ``n`` coded ids; ``slots`` maps each scaled slot to its place."""
    freq = scaled.astype(np.uint64)
    base = np.cumsum(freq) - freq
    state = np.frombuffer(data, np.uint64, LANES).copy()
    words = np.frombuffer(data, np.uint32, offset=8 * LANES).astype(np.uint64)
    out, used = np.empty(n, np.int64), 0
    for at in range(0, n, LANES):
        x = state[:min(LANES, n - at)]
        slot = x & np.uint64((1 << SCALE) - 1)
        some = slots[slot.astype(np.int64)]
        out[at:at + len(x)] = some
        x = freq[some] * (x >> np.uint64(SCALE)) + slot - base[some]
        empty = x < LOW
        more = int(empty.sum())
        x[empty] = x[empty] << np.uint64(32) | words[used:used + more]
        used += more
        state[:len(x)] = x
    return out


def write_file(folder: str, doc_ids: list[int | None], sizes: np.ndarray, ids: np.ndarray) -> str:
    """Write the ids of consecutive documents; returns the file's path."""
    symbols, scaled = frequencies(ids)
    places = np.zeros(int(symbols.max(initial=0)) + 1, np.int64)
    places[symbols] = np.arange(len(symbols))
    known = np.array([x is not None for x in doc_ids])
    numbers = np.array([x or 0 for x in doc_ids], np.int64)
    out, path = shared_files.create(folder, ".tokens")
    with out:
        out.write(MAGIC + struct.pack("<QQQ", len(doc_ids), len(ids), len(symbols)))
        for part in (numbers, known, sizes.astype(np.int64), symbols, scaled):
            out.write(part.tobytes())
        for at in range(0, len(ids), BLOCK_IDS):
            some = ids[at:at + BLOCK_IDS]
            data = encode_block(places[some], scaled)
            out.write(struct.pack("<QQI", len(some), len(data), zlib.crc32(some.astype("<u4"))) + data)
    return path


def read_file(path: str) -> tuple[list[int | None], np.ndarray, np.ndarray]:
    """Document ids, number of ids of each document, and all token ids."""
    with shared_files.read(path) as source:
        if source.read(8) != MAGIC:
            raise ValueError(f"{path} is no token file")
        n_docs, _, n_symbols = struct.unpack("<QQQ", source.read(24))
        take = lambda kind, n: np.frombuffer(source.read(np.dtype(kind).itemsize * n), kind)
        numbers, known, sizes = take(np.int64, n_docs), take(bool, n_docs), take(np.int64, n_docs)
        symbols, scaled = take(np.uint32, n_symbols), take(np.uint32, n_symbols)
        slots, blocks = np.repeat(np.arange(n_symbols), scaled), [np.zeros(0, np.uint32)]
        while head := source.read(20):
            n, size, checksum = struct.unpack("<QQI", head)
            ids = symbols[decode_block(source.read(size), n, scaled, slots)]
            if zlib.crc32(ids.astype("<u4")) != checksum:
                raise ValueError(f"damaged block in {path}")
            blocks.append(ids)
    return [x if k else None for x, k in zip(numbers.tolist(), known.tolist())], sizes, np.concatenate(blocks)


def write_tokens(docs: DataFrame, folder: str, tokenizer: str, end_id: int = END_ID) -> DataFrame:
    """Tokenize ``docs`` (doc_id, text) into files below ``folder``.

    Returns the index: per file its path, its number of ids and, in
    ``first_id``, the number of ids in all files before it.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _TOKENIZERS.setdefault(tokenizer, None) or PieceTokenizer(tokenizer)
        _TOKENIZERS[tokenizer] = pieces
        partition, files = TaskContext.get().partitionId(), []
        names, sizes, parts, total = [], [], [], 0

        def close() -> None:
            path = write_file(folder, names, np.concatenate(sizes), np.concatenate(parts))
            files.append((path, partition, len(files), total))

        for batch in batches:
            for part in slices(batch, "text"):
                ids, n = pieces.encode(part.column("text"))
                parts.append(np.insert(ids, np.cumsum(n), np.uint32(end_id)))
                sizes.append(n + 1)
                names += part.column("doc_id").to_pylist()
                total += len(parts[-1])
                if total >= FILE_IDS:
                    close()
                    names, sizes, parts, total = [], [], [], 0
        if names:
            close()
        if files:
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*files), [pa.string(), pa.int32(), pa.int32(), pa.int64()])],
                                             ["path", "part", "number", "n_ids"])

    ordered = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").repartitionByRange("doc_id").sortWithinPartitions(
        "doc_id", F.xxhash64("text"))
    ordered.mapInArrow(write, "path string, part int, number int, n_ids bigint").write.parquet(f"{folder}/index")
    # One row per file, so a single task can number them.
    before = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)
    return docs.sparkSession.read.parquet(f"{folder}/index").withColumn(
        "first_id", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).cast("long"))


def read_tokens(index: DataFrame) -> DataFrame:
    """Per document: the position of its first id in the corpus, the number of ids, and the ids (little-endian, 4 bytes each)."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, first in zip(batch.column("path").to_pylist(), batch.column("first_id").to_pylist()):
                names, sizes, ids = read_file(path)
                ends = np.cumsum(sizes)
                for at in range(0, len(names), 2000):
                    some = slice(at, at + 2000)
                    values = [ids[b - n:b].astype("<u4").tobytes() for b, n in zip(ends[some], sizes[some])]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(names[some], pa.int64()), pa.array(first + ends[some] - sizes[some]), pa.array(sizes[some]),
                         pa.array(values, pa.binary())], ["doc_id", "start", "n_tokens", "ids"])

    return index.select("path", "first_id").repartition(max(1, index.count())).mapInArrow(
        read, "doc_id bigint, start bigint, n_tokens bigint, ids binary")


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Tokenize all documents into files, and list them as read back, with a checksum of their ids.

    The vocabulary comes from the folder that the environment variable
    TOKENIZER_DIR names.
    """
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    index = write_tokens(spark.read.parquet(f"{folder}/documents.parquet"), new_work_dir(spark, "tokens"), tokenizer)
    return read_tokens(index).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
