"""Removal of long passages that repeat across documents, found by recompression.

A passage repeats when ``WINDOW`` consecutive words also start in a document
with a smaller id.  Recompression finds such passages without exchanging
every window:

1. Every text is rewritten in rounds.  The first names runs of equal words; the
   next ones name neighbouring pairs, where a hash of the names decides which
   may stand left and right.  A name is a hash of its parts, so equal
   substrings get equal symbols inside, in every document, and no dictionary is
   needed.  Each symbol knows which words its parse depended on.
2. Spark groups the symbols of all documents and returns to each document
   those that occur elsewhere too.
3. A window that holds a symbol found nowhere else can't repeat.  Only the other
   windows are exchanged, by two independent hashes, and their places come
   back where a smaller document has them.

Symbols and windows travel in packed buckets of about ``BUCKET_BYTES`` of text
each.  A task first settles what its own documents share, and sends one entry
per symbol or window.  What is settled goes straight to the buckets of its
documents, as answers do, so a passage found in a third of all documents does
not fill a bucket.

Null and empty texts have no words.  A null id counts as the largest one.  Rows
with equal ids do not remove each other's words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gemfeed.llm.groups import group_cuts, whole_groups
from gemfeed.llm.words import RADIX, mix, slices, split_words, window_codes, windows_within

WINDOW = 13
PAIR_ROUNDS = 3
SHORTEST = 2
BUCKET_BYTES = 32_000_000
PACK_WORDS = 1_500_000
LARGEST = 2**63 - 1
PACKET = "bucket int, settled boolean, ids binary, texts binary, counts binary, codes binary, checks binary, places binary"
REPLY = "id bigint, text_code bigint, found binary"


def symbols(codes: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Recompress word codes; ``text`` tells which text each word is from.

    Returns name, text, and first and last word that decided each symbol of at
    least ``SHORTEST`` words.  Wherever those words recur, so does the symbol.
    """
    n = len(codes)
    new = np.ones(n, dtype=bool)
    new[1:] = (codes[1:] != codes[:-1]) | (text[1:] != text[:-1])
    start = np.flatnonzero(new)
    end = np.append(start[1:], n)
    length = (end - start).astype(np.uint64)
    name = np.where(length > 1, mix(codes[start] + length * RADIX), codes[start])
    text = text[start]
    first, last = start - 1, end  # a run ends where a neighbour differs
    far = np.int64(1) << 40
    for turn in range(PAIR_ROUNDS):
        left = mix(name + np.uint64(7919 * turn + 1)) >> np.uint64(63) == 1
        beside = text[1:] == text[:-1]
        joined = np.flatnonzero(left[:-1] & ~left[1:] & beside)
        single = np.ones(len(name), dtype=bool)
        single[joined] = single[joined + 1] = False
        # A symbol stays single because of the neighbour that it could have joined.
        after = np.append(np.where(beside, last[1:], far), far)
        before = np.append(-far, np.where(beside, first[:-1], -far))
        new_last = np.where(single & left, np.maximum(last, after), last)
        new_first = np.where(single & ~left, np.minimum(first, before), first)
        new_last[joined] = np.maximum(last[joined], last[joined + 1])
        new_first[joined] = np.minimum(first[joined], first[joined + 1])
        name, end = name.copy(), end.copy()
        name[joined] = mix(name[joined] * RADIX + name[joined + 1])
        end[joined] = end[joined + 1]
        kept = np.ones(len(name), dtype=bool)
        kept[joined + 1] = False
        name, text, start, end, first, last = (x[kept] for x in (name, text, start, end, new_first, new_last))
    useful = (last - first < WINDOW) & (end - start >= SHORTEST)
    return name[useful], text[useful], first[useful], last[useful]


def short_names(names: np.ndarray) -> np.ndarray:
    """Half of each name, to send.  Two that agree by chance only leave more windows to compare in whole."""
    return (names >> np.uint64(32)).astype(np.uint32)


def _group(codes: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Smallest and largest owner among the entries with the same code, for every entry."""
    order = np.argsort(codes, kind="stable")
    cuts = group_cuts(codes[order])
    sizes = np.diff(cuts)
    low, high = np.empty_like(owner), np.empty_like(owner)
    low[order] = np.repeat(np.minimum.reduceat(owner[order], cuts[:-1]), sizes)
    high[order] = np.repeat(np.maximum.reduceat(owner[order], cuts[:-1]), sizes)
    return low, high


def _pack(buckets: int, settled: bool, ids: np.ndarray, texts: np.ndarray, row: np.ndarray, keys: np.ndarray,
          **values: np.ndarray) -> Iterator[pa.RecordBatch]:
    """One packet per bucket, entries ordered by document.

    ``row`` points into ``ids`` and ``texts``; ``keys`` choose the bucket.  ``values`` are the columns to
    send, out of codes, checks and places.
    """
    bucket = (mix(keys ^ RADIX) % np.uint64(buckets)).astype(np.int64)
    order = np.lexsort((row, bucket))
    bucket, row = bucket[order], row[order]
    values = {name: value[order] for name, value in values.items()}
    cuts = group_cuts(bucket) if len(bucket) else [0]
    for a, b in zip(cuts, cuts[1:]):
        rows, counts = np.unique(row[a:b], return_counts=True)
        sent = [values[name][a:b].tobytes() if name in values else b"" for name in ("codes", "checks", "places")]
        packet = [int(bucket[a]), settled, ids[rows].tobytes(), texts[rows].tobytes(), counts.astype(np.uint32).tobytes(), *sent]
        yield pa.RecordBatch.from_arrays(
            [pa.array([v], t) for v, t in zip(packet, [pa.int32(), pa.bool_(), *[pa.binary()] * 6])],
            ["bucket", "settled", "ids", "texts", "counts", "codes", "checks", "places"])


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Parts of the batches, gathered to about ``PACK_WORDS`` words: ids, text codes and the words of each part."""
    held, size = [], 0
    for batch in batches:
        for part in slices(batch, "text"):
            words = split_words(part.column("text"), fold_case=False)
            held.append((part, words))
            size += len(words.codes)
            if size >= PACK_WORDS:
                yield held
                held, size = [], 0
    if held:
        yield held


def _column(held: list, name: str) -> np.ndarray:
    return np.concatenate([part.column(name).to_numpy() for part, _ in held])


def _send_symbols(buckets: int):
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for held in _packed(batches):
            ids, texts = _column(held, "id"), _column(held, "text_code")
            names, rows, at = [], [], 0
            for part, words in held:
                name, row, _, _ = symbols(words.codes, words.text_index())
                names.append(name)
                rows.append(row + at)
                at += len(part)
            name, row = np.concatenate(names), np.concatenate(rows)
            if not len(name):
                continue
            # Once per document, in document order.
            order = np.lexsort((row, name))
            name, row = name[order], row[order]
            once = np.append(True, (name[1:] != name[:-1]) | (row[1:] != row[:-1]))
            name, row = name[once], row[once]
            low, high = _group(name, ids[row])
            here = low != high
            yield from _reply(buckets, ids[row[here]], texts[row[here]], short_names(name[here]))
            # A symbol known to be shared goes out once; others once per row, as each waits for the answer.
            one = ~here | np.append(True, name[1:] != name[:-1])
            yield from _pack(buckets, False, ids, texts, row[one], name[one], codes=short_names(name[one]), checks=here[one].astype(np.uint8))
    return send


def _reply(buckets: int, ids: np.ndarray, texts: np.ndarray, found: np.ndarray) -> Iterator[pa.RecordBatch]:
    """One packet per bucket of documents; entries of a document need not be neighbours."""
    if len(ids):
        order = np.lexsort((texts, ids))
        ids, texts, found = ids[order], texts[order], found[order]
        cuts = np.union1d(group_cuts(ids), group_cuts(texts))
        row = np.repeat(np.arange(len(cuts) - 1), np.diff(cuts))
        keys = mix(ids.view(np.uint64)) ^ texts.view(np.uint64)
        yield from _pack(buckets, True, ids[cuts[:-1]], texts[cuts[:-1]], row, keys, codes=found)


def _unpack(table: pa.Table, name: str, kind) -> np.ndarray:
    return np.frombuffer(b"".join(table[name].to_pylist()), kind)


def _answer(whole: bool, buckets: int):
    """Settle each bucket and address the answers to buckets of documents: ``whole`` for windows, else for symbols."""
    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "bucket"):
            cuts = group_cuts(table["bucket"].to_numpy())
            for a, b in zip(cuts, cuts[1:]):
                for settled in (True, False):
                    part = table.slice(a, b - a)
                    part = part.filter(pa.compute.equal(part["settled"], settled))
                    counts = _unpack(part, "counts", np.uint32)
                    ids, texts = (np.repeat(_unpack(part, x, np.int64), counts) for x in ("ids", "texts"))
                    if not len(ids):
                        continue
                    value = _unpack(part, "places" if whole and not settled else "codes", np.uint32)
                    if not settled:
                        if whole:
                            hit = _repeats(_unpack(part, "codes", np.uint64), _unpack(part, "checks", np.uint32), ids)
                        else:
                            low, high = _group(value, ids)
                            known = _unpack(part, "checks", np.uint8)
                            _, elsewhere = _group(value, known)
                            hit = ((low != high) | (elsewhere == 1)) & (known == 0)
                        ids, texts, value = ids[hit], texts[hit], value[hit]
                    yield from _reply(buckets, ids, texts, value)
    return answer


def _gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per document with all its answers."""
    for table in whole_groups(batches, "bucket"):
        counts = _unpack(table, "counts", np.uint32)
        ids, texts = _unpack(table, "ids", np.int64), _unpack(table, "texts", np.int64)
        found = _unpack(table, "codes", np.uint32)
        ends = np.cumsum(counts, dtype=np.int64)
        order = np.lexsort((texts, ids))
        ids, texts = ids[order], texts[order]
        cuts = np.union1d(group_cuts(ids), group_cuts(texts))
        for at in range(0, len(cuts) - 1, 2_000):
            some = cuts[at:at + 2_001]
            packed = [b"".join([found[ends[k] - counts[k]:ends[k]].tobytes() for k in order[a:b]]) for a, b in zip(some, some[1:])]
            yield pa.RecordBatch.from_arrays([pa.array(ids[some[:-1]]), pa.array(texts[some[:-1]]), pa.array(packed, pa.binary())],
                                             ["id", "text_code", "found"])


def _repeats(codes: np.ndarray, checks: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Marks entries whose window, by both hashes, occurs under a smaller id."""
    low, _ = _group(codes, ids)
    hit = ids > low
    least, most = _group(codes, checks)
    mixed = np.flatnonzero(least != most)
    if len(mixed):  # two windows with the same first hash: tell them apart
        pair = np.unique(np.stack([codes[mixed], checks[mixed].astype(np.uint64)]), axis=1, return_inverse=True)[1]
        hit[mixed] = ids[mixed] > _group(pair.reshape(-1), ids[mixed])[0]
    return hit


def _send_windows(buckets: int):
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for held in _packed(batches):
            ids, texts = _column(held, "id"), _column(held, "text_code")
            codes, checks, rows, places, at = [], [], [], [], 0
            for part, words in held:
                owner, n = words.text_index(), len(words.codes)
                open_ = windows_within(words.offsets, WINDOW)
                if len(open_):
                    name, _, first, last = symbols(words.codes, owner)
                    shared = np.frombuffer(b"".join(x or b"" for x in part.column("found").to_pylist()), np.uint32)
                    alone = ~np.isin(short_names(name), shared)
                    holds = np.zeros(n + 2, dtype=np.int64)  # windows that hold a symbol found nowhere else
                    np.add.at(holds, np.maximum(last[alone] - WINDOW + 1, 0), 1)
                    np.add.at(holds, np.maximum(first[alone], -1) + 1, -1)
                    open_ &= np.cumsum(holds)[:len(open_)] == 0
                    some = np.flatnonzero(open_)
                    codes.append(window_codes(words.codes, WINDOW)[some])
                    checks.append((window_codes(mix(words.codes + RADIX), WINDOW)[some] >> np.uint64(32)).astype(np.uint32))
                    rows.append(owner[some] + at)
                    places.append((some - words.offsets[owner[some]]).astype(np.uint32))
                at += len(part)
            if not sum(map(len, codes)):
                continue
            code, check, row, place = map(np.concatenate, (codes, checks, rows, places))
            here = _repeats(code, check, ids[row])
            yield from _reply(buckets, ids[row[here]], texts[row[here]], place[here])
            row, code, check, place = row[~here], code[~here], check[~here], place[~here]
            yield from _pack(buckets, False, ids, texts, row, code, codes=code, checks=check, places=place)
    return send


def _exchange(rows: DataFrame, send, whole: bool, buckets: int) -> DataFrame:
    """Send packets to their buckets and gather the answers per document."""
    def dealt(packets: DataFrame) -> DataFrame:
        return packets.repartitionById(buckets, F.col("bucket")).sortWithinPartitions("bucket")

    answers = dealt(rows.mapInArrow(send(buckets), PACKET)).mapInArrow(_answer(whole, buckets), PACKET)
    return dealt(answers).mapInArrow(_gather, REPLY)


def _cut(batches: Iterator[pa.RecordBatch], keep_untouched: bool) -> Iterator[pa.RecordBatch]:
    """Drop the words under the found windows; other columns pass through."""
    for batch in batches:
        for part in slices(batch, "text"):
            words = split_words(part.column("text"), fold_case=False)
            gone = np.zeros(len(words.codes) + 1, dtype=np.int64)
            for start, found in zip(words.offsets, part.column("found").to_pylist()):
                if found:
                    at = start + np.frombuffer(found, np.uint32)
                    gone[at] += 1
                    np.add.at(gone, at + WINDOW, -1)
            kept = np.cumsum(gone[:-1]) == 0
            left = np.append(0, np.cumsum(kept))[words.offsets]
            data, texts = words.data.tobytes(), []
            starts, ends = words.starts[kept].tolist(), words.ends[kept].tolist()
            for a, b in zip(left, left[1:]):
                texts.append(b" ".join([data[x:y] for x, y in zip(starts[a:b], ends[a:b])]))
            n_words = np.diff(words.offsets)
            removed = n_words - np.diff(left)
            kept_text = pa.array(texts, pa.binary()).cast(pa.string())
            if keep_untouched:
                kept_text = pc.if_else(pa.array(removed == 0), part.column("text").cast(pa.string()), kept_text)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("others"), pa.array(n_words, pa.int64()), pa.array(removed, pa.int64()), kept_text],
                ["doc_id", "others", "n_words", "n_removed", "kept_text"])


def drop_repeated_passages(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                           keep_untouched: bool = False) -> DataFrame:
    """Per row: number of words, words removed, and the kept words joined by single spaces.

    Windows are judged on the input, so which words go does not depend on
    what else is removed.  ``others`` holds the input's other columns.  With
    ``keep_untouched``, a text that loses no word comes back as it was, white
    space and null included.
    """
    others = [docs[c] for c in docs.columns if c not in (id_column, text_column)] or [F.lit(None).cast("int").alias("none")]
    docs = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"),
                       F.struct(*others).alias("others"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = 1 + size // BUCKET_BYTES
    rows = docs.withColumns({"id": F.coalesce("doc_id", F.lit(LARGEST)), "text_code": F.xxhash64("text")})
    shared = _exchange(rows, _send_symbols, False, buckets)
    # Both joins take the same columns, so that Spark shuffles the texts once and reads them twice.
    repeats = _exchange(rows.join(shared, ["id", "text_code"], "left"), _send_windows, True, buckets)
    joined = rows.join(repeats, ["id", "text_code"], "left").select("doc_id", "others", "text", "found")
    schema = f"doc_id bigint, others {docs.schema['others'].dataType.simpleString()}, n_words bigint, n_removed bigint, kept_text string"
    return joined.mapInArrow(lambda batches: _cut(batches, keep_untouched), schema)


def passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Words removed from every document, and a digest of what is kept."""
    return drop_repeated_passages(spark.read.parquet(f"{folder}/documents.parquet")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
