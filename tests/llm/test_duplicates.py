"""Near duplicates and repeated passages against brute force."""

from __future__ import annotations

import random
import re
from collections import Counter

import pyarrow as pa

from gemfeed.llm import near_duplicates, repeated_passages
from texts import frame, made_up, sentence

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shingles(text):
    words = WORD.findall((text or "").lower())
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)} if len(words) >= 5 else {tuple(words)} - {()}


def test_components_match_all_pairs(spark):
    rows = made_up()
    sets = {i: shingles(t) for i, t in rows}
    top = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]) and top[a] != top[b]:
                low, high = sorted((top[a], top[b]))
                top = {i: low if t == high else t for i, t in top.items()}
    got = {r.doc_id: r for r in near_duplicates.near_duplicates(frame(spark, rows)).collect()}
    assert len(got) == len(rows)
    for i in sets:
        assert (got[i].n_shingles, got[i].component_id, got[i].kept) == (len(sets[i]), top[i], top[i] == i)


def test_blocks_of_a_large_band_find_the_same_components(spark, monkeypatch):
    rows = made_up(2)
    whole = sorted(map(tuple, near_duplicates.near_duplicates(frame(spark, rows)).collect()))
    monkeypatch.setattr(near_duplicates, "BLOCK", 3)
    assert sorted(map(tuple, near_duplicates.near_duplicates(frame(spark, rows)).collect())) == whole


def test_rows_compared_grow_with_a_band_of_copies(spark, monkeypatch):
    """Of a band with one large component, only the strays visit every block, and each meets all others."""
    monkeypatch.setattr(near_duplicates, "BLOCK", 10)
    members = spark.createDataFrame([(7, 1000, i) for i in range(1000)], "band bigint, n bigint, node bigint")
    merged = spark.createDataFrame([(i, 0 if i < 995 else i) for i in range(1000)], "node bigint, component bigint")
    groups = {}
    rows = near_duplicates._blocks_apart(members, merged).collect()
    for r in rows:
        groups.setdefault(r.grp, set()).add(r.node)
    assert len(rows) <= 1000 + 5 * 100
    for stray in range(995, 1000):
        assert set.union(*(g for g in groups.values() if stray in g)) == set(range(1000))
    one = merged.withColumn("component", merged["component"] * 0)
    assert near_duplicates._blocks_apart(members, one).count() == 0


def test_null_and_repeated_ids(spark):
    rows = [(None, "a b c d e f"), (1, "a b c d e f"), (1, "g h i j k l"), (2, "g h i j k l"), (None, "alone")]
    got = sorted(str((r.doc_id, r.component_id, r.kept)) for r in near_duplicates.near_duplicates(frame(spark, rows)).collect())
    assert got == ["(1, 1, True)", "(1, 1, True)", "(2, 1, False)", "(None, 1, False)", "(None, None, True)"]


def cut(rows):
    """Kept words by brute force."""
    words = {i: WORD.findall(t or "") for i, t in rows}
    first = {}
    for i in sorted(words):
        for k in range(len(words[i]) - 12):
            first.setdefault(tuple(words[i][k:k + 13]), i)
    out = {}
    for i, w in words.items():
        gone = {k + j for k in range(len(w) - 12) if first[tuple(w[k:k + 13])] < i for j in range(13)}
        out[i] = len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone)
    return out


def test_passages_match_brute_force(spark, monkeypatch):
    for seed, bucket, pack in ((1, 32_000_000, 1_500_000), (2, 20_000, 500)):
        monkeypatch.setattr(repeated_passages, "BUCKET_BYTES", bucket)
        monkeypatch.setattr(repeated_passages, "PACK_WORDS", pack)
        rows = made_up(seed)
        got = {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in
               repeated_passages.drop_repeated_passages(frame(spark, rows)).collect()}
        assert got == cut(rows)


def test_empty_tables(spark):
    none = frame(spark, made_up()).limit(0)
    assert near_duplicates.near_duplicates(none).count() == 0
    assert repeated_passages.drop_repeated_passages(none).count() == 0


def test_a_passage_in_half_of_all_documents_fills_no_bucket():
    draw = random.Random(6)
    passage = sentence(draw, 400)
    texts = [" ".join(sentence(draw, 50) + passage * (n % 2)) for n in range(2000)]
    rows = pa.RecordBatch.from_pydict({"id": list(range(2000)), "text_code": list(range(2000)), "text": texts,
                                       "found": pa.nulls(2000, pa.binary())})
    for send in (repeated_passages._send_symbols, repeated_passages._send_windows):
        sizes = Counter()
        for packet in send(8)(iter([rows])):
            sizes[packet["bucket"][0].as_py()] += packet.nbytes
        assert len(sizes) == 8 and max(sizes.values()) < 1.5 * min(sizes.values()), send
