"""Ranked search against scores computed one by one."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from gemfeed.llm import lexical_search
from texts import frame, made_up


def terms(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def ranked_one_by_one(docs, queries, top=10):
    counts = [(i, Counter(terms(t))) for i, t in docs]
    n_docs, n_terms = sum(1 for _, c in counts if c), sum(sum(c.values()) for _, c in counts)
    holding = Counter(word for _, c in counts for word in c)
    out = []
    for item, text in queries:
        scores = []
        for i, c in counts:
            m = 25 + 75 * sum(c.values()) * n_docs // n_terms
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[w] + 1))) * (10**9 * c[w] // (1000 * c[w] + 8 * m))
                        for w in terms(text) if c[w])
            if score > 0:
                scores.append((-score, i is None, i))
        out += [(item, rank, i, -s) for rank, (s, _, i) in enumerate(sorted(scores)[:top], start=1)]
    return sorted(out, key=str)


def test_ranks_match_scores_one_by_one(spark, monkeypatch):
    draw = random.Random(2)
    docs = [*made_up(), (7000, "Été ÉTÉ, one_two-three"), (None, "one of none"), (7001, "one of none")]
    words = [w for _, t in docs if t for w in t.split()]
    queries = [(k, " ".join(draw.choices(words, k=30))) for k in range(25)]
    queries += [(k + 25, q + " One one; One") for k, (_, q) in enumerate(queries)]
    queries += [(90, None), (91, ""), (92, "nowhere0to1be2found"), (93, "été"), (94, "one of none")]
    query_rows = spark.createDataFrame(queries + queries[-1:], "item_id int, text string")
    want = ranked_one_by_one(docs, queries)
    for block_bytes in (1_000_000, 3_000):  # one block, several
        monkeypatch.setattr(lexical_search, "BLOCK_BYTES", block_bytes)
        got = lexical_search.search_all(frame(spark, docs).repartition(5), query_rows).collect()
        assert sorted([tuple(r) for r in got], key=str) == want


def test_no_documents_or_queries(spark):
    docs, queries = frame(spark, [(1, "a")]), spark.createDataFrame([(1, "a")], "item_id int, text string")
    assert lexical_search.search_all(docs.where("false"), queries).collect() == []
    assert lexical_search.search_all(docs, queries.where("false")).collect() == []


def test_shared_sums_give_each_item_its_terms():
    draw = random.Random(4)
    common = [set(draw.sample(range(100), 8)) for _ in range(5)]
    items = [set(draw.sample(range(100), 10)).union(*draw.sample(common, 2)) for _ in range(40)] + [set()]
    steps, left = lexical_search.share_sums(items, 100)
    parts = {k: Counter([k]) for k in range(100)}
    for k, (a, b) in enumerate(steps, start=100):
        parts[k] = parts[a] + parts[b]
    assert [sum((parts[node] for node in nodes), Counter()) for nodes in left] == [Counter(item) for item in items]
    assert len(steps) + sum(map(len, left)) < sum(map(len, items)) * 0.7
