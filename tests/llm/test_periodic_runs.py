"""Periodic runs against a search over all periods."""

from __future__ import annotations

import random
import re
from fractions import Fraction

import numpy as np

from gemfeed.llm import periodic_runs
from texts import frame, made_up


def all_runs(words: list[str]) -> list[tuple[int, int, int]]:
    found, n = {}, len(words)
    for q in range(1, n // 4 + 1):
        i = 0
        while i + q < n:
            if words[i] != words[i + q]:
                i += 1
                continue
            end = i
            while end + q < n and words[end] == words[end + q]:
                end += 1
            length = end + q - i
            if length >= max(6, 4 * q):
                found.setdefault((i, length), q)  # the smallest period comes first
            i = end + 1
    return sorted((start, length, q) for (start, length), q in found.items())


def collapse(words: list[str], runs: list[tuple[int, int, int]]) -> str:
    gone = {i for start, length, q in runs for i in range(start + q, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def looping_texts() -> list[tuple[int, str]]:
    draw, texts = random.Random(5), []
    for _ in range(150):
        words = []
        while len(words) < 60 and (not words or draw.random() < 0.8):
            piece = draw.choices("ab" if draw.random() < 0.5 else "abcdefgh", k=draw.randint(1, 9))
            words += piece * draw.randint(1, 7)
        texts.append(" ".join(words))
    return list(enumerate(texts, start=1000))


def test_runs_match_search_over_all_periods(spark):
    rows = [(i, t) for i, t in made_up() if len(t or "") < 10_000] + looping_texts() + [(None, "a b " * 9), (None, "a b " * 9)]
    got = periodic_runs.periodic_runs(frame(spark, rows)).collect()
    assert len(got) == len(rows)
    by_id = lambda row: (row[0] is None, row[0] or 0)
    for r, (i, text) in zip(sorted(got, key=by_id), sorted(rows, key=by_id)):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        want = all_runs(words)
        assert (r.doc_id, r.n_words) == (i, len(words))
        assert [tuple(x) for x in r.runs] == want and r.collapsed == collapse(words, want)


def test_report_takes_the_run_with_most_repeats(spark):
    rows = [(1, "x y z " * 4 + "end " * 6 + "u v " * 10), (2, "no runs in here"), (3, None)]
    got = {r.doc_id: r for r in periodic_runs.run_report(frame(spark, rows)).collect()}
    runs = all_runs(rows[0][1].split())
    best = max(runs, key=lambda x: (Fraction(x[1], x[2]), -x[0], -x[2]))
    assert (got[1].n_runs, got[1].start, got[1].length, got[1].period) == (len(runs), *best)
    assert got[1].exponent_milli == 1000 * best[1] // best[2]
    assert got[2].n_runs == got[3].n_runs == 0 and got[2].start is None and got[3].exponent_milli is None


def test_long_loop_and_empty_table(spark):
    words = np.random.default_rng(3).integers(0, 50_000, 70_000)
    text = " ".join(map(str, [*words, *words, *words, *words, -1]))
    found = periodic_runs.periodic_runs(frame(spark, [(1, text)])).first()
    assert [tuple(x) for x in found.runs] == [(0, 280_000, 70_000)]
    assert periodic_runs.periodic_runs(frame(spark, [(1, "a")]).where("false")).collect() == []
