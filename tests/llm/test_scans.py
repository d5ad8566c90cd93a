"""License scan, quality rules, benchmark leaks and packing against brute force."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from gemfeed.llm import benchmark_leaks, licenses, packing, quality_rules
from texts import frame, made_up, sentence

NOTICE = "Released under the MIT License. (GNU General Public License) cc BY-nc 4.0, Apache   License"


def test_license_places(spark):
    rows = [*made_up(), (900, NOTICE), (901, (NOTICE + "\n") * 300), (902, "permit licenses"), (903, "cc by")]
    got = {r.doc_id: r for r in licenses.scan_licenses(frame(spark, rows)).collect()}
    for i, text in rows:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(str.maketrans(licenses.UPPER, licenses.LOWER)))
        found = {k: label for phrase, label in licenses.BASE_PHRASES.items() for k in range(len(words))
                 if words[k:k + len(phrase.split())] == phrase.split()}
        r = got[i]
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == (
            len(words), len(found), min(found, default=None), max(found, default=None), ",".join(sorted(set(found.values()))))
        assert 0 <= r.score <= 1 and set(r.base_labels.split(",")) <= set(r.labels.split(",")) | {""}
    assert "cc-by-nc-4.0" in got[900].labels.split(",") and "lgpl" not in got[900].labels


def test_longer_license_name_claims_its_words(spark):
    rows = [(1, "GNU Lesser General Public License version 2.1"), (2, "the Affero General Public License")]
    assert [r.labels for r in licenses.scan_licenses(frame(spark, rows)).orderBy("doc_id").collect()] == ["lgpl-2.1", "agpl"]


def test_identifiers_grants_and_license_texts(spark):
    """Short notices and the opening sentences of license texts, put together for the test."""
    mit = ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
           "documentation files (the \"Software\"), to deal in the Software without restriction")
    bsd = "Redistribution and use in source and binary forms, with or without modification, are permitted"
    cases = [(f"// SPDX-License-Identifier: {x}\nint main", x.lower()) for x in (
        "MIT", "ISC", "Zlib", "EPL-2.0", "BSL-1.0", "Artistic-2.0", "OFL-1.1", "GPL-2.0", "BSD-3-Clause", "Ruby")]
    cases += [("SPDX-License-Identifier: (MIT OR Apache-2.0)", "apache-2.0,mit"), ("SPDX-License-Identifier: Apache-2.0 OR MIT", "apache-2.0,mit"),
              ("It is licensed under MIT.", "mit"), ("released under the ISC", "isc"), ("Released under MIT No Attribution", "mit-0"),
              ("the Expat License", "mit"), (mit, "mit"), (bsd, "bsd"),
              (f"{bsd} provided that: neither the name may be used to endorse or promote products", "bsd-3-clause"),
              ("committed under permits", ""), ("available under PostgreSQL", "")]
    got = licenses.scan_licenses(frame(spark, list(enumerate(text for text, _ in cases)))).orderBy("doc_id").collect()
    assert [(cases[r.doc_id][0], r.labels) for r in got] == cases


def test_no_license_keyword_skips_the_scans(spark):
    texts = [(f"released under {keyword.strip()}",) for _, keyword, *_ in licenses.signature_rules()
             if keyword.strip() not in map(licenses._plain_words, licenses.PRODUCT_IDENTIFIERS)]
    docs = spark.createDataFrame(texts, "text string")
    assert docs.where(~licenses._names_a_license(F.col("text"))).collect() == []


def test_measures_match_brute_force(spark):
    rows = [*made_up(), (900, "a b c a b c\n\na b c a b c\n#$ |\n#$ |"), (901, "u v w x u v w")]
    got = {r.doc_id: r for r in quality_rules.measure(frame(spark, rows)).collect()}
    for i, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = list(zip(words, words[1:], words[2:]))
        counts = Counter(windows)
        repeated = {k + j for k, w in enumerate(windows) if counts[w] > 1 for j in range(3)}
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated))


def test_binomial_tail_is_exact(spark):
    cases = [(0, 10, 0.1), (3, 200, 0.01), (40, 9000, 0.01), (0, 100_000, 0.01), (900, 100_000, 0.01)]
    for k, n, p in cases:
        got = spark.range(1).select(quality_rules.binomial_tail(F.lit(k).cast("long"), F.lit(n).cast("long"), p)).first()[0]
        terms = (math.exp(math.lgamma(n + 1) - math.lgamma(i + 1) - math.lgamma(n - i + 1) + i * math.log(p) + (n - i) * math.log(1 - p))
                 for i in range(k + 1))
        assert math.isclose(got, sum(terms), rel_tol=1e-6, abs_tol=1e-300)


def test_cutoffs_spare_good_documents(spark):
    import random
    draw = random.Random(3)
    rows = [(i, " ".join(sentence(draw, 80)) + (" ### $$$" * 40 if i % 4 == 0 else "")) for i in range(4000)]
    labels = spark.createDataFrame([(i, int(i % 4 > 0), 0) for i in range(4000)], "doc_id bigint, quality int, toxic int")
    got = quality_rules.judge(frame(spark, rows), labels).groupBy((F.col("doc_id") % 4 > 0).alias("good"), "kept").count().collect()
    counts = {(r.good, r.kept): r["count"] for r in got}
    assert counts.get((True, False), 0) <= 0.04 * 3000 and counts.get((False, True), 0) == 0
    unlabelled = quality_rules.judge(frame(spark, rows[:40]), labels.limit(0))
    assert unlabelled.where("kept = base_failed").count() == 0


def test_leaks_are_found_and_others_left_alone(spark):
    import random
    draw = random.Random(4)
    items = [(i, sentence(draw, n)) for i, n in enumerate([5, 12, 30, 30, 59])]
    benchmark = spark.createDataFrame([*((i, " ".join(w)) for i, w in items), (8, None), (9, "too short")], "item_id bigint, text string")
    rows = made_up()
    for i, words in items:
        changed = [*words[:-1], "other"]
        rows += [(100 + i, " ".join([*sentence(draw, 50), *words, *sentence(draw, 9)]).upper()), (200 + i, ", ".join(changed))]
    got = {(r.doc_id, r.item_id): r.similarity for r in benchmark_leaks.find_leaks(frame(spark, rows), benchmark).collect()}
    assert {k for k, s in got.items() if s == 1} == {(100 + i, i) for i, _ in items}
    # One new last word changes one shingle on each side.
    assert {k for k, s in got.items() if s < 1} == {(200 + i, i) for i, w in items if len(w) >= 30}


def test_leaks_in_texts_shorter_than_the_item(spark):
    import random
    item = sentence(random.Random(5), 60)
    benchmark = spark.createDataFrame([(1, " ".join(item))], "item_id bigint, text string")
    rows = [(1, " ".join(item[:-4])), (2, " ".join(item[:30] + item[31:])), (3, " ".join(item[:30]))]
    got = {r.doc_id: (r.first_word, r.n_words, round(r.similarity, 6))
           for r in benchmark_leaks.find_leaks(frame(spark, rows), benchmark).collect()}
    # All shingles are new to the text or found in one item, so all weigh the same.
    assert got == {1: (0, 56, round(52 / 56, 6)), 2: (0, 59, round(51 / 60, 6))}


def test_leaks_do_not_depend_on_the_number_of_passes(spark, monkeypatch):
    import random
    draw = random.Random(9)
    common = sentence(draw, 20)
    items = [[*common, *sentence(draw, 20)] for _ in range(12)]
    benchmark = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)], "item_id bigint, text string")
    docs = frame(spark, [(i, " ".join([*w[:-1], "other"])) for i, w in enumerate(items)])
    whole = sorted(map(tuple, benchmark_leaks.find_leaks(docs, benchmark).collect()))
    monkeypatch.setattr(benchmark_leaks, "ITEMS_PER_PASS", 3)
    assert whole and sorted(map(tuple, benchmark_leaks.find_leaks(docs, benchmark).collect())) == whole


def test_packing_keeps_all_words_and_rules(spark):
    rows = made_up()
    docs = frame(spark, rows)
    source = {r.doc_id: r.source for r in docs.collect()}
    packed = packing.pack_documents(docs, bin_words=512).collect()
    words, bins = Counter(), defaultdict(list)
    for r in packed:
        words[r.doc_id] += r.n_words
        if r.bin_id is not None:
            bins[r.bin_id].append(r)
    assert words == Counter({i: len((t or "").encode().split()) for i, t in rows})
    texts = dict(rows)
    for pieces in bins.values():
        at = 0
        for r in sorted(pieces, key=lambda r: r.bin_offset):
            assert r.bin_offset == at
            at += r.n_words
        assert at <= 512 and max(Counter(source[r.doc_id] for r in pieces).values()) <= packing.PER_SOURCE
        assert max(Counter((texts[r.doc_id] or "").lower() for r in pieces).values()) == 1


def test_search_goes_on_to_the_tightest_compatible_bin():
    placed = packing.pack([60, 50, 40, 40], [0, 1, 2, 3], [1, 2, 1, 0], 100)
    assert placed == [(0, 0), (1, 0), (1, 50), (0, 60)]
