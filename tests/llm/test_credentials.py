"""Secret scan against plain regular expressions, and the links between parts.  All credentials are made up for the tests."""

from __future__ import annotations

import random
import re

from gemfeed.llm import credentials
from texts import frame, made_up

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
CERTAIN = {"assign": lambda t: [m.span() for m in ASSIGN.finditer(t) if len(m[2]) >= 12],
           "access": lambda t: [m.span() for m in re.finditer("AKIA[A-Z0-9]+", t) if len(m[0]) >= 18],
           "hex": lambda t: [m.span() for m in re.finditer("[0-9a-f]+", t) if len(m[0]) >= 16]}
PIECES = ["password", "Token", "api_key", "APIKEY", "secret", "passwd", ":", "=", " ", " ", "  ", "'", '"', "\n", "\n\n", "é", "\U0001f600",
          "AKIA", "AKIAABCDEFGHIJ1234", "0123456789abcdef", "deadbeef", "abc.DEF-123/x+y=", "hunter2", "x", "user: bob", "https://a.example/b",
          "Zx81kQ92mmPlt7bA0cVu", "endpoint = db.example.org:5432"]


def spans(spark, rows):
    got = credentials.scan_secrets(frame(spark, rows)).collect()
    assert len(got) == len(rows)
    return {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in got}


def test_certain_secrets_match_regular_expressions(spark):
    draw = random.Random(3)
    rows = made_up() + [(i, "".join(draw.choices(PIECES, k=draw.randint(1, 40)))) for i in range(1000, 1600)]
    got = spans(spark, rows)
    for i, text in rows:
        want = sorted((start, k, kind, end) for k, (kind, find) in enumerate(CERTAIN.items()) for start, end in find(text or ""))
        assert [s for s in got[i] if s[0] in CERTAIN] == [(kind, start, end) for start, _, kind, end in want], text


def test_weak_parts_count_only_together(spark):
    token, far = "Zx81kQ92mmPlt7bA0cVu", "word " * 100
    cases = [
        ("password: hunter2", []),
        ("user: bob", []),
        ("see https://a.example/b", []),
        (f"id {token}", []),
        ("user: bob, password: hunter2", ["identifier", "short"]),
        ("password: hunter2 for https://a.example/b", ["short", "endpoint"]),
        (f"host=db.example.org {token}", ["endpoint", "random"]),
        ("user: bob and https://a.example/b", []),
        ("user: bob\n \npassword: hunter2", []),
        (f"user: bob {far} password: hunter2", []),
        (f"user: bob\n\nhost=db.example.org\npassword: hunter2 {far} {token}", ["endpoint", "short"]),
        (f"login=bob token={token}", ["identifier", "assign"]),
    ]
    got = spans(spark, [(i, text) for i, (text, _) in enumerate(cases)])
    assert [(text, [s[0] for s in got[i]]) for i, (text, _) in enumerate(cases)] == cases
    assert got[4] == [("identifier", 0, 9), ("short", 11, 28)]


def test_repeated_rows_and_missing_ids_stay_apart(spark):
    rows = [(None, "user: bob"), (None, "password: hunter2"), (1, "password: hunter2"), (1, "user: bob")]
    assert [r.spans for r in credentials.scan_secrets(frame(spark, rows)).collect()] == [[]] * 4
    assert credentials.scan_secrets(frame(spark, rows).where("false")).collect() == []


def test_all_in_the_jvm(spark):
    plan = credentials.scan_secrets(frame(spark, [(1, "a")]))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan and "Pandas" not in plan
    assert plan.count("Exchange hashpartitioning") + plan.count("Exchange rangepartitioning") == 1
