"""Small made-up documents for the tests, with copies, near copies, shared passages and odd rows."""

from __future__ import annotations

import random

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, kept string"


def sentence(draw: random.Random, n: int) -> list[str]:
    return ["".join(draw.choices("abdeilmnorst", k=draw.randint(2, 7))) for _ in range(n)]


def made_up(seed: int = 1) -> list[tuple[int, str | None]]:
    draw = random.Random(seed)
    passage, base = sentence(draw, 60), sentence(draw, 200)
    texts: list[str | None] = [None, "", "  \n\t ", "one", "One", "a b c d", "the " * 400, "x y " * 50]
    texts += [" ".join(sentence(draw, draw.randint(5, 300))) for _ in range(30)]
    texts += [" ".join(base)] * 15
    for changes in range(1, 25):  # ever less alike
        copy = list(base)
        for _ in range(changes):
            copy[draw.randrange(len(copy))] = "changed"
        texts.append(" ".join(copy))
    texts += [" ".join(sentence(draw, 40) + passage[i:] + sentence(draw, 20)) for i in (0, 5, 46, 48, 49)]
    texts.append(" Été 　 \U0001f600  tail  \n")
    texts.append(" ".join(sentence(draw, 30_000)))
    draw.shuffle(texts)
    return list(enumerate(texts, start=-3))


def frame(spark, rows: list[tuple[int | None, str | None]]):
    """Documents with a further column whose name operators use themselves."""
    return spark.createDataFrame(
        [(i, t, None, None if n % 7 == 0 else f"src{n % 3 and 1}", None, "clash") for n, (i, t) in enumerate(rows)], SCHEMA)
