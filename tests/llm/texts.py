"""Small corpora made up for the tests, with copies, near copies and odd rows."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, key string, count long, spans string"


def corpus(seed: int = 1, n: int = 60) -> list[tuple]:
    """Texts over few words (so that passages repeat by chance) and some shared passages."""
    rng = random.Random(seed)
    word = lambda: rng.choice(["an", "the", "of", "Über", "x" * 30, "日本", "sun,", "Moon."]) + rng.choice(["", "", "", str(rng.randrange(40))])
    shared = [" ".join(word() for _ in range(60)) for _ in range(3)]
    texts: list[str | None] = [None, "", " \t\n", "one", "a b", "same " * 90, "same " * 40, "x" * 50_000, "\x0b\x0c"]
    while len(texts) < n:
        text = "".join(word() + rng.choice([" ", " ", "  ", "\n", "\t"]) for _ in range(rng.randrange(1, 160)))
        texts.append(text)
        if rng.random() < 0.3:
            texts.append(rng.choice(texts))
        if rng.random() < 0.3:
            texts.append(text[: len(text) // 2] + " " + rng.choice(shared) + " " + text[len(text) // 2 :])
        if rng.random() < 0.3:
            texts.append(text.replace(" ", "\n\n"))
    return [(i, t, "k", 1, None) for i, t in enumerate(texts)]


def frame(spark, rows: list[tuple]):
    """The rows over several partitions, with columns whose names the operators use themselves."""
    return spark.createDataFrame(rows, SCHEMA).repartition(3)
