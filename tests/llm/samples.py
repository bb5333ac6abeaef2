"""Small documents for the training-text tests; all of their content is made up."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string, Score int"


def prose(seed: int, n: int) -> str:
    """Words built from a few syllables, with a sentence end now and then."""
    pick = random.Random(seed)
    words = ["".join(pick.choices(["ta", "re", "lo", "mi", "sen", "du"], k=pick.randint(1, 4))) for _ in range(n)]
    return " ".join(w + ("." if pick.random() < 0.1 else "") for w in words)


def documents(spark, texts: list[str | None]):
    """Documents with the given texts and columns whose names the operators add themselves."""
    rows = [(i, t, ["en", "de", None][i % 3], f"src{i % 4}", len(t or ""), "own", 7) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def odd_texts() -> list[str | None]:
    """Nulls, empty and blank texts, repeated rows, one very long text, and other alphabets."""
    long = prose(1, 30_000)
    return [None, "", " \n\t ", "one", prose(2, 80), prose(2, 80), long, "été ñandú 漢字 🙂 naïve space", "x" * 3000, prose(3, 4)]
