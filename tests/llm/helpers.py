"""Small corpora for the tests.  All texts here are made up for the tests."""

from __future__ import annotations

import random

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
#: Columns whose names the operators also use for their own.
CLASHING = DOCS + ", text_2 string, id long, row_key long, places string, component long, key long"


def words(seed: int, count: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 7))) for _ in range(count)]


def text(seed: int, count: int = 120) -> str:
    return " ".join(words(seed, count))


def docs_frame(spark, rows):
    """Documents from (doc_id, text) pairs, with further columns of clashing names."""
    return spark.createDataFrame([(i, t, "en", "s", len(t or ""), "x", 1, 2, "p", 3, 4) for i, t in rows], CLASHING)
