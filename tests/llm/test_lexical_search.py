"""Ranked search against scoring every document for every item."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from jobsight.llm import lexical_search
from tests.llm.helpers import docs_frame

ITEMS = "item_id long, text string, doc_id long, score long"


def plain(docs, items, top=10):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    terms = lambda t: [w.translate(lower) for w in re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", t or "")]
    held = [(i, Counter(terms(t))) for i, t in docs]
    held = [(i, c) for i, c in held if c]
    count, length = len(held), sum(sum(c.values()) for _, c in held)
    df = Counter(w for _, c in held for w in c)
    out = []
    for item, text in items:
        found = []
        for i, c in held:
            m = 25 + 75 * sum(c.values()) * count // length
            score = sum(math.floor(1000 * math.log((2 * count + 2) / (2 * df[w] + 1))) * (10**9 * c[w] // (1000 * c[w] + 8 * m)) for w in terms(text) if w in c)
            found += [(-score, i)] if score else []
        out += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(found)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("seed", [1, 2])
def test_equals_scoring_every_document(spark, monkeypatch, seed):
    monkeypatch.setattr(lexical_search, "ITEM_BYTES", 2000)
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choices("abcdeé中7", k=rng.randint(1, 4))) for _ in range(250)]
    text = lambda most: " ".join(rng.choices(vocabulary, weights=range(250, 0, -1), k=rng.randint(0, most))).title()
    docs = [(i, text(80)) for i in range(700)]
    docs += [(900 + i, docs[3][1]) for i in range(15)] + [(950, None), (951, ""), (952, "-- !"), (953, text(6000))]
    items = [(i, text(90)) for i in range(20)] + [(20, None), (21, ""), (22, "unheard"), (23, docs[3][1]), (24, " ".join(vocabulary))]
    found = lexical_search.search(docs_frame(spark, docs), spark.createDataFrame([(*i, 1, 2) for i in items], ITEMS))
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect())) == plain(docs, items)


def test_empty_tables_find_nothing(spark):
    items = spark.createDataFrame([(1, "some words", 1, 2)], ITEMS)
    assert lexical_search.search(docs_frame(spark, []), items).count() == 0
    assert lexical_search.search(docs_frame(spark, [(1, "some words")]), items.limit(0)).count() == 0


def test_masks_group_documents_by_their_terms():
    rng = np.random.default_rng(4)
    holds = rng.random((150, 60)) < 0.02
    holds[:, 10] = holds[:, 20]
    term, doc = np.nonzero(holds)
    group = lexical_search.masks(term, doc, 60)
    assert all((group[i] == group[j]) == (holds[:, i] == holds[:, j]).all() for i in range(60) for j in range(60))
