"""Source comparison against a plain count of every term."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from jobsight.llm.divergence import skyband, source_divergence

DOCS = "doc_id long, text string, lang string, source string, term string, n long, total long, value string"


def frame(spark, rows):
    return spark.createDataFrame([(i, *row, "x", 1, 2, "y") for i, row in enumerate(rows)], DOCS)


def plain(rows, top=200):
    texts = [(re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", t or ""), lang or "", source or "") for t, lang, source in rows]
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    texts = [([w.translate(lower) for w in words], lang, source) for words, lang, source in texts]
    held, groups = defaultdict(Counter), defaultdict(dict)
    for words, lang, source in texts:
        held[lang].update(set(words))
        groups[lang].setdefault(source, Counter()).update(words)
    out = set()
    for lang, sources in groups.items():
        kept = [w for w, n in held[lang].items() if n >= 3]
        share = lambda c: {w: 1 + 10**9 * (c[w] + 1) // (sum(c[k] for k in kept) + len(kept)) for w in kept}
        shares = {s: share(c) for s, c in sources.items()}
        whole = share(sum(sources.values(), Counter()))
        far = lambda p, q: (p - q) ** 2 // q
        for source, p in shares.items():
            pairs = [(sum(far(p[w], q[w]) for w in kept), other) for other, q in shares.items() if other != source]
            terms = [(far(p[w], whole[w]), w) for w in kept if sources[source][w] and p[w] > whole[w]]
            for part, found in (("pair", pairs), ("term", terms)):
                ranked = sorted(found, key=lambda f: (-f[0], f[1].encode()))
                ranked = ranked[:top] if part == "term" else ranked
                out |= {(lang, source, part, item, value, i) for i, (value, item) in enumerate(ranked, 1)}
    return out


@pytest.mark.parametrize("top", [200, 3])
def test_equals_a_plain_count(spark, top):
    rng = random.Random(3)
    vocabulary = ["".join(rng.choices("abcdeé中", k=rng.randint(1, 3))) for _ in range(90)]
    rows = [
        (" ".join(rng.choices(vocabulary, weights=range(1, 91), k=rng.randint(0, 60))).title() + " 42-x", rng.choice(["en", "de", None]), rng.choice(["a", "b", "ß", None, ""]))
        for _ in range(150)
    ]
    rows += [(None, "fr", "a"), ("", "fr", "b"), ("once only", "fr", "c"), ("same same", "es", "a")] + [rows[0]] * 3
    found = source_divergence(frame(spark, rows), top=top).collect()
    assert {tuple(r) for r in found} == plain(rows, top)
    assert len(found) == len(set(found))


def test_an_empty_table_has_no_sources(spark):
    assert source_divergence(frame(spark, [])).count() == 0


def test_skyband_keeps_points_with_few_others_ahead():
    rng = np.random.default_rng(5)
    n, total, place = rng.integers(0, 12, 1500), rng.integers(0, 12, 1500), rng.permutation(1500)
    ahead = (n[:, None] >= n) & (total[:, None] <= total) & (place[:, None] < place)
    assert sorted(skyband(n, total, place, 7)) == np.flatnonzero(ahead.sum(axis=0) < 7).tolist()
