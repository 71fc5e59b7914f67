import random

import numpy as np
import pyarrow as pa

from jobsight.llm import near_text
from jobsight.llm.components import components
from jobsight.llm.near_text import MIN_SIMILARITY, near_duplicates, similar, sketch_texts, sketches_needed, without_near_duplicates
from jobsight.llm.near_vectors import near_vectors
from jobsight.llm.tables import likely_among
from tests.llm.helpers import docs_frame, text, words


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


def test_alignment_agrees_with_full_edit_distance():
    rng = random.Random(3)
    left, right, want = [], [], []
    for _ in range(400):
        a = rng.choices("abcdefgh", k=rng.randint(0, 40))
        b = list(a)
        for _ in range(rng.randint(0, 12)):
            at = rng.randint(0, len(b))
            b[at : at + rng.randint(0, 1)] = rng.choices("abcxyz", k=rng.randint(0, 1))
        left.append(" ".join(a))
        right.append(" ".join(b))
        want.append(edit_distance(a, b) <= int(0.2 * max(len(a), len(b)) + 1e-9))
    assert similar(pa.array(left), pa.array(right)).tolist() == want
    assert any(want) and not all(want)


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(10, 40)] + [(100, i) for i in range(101, 130)] + [(5, 5), (None, 3), (41, 100)]
    found = dict(components(spark.createDataFrame(links, "a long, b long")).collect())
    assert found == {i: 10 for i in range(10, 41)} | {i: 41 for i in [41, *range(100, 130)]}


def test_copies_near_copies_and_clean_documents(spark):
    base = words(1, 150)
    near = list(base)
    near[20], near[90] = "changed", "words"
    rows = [(1, " ".join(base)), (2, " ".join(near)), (3, " ".join(base)), (4, text(2)), (5, None), (6, ""), (7, "one two"), (8, "one two"), (9, "one three")]
    # The second half of 1 alone is no near-duplicate; nor is a text with the same words in another order.
    rows += [(10, " ".join(base[75:])), (11, " ".join(sorted(base))), (None, " ".join(base)), (4, text(2))]
    docs = docs_frame(spark, rows)
    found = {r.doc_id: r.class_id for r in near_duplicates(docs).collect()}
    assert found == {1: 1, 2: 1, 3: 1, 4: 4, 5: 5, 6: 5, 7: 7, 8: 7, 9: 9, 10: 10, 11: 11}
    kept = without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [1, 4, 5, 7, 9, 10, 11]
    assert near_duplicates(docs.limit(0)).count() == 0


def test_a_large_group_of_near_copies_is_one_class(spark):
    base, rng, rows = words(5, 200), random.Random(5), []
    for i in range(150):
        copy = list(base)
        for at in rng.sample(range(200), 8):
            copy[at] = f"new{i}x{at}"
        rows.append((i, " ".join(copy)))
    assert {r.class_id for r in near_duplicates(docs_frame(spark, rows)).collect()} == {0}


def test_near_copies_of_a_passage_that_longer_documents_quote(spark):
    passage = words(6, 100)
    changed = [*passage[:50], "changed", *passage[51:]]
    rows = [(i, " ".join(passage + words(1000 + i, 40))) for i in range(1300) if i not in (600, 601)]
    rows += [(600, " ".join(passage)), (601, " ".join(changed))]
    found = {r.doc_id: r.class_id for r in near_duplicates(docs_frame(spark, rows)).collect()}
    assert found == {i: i for i in range(1300)} | {601: 600}


def test_classes_around_the_threshold_equal_brute_force(spark):
    """Documents that share a passage of about four fifths: some pairs are just near enough, most are not."""
    rng, passage = random.Random(11), words(7, 44)
    texts = [passage[: rng.randint(36, 44)] + words(2000 + i, rng.randint(8, 16)) for i in range(70)]
    for i in range(20):
        copy = list(texts[rng.randrange(70)])
        for at in rng.sample(range(len(copy)), rng.randint(1, 8)):
            copy[at] = f"other{i}x{at}"
        texts.append(copy)
    root = list(range(len(texts)))
    for i, a in enumerate(texts):
        for j, b in enumerate(texts[:i]):
            if root[i] != root[j] and edit_distance(a, b) <= int(0.2 * max(len(a), len(b)) + 1e-9):
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    found = {r.doc_id: r.class_id for r in near_duplicates(docs_frame(spark, [(i, " ".join(t)) for i, t in enumerate(texts)])).collect()}
    assert found == dict(enumerate(root))
    assert 10 < len(set(root)) < 80


def test_texts_at_the_least_similarity_share_a_sketch():
    rng, texts = random.Random(8), []
    for i in range(1000):
        base = words(i, 300)
        changed = list(base)
        for at in rng.sample(range(300), 60):
            changed[at] = f"new{at}"
        texts += [" ".join(base), " ".join(changed)]
    assert similar(pa.array(texts[::2]), pa.array(texts[1::2])).all()
    sketches = np.array(sketch_texts(pa.array(texts), sketches_needed(MIN_SIMILARITY)).to_pylist())
    assert (sketches[::2] == sketches[1::2]).any(axis=1).mean() >= 0.99


def test_vector_links_equal_brute_force(spark):
    rng = np.random.default_rng(7)
    points = rng.standard_normal((3500, 12))
    points[1000:1200] = points[0] + rng.standard_normal((200, 12)) * 0.35
    points[1300] = points[1301]
    unit = points / np.linalg.norm(points, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.9
    np.fill_diagonal(linked, False)
    root = np.arange(len(points))
    while True:
        new = np.array([min([root[i], *root[linked[i]]]) for i in range(len(root))])
        if (new == root).all():
            break
        root = new
    odd = [(5000, None), (5001, [0.0] * 12), (5002, [float("nan")] + [1.0] * 11), (5003, [None] + [1.0] * 11), (5004, [1.0, 2.0]), (5005, []), (None, [1.0, 2.0])]
    rows = [(i, p.tolist()) for i, p in enumerate(points)] + odd
    found = {r.vec_id: (r.n_links, r.component_id) for r in near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    want = {i: (int(linked[i].sum()), int(root[i])) for i in range(len(root))} | {i: (0, i) for i in range(5000, 5006)}
    assert found == want
    assert near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


def test_sketches_of_one_document_go_no_further(spark):
    keyed = spark.createDataFrame([(1, 7), (2, 7), (2, 8), (3, 9)], "first long, key long")
    assert sorted(map(tuple, near_text.shared_sketches(keyed).collect())) == [(1, 7), (2, 7)]


def test_rows_that_nobody_wants_stay_where_they_are(spark):
    rows = spark.createDataFrame([(i, "text") for i in [*range(-3000, 3000), 7, None]], "id long, text string")
    wanted = spark.createDataFrame([(i,) for i in [*range(0, 3000, 10), 7, 7, None, 10**12]], "id long")
    found = [r.id for r in likely_among(rows, wanted).collect()]
    assert {*range(0, 3000, 10), 7} <= set(found) and found.count(7) == 2 and None not in found
    assert len(found) < 302 + 6000 / 10
    assert likely_among(rows, wanted.limit(0)).count() == 0
