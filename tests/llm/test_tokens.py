import math
import os
import random

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.serializers import CloudPickleSerializer
from pyspark.sql import functions as F
from jobsight.llm.byte_bpe import PairRanks, decode, encode, load_ranks, merge_pieces, remembering
from jobsight.llm.lattice_model import Lattice, Pieces, _score, score_documents
from jobsight.llm.token_counts import count_tokens, read_flat_files
from tests.llm.helpers import docs_frame, text

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
TEXTS = ["", None, "Hello  world,\n\n it's 42!\t", "é ü ñ 漢字 🙂  x", "a" * 3001, "ab" * 20000, " \n ", "don't '' ''s", text(1), text(1)]


@pytest.fixture(scope="module")
def ranks(spark):
    return load_ranks(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


@pytest.fixture(scope="module")
def reference(ranks):
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_ids_equal_the_reference_and_decode_to_the_text(spark, ranks, reference):
    docs = docs_frame(spark, list(enumerate(TEXTS)))
    rows = docs.select("text", encode(F.col("text"), ranks).alias("ids")).withColumn("back", decode(F.col("ids"), ranks)).collect()
    for row in rows:
        assert row.ids == reference.encode_ordinary(row.text or "")
        assert bytes(row.back) == (row.text or "").encode()
    assert docs.limit(0).select(encode(F.col("text"), ranks)).count() == 0


def test_every_token_and_overlapping_pairs_merge_as_the_reference(ranks, reference):
    pieces = [t.decode() for t in ranks if t.isascii()] + ["aaaa", "aaaaa", "", "ababab", "thethethe"]
    ids, sizes = merge_pieces(pa.array(pieces), PairRanks(ranks))
    ends = np.cumsum(sizes)
    for piece, start, stop in zip(pieces, ends - sizes, ends, strict=True):
        assert ids[start:stop].tolist() == (reference._encode_single_piece(piece) if piece else [])


def test_pieces_seen_before_are_looked_up():
    asked = []

    def lengths(pieces):
        asked.append(pieces.to_pylist())
        size = np.array([len(p) for p in pieces.to_pylist()], dtype=np.int64)
        return np.repeat(size, size), size

    look_up = remembering(lengths, most=4)
    for pieces in (["a", "bb", ""], ["bb", "ccc", "a"], ["dddd", "bb"], ["bb"], []):
        ids, sizes = look_up(pa.array(pieces, pa.string()))
        assert sizes.tolist() == [len(p) for p in pieces]
        assert ids.tolist() == [len(p) for p in pieces for _ in p]
    assert asked == [[], ["a", "bb", ""], ["ccc"], ["dddd"], ["bb"], []]


def test_flat_files_are_read_by_byte_range(spark, tmp_path):
    ids = np.array([4, 4, 9, 9, 1, 2, 3, 9, 5], dtype="<u2")
    (tmp_path / "one.bin").write_bytes(ids.tobytes())
    (tmp_path / "two.bin").write_bytes(ids[:3].tobytes())
    (tmp_path / "none.bin").write_bytes(b"")
    blocks = read_flat_files(spark, str(tmp_path), block_bytes=4)
    assert blocks.count() == 7
    found = sorted((r.file.rsplit("/", 1)[1], r.position, r.start, r.n_tokens) for r in count_tokens(blocks, 9).collect())
    assert found == [("one.bin", 0, 0, 2), ("one.bin", 1, 3, 0), ("one.bin", 2, 4, 3), ("one.bin", 3, 8, 1), ("two.bin", 0, 0, 2)]


def test_counts_over_blocks_that_cut_documents(spark):
    lengths, end = [3, 0, 20, 1, 0, 7], 9
    ids = np.array([i for n in lengths for i in [1] * n + [end]] + [1, 1], dtype="<u2")
    rows = [("f", k, bytearray(ids[at : at + 6].tobytes())) for k, at in enumerate(range(0, len(ids), 6))] + [("g", 0, None), ("h", 0, bytearray(b"\t\0"))]
    blocks = spark.createDataFrame(rows, "file string, block int, tokens binary")
    found = sorted((r.file, r.position, r.n_tokens) for r in count_tokens(blocks, end).collect())
    assert found == [("f", i, n) for i, n in enumerate([*lengths, 2])] + [("h", 0, 0)]
    assert count_tokens(blocks.limit(0), end).count() == 0


def test_lattice_sums_all_segmentations():
    ranks = {b"a": 0, b"b": 1, b"ab": 2, b"ba": 3, b"aba": 4, b"c": 5}
    pieces = Pieces(ranks)
    score = {}
    for p in ranks:
        at = np.frombuffer(p, dtype=np.uint8)
        lattice = Lattice(pieces, at, np.array([0]), np.array([len(p)]))
        score[p] = math.exp(pieces.scores[lattice.found[len(p) - 1][0]])

    def total(word):
        return sum(score[p] * total(word[len(p) :]) for p in ranks if word.startswith(p)) if word else 1.0

    found = [b"ab", b"abab", b"c", b"ababacab"]
    start = np.cumsum([0, *map(len, found[:-1])])
    lattice = Lattice(pieces, np.frombuffer(b"".join(found), dtype=np.uint8), start, start + [len(w) for w in found])
    assert np.allclose(np.exp(lattice.forward()[0] - pieces.stop), [total(w) for w in found])


def test_scores_of_documents(spark, ranks):
    rows = [(1, "The cat", False), (2, "the dog", None), (3, "the xyzzy", True), (4, None, True)]
    found = {r.doc_id: r for r in score_documents(spark.createDataFrame(rows, "doc_id long, text string, held_out boolean"), ranks).collect()}
    assert {i: (r.n_tokens, r.n_known, r.train_tokens) for i, r in found.items()} == {1: (3, 3, 6), 2: (3, 3, 6), 3: (3, 2, 6), 4: (1, 1, 6)}
    base = sum(math.log10((c + 0.5) / (6 + 0.5 * 5)) for c in (2, 0, 2))
    assert found[3].base_score == pytest.approx(base)
    assert all(r.score < 0 for r in found.values())
    assert score_documents(spark.createDataFrame([], "doc_id long, text string, held_out boolean"), ranks).count() == 0


def test_words_are_also_guessed_from_earlier_words_of_their_text(spark, ranks):
    long = "the zyx the cat zyx zyx the dog"
    held = ["", *sorted(set(long.split())), long, long]
    rows = [(-1, "the cat and the dog", False)] + [(i, t, True) for i, t in enumerate(held)]
    scores = {r.doc_id: r.score for r in score_documents(spark.createDataFrame(rows, "doc_id long, text string, held_out boolean"), ranks).collect()}
    end = 10 ** scores[0]
    alone = {w: 10 ** scores[i] / (5 * end / 6) for i, w in enumerate(held[1:-2], 1)}
    expected, before = 0.0, []
    for word in [*long.split(), None]:
        new = 5 * len(set(before))
        chance = end if word is None else alone[word]
        expected += math.log10((before.count(word) + new * chance) / (len(before) + new) if before else chance)
        before.append(word)
    assert scores[len(held) - 2] == scores[len(held) - 1] == pytest.approx(expected)


def test_long_unseen_words_cost_by_their_length(spark, ranks):
    # A made-up run of letters without white space.
    run = "".join(random.Random(4).choices("bcdfghjklmnpqrstvwxz漢字", k=1000))
    for known in ("the cat and the dog", None):
        rows = [(0, known, known is None), (1, run, True), (2, run + run, True), (3, run * 4, True)]
        scores = {r.doc_id: r.score for r in score_documents(spark.createDataFrame(rows, "doc_id long, text string, held_out boolean"), ranks).collect()}
        assert math.isfinite(scores[0]) and scores[1] < -1000
        assert scores[2] / scores[1] == pytest.approx(2, rel=0.02)
        assert scores[3] / scores[1] == pytest.approx(4, rel=0.02)


def test_functions_sent_to_tasks_are_small(ranks):
    assert len(CloudPickleSerializer().dumps(_score(Pieces(ranks), 1, 1))) < 4 << 20
