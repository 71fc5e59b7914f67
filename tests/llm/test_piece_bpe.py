"""SentencePiece encoding and decoding against the library."""

import os
import random

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from jobsight.llm import piece_bpe
from tests.llm.helpers import docs_frame

MODEL = "piece_bpe_32k.model"


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], MODEL))


@pytest.fixture(scope="module")
def model():
    return piece_bpe.PieceModel(os.path.join(os.environ["TOKENIZER_DIR"], MODEL))


def test_texts_encode_and_decode_as_by_the_library(spark, library, model):
    rng = random.Random(7)
    marks = " ab  the\n\t.,'1é中国文字的是あ▁x　🎉ﬁ\x00<>/s"
    texts = [None, "", " ", "  a b ", "<s>hi</s>", "a" * 4000, " " * 2000 + "end", "ab" * 700, "▁▁ a▁b"]
    texts += ["".join(rng.choices(marks, k=rng.randint(1, 60))) for _ in range(1500)]
    texts += ["".join(rng.choices("abcdefghijklmnopqrstuvwxyzABCDEF0123456789+/", k=k)) for k in (30, 3000, 20000)]
    docs = docs_frame(spark, enumerate(texts)).repartition(3)
    coded = docs.select("doc_id", piece_bpe.encode(F.col("text"), model).alias("ids"))
    for row in coded.select("*", piece_bpe.decode(F.col("ids"), model).alias("back")).collect():
        ids = library.encode(texts[row.doc_id] or "")
        assert (row.ids, row.back) == (ids, library.decode(ids)), repr(texts[row.doc_id])[:80]


def test_any_ids_decode_as_by_the_library(spark, library, model):
    rng = random.Random(8)
    rows = [[rng.choice([rng.randrange(260), rng.randrange(32000)]) for _ in range(rng.randint(0, 12))] for _ in range(800)]
    found = spark.createDataFrame([(r,) for r in rows], "ids array<int>").select("ids", piece_bpe.decode(F.col("ids"), model).alias("text"))
    assert [(r.ids, r.text) for r in found.collect()] == [(r, library.decode(r)) for r in rows]
    nothing = spark.createDataFrame([(None,)], "ids array<int>").select(piece_bpe.decode(F.col("ids"), model))
    assert nothing.first()[0] == ""
