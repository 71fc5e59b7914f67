"""Repeated passages across documents, found by seed and extend.

Every window of ``length`` words is represented by its smallest run of
``SEED_WORDS`` words (winnowing), so equal windows share that seed at the same
offset. Documents meet on seeds only. A seed is extended both ways to the
stretch of all windows that it stands for. Equal stretches are repeats as a
whole; where stretches around one seed differ, one copy of each is compared
window by window, which finds how far the repeats reach.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

from jobsight.llm.tables import saved
from jobsight.llm.words import Words, find_words, slices, spans, windows

WINDOW_WORDS = 35
SEED_WORDS = 8

_STRETCHES = ArrayType(
    StructType(
        [
            StructField("seed", LongType()),
            StructField("stretch", LongType()),
            StructField("start", IntegerType()),
            StructField("size", IntegerType()),
        ]
    )
)
_WINDOWS = ArrayType(StructType([StructField("hash", LongType()), StructField("start", IntegerType()), StructField("once", IntegerType())]))
_CUT = StructType([StructField("text", StringType()), StructField("n_words", LongType()), StructField("n_removed", LongType())])


def _smallest_in(values: np.ndarray, size: int) -> np.ndarray:
    """Position of the first smallest value in each run of ``size`` values."""
    at, span = np.arange(len(values)), 1
    while span < size:
        step = min(span, size - span)
        left, right = at[: len(at) - step], at[step:]
        at, span = np.where(values[left] <= values[right], left, right), span + step
    return at


def _struct_lists(rows: list[list[np.ndarray]], sizes: list[np.ndarray], kind: ArrayType) -> pa.Array:
    """Per-text lists of structs from columns; ``sizes`` has the list length of each text."""
    fields = kind.elementType.fields
    types = [pa.int64() if isinstance(f.dataType, LongType) else pa.int32() for f in fields]
    columns = [pa.array(np.concatenate([r[i] for r in rows]) if rows else [], t) for i, t in enumerate(types)]
    offsets = np.concatenate([np.zeros(1, dtype=np.int32), np.cumsum(np.concatenate(sizes) if sizes else [], dtype=np.int32)])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.StructArray.from_arrays(columns, [f.name for f in fields]))


def _stretches(words: Words, length: int) -> tuple[list[np.ndarray], np.ndarray]:
    seeds = windows(words.hashes, SEED_WORDS)
    texts = len(words.first) - 1
    if len(words.hashes) < length:
        return [np.empty(0, dtype=np.int64)] * 4, np.zeros(texts, dtype=np.int64)
    at = _smallest_in(seeds, length - SEED_WORDS + 1)
    text = words.texts()
    whole = text[: len(at)] == text[length - 1 :]
    new = whole.copy()
    new[1:] &= (at[1:] != at[:-1]) | ~whole[:-1]
    last = whole.copy()
    last[:-1] &= (at[1:] != at[:-1]) | ~whole[1:]
    start, end = np.flatnonzero(new), np.flatnonzero(last)
    owner = text[start]
    stretch = spans(words.hashes, start, end + length)
    columns = [seeds[at[start]].view(np.int64), stretch.view(np.int64), start - words.first[owner], end - start + 1]
    return columns, np.bincount(owner, minlength=texts)


def _find_stretches(length: int):
    @F.arrow_udf(_STRETCHES)
    def find(texts: pa.Array) -> pa.Array:
        found = [_stretches(find_words(part), length) for _, part in slices(texts)]
        return _struct_lists([f[0] for f in found], [f[1] for f in found], _STRETCHES)

    return find


def _find_windows(length: int):
    @F.arrow_udf(_WINDOWS)
    def find(texts: pa.Array, places: pa.Array) -> pa.Array:
        rows, sizes = [], []
        for at, part in slices(texts):
            words = find_words(part)
            hashes = windows(words.hashes, length)
            wanted = places.slice(at, len(part))
            counts = np.diff(wanted.offsets.to_numpy())
            start, size, once = (c.to_numpy() for c in wanted.flatten().flatten())
            owner = np.repeat(np.repeat(np.arange(len(part)), counts), size)
            within = np.arange(len(owner)) - np.repeat(np.cumsum(size) - size, size)
            start = np.repeat(start, size) + within
            rows.append([hashes[words.first[owner] + start].view(np.int64), start, np.repeat(once, size)])
            sizes.append(np.bincount(owner, minlength=len(part)))
        return _struct_lists(rows, sizes, _WINDOWS)

    return find


@F.arrow_udf(_CUT)
def _cut(texts: pa.Array, places: pa.Array) -> pa.Array:
    kept, totals, removed = [], [], []
    for text, marks in zip(texts, places, strict=True):
        words = (text.as_py() or "").encode().split()
        totals.append(len(words))
        if marks.is_valid and len(marks.values):
            start, stop = (c.to_numpy() for c in marks.values.flatten())
            depth = np.bincount(start, minlength=len(words) + 1) - np.bincount(stop, minlength=len(words) + 1)
            words = [words[i] for i in np.flatnonzero(np.cumsum(depth)[:-1] == 0)]
        removed.append(totals[-1] - len(words))
        kept.append(b" ".join(words).decode())
    return pa.StructArray.from_arrays([pa.array(kept, pa.string()), pa.array(totals, pa.int64()), pa.array(removed, pa.int64())], ["text", "n_words", "n_removed"])


def _row_key(df: DataFrame) -> Column:
    return F.xxhash64(df["doc_id"], df["text"])


def repeated_spans(docs: DataFrame, length: int = WINDOW_WORDS) -> DataFrame:
    """Word spans [start, stop) covered by windows that occur more than once, listed by ``row_key``.

    Spans of one document may overlap. A document's own repeats count.
    """
    keyed = docs.select(_row_key(docs).alias("row_key"), "text")
    found = keyed.select("row_key", F.inline(_find_stretches(length)("text")))
    often = saved(found.groupBy("seed").agg(F.count("*").alias("n")).where("n > 1").select("seed"), "repeat-often")
    found = saved(found.join(often, "seed", "left_semi"), "repeat-seeds")

    stretch = found.groupBy("seed", "stretch").agg(
        F.count("*").alias("n"), F.first("row_key").alias("row_key"), F.first("start").alias("start"), F.first("size").alias("size")
    )
    stretch = saved(stretch, "repeat-stretches")
    # Tables read back have an exchange of their own, so Spark can split the joins on hot seeds.
    whole = found.join(stretch.where("n > 1").select("seed", "stretch"), ["seed", "stretch"], "left_semi")
    whole = whole.select("row_key", "start", (F.col("start") + F.col("size") + (length - 1)).alias("stop"))

    varied = stretch.groupBy("seed").agg(F.count("*").alias("kinds")).where("kinds > 1").select("seed")
    edges = stretch.join(varied, "seed", "left_semi")
    places = edges.groupBy("row_key").agg(F.collect_list(F.struct("start", "size", (F.col("n") == 1).cast("int").alias("once"))).alias("places"))
    single = saved(keyed.join(places, "row_key").select("row_key", F.inline(_find_windows(length)("text", "places"))), "repeat-windows")
    again = single.groupBy("hash").agg(F.count("*").alias("n")).where("n > 1").select("hash")
    partly = single.where("once = 1").join(again, "hash", "left_semi").select("row_key", "start", (F.col("start") + length).alias("stop"))
    return whole.union(partly)


def cut_repeats(docs: DataFrame, length: int = WINDOW_WORDS) -> DataFrame:
    """Documents without the words of any passage of ``length`` or more words that occurs elsewhere.

    Returns ``doc``, a struct of all given columns, and ``cut`` with the words
    left, joined by single spaces (``text``), ``n_words`` before the cut and
    ``n_removed``. All copies of a passage go, also those within one document.
    NULL counts as a text without words; rows that repeat are copies of each
    other.
    """
    places = repeated_spans(docs, length).groupBy("row_key").agg(F.collect_list(F.struct("start", "stop")).alias("places"))
    rows = docs.select(F.struct("*").alias("doc"), _row_key(docs).alias("row_key"))
    return rows.join(places, "row_key", "left").select("doc", _cut("doc.text", "places").alias("cut"))
