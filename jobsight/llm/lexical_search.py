"""Ranked lexical search: the best documents for each query item by BM25 in whole numbers.

The documents of a batch are grouped, for each item, by which of its terms they
hold: one bit per term. A group's mask alone bounds the score of its documents, so
groups are scored by falling bound until no further one can reach the item's best
documents so far. Each task passes on only its best documents for each item.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from jobsight.llm.tables import saved
from jobsight.llm.words import find_words, slices

TOP_DOCUMENTS = 10
ITEM_BYTES = 8 << 20
BATCH_DOCUMENTS = 4096
FIRST_SCORED = 64


class Items(NamedTuple):
    """A block of query items: item ``i`` has the distinct terms ``terms[first[i]:first[i + 1]]``, each ``times`` times."""

    ids: list
    vocabulary: np.ndarray
    first: np.ndarray
    terms: np.ndarray
    times: np.ndarray


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the terms of all texts, and where those of each text begin."""
    words = find_words(pc.ascii_lower(texts), letters_only=True)
    return words.hashes, words.first


def _item_blocks(items: DataFrame) -> Iterator[Items]:
    """The items in blocks of at most about ``ITEM_BYTES`` of text."""

    def block() -> Items:
        hashes, bounds = _words(pa.array([r[1] for r in rows], pa.string()))
        vocabulary, code = np.unique(hashes, return_inverse=True)
        owner = np.repeat(np.arange(len(rows)), np.diff(bounds))
        keys, times = np.unique(owner * max(len(vocabulary), 1) + code, return_counts=True)
        first = np.searchsorted(keys, np.arange(len(rows) + 1) * max(len(vocabulary), 1))
        return Items([r[0] for r in rows], vocabulary, first, keys % max(len(vocabulary), 1), times)

    rows, size = [], 0
    for row in items.select(F.col("item_id").cast("long"), "text").where("text IS NOT NULL").toLocalIterator():
        rows.append(row)
        size += len(row[1])
        if size >= ITEM_BYTES:
            yield block()
            rows, size = [], 0
    yield block()


def _profiles(vocabulary: np.ndarray):
    """Number of terms of each document, and which terms of the vocabulary it holds how often."""
    maybe = np.zeros(1 << 20, dtype=bool)
    maybe[(vocabulary >> np.uint64(44)).astype(np.int64)] = True

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in slices(batch.column(1)):
                hashes, first = _words(texts)
                owner = np.repeat(np.arange(len(texts)), np.diff(first))
                hit = np.flatnonzero(maybe[(hashes >> np.uint64(44)).astype(np.int64)])
                place = np.minimum(np.searchsorted(vocabulary, hashes[hit]), len(vocabulary) - 1)
                same = vocabulary[place] == hashes[hit] if len(hit) else np.empty(0, dtype=bool)
                found = np.sort(owner[hit[same]] * max(len(vocabulary), 1) + place[same])
                starts = np.flatnonzero(np.diff(found, prepend=-1))
                keys, times = found[starts], np.diff(np.append(starts, len(found)))
                bounds = pa.array(np.searchsorted(keys, np.arange(len(texts) + 1) * max(len(vocabulary), 1)).astype(np.int32))
                columns = [
                    batch.column(0).slice(at, len(texts)),
                    pa.array(np.diff(first)),
                    pa.ListArray.from_arrays(bounds, pa.array((keys % max(len(vocabulary), 1)).astype(np.int32))),
                    pa.ListArray.from_arrays(bounds, pa.array(times.astype(np.int32))),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "size", "terms", "times"])

    return profile


def _holding(terms: int):
    """How many documents hold each term."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(terms, dtype=np.int64)
        for batch in batches:
            total += np.bincount(batch.column(0).flatten().to_numpy(), minlength=terms)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["term", "docs"])

    return count


def masks(term: np.ndarray, doc: np.ndarray, docs: int) -> np.ndarray:
    """Group of every document by the set of terms it holds, from (term, document) pairs in the order of the terms."""
    group = np.zeros(docs, dtype=np.int64)
    for low in range(0, int(term[-1]) + 1 if len(term) else 0, 62):
        bits = np.zeros(docs, dtype=np.int64)
        for t in range(low, min(low + 62, int(term[-1]) + 1)):
            start, stop = np.searchsorted(term, (t, t + 1))
            bits[doc[start:stop]] |= 1 << (t - low)
        both = np.unique(bits, return_inverse=True)[1] + group * (docs + 1)
        group = np.unique(both, return_inverse=True)[1]
    return group


def _best_of(items: Items, weight: np.ndarray, documents: int, length: int, top: int):
    """The ``top`` documents of a partition for each item."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: list[list[tuple[int, object]]] = [[] for _ in items.ids]
        for whole in batches:
            for low in range(0, len(whole), BATCH_DOCUMENTS):
                batch = whole.slice(low, BATCH_DOCUMENTS)
                ids, size = batch.column(0).to_pylist(), batch.column(1).to_numpy()
                norm = 100 - 75 + (75 * size * documents) // length
                doc = np.repeat(np.arange(len(ids)), np.asarray(batch.column(2).value_lengths()))
                term, times = batch.column(2).flatten().to_numpy(), batch.column(3).flatten().to_numpy().astype(np.int64)
                part = (1_000_000_000 * times) // (1000 * times + 8 * norm[doc])
                order = np.argsort(term, kind="stable")
                doc, part, start = doc[order], part[order], np.searchsorted(term[order], np.arange(len(weight) + 1))
                for i, found in enumerate(best):
                    own = slice(items.first[i], items.first[i + 1])
                    terms, worth = items.terms[own], items.times[own] * weight[items.terms[own]]
                    count = start[terms + 1] - start[terms]
                    which = np.repeat(np.arange(len(terms)), count)
                    at = np.repeat(start[terms] - np.cumsum(count) + count, count) + np.arange(len(which))
                    if len(at):
                        best[i] = _better(found, which, doc[at], part[at], worth, ids, top)
        columns = [[items.ids[i] for i, found in enumerate(best) for _ in found], [d for f in best for _, d in f], [s for f in best for s, _ in f]]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns] + [pa.array([i for i, f in enumerate(best) for _ in f], pa.int32())], ["item_id", "doc_id", "score", "item"])

    return search


def _better(found: list, term: np.ndarray, doc: np.ndarray, part: np.ndarray, worth: np.ndarray, ids: list, top: int) -> list:
    """The best of some earlier documents and a batch, whose groups are scored by falling bound."""
    group = masks(term, doc, len(ids))
    highest = np.zeros(len(worth), dtype=np.int64)
    np.maximum.at(highest, term, part)
    member = np.empty(group.max() + 1, dtype=np.int64)
    member[group] = np.arange(len(ids))
    # The bound of a mask is that of any of its documents, with every term at its highest.
    stands = member[group[doc]] == doc
    bound = np.zeros(len(ids), dtype=np.int64)
    np.add.at(bound, doc[stands], (worth * highest)[term[stands]])
    bound = bound[member][group]
    order = np.argsort(-bound, kind="stable")
    order = order[bound[order] > 0]
    at, step = 0, FIRST_SCORED
    while at < len(order) and (len(found) < top or bound[order[at]] >= found[-1][0]):
        now = np.zeros(len(ids), dtype=bool)
        now[order[at : at + step]] = True
        score, used = np.zeros(len(ids), dtype=np.int64), now[doc]
        np.add.at(score, doc[used], worth[term[used]] * part[used])
        found = found + [(int(score[d]), ids[d]) for d in np.flatnonzero(score)]
        found = sorted(found, key=lambda f: (-f[0], f[1] is not None, f[1]))[:top]
        at, step = at + step, step * 4
    return found


def search(docs: DataFrame, items: DataFrame, top: int = TOP_DOCUMENTS) -> DataFrame:
    """The ``top`` documents for each item: ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score`` (above 0).

    Terms are runs of letters, digits and characters beyond ASCII, with A-Z in
    lower case. Equal scores go by ascending doc_id. A NULL text has no terms and
    finds nothing; items that share an id are ranked each for itself, and repeated
    documents stand next to each other.

    The texts are read once for each block of items (``ITEM_BYTES`` of text), which
    also bounds what is sent to the executors.
    """
    found = None
    for block in _item_blocks(items):
        texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
        profiles = texts.mapInArrow(_profiles(block.vocabulary), "doc_id long, size long, terms array<int>, times array<int>")
        profiles = saved(profiles.where("size > 0"), "search-profiles")
        documents, length = profiles.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(1))).first()
        holding = profiles.select("terms").mapInArrow(_holding(len(block.vocabulary)), "term long, docs long").groupBy("term").agg(F.sum("docs").alias("docs")).toArrow()
        held = np.zeros(len(block.vocabulary), dtype=np.int64)
        held[holding.column("term").to_numpy()] = holding.column("docs").to_numpy()
        weight = np.floor(1000 * np.log((2 * documents + 2) / (2 * held + 1))).astype(np.int64)
        best = profiles.mapInArrow(_best_of(block, weight, documents, length, top), "item_id long, doc_id long, score long, item int")
        rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "doc_id"))
        best = best.withColumn("rank", rank).where(F.col("rank") <= top).select("item_id", "rank", "doc_id", "score")
        found = best if found is None else found.union(best)
    return found
