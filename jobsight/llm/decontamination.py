"""Finding test passages in training documents by greedy string tiling.

Documents and test items meet on shared runs of ``MIN_TILE`` words, hashed with
a running Karp-Rabin hash. Runs that continue each other form matches; the
longest match is marked first, then the longest that is left, so that no word
counts twice. Coverage adds up all marked words of an item, in any order, which
also finds passages whose parts were moved around.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, LongType, StructField, StructType

from jobsight.llm.words import find_words, slices, windows

MIN_TILE = 5
MIN_COVERAGE = 0.5
ITEM_BYTES = 8 << 20
#: Stands between stretches of words that don't follow each other.
_NOWHERE = np.uint64(0x5BD1E995C0FFEE11)

_MATCHES = ArrayType(
    StructType(
        [
            StructField("item_id", LongType()),
            StructField("coverage", DoubleType()),
            StructField("tiles", IntegerType()),
            StructField("longest_tile", IntegerType()),
        ]
    )
)


def _free(used: np.ndarray, length: int) -> np.ndarray:
    """Starts of the runs of ``length`` words without a marked word; no marked tile may be shorter."""
    return np.flatnonzero(~(used[: len(used) - length + 1] | used[length - 1 :]))


def tile(doc: np.ndarray, item: np.ndarray) -> list[int]:
    """Lengths of the tiles that greedy marking picks, from the word hashes of both sides.

    The longest common run of unmarked words is marked first; of equally long
    ones, the first in the document and then in the item. Memory grows with the
    words, not with their pairs, however often a word repeats.
    """
    used = np.zeros(len(doc), dtype=bool), np.zeros(len(item), dtype=bool)

    def common(length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Common unmarked runs: starts in the document, their hashes, and the starts in the item by hash."""
        ours, theirs = _free(used[0], length), _free(used[1], length)
        ours_runs, theirs_runs = windows(doc, length)[ours], windows(item, length)
        hit = np.isin(ours_runs, theirs_runs[theirs])
        return ours[hit], ours_runs[hit], theirs[np.argsort(theirs_runs[theirs], kind="stable")]

    tiles, most = [], min(len(doc), len(item))
    while most >= MIN_TILE and len(common(MIN_TILE)[0]):
        length = MIN_TILE
        while length < most:
            middle = (length + most + 1) // 2
            length, most = (middle, most) if len(common(middle)[0]) else (length, middle - 1)
        starts, runs, places = common(length)
        ranked = windows(item, length)[places]
        first, end = np.searchsorted(ranked, runs, "left"), np.searchsorted(ranked, runs, "right")
        following = {}
        for start, group, stop in zip(starts.tolist(), first.tolist(), end.tolist(), strict=True):
            if used[0][start] or used[0][start + length - 1]:
                continue
            at = following.get(group, group)
            while at < stop and (used[1][places[at]] or used[1][places[at] + length - 1]):
                at += 1
            following[group] = at
            if at < stop:
                used[0][start : start + length] = used[1][places[at] : places[at] + length] = True
                tiles.append(length)
        most = length - 1
    return tiles


def _ranges(low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """All numbers of the ranges ``low:high``, one range after the other."""
    count = high - low
    return np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())


def _stretches(hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The words of the runs at ``starts``, with a word that occurs nowhere else after each stretch."""
    cuts = np.flatnonzero(np.diff(starts) > MIN_TILE)
    low, high = starts[np.append(0, cuts + 1)], starts[np.append(cuts, len(starts) - 1)] + MIN_TILE
    out = hashes[np.minimum(_ranges(low, high + 1), len(hashes) - 1)]
    out[np.cumsum(high + 1 - low) - 1] = _NOWHERE
    return out


def _item_blocks(items: DataFrame) -> Iterator[list]:
    """The test items in lists of at most about ``ITEM_BYTES`` of text."""
    rows, size = [], 0
    for row in items.select(F.col("item_id").cast("long"), "text").where("item_id IS NOT NULL AND text IS NOT NULL").toLocalIterator():
        rows.append(row)
        size += len(row[1])
        if size >= ITEM_BYTES:
            yield rows
            rows, size = [], 0
    yield rows


def _matcher(rows: list, least: float):
    """Column function: the items of one block that each text covers by ``least`` or more."""
    words = find_words(pc.utf8_lower(pa.array([r[1] for r in rows], pa.string())), letters_only=True)
    runs, owner = windows(words.hashes, MIN_TILE), words.texts()
    whole = np.flatnonzero(owner[: len(runs)] == owner[MIN_TILE - 1 :]) if len(runs) else np.empty(0, dtype=np.int64)
    order = whole[np.argsort(runs[whole], kind="stable")]
    # Each run once per item, with the number of places where it starts there.
    new = np.ones(len(order), dtype=bool)
    new[1:] = (np.diff(runs[order]) != 0) | (np.diff(owner[order]) != 0)
    seeds, items, places = runs[order][new], owner[order][new], np.diff(np.append(np.flatnonzero(new), len(order)))
    sizes, ids = np.diff(words.first), np.array([r[0] for r in rows], dtype=np.int64)
    maybe = np.zeros(1 << 20, dtype=bool)
    maybe[(seeds >> np.uint64(44)).astype(np.int64)] = True

    def of_slice(texts: pa.Array) -> list[list[dict]]:
        out = [[] for _ in range(len(texts))]
        found = find_words(pc.utf8_lower(texts), letters_only=True)
        runs, text = windows(found.hashes, MIN_TILE), found.texts()
        at = np.flatnonzero(maybe[(runs >> np.uint64(44)).astype(np.int64)])
        at = at[text[at] == text[at + MIN_TILE - 1]]
        at = at[np.isin(runs[at], seeds)]
        # Each run once per text, with the range of its starts in ``at``.
        at = at[np.lexsort((runs[at], text[at]))]
        begin = np.flatnonzero(np.append(True, (np.diff(runs[at]) != 0) | (np.diff(text[at]) != 0))[: len(at)])
        end = np.append(begin[1:], len(at))[: len(begin)]
        low, high = np.searchsorted(seeds, runs[at[begin]], "left"), np.searchsorted(seeds, runs[at[begin]], "right")
        run, seed = np.repeat(np.arange(len(begin)), high - low), _ranges(low, high)
        order = np.lexsort((items[seed], text[at[begin[run]]]))
        run, seed = run[order], seed[order]
        pair = text[at[begin[run]]] * len(sizes) + items[seed]
        cuts = np.append(np.flatnonzero(np.diff(pair, prepend=-1)), len(pair))
        for start, stop in zip(cuts[:-1], cuts[1:], strict=True):
            item = items[seed[start]]
            if places[seed[start:stop]].sum() * MIN_TILE < least * sizes[item]:
                continue
            starts = np.sort(at[_ranges(begin[run[start:stop]], end[run[start:stop]])])
            if len(starts) * MIN_TILE < least * sizes[item]:
                continue
            tiles = tile(_stretches(found.hashes, starts), words.hashes[words.first[item] : words.first[item + 1]])
            coverage = sum(tiles) / sizes[item]
            if coverage >= least:
                matched = {"item_id": ids[item], "coverage": coverage, "tiles": len(tiles), "longest_tile": max(tiles)}
                out[text[starts[0]]].append(matched)
        return out

    kind = pa.list_(pa.struct([("item_id", pa.int64()), ("coverage", pa.float64()), ("tiles", pa.int32()), ("longest_tile", pa.int32())]))

    @F.arrow_udf(_MATCHES)
    def match(texts: pa.Array) -> pa.Array:
        return pa.array([m for _, part in slices(texts) for m in of_slice(part.fill_null(""))], kind)

    return match


def leaked_items(docs: DataFrame, items: DataFrame, least: float = MIN_COVERAGE) -> DataFrame:
    """Test items found in documents: ``doc_id``, ``item_id``, ``coverage``, ``tiles``, ``longest_tile``.

    One row per document and item of which at least the share ``least`` of the
    words is covered. Words are compared in lower case without ASCII
    punctuation. The items are sent to the executors in blocks of a fixed size,
    each of which is one pass over the documents, so any number of items works.
    Items under five words and NULL texts match nothing; rows that repeat are
    reported as often.
    """
    found = None
    for rows in _item_blocks(items):
        block = docs.select("doc_id", F.inline(_matcher(rows, least)("text")))
        found = block if found is None else found.union(block)
    return found


def without_leaks(docs: DataFrame, items: DataFrame, least: float = MIN_COVERAGE) -> DataFrame:
    """The documents in which no test item is found, with all their columns."""
    kept = docs
    for rows in _item_blocks(items):
        kept = kept.where(F.size(_matcher(rows, least)("text")) == 0)
    return kept
