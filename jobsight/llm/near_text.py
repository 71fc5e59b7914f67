"""Near-duplicate documents by order-sensitive MinHash and banded alignment.

Every run of three words is labelled with how often it occurred before in the
document. A sketch keeps the two smallest of them under one random order, in
the order of the text, so that documents share it when they agree in wording
and in sequence. Documents that share any of the sketches are compared word by
word with an alignment limited to a band around the diagonal.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType

from jobsight.llm.components import components, local_roots
from jobsight.llm.tables import likely_among, saved
from jobsight.llm.words import find_words, mix, slices, windows

RUN_WORDS = 3
MIN_SIMILARITY = 0.8
#: Share of the pairs exactly at the least similarity that may have no common sketch.
MAX_MISSED = 0.001
BLOCK_DOCUMENTS = 512
BLOCK_WORDS = 1 << 20
PROFILE_BYTES = 128
WORD_BUCKETS = 2048
_FAR = np.int32(1 << 29)
_TOP = np.uint64(0xFFFFFFFFFFFFFFFF)


def _labelled(runs: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Runs hashed with the number of earlier occurrences in their text."""
    keys = mix(runs + text.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))
    order = np.argsort(keys, kind="stable")
    ranked = keys[order]
    new = np.ones(len(keys), dtype=bool)
    new[1:] = ranked[1:] != ranked[:-1]
    at = np.arange(len(keys))
    earlier = np.empty(len(keys), dtype=np.uint64)
    earlier[order] = at - np.maximum.accumulate(np.where(new, at, 0))
    return mix(runs + earlier * np.uint64(0x9E3779B97F4A7C15))


def _smallest(values: np.ndarray, first: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Position of the smallest value of each text."""
    hit = np.flatnonzero(values == np.minimum.reduceat(values, first)[text])
    return hit[np.searchsorted(text[hit], np.arange(len(first)))]


def sketches_needed(least: float) -> int:
    """Sketches by which texts with ``1 - least`` of their words changed at random meet, but for ``MAX_MISSED`` of them."""
    same = least**RUN_WORDS
    shared = (same / (2 - same)) ** 2
    return math.ceil(math.log(MAX_MISSED) / math.log1p(-shared)) if shared < 1 else 1


def sketch_texts(texts: pa.Array, sketches: int) -> pa.Array:
    """Sketches of each text as a list of longs; empty for texts under three words."""
    lists = [np.empty((0, sketches), dtype=np.int64)]
    sizes = [np.zeros(1, dtype=np.int32)]
    for _, part in slices(texts):
        words = find_words(part)
        runs = windows(words.hashes, RUN_WORDS)
        text = words.texts()
        whole = text[: len(runs)] == text[RUN_WORDS - 1 :] if len(runs) else np.empty(0, dtype=bool)
        runs, text = runs[whole], text[: len(runs)][whole]
        present, first, inverse = np.unique(text, return_index=True, return_inverse=True)
        has = np.zeros(len(part), dtype=np.int32)
        has[present] = sketches
        sizes.append(has)
        if not len(runs):
            continue
        runs = _labelled(runs, text)
        out = np.empty((len(present), sketches), dtype=np.int64)
        for i in range(sketches):
            values = (runs ^ np.uint64(mix(np.array([i + 1], dtype=np.uint64))[0])) * np.uint64(0x9E3779B97F4A7C15)
            one = _smallest(values, first, inverse)
            values[one] = _TOP
            two = _smallest(values, first, inverse)
            ahead, behind = runs[np.minimum(one, two)], runs[np.maximum(one, two)]
            out[:, i] = mix(ahead * np.uint64(3) + behind, i).view(np.int64)
        lists.append(out)
    offsets = np.cumsum(np.concatenate(sizes), dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(lists).ravel()))


def _edits(pairs: list[tuple[np.ndarray, np.ndarray]], band: int) -> np.ndarray:
    """Word edits between the two sides of each pair, exact up to ``band``, else above it."""
    n = np.array([len(a) for a, _ in pairs])
    m = np.array([len(b) for _, b in pairs])
    width = 2 * band + 1
    left = np.full((len(pairs), n.max()), -1, dtype=np.int32)
    right = np.full((len(pairs), max(n.max(), m.max()) + width), -2, dtype=np.int32)
    for i, (a, b) in enumerate(pairs):
        left[i, : len(a)] = a
        right[i, band : band + len(b)] = b
    shift = np.arange(width, dtype=np.int32)
    cost = np.tile(np.where(shift >= band, shift - band, _FAR).astype(np.int32), (len(pairs), 1))
    end = m - n + band
    inside = (end >= 0) & (end < width)
    found = np.where(inside & (n == 0), m, _FAR)
    for row in range(1, n.max() + 1):
        step = cost + (right[:, row - 1 : row - 1 + width] != left[:, row - 1 : row])
        np.minimum(step[:, :-1], cost[:, 1:] + 1, out=step[:, :-1])
        step -= shift
        np.minimum.accumulate(step, axis=1, out=step)
        cost = step + shift
        done = np.flatnonzero(inside & (n == row))
        found[done] = cost[done, end[done]]
    return found


def _trimmed(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Both sides without the words that they share at the start and at the end."""
    for _ in range(2):
        short = min(len(a), len(b))
        differ = np.flatnonzero(a[:short] != b[:short])
        same = differ[0] if len(differ) else short
        a, b = a[same:][::-1], b[same:][::-1]
    return a, b


def _shared_words(a: np.ndarray, b: np.ndarray) -> int:
    """Size of the common part of two bags of words."""
    both = np.sort(np.concatenate([np.unique(a), np.unique(b)]))
    common = both[1:][both[1:] == both[:-1]]
    a, b = np.sort(a), np.sort(b)
    count = [np.searchsorted(x, common, "right") - np.searchsorted(x, common) for x in (a, b)]
    return int(np.minimum(*count).sum())


def _close(pairs: list[tuple[np.ndarray, np.ndarray]], least: float) -> np.ndarray:
    """Whether the word edits are at most ``1 - least`` of the longer side's words, pair by pair."""
    out = np.zeros(len(pairs), dtype=bool)
    open_pairs = []
    for i, (a, b) in enumerate(pairs):
        limit = int((1 - least) * max(len(a), len(b)) + 1e-9)
        a, b = _trimmed(a, b)
        longest = max(len(a), len(b))
        if longest <= limit:
            out[i] = True
        elif longest - _shared_words(a, b) <= limit:
            open_pairs.append((limit, len(a), i, a, b))
    band = 16
    while open_pairs:
        open_pairs.sort(key=lambda p: p[1])
        later = []
        while open_pairs:
            size = max(1, (1 << 17) // (2 * band + 1))
            now, open_pairs = open_pairs[-size:], open_pairs[:-size]
            for p, edits in zip(now, _edits([p[3:] for p in now], band), strict=True):
                if edits <= band:
                    out[p[2]] = edits <= p[0]
                elif band < p[0]:
                    later.append(p)
        open_pairs, band = later, band * 4
    return out


def _word_ids(texts: pa.Array) -> list[np.ndarray]:
    """The words of each text as 31-bit numbers."""
    words = find_words(texts)
    short = (words.hashes >> np.uint64(33)).astype(np.int32)
    return [short[i:j] for i, j in zip(words.first[:-1], words.first[1:], strict=True)]


def similar(left: pa.Array, right: pa.Array, least: float = MIN_SIMILARITY) -> np.ndarray:
    """Whether the word edits are at most ``1 - least`` of the longer text's words, pair by pair."""
    found = [np.empty(0, dtype=bool)]
    for at, part in slices(left):
        found.append(_close(list(zip(_word_ids(part), _word_ids(right.slice(at, len(part))), strict=True)), least))
    return np.concatenate(found)


@F.arrow_udf(BinaryType())
def _packed_words(texts: pa.Array) -> pa.Array:
    return pa.array([ids.astype("<i4").tobytes() for _, part in slices(texts) for ids in _word_ids(part)], pa.binary())


@F.arrow_udf(BinaryType())
def _profiles(texts: pa.Array) -> pa.Array:
    """Number of words of each text (four bytes), then how many fall in each of some buckets (up to 255)."""
    out = []
    for _, part in slices(texts):
        ids = _word_ids(part)
        sizes = np.array([len(i) for i in ids], dtype="<i4").view(np.uint8).reshape(len(part), 4)
        counts = np.minimum(_bucket_counts(ids, PROFILE_BYTES), 255).astype(np.uint8)
        out += [row.tobytes() for row in np.hstack([sizes, counts])]
    return pa.array(out, pa.binary())


def _bucket_counts(ids: list[np.ndarray], buckets: int) -> np.ndarray:
    """How many words of each text fall in each bucket."""
    text = np.repeat(np.arange(len(ids)), [len(i) for i in ids])
    at = text * buckets + np.concatenate(ids) % buckets
    return np.bincount(at, minlength=len(ids) * buckets).reshape(len(ids), buckets)


class _Members(NamedTuple):
    """Documents of a block: id, class, earlier groups, number of words, bucket counts and, if sent, words."""

    ids: np.ndarray
    roots: np.ndarray
    earlier: pa.ListArray
    sizes: np.ndarray
    counts: np.ndarray
    words: list[np.ndarray]


def _members(block: pa.Scalar, whole: bool) -> _Members:
    ids, roots, earlier, packed = block.values.flatten()
    if whole:
        words = [np.frombuffer(p, dtype="<i4") for p in packed.to_pylist()]
        sizes = np.array([len(w) for w in words], dtype=np.int64)
        counts = np.minimum(_bucket_counts(words, WORD_BUCKETS), 1 << 14)
    else:
        words = []
        rows = np.frombuffer(b"".join(packed.to_pylist()), dtype=np.uint8).reshape(len(ids), 4 + PROFILE_BYTES)
        sizes = np.ascontiguousarray(rows[:, :4]).view("<i4").ravel().astype(np.int64)
        counts = rows[:, 4:]
    return _Members(ids.to_numpy(), roots.to_numpy(), earlier, sizes, counts.astype(np.int16), words)


def _meet_earlier(left: pa.ListArray, right: pa.ListArray) -> np.ndarray:
    """For each document on the left and on the right, whether they share an earlier group."""
    sides = [(side.value_parent_indices().to_numpy(), side.flatten().to_numpy()) for side in (left, right)]
    common = np.intersect1d(sides[0][1], sides[1][1])
    shared = np.zeros((len(left), len(right)), dtype=np.float32)
    for at in range(0, len(common), BLOCK_DOCUMENTS):
        part, flags = common[at : at + BLOCK_DOCUMENTS], []
        for count, (row, key) in zip((len(left), len(right)), sides, strict=True):
            column = np.minimum(np.searchsorted(part, key), len(part) - 1)
            hit = part[column] == key
            flag = np.zeros((count, len(part)), dtype=np.float32)
            flag[row[hit], column[hit]] = 1
            flags.append(flag)
        shared += flags[0] @ flags[1].T
    return shared > 0


def _open_pairs(left: _Members, right: _Members, own: bool, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the pairs to compare: first met here, in different classes, and not ruled out by their counts.

    An edit changes the number of words by one at most, and moves one word
    between buckets at most, so no pair within the limit of edits is left out.
    """
    wanted = (left.roots[:, None] != right.roots) & ~_meet_earlier(left.earlier, right.earlier)
    if own:
        wanted = np.triu(wanted, 1)
    a, b = [np.empty(0, dtype=np.int64)], [np.empty(0, dtype=np.int64)]
    for i in np.flatnonzero(wanted.any(axis=1)):
        at = np.flatnonzero(wanted[i])
        limit = ((1 - least) * np.maximum(right.sizes[at], left.sizes[i]) + 1e-9).astype(np.int64)
        apart = np.abs(right.sizes[at] - left.sizes[i])
        near = apart <= limit
        at, limit, apart = at[near], limit[near], apart[near]
        moved = np.abs(right.counts[at] - left.counts[i]).sum(axis=1, dtype=np.int64)
        at = at[moved + apart <= 2 * limit]
        a.append(np.full(len(at), i))
        b.append(at)
    return np.concatenate(a), np.concatenate(b)


def _links(left: _Members, right: _Members, a: np.ndarray, b: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Ids of the pairs that align; pairs whose classes have met through others meanwhile are passed over."""
    roots, at = np.unique(np.concatenate([left.roots, right.roots]), return_inverse=True)
    found = [(np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64))]
    while len(a):
        one, two = a[:BLOCK_DOCUMENTS], b[:BLOCK_DOCUMENTS]
        same = _close([(left.words[i], right.words[j]) for i, j in zip(one, two, strict=True)], least)
        one, two = one[same], two[same]
        found.append((left.ids[one], right.ids[two]))
        at = local_roots(at[one], at[len(left.ids) + two], len(roots))[at]
        a, b = a[BLOCK_DOCUMENTS:], b[BLOCK_DOCUMENTS:]
        apart = at[a] != at[len(left.ids) + b]
        a, b = a[apart], b[apart]
    return tuple(np.concatenate(side) for side in zip(*found, strict=True))


def _compared(members: DataFrame, packed: str, blocks: Column, least: float, align: bool) -> DataFrame:
    """Compare the members of each group block by block: the links found, or else the members with open pairs.

    Each group is dealt out in ``blocks`` blocks, so no task holds a whole group, and
    the pairs exist only inside the tasks.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, own, *sides in zip(*batch.columns, strict=True):
                left, right = (_members(side, align) for side in sides)
                a, b = _open_pairs(left, right, own.as_py(), least)
                if align:
                    a, b = _links(left, right, a, b, least)
                else:
                    b = np.unique(np.concatenate([left.ids[a], right.ids[b]]))
                    a = np.full(len(b), key.as_py())
                yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    dealt = members.withColumn("blocks", blocks.cast("int")).withColumn("block", F.pmod(F.xxhash64("first"), "blocks").cast("int"))
    row = F.struct("first", "root", "earlier", packed)
    dealt = saved(dealt.groupBy("key", "blocks", "block").agg(F.collect_list(row).alias("members")), "near-text-blocks")
    left = dealt.select("key", F.col("block").alias("from"), F.explode(F.sequence("block", F.col("blocks") - 1)).alias("block"), F.col("members").alias("left"))
    both = left.join(dealt.select("key", "block", F.col("members").alias("right")), ["key", "block"])
    return both.select("key", F.expr("from = block"), "left", "right").mapInArrow(compare, "a long, b long").distinct()


def _other_links(keyed: DataFrame, hubs: DataFrame, links: DataFrame, texts: DataFrame, least: float) -> DataFrame:
    """Links (a, b) between documents with a common sketch that ``links`` leaves in different classes.

    A pair is compared in the largest group that both are in. Word counts tell
    first which documents have an open pair in a group; only their words are
    sent there to be aligned.
    """
    classes = components(links).withColumnRenamed("node", "first")
    # Among three documents every pair has a hub.
    members = keyed.join(hubs.where("n > 3").select("key", "n"), "key").join(classes, "first", "left")
    members = saved(members.select("key", "n", "first", F.coalesce("component", "first").alias("root")), "near-text-members")
    mixed = members.groupBy("key").agg(F.min("root").alias("least"), F.max("root").alias("most")).where("least < most")
    members = saved(members.join(mixed.select("key"), "key", "left_semi"), "near-text-mixed")
    profiles = likely_among(texts, members.select(F.col("first").alias("id"))).select("id", _profiles("text").alias("profile"))
    groups = members.groupBy("first", "root").agg(F.sort_array(F.collect_set(F.struct((-F.col("n")).alias("order"), "key"))).alias("groups"))
    groups = saved(groups.join(profiles, F.col("first") == F.col("id")).select("first", "root", "groups", "profile"), "near-text-groups")
    members = groups.select("*", F.posexplode("groups").alias("at", "group")).select(
        "first", "root", "profile", "group.key", (-F.col("group.order")).alias("n"), F.slice("groups.key", F.lit(1), F.col("at")).alias("earlier")
    )
    still_open = _compared(members, "profile", F.ceil(F.col("n") / BLOCK_DOCUMENTS), least, align=False)
    still_open = saved(still_open.toDF("key", "first"), "near-text-open")

    wanted = still_open.select(F.col("first").alias("id"))
    words = likely_among(texts, wanted).join(wanted.distinct(), "id", "left_semi")
    words = saved(words.select(F.col("id").alias("first"), _packed_words("text").alias("words")), "near-text-words")
    members = still_open.join(members.select("key", "first", "root", "earlier"), ["key", "first"])
    size = F.length("words") / 4
    totals = still_open.join(words.select("first", size.alias("size")), "first").groupBy("key").agg(F.count("*").alias("n"), F.sum("size").alias("size"))
    blocks = F.ceil(F.greatest(F.col("n") / BLOCK_DOCUMENTS, F.col("size") / BLOCK_WORDS, F.lit(1)))
    return saved(_compared(members.join(totals, "key").join(words, "first"), "words", blocks, least, align=True), "near-text-links")


def shared_sketches(keyed: DataFrame) -> DataFrame:
    """Rows (first, key) whose sketch others have too. Most sketches belong to one document and need not move again."""
    several = keyed.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    return keyed.join(several.select("key"), "key", "left_semi").select("first", "key")


def _ends(pairs: DataFrame) -> DataFrame:
    """Both sides of the pairs (a, b) as ``id``."""
    return pairs.select(F.explode(F.array("a", "b")).alias("id"))


def _verified(pairs: DataFrame, texts: DataFrame, least: float) -> DataFrame:
    """The pairs (a, b) whose texts align."""

    @F.arrow_udf("boolean")
    def aligned(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array(similar(left, right, least))

    left = texts.select(F.col("id").alias("a"), F.col("text").alias("left"))
    right = texts.select(F.col("id").alias("b"), F.col("text").alias("right"))
    both = pairs.select("a", "b").join(left, "a").join(right, "b")
    return saved(both.where(aligned("left", "right")).select("a", "b"), "near-text-links")


def near_duplicates(docs: DataFrame, least: float = MIN_SIMILARITY) -> DataFrame:
    """Class of every document: ``doc_id``, ``class_id`` (its smallest doc_id) and ``kept``.

    Identical texts are one class from the start and only one of them goes on.
    In each group of documents with a common sketch, all are first paired with
    the group's hubs, its smallest and its largest doc_id. Each document is
    aligned with the partner of most common sketches; further pairs are aligned
    only where they could join two classes. So are, at last, all pairs without a
    hub, inside the tasks that compare blocks of a group, so every two documents with a common sketch are in one class or differ.

    NULL counts as an empty text, and all empty texts are one class. Texts under
    three words match identical texts only. A doc_id that repeats gets one row,
    which joins the classes of all its texts; rows without doc_id are left out.
    """
    count = sketches_needed(least)

    @F.arrow_udf(ArrayType(LongType()))
    def sketches(texts: pa.Array) -> pa.Array:
        return sketch_texts(texts, count)

    texts = docs.select(F.col("doc_id").alias("id"), F.coalesce("text", F.lit("")).alias("text")).where("id IS NOT NULL")
    signed = saved(texts.select("id", F.unhex(F.md5("text")).alias("digest"), sketches("text").alias("keys")), "near-text-sketches")
    copies = signed.groupBy("digest").agg(F.min("id").alias("first"), F.first("keys").alias("keys"))
    copies = saved(copies, "near-text-distinct")
    keyed = saved(shared_sketches(copies.select("first", F.explode("keys").alias("key"))), "near-text-shared")
    hubs = keyed.groupBy("key").agg(F.min("first").alias("low"), F.max("first").alias("high"), F.count("*").alias("n")).where("low < high")
    hubs = saved(hubs, "near-text-hubs")
    pairs = keyed.join(hubs, "key").select(F.col("first").alias("a"), F.explode(F.array("low", "high")).alias("b")).where("a <> b")
    pairs = saved(pairs.groupBy(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).count(), "near-text-pairs")
    texts = saved(likely_among(texts, _ends(pairs)), "near-text-paired")

    best = pairs.groupBy("a").agg(F.max(F.struct("count", -F.col("b"))).alias("best")).select("a", (-F.col("best.col2")).alias("b"))
    links = _verified(best, texts, least)
    joined = components(links)
    root = lambda side: joined.select(F.col("node").alias(side), F.col("component").alias(f"{side}_root"))
    rest = pairs.join(best, ["a", "b"], "left_anti").join(root("a"), "a", "left").join(root("b"), "b", "left")
    rest = saved(rest.where(F.coalesce("a_root", "a") != F.coalesce("b_root", "b")).select("a", "b"), "near-text-rest")
    links = links.union(_verified(rest, likely_among(texts, _ends(rest)), least))
    links = links.union(_other_links(keyed, hubs, links, texts, least))

    same = signed.join(copies.select("digest", "first"), "digest").select("id", "first").where("id <> first")
    classes = components(links.union(same))
    ids = signed.select(F.col("id").alias("doc_id")).distinct()
    found = ids.join(classes, F.col("doc_id") == F.col("node"), "left").select("doc_id", F.coalesce("component", "doc_id").alias("class_id"))
    return found.withColumn("kept", F.col("doc_id") == F.col("class_id"))


def without_near_duplicates(docs: DataFrame, least: float = MIN_SIMILARITY) -> DataFrame:
    """One document of each class, with all its columns; rows that share a doc_id count once."""
    kept = near_duplicates(docs, least).where("kept").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(docs.columns)
