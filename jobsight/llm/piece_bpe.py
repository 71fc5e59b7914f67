"""SentencePiece BPE: texts to token ids and back, as the library does it.

A text is cut wherever no piece of the vocabulary can reach across, mostly before
spaces, so that each word can be encoded alone. All distinct words of a slice lie
in flat arrays and are merged in rounds: every word looks up the best pair of
neighbouring symbols that it has, merges it from the left, and the arrays close
up. A word is done when none of its pairs is in the vocabulary.

Characters without a piece become the ids of their UTF-8 bytes.
"""

from __future__ import annotations

import heapq
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType

from jobsight.llm.byte_bpe import ids_of_pieces, remembering
from jobsight.llm.words import slices

SPACE = "▁"
#: Long runs of one character merge one pair at a time; after this many rounds a queue finishes such words.
MAX_ROUNDS = 256
SLICE_BYTES = 4 << 20
_NONE = np.int32(np.iinfo(np.int32).max)
_CHARACTERS = 0x110000


class PieceModel:
    """The pieces of a SentencePiece BPE model as arrays.

    A symbol is a piece's id, or the vocabulary's size plus the code point for a
    character that is no piece. Of two pairs, the one of lower rank merges first.
    """

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        if model.normalize("ﬁ  　x ") != f"{SPACE}ﬁ{SPACE * 2}　x{SPACE}":
            raise ValueError(f"{path} changes texts before it cuts them; only models that keep them are supported")
        self.size = model.get_piece_size()
        plain = lambda i: not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))
        ids = {model.id_to_piece(i): i for i in range(self.size) if plain(i)}
        symbol = lambda text: ids.get(text, self.size + ord(text) if len(text) == 1 else None)
        levels = {score: rank for rank, score in enumerate(sorted({model.get_score(i) for i in ids.values()}, reverse=True))}

        found = {}
        #: Whether a piece goes on after a character, or before it, and whether a space may follow it in a piece.
        self.goes_on, self.follows, self.before_space = (np.zeros(_CHARACTERS, dtype=bool) for _ in range(3))
        for piece, i in ids.items():
            points = [ord(c) for c in piece]
            self.goes_on[points[:-1]] = self.follows[points[1:]] = True
            self.before_space[[a for a, b in zip(points, points[1:]) if b == ord(SPACE)]] = True
            for cut in range(1, len(piece)):
                left, right = symbol(piece[:cut]), symbol(piece[cut:])
                if left is not None and right is not None:
                    found[left << 32 | right] = levels[model.get_score(i)], i
        keys = sorted(found)
        self.keys = np.array([*keys, np.iinfo(np.int64).max], dtype=np.int64)
        self.ranks = np.array([*(found[k][0] for k in keys), _NONE], dtype=np.int32)
        self.made = np.array([*(found[k][1] for k in keys), -1], dtype=np.int32)
        single = sorted((ord(p), i) for p, i in ids.items() if len(p) == 1)
        self.points, self.point_ids = (np.array(c, dtype=np.int32) for c in zip(*single, strict=True))
        self.byte_ids = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)], dtype=np.int32)

        self.surfaces = [model.id_to_piece(i).replace(SPACE, " ").encode() if plain(i) else b"" for i in range(self.size)]
        self.surfaces[model.unk_id()] = model.decode([model.unk_id()]).encode()
        for byte, i in enumerate(self.byte_ids.tolist()):
            if model.is_byte(i):
                self.surfaces[i] = bytes([byte])
        self.opening = np.array([plain(i) and model.id_to_piece(i).startswith(SPACE) for i in range(self.size)])
        self.silent = np.array([model.is_control(i) for i in range(self.size)])

    def pairs(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and result of each pair of symbols; pairs that make no piece have the rank ``_NONE``."""
        keys = left.astype(np.int64) << 32 | right
        at = np.searchsorted(self.keys, keys)
        at = np.where(self.keys[at] == keys, at, len(self.keys) - 1)
        return self.ranks[at], self.made[at]

    def symbols(self, points: np.ndarray) -> np.ndarray:
        """The symbol of each character."""
        at = np.minimum(np.searchsorted(self.points, points), len(self.points) - 1)
        return np.where(self.points[at] == points, self.point_ids[at], self.size + points).astype(np.int32)


def _one_by_one(symbols: list[int], model: PieceModel) -> list[int]:
    """Merge a single word pair by pair, the best and leftmost first."""
    size = len(symbols)
    after, before = list(range(1, size + 1)), list(range(-1, size - 1))
    ranks, made = model.pairs(np.array(symbols[:-1]), np.array(symbols[1:]))
    known = dict(zip(zip(symbols[:-1], symbols[1:]), zip(ranks.tolist(), made.tolist())))
    queue = [(known[pair][0], i, *pair) for i, pair in enumerate(zip(symbols[:-1], symbols[1:])) if known[pair][0] < _NONE]
    heapq.heapify(queue)
    while queue:
        _, i, left, right = heapq.heappop(queue)
        j = after[i]
        if symbols[i] != left or j == size or symbols[j] != right:
            continue
        symbols[i], symbols[j], after[i] = known[left, right][1], -1, after[j]
        if after[i] < size:
            before[after[i]] = i
        for a, b in ((before[i], i), (i, after[i])):
            if a >= 0 and b < size:
                pair = symbols[a], symbols[b]
                if pair not in known:
                    known[pair] = tuple(int(c[0]) for c in model.pairs(np.array(pair[:1]), np.array(pair[1:])))
                if known[pair][0] < _NONE:
                    heapq.heappush(queue, (known[pair][0], a, *pair))
    return [s for s in symbols if s >= 0]


def _chosen(symbols: np.ndarray, word: np.ndarray, rank: np.ndarray, made: np.ndarray, best: np.ndarray, model: PieceModel) -> np.ndarray:
    """Left ends of the pairs to merge in this round.

    They are a word's pairs of best rank that don't overlap, from the left. A merge
    can make a pair that is as good or better and would come before the next of
    them; the word's further pairs then wait for the next round.
    """
    at = np.flatnonzero(rank == best)
    order = np.arange(len(at))
    chained = np.zeros(len(at), dtype=bool)
    chained[1:] = at[1:] == at[:-1] + 1
    at = at[(order - np.maximum.accumulate(np.where(chained, 0, order))) % 2 == 0]
    left, right = at - 1, np.minimum(at + 2, len(word) - 1)
    touching = np.zeros(len(at), dtype=bool)
    touching[1:] = at[1:] == at[:-1] + 2
    behind = np.where(touching, made[at - 2], symbols[left])
    better = (model.pairs(behind, made[at])[0] <= best[at]) & (left >= 0) & (word[left] == word[at])
    better |= (model.pairs(made[at], symbols[right])[0] <= best[at]) & (word[right] == word[at]) & (right == at + 2)
    earlier = np.cumsum(better) - better
    first = np.flatnonzero(np.diff(word[at], prepend=-1))
    return at[earlier == np.repeat(earlier[first], np.diff(np.append(first, len(at))))]


def merge_words(points: np.ndarray, sizes: np.ndarray, model: PieceModel) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all words in a row and their number by word, from the words' characters."""
    symbols, word = model.symbols(points), np.repeat(np.arange(len(sizes)), sizes)
    rank, made = np.full(len(symbols), _NONE), np.full(len(symbols), -1, dtype=np.int32)
    changed, done = np.arange(len(symbols)), [(word[:0], symbols[:0])]
    for round_ in range(MAX_ROUNDS + 1):
        rank[changed] = _NONE
        changed = changed[changed < len(symbols) - 1]
        changed = changed[word[changed] == word[changed + 1]]
        rank[changed], made[changed] = model.pairs(symbols[changed], symbols[changed + 1])
        if not len(symbols):
            break
        first = np.flatnonzero(np.diff(word, prepend=-1))
        best = np.repeat(np.minimum.reduceat(rank, first), np.diff(np.append(first, len(word))))
        live = best < _NONE
        done.append((word[~live], symbols[~live]))
        symbols, word, rank, made, best = (c[live] for c in (symbols, word, rank, made, best))
        if not len(symbols) or round_ == MAX_ROUNDS:
            break
        at = _chosen(symbols, word, rank, made, best, model)
        symbols[at] = made[at]
        keep = np.ones(len(symbols), dtype=bool)
        keep[at + 1] = False
        place = np.cumsum(keep) - 1
        symbols, word, rank, made = (c[keep] for c in (symbols, word, rank, made))
        near = np.zeros(len(symbols), dtype=bool)
        near[place[at]] = near[np.maximum(place[at] - 1, 0)] = True
        changed = np.flatnonzero(near)
    edges = np.flatnonzero(np.diff(word, prepend=-1, append=-1))
    for start, stop in zip(edges[:-1], edges[1:], strict=True):
        ids = np.array(_one_by_one(symbols[start:stop].tolist(), model), dtype=np.int32)
        done.append((np.full(len(ids), word[start]), ids))

    word, ids = (np.concatenate(c) for c in zip(*done, strict=True))
    order = np.argsort(word, kind="stable")
    word, ids = word[order], ids[order]
    # Characters without a piece are spelled in bytes.
    strange, which = np.unique(ids[ids >= model.size], return_inverse=True)
    spelled = [chr(s - model.size).encode() for s in strange.tolist()]
    width = np.ones(len(ids), dtype=np.int64)
    width[ids >= model.size] = np.array([len(s) for s in spelled], dtype=np.int64)[which]
    out = np.repeat(ids, width)
    out[out >= model.size] = model.byte_ids[np.frombuffer(b"".join([spelled[w] for w in which.tolist()]), dtype=np.uint8)]
    return out, np.bincount(word, width, minlength=len(sizes)).astype(np.int64)


def cut_words(texts: pa.Array, model: PieceModel) -> pa.ListArray:
    """Texts with their opening space as lists of words that no piece of the vocabulary crosses."""
    texts = texts.cast(pa.large_string()).fill_null("")
    opening = pc.if_else(pc.equal(pc.binary_length(texts), 0), pa.scalar("", texts.type), pa.scalar(" ", texts.type))
    texts = pc.binary_join_element_wise(opening, texts, pa.scalar("", texts.type))
    _, bounds, data = texts.buffers()
    bounds = np.frombuffer(bounds, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = (data or pa.py_buffer(b""))[int(bounds[0]) : int(bounds[-1])]
    bounds, data = bounds - bounds[0], pa.py_buffer(data.to_pybytes())
    points = np.frombuffer(data.to_pybytes().decode().replace(" ", SPACE).encode("utf-32-le"), dtype=np.int32)
    places = np.flatnonzero((np.frombuffer(data, dtype=np.uint8) & 0xC0) != 0x80)
    a, b = points[:-1], points[1:]
    apart = ~model.goes_on[a] | ~model.follows[b] | ((b == ord(SPACE)) & ~model.before_space[a])
    starts = np.zeros(int(bounds[-1]) + 1, dtype=bool)
    starts[places[1:][apart]] = starts[bounds] = True
    cuts = np.flatnonzero(starts)
    words = pa.Array.from_buffers(pa.large_string(), len(cuts) - 1, [None, pa.py_buffer(cuts), data])
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(cuts, bounds).astype(np.int32)), words)


def word_encoder(model: PieceModel):
    """Function for the ids of distinct words."""

    def merged(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        points = np.frombuffer("".join(words.to_pylist()).replace(" ", SPACE).encode("utf-32-le"), dtype=np.int32)
        return merge_words(points, np.asarray(pc.utf8_length(words)), model)

    return remembering(merged)


def encode(text: Column, model: PieceModel) -> Column:
    """Token ids of whole texts, without ids for begin and end. NULL and empty texts have none."""

    encode_words = word_encoder(model)

    @F.arrow_udf(ArrayType(IntegerType()))
    def ids(texts: pa.Array) -> pa.Array:
        parts = [ids_of_pieces(cut_words(part, model), encode_words) for _, part in slices(texts, SLICE_BYTES)]
        return pa.concat_arrays([pa.array([], pa.list_(pa.int32())), *parts])

    return ids(text)


def decode(ids: Column, model: PieceModel) -> Column:
    """The text that token ids stand for; NULL gives an empty text.

    The space that encoding puts before a text is left out. Bytes that are no
    UTF-8 become U+FFFD, one for each byte.
    """
    sizes = np.array([len(s) for s in model.surfaces], dtype=np.int64)
    data, starts = np.frombuffer(b"".join(model.surfaces), dtype=np.uint8), np.cumsum(sizes) - sizes
    opening, silent = model.opening, model.silent

    def text_of(row: np.ndarray) -> str:
        counts = sizes[row]
        ends = np.cumsum(counts)
        source = np.repeat(starts[row] - ends + counts, counts) + np.arange(ends[-1] if len(ends) else 0)
        said = row[~silent[row]][:1]
        text = data[source].tobytes()[int(len(said) > 0 and opening[said[0]]) :]
        return re.sub("[\udc80-\udcff]", "�", text.decode("utf-8", "surrogateescape"))

    @F.arrow_udf(StringType())
    def texts(ids: pa.Array) -> pa.Array:
        return pa.array([text_of(row.values.to_numpy()) if row.is_valid else "" for row in ids], pa.string())

    return texts(ids)
