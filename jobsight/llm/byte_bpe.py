"""Byte-level BPE: texts to token ids and back.

A text is cut into pieces by the vocabulary's split pattern, inside Spark's own
engine. The distinct pieces of a batch are merged together: pairs wait in one
queue per merge rank, and a hierarchical bitmap of the ranks in use finds the next
one by two find-first-set steps. Positions in a queue that an earlier merge has
changed are skipped. The work grows with the bytes, however long a piece is.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType

#: The published split pattern of the rank files: contractions, then letters, digits and
#: other marks with one leading space, then white space.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{IsWhite_Space}\p{L}\p{N}]+"
    r"|\p{IsWhite_Space}+(?!\P{IsWhite_Space})|\p{IsWhite_Space}+"
)

#: Pieces that are encoded at a time, and pieces whose ids a task remembers.
SLICE_PIECES = 1 << 20
KNOWN_PIECES = 1 << 19


def load_ranks(spark: SparkSession, path: str) -> dict[bytes, int]:
    """Token bytes and their ranks from a file of base64 tokens with ranks."""
    if os.path.exists(path):
        with open(path, "rb") as file:
            lines = file.read().splitlines()
    else:
        lines = [r[0].encode() for r in spark.read.text(path).collect()]
    return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


class PairRanks:
    """Rank of the token that two neighbouring tokens make together, for whole arrays."""

    def __init__(self, ranks: dict[bytes, int]):
        found = {}
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    found[left << 32 | right] = rank
        keys = np.array(sorted(found), dtype=np.int64)
        self.keys = np.append(keys, np.iinfo(np.int64).max)
        self.ranks = np.array([found[k] for k in keys.tolist()] + [-1], dtype=np.int64)
        self.of_byte = np.array([ranks.get(bytes([b]), -1) for b in range(256)], dtype=np.int64)

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Ranks of the joined tokens, -1 where there is none."""
        keys = left << 32 | right
        at = np.searchsorted(self.keys, keys)
        return np.where(self.keys[at] == keys, self.ranks[at], -1)


class RankQueue:
    """Positions waiting to be merged, by rank, with a two-level bitmap of the ranks in use."""

    def __init__(self):
        self.waiting: dict[int, list[np.ndarray]] = {}
        self.blocks: dict[int, int] = {}
        self.top = 0

    def push(self, ranks: np.ndarray, positions: np.ndarray) -> None:
        positions, ranks = positions[ranks >= 0], ranks[ranks >= 0]
        if not len(ranks):
            return
        order = np.argsort(ranks, kind="stable")
        ranks, positions = ranks[order], positions[order]
        cuts = np.flatnonzero(np.diff(ranks, prepend=-1)).tolist()
        for rank, start, stop in zip(ranks[cuts].tolist(), cuts, [*cuts[1:], len(ranks)], strict=True):
            if rank in self.waiting:
                self.waiting[rank].append(positions[start:stop])
                continue
            self.waiting[rank] = [positions[start:stop]]
            self.blocks[rank >> 8] = self.blocks.get(rank >> 8, 0) | 1 << (rank & 255)
            self.top |= 1 << (rank >> 8)

    def pop(self) -> tuple[int, np.ndarray]:
        """The lowest rank in use and its positions in order."""
        high = (self.top & -self.top).bit_length() - 1
        bits = self.blocks[high]
        rank = high << 8 | (bits & -bits).bit_length() - 1
        self.blocks[high] = bits & (bits - 1)
        if not self.blocks[high]:
            self.top &= self.top - 1
        found = self.waiting.pop(rank)
        return rank, found[0] if len(found) == 1 else np.unique(np.concatenate(found))


def merge_pieces(pieces: pa.Array, pair_ranks: PairRanks) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all pieces in a row, and the number of ids of each piece.

    All pieces are merged side by side as one linked list that no pair crosses.
    The pair of lowest rank goes first, from left to right.
    """
    pieces = pieces.cast(pa.binary())
    lengths = np.asarray(pc.binary_length(pieces), dtype=np.int64)
    ends = np.cumsum(lengths)
    size = int(ends[-1]) if len(ends) else 0
    data = np.frombuffer(b"".join(pieces.to_pylist()), dtype=np.uint8)
    token = np.append(pair_ranks.of_byte[data], -1)
    after, before = np.arange(1, size + 2), np.arange(-1, size)
    joined = np.full(size + 1, -1, dtype=np.int64)
    joined[: max(size - 1, 0)] = pair_ranks(token[: max(size - 1, 0)], token[1:size])
    last = np.zeros(size + 1, dtype=bool)
    last[ends[lengths > 0] - 1] = True
    joined[last] = -1
    queue = RankQueue()
    queue.push(joined, np.arange(size + 1))
    while queue.top:
        rank, at = queue.pop()
        at = at[joined[at] == rank]
        if not len(at):
            continue
        chained = np.zeros(len(at), dtype=bool)
        chained[1:] = at[1:] == after[at[:-1]]
        if chained.any():
            order = np.arange(len(at))
            at = at[(order - np.maximum.accumulate(np.where(chained, 0, order))) % 2 == 0]
        right = after[at]
        token[at], last[at], joined[right], token[right] = rank, last[right], -1, -1
        after[at] = after[right]
        before[after[at]] = at
        left = before[at]
        touched = np.unique(np.concatenate([at[~last[at]], left[(left >= 0) & ~last[left]]]))
        joined[at] = -1
        joined[touched] = pair_ranks(token[touched], token[after[touched]])
        queue.push(joined[touched], touched)
    alive = np.flatnonzero(token[:size] >= 0)
    sizes = np.diff(np.searchsorted(alive, np.append(0, ends)))
    return token[alive], sizes


def ids_of_pieces(pieces: pa.ListArray, encode_distinct) -> pa.ListArray:
    """Ids of each list of pieces, joined. ``encode_distinct`` returns all ids in a row and their number by piece."""
    coded = pieces.flatten().dictionary_encode()
    flat, sizes = encode_distinct(coded.dictionary)
    which = coded.indices.to_numpy()
    counts = sizes[which]
    ends = np.concatenate([[0], np.cumsum(counts)])
    source = np.repeat((np.cumsum(sizes) - sizes)[which] - ends[:-1], counts) + np.arange(ends[-1])
    bounds = np.concatenate([[0], np.cumsum(np.asarray(pieces.value_lengths().fill_null(0)), dtype=np.int64)])
    return pa.ListArray.from_arrays(pa.array(ends[bounds].astype(np.int32)), pa.array(flat.astype(np.int32)[source]))


def remembering(encode_distinct, most: int = KNOWN_PIECES):
    """``encode_distinct`` for one task after another slice: pieces that it saw before are looked up.

    What is remembered is bounded by ``most`` pieces and starts anew beyond that.
    """
    known: list = []

    def look_up(pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        pieces = pieces.cast(pa.large_string())
        if not known:
            known.extend([pieces[:0], *encode_distinct(pieces[:0])])
        seen, flat, sizes = known
        place = pc.index_in(pieces, value_set=seen)
        new = pieces.filter(place.is_null())
        new_flat, new_sizes = encode_distinct(new)
        place = np.array(place.fill_null(-1))
        place[place < 0] = len(seen) + np.arange(len(new))
        flat, sizes = np.concatenate([flat, new_flat]), np.concatenate([sizes, new_sizes])
        known[:] = [pa.concat_arrays([seen, new]), flat, sizes] if len(sizes) <= most else [new, new_flat, new_sizes]
        count = sizes[place]
        ends = np.cumsum(count)
        return flat[np.repeat((np.cumsum(sizes) - sizes)[place] - ends + count, count) + np.arange(ends[-1] if len(ends) else 0)], count

    return look_up


def list_slices(lists: pa.ListArray, most: int = SLICE_PIECES) -> Iterator[pa.ListArray]:
    """Runs of whole rows with at most ``most`` values in all; a longer row stands alone."""
    ends = np.cumsum(np.asarray(lists.value_lengths().fill_null(0)), dtype=np.int64)
    at = 0
    while at < len(lists):
        end = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + most, side="right")))
        yield lists.slice(at, end - at)
        at = end


def split_pieces(text: Column) -> Column:
    """Pieces of a text by the split pattern; NULL counts as empty."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(SPLIT_PATTERN), F.lit(0))


def piece_encoder(ranks: dict[bytes, int]) -> Callable[[pa.ListArray], pa.ListArray]:
    """Token ids of lists of pieces, for functions that work on Arrow columns inside a task."""
    pair_ranks = PairRanks(ranks)
    encode_distinct = remembering(lambda distinct: merge_pieces(distinct, pair_ranks))
    return lambda pieces: ids_of_pieces(pieces, encode_distinct)


def encode(text: Column, ranks: dict[bytes, int]) -> Column:
    """Token ids of whole texts, without special tokens. NULL and empty texts have none."""
    ids_of = piece_encoder(ranks)

    @F.arrow_udf(ArrayType(IntegerType()))
    def merged(pieces: pa.Array) -> pa.Array:
        return pa.concat_arrays([pa.array([], pa.list_(pa.int32())), *map(ids_of, list_slices(pieces))])

    return merged(split_pieces(text))


def decode(ids: Column, ranks: dict[bytes, int]) -> Column:
    """Bytes that the token ids stand for; NULL gives no bytes."""
    size = max(ranks.values(), default=-1) + 1
    tokens = [b""] * size
    for token, rank in ranks.items():
        tokens[rank] = token
    sizes = np.array([len(t) for t in tokens], dtype=np.int64)
    data, starts = np.frombuffer(b"".join(tokens), dtype=np.uint8), np.cumsum(sizes) - sizes

    @F.arrow_udf(BinaryType())
    def joined(ids: pa.Array) -> pa.Array:
        out = []
        for row in ids:
            row = row.values.to_numpy() if row.is_valid else np.empty(0, dtype=np.int32)
            counts = sizes[row]
            ends = np.cumsum(counts)
            source = np.repeat(starts[row] - ends + counts, counts) + np.arange(ends[-1] if len(ends) else 0)
            out.append(data[source].tobytes())
        return pa.array(out, pa.binary())

    return joined(ids)
