"""Document log-probabilities from a lattice of subword pieces.

A word's probability is summed over all ways to cut it into pieces of an existing
vocabulary, by a forward recursion in log space. Piece scores start from the
vocabulary's ranks and are re-estimated over all distinct training words, a few
times over, so that each word teaches as much as any other. Words
seen in training also have an edge of their own across the lattice, weighted by
their count, and the pieces share the mass left for unseen words (Witten-Bell).
Texts repeat their own words, so each word is also guessed from the words before
it in its text; that guess weighs more the fewer of those were new.

Corpus counts never gather in one place: documents are kept in chunks, each chunk
asks for the counts of its distinct words, and the answers come back by a join.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobsight.llm.tables import saved
from jobsight.llm.words import Words, find_words, slices, spans

CHUNK_BYTES = 16 << 20
LEARNING_ROUNDS = 3
NEW_WORD_WEIGHT = 5.0
_END = 1
_NEVER = -1e30
_SCORES = (
    "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
)


class Pieces:
    """Pieces of a vocabulary with natural-log scores, looked up for all spans of some bytes at once."""

    def __init__(self, ranks: dict[bytes, int]):
        order = sorted(ranks, key=ranks.get)
        data = np.frombuffer(b"".join(order), dtype=np.uint8).astype(np.uint64) + np.uint64(1)
        stop = np.cumsum([len(p) for p in order])
        hashes = spans(data, np.append(0, stop[:-1]), stop)
        by_hash = np.argsort(hashes)
        self.hashes, self.lengths = hashes[by_hash], np.diff(stop, prepend=0)[by_hash]
        scores = -np.log(np.arange(len(order)) + 2.0)
        self.scores = (scores - np.log(np.exp(scores).sum() * 2))[by_hash]
        self.stop = np.log(0.5)
        self.longest = int(self.lengths.max())
        self.maybe = np.zeros(1 << 20, dtype=bool)
        self.maybe[(self.hashes >> np.uint64(44)).astype(np.int64)] = True

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Place of each hash among the pieces, -1 for spans that are none."""
        out = np.full(len(hashes), -1, dtype=np.int32)
        at = np.flatnonzero(self.maybe[(hashes >> np.uint64(44)).astype(np.int64)])
        place = np.minimum(np.searchsorted(self.hashes, hashes[at]), len(self.hashes) - 1)
        out[at] = np.where(self.hashes[place] == hashes[at], place, -1)
        return out

    def learn(self, counts: np.ndarray, words: float) -> None:
        """Scores from expected piece counts and the number of words they came from."""
        total = np.log(counts.sum() + 0.5 * len(counts) + words + 1)
        self.scores, self.stop = np.log(counts + 0.5) - total, np.log(words + 1) - total


class Lattice:
    """All pieces within some distinct words, and the recursions over them.

    Row ``p`` of ``forward`` belongs to position p of every word; words are
    ordered by length, so those that reach a position are always the last ones.
    """

    def __init__(self, pieces: Pieces, data: np.ndarray, start: np.ndarray, stop: np.ndarray):
        self.pieces, size = pieces, stop - start
        self.order = np.argsort(size, kind="stable")
        self.size = size[self.order]
        self.start = np.cumsum(self.size) - self.size
        source = np.repeat(start[self.order] - self.start, self.size) + np.arange(self.size.sum())
        own = data[source].astype(np.uint64) + np.uint64(1)
        # Pieces of each length are only looked up in the words that are long enough, which come last.
        self.found, self.skipped = [], []
        for length in range(1, min(pieces.longest, int(self.size.max(initial=0))) + 1):
            first = int(self.start[np.searchsorted(self.size, length)])
            at = np.arange(first, len(own) - length + 1)
            self.found.append(pieces.find(spans(own, at, at + length)))
            self.skipped.append(first)

    def _edges(self, end: int):
        """Pieces that end at position ``end``, by length: their words, counted from the last, the length and the pieces."""
        first = int(np.searchsorted(self.size, end))
        for length in range(1, min(end, self.pieces.longest) + 1):
            piece = self.found[length - 1][self.start[first:] + end - length - self.skipped[length - 1]]
            at = np.flatnonzero(piece >= 0)
            if len(at):
                yield at - len(piece), length, piece[at]

    def forward(self) -> tuple[np.ndarray, list[np.ndarray]]:
        """Log-probability of each word (in the order given) and the partial sums by position."""
        rows = [np.zeros(len(self.size))]
        for end in range(1, int(self.size.max(initial=0)) + 1):
            total = np.full(len(self.size) - int(np.searchsorted(self.size, end)), _NEVER)
            for words, length, piece in self._edges(end):
                total[words] = np.logaddexp(total[words], rows[end - length][words] + self.pieces.scores[piece])
            rows.append(total)
        out = np.empty(len(self.size))
        ends = np.array([rows[n][i - len(self.size)] for i, n in enumerate(self.size.tolist())])
        out[self.order] = ends + self.pieces.stop
        return out, rows

    def expected_counts(self) -> np.ndarray:
        """Expected use of every piece when each word occurs once."""
        total, rows = self.forward()
        total = total[self.order] - self.pieces.stop
        longest = len(rows) - 1
        back = [np.full(len(r), _NEVER) for r in rows]
        counts = np.zeros(len(self.pieces.scores))
        for end in range(longest, 0, -1):
            whole = int(np.searchsorted(self.size, end + 1) - np.searchsorted(self.size, end))
            back[end][:whole] = 0.0
            for words, length, piece in self._edges(end):
                source = back[end - length]
                step = back[end][words] + self.pieces.scores[piece]
                counts += np.bincount(piece, np.exp(rows[end - length][words] + step - total[words]), minlength=len(counts))
                source[words] = np.logaddexp(source[words], step)
        return counts


def _distinct(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct word hashes, one occurrence of each, and the distinct word of every word."""
    return np.unique(words.hashes, return_index=True, return_inverse=True)


def _earlier(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """For each word: how often it occurred before in its text, and the number of distinct words before it."""
    text, at = words.texts(), np.arange(len(words.hashes))
    order = np.argsort(words.hashes, kind="stable")
    ranked, owner = words.hashes[order], text[order]
    new = np.ones(len(order), dtype=bool)
    new[1:] = (ranked[1:] != ranked[:-1]) | (owner[1:] != owner[:-1])
    same = np.empty(len(order), dtype=np.int64)
    same[order] = at - np.maximum.accumulate(np.where(new, at, 0))
    distinct = np.append(0, np.cumsum(same == 0))
    return same, distinct[:-1] - distinct[words.first[text]]


def _documents(packed: pa.Scalar) -> tuple[pa.Array, np.ndarray, pa.Array]:
    """Ids, whether they are held out, and texts of a chunk's documents."""
    docs = pa.ipc.open_stream(packed.as_buffer()).read_next_batch()
    return docs.column(0), docs.column(1).to_numpy(zero_copy_only=False), pc.ascii_lower(docs.column(2).fill_null(""))


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    number = TaskContext.get().partitionId() << 32
    for batch in batches:
        for at, part in slices(batch.column(2), CHUNK_BYTES):
            docs = batch.slice(at, len(part))
            packed = pa.BufferOutputStream()
            with pa.ipc.new_stream(packed, docs.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
                stream.write_batch(docs)
            columns = [pa.array([number], pa.int64()), pa.array([packed.getvalue().to_pybytes()], pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["chunk", "docs"])
            number += 1


def _spellings(words: Words, one: np.ndarray) -> pa.Array:
    """Bytes of some words."""
    size = words.stop[one] - words.start[one]
    ends = np.cumsum(size)
    data = words.data[np.repeat(words.start[one] - ends + size, size) + np.arange(ends[-1] if len(ends) else 0)]
    bounds = np.append(0, ends).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(size), [None, pa.py_buffer(bounds), pa.py_buffer(data)])


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct words of each chunk's training documents with their counts, the end among them."""
    for batch in batches:
        for i in range(len(batch)):
            _, held, texts = _documents(batch.column("docs")[i])
            hashes, times, spellings = [np.array([_END], dtype=np.uint64)], [np.array([(~held).sum()])], [pa.array([b""], pa.binary())]
            for _, part in slices(texts.filter(pa.array(~held))):
                words = find_words(part)
                found, one, which = _distinct(words)
                hashes.append(found)
                times.append(np.bincount(which, minlength=len(found)))
                spellings.append(_spellings(words, one))
            found, one, which = np.unique(np.concatenate(hashes), return_index=True, return_inverse=True)
            counts = np.bincount(which, np.concatenate(times)).astype(np.int64)
            columns = [pa.concat_arrays(spellings).take(pa.array(one)), pa.array(counts)]
            yield pa.RecordBatch.from_arrays(columns, ["spelling", "n"])


def _bytes_of(spellings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of some spellings and the bounds between them."""
    spellings = spellings.cast(pa.large_binary())
    _, bounds, data = spellings.buffers()
    return np.frombuffer(data or b"", dtype=np.uint8), np.frombuffer(bounds, dtype=np.int64)[spellings.offset : spellings.offset + len(spellings) + 1]


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spellings and counts with the hash of each word; the empty spelling is the end."""
    for batch in batches:
        data, bounds = _bytes_of(batch.column(0))
        data, bounds = data[bounds[0] : bounds[-1]].astype(np.uint64) + np.uint64(1), bounds - bounds[0]
        hashes = np.where(np.diff(bounds) == 0, np.uint64(_END), spans(data, bounds[:-1], bounds[1:]))
        yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), *batch.columns], ["word", "spelling", "n"])


def _questions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct words of each chunk with their places in order; the end comes last."""
    for batch in batches:
        for i in range(len(batch)):
            found = np.append(_distinct_hashes(_documents(batch.column("docs")[i])[2]).view(np.int64), _END)
            chunk = np.full(len(found), batch.column("chunk")[i].as_py())
            columns = [pa.array(c) for c in (chunk, np.arange(len(found), dtype=np.int32), found)]
            yield pa.RecordBatch.from_arrays(columns, ["chunk", "place", "word"])


def _piece_counts(pieces: Pieces):
    """Expected piece counts over distinct training words; the number of words has the piece -1."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, types = np.zeros(len(pieces.scores)), 0
        for batch in batches:
            data, bounds = _bytes_of(batch.column(0))
            total += Lattice(pieces, data, bounds[:-1], bounds[1:]).expected_counts()
            types += len(batch)
        used = np.flatnonzero(total)
        columns = [pa.array(np.append(used, -1)), pa.array(np.append(total[used], types))]
        yield pa.RecordBatch.from_arrays(columns, ["piece", "n"])

    return count


def _log_sum(counts: np.ndarray, weight: np.ndarray | int, logs: np.ndarray) -> np.ndarray:
    """Logarithm of ``counts + weight * exp(logs)``, also where the exponential is too small for a float."""
    with np.errstate(divide="ignore"):
        return np.logaddexp(np.log(counts), np.log(weight) + logs)


def _distinct_hashes(texts: pa.Array) -> np.ndarray:
    """Hashes of the distinct words of all texts, in order."""
    return np.unique(np.concatenate([np.empty(0, dtype=np.uint64), *(np.unique(find_words(part).hashes) for _, part in slices(texts))]))


def _score(pieces: Pieces, tokens: int, distinct: int):
    def score_slice(texts: pa.Array, known: np.ndarray, counts: np.ndarray, spelled: np.ndarray) -> list[np.ndarray]:
        """Columns for some documents of a chunk, whose distinct words ``known`` have these counts and spelling scores."""
        words = find_words(texts)
        found, one, which = _distinct(words)
        place = np.append(np.searchsorted(known, found), len(known))
        new = np.flatnonzero(np.isnan(spelled[place[:-1]]))
        if len(new):
            spelled[place[new]] = Lattice(pieces, words.data, words.start[one[new]], words.stop[one[new]]).forward()[0]
        counts, spelled = counts[place], spelled[place]
        base = np.log10((counts + 0.5) / (tokens + 0.5 * (distinct + 1)))
        model = _log_sum(counts, max(distinct, 1), spelled) - np.log(tokens + max(distinct, 1))
        text, docs, size = words.texts(), len(texts), np.diff(words.first)
        add = lambda values: np.bincount(text, values[which], minlength=docs) + values[-1]

        same, new = _earlier(words)
        before, new = np.arange(len(text)) - words.first[text], new * NEW_WORD_WEIGHT
        opening = before == 0
        guess = _log_sum(same, np.where(opening, 1, new), model[which]) - np.log(np.where(opening, 1, before + new))
        unlike = NEW_WORD_WEIGHT * np.bincount(text, same == 0, minlength=docs)
        end = model[-1] + np.log(np.where(size == 0, 1, unlike) / np.where(size == 0, 1, size + unlike))
        return [size + 1, add((counts > 0).astype(float)).astype(np.int64), np.full(docs, tokens, dtype=np.int64), add(base), (np.bincount(text, guess, minlength=docs) + end) / np.log(10)]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                ids, held, texts = _documents(batch.column("docs")[i])
                known = _distinct_hashes(texts)
                counts, spelled = np.zeros(len(known) + 1), np.full(len(known) + 1, np.nan)
                places, times = (batch.column(c)[i] for c in ("places", "times"))
                if places.is_valid:
                    counts[places.values.to_numpy()] = times.values.to_numpy()
                # Training texts all have an end; without any, it is as likely as the end of a word.
                spelled[-1] = -np.inf if tokens else pieces.stop
                for at, part in slices(texts):
                    columns = [ids.slice(at, len(part)), pa.array(held[at : at + len(part)]), *map(pa.array, score_slice(part, known, counts, spelled))]
                    yield pa.RecordBatch.from_arrays(columns, [c.split()[0] for c in _SCORES.split(", ")])

    return score


def score_documents(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Log10 probability of every document under the model and under plain word counts.

    ``docs`` has ``doc_id``, ``text`` and ``held_out``; the model learns from rows
    where ``held_out`` is false or NULL. Words are runs of bytes other than ASCII
    white space with A-Z in lower case; each document also has one end, counted as
    a token. ``base_score`` adds log10((c + 0.5) / (N + 0.5 * (V + 1))) over the
    tokens, with the token's training count c, N training tokens and V distinct
    ones. NULL is an empty text; rows that repeat are scored and counted as often.
    """
    pieces = Pieces(ranks)
    source = docs.select("doc_id", F.coalesce("held_out", F.lit(False)).alias("held_out"), "text")
    chunks = saved(source.mapInArrow(_chunks, "chunk long, docs binary"), "lm-chunks")
    words = chunks.mapInArrow(_word_counts, "spelling binary, n long").groupBy("spelling").agg(F.sum("n").alias("n")).where("n > 0")
    counts = saved(words.mapInArrow(_hashed, "word long, spelling binary, n long"), "lm-words")
    tokens, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()

    for _ in range(LEARNING_ROUNDS):
        used = counts.where(F.col("word") != _END).select("spelling").mapInArrow(_piece_counts(pieces), "piece long, n double")
        used = used.groupBy("piece").agg(F.sum("n").alias("n")).toArrow()
        expected = np.zeros(len(pieces.scores) + 1)
        expected[used.column("piece").to_numpy()] = used.column("n").to_numpy()
        pieces.learn(expected[:-1], expected[-1])

    questions = chunks.mapInArrow(_questions, "chunk long, place int, word long")
    # Both lists are gathered row by row, so they are in the same order; plain numbers take less room than structs.
    answers = questions.join(counts.select("word", "n"), "word").groupBy("chunk").agg(F.collect_list("place").alias("places"), F.collect_list("n").alias("times"))
    # Hashing the answers spares the texts a sort, which would write them to disk once more.
    return chunks.join(answers.hint("shuffle_hash"), "chunk", "left").mapInArrow(_score(pieces, tokens, distinct), _SCORES)
