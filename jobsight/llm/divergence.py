"""How the sources of a corpus differ in wording, language by language.

Each source and each language has a smoothed distribution over the language's
terms. Sources are compared with each other by the sum of (p - q)**2 / q over all
terms, and each source's most telling terms are those that it uses far more than
its language does.

The most telling terms come from a dominance skyband: a term that a source uses
more often, that is rarer in the language and earlier in the alphabet always
ranks ahead. Every partition keeps only terms with fewer than ``TOP_TERMS`` such
terms before them, and only these are valued and ranked. All arithmetic is exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from jobsight.llm.tables import saved
from jobsight.llm.words import slices

MIN_DOCUMENTS = 3
TOP_TERMS = 200
UNIT = 1_000_000_000
SLICE_BYTES = 8 << 20
#: Cells (terms times sources) that one comparison task holds.
BLOCK_CELLS = 1 << 17
LEFT_SOURCES = 256
_HELD_TERMS = 1 << 17
_TERM_BYTES = np.array([b >= 128 or chr(b).isalpha() for b in range(256)])


def _terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """The text of each term, its place in the dictionary, and the dictionary."""
    joined = pc.binary_join_element_wise(texts.cast(pa.large_string()), pa.scalar("", pa.large_string()), pa.scalar("\n", pa.large_string()))
    _, bounds, data = pc.ascii_lower(joined).buffers()
    bounds = np.frombuffer(bounds, dtype=np.int64)[: len(texts) + 1]
    inside = _TERM_BYTES[np.frombuffer(data or b"", dtype=np.uint8)[: bounds[-1]]]
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    # Terms and what lies between them take turns.
    pieces = pa.Array.from_buffers(pa.large_string(), max(len(edges) - 1, 0), [None, pa.py_buffer(edges), data])
    coded = pieces.dictionary_encode()
    owner = np.searchsorted(bounds, edges[0::2], side="right") - 1
    return owner, coded.indices.to_numpy()[0::2].astype(np.int64), coded.dictionary


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Terms of (lang, source, text) rows, counted by slice: occurrences and documents."""
    for batch in batches:
        for at, texts in slices(batch.column(2), SLICE_BYTES):
            owner, code, dictionary = _terms(texts)
            if not len(code):
                continue
            langs, sources = (batch.column(i).slice(at, len(texts)).dictionary_encode() for i in (0, 1))
            group = langs.indices.to_numpy().astype(np.int64) * len(sources.dictionary) + sources.indices.to_numpy()
            size = len(dictionary)
            seen = np.sort(owner * size + code)
            first = np.flatnonzero(np.diff(seen, prepend=-1))
            times = np.diff(np.append(first, len(seen)))
            keys = group[seen[first] // size] * size + seen[first] % size
            order = np.argsort(keys, kind="stable")
            keys, times = keys[order], times[order]
            first = np.flatnonzero(np.diff(keys, prepend=-1))
            columns = [
                langs.dictionary.take(pa.array(keys[first] // size // len(sources.dictionary))),
                sources.dictionary.take(pa.array(keys[first] // size % len(sources.dictionary))),
                dictionary.take(pa.array(keys[first] % size)).cast(pa.string()),
                pa.array(np.add.reduceat(times, first)),
                pa.array(np.diff(np.append(first, len(keys)))),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "source", "term", "n", "docs"])


def skyband(n: np.ndarray, total: np.ndarray, place: np.ndarray, k: int) -> np.ndarray:
    """Positions of the points with fewer than ``k`` others of higher or equal n, lower or equal total and lower place.

    Points are visited so that those ahead come first; it is enough to compare
    each with the points kept so far, as these hold ``k`` of any larger number.
    """
    order = np.lexsort((place, total, -n))
    kept = order[:0]
    for at in range(0, len(order), 256):
        new = order[at : at + 256]
        against = np.concatenate([kept, new])
        ahead = (n[against][:, None] >= n[new]) & (total[against][:, None] <= total[new]) & (place[against][:, None] < place[new])
        kept = np.concatenate([kept, new[ahead.sum(axis=0) < k]])
    return kept


def _partition_skyband(k: int):
    """Keep the terms of each source in a partition that fewer than ``k`` others dominate."""

    def band(rows: pa.Table) -> pa.Table:
        place = np.empty(len(rows), dtype=np.int64)
        place[pc.sort_indices(rows.column("term")).to_numpy()] = np.arange(len(rows))
        langs, sources = (rows.column(c).combine_chunks().dictionary_encode() for c in ("lang", "source"))
        group = langs.indices.to_numpy().astype(np.int64) * len(sources.dictionary) + sources.indices.to_numpy()
        order = np.argsort(group, kind="stable")
        cuts = np.flatnonzero(np.diff(group[order], prepend=-1))
        n, total = rows.column("n").to_numpy(), rows.column("total").to_numpy()
        kept = [part[skyband(n[part], total[part], place[part], k)] for part in np.split(order, cuts[1:])]
        return rows.take(pa.array(np.concatenate(kept)))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, waiting = 0, []
        for batch in batches:
            if len(batch):
                waiting.append(batch)
            if sum(map(len, waiting)) >= 2 * held + _HELD_TERMS:
                rows = band(pa.Table.from_batches(waiting))
                held, waiting = len(rows), rows.to_batches()
        if waiting:
            yield from band(pa.Table.from_batches(waiting)).to_batches()

    return keep


def _shares(n: np.ndarray, size: int) -> np.ndarray:
    """1 + floor(UNIT * (n + 1) / size), digit by digit, so that large counts don't overflow."""
    whole, rest = np.divmod(n + 1, size)
    for _ in range(9):
        digit, rest = np.divmod(rest * 10, size)
        whole = whole * 10 + digit
    return whole + 1


def _compare_sources(terms: pa.Table, sources: pa.Table) -> pa.Table:
    """Sum of (p - q)**2 / q over some terms of a language, from each source on the left to every source."""
    names = sources.column("source").to_pylist()
    size = [n + v for n, v in zip(sources.column("size").to_pylist(), sources.column("terms").to_pylist(), strict=True)]
    counts = np.zeros((len(names), len(terms)), dtype=np.int64)
    if len(terms):
        used = terms.column("sources").combine_chunks()
        which = {name: i for i, name in enumerate(names)}
        row = np.array([which[s] for s in used.values.field("source").to_pylist()], dtype=np.int64)
        counts[row, np.repeat(np.arange(len(terms)), np.asarray(used.value_lengths()))] = used.values.field("n").to_numpy()
    shares = np.array([_shares(c, max(s, 1)) for c, s in zip(counts, size, strict=True)]).reshape(counts.shape)
    left = np.flatnonzero(sources.column("left").to_numpy(zero_copy_only=False))
    values = [((shares[i] - shares) ** 2 // shares).sum(axis=1) for i in left]
    lang = pa.array([sources.column("lang")[0].as_py()] * (len(left) * len(names)), pa.string())
    columns = [lang, pa.array([names[i] for i in left for _ in names], pa.string()), pa.array(names * len(left), pa.string())]
    return pa.Table.from_arrays([*columns, pa.array(np.concatenate(values) if values else [], pa.int64())], ["lang", "source", "item", "value"])


def _share(n: Column, size: Column) -> Column:
    """As ``_shares``, in decimals."""
    scaled = (n + 1).cast("decimal(20,0)") * F.lit(UNIT).cast("decimal(10,0)")
    return F.call_function("div", scaled, size.cast("decimal(20,0)")) + 1


def source_divergence(docs: DataFrame, least: int = MIN_DOCUMENTS, top: int = TOP_TERMS) -> DataFrame:
    """Sources of each language compared: ``lang``, ``source``, ``part``, ``item``, ``value``, ``rank``.

    Part ``pair`` lists every other source of the language, part ``term`` the
    ``top`` terms that the source uses more than its language does, both by
    falling value, equal ones in the order of their UTF-8 bytes. Terms are runs of
    letters A-Z in lower case and characters beyond ASCII; a language keeps those
    in ``least`` of its documents or more. NULL in ``text``, ``lang`` or
    ``source`` counts as ''. Sources without terms are compared like the others;
    rows that repeat count as often.
    """
    texts = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    counts = texts.mapInArrow(_count_terms, "lang string, source string, term string, n long, docs long")
    counts = counts.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    terms = counts.groupBy("lang", "term").agg(
        F.sum("n").alias("total"), F.sum("docs").alias("docs"), F.collect_list(F.struct("source", "n")).alias("sources")
    )
    terms = saved(terms.where(F.col("docs") >= least).drop("docs"), "divergence-terms")

    languages = terms.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("total").alias("lang_size"))
    used = terms.select("lang", F.explode("sources").alias("s")).groupBy("lang", F.col("s.source").alias("source")).agg(F.sum("s.n").alias("size"))
    groups = texts.select("lang", "source").distinct().join(used, ["lang", "source"], "left").join(languages, "lang", "left")
    groups = saved(groups.na.fill(0, ["size", "terms", "lang_size"]), "divergence-sources")

    # Sources per language and terms per language set how many tasks share the comparison.
    most = groups.groupBy("lang").agg((F.count("*") * F.max("terms")).alias("cells")).agg(F.max("cells")).first()[0] or 0
    blocks = -(-most // BLOCK_CELLS) or 1
    place = F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1
    last = F.count("*").over(Window.partitionBy("lang")) - 1
    part = lambda of: F.floor(of / LEFT_SOURCES).cast("int")
    numbered = groups.select("lang", "source", "size", "terms", part(place).alias("own"), part(last).alias("last"))
    numbered = numbered.withColumn("part", F.explode(F.sequence(F.lit(0), "last")))
    numbered = numbered.withColumns({"left": F.col("own") == F.col("part"), "block": F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))})
    dealt = terms.join(numbered.select("lang", "last").distinct(), "lang").withColumn("part", F.explode(F.sequence(F.lit(0), "last")))
    dealt = dealt.select("lang", "part", F.pmod(F.xxhash64("term"), F.lit(blocks)).cast("int").alias("block"), "sources")
    keys = ["lang", "part", "block"]
    compared = dealt.groupBy(*keys).cogroup(numbered.groupBy(*keys)).applyInArrow(_compare_sources, "lang string, source string, item string, value long")
    pairs = compared.where("source <> item").groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))

    each = terms.select("lang", "term", "total", F.explode("sources").alias("s")).select("lang", "s.source", "term", "s.n", "total")
    telling = each.mapInArrow(_partition_skyband(top), each.schema).join(groups, ["lang", "source"])
    telling = telling.select(
        "lang", "source", F.col("term").alias("item"),
        _share(F.col("n"), F.col("size") + F.col("terms")).alias("p"),
        _share(F.col("total"), F.col("lang_size") + F.col("terms")).alias("q"),
    )
    telling = telling.where("p > q").select("lang", "source", "item", F.expr("(p - q) * (p - q) div q").alias("value"))

    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    columns = lambda name: ["lang", "source", F.lit(name).alias("part"), "item", "value", "rank"]
    ranked = telling.withColumn("rank", rank).where(F.col("rank") <= top).select(columns("term"))
    return pairs.withColumn("rank", rank).select(columns("pair")).union(ranked)
