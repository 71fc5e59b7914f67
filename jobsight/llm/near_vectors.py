"""Near-duplicate embeddings by counting collisions of one-dimensional projections.

Vectors are projected onto fixed random directions. Those with the same signs on a
few of these projections share a cell; several such tables make it all but certain
that a pair at the threshold meets at least once.
Inside a cell every vector has a window around its own value on each projection.
Pairs that fall into enough of each other's windows are compared exactly.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobsight.llm.components import components, local_roots
from jobsight.llm.tables import saved

MIN_COSINE = 0.9
MISS_RATE = 1e-5
COUNTED = 32
CELL_ROWS = 1500


def plan_tables(rows: int, least: float = MIN_COSINE, miss: float = MISS_RATE) -> tuple[int, int]:
    """Projections per table and number of tables, from the row count.

    A pair at the threshold has the same sign on one projection with
    probability 1 - acos(least) / pi. Cells keep about the same size as rows
    grow, and the tables grow so that at most ``miss`` of such pairs never meet.
    """
    together = 1 - math.acos(least) / math.pi
    depth = max(0, round(math.log2(max(rows, 1) / CELL_ROWS)))
    return depth, 1 if depth == 0 else math.ceil(math.log(miss) / math.log(1 - together**depth))


def _directions(size: int, count: int, seed: int = 1) -> np.ndarray:
    return np.random.default_rng(seed).standard_normal((size, count))


def calibrate(least: float, counted: int = COUNTED, miss: float = MISS_RATE) -> tuple[float, int]:
    """Window half-width and the collision count that all but ``miss`` of the pairs at the threshold reach."""
    spread = math.sqrt(2 - 2 * least)
    width = 1.5 * spread
    inside = math.erf(1.5 / math.sqrt(2))
    tail, count = 0.0, 0
    while count < counted:
        tail += math.comb(counted, count) * inside**count * (1 - inside) ** (counted - count)
        if tail > miss:
            break
        count += 1
    return width, count


def _cells(vectors: np.ndarray, depth: int, tables: int) -> np.ndarray:
    """Cell of every vector in every table: the side it is on, for ``depth`` projections."""
    out = np.zeros((len(vectors), tables), dtype=np.int64)
    sides = vectors @ _directions(vectors.shape[1], depth * tables) > 0
    for table in range(tables):
        for bit in range(depth):
            out[:, table] |= sides[:, table * depth + bit].astype(np.int64) << bit
    return out


def _links_of(left: np.ndarray, right: np.ndarray, cells: tuple[np.ndarray, np.ndarray], table: int, least: float) -> np.ndarray:
    """Linked pairs (as a matrix) of two blocks of a cell that no earlier table brings together."""
    width, enough = calibrate(least)
    directions = _directions(left.shape[1], COUNTED, seed=2)
    scale = 127 / 6
    a, b = (np.clip(np.rint(x @ directions * scale), -127, 127).astype(np.int16) for x in (left, right))
    reach = int(math.ceil(width * scale)) + 1
    hits = np.zeros((len(left), len(right)), dtype=np.uint8)
    for k in range(COUNTED):
        hits += np.abs(a[:, k, None] - b[None, :, k]) <= reach
    likely = hits >= enough
    for earlier in range(table):
        likely &= cells[0][:, earlier, None] != cells[1][None, :, earlier]
    rows, columns = np.flatnonzero(likely.any(axis=1)), np.flatnonzero(likely.any(axis=0))
    if len(rows):
        likely[np.ix_(rows, columns)] &= left[rows] @ right[columns].T >= least
    return likely


def near_vectors(vectors: DataFrame, least: float = MIN_COSINE) -> DataFrame:
    """Links and component of every vector: ``vec_id``, ``n_links``, ``component_id``, ``kept``.

    ``vectors`` has ``vec_id`` and ``embedding``. Vectors link when their cosine
    in double precision is at least ``least``. Vectors that are NULL, empty, zero
    or hold NULL or non-finite parts link with nothing, and vectors only meet
    others of their own length. Rows that share a vec_id are joined: they get one
    row, with the links of all of them. Rows without vec_id are left out.
    """
    rows = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("v")).where("vec_id IS NOT NULL")
    usable = "v IS NOT NULL AND size(v) > 0 AND forall(v, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity')) AND exists(v, x -> x <> 0)"
    same = saved(rows.where(usable).groupBy("v").agg(F.min("vec_id").alias("id"), F.count("*").alias("n")), "vector-distinct")
    depth, tables = plan_tables(same.count(), least)

    @F.arrow_udf("array<bigint>")
    def cells_of(values: pa.Array) -> pa.Array:
        out = [None] * len(values)
        sizes = np.asarray(values.value_lengths())
        for size in np.unique(sizes):
            at = np.flatnonzero(sizes == size)
            unit = np.array(values.take(pa.array(at)).flatten()).reshape(len(at), size)
            for i, cells in zip(at, _cells(unit, depth, tables).tolist(), strict=True):
                out[i] = cells
        return pa.array(out, pa.list_(pa.int64()))

    placed = same.select("id", "n", "v", cells_of("v").alias("cells"))
    placed = saved(placed, "vector-cells")
    keys = placed.select(F.size("v").alias("length"), F.posexplode("cells").alias("table", "cell"))
    blocks = keys.groupBy("length", "table", "cell").agg(F.ceil(F.count("*") / (2 * CELL_ROWS)).cast("int").alias("blocks"))
    blocks = saved(blocks, "vector-blocks")
    spread = placed.select("*", F.size("v").alias("length"), F.posexplode("cells").alias("table", "cell")).join(blocks, ["length", "table", "cell"])
    spread = spread.withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    others = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    spread = spread.select("id", "n", "v", "cells", "length", "table", "cell", "block", others)
    spread = spread.withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})

    def compare(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        _, table, _, low, high = key
        ids, copies = group["id"].to_numpy(), group["n"].to_numpy()
        unit = np.stack(group["v"].to_numpy())
        unit = unit / np.abs(unit).max(axis=1, keepdims=True)
        unit /= np.linalg.norm(unit, axis=1, keepdims=True)
        cells = np.stack(group["cells"].to_numpy())
        block = group["block"].to_numpy()
        left, right = np.flatnonzero(block == low), np.flatnonzero(block == high)
        links, a, b = np.zeros(len(ids), dtype=np.int64), [], []
        for start in range(0, len(left), 512):
            part = left[start : start + 512]
            linked = _links_of(unit[part], unit[right], (cells[part], cells[right]), table, least)
            if low == high:
                linked[np.arange(len(part)), np.arange(start, start + len(part))] = False
            links[part] += linked @ copies[right]
            if low != high:
                links[right] += copies[part] @ linked
            x, y = np.nonzero(linked)
            a.append(part[x])
            b.append(right[y])
        order = np.argsort(ids)
        place = np.empty(len(ids), dtype=np.int64)
        place[order] = np.arange(len(ids))
        root = ids[order][local_roots(place[np.concatenate(a)], place[np.concatenate(b)], len(ids))[place]] if a else ids
        told = links > 0
        return pd.DataFrame({"id": ids[told], "root": root[told], "links": links[told]})

    found = spread.groupBy("length", "table", "cell", "low", "high").applyInPandas(compare, "id long, root long, links long")
    found = saved(found, "vector-links")
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    members = rows.join(same, "v").select("vec_id", "id", (F.col("n") - 1).alias("copies"))
    members = saved(members, "vector-members")
    joined = components(found.select("id", "root").union(members.select("vec_id", "id")))
    counts = members.join(links, "id", "left").groupBy("vec_id").agg(F.sum(F.col("copies") + F.coalesce("links", F.lit(0))).alias("n_links"))
    out = rows.select("vec_id").distinct().join(counts, "vec_id", "left").join(joined, F.col("vec_id") == F.col("node"), "left")
    out = out.select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"))
    return out.withColumn("kept", F.col("vec_id") == F.col("component_id"))
