"""Token counts of documents in flat token files that have no index.

A flat file is a row of ids in which each document ends with one separator id.
Files are read in blocks that may cut a document anywhere. Every block finds its
separators in one vectorised search; a prefix scan over the blocks' short
summaries then adds what a document had in earlier blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType
from pyspark.sql.window import Window

from jobsight.llm.tables import saved

BLOCK_BYTES = 1 << 20


def count_tokens(blocks: DataFrame, separator: int, id_bytes: int = 2) -> DataFrame:
    """Documents of flat token files: ``file``, ``position``, ``start`` and ``n_tokens``.

    ``blocks`` has ``file``, ``block`` (its number in the file) and ``tokens``
    (little-endian unsigned ids of ``id_bytes`` bytes). ``position`` counts the
    documents of a file from 0, ``start`` is the first id's place in the file, and
    ``n_tokens`` leaves the separator out. Ids after the last separator form one
    more document. NULL and empty blocks hold no ids.
    """

    @F.arrow_udf(ArrayType(LongType()))
    def ends(tokens: pa.Array) -> pa.Array:
        found = [np.flatnonzero(np.frombuffer(t.as_buffer() or b"", dtype=f"<u{id_bytes}") == separator) if t.is_valid else [] for t in tokens]
        return pa.array(found, pa.list_(pa.int64()))

    size = (F.coalesce(F.octet_length("tokens"), F.lit(0)) / id_bytes).cast("long")
    found = saved(blocks.select("file", "block", size.alias("size"), ends("tokens").alias("ends")), "token-ends")
    # Only one short row for each block is put in order; the blocks themselves stay spread.
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    short = found.select("file", "block", "size", F.size("ends").alias("n"), F.try_element_at("ends", F.lit(-1)).alias("last"))
    short = short.withColumns({"at": F.coalesce(F.sum("size").over(before), F.lit(0)), "earlier": F.coalesce(F.sum("n").over(before), F.lit(0))})
    short = short.withColumn("next", F.col("at") + F.col("last") + 1)
    short = short.withColumn("open_from", F.coalesce(F.max("next").over(before), F.lit(0)))
    parts = found.select("file", "block", "ends").join(short.select("file", "block", "at", "earlier", "open_from"), ["file", "block"])
    stops = F.transform("ends", lambda e: e + F.col("at"))
    starts = F.concat(F.array("open_from"), F.transform("ends", lambda e: e + F.col("at") + 1))
    docs = parts.select("file", "earlier", F.posexplode(F.arrays_zip(stops.alias("stop"), F.slice(starts, F.lit(1), F.size("ends")).alias("start"))))
    docs = docs.select("file", (F.col("earlier") + F.col("pos")).alias("position"), F.col("col.start").alias("start"), (F.col("col.stop") - F.col("col.start")).alias("n_tokens"))
    rest = short.groupBy("file").agg(F.sum("n").alias("position"), F.coalesce(F.max("next"), F.lit(0)).alias("start"), F.sum("size").alias("file_size"))
    rest = rest.where("file_size > start").select("file", "position", "start", (F.col("file_size") - F.col("start")).alias("n_tokens"))
    return docs.union(rest)


def read_flat_files(spark: SparkSession, path: str, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Flat token files as blocks for ``count_tokens``: ``file``, ``block`` and ``tokens``.

    Spark lists the files; each task opens them at its own byte ranges, so that one
    large file is read by many tasks. ``block_bytes`` must be a multiple of the size
    of an id. Executors open the files with pyarrow (local, HDFS or S3 addresses).
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, block in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                system, place = FileSystem.from_uri(name)
                with system.open_input_file(place) as file:
                    tokens = file.read_at(block_bytes, block * block_bytes)
                yield pa.RecordBatch.from_arrays([pa.array([name]), pa.array([block], pa.int32()), pa.array([tokens], pa.binary())], ["file", "block", "tokens"])

    files = spark.read.format("binaryFile").load(path).select("path", "length").where("length > 0")
    last = F.floor((F.col("length") - 1) / block_bytes).cast("int")
    blocks = files.select("path", F.explode(F.sequence(F.lit(0), last)).alias("block")).repartition("path", "block")
    return blocks.mapInArrow(read, "file string, block int, tokens binary")
