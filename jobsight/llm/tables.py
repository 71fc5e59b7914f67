"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobsight.config import new_work_folder

BITMAP_BITS = 1 << 15
#: Bits for each wanted id, and in all; beyond that more rows pass that nobody wants.
BITS_PER_ID = 16
MOST_BITS = 1 << 29


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once and read it back, so that no lost executor makes it run again."""
    path = new_work_folder(df.sparkSession, purpose)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def likely_among(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows whose ``id`` is among ``ids`` (a column ``id``, repeats allowed), and a few others.

    For joins that need few of many wide rows: bitmaps of the wanted ids' hashes go to the
    rows, so only rows that pass have to move. ``ids`` is read twice.
    """
    count = ids.agg(F.approx_count_distinct("id")).first()[0]
    bits = min(BITMAP_BITS * (count * BITS_PER_ID // BITMAP_BITS + 1), MOST_BITS)
    place = F.pmod(F.xxhash64("id"), F.lit(bits))
    bucket, at = F.floor(place / BITMAP_BITS).cast("int"), (place % BITMAP_BITS).cast("int")
    wanted = ids.where("id IS NOT NULL").select(bucket.alias("bucket"), at.alias("at")).repartition("bucket")
    wanted = wanted.groupBy("bucket").agg(F.bitmap_construct_agg("at").alias("bitmap"))
    byte = F.conv(F.hex(F.substring(wanted.bitmap, F.floor(at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return rows.join(F.broadcast(wanted), (bucket == wanted.bucket) & (F.getbit(byte, at % 8) == 1), "left_semi")
