"""Stable sharding by jump consistent hashing, in DataFrame operations only.

The hash of a key jumps through shard numbers as the shard count grows; a row's
shard is where the last jump below the count landed. No ring or table is kept,
and appending a shard moves rows only into the new one, 1/n of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickvault.llm.common import text_bytes

#: The generator behind the jumps: key = key * MULTIPLIER + 1 mod 2^64, taken 16 bits at a time.
MULTIPLIER = 2862933555777941757
_PARTS = [MULTIPLIER >> s & 0xFFFF for s in (0, 16, 32, 48)]
#: Rows of a shard are numbered in so many ranges side by side.
RANGES = 512


def _next(high: Column, low: Column) -> tuple[Column, Column]:
    """The generator's next value, on the two 32-bit halves of a 64-bit number: no product leaves a long."""
    a, b, c, d = _PARTS
    lowest = low * a + 1
    middle = F.shiftright(lowest, 16) + low * b
    upper = F.shiftright(middle, 16) + low * c + high * a + F.shiftleft((low * d + high * b).bitwiseAND(0xFFFF), 16)
    return upper.bitwiseAND(0xFFFFFFFF), F.shiftleft(middle.bitwiseAND(0xFFFF), 16).bitwiseOR(lowest.bitwiseAND(0xFFFF))


def jump_hash(key: Column, shards: int) -> Column:
    """Shard of a 64-bit integer key among ``shards``; a null key counts as 0."""
    if shards < 1:
        raise ValueError("at least one shard is needed")
    key = F.coalesce(key.cast("long"), F.lit(0).cast("long"))

    def jump(s: Column, _: Column) -> Column:
        high, low = _next(s.high, s.low)
        target = ((s.shard + 1) * (F.lit(2.0**31) / (F.shiftright(high, 1) + 1))).cast("long")
        taken = F.struct(high.alias("high"), low.alias("low"), F.least(target, s.shard + shards).alias("target"), s.shard.alias("shard"))
        # Evaluated once per step; a jump past the last shard ends the walk.
        return F.when(s.done, s).otherwise(
            F.element_at(F.transform(F.array(taken), lambda t: F.struct(
                t.high.alias("high"), t.low.alias("low"),
                F.when(t.target < shards, t.target).otherwise(t.shard).alias("shard"),
                (t.target >= shards).alias("done"))), 1))

    start = F.struct(
        F.shiftrightunsigned(key, 32).alias("high"), key.bitwiseAND(0xFFFFFFFF).alias("low"),
        F.lit(0).cast("long").alias("shard"), F.lit(False).alias("done"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(shards)), start, jump, lambda s: s.shard.cast("int"))


def assign_shards(df: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Give every row a shard by its integer id, and a slot in that shard.

    Returns the id, ``size`` (UTF-8 bytes of the text plus 16; null: no bytes),
    ``text_crc32``, ``shard``, ``slot`` (from 0 without gaps) and ``grown_shard``,
    the shard after one more is appended. Null ids count as 0, equal ids share a
    shard, repeated rows get slots of their own.
    """
    rows = df.select(
        F.col(id_col),
        (text_bytes(text_col) + 16).alias("size"),
        F.crc32(F.coalesce(F.col(text_col), F.lit("")).cast("binary")).alias("text_crc32"),
        jump_hash(F.col(id_col), shards).alias("shard"),
        jump_hash(F.col(id_col), shards + 1).alias("grown_shard"),
    ).withColumn("_range", F.pmod(F.xxhash64(id_col, "text_crc32"), F.lit(RANGES)))
    # A range's first slot follows from the counts of the ranges before it.
    before = Window.partitionBy("shard").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    first = rows.groupBy("shard", "_range").count().select(
        "shard", "_range", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_first"))
    within = Window.partitionBy("shard", "_range").orderBy(id_col, "text_crc32", "size")
    numbered = rows.withColumn("_place", F.row_number().over(within) - 1)
    return numbered.join(first, ["shard", "_range"]).select(
        id_col, "size", "text_crc32", "shard", (F.col("_first") + F.col("_place")).alias("slot"), "grown_shard")


def write_shards(df: DataFrame, path: str, shards: int, id_col: str = "doc_id") -> None:
    """Write whole rows under one folder per shard, ``shard_id=N``; each shard may take many files."""
    rows = df.withColumn("shard_id", jump_hash(F.col(id_col), shards))
    rows.write.partitionBy("shard_id").parquet(path)
