"""SimHash fingerprints, linked with the help of pivot distance tables.

Each distinct fingerprint is stored with its Hamming distances to a set of
reference fingerprints, the pivots. By the triangle inequality two fingerprints
within ``r`` bits differ by at most ``r`` in every such distance, so a pair is
discarded by comparing two short rows of the table, and only survivors are
compared bit by bit.

Candidates share two of four 16-bit blocks, which any two fingerprints within two
bits do. Where many fingerprints share blocks, pairs would grow with the square of
the group. Those fingerprints meet at their one-bit neighbours instead: two are
within two bits exactly when they have one in common, and at most 65 share it.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickvault.llm.common import map_rows, stage, struct
from tickvault.llm.components import connected_components

#: Reference fingerprints: the hashes of the first whole numbers.
PIVOTS = [xxhash.xxh64_intdigest(str(i).encode()) - 2**63 for i in range(16)]
#: Up to so many fingerprints in a block group are compared in pairs.
PAIRED = 16
_AT_ONCE = 1 << 16


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """64-bit SimHash of a text's word shingles, as a signed number; 0 without words."""
    words = (text or "").encode().lower().split()  # bytes: only A-Z change, only ASCII white space splits
    if not words:
        return 0
    digest = xxhash.xxh64_intdigest
    total = max(len(words) - shingle + 1, 1)
    counts = np.zeros(64, np.int64)
    for at in range(0, total, _AT_ONCE):
        part = words[at : at + _AT_ONCE + shingle - 1]
        parts = zip(*(part[k:] for k in range(shingle)), strict=False) if len(part) >= shingle else [part]
        hashes = np.array([digest(s, 42) for s in map(b" ".join, parts)], "<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > total, bitorder="little").view("<i8")[0])


def fingerprints(df: DataFrame, shingle: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id and ``simhash``, a long, for each row."""

    def rows(stream):
        for key, text in stream:
            yield key, fingerprint(text, shingle)

    return map_rows(df.select(id_col, text_col), rows, struct(df, id_col, "simhash long"))


def _distance(a: Column, b: Column) -> Column:
    return F.bit_count(a.bitwiseXOR(b))


def link_fingerprints(hashes: DataFrame, bits: int = 2) -> DataFrame:
    """Links ``(a, b)`` that join all distinct ``simhash`` values within ``bits`` (2 at most) of each other.

    Small groups give every such pair; in large ones each fingerprint is linked
    to the smallest at each meeting point, which connects the same components.
    """
    if not 0 <= bits <= 2:
        raise ValueError("blocks and meeting points cover distances of up to 2 bits")
    h = F.col("simhash")
    table = hashes.select("simhash", F.array(*[_distance(h, F.lit(p)).cast("byte") for p in PIVOTS]).alias("pivots"))
    blocks = [F.shiftrightunsigned(h, 16 * i).bitwiseAND(0xFFFF) for i in range(4)]
    keys = [F.lit(n << 32).bitwiseOR(F.shiftleft(blocks[i], 16)).bitwiseOR(blocks[j]) for n, (i, j) in enumerate(combinations(range(4), 2))]
    keyed = table.select("*", F.explode(F.array(*keys)).alias("key"))
    shared = stage(keyed.join(keyed.groupBy("key").agg(F.count("*").alias("n")).where("n > 1"), "key"), "blocks")

    few = shared.where(F.col("n") <= PAIRED)
    near = F.forall(F.zip_with("a.pivots", "b.pivots", lambda x, y: F.abs(x - y)), lambda d: d <= bits)
    pairs = (
        few.alias("a").join(few.alias("b"), (F.col("a.key") == F.col("b.key")) & (F.col("a.simhash") < F.col("b.simhash")) & near)
        .where(_distance(F.col("a.simhash"), F.col("b.simhash")) <= bits)
        .select(F.col("a.simhash").alias("a"), F.col("b.simhash").alias("b"))
    )
    many = shared.where(F.col("n") > PAIRED).select("simhash").distinct()
    flips = F.array(F.lit(0).cast("long"), *[F.lit(1 << i if i < 63 else -(1 << 63)).cast("long") for i in range(64)])
    meeting = many.select("simhash", F.explode(flips).alias("flip")).groupBy(h.bitwiseXOR(F.col("flip")).alias("point")).agg(F.collect_set("simhash").alias("met"))
    # All who meet are within two bits of each other, but only the point itself is within one of all.
    centre = F.array_min("met") if bits == 2 else F.when(F.array_contains("met", F.col("point")), F.col("point"))
    met = (
        meeting.where(F.size("met") > 1).select(F.explode("met").alias("a"), centre.alias("b"))
        .where((F.col("a") != F.col("b")) & (_distance(F.col("a"), F.col("b")) <= bits))
    )
    return pairs.unionByName(met)


def group_near_copies(df: DataFrame, shingle: int = 3, bits: int = 2, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose fingerprints are linked within ``bits``, directly or through others.

    Returns the id, ``simhash`` and ``component_id``, the smallest id of the
    group. Texts without words (null, empty, white space) have fingerprint 0 and
    are grouped like any other. Repeated rows come back as often as they went in.
    """
    rows = stage(fingerprints(df, shingle, id_col, text_col), "simhash")
    distinct = stage(rows.groupBy("simhash").agg(F.min(id_col).alias("first_id")), "simhash")
    groups = connected_components(link_fingerprints(distinct, bits))
    linked = distinct.join(groups, distinct.simhash == groups.node, "left").select(
        "simhash", "first_id", F.coalesce("component", "simhash").alias("component"))
    smallest = linked.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return rows.join(linked.join(smallest, "component").select("simhash", "component_id"), "simhash").select(id_col, "simhash", "component_id")


def drop_near_copies(df: DataFrame, shingle: int = 3, bits: int = 2, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Keep the document with the smallest id of each group; rows that share an id count as one document."""
    grouped = group_near_copies(df, shingle, bits, id_col, text_col)
    dropped = grouped.where(F.col(id_col) > F.col("component_id")).select(F.col(id_col).alias("_dropped"))
    return df.join(dropped, df[id_col] == dropped["_dropped"], "left_anti")
