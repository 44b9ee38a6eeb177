"""Near copies by MinHash, with table keys made of pairs of smaller hashes.

A text's set of word shingles is sketched by a few short codes of two minima each.
Every pair of codes is the key of one table: 14 codes give 91 tables, for 28 minima
instead of 364. Two sets meet in a table when they agree in two codes, which sets
with a similarity of 0.8 miss in about 2 of 100,000 cases.

Who meets is settled in two steps, and every link is confirmed on the full sets.

1. In each table, all who share a key are compared with the one of least id. That
   joins most of a group of copies at the cost of one comparison each.
2. What is left are pairs from different groups. Under keys of few sets all of them
   are compared. Sets under crowded keys are looked up by their rarest shingles
   instead: similar sets share one of these, and its place in both bounds how much
   they can have in common. This step finds every link, without pairing the crowd.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickvault.llm.common import stage
from tickvault.llm.components import connected_components
from tickvault.llm.words import code_words, hash_words, mix, slices

CODES = 14
#: Up to so many sets under one key are compared in pairs.
PAIRED = 16
_U = np.uint64
_SEEDS = np.random.default_rng(12).integers(0, 2**63, (2, 2 * CODES), _U) * _U(2) + _U(1)


def _sets(texts: list[bytes | None], shingle: int) -> Iterator[np.ndarray]:
    """Ascending hashes of each text's distinct word shingles."""
    for part in slices([t or b"" for t in texts]):
        codes, bounds, words = code_words([(t or b"").lower().split() for t in texts[part]])  # bytes: only A-Z and ASCII white space count
        hashes = hash_words(words)[codes]
        for start, end in zip(bounds[:-1], bounds[1:], strict=True):
            own, width = hashes[start:end], min(shingle, end - start)
            if width == 0:
                yield own
                continue
            joined = np.full(len(own) - width + 1, width, _U)
            for k in range(width):
                joined = mix(joined * _U(0x9E3779B97F4A7C15) + own[k : k + len(joined)])
            yield np.unique(joined)


def _codes(found: np.ndarray) -> np.ndarray:
    """Each code is a hash of two minima over the set."""
    least = np.full(2 * CODES, np.iinfo(_U).max, _U)
    for at in range(0, len(found), 1 << 14):
        part = found[at : at + (1 << 14), None] * _SEEDS[0] + _SEEDS[1]
        least = np.minimum(least, (part ^ (part >> _U(32))).min(axis=0))
    return mix(mix(least[0::2]) + least[1::2])


def _map_texts(df: DataFrame, id_col: str, text_col: str, fields: str, make) -> DataFrame:
    """One row per text: its id and what ``make`` gives for its set."""
    schema = T.StructType([T.StructField(id_col, df.schema[id_col].dataType), *T.StructType.fromDDL(fields)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = make(batch.column(1).cast(pa.binary()).to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=schema.names)

    return df.select(id_col, text_col).mapInArrow(run, schema)


def _lists(rows: list[np.ndarray]) -> pa.Array:
    flat = np.concatenate([*rows, np.empty(0, _U)]).view(np.int64)
    return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, rows)]), pa.int32()), pa.array(flat))


def sketch(df: DataFrame, shingle: int = 2, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id, ``n_shingles``, ``content`` (a digest of the set) and ``codes`` of each text; without words the last two are null."""

    def make(texts):
        sizes, digests, codes = [], [], []
        for found in _sets(texts, shingle):
            sizes.append(len(found))
            digests.append(xxhash.xxh3_128_digest(found.tobytes()) if len(found) else None)
            codes.append(_codes(found) if len(found) else found)
        return pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), _lists(codes)

    return _map_texts(df, id_col, text_col, "n_shingles long, content binary, codes array<long>", make)


def _table_keys(codes: str) -> Column:
    pairs = [F.xxhash64(F.lit(i * CODES + j), F.col(codes)[i], F.col(codes)[j]) for i in range(CODES) for j in range(i)]
    return F.explode(F.array(*pairs)).alias("key")


def _tables(distinct: DataFrame) -> DataFrame:
    """The sets under every key that several share, with their number ``n`` and the one of ``least`` id.

    Most keys have one set only. All are shuffled once, and counted where they arrive.
    """
    under_key = Window.partitionBy("key").orderBy("id", "size").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    keyed = distinct.select("id", "size", _table_keys("codes"))
    met = keyed.withColumns({"n": F.count("*").over(under_key), "least": F.first(F.struct("id", "size")).over(under_key)})
    return met.where("n > 1")


def _similar_sizes(a: Column, b: Column, percent: int) -> Column:
    return 100 * F.least(a, b) >= percent * F.greatest(a, b)


def _confirm(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` of which the full sets are similar."""
    one, other = (sets.select(F.col("id").alias(c), F.col("shingles").alias(f"{c}_set")) for c in ("a", "b"))
    both = pairs.join(one, "a").join(other, "b")
    shared = F.size(F.array_intersect("a_set", "b_set"))
    return both.where(100 * shared >= percent * (F.size("a_set") + F.size("b_set") - shared)).select("a", "b")


def _by_rare_shingles(crowd: DataFrame, percent: int) -> DataFrame:
    """Pairs from different groups that may be similar, judged by their rarest shingles.

    With all sets in one order of shingles, rarest first, sets that share enough
    have their first common shingle early in both: what follows must suffice.
    """
    single = crowd.select("id", "size", "group", F.xxhash64("shingles").alias("set"), F.explode("shingles").alias("shingle"))
    counts = single.groupBy("shingle").agg(F.count("*").alias("n"))
    ranked = single.join(counts, "shingle").groupBy("id", "size", "group", "set").agg(F.sort_array(F.collect_set(F.struct("n", "shingle"))).alias("ranked"))
    first = F.slice("ranked", 1, F.floor(F.col("size") * (100 - percent) / 100).cast("int") + 1)
    early = ranked.select("id", "size", "group", F.posexplode(first).alias("place", "at")).select("id", "size", "group", "place", F.col("at.shingle").alias("shingle"), F.col("at.n").alias("n"))
    early = stage(early.where("n > 1").drop("n"), "rare-shingles")
    a, b = early.alias("a"), early.alias("b")
    most = F.least(F.col("a.size") - F.col("a.place"), F.col("b.size") - F.col("b.place"))
    enough = (100 + percent) * most >= percent * (F.col("a.size") + F.col("b.size"))
    return a.join(b, (F.col("a.shingle") == F.col("b.shingle")) & (F.col("a.id") < F.col("b.id")) & (F.col("a.group") != F.col("b.group")) & enough).select(
        F.col("a.id").alias("a"), F.col("b.id").alias("b"))


def group_similar(df: DataFrame, shingle: int = 2, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group texts whose sets of word shingles are similar, directly or through others.

    Two texts are linked when their sets' intersection is at least ``percent`` of
    their union. Only A-Z are lower-cased. A text with fewer words than a shingle
    has them all as one. Returns the id, ``n_shingles`` and ``component_id``, the
    smallest id of the group. Texts without words (null, empty, white space) have
    no set and stay alone. Repeated rows come back as often as they went in, and
    rows that share an id count as one text for links.
    """
    rows = stage(sketch(df, shingle, id_col, text_col), "sketches")
    distinct = rows.where("content is not null").groupBy("content").agg(F.min(id_col).alias("id"), F.first("n_shingles").alias("size"), F.first("codes").alias("codes"))
    distinct = stage(distinct, "distinct-sets")

    tables = stage(_tables(distinct), "tables")

    # Step 1: everyone with the least of each key.
    sizes = _similar_sizes(F.col("size"), F.col("least.size"), percent)
    stars = stage(tables.where((F.col("id") != F.col("least.id")) & sizes).select(F.col("id").alias("a"), F.col("least.id").alias("b")).distinct(), "pairs")

    # The full sets of all that share a key. Both steps confirm their links on them, so the texts are shuffled once.
    chosen = df.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(tables.select("id").distinct(), "id", "left_semi")
    found = _map_texts(chosen, "id", "text", "shingles array<long>", lambda texts: (_lists(list(_sets(texts, shingle))),))
    sets = stage(found.where(F.size("shingles") > 0), "sets")

    links = stage(_confirm(stars, sets, percent), "links")
    groups = stage(connected_components(links), "groups")

    # Step 2: pairs that are still in different groups.
    open_keys = tables.join(groups, tables.id == groups.node, "left").select("key", "id", "size", "n", F.coalesce("component", "id").alias("group"))
    open_keys = stage(open_keys, "tables", instead_of=[tables])
    mixed = open_keys.groupBy("key").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low < high").select("key")
    apart = stage(open_keys.join(mixed, "key", "left_semi"), "tables", instead_of=[open_keys])
    few = apart.where(F.col("n") <= PAIRED)
    a, b = few.alias("a"), few.alias("b")
    differ = (F.col("a.id") < F.col("b.id")) & (F.col("a.group") != F.col("b.group")) & _similar_sizes(F.col("a.size"), F.col("b.size"), percent)
    pairs = a.join(b, (F.col("a.key") == F.col("b.key")) & differ).select(F.col("a.id").alias("a"), F.col("b.id").alias("b"))
    pairs = stage(pairs.distinct().join(stars.select(F.col("b").alias("a"), F.col("a").alias("b")), ["a", "b"], "left_anti"), "pairs")
    crowd = apart.where(F.col("n") > PAIRED).select("id", "size", "group").distinct()
    rare = _by_rare_shingles(crowd.join(sets, "id").where(F.size("shingles") == F.col("size")), percent)
    more = _confirm(pairs.unionByName(rare).distinct(), sets, percent)
    groups = connected_components(stage(links.unionByName(more), "links", instead_of=[links]))

    found = distinct.join(groups, distinct.id == groups.node, "left").select("content", F.coalesce("component", "id").alias("component_id"))
    return rows.join(found, "content", "left").select(id_col, "n_shingles", F.coalesce("component_id", id_col).alias("component_id"))
