"""Long repeats across a corpus, found in an index of contexts and their runs.

Every 200-byte string holds one *anchor*: the 32-byte string in it with the least
hash. Equal strings have equal anchors, so the corpus is indexed by anchors alone,
about one per 85 bytes. Under each anchor the index keeps the runs of equal
surroundings, each with its count and one sampled occurrence, so thousands of
copies of a passage are one run. Matching then streams over the anchors:

* an anchor that occurs once has no repeat around it;
* surroundings that occur again are repeats as a whole;
* where surroundings occur once but their anchor occurs elsewhere, a repeat may
  begin or end. Only there are single strings looked up, against those of the
  other runs' samples, first in groups of neighbours and then one by one.

Every step is a count or a join on hashes. No group is gathered in one place.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickvault.llm.common import map_rows, stage

ANCHOR = 32
#: Neighbouring strings that are looked up together at first.
GROUP = 16
#: Texts are hashed in blocks of so many strings.
BLOCK = 1 << 20
_U = np.uint64
_BASES = [0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F]


@lru_cache(maxsize=4)
def _powers(which: int, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A random number for each byte, powers of an odd base modulo 2^64, and their inverses."""
    base = _BASES[which]
    table = np.random.default_rng(which).integers(0, 2**64, 256, _U)
    up, down = np.full(n, base, _U), np.full(n, pow(base, -1, 2**64), _U)
    up[0] = down[0] = 1
    return table, np.multiply.accumulate(up), np.multiply.accumulate(down)


class Hashes:
    """Hashes of any substring of a text, from running sums."""

    def __init__(self, text: np.ndarray, which: int):
        n = max(1 << int(len(text)).bit_length(), 1 << 12)
        table, up, self.down = _powers(which, n)
        self.sums = np.zeros(len(text) + 1, _U)
        np.cumsum(table[text] * up[: len(text)], out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        h = (self.sums[end] - self.sums[start]) * self.down[start]
        h ^= h >> _U(32)
        h *= _U(0xD6E8FEB86659FD93)
        return h ^ (h >> _U(32))


def _blocks(text: bytes, width: int) -> Iterator[tuple[int, np.ndarray]]:
    data = np.frombuffer(text, np.uint8)
    for at in range(0, len(data) - width + 1, BLOCK):
        yield at, data[at : at + BLOCK + width - 1]


def _least(keys: np.ndarray, span: int) -> np.ndarray:
    """Minimum of each ``span`` neighbours."""
    n = len(keys)
    padded = np.full(-(-n // span) * span, np.iinfo(_U).max, _U)
    padded[:n] = keys
    rows = padded.reshape(-1, span)
    ahead = np.minimum.accumulate(rows, axis=1).ravel()
    behind = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[: n - span + 1], ahead[span - 1 : n])


def anchors(text: bytes, width: int) -> Iterator[tuple[np.ndarray, ...]]:
    """``anchor``, ``around``, ``start``, ``n`` and ``lead``.

    These are each anchor's hash and that of its surroundings, the first of the
    ``n`` strings that it stands for, and how far into that one it lies.
    """
    for at, data in _blocks(text, width):
        hashes = Hashes(data, 0)
        places = np.arange(len(data) - ANCHOR + 1)
        own = hashes.of(places, places + ANCHOR)
        # The least hash, the leftmost of equals: a hash's upper bits, then its place.
        least = _least((own & _U(0xFFFFFFFFFF000000)) | places.astype(_U), width - ANCHOR + 1) & _U(0xFFFFFF)
        first = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
        last = np.concatenate([first[1:], [len(least)]]) - 1
        anchor = least[first].astype(np.int64)
        around = hashes.of(first, last + width) + (anchor - first).astype(_U) * _U(_BASES[1])
        yield own[anchor], around, first + at, last - first + 1, anchor - first


def _index(texts: DataFrame, width: int) -> DataFrame:
    """One row per anchor of each text."""
    schema = T.StructType.fromDDL("key long, anchor long, around long, start int, n short, lead short")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, parts = [], []
            for i, text in enumerate(batch.column(1)):
                data = (text.as_py() or "").encode()
                for part in anchors(data, width) if len(data) >= width else ():
                    rows.append(np.full(len(part[0]), i))
                    parts.append(part)
            if not parts:
                continue
            anchor, around, start, n, lead = (np.concatenate(x) for x in zip(*parts, strict=True))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(np.concatenate(rows))), pa.array(anchor.view(np.int64)), pa.array(around.view(np.int64)),
                 *(pa.array(x.astype(t)) for x, t in ((start, np.int32), (n, np.int16), (lead, np.int16)))], names=schema.names)

    return texts.select("key", "text").mapInArrow(run, schema)


def _strings(asked: DataFrame, width: int) -> DataFrame:
    """Hashes of the single strings in the listed places, in groups of up to ``GROUP`` neighbours.

    Groups are aligned to the anchor, and ``core`` is the hash of what the strings
    of a group have in common: equal strings lie in groups with equal cores.
    """
    schema = T.StructType.fromDDL("key long, lone boolean, core long, start int, hashes array<long>")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, text, places in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                data = np.frombuffer(text.encode(), np.uint8)
                start, n, lead, lone = (np.array([x[c] for x in places]) for c in ("start", "n", "lead", "lone"))
                for at in range(0, len(data), BLOCK):
                    here = np.flatnonzero((start >= at) & (start < at + BLOCK))
                    if not len(here):
                        continue
                    part = data[at : at + BLOCK + 3 * width]
                    count = n[here].astype(np.int64)
                    owner = np.repeat(here, count)
                    string = start[owner] - at + np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
                    anchor = start[owner] - at + lead[owner]
                    group = (anchor - string) // GROUP
                    edge = np.flatnonzero(np.concatenate([[True], (owner[1:] != owner[:-1]) | (group[1:] != group[:-1])]))
                    common = (anchor - group * GROUP)[edge]
                    core = Hashes(part, 0).of(common, common - GROUP + 1 + width) + group[edge].astype(_U)
                    single = Hashes(part, 1).of(string, string + width)
                    bounds = pa.array(np.append(edge, len(owner)).astype(np.int32))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(edge), key)), pa.array(lone[owner[edge]]), pa.array(core.view(np.int64)),
                         pa.array((string[edge] + at).astype(np.int32)), pa.ListArray.from_arrays(bounds, pa.array(single.view(np.int64)))], names=schema.names)

    return asked.mapInArrow(run, schema)


def _texts(df: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Rows with equal id and text share a key, and so their result."""
    return df.select(F.xxhash64(id_col, text_col).alias("key"), F.col(text_col).alias("text"), F.col(id_col).alias("id"))


def find_repeats(df: DataFrame, width: int = 200, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find the bytes covered by a ``width``-byte string that also starts elsewhere.

    Returns ``key``, the hash of id and text, and ``spans``, the ``start`` and
    ``end`` of each stretch in bytes, which may overlap, for texts that have any.
    """
    texts = _texts(df, id_col, text_col)
    every = stage(_index(texts, width), "anchors")
    known = every.groupBy("anchor").agg(F.count("*").alias("total")).where("total > 1")
    found = stage(every.join(known, "anchor", "left_semi"), "anchors", instead_of=[every])

    # Equal surroundings have equal n and lead; the sample's start is one in the text of its key.
    runs = stage(found.groupBy("anchor", "around").agg(
        F.count("*").alias("copies"), F.min("key").alias("key"), F.min_by("start", "key").alias("start"), F.min("n").alias("n"), F.min("lead").alias("lead")), "runs")
    again = found.join(runs.where("copies > 1").select("anchor", "around"), ["anchor", "around"], "left_semi")
    whole = again.select("key", "start", (F.col("start") + F.col("n") - 1 + width).alias("end"))

    edges = runs.groupBy("anchor").agg(F.min("copies").alias("fewest")).where("fewest = 1")
    asked = runs.join(edges, "anchor", "left_semi").groupBy("key").agg(
        F.collect_list(F.struct("start", "n", "lead", (F.col("copies") == 1).alias("lone"))).alias("asked"))
    groups = stage(_strings(texts.join(asked, "key").select("key", "text", "asked"), width), "strings")
    cores = groups.groupBy("core").agg(F.count("*").alias("groups")).where("groups > 1")
    strings = groups.join(cores, "core", "left_semi").select("key", "lone", "core", "start", F.posexplode("hashes").alias("place", "hash"))
    strings = stage(strings.select("key", "lone", "core", "hash", (F.col("start") + F.col("place")).alias("start")), "strings", instead_of=[groups])
    repeated = strings.groupBy("core", "hash").agg(F.count("*").alias("copies")).where("copies > 1")
    single = strings.where("lone").join(repeated, ["core", "hash"], "left_semi").select("key", "start", (F.col("start") + width).alias("end"))
    spans = whole.unionByName(single).groupBy("key").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    return stage(spans, "spans", instead_of=[found, runs, strings])


def _merged(spans: list[dict]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for start, end in sorted((s["start"], s["end"]) for s in spans):
        if out and start <= out[-1][1]:
            out[-1] = out[-1][0], max(end, out[-1][1])
        else:
            out.append((start, end))
    return out


def _rest(data: bytes, spans: list[dict]) -> bytes:
    """What the spans leave of a text."""
    kept, last = [], 0
    for start, end in _merged(spans):
        kept.append(data[last:start])
        last = end
    return b"".join([*kept, data[last:]])


def cut_repeats(df: DataFrame, width: int = 200, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Cut every repeated stretch out of every text.

    Returns one row per input row: the id, ``n_bytes``, ``n_removed``,
    ``n_spans`` (stretches cut) and ``kept``, the remaining bytes, which may be
    no whole characters at a cut. Null texts count as empty; texts shorter than
    ``width`` bytes have nothing to cut; repeated rows are each other's repeats.
    """
    spans = find_repeats(df, width, id_col, text_col)
    both = _texts(df, id_col, text_col).join(spans, "key", "left").select("id", "text", "spans")

    def rows(stream):
        for key, text, found in stream:
            data = (text or "").encode()
            kept = _rest(data, found or [])
            yield key, len(data), len(data) - len(kept), len(_merged(found or [])), kept

    schema = T.StructType([T.StructField(id_col, df.schema[id_col].dataType), *T.StructType.fromDDL("n_bytes long, n_removed long, n_spans long, kept binary")])
    return map_rows(both, rows, schema, batch=512)


def without_repeats(df: DataFrame, width: int = 200, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents without their repeated stretches, with all their columns.

    Of stretches that occur in several places every one is cut. Characters split
    at a cut go too, and a document of which nothing is left is dropped; one that
    was empty before stays.
    """
    spans = find_repeats(df, width, id_col, text_col).select(F.col("key").alias("_key"), F.col("spans").alias("_spans"))

    @F.pandas_udf("string")
    def kept(texts: pd.Series, found: pd.Series) -> pd.Series:
        return pd.Series([_rest(t.encode(), s).decode(errors="ignore") for t, s in zip(texts, found, strict=True)])

    both = df.join(spans, F.xxhash64(df[id_col], df[text_col]) == spans["_key"], "left")
    left = F.when(F.col("_spans").isNull(), F.col(text_col)).otherwise(kept(F.coalesce(text_col, F.lit("")), F.coalesce("_spans", F.array().cast(spans.schema["_spans"].dataType))))
    cut = both.withColumn(text_col, left).where(F.col("_spans").isNull() | (F.length(F.trim(text_col)) > 0))
    return cut.select(*df.columns)
