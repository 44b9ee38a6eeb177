"""Prefix trie of conversations, from their whole sequences.

Conversations with the same turns are collapsed first: one weighted sequence
stands for all of them, with the list of those that end there. Sequences that are
no proper prefix of another are the leaves. Every node of the trie is a prefix of
some sequence, so its figures are sums over the weighted prefixes.

A prefix is identified by its depth and 128 bits of hash, the exclusive or of its
turns' hashes, each taken with the turn's place. Such a hash can be put together
from parts, so a long conversation is spread over several tasks.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickvault.llm.common import map_rows, stage
from tickvault.operators.ordered import in_ranges, number_rows

NODE = ["depth", "high", "low"]
#: Ids of conversations are joined in blocks of so many neighbouring ids.
ID_BLOCK = 1024


def _numbered(turns: DataFrame) -> DataFrame:
    """Each turn's ``depth`` from 1, hashes with that depth, and length in code points."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    slim = turns.where("conv_id is not null").select(
        "conv_id", "turn", F.xxhash64(role, text).alias("a"), F.xxhash64(F.lit(1), role, text).alias("b"), F.length(text).cast("long").alias("chars"))
    placed = number_rows(slim, ["conv_id"], ["turn", "a", "b"], "depth").withColumn("depth", F.col("depth").cast("long"))
    return stage(placed.select("conv_id", "depth", "chars", F.xxhash64("depth", "a", "b").alias("high"), F.xxhash64("b", "depth", "a").alias("low")), "turns")


def _prefixes(turns: DataFrame) -> DataFrame:
    """Each turn with the hashes of all turns up to it and before it, and the characters after it.

    Ranges of turns are totalled first; only a conversation that spans several
    ranges carries anything between them.
    """
    staged = in_ranges(turns, ["conv_id", "depth"])
    totals = staged.groupBy("conv_id", "_b").agg(*[F.bit_xor(c).alias(f"{c}0") for c in ("high", "low")], F.sum("chars").alias("chars0"))
    before = Window.partitionBy("conv_id").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    after = Window.partitionBy("conv_id").orderBy("_b").rowsBetween(1, Window.unboundedFollowing)
    carried = totals.select(
        "conv_id", "_b", F.bit_xor("high0").over(before).alias("high0"), F.bit_xor("low0").over(before).alias("low0"), F.sum("chars0").over(after).alias("chars0"),
        F.count("*").over(Window.partitionBy("conv_id")).alias("parts")).where("parts > 1")
    rows = Window.partitionBy("conv_id", "_b").orderBy("depth")
    upto, rest = rows.rowsBetween(Window.unboundedPreceding, 0), rows.rowsBetween(0, Window.unboundedFollowing)
    start = {c: F.coalesce(f"{c}0", F.lit(0)) for c in ("high", "low", "chars")}
    whole = {c: F.bit_xor(c).over(upto).bitwiseXOR(start[c]) for c in ("high", "low")}
    return staged.join(F.broadcast(carried), ["conv_id", "_b"], "left").select(
        "conv_id", "depth", "chars", whole["high"].alias("high"), whole["low"].alias("low"),
        whole["high"].bitwiseXOR(F.col("high")).alias("high_before"), whole["low"].bitwiseXOR(F.col("low")).alias("low_before"),
        (F.sum("chars").over(rest) + start["chars"]).alias("chars_left"))


def _end_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ids that end at each node, ascending and joined by commas.

    Ids are joined in blocks, and a node with many blocks is digested as a stream.
    """
    ids = F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda c: c.cast("string")), ",")
    blocks = stage(ends.groupBy(*NODE, F.floor(F.col("conv_id") / ID_BLOCK).alias("block")).agg(ids.alias("ids")), "ends")
    counts = blocks.groupBy(*NODE).agg(F.count("*").alias("n"))
    single = blocks.join(counts.where("n = 1"), NODE, "left_semi").select(*NODE, F.sha2(F.col("ids").cast("binary"), 256).alias("ends_sha256"))

    def digests(stream):
        node = digest = None
        for *key, _, part in stream:
            if key != node:
                if node:
                    yield *node, digest.hexdigest()
                node, digest = key, hashlib.sha256(part.encode())
            else:
                digest.update(b"," + part.encode())
        if node:
            yield *node, digest.hexdigest()

    many = blocks.join(counts.where("n > 1"), NODE, "left_semi").repartition(*NODE).sortWithinPartitions(*NODE, "block")
    return single.unionByName(map_rows(many.select(*NODE, "block", "ids"), digests, single.schema))


def build_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct beginning of a conversation, the empty one included.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    ignored. ``conversations`` may list every ``conv_id``, so that those without
    turns count too. Turns go in ascending order, null first; rows that share a
    turn number are all kept, in an order that their role and text decide. A null
    role or text equals an empty one. Rows without ``conv_id`` belong to no
    conversation. No conversations give no rows.

    A node's members are the conversations that begin with it. Returns ``conv_id``
    (the smallest member), ``depth``, ``parent_conv_id``, ``n_convs``,
    ``n_children``, ``n_leaves`` (childless nodes at or below it), ``saved_tokens``
    (characters that members share with another, at or below it: what a prefix
    cache need not read again) and ``ends_sha256``, a digest of the members that
    end there.
    """
    numbered = _numbered(turns)
    known = turns.select("conv_id") if conversations is None else conversations.select("conv_id").unionByName(turns.select("conv_id"))
    known = known.where("conv_id is not null").distinct()
    wholes = numbered.groupBy("conv_id").agg(F.count("*").alias("depth"), F.bit_xor("high").alias("high"), F.bit_xor("low").alias("low"), F.sum("chars").alias("chars"))
    ends = stage(known.join(wholes, "conv_id", "left").na.fill(0, ["depth", "high", "low", "chars"]), "sequences")

    weighted = ends.groupBy(*NODE).agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("weight"), F.first("chars").alias("total"))
    weighted = stage(weighted, "weighted")
    inner = _prefixes(numbered.join(weighted.select("conv_id"), "conv_id", "left_semi"))
    root = weighted.select(
        "conv_id", *[F.lit(0).cast("long").alias(c) for c in ("depth", "chars", "high", "low")],
        *[F.lit(None).cast("long").alias(c) for c in ("high_before", "low_before")], F.col("total").alias("chars_left"))
    prefixes = stage(inner.unionByName(root), "prefixes")

    ended = weighted.select("conv_id", "weight", F.col("depth").alias("length"))
    proper = prefixes.join(ended, "conv_id").where("depth < length").select(*NODE).distinct()
    leaves = weighted.join(proper, NODE, "left_anti").select("conv_id", F.lit(1).alias("leaf"))
    # A sequence owns the nodes of which it holds the smallest member: the last ones on its way.
    owned = prefixes.groupBy(*NODE).agg(F.min("conv_id").alias("conv_id"), F.first("chars").alias("chars"))
    owned = owned.groupBy("conv_id").agg(F.min("depth").alias("own_from"), F.sum("chars").alias("own_chars"))
    facts = ended.join(leaves, "conv_id", "left").join(owned, "conv_id", "left")

    # All turns of all members at or below a node, less one copy of each distinct turn there.
    once = F.when(F.col("depth") >= F.col("own_from"), F.col("chars_left")).otherwise(F.coalesce("own_chars", F.lit(0)))
    nodes = prefixes.join(facts, "conv_id").groupBy(*NODE).agg(
        F.min("conv_id").alias("conv_id"), F.first("high_before").alias("high_before"), F.first("low_before").alias("low_before"),
        F.sum("weight").alias("n_convs"), F.count("leaf").alias("n_leaves"), F.sum(F.col("weight") * F.col("chars_left") - once).alias("saved_tokens"))
    nodes = stage(nodes, "nodes", instead_of=[prefixes])

    above = [(F.col("depth") - 1).alias("depth"), F.col("high_before").alias("high"), F.col("low_before").alias("low")]
    children = nodes.where("depth > 0").groupBy(*above).agg(F.count("*").alias("n_children"))
    parents = nodes.join(children, NODE).select(
        (F.col("depth") + 1).alias("depth"), F.col("high").alias("high_before"), F.col("low").alias("low_before"), F.col("conv_id").alias("parent_conv_id"))
    out = (
        nodes.join(parents, ["depth", "high_before", "low_before"], "left").join(children, NODE, "left")
        .join(_end_digests(ends.select(*NODE, "conv_id")), NODE, "left")
    )
    return out.select(
        "conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0).cast("long")).alias("n_children"), "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"))
