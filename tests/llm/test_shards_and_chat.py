"""Sharding and dialogue rendering, against plain Python."""

import random

from pyspark.sql import functions as F

import corpus_pipeline
from tickvault.llm import chat, sharding


def jump(key, shards):
    key, at, after = key & (2**64 - 1), -1, 0
    while after < shards:
        at = after
        key = (key * sharding.MULTIPLIER + 1) & (2**64 - 1)
        after = int((at + 1) * (2**31 / ((key >> 33) + 1)))
    return at


def test_jump_hash_matches_plain_python(spark):
    rng = random.Random(1)
    keys = [0, 1, -1, 2**63 - 1, -(2**63), *(rng.getrandbits(64) - 2**63 for _ in range(200))]
    table = spark.createDataFrame([(k,) for k in keys], "k long")
    for n in (1, 2, 40, 300):
        assert all(r.s == jump(r.k, n) for r in table.select("k", sharding.jump_hash(F.col("k"), n).alias("s")).collect())


def test_slots_have_no_gaps_and_growth_moves_rows_only_into_the_new_shard(spark, odd, nothing):
    docs = spark.range(5000).select(F.col("id").alias("doc_id"), F.lit("é").alias("text"))
    rows = sharding.assign_shards(docs, 12).toPandas()
    for _, slots in rows.groupby("shard").slot:
        assert sorted(slots) == list(range(len(slots)))
    moved = rows[rows["shard"] != rows.grown_shard]
    assert set(moved.grown_shard) == {12} and 200 < len(moved) < 600 and set(rows["size"]) == {18}
    placed = sharding.assign_shards(odd, 3)
    assert placed.count() == odd.count() and placed.select("shard", "slot").distinct().count() == odd.count()
    assert sharding.assign_shards(nothing, 3).count() == 0


def test_written_shards_hold_whole_rows(spark, odd, tmp_path):
    sharding.write_shards(odd, str(tmp_path / "shards"), 4)
    back = spark.read.parquet(str(tmp_path / "shards"))
    assert back.drop("shard_id").exceptAll(odd).count() == 0 and back.count() == odd.count()


def test_each_participant_speaks_once_as_the_assistant(spark):
    # A dialogue made up for the test.
    rows = [(1, 0, "system", "Be kind"), (1, 1, "ann", "Hi"), (1, 2, "bob", "Hé"), (1, 3, "ann", None), (1, 3, "ann", None), (2, 0, "system", "alone"), (3, None, None, "lost")]
    out = {(r.conv_id, r.speaker): r for r in chat.rotate_perspectives(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    assert set(out) == {(1, "ann"), (1, "bob"), (3, "unknown")}
    ann = out[1, "ann"]
    assert ann.text == "<|system|>\nBe kind<|end|>\n<|assistant|>\nHi<|end|>\n<|user:bob|>\nHé<|end|>\n<|assistant|>\n<|end|>\n"
    assert [ann.text[s.start : s.end] for s in ann.trained] == ["Hi<|end|>\n", "<|end|>\n"] and ann.n_turns == 4
    assert [out[1, "bob"].text[s.start : s.end] for s in out[1, "bob"].trained] == ["Hé<|end|>\n"]


def test_long_dialogues_come_in_parts(spark):
    turns = spark.range(200).select(F.lit(7).alias("conv_id"), F.col("id").alias("turn"), F.when(F.col("id") % 2 == 0, "a").otherwise("b").alias("role"), F.lit("x").alias("text"))
    parts = chat.rotate_perspectives(turns)
    assert sorted((r.speaker, r.part, r.n_turns) for r in parts.collect()) == sorted((s, p, n) for s in "ab" for p, n in enumerate([64, 64, 64, 8]))
    assert chat.rotate_perspectives(turns.limit(0)).count() == 0


def test_pipeline_runs_over_the_tables(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    for _, apply in corpus_pipeline.STAGES[:-1]:
        kept = apply(spark, docs, sf001).cache()
        assert kept.columns == docs.columns and 0 < kept.count() <= docs.count()
        docs = kept
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, sf001)
    assert packed.select("doc_id").distinct().count() == docs.count()
