"""Whole corpus jobs over a folder of tables: ``documents``, ``benchmark``, ``labels`` and ``conversations``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickvault.llm import chat, decontamination, fertility, licenses, minhash, packing, phrases, repeats, sharding, simhash, token_prefix, toxicity
from tickvault.llm.common import documents


def perspectives(spark: SparkSession, folder: str) -> DataFrame:
    """Every dialogue, rendered once for each participant as the assistant."""
    return chat.rotate_perspectives(spark.read.parquet(f"{folder}/conversations.parquet"))


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document and of its prefixes, and whether it exceeds 4,096."""
    counted = token_prefix.count_prefix_tokens(documents(spark, folder))
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > 4096).alias("over_limit"), "prefix_steps")


def shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place among 40 shards, and among 41."""
    placed = sharding.assign_shards(documents(spark, folder), 40)
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a quarter of the labels is held out from fitting."""
    docs = documents(spark, folder)
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~held_out).select("doc_id", "toxic")
    drawn = F.broadcast(toxicity.draw_labels(labels))  # about 6,000 rows at any size
    model = toxicity.fit_toxicity(docs.select("doc_id", "text").join(drawn, "doc_id"))
    scored = toxicity.score_toxicity(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"), "saved")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces in sequences of 2,048 tokens."""
    packed = packing.pack_documents(documents(spark, folder), keep_ids=False)
    return packed.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def repeats_cut(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without strings of 200 bytes that occur elsewhere."""
    cut = repeats.cut_repeats(documents(spark, folder))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The group of every document among texts with almost the same SimHash."""
    grouped = simhash.group_near_copies(documents(spark, folder))
    return grouped.select("doc_id", F.lpad(F.lower(F.hex("simhash")), 16, "0").alias("fingerprint"), "component_id")


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """License phrases and notices in every document; the score is 1 for a whole notice, 0.75 for its opening alone and 0.5 for a phrase alone."""
    found = licenses.scan_licenses(documents(spark, folder))
    starts, named = F.col("phrases.start"), F.col("phrases.label")

    def listed(labels):
        return F.array_join(F.array_sort(F.array_distinct(labels)), ",")

    score = F.when(F.size("notices") > 0, 1.0).when(F.size("openings") > 0, 0.75).when(F.size("phrases") > 0, 0.5).otherwise(0.0)
    return found.select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"), F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        listed(named).alias("base_labels"), listed(F.concat(named, F.col("notices.label"), F.col("openings.label"))).alias("labels"), score.alias("score"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark text in every document, by windows of 10 words."""
    found = decontamination.find_benchmark_text(documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))
    items = F.array_join(F.array_sort(F.col("items").cast("array<string>")), ",")
    n_hit = F.size("hit_words").cast("long")
    return found.select(
        "doc_id", F.col("n_words").cast("long").alias("n_words"), n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(items.cast("binary"), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))


def quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, tokeniser fertility and verdict for every document."""
    judged = fertility.judge(documents(spark, folder))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "n_tokens", "chars_per_token", "tokens_per_word", "byte_share", "evenness")


def collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 phrases of each language whose words keep together best."""
    return phrases.find_collocations(documents(spark, folder))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of every document among those that share four fifths of their word pairs; the first of each group is kept."""
    grouped = minhash.group_similar(documents(spark, folder))
    return grouped.withColumn("kept", F.col("doc_id") == F.col("component_id"))
