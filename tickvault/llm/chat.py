"""Dialogues as training texts, once from the perspective of every participant."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Turns of one rendered part. Long dialogues come in several parts, so none has to fit one task.
TURNS = 64


def _joined(segments: Column) -> Column:
    """The text, and the place of each trained segment in it."""

    def add(state: Column, s: Column) -> Column:
        size = F.length(s["text"])
        spans = F.when(s["train"], F.concat(state["spans"], F.array(F.struct(state["at"].alias("start"), (state["at"] + size).alias("end"))))).otherwise(state["spans"])
        return F.struct((state["at"] + size).alias("at"), spans.alias("spans"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))
    text = F.array_join(F.transform(segments, lambda s: s["text"]), "")
    return F.struct(text.alias("text"), F.aggregate(segments, start, add)["spans"].alias("trained"))


def rotate_perspectives(df: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """Render each dialogue once for every participant, who then speaks as the assistant.

    The others appear as users under their own names; system turns stay system
    turns, and ``system`` is no participant. Returns the id, ``speaker``, ``part``,
    ``n_turns``, ``text`` and ``trained``, the character ranges to learn from: what
    the speaker says, with its end mark.

    A part holds 64 turn numbers in order. Turns without a number come in parts of
    their own (below 0). A null role is ``unknown``, a null text is empty, and
    exact repeats of a turn count once. A dialogue of system turns alone has no
    participant and gives no rows.
    """
    role = F.coalesce(F.col(role_col), F.lit("unknown"))
    turns = df.select(
        F.col(id_col).alias("id"), F.col(turn_col).alias("turn"), role.alias("role"), F.coalesce(F.col(text_col), F.lit("")).alias("said")).distinct()
    part = F.coalesce(F.floor(F.col("turn") / TURNS).cast("long"), -1 - F.pmod(F.xxhash64("role", "said"), F.lit(1024)))
    speakers = turns.where("role <> 'system'").select("id", F.col("role").alias("speaker")).distinct()
    both = turns.withColumn("part", part).alias("t").join(speakers.alias("s"), F.col("t.id").eqNullSafe(F.col("s.id"))).select("t.*", "speaker")

    own = F.col("role") == F.col("speaker")
    head = F.when(own, "<|assistant|>\n").when(F.col("role") == "system", "<|system|>\n").otherwise(F.concat(F.lit("<|user:"), "role", F.lit("|>\n")))
    segments = F.array(
        F.struct(head.alias("text"), F.lit(False).alias("train")),
        F.struct(F.concat("said", F.lit("<|end|>\n")).alias("text"), own.alias("train")))
    rendered = both.groupBy("id", "speaker", "part").agg(
        F.count("*").alias("n_turns"), F.sort_array(F.collect_list(F.struct("turn", "role", "said", segments.alias("segments")))).alias("turns"))
    done = rendered.withColumn("done", _joined(F.flatten("turns.segments")))
    return done.select(F.col("id").alias(id_col), "speaker", "part", "n_turns", "done.text", "done.trained")
