"""Quality rules from tokeniser fertility.

Ordinary text in a language costs a public vocabulary a typical number of tokens.
Text that is shouted, garbled, repeated or no language at all costs more or fewer,
falls back to bytes, or repeats few tokens. The typical ranges are measured over the
distinct texts of each language and size class (longer texts repeat tokens more), and
documents outside them are rejected.
"""

from __future__ import annotations

import functools
import os

import numpy as np
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickvault.llm.common import map_rows, stage, struct

SPACES = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
#: A band reaches so many interquartile ranges beyond the quartiles, and at least so far from the median.
REACH = 3.0
LEAST = {"chars_per_token": 0.3, "byte_share": 0.03, "evenness": 0.04, "tokens_per_word": 0.6}
#: Below so many tokens the measures say little, and only the base rules hold.
FEW_TOKENS = 50
#: So many distinct texts are needed for quartiles of their own.
ENOUGH = 20


def repeated_words(words: list[bytes], width: int = 8) -> int:
    """Words inside windows of ``width`` (a power of two) words that occur twice or more."""
    if len(words) <= width:
        return 0
    seen: dict[bytes, int] = {}
    ranks = np.array([seen.setdefault(w, len(seen)) for w in words])
    span = 1
    while span < width:  # the rank of a window follows from those of its halves
        pairs = ranks[:-span] * (len(words) + 1) + ranks[span:]
        ranks = np.unique(pairs, return_inverse=True)[1]
        span *= 2
    again = np.bincount(ranks)[ranks] > 1
    edges = np.zeros(len(words) + 1, np.int64)
    edges[:-width] += again
    edges[width:] -= again
    return int((np.cumsum(edges) > 0).sum())


def repeated_lines(text: str) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [x for x in text.split("\n") if x.strip(SPACES)]
    return len(lines) - len(set(lines))


@functools.lru_cache(maxsize=2)
def _model(path: str) -> tuple[sentencepiece.SentencePieceProcessor, np.ndarray]:
    sp = sentencepiece.SentencePieceProcessor(model_file=path)
    return sp, np.array([sp.is_byte(i) for i in range(sp.get_piece_size())])


def measure(df: DataFrame, model_file: str | None = None, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """Counts and fertility of each text; null texts count as empty.

    ``evenness`` is the entropy of the tokens as a share of the largest that so
    many tokens can have.
    """
    path = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")

    def rows(stream):
        sp, is_byte = _model(path)
        for key, text, lang, text_hash in stream:
            text = text or ""
            words = text.encode().split()
            ids = np.array(sp.encode(text, num_threads=1), np.int64)
            n = max(len(ids), 1)
            share = np.unique(ids, return_counts=True)[1] / n
            even = float(-(share * np.log2(share)).sum() / np.log2(min(max(n, 2), len(is_byte))))
            chars = len(text) - sum(map(text.count, SPACES))
            yield (key, lang, text_hash, len(words), chars, sum(map(text.count, SYMBOLS)), repeated_lines(text), repeated_words(words),
                   len(ids), len(text) / n, len(ids) / max(len(words), 1), float(is_byte[ids].sum() / n) if len(ids) else 0.0, even)

    fields = """lang string, text_hash long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
        n_tokens long, chars_per_token double, tokens_per_word double, byte_share double, evenness double"""
    texts = df.select(id_col, text_col, F.coalesce(F.col(lang_col), F.lit("")).alias("lang"), F.xxhash64(text_col))
    return map_rows(texts, rows, struct(df, id_col, fields))


def _resized(band: dict[str, list[float]], size: int, new: int) -> dict[str, list[float]]:
    """What a size class's band allows in another one: longer texts are less even, but don't have less entropy."""
    low, high = band["evenness"]
    return band | {"evenness": [low * min(1.0, size / new), high * max(1.0, size / new)]}


def _bands(texts: DataFrame) -> DataFrame:
    """``lang``, ``size_class`` and the lowest and highest ordinary value of each measure.

    Copies of a text count once, so that many of them don't narrow the band for others.
    A class of fewer than ``ENOUGH`` distinct texts takes the band of the nearest size
    that has them in its language; a language without any, what is ordinary in one of the
    others; and if no class has so many, the band of all texts.
    """
    once = texts.dropDuplicates(["lang", "size_class", "text_hash"])

    def band(c: str) -> Column:
        q = F.percentile_approx(c, [0.25, 0.5, 0.75], 1000)
        reach = REACH * (q[2] - q[0])
        return F.array(F.least(q[0] - reach, q[1] - LEAST[c]), F.greatest(q[2] + reach, q[1] + LEAST[c])).alias(c)

    bands = [band(c) for c in LEAST]
    classes = once.groupBy("lang", "size_class").agg(F.count("*").alias("n"), *bands).collect()  # a few for each language
    known: dict[str, dict[int, dict]] = {}
    for r in classes:
        if r.n >= ENOUGH:
            known.setdefault(r.lang, {})[r.size_class] = {c: r[c] for c in LEAST}
    everything = None if known or not classes else once.agg(*bands).first().asDict()

    def nearest(lang: str, size: int) -> dict[str, list[float]]:
        at = min(known[lang], key=lambda s: (abs(s - size), s))
        return _resized(known[lang][at], at, size)

    @functools.cache
    def elsewhere(size: int) -> dict[str, list[float]]:
        found = [nearest(lang, size) for lang in known]
        return {c: [min(b[c][0] for b in found), max(b[c][1] for b in found)] for c in LEAST}

    rows = []
    for r in classes:
        chosen = everything or (nearest(r.lang, r.size_class) if r.lang in known else elsewhere(r.size_class))
        rows.append((r.lang, r.size_class, *[chosen[c] for c in LEAST]))
    fields = ", ".join(f"{c}_band array<double>" for c in LEAST)
    return texts.sparkSession.createDataFrame(rows, f"lang string, size_class int, {fields}")


def judge(df: DataFrame, model_file: str | None = None, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """Measure every text and decide whether it is kept.

    Adds ``base_failed`` (under 20 words, or over 30 % of them in repeated
    passages) and ``kept``. The bands come from all texts of the same
    language and size class that pass the base rules, or from more of them where
    these are few; a null language is one of its own. Repeated rows are judged alike.
    """
    n = F.col("n_words")
    measured = stage(measure(df, model_file, id_col, text_col, lang_col).withColumn(
        "base_failed", (n < 20) | (100 * F.col("n_repeat_words") > 30 * n)).withColumn(
        "size_class", F.length(F.bin("n_words"))), "fertility")
    judged = ~F.col("base_failed") & (F.col("n_tokens") >= FEW_TOKENS)
    outside = F.lit(False)
    for c in LEAST:
        outside = outside | ~F.col(c).between(F.col(f"{c}_band")[0], F.col(f"{c}_band")[1])
    kept = ~F.col("base_failed") & ~F.coalesce(judged & outside, F.lit(False))
    bands = F.broadcast(_bands(measured.where(judged)))  # a row per language and size class
    return measured.join(bands, ["lang", "size_class"], "left").withColumn("kept", kept).drop("text_hash", *[f"{c}_band" for c in LEAST])


def keep_good(df: DataFrame, model_file: str | None = None, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The documents that are kept. Rows that share an id go together if one is rejected."""
    bad = judge(df, model_file, id_col, text_col, lang_col).where("not kept").select(F.col(id_col).alias("_dropped"))
    return df.join(bad, df[id_col].eqNullSafe(bad["_dropped"]), "left_anti")
