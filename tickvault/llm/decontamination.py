"""Benchmark decontamination: find test passages inside training texts, in DataFrame operations only.

Benchmark items are normalised to words and cut into windows, which form a
broadcast hash set. Each window is filed under its longest word: a text is first
scanned for those words, and only the windows around one are hashed and looked up.
What the set holds is then verified word by word, so a hit is a real one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickvault.llm.common import stage

#: Every ASCII character but digits and letters separates words.
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
SIGNS = "".join(c for c in map(chr, range(128)) if not c.isalnum())
#: Beyond so many windows the set isn't broadcast: all windows are then looked up by a shuffle.
BROADCAST_WINDOWS = 200_000


def normal_words(text: Column | str) -> Column:
    """Words of a text: runs of digits, letters and non-ASCII characters, A-Z in lower case. Null has none."""
    text = F.col(text) if isinstance(text, str) else text
    spaced = F.translate(F.coalesce(text, F.lit("")), UPPER + SIGNS, LOWER + " " * len(SIGNS))
    return F.array_remove(F.split(spaced, " "), "")


def benchmark_windows(benchmark: DataFrame, width: int, id_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """``item``, ``wide`` and ``window`` (the words, joined by spaces); a shorter item is one window."""
    items = benchmark.select(F.col(id_col).alias("item"), normal_words(text_col).alias("words")).where(F.size("words") > 0)
    wide = F.least(F.size("words"), F.lit(width))
    starts = F.sequence(F.lit(1), F.size("words") - wide + 1)
    return items.select("item", wide.alias("wide"), F.explode(F.transform(starts, lambda i: F.array_join(F.slice("words", i, wide), " "))).alias("window")).distinct()


def _filed(windows: DataFrame) -> dict[int, tuple[list[str], list[int]] | None]:
    """For each window width the longest word and the hash of each window, or None if they are too many to list."""
    words = F.split("window", " ")
    longest = F.array_max(F.transform(words, lambda w: F.struct(F.length(w).alias("n"), w.alias("w")))).w
    found = windows.select("wide", longest.alias("word"), F.xxhash64("window").alias("hash")).limit(BROADCAST_WINDOWS + 1).collect()
    if len(found) > BROADCAST_WINDOWS:
        return {r.wide: None for r in windows.select("wide").distinct().collect()}
    wides = {r.wide for r in found}
    return {n: (sorted({r.word for r in found if r.wide == n}), sorted({r.hash for r in found if r.wide == n})) for n in wides}


def _windows_near(filed: tuple[list[str], list[int]] | None, wide: int) -> Column:
    """The windows of ``wide`` words of a row that a benchmark may hold; all of them without a list."""
    last = F.size("words")

    def window(start: Column) -> Column:
        return F.array_join(F.slice("words", start, wide), " ")

    starts = F.sequence(F.lit(1), last)
    if filed:
        words, hashes = filed
        places = F.filter(starts, lambda i: F.element_at("words", i).isin(words))
        starts = F.array_distinct(F.flatten(F.transform(places, lambda i: F.sequence(F.greatest(i - wide + 1, F.lit(1)), i))))
        starts = F.filter(starts, lambda s: F.xxhash64(window(s)).isin(hashes))
    starts = F.filter(starts, lambda s: s + wide - 1 <= last)
    return F.transform(starts, lambda s: F.struct(F.lit(wide).alias("wide"), s.alias("start"), window(s).alias("window")))


def find_benchmark_text(df: DataFrame, benchmark: DataFrame, width: int = 10, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find every occurrence of a benchmark window of ``width`` words in every text.

    Returns one row per input row: the id, ``n_words``, ``hit_words`` (sorted
    positions, from 0, of the words inside an occurrence; empty if none) and
    ``items`` (sorted ids of the items found). Null and empty texts have no
    words; items without words are never found; repeated rows return repeatedly.
    """
    windows = benchmark_windows(benchmark, width)
    filed = _filed(windows)
    nothing = F.array().cast("array<struct<wide:int,start:int,window:string>>")
    looked_up = [nothing, *(_windows_near(words, wide) for wide, words in sorted(filed.items()))]
    scanned = df.select(F.col(id_col), normal_words(text_col).alias("words")).select(
        F.monotonically_increasing_id().alias("_row"), id_col, F.size("words").alias("n_words"),
        F.when(F.size("words") > 0, F.concat(*looked_up)).alias("_windows"))
    scanned = stage(scanned, "windows")  # row numbers hold from here on, and texts are split once

    known = windows.groupBy("window").agg(F.collect_set("item").alias("found"))
    if windows.limit(BROADCAST_WINDOWS + 1).count() <= BROADCAST_WINDOWS:
        known = F.broadcast(known)
    hits = (
        scanned.select("_row", F.inline("_windows")).join(known, "window")
        .select("_row", "found", F.sequence(F.col("start") - 1, F.col("start") + F.col("wide") - 2).alias("places"))
        .groupBy("_row")
        .agg(F.array_sort(F.array_distinct(F.flatten(F.collect_set("places")))).alias("hit_words"),
             F.array_sort(F.array_distinct(F.flatten(F.collect_set("found")))).alias("items"))
    )
    none = F.array()
    return scanned.select("_row", id_col, "n_words").join(hits, "_row", "left").select(
        id_col, "n_words", F.coalesce("hit_words", none.cast("array<int>")).alias("hit_words"),
        F.coalesce("items", none.cast(hits.schema["items"].dataType)).alias("items"))


def drop_contaminated(df: DataFrame, benchmark: DataFrame, width: int = 10, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Keep the documents that hold no benchmark window. Rows that share an id go together."""
    found = find_benchmark_text(df, benchmark, width, id_col, text_col)
    bad = found.where(F.size("hit_words") > 0).select(F.col(id_col).alias("_dropped"))
    return df.join(bad, df[id_col].eqNullSafe(bad["_dropped"]), "left_anti")


def cut_benchmark_text(text: Column | str, hit_words: Column | str) -> Column:
    """The text without the words at the given positions, and without what separates them from the word before."""
    word = SEPARATORS.replace("[", "[^")
    pieces = F.regexp_extract_all(text, F.lit(f"{SEPARATORS[:-1]}*{word}|{SEPARATORS}$"), F.lit(0))
    return F.array_join(F.filter(pieces, lambda _, i: ~F.array_contains(hit_words, i)), "")
