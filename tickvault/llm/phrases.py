"""Phrases that occur more often than their parts suggest, from a partitioned suffix tree.

Every word starts a suffix: it and the words after it, cut off at the longest
phrase length and at the end of its piece of text. The tree over all suffixes
counts every phrase, as the total of the leaves below it. It is built in parts:

1. Words, then pairs, then longer phrases are counted into tables of fixed size. A
   phrase can only be frequent if all phrases inside it are, so a suffix ends where
   its place in such a table is too low. This drops no frequent phrase.
2. Equal suffixes are counted together and grouped by their first word. Where more
   distinct suffixes share it than one group may hold, they are grouped by two
   words, then three, and so on.
3. Each group's subtree is built from its sorted suffixes, independently of the
   others, as a stream that holds one path of the tree.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickvault.llm.common import map_rows, stage
from tickvault.llm.words import code_words, hash_words, mix, slices

ENDS = b".,;:!?\n\x0b\x0c\r"
#: Places in the table of counts; the filter made of it has one bit for each (16 MB).
PLACES = 1 << 27
#: Distinct suffixes that one subtree holds at least before it is divided.
SUBTREE = 200_000
#: Distinct suffixes that a task counts together before it passes them on.
TOGETHER = 1 << 19
#: Counting passes: words, pairs, and all longer phrases.
PASSES = 3
_PAGE = 1 << 16
_U = np.uint64
_PIECES = bytes.maketrans(ENDS + b"\t", b"." * len(ENDS) + b" ")


class _Slice:
    """The words of some texts of one language in a row, with a mark between pieces."""

    def __init__(self, lang: str, texts: list[bytes]):
        # Control characters other than the ends of pieces are parts of words, so only blanks may split.
        split = [[w for w in t.lower().translate(_PIECES).replace(b".", b" . ").split(b" ") if w] + [b"."] for t in texts]
        self.codes, _, self.words = code_words(split)
        self.inside = self.codes != pc.index(self.words, pa.scalar(b".", pa.binary())).as_py()
        self.hashes = mix(hash_words(self.words) + hash_words(pa.array([lang.encode()]), 1))

    def phrases(self, longest: int, filters: list[np.ndarray]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each length, where the phrases start that may be frequent, and their places in the table of counts.

        The filters known so far decide, and a phrase is out when the two phrases
        that are one word shorter are.
        """
        on, word = self.inside, self.hashes[self.codes]
        rolled = word.copy()
        for length in range(1, longest + 1):
            at = np.flatnonzero(on if length == 1 else on[:-1] & on[1:])
            if length > 1:
                rolled[at] = mix(rolled[at] * _U(3) + word[at + length - 1])
            place = rolled[at] % _U(PLACES)
            if len(filters) >= min(length, PASSES):
                may = (filters[min(length, PASSES) - 1][place >> _U(3)] >> (place & _U(7)).astype(np.uint8) & 1).astype(bool)
                at, place = at[may], place[may]
            on = np.zeros(len(word), bool)
            on[at] = True
            yield length, at, place


def _by_language(batch: pa.RecordBatch) -> Iterator[tuple[str, _Slice]]:
    """The texts of a batch in slices of one language, each with its language."""
    langs = batch.column(0)
    for lang in langs.unique():
        texts = batch.column(1).filter(pc.equal(langs, lang)).to_pylist()
        for part in slices(texts):
            yield lang.as_py(), _Slice(lang.as_py(), texts[part])


def _page_counts(texts: DataFrame, lengths: range, known: list) -> DataFrame:
    """Per input batch and page of the table of counts, the places in use and their counts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = []
            for _, words in _by_language(batch):
                found = words.phrases(lengths[-1], [f.value for f in known])
                held += [place.astype(np.uint32) for length, _, place in found if length in lengths]
            if not held:
                continue
            place, count = np.unique(np.concatenate(held), return_counts=True)
            if not len(place):
                continue
            page = place // _PAGE
            edge = np.flatnonzero(np.concatenate([[True], page[1:] != page[:-1]]))
            spans = list(zip(edge.tolist(), [*edge[1:].tolist(), len(page)], strict=True))
            low, capped = (place % _PAGE).astype("<u2"), np.minimum(count, 2**32 - 1).astype("<u4")
            yield pa.RecordBatch.from_arrays(
                [pa.array(page[edge].astype(np.int32)), pa.array([low[a:b].tobytes() for a, b in spans], pa.binary()), pa.array([capped[a:b].tobytes() for a, b in spans], pa.binary())],
                names=["page", "places", "counts"])

    return texts.mapInArrow(run, "page int, places binary, counts binary")


def _filter(texts: DataFrame, lengths: range, least: int, known: list) -> np.ndarray:
    """One bit for each place in the table that counts ``least`` phrases or more."""

    def bits(stream):
        page, counts = None, np.zeros(_PAGE, np.int64)
        for here, places, found in stream:
            if here != page:
                if page is not None:
                    yield page, np.packbits(counts >= least, bitorder="little").tobytes()
                page, counts = here, np.zeros(_PAGE, np.int64)
            counts[np.frombuffer(places, "<u2")] += np.frombuffer(found, "<u4")
        if page is not None:
            yield page, np.packbits(counts >= least, bitorder="little").tobytes()

    pages = _page_counts(texts, lengths, known).repartition("page").sortWithinPartitions("page")
    table = np.zeros(PLACES // 8, np.uint8)
    for page, found in map_rows(pages, bits, T.StructType.fromDDL("page int, bits binary"), batch=64).toLocalIterator():
        table[page * _PAGE // 8 : (page + 1) * _PAGE // 8] = np.frombuffer(found, np.uint8)
    return table


def _slice_suffixes(lang: str, words: _Slice, longest: int, filters: list[np.ndarray]) -> pa.Table:
    """The distinct suffixes of a slice, their words joined by blanks, with their counts."""
    size = np.zeros(len(words.codes), np.int8)
    for length, at, _ in words.phrases(longest, filters):
        size[at] = length
    at = np.flatnonzero(size)
    rows, counts = [pa.array([""])], [[int(words.inside.sum()) - len(at)]]
    # Suffixes of the same words so far have a number; each further word refines it.
    number = words.codes[at].astype(np.int64)
    for length in range(1, longest + 1):
        on = size[at] > length
        _, first, n = np.unique(number[~on], return_index=True, return_counts=True)
        start = at[~on][first]
        flat = words.words.take(pa.array(words.codes[start[:, None] + np.arange(length)].ravel())).cast(pa.string())
        rows.append(pc.binary_join(pa.ListArray.from_arrays(pa.array(np.arange(len(start) + 1) * length, pa.int32()), flat), " "))
        counts.append(n)
        at, number = at[on], np.unique(number[on], return_inverse=True)[1] * len(words.words)
        number = number + words.codes[at + length] if len(at) else number
    total = np.concatenate(counts).astype(np.int64)
    return pa.table({"lang": pa.array([lang] * len(total), pa.string()), "phrase": pa.concat_arrays(rows), "n": total})


def _suffix_parts(texts: DataFrame, longest: int, filters: list) -> DataFrame:
    """Suffixes with their counts in a part of the texts; words that can't be frequent are counted as an empty suffix.

    A task adds up the suffixes of its slices, up to ``TOGETHER`` distinct ones at a time.
    Each passes on most frequent suffixes once, so there are no more tasks than run at
    the same time: with one for every split, more text would bring more tasks and more
    suffixes to each.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.Table] = []
        for batch in batches:
            for lang, words in _by_language(batch):
                held.append(_slice_suffixes(lang, words, longest, [f.value for f in filters]))
                if sum(map(len, held)) > TOGETHER:
                    held = [_added_up(held)]
                    if 2 * len(held[0]) > TOGETHER:
                        yield from held.pop().to_batches(_PAGE)
        if held:
            yield from _added_up(held).to_batches(_PAGE)

    return texts.coalesce(texts.sparkSession.sparkContext.defaultParallelism).mapInArrow(run, "lang string, phrase string, n long")


def _suffixes(texts: DataFrame, longest: int, filters: list) -> DataFrame:
    """Distinct suffixes, as arrays of words, with their counts in all texts."""
    counted = _suffix_parts(texts, longest, filters).groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
    words = F.when(F.col("phrase") == "", F.array().cast("array<string>")).otherwise(F.split("phrase", " "))
    return counted.select("lang", words.alias("words"), "n")


def _added_up(tables: list[pa.Table]) -> pa.Table:
    total = pa.concat_tables(tables).group_by(["lang", "phrase"], use_threads=False).aggregate([("n", "sum")])
    return total.select(["lang", "phrase", "n_sum"]).rename_columns(["lang", "phrase", "n"])


def _grouped(suffixes: DataFrame, longest: int, room: int) -> DataFrame:
    """Suffixes with ``prefix``, the first words by which they are grouped: as many as it takes for groups of up to ``room``."""
    prefixes = suffixes.select("lang", F.explode(F.array(*[F.slice("words", 1, k) for k in range(1, longest)])).alias("prefix"), F.size("words").alias("size"))
    large = prefixes.groupBy("lang", "prefix").agg(F.count("*").alias("n")).where(F.col("n") > room).select("lang", "prefix", F.lit(True).alias("large"))
    large = stage(large, "large-prefixes")  # each level has at most 1,024 of them: `room` is no less than that share of the rows
    out = suffixes.withColumn("prefix", F.slice("words", 1, 1))
    for k in range(1, longest):
        out = out.join(F.broadcast(large.where(F.size("prefix") == k)), ["lang", "prefix"], "left")
        out = out.withColumn("prefix", F.when(F.col("large"), F.slice("words", 1, k + 1)).otherwise(F.col("prefix"))).drop("large")
    return out


def _subtrees(grouped: DataFrame) -> DataFrame:
    """Every node of every group's subtree with the total of its leaves."""

    def totals(stream):
        path, sums, lang = [], [], None
        for here, words, n in stream:
            shared = 0
            if here == lang:
                while shared < min(len(path), len(words)) and path[shared] == words[shared]:
                    shared += 1
            while len(path) > shared:
                yield lang, list(path), sums[-1]
                path.pop()
                total = sums.pop()
                if sums:
                    sums[-1] += total
            lang = here
            path += words[shared:]
            sums += [0] * (len(path) - len(sums))
            sums[-1] += n
        while path:
            yield lang, list(path), sums[-1]
            path.pop()
            total = sums.pop()
            if sums:
                sums[-1] += total

    dealt = grouped.repartition("lang", "prefix").sortWithinPartitions("lang", "words").select("lang", "words", "n")
    return map_rows(dealt, totals, T.StructType.fromDDL("lang string, words array<string>, n long"))


def count_phrases(df: DataFrame, longest: int = 5, least: int = 100, lang_col: str = "lang", text_col: str = "text", room: int = SUBTREE) -> DataFrame:
    """Every phrase of up to ``longest`` words that occurs ``least`` times in a language.

    Returns ``lang``, ``words`` and ``n``; the row without words has the number of
    all words of the language, frequent or not. Overlapping occurrences all count.
    """
    spark = df.sparkSession
    texts = df.select(F.coalesce(lang_col, F.lit("und")).alias("lang"), F.coalesce(text_col, F.lit("")).cast("binary").alias("text"))
    filters: list = []
    for lengths in (range(1, 2), range(2, 3), range(3, longest + 1)):
        if lengths:
            filters.append(spark.sparkContext.broadcast(_filter(texts, lengths, least, filters)))
    suffixes = stage(_suffixes(texts, longest, filters), "suffixes")
    words = suffixes.groupBy("lang").agg(F.sum("n").alias("n")).select("lang", F.array().cast("array<string>").alias("words"), "n")
    room = max(room, suffixes.count() // 1024)
    # A prefix that was too large for one group has a part of its total in each.
    nodes = _subtrees(_grouped(suffixes.where(F.size("words") > 0), longest, room)).groupBy("lang", "words").agg(F.sum("n").alias("n"))
    return nodes.where(F.col("n") >= least).unionByName(words.where("n > 0"))


def _wide(c: Column) -> Column:
    return c.cast("decimal(19,0)")


def find_collocations(
    df: DataFrame, longest: int = 5, least: int = 100, best: int = 2000, inside: int = 100, lang_col: str = "lang", text_col: str = "text", room: int = SUBTREE
) -> DataFrame:
    """The ``best`` phrases of each language whose words keep together.

    Texts are lower-cased (A-Z only), split into pieces at ``.,;:!?`` and line ends
    and into words at blanks and tabs. A phrase of two words or more is scored by
    how much more often it occurs than its two parts would meet by chance, times
    1,000, rounded down, at the cut where that is least. A phrase inside a longer
    one goes when the longer has ``inside`` percent of its occurrences.

    Returns ``lang`` (``und`` for null), ``rank``, ``phrase``, its count ``a``, the
    counts ``l`` and ``r`` of its parts, the number of words ``n`` and ``score``.
    Ties go to the higher count, then to the phrase that sorts first. Null and
    empty texts have no words; repeated rows count as often as they occur.
    """
    counted = stage(count_phrases(df, longest, least, lang_col, text_col, room), "phrases")
    parts = counted.where(F.size("words") > 0)
    phrases = parts.where(F.size("words") > 1)
    cuts = phrases.select("lang", "words", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("cut"))
    cuts = cuts.withColumns({"first": F.slice("words", 1, F.col("cut")), "rest": F.slice("words", F.col("cut") + 1, longest)})
    cuts = cuts.join(parts.select("lang", F.col("words").alias("first"), F.col("n").alias("l")), ["lang", "first"])
    cuts = cuts.join(parts.select("lang", F.col("words").alias("rest"), F.col("n").alias("r")), ["lang", "rest"])
    cuts = cuts.join(F.broadcast(counted.where(F.size("words") == 0).select("lang", "n")), "lang")  # one row a language
    cuts = cuts.withColumn("over", _wide(F.col("a") * 1000) * _wide(F.col("n"))).withColumn("under", _wide(F.col("l")) * _wide(F.col("r")))
    scored = cuts.withColumn("score", F.expr("over div under")).groupBy("lang", "words").agg(F.min(F.struct("score", "cut", "a", "l", "r", "n")).alias("at"))

    spans = F.flatten(F.transform(F.sequence(F.lit(2), F.size("words") - 1), lambda k: F.transform(F.sequence(F.lit(1), F.size("words") - k + 1), lambda i: F.slice("words", i, k))))
    longer = phrases.where(F.size("words") > 2).select("lang", F.explode(spans).alias("words"), F.col("n").alias("most")).groupBy("lang", "words").agg(F.max("most").alias("most"))
    kept = scored.join(longer, ["lang", "words"], "left").where(F.col("most").isNull() | (100 * F.col("most") < inside * F.col("at.a")))
    named = kept.select("lang", F.array_join("words", " ").alias("phrase"), "at.a", "at.l", "at.r", "at.n", "at.score")
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # The best of each share of a language first, so that no task sorts a whole language.
    share = F.pmod(F.xxhash64("phrase"), F.lit(64))
    leading = named.withColumn("share", share).withColumn("rank", F.row_number().over(Window.partitionBy("lang", "share").orderBy(*order))).where(F.col("rank") <= best)
    ranked = leading.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).where(F.col("rank") <= best)
    return ranked.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
