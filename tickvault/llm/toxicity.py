"""Toxicity from compression: which of two dictionaries shortens a text more?

A zstandard dictionary holds text that a compressor may refer back to. Two are
trained from labelled texts: one on ordinary text, and one that also ends in stems
typical of toxic texts. Stems are picked one by one for the toxic texts that the
earlier ones leave uncovered, so that every language and manner of speaking among
the labelled texts gets its own. Small windows of a text are compressed with both.
A window that comes out shorter with the toxic one has toxic wording, and a logistic
curve fitted on the same labelled texts turns the differences into a score.
"""

from __future__ import annotations

import functools
from collections import Counter
from dataclasses import dataclass

import numpy as np
import zstandard as zs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickvault.llm.common import map_rows, struct

WINDOW = 48
#: Lengths of stems in bytes, rising, and how much more common they are in toxic texts.
LENGTHS, RATIO = (6, 8), 15
#: Bytes of ordinary text that both dictionaries share, and of the toxic one's stems at most.
SHARED, STEMS = 6000, 300
#: What a toxic text still counts for each time that a stem in it has been picked.
COVERED = 0.7


@dataclass(frozen=True)
class ToxicityModel:
    toxic: bytes
    ordinary: bytes
    weights: tuple[float, ...]


def _windows(text: str) -> list[bytes]:
    data = text.lower().encode()
    return [data[i : i + WINDOW] for i in range(0, max(len(data) - WINDOW // 2, 1), WINDOW // 2)]


@functools.lru_cache(maxsize=8)
def _compressor(dictionary: bytes) -> zs.ZstdCompressor:
    settings = zs.ZstdCompressionParameters.from_level(3, min_match=4, write_content_size=False, write_dict_id=False)
    return zs.ZstdCompressor(dict_data=zs.ZstdCompressionDict(dictionary, dict_type=zs.DICT_TYPE_RAWCONTENT), compression_params=settings)


def _features(text: str, toxic: bytes, ordinary: bytes) -> list[float]:
    """The largest, third largest and mean saving, the shares of windows with a clear or fair one, and the text's size."""
    a, b = _compressor(ordinary).compress, _compressor(toxic).compress
    saved = np.array([len(a(w)) - len(b(w)) for w in _windows(text)])
    top = np.sort(saved)[::-1]
    clear, fair = (float((saved >= least).mean()) * 10 for least in (6, 3))
    return [1.0, float(top[0]), float(top[min(2, len(top) - 1)]), clear, fair, float(saved.mean()), float(np.log2(len(saved)))]


def _score(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(features @ weights, -30, 30)))


def _grams(text: bytes, length: int) -> set[bytes]:
    return {text[i : i + length] for i in range(len(text) - length + 1)}


def _typical(toxic: list[bytes], ordinary: list[bytes], least: int) -> dict[bytes, list[int]]:
    """Strings far more common in toxic texts than in others, with the numbers of the toxic texts that hold them."""
    typical: dict[bytes, list[int]] = {}
    shorter = None
    for before, length in zip((0, *LENGTHS), LENGTHS, strict=False):
        held: dict[bytes, list[int]] = {}
        for i, text in enumerate(toxic):
            for g in _grams(text, length):
                if shorter is None or g[:before] in shorter:
                    held.setdefault(g, []).append(i)
        # A string is no more common than its beginning, so rare ones need no longer forms.
        shorter = {g: texts for g, texts in held.items() if len(texts) >= least}
        others: Counter = Counter()
        for text in ordinary:
            others.update(shorter.keys() & _grams(text, length))
        typical |= {g: texts for g, texts in shorter.items() if len(texts) / len(toxic) > RATIO * (others[g] + 1) / len(ordinary)}
    return typical


def _stems(toxic: list[bytes], ordinary: list[bytes]) -> list[bytes]:
    """Typical strings that together cover the toxic texts, the most useful first; no two share a string of the least length."""
    least = max(5, len(toxic) // 100)
    typical = _typical(toxic, ordinary, least)
    if not typical:
        return []
    grams = sorted(typical)
    texts = np.concatenate([typical[g] for g in grams])
    first = np.cumsum([0, *[len(typical[g]) for g in grams[:-1]]])
    worth, open_, out, used = np.array([len(g) - 2.0 for g in grams]), np.ones(len(toxic)), [], set()
    while True:
        gain = np.add.reduceat(open_[texts], first) * worth
        best = int(gain.argmax())
        stem = grams[best]
        if gain[best] <= least or sum(map(len, out)) + len(stem) > STEMS:
            return out
        worth[best] = 0
        open_[typical[stem]] *= COVERED
        if not used & _grams(stem, LENGTHS[0]):
            out.append(stem)
            used |= _grams(stem, LENGTHS[0])


def _fit(toxic: list[str], ordinary: list[str]) -> ToxicityModel:
    samples = [w for t in ordinary for w in _windows(t)]
    try:
        shared = zs.train_dictionary(SHARED + 1000, samples[:: len(samples) // 20_000 + 1]).as_bytes()[-SHARED:]
    except zs.ZstdError:  # too little text to choose from: take it as it is
        shared = b"".join(samples[::2])[-SHARED:]
    # The nearest text is the cheapest to refer to, so the most useful stems come last.
    stems = b"".join(reversed(_stems(*([t.lower().encode() for t in texts] for texts in (toxic, ordinary)))))
    # Zeros keep the shared text equally far away in both.
    dictionaries = shared + stems, shared + bytes(len(stems))

    x = np.array([_features(t, *dictionaries) for t in toxic + ordinary])
    y = np.repeat([1.0, 0.0], [len(toxic), len(ordinary)])
    w = np.zeros(x.shape[1])
    for _ in range(25):  # Newton's steps, slightly drawn to zero
        p = _score(x, w)
        w += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(len(w)), x.T @ (y - p) - 0.1 * w)
    return ToxicityModel(*dictionaries, tuple(w))


def draw_labels(labels: DataFrame, sample: int = 6000, id_col: str = "doc_id", label_col: str = "toxic") -> DataFrame:
    """A share of the labels, drawn by the id's hash, that comes to about ``sample`` rows; all if there are fewer.

    Drawing labels before their texts are joined bounds what has to move.
    """
    known = labels.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull())
    share = min(1.0, sample / max(known.count(), 1))
    return known.where(F.pmod(F.xxhash64(id_col), F.lit(1 << 32)) < int(share * (1 << 32)))


def fit_toxicity(labelled: DataFrame, sample: int = 6000, longest: int = 30_000, text_col: str = "text", label_col: str = "toxic") -> ToxicityModel | None:
    """Fit a model on at most ``sample`` labelled texts of at most ``longest`` characters.

    The sample is drawn by hash, so it is the same in every run. Returns None when
    either class has fewer than 5 texts in it.
    """
    rows = labelled.where(F.col(text_col).isNotNull() & F.col(label_col).isNotNull() & (F.length(text_col) <= longest))
    rows = rows.select(F.col(text_col).alias("text"), F.col(label_col).cast("int").alias("label")).orderBy(F.xxhash64("text"), "text").limit(sample).collect()
    toxic, ordinary = ([r.text for r in rows if r.label == k] for k in (1, 0))
    return _fit(toxic, ordinary) if min(len(toxic), len(ordinary)) >= 5 else None


def score_toxicity(df: DataFrame, model: ToxicityModel | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id, ``score`` from 0 to 1, and ``saved``, the most bytes that the toxic dictionary saved in a window.

    Every window of every text counts. Null and empty texts are one empty window;
    without a model all scores are 0; repeated rows score alike.
    """

    def rows(stream):
        for key, text in stream:
            if model is None:
                yield key, 0.0, 0
            else:
                x = np.array(_features(text or "", model.toxic, model.ordinary))
                yield key, float(_score(x, np.array(model.weights))), int(x[1])

    return map_rows(df.select(id_col, text_col), rows, struct(df, id_col, "score double, saved long"))
