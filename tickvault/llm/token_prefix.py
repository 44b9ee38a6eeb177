"""Exact token counts for every prefix of every text.

A byte-pair encoder has a useful property: take the last token off the encoding
of a prefix, and what remains is the encoding of the shorter prefix. So

    count(i) = count(i - len(t)) + 1,   t = last token of the first i characters

and one pass over a text yields the count at every character. Which token ends
prefix ``i`` follows from pairs alone: ``t`` fits behind the last token ``p`` of
the shorter prefix exactly when the encoder leaves ``p + t`` as those two tokens.

No piece of the vocabulary continues from one word into the next, nor from letters
into signs, so the counts of such runs add up (the constructor checks this). Each
distinct run is solved once per worker and its steps are reused.
"""

from __future__ import annotations

import functools
import os
import re

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from tickvault.llm.common import map_rows, struct, text_bytes

SPACE = "▁"
#: Distinct words a worker remembers before it starts afresh.
REMEMBERED = 800_000
#: A run of letters, or of anything else, each with the spaces before it.
_WORDS = re.compile(rf"{SPACE}*[^\W\d_¹²³]+|{SPACE}*(?:(?!{SPACE})[\W\d_¹²³])+|{SPACE}+")


class PrefixCounter:
    """Token counts of all prefixes, for one sentencepiece BPE model."""

    def __init__(self, model_file: str):
        model = ModelProto()
        with open(model_file, "rb") as f:
            model.ParseFromString(f.read())
        model.normalizer_spec.add_dummy_prefix = False  # else nothing but whole texts could be encoded
        sp = self.sp = sentencepiece.SentencePieceProcessor(model_proto=model.SerializeToString())
        size = sp.get_piece_size()
        self.pieces = {sp.id_to_piece(i) for i in range(size) if not (sp.is_control(i) or sp.is_unknown(i) or sp.is_byte(i))}
        if crossing := [p for p in self.pieces if len(_WORDS.findall(p)) > 1]:
            raise ValueError(f"pieces such as {crossing[:5]} span words; the counts of words don't add up")
        self.longest = max(map(len, self.pieces))
        self.fits: dict[tuple[str, str], bool] = {}
        self.words: dict[str, bytes] = {}

    def _fit(self, before: str, token: str) -> bool:
        key = (before, token)
        found = self.fits.get(key)
        if found is None:
            if len(self.fits) >= REMEMBERED:
                self.fits.clear()
            want = [token] if not before else [before, token]
            found = self.fits[key] = self.sp.encode(before + token, out_type=str) == want
        return found

    def _solve(self, word: str) -> bytes:
        """Change in the token count at each character of a word, as signed bytes."""
        pieces, fits, fit = self.pieces, self.fits, self._fit
        last, count, steps, k = [""], [0], [], 0
        for i, c in enumerate(word, 1):
            if c not in pieces:  # spelt as bytes, and joined with nothing
                last.append("")
                count.append(count[-1] + len(c.encode()))
                k = 0
            else:
                # Most often the last token grows by this character, or it starts a new one.
                for k in (k + 1, 1, 2, 3, *range(4, min(i, self.longest) + 1)):
                    token = word[i - k : i]
                    if token in pieces:
                        pair = last[i - k], token
                        if (fits[pair] if pair in fits else fit(*pair)):
                            break
                last.append(token)
                count.append(count[i - k] + 1)
            steps.append((count[i] - count[i - 1]) & 0xFF)
        return bytes(steps)

    def _word(self, word: str) -> bytes:
        found = self.words.get(word)
        if found is None:
            found = self._solve(word)
            if len(word) <= 64:
                if len(self.words) >= REMEMBERED:
                    self.words.clear()
                self.words[word] = found
        return found

    def steps(self, text: str) -> bytes:
        """One signed byte per character: what it adds to the token count."""
        if not text:
            return b""
        marked = SPACE + text.replace(" ", SPACE)
        get = self.words.get
        out = b"".join([get(w) or self._word(w) for w in _WORDS.findall(marked)])
        # The encoder puts a space of its own in front, which is no character of the text.
        return bytes([(out[0] + out[1]) & 0xFF]) + out[2:]


@functools.lru_cache(maxsize=2)
def _counter(model_file: str) -> PrefixCounter:
    """One counter per worker process, kept from task to task."""
    return PrefixCounter(model_file)


def count_prefix_tokens(df: DataFrame, model_file: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Count the tokens of each text and of all its prefixes.

    Returns the id, ``n_bytes``, ``n_tokens`` and ``prefix_steps``, a binary with
    one signed byte per character. ``tokens_before`` and ``fitting_prefix`` answer
    questions from it without encoding again. Null texts count as empty: no
    bytes, no tokens, no steps. Repeated rows give repeated results.
    """
    path = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")

    def rows(stream):
        counter = _counter(path)
        for key, size, text in stream:
            steps = counter.steps(text or "")
            yield key, size, int(np.frombuffer(steps, np.int8).sum(dtype=np.int64)), steps

    narrow = df.select(id_col, text_bytes(text_col).alias("n_bytes"), text_col)
    return map_rows(narrow, rows, struct(df, id_col, "n_bytes long, n_tokens long, prefix_steps binary"), batch=512)


def tokens_before(steps: Column | str, n_chars: Column | int) -> Column:
    """Exact token count of a text's first ``n_chars`` characters."""

    @F.pandas_udf("long")
    def count(s: pd.Series, n: pd.Series) -> pd.Series:
        return pd.Series([int(np.frombuffer(b, np.int8)[: max(k, 0)].sum(dtype=np.int64)) for b, k in zip(s, n, strict=True)])

    return count(steps, F.lit(n_chars) if isinstance(n_chars, int) else n_chars)


def fitting_prefix(steps: Column | str, budget: Column | int) -> Column:
    """Length in characters of the longest prefix with at most ``budget`` tokens."""

    def longest(b: bytes, most: int) -> int:
        counts = np.concatenate([[0], np.cumsum(np.frombuffer(b, np.int8), dtype=np.int64)])
        return int(np.flatnonzero(counts <= max(most, 0))[-1])

    @F.pandas_udf("long")
    def length(s: pd.Series, n: pd.Series) -> pd.Series:
        return pd.Series([longest(b, k) for b, k in zip(s, n, strict=True)])

    return length(steps, F.lit(budget) if isinstance(budget, int) else budget)
