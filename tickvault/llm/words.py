"""Words of many texts at once, as numbers."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash

#: Texts are coded in slices of about so many bytes.
SLICE = 8 << 20


def slices(texts: Sequence[bytes]) -> Iterator[slice]:
    """Runs of neighbouring texts of about ``SLICE`` bytes, of one text at least."""
    start = held = 0
    for i, text in enumerate(texts):
        if held and held + len(text) > SLICE:
            yield slice(start, i)
            start, held = i, 0
        held += len(text)
    if start < len(texts):
        yield slice(start, len(texts))


def code_words(split: Sequence[list[bytes]]) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Codes of all words in a row, where each text begins and ends, and the distinct words."""
    bounds = np.cumsum([0, *map(len, split)])
    words = pa.array([w for words in split for w in words], pa.binary()).dictionary_encode()
    return words.indices.to_numpy(), bounds, words.dictionary


def hash_words(words: pa.Array, seed: int = 0) -> np.ndarray:
    """64-bit hash of each word."""
    return np.fromiter((xxhash.xxh64_intdigest(w, seed) for w in words.to_pylist()), np.uint64, len(words))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))
