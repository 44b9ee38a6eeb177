import os

import pytest


@pytest.fixture(scope="session")
def tokenizers():
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def odd_texts():
    """Rows made up for the tests: nulls, repeats, ties, white space, signs, long words and long texts."""
    words = [f"w{i % 97}x{i}" for i in range(6000)]
    texts = [
        None, "", " ", "\n\n \t", "a", "The quick brown fox", "The quick brown fox", "THE QUICK brown fox jumps over it",
        "É é ñ 中文 😀 ² 12.5% <s> </s>", "tail  spaces  ", "  lead", "x" * 3000, " ".join(words), " ".join(words[:3000]) + " end",
        "line\nline\n\nline\nother", "a b c d e f g h " * 30, "Released under the MIT License.",
    ]
    return [(i, t) for i, t in enumerate(texts)]


@pytest.fixture(scope="session")
def odd(spark, odd_texts):
    """The same rows with extra columns whose names clash with results, one row twice."""
    rows = [(i, t, None if i % 3 else "en", 1.5, "x", i) for i, t in [*odd_texts, odd_texts[5]]]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, score double, shard string, n_words int").repartition(3)


@pytest.fixture(scope="session")
def nothing(odd):
    return odd.limit(0)
