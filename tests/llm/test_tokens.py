"""Token counts and packing, against the tokenisers' own results."""

import os
import random
import zlib
from array import array

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tickvault.llm import packing, token_prefix

PIECES = [*"abcdehinorst THE.,!\n\t  é€中▁😀1　ñ²'", " the", "ing", "ation", "<s>", "<0x0A>", "   ", "<|endoftext|>", "'re"]


def random_texts(n, longest=25):
    rng = random.Random(5)
    return ["".join(rng.choice(PIECES) for _ in range(rng.randint(0, longest))) for _ in range(n)]


def test_every_prefix_has_the_encoders_count(tokenizers):
    path = os.path.join(tokenizers, "piece_bpe_32k.model")
    counter, encoder = token_prefix.PrefixCounter(path), sentencepiece.SentencePieceProcessor(model_file=path)
    for text in random_texts(400):
        counts = np.cumsum(np.frombuffer(counter.steps(text), np.int8)).tolist()
        assert counts == [len(encoder.encode(text[:i])) for i in range(1, len(text) + 1)], text


def test_counts_truncation_and_odd_rows(odd, odd_texts, nothing, tokenizers):
    encoder = sentencepiece.SentencePieceProcessor(model_file=os.path.join(tokenizers, "piece_bpe_32k.model"))
    counted = token_prefix.count_prefix_tokens(odd)
    rows = counted.select("*", token_prefix.tokens_before("prefix_steps", 7).alias("seven"), token_prefix.fitting_prefix("prefix_steps", 5).alias("fits")).collect()
    assert len(rows) == len(odd_texts) + 1
    texts = dict(odd_texts)
    for r in rows:
        text = texts[r.doc_id] or ""
        assert (r.n_bytes, r.n_tokens, r.seven) == (len(text.encode()), len(encoder.encode(text)), len(encoder.encode(text[:7])))
        assert len(encoder.encode(text[: r.fits])) <= 5
        assert all(len(encoder.encode(text[:k])) > 5 for k in range(r.fits + 1, min(len(text), r.fits + 20) + 1))
    assert token_prefix.count_prefix_tokens(nothing).count() == 0


def test_encoder_gives_the_tokenizers_ids(tokenizers):
    own = packing.Encoder(os.path.join(tokenizers, "byte_bpe_50k.tiktoken"))
    other = Tokenizer.from_file(os.path.join(tokenizers, "byte_bpe_50k.json"))
    other.encode_special_tokens = True
    for text in random_texts(3000, 12):
        assert np.frombuffer(own.ids(text), "<u4").tolist() == other.encode(text, add_special_tokens=False).ids, text


@pytest.mark.parametrize("size", [16, 2048])
def test_packing_is_an_exact_round_trip(odd, odd_texts, tokenizers, size):
    own = packing.Encoder(os.path.join(tokenizers, "byte_bpe_50k.tiktoken"))
    rows = packing.pack_documents(odd.dropDuplicates(["doc_id"]), size=size).toPandas()
    for key, text in odd_texts:
        pieces = rows[rows.doc_id == key].sort_values("start")
        ids = b"".join(pieces.ids)
        assert ids == own.ids(text or "") + array("I", [1]).tobytes()
        assert (pieces.start == pieces.length.cumsum() - pieces.length).all() and (pieces.doc_tokens == len(ids) // 4).all()
        assert [zlib.crc32(x) for x in pieces.ids] == pieces.ids_crc32.tolist()
    full = rows.sort_values(["sequence_id", "offset"]).groupby("sequence_id")
    assert (full.length.sum() <= size).all()
    assert (full.length.cumsum() - rows.length == rows.offset).all()


def test_packing_pads_little_and_takes_empty_tables(spark, nothing):
    docs = spark.range(4000).select(F.col("id").alias("doc_id"), F.repeat(F.lit("word "), (F.hash("id") % 200 + 250).cast("int")).alias("text")).repartition(4)
    lengths = packing.pack_documents(docs, keep_ids=False).groupBy("sequence_id").agg(F.sum("length").alias("n")).toPandas().n
    assert lengths.sum() / (2048 * len(lengths)) > 0.95
    assert packing.pack_documents(nothing).count() == 0
