"""Byte-pair tokens against the tokenizers library, which reads the same vocabulary file."""

import hashlib
import os
import random
import time

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tradewatch.llm import byte_pairs

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(VOCABULARY)


@pytest.fixture(scope="module")
def pairs():
    return byte_pairs.BytePairs(byte_pairs.read_definition(VOCABULARY))


def packed(library, text):
    return np.array(library.encode(text, add_special_tokens=False).ids, "<u4").tobytes()


# Texts made up for the test: blanks of all kinds, endings, special tokens, letters of recent Unicode versions.
ODD = ["", " ", "  a", "a  ", "\t\n\x0b x\x1c\x85 y", "it's I'll we'VE 'S", "<|endoftext|>", "a <|endoftext|> b<|endoftext|>",
       "<|endoftext", "x" * 700, "ab" * 900 + " c", "1234567890" * 40, "汉字かな漢字", "é‍👩‍👩‍👧", "\U00016ea0a", "\x00\x7f"]


def test_tokens_equal_the_librarys(library, pairs):
    draw = random.Random(5)
    ranges = [(32, 127), (0, 0x250), (0x250, 0xD800), (0xE000, 0x110000), (32, 33), (9, 14)]
    texts = ODD + ["".join(chr(draw.randrange(*draw.choice(ranges))) for _ in range(draw.randrange(80))) for _ in range(3000)]
    encode = pairs.encoder()
    for text in texts:
        assert encode(text) == packed(library, text), ascii(text)
        assert pairs.decode(encode(text)) == text


def test_both_ways_to_merge_agree(pairs):
    draw = random.Random(6)
    for _ in range(300):
        word = bytes(draw.choice(b"etaoin srhl\xc3\xa9") for _ in range(draw.randrange(1, 300)))
        parts = [pairs.of_byte[b] for b in word]
        assert pairs._merge_short(list(parts)) == pairs._merge_long(list(parts))


def test_a_word_of_a_megabyte_takes_seconds(pairs):
    began = time.monotonic()
    tokens = pairs.encoder()("abcdefghij" * 100_000)
    assert pairs.decode(tokens) == "abcdefghij" * 100_000
    assert time.monotonic() - began < 60


def test_tokens_that_are_no_text_decode_like_the_librarys(library, pairs):
    draw = random.Random(7)
    for _ in range(300):
        ids = [draw.randrange(50257) for _ in range(8)]
        assert pairs.decode(np.array(ids, "<u4").tobytes()) == library.decode(ids, skip_special_tokens=False)


def test_documents(spark, library, scratch):
    rows = [(i, text, 7) for i, text in enumerate([None, *ODD, ODD[5]])] + [(3, ODD[5], None)]
    spark.createDataFrame(rows, "doc_id long, text string, tokens int").write.parquet(f"{scratch}/documents.parquet")
    got = sorted(map(tuple, byte_pairs.document_tokens(spark, scratch, VOCABULARY).collect()))
    want = []
    for i, text, _ in rows:
        tokens = packed(library, text or "")
        want.append((i, len(tokens) // 4, hashlib.sha256(tokens).hexdigest(), hashlib.sha256((text or "").encode()).hexdigest()))
    assert got == sorted(want)


def test_no_documents(spark, scratch):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    assert byte_pairs.document_tokens(spark, scratch, VOCABULARY).count() == 0


def test_other_kinds_of_vocabulary_are_refused():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with pytest.raises(ValueError):
        byte_pairs.BytePairs(byte_pairs.read_definition(path))


def test_null_tokens_decode_to_an_empty_text(spark):
    row = spark.range(1).select(byte_pairs.decode(F.lit(None).cast("binary"), byte_pairs.read_definition(VOCABULARY)))
    assert row.first()[0] == ""


def test_results_are_handed_back_before_a_whole_batch_is_converted():
    converted = []
    texts = pa.array(["a", None, "b"] * byte_pairs.ROWS_AT_ONCE)
    found = byte_pairs._converted(iter([texts, texts]), lambda text: converted.append(text) or text, pa.string())
    first = next(found)
    assert len(converted) == len(first) == byte_pairs.ROWS_AT_ONCE
    assert pa.concat_arrays([first, *found]) == pa.concat_arrays([texts, texts])
