"""Collocations against a plain count of all phrases."""

import random
import re
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from tradewatch.llm import phrases

SCHEMA = "doc_id long, text string, lang string, phrase string, count int"


def plain_collocations(rows, least=30):
    """(lang, rank, phrase, a, l, r, n, score) by the definition; rows are (text, lang)."""
    f = Counter()
    n = Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang] += len(words)
            f.update((lang, *words[i:i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    candidates = {p: a for p, a in f.items() if len(p) > 2 and a >= least}
    inside = Counter()
    for (lang, *words), a in candidates.items():
        for k in range(2, len(words)):
            for i in range(len(words) - k + 1):
                key = (lang, *words[i:i + k])
                inside[key] = max(inside[key], a)
    found = []
    for (lang, *words), a in candidates.items():
        if 100 * inside[lang, *words] >= 80 * a:
            continue
        cuts = [(f[lang, *words[:k]], f[lang, *words[k:]]) for k in range(1, len(words))]
        score, _, left, right = min((2000000 * a // (x + y), k, x, y) for k, (x, y) in enumerate(cuts))
        found.append((lang, -score, -a, " ".join(words).encode(), left, right))
    ranks = Counter()
    out = []
    for lang, score, a, phrase, left, right in sorted(found):
        ranks[lang] += 1
        if ranks[lang] <= 2000:
            out.append((lang, ranks[lang], phrase.decode(), -a, left, right, n[lang], -score))
    return out


def made_up(draw, n):
    """Texts made up for the test: few words, so that phrases repeat, with stock phrases and blanks of all kinds."""
    stock = ["on the other hand", "New York", "as soon as possible", "ça va", "\x00 \x7f", "a a a a a"]
    words = ["the", "of", "a", "Über", "über", "x1", "y", "z", "été", "\x0b", "-"]
    gaps = [" ", " ", " ", "  ", "\t", ", ", ".", "\n", "\r\n", "!? "]
    return [("".join(draw.choice(stock if draw.random() < 0.2 else words) + draw.choice(gaps) for _ in range(draw.randrange(60))), draw.choice(["en", "fr", None, "und"])) for _ in range(n)]


@pytest.fixture(params=[phrases.SPREAD_OVER, 40])
def spread_over(request):
    """With the low value, most pairs are spread over tasks by their third word."""
    return request.param


def test_collocations_equal_plain_counts(spark, spread_over):
    rows = made_up(random.Random(4), 3000) + [(None, "en"), ("", "en"), ("...", None), ("one", "xx")]
    docs = spark.createDataFrame([(1, text, lang, "own", 1) for text, lang in rows], SCHEMA).repartition(5)
    got = phrases.rank_collocations(phrases.phrase_counts(docs, spread_over=spread_over))
    want = plain_collocations(rows)
    assert len(want) > 100 and sorted(map(tuple, got.collect())) == sorted(want)


def test_texts_are_cut_between_documents_only():
    rows = made_up(random.Random(9), 200)
    batch = pa.RecordBatch.from_pydict({"lang": pa.array([lang or "und" for _, lang in rows]), "text": pa.array([text for text, _ in rows])})
    whole = phrases._read(batch)
    parts = [phrases._read(part) for part in phrases._chunks(iter([batch]), 500)]
    assert len(parts) > 20 and sum(len(p.piece) for p in parts) == len(whole.piece)
    assert b"".join(p.text.tobytes() for p in parts) == whole.text.tobytes()


def test_documents_with_a_very_long_text(spark, scratch):
    rows = [("to be or not to be, " * 100_000, "en"), ("x" * 1_000_000, "en")]
    spark.createDataFrame([(i, *r, None, None) for i, r in enumerate(rows)], SCHEMA).write.parquet(f"{scratch}/documents.parquet")
    assert sorted(map(tuple, phrases.document_collocations(spark, scratch).collect())) == sorted(plain_collocations(rows))


def test_no_documents(spark, scratch):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{scratch}/documents.parquet")
    assert phrases.document_collocations(spark, scratch).count() == 0


def test_scores_stay_exact_past_64_bits(spark):
    a = 10**13 + 7
    counts = spark.createDataFrame([("en", "", 1, 4 * a), ("en", "x", 1, a), ("en", "y", 1, a + 1), ("en", "x y", 2, a)], "lang string, phrase string, words int, count long")
    assert phrases.rank_collocations(counts).first().score == 2_000_000 * a // (2 * a + 1)


def test_phrases_take_few_bytes_on_their_way_to_other_tasks():
    words = [f"w{i}" for i in range(300)]
    draw = random.Random(3)
    texts = pa.RecordBatch.from_pydict({"lang": ["en"] * 500, "text": [" ".join(draw.choices(words, k=400)) for _ in range(500)]})
    every = np.full((1 << phrases.COUNTER_BITS) // 8, 255, np.uint8), np.zeros((1 << phrases.COUNTER_BITS) // 8 // phrases.MARK, np.uint8)
    sent = list(phrases._phrases(SimpleNamespace(value=every), phrases.PART_BITS)(iter([texts])))
    number = sum(sum(rows["size"].to_pylist()) for rows in sent)
    assert number > 190_000 and sum(rows.nbytes for rows in sent) < 16 * number
