"""The backoff model against its definition, on small texts."""

import math
import random
from collections import Counter, defaultdict
from functools import cache
from pathlib import Path

import numpy as np
import pytest

from tradewatch.config import work_root
from tradewatch.llm import backoff


@pytest.mark.parametrize("order", [2, 3, 4])
def test_scores_follow_the_definition_and_chances_add_up(spark, order):
    rng = random.Random(2)
    texts = [" ".join(f"W{min(rng.randrange(1, 60), rng.randrange(1, 60))}" for _ in range(rng.randrange(0, 80))) for _ in range(150)]
    train = texts + [None, ""]
    docs = spark.createDataFrame(list(enumerate(train)), "doc_id long, text string")
    model = backoff.train(docs, order)
    tokens = [(t or "").lower().split() + ["</s>"] for t in train]
    single = Counter(w for t in tokens for w in t)
    padded = [("<s>", *t) for t in tokens]
    counts = {n: Counter(t[i : i + n] for t in padded for i in range(len(t) - n + 1)) for n in range(2, order + 1)}
    followed = defaultdict(dict)
    for n in counts:
        for gram, c in counts[n].items():
            followed[gram[:-1]][gram[-1]] = c
    total = sum(single.values())
    assert (model.tokens, model.vocabulary) == (total, len(single))

    def mass(count, factors):
        return count if count > backoff.TRUSTED else count * factors[count - 1]

    d1 = backoff.discounts(Counter(single.values()))
    longer = {n: backoff.discounts(Counter(counts[n].values())) for n in counts}
    kept = sum(mass(c, d1) for c in single.values())
    unknown = max(1 - kept / total, 1 / (total + 1))

    def own(w):
        return mass(single[w], d1) * (1 - unknown) / kept if w in single else unknown

    @cache
    def context(before):
        """Chances of the words seen there, and the weight of all others."""
        seen = {w: mass(c, longer[len(before) + 1]) for w, c in followed[before].items()}
        n = sum(followed[before].values())
        n += n - sum(seen.values()) < 1e-9
        return {w: m / n for w, m in seen.items()}, (1 - sum(seen.values()) / n) / (1 - sum(after(before[1:], w) for w in seen))

    def after(before, w):
        if not before:
            return own(w)
        if before not in followed:
            return after(before[1:], w)
        chances, weight = context(before)
        return chances[w] if w in chances else weight * after(before[1:], w)

    once = next(g for g, c in counts[order].items() if c == 1)
    for before in [("<s>",), *[(w,) for w in list(single)[:12] if w != "</s>"], ("new",), once[:-1]]:
        assert sum(after(before, w) for w in [*single, "new"]) == pytest.approx(1)
    wanted = [texts[0] + " new w1", None, "never seen", texts[5], " ".join(w for w in once if w[0] != "<")]
    got = {r.doc_id: r for r in backoff.score(spark.createDataFrame(list(enumerate(wanted)), "doc_id long, text string"), model).collect()}
    for i, text in enumerate(wanted):
        t = ("<s>", *(text or "").lower().split(), "</s>")
        assert got[i].score == pytest.approx(sum(math.log10(after(t[max(0, j - order + 1) : j], t[j])) for j in range(1, len(t))))
        t = t[1:]
        assert (got[i].n_tokens, got[i].n_known) == (len(t), sum(w in single for w in t))
        base = sum(math.log10((single[w] + 0.1) / (total + 0.1 * (len(single) + 1))) for w in t)
        assert got[i].base_score == pytest.approx(base)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    model = backoff.train(none)
    assert backoff.score(none, model).collect() == []
    one = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert backoff.score(one, model).first().n_known == 0


def _made_up_texts(spark, count, words):
    """Texts of made-up words, of which some are much more frequent than others."""
    rng = random.Random(5)
    texts = [" ".join(f"w{int(1.0007 ** (rng.random() * 12000))}" for _ in range(words)) for _ in range(count)]
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def test_scores_do_not_depend_on_how_sequences_are_dealt(spark, monkeypatch):
    docs = _made_up_texts(spark, 60, 100)
    train = docs.where("doc_id % 3 > 0")
    whole = {r.doc_id: r for r in backoff.score(docs, backoff.train(train)).collect()}
    for name, value in {"TOKENS_AT_ONCE": 500, "NUMBERED": 1000, "FREQUENT": 200}.items():
        monkeypatch.setattr(backoff, name, value)
    dealt = {r.doc_id: r for r in backoff.score(docs, backoff.train(train)).collect()}
    assert dealt.keys() == whole.keys()
    for doc_id, row in whole.items():
        assert tuple(dealt[doc_id]) == pytest.approx(tuple(row))


def test_the_model_takes_few_bytes_for_each_word_of_the_corpus(spark):
    def stored_bytes():
        return sum(f.stat().st_size for f in Path(work_root(spark).removeprefix("file:")).glob("backoff-model*/*.parquet"))

    docs, before = _made_up_texts(spark, 500, 400), stored_bytes()
    backoff.train(docs)
    assert 0 < stored_bytes() - before < 16 * 500 * 400


def test_words_after_known_sequences_are_looked_up_once(spark):
    docs = _made_up_texts(spark, 40, 50)
    model = backoff.train(docs)
    texts = backoff._encoded(docs, model.numbered)
    left = backoff._looked_up(texts, model, 2, 0, 1, True).where(f"part = {backoff.LEFT}")
    assert left.agg({"size": "sum"}).first()[0] == 40  # the first word of each text, which has no two words before it


def test_hashes_are_sorted_and_found_as_by_numpy():
    rng = np.random.default_rng(3)
    hashes = rng.integers(0, 1 << 64, 5000, np.uint64)
    hashes[:1000] = hashes[1000:2000]
    hashes[2000:3000] >>= np.uint64(52)  # close together, so that leading bits do not tell them apart
    hashes[3000] = ~np.uint64(0)
    order, found = backoff._order(hashes)
    assert (found == np.sort(hashes)).all() and (hashes[order] == found).all() and len(set(order)) == len(hashes)
    for keys in (np.unique(hashes[::2]), hashes[:0]):
        there, at = backoff._find(keys, hashes)
        assert (there == np.isin(hashes, keys)).all() and (keys[at] == hashes[there]).all()
