"""Fingerprints, bit-sliced links and near-duplicate groups against brute force."""

import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tradewatch.llm import simhash


def plain_fingerprint(text, n=4):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").translate(
        {i: " " for i in range(9, 14)}
    ).split(" ")
    words = [w for w in words if w]
    if not words:
        return 0
    shingles = [" ".join(words[i : i + n]) for i in range(len(words) - n + 1)] or [" ".join(words)]
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(values, radius):
    """Smallest index reachable from each, over all pairs."""
    names = list(range(len(values)))
    changed = True
    while changed:
        changed = False
        for i in range(len(values)):
            for j in range(i):
                if (values[i] ^ values[j]).bit_count() <= radius and names[i] != names[j]:
                    names[i] = names[j] = min(names[i], names[j])
                    changed = True
    return names


TEXTS = [None, "", " \t\n", "one", "One", "a b c d", "A B C D", "É é x y z \x1f q w e", "word " * 3000, "tie tie"]


@pytest.mark.parametrize("text", TEXTS)
def test_fingerprint_matches_plain_python(text):
    assert simhash.fingerprint(text) % (1 << 64) == plain_fingerprint(text)


@pytest.mark.parametrize("radius", [0, 1, 3, 4, 7])
def test_bit_sliced_links_connect_exactly_the_close_values(radius):
    rng = random.Random(radius)
    centres = [rng.getrandbits(64) for _ in range(8)]
    values = list({c ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(9))) for c in centres for _ in range(40)})
    signed = np.array(values, np.uint64).view(np.int64)
    a, b = simhash.bucket_links(np.zeros(len(values), np.int64), signed, radius)
    assert len(a) < len(values)
    root = {int(v): int(v) for v in signed}
    for x, y in zip(a.tolist(), b.tolist()):
        assert x != y
        root[x] = y
    groups = {}
    for i, v in enumerate(signed.tolist()):
        while root[v] != v:
            v = root[v]
        groups.setdefault(v, set()).add(i)
    want = {}
    for i, name in enumerate(plain_components(values, radius)):
        want.setdefault(name, set()).add(i)
    assert sorted(map(sorted, groups.values())) == sorted(map(sorted, want.values()))


@pytest.mark.parametrize("bucket_rows", [20_000, 5])
def test_crowded_buckets_lose_no_link(spark, bucket_rows):
    rng = random.Random(7)
    values = list({rng.getrandbits(64) if i % 3 else 0xABCDEF ^ 1 << rng.randrange(64) ^ 1 << rng.randrange(64) for i in range(90)})
    signed = np.array(values, np.uint64).view(np.int64).tolist()
    table = spark.createDataFrame([(v,) for v in signed], "fingerprint long")
    from tradewatch.llm.components import component_roots

    links = simhash.fingerprint_links(table, 4, bucket_rows)
    got = {r.node: r.root for r in component_roots(links).collect()}
    names = plain_components(values, 4)
    groups = {}
    for v, name in zip(signed, names):
        groups.setdefault(name, []).append(v)
    assert got == {v: min(g) for g in groups.values() for v in g if len(g) > 1 and v != min(g)}


def test_groups_of_odd_documents(spark):
    base = " ".join(f"w{i}" for i in range(300))
    rows = [(5, base), (3, base), (9, base + " tail"), (1, None), (2, ""), (None, base), (7, "something else"), (7, "something else")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("key", F.lit("clash"))
    got = simhash.near_duplicates(docs, F.col("doc_id")).collect()
    assert len(got) == len(rows)
    names = {r.key: r.component for r in got}
    near = (simhash.fingerprint(base) ^ simhash.fingerprint(base + " tail")).bit_count() <= 4
    assert names == {5: 3, 3: 3, None: 3, 1: 1, 2: 1, 7: 7, 9: 3 if near else 9}
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [1, 3, 7] + ([] if near else [9])


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert simhash.near_duplicates(docs).collect() == []
    assert simhash.drop_near_duplicates(docs).collect() == []
