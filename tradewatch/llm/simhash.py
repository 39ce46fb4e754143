"""Near-duplicate documents by SimHash fingerprints and bit-sliced comparison.

A document's fingerprint has a bit set where over half of its word shingles'
hashes have it. Two documents are linked when their fingerprints differ in few
bits. Candidates meet through shared pieces of the fingerprint: with two pieces
more than the radius, any pair inside the radius agrees on two whole pieces.
Inside such a bucket the fingerprints are stored as bit planes, one per bit
position, and 64 distances at a time are counted with bitwise carry-save
adders. A word of 64 distances is abandoned once all of them exceed the radius.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewatch.llm.common import document_key
from tradewatch.llm.components import component_roots
from tradewatch.sources.store import stored

SHINGLE_WORDS = 4
RADIUS = 4
#: Fingerprints compared in one bucket; a larger bucket is split into parts that meet pairwise.
BUCKET_ROWS = 20_000
HASHES_AT_ONCE = 1 << 16


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The signed 64-bit fingerprint of one text; 0 for a text without words."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(shingle_words))) if len(words) >= shingle_words else [words]
    hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(s), 42) for s in shingles), np.uint64)
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), HASHES_AT_ONCE):
        part = hashes[start : start + HASHES_AT_ONCE].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, key: Column, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``(key, fingerprint)`` of every document."""

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(t.as_py(), shingle_words) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), pa.array(found, pa.int64())], ["key", "fingerprint"]
            )

    return docs.select(key.cast("long").alias("key"), F.col("text").cast("string").alias("text")).mapInArrow(
        of_batches, "key long, fingerprint long"
    )


def _pieces(count: int) -> list[tuple[int, int]]:
    """(first bit, bits) of ``count`` pieces that cover 64 bits."""
    ends = [64 * i // count for i in range(count + 1)]
    return [(a, b - a) for a, b in zip(ends, ends[1:])]


def bucket_keys(value: Column, radius: int) -> Column:
    """One key for each two pieces of the fingerprint."""
    cut = [
        F.shiftrightunsigned(value, first).bitwiseAND(F.lit((1 << bits) - 1))
        for first, bits in _pieces(radius + 2)
    ]
    return F.array(
        *[F.xxhash64(F.lit(n), cut[i], cut[j]) for n, (i, j) in enumerate(combinations(range(len(cut)), 2))]
    )


def bit_planes(values: np.ndarray) -> np.ndarray:
    """(64, words) array: bit r of a plane's words is that bit position in row r."""
    rows = -(-len(values) // 64) * 64 + 64  # a spare word, so that planes can be shifted
    bits = np.zeros((rows, 64), np.uint8)
    bits[: len(values)] = np.unpackbits(values.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view(np.uint64)


def close_rows(planes: np.ndarray, wanted: np.ndarray, lag: int, radius: int) -> np.ndarray:
    """Rows r with ``wanted[r]`` whose value and that of row r + lag differ in at most ``radius`` bits."""
    words = planes.shape[1]
    mask = np.zeros(words * 64, np.uint8)
    mask[: len(wanted)] = wanted
    alive = np.packbits(mask, bitorder="little").view(np.uint64)
    at = np.flatnonzero(alive)
    alive = alive[at]
    skip, shift = lag // 64, np.uint64(lag % 64)
    counters = [np.zeros(len(at), np.uint64) for _ in range(max(1, radius.bit_length()))]
    beyond = np.zeros(len(at), np.uint64)
    for n, plane in enumerate(planes):
        if not len(at):
            break
        other = plane[at + skip] >> shift
        if shift:
            other |= plane[np.minimum(at + skip + 1, words - 1)] << (np.uint64(64) - shift)
        carry = plane[at] ^ other
        for i, counter in enumerate(counters):
            counters[i], carry = counter ^ carry, counter & carry
        beyond |= carry
        if n % 8 == 7:
            over, equal = beyond.copy(), ~beyond
            for i in reversed(range(len(counters))):
                if radius >> i & 1:
                    equal &= counters[i]
                else:
                    over |= equal & counters[i]
                    equal &= ~counters[i]
            alive &= ~over
            keep = np.flatnonzero(alive)
            if len(keep) < len(at):
                at, alive, beyond = at[keep], alive[keep], beyond[keep]
                counters = [c[keep] for c in counters]
    if not len(at):
        return at
    found = np.unpackbits(alive.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").reshape(len(at), 64)
    word, bit = np.nonzero(found)
    return at[word] * 64 + bit


def _merge(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Joins the groups of rows a[i] and b[i]; ``root`` holds each row's smallest known row."""
    while True:
        low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        apart = low != high
        if not apart.any():
            return
        np.minimum.at(root, high[apart], low[apart])
        while (up := root[root]).tobytes() != root.tobytes():
            root[:] = up


def bucket_links(buckets: np.ndarray, values: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all close values of each bucket, at most one per row.

    ``buckets`` is sorted. Row r is compared with row r + lag for every lag at
    which some bucket still reaches.
    """
    first = np.flatnonzero(np.r_[True, buckets[1:] != buckets[:-1]])
    lengths = np.diff(np.r_[first, len(buckets)])
    rows = np.repeat(lengths, lengths) > 1
    buckets, values = buckets[rows], values[rows]
    root = np.arange(len(values))
    if len(values):
        planes = bit_planes(values)
        for lag in range(1, lengths.max()):
            a = close_rows(planes, buckets[lag:] == buckets[:-lag], lag, radius)
            if len(a):
                _merge(root, a, a + lag)
    linked = root != np.arange(len(root))
    return values[linked], values[root[linked]]


def _compare(radius: int):
    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Whole buckets at a time; the last bucket of a batch waits for the next one."""
        held: list[tuple[np.ndarray, np.ndarray]] = []

        def links(buckets: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(x) for x in bucket_links(buckets, values, radius)], ["a", "b"])

        for batch in batches:
            b, v = (batch.column(c).to_numpy() for c in ("bucket", "fingerprint"))
            if not len(b):
                continue
            cut = int(np.searchsorted(b, b[-1]))
            if held and (cut or held[-1][0][-1] != b[0]):
                held.append((b[:cut], v[:cut]))
                yield links(*(np.concatenate(x) for x in zip(*held)))
                held = []
            elif cut:
                yield links(b[:cut], v[:cut])
            held.append((b[cut:], v[cut:]))
        if held:
            yield links(*(np.concatenate(x) for x in zip(*held)))

    return of_batches


def fingerprint_links(distinct: DataFrame, radius: int = RADIUS, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """``(a, b)`` links that connect all fingerprints within ``radius`` bits of one another.

    ``distinct`` has one row per fingerprint. A bucket of more than
    ``bucket_rows`` is dealt into parts; every two parts meet in a task of
    their own, so no pair is missed and no task grows with the bucket.
    """
    keyed = distinct.select("fingerprint", F.explode(bucket_keys(F.col("fingerprint"), radius)).alias("bucket"))
    crowded = stored(keyed.groupBy("bucket").count().where(F.col("count") > bucket_rows), "crowded-buckets")
    if not crowded.isEmpty():
        parts = F.ceil(F.col("count") * 2 / bucket_rows).cast("int")
        own = F.pmod(F.xxhash64("fingerprint"), parts).cast("int")
        meetings = F.transform(
            F.sequence(F.lit(0), parts - 1),
            lambda other: F.xxhash64("bucket", F.least(own, other), F.greatest(own, other)),
        )
        split = F.when(F.col("count").isNull(), F.array("bucket")).otherwise(meetings)
        keyed = keyed.join(crowded, "bucket", "left").select("fingerprint", F.explode(split).alias("bucket"))
    return (
        keyed.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(_compare(radius), "a long, b long")
    )


def near_duplicates(
    docs: DataFrame, key: Column | None = None, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS
) -> DataFrame:
    """``(key, fingerprint, component)`` of every document.

    ``component`` is the smallest key reachable over links of at most
    ``radius`` differing bits, the document's own included. Texts that are
    NULL, empty or blank have fingerprint 0 and link like any other. Repeated
    rows are all returned. A NULL key stays NULL and is never a component's
    name unless the component has no other. An empty table gives an empty result.
    """
    key = document_key(docs) if key is None else key
    printed = stored(fingerprints(docs, key, shingle_words), "fingerprints")
    distinct = stored(printed.groupBy("fingerprint").agg(F.min("key").alias("key")), "distinct-fingerprints")
    roots = component_roots(fingerprint_links(distinct.select("fingerprint"), radius))
    rooted = distinct.join(roots, distinct.fingerprint == roots.node, "left").select(
        "fingerprint", "key", F.coalesce("root", "fingerprint").alias("root")
    )
    named = rooted.groupBy("root").agg(F.min("key").alias("component"))
    own = rooted.join(named, "root").select("fingerprint", "component")
    return printed.join(own, "fingerprint", "left").select("key", "fingerprint", "component")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS
) -> DataFrame:
    """The documents, with one of each group of near-duplicates kept: that with the smallest id.

    Of repeated rows with that id one is kept. All columns stay as they are.
    """
    groups = near_duplicates(docs, None, shingle_words, radius)
    first = groups.where("key = component").select(F.col("key").alias("_document_key")).distinct()
    return (
        docs.withColumn("_document_key", document_key(docs))
        .join(first, "_document_key", "left_semi")
        .dropDuplicates(["_document_key"])
        .drop("_document_key")
    )


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document in ``documents``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return near_duplicates(docs, F.col("doc_id")).select(
        F.col("key").alias("doc_id"),
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.col("component").alias("component_id"),
    )
