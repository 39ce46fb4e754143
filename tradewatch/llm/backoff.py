"""Scoring documents with a Katz backoff language model.

A word's chance after the words before it comes from counted sequences,
discounted as Good and Turing do. What the discounts leave is spread over the
words not seen there, in proportion to their chance after one word less, and so
on down to single words. Backoff weights are the exact ratio of the two, so all
chances after any words add up to 1. Every sequence counts, also one seen once.

Each word is looked up with the longest sequence that ends at it. Only where that
was never counted, the backoff weight is taken, and the sequence is looked up again
without its first word. So most words of texts the model knows take one look.

There are about as many different sequences as words in the corpus. They travel
and lie on disk packed, many in one row, dealt over parts by their words: once
by all but the first word, where the shorter sequence is counted too, and once by
all but the last, the context. Frequent sequences are known to all tasks, so no
part grows with a common word.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewatch.sources.store import stored, temporary_tables

END = 2
#: Stands before each text. Frequent words are numbered from 1, others have their hash with the bit ``RARE``.
START, RARE = np.int64(0), np.int64(1 << 62)
#: Counts above this are taken as they are.
TRUSTED = 5
#: Words in the longest sequences.
ORDER = 3
MIX = np.uint64(0x9E3779B97F4A7C15)
#: So many of the most frequent words have numbers, at most. Words and sequences that make up at least one part in ``FREQUENT``
#: of all tokens are known to every task; there can't be more of them than that, whatever the size of the corpus.
NUMBERED, FREQUENT = 1 << 20, 1 << 16
#: Tokens held by a task at once; a longer text is held alone. Also the tokens of the corpus for each part of the model.
TOKENS_AT_ONCE = 1 << 20
#: Sequences are counted and looked up in so many steps (a power of two), so that only a share of them travels, and lies on the disks, at a time.
STEPS = 4
#: Bytes of text cut into words at once; a longer text is cut alone.
BYTES_AT_ONCE = 1 << 20
#: Bytes of a word that are hashed along with those of other words.
LONG = 64
BLANKS = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
#: Sums of texts, and sequences that are yet to be looked up without their first word.
DONE, LEFT = 0, 1
PACKED = "part int, block long, size int, data binary, ids array<long>"


def token_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words between ASCII blanks, A-Z in lower case, each text's followed by that of its end; and the number of them in each text."""
    data = b"\n" + b"\n".join(texts).lower() + b"\n" * 8
    blank = BLANKS[np.frombuffer(data, np.uint8)]
    edges = np.flatnonzero(blank[1:] != blank[:-1]) + 1
    starts, sizes = edges[::2], edges[1::2] - edges[::2]
    # Eight bytes from each place on; a word's hash takes in eight after eight of its own.
    eights = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    found = sizes.astype(np.uint64)
    at, places, left = np.arange(len(starts)), starts, sizes
    for _ in range(LONG // 8):
        mixed = (found[at] ^ (eights[places] & MASKS[np.minimum(left, 8)])) * MIX
        found[at] = mixed ^ (mixed >> np.uint64(32))
        more = left > 8
        at, places, left = at[more], places[more] + 8, left[more] - 8
        if not len(at):
            break
    for n in np.flatnonzero(sizes > LONG):
        found[n] = xxhash.xxh64_intdigest(data[starts[n] : starts[n] + sizes[n]])
    ends = np.searchsorted(starts, np.cumsum([len(t) + 1 for t in texts]) + 1)
    return np.insert(found.view(np.int64), ends, END), np.diff(ends, prepend=0) + 1


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, np.ndarray, np.ndarray]]:
    """Doc ids, token hashes and numbers of tokens of some texts at a time."""
    ids, found, size = [], [], 0
    for some, texts in _read_at_once(batches):
        ids += some
        found.append(token_hashes(texts))
        size += len(found[-1][0])
        if size >= TOKENS_AT_ONCE:
            yield ids, *map(np.concatenate, zip(*found))
            ids, found, size = [], [], 0
    if ids:
        yield ids, *map(np.concatenate, zip(*found))


def _read_at_once(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, list[bytes]]]:
    ids, texts, size = [], [], 0
    for batch in batches:
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
            ids.append(doc_id)
            texts.append(text.as_py() or b"")
            size += len(texts[-1])
            if size >= BYTES_AT_ONCE:
                yield ids, texts
                ids, texts, size = [], [], 0
    if ids:
        yield ids, texts


def _read(docs: DataFrame, read: Callable, columns: str) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string").cast("binary")).mapInArrow(read, columns)


def _counted_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for _, tokens, _ in _texts(batches):
        yield pa.RecordBatch.from_arrays([pa.array(a) for a in np.unique(tokens, return_counts=True)], ["word", "n"])


def _pack(columns: np.ndarray) -> bytes:
    """Columns of 64-bit numbers, with bytes of equal weight together. The leading bytes that are zero in all of a column are left out."""
    used = [(int(np.bitwise_or.reduce(c.view(np.uint64))).bit_length() + 7) // 8 for c in columns]
    planes = np.empty((sum(used), columns.shape[1]), np.uint8)
    at = 0
    for column, n in zip(np.ascontiguousarray(columns), used):
        for place in range(n):
            planes[at] = column.view(np.uint8)[place::8]
            at += 1
    return bytes(used) + pa.compress(planes, "zstd", asbytes=True)


def _unpack(data: bytes, size: int, width: int) -> np.ndarray:
    found = np.zeros((width, size), np.int64)
    used, at = data[:width], 0
    if size and any(used):
        planes = np.frombuffer(pa.decompress(memoryview(data)[width:], sum(used) * size, "zstd"), np.uint8)
        for column, n in zip(found, used):
            for place in range(n):
                column.view(np.uint8)[place::8] = planes[at : at + size]
                at += size
    return found


def _rows(found: list[tuple]) -> pa.RecordBatch:
    """``(part, block, size, data, ids)`` each."""
    types = [pa.int32(), pa.int64(), pa.int32(), pa.binary(), pa.list_(pa.int64())]
    columns = list(zip(*found)) or [()] * len(types)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["part", "block", "size", "data", "ids"])


def _dealt(part: np.ndarray, columns: np.ndarray, block: int | None = None, by: int | None = None) -> list[tuple]:
    """A packed row for each part; roughly in order of column ``by``, so that it and what depends on it take little space."""
    if by is None:
        order = np.argsort(part, kind="stable")
    else:
        # Part, word and place in one number, since numbers are sorted much faster than places by them.
        places, most = len(part).bit_length(), int(part.max(initial=0)).bit_length()
        free, word = 63 - places - most, columns[by]
        word = word & (1 << free) - 1 | (word >> 62 & 1) << free
        order = np.sort(part.astype(np.uint64) << np.uint64(64 - most) % 64 | (word << places).view(np.uint64) | np.arange(len(part), dtype=np.uint64))
        order = (order & np.uint64((1 << places) - 1)).view(np.int64)
    sizes = np.bincount(part)
    parts, columns = np.flatnonzero(sizes), columns.take(order, 1)
    ends = np.cumsum(sizes[parts])
    return [(int(p), block, int(n), _pack(columns[:, end - n : end]), None) for p, n, end in zip(parts, sizes[parts], ends)]


def _joined(rows: list[tuple[bytes, int]], width: int) -> np.ndarray:
    return np.concatenate([np.zeros((width, 0), np.int64), *(_unpack(data, size, width) for data, size in rows)], axis=1)


def _hashes(words: np.ndarray) -> np.ndarray:
    """One hash for each sequence, whose words stand one below the other."""
    found = np.zeros(words.shape[1], np.uint64)
    for row in words:
        found = (found ^ row.view(np.uint64)) * MIX
        found ^= found >> np.uint64(32)
    return found


def _order(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of hashes in ascending order, and the hashes in that order."""
    # Sorting numbers is much faster than sorting places by them, so each place stands in for the last bits of its hash.
    last = np.uint64((1 << len(keys).bit_length()) - 1)
    order = (np.sort(keys & ~last | np.arange(len(keys), dtype=np.uint64)) & last).view(np.int64)
    found = keys[order]
    if (found[1:] < found[:-1]).any():
        again = np.argsort(found, kind="stable")
        order, found = order[again], found[again]
    return order, found


def _finder(keys: np.ndarray) -> Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]:
    """Tells which hashes are among the sorted keys, and the places of those.

    Hashes are spread evenly, so their leading bits give the place but for a few steps.
    """
    bits = len(keys).bit_length() + 1
    shift = np.uint64(64 - bits)
    ends = np.cumsum(np.bincount((keys >> shift).view(np.int64), minlength=1 << bits))
    starts = np.r_[0, ends[:-1]].astype(np.int32 if bits < 32 else np.int64)
    closed = np.r_[keys, ~np.uint64(0)]

    def find(wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = starts[(wanted >> shift).view(np.int64)]
        found = closed[at]
        behind = np.flatnonzero(found < wanted)
        while len(behind):
            at[behind] += 1
            found[behind] = closed[at[behind]]
            behind = behind[found[behind] < wanted[behind]]
        there = (found == wanted) & (at < len(keys))
        return there, at[there].astype(np.int64)

    return find


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return _finder(keys)(wanted)


def _steps(parts: int) -> int:
    return STEPS if parts % STEPS == 0 else 1


def _part(near: np.ndarray, keys: np.ndarray, parts: int) -> np.ndarray:
    """The part for hashes ``keys``. Its step follows from ``near`` alone, so that tasks soon see what is of no use in a step."""
    steps = _steps(parts)
    part = (keys >> np.uint64(8)) % np.uint64(parts // steps) * np.uint64(steps) + (near & np.uint64(steps - 1))
    return part.astype(np.min_scalar_type(parts))


def _parts(words: np.ndarray, near: np.ndarray, frequent: Callable, parts: int) -> np.ndarray:
    """The part of each sequence: that of some of its words, with the hash ``near``, or its own where those are frequent."""
    keys, spread = near.copy(), frequent(near)[0]
    # A text's first word after more than one ``START`` is in no table, so any part will do.
    if len(words) > 2:
        before = np.flatnonzero(words[1] == START)
        keys[before] = before.astype(np.uint64) << np.uint64(8)
    keys[spread] = _hashes(words[:, spread])
    return _part(near, keys, parts)


def _encoded(docs: DataFrame, numbered) -> DataFrame:
    """Blocks of texts: their ids and the numbers of their words, each text after a ``START``."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, numbers, _ = numbered.value
        find = _finder(hashes)
        for n, (ids, words, sizes) in enumerate(_texts(batches)):
            there, at = find(words.view(np.uint64))
            words |= RARE
            words[there] = numbers[at]
            words = np.insert(words, np.cumsum(sizes) - sizes, START)
            yield _rows([(0, TaskContext.get().partitionId() << 32 | n, len(words), _pack(words[None]), ids)])

    return _read(docs, encode, PACKED)


def _sequences(words: np.ndarray, length: int) -> np.ndarray:
    """The words up to each place, one below the other. All before a text's first word are ``START``."""
    found = np.zeros((length, len(words)), np.int64)
    found[-1] = words
    for n in range(1, length):
        found[-1 - n, n:] = words[:-n]
        if n > 1:
            found[-1 - n, found[-n] == START] = START
    return found


def discounts(seen: dict[int, int]) -> list[float]:
    """Factors for counts 1 to ``TRUSTED``, from how many things were seen once, twice and so on.

    Where small numbers make the Good-Turing estimate useless, a constant is
    taken off the count instead.
    """
    n = [0] + [seen.get(r, 0) for r in range(1, TRUSTED + 2)]
    over = (TRUSTED + 1) * n[TRUSTED + 1] / n[1] if n[1] else 1.0
    off = min(0.9, n[1] / (n[1] + 2 * n[2])) if n[1] else 0.5
    found = []
    for r in range(1, TRUSTED + 1):
        factor = ((r + 1) * n[r + 1] / (r * n[r]) - over) / (1 - over) if n[r] and over < 1 else 0.0
        found.append(factor if 0 < factor < 1 else 1 - off / r)
    return found


def _discounted(counts: np.ndarray, factors: np.ndarray) -> np.ndarray:
    return np.where(counts > TRUSTED, counts, counts * factors[np.clip(counts, 1, TRUSTED) - 1])


@dataclass(frozen=True)
class Level:
    """What all tasks know of the words, or of the sequences of one length.

    ``keys`` are the hashes of the frequent ones, sorted, with count, total of the context, and gain: the
    logarithm (base 10) of the last word's chance. ``contexts`` are the hashes of frequent contexts, with total and backoff weight.
    """

    length: int
    factors: np.ndarray
    scale: float
    keys: np.ndarray
    counts: np.ndarray
    totals: np.ndarray
    gains: np.ndarray
    contexts: np.ndarray
    context_totals: np.ndarray
    log_backoffs: np.ndarray

    def chances(self, counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
        return _discounted(counts, self.factors) * self.scale / totals


@dataclass(frozen=True)
class BackoffModel:
    """Levels from single words up, and a packed table for each. The tables have counts; longer sequences
    also count and total of the sequence without the first word."""

    levels: list[Level]
    tables: list[DataFrame]
    numbered: object
    tokens: int
    vocabulary: int
    log_unknown: float
    parts: int


def _grouped(rows: DataFrame, by: str, groups: int, of_group: Callable, columns: str = PACKED) -> DataFrame:
    """Runs ``of_group`` on all rows of a part or block. Packed rows are small but take time, so tasks aren't merged."""
    return rows.repartition(groups, by).groupBy(by).applyInArrow(of_group, columns)


def _table(found: list[tuple]) -> pa.Table:
    return pa.Table.from_batches([_rows(found)])


def _packed_rows(table: pa.Table) -> list[tuple]:
    return list(zip(*(table.column(c).to_pylist() for c in ("block", "size", "data", "ids"))))


def _weights(n: np.ndarray, mass: np.ndarray, shorter: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Total and backoff weight (base 10) of contexts, from sums over the words seen there: counts, discounted counts, and chances after one word less."""
    # Where no count was discounted, one more is assumed, so that unseen words keep a chance.
    total = n + (n - mass < 1e-9)
    return total, np.log10((1 - mass / total) / (1 - shorter))


def _with_contexts(found: np.ndarray, level: Level, below: Level) -> tuple[np.ndarray, ...]:
    """For rows of a part: total of their context and chance after one word less; then all contexts, and their backoff weights."""
    counts, mass, shorter = found[level.length], _discounted(found[level.length], level.factors), below.chances(*found[-2:])
    order, keys = _order(_hashes(found[: level.length - 1]))
    first = np.r_[True, keys[1:] != keys[:-1]][: len(keys)]
    contexts, own = keys[first], np.empty(len(keys), np.int64)
    own[order] = np.cumsum(first) - 1
    total, log_backoff = _weights(*(np.bincount(own, x, len(contexts)) for x in (counts, mass, np.minimum(shorter, 1))))
    # Sequences after frequent contexts are spread over the parts, so their sums are not whole here.
    there, at = _find(level.contexts, contexts)
    total[there], log_backoff[there] = level.context_totals[at], level.log_backoffs[at]
    return total[own], shorter, contexts, log_backoff


def train(docs: DataFrame, order: int = ORDER) -> BackoffModel:
    """Counts all sequences of up to ``order`` words (2 at least) of ``docs`` and stores the model's tables in the shared work folder."""
    spark = docs.sparkSession
    with temporary_tables(spark) as hold:
        words = hold(_read(docs, _counted_words, "word long, n long").groupBy("word").agg(F.sum("n").alias("count")), "word-counts")
        tokens, vocabulary = words.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()
        parts = tokens // TOKENS_AT_ONCE + 1
        parts += -parts % STEPS if parts >= STEPS else 0
        rows = words.where(F.col("count") <= TRUSTED + 1).groupBy("count").agg(F.count("*").alias("n")).collect()
        factors = np.array(discounts({r["count"]: r["n"] for r in rows}))
        often = words.where(F.col("count") >= _least_numbered(words)).toArrow()
        hashes, counts = (often.column(c).to_numpy() for c in ("word", "count"))
        order_of = np.lexsort((hashes, -counts))
        numbers = np.empty(len(hashes), np.int64)
        numbers[order_of] = np.arange(1, len(hashes) + 1)
        by_hash, keys = _order(hashes.view(np.uint64))
        numbered = spark.sparkContext.broadcast((keys, numbers[by_hash], np.r_[0, counts[order_of]]))

        trusted = words.agg(F.sum(F.when(F.col("count") > TRUSTED, F.col("count")))).first()[0] or 0
        kept = trusted + sum(r["count"] * r["n"] * factors[r["count"] - 1] for r in rows if r["count"] <= TRUSTED)
        unknown = max(1 - kept / tokens, 1 / (tokens + 1)) if tokens else 1.0
        scale = (1 - unknown) / kept if kept else 0.0
        level = _word_level(numbers, counts, tokens, factors, scale)
        table = stored(_word_table(words, numbered, parts), "backoff-model")
        levels, tables, shorter = [level], [table], table
        texts = hold(_encoded(docs, numbered), "encoded-texts")
        for length in range(2, order + 1):
            # Only the longest sequences are so many that their exchange needs steps.
            steps = _steps(parts) if length == order else 1
            found = [stored(_counted(texts, shorter, numbered, level, length, parts, step, steps), "backoff-model") for step in range(steps)]
            counted = reduce(DataFrame.union, found)
            below, level = level, _level(counted, level, tokens)
            levels.append(level)
            tables.append(counted)
            if length < order:
                shorter = hold(_with_totals(counted, level, below, parts), "shorter-sequences")
        return BackoffModel(levels, tables, numbered, tokens, vocabulary, math.log10(unknown), parts)


def _least_numbered(words: DataFrame) -> int:
    """The least count of words that get numbers."""
    sizes = words.groupBy("count").agg(F.count("*").alias("n")).toArrow()
    counts, n = (sizes.column(c).to_numpy() for c in ("count", "n"))
    order = np.argsort(-counts)
    fit = np.cumsum(n[order]) <= NUMBERED
    return int(counts[order][fit][-1]) if fit.any() else np.iinfo(np.int64).max


def _word_level(numbers: np.ndarray, counts: np.ndarray, tokens: int, factors: np.ndarray, scale: float) -> Level:
    frequent = counts * FREQUENT >= tokens
    # Sequences that start a text are as frequent as texts, so their context is spread too.
    words, counts = np.r_[START, numbers[frequent]], np.r_[0, counts[frequent]]
    keys = _hashes(words[None])
    at = np.argsort(keys)
    with np.errstate(divide="ignore"):
        gains = np.log10(_discounted(counts, factors) * scale)
    none = np.zeros(0)
    return Level(1, factors, scale, keys[at], counts[at], np.ones(len(at), np.int64), gains[at], none.astype(np.uint64), none, none)


def _word_table(words: DataFrame, numbered, parts: int) -> DataFrame:
    """Words without numbers, with count, and 1 as total."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def packed() -> pa.RecordBatch:
            hashes, counts = (np.concatenate([b.column(c).to_numpy() for b in held]) for c in ("word", "count"))
            rare = ~_find(numbered.value[0], hashes.view(np.uint64))[0]
            codes = hashes[rare] | RARE
            keys = _hashes(codes[None])
            return _rows(_dealt(_part(keys, keys, parts), np.stack([codes, counts[rare], np.ones_like(codes)])))

        held = []
        for batch in batches:
            held.append(batch)
            if sum(b.num_rows for b in held) >= TOKENS_AT_ONCE:
                yield packed()
                held = []
        if held:
            yield packed()

    return words.mapInArrow(deal, PACKED)


def _counted(texts: DataFrame, shorter: DataFrame, numbered, below: Level, length: int, parts: int, step: int, steps: int) -> DataFrame:
    """Sequences of ``length`` words with their count, and count and total of the sequence without the first word; by context.
    Each step counts those of other parts."""
    known = texts.sparkSession.sparkContext.broadcast(below)

    def distinct(words: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places of the different sequences, and their counts."""
        order, keys = _order(_hashes(words))
        at = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]][: len(keys)])
        return order[at], np.add.reduceat(counts[order], at) if len(at) else counts

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent = _finder(known.value.keys)
        for batch in batches:
            for _, size, data, _ in _packed_rows(batch):
                words = _sequences(_unpack(data, size, 1)[0], length)
                near = _hashes(words[1:])
                here = np.flatnonzero((near & np.uint64(steps - 1) == step) & (words[-1] != START) & ((words[1] != START) | (length == 2)))
                words = words.take(here, 1)
                part = _parts(words, near[here], frequent, parts)
                order, counts = distinct(words, np.ones(words.shape[1], np.int64))
                yield _rows(_dealt(part[order], np.r_[words.take(order, 1), counts[None]], 0, length - 2))

    def count(table: pa.Table) -> pa.Table:
        rows, level = _packed_rows(table), known.value
        found = _joined([(data, size) for block, size, data, _ in rows if block is not None], length + 1)
        order, counts = distinct(found[:-1], found[-1])
        words = found[:-1].take(order, 1)
        less = _joined([(data, size) for block, size, data, _ in rows if block is None], length + 1)
        order, keys = _order(_hashes(less[:-2]))
        ends = np.ones((2, len(counts)), np.int64)
        wanted = _hashes(words[1:])
        there, at = _find(keys, wanted)
        ends[:, there] = less[-2:, order[at]]
        frequent = _finder(level.keys)
        if length == 2:
            there = words[1] & RARE == 0
            ends[0, there] = numbered.value[2][words[1, there]]
        else:
            there, at = frequent(wanted)
            ends[:, there] = level.counts[at], level.totals[at]
        found = _dealt(_parts(words, _hashes(words[:-1]), frequent, parts), np.r_[words, counts[None], ends], None, length - 2)
        seen = np.bincount(np.minimum(counts, TRUSTED + 2), minlength=TRUSTED + 3)[1 : TRUSTED + 2]
        return _table([(*row[:4], None if n else seen.tolist()) for n, row in enumerate(found)])

    return _grouped(texts.mapInArrow(read, PACKED).union(shorter.where(F.col("part") % steps == step)), "part", parts, count)


def _level(counted: DataFrame, below: Level, tokens: int) -> Level:
    """Discounts, frequent contexts and frequent sequences of a table of sequences."""
    length = below.length + 1
    rows = counted.where("ids IS NOT NULL").select(F.posexplode("ids").alias("r", "n")).groupBy("r").agg(F.sum("n").alias("n")).collect()
    factors = np.array(discounts({r["r"] + 1: r["n"] for r in rows}))
    known = counted.sparkSession.sparkContext.broadcast(below)

    def often(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((3, len(known.value.keys)))
        names = ["key", "context", "n", "mass", "shorter", "total"]
        for batch in batches:
            for _, size, data, _ in _packed_rows(batch):
                found = _unpack(data, size, length + 3)
                there, at = _find(known.value.keys, _hashes(found[: length - 1]))
                found = found[:, there]
                counts = found[length]
                values = [counts.astype(float), _discounted(counts, factors).astype(float), known.value.chances(*found[-2:])]
                for n, value in enumerate(values):
                    sums[n] += np.bincount(at, value, sums.shape[1])
                frequent = counts * FREQUENT >= tokens
                if frequent.any():
                    keys = _hashes(found[:length, frequent]).view(np.int64)
                    yield pa.RecordBatch.from_arrays([pa.array(a) for a in (keys, at[frequent], *(v[frequent] for v in values))], names[:5])
        there = np.flatnonzero(sums[0])
        yield pa.RecordBatch.from_arrays([pa.nulls(len(there), pa.int64()), pa.array(there), *map(pa.array, sums[:, there])], names[:5])

    sums = [F.sum(c).alias(c) for c in ("n", "mass", "shorter")]
    found = counted.mapInArrow(often, "key long, context long, n double, mass double, shorter double").groupBy("key", "context").agg(*sums).toArrow()
    is_context = found.column("key").is_null().to_numpy()
    context, n, mass, shorter = (found.column(c).to_numpy() for c in ("context", "n", "mass", "shorter"))
    places = np.argsort(context[is_context])
    total, log_backoff = _weights(*(x[is_context][places] for x in (n, mass, shorter)))
    totals = np.ones(len(below.keys))
    totals[context[is_context][places]] = total
    keys = found.column("key").fill_null(0).to_numpy().view(np.uint64)[~is_context]
    at = np.argsort(keys)
    context, n, mass, shorter = (x[~is_context][at] for x in (context, n, mass, shorter))
    gains = np.log10(mass / totals[context])
    return Level(
        length, factors, 1.0, keys[at], n.astype(np.int64), totals[context].astype(np.int64), gains,
        below.keys[np.sort(found.column("context").to_numpy()[is_context])], total, log_backoff,
    )


def _with_totals(counted: DataFrame, level: Level, below: Level, parts: int) -> DataFrame:
    """Sequences that aren't frequent, with count and total of their context; by all their words."""
    known = counted.sparkSession.sparkContext.broadcast((level, below))

    def complete(table: pa.Table) -> pa.Table:
        level, below = known.value
        found = _joined([(data, size) for _, size, data, _ in _packed_rows(table)], level.length + 3)
        total = _with_contexts(found, level, below)[0].astype(np.int64)
        keys = _hashes(found[: level.length])
        rare = ~_find(level.keys, keys)[0]
        return _table(_dealt(_part(keys[rare], keys[rare], parts), np.r_[found[: level.length + 1], total[None]][:, rare], None, 0))

    return _grouped(counted, "part", parts, complete)


def score(docs: DataFrame, model: BackoffModel) -> DataFrame:
    """``(doc_id, n_tokens, n_known, base_score, score)`` of every document.

    ``score`` is the log10 probability of the text and its end. ``base_score``
    is that of single words with 0.1 added to each count. An empty or NULL text
    has its end only. Rows with equal ids are scored as one document.
    """
    sums = ["n_tokens", "n_known", "base_score", "score"]
    with temporary_tables(docs.sparkSession) as hold:
        texts = hold(_encoded(docs, model.numbered), "encoded-texts")
        done, left = [hold(_looked_up(texts, model, 0, 0, 1, True), "text-sums")], texts
        for n in reversed(range(len(model.levels))):
            steps = _steps(model.parts) if left is texts else 1
            found = [hold(_looked_up(left, model, n, step, steps, left is texts), "text-sums") for step in range(steps)]
            done += found
            left = reduce(DataFrame.union, found).where(F.col("part") == LEFT)
        found = stored(_text_scores(reduce(DataFrame.union, done).where(F.col("part") == DONE), model.parts), "text-scores")
    return found.groupBy("doc_id").agg(*(F.sum(c).alias(c) for c in sums))


def _looked_up(asked: DataFrame, model: BackoffModel, n: int, step: int, steps: int, whole: bool) -> DataFrame:
    """Sums for each text over its words, or sequences of one length, that are in the model; and the others without their first word.

    ``asked`` are whole texts, or what is left of them after longer sequences. Each step takes the sequences of other parts.
    Single words of whole texts are counted only, since most get their chance from longer sequences.
    """
    parts, length = model.parts, n + 1
    known = asked.sparkSession.sparkContext.broadcast((model.levels[n], model.levels[n - 1] if n else None))
    weight, log_unknown, numbered = model.tokens + 0.1 * (model.vocabulary + 1), model.log_unknown, model.numbered

    def summed(block: int, text: np.ndarray, counts: np.ndarray, gains: np.ndarray) -> tuple:
        """Known words, base score and score of each text; texts stand in order."""
        first = np.r_[True, text[1:] != text[:-1]][: len(text)]
        own, text = np.cumsum(first) - 1, text[first]
        found = np.zeros((3, len(text)))
        if whole and not n:
            found[:2] = [np.bincount(own, x, len(text)) for x in (counts > 0, np.log10((counts + 0.1) / weight))]
        else:
            found[2] = np.bincount(own, gains, len(text))
        return DONE, block, len(text), _pack(np.r_[found.view(np.int64), text[None]]), None

    def ask(block: int, text: np.ndarray, words: np.ndarray, find: Callable, frequent: Callable | None) -> list[tuple]:
        near = _hashes(words[:-1] if n else words)
        here = np.flatnonzero((near & np.uint64(steps - 1) == step) & (words[-1] != START))
        near, text, words = near[here], text[here], words.take(here, 1)
        if n:
            level = known.value[0]
            there, at = find(_hashes(words))
            counts, gains = level.counts[at], level.gains[at]
        else:
            there = words[0] & RARE == 0
            counts = numbered.value[2][words[0, there]]
            gains = np.log10(known.value[0].chances(counts, 1))
        own = summed(block, text[there], counts, gains)
        left = np.flatnonzero(~there)
        near, text, words = near[left], text[left], words.take(left, 1)
        part = _parts(words, near, frequent, parts) if n else _part(near, near, parts)
        return [*_dealt(part, np.r_[words, text[None]], block), (int(block % parts), *own[1:4], [])]

    def finders() -> tuple:
        level, below = known.value
        return _finder(level.keys), _finder(below.keys) if n else None

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = finders()
        for batch in batches:
            for block, size, data, ids in _packed_rows(batch):
                words = _unpack(data, size, 1)[0]
                text = np.cumsum(words == START) - 1
                rows = ask(block, text, _sequences(words, length), *find)
                if not n:
                    tokens = np.bincount(text, minlength=len(ids)) - 1
                    rows.append((block % parts, block, len(ids), _pack(tokens[None]), ids))
                yield _rows(rows)

    def read_left(table: pa.Table) -> pa.Table:
        rows = _packed_rows(table)
        found = _joined([(data, size) for _, size, data, _ in rows], length + 1)
        found = found.take(np.argsort(found[-1], kind="stable"), 1)
        return _table(ask(rows[0][0], found[-1], found[:-1], *finders()))

    def look_up(table: pa.Table) -> pa.Table:
        level, below = known.value
        rows = _packed_rows(table)
        done = [(DONE, *row[:3], row[3] or None) for row in rows if row[0] is not None and row[3] is not None]
        found = _joined([(data, size) for block, size, data, _ in rows if block is None], length + 3 if n else 3)
        order, keys = _order(_hashes(found[:length]))
        find, counts = _finder(keys), found[length][order]
        if n:
            total, _, contexts, log_backoff = _with_contexts(found, level, below)
            gains = np.log10(_discounted(found[length], level.factors) / total)[order]
            backoffs = [(_finder(contexts), log_backoff), (_finder(level.contexts), level.log_backoffs)]
        else:
            gains = np.log10(level.chances(counts, 1))
        for block, size, data, ids in rows:
            if block is None or ids is not None:
                continue
            wanted = _unpack(data, size, length + 1)
            there, at = find(_hashes(wanted[:length]))
            seen, gain = np.zeros(size, np.int64), np.full(size, 0.0 if n else log_unknown)
            seen[there], gain[there] = counts[at], gains[at]
            if n and not there.all():
                left = wanted[:, ~there]
                before = _hashes(left[: length - 1])
                backed = np.zeros(len(before))
                for find_context, weights in backoffs:
                    inside, at = find_context(before)
                    backed[inside] = weights[at]
                gain[~there] = backed
                done.append((LEFT, block, left.shape[1], _pack(left[1:]), None))
            done.append(summed(block, wanted[length], seen, gain))
        return _table(done)

    table = model.tables[n].where(F.col("part") % steps == step)
    rows = asked.mapInArrow(read, PACKED) if whole else _grouped(asked, "block", parts, read_left)
    return _grouped(rows.union(table), "part", parts, look_up)


def _text_scores(sums: DataFrame, parts: int) -> DataFrame:
    def gather(table: pa.Table) -> pa.Table:
        rows = _packed_rows(table)
        ids, tokens = next((ids, _unpack(data, size, 1)[0]) for _, size, data, ids in rows if ids is not None)
        total = np.zeros((3, len(ids)))
        for _, size, data, others in rows:
            if others is None:
                found = _unpack(data, size, 4)
                total[:, found[-1]] += found[:-1].view(float)
        columns = [pa.array(ids, pa.int64()), *map(pa.array, (tokens, total[0].astype(np.int64), *total[1:]))]
        return pa.Table.from_arrays(columns, ["doc_id", "n_tokens", "n_known", "base_score", "score"])

    return _grouped(sums, "block", parts, gather, "doc_id long, n_tokens long, n_known long, base_score double, score double")


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of every document in ``documents``, by a model of nine tenths of them."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    model = train(docs.where(~held_out))
    return score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score",
    )
