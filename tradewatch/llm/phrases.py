"""Phrases whose words stand together more often than their frequencies explain.

Every place where a word starts is the start of phrases of up to four words. Places
that start with the same two words meet in one task. There a multikey quicksort
orders pointers to them, word by word: it splits the pointers into those whose next
word sorts before, equals or sorts after that of a pivot, and goes on with the
word after it among the equal ones. The size of an equal part is how often its
phrase occurs. A part with fewer places than a phrase needs is abandoned at once.

Two things keep the exchange between tasks small. A first pass counts words and pairs
in a fixed number of counters by their hash. A counter may add up several pairs, so
it never hides a frequent one, but phrases end where even their counter is too low.
And tasks send equal phrases once, with their number, and pack those that go to the same
place into one compressed row, where neighbours share most of their letters. Pairs so
frequent that their places would fill one task are spread by their third word; the pair
itself is then counted apart.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradewatch.llm.common import whole_text
from tradewatch.sources.store import stored, temporary_tables

LONGEST = 4
#: A phrase of fewer places is no candidate.
LEAST = 30
#: A phrase gives way to a longer one that has at least this percentage of its places.
ABSORBED_PERCENT = 80
SCALE = 2_000_000
PER_LANGUAGE = 2000
#: A pair whose counter passes this is spread over tasks by its third word.
SPREAD_OVER = 1 << 17
#: Counters by hash, as a power of two, and those counted together. The driver and each task hold a bit for each.
COUNTER_BITS = 28
SLICE_BITS = 16
#: Phrases are dealt over at least so many parts, as a power of two, and one for so many words and pairs of the corpus.
PART_BITS = 12
PLACES_PER_PART = 1 << 21
#: Neighbouring counters that share one mark for pairs to spread.
MARK = 64
#: Bytes of text that a task works on at once: to count by hash, and to find equal phrases, where more text finds more of them.
COUNTED_BYTES = 4 << 20
CHUNK_BYTES = 8 << 20
#: Phrases that a task sorts at once, unless a single part has more, and those that it packs at once.
CHUNK_ROWS = 300_000
PACKED_ROWS = 600_000
PACKED = "part int, size int, length long, data binary"

# What a byte is in a text: part of a word, a blank between words, or the end of a piece.
_WORD, _BLANK, _END = 0, 1, 2
_KINDS = np.zeros(256, np.uint8)
_KINDS[[0x20, 0x09]] = _BLANK
_KINDS[[*b".,;:!?", *range(0x0A, 0x0E)]] = _END
_LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)

_ODD = np.uint64(0x9E3779B97F4A7C15)


@dataclass
class _Words:
    """The words of some texts: ``text[start[i]:start[i + 1]]`` is word i and a blank."""

    text: np.ndarray
    start: np.ndarray
    piece: np.ndarray
    #: Equal for equal words of one language.
    number: np.ndarray
    hashed: np.ndarray
    language: np.ndarray
    languages: list[str]

    def pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """The hash of each word with its follower, and whether that stands in the same piece."""
        follows = np.append(self.piece[1:] == self.piece[:-1], False) if len(self.piece) else np.zeros(0, bool)
        return _mixed(self.hashed * _ODD + np.roll(self.hashed, -1)), follows


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * _ODD
    return x ^ (x >> np.uint64(29))


def _counter(hashed: np.ndarray) -> np.ndarray:
    return (hashed >> np.uint64(64 - COUNTER_BITS)).astype(np.int64)


def _hashes(values: list[bytes | str]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


def _chunks(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Batches cut so that their texts stay below ``size`` bytes, unless a single one is longer."""
    for batch in batches:
        ends = np.cumsum(pc.binary_length(batch["text"]).to_numpy(zero_copy_only=False).astype(np.int64))
        at = 0
        while at < len(batch):
            before = ends[at - 1] if at else 0
            until = max(at + 1, int(np.searchsorted(ends, before + size, "right")))
            yield batch.slice(at, until - at)
            at = until


def _read(batch: pa.RecordBatch) -> _Words:
    nothing, end = pa.scalar("", pa.large_string()), pa.scalar("\n", pa.large_string())
    texts = pc.binary_join_element_wise(batch["text"].cast(pa.large_string()), nothing, end)  # so that no word runs into the next text
    ends = np.frombuffer(texts.buffers()[1], np.int64)[: len(texts) + 1]
    raw = _LOWER[np.frombuffer(texts.buffers()[2], np.uint8)[: ends[-1]]]
    kind = _KINDS[raw]
    in_word = kind == _WORD
    after_word = np.zeros_like(in_word)
    after_word[1:] = in_word[:-1]
    first = np.flatnonzero(in_word & ~after_word)
    piece = np.cumsum(kind == _END, dtype=np.int32)[first]
    kept = in_word | after_word
    text = np.where(in_word, raw, np.uint8(0x20))[kept]
    last = np.flatnonzero(text == 0x20)
    start = np.concatenate([[0], last + 1]).astype(np.int64)
    words = pa.Array.from_buffers(pa.large_binary(), len(first), [None, pa.py_buffer(start), pa.py_buffer(text)]).dictionary_encode()
    spoken = batch["lang"].dictionary_encode()
    languages = spoken.dictionary.to_pylist()
    of_text = spoken.indices.to_numpy(zero_copy_only=False)
    language = of_text[np.searchsorted(ends, first, "right") - 1]
    word = words.indices.to_numpy(zero_copy_only=False)
    hashed = _mixed(_hashes(words.dictionary.to_pylist())[word] + _hashes(languages)[language] * _ODD)
    most = len(words.dictionary) * len(languages)
    number = (word * np.int64(len(languages)) + language).astype(np.min_scalar_type(most))  # smaller numbers sort faster
    return _Words(text, start, piece, number, hashed, language, languages)


def _count_by_hash(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counters above zero, packed by slice: their places in it and what they count."""
    for batch in _chunks(batches, COUNTED_BYTES):
        words = _read(batch)
        pairs, follows = words.pairs()
        counter, count = np.unique(np.concatenate([_counter(words.hashed), _counter(pairs[follows])]), return_counts=True)
        cuts = np.flatnonzero(np.diff(counter >> SLICE_BITS, prepend=-1))
        yield pa.RecordBatch.from_pydict({
            "slice": pa.array((counter[cuts] >> SLICE_BITS).astype(np.int32)),
            "places": pa.array([x.tobytes() for x in np.split(counter.astype(np.uint16), cuts[1:])] if len(cuts) else [], pa.binary()),
            "counts": pa.array([x.tobytes() for x in np.split(count.astype(np.uint32), cuts[1:])] if len(cuts) else [], pa.binary()),
        })


def _marks(least: int, spread_over: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A bit per counter for those that reach ``least``, and one per ``MARK`` counters if any passes ``spread_over``."""

    def marked(which: int, total: np.ndarray) -> pa.RecordBatch:
        high = total.reshape(-1, MARK).max(1) > spread_over
        bits = {"slice": pa.array([which], pa.int32()), "frequent": [np.packbits(total >= least).tobytes()], "spread": [np.packbits(high).tobytes()], "places": [int(total.sum())]}
        return pa.RecordBatch.from_pydict(bits)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, total = None, np.zeros(1 << SLICE_BITS, np.int64)
        for batch in batches:
            for which, places, counts in zip(*(c.to_pylist() for c in batch.columns)):
                if which != now:
                    if now is not None:
                        yield marked(now, total)
                    now, total[:] = which, 0
                total[np.frombuffer(places, np.uint16)] += np.frombuffer(counts, np.uint32)
        if now is not None:
            yield marked(now, total)

    return run


def _frequent_counters(texts: DataFrame, least: int, spread_over: int) -> tuple[np.ndarray, np.ndarray, int]:
    """The marks of all counters, packed: 32 MB and 0.5 MB, whatever the input. Also the number of all words and pairs."""
    counted = texts.mapInArrow(_count_by_hash, "slice int, places binary, counts binary")
    marks = counted.repartition("slice").sortWithinPartitions("slice").mapInArrow(
        _marks(least, spread_over), "slice int, frequent binary, spread binary, places long"
    )
    frequent = np.zeros((1 << (COUNTER_BITS - SLICE_BITS), (1 << SLICE_BITS) // 8), np.uint8)
    spread = np.zeros((len(frequent), frequent.shape[1] // MARK), np.uint8)
    places = 0
    with temporary_tables(texts.sparkSession) as hold:
        for which, some, high, n in zip(*(c.to_pylist() for c in hold(marks, "phrase-marks").toArrow().columns)):
            frequent[which], spread[which] = np.frombuffer(some, np.uint8), np.frombuffer(high, np.uint8)
            places += n
    return frequent.ravel(), spread.ravel(), places


def _is_marked(bits: np.ndarray, place: np.ndarray) -> np.ndarray:
    return (bits[place >> 3] >> (7 - (place & 7)).astype(np.uint8)) & 1 == 1


def _phrase_text(words: _Words, at: np.ndarray, length: np.ndarray) -> pa.Array:
    begin = words.start[at]
    size = np.maximum(words.start[at + length] - 1 - begin, 0)
    ends = np.concatenate([[0], np.cumsum(size)])
    picked = np.arange(ends[-1], dtype=np.int32)  # half the memory of longer numbers
    picked += np.repeat((begin - ends[:-1]).astype(np.int32), size)
    return pa.Array.from_buffers(pa.string(), len(at), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(words.text[picked])])


def _distinct(keys: list[np.ndarray], weight: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """A row of each set of equal ones, and the sum of their weights, by default their number."""
    order = np.lexsort(keys[::-1])
    new = np.ones(len(order), bool)
    if len(order):
        new[1:] = np.any([k[order][1:] != k[order][:-1] for k in keys], 0)
    cuts = np.flatnonzero(new)
    if weight is None:
        return order[cuts], np.diff(np.append(cuts, len(order)))
    return order[cuts], np.add.reduceat(weight[order], cuts) if len(cuts) else weight


def _pack(part: np.ndarray, numbers: np.ndarray, texts: list[pa.Array]) -> pa.RecordBatch:
    """A compressed row for each part: its columns of ``numbers``, then the lengths and the bytes of its ``texts``."""
    order = np.argsort(part, kind="stable")
    parts, starts = np.unique(part[order], return_index=True)
    texts = [text.take(pa.array(order)) for text in texts]
    ends = [np.frombuffer(text.buffers()[1], np.int32)[: len(order) + 1] for text in texts]
    numbers = np.stack([*numbers[:, order], *map(np.diff, ends)]).astype(np.int32)
    letters = [memoryview(text.buffers()[2] or b"") for text in texts]
    codec, rows = pa.Codec("zstd"), []
    for which, begin, end in zip(parts.tolist(), starts.tolist(), [*starts[1:].tolist(), len(order)]):
        # Bytes of equal weight stand together, since those of small numbers are mostly zero.
        own = np.ascontiguousarray(numbers[:, begin:end]).view(np.uint8).reshape(len(numbers), -1, 4).swapaxes(1, 2).tobytes()
        data = b"".join([own, *(text[to[begin] : to[end]] for text, to in zip(letters, ends))])
        rows.append((which, end - begin, len(data), codec.compress(data, asbytes=True)))
    kinds = [pa.int32(), pa.int32(), pa.int64(), pa.binary()]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], ["part", "size", "length", "data"])


def _unpack(rows: list[tuple[int, int, bytes]], width: int, texts: int) -> tuple[np.ndarray, list[pa.Array]]:
    """The ``width`` columns of numbers and the texts of packed rows, one after the other."""
    codec, numbers, letters = pa.Codec("zstd"), [], [[] for _ in range(texts)]
    for size, length, data in rows:
        data = codec.decompress(data, length, asbytes=True)
        at = 4 * size * (width + texts)
        own = np.ascontiguousarray(np.frombuffer(data, np.uint8, at).reshape(-1, 4, size).swapaxes(1, 2)).view(np.int32)[:, :, 0]
        numbers.append(own)
        for found, n in zip(letters, own[width:].sum(1, dtype=np.int64).tolist()):
            found.append(data[at : at + n])
            at += n
    joined = np.concatenate(numbers, 1)
    ends = np.concatenate([np.zeros((texts, 1), np.int64), np.cumsum(joined[width:], 1, dtype=np.int64)], 1)
    return joined[:width], [
        pa.Array.from_buffers(pa.large_string(), joined.shape[1], [None, pa.py_buffer(to), pa.py_buffer(b"".join(found))]) for to, found in zip(ends, letters)
    ]


def _phrases(marks: Broadcast, part_bits: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Phrases as long as their counters allow, each once with its number in these texts.

    Phrases that must meet go to the same part. Each has the number of words from which it
    counts for the phrases that it starts with.
    """

    def found(words: _Words, frequent: np.ndarray, spread: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, int]]:
        """Places, numbers of words, counts, hashes to deal by, and from where they count."""
        which, count = _distinct([words.language])  # all words of a language, as the phrase of none
        yield which, np.zeros(len(which), np.int64), count, _hashes(words.languages)[words.language[which]], 1
        single = np.flatnonzero(_is_marked(frequent, _counter(words.hashed)))
        which, count = _distinct([words.number[single]])
        at = single[which]
        yield at, np.ones(len(at), np.int64), count, words.hashed[at], 1

        pairs, follows = words.pairs()
        goes_on = follows & _is_marked(frequent, _counter(pairs))
        at = np.flatnonzero(goes_on)
        ahead = np.concatenate([goes_on, np.zeros(LONGEST, bool)])
        number = np.concatenate([words.number + 1, np.zeros(LONGEST, words.number.dtype)])
        length, longer = np.full(len(at), 2), np.ones(len(at), bool)
        keys = [number[at], number[at + 1]]
        for k in range(2, LONGEST):
            longer = longer & ahead[at + k - 1]
            length += longer
            keys.append(np.where(longer, number[at + k], 0))
        which, count = _distinct(keys)
        at, length, two = at[which], length[which], [k[which] for k in keys[:2]]
        high = _is_marked(spread, _counter(pairs[at]) // MARK)
        yield at[~high], length[~high], count[~high], pairs[at[~high]], 2
        if high.any():
            at, length, count, two = at[high], length[high], count[high], [k[high] for k in two]
            which, total = _distinct(two, count)
            yield at[which], np.full(len(which), 2), total, pairs[at[which]], 2
            more = length > 2
            at = at[more]
            yield at, length[more], count[more], _mixed(pairs[at] + words.hashed[at + 2] * _ODD), 3

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _chunks(batches, CHUNK_BYTES):
            words = _read(batch)
            if not len(words.piece):
                continue
            rows = list(found(words, *marks.value))
            counts_from = np.repeat([r[4] for r in rows], [len(r[0]) for r in rows])
            at, length, count, hashed = (np.concatenate(c) for c in list(zip(*rows))[:4])
            del rows
            part, numbers, languages = (hashed >> np.uint64(64 - part_bits)).astype(np.int32), np.stack([counts_from, count]), pa.array(words.languages)
            for i in range(0, len(at), PACKED_ROWS):
                some = slice(i, i + PACKED_ROWS)
                yield _pack(part[some], numbers[:, some], [languages.take(pa.array(words.language[at[some]])), _phrase_text(words, at[some], length[some])])

    return run


def frequent_starts(levels: list[np.ndarray], counts_from: np.ndarray, weight: np.ndarray, least: int) -> Iterator[tuple[int, int, int]]:
    """Multikey quicksort of pointers to rows; gives (a row, number of words, count) for each frequent phrase.

    ``levels`` holds the rows' language and then their words as numbers, -1 past the end.
    """
    waiting = [(np.arange(len(weight)), 0)]
    while waiting:
        rows, depth = waiting.pop()
        if weight[rows].sum() < least:
            continue
        key = levels[depth][rows]
        pivot = key[len(key) // 2]
        equal = rows[key == pivot]
        if len(equal) < len(rows):
            waiting += [(rows[key < pivot], depth), (rows[key > pivot], depth)]
        if pivot < 0:
            continue
        if depth:
            count = int(weight[equal[counts_from[equal] <= depth]].sum())
            if count >= least:
                yield int(equal[0]), depth, count
        if depth + 1 < len(levels):
            waiting.append((equal, depth + 1))


def _sorted_counts(least: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Counts phrases in packed rows ordered by part, some whole parts at a time."""

    def counted(rows: list[tuple[int, int, bytes]]) -> pa.RecordBatch:
        (counts_from, weight), (lang, phrase) = _unpack(rows, 2, 2)
        words = pc.split_pattern(phrase, " ")
        size = pc.list_value_length(words).to_numpy(zero_copy_only=False)
        number = words.flatten().dictionary_encode().indices.to_numpy(zero_copy_only=False)
        begin = np.cumsum(size) - size
        levels = [lang.dictionary_encode().indices.to_numpy(zero_copy_only=False)]
        for k in range(LONGEST):
            levels.append(np.where(size > k, number[np.minimum(begin + k, len(number) - 1)], -1))
        found = list(frequent_starts(levels, counts_from, weight.astype(np.int64), least))
        row, depth, count = np.array(found, np.int64).reshape(-1, 3).T
        return pa.RecordBatch.from_pydict({
            "lang": lang.take(pa.array(row)).cast(pa.string()),
            "phrase": pa.array([" ".join(x.split(" ")[:d]) for x, d in zip(phrase.take(pa.array(row)).to_pylist(), depth)], pa.string()),
            "words": pa.array(depth.astype(np.int32)),
            "count": pa.array(count),
        })

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, phrases, last = [], 0, None
        for batch in batches:
            for part, *row in zip(*(c.to_pylist() for c in batch.columns)):
                if part != last and phrases >= CHUNK_ROWS:
                    yield counted(held)
                    held, phrases = [], 0
                held.append(row)
                phrases += row[0]
                last = part
        if held:
            yield counted(held)

    return run


def phrase_counts(docs: DataFrame, least: int = LEAST, spread_over: int = SPREAD_OVER) -> DataFrame:
    """``(lang, phrase, words, count)`` for each phrase of up to four words with at least ``least`` places.

    Letters A to Z count as lower-case. Phrases don't reach over punctuation or line ends.
    The phrase without words has the number of all words of its language. A NULL ``lang`` is
    ``und``, a NULL text has no words; repeated rows count each time.
    """
    spark = docs.sparkSession
    lang = F.make_valid_utf8(F.coalesce(F.col("lang").cast("string"), F.lit("und")))
    texts = docs.select(lang.alias("lang"), F.make_valid_utf8(whole_text(F.col("text"))).alias("text"))
    *marks, places = _frequent_counters(texts, least, spread_over)
    part_bits = max(PART_BITS, (places // PLACES_PER_PART).bit_length())
    rows = texts.mapInArrow(_phrases(spark.sparkContext.broadcast(marks), part_bits), PACKED)
    counts = rows.repartition("part").sortWithinPartitions("part").mapInArrow(_sorted_counts(least), "lang string, phrase string, words int, count long")
    return stored(counts, "phrase-counts")


def _words_between(first: Column, number: Column) -> Column:
    return F.array_join(F.slice(F.split("phrase", " "), first, number), " ")


def rank_collocations(counts: DataFrame, per_language: int = PER_LANGUAGE) -> DataFrame:
    """The phrases from ``phrase_counts`` that hold together best, ranked within their language.

    A phrase is as strong as its weakest cut in two: its places by those of both sides.
    Phrases that mostly occur inside one longer phrase are left out.
    """
    candidates = counts.where("words > 1").withColumnRenamed("count", "a")
    cuts = candidates.select("*", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
    sides = cuts.withColumns({"left": _words_between(F.lit(1), F.col("k")), "right": _words_between(F.col("k") + 1, F.col("words") - F.col("k"))})
    for side, name in (("left", "l"), ("right", "r")):
        sides = sides.join(counts.select("lang", F.col("phrase").alias(side), F.col("count").alias(name)), ["lang", side])
    exact = F.col("a").cast("decimal(19,0)") * F.lit(SCALE)
    score = F.call_function("div", exact, (F.col("l") + F.col("r")).cast("decimal(19,0)"))
    weakest = sides.groupBy("lang", "phrase").agg(F.min(F.struct(score.alias("score"), "k", "a", "l", "r")).alias("cut"))

    longer = candidates.where("words > 2")
    lengths = F.explode(F.sequence(F.lit(2), F.col("words") - 1))
    inner = longer.select("*", lengths.alias("k")).select("*", F.explode(F.sequence(F.lit(1), F.col("words") - F.col("k") + 1)).alias("from"))
    holders = inner.groupBy("lang", _words_between(F.col("from"), F.col("k")).alias("phrase")).agg(F.max("a").alias("held"))
    free = weakest.join(holders, ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("held") < ABSORBED_PERCENT * F.col("cut.a"), F.lit(True)))

    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    best = free.select("lang", "phrase", "cut.*").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= per_language)
    totals = counts.where("phrase = ''").select("lang", F.col("count").alias("n"))
    return best.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 strongest phrases of each language in ``documents``."""
    return rank_collocations(phrase_counts(spark.read.parquet(f"{folder}/documents.parquet")))
