"""Benchmark passages in documents, found by edit distance.

Comparing every window of a document with every benchmark item by edit distance
is too much work. The walk of Chakraborty, Goldenberg and Koucky turns words
into a longer sequence: at each step it writes the word at hand and moves on
with a coin toss that depends on the step and the word. Two texts with few
edits between them soon walk in step again, so most written words agree and a
few sampled ones often do. Windows that share the samples of an item are then
aligned with it exactly. Short items are looked up word by word, without edits.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewatch.sources.store import stored

#: Edits allowed, as a share of an item's words.
MAX_EDITS = 0.2
#: Share of items with that many edits that the sampling has to find.
RECALL = 0.95
#: Shorter items are found only where all their words stand in a row: with edits they would match common phrases.
MIN_WORDS = 8
#: Steps sampled beside the first.
SAMPLES = 2
#: More than any benchmark should need; beyond that, the wanted recall is out of reach.
MAX_REPETITIONS = 256
#: Benchmark words held by each task at once; a larger benchmark takes several passes.
BLOCK_WORDS = 500_000
WORDS_AT_ONCE = 1_000_000
#: Lower-cases A-Z and blanks what is neither a letter nor a digit.
WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)
)
#: Characters of scripts that put no blanks between words (Thai to Khmer, Chinese, Japanese and others), or else their punctuation.
UNSPACED = re.compile(
    "([\u0e00-\u109f\u1780-\u17ff\u1950-\u19df\u1a20-\u1aaf\u1b00-\u1b7f\u3005-\u3007\u3021-\u302f\u3031-\u303c\u3040-\u30fa\u30fc-\u312f"
    "\u31a0-\u31bf\u31f0-\u31ff\u3400-\u4dbf\u4e00-\ua4cf\ua980-\ua9ff\uaa60-\uaadf\uf900-\ufaff\uff66-\uff9f\U0001b000-\U0001b16f\U00020000-\U0003ffff])"
    "|[\u3000-\u303f\u30fb\uff01-\uff0f\uff1a-\uff20\uff3b-\uff40\uff5b-\uff65]"
)


def words_of(text: str | None) -> list[bytes]:
    """Words between blanks and punctuation; in scripts without blanks each character is one."""
    text = text or ""
    if not text.isascii():
        text = UNSPACED.sub(r" \1 ", text)
    return text.encode("utf-8", "replace").translate(WORD_BYTES).split()


def edit_distance_within(item: np.ndarray, region: np.ndarray) -> int:
    """Fewest edits that turn ``item`` into any stretch of ``region``."""
    places = np.arange(len(region) + 1)
    row = np.zeros(len(region) + 1, np.int64)
    for word in item:
        new = row + 1
        new[1:] = np.minimum(new[1:], row[:-1] + (region != word))
        row = np.minimum.accumulate(new - places) + places
    return int(row.min())


@dataclass(frozen=True)
class Band:
    """Windows of items, of similar length: item, first word, and the words a match must share."""

    items: np.ndarray
    starts: np.ndarray
    shortest: int
    longest: int
    shared: int
    anchors: np.ndarray


@dataclass(frozen=True)
class Repetition:
    """Coin tosses by word and step; for each band the sampled steps, and its signatures after each of them."""

    tosses: np.ndarray
    steps: list[np.ndarray]
    signatures: list[list[np.ndarray]]


class PassageIndex:
    """Benchmark items prepared for search.

    Words that no item has count as number 0. With k edits allowed, one of an
    item's first k + 1 rare words is intact in any match, so windows start only
    at those. Repetitions with coin tosses and sampled steps of their own are
    added until ``recall`` of the items is found again in copies with as many
    random edits as are allowed.

    Items of fewer than ``min_words`` words are found without edits only. They
    come last in ``ids`` and ``sizes``.
    """

    def __init__(
        self, items: list[tuple[int, str]], max_edits: float = MAX_EDITS, recall: float = RECALL, min_words: int = MIN_WORDS, seed: int = 1
    ):
        split = [(i, w) for i, w in ((i, words_of(t)) for i, t in items) if w]
        split.sort(key=lambda item: len(item[1]) < min_words)
        self.ids = [i for i, _ in split]
        self.sizes = [len(w) for _, w in split]
        self.numbers = {w: n for n, w in enumerate(dict.fromkeys(w for _, ws in split for w in ws), 1)}
        numbered = [np.array([self.numbers[w] for w in ws], np.int64) for _, ws in split]
        self.texts = [t for t in numbered if len(t) >= min_words]
        self.phrases = self._phrases(numbered[len(self.texts) :])
        self.edits = [int(max_edits * len(t)) for t in self.texts]
        self.vocabularies = [np.unique(t) for t in self.texts]
        self.bands = self._bands()
        self.repetitions: list[Repetition] = []
        self._repeat_until(recall, np.random.default_rng(seed))

    def _phrases(self, texts: list[np.ndarray]) -> list[tuple[np.ndarray, dict[int, list[int]]]]:
        """For each number of words, the short items' beginnings, and the items that end there.

        A beginning is known by the place of the one before it and its last word.
        """
        levels, place = [], dict.fromkeys(range(len(texts)), 0)
        for n in range(max(map(len, texts), default=0)):
            codes = {i: p * (len(self.numbers) + 1) + int(texts[i][n]) for i, p in place.items() if len(texts[i]) > n}
            known, places = np.unique(list(codes.values()), return_inverse=True)
            place, ending = dict(zip(codes, places.tolist())), defaultdict(list)
            for i, p in place.items():
                if len(texts[i]) == n + 1:
                    ending[p].append(len(self.texts) + i)
            levels.append((known, dict(ending)))
        return levels

    def _bands(self) -> list[Band]:
        """Item windows from each anchor to the item's end, grouped by length."""
        items_with = np.bincount(np.concatenate([np.zeros(0, np.int64), *self.vocabularies]), minlength=len(self.numbers) + 1)
        rare = items_with <= max(2, len(self.texts) // 50)
        windows = []
        for i, (text, edits) in enumerate(zip(self.texts, self.edits)):
            places = np.flatnonzero(rare[text])[: edits + 1]
            places = places if len(places) > edits else np.arange(edits + 1)
            windows += [(i, int(p), len(text) - int(p)) for p in places]
        windows.sort(key=lambda w: w[2])
        bands = []
        while windows:
            inside = [w for w in windows if w[2] <= 1.5 * windows[0][2]]
            anchors = np.zeros(len(self.numbers) + 1, bool)
            anchors[[self.texts[i][p] for i, p, _ in inside]] = True
            items, starts, lengths = np.array(inside).T
            shared = min(n - self.edits[i] for i, _, n in inside)
            bands.append(Band(items, starts, int(lengths[0]), int(lengths[-1]), shared, anchors))
            windows = windows[len(inside) :]
        return bands

    @staticmethod
    def _walk(
        words: np.ndarray, starts: np.ndarray, tosses: np.ndarray, steps: np.ndarray, known: list[np.ndarray] | None = None
    ) -> tuple[np.ndarray, list[np.ndarray]]:
        """The starts that stay in play, and the signatures after each sampled step.

        With ``known``, a start is dropped as soon as no item has its samples so far.
        """
        at, signature, seen = starts, np.zeros(len(starts), np.int64), []
        for step in range(int(steps[-1]) + 1):
            word = words[at]
            if step in steps:
                signature = signature * np.int64(1_000_003) + word
                if known is not None:
                    of = known[len(seen)]
                    keep = of[np.minimum(np.searchsorted(of, signature), len(of) - 1)] == signature
                    starts, at, signature, word = starts[keep], at[keep], signature[keep], word[keep]
                seen.append(signature)
            at = at + (tosses[word, step // 64] >> np.uint64(step % 64) & np.uint64(1)).astype(np.int64)
        return starts, seen

    def _joined(self, texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """All texts in one array with room to walk on after each, and where each begins."""
        room = np.zeros(2 * max(map(len, self.texts)) + 2, np.int64)
        begins = np.cumsum([0, *(len(t) + len(room) for t in texts)])
        return np.concatenate([x for t in texts for x in (t, room)]), begins

    def _repeat_until(self, recall: float, rng: np.random.Generator) -> None:
        if not self.texts:
            return
        words, begins = self._joined(self.texts)
        edited, edited_begins = self._joined([_edited(t, k, rng) for t, k in zip(self.texts, self.edits)])
        owner = np.searchsorted(edited_begins, np.arange(len(edited)), "right") - 1
        most = max(_steps(b) for b in self.bands)
        found = np.zeros(len(self.texts), bool)
        while found.mean() < recall:
            if len(self.repetitions) == MAX_REPETITIONS:
                raise ValueError(f"{MAX_REPETITIONS} repetitions find {found.mean():.3f} of the edited items, not {recall}")
            tosses = rng.integers(0, 1 << 64, (len(self.numbers) + 1, most // 64 + 1), np.uint64)
            made = Repetition(tosses, [], [])
            for band in self.bands:
                steps = np.r_[0, np.sort(rng.choice(np.arange(1, _steps(band)), SAMPLES, replace=False))]
                signatures = self._walk(words, begins[band.items] + band.starts, tosses, steps)[1]
                starts, near = self._walk(edited, np.flatnonzero(band.anchors[edited]), tosses, steps)
                mine = signatures[-1] * np.int64(len(self.texts)) + band.items
                found[owner[starts[np.isin(near[-1] * np.int64(len(self.texts)) + owner[starts], mine)]]] = True
                made.steps.append(steps)
                made.signatures.append(signatures)
            self.repetitions.append(made)

    def _candidates(self, words: np.ndarray) -> np.ndarray:
        """(start, item, first word in the item) of windows that share an item's samples in some repetition."""
        padded = np.r_[words, np.zeros(2 * max(b.longest for b in self.bands) + 2, np.int64)]
        shared = np.r_[0, np.cumsum(words > 0)]
        found = [np.zeros((0, 3), np.int64)]
        for n, band in enumerate(self.bands):
            starts = np.flatnonzero(band.anchors[words])
            ends = np.minimum(starts + band.longest + max(self.edits[i] for i in band.items), len(words))
            starts = starts[shared[ends] - shared[starts] >= band.shared]
            for repetition in self.repetitions:
                signatures = repetition.signatures[n]
                begin, seen = self._walk(
                    padded, starts, repetition.tosses, repetition.steps[n], [np.unique(s) for s in signatures]
                )
                order = np.argsort(signatures[-1], kind="stable")
                last = signatures[-1][order]
                first = np.searchsorted(last, seen[-1])
                counts = np.searchsorted(last, seen[-1], "right") - first
                within = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
                window = order[np.repeat(first, counts) + within]
                found.append(np.stack([np.repeat(begin, counts), band.items[window], band.starts[window]], axis=1))
        return np.unique(np.concatenate(found), axis=0)

    def search(self, texts: list[str | None]) -> dict[tuple[int, int], int]:
        """Edits of the best alignment, by (place in ``texts``, place in the index)."""
        best: dict[tuple[int, int], int] = {}
        if not self.ids:
            return best
        held: list[np.ndarray] = []
        rows: list[int] = []
        size = 0
        for n, text in enumerate(texts):
            words = words_of(text)
            if words:
                held.append(np.fromiter(map(self.numbers.get, words, repeat(0)), np.int64, len(words)))
                rows.append(n)
                size += len(words)
            if size >= WORDS_AT_ONCE or size and n == len(texts) - 1:
                if self.bands:
                    self._align(held, rows, best)
                self._look_up(held, rows, best)
                held, rows, size = [], [], 0
        return best

    def _look_up(self, held: list[np.ndarray], rows: list[int], best: dict[tuple[int, int], int]) -> None:
        """Short items, without edits."""
        words, sizes = np.concatenate(held), [len(h) for h in held]
        doc, last = np.repeat(np.arange(len(held)), sizes), np.repeat(np.cumsum(sizes), sizes)
        starts, place = np.arange(len(words)), np.zeros(len(words), np.int64)
        for n, (known, ending) in enumerate(self.phrases):
            inside = starts + n < last[starts]
            starts, place = starts[inside], place[inside]
            codes = place * (len(self.numbers) + 1) + words[starts + n]
            place = np.minimum(np.searchsorted(known, codes), len(known) - 1)
            there = known[place] == codes
            starts, place = starts[there], place[there]
            whole = np.isin(place, list(ending))
            for d, p in np.unique(np.stack([doc[starts[whole]], place[whole]], axis=1), axis=0).tolist():
                best.update(((rows[d], item), 0) for item in ending[p])

    def _align(self, held: list[np.ndarray], rows: list[int], best: dict[tuple[int, int], int]) -> None:
        words = np.concatenate(held)
        ends = np.cumsum([len(h) for h in held])
        candidates = self._candidates(words)
        which = np.searchsorted(ends, candidates[:, 0], "right")
        aligned: dict[tuple[int, int], int] = {}
        for (anchor, item, place), doc in zip(candidates.tolist(), which.tolist()):
            start = anchor - place
            if start <= aligned.get((doc, item), start - 1):
                continue
            text, edits = self.texts[item], self.edits[item]
            first = max(start - 2 * edits, int(ends[doc]) - len(held[doc]))
            end = min(start + len(text) + 2 * edits, int(ends[doc]))
            region = words[first:end]
            own = self.vocabularies[item]
            if np.count_nonzero(own[np.minimum(np.searchsorted(own, region), len(own) - 1)] == region) < len(text) - edits:
                continue
            aligned[doc, item] = start + edits
            if (distance := edit_distance_within(text, region)) <= edits:
                pair = rows[doc], item
                best[pair] = min(distance, best.get(pair, distance))


def _steps(band: Band) -> int:
    """Steps in which a walk, moving on at every second one, stays inside the band's windows."""
    return max(int(1.5 * band.shortest), SAMPLES + 1)


def _edited(text: np.ndarray, edits: int, rng: np.random.Generator) -> np.ndarray:
    """A copy with words replaced, left out or put in at random."""
    out = text.tolist()
    for _ in range(edits):
        at = int(rng.integers(len(out)))
        out[at : at + 1] = [[0], [], [0, out[at]]][int(rng.integers(3))]
    return np.array(out, np.int64)


def indexes(
    benchmark: DataFrame, max_edits: float = MAX_EDITS, recall: float = RECALL, min_words: int = MIN_WORDS
) -> Iterator[PassageIndex]:
    """The benchmark in indexes of about ``BLOCK_WORDS`` words; NULL texts are left out."""
    items = benchmark.where("text is not null").select("item_id", "text")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = math.ceil(size / (5 * BLOCK_WORDS))
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).distinct().collect()
        yield PassageIndex(sorted(((r.item_id, r.text) for r in rows), key=str), max_edits, recall, min_words)


def find_passages(
    docs: DataFrame, benchmark: DataFrame, max_edits: float = MAX_EDITS, recall: float = RECALL, min_words: int = MIN_WORDS
) -> DataFrame:
    """``(doc_id, item_id, edits, item_words)`` of every benchmark item found in a document.

    ``edits`` is the fewest word edits between the item and any stretch of the
    document near a matching window. Case, punctuation and blanks don't count.
    Documents without text contain nothing; repeated rows are reported each.
    Items of fewer than ``min_words`` words are found without edits only. A large
    benchmark is searched for in one part after the other.
    """
    schema = "doc_id long, item_id long, edits int, item_words int"
    found: list[DataFrame] = []
    for index in indexes(benchmark, max_edits, recall, min_words):
        if found:
            found[-1] = stored(found[-1], "benchmark-passages")

        def search(batches: Iterator[pa.RecordBatch], index: PassageIndex = index) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                ids, best = batch.column("doc_id"), index.search(batch.column("text").to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([ids[d].as_py() for d, _ in best], pa.int64()),
                        pa.array([index.ids[i] for _, i in best], pa.int64()),
                        pa.array(list(best.values()), pa.int32()),
                        pa.array([index.sizes[i] for _, i in best], pa.int32()),
                    ],
                    ["doc_id", "item_id", "edits", "item_words"],
                )

        found.append(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(search, schema))
    return reduce(DataFrame.union, found) if found else docs.sparkSession.createDataFrame([], schema)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, max_edits: float = MAX_EDITS, recall: float = RECALL, min_words: int = MIN_WORDS
) -> DataFrame:
    """The documents that contain no benchmark item, with all their columns.

    Each row is judged by its own text, so repeated rows stay or go together. The
    parameters are those of ``find_passages``. For each further part of a large
    benchmark, the documents left are stored in between.
    """
    for part, index in enumerate(indexes(benchmark, max_edits, recall, min_words)):
        if part:
            docs = stored(docs, "searched-documents")

        def clean(batches: Iterator[pa.RecordBatch], index: PassageIndex = index) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                keep = np.ones(batch.num_rows, bool)
                keep[[d for d, _ in index.search(batch.column("text").to_pylist())]] = False
                yield batch.filter(pa.array(keep))

        docs = docs.mapInArrow(clean, docs.schema)
    return docs


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every pair of a document in ``documents`` and an item of ``benchmark`` that it contains."""
    return find_passages(
        spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet")
    )
