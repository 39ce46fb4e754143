"""Personal data in texts, by patterns and a skip-chain conditional random field.

Patterns find e-mail addresses, IP addresses, card numbers and phone numbers
that are written in full. People also write the same number again in a shorter
or sloppier form. So every string that might be personal data is a node of a
random field: neighbours in the text are linked, and each string is linked to
one with the same digits or letters that is written in full, however far away. Loopy message passing then settles
one label for each node, and a sloppy form takes over the label of its twin.
The field learns from the patterns' own findings.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewatch.sources.store import temporary_tables

KINDS = ("email", "ip", "card", "phone")
LABELS = ("none", *KINDS)
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
#: A match can't start inside a run of digits: if the run's first digit fails, so do the others.
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
#: Strings that might be personal data: around an @, or at least 7 digits with usual separators.
NODE = re.compile(r"[^\x20\x09-\x0D@]{1,64}@[^\x20\x09-\x0D@]{1,255}|(?<![0-9])\+?\(?[0-9](?:[\x20().-]{0,2}[0-9]){6,31}(?![0-9])")
HINT = re.compile(r"[0-9@]")

#: Strings that the field learns from.
SAMPLE_NODES = 20_000
#: Messages have settled once none changes by more in a pass.
SETTLED = 5e-5
#: A label beside ``none`` needs this probability.
SURE = 0.8

FEATURES = ("bias", "at", "plus", "bracket", "three_dots", "digits_7_9", "digits_10_15", "digits_16_19", "digits_more", "checksum", "separated")


def luhn(digits: str) -> bool:
    """Whether a card number's check digit fits."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def digits_of(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def emails(text: str) -> Iterator[tuple[int, int]]:
    """E-mail addresses, found from their @: the name reaches back as far as its characters do."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in LOCAL:
            start -= 1
        if start < at and (domain := DOMAIN.match(text, at + 1)):
            yield start, domain.end()
            free = domain.end()
        else:
            free = at + 1
        at = text.find("@", free)


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """(kind, start, end) of all that is written in full, by kind and start; kinds may overlap."""
    if not HINT.search(text):
        return []
    found = [(0, a, b) for a, b in emails(text)]
    found += [(1, *m.span()) for m in IP.finditer(text) if all(int(p[-4:]) <= 255 and len(p.lstrip("0")) <= 3 for p in m[0].split("."))]
    found += [(2, *m.span()) for m in CARD.finditer(text) if 16 <= len(d := digits_of(m[0])) <= 19 and luhn(d)]
    found += [(3, *m.span()) for m in PHONE.finditer(text) if 8 <= len(digits_of(m[0])) <= 15]
    return found


def features(node: str) -> np.ndarray:
    """1 for each of ``FEATURES`` that the string has."""
    digits = digits_of(node)
    n, at = len(digits), "@" in node
    return np.array(
        [1, at, node[0] == "+", "(" in node, node.count(".") == 3, not at and 7 <= n <= 9, not at and 10 <= n <= 15,
         not at and 16 <= n <= 19, not at and n > 19, 16 <= n <= 19 and luhn(digits), n < len(node)], float
    )


def twin_key(node: str) -> str:
    """Equal for strings that look like the same address or number: the name before the @, or the last 7 digits."""
    return node.split("@")[0].lower() if "@" in node else digits_of(node)[-7:]


def nodes_of(text: str, spans: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """(label, start, end) of every string that might be personal data; the label is that of a pattern's span it meets."""
    ordered = sorted((a, b, k) for k, a, b in spans)
    found, i = [], 0
    for m in NODE.finditer(text) if HINT.search(text) else ():
        while i < len(ordered) and ordered[i][1] <= m.start():
            i += 1
        hit = i < len(ordered) and ordered[i][0] < m.end()
        found.append((ordered[i][2] + 1 if hit else 0, *m.span()))
    return found


@dataclass(frozen=True)
class SkipChainField:
    """Log potentials: by feature and label, by the labels of neighbours, and of twins."""

    node: np.ndarray
    chain: np.ndarray
    twin: np.ndarray

    def probabilities(self, strings: list[str], fixed: list[int]) -> np.ndarray:
        """Label probabilities of a document's strings; those with a ``fixed`` label above 0 keep it."""
        own = np.array([features(s) for s in strings]) @ self.node
        for i, label in enumerate(fixed):
            if label:
                own[i] = np.where(np.arange(len(LABELS)) == label, 0.0, -30.0)
        edges = [(i - 1, i, self.chain) for i in range(1, len(strings))]
        keys = [twin_key(s) for s in strings]
        # The twin with a label that came last, or else comes first; without any, the first twin.
        twins = {keys[i]: i for i in reversed(range(len(keys)))}
        twins |= {keys[i]: i for i in reversed(range(len(keys))) if fixed[i]}
        for i, key in enumerate(keys):
            if twins[key] != i:
                edges.append((twins[key], i, self.twin))
            if fixed[i]:
                twins[key] = i
        if not edges:
            return _normal(own)
        a, b = (np.array([e[k] for e in edges]) for k in (0, 1))
        potential = np.array([e[2] for e in edges])
        to_b, to_a = np.zeros((len(edges), len(LABELS))), np.zeros((len(edges), len(LABELS)))
        step, change = 0.5, np.inf
        while step * change > SETTLED:
            belief = own.copy()
            np.add.at(belief, b, to_b)
            np.add.at(belief, a, to_a)
            new_b = _log_sum((belief[a] - to_a)[:, :, None] + potential)
            new_a = _log_sum((belief[b] - to_b)[:, :, None] + potential.transpose(0, 2, 1))
            before, change = change, max(np.abs(new_b - to_b).max(), np.abs(new_a - to_a).max())
            # Messages that go round in circles move less and less, so that they settle too.
            step *= 0.9 if change >= before else 1.0
            to_b, to_a = to_b + step * (new_b - to_b), to_a + step * (new_a - to_a)
        np.add.at(own, b, to_b)
        np.add.at(own, a, to_a)
        return _normal(own)


def _log_sum(x: np.ndarray) -> np.ndarray:
    """Messages to the second label, centred."""
    top = x.max(axis=1, keepdims=True)
    out = np.log(np.exp(x - top).sum(axis=1)) + top[:, 0]
    return out - out.mean(axis=1, keepdims=True)


def _normal(x: np.ndarray) -> np.ndarray:
    p = np.exp(x - x.max(axis=1, keepdims=True))
    return p / p.sum(axis=1, keepdims=True)


def fit_field(samples: list[tuple[str, int, int]], steps: int = 300) -> SkipChainField:
    """Learns piece by piece from (string, label, label of the string before it or -1).

    The weights of features come from a logistic regression in which each
    string also appears with half of its features hidden, so that one missing
    sign doesn't settle a label. Neighbours' potentials are smoothed log ratios
    of label pairs to chance. Twins are taken to agree, as the same number
    written twice is the same kind of thing.
    """
    size = len(LABELS)
    weights = np.zeros((len(FEATURES), size))
    weights[0, 0] = 2.0
    chain = np.ones((size, size))
    if samples:
        counts = Counter((features(s).tobytes(), label) for s, label, _ in samples)
        rows = np.array([np.frombuffer(x) for x, _ in counts])
        labels = np.array([label for _, label in counts])
        share = np.array(list(counts.values())) / len(samples)
        hidden = np.random.default_rng(0).random((8, *rows.shape)) < 0.5
        hidden[:, :, 0] = True
        rows = np.concatenate([rows, *(rows * h for h in hidden)])
        labels, share = np.tile(labels, 9), np.tile(share / 9, 9)
        wanted = np.eye(size)[labels]
        for _ in range(steps):
            slope = rows.T @ (share[:, None] * (_normal(rows @ weights) - wanted)) + 0.001 * weights
            weights -= 2.0 * slope
        for _, label, before in samples:
            if before >= 0:
                chain[before, label] += 1
    chance = chain.sum(axis=1, keepdims=True) * chain.sum(axis=0, keepdims=True) / chain.sum()
    twin = np.where(np.eye(size, dtype=bool), 3.0, -3.0)
    twin[0, 1:] = twin[1:, 0] = -1.0
    return SkipChainField(weights, np.clip(np.log(chain / chance), -2, 2), twin)


def document_spans(text: str, field: SkipChainField) -> tuple[list[tuple[int, int, int]], list[tuple[int, int, int]]]:
    """The patterns' spans, and those the field adds: (kind, start, end)."""
    spans = pattern_spans(text)
    nodes = nodes_of(text, spans)
    if all(label for label, _, _ in nodes):
        return spans, []
    chances = field.probabilities([text[a:b] for _, a, b in nodes], [label for label, _, _ in nodes])
    return spans, [
        (int(p[1:].argmax()), a, b) for (label, a, b), p in zip(nodes, chances) if not label and p[1:].max() >= SURE
    ]


def learn_field(docs: DataFrame, sample_nodes: int = SAMPLE_NODES) -> SkipChainField:
    """Fits the field on at most ``sample_nodes`` strings, drawn by a hash of their places from all documents."""

    def sampled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, text in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text"))):
                before = -1
                for label, a, b in nodes_of(text or "", pattern_spans(text or "")):
                    rows.append((doc, a, text[a:b], label, before))
                    before = label
            types = {"doc_id": pa.int64(), "start": pa.int64(), "node": pa.string(), "label": pa.int32(), "before": pa.int32()}
            columns = list(zip(*rows)) or [()] * len(types)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types.values())], list(types))

    nodes = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        sampled, "doc_id long, start long, node string, label int, before int"
    )
    with temporary_tables(docs.sparkSession) as hold:
        # With the place in the hash, copies of one string are drawn no more often than others.
        nodes = hold(nodes.withColumn("draw", F.xxhash64("doc_id", "start", "node")), "candidate-strings")
        # About a quarter more than needed pass the filter, however many tasks there are.
        share = min(1.0, 1.25 * sample_nodes / max(nodes.count(), 1))
        drawn = nodes.where(F.col("draw") / 2.0**64 + 0.5 <= share)
        chosen = drawn.orderBy("draw", *nodes.columns[:-1]).limit(sample_nodes)
        return fit_field([(r.node, r.label, r.before) for r in chosen.collect()])


def find_personal_data(docs: DataFrame, field: SkipChainField | None = None) -> DataFrame:
    """``(doc_id, base, added)``: arrays of (kind, start, end) in code points, the end excluded.

    ``base`` holds what the patterns find, ``added`` what the field finds
    beside them. A NULL or empty text has none; repeated rows are returned each.
    """
    field = field or learn_field(docs)
    span = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            both = [document_spans(t or "", field) for t in batch.column("text").to_pylist()]
            columns = [
                pa.array([[{"kind": KINDS[k], "start": a, "end": b} for k, a, b in x[i]] for x in both], span) for i in (0, 1)
            ]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", "base", "added"])

    spans = "array<struct<kind:string,start:long,end:long>>"
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        found, f"doc_id long, base {spans}, added {spans}"
    )


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of personal data in every document of ``documents``."""
    found = find_personal_data(spark.read.parquet(f"{folder}/documents.parquet"))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def count(kind):
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    order = F.array(*map(F.lit, KINDS))
    every = F.transform(
        F.array_sort(
            F.transform(
                F.concat("base", "added"),
                lambda s: F.struct(F.array_position(order, s["kind"]).alias("o"), s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind")),
            )
        ),
        lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")),
    )
    return found.select(
        "doc_id", *map(count, KINDS), F.sha2(listed(F.col("base")), 256).alias("base_sha256"), listed(every).alias("spans")
    )
