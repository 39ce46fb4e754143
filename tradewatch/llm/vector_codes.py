"""Compressing vectors to a few bytes: each part of a vector becomes the number of its nearest codebook entry.

The codebooks are learned by rounds of k-means, one for each part. Every round is
one pass over the vectors, which also adds up the parts of each entry; only those
sums and the codebooks pass through the driver, and their size doesn't depend on
the number of vectors.

Most parts keep their entry from round to round, and bounds prove it without
measuring distances. A part remembers how far its own entry was at most, how far
any other one was at least, and in which round each of the two was measured. All
earlier codebooks are kept, so a bound is loosened by the straight distance between
where an entry stood then and where it stands now. That is never more than the sum
of its moves in between. Only if the bounds overlap is the own entry measured
again, and only if that doesn't settle it are all entries compared. Components are
whole numbers and comparisons exact, so the bounds never change a result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from contextlib import ExitStack
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewatch.operators.joins import join_summary
from tradewatch.sources.store import stored, temporary_tables

PARTS = 8
ENTRIES = 16
ROUNDS = 6
#: A component is stored as the whole number of these in it.
STEPS_PER_UNIT = 4096
#: Larger whole numbers count as this one, so that all sums of squares fit into 64 bits.
LARGEST = 1 << 27
#: Bounds are stored as 32-bit floats; this share covers their rounding.
SLACK = 1e-6

BOUNDS = {"upper": "array<float>", "upper_round": "array<tinyint>", "lower": "array<float>", "lower_round": "array<tinyint>"}


@dataclass(frozen=True)
class Compressed:
    """``codes`` has a row per vector: the kept columns, ``code`` (a byte per part) and ``error`` (squared distance, in steps).

    ``codebooks`` has the entries by part, entry and position in the part.
    """

    codes: DataFrame
    codebooks: np.ndarray


def whole_components(vector: Column) -> Column:
    """The components as whole steps, rounded down; NULL if the vector or a component is NULL or not finite."""
    largest = float("inf")
    usable = vector.isNotNull() & F.forall(vector, lambda x: F.coalesce(F.abs(x) < largest, F.lit(False)))
    steps = F.transform(vector, lambda x: F.greatest(F.least(x.cast("double") * STEPS_PER_UNIT, F.lit(LARGEST)), F.lit(-LARGEST)))
    return F.when(usable, F.transform(steps, lambda x: F.floor(x).cast("int")))


def compress(vectors: DataFrame, column: str, keep: list[str], first_by: str, parts: int = PARTS,
             entries: int = ENTRIES, rounds: int = ROUNDS) -> Compressed:
    """Learns codebooks for ``column`` and encodes every vector with them.

    Each codebook starts as that part of the first vectors by ``first_by`` (NULLs last,
    equal ones by their components). Rows whose vector is NULL or has a NULL or
    non-finite component are left out. Vectors shorter than the longest, or a length that
    the number of parts doesn't divide, are filled up with zeros. Repeated rows count each
    time. Kept columns named ``code`` or ``error`` give way to the result's.
    """
    spark = vectors.sparkSession
    whole = vectors.select(F.struct(*keep).alias("row"), F.col(first_by).alias("first_by"), whole_components(F.col(column)).alias("components"))
    whole = whole.where(F.col("components").isNotNull())
    longest = whole.agg(F.max(F.size("components"))).first()[0] or 0
    width = -(-longest // parts) or 1
    filled = F.slice(F.concat("components", F.array_repeat(F.lit(0), parts * width)), 1, parts * width)
    whole = whole.withColumn("components", filled)
    first = whole.orderBy(F.col("first_by").asc_nulls_last(), "components").limit(entries).select("components").collect()
    start = np.array([r.components for r in first], np.int64).reshape(len(first), parts, width)
    history = [start.transpose(1, 0, 2)]

    row_type = whole.schema["row"].dataType.simpleString()
    schema = f"row {row_type}, components array<int>, code binary, error long, {', '.join(map(' '.join, BOUNDS.items()))}, totals array<long>"
    state = whole.select("row", "components")
    with ExitStack() as last:
        for now in range(rounds):
            own = ExitStack()
            hold = own.enter_context(temporary_tables(spark))
            with own:
                state = hold(state.mapInArrow(_assign(np.stack(history)), schema), "vector-codes")
                history.append(_moved(history[-1], _totals(state)))
                state = state.where(F.col("totals").isNull()).drop("totals")
                last.close()  # the round before has been read
                last.push(own.pop_all())
        final = state.mapInArrow(_assign(np.stack(history)), schema).where(F.col("totals").isNull())
        kept = [F.col(f"row.`{c}`") for c in keep if c not in ("code", "error")]
        codes = stored(final.select(*kept, "code", "error"), "vector-codes")
    return Compressed(codes, history[-1])


def _totals(state: DataFrame) -> np.ndarray:
    """The sums over all tasks, in the order in which the tasks list them."""
    sums = state.where(F.col("totals").isNotNull()).select(F.posexplode("totals")).groupBy("pos").agg(F.sum("col").alias("total"))
    return np.array([r.total for r in sums.orderBy("pos").collect()], np.int64)


def _moved(codebooks: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """Each entry at the mean of its parts, rounded down; entries without parts stay."""
    if not totals.size:
        return codebooks
    parts, entries, width = codebooks.shape
    sums = totals.reshape(parts, entries, width + 1)
    count = sums[..., width:]
    return np.where(count > 0, sums[..., :width] // np.maximum(count, 1), codebooks)


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), width)


def _lists(matrix: np.ndarray) -> pa.Array:
    rows, width = matrix.shape
    return pa.ListArray.from_arrays(pa.array(np.arange(rows + 1) * width, pa.int32()), pa.array(matrix.ravel()))


def _bytes(matrix: np.ndarray) -> pa.Array:
    rows, width = matrix.shape
    ends = (np.arange(rows + 1) * width).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), rows, [None, pa.py_buffer(ends), pa.py_buffer(matrix.astype(np.uint8).tobytes())])


def _assign(history: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Finds each part's nearest entry in the last codebooks of ``history``; a last row has the task's sums."""
    now, (parts, entries, width) = len(history) - 1, history.shape[1:]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((parts, entries, width + 1), np.int64)
        row_type = None
        for batch in batches:
            columns = dict(zip(batch.schema.names, batch.columns))
            components, row_type = columns["components"], columns["row"].type
            x = _matrix(components, parts * width).astype(np.int64).reshape(-1, parts, width)
            if now:
                code = np.frombuffer(b"".join(columns["code"].to_pylist()), np.uint8).reshape(-1, parts).astype(np.int64)
                bounds = {c: _matrix(columns[c], parts).copy() for c in BOUNDS}
            else:
                code = np.zeros((len(x), parts), np.int64)
                bounds = {c: np.zeros((len(x), parts), np.int8 if "round" in c else np.float32) for c in BOUNDS}
            error = np.zeros(len(x), np.int64)
            for p in range(parts):
                own = {c: b[:, p] for c, b in bounds.items()}  # views: what is written to them stays
                _nearest(x[:, p], code[:, p], own, history[:, p], now)
                error += _squared(x[:, p] - history[now, p][code[:, p]])
                for e in np.unique(code[:, p]):
                    mine = x[code[:, p] == e, p]
                    totals[p, e, :width] += mine.sum(0)
                    totals[p, e, width] += len(mine)
            out = {"row": columns["row"], "components": components, "code": _bytes(code), "error": pa.array(error)}
            out |= {c: _lists(b) for c, b in bounds.items()} | {"totals": pa.nulls(len(x), pa.list_(pa.int64()))}
            yield pa.RecordBatch.from_pydict(out)
        if row_type is not None:
            types = {name: column.type for name, column in out.items()}
            sums = {name: pa.nulls(1, kind) for name, kind in types.items()} | {"totals": _lists(totals.reshape(1, -1))}
            yield pa.RecordBatch.from_pydict(sums)

    return run


def _squared(difference: np.ndarray) -> np.ndarray:
    return (difference * difference).sum(-1)


def _nearest(x: np.ndarray, code: np.ndarray, own: dict[str, np.ndarray], history: np.ndarray, now: int) -> None:
    """Puts the number of the nearest entry, the first of equally near ones, into ``code``, and new bounds into ``own``."""
    unsure = np.arange(len(x))
    if now:
        moved = np.sqrt(_squared(history[now] - history[:now]))  # by round and entry: how far it stands from there
        others = np.array([np.delete(moved, e, 1).max(1, initial=0) for e in range(moved.shape[1])]).T
        lower = own["lower"] - others[own["lower_round"], code]
        unsure = np.flatnonzero(own["upper"] + moved[own["upper_round"], code] >= lower)
        upper = np.sqrt(_squared(x[unsure] - history[now][code[unsure]])) * (1 + SLACK)
        own["upper"][unsure], own["upper_round"][unsure] = upper, now
        unsure = unsure[upper >= lower[unsure]]
    if not len(unsure):
        return
    distances = np.stack([_squared(x[unsure] - entry) for entry in history[now]], 1)
    code[unsure] = nearest = distances.argmin(1)
    rows = np.arange(len(unsure))
    own["upper"][unsure] = np.sqrt(distances[rows, nearest]) * (1 + SLACK)
    rest = distances.astype(np.float64)
    rest[rows, nearest] = np.inf
    own["lower"][unsure] = np.sqrt(rest.min(1)) * (1 - SLACK)
    own["upper_round"][unsure] = own["lower_round"][unsure] = now


def codebooks_digest(codebooks: np.ndarray) -> str:
    return hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding as a code of eight bytes, with its error, the summed error of its label, and a digest of the codebooks.

    See ``compress`` for rows without usable vector and for odd lengths. Embeddings without
    label share one sum, which is NULL where it would pass 64 bits.
    """
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    found = compress(vectors, "embedding", ["vec_id", "label"], "vec_id")
    labelled = found.codes.withColumns({"has_label": F.col("label").isNotNull(), "label": F.coalesce("label", F.lit(0))})
    sums = labelled.groupBy("has_label", "label").agg(F.try_sum("error").alias("label_error"))
    return join_summary(labelled, sums, ["has_label", "label"]).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(codebooks_digest(found.codebooks)).alias("codebooks_sha256")
    )
