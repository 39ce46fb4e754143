"""Joining a per-key summary back to the rows it summarises."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    ByteType,
    DataType,
    DateType,
    IntegerType,
    ShortType,
    StringType,
)

from tradewatch.config import DEFAULTS, work_root

# Assumed bytes per value of a string column when sizing a broadcast; the
# summary's strings are short keys (tickers).
STRING_BYTES = 32


def _value_bytes(t: DataType) -> int:
    if isinstance(t, StringType):
        return STRING_BYTES
    if isinstance(t, (BooleanType, ByteType)):
        return 1
    if isinstance(t, ShortType):
        return 2
    if isinstance(t, (IntegerType, DateType)):
        return 4
    return 8


def row_bytes(df: DataFrame) -> int:
    """Estimated in-memory bytes of one row: values plus a fixed header."""
    return 16 + sum(_value_bytes(f.dataType) for f in df.schema.fields)


def join_summary(
    rows: DataFrame,
    summary: DataFrame,
    keys: list[str],
    max_broadcast_bytes: int = DEFAULTS.max_broadcast_bytes,
    how: str = "inner",
) -> DataFrame:
    """Join ``summary`` (one row per key) to ``rows`` on ``keys``.

    The summary is first materialised with a reliable checkpoint, so its size
    is a counted fact rather than an estimate and its lineage is cut. When its
    counted rows times the estimated row width fit ``max_broadcast_bytes`` it
    is broadcast and the rows are joined where they lie, without a shuffle.
    Otherwise both sides shuffle on the keys and adaptive execution splits any
    skewed key partitions.
    """
    work_root(summary.sparkSession)  # a session without a checkpoint folder gets one
    summary = summary.checkpoint(eager=True)
    size = summary.count() * row_bytes(summary)
    if size <= max_broadcast_bytes:
        return rows.join(F.broadcast(summary), keys, how)
    return rows.join(summary, keys, how)
