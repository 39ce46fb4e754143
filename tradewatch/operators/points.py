"""Time-series points: building them, merging rewrites, and reading them as field rows.

A point is one row of a wide table per measurement: tag columns, field
columns and ``_time``. The point store merges writes with equal measurement,
tags and time; the later non-NULL value of each field wins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradewatch.functions.decode import line_parts
from tradewatch.schemas import STAT_COLUMNS

TRADE_MEASUREMENT = "stock_events"
ANOMALY_MEASUREMENT = "anomaly_events"
TRADE_TAGS = ["ticker", "event_type"]
ANOMALY_TAGS = ["ticker", "event_type", "anomaly_flag"]
TRADE_FIELDS = ["price", "volume"]
ANOMALY_FIELDS = ["price", "volume"] + STAT_COLUMNS
# Defaults the labelled writer fills in for an absent label or statistic.
UNKNOWN_LABEL = "unknown"
STAT_DEFAULT = 0.0


def trade_points(trades: DataFrame, keep: list[str] = ()) -> DataFrame:
    """Trades as stock_events points: two tags, two fields, the event time.

    Only complete trades are points; the caller rejects the rest.
    """
    return trades.select(
        *keep,
        F.col("timestamp").alias("_time"),
        "ticker",
        "event_type",
        F.col("price").cast("double").alias("price"),
        F.col("volume").cast("bigint").alias("volume"),
    )


def complete(df: DataFrame, required: list[str]) -> Column:
    """True when every required column is non-NULL."""
    cond = F.lit(True)
    for c in required:
        cond = cond & F.col(c).isNotNull()
    return cond


def fill_label_defaults(flagged: DataFrame) -> DataFrame:
    """An absent label becomes 'unknown'; absent statistics become 0.0."""
    return flagged.withColumns(
        {
            "anomaly_flag": F.coalesce(F.col("anomaly_flag"), F.lit(UNKNOWN_LABEL)),
            **{c: F.coalesce(F.col(c), F.lit(STAT_DEFAULT)) for c in STAT_COLUMNS},
        }
    )


def anomaly_points(flagged: DataFrame, time: Column, keep: list[str] = ()) -> DataFrame:
    """Labelled trades as anomaly_events points: three tags, six fields.

    ``time`` is the point time: the trade's event time, or its arrival.
    """
    filled = fill_label_defaults(flagged)
    return filled.select(
        *keep,
        time.alias("_time"),
        "ticker",
        "event_type",
        "anomaly_flag",
        F.col("price").cast("double").alias("price"),
        F.col("volume").cast("bigint").alias("volume"),
        *[F.col(c).cast("double").alias(c) for c in STAT_COLUMNS],
    )


def points_of_lines(lines: DataFrame, measurement: str, tags: list[str], fields: list[str]) -> DataFrame:
    """Points of one measurement from line-protocol text in ``value``; what a line lacks is NULL."""

    def number(name: str) -> Column:
        text = F.col("p.fields")[name]
        return F.rtrim(text, F.lit("i")).cast("long") if name == "volume" else text.cast("double")

    parsed = lines.where(F.col("value").startswith(measurement)).select(F.inline(F.array(F.struct(line_parts(F.col("value")).alias("p")))))
    return parsed.where(F.col("p.measurement") == measurement).select(
        F.col("p.time").alias("_time"), *[F.col("p.tags")[t].alias(t) for t in tags], *[number(f).alias(f) for f in fields]
    )


def upsert(points: DataFrame, tags: list[str] = TRADE_TAGS, fields: list[str] = TRADE_FIELDS,
           order: str = "write_seq") -> DataFrame:
    """One point per tags and time; each field from the latest write holding it.

    NULL tags group together. A grouped aggregate with partial aggregation, so
    a rewritten point never needs its writes in one place before the shuffle.
    """
    latest = [
        F.max_by(F.col(f), F.when(F.col(f).isNotNull(), F.col(order))).alias(f) for f in fields
    ]
    return points.groupBy("_time", *tags).agg(*latest, F.max(order).alias(f"last_{order}"))


def field_rows(points: DataFrame, measurement: str, ids: list[str], fields: list[str]) -> DataFrame:
    """One row per point and non-NULL field: ``_field`` and ``_value`` as double."""
    long = points.select(
        *ids, *[F.col(f).cast("double").alias(f) for f in fields]
    ).unpivot(ids, fields, "_field", "_value")
    return long.where(F.col("_value").isNotNull()).select(
        F.lit(measurement).alias("_measurement"), *ids, "_field", "_value"
    )


def union_measurements(trade_pts: DataFrame, anomaly_pts: DataFrame) -> DataFrame:
    """Both measurements in one table, columns matched by name, missing ones NULL."""
    a = trade_pts.withColumn("_measurement", F.lit(TRADE_MEASUREMENT))
    b = anomaly_pts.withColumn("_measurement", F.lit(ANOMALY_MEASUREMENT))
    return a.unionByName(b, allowMissingColumns=True)
