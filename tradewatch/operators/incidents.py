"""Reviewing labels: anomalies gathered into incidents, and stored labels checked against the trades."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradewatch.functions import labels

GAP = dt.timedelta(minutes=5)


def _chained(spans: DataFrame, by: list[str], gap: dt.timedelta) -> DataFrame:
    """Numbers the spans of each group in ``incident``: one that starts more than ``gap`` after all before it begins a new number."""
    order = Window.partitionBy(*by).orderBy("started_at", "ended_at")
    until = F.max("ended_at").over(order.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.when(F.col("started_at") <= until + F.lit(gap), 0).otherwise(1)
    return spans.withColumn("starts", starts).withColumn("incident", F.sum("starts").over(order.rowsBetween(Window.unboundedPreceding, 0)))


def gather(anomalies: DataFrame, gap: dt.timedelta = GAP) -> DataFrame:
    """One row per incident: a ticker's anomalies that follow each other within ``gap``.

    Incidents are found within each hour first, so that a busy ticker's anomalies are
    spread over tasks; only the hours' incidents then meet by ticker. Anomalies without
    ticker are one group.
    """
    flag = F.col("anomaly_flag")
    single = anomalies.select(
        "ticker", F.date_trunc("hour", "_time").alias("hour"), F.col("_time").alias("started_at"), F.col("_time").alias("ended_at"),
        (flag == labels.PRICE_OUTLIER).cast("long").alias("price_outliers"), (flag == labels.VOLUME_SPIKE).cast("long").alias("volume_spikes"),
        F.col("price").alias("low_price"), F.col("price").alias("high_price"),
    )
    found = single
    for by in (["ticker", "hour"], ["ticker"]):
        found = _chained(found, by, gap).groupBy(*by, "incident").agg(
            F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"),
            F.sum("price_outliers").alias("price_outliers"), F.sum("volume_spikes").alias("volume_spikes"),
            F.min("low_price").alias("low_price"), F.max("high_price").alias("high_price"),
        )
    return found.select("ticker", "started_at", "ended_at", "price_outliers", "volume_spikes", "low_price", "high_price")


def label_problems(flagged: DataFrame, writes: DataFrame) -> DataFrame:
    """Positions whose stored label is no good, with the first problem that applies.

    ``stray``: no trade stands there; ``missing``: nothing was stored; ``wrong``: the last
    write differs from the right label; ``repeated``: it is right, but was written several times.
    """
    position = ["source_partition", "source_offset"]
    stored = writes.groupBy(*position).agg(F.count("*").alias("writes"), F.max_by("anomaly_flag", "write_seq").alias("stored_flag"))
    right = flagged.select(F.col("partition").alias(position[0]), F.col("offset").alias(position[1]), F.col("anomaly_flag").alias("right_flag"))
    both = right.join(stored, position, "full").withColumn("writes", F.coalesce("writes", F.lit(0)))
    problem = (
        F.when(F.col("right_flag").isNull(), "stray").when(F.col("writes") == 0, "missing")
        .when(~F.col("stored_flag").eqNullSafe(F.col("right_flag")), "wrong").when(F.col("writes") > 1, "repeated")
    )
    return both.withColumn("problem", problem).where("problem is not null").select(*position, "problem", "stored_flag", "right_flag", "writes")
