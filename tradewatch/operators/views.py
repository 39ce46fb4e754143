"""The dashboard's recent-window views over stored points."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradewatch.functions.labels import TRUE_ANOMALIES
from tradewatch.operators.points import TRADE_FIELDS, TRADE_TAGS, upsert


#: Partition column of stored points: the UTC date of ``_time``.
DATE_COLUMN = "date"


def time_range(t: Column, start, end) -> Column:
    """start <= t < end, exact to the microsecond."""
    return (t >= F.lit(start)) & (t < F.lit(end))


def _utc_day(t: dt.datetime) -> dt.date:
    return (t if t.tzinfo is None else t.astimezone(dt.timezone.utc)).date()


def points_between(points: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Points with ``start <= _time < end``.

    Where the table is partitioned by UTC date, the range bounds that column
    too, so only the dates it touches are listed and read.
    """
    kept = points.where(time_range(F.col("_time"), start, end))
    if DATE_COLUMN in points.columns:
        kept = kept.where(F.col(DATE_COLUMN).between(F.lit(_utc_day(start)), F.lit(_utc_day(end))))
    return kept


def lookback_range(as_of: dt.datetime | None, lookback: dt.timedelta) -> tuple:
    """The range [as_of - lookback, as_of); ``as_of`` defaults to now (UTC)."""
    if as_of is None:
        as_of = dt.datetime.now(dt.timezone.utc)
    return as_of - lookback, as_of


def merged_in_range(points: DataFrame, start, end, sides: list[str]) -> DataFrame:
    """Merged stock_events points of the given sides within [start, end).

    Filters on ``_time`` and the side are on grouping keys of the merge, so
    they apply before it and reach the scan.
    """
    raw = points_between(points, start, end).where(F.col("event_type").isin(*sides))
    return upsert(raw, TRADE_TAGS, TRADE_FIELDS)


def price_series(points: DataFrame, start, end, sides: list[str], with_side: bool = False) -> DataFrame:
    """Flat price series: one row per merged point with a price."""
    merged = merged_in_range(points, start, end, sides).where(F.col("price").isNotNull())
    cols = [F.col("_time"), F.col("price").alias("_value"), F.col("ticker")]
    if with_side:
        cols.append(F.col("event_type"))
    return merged.select(*cols)


def nested_series(flat: DataFrame) -> DataFrame:
    """One time-ordered array of (_time, _value) per side and ticker.

    The array holds one series within the requested range, so its length is
    bounded by the range, not by the table.
    """
    return flat.groupBy("event_type", "ticker").agg(
        F.sort_array(F.collect_list(F.struct("_time", "_value"))).alias("points")
    )


def anomaly_table(points: DataFrame, start, end) -> DataFrame:
    """Stored labelled points in range that carry a price, normal rows included."""
    return points_between(points, start, end).where(F.col("price").isNotNull()).select(
        "_time", "ticker", "event_type", "anomaly_flag", "price"
    )


def narrow_labels(table: DataFrame, labels=TRUE_ANOMALIES) -> DataFrame:
    """Rows whose label is exactly one of ``labels``."""
    return table.where(F.col("anomaly_flag").isin(*labels))


def row_count(table: DataFrame) -> DataFrame:
    """One row holding the table's row count (zero when empty)."""
    return table.agg(F.count(F.lit(1)).alias("row_count"))


def chart_outline(series: DataFrame, start: dt.datetime, end: dt.datetime, width: int) -> DataFrame:
    """Of each series and pixel column, the first, last, lowest and highest point; a line through them looks the same.

    Among equal values the earliest counts. ``series`` has one row per side, ticker and time, all within the range.
    """
    first, last = (F.unix_micros(F.lit(t)).cast("decimal(20,0)") for t in (start, end))
    micros = F.unix_micros("_time").cast("decimal(20,0)") - first
    column = F.call_function("div", micros * F.lit(width), last - first).cast("int")
    point = F.struct("_time", "_value")
    by_value = F.struct("_value", "_time")
    kept = series.withColumn("pixel_column", column).groupBy("event_type", "ticker", "pixel_column").agg(
        F.min(point).alias("first"),
        F.max(point).alias("last"),
        F.min(by_value).alias("low"),
        F.max_by(point, F.struct("_value", -F.unix_micros("_time"))).alias("high"),
    )
    low = F.struct(F.col("low._time").alias("_time"), F.col("low._value").alias("_value"))
    shown = F.array_distinct(F.array("first", "last", low, "high"))
    return kept.select("event_type", "ticker", F.inline(shown), "pixel_column")
