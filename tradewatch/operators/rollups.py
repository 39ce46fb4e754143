"""Bars with statistics that further trades can be merged into.

A minute's bar keeps, besides its prices, the number, mean and squared deviation of
its values. Two such triples give that of their union without the values themselves, and
without the loss of digits that sums of squares bring. Hours and days are made of minutes
when they are read.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tradewatch.functions import labels
from tradewatch.operators.detection import keyed_trades, window_start
from tradewatch.operators.joins import join_summary
from tradewatch.schemas import STAT_COLUMNS
from tradewatch.sources.store import utc_date
from tradewatch.sources.versions import Snapshot, VersionedTable

SIZES = ("1 minute", "1 hour", "1 day")
KEYS = ["ticker", "window_start"]
_PRICED = StructType().add("timestamp", "timestamp").add("seq", "long").add("price", "double")
_MOMENTS = StructType().add("n", "long").add("mean", "double").add("squares", "double")
MINUTE_BAR = (
    StructType().add("ticker", "string").add("window_start", "timestamp").add("trades", "long")
    .add("first", _PRICED).add("last", _PRICED).add("high", "double").add("low", "double")
    .add("traded_volume", "long").add("price", _MOMENTS).add("volume", _MOMENTS)
)


def minute_bars(trades: DataFrame) -> DataFrame:
    """One bar per ticker and minute; trades without ticker or time belong to none."""
    priced = F.when(F.col("price").isNotNull(), F.struct("timestamp", "seq", "price"))

    def moments(value: str) -> Column:
        n = F.count(value)
        return F.struct(n.alias("n"), F.avg(value).alias("mean"), (F.var_pop(value) * n).alias("squares")).cast(_MOMENTS)

    return keyed_trades(trades, window_start(F.col("timestamp"))).groupBy(*KEYS).agg(
        F.count("*").alias("trades"), F.min(priced).alias("first"), F.max(priced).alias("last"),
        F.max("price").alias("high"), F.min("price").alias("low"), F.sum("volume").alias("traded_volume"),
        moments("price").alias("price"), moments("volume").alias("volume"),
    )


def _together(moments: Column) -> Column:
    """The moments of all values behind an array of moments."""

    def both(a: Column, b: Column) -> Column:
        n = a.n + b.n
        apart = b["mean"] - a["mean"]
        joined = F.struct(n.alias("n"), (a["mean"] + apart * b.n / n).alias("mean"), (a.squares + b.squares + apart * apart * a.n * b.n / n).alias("squares"))
        return F.when(a.n == 0, b).when(b.n == 0, a).otherwise(joined)

    return F.aggregate(moments, F.lit(None).cast(_MOMENTS), lambda a, b: F.when(a.isNull(), b).otherwise(both(a, b)))


def merge_bars(bars: DataFrame) -> DataFrame:
    """One bar per ticker and window start from several. Each has at most the 60 minutes or 24 hours of its window, and later additions."""
    merged = bars.groupBy(*KEYS).agg(
        F.sum("trades").alias("trades"), F.min("first").alias("first"), F.max("last").alias("last"),
        F.max("high").alias("high"), F.min("low").alias("low"), F.sum("traded_volume").alias("traded_volume"),
        _together(F.array_sort(F.collect_list("price"))).alias("price"), _together(F.array_sort(F.collect_list("volume"))).alias("volume"),
    )
    return merged.select(*MINUTE_BAR.names)


def add_trades(bars: VersionedTable, trades: DataFrame) -> Snapshot:
    """Merges trades into the stored minutes, reading only the dates that they touch."""
    return bars.fold(minute_bars(trades).select(*MINUTE_BAR.names), utc_date(F.col("window_start")).cast("string"), merge_bars)


def deviation(moments: str) -> Column:
    """The population deviation of the values behind a column of moments; NULL if there are none."""
    n, squares = F.col(f"{moments}.n"), F.col(f"{moments}.squares")
    return F.when(n > 0, F.sqrt(squares / n))


def larger_bars(minutes: DataFrame, sizes: Sequence[str] = SIZES) -> dict[str, DataFrame]:
    """The bars by size, each made of those of the size before; ``sizes`` starts with the bars' own and must nest."""
    levels = {sizes[0]: minutes}
    for before, size in pairwise(sizes):
        levels[size] = merge_bars(levels[before].withColumn("window_start", window_start(F.col("window_start"), size)))
    return levels


def bar_stats() -> list[Column]:
    """The four window statistics, from the moments that a bar keeps."""
    return [F.col("price.mean").alias("avg_price"), deviation("price").alias("price_std"), F.col("volume.mean").alias("avg_volume"), deviation("volume").alias("vol_std")]


def read_bars(bars: VersionedTable) -> DataFrame:
    """The bars of all sizes, with means and population deviations."""
    sized = [level.withColumn("window_size", F.lit(size)) for size, level in larger_bars(bars.read(MINUTE_BAR)).items()]
    return reduce(DataFrame.unionByName, sized).select(
        "window_size", *KEYS, "trades", F.col("first.price").alias("open"), "high", "low", F.col("last.price").alias("close"), "traded_volume", *bar_stats()
    )


def label_counts_by_size(trades: DataFrame, minutes: DataFrame, sizes: Sequence[str] = SIZES) -> DataFrame:
    """Label totals per window size, with all statistics from ``minutes``, the minute bars of the same trades.

    The trades are read once and labelled for every size in that pass.
    """
    labelled = keyed_trades(trades, F.lit(None)).select("ticker", "timestamp", "price", "volume")
    for i, (size, level) in enumerate(larger_bars(minutes, sizes).items()):
        stats = join_summary(labelled.withColumn("window_start", window_start(F.col("timestamp"), size)), level.select(*KEYS, *bar_stats()), KEYS)
        labelled = stats.withColumn(f"label_{i}", labels.classify()).drop("window_start", *STAT_COLUMNS)
    each = F.array(*[F.struct(F.lit(size).alias("window_size"), F.col(f"label_{i}").alias("anomaly_flag")) for i, size in enumerate(sizes)])
    return labelled.select(F.inline(each)).groupBy("window_size", "anomaly_flag").agg(F.count("*").alias("trades"))
