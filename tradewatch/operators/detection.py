"""Window statistics, the join back to the trades, and the labels.

Statistics are a grouped aggregate per ticker and tumbling event-time window,
so each task pre-aggregates before the shuffle and a hot ticker is spread over
its windows. The statistics are then joined back to the trades on ticker and
window start (broadcast when their counted size allows).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradewatch.config import DEFAULTS
from tradewatch.functions import labels
from tradewatch.operators.joins import join_summary
from tradewatch.operators.lateness import closing_times, with_lateness
from tradewatch.schemas import STAT_COLUMNS

WINDOW_KEYS = ["ticker", "window_start"]


def window_start(ts: Column, size: str = DEFAULTS.window) -> Column:
    """Inclusive start of the epoch-aligned tumbling window holding ``ts``."""
    return F.window(ts, size).start


def minute_floor(ts: Column) -> Column:
    """``ts`` truncated to its whole UTC minute."""
    return F.date_trunc("minute", ts)


def keyed_trades(trades: DataFrame, start: Column) -> DataFrame:
    """Trades that can belong to a window, with their window start.

    Rows with a NULL ticker or time match no window and add to no statistics.
    """
    return trades.where(F.col("ticker").isNotNull() & F.col("timestamp").isNotNull()).withColumn(
        "window_start", start
    )


def real_stats() -> list[Column]:
    """Mean and population deviation of price and of volume."""
    return [
        F.avg("price").alias("avg_price"),
        F.stddev_pop("price").alias("price_std"),
        F.avg("volume").alias("avg_volume"),
        F.stddev_pop("volume").alias("vol_std"),
    ]


def integer_volume_stats() -> list[Column]:
    """Price statistics as doubles; volume statistics truncated to integers.

    From n non-NULL volumes, their sum s1 and sum of squares s2:
    mean = floor(s1 / n), deviation = floor(sqrt(floor((s2 - floor(s1^2 / n)) / n))).
    Sums are exact decimals, so they cannot overflow.
    """
    v = F.col("volume").cast("decimal(38,0)")
    n = F.count("volume").cast("decimal(38,0)")
    s1 = F.sum(v)
    s2 = F.sum(v * v)

    def floor_div(a: Column, b: Column) -> Column:
        return ((a - F.pmod(a, b)) / b).cast("decimal(38,0)")

    variance = floor_div(s2 - floor_div(s1 * s1, n), n)
    return [
        F.avg("price").alias("avg_price"),
        F.stddev_pop("price").alias("price_std"),
        F.when(n > 0, floor_div(s1, n).cast("double")).alias("avg_volume"),
        F.when(n > 0, F.floor(F.sqrt(variance.cast("double"))).cast("double")).alias("vol_std"),
    ]


def stats_of(keyed: DataFrame, integer_volume: bool = False) -> DataFrame:
    """One row per ticker and window start with the four statistics."""
    aggs = integer_volume_stats() if integer_volume else real_stats()
    return keyed.groupBy(*WINDOW_KEYS).agg(*aggs)


def window_stats(
    trades: DataFrame, size: str = DEFAULTS.window, integer_volume: bool = False
) -> DataFrame:
    """Per ticker and tumbling window: mean and population deviation of price and volume."""
    keyed = keyed_trades(trades, window_start(F.col("timestamp"), size))
    return stats_of(keyed, integer_volume).select(*WINDOW_KEYS, *STAT_COLUMNS)


def label(df: DataFrame, deviations: float = DEFAULTS.deviations) -> DataFrame:
    """Adds ``anomaly_flag`` from the trade and its window statistics."""
    return df.withColumn("anomaly_flag", labels.classify(deviations=deviations))


def flag_keyed(
    keyed: DataFrame,
    columns: list[str],
    integer_volume: bool = False,
    stats: DataFrame | None = None,
    deviations: float = DEFAULTS.deviations,
) -> DataFrame:
    """Joins each keyed trade to its window's statistics and labels it.

    ``columns`` are the trade columns kept, in output order. ``stats`` defaults
    to the statistics of ``keyed`` itself.
    """
    if stats is None:
        stats = stats_of(keyed, integer_volume)
    joined = join_summary(keyed, stats, WINDOW_KEYS)
    return label(joined.select(*columns, *STAT_COLUMNS), deviations)


def flag_trades(
    trades: DataFrame,
    columns: list[str],
    size: str = DEFAULTS.window,
    integer_volume: bool = False,
    floor_join: bool = False,
    deviations: float = DEFAULTS.deviations,
) -> DataFrame:
    """Every trade with its window's statistics and its label.

    ``floor_join`` keys windows by the time truncated to the minute instead of
    the tumbling window start; for windows of whole minutes both give the same rows.
    """
    ts = F.col("timestamp")
    start = window_start(minute_floor(ts) if floor_join else ts, size)
    return flag_keyed(keyed_trades(trades, start), columns, integer_volume, deviations=deviations)


def deviation_bounds(flagged: DataFrame, deviations: float = DEFAULTS.deviations) -> DataFrame:
    """Distance from the mean price and the two thresholds the labels test."""
    return flagged.select(
        "seq",
        "ticker",
        "timestamp",
        labels.price_deviation(F.col("price"), F.col("avg_price")).alias("price_deviation"),
        labels.price_limit(F.col("price_std"), deviations).alias("price_limit"),
        labels.volume_limit(F.col("avg_volume"), F.col("vol_std"), deviations).alias("volume_limit"),
        "anomaly_flag",
    )


def label_counts(flagged: DataFrame, by: list[str]) -> DataFrame:
    """Number of labelled trades per group and label."""
    return flagged.groupBy(*by, "anomaly_flag").agg(F.count(F.lit(1)).alias("trades"))


def label_rates(flagged: DataFrame, period: str = "1 hour") -> DataFrame:
    """Per ticker and period: trades, outlier and spike counts and their shares.

    Each task sums its trades per (ticker, period) before the shuffle, so a
    hot ticker sends one partial row per task and period, not its trades.
    """
    flag = F.col("anomaly_flag")

    def tally(label: str) -> Column:
        return F.sum(F.when(flag == label, 1).otherwise(0)).cast("long")

    counts = flagged.groupBy("ticker", window_start(F.col("timestamp"), period).alias("period_start")).agg(
        F.count(F.lit(1)).alias("trades"),
        tally(labels.PRICE_OUTLIER).alias("price_outliers"),
        tally(labels.VOLUME_SPIKE).alias("volume_spikes"),
    )
    return counts.withColumns(
        {
            "outlier_share": F.col("price_outliers") / F.col("trades"),
            "spike_share": F.col("volume_spikes") / F.col("trades"),
        }
    )


def score_late(
    trades: DataFrame,
    columns: list[str],
    arrival: str,
    size: str = DEFAULTS.window,
    delay_seconds: float = 5.0,
    deviations: float = DEFAULTS.deviations,
) -> DataFrame:
    """Labels the trades a live stream drops as late against their window's
    on-time statistics. Late trades whose window has no on-time trade give no row.
    """
    keyed = keyed_trades(trades, window_start(F.col("timestamp"), size))
    marked = with_lateness(keyed, closing_times(keyed, arrival, "timestamp", [delay_seconds], size), arrival)
    on_time_stats = stats_of(marked.where(~F.col("late")))
    return flag_keyed(marked.where("late"), columns, stats=on_time_stats, deviations=deviations)


def label_corrections(
    trades: DataFrame,
    columns: list[str],
    arrival: str,
    size: str = DEFAULTS.window,
    delay_seconds: float = 5.0,
    deviations: float = DEFAULTS.deviations,
) -> DataFrame:
    """Trades whose label changes once late trades count in their window.

    ``live_flag`` comes from the window's on-time trades, for late trades too, and
    is NULL where there are none. ``final_flag`` and the statistics returned come
    from all its trades. One aggregate finds both sets of statistics.
    """
    keyed = keyed_trades(trades, window_start(F.col("timestamp"), size))
    marked = with_lateness(keyed, closing_times(trades, arrival, "timestamp", [delay_seconds], size), arrival)
    on_time = ~F.col("late")
    price, volume = F.when(on_time, F.col("price")), F.when(on_time, F.col("volume"))
    live = {"avg_price": F.avg(price), "price_std": F.stddev_pop(price), "avg_volume": F.avg(volume), "vol_std": F.stddev_pop(volume)}
    stats = marked.groupBy(*WINDOW_KEYS).agg(
        *real_stats(), F.count_if(on_time).alias("on_time"), *[a.alias(f"live_{c}") for c, a in live.items()]
    )
    live_label = labels.classify(**{c: F.col(f"live_{c}") for c in STAT_COLUMNS}, deviations=deviations)
    both = join_summary(keyed, stats, WINDOW_KEYS).withColumns({
        "live_flag": F.when(F.col("on_time") > 0, live_label),
        "final_flag": labels.classify(deviations=deviations),
    })
    return both.where(~F.col("live_flag").eqNullSafe(F.col("final_flag"))).select(*columns, "live_flag", "final_flag", *STAT_COLUMNS)


def late_counts(
    trades: DataFrame, arrival: str, delays: Sequence[int], size: str = DEFAULTS.window
) -> DataFrame:
    """Per watermark delay: the trades that belong to a window, and those a live stream drops as late.

    Trades without ticker count for neither, but advance the watermark. Every
    delay gives a row, even without any trade.
    """
    keyed = keyed_trades(trades, window_start(F.col("timestamp"), size)).select("window_start", arrival)
    marked = with_lateness(keyed, closing_times(trades, arrival, "timestamp", delays, size), arrival)
    counts = marked.groupBy(F.col("delay_seconds").cast("long").alias("delay_seconds")).agg(
        F.count("*").alias("trades"), F.count_if("late").alias("late_trades")
    )
    wanted = trades.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, delays)).cast("array<long>")).alias("delay_seconds"))
    return wanted.join(counts, "delay_seconds", "left").na.fill(0, ["trades", "late_trades"])
