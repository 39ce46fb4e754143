"""Small builders for hand-made rows."""

import datetime as dt

from tradewatch.schemas import TRADE

UTC = dt.timezone.utc
BASE = dt.datetime(2025, 1, 6, 10, 0, 0, tzinfo=UTC)


def at(seconds: float) -> dt.datetime:
    return BASE + dt.timedelta(seconds=seconds)


def trades_df(spark, rows, seq=True):
    """Trades from (ticker, price, volume, side, trader, time) tuples, with ``seq``."""
    df = spark.createDataFrame(rows, TRADE)
    if seq:
        from pyspark.sql import functions as F

        df = df.withColumn("seq", F.monotonically_increasing_id())
    return df


def case_rows(ticker, prices, volumes, start=0.0):
    """One ticker's trades ten seconds apart, all in one one-minute window."""
    return [
        (ticker, p, v, "buy", "100001", at(start + 10 * i))
        for i, (p, v) in enumerate(zip(prices, volumes))
    ]
