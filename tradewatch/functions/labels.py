"""The anomaly tests and the label they give a trade."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The three labels a trade can carry.
PRICE_OUTLIER = "price_outlier"
VOLUME_SPIKE = "volume_spike"
NORMAL = "normal"
# Labels the dashboard counts as true anomalies.
TRUE_ANOMALIES = (PRICE_OUTLIER, VOLUME_SPIKE)


def price_deviation(price: Column, avg_price: Column) -> Column:
    """Absolute distance of a price from its window mean."""
    return F.abs(price - avg_price)


def price_limit(price_std: Column, deviations: float = 2.0) -> Column:
    """Largest distance from the mean that is not a price outlier."""
    return F.lit(deviations) * price_std


def volume_limit(avg_volume: Column, vol_std: Column, deviations: float = 2.0) -> Column:
    """Largest volume that is not a volume spike."""
    return avg_volume + F.lit(deviations) * vol_std


def is_price_outlier(price, avg_price, price_std, deviations: float = 2.0) -> Column:
    """Two-sided strict test on price; NULL operands make it not true."""
    return price_deviation(price, avg_price) > price_limit(price_std, deviations)


def is_volume_spike(volume, avg_volume, vol_std, deviations: float = 2.0) -> Column:
    """One-sided strict test on volume: only high volume is flagged."""
    return volume > volume_limit(avg_volume, vol_std, deviations)


def classify(
    price: Column = None,
    volume: Column = None,
    avg_price: Column = None,
    price_std: Column = None,
    avg_volume: Column = None,
    vol_std: Column = None,
    deviations: float = 2.0,
) -> Column:
    """First match wins: price outlier, then volume spike, else normal.

    Columns default to the flagged-trade column names.
    """
    def c(x, name):
        return F.col(name) if x is None else x

    price, volume = c(price, "price"), c(volume, "volume")
    avg_price, price_std = c(avg_price, "avg_price"), c(price_std, "price_std")
    avg_volume, vol_std = c(avg_volume, "avg_volume"), c(vol_std, "vol_std")
    return (
        F.when(is_price_outlier(price, avg_price, price_std, deviations), F.lit(PRICE_OUTLIER))
        .when(is_volume_spike(volume, avg_volume, vol_std, deviations), F.lit(VOLUME_SPIKE))
        .otherwise(F.lit(NORMAL))
    )
