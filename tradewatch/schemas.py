"""Schemas of trades, statistics, labelled trades, points and topics."""

from pyspark.sql.types import (
    BinaryType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TRADE_COLUMNS = ["ticker", "price", "volume", "event_type", "trader_id", "timestamp"]
STAT_COLUMNS = ["avg_price", "price_std", "avg_volume", "vol_std"]
FLAGGED_COLUMNS = TRADE_COLUMNS + STAT_COLUMNS + ["anomaly_flag"]

TRADE = StructType(
    [
        StructField("ticker", StringType()),
        StructField("price", DoubleType()),
        StructField("volume", IntegerType()),
        StructField("event_type", StringType()),
        StructField("trader_id", StringType()),
        StructField("timestamp", TimestampType()),
    ]
)

WINDOW_STATS = StructType(
    [
        StructField("ticker", StringType()),
        StructField("window_start", TimestampType()),
        StructField("avg_price", DoubleType()),
        StructField("price_std", DoubleType()),
        StructField("avg_volume", DoubleType()),
        StructField("vol_std", DoubleType()),
    ]
)

FLAGGED = StructType(
    TRADE.fields
    + [StructField(c, DoubleType()) for c in STAT_COLUMNS]
    + [StructField("anomaly_flag", StringType())]
)

# A topic as the Kafka source delivers it.
TOPIC_RECORD = StructType(
    [
        StructField("key", BinaryType()),
        StructField("value", BinaryType()),
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("timestamp", TimestampType()),
        StructField("timestampType", IntegerType()),
    ]
)

TRADE_POINT = StructType(
    [
        StructField("write_seq", LongType()),
        StructField("_time", TimestampType()),
        StructField("ticker", StringType()),
        StructField("event_type", StringType()),
        StructField("price", DoubleType()),
        StructField("volume", LongType()),
    ]
)

ANOMALY_POINT = StructType(
    [
        StructField("write_seq", LongType()),
        StructField("_time", TimestampType()),
        StructField("ticker", StringType()),
        StructField("event_type", StringType()),
        StructField("anomaly_flag", StringType()),
        StructField("price", DoubleType()),
        StructField("volume", LongType()),
    ]
    + [StructField(c, DoubleType()) for c in STAT_COLUMNS]
)

TRADE_FIELDS = ["price", "volume"]
ANOMALY_FIELDS = ["price", "volume"] + STAT_COLUMNS
