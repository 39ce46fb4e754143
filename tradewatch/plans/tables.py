"""Loading the project's tables from a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tradewatch.sources.topics import Topic

TRADE_LOG = "trade_log"
TRADE_MESSAGES = "trade_messages"
ANOMALY_MESSAGES = "anomaly_messages"
TRADE_POINTS = "trade_points"
ANOMALY_POINTS = "anomaly_points"
LABEL_WRITES = "label_writes"
GROUP_COMMITS = "group_commits"


ALL_TABLES = [TRADE_LOG, TRADE_MESSAGES, ANOMALY_MESSAGES, TRADE_POINTS, ANOMALY_POINTS]


def path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(path(folder, name))


def trade_topic(folder: str) -> Topic:
    return Topic(path(folder, TRADE_MESSAGES), "stock_events")


def anomaly_topic(folder: str) -> Topic:
    return Topic(path(folder, ANOMALY_MESSAGES), "stock_anomalies")


def register_views(spark: SparkSession, folder: str, names: list[str] = ALL_TABLES) -> list[str]:
    """Exposes each named table of the folder to Spark SQL as a temporary
    view under its own name, so ``spark.sql("SELECT ... FROM trade_log")``
    reads it. Returns the names registered."""
    for name in names:
        table(spark, folder, name).createOrReplaceTempView(name)
    return list(names)
