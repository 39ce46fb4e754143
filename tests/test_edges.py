"""Topics by URI, watermarks, error handling and empty tables, on made-up messages."""

import json

import pytest
from pyspark.sql import functions as F

from tradewatch.functions import decode, encode
from tradewatch.plans import batch, streams
from tradewatch.schemas import TOPIC_RECORD
from tradewatch.sources import topics
from tradewatch.streaming import live


def trade(time, ticker="A", **more):
    row = {"ticker": ticker, "price": 10.0, "volume": 5, "event_type": "buy", "trader_id": "1", "timestamp": f"2026-03-02T{time}Z"}
    return json.dumps(row | more)


def write(spark, path, values):
    topics.write_topic(spark, spark.createDataFrame([(v,) for v in values], "value string"), path, partitions=3)


def test_topic_folder_by_uri(spark, scratch):
    path = f"file://{scratch}/trade_messages.parquet"
    write(spark, path, [trade("10:00:01"), trade("10:00:02")])
    write(spark, path, [trade("10:00:03"), trade("10:00:04")])
    rows = topics.read_topic(spark, path).collect()
    assert len({(r.partition, r.offset) for r in rows}) == len(rows) == 4
    assert streams.stream_trade_points(spark, f"file://{scratch}").count() == 4


def test_messages_are_spread_evenly(spark, scratch):
    write(spark, f"{scratch}/t", ["{}"] * 300)
    counts = topics.read_topic(spark, f"{scratch}/t").groupBy("partition").count().collect()
    assert len(counts) == 3 and max(r["count"] for r in counts) - min(r["count"] for r in counts) <= 4


def test_trades_without_ticker_advance_the_watermark(spark, scratch):
    values = [trade("10:00:01"), trade("10:00:02"), trade("10:05:00", ticker=None)]
    write(spark, f"{scratch}/trade_messages.parquet", values)
    assert streams.stream_window_stats(spark, scratch).count() == 1
    run = live.Run(f"{scratch}/run")
    streams.run_to_end(live.start_detection(spark, topics.Topic(f"{scratch}/trade_messages.parquet"), run))
    assert streams.read_labelled(spark, run.output).count() == 2
    # The labelled writer reads what the detector wrote.
    again = live.Run(f"{scratch}/points")
    streams.run_to_end(live.start_anomaly_points(spark, topics.Topic(run.output, "stock_anomalies"), again))
    got = spark.read.parquet(again.output).select("ticker", "price", "volume", "anomaly_flag").collect()
    assert [tuple(r) for r in got] == [("A", 10.0, 5, "normal")] * 2


def test_detection_can_fail_on_a_rejected_message(spark, scratch):
    write(spark, f"{scratch}/t", [trade("10:00:01"), "ping"])
    with pytest.raises(Exception, match="rejected trade message: malformed"):
        streams.run_to_end(live.start_detection(spark, topics.Topic(f"{scratch}/t"), live.Run(f"{scratch}/run"), on_error="fail"))


@pytest.mark.parametrize("text, good", [
    ('{"a":1}', True), (' {"a":{"b":[1]}}\n', True), ('{"a":1} {"b":2}', False), ('{"a":1} junk}', False),
    ('{"a":1},{"b":2}', False), ('{"a":1}],[{}', False), ('{"a":1},"end of message",{}', False), ("{}", True),
])
def test_exactly_one_object(spark, text, good):
    row = spark.createDataFrame([(text.encode(),)], "value binary").select(decode.parse_object(F.col("value")).isNotNull())
    assert row.first()[0] == good


def test_utc_text_in_a_repeated_hour(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        times = spark.range(2).select(F.timestamp_seconds(F.col("id") * 3600 + 1762061400).alias("t"))
        assert [r[0][11:16] for r in times.select(encode.format_utc(F.col("t"))).collect()] == ["05:30", "06:30"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_no_points_give_an_empty_table(spark, scratch):
    log = "seq long, ticker string, price double, volume int, event_type string, trader_id string, timestamp timestamp, received_at timestamp"
    spark.createDataFrame([], log).write.parquet(f"{scratch}/trade_log.parquet")
    spark.createDataFrame([(None, b"ping", "t", 0, 0, None, 0)], TOPIC_RECORD).write.parquet(f"{scratch}/trade_messages.parquet")
    for query in (batch.backfill_trade_points, batch.backfill_anomaly_points, streams.stream_trade_points):
        assert query(spark, scratch).collect() == []
