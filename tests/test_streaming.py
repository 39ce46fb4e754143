"""The live detector under an arrival sequence, and the streaming writers.

The trade messages are made up for the test.
"""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from tradewatch.schemas import TOPIC_RECORD, TRADE_COLUMNS
from tradewatch.sources import topics
from tradewatch.streaming import live
from tradewatch.plans import streams


def _value(i, seconds, price):
    t = dt.datetime(2025, 1, 6, 10, tzinfo=dt.timezone.utc) + dt.timedelta(seconds=seconds)
    return json.dumps({
        "ticker": "T", "price": price, "volume": 10, "event_type": "buy", "trader_id": str(i),
        "timestamp": t.strftime("%Y-%m-%dT%H:%M:%S.") + f"{t.microsecond // 1000:03d}Z",
    }).encode()


# Steps of (trade id, seconds after 10:00, price) and the ids newly labelled.
STEPS = [
    ([(1, 0, 100.0), (2, 10, 100.0), (3, 20, 100.0), (4, 30, 100.0)], set()),
    ([(5, 64, 100.0)], set()),
    ([(6, 40, 100.0), (7, 59.999, 106.0)], set()),
    ([(8, 66, 100.0)], {1, 2, 3, 4, 6, 7}),
    ([(9, 50, 200.0)], set()),
    ([(10, 600, 100.0)], {5, 8}),
]


def _deliver(spark, folder, step, trades):
    rows = [(None, _value(i, s, p), "stock_events", 0, i, dt.datetime(2025, 1, 6, 11), 0) for i, s, p in trades]
    spark.createDataFrame(rows, TOPIC_RECORD).coalesce(1).write.mode("append").parquet(folder)


def test_arrival_sequence(spark, scratch):
    topic_dir = os.path.join(scratch, "topic")
    _deliver(spark, topic_dir, 0, STEPS[0][0])
    trades = live.decoded_trades(topics.stream_topic(spark, topics.Topic(topic_dir)))
    flagged = live.flag_plan(trades, ["offset"] + TRADE_COLUMNS)
    q = (flagged.writeStream.format("memory").queryName("arrival_sequence").outputMode("append")
         .option("checkpointLocation", os.path.join(scratch, "ckpt")).start())
    try:
        seen = set()
        for n, (trades_in, expected) in enumerate(STEPS):
            if n:
                _deliver(spark, topic_dir, n, trades_in)
            q.processAllAvailable()
            now = {r.offset for r in spark.table("arrival_sequence").collect()}
            assert now - seen == expected, n
            seen = now
        labels = {r.offset: r.anomaly_flag for r in spark.table("arrival_sequence").collect()}
        assert labels[7] == "price_outlier"
        assert all(v == "normal" for k, v in labels.items() if k != 7)
    finally:
        q.stop()


def test_detection_goes_on_after_each_stop_and_holds_no_trades_in_memory(spark, scratch):
    topic, run = topics.Topic(os.path.join(scratch, "topic")), live.Run(os.path.join(scratch, "run"))
    seen = set()
    for n, (trades_in, expected) in enumerate(STEPS):
        _deliver(spark, topic.location, n, trades_in)
        queries = live.start_detection(spark, topic, run)
        streams.run_to_end(queries)
        assert not any(p["stateOperators"] for q in queries for p in q.recentProgress)
        rows = streams.read_labelled(spark, run.output).collect()
        labels = {r.offset: r.anomaly_flag for r in rows}
        assert len(rows) == len(labels) and labels.keys() - seen == expected, n
        seen = set(labels)
    assert {k for k, v in labels.items() if v != "normal"} == {7}


@pytest.fixture(scope="module")
def small(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_stream_statistics_equal_batch_on_closed_windows(spark, small):
    from tradewatch.operators import detection
    from tradewatch.plans import batch

    got = streams.stream_window_stats(spark, small)
    decoded = batch.decode_trade_messages(spark, small)
    last = decoded.agg(F.max("timestamp")).first()[0]
    cutoff = F.lit(last) - F.expr("INTERVAL 5 SECONDS")
    want = detection.window_stats(decoded).where(F.col("window_start") + F.expr("INTERVAL 1 MINUTE") <= cutoff)
    key = ["ticker", "window_start"]
    g = {tuple(r[k] for k in key): r for r in got.collect()}
    w = {tuple(r[k] for k in key): r for r in want.collect()}
    assert g.keys() == w.keys() and len(g) > 0
    for k, r in w.items():
        for c in ["avg_price", "price_std", "avg_volume", "vol_std"]:
            a, b = r[c], g[k][c]
            assert (a is None and b is None) or abs(a - b) <= 1e-9 * max(1.0, abs(a)), (k, c)


def test_trade_point_writer_resumes_without_duplicates(spark, small, scratch):
    from tradewatch.plans import tables

    messages = tables.table(spark, small, tables.TRADE_MESSAGES)
    topic_dir = os.path.join(scratch, "topic")
    first = messages.where(F.col("offset") % 2 == 0)
    rest = messages.where(F.col("offset") % 2 == 1)
    first.write.parquet(topic_dir)
    topic = topics.Topic(topic_dir)
    streams.store_trade_points(spark, topic, os.path.join(scratch, "w"))
    rest.write.mode("append").parquet(topic_dir)
    stored = streams.store_trade_points(spark, topic, os.path.join(scratch, "w"))
    keys = stored.select("partition", "offset")
    assert keys.count() == keys.distinct().count()
    accepted = topics.accepted(topics.split_trade_messages(messages)).count()
    assert keys.count() == accepted


def test_line_export_rerun_writes_nothing_twice(spark, small, scratch):
    from tradewatch.plans import tables

    topic = tables.trade_topic(small)
    run = live.Run(os.path.join(scratch, "lines"))
    streams.run_to_end(live.start_trade_lines(spark, topic, run))
    first = spark.read.text(f"{run.output}/lines").count()
    streams.run_to_end(live.start_trade_lines(spark, topic, run))
    keyed = spark.read.parquet(f"{run.output}/keyed")
    assert spark.read.text(f"{run.output}/lines").count() == first == keyed.count()
    assert keyed.select("partition", "offset").distinct().count() == first
    messages = tables.table(spark, small, tables.TRADE_MESSAGES)
    assert first == topics.accepted(topics.split_trade_messages(messages)).count()


def test_labelled_writer_time_modes(spark, small):
    from tradewatch.plans import tables

    by_event = streams.stream_anomaly_points(spark, small)
    by_arrival = streams.store_anomaly_points_arrival_time(spark, small)
    split = topics.split_flagged_messages(tables.table(spark, small, tables.ANOMALY_MESSAGES))
    ok = topics.accepted(split)
    assert by_arrival.count() == ok.count()
    assert by_event.count() == ok.where(F.col("timestamp").isNotNull()).count()
    unknown = by_arrival.where(F.col("anomaly_flag") == "unknown").count()
    assert unknown == ok.where(F.col("anomaly_flag").isNull()).count()
