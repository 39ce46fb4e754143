"""Labels before and after late trades, and the jobs that fill the point store.

Trades and lines are made up for the tests.
"""

import json
import random
import statistics
import time

from pyspark.sql import functions as F

from tests.helpers import at
from tradewatch.operators import detection, points
from tradewatch.plans import batch, streams, tables
from tradewatch.schemas import TOPIC_RECORD
from tradewatch.sources import topics
from tradewatch.streaming import live


def label(price, volume, prices, volumes):
    if price is not None and prices and abs(price - statistics.fmean(prices)) > 2 * statistics.pstdev(prices):
        return "price_outlier"
    if volume is not None and volumes and volume > statistics.fmean(volumes) + 2 * statistics.pstdev(volumes):
        return "volume_spike"
    return "normal"


def test_label_corrections_match_brute_force(spark):
    rnd = random.Random(4)
    rows = []
    for i in range(600):
        price = None if rnd.random() < 0.05 else float(rnd.choice([10, 11, 12, 13, 60]))
        ticker = rnd.choice(["A", "B", "C", None])
        rows.append((i, ticker, price, rnd.choice([5, 6, 7, 90, None]), at(i * 0.5 + rnd.choice([0, 0, 0, -80, -200])), at(i * 0.5)))
    df = spark.createDataFrame(rows, "id long, ticker string, price double, volume int, timestamp timestamp, arrival timestamp")
    windows = {}
    for i, ticker, price, volume, time, arrival in rows:
        end = (time.timestamp() // 60 + 1) * 60
        late = any(a < arrival and t.timestamp() - 5 >= end for *_, t, a in rows)
        if ticker:
            windows.setdefault((ticker, end), []).append((i, price, volume, late))
    want = {}
    for trades in windows.values():
        def stats(chosen):
            return [p for _, p, _, _ in chosen if p is not None], [v for _, _, v, _ in chosen if v is not None]

        on_time = [t for t in trades if not t[3]]
        for i, price, volume, _ in trades:
            live = label(price, volume, *stats(on_time)) if on_time else None
            final = label(price, volume, *stats(trades))
            if live != final:
                want[i] = (live, final)
    got = {r.id: (r.live_flag, r.final_flag) for r in detection.label_corrections(df, ["id"], "arrival").collect()}
    assert got == want and {None} < {live for live, _ in want.values()}


def test_lines_come_back_as_the_points_exported(spark):
    odd = ["A", "a b", "x,y=z", " =,", "", "été", None]
    trades = [(i, at(i / 7), t, "buy", None if i == 2 else 0.1 * i, i or None) for i, t in enumerate(odd)]
    schema = "write_seq long, _time timestamp, ticker string, event_type string, price double, volume long"
    pts = spark.createDataFrame(trades, schema)
    labelled = pts.withColumn("anomaly_flag", F.lit("price outlier"))
    labelled = labelled.select("*", *[F.lit(1e-9 * n).alias(c) for n, c in enumerate(points.STAT_COLUMNS)])
    lines = batch.trade_lines(pts).union(batch.anomaly_lines(labelled)).select(F.col("line").alias("value"))
    got = batch.import_line_protocol(spark, lines)
    want = points.union_measurements(pts, labelled).select(*got.columns)
    assert got.count() == 14
    assert got.exceptAll(want).count() == want.exceptAll(got).count() == 0


def test_point_store_and_fan_out_match_batch_detection(spark, data_dir, scratch):
    folder = f"{data_dir}/sf0.001"
    messages = topics.read_topic(spark, f"{folder}/trade_messages.parquet")
    ok = topics.accepted(topics.split_trade_messages(messages)).select("partition", "offset")
    everything = batch.flag_message_history(spark, folder).join(ok, ["partition", "offset"])
    last = topics.decode_trade_messages(messages).agg(F.max("timestamp")).first()[0]
    closed = F.window("timestamp", "1 minute").end + F.expr("INTERVAL 5 SECONDS") <= F.lit(last)
    flags = {(r.partition, r.offset): r.anomaly_flag for r in everything.where(closed).collect()}
    # On a threshold, the order in which a mean is summed up decides.
    distance = F.abs(F.abs(F.col("price") - F.col("avg_price")) - 2 * F.col("price_std"))
    ties = {(r.partition, r.offset) for r in everything.where(distance < 1e-9).collect()}

    fan_out = streams.stream_fan_out(spark, folder).collect()
    assert len(fan_out) == ok.count()
    got = {(r.partition, r.offset): r.anomaly_flag for r in fan_out if r.anomaly_flag}
    assert got.keys() == flags.keys()
    assert {k for k in got if got[k] != flags[k]} <= ties and len(ties) < len(flags) / 10

    stored = streams.stream_point_store(spark, folder, f"{scratch}/store")
    counts = {r["_measurement"]: r["count"] for r in stored.groupBy("_measurement").count().collect()}
    assert counts == {"stock_events": len(fan_out), "anomaly_events": len(flags)}
    columns = ["ticker", "event_type", "price", "volume"]
    want = everything.where(closed).select(F.col("timestamp").alias("_time"), *columns)
    assert stored.where("_measurement = 'anomaly_events'").select(want.columns).exceptAll(want).count() == 0
    assert streams.stream_point_store(spark, folder, f"{scratch}/store").count() == sum(counts.values())


def test_labels_sent_again_give_no_second_point(spark, data_dir, scratch):
    """As after a failure of a detector on Kafka: the same messages once more, at later offsets."""
    labelled = f"{scratch}/labelled"
    streams.run_to_end(live.start_detection(spark, tables.trade_topic(f"{data_dir}/sf0.001"), live.Run(f"{scratch}/detect")))
    sent = spark.read.parquet(f"{scratch}/detect/output")
    sent.write.parquet(labelled)
    run = live.Run(f"{scratch}/points")
    for repeat in range(2):
        streams.run_to_end(live.start_anomaly_points(spark, topics.Topic(labelled, "stock_anomalies"), run, once_within="1 hour"))
        again = sent.withColumn("offset", F.col("offset") + 1_000_000)
        again.write.mode("append").parquet(labelled)
    stored = spark.read.parquet(run.output)
    complete = topics.accepted(topics.split_flagged_messages(sent)).count()
    assert stored.count() == complete > 1000


def test_repeats_are_told_without_keys_in_memory(spark, scratch):
    value = json.dumps({"ticker": "A", "price": 1.0, "volume": 1, "event_type": "buy", "timestamp": "2025-01-06 10:00:00.000Z"}).encode()
    topic, run = topics.Topic(f"{scratch}/t"), live.Run(f"{scratch}/points")
    # Key and minute of arrival; the offset is the place in the list.
    sent = [[("a", 0), ("a", 1), (None, 1), (None, 1), ("b", 2)], [("a", 30), ("c", 31)], [("a", 200)]]
    want = [{0, 2, 3, 4}, {0, 2, 3, 4, 6}, {0, 2, 3, 4, 6, 7}]
    offset = 0
    for messages, kept in zip(sent, want):
        rows = [(k and k.encode(), value, "t", 0, offset + i, at(60 * m), 0) for i, (k, m) in enumerate(messages)]
        offset += len(rows)
        spark.createDataFrame(rows, TOPIC_RECORD).write.mode("append").parquet(topic.location)
        queries = live.start_anomaly_points(spark, topic, run, once_within="1 hour")
        streams.run_to_end(queries)
        assert not any(p["stateOperators"] for q in queries for p in q.recentProgress)
        assert sorted(r.offset for r in spark.read.parquet(run.output).collect()) == sorted(kept)


def test_decoded_batches_expire(spark, tmp_path):
    run = live.Run(str(tmp_path / "run"))
    topic = topics.Topic(str(tmp_path / "topic"))

    def decode(ticker, keep_for=None):
        value = json.dumps({"ticker": ticker, "price": 1.0, "volume": 1, "event_type": "buy", "timestamp": "2024-01-01T00:00:00"})
        topics.write_topic(spark, spark.createDataFrame([(value,)], "value string"), topic, 1)
        streams.run_to_end(live.start_decoding(spark, topic, run, keep_for=keep_for))
        return {r.ticker for r in spark.read.parquet(run.output).select("ticker").collect()}

    assert decode("OLD") == {"OLD"}
    assert decode("NEW") == {"OLD", "NEW"}
    time.sleep(6)
    spark.conf.set("spark.sql.streaming.fileSink.log.compactInterval", "3")
    try:
        assert decode("NEWEST", keep_for="5s") == {"NEWEST"}
    finally:
        spark.conf.unset("spark.sql.streaming.fileSink.log.compactInterval")


def test_published_messages_are_those_in_the_topic(spark, tmp_path):
    rows = [(i, "A", 10.0 + i, 5, "buy", "t", at(i), at(i)) for i in range(20)]
    schema = "seq long, ticker string, price double, volume int, event_type string, trader_id string, timestamp timestamp, received_at timestamp"
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/trade_log.parquet")
    for publish in (batch.publish_trades, batch.encode_flagged_json):
        topic = topics.Topic(f"{tmp_path}/{publish.__name__}")
        got = publish(spark, str(tmp_path), topic)
        written = spark.read.parquet(topic.location).select(F.col("value").cast("string"))
        assert sorted(r.value for r in got.collect()) == sorted(r.value for r in written.collect()) and got.count() == 20
