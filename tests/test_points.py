"""Points: building, merging rewrites, field rows, line protocol and storage."""

import datetime as dt

from pyspark.sql import functions as F

from tradewatch.functions import encode
from tradewatch.operators import points, views
from tradewatch.plans import batch
from tradewatch.schemas import TOPIC_RECORD
from tradewatch.sources import store
from tests.helpers import at

POINT = "write_seq long, _time timestamp, ticker string, event_type string, price double, volume long"


def test_upsert_later_non_null_wins(spark):
    rows = [(1, at(0), "A", "buy", 100.0, 10), (2, at(0), "A", "buy", 101.0, 20), (3, at(0), "A", "buy", 102.0, None),
            (4, at(0), "A", "sell", 5.0, 1)]
    merged = points.upsert(spark.createDataFrame(rows, POINT)).orderBy("event_type").collect()
    assert [(r.price, r.volume, r.last_write_seq) for r in merged] == [(102.0, 20, 3), (5.0, 1, 4)]


def test_upsert_groups_null_tags(spark):
    rows = [(1, at(0), None, "buy", 1.0, None), (2, at(0), None, "buy", None, 7)]
    merged = points.upsert(spark.createDataFrame(rows, POINT)).collect()
    assert [(r.ticker, r.price, r.volume) for r in merged] == [(None, 1.0, 7)]


def test_field_rows_counts(spark):
    raw = spark.createDataFrame([(1, at(0), "A", "buy", 1.0, 2)], POINT)
    assert points.field_rows(raw, points.TRADE_MEASUREMENT, ["_time", "ticker"], points.TRADE_FIELDS).count() == 2
    flagged = raw.withColumns({"anomaly_flag": F.lit(None).cast("string"), **{c: F.lit(None).cast("double") for c in
                               ["avg_price", "price_std", "avg_volume", "vol_std"]}})
    labelled = points.anomaly_points(flagged, F.col("_time"))
    rows = points.field_rows(labelled, points.ANOMALY_MEASUREMENT, ["_time", "ticker"], points.ANOMALY_FIELDS)
    assert rows.count() == 6


def test_line_protocol(spark):
    rows = [(1, dt.datetime(2025, 1, 6, 10, tzinfo=dt.timezone.utc), "AAPL", "buy", 100.5, 10),
            (2, at(0), "A B,C=", "buy", None, 3),
            (3, at(0), "X", "sell", None, None)]
    lines = {r.write_seq: r.line for r in batch.trade_lines(spark.createDataFrame(rows, POINT)).collect()}
    assert lines[1] == "stock_events,event_type=buy,ticker=AAPL price=100.5,volume=10i 1736157600000000000"
    assert lines[2].startswith("stock_events,event_type=buy,ticker=A\\ B\\,C\\= volume=3i ")
    assert 3 not in lines


def test_float_text_round_trips(spark):
    values = [0.1, 1e-7, 123456789.123, 1e20, -2.5]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    back = [float(r[0]) for r in df.select(encode.float_text(F.col("x"))).collect()]
    assert back == values


def test_points_storage_round_trip(spark, scratch):
    # One point just before and one at UTC midnight land in two date folders.
    t1 = dt.datetime(2025, 1, 6, 23, 59, 59, 999000, tzinfo=dt.timezone.utc)
    t2 = dt.datetime(2025, 1, 7, tzinfo=dt.timezone.utc)
    pts = spark.createDataFrame([(1, t1, "A", "buy", 1.0, 1), (2, t2, "A", "buy", 2.0, 2)], POINT)
    store.write_points(pts, f"{scratch}/p")
    back = store.read_points(spark, f"{scratch}/p", keep_date=True).orderBy("write_seq").collect()
    assert [str(r.date) for r in back] == ["2025-01-06", "2025-01-07"]
    assert [r.price for r in back] == [1.0, 2.0]


def test_lookback_range_boundaries(spark):
    as_of = at(30 * 60)
    start, end = views.lookback_range(as_of, dt.timedelta(minutes=30))
    times = [at(0), at(30 * 60 - 0.001), at(-0.001), at(30 * 60)]
    rows = [(i, t, "A", "buy", 1.0, 1) for i, t in enumerate(times)]
    series = views.price_series(spark.createDataFrame(rows, POINT), start, end, ["buy"]).collect()
    kept = sorted(r._time.timestamp() for r in series)
    assert kept == [at(0).timestamp(), at(30 * 60 - 0.001).timestamp()]


def test_anomaly_table_and_count(spark):
    labelled = "write_seq long, _time timestamp, ticker string, event_type string, anomaly_flag string, price double"
    rows = [(i, at(10 * i), "H", "buy", "price_outlier" if i == 5 else "normal", 100.0) for i in range(6)]
    rows.append((9, at(5), "H", "buy", "normal", None))
    pts = spark.createDataFrame(rows, labelled)
    table = views.anomaly_table(pts, at(0), at(3600))
    assert views.row_count(table).first().row_count == 6
    assert views.narrow_labels(table).count() == 1
    assert views.row_count(views.anomaly_table(pts, at(-100), at(-50))).first().row_count == 0


def test_nested_series_is_time_ordered(spark):
    rows = [(i, at(t), "A", "buy", float(t), 1) for i, t in enumerate([30, 10, 20])]
    flat = views.price_series(spark.createDataFrame(rows, POINT), at(0), at(60), ["buy"], with_side=True)
    nested = views.nested_series(flat).first()
    assert [p._value for p in nested.points] == [10.0, 20.0, 30.0]


def test_range_read_prunes_dates(spark, scratch, capsys):
    # Naive times here are UTC wall clock; the range is given in UTC.
    days = [dt.datetime(2025, 1, d, 12, tzinfo=dt.timezone.utc) for d in (5, 6, 7)]
    pts = spark.createDataFrame([(i, t, "A", "buy", float(i), 1) for i, t in enumerate(days)], POINT)
    store.write_points(pts, f"{scratch}/p")
    start, end = dt.datetime(2025, 1, 6, 11, tzinfo=dt.timezone.utc), dt.datetime(2025, 1, 6, 13, tzinfo=dt.timezone.utc)
    got = store.read_points_between(spark, f"{scratch}/p", start, end)
    assert [r.write_seq for r in got.collect()] == [1]
    capsys.readouterr()
    got.explain()
    assert "PartitionFilters: [isnotnull(date" in capsys.readouterr().out


def test_rebuilt_points_hold_each_trade_once(spark, tmp_path):
    """Messages made up for the test: a trade labelled twice, one without trader, and one without a time."""
    trade = '{"ticker":"A","price":1.5,"volume":3,"event_type":"buy","trader_id":%s,"timestamp":%s%s}'
    when = '"2026-03-02 10:00:00.123Z"'
    values = [
        (0, 0, 5, trade % ('"7"', when, ',"anomaly_flag":"normal","avg_price":2.0')),
        (1, 0, 6, trade % ('"7"', when, "")),
        (0, 1, 6, trade % ('"7"', when, ',"anomaly_flag":"volume_spike"')),
        (0, 2, 1, trade % ("null", when, ',"anomaly_flag":"normal"')),
        (0, 3, 2, trade % ("null", when, ',"anomaly_flag":"price_outlier"')),
        (0, 4, 9, trade % ('"7"', "null", "")),
        (0, 5, 9, "ping"),
    ]
    rows = [(None, v.encode(), "stock_anomalies", p, o, at(t), 0) for p, o, t, v in values]
    spark.createDataFrame(rows, TOPIC_RECORD).write.parquet(f"{tmp_path}/anomaly_messages.parquet")
    got = batch.rebuild_anomaly_points(spark, str(tmp_path), out=f"{tmp_path}/points").collect()
    assert {(r.partition, r.offset, r.anomaly_flag, r.avg_price) for r in got} == {
        (1, 0, "unknown", 0.0), (0, 3, "price_outlier", 0.0)
    }
