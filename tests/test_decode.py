"""Decoding trade and labelled messages, quarantine reasons and JSON round trips.

Every message below is made up for the test.
"""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from tradewatch.functions import encode
from tradewatch.schemas import TOPIC_RECORD
from tradewatch.sources import topics

GOOD = {
    "ticker": "AAPL", "price": 100.5, "volume": 10, "event_type": "buy",
    "trader_id": "123456", "timestamp": "2025-01-06T10:00:00.000Z",
}


def _msg(obj) -> bytes:
    return obj if isinstance(obj, bytes) else json.dumps(obj).encode()


def topic_df(spark, values):
    ts = dt.datetime(2025, 1, 6, 10, 0, 0)
    rows = [(None, _msg(v), "stock_events", 0, i, ts, 0) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, TOPIC_RECORD)


def with_(**kw):
    d = dict(GOOD)
    for k, v in kw.items():
        if v is KeyError:
            d.pop(k)
        else:
            d[k] = v
    return d


def decode_one(spark, value):
    rows = topics.decode_trade_messages(topic_df(spark, [value])).collect()
    return rows[0] if rows else None


def test_plain_message(spark):
    r = decode_one(spark, GOOD)
    assert (r.ticker, r.price, r.volume, r.event_type, r.trader_id) == ("AAPL", 100.5, 10, "buy", "123456")
    assert r.timestamp.timestamp() == dt.datetime(2025, 1, 6, 10, tzinfo=dt.timezone.utc).timestamp()


def test_extra_key_is_ignored(spark):
    assert decode_one(spark, with_(note="x")).price == 100.5


@pytest.mark.parametrize(
    "change, column, expected",
    [
        (dict(price="1.5"), "price", 1.5),
        (dict(volume="3"), "volume", 3),
        (dict(volume=3.7), "volume", 3),
        (dict(volume=-3.7), "volume", -3),
        (dict(trader_id=123456), "trader_id", "123456"),
        (dict(price=True), "price", None),
        (dict(price="abc"), "price", None),
        (dict(ticker=7), "ticker", None),
        (dict(price={"v": 1}), "price", None),
        (dict(volume=1e12), "volume", None),
        (dict(price=None), "price", None),
    ],
)
def test_field_kinds(spark, change, column, expected):
    assert getattr(decode_one(spark, with_(**change)), column) == expected


@pytest.mark.parametrize(
    "text, millis",
    [
        ("2025-01-06 10:00:00.123Z", 123),
        ("2025-01-06T10:00:00.123456Z", 123),
        ("2025-01-06T12:00:00.500+02:00", 500),
    ],
)
def test_instant_forms(spark, text, millis):
    r = decode_one(spark, with_(timestamp=text))
    want = dt.datetime(2025, 1, 6, 10, 0, 0, millis * 1000, tzinfo=dt.timezone.utc)
    assert r.timestamp.timestamp() == pytest.approx(want.timestamp(), abs=1e-6)


@pytest.mark.parametrize("text", ["soon", "2025-01-06", "1736157600000"])
def test_bad_instant_is_null(spark, text):
    assert decode_one(spark, with_(timestamp=text)).timestamp is None


@pytest.mark.parametrize(
    "value",
    [b'{"ticker": "AAPL", "price": 1', b"[1, 2]", b'"text"', b"", b"\xff\xfe{}", b"null"],
)
def test_non_objects_decode_to_no_row(spark, value):
    assert decode_one(spark, value) is None


def test_quarantine_reasons(spark):
    values = [
        GOOD,
        b"not json",
        with_(price=KeyError),
        with_(price="abc", timestamp="soon"),
        with_(ticker=None),
    ]
    rej = topics.rejects(topics.split_trade_messages(topic_df(spark, values)))
    got = {r.offset: r.reason for r in rej.collect()}
    assert got == {1: "malformed", 2: "missing:price", 3: "missing:price,timestamp", 4: "missing:ticker"}
    text = {r.offset: r.value_text for r in rej.collect()}
    assert text[1] == "not json"


def test_accepted_and_rejected_partition_the_topic(spark):
    values = [GOOD, b"{", with_(volume=KeyError), with_(price="2")]
    split = topics.split_trade_messages(topic_df(spark, values))
    ok = {r.offset for r in topics.accepted(split).collect()}
    bad = {r.offset for r in topics.rejects(split).collect()}
    assert ok == {0, 3} and bad == {1, 2}


def test_smoke_schema_reads_null_msg(spark):
    rows = topics.declared_columns(topic_df(spark, [GOOD, with_(msg="hi"), with_(msg=5), b"x"])).collect()
    assert sorted((r.offset, r.msg) for r in rows) == [(0, None), (1, "hi"), (2, None)]


def test_message_fields(spark):
    rows = topics.message_fields(topic_df(spark, [{"a": 1, "b": "x", "c": None}, b"[1]"])).collect()
    assert sorted((r.field, r.json_value) for r in rows) == [("a", "1"), ("b", '"x"'), ("c", "null")]


def test_message_fields_keep_numbers_as_written(spark):
    written = {"a": "100.50", "b": "1e2", "c": "-1234567890123456789012345678901234567890123", "d": '{"x":[1.0,"2, 3.0 \\\\"]}', "e": '"4.50, \\"5"'}
    text = "{" + ", ".join(f'"{k}": {v}' for k, v in written.items()) + "}"
    rows = topics.message_fields(topic_df(spark, [text.encode()])).collect()
    assert {r.field: r.json_value for r in rows} == written


def test_fraction_is_cut_however_long(spark):
    prices = [b"3.99999999999999999999", b'"-3.99999999999999999999999"', b"7", b"1e2", b'".5"']
    values = [_msg(GOOD).replace(b'"volume": 10', b'"volume": ' + p) for p in prices]
    got = topics.decode_trade_messages(topic_df(spark, values)).orderBy("offset").collect()
    assert [r.volume for r in got] == [3, -3, 7, 100, 0]


def test_last_value_of_a_repeated_key_counts(spark, scratch):
    topics.write_topic(spark, spark.createDataFrame([('{"ticker":"A","ticker":"B"}',)], "value string"), f"{scratch}/t")
    assert topics.decode_trade_messages(topics.read_topic(spark, f"{scratch}/t")).first().ticker == "B"


def test_flagged_message_defaults_on_the_way_to_points(spark):
    from tradewatch.operators import points

    split = topics.split_flagged_messages(topic_df(spark, [GOOD]))
    pts = points.anomaly_points(topics.accepted(split), F.col("timestamp")).first()
    assert pts.anomaly_flag == "unknown"
    assert (pts.avg_price, pts.price_std, pts.avg_volume, pts.vol_std) == (0.0, 0.0, 0.0, 0.0)


def test_trade_json_round_trip(spark):
    # Encoding trades as producer messages and decoding them gives the trades back.
    from tradewatch.schemas import TRADE

    ts = dt.datetime(2025, 1, 6, 10, 0, 0, 123000, tzinfo=dt.timezone.utc)
    trades = spark.createDataFrame(
        [("AAPL", 100.25, 10, "buy", "1", ts), ("A B", None, None, "sell", None, ts), ("Z", 1e-7, -5, None, "9", None)],
        TRADE,
    )
    value = encode.json_object(
        [(c, F.col(c)) for c in ["ticker", "price", "volume", "event_type", "trader_id"]]
        + [("timestamp", encode.format_utc(F.col("timestamp")))]
    )
    msgs = trades.select(
        F.lit(None).cast("binary").alias("key"), value.cast("binary").alias("value"),
        F.lit("t").alias("topic"), F.lit(0).alias("partition"), F.monotonically_increasing_id().alias("offset"),
        F.lit(None).cast("timestamp").alias("timestamp"), F.lit(0).alias("timestampType"),
    )
    back = topics.decode_trade_messages(msgs).select(*trades.columns)
    assert sorted(back.collect(), key=str) == sorted(trades.collect(), key=str)


def test_iso_formats(spark):
    ts = dt.datetime(2025, 1, 6, 10, 0, 0, 7000, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(ts,)], "t timestamp")
    r = df.select(
        encode.format_utc(F.col("t")).alias("a"), encode.format_utc(F.col("t"), encode.ISO_SPACE_FORMAT).alias("b")
    ).first()
    assert (r.a, r.b) == ("2025-01-06T10:00:00.007Z", "2025-01-06 10:00:00.007Z")


def test_publish_write_read_round_trip(spark, data_dir, scratch):
    # Published trades written to a topic and read back decode to the archive.
    from tradewatch.plans import batch, tables
    from tradewatch.schemas import TRADE_COLUMNS

    folder = f"{data_dir}/odd"
    published = batch.publish_trades(spark, folder)
    keyed = published.select(F.col("seq").cast("string").cast("binary").alias("key"), "value")
    topic = topics.Topic(f"{scratch}/topic", "stock_events")
    topics.write_topic(spark, keyed, topic, partitions=3)
    topics.write_topic(spark, published.select("value").limit(5), topic, partitions=3, round_robin=True)
    read = topics.read_topic(spark, topic)
    positions = read.select("partition", "offset")
    assert positions.count() == positions.distinct().count() == published.count() + 5
    assert {r.partition for r in positions.collect()} <= {0, 1, 2}

    decoded = topics.decode_trade_messages(read).join(
        read.select("partition", "offset", F.col("key").cast("string").cast("long").alias("seq")),
        ["partition", "offset"],
    )
    got = decoded.where(F.col("seq").isNotNull()).select("seq", *TRADE_COLUMNS)
    log = tables.table(spark, folder, tables.TRADE_LOG).select("seq", *TRADE_COLUMNS)
    # Rows compare as multisets: the archive repeats some rows.
    assert sorted(got.collect(), key=str) == sorted(log.collect(), key=str)


def test_register_views(spark, data_dir):
    from tradewatch.plans import tables

    folder = f"{data_dir}/sf0.001"
    names = tables.register_views(spark, folder)
    for n in names:
        assert spark.sql(f"SELECT count(*) AS n FROM {n}").first().n == tables.table(spark, folder, n).count()


def test_flagged_json_round_trip(spark, data_dir):
    # Labelled trades encoded as sink messages decode back to the same rows.
    from tradewatch.plans import batch
    from tradewatch.schemas import FLAGGED_COLUMNS

    folder = f"{data_dir}/odd"
    flagged = batch.flag_trades(spark, folder)
    msgs = batch.flagged_json(flagged).select(
        F.lit(None).cast("binary").alias("key"), F.col("value").cast("binary").alias("value"),
        F.lit("t").alias("topic"), F.lit(0).alias("partition"), F.col("seq").alias("offset"),
        F.lit(None).cast("timestamp").alias("timestamp"), F.lit(0).alias("timestampType"),
    )
    back = topics.decode_flagged_messages(msgs).select(F.col("offset").alias("seq"), *FLAGGED_COLUMNS)
    want = flagged.select("seq", *FLAGGED_COLUMNS)
    assert sorted(back.collect(), key=str) == sorted(want.collect(), key=str)


def test_strings_that_look_like_numbers_stay_strings(spark):
    # Values made up for the test: text like the marks that the reader uses, escapes and empty strings.
    text = '{"a": "number as written: 5", "n5": "n5", "s": "", "q": "\\"n5\\" \\\\", "x": [1.50, "n1", "s", {"s1": -2e3}], "": null}'
    rows = spark.createDataFrame([(None, text.encode(), "t", 0, 0, None, 0)], TOPIC_RECORD)
    got = {r.field: r.json_value for r in topics.message_fields(rows).collect()}
    assert got == {"a": '"number as written: 5"', "n5": '"n5"', "s": '""', "q": '"\\"n5\\" \\\\"', "x": '[1.50,"n1","s",{"s1":-2e3}]', "": "null"}


def test_times_may_have_any_number_of_digits(spark):
    text = '{"timestamp": "2026-03-02T10:00:00.123999999999999999Z"}'
    rows = spark.createDataFrame([(None, text.encode(), "t", 0, 0, None, 0)], TOPIC_RECORD)
    assert topics.decode_trade_messages(rows).selectExpr("unix_micros(timestamp) % 1000000").first()[0] == 123000


def test_fields_are_not_read_inside_the_generator(spark):
    """There, each field would look up its value and kind again wherever it needs them."""
    plan = topics.split_trade_messages(topic_df(spark, [GOOD]))._jdf.queryExecution().executedPlan().toString()
    generators = [line for line in plan.splitlines() if "Generate inline" in line]
    assert generators and not any("try_variant_get" in line for line in generators)
