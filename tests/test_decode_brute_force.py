"""Trade-message decoding against a plain-Python decoder of the same rules,
over every message of the small and odd topics."""

import datetime as dt
import json
import math
import os
import re
from decimal import Decimal, InvalidOperation

import pytest

from tradewatch.plans import tables
from tradewatch.sources import topics

NUMBER_TEXT = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$")
INSTANT = re.compile(
    r"^([0-9]{4})-([0-9]{2})-([0-9]{2})[T ]([0-9]{2}):([0-9]{2}):([0-9]{2})(\.[0-9]{1,9})?(Z|([+-])([0-9]{2}):([0-9]{2}))$"
)
INT_RANGE = (-(2**31), 2**31 - 1)


def _object(value: bytes):
    try:
        text = value.decode("utf-8")
    except UnicodeDecodeError:
        return None

    def no_constants(c):
        raise ValueError(c)

    try:
        obj = json.loads(text, parse_constant=no_constants, parse_float=Decimal)
    except (ValueError, RecursionError):
        return None
    return obj if isinstance(obj, dict) else None


def _is_number(x):
    return isinstance(x, (int, Decimal)) and not isinstance(x, bool)


def _string(x):
    return x if isinstance(x, str) else None


def _double(x):
    if _is_number(x):
        return float(x)
    if isinstance(x, str) and NUMBER_TEXT.match(x):
        return float(x)
    return None


def _int(x):
    if _is_number(x):
        d = Decimal(x)
    elif isinstance(x, str) and NUMBER_TEXT.match(x):
        try:
            d = Decimal(x)
        except InvalidOperation:
            return None
    else:
        return None
    if not d.is_finite() or abs(d) >= Decimal(10) ** 20:
        return None
    n = int(d)  # truncates toward zero
    return n if INT_RANGE[0] <= n <= INT_RANGE[1] else None


def _digits(x):
    if isinstance(x, str):
        return x
    if isinstance(x, int) and not isinstance(x, bool):
        return str(x)
    return None


def _instant_millis(x):
    """Epoch milliseconds of an ISO-8601 instant, cut to milliseconds."""
    if not isinstance(x, str):
        return None
    m = INSTANT.match(x)
    if not m:
        return None
    y, mo, d, h, mi, s = (int(g) for g in m.groups()[:6])
    try:
        t = dt.datetime(y, mo, d, h, mi, s, tzinfo=dt.timezone.utc)
    except ValueError:
        return None
    millis = int((m.group(7) or ".")[1:4].ljust(3, "0"))
    if m.group(8) != "Z":
        sign = 1 if m.group(9) == "+" else -1
        t -= sign * dt.timedelta(hours=int(m.group(10)), minutes=int(m.group(11)))
    return int(t.timestamp()) * 1000 + millis


def decode_python(value: bytes):
    obj = _object(value)
    if obj is None:
        return None
    return {
        "ticker": _string(obj.get("ticker")),
        "price": _double(obj.get("price")),
        "volume": _int(obj.get("volume")),
        "event_type": _string(obj.get("event_type")),
        "trader_id": _digits(obj.get("trader_id")),
        "timestamp": _instant_millis(obj.get("timestamp")),
    }


REQUIRED = ["ticker", "event_type", "price", "volume", "timestamp"]


def reason_python(value: bytes):
    d = decode_python(value)
    if d is None:
        return "malformed"
    missing = [c for c in REQUIRED if d[c] is None]
    return "missing:" + ",".join(missing) if missing else None


def _spark_millis(t):
    if t is None:
        return None
    t = t if t.tzinfo else t.astimezone()
    return round(t.timestamp() * 1000)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def messages(request, spark, data_dir):
    folder = os.path.join(data_dir, request.param)
    return topics.read_topic(spark, tables.trade_topic(folder))


def test_decoding_matches_python(messages):
    raw = {(r.partition, r.offset): r.value for r in messages.select("partition", "offset", "value").collect()}
    got = {(r.partition, r.offset): r for r in topics.decode_trade_messages(messages).collect()}
    want = {k: decode_python(bytes(v)) for k, v in raw.items()}
    want = {k: v for k, v in want.items() if v is not None}
    assert got.keys() == want.keys()
    for k, w in want.items():
        g = got[k]
        assert (g.ticker, g.event_type, g.trader_id, g.volume) == (w["ticker"], w["event_type"], w["trader_id"], w["volume"]), k
        assert (g.price is None and w["price"] is None) or math.isclose(g.price, w["price"], rel_tol=0, abs_tol=0), k
        assert _spark_millis(g.timestamp) == w["timestamp"], k


def test_quarantine_matches_python(messages):
    raw = {(r.partition, r.offset): bytes(r.value) for r in messages.select("partition", "offset", "value").collect()}
    got = {(r.partition, r.offset): r.reason for r in topics.rejects(topics.split_trade_messages(messages)).collect()}
    want = {k: reason_python(v) for k, v in raw.items()}
    want = {k: v for k, v in want.items() if v is not None}
    assert got == want


@pytest.mark.parametrize(
    "value, field, expected",
    [
        # Made-up messages at the edges of the rules.
        (b'\n\t{"volume": "3.9999999999"}\r\n', "volume", 3),
        (b'{"volume": -2147483648.9}', "volume", -(2**31)),
        (b'{"volume": 2147483648}', "volume", None),
        (b'{"price": "1e3"}', "price", 1000.0),
        (b'{"price": "0x10"}', "price", None),
        (b'{"timestamp": "2025-01-06T10:00:00.9999Z"}', "timestamp", 1736157600999),
        (b'{"timestamp": "2025-02-30T10:00:00Z"}', "timestamp", None),
        (b'{"ticker": "\\u00e9 "}', "ticker", "é "),
    ],
)
def test_edge_values(spark, value, field, expected):
    from tradewatch.schemas import TOPIC_RECORD

    df = spark.createDataFrame([(None, value, "t", 0, 0, None, 0)], TOPIC_RECORD)
    row = topics.decode_trade_messages(df).first()
    got = _spark_millis(row[field]) if field == "timestamp" else row[field]
    assert got == expected == decode_python(value)[field]


STATS = ["avg_price", "price_std", "avg_volume", "vol_std"]
FLAGGED_REQUIRED = ["ticker", "event_type", "price", "volume"]


def decode_flagged_python(value: bytes):
    d = decode_python(value)
    if d is None:
        return None
    obj = _object(value)
    d.update({c: _double(obj.get(c)) for c in STATS})
    d["anomaly_flag"] = _string(obj.get("anomaly_flag"))
    return d


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def labelled(request, spark, data_dir):
    folder = os.path.join(data_dir, request.param)
    return topics.read_topic(spark, tables.anomaly_topic(folder))


def test_labelled_decoding_matches_python(labelled):
    raw = {(r.partition, r.offset): bytes(r.value) for r in labelled.select("partition", "offset", "value").collect()}
    got = {(r.partition, r.offset): r for r in topics.decode_flagged_messages(labelled).collect()}
    want = {k: decode_flagged_python(v) for k, v in raw.items()}
    want = {k: v for k, v in want.items() if v is not None}
    assert got.keys() == want.keys()
    for k, w in want.items():
        g = got[k].asDict()
        g["timestamp"] = _spark_millis(g["timestamp"])
        assert {c: g[c] for c in w} == w, k


def test_labelled_quarantine_matches_python(labelled):
    raw = {(r.partition, r.offset): bytes(r.value) for r in labelled.select("partition", "offset", "value").collect()}
    got = {(r.partition, r.offset): r.reason for r in topics.rejects(topics.split_flagged_messages(labelled)).collect()}
    want = {}
    for k, v in raw.items():
        d = decode_flagged_python(v)
        if d is None:
            want[k] = "malformed"
        elif any(d[c] is None for c in FLAGGED_REQUIRED):
            want[k] = "missing:" + ",".join(c for c in FLAGGED_REQUIRED if d[c] is None)
    assert got == want


def _written(text):
    """Parsed JSON in which numbers keep their text."""
    return json.loads(text, parse_float=lambda n: ("number", n), parse_int=lambda n: ("number", n))


def test_message_fields_match_python(messages):
    raw = {(r.partition, r.offset): bytes(r.value) for r in messages.select("partition", "offset", "value").collect()}
    got = {}
    for r in topics.message_fields(messages).collect():
        got.setdefault((r.partition, r.offset), {})[r.field] = _written(r.json_value)
    assert got == {k: _written(v) for k, v in raw.items() if _object(v)}
