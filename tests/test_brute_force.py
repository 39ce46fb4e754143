"""Jobs without their own SQL, checked against plain SQL over their decoded
input or against straightforward Python."""

import datetime as dt
import math
import os

import duckdb
import pytest
from pyspark.sql import functions as F

from tradewatch.functions import labels
from tradewatch.plans import batch, expected_sql, tables
from tradewatch.sources import topics

AS_OF = dt.datetime(2026, 3, 3, tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime):
        return (v if v.tzinfo else v.astimezone()).timestamp()
    return v


def _near_tie(r) -> bool:
    """True when the price or volume test sits within 1e-9 of its threshold."""
    def close(a, b):
        return a is not None and b is not None and abs(a - b) <= 1e-9 * max(1.0, abs(b))

    price, volume, avg_p, std_p, avg_v, std_v = r
    return (None not in (price, avg_p, std_p) and close(abs(price - avg_p), 2 * std_p)) or (
        None not in (volume, avg_v, std_v) and close(float(volume), avg_v + 2 * std_v)
    )


def _compare_flagged(got_rows, want_rows, key_len):
    """Same rows; labels may differ only where a test sits on its threshold."""
    def split(rows):
        out = {}
        for r in rows:
            r = tuple(r)
            out.setdefault(r[:key_len], []).append(r)
        return out

    got, want = split(got_rows), split(want_rows)
    assert got.keys() == want.keys()
    for k in want:
        g = sorted(tuple(_norm(x) for x in r[:-1]) + (r[-1],) for r in got[k])
        w = sorted(tuple(_norm(x) for x in r[:-1]) + (r[-1],) for r in want[k])
        assert [r[:-1] for r in g] == [r[:-1] for r in w], k
        for a, b, raw in zip(g, w, sorted(want[k], key=lambda r: tuple(_norm(x) for x in r[:-1]))):
            if a[-1] != b[-1]:
                # price, volume, avg_price, price_std, avg_volume, vol_std
                assert _near_tie(raw[key_len + 1:key_len + 3] + raw[key_len + 6:key_len + 10]), k


@pytest.fixture(scope="module")
def decoded_view(spark, folder):
    """The decoded trade topic written once and opened in DuckDB."""
    import tempfile

    out = tempfile.mkdtemp(prefix="decoded-")
    decoded = topics.decode_trade_messages(topics.read_topic(spark, tables.trade_topic(folder)))
    decoded.write.parquet(f"{out}/d")
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    con.execute(f"CREATE VIEW decoded_trades AS SELECT * FROM read_parquet('{out}/d/*.parquet')")
    return con


def test_message_detection_matches_sql(spark, folder, decoded_view):
    got = batch.flag_message_history(spark, folder).collect()
    sql = expected_sql.flagged_trades("1 minute", table="decoded_trades", ids=["partition", "offset"])
    want = decoded_view.execute(sql).fetchall()
    assert len(got) == len(want)
    _compare_flagged(got, want, 2)


def test_late_messages_match_sql(spark, folder, decoded_view):
    got = batch.score_late_messages(spark, folder).collect()
    sql = expected_sql.late_trades_scored("decoded_trades", "arrival", ["partition", "offset"])
    want = decoded_view.execute(sql).fetchall()
    assert len(got) == len(want)
    _compare_flagged(got, want, 2)


def test_nested_series_flattens_to_flat_series(spark, folder):
    nested = batch.price_series_nested(spark, folder, as_of=AS_OF)
    flat = nested.select("event_type", "ticker", F.inline("points")).select("_time", "_value", "ticker", "event_type")
    start = AS_OF - dt.timedelta(minutes=30)
    want = batch.price_series_between(spark, folder, start, AS_OF)
    assert sorted(flat.collect()) == sorted(want.collect())
    for r in nested.collect():
        times = [p._time for p in r.points]
        assert times == sorted(times)


def _python_line(r) -> str | None:
    def tag(v):
        return v.replace(" ", "\\ ").replace(",", "\\,").replace("=", "\\=")

    tags = "".join(f",{k}={tag(v)}" for k, v in sorted([("event_type", r.event_type), ("ticker", r.ticker)]) if v is not None)
    fields = []
    if r.price is not None:
        fields.append(f"price={float(r.price)!r}")
    if r.volume is not None:
        fields.append(f"volume={r.volume}i")
    if not fields:
        return None
    t = r._time if r._time.tzinfo else r._time.astimezone()
    micros = round((t - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) / dt.timedelta(microseconds=1))
    return f"stock_events{tags} {','.join(fields)} {micros * 1000}"


def test_trade_lines_match_python(spark, folder):
    pts = tables.table(spark, folder, tables.TRADE_POINTS)
    got = {r.write_seq: r.line for r in batch.trade_lines(pts).collect()}
    want = {r.write_seq: _python_line(r) for r in pts.collect()}
    want = {k: v for k, v in want.items() if v is not None}
    assert got.keys() == want.keys()
    for k, line in want.items():
        # Measurement with tags, fields, time; tag values may hold escaped spaces.
        g_head, g_fields, g_time = got[k].rsplit(" ", 2)
        w_head, w_fields, w_time = line.rsplit(" ", 2)
        assert (g_head, g_time) == (w_head, w_time)
        # Float text may differ in form (1.0E7 against 10000000.0) but not in value.
        gf = dict(f.split("=", 1) for f in g_fields.split(","))
        wf = dict(f.split("=", 1) for f in w_fields.split(","))
        assert gf.keys() == wf.keys()
        assert all(gf[f].endswith("i") == wf[f].endswith("i") for f in wf)
        assert all(float(gf[f].rstrip("i")) == float(wf[f].rstrip("i")) for f in wf)


def test_stored_label_check_matches_python(spark, folder):
    got = {(r.partition, r.offset) for r in batch.check_flagged_labels(spark, folder).collect()}
    rows = topics.decode_flagged_messages(topics.read_topic(spark, tables.anomaly_topic(folder))).collect()

    def label(r):
        def gt(a, b):
            return a is not None and b is not None and a > b

        dev = None if None in (r.price, r.avg_price) else abs(r.price - r.avg_price)
        plim = None if r.price_std is None else 2 * r.price_std
        vlim = None if None in (r.avg_volume, r.vol_std) else r.avg_volume + 2 * r.vol_std
        if gt(dev, plim):
            return labels.PRICE_OUTLIER
        if gt(r.volume, vlim):
            return labels.VOLUME_SPIKE
        return labels.NORMAL

    want = {(r.partition, r.offset) for r in rows if r.anomaly_flag is None or r.anomaly_flag != label(r)}
    assert got == want
