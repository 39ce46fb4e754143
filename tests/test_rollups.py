"""Bars, incidents, label audits and chart outlines, against plain Python over the same rows."""

import datetime as dt
import math
import os
import statistics
from collections import defaultdict

import pytest

from tradewatch.operators import incidents
from tradewatch.plans import batch, tables

UTC = dt.timezone.utc
LENGTHS = {"1 minute": 60, "1 hour": 3600, "1 day": 86400}


@pytest.fixture(scope="module")
def small(data_dir):
    return os.path.join(data_dir, "sf0.01")


def as_numbers(rows):
    """Rows without rounding errors, in a fixed order."""
    return sorted((tuple(float(f"{x:.9g}") if isinstance(x, float) else x for x in r) for r in rows), key=str)


def plain_bars(trades):
    groups = defaultdict(list)
    for t in trades:
        if t.ticker is not None and t.timestamp is not None:
            for size, seconds in LENGTHS.items():
                at = t.timestamp.replace(tzinfo=UTC).timestamp()
                groups[size, t.ticker, at // seconds * seconds].append(t)
    for (size, ticker, start), own in groups.items():
        prices = [t.price for t in sorted(own, key=lambda t: (t.timestamp, t.seq)) if t.price is not None]
        volumes = [t.volume for t in own if t.volume is not None]
        ends = (prices[0], max(prices), min(prices), prices[-1]) if prices else (None,) * 4
        stats = [f(v) if v else None for v in (prices, volumes) for f in (statistics.fmean, statistics.pstdev)]
        yield (size, ticker, start, len(own), *ends, sum(volumes) if volumes else None, *stats)


def close_to(got, want):
    return got == want or isinstance(got, float) and isinstance(want, (int, float)) and math.isclose(got, want, rel_tol=1e-9, abs_tol=1e-6)


def test_incidents(spark, small):
    points = [r for r in batch.rebuild_anomaly_points(spark, small).collect() if r.anomaly_flag in ("price_outlier", "volume_spike")]
    want, last = [], {}
    for r in sorted(points, key=lambda r: r._time):
        own = last.get(r.ticker)
        if own is None or r._time - own[-1]._time > dt.timedelta(minutes=5):
            own = last[r.ticker] = []
            want.append(own)
        own.append(r)
    rows = [(x[0].ticker, x[0]._time, x[-1]._time, sum(r.anomaly_flag == "price_outlier" for r in x), sum(r.anomaly_flag == "volume_spike" for r in x),
             min(r.price for r in x), max(r.price for r in x)) for x in want]
    assert len(rows) > 20 and as_numbers(map(tuple, batch.anomaly_incidents(spark, small).collect())) == as_numbers(rows)


def test_incidents_reach_over_hours_and_join_at_exactly_the_gap(spark):
    start = dt.datetime(2025, 1, 6, 23, 50, tzinfo=UTC)
    minutes = [0, 5, 10, 15, 20, 25.1, 26]
    rows = [("T", start + dt.timedelta(minutes=m), "price_outlier", float(i)) for i, m in enumerate(minutes)] + [(None, start, "volume_spike", None)]
    found = incidents.gather(spark.createDataFrame(rows, "ticker string, _time timestamp, anomaly_flag string, price double"))
    assert as_numbers((r.ticker, r.price_outliers, r.volume_spikes, r.low_price, r.high_price) for r in found.collect()) == as_numbers(
        [("T", 5, 0, 0.0, 4.0), ("T", 2, 0, 5.0, 6.0), (None, 0, 1, None, None)])


def test_label_audit(spark, small):
    right = {(r.partition, r.offset): r.anomaly_flag for r in batch.flag_message_history(spark, small).collect()}
    writes = defaultdict(list)
    for w in tables.table(spark, small, tables.LABEL_WRITES).collect():
        writes[w.source_partition, w.source_offset].append((w.write_seq, w.anomaly_flag))
    want = []
    for at in right.keys() | writes.keys():
        own = sorted(writes.get(at, []), key=lambda w: w[0])
        stored, flag = own[-1][1] if own else None, right.get(at)
        problem = "stray" if flag is None else "missing" if not own else "wrong" if stored != flag else "repeated" if len(own) > 1 else None
        if problem:
            want.append((*at, problem, stored, flag, len(own)))
    assert {r[2] for r in want} == {"stray", "missing", "wrong", "repeated"}
    assert as_numbers(map(tuple, batch.audit_stored_labels(spark, small).collect())) == as_numbers(want)


@pytest.mark.parametrize("width", [7, 1000])
def test_chart_outline(spark, small, width):
    start, end = dt.datetime(2026, 3, 2, 1, tzinfo=UTC), dt.datetime(2026, 3, 2, 23, 30, tzinfo=UTC)
    columns = defaultdict(list)
    for r in batch.price_series_between(spark, small, start, end).collect():
        passed = (r._time.astimezone(UTC) - start) // dt.timedelta(microseconds=1)
        columns[r.event_type, r.ticker, passed * width // ((end - start) // dt.timedelta(microseconds=1))].append((r._time, r._value))
    want = []
    for (side, ticker, column), own in columns.items():
        shown = {min(own), max(own), min(own, key=lambda p: (p[1], p[0])), min(own, key=lambda p: (-p[1], p[0]))}
        want += [(side, ticker, *p, column) for p in shown]
    assert want and as_numbers(map(tuple, batch.price_chart_outline(spark, small, start, end, width).collect())) == as_numbers(want)


def test_rebuilding_points_again_changes_nothing(spark, small, scratch):
    first = batch.rebuild_anomaly_points(spark, small, out=f"{scratch}/points")
    again = batch.rebuild_anomaly_points(spark, small, out=f"{scratch}/points")
    assert as_numbers(map(tuple, first.collect())) == as_numbers(map(tuple, again.collect())) != []
