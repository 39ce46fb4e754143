"""The batch watermark against a brute-force one, and late-trade scoring."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from tradewatch.operators import detection, lateness
from tradewatch.schemas import TRADE_COLUMNS
from tests.helpers import at


def brute_watermark(rows, delay):
    """For each row: greatest event time among rows with strictly earlier arrival, minus delay."""
    out = {}
    for i, arr, ev in rows:
        earlier = [e for _, a, e in rows if a is not None and arr is not None and a < arr and e is not None]
        out[i] = max(earlier) - delay if earlier else None
    return out


def lateness_of(rows, delay=5.0, size="1 minute"):
    """{id: late} for the rows of ``(id, arrival, ts)``."""
    keyed = rows.where("ts is not null").withColumn("window_start", F.window("ts", size).start)
    marked = lateness.with_lateness(keyed, lateness.closing_times(rows, "arrival", "ts", [delay], size), "arrival")
    return {r.id: r.late for r in marked.collect()}


@pytest.mark.parametrize("seed", [1, 2, 3])
@pytest.mark.parametrize("seconds", [2, 60])
def test_lateness_matches_brute_force(spark, seed, seconds):
    rnd = random.Random(seed)
    rows = []
    for i in range(300):
        # Repeated arrivals share a watermark; some events lie exactly on a window's edge plus the delay.
        arrival = None if rnd.random() < 0.03 else at(rnd.randint(0, 40) * 0.5)
        event = None if rnd.random() < 0.05 else at(rnd.choice([rnd.randint(-30, 90), rnd.uniform(-30, 90)]))
        rows.append((i, arrival, event))
    df = spark.createDataFrame(rows, "id long, arrival timestamp, ts timestamp")
    got = lateness_of(df, 5.0, f"{seconds} seconds")
    marks = brute_watermark(rows, dt.timedelta(seconds=5))
    want = {}
    for i, _, event in rows:
        if event is not None:
            end = (event.timestamp() // seconds + 1) * seconds
            want[i] = marks[i] is not None and end <= marks[i].timestamp()
    assert got == want
    assert 0 < sum(want.values()) < len(want)


def test_late_trade_scored_against_on_time_statistics(spark):
    # The arrival order of the stream sequence: trade 9 arrives after the
    # first window closed and is scored against the stored mean of 101.
    seq = [
        (1, 0, 100.0, 0), (2, 10, 100.0, 1), (3, 20, 100.0, 2), (4, 30, 100.0, 3),
        (5, 64, 100.0, 4), (6, 40, 100.0, 5), (7, 59.999, 106.0, 6), (8, 66, 100.0, 7),
        (9, 50, 200.0, 8), (10, 600, 100.0, 9),
    ]
    rows = [(i, "T", p, 10, "buy", "1", at(t), at(1000 + a)) for i, t, p, a in seq]
    df = spark.createDataFrame(
        rows, "seq long, ticker string, price double, volume int, event_type string, trader_id string, "
              "timestamp timestamp, received_at timestamp",
    )
    out = detection.score_late(df, ["seq"] + TRADE_COLUMNS, arrival="received_at").collect()
    assert [(r.seq, r.anomaly_flag) for r in out] == [(9, "price_outlier")]
    assert abs(out[0].avg_price - 101.0) < 1e-9


def test_null_arrival_is_never_late(spark):
    rows = [(1, at(0), at(400)), (2, None, at(20)), (3, at(1), at(30)), (4, None, at(9000)), (5, at(2), at(365))]
    df = spark.createDataFrame(rows, "id long, arrival timestamp, ts timestamp")
    assert lateness_of(df) == {1: False, 2: False, 3: True, 4: False, 5: False}


def test_rows_of_one_instant_do_not_close_each_others_windows(spark):
    rows = [(i, at(1), at(60 * i)) for i in range(200)] + [(1000, at(0), at(50)), (1001, at(2), at(0))]
    df = spark.createDataFrame(rows, "id long, arrival timestamp, ts timestamp")
    got = lateness_of(df)
    assert [i for i, late in got.items() if late] == [1001]


def test_late_counts_by_delay(spark):
    rows = [("T", at(0), at(0)), (None, at(1), at(130)), ("T", at(2), at(10)), ("T", at(3), at(70)), ("T", at(4), None)]
    df = spark.createDataFrame(rows, "ticker string, arrival timestamp, timestamp timestamp")
    got = {tuple(r) for r in detection.late_counts(df, "arrival", (5, 60, 600)).collect()}
    assert got == {(5, 3, 2), (60, 3, 1), (600, 3, 0)}
    empty = detection.late_counts(df.limit(0), "arrival", (5, 60)).collect()
    assert {tuple(r) for r in empty} == {(5, 0, 0), (60, 0, 0)}
