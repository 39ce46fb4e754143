"""Window statistics and labels on hand-built windows with known answers."""

import pytest
from pyspark.sql import functions as F

from tradewatch.operators import detection
from tradewatch.schemas import TRADE_COLUMNS
from tests.helpers import at, case_rows, trades_df

COLUMNS = ["seq"] + TRADE_COLUMNS

# (name, prices, volumes, avg_price, price_std, avg_volume, vol_std, label of last trade)
CASES = [
    ("HIGH", [100] * 5 + [106], [100] * 6, 101, 2.236068, 100, 0, "price_outlier"),
    ("LOW", [100] * 5 + [94], [100] * 6, 99, 2.236068, 100, 0, "price_outlier"),
    ("SPIKE", [100] * 6, [100] * 5 + [700], 100, 0, 200, 223.606798, "volume_spike"),
    ("DIP", [100] * 6, [700] * 5 + [100], 100, 0, 600, 223.606798, "normal"),
    ("BOTH", [100] * 5 + [106], [100] * 5 + [700], 101, 2.236068, 200, 223.606798, "price_outlier"),
    ("EDGE", [100] * 4 + [105], [100] * 5, 101, 2, 100, 0, "normal"),
    ("ONE", [100], [100], 100, 0, 100, 0, "normal"),
    ("POP", [99, 100, 100, 100, 101, 104], [100] * 6, 100.666667, 1.598611, 100, 0, "price_outlier"),
    ("FRAC", [100, 100], [10, 11], 100, 0, 10.5, 0.5, "normal"),
    ("NULLP", [100] * 5 + [None], [100] * 5 + [700], 100, 0, 200, 223.606798, "volume_spike"),
    ("NULLS", [None], [None], None, None, None, None, "normal"),
]


def _approx(a, b):
    return (a is None and b is None) or (a is not None and b is not None and abs(a - b) < 1e-5)


@pytest.fixture(scope="module")
def flagged(spark):
    rows = []
    for name, prices, volumes, *_ in CASES:
        rows += case_rows(name, [None if p is None else float(p) for p in prices], volumes)
    rows.append((None, 100.0, 100, "buy", "100001", at(0)))
    return detection.flag_trades(trades_df(spark, rows), COLUMNS).collect()


@pytest.mark.parametrize("case", CASES, ids=[c[0] for c in CASES])
def test_exact_cases(flagged, case):
    name, prices, _, avg_p, std_p, avg_v, std_v, label = case
    rows = sorted((r for r in flagged if r.ticker == name), key=lambda r: r.timestamp)
    assert len(rows) == len(prices)
    last = rows[-1]
    assert _approx(last.avg_price, avg_p)
    assert _approx(last.price_std, std_p)
    assert _approx(last.avg_volume, avg_v)
    assert _approx(last.vol_std, std_v)
    assert last.anomaly_flag == label
    assert all(r.anomaly_flag == "normal" for r in rows[:-1])


def test_null_ticker_has_no_row(flagged):
    assert not [r for r in flagged if r.ticker is None]


def test_integer_volume_statistics(spark):
    rows = case_rows("FRAC", [100.0, 100.0], [10, 11]) + case_rows("SPIKE", [100.0] * 6, [100] * 5 + [700])
    out = detection.flag_trades(trades_df(spark, rows), COLUMNS, integer_volume=True).collect()
    frac = sorted((r for r in out if r.ticker == "FRAC"), key=lambda r: r.timestamp)
    assert (frac[-1].avg_volume, frac[-1].vol_std, frac[-1].anomaly_flag) == (10.0, 0.0, "volume_spike")
    spike = [r for r in out if r.ticker == "SPIKE"][0]
    assert (spike.avg_volume, spike.vol_std) == (200.0, 223.0)


def test_windows_are_epoch_aligned_and_half_open(spark):
    # 10:00:59.999 and 10:01:00.000 fall in different one-minute windows.
    rows = [
        ("T", 100.0, 10, "buy", "1", at(59.999)),
        ("T", 200.0, 10, "sell", "1", at(60)),
    ]
    stats = detection.window_stats(trades_df(spark, rows, seq=False)).orderBy("window_start").collect()
    assert [s.avg_price for s in stats] == [100.0, 200.0]
    assert [s.window_start.timestamp() for s in stats] == [at(0).timestamp(), at(60).timestamp()]


def test_floor_join_matches_tumbling_window(spark):
    rows = case_rows("A", [100.0, 101.0, 130.0], [5, 6, 7]) + case_rows("B", [10.0, 11.0], [1, 2], start=61)
    df = trades_df(spark, rows)
    a = detection.flag_trades(df, COLUMNS).orderBy("seq").collect()
    b = detection.flag_trades(df, COLUMNS, floor_join=True).orderBy("seq").collect()
    assert a == b


def test_wider_windows_pool_more_trades(spark):
    rows = case_rows("A", [100.0] * 3, [10] * 3) + case_rows("A", [200.0] * 3, [10] * 3, start=600)
    df = trades_df(spark, rows)
    minute = {r.avg_price for r in detection.flag_trades(df, COLUMNS).collect()}
    hour = {r.avg_price for r in detection.flag_trades(df, COLUMNS, size="1 hour").collect()}
    assert minute == {100.0, 200.0} and hour == {150.0}


def test_label_counts(spark):
    rows = case_rows("HIGH", [100.0] * 5 + [106.0], [100] * 6)
    counts = detection.label_counts(detection.flag_trades(trades_df(spark, rows), COLUMNS), ["ticker"])
    got = {(r.ticker, r.anomaly_flag): r.trades for r in counts.collect()}
    assert got == {("HIGH", "normal"): 5, ("HIGH", "price_outlier"): 1}


def test_deviation_bounds(spark):
    rows = case_rows("EDGE", [100.0] * 4 + [105.0], [100] * 5)
    flagged = detection.flag_trades(trades_df(spark, rows), COLUMNS)
    last = detection.deviation_bounds(flagged).orderBy(F.col("timestamp").desc()).first()
    assert abs(last.price_deviation - 4.0) < 1e-9 and abs(last.price_limit - 4.0) < 1e-9
    assert last.volume_limit == 100.0 and last.anomaly_flag == "normal"


def test_large_summary_is_joined_without_broadcast(spark):
    # Forcing the shuffled join path gives the same rows as the broadcast one.
    rows = case_rows("A", [100.0, 101.0, 130.0], [5, 6, 7]) + case_rows("B", [10.0, 11.0], [1, 2], start=61)
    keyed = detection.keyed_trades(trades_df(spark, rows), detection.window_start(F.col("timestamp")))
    stats = detection.stats_of(keyed)
    from tradewatch.operators.joins import join_summary

    small = join_summary(keyed, stats, detection.WINDOW_KEYS).orderBy("seq").collect()
    big = join_summary(keyed, stats, detection.WINDOW_KEYS, max_broadcast_bytes=0).orderBy("seq").collect()
    assert small == big


def _python_flags(rows, size_seconds):
    """Labels computed directly: population statistics per ticker and window."""
    import math as m

    groups = {}
    for r in rows:
        seq, ticker, price, volume, ts = r[0], r[1], r[2], r[3], r[6]
        if ticker is None or ts is None:
            continue
        start = m.floor(ts.timestamp() / size_seconds) * size_seconds
        groups.setdefault((ticker, start), []).append(r)

    def stats(xs):
        xs = [x for x in xs if x is not None]
        if not xs:
            return None, None
        mean = sum(xs) / len(xs)
        return mean, m.sqrt(sum((x - mean) ** 2 for x in xs) / len(xs))

    out = {}
    for members in groups.values():
        ap, sp = stats([r[2] for r in members])
        av, sv = stats([r[3] for r in members])
        for r in members:
            price, volume = r[2], r[3]
            if None not in (price, ap, sp) and abs(price - ap) > 2 * sp:
                label = "price_outlier"
            elif None not in (volume, av, sv) and volume > av + 2 * sv:
                label = "volume_spike"
            else:
                label = "normal"
            out[r[0]] = (ap, sp, av, sv, label)
    return out


@pytest.mark.parametrize("seed, size, seconds", [(1, "1 minute", 60), (2, "1 minute", 60), (3, "1 hour", 3600)])
def test_detection_matches_python(spark, seed, size, seconds):
    import random

    rnd = random.Random(seed)
    rows = []
    for i in range(400):
        ticker = rnd.choice(["A", "B", "C", None]) if rnd.random() < 0.97 else None
        price = None if rnd.random() < 0.05 else round(rnd.gauss(100, 3), 2)
        volume = None if rnd.random() < 0.05 else rnd.choice([rnd.randint(10, 200), rnd.randint(900, 5000)])
        t = None if rnd.random() < 0.02 else at(rnd.uniform(-200, 400))
        rows.append((i, ticker, price, volume, "buy", "1", t))
    rows += [(400 + j,) + rows[j][1:] for j in range(20)]  # repeated trades
    df = spark.createDataFrame(rows, "seq long, " + ", ".join(
        ["ticker string", "price double", "volume int", "event_type string", "trader_id string", "timestamp timestamp"]))
    got = {r.seq: r for r in detection.flag_trades(df, COLUMNS, size=size).collect()}
    want = _python_flags(rows, seconds)
    assert got.keys() == want.keys()
    for seq, (ap, sp, av, sv, label) in want.items():
        g = got[seq]
        for a, b in [(g.avg_price, ap), (g.price_std, sp), (g.avg_volume, av), (g.vol_std, sv)]:
            assert _approx(a, b), seq
        if g.anomaly_flag != label:
            # Only a value on its threshold may be labelled either way.
            price_gap = None if None in (g.price, ap, sp) else abs(abs(g.price - ap) - 2 * sp)
            vol_gap = None if None in (g.volume, av, sv) else abs(g.volume - (av + 2 * sv))
            assert min(x for x in (price_gap, vol_gap, 1.0) if x is not None) < 1e-9, seq
