"""Batch jobs against their plain-SQL statements, run in DuckDB on the same tables."""

import datetime as dt
import glob
import math
import os

import duckdb
import pytest

from tradewatch.plans import batch
from tradewatch.plans import expected_sql as Q

AS_OF = dt.datetime(2026, 3, 3, tzinfo=dt.timezone.utc)
RANGE = (dt.datetime(2026, 3, 2, 9, 30, tzinfo=dt.timezone.utc), dt.datetime(2026, 3, 2, 16, tzinfo=dt.timezone.utc))

JOBS = {
    "flag_trades": (batch.flag_trades, Q.FLAGGED_TRADES_BY_MINUTE),
    "flag_trades_floor_join": (batch.flag_trades_floor_join, Q.FLAGGED_TRADES_BY_MINUTE),
    "flag_trades_hourly": (batch.flag_trades_hourly, Q.FLAGGED_TRADES_BY_HOUR),
    "flag_trades_daily": (batch.flag_trades_daily, Q.FLAGGED_TRADES_BY_DAY),
    "flag_trades_integer_volume": (batch.flag_trades_integer_volume, Q.FLAGGED_TRADES_INTEGER_VOLUME),
    "window_stats": (batch.window_stats, Q.WINDOW_STATS),
    "window_stats_integer_volume": (batch.window_stats_integer_volume, Q.WINDOW_STATS_INTEGER_VOLUME),
    "score_late_trades": (batch.score_late_trades, Q.LATE_TRADES_SCORED),
    "trade_deviation_bounds": (batch.trade_deviation_bounds, Q.TRADE_DEVIATION_BOUNDS),
    "label_counts_by_ticker": (batch.label_counts_by_ticker, Q.LABEL_COUNTS_BY_TICKER),
    "label_counts_by_window": (batch.label_counts_by_window, Q.LABEL_COUNTS_BY_WINDOW),
    "label_rate_by_ticker_hour": (batch.label_rate_by_ticker_hour, Q.LABEL_RATE_BY_TICKER_HOUR),
    "backfill_trade_points": (batch.backfill_trade_points, Q.TRADE_POINTS_FROM_LOG),
    "backfill_anomaly_points": (batch.backfill_anomaly_points, Q.ANOMALY_POINTS_FROM_LOG),
    "upsert_points": (batch.upsert_points, Q.MERGED_TRADE_POINTS),
    "trade_field_rows": (batch.trade_field_rows, Q.TRADE_FIELD_ROWS),
    "anomaly_field_rows": (batch.anomaly_field_rows, Q.ANOMALY_FIELD_ROWS),
    "union_measurements": (batch.union_measurements, Q.UNION_MEASUREMENTS),
    "buy_price_series": (lambda s, f: batch.buy_price_series(s, f, as_of=AS_OF), Q.RECENT_BUY_PRICES),
    "sell_price_series": (lambda s, f: batch.sell_price_series(s, f, as_of=AS_OF), Q.RECENT_SELL_PRICES),
    "price_series_between": (lambda s, f: batch.price_series_between(s, f, *RANGE), Q.PRICES_IN_SAVED_RANGE),
    "anomaly_table": (lambda s, f: batch.anomaly_table(s, f, as_of=AS_OF), Q.RECENT_ANOMALY_TABLE),
    "anomaly_table_count": (lambda s, f: batch.anomaly_table_count(s, f, as_of=AS_OF), Q.RECENT_ANOMALY_TABLE_COUNT),
    "true_anomalies_table": (lambda s, f: batch.true_anomalies_table(s, f, as_of=AS_OF), Q.RECENT_TRUE_ANOMALIES),
}


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.astimezone()
        return v.timestamp()
    return v


def _sorted(rows):
    rows = [tuple(_norm(x) for x in r) for r in rows]
    return sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))


def _duckdb(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for p in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(p)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{p}')")
    return con


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_dir):
    folder = os.path.join(data_dir, request.param)
    return folder, _duckdb(folder)


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_sql(spark, tables, name):
    folder, con = tables
    job, sql = JOBS[name]
    got = _sorted(job(spark, folder).collect())
    want = _sorted(con.execute(sql).fetchall())
    assert len(got) == len(want)
    assert got == want
