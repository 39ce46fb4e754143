"""Plain-SQL statements of what the batch jobs return, for checking them.

Each constant is standard SQL (DuckDB dialect) over the tables registered as
views under their own names. They state the results without any of the
jobs' physical choices, so tests compare the Spark jobs against them.
"""

from __future__ import annotations


def _window_start(width: str) -> str:
    return f"time_bucket(INTERVAL '{width}', \"timestamp\")"


_LABEL = """CASE WHEN abs(t.price - s.avg_price) > 2 * s.price_std THEN 'price_outlier'
            WHEN t.volume > s.avg_volume + 2 * s.vol_std THEN 'volume_spike'
            ELSE 'normal' END"""

_REAL_STATS = """avg(price) AS avg_price, stddev_pop(price) AS price_std,
           avg(volume) AS avg_volume, stddev_pop(volume) AS vol_std"""

_INTEGER_STATS = """avg(price) AS avg_price, stddev_pop(price) AS price_std,
           CAST(sum(volume::HUGEINT) // count(volume) AS DOUBLE) AS avg_volume,
           floor(sqrt(CAST((sum(volume::HUGEINT * volume) - (sum(volume::HUGEINT) * sum(volume::HUGEINT)) // count(volume)) // count(volume) AS DOUBLE))) AS vol_std"""


def _keyed(width: str, table: str = "trade_log") -> str:
    return f"""t AS (
    SELECT *, {_window_start(width)} AS window_start
    FROM {table} WHERE ticker IS NOT NULL AND "timestamp" IS NOT NULL)"""


def _ids(ids: list[str], alias: str = "t") -> str:
    return ", ".join(f'{alias}."{c}"' for c in ids)


def _stats(width: str, integer_volume: bool = False) -> str:
    aggs = _INTEGER_STATS if integer_volume else _REAL_STATS
    return f"""WITH {_keyed(width)}
SELECT ticker, window_start,
           {aggs}
FROM t GROUP BY ticker, window_start"""


def flagged_trades(width: str, integer_volume: bool = False, table: str = "trade_log",
                   ids: list[str] = ("seq",)) -> str:
    """Every trade of ``table`` with its window's statistics and label."""
    aggs = _INTEGER_STATS if integer_volume else _REAL_STATS
    return f"""WITH {_keyed(width, table)},
s AS (SELECT ticker, window_start,
           {aggs}
      FROM t GROUP BY ticker, window_start)
SELECT {_ids(ids)}, t.ticker, t.price, t.volume, t.event_type, t.trader_id, t."timestamp",
       s.avg_price, s.price_std, s.avg_volume, s.vol_std,
       {_LABEL} AS anomaly_flag
FROM t JOIN s ON t.ticker = s.ticker AND t.window_start = s.window_start"""


WINDOW_STATS = _stats("1 minute")
WINDOW_STATS_INTEGER_VOLUME = _stats("1 minute", integer_volume=True)
FLAGGED_TRADES_BY_MINUTE = flagged_trades("1 minute")
FLAGGED_TRADES_BY_HOUR = flagged_trades("1 hour")
FLAGGED_TRADES_BY_DAY = flagged_trades("1 day")
FLAGGED_TRADES_INTEGER_VOLUME = flagged_trades("1 minute", integer_volume=True)

TRADE_DEVIATION_BOUNDS = f"""WITH f AS ({FLAGGED_TRADES_BY_MINUTE})
SELECT seq, ticker, "timestamp", abs(price - avg_price) AS price_deviation,
       2 * price_std AS price_limit, avg_volume + 2 * vol_std AS volume_limit, anomaly_flag
FROM f"""

LABEL_COUNTS_BY_TICKER = f"""WITH f AS ({FLAGGED_TRADES_BY_MINUTE})
SELECT ticker, anomaly_flag, count(*) AS trades FROM f GROUP BY ticker, anomaly_flag"""

LABEL_RATE_BY_TICKER_HOUR = f"""WITH f AS ({FLAGGED_TRADES_BY_MINUTE}),
c AS (SELECT ticker, {_window_start('1 hour')} AS period_start, count(*) AS trades,
             count(*) FILTER (WHERE anomaly_flag = 'price_outlier') AS price_outliers,
             count(*) FILTER (WHERE anomaly_flag = 'volume_spike') AS volume_spikes
      FROM f GROUP BY ALL)
SELECT *, price_outliers / trades AS outlier_share, volume_spikes / trades AS spike_share FROM c"""

LABEL_COUNTS_BY_WINDOW = f"""SELECT '1 minute' AS window_size, anomaly_flag, count(*) AS trades
FROM ({FLAGGED_TRADES_BY_MINUTE}) GROUP BY anomaly_flag
UNION ALL
SELECT '1 hour', anomaly_flag, count(*) FROM ({FLAGGED_TRADES_BY_HOUR}) GROUP BY anomaly_flag
UNION ALL
SELECT '1 day', anomaly_flag, count(*) FROM ({FLAGGED_TRADES_BY_DAY}) GROUP BY anomaly_flag"""

def late_trades_scored(table: str = "trade_log", arrival: str = "received_at",
                       ids: list[str] = ("seq",)) -> str:
    """Late trades of ``table`` labelled against their window's on-time statistics."""
    return f"""WITH {_keyed('1 minute', table)},
w AS (
    SELECT *,
           max("timestamp") OVER (ORDER BY epoch_us({arrival})
               RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL '5 seconds' AS watermark
    FROM t),
m AS (SELECT *, coalesce(window_start + INTERVAL '1 minute' <= watermark, false) AS late FROM w),
s AS (SELECT ticker, window_start, {_REAL_STATS}
      FROM m WHERE NOT late GROUP BY ticker, window_start)
SELECT {_ids(ids)}, t.ticker, t.price, t.volume, t.event_type, t.trader_id, t."timestamp",
       s.avg_price, s.price_std, s.avg_volume, s.vol_std,
       {_LABEL} AS anomaly_flag
FROM m t JOIN s ON t.ticker = s.ticker AND t.window_start = s.window_start
WHERE t.late"""


LATE_TRADES_SCORED = late_trades_scored()

MERGED_TRADE_POINTS = """SELECT "_time", ticker, event_type,
       arg_max(price, CASE WHEN price IS NOT NULL THEN write_seq END) AS price,
       arg_max(volume, CASE WHEN volume IS NOT NULL THEN write_seq END) AS volume,
       max(write_seq) AS last_write_seq
FROM trade_points GROUP BY "_time", ticker, event_type"""

TRADE_FIELD_ROWS = f"""WITH m AS ({MERGED_TRADE_POINTS})
SELECT 'stock_events' AS "_measurement", "_time", ticker, event_type, 'price' AS "_field", price AS "_value"
FROM m WHERE price IS NOT NULL
UNION ALL
SELECT 'stock_events', "_time", ticker, event_type, 'volume', CAST(volume AS DOUBLE)
FROM m WHERE volume IS NOT NULL"""

ANOMALY_FIELD_ROWS = "\nUNION ALL\n".join(
    f"""SELECT write_seq, 'anomaly_events' AS "_measurement", "_time", ticker, event_type, anomaly_flag,
       '{f}' AS "_field", CAST({f} AS DOUBLE) AS "_value"
FROM anomaly_points WHERE {f} IS NOT NULL"""
    for f in ["price", "volume", "avg_price", "price_std", "avg_volume", "vol_std"]
)

UNION_MEASUREMENTS = """SELECT 'stock_events' AS "_measurement", write_seq, "_time", ticker, event_type,
       CAST(NULL AS VARCHAR) AS anomaly_flag, price, volume,
       CAST(NULL AS DOUBLE) AS avg_price, CAST(NULL AS DOUBLE) AS price_std,
       CAST(NULL AS DOUBLE) AS avg_volume, CAST(NULL AS DOUBLE) AS vol_std
FROM trade_points
UNION ALL
SELECT 'anomaly_events', write_seq, "_time", ticker, event_type, anomaly_flag, price, volume,
       avg_price, price_std, avg_volume, vol_std
FROM anomaly_points"""

TRADE_POINTS_FROM_LOG = """SELECT seq, "timestamp" AS "_time", ticker, event_type, price, CAST(volume AS BIGINT) AS volume
FROM trade_log
WHERE ticker IS NOT NULL AND event_type IS NOT NULL AND price IS NOT NULL
  AND volume IS NOT NULL AND "timestamp" IS NOT NULL"""

ANOMALY_POINTS_FROM_LOG = f"""WITH f AS ({FLAGGED_TRADES_BY_MINUTE})
SELECT seq, "timestamp" AS "_time", ticker, event_type, anomaly_flag, price,
       CAST(volume AS BIGINT) AS volume, coalesce(avg_price, 0.0) AS avg_price,
       coalesce(price_std, 0.0) AS price_std, coalesce(avg_volume, 0.0) AS avg_volume,
       coalesce(vol_std, 0.0) AS vol_std
FROM f WHERE price IS NOT NULL AND volume IS NOT NULL"""


def _range(column: str, start: str, end: str) -> str:
    return f"{column} >= TIMESTAMPTZ '{start}' AND {column} < TIMESTAMPTZ '{end}'"


def price_series(side: str, start: str, end: str) -> str:
    """Merged points of one side with a price in [start, end)."""
    return f"""WITH m AS ({MERGED_TRADE_POINTS})
SELECT "_time", price AS "_value", ticker FROM m
WHERE event_type = '{side}' AND price IS NOT NULL AND {_range('"_time"', start, end)}"""


def price_series_both(start: str, end: str) -> str:
    """Merged buy and sell points with a price in [start, end), with the side."""
    return f"""WITH m AS ({MERGED_TRADE_POINTS})
SELECT "_time", price AS "_value", ticker, event_type FROM m
WHERE event_type IN ('buy', 'sell') AND price IS NOT NULL AND {_range('"_time"', start, end)}"""


def anomaly_table(start: str, end: str) -> str:
    """Stored labelled points with a price in [start, end)."""
    return f"""SELECT "_time", ticker, event_type, anomaly_flag, price FROM anomaly_points
WHERE price IS NOT NULL AND {_range('"_time"', start, end)}"""


def anomaly_table_count(start: str, end: str) -> str:
    return f"SELECT count(*) AS row_count FROM ({anomaly_table(start, end)})"


def true_anomalies(start: str, end: str) -> str:
    return f"SELECT * FROM ({anomaly_table(start, end)}) WHERE anomaly_flag IN ('price_outlier', 'volume_spike')"


# The dashboard views over a fixed range: the 30 minutes before
# 2026-03-03 00:00 UTC, and the saved absolute range 09:30 to 16:00 UTC of
# 2026-03-02.
_RECENT_START = "2026-03-02 23:30:00+00"
_RECENT_END = "2026-03-03 00:00:00+00"
RECENT_BUY_PRICES = price_series("buy", _RECENT_START, _RECENT_END)
RECENT_SELL_PRICES = price_series("sell", _RECENT_START, _RECENT_END)
PRICES_IN_SAVED_RANGE = price_series_both("2026-03-02 09:30:00+00", "2026-03-02 16:00:00+00")
RECENT_ANOMALY_TABLE = anomaly_table(_RECENT_START, _RECENT_END)
RECENT_ANOMALY_TABLE_COUNT = anomaly_table_count(_RECENT_START, _RECENT_END)
RECENT_TRUE_ANOMALIES = true_anomalies(_RECENT_START, _RECENT_END)
