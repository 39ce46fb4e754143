"""Batch jobs: detection over the trade archive and the topics, points and views.

Each job takes a session and the folder holding the tables, and returns a
DataFrame; jobs that store points or quarantine rows write them under the
session's shared work folder and return what was stored.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewatch.config import DEFAULTS, run_folder
from tradewatch.functions import encode
from tradewatch.operators import detection, incidents, points, rollups, views
from tradewatch.operators.positions import group_lag
from tradewatch.plans import tables
from tradewatch.schemas import FLAGGED_COLUMNS, STAT_COLUMNS, TRADE_COLUMNS
from tradewatch.sources import store, topics
from tradewatch.sources.versions import VersionedTable

LOG_COLUMNS = ["seq"] + TRADE_COLUMNS
MESSAGE_COLUMNS = ["partition", "offset"] + TRADE_COLUMNS
# Event-time end of the test day; the dashboard views default to it in tests.
LOOKBACK = dt.timedelta(minutes=DEFAULTS.lookback_minutes)


def _log(spark, folder):
    return tables.table(spark, folder, tables.TRADE_LOG)


# Detection over the trade archive

def window_stats(spark: SparkSession, folder: str, size: str = DEFAULTS.window,
                 integer_volume: bool = False) -> DataFrame:
    """Per ticker and window: mean and population deviation of price and volume."""
    return detection.window_stats(_log(spark, folder), size, integer_volume)


def window_stats_integer_volume(spark, folder):
    """Window statistics with volume mean and deviation truncated to integers."""
    return window_stats(spark, folder, integer_volume=True)


def flag_trades(spark: SparkSession, folder: str, size: str = DEFAULTS.window,
                integer_volume: bool = False, floor_join: bool = False) -> DataFrame:
    """Every archived trade with its window's statistics and label."""
    return detection.flag_trades(_log(spark, folder), LOG_COLUMNS, size, integer_volume, floor_join)


def flag_trades_floor_join(spark, folder):
    """Detection keyed by the trade time truncated to the minute."""
    return flag_trades(spark, folder, floor_join=True)


def flag_trades_hourly(spark, folder):
    """Detection with one-hour windows, for sparse tickers."""
    return flag_trades(spark, folder, size="1 hour")


def flag_trades_daily(spark, folder):
    """Detection with one-day windows, for very sparse data."""
    return flag_trades(spark, folder, size="1 day")


def flag_trades_integer_volume(spark, folder):
    """Detection with volume statistics truncated to integers before the tests."""
    return flag_trades(spark, folder, integer_volume=True)


def trade_deviation_bounds(spark, folder):
    """Each trade's distance from its window mean price and both thresholds."""
    return detection.deviation_bounds(flag_trades(spark, folder))


def label_counts_by_ticker(spark, folder):
    """Trades per ticker and label under one-minute detection."""
    return detection.label_counts(flag_trades(spark, folder), ["ticker"])


def label_rate_by_ticker_hour(spark, folder):
    """How often each ticker trips the tests per UTC hour under one-minute detection."""
    return detection.label_rates(flag_trades(spark, folder), "1 hour")


def label_counts_by_window(spark, folder, sizes=rollups.SIZES):
    """Label totals for several window sizes, to choose one that suits the data.

    Hours and days get their statistics from the minutes' bars, which are stored once.
    """
    log = _log(spark, folder)
    return rollups.label_counts_by_size(log, store.stored(rollups.minute_bars(log), "minute-bars"), sizes)


def score_late_trades(spark, folder):
    """Archived trades a live stream would drop as late, labelled against the
    statistics of their window's on-time trades."""
    return detection.score_late(_log(spark, folder), LOG_COLUMNS, arrival="received_at")


# Decoding the topics

def _trade_messages(spark, folder):
    return topics.read_topic(spark, tables.trade_topic(folder))


def _anomaly_messages(spark, folder):
    return topics.read_topic(spark, tables.anomaly_topic(folder))


def decode_trade_messages(spark, folder):
    """The trade topic as typed trades keyed by partition and offset."""
    return topics.decode_trade_messages(_trade_messages(spark, folder)).select(*MESSAGE_COLUMNS)


def _quarantined(spark, rejects: DataFrame, out: str | None) -> DataFrame:
    out = out or run_folder(spark, "quarantine")
    store.write_quarantine(rejects, out)
    return spark.read.schema(rejects.schema).parquet(out)


def quarantine_trade_messages(spark, folder, out: str | None = None):
    """Rejected trade messages with the reason, stored in a quarantine table;
    accepted ones are the trades."""
    split = topics.split_trade_messages(_trade_messages(spark, folder))
    return _quarantined(spark, topics.rejects(split), out)


def raw_message_fields(spark, folder):
    """Each top-level key of each trade message with its raw JSON value."""
    return topics.message_fields(_trade_messages(spark, folder))


def scan_declared_columns(spark, folder):
    """The connector smoke check: a one-column table ``msg`` over the trade topic."""
    return topics.declared_columns(_trade_messages(spark, folder), "msg string")


def decode_flagged_messages(spark, folder):
    """The labelled topic as typed labelled trades."""
    return topics.decode_flagged_messages(_anomaly_messages(spark, folder)).select(
        "partition", "offset", *FLAGGED_COLUMNS
    )


def quarantine_anomaly_messages(spark, folder, out: str | None = None):
    """Labelled messages the point writer cannot store, with the reason, stored
    in a quarantine table."""
    split = topics.split_flagged_messages(_anomaly_messages(spark, folder))
    return _quarantined(spark, topics.rejects(split), out)


def check_flagged_labels(spark, folder):
    """Labelled messages whose stored label disagrees with one recomputed from
    the statistics they carry."""
    from tradewatch.functions.labels import classify

    d = topics.decode_flagged_messages(_anomaly_messages(spark, folder))
    d = d.withColumn("recomputed_flag", classify())
    return d.where(
        F.col("anomaly_flag").isNull() | (F.col("anomaly_flag") != F.col("recomputed_flag"))
    ).select("partition", "offset", "ticker", F.col("anomaly_flag").alias("stored_flag"), "recomputed_flag")


def _decoded_trades(spark, folder):
    """Decoded trade messages, stored once.

    Detection reads its input twice (statistics, then the join back), and
    parsing JSON costs far more than reading the typed columns back.
    """
    return store.stored(topics.decode_trade_messages(_trade_messages(spark, folder)), "decoded-trades")


def flag_message_history(spark, folder, size: str = DEFAULTS.window):
    """Every decodable trade message labelled against its one-minute window."""
    return detection.flag_trades(_decoded_trades(spark, folder), MESSAGE_COLUMNS, size)


def score_late_messages(spark, folder):
    """Trade messages a live stream drops as late (by arrival order on the
    topic), labelled against the on-time statistics of their window."""
    return detection.score_late(_decoded_trades(spark, folder), MESSAGE_COLUMNS, arrival="arrival")


def live_label_corrections(spark, folder):
    """Trades of the topic whose live label is missing or wrong once late trades
    count in their window, with the corrected label and its statistics."""
    columns = ["partition", "offset", "ticker", "timestamp"]
    return detection.label_corrections(_decoded_trades(spark, folder), columns, arrival="arrival")


def late_trades_by_delay(spark, folder, delays=(5, 60, 600, 3600)):
    """How many of the topic's trades a live stream drops as late under each
    watermark delay (in seconds), to choose the delay."""
    return detection.late_counts(_decoded_trades(spark, folder), "arrival", delays)


# Encoding

# Partitions of a Parquet topic written here; a Kafka topic has its own.
TOPIC_PARTITIONS = 8


def publish_trades(spark, folder, topic: topics.Topic | None = None):
    """Publishes archived trades to a topic as the producer's JSON trade
    messages, and returns them by ``seq``. The default topic is a new one."""
    log = _log(spark, folder)
    value = encode.json_object([
        ("ticker", F.col("ticker")),
        ("price", F.col("price")),
        ("volume", F.col("volume")),
        ("event_type", F.col("event_type")),
        ("trader_id", F.col("trader_id")),
        ("timestamp", encode.format_utc(F.col("timestamp"), encode.ISO_T_FORMAT)),
    ])
    messages = store.stored(log.select("seq", value.alias("value")), "trade-messages")
    topics.write_topic(spark, messages, topic or topics.Topic(run_folder(spark, "stock_events")), TOPIC_PARTITIONS)
    return messages


def flagged_json(flagged: DataFrame) -> DataFrame:
    """Labelled trades as the detection sink's eleven-key JSON messages."""
    value = encode.json_object(
        [(c, F.col(c)) for c in ["ticker", "price", "volume", "event_type", "trader_id"]]
        + [("timestamp", encode.format_utc(F.col("timestamp"), encode.ISO_SPACE_FORMAT))]
        + [(c, F.col(c)) for c in STAT_COLUMNS + ["anomaly_flag"]]
    )
    return flagged.select("seq", value.alias("value"))


def encode_flagged_json(spark, folder, topic: topics.Topic | None = None):
    """Publishes labelled archive trades to the labelled topic, spread evenly,
    and returns the messages by ``seq``. The default topic is a new one."""
    messages = store.stored(flagged_json(flag_trades(spark, folder)), "labelled-messages")
    topic = topic or topics.Topic(run_folder(spark, "stock_anomalies"), "stock_anomalies")
    topics.write_topic(spark, messages, topic, TOPIC_PARTITIONS, round_robin=True)
    return messages


# Points

def backfill_trade_points(spark, folder, out: str | None = None):
    """Stores complete archived trades as stock_events points (by UTC date)
    and returns the stored points; incomplete trades go to quarantine."""
    log = _log(spark, folder)
    ok = points.complete(log, ["ticker", "event_type", "price", "volume", "timestamp"])
    out = out or run_folder(spark, "trade_points")
    pts = points.trade_points(log.where(ok), keep=["seq"])
    store.write_points(pts, f"{out}/points")
    store.write_quarantine(log.where(~ok), f"{out}/rejected")
    return store.read_points(spark, f"{out}/points", schema=pts.schema)


def backfill_anomaly_points(spark, folder, out: str | None = None):
    """Stores labelled archive trades with price and volume as anomaly_events
    points (by UTC date) and returns the stored points."""
    flagged = flag_trades(spark, folder)
    ok = F.col("price").isNotNull() & F.col("volume").isNotNull()
    out = out or run_folder(spark, "anomaly_points")
    pts = points.anomaly_points(flagged.where(ok), F.col("timestamp"), keep=["seq"])
    store.write_points(pts, f"{out}/points")
    store.write_quarantine(flagged.where(~ok), f"{out}/rejected")
    return store.read_points(spark, f"{out}/points", schema=pts.schema)


def labelled_trades(messages: DataFrame) -> DataFrame:
    """One anomaly_events point per trade of the labelled topic.

    A detection job that was submitted twice labels trades twice. Messages whose
    six trade columns agree, NULL trader ids included, are one trade; its latest
    message gives the whole point. Rejected messages and those without a time
    give none.
    """
    accepted = topics.accepted(topics.split_flagged_messages(messages))
    latest = F.struct("arrival", "partition", "offset", *STAT_COLUMNS, "anomaly_flag")
    trades = accepted.where(F.col("timestamp").isNotNull()).groupBy(*TRADE_COLUMNS).agg(
        F.max_by(latest, F.struct("arrival", "partition", "offset")).alias("latest")
    )
    return points.anomaly_points(trades.select(*TRADE_COLUMNS, "latest.*"), F.col("timestamp"), keep=["partition", "offset"])


def rebuild_anomaly_points(spark, folder, out: str | None = None):
    """Replaces the stored labelled points by one point per trade of the labelled topic, and returns them.

    The points are a versioned table at ``out``: readers see the old points until the new
    ones are complete. Running the job again leaves the same points.
    """
    table = VersionedTable(spark, out or run_folder(spark, "rebuilt_points"))
    pts = labelled_trades(_anomaly_messages(spark, folder))
    before = table.current()
    dated = pts.withColumn(store.DATE_COLUMN, store.utc_date(F.col("_time")))
    after = table.commit(before, table.write(dated, store.DATE_COLUMN), before.notes)
    return table.read(pts.schema, at=after)


def _trade_points(spark, folder):
    return tables.table(spark, folder, tables.TRADE_POINTS)


def _anomaly_points(spark, folder):
    return tables.table(spark, folder, tables.ANOMALY_POINTS)


def upsert_points(spark, folder):
    """Rewritten stock_events points merged: later non-NULL field values win."""
    merged = points.upsert(_trade_points(spark, folder))
    return merged.select("_time", "ticker", "event_type", "price", "volume", "last_write_seq")


def trade_field_rows(spark, folder):
    """Merged stock_events points as the dashboard reads them: one row per field."""
    merged = points.upsert(_trade_points(spark, folder))
    return points.field_rows(merged, points.TRADE_MEASUREMENT, ["_time", "ticker", "event_type"], points.TRADE_FIELDS)


def anomaly_field_rows(spark, folder):
    """anomaly_events writes as field rows, one per write and non-NULL field."""
    ids = ["write_seq", "_time", "ticker", "event_type", "anomaly_flag"]
    rows = points.field_rows(_anomaly_points(spark, folder), points.ANOMALY_MEASUREMENT, ids, points.ANOMALY_FIELDS)
    return rows.select("write_seq", "_measurement", *ids[1:], "_field", "_value")


def union_measurements(spark, folder):
    """Both measurements through one scan, columns aligned by name."""
    u = points.union_measurements(_trade_points(spark, folder), _anomaly_points(spark, folder))
    return u.select(
        "_measurement", "write_seq", "_time", "ticker", "event_type", "anomaly_flag",
        "price", "volume", *STAT_COLUMNS,
    )


def trade_line_column():
    """The line-protocol line of a stock_events point (NULL without fields)."""
    return encode.line_protocol(
        points.TRADE_MEASUREMENT,
        [("ticker", F.col("ticker")), ("event_type", F.col("event_type"))],
        [("price", F.col("price"), False), ("volume", F.col("volume"), True)],
        F.col("_time"),
    )


def trade_lines(pts: DataFrame, keys: tuple = ("write_seq",)) -> DataFrame:
    """stock_events points as line-protocol lines keyed by ``keys``."""
    return pts.select(*keys, trade_line_column().alias("line")).where(F.col("line").isNotNull())


def anomaly_lines(pts: DataFrame) -> DataFrame:
    """anomaly_events points as line-protocol lines keyed by write order."""
    line = encode.line_protocol(
        points.ANOMALY_MEASUREMENT,
        [(t, F.col(t)) for t in points.ANOMALY_TAGS],
        [("price", F.col("price"), False), ("volume", F.col("volume"), True)]
        + [(c, F.col(c), False) for c in STAT_COLUMNS],
        F.col("_time"),
    )
    return pts.select("write_seq", line.alias("line")).where(F.col("line").isNotNull())


def _export(spark, lines: DataFrame, name: str, out: str | None) -> DataFrame:
    out = out or run_folder(spark, name)
    store.write_lines(lines, f"{out}/lines")
    return lines


def export_trade_line_protocol(spark, folder, out: str | None = None):
    """stock_events points exported as line-protocol text files."""
    return _export(spark, trade_lines(_trade_points(spark, folder)), "trade_lines", out)


def export_anomaly_line_protocol(spark, folder, out: str | None = None):
    """anomaly_events points exported as line-protocol text files."""
    return _export(spark, anomaly_lines(_anomaly_points(spark, folder)), "anomaly_lines", out)


def import_line_protocol(spark, lines: DataFrame, out: str | None = None):
    """Stores line-protocol text (one line per row of ``value``) as points, one
    table per measurement under ``out``, and returns both tables as one."""
    out = out or run_folder(spark, "imported_points")
    trades = points.points_of_lines(lines, points.TRADE_MEASUREMENT, points.TRADE_TAGS, points.TRADE_FIELDS)
    anomalies = points.points_of_lines(lines, points.ANOMALY_MEASUREMENT, points.ANOMALY_TAGS, points.ANOMALY_FIELDS)
    return store.store_measurements(trades, anomalies, out)


# Dashboard views

def buy_price_series(spark, folder, as_of=None, lookback=LOOKBACK):
    """Recent buy prices per ticker (the last ``lookback`` before ``as_of``)."""
    start, end = views.lookback_range(as_of, lookback)
    return views.price_series(_trade_points(spark, folder), start, end, ["buy"])


def sell_price_series(spark, folder, as_of=None, lookback=LOOKBACK):
    """Recent sell prices per ticker."""
    start, end = views.lookback_range(as_of, lookback)
    return views.price_series(_trade_points(spark, folder), start, end, ["sell"])


def price_series_nested(spark, folder, as_of=None, lookback=LOOKBACK):
    """Recent prices as one time-ordered series per side and ticker."""
    start, end = views.lookback_range(as_of, lookback)
    flat = views.price_series(_trade_points(spark, folder), start, end, ["buy", "sell"], with_side=True)
    return views.nested_series(flat)


def price_series_between(spark, folder, start, end):
    """Buy and sell price series for an absolute range [start, end)."""
    return views.price_series(_trade_points(spark, folder), start, end, ["buy", "sell"], with_side=True)


def anomaly_table(spark, folder, as_of=None, lookback=LOOKBACK):
    """Recent stored labelled points with a price, normal rows included."""
    start, end = views.lookback_range(as_of, lookback)
    return views.anomaly_table(_anomaly_points(spark, folder), start, end)


def anomaly_table_count(spark, folder, as_of=None, lookback=LOOKBACK):
    """How many rows the labelled table holds for the range."""
    return views.row_count(anomaly_table(spark, folder, as_of, lookback))


def true_anomalies_table(spark, folder, as_of=None, lookback=LOOKBACK, labels=None):
    """The labelled table narrowed to chosen labels (default: true anomalies)."""
    table = anomaly_table(spark, folder, as_of, lookback)
    return views.narrow_labels(table) if labels is None else views.narrow_labels(table, labels)


def anomaly_table_by_arrival(spark, folder, as_of=None, lookback=LOOKBACK):
    """The recent labelled table over points stamped with arrival time.

    Each labelled point is stamped with the message's arrival on the topic
    rather than the trade's time, so the range selects what reached the
    store during the lookback. Accepted labelled
    messages (defaults filled) become points at their arrival time; those in
    [as_of - lookback, as_of) with a price are returned with their position.
    """
    split = topics.split_flagged_messages(_anomaly_messages(spark, folder))
    pts = points.anomaly_points(topics.accepted(split), F.col("arrival"), keep=["partition", "offset"])
    start, end = views.lookback_range(as_of, lookback)
    in_range = pts.where(views.time_range(F.col("_time"), start, end) & F.col("price").isNotNull())
    return in_range.select("partition", "offset", "_time", "ticker", "event_type", "anomaly_flag", "price")


def end_to_end_anomaly_table(spark, folder, as_of=None, lookback=LOOKBACK, out: str | None = None):
    """From raw trade messages to the recent labelled table: detect, store the
    labelled trades as anomaly_events points with event time, then query them."""
    flagged = flag_message_history(spark, folder)
    out = out or run_folder(spark, "end_to_end_points")
    pts = points.anomaly_points(
        flagged.where(F.col("price").isNotNull()),
        F.col("timestamp"), keep=["partition", "offset"],
    )
    store.write_points(pts, f"{out}/points")
    start, end = views.lookback_range(as_of, lookback)
    stored = store.read_points_between(spark, f"{out}/points", start, end, pts.schema)
    in_range = stored.where(F.col("price").isNotNull())
    return in_range.select("partition", "offset", "_time", "ticker", "event_type", "anomaly_flag", "price")


# Consumer groups

def consumer_group_lag(spark, folder):
    """How far each consumer group is behind on each partition of the trade topic."""
    messages = tables.table(spark, folder, tables.TRADE_MESSAGES).select("partition", "offset", "timestamp")
    lag = group_lag(messages, tables.table(spark, folder, tables.GROUP_COMMITS))
    return lag.select("group_id", "partition", "start_offset", "end_offset", "unread", "oldest_unread")


# Bars, incidents and audits

def trade_rollups(spark, folder, out: str | None = None):
    """Minute, hour and day bars of the archive. With ``out``, its trades are added to the bars stored there."""
    bars = VersionedTable(spark, out or run_folder(spark, "bars"))
    rollups.add_trades(bars, _log(spark, folder))
    return rollups.read_bars(bars)


def anomaly_incidents(spark, folder, gap: dt.timedelta = incidents.GAP):
    """Each ticker's labelled anomalies gathered into incidents, for a person to review."""
    points_once = labelled_trades(_anomaly_messages(spark, folder))
    return incidents.gather(views.narrow_labels(points_once), gap)


def audit_stored_labels(spark, folder):
    """Trades of the topic whose stored label is missing, wrong or repeated, and labels without a trade."""
    flagged = flag_message_history(spark, folder).select("partition", "offset", "anomaly_flag")
    return incidents.label_problems(flagged, tables.table(spark, folder, tables.LABEL_WRITES))


def price_chart_outline(spark, folder, start: dt.datetime, end: dt.datetime, width: int = 1000):
    """Price series over a long range, thinned to what a chart of ``width`` pixel columns can show."""
    return views.chart_outline(price_series_between(spark, folder, start, end), start, end, width)
