"""Streaming jobs run over a topic as it stands, then read back from their sinks.

Each function starts the live job with an available-now trigger, so it
processes every message the topic holds and stops, and returns what the job
committed to its sink. Run with a processing-time trigger instead
(``RunOptions(available_now=False)``), the same jobs run continuously.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tradewatch.plans import tables
from tradewatch.schemas import ANOMALY_POINT, FLAGGED_COLUMNS, STAT_COLUMNS, TOPIC_RECORD, TRADE_POINT
from tradewatch.sources import store, topics
from tradewatch.streaming import live, merging
from tradewatch.streaming.labelling import LabelOptions, start_labelling
from tradewatch.streaming.live import POSITION, Run, RunOptions

TRADE_POINT_COLUMNS = POSITION + ["_time", "ticker", "event_type", "price", "volume"]
ANOMALY_POINT_COLUMNS = POSITION + ["_time", "ticker", "event_type", "anomaly_flag", "price", "volume"] + STAT_COLUMNS


def _stored_schema(point: StructType) -> StructType:
    """Points as the live writers store them: by their message's position."""
    return StructType([TOPIC_RECORD[c] for c in POSITION] + [f for f in point.fields if f.name != "write_seq"])


def _trade_topic(folder: str) -> topics.Topic:
    return tables.trade_topic(folder)


def _anomaly_topic(folder: str) -> topics.Topic:
    return tables.anomaly_topic(folder)


def run_to_end(queries) -> None:
    """Waits for available-now queries to finish and surfaces any failure."""
    live._await(queries, RunOptions())


def read_labelled(spark: SparkSession, path: str, with_late: bool = False) -> DataFrame:
    """Labelled messages written by the detector, decoded by the labelled
    schema and keyed by the position of the trade message they label."""
    decoded = topics.decode_flagged_messages(topics.read_topic(spark, path))
    return decoded.select(*POSITION, *FLAGGED_COLUMNS, *(["is_late"] if with_late else []))


def stream_window_stats(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Window statistics as the live job emits them: each ticker and window
    once, after the watermark passes the window's end."""
    run = live._run(spark, root, "window_stats")
    run_to_end(live.start_window_stats(spark, _trade_topic(folder), run))
    return spark.read.parquet(run.output).select("ticker", "window_start", *STAT_COLUMNS)


def _decoded_once(spark: SparkSession, folder: str, root: str) -> live.DecodedTrades:
    """The trade topic, read and parsed once for all jobs that follow."""
    once = Run(f"{root}/decoded")
    run_to_end(live.start_decoding(spark, _trade_topic(folder), once))
    return live.DecodedTrades(once.output)


def stream_detect_anomalies(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """The live detector over the trade topic; returns the labelled messages
    it wrote, decoded, with the position of each trade."""
    run = live._run(spark, root, "detect")
    run_to_end(live.start_detection(spark, _decoded_once(spark, folder, run.root), run))
    return read_labelled(spark, run.output)


def _label(spark: SparkSession, topic: topics.Topic, root: str, options: LabelOptions, input_ends: bool) -> str:
    run = Run(root)
    labeller, query = start_labelling(spark, topic, run, options)
    run_to_end([query])
    if input_ends:
        labeller.close_open_windows()
    else:
        labeller.settle()
    return run.output


def score_late_trades(spark: SparkSession, topic: topics.Topic, root: str) -> DataFrame:
    """Labels the late trades among the messages of ``topic`` not yet processed under
    ``root``, and returns all late trades labelled there so far."""
    return read_labelled(spark, _label(spark, topic, root, LabelOptions(late_only=True), input_ends=False))


def stream_score_late_trades(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """The trades that the live detector drops as late, labelled against the
    statistics of the on-time trades of their window."""
    return score_late_trades(spark, _trade_topic(folder), live._run(spark, root, "late_labels").root)


def stream_label_every_trade(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Live detection that leaves no trade out: on-time trades when their window closes,
    late ones against its statistics, and the last windows once input has ended."""
    root = live._run(spark, root, "all_labels").root
    return read_labelled(spark, _label(spark, _trade_topic(folder), root, LabelOptions(), input_ends=True), with_late=True)


def merge_trade_points(spark: SparkSession, topic: topics.Topic, root: str) -> DataFrame:
    """Merges the messages of ``topic`` not yet processed under ``root`` into the points stored there."""
    run = Run(root)
    run_to_end([merging.start_merged_points(spark, topic, run)])
    return merging.merged_points(spark, run.output).select("_time", "ticker", "event_type", "price", "volume", *POSITION)


def stream_merged_points(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """The raw points of the trade topic, kept merged while messages arrive: one per ticker, side and time."""
    return merge_trade_points(spark, _trade_topic(folder), live._run(spark, root, "merged_points").root)


def store_group_points(spark: SparkSession, topic: topics.Topic, commits: DataFrame, root: str) -> DataFrame:
    """Stores points from where ``topic.group`` committed last; returns all points stored under ``root``."""
    run = Run(root)
    run_to_end([merging.start_group_writer(spark, topic, commits, run)])
    return merging.group_points(spark, run.output).select(*TRADE_POINT_COLUMNS)


def resume_from_group_offsets(spark: SparkSession, folder: str, group: str = "event-writer-group", root: str | None = None) -> DataFrame:
    """The raw writer without its own progress: it goes on from the positions its consumer group committed."""
    topic = replace(_trade_topic(folder), group=group)
    commits = tables.table(spark, folder, tables.GROUP_COMMITS)
    return store_group_points(spark, topic, commits, live._run(spark, root, "group_points").root)


def store_trade_points(spark: SparkSession, topic: topics.Topic | live.DecodedTrades, root: str) -> DataFrame:
    """Runs the raw writer over the messages of ``topic`` not yet processed
    under ``root`` and returns every point stored there so far.

    Progress lives in ``root``: a second call with the same root after more
    messages arrive reads only those, and stores nothing twice.
    """
    run = Run(root)
    run_to_end(live.start_trade_points(spark, topic, run))
    return store.read_points(spark, run.output, schema=_stored_schema(TRADE_POINT)).select(*TRADE_POINT_COLUMNS)


def stream_trade_points(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """The raw writer over the trade topic; returns the stored points."""
    return store_trade_points(spark, _trade_topic(folder), live._run(spark, root, "trade_points").root)


def stream_anomaly_points(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """The labelled writer, points at the trade's event time."""
    run = live._run(spark, root, "anomaly_points")
    run_to_end(live.start_anomaly_points(spark, _anomaly_topic(folder), run))
    return store.read_points(spark, run.output, schema=_stored_schema(ANOMALY_POINT)).select(*ANOMALY_POINT_COLUMNS)


def store_anomaly_points_arrival_time(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """The labelled writer in arrival-time mode: points at the message's arrival time."""
    run = live._run(spark, root, "anomaly_points_arrival")
    run_to_end(live.start_anomaly_points(spark, _anomaly_topic(folder), run, arrival_time=True))
    return store.read_points(spark, run.output, schema=_stored_schema(ANOMALY_POINT)).select(*ANOMALY_POINT_COLUMNS)


def stream_trade_lines(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Accepted trade messages as line-protocol text; returns the keyed lines."""
    run = live._run(spark, root, "trade_lines")
    run_to_end(live.start_trade_lines(spark, _trade_topic(folder), run))
    return spark.read.parquet(f"{run.output}/keyed").select(*POSITION, "line")


def stream_fan_out(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """One trade topic feeding live detection and raw point storage.

    One query reads and parses the topic. Detection and storage read what it
    stored, each with its own checkpoint, so either can stop, lag or restart alone.

    Returns every stored point with the label detection gave its trade, NULL
    where detection has not labelled it (its window is still open, or the
    message has no ticker).
    """
    root = live._run(spark, root, "fan_out").root
    stored, labelled = _detect_and_store(spark, folder, root)
    flags = read_labelled(spark, labelled.location).select(*POSITION, "anomaly_flag")
    return stored.join(flags, POSITION, "left")


def _detect_and_store(spark: SparkSession, folder: str, root: str) -> tuple[DataFrame, topics.Topic]:
    """The stored stock_events points, and the topic that detection labelled trades on."""
    detect, points = (Run(f"{root}/{name}") for name in ("detect", "points"))
    decoded = _decoded_once(spark, folder, root)
    run_to_end(live.start_detection(spark, decoded, detect) + live.start_trade_points(spark, decoded, points))
    stored = store.read_points(spark, points.output, schema=_stored_schema(TRADE_POINT)).select(*TRADE_POINT_COLUMNS)
    return stored, topics.Topic(detect.output, "stock_anomalies")


def stream_point_store(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """The whole live system: the trade topic fills a table of raw points and,
    through the labelled topic, one of labelled points. Returns both as one.

    Each of its jobs keeps its progress under ``root``, so a further run with the
    same root stores only what has arrived since.
    """
    root = live._run(spark, root, "point_store").root
    stored, labelled = _detect_and_store(spark, folder, root)
    anomalies = Run(f"{root}/anomaly_points")
    run_to_end(live.start_anomaly_points(spark, labelled, anomalies, once_within="1 hour"))
    points = store.read_points(spark, anomalies.output, schema=_stored_schema(ANOMALY_POINT))
    return store.both_measurements(stored, points)
