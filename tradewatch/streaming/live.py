"""Streaming detection and point writers.

Every job is a streaming DataFrame plan plus a sink with its own checkpoint
folder, so a restarted job resumes from the offsets its last committed batch
recorded. File sinks keep a commit log beside the data; readers of the output
folder see only committed batches, so a batch replayed after a failure is
never counted twice.

Detection follows the live design: each trade waits until an event-time watermark
passes the end of its window, then is labelled against the statistics of its ticker
in that window. Waiting trades lie in a table, so a job that starts on a full topic
needs no more memory than one that keeps up. What is kept is bounded by the windows
still open, not by the history of the topic.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tradewatch.config import DEFAULTS, run_folder
from tradewatch.functions import encode, labels
from tradewatch.operators import detection, points
from tradewatch.plans.batch import trade_lines
from tradewatch.schemas import STAT_COLUMNS, TOPIC_RECORD, TRADE_COLUMNS
from tradewatch.sources import store, topics
from tradewatch.sources.store import DATE_COLUMN, utc_date
from tradewatch.streaming.waiting import POSITION, OpenWindows, SentOnce

#: Join keys over which the trades of one ticker and window are dealt.
PARTS = 8


@dataclass(frozen=True)
class RunOptions:
    """How a streaming job is triggered.

    ``available_now`` processes everything the source holds, then stops
    (a backfill or a scheduled catch-up run); otherwise the query runs until
    stopped, one micro-batch every ``interval``.
    """

    available_now: bool = True
    interval: str = "10 seconds"
    max_per_trigger: int | None = None


def _start(writer, options: RunOptions, checkpoint: str, path: str | None = None) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    if options.available_now:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=options.interval)
    return writer.start(path) if path else writer.start()


# Plans

def decoded_trades(messages: DataFrame) -> DataFrame:
    """Trade messages decoded by the trade schema, with their position."""
    return topics.decode_trade_messages(messages).select(*POSITION, "arrival", *TRADE_COLUMNS)


def _watermarked(trades: DataFrame, delay: str) -> DataFrame:
    # The watermark is taken over every decoded trade before any filter, so a
    # trade with a NULL ticker still advances event time as the topic does.
    # The other columns pass through a generator, below which Spark would
    # otherwise move the filter on the ticker, and with it below the watermark.
    others = [c for c in trades.columns if c != "timestamp"]
    return trades.withWatermark("timestamp", delay).select("timestamp", F.inline(F.array(F.struct(*others))))


def _keyed(trades: DataFrame) -> DataFrame:
    return trades.where(F.col("ticker").isNotNull() & F.col("timestamp").isNotNull())


def window_stats_plan(trades: DataFrame, size: str = DEFAULTS.window,
                      delay: str = DEFAULTS.watermark_delay) -> DataFrame:
    """Per ticker and window: the four statistics, each window emitted once in
    append mode when the watermark passes its end. Buys and sells are pooled."""
    wm = _keyed(_watermarked(trades, delay))
    stats = wm.groupBy("ticker", F.window("timestamp", size).alias("window")).agg(*detection.real_stats())
    return stats.select("ticker", F.col("window.start").alias("window_start"), *STAT_COLUMNS)


def flag_plan(trades: DataFrame, columns: list[str], size: str = DEFAULTS.window,
              delay: str = DEFAULTS.watermark_delay,
              deviations: float = DEFAULTS.deviations) -> DataFrame:
    """Labelled trades as a single streaming plan: each trade joined to its window's emitted statistics.

    It fits any sink, but keeps each waiting trade in the tasks' memory, and first of all
    the whole topic if that is read in one batch. ``start_detection`` doesn't.

    The trades of one window are dealt over several keys, each with a copy of the
    statistics, so that a busy ticker does not wait in a single task.
    The join key is the window itself, which carries the watermark; the trade
    travels packed in a struct so that its own event-time column does not
    become a second watermarked join column. Both sides read the same source.
    """
    wm = _keyed(_watermarked(trades, delay))
    window = F.window("timestamp", size).alias("window")
    part = F.pmod(F.xxhash64("offset"), F.lit(PARTS)).cast("int")
    packed = wm.select("ticker", window, part.alias("part"), F.struct(*columns).alias("trade"))
    stats = wm.groupBy("ticker", window).agg(*detection.real_stats())
    dealt = stats.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))))
    joined = packed.join(dealt, ["ticker", "window", "part"])
    flat = joined.select("trade.*", *STAT_COLUMNS)
    return flat.withColumn("anomaly_flag", labels.classify(deviations=deviations))


def labelled_messages(flagged: DataFrame, late: Column | None = None) -> DataFrame:
    """Labelled trades as the detection sink's messages: an eleven-key JSON
    value, keyed by the position of the trade message it labels. A twelfth key,
    ``is_late``, tells ``late`` if that is given.

    The rows have a topic's columns, so that written as Parquet they are one.
    They take over the partition and offset of the trade message.
    """
    value = encode.json_object(
        [(c, F.col(c)) for c in ["ticker", "price", "volume", "event_type", "trader_id"]]
        + [("timestamp", encode.format_utc(F.col("timestamp"), encode.ISO_SPACE_FORMAT))]
        + [(c, F.col(c)) for c in STAT_COLUMNS + ["anomaly_flag"]]
        + ([] if late is None else [("is_late", late)])
    )
    return flagged.select(
        F.concat_ws(":", F.col("partition").cast("string"), F.col("offset").cast("string"))
        .cast("binary").alias("key"),
        value.cast("binary").alias("value"),
        F.lit("stock_anomalies").alias("topic"),
        "partition",
        "offset",
        F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestampType"),
    )


def trade_point_rows(split: DataFrame) -> DataFrame:
    """Accepted trade messages as stock_events points with their position."""
    ok = topics.accepted(split)
    return points.trade_points(ok, keep=POSITION)


def anomaly_point_rows(split: DataFrame, arrival_time: bool = False) -> DataFrame:
    """Accepted labelled messages as anomaly_events points with their position.

    ``arrival_time`` stamps each point with the message's own arrival; then no
    trade time is needed. Otherwise the point carries the trade's event time
    and messages without one are rejected.
    """
    ok = topics.accepted(split)
    if arrival_time:
        return points.anomaly_points(ok, F.col("arrival"), keep=POSITION)
    return points.anomaly_points(ok.where(F.col("timestamp").isNotNull()), F.col("timestamp"), keep=POSITION)


def _dated(pts: DataFrame) -> DataFrame:
    return pts.withColumn(DATE_COLUMN, utc_date(F.col("_time")))


# Jobs

@dataclass
class Run:
    """Where a job keeps its output and progress."""

    root: str

    @property
    def output(self) -> str:
        return f"{self.root}/output"

    @property
    def rejected(self) -> str:
        return f"{self.root}/rejected"

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/_progress/{name}"


def _run(spark: SparkSession, root: str | None, name: str) -> Run:
    return Run(root or run_folder(spark, name))


def _await(queries: list[StreamingQuery], options: RunOptions) -> None:
    if options.available_now:
        for q in queries:
            q.awaitTermination()
            if q.exception() is not None:
                raise q.exception()


@dataclass(frozen=True)
class DecodedTrades:
    """Where ``start_decoding`` stores the messages of a trade topic."""

    location: str


def _only_rejected_bytes(split: DataFrame) -> DataFrame:
    return split.withColumn("value", F.when(F.col("reason").isNotNull(), F.col("value")))


def _decoded_log(messages: DataFrame) -> DataFrame:
    """Messages as ``topics.split_trade_messages`` gives them; only rejected ones keep their bytes."""
    return _only_rejected_bytes(topics.split_trade_messages(messages))


def start_decoding(spark: SparkSession, topic: topics.Topic, run: Run,
                   options: RunOptions = RunOptions(), keep_for: str | None = None) -> list[StreamingQuery]:
    """Reads and parses a trade topic once for several jobs.

    The messages are stored typed at ``run.output``. Once the first batch lies
    there, the jobs can take ``DecodedTrades(run.output)`` in place of the topic,
    each with its own progress.

    With ``keep_for``, such as "7d", files of older batches drop out of the
    stored log: no job reads them any more, and the storage's own expiry rule may
    delete them. Choose a time longer than any job may lag or stand still.
    """
    log = _decoded_log(topics.stream_topic(spark, topic, options.max_per_trigger))
    writer = log.writeStream.format("parquet").outputMode("append")
    if keep_for:
        writer = writer.option("retention", keep_for)
    return [_start(writer, options, run.checkpoint("decode"), run.output)]


def _split_trades(spark: SparkSession, source: topics.Topic | DecodedTrades, options: RunOptions) -> DataFrame:
    if isinstance(source, topics.Topic):
        return topics.split_trade_messages(topics.stream_topic(spark, source, options.max_per_trigger))
    schema = _decoded_log(spark.createDataFrame([], TOPIC_RECORD)).schema
    reader = spark.readStream.schema(schema)
    if options.max_per_trigger:
        reader = reader.option("maxFilesPerTrigger", options.max_per_trigger)
    return reader.parquet(source.location)


def start_window_stats(spark: SparkSession, topic: topics.Topic, run: Run,
                       options: RunOptions = RunOptions()) -> list[StreamingQuery]:
    """Writes window statistics to ``run.output``, append-only, checkpointed."""
    trades = decoded_trades(topics.stream_topic(spark, topic, options.max_per_trigger))
    stats = window_stats_plan(trades)
    writer = stats.writeStream.format("parquet").outputMode("append")
    q = _start(writer, options, run.checkpoint("window_stats"), run.output)
    return [q]


def start_detection(spark: SparkSession, topic: topics.Topic | DecodedTrades, run: Run, out_topic: str | None = None,
                    options: RunOptions = RunOptions(), on_error: str = "quarantine",
                    round_robin: bool = False) -> list[StreamingQuery]:
    """The live detector: trade topic in, labelled messages out.

    Labelled messages go to the Kafka topic ``out_topic`` when the trade topic
    is on Kafka, else to a Parquet topic folder at ``run.output``; with
    ``round_robin`` the Kafka producer spreads them evenly over the output
    topic's partitions instead of by key. Messages
    that cannot be decoded as trades go to ``run.rejected`` (``on_error=
    "quarantine"``); with ``on_error="fail"`` the first one stops the job.
    """
    split = _split_trades(spark, topic, options)
    queries = []
    if on_error == "quarantine":
        queries.append(_start_rejects(split, run, options, "detect_rejects"))
        trades = split.where("_is_object")
    else:
        trades = _fail_on_reject(split)
    sink = topics.Topic(topic.location, out_topic or "stock_anomalies") if isinstance(topic, topics.Topic) and topic.is_kafka else None
    if sink is None:
        store.make_folder(spark, run.output)

    def publish(flagged: DataFrame, number: int) -> None:
        out = labelled_messages(flagged)
        if sink is None:
            store.write_once(out, f"{run.output}/step={number:012d}")
        else:
            out.select("key", "value").write.format("kafka").options(**topics.kafka_sink_options(sink, round_robin)).save()

    windows, stored = OpenWindows(spark, f"{run.root}/open_windows"), isinstance(topic, DecodedTrades)
    writer = trades.select(*POSITION, *TRADE_COLUMNS).writeStream.foreachBatch(
        lambda batch, number: windows.process(batch, number, publish, stored)
    )
    queries.append(_start(writer, options, run.checkpoint("detect")))
    return queries


def _fail_on_reject(split: DataFrame) -> DataFrame:
    """The rows as they are; the first one with a reason stops the job. As a filter, the test can't be left out."""
    reason = F.col("reason")
    stop = F.raise_error(F.concat(F.lit("rejected trade message: "), reason)).cast("boolean")
    return split.where(F.when(reason.isNull(), F.lit(True)).otherwise(stop))


def _start_rejects(split: DataFrame, run: Run, options: RunOptions, name: str) -> StreamingQuery:
    writer = topics.rejects(split).writeStream.format("parquet").outputMode("append")
    return _start(writer, options, run.checkpoint(name), run.rejected)


def start_trade_points(spark: SparkSession, topic: topics.Topic | DecodedTrades, run: Run,
                       options: RunOptions = RunOptions()) -> list[StreamingQuery]:
    """The raw writer: accepted trade messages as stock_events points,
    partitioned by UTC date; rejects to quarantine. No watermark: late trades
    are stored too."""
    split = _split_trades(spark, topic, options)
    pts = _dated(trade_point_rows(split))
    writer = pts.writeStream.format("parquet").outputMode("append").partitionBy(DATE_COLUMN)
    return [
        _start(writer, options, run.checkpoint("trade_points"), run.output),
        _start_rejects(split, run, options, "trade_rejects"),
    ]


def start_anomaly_points(spark: SparkSession, topic: topics.Topic, run: Run,
                         arrival_time: bool = False,
                         options: RunOptions = RunOptions(), once_within: str | None = None) -> list[StreamingQuery]:
    """The labelled writer: labelled messages as anomaly_events points with
    defaults filled, partitioned by UTC date; rejects to quarantine.

    A detector on Kafka sends a batch again after a failure. With ``once_within``, such as
    "1 hour", messages for the same trade that come within that time give one point. The
    message key names the trade; messages without key are all kept.
    """
    messages = topics.stream_topic(spark, topic, options.max_per_trigger)
    if once_within:
        return [_start_points_once(spark, messages, run, arrival_time, options, once_within)]
    split = _split_labelled(messages, arrival_time)
    pts = _dated(anomaly_point_rows(split, arrival_time))
    writer = pts.writeStream.format("parquet").outputMode("append").partitionBy(DATE_COLUMN)
    return [
        _start(writer, options, run.checkpoint("anomaly_points"), run.output),
        _start_rejects(split, run, options, "anomaly_rejects"),
    ]


def _split_labelled(messages: DataFrame, arrival_time: bool) -> DataFrame:
    split = topics.split_flagged_messages(messages)
    if arrival_time:
        return split
    no_time = F.when(F.col("timestamp").isNull(), F.lit("missing:timestamp"))
    return split.withColumn("reason", F.coalesce(F.col("reason"), no_time))


def _start_points_once(spark: SparkSession, messages: DataFrame, run: Run, arrival_time: bool,
                       options: RunOptions, within: str) -> StreamingQuery:
    for folder in (run.output, run.rejected):
        store.make_folder(spark, folder)

    def add(first: DataFrame, number: int) -> None:
        with store.temporary_tables(spark) as hold:
            split = hold(_only_rejected_bytes(_split_labelled(first, arrival_time)), "labelled-messages")
            step = f"step={number:012d}"
            store.write_once(_dated(anomaly_point_rows(split, arrival_time)), f"{run.output}/{step}", DATE_COLUMN)
            store.write_once(topics.rejects(split), f"{run.rejected}/{step}")

    once = SentOnce(spark, f"{run.root}/sent", within)
    writer = messages.writeStream.foreachBatch(lambda batch, number: once.process(batch, number, add))
    return _start(writer, options, run.checkpoint("anomaly_points"))


def start_trade_lines(spark: SparkSession, topic: topics.Topic, run: Run,
                      options: RunOptions = RunOptions()) -> list[StreamingQuery]:
    """Accepted trade messages as line-protocol text files for bulk import.

    Each micro-batch writes its lines to its own folder ``lines/batch=N`` and
    the keyed lines to ``keyed/batch=N``, replacing any partial output of the
    same batch, so a batch replayed after a failure leaves one copy.
    """
    split = topics.split_trade_messages(topics.stream_topic(spark, topic, options.max_per_trigger))
    lines = trade_lines(trade_point_rows(split), keys=POSITION)
    root = run.output

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        folder = f"batch={batch_id:012d}"
        batch.persist()
        batch.write.mode("overwrite").parquet(f"{root}/keyed/{folder}")
        batch.select("line").write.mode("overwrite").text(f"{root}/lines/{folder}")
        batch.unpersist()

    writer = lines.writeStream.foreachBatch(write_batch)
    return [
        _start(writer, options, run.checkpoint("trade_lines")),
        _start_rejects(split, run, options, "line_rejects"),
    ]

