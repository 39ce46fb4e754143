"""Live labels for late trades, and live detection that leaves no trade out.

A trade is late if, when it arrived, earlier arrivals had already moved the watermark
past the end of its window. This follows from the arrival times that the messages
carry, not from how the stream was cut into batches, so results don't depend on that.

What must outlast a batch lies in a versioned table: trades of windows still open,
the moments at which windows close, and the statistics of closed windows, by hour,
until they expire. Each batch writes its labels to a folder of its own and then commits
its state in one step. A batch replayed after a failure either finds itself committed
or writes the same folder again.
"""

from __future__ import annotations

import datetime as dt
import time
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tradewatch.operators import detection, lateness
from tradewatch.operators.joins import join_summary
from tradewatch.schemas import TOPIC_RECORD, TRADE, TRADE_COLUMNS, WINDOW_STATS
from tradewatch.sources import topics
from tradewatch.sources.versions import PART, Snapshot, VersionedTable
from tradewatch.streaming import live
from tradewatch.streaming.live import POSITION, Run, RunOptions

ARRIVED = StructType([TOPIC_RECORD["partition"], TOPIC_RECORD["offset"], *TRADE.fields]).add("arrival", "timestamp")
OPEN = StructType([*ARRIVED.fields, WINDOW_STATS["window_start"]])
MARKS = StructType().add("delay_seconds", "double").add("window_start", "timestamp").add("closed_at", "timestamp")


@dataclass(frozen=True)
class LabelOptions:
    """What is labelled, and for how long windows are remembered.

    ``late_only`` leaves on-time trades to the live detector. Partitions of a topic may
    deliver messages out of order by up to ``disorder``; a window is labelled that much
    later. Statistics expire ``keep`` after their window's end by the arrival clock; trades
    that come later still get no label. With ``idle_after``, windows still open are closed
    once no message has come for that long.
    """

    late_only: bool = False
    delay_seconds: float = 5.0
    disorder: dt.timedelta = dt.timedelta(seconds=10)
    keep: dt.timedelta = dt.timedelta(days=7)
    idle_after: dt.timedelta | None = None


def _hour(window_start: Column) -> Column:
    return F.date_format(window_start, "yyyy-MM-dd-HH")


class Labeller:
    """Labels the trades of one topic, batch by batch."""

    def __init__(self, spark: SparkSession, run: Run, options: LabelOptions, sink: topics.Topic | None = None):
        self.spark, self.run, self.options, self.sink = spark, run, options, sink
        self.state = VersionedTable(spark, f"{run.root}/state")

    def process(self, batch: DataFrame, number: int) -> None:
        """Takes the messages of a batch, as ``topics.split_trade_messages`` gives them."""
        before = self.state.current()
        if number <= before.notes.get("batch", -1):
            return  # committed before a restart
        folder = self.state.new_folder()
        batch.where(F.col("offset").isNotNull()).write.parquet(folder)
        arrived = self.spark.read.schema(batch.schema).parquet(folder)
        notes = before.notes | {"batch": number}
        last = arrived.agg(F.unix_micros(F.max("arrival"))).first()[0]
        if last is None:
            idle = self.options.idle_after
            if idle is not None and not before.notes.get("idle") and time.time() - before.notes.get("clock", time.time()) >= idle.total_seconds():
                self.close_open_windows()
                before = self.state.current()
                notes = before.notes | {"batch": number}
            self.state.commit(before, before.parts, notes)
            return
        undecodable = topics.rejects(arrived.where(~F.col("_is_object")))
        undecodable.write.mode("overwrite").parquet(f"{self.run.rejected}/step={before.version + 1:012d}")
        notes |= {"last": max(last, before.notes.get("last", last)), "clock": time.time(), "idle": False}
        disorder = int(self.options.disorder.total_seconds() * 1_000_000)
        self._advance(before, arrived.where("_is_object").select(*ARRIVED.names), notes, notes["last"] - disorder)

    def settle(self) -> None:
        """Labels what waits only in case the partitions were out of order."""
        self._without_input(close=False)

    def close_open_windows(self) -> None:
        """Closes every window still open, and labels its trades. Trades that come for it later are late."""
        self._without_input(close=True)

    def _without_input(self, close: bool) -> None:
        before = self.state.current()
        if "last" not in before.notes:
            return
        last = before.notes["last"]
        notes = before.notes | ({"idle": True} if close else {})
        self._advance(before, self.spark.createDataFrame([], ARRIVED), notes, last + close, last if close else None)

    def _advance(self, before: Snapshot, new: DataFrame, notes: dict, settled: int, close_at: int | None = None) -> None:
        """Labels the trades of windows that closed before ``settled`` (in microseconds), and commits the state after that."""
        marks = self.state.read(MARKS, {"marks"}, before).unionByName(lateness.closing_marks(new, "arrival", "timestamp", [self.options.delay_seconds]))
        if close_at is not None:
            marks = marks.withColumn("closed_at", F.coalesce("closed_at", F.timestamp_micros(F.lit(close_at))))
        marks_written = self.state.write(lateness.first_marks(marks).select(*MARKS.names))["all"]
        marks = self.state.read(MARKS, at=Snapshot(parts={"marks": marks_written}))

        keyed = detection.keyed_trades(new, detection.window_start(F.col("timestamp"))).select(*OPEN.names)
        waiting = self.state.read(OPEN, {"open"}, before).unionByName(keyed)
        closings = lateness.closed_by(marks).select("window_start", "closed_at")
        timed = join_summary(waiting, closings, ["window_start"])
        ready = F.coalesce(F.unix_micros("closed_at") < settled, F.lit(False))
        timed = timed.withColumns({"late": F.coalesce(F.col("arrival") > F.col("closed_at"), F.lit(False)), PART: F.when(ready, "ready").otherwise("open")})
        sorted_out = self.state.write(timed, PART)
        done = self.state.read(timed.drop(PART).schema, at=Snapshot(parts={"ready": sorted_out.get("ready", [])}))

        parts = {name: folders for name, folders in before.parts.items() if name not in ("marks", "open")}
        parts |= {"marks": marks_written, "open": sorted_out.get("open", [])}
        hours = {r[0] for r in done.select(_hour(F.col("window_start"))).distinct().collect()}
        known = self.state.read(WINDOW_STATS, {f"statistics-{h}" for h in hours}, before)
        fresh = detection.stats_of(done.where(~F.col("late")).join(known, detection.WINDOW_KEYS, "left_anti"))
        written = self.state.write(fresh.select(*WINDOW_STATS.names, _hour(F.col("window_start")).alias(PART)), PART)
        for hour, folders in written.items():
            parts[f"statistics-{hour}"] = parts.get(f"statistics-{hour}", []) + folders
        expired = dt.datetime.fromtimestamp(notes["last"] / 1e6, dt.timezone.utc) - self.options.keep
        oldest = f"statistics-{expired:%Y-%m-%d-%H}"
        parts = {name: folders for name, folders in parts.items() if not name.startswith("statistics-") or name >= oldest}

        statistics = known.unionByName(self.state.read(WINDOW_STATS, at=Snapshot(parts=written)))
        wanted = done.where("late") if self.options.late_only else done
        labelled = detection.flag_keyed(wanted, POSITION + TRADE_COLUMNS + ["late"], stats=statistics)
        self._publish(live.labelled_messages(labelled, late=F.col("late")), before.version + 1)
        self.state.commit(before, parts, notes)

    def _publish(self, messages: DataFrame, step: int) -> None:
        if self.sink is not None and self.sink.is_kafka:
            messages.select("key", "value").write.format("kafka").options(**topics.kafka_sink_options(self.sink)).save()
        else:
            messages.write.mode("overwrite").parquet(f"{self.run.output}/step={step:012d}")


def start_labelling(spark: SparkSession, topic: topics.Topic, run: Run, labels: LabelOptions = LabelOptions(),
                    options: RunOptions = RunOptions(), out_topic: str = "stock_anomalies") -> tuple[Labeller, StreamingQuery]:
    """Starts labelling a trade topic; labels go to ``out_topic`` on Kafka, else to a Parquet topic at ``run.output``.

    Undecodable messages go to ``run.rejected``. After an available-now run, call ``settle`` on
    the labeller, or ``close_open_windows`` if no more input will come.
    """
    log = topics.split_trade_messages(topics.stream_topic(spark, topic, options.max_per_trigger))
    if labels.idle_after is not None and not options.available_now:
        # A row without message every second, so that time passes for the labeller while the topic is silent.
        ticks = spark.readStream.format("rate").option("rowsPerSecond", 1).load().select()
        log = log.unionByName(ticks, allowMissingColumns=True)
    sink = topics.Topic(topic.location, out_topic) if topic.is_kafka else None
    labeller = Labeller(spark, run, labels, sink)
    query = live._start(log.writeStream.foreachBatch(labeller.process), options, run.checkpoint("labels"))
    return labeller, query

