"""Stored points that stay merged while messages arrive, and writers that go on from a group's positions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tradewatch.functions.encode import format_utc
from tradewatch.operators import points
from tradewatch.operators.positions import latest_commits, start_offset, topic_bounds
from tradewatch.operators.views import time_range
from tradewatch.schemas import TOPIC_RECORD, TRADE_POINT
from tradewatch.sources import topics
from tradewatch.sources.versions import VersionedTable
from tradewatch.streaming import live
from tradewatch.streaming.live import POSITION, Run, RunOptions

POINT_KEY = ["_time", *points.TRADE_TAGS]
WRITTEN_POINT = StructType([TOPIC_RECORD[c] for c in POSITION] + [f for f in TRADE_POINT.fields if f.name != "write_seq"])
MERGED_POINT = StructType(WRITTEN_POINT.fields).add("arrival", "timestamp")
#: Points of so many minutes lie together, and are rewritten together when one of them changes.
SLICE = "10 minutes"


def time_slice(t: Column) -> Column:
    return format_utc(F.window(t, SLICE).start, "yyyy-MM-dd-HHmm")


def latest_writes(written: DataFrame) -> DataFrame:
    """One row per side, ticker and time, wholly from the message that arrived last.

    Equal arrivals follow partition and offset. NULL tags are equal to each other.
    """
    order = F.struct("arrival", *POSITION)
    rest = F.struct(*[c for c in MERGED_POINT.names if c not in POINT_KEY])
    latest = written.groupBy(*POINT_KEY).agg(F.max_by(rest, order).alias("latest"))
    return latest.select(*POINT_KEY, "latest.*").select(*MERGED_POINT.names)


def start_merged_points(spark: SparkSession, topic: topics.Topic, run: Run, options: RunOptions = RunOptions()) -> StreamingQuery:
    """Keeps a table of stock_events points at ``run.output`` merged; read it with ``merged_points``.

    Each batch is merged into the slices of time it touches. The table changes together with
    the number of the last batch, so a replayed batch adds nothing. Rejected messages go to
    ``run.rejected``.
    """
    table = VersionedTable(spark, run.output)

    def merge(batch: DataFrame, number: int) -> None:
        if number <= table.current().notes.get("batch", -1):
            return
        arrived = _arrived(spark, table, batch, run, number)
        accepted = topics.accepted(arrived)
        new = points.trade_points(accepted, keep=[*POSITION, "arrival"]).select(*MERGED_POINT.names)
        table.fold(new, time_slice(F.col("_time")), latest_writes, {"batch": number})

    log = topics.split_trade_messages(topics.stream_topic(spark, topic, options.max_per_trigger))
    return live._start(log.writeStream.foreachBatch(merge), options, run.checkpoint("merged_points"))


def _arrived(spark: SparkSession, table: VersionedTable, batch: DataFrame, run: Run, number: int) -> DataFrame:
    """The messages of a batch, parsed and stored once; rejected ones are put aside."""
    folder = table.new_folder()
    batch.write.parquet(folder)
    arrived = spark.read.schema(batch.schema).parquet(folder)
    topics.rejects(arrived).write.mode("overwrite").parquet(f"{run.rejected}/batch={number:012d}")
    return arrived


def merged_points(spark: SparkSession, location: str, start: dt.datetime | None = None, end: dt.datetime | None = None) -> DataFrame:
    """The merged points as of now; they stay those of one version while they are read.

    With ``start`` and ``end``, only points with ``start <= _time < end``; the slices of time
    outside that range are not opened.
    """
    table = VersionedTable(spark, location)
    if start is None or end is None:
        return table.read(MERGED_POINT)
    now = table.current()
    first, last = (r[0] for r in spark.createDataFrame([(start,), (end,)], "t timestamp").select(time_slice(F.col("t"))).collect())
    within = {name for name in now.parts if first <= name <= last}
    return table.read(MERGED_POINT, within, now).where(time_range(F.col("_time"), start, end))


# Positions of consumer groups

def group_starts(messages: DataFrame, commits: DataFrame, group: str) -> dict[int, int]:
    """The first offset to read, by partition. A topic has few partitions."""
    own = latest_commits(commits.where(F.col("group_id") == group))
    bounds = topic_bounds(messages).join(own, "partition", "left")
    return {r.partition: r.start for r in bounds.select("partition", start_offset().alias("start")).collect()}


def start_group_writer(spark: SparkSession, topic: topics.Topic, commits: DataFrame, run: Run,
                       options: RunOptions = RunOptions()) -> StreamingQuery:
    """The raw point writer for a job that has lost its progress: starts at the positions that ``topic.group`` committed.

    Points lie at ``run.output``, and each batch is added together with the group's new
    positions, which ``committed_positions`` lists. A run that goes on from those adds no
    point twice. Partitions without commit start at their first message.
    """
    table = VersionedTable(spark, run.output)
    before = table.current()
    starts = before.notes.get("starts") or {str(p): o for p, o in group_starts(topics.read_topic(spark, topic), commits, topic.group).items()}
    if "starts" not in before.notes:  # a restart with progress keeps the first run's starts
        table.commit(before, before.parts, {"starts": starts, "positions": starts, "batch": -1})
    first = F.create_map(*[F.lit(x) for p, o in starts.items() for x in (int(p), int(o))]) if starts else None

    def add(batch: DataFrame, number: int) -> None:
        now = table.current()
        if number <= now.notes["batch"]:
            return
        arrived = _arrived(spark, table, batch, run, number)
        positions = now.notes["positions"] | {str(r.partition): r.end_offset for r in topic_bounds(arrived).collect()}
        written = table.write(points.trade_points(topics.accepted(arrived), keep=POSITION).select(*WRITTEN_POINT.names))
        parts = now.parts | {"all": now.parts.get("all", []) + written["all"]}
        table.commit(now, parts, now.notes | {"positions": positions, "batch": number})

    messages = topics.stream_topic(spark, topic, options.max_per_trigger)
    if first is not None:
        messages = messages.where(F.col("offset") >= F.coalesce(F.try_element_at(first, F.col("partition")), F.lit(0)))
    return live._start(topics.split_trade_messages(messages).writeStream.foreachBatch(add), options, run.checkpoint("group_points"))


def group_points(spark: SparkSession, location: str) -> DataFrame:
    """The points that a group's writer has stored."""
    return VersionedTable(spark, location).read(WRITTEN_POINT)


def committed_positions(spark: SparkSession, location: str, group: str) -> DataFrame:
    """The writer's positions as commits: ``(commit_seq, group_id, partition, next_offset)``."""
    now = VersionedTable(spark, location).current()
    rows = [(now.version, group, int(p), o) for p, o in now.notes.get("positions", {}).items()]
    return spark.createDataFrame(rows, "commit_seq long, group_id string, partition int, next_offset long")
