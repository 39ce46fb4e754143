"""Point tables, quarantine tables and text exports on shared storage."""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructType

from tradewatch.config import run_folder
from tradewatch.functions.encode import utc_clock
from tradewatch.operators import points
from tradewatch.operators.views import DATE_COLUMN, points_between

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Deletes the shuffle files of each job in this block once the job has ended."""
    before = spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)


def _written(df: DataFrame, path: str) -> DataFrame:
    with shuffles_removed(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` to the shared work folder and reads it back.

    The written table replaces the plan behind it, so a lost executor costs a
    re-read and several consumers share one computation, each reading only the
    columns it needs. Nothing needs the shuffle files after that, and they don't
    pile up on the executors' disks.
    """
    return _written(df, run_folder(df.sparkSession, name))


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """``stored`` for tables that are read within the block only: their folders are deleted at its end."""
    made: list[str] = []

    def hold(df: DataFrame, name: str) -> DataFrame:
        made.append(run_folder(spark, name))
        return _written(df, made[-1])

    try:
        yield hold
    finally:
        for folder in made:
            path = spark._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def write_once(rows: DataFrame, folder: str, by: str | None = None) -> None:
    """Stores rows as ``folder`` in one step. A folder that is there already stays, as after a replayed batch."""
    spark = rows.sparkSession
    target = spark._jvm.org.apache.hadoop.fs.Path(folder)
    files = target.getFileSystem(spark._jsc.hadoopConfiguration())
    if files.exists(target):
        return
    draft = f"{posixpath.dirname(folder)}/_{uuid.uuid4().hex}"  # readers skip such names
    with shuffles_removed(spark):
        (rows.sortWithinPartitions(by).write.partitionBy(by) if by else rows.write).parquet(draft)
    if not files.rename(spark._jvm.org.apache.hadoop.fs.Path(draft), target):
        raise RuntimeError(f"{folder} can't be written")


def make_folder(spark: SparkSession, folder: str) -> None:
    """Lets a table be read before anything is stored there."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).mkdirs(path)


def utc_date(ts) -> "F.Column":
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.to_date(utc_clock(ts))


def write_points(pts: DataFrame, path: str, mode: str = "append") -> None:
    """Appends points to a Parquet table partitioned by UTC date of ``_time``.

    No shuffle: each task sorts its own rows by date, so it keeps one file
    open at a time, and a busy date is still written by every task.
    """
    (
        pts.withColumn(DATE_COLUMN, utc_date(F.col("_time")))
        .sortWithinPartitions(DATE_COLUMN)
        .write.mode(mode)
        .partitionBy(DATE_COLUMN)
        .parquet(path)
    )


def _reader(spark: SparkSession, schema: StructType | None):
    """Without a schema Spark takes it from the files, of which an empty table has none."""
    return spark.read if schema is None else spark.read.schema(StructType(schema.fields).add(DATE_COLUMN, DateType()))


def read_points(
    spark: SparkSession, path: str, keep_date: bool = False, schema: StructType | None = None
) -> DataFrame:
    """A point table; filters on ``_time`` should also bound ``date`` to prune folders.

    With ``schema``, that of the points written, a table without points is read as empty.
    """
    df = _reader(spark, schema).parquet(path)
    return df if keep_date else df.drop(DATE_COLUMN)


def read_points_between(spark: SparkSession, path: str, start, end, schema: StructType | None = None) -> DataFrame:
    """Points with ``start <= _time < end`` from a date-partitioned point table.

    The range also bounds the ``date`` partition column, so only the folders
    of the dates the range touches are listed and read.
    """
    return points_between(_reader(spark, schema).parquet(path), start, end).drop(DATE_COLUMN)


def both_measurements(trade_points: DataFrame, anomaly_points: DataFrame) -> DataFrame:
    """Points of both measurements as one table, with the measurement's name."""
    return points.union_measurements(trade_points, anomaly_points).select(
        "_measurement", "_time", *points.ANOMALY_TAGS, *points.ANOMALY_FIELDS
    )


def store_measurements(trade_points: DataFrame, anomaly_points: DataFrame, path: str) -> DataFrame:
    """Appends points to one table per measurement under ``path`` and reads both back."""
    stored = []
    for name, pts in ((points.TRADE_MEASUREMENT, trade_points), (points.ANOMALY_MEASUREMENT, anomaly_points)):
        write_points(pts, f"{path}/{name}")
        stored.append(read_points(pts.sparkSession, f"{path}/{name}", schema=pts.schema))
    return both_measurements(*stored)


def write_quarantine(rejects: DataFrame, path: str, mode: str = "append") -> None:
    """Appends rejected messages (position, reason, text) to a Parquet table."""
    rejects.write.mode(mode).parquet(path)


def write_lines(lines: DataFrame, path: str, column: str = "line", mode: str = "append") -> None:
    """Writes one text line per row (UTF-8)."""
    lines.select(column).write.mode(mode).text(path)
