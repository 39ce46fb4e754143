"""Which trades a live stream drops as late, computed in batch.

A live stream's watermark, as seen by a row, is the greatest event time among
rows that arrived strictly before it, minus the delay. A row is late when its
window has ended by then. So each window closes with the first arrival of a row
whose event time lies at least the delay past the window's end, and a row is
late if it arrived after that moment.

The closing moments take one row per window of time, whatever the number of
trades: a grouped aggregate finds the first arrival that reaches each window,
and a running minimum from the latest window back makes an event close all
windows before it. The rows themselves are never ordered or shuffled by arrival.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradewatch.config import DEFAULTS
from tradewatch.operators.joins import join_summary


def closing_marks(
    rows: DataFrame, arrival: str, event: str, delays: Sequence[float] = (5.0,), size: str = DEFAULTS.window
) -> DataFrame:
    """``(delay_seconds, window_start, closed_at)``: the first arrival that closes this window itself.

    Every window that holds a row has a mark, NULL if nothing closes it itself. Marks of
    several sets of rows can be put together with ``first_marks``.
    """
    delay = F.make_dt_interval(secs=F.col("delay_seconds"))
    micro = F.expr("INTERVAL 0.000001 SECOND")
    times = rows.select(
        F.explode(F.array(*[F.lit(float(d)) for d in delays])).alias("delay_seconds"),
        F.col(arrival).alias("arrival"),
        F.col(event).alias("event"),
    )
    own = times.withColumn("own", F.window("event", size).start)
    reached = own.withColumn("reached", F.window(F.col("event") - delay, size).start)
    closed = reached.withColumn("closed", F.window(F.col("reached") - micro, size).start)
    no_arrival = F.lit(None).cast("timestamp")
    marks = closed.select(
        "delay_seconds",
        F.inline(
            F.array(
                F.struct(F.col("closed").alias("window_start"), F.col("arrival").alias("closed_at")),
                F.struct(F.col("own").alias("window_start"), no_arrival.alias("closed_at")),
            )
        ),
    )
    return first_marks(marks)


def first_marks(marks: DataFrame) -> DataFrame:
    return marks.groupBy("delay_seconds", "window_start").agg(F.min("closed_at").alias("closed_at"))


def closed_by(marks: DataFrame) -> DataFrame:
    """Each window's closing moment: what closes a window closes all before it."""
    from_latest = Window.partitionBy("delay_seconds").orderBy(F.desc("window_start")).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return marks.withColumn("closed_at", F.min("closed_at").over(from_latest))


def closing_times(
    rows: DataFrame, arrival: str, event: str, delays: Sequence[float] = (5.0,), size: str = DEFAULTS.window
) -> DataFrame:
    """``(delay_seconds, window_start, closed_at)`` for every window that holds a row.

    ``closed_at`` is NULL for a window that nothing closes. Rows with a NULL
    event time or arrival close none.
    """
    return closed_by(closing_marks(rows, arrival, event, delays, size))


def with_lateness(keyed: DataFrame, closings: DataFrame, arrival: str) -> DataFrame:
    """Adds ``late`` to rows that carry their ``window_start``; one row per delay in ``closings``."""
    marked = join_summary(keyed, closings, ["window_start"])
    late = F.coalesce(F.col(arrival) > F.col("closed_at"), F.lit(False))
    return marked.withColumn("late", late).drop("closed_at")
