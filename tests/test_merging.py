"""Merged points and consumer groups' positions, against plain Python over the same messages."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tradewatch.plans import batch, streams, tables
from tradewatch.sources import topics
from tradewatch.streaming import merging


@pytest.fixture(scope="module")
def small(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="module")
def writes(spark, small):
    """Accepted messages as (arrival, partition, offset) and their point."""
    ok = topics.accepted(topics.split_trade_messages(tables.table(spark, small, tables.TRADE_MESSAGES)))
    return [((r.arrival, r.partition, r.offset), (r.timestamp, r.ticker, r.event_type), (r.price, r.volume)) for r in ok.collect()]


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def deliveries(spark, small, location, parts=3):
    """Writes the topic part by part, in no order of time, and stops after each."""
    messages = tables.table(spark, small, tables.TRADE_MESSAGES)
    for part in range(parts):
        messages.where(F.pmod(F.xxhash64("offset"), F.lit(parts)) == part).write.mode("append").parquet(location)
        yield part


def test_merged_points_are_the_latest_writes(spark, small, writes, scratch):
    latest = {}
    for order, key, fields in sorted(writes):
        latest[key] = (*key, *fields, *order[1:])
    want = sorted(latest.values(), key=str)
    assert len(want) < len(writes)
    assert rows(streams.stream_merged_points(spark, small)) == want
    topic = topics.Topic(f"{scratch}/topic")
    for _ in deliveries(spark, small, topic.location):
        got = streams.merge_trade_points(spark, topic, f"{scratch}/run")
    assert rows(got) == want
    assert rows(streams.merge_trade_points(spark, topic, f"{scratch}/run")) == want
    # The same messages once more, as new files: nothing changes.
    next(deliveries(spark, small, topic.location, parts=1))
    assert rows(streams.merge_trade_points(spark, topic, f"{scratch}/run")) == want


def test_a_short_range_opens_few_files(spark, small, writes, scratch):
    whole = streams.stream_merged_points(spark, small, root=scratch)
    start, end = (dt.datetime(2026, 3, 2, 2, m, tzinfo=dt.timezone.utc) for m in (5, 35))
    view = merging.merged_points(spark, f"{scratch}/output", start, end)
    want = whole.where(F.col("_time").between(F.lit(start), F.lit(end - dt.timedelta(microseconds=1))))
    assert rows(view.select(*whole.columns)) == rows(want) != []
    assert len(view.inputFiles()) < 0.2 * len(merging.merged_points(spark, f"{scratch}/output").inputFiles())


def plain_starts(messages, commits, group):
    starts = {}
    for partition in {m.partition for m in messages}:
        offsets = [m.offset for m in messages if m.partition == partition]
        own = max((c for c in commits if c.group_id == group and c.partition == partition), key=lambda c: c.commit_seq, default=None)
        at = own.next_offset if own else None
        starts[partition] = at if at is not None and min(offsets) <= at <= max(offsets) + 1 else min(offsets)
    return starts


def test_a_writer_goes_on_from_its_groups_positions(spark, small, writes, scratch):
    messages = tables.table(spark, small, tables.TRADE_MESSAGES).select("partition", "offset").collect()
    table = tables.table(spark, small, tables.GROUP_COMMITS)
    commits = table.collect()
    group = "event-writer-group"
    starts = plain_starts(messages, commits, group)
    got = streams.resume_from_group_offsets(spark, small, root=f"{scratch}/first")
    want = [(*order[1:], *key, *fields) for order, key, fields in writes if order[2] >= starts[order[1]]]
    assert 0 < len(want) < len(writes) and rows(got) == sorted(want, key=str)

    done = merging.committed_positions(spark, f"{scratch}/first/output", group)
    topic = topics.Topic(tables.path(small, tables.TRADE_MESSAGES), group=group)
    assert streams.store_group_points(spark, topic, done, f"{scratch}/second").count() == 0
    assert rows(streams.store_group_points(spark, topic, table, f"{scratch}/first")) == sorted(want, key=str)


def test_lag_of_every_group(spark, small):
    messages = tables.table(spark, small, tables.TRADE_MESSAGES).select("partition", "offset", "timestamp").collect()
    commits = tables.table(spark, small, tables.GROUP_COMMITS).collect()
    want = []
    for group in {c.group_id for c in commits}:
        for partition, start in plain_starts(messages, commits, group).items():
            own = [m for m in messages if m.partition == partition]
            unread = [m.timestamp for m in own if m.offset >= start]
            want.append((group, partition, start, max(m.offset for m in own) + 1, len(unread), min(unread, default=None)))
    assert rows(batch.consumer_group_lag(spark, small)) == sorted(want, key=str)
