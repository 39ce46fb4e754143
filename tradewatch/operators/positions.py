"""Positions of consumer groups on a topic."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def topic_bounds(messages: DataFrame) -> DataFrame:
    """``(partition, least, end_offset)``: the first offset of each partition, and the one after its last."""
    return messages.groupBy("partition").agg(F.min("offset").alias("least"), (F.max("offset") + 1).alias("end_offset"))


def latest_commits(commits: DataFrame) -> DataFrame:
    """Each group's position per partition by its last commit, even if an earlier one was further on."""
    return commits.groupBy("group_id", "partition").agg(F.max_by("next_offset", "commit_seq").alias("next_offset"))


def start_offset() -> Column:
    """Where a group goes on: its committed position, or the first message if that is missing or out of range."""
    committed = F.col("next_offset")
    return F.when(committed.between(F.col("least"), F.col("end_offset")), committed).otherwise(F.col("least"))


def group_lag(messages: DataFrame, commits: DataFrame) -> DataFrame:
    """Per group and partition of the topic: where it goes on, the topic's end, and what it hasn't read.

    Messages are counted once between neighbouring positions, not once for each group.
    """
    latest = latest_commits(commits)
    groups = commits.agg(F.collect_set("group_id").alias("groups"))
    bounds = topic_bounds(messages)
    every = bounds.withColumn("one", F.lit(1)).join(groups.withColumn("one", F.lit(1)), "one").select("partition", "least", "end_offset", F.explode("groups").alias("group_id"))
    starts = every.join(latest, ["group_id", "partition"], "left").withColumn("start_offset", start_offset())
    cuts = starts.groupBy("partition").agg(F.array_sort(F.collect_set("start_offset")).alias("cuts"))
    placed = messages.join(F.broadcast(cuts), "partition").select("partition", "timestamp", F.size(F.filter("cuts", lambda c: c <= F.col("offset"))).alias("passed"), "cuts")
    between = placed.where("passed > 0").groupBy("partition", F.element_at("cuts", F.col("passed")).alias("cut")).agg(F.count("*").alias("n"), F.min("timestamp").alias("oldest"))
    unread = starts.join(between, "partition", "left")
    behind = F.col("cut") >= F.col("start_offset")
    return unread.groupBy("group_id", "partition", "start_offset", "end_offset").agg(
        F.coalesce(F.sum(F.when(behind, F.col("n"))), F.lit(0)).alias("unread"), F.min(F.when(behind, F.col("oldest"))).alias("oldest_unread")
    )
