"""Topics of JSON messages, read in batch or as a stream.

A topic is either a Kafka topic (``kafka:`` followed by the bootstrap
servers) or a folder or file of Parquet rows shaped as the Kafka source
delivers them: key, value, topic, partition, offset, timestamp, timestampType.
Decoding is a projection over ``value``; nothing is inferred.
"""

from __future__ import annotations

import posixpath
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewatch.functions import decode
from tradewatch.schemas import TOPIC_RECORD

TRADE_REQUIRED = ["ticker", "event_type", "price", "volume", "timestamp"]
FLAGGED_REQUIRED = ["ticker", "event_type", "price", "volume"]


@dataclass(frozen=True)
class Topic:
    """Where a topic's messages live.

    ``location`` is ``kafka:host:port[,host:port]`` for a Kafka cluster, else a
    Parquet folder or file. ``name`` is the Kafka topic; ``group`` the consumer
    group used to label the reader.
    """

    location: str
    name: str = "stock_events"
    group: str | None = None
    options: dict = field(default_factory=dict)

    @property
    def is_kafka(self) -> bool:
        return self.location.startswith("kafka:")


def _kafka_options(topic: Topic, spark: SparkSession) -> dict:
    # minPartitions splits offset ranges across at least one task per core,
    # so a topic with few partitions is still read and decoded in parallel.
    opts = {
        "kafka.bootstrap.servers": topic.location[len("kafka:"):],
        "subscribe": topic.name,
        "startingOffsets": "earliest",
        "minPartitions": str(spark.sparkContext.defaultParallelism),
    }
    if topic.group:
        opts["kafka.group.id"] = topic.group
    opts.update(topic.options)
    return opts


def _status(spark: SparkSession, location: str):
    """Hadoop's file status of a path on any file system Spark can read, or None."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    files = path.getFileSystem(spark._jsc.hadoopConfiguration())
    return files.getFileStatus(path) if files.exists(path) else None


def _stream_files(spark: SparkSession, location: str, max_files: int | None):
    reader = spark.readStream.schema(TOPIC_RECORD)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    status = _status(spark, location)
    if status is not None and status.isFile():
        # A single Parquet file: stream its folder, filtered to that file.
        reader = reader.option("pathGlobFilter", posixpath.basename(location))
        location = posixpath.dirname(location)
    return reader.parquet(location)


def spread(spark: SparkSession, messages: DataFrame) -> DataFrame:
    """Spreads messages round-robin over every core when the source yields
    fewer splits than there are cores.

    Decoding JSON is the costliest step per message, and a small topic stored
    in a few large row groups would otherwise be parsed by a few tasks. A
    large source already yields many more splits than cores and is left
    as it is, without a shuffle. (Kafka sources get the same effect from
    ``minPartitions``, without a shuffle.)
    """
    cores = spark.sparkContext.defaultParallelism
    if messages.rdd.getNumPartitions() < cores:
        return messages.repartition(cores)
    return messages


def read_topic(spark: SparkSession, topic: Topic | str) -> DataFrame:
    """All messages of a topic as a batch DataFrame."""
    topic = Topic(topic) if isinstance(topic, str) else topic
    decode.accept_repeated_keys(spark)
    if topic.is_kafka:
        return spark.read.format("kafka").options(**_kafka_options(topic, spark)).load()
    return spread(spark, spark.read.schema(TOPIC_RECORD).parquet(topic.location))


def stream_topic(spark: SparkSession, topic: Topic | str, max_per_trigger: int | None = None) -> DataFrame:
    """A topic as a streaming DataFrame, from the earliest message.

    ``max_per_trigger`` bounds a micro-batch: in messages on Kafka, in files
    for a Parquet topic.
    """
    topic = Topic(topic) if isinstance(topic, str) else topic
    decode.accept_repeated_keys(spark)
    if topic.is_kafka:
        opts = _kafka_options(topic, spark)
        if max_per_trigger:
            opts["maxOffsetsPerTrigger"] = str(max_per_trigger)
        return spark.readStream.format("kafka").options(**opts).load()
    return _stream_files(spark, topic.location, max_per_trigger)


# Kafka producer partitioner that cycles through a topic's partitions.
ROUND_ROBIN_PARTITIONER = "org.apache.kafka.clients.producer.RoundRobinPartitioner"


def kafka_sink_options(topic: Topic, round_robin: bool = False) -> dict:
    """Producer options for writing to a Kafka topic.

    ``round_robin`` spreads messages evenly over the topic's partitions
    whatever their keys; otherwise keyed messages go to their key's partition.
    """
    opts = {"kafka.bootstrap.servers": topic.location[len("kafka:"):], "topic": topic.name}
    if round_robin:
        opts["kafka.partitioner.class"] = ROUND_ROBIN_PARTITIONER
    return opts


def write_topic(spark: SparkSession, messages: DataFrame, topic: Topic | str,
                partitions: int = 1, round_robin: bool = False) -> None:
    """Appends messages (``value``, optional ``key``) to a topic.

    On Kafka the producer assigns partitions and offsets. On a Parquet topic
    the rows are stored Kafka-shaped: keyed messages go to the partition of
    their key's hash, unkeyed ones (or all, with ``round_robin``) are spread
    evenly over ``partitions``, row by row. Offsets continue after the
    largest one already stored; they are unique and increasing, though not
    contiguous, since each task numbers its rows independently.
    """
    topic = Topic(topic) if isinstance(topic, str) else topic
    if "key" not in messages.columns:
        messages = messages.withColumn("key", F.lit(None).cast("binary"))
    messages = messages.select(F.col("key").cast("binary"), F.col("value").cast("binary"))
    if topic.is_kafka:
        messages.write.format("kafka").options(**kafka_sink_options(topic, round_robin)).save()
        return
    in_turn = F.pmod(F.monotonically_increasing_id(), F.lit(partitions))
    by_key = F.pmod(F.xxhash64("key"), F.lit(partitions))
    partition = in_turn if round_robin else F.when(F.col("key").isNull(), in_turn).otherwise(by_key)
    base = 0
    if _status(spark, topic.location) is not None:
        stored = spark.read.schema(TOPIC_RECORD).parquet(topic.location).agg(F.max("offset")).first()[0]
        base = 0 if stored is None else stored + 1
    rows = messages.select(
        "key",
        "value",
        F.lit(topic.name).alias("topic"),
        partition.cast("int").alias("partition"),
        (F.monotonically_increasing_id() + F.lit(base)).alias("offset"),
        F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestampType"),
    )
    rows.write.mode("append").parquet(topic.location)


def with_object(messages: DataFrame) -> DataFrame:
    """Adds ``_obj``: the message as a JSON object, or NULL if it is not one."""
    return messages.withColumn("_obj", decode.parse_object(F.col("value")))


def _decoded(messages: DataFrame, flagged: bool) -> DataFrame:
    obj = with_object(messages)
    v = F.col("_obj")
    cols = decode.trade_fields(v) + (decode.stat_fields(v) + [decode.boolean_field(v, "is_late").alias("is_late")] if flagged else [])
    # The fields are read inside a generator over the parsed object. A filter
    # on a decoded column (ticker IS NOT NULL, say) cannot move below a
    # generator, whereas below a plain projection it would carry its own copy
    # of the JSON parse and every message would be parsed twice.
    # They are computed below it, since a generator repeats what its fields have in common.
    fields = F.struct(v.isNotNull().alias("_is_object"), *cols)
    return obj.withColumn("_fields", fields).select(
        "partition",
        "offset",
        F.col("timestamp").alias("arrival"),
        "value",
        F.inline(F.array("_fields")),
    )


def decode_trade_messages(messages: DataFrame) -> DataFrame:
    """Typed trades, one row per message holding a JSON object.

    Also carries ``arrival``, the message's own timestamp.
    """
    return _decoded(messages, flagged=False).where("_is_object").drop("value", "_is_object")


def decode_flagged_messages(messages: DataFrame) -> DataFrame:
    """Typed labelled trades, one row per message holding a JSON object."""
    return _decoded(messages, flagged=True).where("_is_object").drop("value", "_is_object")


def _split(messages: DataFrame, flagged: bool, required: list[str]) -> DataFrame:
    d = _decoded(messages, flagged)
    missing = decode.missing_reason([(c, F.col(c)) for c in required])
    reason = F.when(~F.col("_is_object"), F.lit("malformed")).otherwise(missing)
    return d.withColumn("reason", reason)


def split_trade_messages(messages: DataFrame) -> DataFrame:
    """Decoded trade messages with ``reason``: NULL when accepted, else why not.

    A message is rejected as 'malformed' when it is not one JSON object, or as
    'missing:' and the fields that are absent, null or do not parse.
    """
    return _split(messages, False, TRADE_REQUIRED)


def split_flagged_messages(messages: DataFrame) -> DataFrame:
    """Decoded labelled messages with ``reason`` as for trades; only ticker,
    side, price and volume are required (labels and statistics get defaults)."""
    return _split(messages, True, FLAGGED_REQUIRED)


def rejects(split: DataFrame) -> DataFrame:
    """Quarantine rows: position, reason and the value as text."""
    return split.where(F.col("reason").isNotNull()).select(
        "partition", "offset", "reason", decode.value_text(F.col("value")).alias("value_text")
    )


def accepted(split: DataFrame) -> DataFrame:
    """Rows that passed every check, without the bookkeeping columns."""
    return split.where(F.col("reason").isNull()).drop("reason", "value", "_is_object")


def declared_columns(messages: DataFrame, schema: str = "msg string") -> DataFrame:
    """Any caller-declared columns read from JSON object messages.

    String columns take the key's value only when it is a JSON string.
    """
    from pyspark.sql.types import StringType, _parse_datatype_string

    struct = _parse_datatype_string(schema)
    v = F.col("_obj")
    cols = [v.isNotNull().alias("_is_object")]
    for f in struct.fields:
        if isinstance(f.dataType, StringType):
            cols.append(decode.string_field(v, f.name).alias(f.name))
        else:
            cols.append(F.try_variant_get(v, f"$.{f.name}", f.dataType.simpleString()).alias(f.name))
    # Read through a generator so the object filter does not parse again.
    read = with_object(messages).select("partition", "offset", F.inline(F.array(F.struct(*cols))))
    return read.where("_is_object").drop("_is_object")


def message_fields(messages: DataFrame) -> DataFrame:
    """One row per JSON object message and top-level key: the key and its
    value as compact JSON text, with numbers as written."""
    # A message that is not an object has no map and explodes to no rows.
    obj = with_object(messages)
    written = F.when(F.col("_obj").isNotNull(), decode.parse_with_number_text(F.col("value")))
    as_map = F.try_variant_get(written, "$", "map<string,variant>")
    return obj.select("partition", "offset", F.explode(as_map).alias("field", "_v")).select(
        "partition", "offset", decode.written_key(F.col("field")).alias("field"), decode.written_json(F.col("_v")).alias("json_value")
    )
