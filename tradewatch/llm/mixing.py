"""Mixing sources to target weights, by exact word budgets.

Every document gets a hash-random key. Within its source, documents are taken
in key order until the source's budget of words is spent; a budget above the
source's size repeats the source whole first. Key ranges are summed before
documents are ordered, so a source that holds most rows is still ordered by
many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradewatch.llm.common import WORD, document_key, whole_text
from tradewatch.sources.store import stored

#: A source is repeated at most this many times.
MAX_EPOCHS = 3
#: Documents of one key range, on average over all sources.
RANGE_ROWS = 5_000
#: Sources by code point take these weights in turn.
WEIGHTS = (1, 2, 3)


def source_targets(sizes: DataFrame, weight: Column, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """``sizes`` (source, source_size, rank) with ``target``, the words each source should give.

    The targets share the total size by weight. None exceeds ``max_epochs``
    times its source's size; what is over goes to the other sources by weight.
    With level L a source gives ``least(weight * L, max_epochs * size)``, so
    the sources are filled in order of ``size / weight``, and L is that of the
    first source that its ceiling doesn't stop. Only one row per source is
    ordered here.
    """
    table = sizes.withColumn("weight", weight.cast("double")).withColumn(
        "ceiling", F.col("source_size") * F.lit(float(max_epochs))
    )
    filled = Window.orderBy(F.col("ceiling") / F.col("weight"), "rank")
    before = filled.rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy()
    total = F.sum("source_size").over(every)
    left = total - F.coalesce(F.sum("ceiling").over(before), F.lit(0.0))
    weights_left = F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    table = table.withColumn("level", left / weights_left)
    reached = F.when(F.col("level") * F.col("weight") <= F.col("ceiling"), F.col("level"))
    return table.withColumn("level", F.max(reached).over(every)).select(
        "source",
        "source_size",
        F.coalesce(F.least(F.col("level") * F.col("weight"), "ceiling"), "ceiling").alias("target"),
    )


def mix(
    docs: DataFrame, key: Column | None = None, weights: tuple[int, ...] = WEIGHTS, max_epochs: int = MAX_EPOCHS
) -> DataFrame:
    """``(key, size, source, source_size, target, taken)`` of every document.

    ``size`` counts the words, 0 for a NULL or blank text, and ``taken`` the
    words that the mix takes, repeats included. Sources are ranked by code
    point, a NULL source last, and take ``weights`` in turn. The document at a
    budget's end is taken in part, so each source gives exactly its target
    rounded to whole words. Equal rows have equal random keys and are told
    apart by nothing: one after the other, in either order, they take the same
    words in total. An empty table gives an empty result.
    """
    key = document_key(docs) if key is None else key
    sized = stored(
        docs.select(
            key.cast("long").alias("key"),
            F.col("source").cast("string").alias("source"),
            F.regexp_count(whole_text(F.col("text")), F.lit(WORD)).cast("long").alias("size"),
        ),
        "document-sizes",
    )
    by_source = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    ranked = by_source.withColumn("rank", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
    turn = F.element_at(F.array(*map(F.lit, weights)), F.pmod("rank", F.lit(len(weights))).cast("int") + 1)
    targets = stored(source_targets(ranked, turn, max_epochs), "source-targets")

    ranges = max(1, sized.count() // RANGE_ROWS)
    random_key = F.xxhash64(F.lit("mix"), "key")
    keyed = sized.withColumn("random", random_key).withColumn(
        "range", F.floor((F.col("random") / F.lit(2.0**64) + 0.5) * ranges).cast("long")
    )
    sums = keyed.groupBy("source", "range").agg(F.sum("size").alias("words"))
    earlier = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select(
        F.col("source").alias("of_source"),
        F.col("range").alias("of_range"),
        F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("start"),
    ).join(
        targets.select(F.col("source").alias("s"), "source_size", "target"), F.col("of_source").eqNullSafe(F.col("s"))
    ).drop("s")

    within = Window.partitionBy("source", "range").orderBy("random", "key", "size").rowsBetween(
        Window.unboundedPreceding, -1
    )
    ordered = keyed.withColumn("before", F.coalesce(F.sum("size").over(within), F.lit(0))).join(
        starts, F.col("source").eqNullSafe(F.col("of_source")) & (F.col("range") == F.col("of_range"))
    )
    budget = F.round("target").cast("long")
    epochs = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0).cast("long")
    rest = budget - epochs * F.col("source_size") - F.col("start") - F.col("before")
    taken = epochs * F.col("size") + F.greatest(F.lit(0), F.least(F.col("size"), rest))
    return ordered.select("key", "size", "source", "source_size", "target", taken.cast("long").alias("taken"))


def take_mix(docs: DataFrame) -> DataFrame:
    """The documents the mix takes words from, with ``taken``, the number of words.

    A document with more words taken than it has is to be repeated. Documents
    without any word have nothing to give and are left out. Of repeated rows
    each is kept with its share.
    """
    shares = mix(docs).groupBy("key").agg((F.sum("taken") / F.count("*")).cast("long").alias("taken"))
    columns = [c for c in docs.columns if c != "taken"]
    return (
        docs.select(*[F.col(f"`{c}`") for c in columns], document_key(docs).alias("_document_key"))
        .join(shares.withColumnRenamed("key", "_document_key").where("taken > 0"), "_document_key")
        .drop("_document_key")
    )


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """What a 1:2:3 mix of the sources takes from every document in ``documents``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return mix(docs, F.col("doc_id")).select(
        F.col("key").alias("doc_id"), "size", "source_size", "target", "taken"
    )
