"""Quality rules whose cutoffs limit the share of good documents they reject.

Each measure of a document has a cutoff per stratum (language). On labelled
documents, a cutoff may be used if an exact binomial test shows that it rejects
no more than the allowed share of good ones. The level of the tests is divided
by their number, so that all guarantees hold together; the strictest cutoff
that passes is taken. Everything is a DataFrame operation.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradewatch.llm.common import split_words, whole_text
from tradewatch.llm.spans import let
from tradewatch.sources.store import stored

#: Share of a stratum's good documents that all its cutoffs together may reject.
FALSE_REJECTION = 0.05
#: Probability that any cutoff breaks its limit.
RISK = 0.05
#: Measures lie between 0 and 1; cutoffs are multiples of 1 / STEPS.
STEPS = 100
REPEAT_WINDOW = 8
#: Terms of a binomial sum taken one by one; the rest is bounded by a geometric series.
TERMS = 5_000


def repeated_words(words: Column, window: int = REPEAT_WINDOW) -> Column:
    """Words that lie in a run of ``window`` words found more than once in the text."""

    def covered(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def starts(s: Column) -> Column:
            twice = F.filter(
                s,
                lambda x, j: F.coalesce(F.get(s, j - 1)["h"] == x["h"], F.lit(False))
                | F.coalesce(F.get(s, j + 1)["h"] == x["h"], F.lit(False)),
            )
            return F.sort_array(F.transform(twice, lambda x: x["i"]))

        def total(at: Column) -> Column:
            return F.aggregate(
                F.transform(at, lambda x, j: F.least(F.lit(window), F.coalesce(F.get(at, j + 1) - x, F.lit(window)))),
                F.lit(0),
                lambda a, b: a + b,
            )

        return let(placed, lambda s: let(starts(s), total))

    hashes = F.transform(
        F.sequence(F.lit(1), F.size(words) - (window - 1)), lambda i: F.xxhash64(F.slice(words, i, window))
    )
    return F.when(F.size(words) <= window, F.lit(0)).otherwise(
        let(hashes, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0)).otherwise(covered(h)))
    )


def word_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``lang`` and the counts that the rules read, for every document.

    A NULL text counts as empty. Lines count if they hold a word; a line is a
    duplicate if an equal one stands before it.
    """
    text = whole_text(F.col("text"))
    parts = F.struct(
        split_words(F.col("text")).alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"),
        F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).alias("n_symbols"),
        F.length(F.regexp_replace(text, r"[^!]+", "")).alias("n_marks"),
    )
    cut = docs.select("doc_id", "lang", F.explode(F.array(parts)).alias("p"))
    return cut.select(
        "doc_id",
        "lang",
        F.size("p.words").cast("long").alias("n_words"),
        F.length(F.array_join("p.words", "")).cast("long").alias("word_chars"),
        F.col("p.n_symbols").cast("long").alias("n_symbols"),
        F.col("p.n_marks").cast("long").alias("n_marks"),
        F.size("p.lines").cast("long").alias("n_lines"),
        (F.size("p.lines") - F.size(F.array_distinct("p.lines"))).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("p.words")).cast("long").alias("n_repeat_words"),
    )


def measures() -> dict[str, Column]:
    """Shares from 0 (clean) to 1."""
    letters, words = F.greatest(F.col("word_chars"), F.lit(1)), F.greatest(F.col("n_words"), F.lit(1))
    return {
        "symbols": F.col("n_symbols") / letters,
        "marks": F.col("n_marks") / letters,
        "repeated_lines": F.col("n_dup_lines") / F.greatest(F.col("n_lines"), F.lit(1)),
        "repeated_words": F.col("n_repeat_words") / words,
    }


def _log_factorial(n: Column) -> Column:
    series = (n + 0.5) * F.ln(n) - n + 0.5 * math.log(2 * math.pi) + 1 / (12 * n) - 1 / (360 * n * n * n)
    return F.when(n <= 20, F.ln(F.factorial(F.least(n, F.lit(20)).cast("int")))).otherwise(series)


def binomial_tail(k: Column, n: Column, p: float) -> Column:
    """Probability of at most ``k`` hits in ``n`` draws of chance ``p``, 1 where k is not below n * p.

    The terms are summed from the largest down. What is left after ``TERMS``
    of them is replaced by an upper bound, so a test never passes wrongly.
    """
    k, n = k.cast("double"), n.cast("double")
    largest = F.exp(
        _log_factorial(n) - _log_factorial(k) - _log_factorial(n - k) + k * math.log(p) + (n - k) * math.log1p(-p)
    )
    start = F.struct(F.lit(1.0).alias("term"), F.lit(0.0).alias("sum"))

    def step(s: Column, i: Column) -> Column:
        ratio = (k - i) * (1 - p) / ((n - k + i + 1) * p)
        return F.struct((s["term"] * ratio).alias("term"), (s["sum"] + s["term"]).alias("sum"))

    first_ratio = k * (1 - p) / ((n - k + 1) * p)
    total = F.aggregate(
        F.sequence(F.lit(0), F.least(k, F.lit(TERMS)).cast("int")),
        start,
        step,
        lambda s: s["sum"] + s["term"] / (1 - first_ratio),
    )
    return F.when(k >= n * p, F.lit(1.0)).otherwise(F.least(F.lit(1.0), largest * total))


def safe_cutoffs(
    good: DataFrame, false_rejection: float = FALSE_REJECTION, risk: float = RISK, steps: int = STEPS
) -> DataFrame:
    """One row per ``lang`` with the strictest safe cutoff of each measure, NULL where none is safe.

    ``good`` holds the statistics of documents labelled as good. A document is
    rejected where a measure is at or above its cutoff. The allowed share is
    divided among the measures, the risk among all cutoffs tried.
    """
    named = measures()
    bins = good.select(
        "lang",
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(m).alias("measure"), F.least(F.lit(steps), F.floor(v * steps)).cast("int").alias("bin"))
                    for m, v in named.items()
                ]
            )
        ).alias("m"),
    ).select("lang", "m.*")
    counted = bins.groupBy("lang", "measure", "bin").count()
    tried = (
        counted.select("*", F.explode(F.sequence(F.lit(1), F.lit(steps))).alias("step"))
        .groupBy("lang", "measure", "step")
        .agg(F.sum("count").alias("n"), F.sum(F.when(F.col("bin") >= F.col("step"), F.col("count")).otherwise(0)).alias("k"))
        .withColumn("tests", F.count("*").over(Window.partitionBy()))
    )
    safe = binomial_tail(F.col("k"), F.col("n"), false_rejection / len(named)) <= risk / F.col("tests")
    return (
        tried.where(safe)
        .groupBy("lang")
        .agg(*[F.min(F.when(F.col("measure") == m, F.col("step") / steps)).alias(f"{m}_cutoff") for m in named])
    )


def judge(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The statistics of every document with ``base_failed`` and ``kept``.

    A document fails outright with fewer than 20 words, or with more than 30%
    of its words in repeated runs. Others are kept unless a measure reaches the
    cutoff of their language. A language without enough labelled documents has
    no cutoffs. Labels other than 1, NULL ones included, don't count as good.
    """
    counts = stored(word_statistics(docs), "word-statistics")
    good = counts.join(labels.where("quality = 1").select("doc_id").distinct(), "doc_id", "left_semi")
    cutoffs = stored(safe_cutoffs(good), "cutoffs").withColumnRenamed("lang", "of_lang")
    over = F.lit(False)
    for name, value in measures().items():
        over = over | F.coalesce(F.floor(value * STEPS) / STEPS >= F.col(f"{name}_cutoff"), F.lit(False))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return counts.join(cutoffs, F.col("lang").eqNullSafe(F.col("of_lang")), "left").select(
        *counts.columns, failed.alias("base_failed"), (~failed & ~over).alias("kept")
    )


def document_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts and verdict of every document in ``documents``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    return judge(docs, labels).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )
