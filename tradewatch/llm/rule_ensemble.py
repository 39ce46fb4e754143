"""Document quality by a sparse ensemble of rules.

Small trees are grown on labelled documents' text statistics. Every path from a
root is a rule, a conjunction of comparisons. A lasso logistic regression over
all rules gives most of them no weight; the others become one column expression.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewatch.llm.common import document_key, split_words, whole_text
from tradewatch.sources.store import stored

TREES = 20
DEPTH = 3
#: Strength of the lasso penalty; larger values keep fewer rules.
PENALTY = 0.002
#: Documents with a lower score are rejected.
ACCEPTED = 0.3
SEED = 42

#: Names of the text statistics, in the order of the trees' features.
STATISTICS = (
    "length", "word_length", "distinct_words", "distinct_lines", "symbols", "bars", "marks", "capitals", "digits"
)

Comparison = tuple[str, str, float]


@dataclass(frozen=True)
class Rule:
    """Holds where all of its (statistic, ``<=`` or ``>``, threshold) comparisons do."""

    comparisons: tuple[Comparison, ...]

    def holds(self) -> Column:
        found = F.lit(True)
        for name, sign, threshold in self.comparisons:
            found = found & (F.col(name) <= threshold if sign == "<=" else F.col(name) > threshold)
        return found


@dataclass(frozen=True)
class RuleEnsemble:
    """The rules with their weights, and the log odds where none holds."""

    intercept: float
    weighted: tuple[tuple[Rule, float], ...]

    def score(self) -> Column:
        """Probability of a good document, over the columns of ``text_statistics``."""
        odds = F.lit(self.intercept)
        for rule, weight in self.weighted:
            odds = odds + F.when(rule.holds(), F.lit(weight)).otherwise(F.lit(0.0))
        return 1 / (1 + F.exp(-odds))


def text_statistics(text: Column) -> dict[str, Column]:
    """Numbers that describe a text's form; all are 0 for an empty or NULL text, but for the shares of distinct parts."""
    text = whole_text(text)
    words, lines = split_words(text), F.split(text, "\n")
    letters = F.greatest(F.length(text), F.lit(1))

    def share(others: str) -> Column:
        return F.length(F.regexp_replace(text, others, "")) / letters

    return {
        "length": F.ln(F.length(text) + F.lit(1.0)),
        "word_length": F.length(text) / F.greatest(F.size(words), F.lit(1)),
        "distinct_words": F.size(F.array_distinct(words)) / F.greatest(F.size(words), F.lit(1)),
        "distinct_lines": F.size(F.array_distinct(lines)) / F.size(lines),
        "symbols": share(r"[^#*$%&<>]+"),
        "bars": share(r"[^|]+"),
        "marks": share(r"[^!?]+"),
        "capitals": share(r"[^A-Z]+"),
        "digits": share(r"[^0-9]+"),
    }


def tree_rules(description: str, names: tuple[str, ...]) -> list[Rule]:
    """The distinct paths in a forest's printed trees, each from a root to any node below it."""
    found: dict[Rule, None] = {}
    path: list[tuple[int, Comparison]] = []
    for line in description.splitlines():
        if re.match(r"\s*Tree \d+", line):
            path = []
        if test := re.match(r"(\s*)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", line):
            indent = len(test[1])
            path = [p for p in path if p[0] < indent] + [(indent, (names[int(test[2])], test[3], float(test[4])))]
            found[Rule(tuple(c for _, c in path))] = None
    return list(found)


def fit_rules(
    labelled: DataFrame, trees: int = TREES, depth: int = DEPTH, penalty: float = PENALTY, seed: int = SEED
) -> RuleEnsemble:
    """Learns from rows with the statistics and ``quality``, 0 or 1; other labels are left out.

    With labels of one kind only, or none, there is nothing to tell apart: all
    scores are then near 1, near 0 or one half.
    """
    rows = labelled.where(F.col("quality").isin(0, 1)).select(F.col("quality").cast("double").alias("label"), *STATISTICS)
    counts = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    good, bad = counts.get(1.0, 0), counts.get(0.0, 0)
    if not good or not bad:
        return RuleEnsemble(math.log((good + 0.5) / (bad + 0.5)), ())
    forest = RandomForestClassifier(
        numTrees=trees, maxDepth=depth, seed=seed, featureSubsetStrategy="onethird", subsamplingRate=0.7
    ).fit(rows.select("label", array_to_vector(F.array(*STATISTICS)).alias("features")))
    rules = tree_rules(forest.toDebugString, STATISTICS)
    if not rules:
        return RuleEnsemble(math.log(good / bad), ())
    held = F.array(*[r.holds().cast("double") for r in rules])
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=penalty, maxIter=60, standardization=False).fit(
        rows.select("label", array_to_vector(held).alias("features"))
    )
    weights = lasso.coefficients.toArray().tolist()
    return RuleEnsemble(float(lasso.intercept), tuple((r, w) for r, w in zip(rules, weights) if w))


def with_statistics(docs: DataFrame, key: Column) -> DataFrame:
    """``key`` and the text statistics of every document, stored."""
    numbers = text_statistics(F.col("text"))
    return stored(docs.select(key.alias("key"), *[numbers[n].cast("double").alias(n) for n in STATISTICS]), "text-statistics")


def score_documents(docs: DataFrame, labels: DataFrame, key: Column, learn_from: Column) -> DataFrame:
    """``(key, score)`` of every document; labels count only where ``learn_from`` holds for their ``doc_id``.

    Repeated rows get equal scores. A document without text is scored like any other.
    """
    numbers = with_statistics(docs, key)
    used = labels.where(learn_from).select(F.col("doc_id").alias("key"), "quality")
    model = fit_rules(stored(numbers.join(used, "key"), "labelled-statistics"))
    return numbers.select("key", model.score().alias("score"))


def drop_poor_documents(docs: DataFrame, labels: DataFrame, accepted: float = ACCEPTED) -> DataFrame:
    """The documents whose quality score is at least ``accepted``, with all their columns."""
    scores = score_documents(docs, labels, document_key(docs), F.lit(True))
    poor = scores.where(F.col("score") < accepted).select(F.col("key").alias("_document_key")).distinct()
    keyed = docs.withColumn("_document_key", document_key(docs))
    return keyed.join(poor, "_document_key", "left_anti").drop("_document_key")


def _held_out(doc_id: Column) -> Column:
    return F.crc32(doc_id.cast("string")) % 5 == 0


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document in ``documents``, learned from four fifths of ``labels``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    return score_documents(docs, labels, F.col("doc_id"), ~_held_out(F.col("doc_id"))).select(
        F.col("key").alias("doc_id"),
        _held_out(F.col("key")).alias("held_out"),
        "score",
        (F.col("score") >= ACCEPTED).cast("int").alias("predicted"),
    )
