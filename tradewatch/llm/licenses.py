"""Licence statements in texts, by ordered signature rules.

A text is reduced to its lower-case words. A rule's regular expression runs
only where its keyword occurs. A detection that lies inside another one's words
is dropped; of two over the same words the rule that stands first wins.
Everything is a column expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewatch.llm.common import whole_text
from tradewatch.llm.license_rules import Rule, rules
from tradewatch.llm.spans import let, matches

#: Runs of ASCII characters that are neither letters nor digits.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: Statements counted wherever they stand, with their labels.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
#: Any licence statement has one of these.
MENTION = (
    "licen|public domain|rights reserved|creative commons|spdx|permission (is|to) |redistribution and use"
    "| cc0 | cc by |wtfpl|open ?rail|nasa open source|mit no attribution"
)


def joined_words(text: Column) -> Column:
    """The lower-case words with one blank before, between and after them; one blank for none.

    Lower-casing touches letters outside A-Z too, which no rule tells apart.
    """
    words = F.btrim(F.regexp_replace(whole_text(text), BETWEEN_WORDS, " "))
    return F.when(words == "", F.lit(" ")).otherwise(F.concat(F.lit(" "), F.lower(words), F.lit(" ")))


def count_words(joined: Column) -> Column:
    """Words in a part of joined words that starts at a blank, up to its last blank but one."""
    return F.length(joined) - F.length(F.replace(joined, F.lit(" "), F.lit("")))


def phrase_places(joined: Column, phrases: dict[str, str] = PHRASES) -> Column:
    """Places of the phrases: array of (label, n, first, last), one for each phrase that occurs; words count from 0."""

    def places(phrase: str, label: str) -> Column:
        words = phrase.count(" ") + 1

        def summed(gaps: Column) -> Column:
            return F.struct(
                F.lit(label).alias("label"),
                (F.size(gaps) - 1).cast("long").alias("n"),
                count_words(F.element_at(gaps, 1)).cast("long").alias("first"),
                (count_words(joined) - count_words(F.element_at(gaps, -1)) - words).cast("long").alias("last"),
            )

        return F.when(
            F.contains(joined, F.lit(f" {phrase} ")), let(F.split(joined, f" {phrase}(?= )", -1), summed)
        )

    return F.filter(F.array(*[places(p, label) for p, label in phrases.items()]), lambda p: p.isNotNull())


def detections(joined: Column, signatures: list[Rule] | None = None) -> Column:
    """Licences found by the rules: array of (start, before_end, priority, label, sureness) by start.

    ``start`` counts characters of the joined words; ``before_end`` is the end
    with its sign changed, which sorts longer detections first.
    """
    table = F.array(
        *[
            F.struct(
                F.lit(r.priority).alias("priority"),
                F.lit(r.label).alias("label"),
                F.lit(r.keyword).alias("keyword"),
                F.lit(r.pattern).alias("pattern"),
                F.lit(r.sureness).alias("sureness"),
            )
            for r in (signatures or rules())
        ]
    )
    found = F.flatten(
        F.transform(
            F.filter(table, lambda r: F.contains(joined, r["keyword"]) & F.rlike(joined, r["pattern"])),
            lambda r: F.transform(
                matches(joined, r["pattern"]),
                lambda m: F.struct(
                    m["start"].alias("start"),
                    (-m["end"]).alias("before_end"),
                    r["priority"].alias("priority"),
                    r["label"].alias("label"),
                    r["sureness"].alias("sureness"),
                ),
            ),
        )
    )
    kind = "array<struct<start:bigint,before_end:bigint,priority:int,label:string,sureness:double>>"

    def outermost(state: Column, d: Column) -> Column:
        """Detections come by start, longer ones first, so one that ends no later than any before lies inside it."""
        inside = -d["before_end"] <= state["end"]
        return F.when(inside, state).otherwise(
            F.struct((-d["before_end"]).alias("end"), F.concat(state["kept"], F.array(d)).alias("kept"))
        )

    start = F.struct(F.lit(-1).cast("long").alias("end"), F.array().cast(kind).alias("kept"))
    kept = F.aggregate(F.array_sort(found), start, outermost, lambda s: s["kept"])
    return F.when(joined.rlike(MENTION), kept).otherwise(F.array().cast(kind))


def find_licenses(docs: DataFrame) -> DataFrame:
    """``docs`` with ``joined_words``, ``phrases`` and ``detections`` of the text; columns of those names are replaced.

    A NULL or blank text has no words and no licence.
    """
    new = ("joined_words", "phrases", "detections")
    columns = [F.col(f"`{c}`") for c in docs.columns if c not in new]
    words = docs.select(*columns, F.explode(F.array(joined_words(F.col("text")))).alias("joined_words"))
    joined = F.col("joined_words")
    found = F.struct(phrase_places(joined).alias("phrases"), detections(joined).alias("detections"))
    return words.select("*", F.inline(F.array(found)))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence statements of every document in ``documents``; ``score`` is how sure the surest one is."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    phrases, found = F.col("phrases"), F.col("detections")
    base = F.array_distinct(F.transform(phrases, lambda p: p["label"]))
    every = F.array_union(base, F.transform(found, lambda d: d["label"]))
    sureness = F.array_max(F.transform(found, lambda d: d["sureness"]))
    return find_licenses(docs).select(
        "doc_id",
        (count_words(F.col("joined_words")) - 1).cast("long").alias("n_words"),
        F.aggregate(phrases, F.lit(0).cast("long"), lambda n, p: n + p["n"]).alias("n_base"),
        F.array_min(F.transform(phrases, lambda p: p["first"])).alias("first_word"),
        F.array_max(F.transform(phrases, lambda p: p["last"])).alias("last_word"),
        F.array_join(F.array_sort(base), ",").alias("base_labels"),
        F.array_join(F.array_sort(every), ",").alias("labels"),
        F.coalesce(F.greatest(sureness, F.when(F.size(phrases) > 0, F.lit(0.8))), F.lit(0.0)).alias("score"),
    )
