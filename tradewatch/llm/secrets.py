"""Secrets in texts: known forms, and strings of high entropy.

A candidate string is read through a sliding window. The counts of its
characters are kept up to date as one character enters and one leaves, and the
window's Shannon entropy follows from them. Candidates are judged by the
entropy usual for their character class, and harmless forms are let through.
Everything is a column expression.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewatch.llm.common import whole_text
from tradewatch.llm.spans import let, matches, running_sums

ASSIGN = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ASSIGN_NAMES = r"(?i)password|passwd|secret|token|api_?key"
ACCESS = r"AKIA[A-Z0-9]+"
HEX = r"[0-9a-f]{24,}"
#: Long unbroken strings.
CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"
WINDOW = 20
#: Characters of each class, and the entropy in bits from which a window of 20 counts as random.
HEX_CHARACTERS, HEX_ENTROPY = "0123456789abcdef", 3.0
CODE_CHARACTERS, CODE_ENTROPY = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz+/_=-", 3.7
#: Letters alone must look more random, and change between small and capital ones as names in programs rarely do.
LETTERS_ENTROPY, MIXED_CASE = 3.9, "([a-z]+[A-Z]+){5}"
#: Parts that are long and varied, yet no secret: record ids, dates with times, alphabets, placeholders.
ALLOWED = (
    r"(?<![0-9A-Za-z])[0-9A-Fa-f]{8}-([0-9A-Fa-f]{4}-){3}[0-9A-Fa-f]{12}(?![0-9A-Za-z])"
    r"|(?<![0-9])[0-9]{4}-[0-9]{2}-[0-9]{2}([T_-][0-9]{2}([-_]?[0-9]{2}){1,2}(?![0-9]))?"
    r"|(?i:abcdefghijkl[a-z]*|0123456789(abcdef)?|example|placeholder|changeme|your[_-]|x{6,})"
)
#: A string of one of these kinds holds no secret.
HARMLESS = r"^[0-9+/_=-]+$|^[a-z+/_=-]+$|^[A-Z+/_=-]+$"
PLACEHOLDER = "[SECRET]"
#: Spans for which a long text is cut at once.
CUT = 64


def _count_changed(counts: Column, at: Column, by: int) -> Column:
    return F.concat(
        F.slice(counts, 1, at - 1), F.array(F.element_at(counts, at) + by), F.slice(counts, at + 1, F.size(counts))
    )


def _weight(count: Column) -> Column:
    """n * log2(n), and 0 for 0."""
    return F.when(count > 1, count * F.log2(count)).otherwise(F.lit(0.0))


def window_entropy(value: Column, characters: str, window: int = WINDOW) -> Column:
    """The highest entropy of any ``window`` characters in a row; of the whole string if it is shorter.

    All of the value's characters must be among ``characters``. With counts n
    in a window of w characters the entropy is log2(w) - sum(n * log2(n)) / w,
    and a step changes two of the counts.
    """
    width = F.least(F.length(value), F.lit(window))

    def step(places: Column):
        def of(state: Column, i: Column) -> Column:
            enters = F.element_at(places, i)
            seen = F.element_at(state["counts"], enters)
            grown = F.struct(
                _count_changed(state["counts"], enters, 1).alias("counts"),
                (state["sum"] + _weight(seen + 1) - _weight(seen)).alias("sum"),
            )

            def left(s: Column) -> Column:
                leaves = F.element_at(places, i - width)
                n = F.element_at(s["counts"], leaves)
                return F.struct(
                    _count_changed(s["counts"], leaves, -1).alias("counts"),
                    (s["sum"] + _weight(n - 1) - _weight(n)).alias("sum"),
                )

            moved = F.when(i > width, let(grown, left)).otherwise(grown)
            return let(
                moved,
                lambda s: F.struct(
                    s["counts"].alias("counts"),
                    s["sum"].alias("sum"),
                    F.when(i >= width, F.least(state["least"], s["sum"])).otherwise(state["least"]).alias("least"),
                ),
            )

        return of

    start = F.struct(
        F.array_repeat(F.lit(0), len(characters)).alias("counts"),
        F.lit(0.0).alias("sum"),
        F.lit(math.inf).alias("least"),
    )
    letters = F.transform(F.split(value, ""), lambda c: F.instr(F.lit(characters), c))
    return let(
        letters,
        lambda places: F.aggregate(F.sequence(F.lit(1), F.size(places)), start, step(places), lambda s: F.log2(width) - s["least"] / width),
    )


def _random_looking(value: Column) -> Column:
    code = window_entropy(value, CODE_CHARACTERS)
    return (
        F.when(value.rlike(HARMLESS), F.lit(False))
        .when(value.rlike("^[0-9a-f]+$"), window_entropy(value, HEX_CHARACTERS) >= HEX_ENTROPY)
        .when(value.rlike("[0-9]"), code >= CODE_ENTROPY)
        .otherwise(value.rlike(MIXED_CASE) & (code >= LETTERS_ENTROPY))
    )


def _holds_random(value: Column) -> Column:
    """Whether something random is left of a string once its allowed parts are taken out."""
    rest = F.regexp_extract_all(F.regexp_replace(value, ALLOWED, " "), F.lit(CANDIDATE), F.lit(0))
    return F.exists(rest, _random_looking)


def _spans(found: Column, kind: str, order: int) -> Column:
    return F.transform(
        found,
        lambda m: F.struct(
            m["start"].alias("start"), F.lit(order).alias("order"), m["end"].alias("end"), F.lit(kind).alias("kind")
        ),
    )


def _none() -> Column:
    return F.array().cast("array<struct<start:bigint,order:int,end:bigint,kind:string>>")


def secret_spans(text: Column) -> Column:
    """All secrets of a text by start: array of (start, order, end, kind).

    Places count code points, the end excluded. Kinds are, in ``order``,
    ``assign`` (a named value of 6 characters or more), ``access`` (cloud key
    ids), ``hex`` (24 digits or more) and ``entropy``. Kinds may overlap. A NULL
    or empty text has none.
    """
    text = whole_text(text)
    assign = F.filter(matches(text, ASSIGN), lambda m: F.length(F.regexp_extract(m["value"], ASSIGN, 2)) >= 6)
    access = F.filter(matches(text, ACCESS), lambda m: F.length(m["value"]) >= 20)
    random = F.filter(matches(text, CANDIDATE), lambda m: _holds_random(m["value"]))
    return F.array_sort(
        F.concat(
            F.when(text.rlike(ASSIGN_NAMES), _spans(assign, "assign", 0)).otherwise(_none()),
            F.when(text.contains("AKIA"), _spans(access, "access", 1)).otherwise(_none()),
            F.when(text.rlike(HEX), _spans(matches(text, HEX), "hex", 2)).otherwise(_none()),
            F.when(text.rlike(CANDIDATE), _spans(random, "entropy", 3)).otherwise(_none()),
        )
    )


def listed(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined with commas."""
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ","
    )


def find_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with ``secret_spans`` of its text; a column of that name is replaced.

    The spans pass through a generator, so later filters and expressions read
    them and don't compute them again.
    """
    columns = [F.col(f"`{c}`") for c in docs.columns if c != "secret_spans"]
    return docs.select(*columns, F.explode(F.array(secret_spans(F.col("text")))).alias("secret_spans"))


def redact(text: Column, spans: Column) -> Column:
    """The text with every span replaced by a placeholder; overlapping spans share one.

    The text is first cut at every ``CUT`` spans, since finding a place means walking there
    from the start of a string.
    """

    def pieces(block: Column) -> Column:
        """The text before each span that doesn't overlap earlier ones, with the placeholder behind it."""
        begin, end = F.element_at(block, 1)["after"], F.array_max(F.transform(block, lambda s: s["start"]))

        def of(part: Column) -> Column:
            return F.transform(
                F.filter(block, lambda s: s["start"] >= s["after"]),
                lambda s: F.concat(F.substr(part, (s["after"] - begin + 1).cast("int"), (s["start"] - s["after"]).cast("int")), F.lit(PLACEHOLDER)),
            )

        return let(F.substr(text, (begin + 1).cast("int"), F.greatest(end - begin, F.lit(0)).cast("int")), of)

    ends = F.transform(spans, lambda s: s["end"])
    placed = F.zip_with(spans, running_sums(ends, F.greatest), lambda s, after: F.struct(s["start"].alias("start"), after.alias("after")))
    whole = let(
        placed,
        lambda all_spans: F.array_join(
            F.flatten(F.transform(F.sequence(F.lit(0), F.floor((F.size(all_spans) - 1) / CUT).cast("int")), lambda b: pieces(F.slice(all_spans, b * CUT + 1, CUT)))), ""
        ),
    )
    return F.when(F.size(spans) > 0, F.concat(whole, F.substr(text, (F.array_max(ends) + 1).cast("int")))).otherwise(text)


def redact_documents(docs: DataFrame) -> DataFrame:
    """The documents with their secrets replaced; other texts, NULL included, stay as they are.

    All columns stay, whatever their names. ``n_chars`` follows the text if the table has it.
    """
    numbered = docs.toDF(*[f"column_{i}" for i in range(len(docs.columns))])
    found = find_secrets(numbered.withColumn("text", F.col(f"column_{docs.columns.index('text')}")))
    safe = found.select("*", F.explode(F.array(redact(F.col("text"), F.col("secret_spans")))).alias("safe_text"))
    columns = []
    for i, (name, kind) in enumerate(docs.dtypes):
        column = F.col(f"column_{i}")
        if name == "text":
            column = F.col("safe_text")
        elif name == "n_chars":
            column = F.when(F.size("secret_spans") > 0, F.length("safe_text").cast(kind)).otherwise(column)
        columns.append(column.alias(name))
    return safe.select(*columns)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of the secrets in every document of ``documents``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    spans = F.col("secret_spans")

    def count(kind: str) -> Column:
        return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return find_secrets(docs).select(
        "doc_id",
        count("assign"),
        count("access"),
        count("hex"),
        F.sha2(listed(F.filter(spans, lambda s: s["kind"] != "entropy")), 256).alias("base_sha256"),
        listed(spans).alias("spans"),
    )
