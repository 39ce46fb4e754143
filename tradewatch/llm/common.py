"""Word expressions and document keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLANKS = " \t\n\x0b\x0c\r"
BLANK_RUN = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"


def whole_text(text: Column) -> Column:
    """The text, with NULL read as empty."""
    return F.coalesce(text, F.lit(""))


def split_words(text: Column) -> Column:
    """The words between ASCII blanks, in order; an empty array for none or NULL."""
    trimmed = F.btrim(whole_text(text), F.lit(BLANKS))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(
        F.split(trimmed, BLANK_RUN)
    )


def document_key(docs: DataFrame) -> Column:
    """``doc_id``, or for a row without one a number from its own values.

    The substitute lies above 2^62, so rows that do have an id sort first, and
    equal rows get equal keys.
    """
    own = F.xxhash64(*[F.col(f"`{c}`") for c in docs.columns]).bitwiseAND(F.lit((1 << 62) - 1))
    return F.coalesce(F.col("doc_id").cast("long"), own + F.lit(1 << 62))
