"""Places of regular-expression matches, as column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

BLOCK = 256


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, with ``value`` computed once however often the body uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _running(values: Column, join: Callable[[Column, Column], Column]) -> Column:
    """All values before each place joined, from 0, and at the end all of them."""
    start = F.array(F.lit(0).cast("long"))
    return F.aggregate(
        values, start, lambda sofar, v: F.concat(sofar, F.array(join(F.element_at(sofar, -1), v)))
    )


def running_sums(values: Column, join: Callable[[Column, Column], Column] = lambda a, b: a + b) -> Column:
    """For each place of an array<long>, the sum of all values before it, or what else ``join`` makes of them and 0.

    Sums are built in blocks, so that long arrays aren't copied for each value.
    """
    blocks = F.transform(
        F.sequence(F.lit(0), F.greatest(F.lit(0), F.floor((F.size(values) - 1) / BLOCK)).cast("int")),
        lambda b: _running(F.slice(values, b * BLOCK + 1, BLOCK), join),
    )
    return let(
        blocks,
        lambda bs: let(
            _running(F.transform(bs, lambda b: F.element_at(b, -1)), join),
            lambda starts: F.flatten(
                F.transform(
                    bs,
                    lambda b, i: F.transform(F.slice(b, 1, F.size(b) - 1), lambda s: join(s, F.get(starts, i))),
                )
            ),
        ),
    )


def matches(text: Column, pattern: str | Column) -> Column:
    """All leftmost non-overlapping matches: array of (start, end, value).

    Places count code points from 0, the end excluded. The matches and the
    text between them are taken apart by two passes of the same pattern, and
    their lengths add up to the places. The pattern must not match the empty
    string or look behind.
    """
    regex = F.lit(pattern) if isinstance(pattern, str) else pattern
    return let(
        F.struct(
            F.split(text, pattern, -1).alias("gaps"), F.regexp_extract_all(text, regex, 0).alias("values")
        ),
        lambda cut: let(
            F.zip_with(
                F.slice(cut["gaps"], 1, F.size(cut["values"])),
                cut["values"],
                lambda gap, value: F.struct(
                    F.length(gap).cast("long").alias("gap"), F.length(value).cast("long").alias("size"), value.alias("value")
                ),
            ),
            lambda parts: let(
                running_sums(F.transform(parts, lambda p: p["gap"] + p["size"])),
                lambda starts: F.transform(
                    parts,
                    lambda p, i: F.struct(
                        (F.get(starts, i) + p["gap"]).alias("start"),
                        (F.get(starts, i) + p["gap"] + p["size"]).alias("end"),
                        p["value"].alias("value"),
                    ),
                ),
            ),
        ),
    )
