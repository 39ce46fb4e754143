"""Encoding rows as JSON messages, ISO-8601 text and line protocol."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Producer format of event times: UTC, milliseconds, 'T' and 'Z'.
ISO_T_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"
# Detection sink's format: a space in place of 'T'.
ISO_SPACE_FORMAT = "yyyy-MM-dd HH:mm:ss.SSS'Z'"


def utc_clock(ts: Column) -> Column:
    """The UTC wall clock of a timestamp, from its microseconds since 1970.

    Going through the session's own wall clock would confuse the hour that a
    change from summer time repeats.
    """
    seconds = F.unix_micros(ts).cast("decimal(20,0)") / F.lit(1_000_000)
    none = F.lit(0)
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(none, none, none, seconds.cast("decimal(18,6)"))


def format_utc(ts: Column, pattern: str = ISO_T_FORMAT) -> Column:
    """Timestamp as UTC text, whatever the session time zone."""
    return F.date_format(utc_clock(ts), pattern)


def json_object(columns: list[tuple[str, Column]]) -> Column:
    """A JSON object with the given keys in order; NULLs are written as null."""
    return F.to_json(
        F.struct(*[c.alias(k) for k, c in columns]),
        {"ignoreNullFields": "false"},
    )


def escape_tag(value: Column) -> Column:
    """Line-protocol tag value: a backslash before each space, comma and '='."""
    # In the replacement, an escaped backslash writes one literal backslash.
    return F.regexp_replace(value, r"([ ,=])", r"\\$1")


def float_text(x: Column) -> Column:
    """Decimal text that parses back to the same double."""
    return x.cast("string")


def line_protocol(
    measurement: str,
    tags: list[tuple[str, Column]],
    fields: list[tuple[str, Column, bool]],
    time: Column,
) -> Column:
    """One line-protocol line: measurement, tags, fields and nanosecond time.

    ``tags`` are written in key order and left out when NULL; ``fields`` are
    (name, column, is_integer) and are left out when NULL. A point with no
    non-NULL field gives NULL.
    """
    tag_parts = [
        F.when(c.isNotNull(), F.concat(F.lit(f",{k}="), escape_tag(c)))
        for k, c in sorted(tags, key=lambda t: t[0])
    ]
    field_parts = [
        F.when(
            c.isNotNull(),
            F.concat(F.lit(f"{k}="), c.cast("bigint").cast("string"), F.lit("i"))
            if is_int
            else F.concat(F.lit(f"{k}="), float_text(c)),
        )
        for k, c, is_int in fields
    ]
    field_text = F.concat_ws(",", *field_parts)
    nanos = (F.unix_micros(time) * F.lit(1000)).cast("string")
    line = F.concat(
        F.lit(measurement),
        F.concat_ws("", *tag_parts),
        F.lit(" "),
        field_text,
        F.lit(" "),
        nanos,
    )
    return F.when(field_text != "", line)
