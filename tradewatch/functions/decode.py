"""Decoding JSON message bytes into typed columns, all as built-in expressions.

A message is accepted as JSON only when its bytes are valid UTF-8 and hold one
JSON object. Each field is then read by its JSON kind: a field of the wrong
kind (a boolean price, a numeric ticker, an object anywhere) decodes to NULL
instead of being coerced, and numeric strings are accepted where numbers are.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Kinds reported by schema_of_variant for a JSON number.
_NUMERIC_KINDS = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")
# A decimal number written as text: optional sign, digits with an optional
# fraction, optional exponent.
_NUMBER_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# ISO-8601 instant: date, 'T' or space, clock with optional fraction, then 'Z'
# or a numeric offset.
_ISO_INSTANT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})$"


def value_text(value: Column) -> Column:
    """Message bytes as text; invalid UTF-8 sequences become U+FFFD."""
    return F.make_valid_utf8(value.cast("string"))


def accept_repeated_keys(spark: SparkSession) -> None:
    """Lets JSON objects repeat a key from now on, as most JSON readers do."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


# Stands after a message while it is parsed.
_END = "end of message"
# Whitespace JSON allows around a value: space, tab, line feed, carriage return.
_JSON_SPACE = " \t\n\r"


def parse_object(value: Column) -> Column:
    """The message as a VARIANT object, or NULL if it is not exactly one.

    Bytes must be valid UTF-8, parse as JSON and, once surrounding JSON
    whitespace is trimmed, open with '{' and close with '}'. The parser stops
    at the end of the first value, so the message is parsed as the first of two
    list elements: only if nothing but the object stands there is the second one
    the known marker, and the last. An object that repeats a key is accepted only
    in a session that ``accept_repeated_keys`` has set up; the last value counts.
    """
    text = value.cast("string")
    trimmed = F.trim(text, F.lit(_JSON_SPACE))
    is_object = (
        F.is_valid_utf8(text)
        & trimmed.startswith("{")
        & trimmed.endswith("}")
    )
    listed = F.when(is_object, F.try_parse_json(F.concat(F.lit("["), trimmed, F.lit(f',"{_END}"]'))))
    alone = (F.try_variant_get(listed, "$[1]", "string") == _END) & F.try_variant_get(listed, "$[2]", "variant").isNull()
    return F.when(alone, F.try_variant_get(listed, "$[0]", "variant"))


_STRING_OR_NUMBER = r'"([^"\\]*+(?:\\.[^"\\]*+)*+")|(-?[0-9][0-9.eE+-]*+)'


def parse_with_number_text(value: Column) -> Column:
    """A message known to be JSON, with each number as a string of its digits.

    So that the two stay apart, ``n`` stands before a number's text and ``s`` before that of
    a string, keys included. ``written_json`` takes both away again.
    """
    # Control characters can't stand in JSON, so they can mark the places: a string comes
    # out as \x02..."\x01\x01 and a number as \x02\x01...\x01.
    marked = F.regexp_replace(value.cast("string"), _STRING_OR_NUMBER, "\x02$1\x01$2\x01")
    strings = F.replace(marked, F.lit("\x01\x01"), F.lit(""))
    numbers = F.regexp_replace(strings, "\x02\x01([^\x01]+)\x01", '"n$1"')
    return F.try_parse_json(F.replace(numbers, F.lit("\x02"), F.lit('"s')))


def written_key(key: Column) -> Column:
    """A key of an object from ``parse_with_number_text``, as sent."""
    return F.substring(key, 2, 1 << 30)


def written_json(v: Column) -> Column:
    """Compact JSON text of a value from ``parse_with_number_text``, its numbers as sent."""
    # Only a quote that opens a string has no backslash before it and a letter behind it.
    numbers = F.regexp_replace(F.to_json(v), r'(?<!\\)"n([^"]*)"', "$1")
    return F.regexp_replace(numbers, r'(?<!\\)"s', '"')


def _kind(v: Column, field: str) -> Column:
    return F.schema_of_variant(F.try_variant_get(v, f"$.{field}", "variant"))


def _is_number(kind: Column) -> Column:
    return kind.isin(*_NUMERIC_KINDS) | kind.startswith("DECIMAL")


def string_field(v: Column, field: str) -> Column:
    """A JSON string exactly as sent; any other kind is NULL."""
    return F.when(_kind(v, field) == "STRING", F.try_variant_get(v, f"$.{field}", "string"))


def digits_field(v: Column, field: str) -> Column:
    """A JSON string as sent, or a JSON number as its digits."""
    kind = _kind(v, field)
    return F.when((kind == "STRING") | _is_number(kind), F.try_variant_get(v, f"$.{field}", "string"))


def double_field(v: Column, field: str) -> Column:
    """A JSON number, or a string holding a decimal number, as double."""
    kind = _kind(v, field)
    text = F.try_variant_get(v, f"$.{field}", "string")
    return (
        F.when(_is_number(kind), F.try_variant_get(v, f"$.{field}", "double"))
        .when((kind == "STRING") & text.rlike(_NUMBER_TEXT), text.try_cast("double"))
    )


def integer_field(v: Column, field: str, type_name: str = "int") -> Column:
    """A JSON number or numeric string, fraction truncated toward zero.

    The value passes through an exact decimal with 18 fraction digits. Further
    digits are cut off first, so that nothing is rounded up (3.9999999999 gives 3,
    not 4, however many nines follow).
    """
    kind = _kind(v, field)
    text = F.try_variant_get(v, f"$.{field}", "string")
    is_number = _is_number(kind) | ((kind == "STRING") & text.rlike(_NUMBER_TEXT))
    # Only a longer text has further digits.
    cut = F.when(F.length(text) > 19, F.regexp_replace(text, r"(\.[0-9]{18})[0-9]+", "$1")).otherwise(text)
    # Spark casts a decimal to int by way of a double, but to long exactly.
    number = F.when(is_number, cut.try_cast("decimal(38,18)")).try_cast("long")
    return F.when(kind == "BIGINT", F.try_variant_get(v, f"$.{field}", "long")).otherwise(number).try_cast(type_name)


def boolean_field(v: Column, field: str) -> Column:
    """A JSON true or false; any other kind is NULL."""
    return F.when(_kind(v, field) == "BOOLEAN", F.try_variant_get(v, f"$.{field}", "boolean"))


def instant_field(v: Column, field: str) -> Column:
    """An ISO-8601 instant written as a JSON string, cut to milliseconds."""
    text = string_field(v, field)
    # Spark reads no more than nine digits of a second, and only a text of over 30 characters has more.
    micros = F.when(F.length(text) > 30, F.regexp_replace(text, r"(\.[0-9]{6})[0-9]+", "$1")).otherwise(text)
    parsed = F.when(text.rlike(_ISO_INSTANT), micros.try_cast("timestamp"))
    return F.date_trunc("millisecond", parsed)


def trade_fields(v: Column) -> list[Column]:
    """The six trade columns of the trade schema, decoded from a message object."""
    return [
        string_field(v, "ticker").alias("ticker"),
        double_field(v, "price").alias("price"),
        integer_field(v, "volume").alias("volume"),
        string_field(v, "event_type").alias("event_type"),
        digits_field(v, "trader_id").alias("trader_id"),
        instant_field(v, "timestamp").alias("timestamp"),
    ]


def stat_fields(v: Column) -> list[Column]:
    """The four window statistics and the label of a labelled message."""
    return [
        double_field(v, "avg_price").alias("avg_price"),
        double_field(v, "price_std").alias("price_std"),
        double_field(v, "avg_volume").alias("avg_volume"),
        double_field(v, "vol_std").alias("vol_std"),
        string_field(v, "anomaly_flag").alias("anomaly_flag"),
    ]


def missing_reason(checks: list[tuple[str, Column]]) -> Column:
    """'missing:' and the comma-separated names whose column is NULL, or NULL."""
    names = F.concat_ws(",", *[F.when(c.isNull(), F.lit(n)) for n, c in checks])
    return F.when(names != "", F.concat(F.lit("missing:"), names))


# In line protocol a backslash before a space, comma or '=' makes it part of a tag.
_UNESCAPED = r"(?<!\\)"


def line_parts(line: Column) -> Column:
    """A line of line protocol as ``measurement``, ``tags`` and ``fields`` (maps of text) and ``time``.

    Field values are numbers; text fields are not supported. A tag's value must
    not end in a backslash, which the format can't tell from an escape.
    """
    parts = F.split(line, f"{_UNESCAPED} ")
    series = F.split(parts[0], f"{_UNESCAPED},", 2)
    tags = F.str_to_map(F.get(series, F.lit(1)), F.lit(f"{_UNESCAPED},"), F.lit(f"{_UNESCAPED}="))
    nanos = F.get(parts, F.lit(2)).cast("long")
    return F.struct(
        series[0].alias("measurement"),
        F.transform_values(tags, lambda _, v: F.regexp_replace(v, r"\\([ ,=])", "$1")).alias("tags"),
        F.str_to_map(F.get(parts, F.lit(1)), F.lit(","), F.lit("=")).alias("fields"),
        F.timestamp_micros(F.call_function("div", nanos, F.lit(1000))).alias("time"),
    )
