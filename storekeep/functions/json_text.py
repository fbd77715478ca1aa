"""Column expressions that parse JSON bodies with explicit schemas and build chat webhook payloads."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    from_json,
    lit,
    named_struct,
    struct,
    to_json,
    transform,
    when,
)

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_END_SENTINEL = "__end_of_body__"


def is_json_object(body: Column) -> Column:
    """Return whether the entire body is a single valid JSON object. Never null.

    Spark's JSON functions stop after the first value and return partial results for truncated input. The body is
    therefore parsed as the first element of an array, and is valid only if the parser reaches the sentinel after it.
    """
    wrapped_body = concat(lit("["), body, lit(f',{{"{_END_SENTINEL}":true}}]'))
    flags = from_json(
        wrapped_body, f"array<struct<{_END_SENTINEL}: boolean>>", _STRICT_JSON_OPTIONS
    )[_END_SENTINEL]
    reached_sentinel = flags.eqNullSafe(array(lit(None), lit(True)))
    return when(body.rlike(r"\A[ \t\r\n]*\{"), reached_sentinel).otherwise(False)


def json_field(body: Column, name: str, data_type: str) -> Column:
    """Extract a top-level field from a JSON object. Returns null if it is missing or does not match ``data_type``."""
    return from_json(body, f"`{name}` {data_type}", _STRICT_JSON_OPTIONS)[name]


def json_list(body: Column, name: str, element_type: str) -> Column:
    """Extract a top-level array of objects. Non-object elements keep their position and have null fields."""
    # A single non-object element fails the typed parse of the whole array, so fall back to parsing each element.
    fallback = transform(
        json_field(body, name, "array<string>"),
        lambda item: from_json(item, element_type),
    )
    return coalesce(json_field(body, name, f"array<{element_type}>"), fallback)


def chat_payload(message: Column | str) -> Column:
    """Build the JSON payload for posting a text message to a chat webhook, with no @-mentions."""
    return to_json(
        struct(
            lit("text").alias("msgtype"),
            named_struct(lit("content"), message).alias("text"),
            struct(
                array().cast("array<string>").alias("atMobiles"),
                lit(False).alias("isAtAll"),
            ).alias("at"),
        )
    )
