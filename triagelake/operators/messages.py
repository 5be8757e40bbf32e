"""Strict decoding of the JSON arrival messages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    from_json,
    get,
    isnull,
    lit,
    schema_of_variant,
    size,
    try_variant_get,
    when,
    xxhash64,
)

from triagelake.functions.evaluation import prevent_inlining
from triagelake.functions.json_text import normalize_json_object
from triagelake.functions.text import is_blank
from triagelake.sources.datasets import EVENT_FIELDS, to_ddl_schema

# Parsing the attendance type as a variant preserves its JSON type, distinguishing 2 from "2" and 2.0.
_FIELDS = to_ddl_schema(EVENT_FIELDS | {"attendance_type": "variant"})
_ENVELOPE_SCHEMA = f"items array<struct<{_FIELDS}>>, malformed string"
_STRICT_JSON_OPTIONS = {
    "columnNameOfCorruptRecord": "malformed",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}


def decode_messages(messages_df: DataFrame) -> DataFrame:
    """Add the eight event fields parsed from ``body``, and a rejection ``reason`` that is null for valid messages.

    Missing fields are null, unknown fields are ignored, and duplicate keys take the last value.

    ``from_json`` ignores trailing content after the first JSON value. To detect it, the body is parsed as the
    first element of an array ending in a sentinel derived from the body's hash. The array has two elements
    and ends in that sentinel only if the body is exactly one JSON value.
    """
    sentinel = xxhash64("body").cast("string")
    body = normalize_json_object(col("body"), EVENT_FIELDS, ["attendance_type"])
    envelope_json = concat(
        lit('{"items":['), body, lit(',{"event_id":"'), sentinel, lit('"}]}')
    )
    envelope = prevent_inlining(
        from_json(envelope_json, _ENVELOPE_SCHEMA, _STRICT_JSON_OPTIONS)
    )
    parsed_df = messages_df.withColumn("envelope", envelope).select(
        *messages_df.columns, "envelope.*"
    )

    event = get("items", 0)
    last_item = get("items", 1)
    is_single_object = (
        isnull("malformed")
        & (size("items") == 2)
        & (last_item["event_id"] == sentinel)
        & event.isNotNull()
    )
    attendance_type = event["attendance_type"]
    has_attendance_type = schema_of_variant(attendance_type) != "VOID"
    reason = (
        when(is_blank("body"), "empty_body")
        .when(~is_single_object.eqNullSafe(True), "not_an_object")
        .when(
            has_attendance_type & _variant_to_int(attendance_type).isNull(),
            "wrong_type",
        )
    )
    fields = {name: event[name] for name in EVENT_FIELDS} | {
        "attendance_type": _variant_to_int(attendance_type)
    }
    return parsed_df.withColumns(fields | {"reason": reason}).drop("items", "malformed")


def _variant_to_int(value: Column) -> Column:
    return when(
        schema_of_variant(value) == "BIGINT", try_variant_get(value, "$", "int")
    )
