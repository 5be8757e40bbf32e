"""Normalise the rare JSON payloads that Spark would parse incorrectly."""

import json
from collections.abc import Collection

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    make_valid_utf8,
    octet_length,
    when,
)

# Payloads shorter than this cannot hit Spark's parser limits on number length, key length or nesting depth.
_MAX_SAFE_JSON_LENGTH = 1000

# Matches values that Spark may round, reformat or reject for duplicate keys: nested, fractional or negative zero.
_LOSSY_VALUE_PATTERN = r'"\s*:\s*(?:[\[{]|-?\d+[.eE]|-0)'


def normalize_json_object(
    payload: Column, text_fields: Collection[str], integer_fields: Collection[str]
) -> Column:
    """Rewrite ``payload`` so that Spark parses its fields correctly. Most payloads pass through unchanged.

    Rewriting drops unknown fields and serialises the remaining values as compact JSON strings, except for strings,
    nulls and short integers in ``integer_fields``. Payloads that are not standard JSON objects, or are nested
    beyond Python's recursion limit, are returned unchanged.
    """
    known_keys = {*text_fields, *integer_fields}
    integer_keys = set(integer_fields)

    # Numbers are represented as the bytes of their literal, and objects as tuples of key-value pairs.
    def to_compact_json(value: object) -> str:
        if isinstance(value, tuple):
            return (
                "{"
                + ",".join(
                    f"{to_compact_json(key)}:{to_compact_json(item)}"
                    for key, item in value
                )
                + "}"
            )
        if isinstance(value, list):
            return "[" + ",".join(map(to_compact_json, value)) + "]"
        return (
            value.decode()
            if isinstance(value, bytes)
            else json.dumps(value, ensure_ascii=False)
        )

    def normalize_value(key: str, value: object) -> object:
        if (
            key in integer_keys
            and isinstance(value, bytes)
            and len(value) < 20
            and value.lstrip(b"-").isdigit()
        ):
            return int(value)
        return (
            value if value is None or isinstance(value, str) else to_compact_json(value)
        )

    def reject_constant(constant: str) -> None:
        raise ValueError(f"{constant} is not standard JSON")

    def normalize_payload(text: str) -> str | None:
        hooks = {
            "parse_int": str.encode,
            "parse_float": str.encode,
            "parse_constant": reject_constant,
        }
        try:
            parsed = json.loads(text, object_pairs_hook=tuple, **hooks)
            if not isinstance(parsed, tuple):
                return None
            return json.dumps(
                {
                    key: normalize_value(key, value)
                    for key, value in parsed
                    if key in known_keys
                }
            )
        except (ValueError, RecursionError):
            return None

    @arrow_udf("string")
    def normalize_batch(payloads: pa.Array) -> pa.Array:
        normalized = pa.array(
            [normalize_payload(text) for text in payloads.drop_null().to_pylist()],
            payloads.type,
        )
        return pc.replace_with_mask(payloads, payloads.is_valid(), normalized)

    needs_rewrite = (octet_length(payload) >= _MAX_SAFE_JSON_LENGTH) | payload.rlike(
        _LOSSY_VALUE_PATTERN
    )
    return coalesce(
        normalize_batch(when(needs_rewrite, make_valid_utf8(payload))), payload
    )
