"""Strict JSON decoding and encoding on top of `from_json` and `to_json`."""

import re
from collections.abc import Callable, Iterable
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType

from devtide.functions.json_spelling import quote_string_fields
from devtide.schemas import BOOL, TEXT, build_struct

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": str(2**31 - 1),
    "columnNameOfCorruptRecord": "error",
}


@cache
def decoded_json(column: str, value_type: DataType) -> Column:
    """Parse a column expected to hold exactly one JSON object or array into a (`value`, `exact`) struct.

    `value` is null unless the input is a single well-formed value matching the top-level type of `value_type`. Fields
    with a type mismatch become null and the rest are kept. `exact` is true if `value` is non-null and has no type
    mismatches. Non-string values in string fields keep their raw JSON text.

    `from_json` ignores trailing content after the first value, so the input is wrapped in an envelope that must be
    parsed to the end. The result is a single-row generator to use directly in `select` or `withColumn`. Catalyst cannot
    push filters through it, so the input is parsed once regardless of how often the result is referenced.
    """
    text = F.col(column)
    envelope_schema = build_struct(
        values=ArrayType(value_type), closed=BOOL, error=TEXT
    )
    wrapped_json = F.concat(
        F.lit('{"values":['),
        quote_string_fields(text, value_type),
        F.lit('],"closed":true}'),
    )
    parsed = F.from_json(wrapped_json, envelope_schema, _STRICT_JSON_OPTIONS)

    def unwrap(envelope: Column) -> Column:
        is_error_free = envelope["error"].isNull()
        # The input could close the envelope's array early. Only a single value is valid in both an array and an object.
        is_valid_in_object = F.json_object_keys(
            F.concat(F.lit('{"value":'), text, F.lit("}"))
        ).isNotNull()
        is_single_value = (is_error_free & ~text.contains("]")) | is_valid_in_object
        is_fully_parsed = (
            envelope["closed"]
            & (F.array_size(envelope["values"]) == 1)
            & is_single_value
        )
        value = F.when(is_fully_parsed, F.get(envelope["values"], 0))
        return F.struct(
            value.alias("value"), (is_error_free & value.isNotNull()).alias("exact")
        )

    return F.explode(F.transform(F.array(parsed), unwrap))


def get_member_ignore_case(members: Column, key: str) -> Column:
    """Look up `key` in a map of JSON members, falling back to a case-insensitive match."""
    matches = F.map_filter(
        members, lambda name, _: name.rlike(rf"(?i)\A{re.escape(key)}\z")
    )
    return F.coalesce(
        F.try_element_at(members, F.lit(key)), F.get(F.map_values(matches), 0)
    )


def map_from_entries_keep_last(entries: Column) -> Column:
    """Build a map from (key, value) structs, keeping the last value when keys repeat, as they can in parsed input."""

    def deduplicate_keys(items: Column) -> Column:
        keys = items["key"]
        return F.filter(
            items,
            lambda item, i: ~F.array_contains(
                F.slice(keys, i + 2, F.size(keys)), item["key"]
            ),
        )

    return F.map_from_entries(F.get(F.transform(F.array(entries), deduplicate_keys), 0))


def to_json_object(
    columns: Iterable[str], format_key: Callable[[str], str], keep_nulls: bool = False
) -> Column:
    """Serialize the named columns as a JSON object, using `format_key` to map column names to keys."""
    members = F.struct(*(F.col(name).alias(format_key(name)) for name in columns))
    return F.to_json(members, {"ignoreNullFields": str(not keep_nulls).lower()})
