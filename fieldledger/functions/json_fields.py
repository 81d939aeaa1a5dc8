"""Read and write the top-level fields of JSON objects stored in string columns.

Input that is null, isn't strict JSON or isn't an object is treated as having no keys or values.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

STRICT_READ_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
LOSSLESS_WRITE_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

SMALL_INTEGER_PATTERN = "(0|[1-9][0-9]{0,17})"
_UNESCAPED_STRING_PATTERN = r'"([^"\\\x00-\x1f]*)"'
_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
# Matches a string, a flat array of non-string values, a run of other text, or a single bracket or comma.
_TOKEN_PATTERN = _STRING_PATTERN + r'|\[[^\[\]{}"]*+\]|[^"\[\]{},]++|.'
_SENTINEL_KEY = "_seal"


def to_json_object(*fields: Column | str) -> Column:
    """Serialize the columns as a JSON object, including null fields."""
    return F.to_json(F.struct(*fields), LOSSLESS_WRITE_OPTIONS)


def _bind_value(value: Column, func: Callable[[Column], Column]) -> Column:
    # Binding a lambda variable evaluates the value once, however often it is used.
    return F.transform(F.array(value), func)[0]


def _parse_strict(text: Column | str, data_type: str) -> Column:
    """Parse JSON, appending a hash sentinel the text can't contain to detect trailing content that Spark ignores."""
    sentinel = F.xxhash64(text).cast("string")
    wrapped = F.concat(
        F.lit("["), text, F.lit(f',{{"{_SENTINEL_KEY}":"'), sentinel, F.lit('"}]')
    )

    def unwrap_if_valid(values: Column) -> Column:
        return F.when(F.get(values, 1)[_SENTINEL_KEY] == sentinel, values[0])

    return _bind_value(
        F.from_json(wrapped, f"array<{data_type}>", STRICT_READ_OPTIONS),
        unwrap_if_valid,
    )


def _extract_field(text: Column | str, key: str, data_type: str) -> Column:
    return _parse_strict(
        text, f"struct<`{key}`: {data_type}, {_SENTINEL_KEY}: string>"
    )[key]


def _cast_if_type(value: Column, data_type: str) -> Column:
    return F.when(
        F.schema_of_variant(value) == data_type,
        F.try_variant_get(value, "$", data_type),
    )


def single_key_pattern(key: str, value_pattern: str) -> str:
    """Build a regex for an object with only this key. Most stored objects have this form and can skip the parser."""
    return rf'^\{{"{re.escape(key)}": ?{value_pattern}\}}\z'


def extract_integer(text: str, key: str) -> Column:
    """Return the key's value if it is a JSON integer, otherwise null (including for ``"7"`` and ``7.0``)."""
    pattern = single_key_pattern(key, SMALL_INTEGER_PATTERN)
    parsed = _extract_field(text, key, "bigint")
    return F.when(
        F.col(text).rlike(pattern), F.regexp_extract(text, pattern, 1).cast("bigint")
    ).otherwise(parsed)


def extract_string(text: str, key: str) -> Column:
    """Return the key's value if it is a JSON string, otherwise null."""
    pattern = single_key_pattern(key, _UNESCAPED_STRING_PATTERN)
    parsed = _bind_value(
        _extract_field(text, key, "variant"),
        lambda value: _cast_if_type(value, "STRING"),
    )
    return F.when(
        F.col(text).rlike(pattern), F.regexp_extract(text, pattern, 1)
    ).otherwise(parsed)


def extract_integer_array(text: str, key: str) -> Column:
    """Return the distinct JSON integers in the key's array, or null if the value isn't an array."""
    pattern = single_key_pattern(
        key, rf"\[({SMALL_INTEGER_PATTERN}(?:, ?{SMALL_INTEGER_PATTERN})*+)\]"
    )
    regex_values = F.split(F.regexp_extract(text, pattern, 1), ",").cast(
        "array<bigint>"
    )
    elements = F.try_variant_get(
        _extract_field(text, key, "variant"), "$", "array<variant>"
    )
    variant_values = F.array_compact(
        F.transform(elements, lambda value: _cast_if_type(value, "BIGINT"))
    )
    # Variants have a size limit, so fall back to array<bigint> for large all-integer arrays.
    parsed = F.coalesce(
        variant_values, F.array_compact(_extract_field(text, key, "array<bigint>"))
    )
    return F.array_distinct(
        F.when(F.col(text).rlike(pattern), regex_values).otherwise(parsed)
    )


def get_top_level_keys(text: Column | str) -> Column:
    """Return the distinct top-level keys as an array. Never null."""
    return F.coalesce(
        F.array_distinct(F.map_keys(_parse_strict(text, "map<string, string>"))),
        F.array(),
    )


def _split_members(text: Column | str) -> Column:
    """Split a valid JSON object into its ``"key": value`` members, preserving their original text."""

    def make_state(depth: Column, position: Column, offsets: Column) -> Column:
        return F.struct(
            depth.alias("depth"), position.alias("position"), offsets.alias("cuts")
        )

    def scan_token(acc: Column, token: Column) -> Column:
        depth = (
            acc.depth
            + token.isin("{", "[").cast("int")
            - token.isin("}", "]").cast("int")
        )
        position = acc.position + F.length(token)
        is_delimiter = (depth + acc.depth == 1) | (depth == 1) & (token == ",")
        return make_state(
            depth,
            position,
            F.when(is_delimiter, F.array_append(acc.cuts, position)).otherwise(
                acc.cuts
            ),
        )

    def split_at(offsets: Column) -> Column:
        ends = F.slice(offsets, 2, F.size(offsets))
        return F.transform(
            ends, lambda end, i: F.substr(text, offsets[i] + 1, end - offsets[i] - 1)
        )

    initial_state = make_state(F.lit(0), F.lit(0), F.array().cast("array<int>"))
    return _bind_value(
        F.aggregate(
            F.regexp_extract_all(text, F.lit(_TOKEN_PATTERN), 0),
            initial_state,
            scan_token,
        ).cuts,
        split_at,
    )


def drop_json_keys(
    text: Column | str, keys: Sequence[str], existing_keys: Column | str | None = None
) -> Column:
    """Remove the given top-level keys from a JSON object. Input with none of these keys is returned unchanged.

    Other members are copied verbatim. ``existing_keys`` can supply a precomputed ``get_top_level_keys`` result.
    """

    def should_keep(member: Column) -> Column:
        return ~F.get_json_object(
            F.regexp_extract(member, _STRING_PATTERN, 0), "$"
        ).isin(*keys)

    members = F.filter(_split_members(text), should_keep)
    has_key = F.arrays_overlap(
        get_top_level_keys(text) if existing_keys is None else existing_keys,
        F.lit(list(keys)),
    )
    return F.coalesce(
        F.when(has_key, F.concat(F.lit("{"), F.array_join(members, ","), F.lit("}"))),
        text,
    )


def set_json_key(text: Column | str, key: str, value: Column) -> Column:
    """Set a top-level key in a JSON object. Input that isn't an object is treated as an empty object."""
    has_other_keys = F.array_size(F.array_remove(get_top_level_keys(text), key)) > 0
    other_members = F.regexp_replace(drop_json_keys(text, [key]), r"^\s*\{", ",")
    prefix = F.regexp_replace(to_json_object(value.alias(key)), r"\}\z", "")
    return F.concat(prefix, F.when(has_other_keys, other_members).otherwise("}"))
