"""Strict parsing of JSON arrays of objects.

Objects are parsed as string maps, which preserves unknown keys and distinguishes missing keys from nulls,
but loses each value's original type and formatting. Where those matter, the JSON is preprocessed first.
Preprocessing never makes malformed JSON valid or valid JSON malformed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_position,
    concat,
    forall,
    from_json,
    get,
    lit,
    map_keys,
    map_values,
    regexp_replace,
    reverse,
    size,
    substr,
    transform,
    when,
    xxhash64,
)

OBJECTS_SCHEMA = "array<map<string, string>>"

# Accept only standard JSON. Raise the string length limit, which defaults to 20 million characters.
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": str(2**31 - 1),
}

# JSON token patterns. Group 1 captures the string contents without quotes, or the number.
_STRING_PATTERN = r'"((?>[^"\\]*)(?:\\.(?>[^"\\]*))*+)"'
_NUMBER_PATTERN = r"(-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][+-]?\d+)?)"
_COLON_PATTERN = r"[ \t\r\n]*:[ \t\r\n]*"

_STRING_TAG = "s"


def parse_json_objects(body: Column) -> Column:
    """Parse the body into string maps, or return null unless it is exactly one JSON array of objects.

    On its own, ``from_json`` accepts a single object as an array and ignores trailing content.
    To detect both, the body is wrapped in an outer array and followed by a sentinel it cannot itself contain.
    """

    def parse(text: Column) -> Column:
        sentinel = xxhash64(text).cast("string")
        wrapped_json = concat(lit("["), text, lit(',[{"end":"'), sentinel, lit('"}]]'))

        def validate(parsed: Column) -> Column:
            objects = get(parsed, 0)
            parsed_sentinel = get(get(parsed, 1), 0)["end"]
            return when(
                (parsed_sentinel == sentinel)
                & forall(objects, lambda item: item.isNotNull()),
                objects,
            )

        return _evaluate_once(
            from_json(wrapped_json, f"array<{OBJECTS_SCHEMA}>", _STRICT_JSON_OPTIONS),
            validate,
        )

    return _evaluate_once(body, parse)


def get_last_map_value(json_object: Column, key: str) -> Column:
    """Return the value for ``key``, or null if it is missing. For duplicate keys, return the last value."""
    reverse_position = array_position(reverse(map_keys(json_object)), key).cast("int")
    return get(map_values(json_object), size(json_object) - reverse_position)


def unescape_keys(body: Column, keys: Iterable[str]) -> Column:
    """Decode Unicode escapes in the given lowercase keys so they can be matched literally."""
    unescaped = body
    for key in keys:
        key_pattern = "".join(rf"(?:{char}|\\u(?i:{ord(char):04x}))" for char in key)
        unescaped = regexp_replace(unescaped, f'"{key_pattern}"', f'"{key}"')
    return when(body.rlike(r"\\u00[5-7]"), unescaped).otherwise(body)


def quote_numbers(body: Column, key: str) -> Column:
    """Quote numeric values of ``key`` so that parsing does not normalise ``1.50`` to ``1.5``."""
    # A literal prefix lets the regex engine skip ahead, which is ten times as fast.
    return regexp_replace(
        body, rf'"{key}"{_COLON_PATTERN}{_NUMBER_PATTERN}', f'"{key}":"$1"'
    )


def preserve_string_quotes(body: Column, key: str) -> Column:
    """Preserve the quotes around string values of ``key`` so that ``"0"`` and ``0`` differ after parsing."""
    return regexp_replace(
        body, rf'"{key}"{_COLON_PATTERN}{_STRING_PATTERN}', rf'"{key}":"\\"$1\\""'
    )


def tag_strings(body: Column) -> Column:
    """Prefix every string, including keys, with a tag so each value's first character identifies its type."""
    return regexp_replace(body, _STRING_PATTERN, f'"{_STRING_TAG}$1"')


def untag(text: Column) -> Column:
    """Strip the prefix added by ``tag_strings``."""
    return substr(text, lit(len(_STRING_TAG) + 1))


def json_type(first_char: Column) -> Column:
    """Infer a value's JSON type from its first character. The body must be preprocessed with ``tag_strings``."""
    return (
        when(first_char.isNull(), "null")
        .when(first_char == _STRING_TAG, "string")
        .when(first_char.isin("t", "f"), "boolean")
        .when(first_char == "{", "object")
        .when(first_char == "[", "array")
        .otherwise("number")
    )


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, binding the value to a lambda variable so Spark evaluates it only once."""
    return transform(array(value), func)[0]
