"""JSON parsing and serialization for message log payloads."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    concat,
    concat_ws,
    from_json,
    get,
    json_array_length,
    lit,
    lpad,
    map_entries,
    md5,
    overlay,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    struct,
    substr,
    substring,
    to_json,
    transform,
    try_parse_json,
    try_validate_utf8,
    when,
)
from pyspark.sql.types import DataType

from threadflow.schemas import (
    COMMENTS_TYPE,
    BOOLEAN,
    LOG_POSITION_COLUMNS,
    build_schema,
)

PREVIEW_LENGTH = 50

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# Matches a JSON string (including the colon if it is a key) or the text between two strings.
_JSON_TOKEN_PATTERN = r'(?s)"(?:[^"\\]++|\\.)*+"(?:\s*:)?|[^"]++|"'
_KEY_DIGITS = 10


def decode_text(value: Column) -> Column:
    """Decode message bytes as UTF-8, returning null if they are invalid."""
    return try_validate_utf8(value.cast("string"))


def _bind_once(value: Column, func) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once however often it is referenced."""
    return get(transform(array(value), func), 0)


def _parse_complete_value(
    text: Column | str, parser: Callable[[Column], Column]
) -> Column:
    """Parse JSON text in an envelope and return its ``value``, or null on trailing content.

    Spark's parsers stop after the first value and ignore the rest. To detect this, the text is
    parsed inside an object and validated inside an array. Trailing content can validly continue
    or close one of the two wrappers, but never both.
    """

    def parse_and_validate(text: Column) -> Column:
        array_json = concat(lit("["), text, lit(",0]"))
        object_json = concat(lit('{"value":'), text, lit(',"whole":true}'))
        value = _bind_once(
            parser(object_json), lambda parsed: when(parsed["whole"], parsed["value"])
        )
        return when(json_array_length(array_json) == 2, value)

    return _bind_once(text, parse_and_validate)


def parse_json(text: Column | str, data_type: DataType) -> Column:
    """Parse JSON into a struct or array; null if it is malformed or has the wrong top-level type.

    Unknown keys are ignored. Missing or mistyped fields become null without affecting the others.
    """
    envelope_schema = build_schema(value=data_type, whole=BOOLEAN)
    return _parse_complete_value(
        text, lambda wrapped: from_json(wrapped, envelope_schema, _STRICT_JSON_OPTIONS)
    )


def parse_variant(text: Column | str) -> Column:
    """Parse JSON into a variant, preserving each value's JSON type; null if it is malformed.

    Duplicate keys resolve to their last value in the top-level object and in objects in its arrays.
    If the text contains any duplicate key, keys of more deeply nested objects are returned with a
    numeric prefix.
    """

    def parse_envelope(wrapped: Column) -> Column:
        deduplicated = try_parse_json(_deduplicate_json_keys(wrapped))
        parsed = coalesce(try_parse_json(wrapped), deduplicated)
        return parsed.try_cast("struct<value:variant,whole:boolean>")

    return _parse_complete_value(text, parse_envelope)


def _deduplicate_json_keys(wrapped: Column) -> Column:
    """Remove duplicate keys, which variants reject, by indexing keys, parsing and reserializing."""

    def add_key_prefix(token: Column, index: Column) -> Column:
        prefix = lpad(index.cast("string"), _KEY_DIGITS, "0")
        is_key = token.startswith('"') & token.endswith(":")
        return when(is_key, overlay(token, prefix, 2, 0)).otherwise(token)

    def serialize_field(value: Column) -> Column:
        items = transform(
            value.try_cast("array<variant>"),
            lambda item: _serialize_deduplicated_variant(item, to_json),
        )
        return coalesce(
            concat(lit("["), array_join(items, ","), lit("]")), to_json(value)
        )

    tokens = transform(
        regexp_extract_all(wrapped, lit(_JSON_TOKEN_PATTERN), 0), add_key_prefix
    )
    envelope = try_parse_json(array_join(tokens, ""))
    return _bind_once(
        envelope,
        lambda root: _serialize_deduplicated_variant(
            root, lambda v: _serialize_deduplicated_variant(v, serialize_field)
        ),
    )


def _serialize_deduplicated_variant(
    value: Column, serialize_field: Callable[[Column], Column]
) -> Column:
    """Serialize a variant to JSON, stripping key prefixes and keeping the last value per key."""

    def build_entry(field: Column) -> Column:
        key = substr(field["key"], lit(_KEY_DIGITS + 1))
        text = concat(
            to_json(key.cast("variant")), lit(":"), serialize_field(field["value"])
        )
        return struct(
            key.alias("key"), field["key"].alias("number"), text.alias("text")
        )

    def keep_last_per_key(entries: Column) -> Column:
        return F.filter(
            entries, lambda e, i: ~e["key"].eqNullSafe(get(entries, i + 1)["key"])
        )

    entries = sort_array(
        transform(map_entries(value.try_cast("map<string,variant>")), build_entry)
    )
    fields = array_join(_bind_once(entries, keep_last_per_key)["text"], ",")
    return coalesce(concat(lit("{"), fields, lit("}")), to_json(value))


def to_json_text(value: Column | str) -> Column:
    """Serialize a struct or array to JSON, omitting null fields."""
    return to_json(value, {"ignoreNullFields": "true"})


def comments_from_json(text: Column | str) -> Column:
    """Parse a comment array that a layer stores as a JSON string."""
    return parse_json(text, COMMENTS_TYPE)


def message_id() -> Column:
    """Derive a UUID-formatted ID from a message's log position, stable across layers and runs."""
    position_hash = md5(concat_ws(":", *LOG_POSITION_COLUMNS))
    return regexp_replace(
        position_hash, "(.{8})(.{4})(.{4})(.{4})(.{12})", "$1-$2-$3-$4-$5"
    )


def title_preview(title: Column | str) -> Column:
    """Truncate a title and append an ellipsis for display in the audit trail."""
    return concat(substring(title, 1, PREVIEW_LENGTH), lit("..."))
