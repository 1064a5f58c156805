"""Strict JSON object parsing built on ``from_json``.

Validation needs three guarantees that ``from_json`` does not provide: trailing content is rejected,
duplicate keys resolve to the last value, and ``"true"`` is distinct from ``true``. Most inputs take
a *fast path*: their structure rules these cases out, so a single typed parse is enough.

All other inputs are parsed into a map of *members*. Each member holds the raw JSON text of a value,
except for strings, which are decoded and prefixed with a marker.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_size,
    coalesce,
    concat,
    forall,
    from_json,
    get,
    length,
    lit,
    map_entries,
    map_from_arrays,
    map_keys,
    map_values,
    regexp_extract,
    regexp_replace,
    repeat,
    rtrim,
    size,
    sort_array,
    struct,
    substr,
    transform,
    transform_values,
    when,
    xxhash64,
    zeroifnull,
)

from lapsewatch.functions.evaluation import bind
from lapsewatch.functions.numeric import is_finite

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_STRING_MARKER = "'"
_STRING_REST = r'(?:[^"\\]++|\\.)*+"'
# Captures everything up to the next string value (skipping keys), then the rest of that string.
_NEXT_STRING_VALUE = rf'\G((?:[^"]++|"{_STRING_REST}\s*+:)*+")({_STRING_REST})'
_DECIMAL = r"-?(?:0|[1-9][0-9]*+)(?=[.eE])(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"
# Captures everything up to the next numeric member with a fraction or exponent, then that number.
_NEXT_DECIMAL = (
    rf'\G((?:[^":]++|"{_STRING_REST}|:(?!\s*+{_DECIMAL}))*+:\s*+)({_DECIMAL})'
)
_NUMBER_PARTS = r"\A(-?[0-9]++)(?:\.([0-9]++))?(?:[eE]([+-]?[0-9]++))?\z"
_NUMERIC_STRING = (
    rf"\A{_STRING_MARKER}-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?\z"
)
# An object with no inner braces or escapes, so its closing brace is unambiguous.
_FLAT_OBJECT = r"\{[^{}\\]*+\}"


def _matches_tokens(text: Column, *tokens: str) -> Column:
    return text.rlike(r"[ \t\r\n]*+".join([r"\A", *tokens, r"\z"]))


def _deduplicate_keys(members: Column) -> Column:
    indexed_entries = transform(
        map_entries(members),
        lambda entry, i: struct(
            entry["key"].alias("key"), i.alias("place"), entry["value"].alias("value")
        ),
    )

    def keep_last_per_key(entries: Column) -> Column:
        return F.filter(
            entries,
            lambda entry, i: ~entry["key"].eqNullSafe(get(entries, i + 1)["key"]),
        )

    last_entries = bind(sort_array(indexed_entries), keep_last_per_key)
    deduplicated = bind(
        last_entries, lambda entries: map_from_arrays(entries["key"], entries["value"])
    )
    has_duplicates = array_size(array_distinct(map_keys(members))) < size(members)
    return when(has_duplicates, deduplicated).otherwise(members)


def _parse_members(text: Column) -> Column:
    """Parse ``text`` into a map of members; null unless it is exactly one JSON object."""
    marked = regexp_replace(text, _NEXT_STRING_VALUE, f"$1{_STRING_MARKER}$2")
    # Quote decimals to preserve their digits; the parser would otherwise round them to doubles.
    marked = regexp_replace(marked, _NEXT_DECIMAL, '$1"$2"')
    # The parser reaches this sentinel element only if the preceding text is exactly one value.
    sentinel = xxhash64(text).cast("string")
    wrapped = concat(lit("["), marked, lit(',{"seal":"'), sentinel, lit('"}]'))

    def extract_single_object(elements: Column) -> Column:
        is_valid = (array_size(elements) == 2) & (get(elements, 1)["seal"] == sentinel)
        return when(is_valid, get(elements, 0))

    parsed = from_json(wrapped, "array<map<string, string>>", _STRICT_JSON_OPTIONS)
    return bind(bind(parsed, extract_single_object), _deduplicate_keys)


def _as_object(member: Column) -> Column:
    nested = when(member.startswith("{"), member)
    return bind(
        from_json(nested, "map<string, string>", _STRICT_JSON_OPTIONS),
        _deduplicate_keys,
    )


def _as_text(member: Column) -> Column:
    return when(member.startswith(_STRING_MARKER), substr(member, lit(2)))


def _finite_or_null(number: Column) -> Column:
    return when(is_finite(number), number)


def _as_number(member: Column) -> Column:
    return bind(member.try_cast("double"), _finite_or_null)


def _as_integer(member: Column) -> Column:
    """Parse an integer from its digits, as doubles cannot represent every integer or fraction."""
    integer_part, fraction, exponent = (
        regexp_extract(member, _NUMBER_PARTS, n) for n in (1, 2, 3)
    )

    def apply_exponent(digits: Column) -> Column:
        num_zeros = (
            length(integer_part)
            + zeroifnull(exponent.try_cast("double"))
            - length(digits)
        )
        padded = concat(digits, repeat(lit("0"), num_zeros.cast("int"))).try_cast(
            "bigint"
        )
        return when(digits.isin("", "-"), 0).when(num_zeros.between(0, 18), padded)

    significand = rtrim(concat(integer_part, fraction), lit("0"))
    return coalesce(
        member.try_cast("bigint"),
        when(integer_part != "", bind(significand, apply_exponent)),
    )


def _coerce_to_number(member: Column) -> Column:
    """Convert booleans and strings that are valid JSON numbers to numeric members."""
    is_numeric_string = member.startswith(_STRING_MARKER) & member.rlike(
        _NUMERIC_STRING
    )
    boolean_cases = when(member == "true", "1").when(member == "false", "0")
    return boolean_cases.when(is_numeric_string, _as_text(member)).otherwise(member)


@dataclass(frozen=True)
class FieldType:
    """A field's Spark type and the function that converts a member to it, or to null if invalid."""

    type: str
    read: Callable[[Column], Column]


TEXT = FieldType("string", _as_text)
NUMBER = FieldType("double", _as_number)
# Lenient types also accept strings that are valid JSON numbers, and booleans as 1 or 0.
LENIENT_NUMBER = FieldType(
    "double", lambda member: _as_number(_coerce_to_number(member))
)
LENIENT_INTEGER = FieldType(
    "bigint", lambda member: bind(_coerce_to_number(member), _as_integer)
)


def parse_json_record(text: Column, fields: Mapping[str, FieldType]) -> Column:
    """Parse the given fields into a struct; null unless the text is a strict JSON object.

    Fields that are missing, of the wrong type or non-finite are null.
    """
    text_field_pattern = "|".join(
        name for name, field_type in fields.items() if field_type is TEXT
    )
    use_fast_path = _matches_tokens(text, _FLAT_OBJECT) & ~text.rlike(
        rf'"(?:{text_field_pattern})"\s*+:\s*+[^"]'
    )
    schema = (
        "".join(f"{name} {field_type.type}, " for name, field_type in fields.items())
        + "_unread string"
    )
    options = _STRICT_JSON_OPTIONS | {"columnNameOfCorruptRecord": "_unread"}

    def from_typed_record(record: Column) -> Column:
        values = [
            (
                _finite_or_null(record[name])
                if field_type.type == "double"
                else record[name]
            ).alias(name)
            for name, field_type in fields.items()
        ]
        return when(record.isNotNull() & record["_unread"].isNull(), struct(*values))

    def from_members(members: Column) -> Column:
        values = [
            bind(members[name], field_type.read).alias(name)
            for name, field_type in fields.items()
        ]
        return when(members.isNotNull(), struct(*values))

    typed_record = from_json(when(use_fast_path, text), schema, options)
    return coalesce(
        bind(typed_record, from_typed_record), bind(_parse_members(text), from_members)
    )


def parse_json_number_map(text: Column, key: str) -> Column:
    """Parse the object under ``key`` into a map; null unless every value is a ``LENIENT_NUMBER``."""
    use_fast_path = _matches_tokens(text, r"\{", f'"{key}"', ":", _FLAT_OBJECT, r"\}")
    typed_map = from_json(
        when(use_fast_path, text),
        "map<string, map<string, double>>",
        _STRICT_JSON_OPTIONS,
    )[key]
    members = bind(_parse_members(text)[key], _as_object)
    coerced = transform_values(members, lambda _, member: LENIENT_NUMBER.read(member))

    def null_unless_all_finite(numbers: Column) -> Column:
        return when(forall(map_values(numbers), is_finite), numbers)

    return bind(
        coalesce(bind(typed_map, _deduplicate_keys), coerced), null_unless_all_finite
    )
