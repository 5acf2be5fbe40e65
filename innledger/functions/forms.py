"""Parsing of request forms: JSON objects in which a missing field differs from an explicit null."""

from uuid import uuid4

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    concat,
    expr,
    from_json,
    get,
    isnotnull,
    left,
    lit,
    map_contains_key,
    map_keys,
    map_values,
    regexp_replace,
    struct,
    transform,
    when,
    zip_with,
)

from innledger.schema import BOOLEAN, INT, TIMESTAMP, Field

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_END_MARKER = uuid4().hex
_HAS_NUMBER_PATTERN = r'"\s*:\s*-?[0-9]'
_NEXT_NUMBER_PATTERN = r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"0-9-]++)*+)(-?[0-9][0-9.eE+-]*+)'

# Required formats for non-string form values.
_TYPE_PATTERNS = {
    INT: r"[0-9]{1,9}",
    BOOLEAN: r"true|false",
    TIMESTAMP: r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}",
}


def parse_payload(payload_col: str) -> Column:
    """Parse a payload into field ``names`` and ``texts``; null unless it is a single JSON object.

    ``from_json`` ignores content after the first value. To detect it, the payload is parsed as the
    first element of a two-element array whose second element must be an unguessable sentinel. The
    parser also normalizes numbers, so payloads with numbers are reparsed with those numbers quoted.
    """
    wrapped_json = concat(lit("["), payload_col, lit(f',{{"{_END_MARKER}":null}}]'))
    elements = from_json(
        wrapped_json, "array<map<string,string>>", _STRICT_JSON_OPTIONS
    )
    quoted_fields = from_json(
        regexp_replace(payload_col, _NEXT_NUMBER_PATTERN, '$1"$2"'),
        "map<string,string>",
    )

    def restore_raw_value(value: Column, quoted_value: Column) -> Column:
        return when(left(value, lit(1)).isin("[", "{"), value).otherwise(quoted_value)

    def build_form_struct(parsed: Column) -> Column:
        fields = get(parsed, 0)
        sentinel = get(parsed, 1)
        raw_values = zip_with(
            map_values(fields), map_values(quoted_fields), restore_raw_value
        )
        values = when(
            col(payload_col).rlike(_HAS_NUMBER_PATTERN), raw_values
        ).otherwise(map_values(fields))
        is_valid = isnotnull(fields) & map_contains_key(sentinel, _END_MARKER)
        return when(
            is_valid, struct(map_keys(fields).alias("names"), values.alias("texts"))
        )

    # Bind the parsed payload to a lambda variable so repeated references don't parse it again.
    return transform(array(elements), build_form_struct)[0]


def has_field(form_col: str, field_name: str) -> Column:
    """Check whether the form contains the field, even if its value is null."""
    return array_contains(f"{form_col}.names", field_name)


def get_field_text(
    form_col: str, field_name: str, default: str | None = None
) -> Column:
    """Return the field's last occurrence as a string, or the SQL ``default`` if it is missing."""
    reverse_index_sql = f"array_position(reverse({form_col}.names), '{field_name}')"
    value_sql = f"element_at({form_col}.texts, -CAST({reverse_index_sql} AS INT))"
    return expr(
        f"IF({reverse_index_sql} > 0, {value_sql}, CAST({default or 'NULL'} AS STRING))"
    )


def get_field_value(form_col: str, field: Field) -> Column:
    """Cast the field to its column type, using the column default if missing; null if malformed."""
    text = get_field_text(form_col, field.name, field.default)
    if field.type not in _TYPE_PATTERNS:
        return text
    return when(
        text.rlike(rf"\A(?:{_TYPE_PATTERNS[field.type]})\z"), text.try_cast(field.type)
    )
