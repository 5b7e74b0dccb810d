"""Serialization and strict parsing of bronze JSON payloads."""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit, nullif, struct, to_json

_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)

# Group 1 matches everything up to the next numeric value, skipping string literals. Group 2 matches the number.
_NEXT_NUMBER_PATTERN = (
    r'\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+")*+)'
    r"(-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?)(?=\s*+[,}\]])"
)

# Matches the end of a number that the parser might reformat. Most payloads have none and skip the regex above.
_LOSSY_NUMBER_PATTERN = r"[.eE+-]\d++\s*+[,}\]]"

# A Unicode noncharacter, rare enough in text to serve as a cheap pre-check for a marker.
_SENTINEL = "\ufdd0"


def to_payload(columns: Mapping[str, Column]) -> Column:
    """Serialize string columns as a JSON object. Null and empty values are omitted; the rest are unchanged."""
    json_fields = (
        nullif(column, lit("")).alias(name) for name, column in columns.items()
    )
    return to_json(struct(*json_fields), {"ignoreNullFields": "true"})


def parse_payload_fields(col_name: str, fields: Collection[str]) -> Column:
    """Parse the given fields into a struct of strings, or return null for a malformed payload.

    Numbers are quoted before parsing. Otherwise the parser converts them to doubles, and a price of
    ``12345678.90`` becomes ``1.23456789E7``. Each quoted number is marked with the payload's hash, which none
    of the payload's strings can contain, so removing the added quotes does not alter any original string.
    """

    def build_marker_sql(seal: str) -> str:
        return f"'{_SENTINEL}' || {seal} || '{_SENTINEL}'"

    def build_field_sql(field: str) -> str:
        value_sql = f"parsed[0].`{field}`"
        marker_sql = build_marker_sql("parsed[1]._seal")
        stripped_sql = f"""replace(replace(replace({value_sql}, '"' || {marker_sql}), {marker_sql} || '"'), {marker_sql})"""
        return f"if(contains({value_sql}, '{_SENTINEL}'), {stripped_sql}, {value_sql}) AS `{field}`"

    hash_sql = f"xxhash64(`{col_name}`)"
    quoted_numbers_sql = f"""regexp_replace(`{col_name}`, r'{_NEXT_NUMBER_PATTERN}', concat_ws({build_marker_sql(hash_sql)}, '$1"', '$2', '"'))"""
    return _parse_single_object(
        f"if(`{col_name}` RLIKE r'{_LOSSY_NUMBER_PATTERN}', {quoted_numbers_sql}, `{col_name}`)",
        f"struct<{', '.join(f'`{field}`: string' for field in [*fields, '_seal'])}>",
        f"struct({', '.join(map(build_field_sql, fields))})",
        hash_sql,
    )


def parse_payload_map(col_name: str) -> Column:
    """Parse a payload into a map of top-level field names to variants, or return null if it is malformed."""
    return _parse_single_object(
        f"`{col_name}`",
        "map<string, variant>",
        "parsed[0]",
        seal=f"xxhash64(`{col_name}`)",
    )


def _parse_single_object(
    json_sql: str, sql_type: str, result_sql: str, seal: str
) -> Column:
    """Parse ``json_sql`` as ``sql_type`` and evaluate ``result_sql``, which refers to the value as ``parsed[0]``.

    Returns null unless the input is exactly one JSON object. ``from_json`` stops after the first value and ignores
    trailing content, so the input is wrapped as the first element of an array. The second parsed element must then
    hold ``seal``, a hash that the input cannot contain.
    """
    wrapped_sql = f"""concat('[', {json_sql}, ',{{"_seal":"', {seal}, '"}}]')"""
    is_valid_sql = f"size(parsed) = 2 AND parsed[0] IS NOT NULL AND string(parsed[1]._seal) = string({seal})"
    # Use a lambda so the JSON is parsed only once, however often the result references it.
    return expr(
        f"transform(array(from_json({wrapped_sql}, 'array<{sql_type}>', {_STRICT_JSON_OPTIONS})), "
        f"parsed -> if({is_valid_sql}, {result_sql}, NULL))[0]"
    )


def json_type(col_name: str) -> Column:
    """Return the JSON type of a variant column: string, object, array, null, boolean or number."""
    return expr(
        f"""decode(substring_index(coalesce(schema_of_variant(`{col_name}`), 'VOID'), '<', 1),
            'STRING', 'string', 'OBJECT', 'object', 'ARRAY', 'array', 'VOID', 'null', 'BOOLEAN', 'boolean',
            'number')"""
    )
