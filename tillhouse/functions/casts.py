"""Strict casts from raw string columns to typed values.

Spark's built-in casts are too lenient (``2025`` is a timestamp, ``1e3`` a decimal, ``y`` a boolean), so a
value must first match one of the formats below. Values that do not match, or do not fit the type, become null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"[T ]\d\d:\d\d:\d\d(?:\.\d{1,6})?"

# Spark parses the zone suffix for every value, so omit it when the session is already in UTC.
_ASSUME_UTC_SQL = "if(current_timezone() IN ('UTC', 'Etc/UTC'), {0}, trim({0}) || 'Z')"

# Accepted (regex, SQL template) pairs per type, most common first. The template builds the cast input from ``{0}``.
_FORMATS_BY_TYPE = {
    "int": [(r"[+-]?\d+", "{0}")],
    "decimal": [(r"[+-]?\d+(?:\.\d+)?", "{0}")],
    "boolean": [(r"(?i:true|false)", "{0}")],
    "timestamp": [
        (_DATE_PATTERN + _TIME_PATTERN, _ASSUME_UTC_SQL),
        (_DATE_PATTERN + _TIME_PATTERN + r"(?:Z|[+-]\d\d:\d\d)", "{0}"),
        (_DATE_PATTERN, "trim({0}) || 'T00:00:00Z'"),
    ],
}


def trim_to_null(col_name: str) -> Column:
    """Trim leading and trailing spaces, returning null if empty. Tabs and other whitespace are preserved."""
    return expr(f"nullif(trim(`{col_name}`), '')")


def parse_as(col_name: str, sql_type: str) -> Column:
    """Parse a string column as ``sql_type``. Timestamps without an offset are treated as UTC."""
    if sql_type == "string":
        return trim_to_null(col_name)
    quoted_col = f"`{col_name}`"
    branches = [
        rf"WHEN {quoted_col} RLIKE r'^ *{pattern} *\z' THEN try_cast({template.format(quoted_col)} AS {sql_type})"
        for pattern, template in _FORMATS_BY_TYPE[sql_type.partition("(")[0]]
    ]
    return expr(f"CASE {' '.join(branches)} END")
