"""Strict casting of cleaned strings to declared column types.

Spark's built-in casts accept padding, exponents and partial dates. Loads must not coerce ambiguous
values, so each string is validated against the accepted format for its type before it is cast.
"""

import re

from tillhouse.functions.sql import full_match

_INTEGER_PATTERN = "-?[0-9]+"
_DECIMAL_PATTERN = r"-?[0-9]+(?:\.[0-9]+)?"
_DATETIME_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}(?: [0-9]{2}:[0-9]{2}:[0-9]{2})?"


def get_varchar_length(declared_type: str) -> int | None:
    """Return the length ``n`` of ``varchar(n)``, or ``None`` for any other type."""
    match = re.fullmatch(r"varchar\((\d+)\)", declared_type)
    return int(match[1]) if match else None


def to_spark_type(declared_type: str) -> str:
    """Return the DataFrame column type for a declared type."""
    return "string" if get_varchar_length(declared_type) else declared_type


def convert(text: str, declared_type: str) -> str:
    """Cast ``text`` to the declared type, returning null if it is invalid for that type.

    Decimals round half away from zero, dates drop the time component, booleans must be ``1`` or
    ``0``, and ``varchar(n)`` length is measured in code points.
    """
    if declared_type == "string":
        return text
    if max_length := get_varchar_length(declared_type):
        return f"IF(char_length({text}) <= {max_length}, {text}, NULL)"
    if declared_type == "boolean":
        return f"CASE {text} WHEN '1' THEN true WHEN '0' THEN false END"
    if declared_type == "date":
        return f"CAST({convert(text, 'timestamp_ntz')} AS date)"
    patterns = {
        "int": _INTEGER_PATTERN,
        "bigint": _INTEGER_PATTERN,
        "decimal": _DECIMAL_PATTERN,
        "timestamp_ntz": _DATETIME_PATTERN,
    }
    pattern = patterns[declared_type.partition("(")[0]]
    return f"IF({full_match(text, pattern)}, try_cast({text} AS {declared_type}), NULL)"
