"""Small helpers for writing Spark SQL expressions safely."""

from collections.abc import Iterable
from datetime import date, datetime

Constant = str | int | date | datetime | None


def literal(value: Constant) -> str:
    """Format a Python constant as a SQL literal."""
    if value is None:
        return "NULL"
    if isinstance(value, datetime):
        return f"TIMESTAMP_NTZ '{value}'"
    if isinstance(value, date):
        return f"DATE '{value}'"
    if isinstance(value, str):
        return (
            "'"
            + value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
            + "'"
        )
    return str(value)


def literals(values: Iterable[Constant]) -> str:
    """Format values as comma-separated SQL literals for ``IN (...)`` and ``array(...)``."""
    return ", ".join(map(literal, values))


def is_in(value: str, constants: Iterable[Constant]) -> str:
    """Check whether ``value`` is in ``constants``; ``None`` matches null."""
    constants = list(constants)
    non_null = [constant for constant in constants if constant is not None]
    predicate = f"{value} IN ({literals(non_null)})" if non_null else "false"
    return f"({predicate} OR {value} IS NULL)" if None in constants else predicate


def full_match(text: str, pattern: str) -> str:
    """Check whether ``text`` fully matches ``pattern``. Unlike ``$``, allow no trailing newline."""
    anchored = rf"\A(?:{pattern})\z"
    return f"({text} RLIKE {literal(anchored)})"


def let(name: str, value: str, body: str) -> str:
    """Evaluate ``value`` once and bind it to ``name`` in ``body``."""
    return f"transform(array({value}), {name} -> {body})[0]"
