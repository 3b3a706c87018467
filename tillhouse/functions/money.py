"""Sums and ratios of monetary amounts. Sums stay exact decimals; only ratios are doubles."""

AMOUNT_TYPE = "decimal(38,2)"


def total(amount: str) -> str:
    """Sum the non-null amounts, returning null if there are none."""
    return f"CAST(sum({amount}) AS {AMOUNT_TYPE})"


def sum_or_zero(amount: str) -> str:
    """Sum the non-null amounts, returning 0 if there are none."""
    return f"CAST(coalesce(sum({amount}), 0) AS {AMOUNT_TYPE})"


def share(numerator: str, denominator: str) -> str:
    """Divide ``numerator`` by ``denominator``, returning null on division by zero."""
    return f"try_divide(CAST({numerator} AS double), CAST({denominator} AS double))"
