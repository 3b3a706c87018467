"""The date range and outlet of the order history that a job reads or replaces."""

from __future__ import annotations

import re
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame

from tillhouse.functions.sql import literal
from tillhouse.schema import Table
from tillhouse.tables import FOREIGN_KEYS, ORDERS


def outlet_condition(outlet: str | None) -> str:
    """Return a SQL predicate for one outlet; ``None`` matches all rows, including null outlets."""
    return "true" if outlet is None else f"outlet_name = {literal(outlet)}"


def build_run_name(*parts: str | date | None) -> str:
    """Build a path-safe run name from a job name and its arguments."""
    name = "_".join(str(part) for part in parts if part is not None)
    return re.sub(r"[^A-Za-z0-9_.-]", lambda match: f"~{ord(match[0]):x}~", name)


@dataclass(frozen=True)
class Scope:
    """An inclusive date range from ``start`` to ``end``, for one outlet or all outlets."""

    start: date
    end: date
    outlet: str | None = None

    def __post_init__(self) -> None:
        if self.start > self.end:
            raise ValueError(
                f"the range ends on {self.end}, before its start on {self.start}"
            )

    @classmethod
    def day(cls, day: date, outlet: str | None = None) -> Scope:
        return cls(day, day, outlet)

    @property
    def days(self) -> int:
        return (self.end - self.start).days + 1

    def covers_day(self, date_col: str = "order_date") -> str:
        """Return a range predicate on a date or timestamp column that supports pushdown."""
        end_exclusive = self.end + timedelta(days=1)
        return f"({date_col} >= {literal(self.start)} AND {date_col} < {literal(end_exclusive)})"

    def covers(self, date_col: str = "order_date") -> str:
        """Return a predicate matching both the date range and the outlet."""
        return f"({self.covers_day(date_col)} AND {outlet_condition(self.outlet)})"

    def is_window(self) -> str:
        """Return a predicate matching snapshots requested for exactly this date range."""
        return (
            f"(start_date = {literal(self.start)} AND end_date = {literal(self.end)})"
        )


def with_order_day(headers: DataFrame) -> DataFrame:
    """Add ``order_day``, the calendar date of ``order_date``, unless it is already present."""
    if "order_day" in headers.columns:
        return headers
    return headers.selectExpr("*", "CAST(order_date AS date) AS order_day")


def join_header_scope(
    table: Table, df: DataFrame, headers: DataFrame, how: str = "left"
) -> DataFrame:
    """Join the header's ``outlet_name`` and ``order_day`` onto the rows of an order table.

    Rows without a header get nulls, or are dropped if ``how`` is ``inner``.
    """
    if table == ORDERS:
        return with_order_day(df)
    fk = FOREIGN_KEYS[table]
    header_scopes = fk.parent_keys(with_order_day(headers), "outlet_name", "order_day")
    return df.drop("outlet_name", "order_day").join(header_scopes, fk.column, how)


def join_outlet_headers(table: Table, df: DataFrame, headers: DataFrame) -> DataFrame:
    """Inner join details or lines to headers with a non-null outlet, adding the outlet and day."""
    return join_header_scope(
        table, df, headers.where("outlet_name IS NOT NULL"), "inner"
    )
