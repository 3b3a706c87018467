"""Raw point-of-sale API responses, stored unmodified in the landing zone."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import UTC_OFFSET_HOURS, business_date, get_utc_bounds
from tillhouse.functions.sql import literal, is_in
from tillhouse.operators.keys import first_per_key, aggregate_by_key, union_all
from tillhouse.schema import Table

# ``response_id`` increases with each request attempt; rows with the same id are duplicates.
LIST_PAGES = Table(
    "list_pages",
    """
    response_id bigint not null, outlet_name string not null, entity string not null,
    run_at timestamp_ntz not null, start_date date, end_date date, pull_id bigint not null,
    page_no int not null, landed_at timestamp_ntz not null, http_status int, body string
    """,
)

DETAIL_DOCS = Table(
    "detail_docs",
    """
    response_id bigint not null, outlet_name string not null, entity string not null,
    run_at timestamp_ntz not null, record_id bigint not null, landed_at timestamp_ntz not null,
    http_status int, body string
    """,
)


@dataclass(frozen=True)
class Landing:
    """Responses from the list endpoints (``pages``) and detail endpoints (``documents``)."""

    pages: DataFrame
    documents: DataFrame

    @classmethod
    def from_responses(cls, responses: DataFrame) -> Landing:
        """Split combined responses into pages and documents; the inverse of ``responses``."""
        page_columns = set(LIST_PAGES.columns)
        document_columns = set(DETAIL_DOCS.columns)
        return cls(
            responses.where("source = 'list'").drop(
                "source", *document_columns - page_columns
            ),
            responses.where("source = 'detail'").drop(
                "source", *page_columns - document_columns
            ),
        )

    def responses(self) -> DataFrame:
        """Union pages and documents, with ``source`` set to ``list`` or ``detail``."""
        return union_all(
            [
                self.pages.selectExpr("'list' AS source", "*"),
                self.documents.selectExpr("'detail' AS source", "*"),
            ]
        )

    def where(self, condition: str) -> Landing:
        return Landing(self.pages.where(condition), self.documents.where(condition))

    def during(self, run_range: RunRange) -> Landing:
        return Landing(run_range.select(self.pages), run_range.select(self.documents))


@dataclass(frozen=True)
class RunRange:
    """An inclusive range of runs from ``first`` to ``last``, limited to business ``dates``."""

    first: datetime | None
    last: datetime | None
    dates: tuple[date, ...]

    @classmethod
    def at(cls, run_at: datetime) -> RunRange:
        return cls(
            run_at, run_at, ((run_at + timedelta(hours=UTC_OFFSET_HOURS)).date(),)
        )

    @classmethod
    def on(cls, day: date) -> RunRange:
        return cls(*get_utc_bounds(day), (day,))

    @classmethod
    def of(cls, df: DataFrame) -> RunRange:
        """Return a range covering every ``run_at`` in ``df``. It may also include other runs."""
        dated_runs = with_business_date(df.select("run_at"))
        daily_bounds = aggregate_by_key(
            dated_runs, ["business_date"], first="min(run_at)", last="max(run_at)"
        ).collect()
        return cls(
            min((row.first for row in daily_bounds), default=None),
            max((row.last for row in daily_bounds), default=None),
            tuple(row.business_date for row in daily_bounds),
        )

    def select(self, responses: DataFrame) -> DataFrame:
        """Filter responses to this range, pruning business date partitions when available."""
        first, last = (
            f"CAST({literal(run)} AS timestamp_ntz)" for run in (self.first, self.last)
        )
        if "business_date" in responses.columns:
            responses = responses.where(is_in("business_date", self.dates))
        return responses.where(f"run_at BETWEEN {first} AND {last}")


def with_business_date(responses: DataFrame) -> DataFrame:
    """Add the ``business_date`` partition column, derived from ``run_at``."""
    return responses.withColumn("business_date", F.expr(business_date("run_at")))


def deduplicate_responses(responses: DataFrame) -> DataFrame:
    """Deduplicate responses by id. List and detail responses have separate id sequences."""
    dedup_key = [
        name for name in ("source", "response_id") if name in responses.columns
    ]
    return first_per_key(responses, dedup_key, "landed_at")
