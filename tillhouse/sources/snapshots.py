"""Check fetched lists for completeness and select the responses to load.

A *snapshot* is one outlet's list of one entity in one run. It is fetched in one or more *pulls*,
each paginated from page 1 to the first page marked as the last. A snapshot is complete (``whole``)
if every page of every pull has a valid response. Only complete snapshots may replace stored rows.
"""

from __future__ import annotations

from copy import copy
from functools import cached_property

from pyspark.sql import DataFrame

from tillhouse.functions import json
from tillhouse.functions.dates import date_range
from tillhouse.functions.sql import let
from tillhouse.operators.keys import (
    first_per_key,
    join_texts,
    prepare_skew_lookup,
    bloom_prefilter,
    aggregate_by_key,
)
from tillhouse.operators.records import project_once, list_records
from tillhouse.schema import Table
from tillhouse.session import materialize
from tillhouse.sources.landing import RunRange, deduplicate_responses

SNAPSHOT_KEY = ["outlet_name", "entity", "run_at"]
_PULL_KEY = [*SNAPSHOT_KEY, "pull_id"]
_DATE_RANGE_AGGREGATIONS = {
    "start_date": "min(start_date)",
    "end_date": "max(end_date)",
}

FAILED_SNAPSHOTS = Table(
    "failed_snapshots",
    """
    outlet_name string, entity string, run_at timestamp_ntz, start_date date, end_date date,
    pulls bigint, failed_pulls bigint
    """,
    bookkeeping="run string",
    partition="run",
)


def validate_envelopes(pages: DataFrame) -> DataFrame:
    """Add ``last_page`` and the ``records`` count; both are non-null for a valid response.

    A response is valid if its body is valid JSON with a ``data`` array, an integer
    ``meta.last_page`` and a ``links.next`` key. The HTTP status is ignored because the API also
    returns errors with status 200.
    """
    envelope_schema = (
        "struct<links: map<string, string>, meta: struct<last_page: bigint>>"
    )
    last_page = let(
        "envelope",
        json.parse("body", envelope_schema),
        "IF(map_contains_key(envelope.links, 'next'), envelope.meta.last_page, NULL)",
    )
    record_count = json.count_objects_in_array("body", "data")
    return pages.selectExpr(
        "*", project_once(last_page=last_page, records=record_count)
    )


def explode_order_days(snapshots: DataFrame) -> DataFrame:
    """Explode each snapshot into one row per ``order_day`` in its date range."""
    days = date_range("start_date", "end_date")
    return snapshots.selectExpr("*", f"explode({days}) AS order_day")


class Snapshots:
    """Snapshots derived from a set of list pages.

    Response bodies are scanned once to build a narrow metadata table with one row per page.
    Completeness checks and selection use that table, so only the selected bodies are fully parsed.
    Set ``is_validated`` to skip the scan for pages already processed by ``validate_envelopes``.
    """

    def __init__(self, pages: DataFrame, is_validated: bool = False):
        self._pages = pages
        self._ledger = materialize(
            _ledger(pages if is_validated else validate_envelopes(pages))
        )

    def during(self, runs: DataFrame) -> Snapshots:
        """Return a copy that reads response bodies only from the dates of ``runs``."""
        filtered = copy(self)
        filtered._pages = RunRange.of(runs).select(self._pages)
        return filtered

    @cached_property
    def pulls(self) -> DataFrame:
        """One row per pull, with its ``final_page``, which is null if the pull is incomplete.

        ``next_page`` is the first missing page; ``announced_pages`` is the highest reported total.
        """
        final_page = "min(page_no) FILTER (WHERE page_no >= 1 AND page_no >= last_page)"
        first_missing_page = (
            "min(page_no) FILTER (WHERE page_no >= 1 AND response_id IS NULL)"
        )
        return aggregate_by_key(
            self._ledger,
            _PULL_KEY,
            **_DATE_RANGE_AGGREGATIONS,
            final_page=f"IF({final_page} < {first_missing_page}, {final_page}, NULL)",
            next_page=first_missing_page,
            announced_pages="max(last_page)",
        )

    @cached_property
    def status(self) -> DataFrame:
        """One row per snapshot, with its date range, ``pulls``, ``failed_pulls`` and ``whole``."""
        return aggregate_by_key(
            self.pulls,
            SNAPSHOT_KEY,
            **_DATE_RANGE_AGGREGATIONS,
            pulls="count(*)",
            failed_pulls="count_if(final_page IS NULL)",
            whole="count(final_page) = count(*)",
        )

    def status_with_records(self) -> DataFrame:
        """Return ``status`` with a ``records`` count for each complete snapshot."""
        record_counts = aggregate_by_key(
            self._pages_reached(), SNAPSHOT_KEY, reached="sum(records)"
        )
        status_with_counts = self.status.join(record_counts, SNAPSHOT_KEY, "left")
        return status_with_counts.selectExpr(
            "* EXCEPT (reached)", "IF(whole, reached, NULL) AS records"
        )

    def whole(self, condition: str = "true") -> DataFrame:
        """Return complete snapshots matching a SQL condition on ``status``, with date ranges."""
        return prepare_skew_lookup(self._whole(condition))

    def _whole(self, condition: str = "true") -> DataFrame:
        return self.status.where(f"whole AND ({condition})").selectExpr(
            *SNAPSHOT_KEY, *_DATE_RANGE_AGGREGATIONS
        )

    def failed(self, condition: str = "true") -> DataFrame:
        """Return incomplete snapshots matching ``condition``, as ``FAILED_SNAPSHOTS`` rows."""
        return self.status.where(f"NOT whole AND ({condition})").drop("whole")

    def latest(self, condition: str = "true") -> DataFrame:
        """Return the latest complete snapshot matching ``condition`` per outlet and entity."""
        return first_per_key(
            self._whole(condition), ["outlet_name", "entity"], "run_at DESC"
        )

    def covered_days(self) -> DataFrame:
        """Return one row per complete snapshot and ``order_day`` in its date range."""
        return explode_order_days(self._whole())

    def latest_per_day(self) -> DataFrame:
        """Return the latest complete snapshot per outlet, entity and ``order_day``."""
        day_key = ["outlet_name", "entity", "order_day"]
        return first_per_key(self.covered_days(), day_key, "run_at DESC")

    def pages(self, snapshots: DataFrame) -> DataFrame:
        """Return the latest valid response per page of complete ``snapshots``, with date ranges."""
        selected_pages = self._pages_reached().join(snapshots, SNAPSHOT_KEY)
        selected_pages = selected_pages.selectExpr(
            "response_id",
            *SNAPSHOT_KEY,
            *_DATE_RANGE_AGGREGATIONS,
            "CAST(page_no AS int)",
        )
        bodies = bloom_prefilter(self._pages, snapshots.select(*SNAPSHOT_KEY))
        bodies = bodies.selectExpr("response_id", "landed_at", "body")
        return join_texts(
            deduplicate_responses(bodies).drop("landed_at"),
            selected_pages,
            "response_id",
        )

    def records(self, snapshots: DataFrame) -> DataFrame:
        """Return one row per record in the given complete ``snapshots``."""
        return list_records(self.pages(snapshots).drop("page_no", "entity"))

    def _pages_reached(self) -> DataFrame:
        final_pages = prepare_skew_lookup(
            self.pulls.selectExpr(*_PULL_KEY, "final_page")
        )
        pages = self._ledger.drop(*_DATE_RANGE_AGGREGATIONS).join(
            final_pages, _PULL_KEY
        )
        return pages.where("page_no BETWEEN 1 AND final_page")


def _ledger(envelopes: DataFrame) -> DataFrame:
    """Return one row per pull and page, with its latest valid response's metadata or nulls.

    Each response also emits placeholder rows for page 1 and the next page. This guarantees a row
    for the pull's first missing page, so ``min`` can find it without a sort.
    """
    valid_response_id = (
        "IF(last_page IS NOT NULL AND records IS NOT NULL, response_id, NULL)"
    )
    candidate_pages = envelopes.selectExpr(
        *_PULL_KEY,
        *_DATE_RANGE_AGGREGATIONS,
        "last_page",
        "records",
        f"""stack(3, CAST(page_no AS bigint), {valid_response_id}, page_no + 1L, NULL, 1L, NULL)
            AS (slot, good_response)""",
    )
    pages = aggregate_by_key(
        candidate_pages,
        [*_PULL_KEY, "slot"],
        **_DATE_RANGE_AGGREGATIONS,
        response_id="max(good_response)",
        last_page="max_by(last_page, good_response)",
        records="max_by(records, good_response)",
    )
    return pages.withColumnRenamed("slot", "page_no")
