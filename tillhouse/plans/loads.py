"""Load landed responses into validated batches, one per table, for all outlets at once.

List rows keep ``run_at``, ``response_id`` and ``pos``. Details and their nested rows keep
the ``outlet_name``, ``run_at`` and ``record_id`` of the request that fetched them.
For ``lazy``, see ``Batch.split``.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from tillhouse.functions import json
from tillhouse.functions.casting import convert
from tillhouse.functions.sql import literal
from tillhouse.operators import unnest
from tillhouse.operators.conform import conform, nested_column
from tillhouse.operators.discovery import discover_columns
from tillhouse.operators.keys import (
    distinct_keys,
    first_per_key,
    semi_join,
    aggregate_by_key,
)
from tillhouse.operators.quarantine import Batch, union_rejects
from tillhouse.operators.records import (
    project_once,
    detail_records,
    with_load_timestamp,
)
from tillhouse.operators.scope import Scope, with_order_day
from tillhouse.schema import Table
from tillhouse.session import materialize_lookup
from tillhouse.sources.documents import (
    REQUEST_KEY,
    prefilter_by_snapshots,
    get_latest_documents,
)
from tillhouse.sources.snapshots import Snapshots
from tillhouse.tables import DETAIL_TABLES, ORDER_DETAILS, ORDERS

# Identifies a record in a list response.
POSITION_COLUMNS = ["response_id", "pos"]
_SNAPSHOT_RECORD_KEY = ["outlet_name", "run_at", "id"]
_LATEST_FIRST_ORDER = "response_id DESC, pos DESC"

# Default date range for requesting store users from the API.
STAFF_WINDOW = Scope(date(2023, 1, 1), date(2024, 1, 1))


def load_list(records: DataFrame, table: Table, lazy: bool = False) -> Batch:
    """Load timestamped list rows. Null and duplicate ids are kept, as these tables have no key."""
    if table.open_ended:
        return Batch(table, discover_columns(records, table))
    return Batch.split(table, with_load_timestamp(conform(records, table)), lazy)


def deduplicate_snapshot_rows(df: DataFrame) -> DataFrame:
    """Keep the last listed row per snapshot and id, dropping rows with a null id."""
    rows_with_id = df.where("id IS NOT NULL")
    return first_per_key(rows_with_id, _SNAPSHOT_RECORD_KEY, _LATEST_FIRST_ORDER)


def load_orders(records: DataFrame, lazy: bool = False) -> Batch:
    """Load one timestamped order header per snapshot and id, with ``order_day`` and ``record_id``.

    Orders dated outside the snapshot's window are quarantined, as are earlier duplicates of an
    order that shifted to the next page during pagination.
    """
    headers = with_order_day(with_load_timestamp(conform(records, ORDERS)))
    headers = headers.selectExpr("*", f"{convert('id', 'bigint')} AS record_id")
    batch = Batch.split(ORDERS, headers, lazy).require(
        "order_day BETWEEN start_date AND end_date", "order_date", "outside_window"
    )
    row_number_expr = f"row_number() OVER (PARTITION BY {', '.join(_SNAPSHOT_RECORD_KEY)} ORDER BY {_LATEST_FIRST_ORDER})"
    ranked = batch.rows.selectExpr("*", f"{row_number_expr} AS place")
    latest = ranked.where("place = 1").drop("place")
    duplicates = ranked.where("place > 1")
    return batch.narrowed(latest, duplicates, "id", "repeated_id")


@dataclass(frozen=True)
class DetailBatch:
    """A batch of detail rows and the corresponding document requests."""

    entity: str
    batch: Batch
    requests: DataFrame

    def missing(self) -> DataFrame:
        """Return the requests without a usable document, as ``MISSING_DOCUMENTS`` rows."""
        received_keys = self.batch.rows.select(*REQUEST_KEY).union(
            union_rejects(self.batch).select(*REQUEST_KEY)
        )
        unmatched_requests = self.requests.join(received_keys, REQUEST_KEY, "left_anti")
        return unmatched_requests.selectExpr(
            f"{literal(self.entity)} AS entity", *REQUEST_KEY
        )


def build_detail_requests(entity: str, list_rows: DataFrame) -> DataFrame:
    """Build the distinct document requests for ``list_rows``, with ``order_day`` for orders."""
    if DETAIL_TABLES[entity] == ORDER_DETAILS:
        requests = aggregate_by_key(list_rows, REQUEST_KEY, order_day="min(order_day)")
    else:
        requests = list_rows.selectExpr(
            "outlet_name", "run_at", "id AS record_id"
        ).distinct()
    return requests.where("record_id IS NOT NULL")


def load_details(
    documents: DataFrame, entity: str, list_rows: DataFrame, lazy: bool = False
) -> DetailBatch:
    """Load one timestamped detail row per id in ``list_rows`` whose latest document is valid."""
    table = DETAIL_TABLES[entity]
    requests = build_detail_requests(entity, list_rows)
    latest_docs = get_latest_documents(
        documents.where(f"entity = {literal(entity)}"), requests
    )
    batch = Batch.split(
        table, with_load_timestamp(conform(detail_records(latest_docs), table)), lazy
    )
    return DetailBatch(entity, batch, requests)


def load_order_lines(details: DataFrame, lazy: bool = False) -> Batch:
    """Extract the lines from newly loaded order details. Duplicate line ids are kept."""
    lineage_cols = [*REQUEST_KEY, "response_id", "order_day"]
    raw_lines = details.selectExpr(
        *lineage_cols, project_once(lines=nested_column("orderitems"))
    )
    return unnest.unnest_order_lines(
        raw_lines, json.records("lines"), lineage_cols, lazy=lazy
    )


def load_combo_components(details: DataFrame) -> Batch:
    """Extract the components from newly loaded bundle details."""
    parsed_expr = json.parse_exact(nested_column("items"))
    return unnest.unnest_combo_components(
        details, parsed_expr, [*REQUEST_KEY, "response_id"]
    )


def load_day_headers(
    snapshots: Snapshots, days: DataFrame, lazy: bool = False
) -> Batch:
    """Load the order headers for ``days``, as returned by ``Snapshots.latest_per_day``."""
    headers = load_orders(
        snapshots.records(distinct_keys(days.drop("order_day"))), lazy
    )
    day_keys = days.select("outlet_name", "run_at", "order_day")
    return headers.with_rows(semi_join(headers.rows, day_keys))


def load_order_days(
    snapshots: Snapshots, documents: DataFrame, days: DataFrame, lazy: bool = False
) -> tuple[Batch, Batch, Batch]:
    """Load headers, details and lines for ``days``, as returned by ``Snapshots.latest_per_day``."""
    headers = load_day_headers(snapshots, days, lazy)
    details = load_details(
        prefilter_by_snapshots(documents, days), "order", headers.rows, lazy
    ).batch
    return headers, details, load_order_lines(details.rows, lazy)


def get_latest_staff_snapshots(
    snapshots: Snapshots, window: Scope = STAFF_WINDOW
) -> DataFrame:
    """Return each outlet's latest complete staff snapshot for the given window."""
    return materialize_lookup(
        snapshots.latest(f"entity = 'staff' AND {window.is_window()}")
    )
