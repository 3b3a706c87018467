"""Fetch every outlet's list pages and detail documents in parallel, and land the raw responses.

Each request is a DataFrame row. Requests are sent in batches: first pages, then the remaining pages
reported by the pagination metadata, then the documents for the listed ids. Each batch is
partitioned by request to avoid skew from large outlets, and is written in bounded chunks before the
next is planned. Losing an executor retries only its part of one chunk, and an interrupted run keeps
all completed chunks.
"""

import math
from collections.abc import Mapping
from datetime import datetime
from functools import partial
from time import time_ns

from pyspark.sql import DataFrame

from tillhouse.functions.sql import literal, is_in
from tillhouse.operators.keys import semi_join, anti_join
from tillhouse.operators.scope import Scope
from tillhouse.schema import Table
from tillhouse.session import materialize_as_table, materialize_measured
from tillhouse.sources.documents import HAS_DATA_OBJECT, listed_record_ids
from tillhouse.sources.folder import TableFolder
from tillhouse.sources.landing import DETAIL_DOCS, LIST_PAGES, RunRange
from tillhouse.sources.service import RESPONSE_SCHEMA, ServiceClient
from tillhouse.sources.snapshots import SNAPSHOT_KEY, Snapshots
from tillhouse.tables import DETAIL_TABLES

# Lists with more pages than this are fetched over multiple batches.
PAGES_PER_BATCH = 10_000


def fetch_run(
    client: ServiceClient,
    landing_zone: TableFolder,
    outlets: DataFrame,
    run_at: datetime,
    entity_scopes: Mapping[str, Scope | None],
) -> None:
    """Fetch one run into ``landing_zone``. ``entity_scopes`` maps entities to optional date ranges.

    Calling it again with the same ``run_at`` fetches only the missing pages and documents.
    """
    scope_values_sql = ", ".join(
        f"({literal(entity)}, CAST({literal(scope and scope.start)} AS date), "
        f"CAST({literal(scope and scope.end)} AS date))"
        for entity, scope in entity_scopes.items()
    )
    list_requests = outlets.selectExpr(
        "outlet_name",
        f"{literal(run_at)} AS run_at",
        f"inline(array({scope_values_sql})) AS (entity, start_date, end_date)",
    )
    snapshots = _fetch_lists(client, landing_zone, list_requests, run_at)

    complete_snapshots = semi_join(
        snapshots.whole(is_in("entity", DETAIL_TABLES)),
        list_requests.select(*SNAPSHOT_KEY),
    )
    listed_ids = listed_record_ids(
        snapshots.pages(complete_snapshots).select(*SNAPSHOT_KEY, "body")
    ).distinct()
    valid_documents = _read_run_responses(landing_zone, DETAIL_DOCS, run_at).where(
        HAS_DATA_OBJECT
    )
    missing_ids = anti_join(listed_ids, valid_documents.select(*listed_ids.columns))
    _fetch_and_append(client, landing_zone, DETAIL_DOCS, missing_ids)


def _fetch_lists(
    client: ServiceClient,
    landing_zone: TableFolder,
    list_requests: DataFrame,
    run_at: datetime,
) -> Snapshots:
    start_ns = time_ns()
    while True:
        responses = _read_run_responses(landing_zone, LIST_PAGES, run_at)
        snapshots = Snapshots(responses)
        incomplete_pulls = (
            list_requests.join(
                snapshots.pulls.drop("start_date", "end_date"), SNAPSHOT_KEY, "left"
            )
            .where("final_page IS NULL")
            .fillna({"pull_id": 1, "next_page": 1, "announced_pages": 1})
        )
        # A page that was attempted during this call and is still missing has exhausted its retries.
        attempts = responses.where(f"response_id >= {start_ns}")
        attempted_pages = attempts.selectExpr(
            *SNAPSHOT_KEY, "pull_id", "page_no AS next_page"
        )
        end_page = f"least(greatest(announced_pages, next_page), next_page + {PAGES_PER_BATCH - 1})"
        page_requests = anti_join(incomplete_pulls, attempted_pages).selectExpr(
            *list_requests.columns,
            "pull_id",
            f"explode(CAST(sequence(next_page, {end_page}) AS array<int>)) AS page_no",
        )
        if not _fetch_and_append(client, landing_zone, LIST_PAGES, page_requests):
            return snapshots


def _fetch_and_append(
    client: ServiceClient, landing_zone: TableFolder, table: Table, requests: DataFrame
) -> int:
    """Send a batch of requests, append the responses in chunks, and return the request count.

    Response ids start at the current time in nanoseconds. This keeps them higher than those of any
    earlier chunk, including one left partially committed by an interrupted run.
    """
    requests, num_requests = materialize_measured(requests, "count(*)")
    request_schema = ", ".join(f"{name} {dtype}" for name, dtype in requests.dtypes)
    num_chunks = math.ceil(num_requests / client.chunk_requests)
    bucketed_requests = requests.selectExpr(
        "*", f"pmod(xxhash64(*), {num_chunks}) AS chunk"
    )
    if num_chunks > 1:
        # Sort by chunk to enable data skipping when reading each chunk.
        bucketed_requests = materialize_as_table(bucketed_requests.orderBy("chunk"))
    for chunk in range(num_chunks):
        chunk_df = (
            bucketed_requests.where(f"chunk = {chunk}")
            .drop("chunk")
            .repartition(client.connections)
        )
        fetch_partition = partial(client.answer, time_ns())
        landing_zone.land(
            table,
            chunk_df.mapInArrow(
                fetch_partition, f"{request_schema}, {RESPONSE_SCHEMA}"
            ),
        )
    return num_requests


def _read_run_responses(
    landing_zone: TableFolder, table: Table, run_at: datetime
) -> DataFrame:
    """Read the responses written so far for a run, creating the table if it does not exist."""
    if not landing_zone.holds(table):
        landing_zone.land(table, table.empty(landing_zone.spark))
    return RunRange.at(run_at).select(landing_zone.read(table))
