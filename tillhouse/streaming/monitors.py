"""Monitor API ingestion using Spark's built-in streaming aggregations over narrow rows."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillhouse.operators.keys import aggregate_by_key, union_all
from tillhouse.schema import Table
from tillhouse.session import materialize
from tillhouse.sources.documents import REQUEST_KEY, HAS_DATA_OBJECT, listed_record_ids
from tillhouse.sources.landing import DETAIL_DOCS, LIST_PAGES, with_business_date
from tillhouse.storage.changes import ChangeSet
from tillhouse.storage.warehouse import Warehouse
from tillhouse.streaming.feed import Feed

DETAIL_ALERTS = Table(
    "detail_alerts",
    """
    outlet_name string, run_at timestamp_ntz, record_id bigint, listed_at timestamp_ntz,
    detail_at timestamp_ntz, state string
    """,
    "business_date date",
    partition="business_date",
)

# Unpartitioned: there is one row per entity and 10-minute window regardless of the outlet count.
FETCH_HEALTH = Table(
    "fetch_health",
    """
    entity string, window_start timestamp_ntz, responses bigint, failures bigint, throttled bigint,
    max_delay_seconds bigint
    """,
)


def start_missing_details_monitor(
    feed: Feed, warehouse: Warehouse, late_threshold_minutes: int = 60
) -> StreamingQuery:
    """Track listed orders whose detail document is ``missing`` or ``late`` in ``DETAIL_ALERTS``.

    The two streams are unioned and aggregated by order. Unlike a stream-stream outer join, this
    needs no watermark, and it retracts an alert if the document arrives within the threshold.
    """

    def plan_changes(batch_df: DataFrame) -> ChangeSet:
        updated_df = materialize(
            with_business_date(batch_df.where("listed_at IS NOT NULL"))
        )
        state_expr = f"""CASE
            WHEN detail_at IS NULL THEN 'missing'
            WHEN detail_at > listed_at + INTERVAL {late_threshold_minutes} MINUTES THEN 'late'
        END"""
        alerts_df = updated_df.selectExpr("*", f"{state_expr} AS state").where(
            "state IS NOT NULL"
        )
        staged_table = warehouse.draft(DETAIL_ALERTS)
        keys_df = updated_df.select(*REQUEST_KEY, "business_date")
        return ChangeSet(
            {DETAIL_ALERTS: staged_table.delete_matching(keys_df).insert(alerts_df)}
        )

    listed_df = listed_record_ids(feed.read(LIST_PAGES).where("entity = 'order'"))
    details_df = feed.read(DETAIL_DOCS).where(f"entity = 'order' AND {HAS_DATA_OBJECT}")
    events_df = union_all(
        [
            listed_df.selectExpr(*REQUEST_KEY, "landed_at AS listed_at"),
            details_df.selectExpr(*REQUEST_KEY, "landed_at AS detail_at"),
        ]
    )
    orders_df = aggregate_by_key(
        events_df, REQUEST_KEY, listed_at="min(listed_at)", detail_at="min(detail_at)"
    )
    return feed.start("detail_alerts", orders_df, warehouse, plan_changes)


def start_fetch_health_monitor(feed: Feed, warehouse: Warehouse) -> StreamingQuery:
    """Track responses, failures and delay per entity and 10-minute window in ``FETCH_HEALTH``."""

    def plan_changes(batch_df: DataFrame) -> ChangeSet:
        staged_table = warehouse.draft(FETCH_HEALTH)
        return ChangeSet(
            {
                FETCH_HEALTH: staged_table.upsert(
                    materialize(batch_df), "entity", "window_start"
                )
            }
        )

    responses_df = feed.read(DETAIL_DOCS).selectExpr(
        "response_id",
        "entity",
        "window(landed_at, '10 minutes').start AS window_start",
        f"NOT {HAS_DATA_OBJECT} AS failed",
        "http_status",
        "CAST(floor(CAST(landed_at - run_at AS decimal(20,6))) AS bigint) AS delay_seconds",
    )
    metrics_df = aggregate_by_key(
        responses_df.dropDuplicates(["response_id"]),
        ["entity", "window_start"],
        responses="count(*)",
        failures="count_if(failed)",
        throttled="count_if(http_status = 429)",
        max_delay_seconds="max(delay_seconds)",
    )
    return feed.start("fetch_health", metrics_df, warehouse, plan_changes)
