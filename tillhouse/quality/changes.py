"""Compare snapshots with the stored tables and with each other, and find load gaps."""

from pyspark.sql import DataFrame

from tillhouse.functions.dates import date_range
from tillhouse.functions.money import sum_or_zero
from tillhouse.functions.sql import literal
from tillhouse.operators.keys import (
    prepare_skew_lookup,
    semi_join,
    anti_join,
    aggregate_by_key,
)
from tillhouse.operators.scope import Scope
from tillhouse.plans.loads import deduplicate_snapshot_rows, load_list, load_orders
from tillhouse.schema import Table
from tillhouse.session import materialize, materialize_lookup
from tillhouse.sources.snapshots import Snapshots
from tillhouse.tables import PRODUCTS

PRICE_HISTORY = Table(
    "product_price_history",
    """
    outlet_name string, id bigint, valid_from timestamp_ntz, valid_to timestamp_ntz, name string,
    sell_price decimal(18,2)
    """,
)

_RECORD_KEY = ["outlet_name", "id"]
_OUTLET_DAY_KEY = ["outlet_name", "order_day"]


def backfill_changes(
    snapshots: Snapshots, headers: DataFrame, scope: Scope
) -> DataFrame:
    """Return the orders that a backfill of the scope would add, remove or change."""
    latest_snapshots = materialize_lookup(snapshots.latest(scope.is_window()))
    content_expr = "struct(order_no, order_date, status, total_amount)"
    incoming = load_orders(snapshots.records(latest_snapshots), lazy=True).rows
    new = incoming.selectExpr(*_RECORD_KEY, f"{content_expr} AS new")
    stored = semi_join(
        headers.where(scope.covers_day()), latest_snapshots.select("outlet_name")
    )
    old = stored.selectExpr(*_RECORD_KEY, f"{content_expr} AS old")
    return (
        old.join(new, _RECORD_KEY, "full")
        .where("NOT old <=> new")
        .selectExpr(
            *_RECORD_KEY,
            "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'changed' END"
            " AS change",
            "old.total_amount AS old_total",
            "new.total_amount AS new_total",
        )
    )


def late_order_changes(snapshots: Snapshots) -> DataFrame:
    """Compare the first and last fetch of each outlet-day that was fetched more than once."""
    run_ranges = aggregate_by_key(
        snapshots.covered_days(),
        _OUTLET_DAY_KEY,
        first_run="min(run_at)",
        last_run="max(run_at)",
    )
    run_ranges = materialize(run_ranges.where("first_run < last_run"))
    boundary_runs = run_ranges.selectExpr(
        *_OUTLET_DAY_KEY,
        "stack(2, first_run, true, last_run, false) AS (run_at, is_first)",
    )
    boundary_snapshots = prepare_skew_lookup(
        semi_join(snapshots.whole(), boundary_runs.select("outlet_name", "run_at"))
    )
    orders = load_orders(snapshots.records(boundary_snapshots), lazy=True).rows
    comparison = aggregate_by_key(
        orders.join(boundary_runs, [*_OUTLET_DAY_KEY, "run_at"]),
        [*_OUTLET_DAY_KEY, "id"],
        in_first="any(is_first)",
        in_last="any(NOT is_first)",
        first_total="max(total_amount) FILTER (WHERE is_first)",
        last_total="max(total_amount) FILTER (WHERE NOT is_first)",
    )
    metrics = {
        "first_orders": "count_if(in_first)",
        "last_orders": "count_if(in_last)",
        "added": "count_if(in_last AND NOT in_first)",
        "dropped": "count_if(in_first AND NOT in_last)",
        "repriced": "count_if(in_first AND in_last AND NOT first_total <=> last_total)",
        "amount_change": sum_or_zero(
            "coalesce(last_total, 0) - coalesce(first_total, 0)"
        ),
    }
    return run_ranges.join(
        aggregate_by_key(comparison, _OUTLET_DAY_KEY, **metrics),
        _OUTLET_DAY_KEY,
        "left",
    ).selectExpr(
        *run_ranges.columns, *(f"coalesce({name}, 0) AS {name}" for name in metrics)
    )


def find_load_gaps(snapshots: Snapshots, outlets: DataFrame, scope: Scope) -> DataFrame:
    """Find the date ranges in the scope where a configured outlet has no complete order snapshot.

    ``failed_snapshots`` counts the failed fetches that overlap each gap.
    """
    start = literal(scope.start)
    end = literal(scope.end)
    status = materialize(snapshots.status)
    expected_days = outlets.selectExpr(
        "outlet_name", f"explode(sequence({start}, {end})) AS order_day"
    )
    clipped_range = date_range(
        f"greatest(start_date, {start})", f"least(end_date, {end})"
    )
    covered_days = status.where("whole AND start_date <= end_date").selectExpr(
        "outlet_name", f"explode({clipped_range}) AS order_day"
    )
    missing_days = anti_join(expected_days, covered_days).selectExpr(
        "*",
        "date_sub(order_day, row_number() OVER (PARTITION BY outlet_name ORDER BY order_day))"
        " AS stretch",
    )
    gaps = aggregate_by_key(
        missing_days,
        ["outlet_name", "stretch"],
        start_date="min(order_day)",
        end_date="max(order_day)",
        days="CAST(count(*) AS int)",
    ).drop("stretch")
    failed = status.where("NOT whole AND start_date <= end_date").selectExpr(
        "outlet_name", "start_date AS tried_from", "end_date AS tried_to"
    )
    return aggregate_by_key(
        gaps.join(failed, "outlet_name", "left"),
        gaps.columns,
        failed_snapshots="count_if(tried_from <= end_date AND tried_to >= start_date)",
    )


def current_products(snapshots: Snapshots, selected: DataFrame) -> DataFrame:
    """Return one row per snapshot and product id from the ``selected`` complete snapshots."""
    return deduplicate_snapshot_rows(
        load_list(snapshots.records(selected), PRODUCTS, lazy=True).rows
    )


def catalog_changes(snapshots: Snapshots, products: DataFrame) -> DataFrame:
    """Return the products added, removed or changed in each outlet's latest list.

    Products are compared on name, SKU, group and price.
    """
    latest_snapshots = materialize_lookup(snapshots.latest())
    content_expr = "struct(name, sku, klasifikasi, sell_price)"
    incoming = current_products(snapshots.during(latest_snapshots), latest_snapshots)
    new = incoming.selectExpr(
        *_RECORD_KEY, f"{content_expr} AS content", "true AS fresh"
    )
    stored = semi_join(
        products.where("id IS NOT NULL"), latest_snapshots.select("outlet_name")
    )
    combined = new.union(stored.selectExpr(*_RECORD_KEY, content_expr, "false"))
    comparison = aggregate_by_key(
        aggregate_by_key(
            combined,
            [*_RECORD_KEY, "content"],
            in_new="any(fresh)",
            in_old="any(NOT fresh)",
        ),
        _RECORD_KEY,
        stored="any(in_old)",
        same="any(in_old AND in_new)",
        old_price="max(content.sell_price) FILTER (WHERE in_old)",
        new="max(content) FILTER (WHERE in_new)",
    )
    return comparison.where("NOT same").selectExpr(
        *_RECORD_KEY,
        "CASE WHEN NOT stored THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'changed' END"
        " AS change",
        "old_price",
        "new.sell_price AS new_price",
        "new.name AS new_name",
    )


def price_history(snapshots: Snapshots) -> DataFrame:
    """Build an SCD Type 2 history of product names and prices from all complete snapshots.

    Each window partition holds only one outlet's runs, or one product's rows in those runs.
    """
    run_window = "OVER (PARTITION BY outlet_name ORDER BY run_at)"
    runs = materialize_lookup(
        snapshots.whole().selectExpr(
            "*",
            f"row_number() {run_window} AS run_no",
            f"lead(run_at) {run_window} AS next_run",
        )
    )
    products = current_products(snapshots, runs).select(
        *_RECORD_KEY, "run_at", "name", "sell_price"
    )
    # Gaps and islands: run_no minus a version's row number is constant across consecutive runs.
    row_number_expr = "row_number() OVER (PARTITION BY outlet_name, id, name, sell_price ORDER BY run_no)"
    product_runs = products.join(runs, ["outlet_name", "run_at"])
    versions = product_runs.selectExpr("*", f"run_no - {row_number_expr} AS period")
    periods = aggregate_by_key(
        versions,
        [*_RECORD_KEY, "name", "sell_price", "period"],
        valid_from="min(run_at)",
        valid_to="max_by(next_run, run_at)",
    )
    return periods.selectExpr(*PRICE_HISTORY.columns)
