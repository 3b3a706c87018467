"""Sales reports by day, hour, payment method and staff member.

``details`` and ``lines`` are rows with their header's ``outlet_name`` and ``order_day``, as stored
in the warehouse or derived by ``operators.scope.join_outlet_headers``.
"""

from pyspark.sql import DataFrame

from tillhouse.functions.dates import hour_of_day
from tillhouse.functions.money import AMOUNT_TYPE, share, total, sum_or_zero
from tillhouse.operators.keys import first_per_key, aggregate_by_key
from tillhouse.operators.median import exact_median
from tillhouse.operators.scope import with_order_day
from tillhouse.plans.loads import load_order_days
from tillhouse.session import materialize
from tillhouse.sources.landing import Landing
from tillhouse.sources.snapshots import Snapshots

STAFF_FIELDS = ("id", "name", "role_name")

_OUTLET_DAY_KEY = ["outlet_name", "order_day"]


def daily_sales_from_responses(landing: Landing) -> DataFrame:
    """Compute daily outlet sales from each day's latest complete snapshot, without a warehouse."""
    snapshots = Snapshots(landing.pages.where("entity = 'order'"))
    latest_snapshots = materialize(snapshots.latest_per_day())
    _, _, lines = load_order_days(
        snapshots, landing.documents, latest_snapshots, lazy=True
    )
    return aggregate_by_key(
        lines.rows,
        _OUTLET_DAY_KEY,
        orders="count(DISTINCT record_id)",
        line_count="count(*)",
        qty="sum(qty)",
        amount=total("amount"),
    )


def sales_trend(headers: DataFrame) -> DataFrame:
    """Build a gap-filled daily series per outlet, with 7-day, cumulative and week-ago amounts.

    Windows run over daily aggregates, so their cost does not depend on an outlet's order volume.
    """
    dated_orders = with_order_day(headers).dropna(subset=_OUTLET_DAY_KEY)
    daily_sales = aggregate_by_key(
        dated_orders,
        _OUTLET_DAY_KEY,
        orders="count(*)",
        amount=sum_or_zero("total_amount"),
    )
    window = "PARTITION BY outlet_name ORDER BY order_day"
    fill_end = (
        f"coalesce(date_sub(lead(order_day) OVER ({window}), 1), order_day) AS until"
    )
    gap_filled = (
        daily_sales.selectExpr("*", fill_end)
        .selectExpr("*", "posexplode(sequence(order_day, until)) AS (idle_days, day)")
        .selectExpr(
            "outlet_name",
            "day AS order_day",
            "IF(idle_days = 0, orders, 0) AS orders",
            "IF(idle_days = 0, amount, 0) AS amount",
        )
    )
    return gap_filled.selectExpr(
        "*",
        f"CAST(sum(amount) OVER ({window} ROWS 6 PRECEDING) AS {AMOUNT_TYPE}) AS amount_7d",
        f"CAST(sum(amount) OVER ({window} ROWS UNBOUNDED PRECEDING) AS {AMOUNT_TYPE}) AS running_amount",
        f"lag(amount, 7) OVER ({window}) AS amount_week_ago",
    )


def payment_mix(details: DataFrame) -> DataFrame:
    """Sum payments per outlet, day and payment method, including both parts of a split payment."""
    unpivoted = details.dropna(subset=["outlet_name", "order_date"]).selectExpr(
        "outlet_name",
        "order_date AS order_day",
        """stack(2, payment_type_name, payment_amount, payment_type_name2, payment_amount2)
            AS (name, paid)""",
    )
    payments = unpivoted.where("paid <> 0").selectExpr(
        "*", "coalesce(nullif(lower(trim(name)), ''), 'unknown') AS method"
    )
    method_totals = aggregate_by_key(
        payments,
        [*_OUTLET_DAY_KEY, "method"],
        payments="count(*)",
        amount=total("paid"),
    )
    day_total = "sum(amount) OVER (PARTITION BY outlet_name, order_day)"
    return method_totals.selectExpr("*", f"{share('amount', day_total)} AS share")


def hourly_traffic(details: DataFrame) -> DataFrame:
    """Compute orders, guests and exact median total per outlet, weekday (Monday is 1) and hour."""
    group_keys = ["outlet_name", "weekday", "hour_of_day"]
    orders_with_hour = details.selectExpr(
        "outlet_name",
        "weekday(order_date) + 1 AS weekday",
        f"{hour_of_day('order_time')} AS hour_of_day",
        "total_amount AS value",
        "total_guest",
    ).dropna(subset=group_keys)
    value_counts = materialize(
        aggregate_by_key(
            orders_with_hour,
            [*group_keys, "value"],
            times="count(*)",
            guests="sum(total_guest)",
        )
    )
    traffic = aggregate_by_key(
        value_counts, group_keys, orders="sum(times)", guests="coalesce(sum(guests), 0)"
    )
    medians = exact_median(value_counts, group_keys).withColumnRenamed(
        "median", "median_total"
    )
    return traffic.join(medians, group_keys, "left")


def staff_sales(details: DataFrame, staff: DataFrame) -> DataFrame:
    """Aggregate orders, sales and discounts per outlet and staff member, with ``STAFF_FIELDS``."""
    staff_totals = aggregate_by_key(
        details.dropna(subset=["outlet_name", "serve_by_id"]),
        ["outlet_name", "serve_by_id"],
        orders="count(*)",
        amount=sum_or_zero("total_amount"),
        discount=sum_or_zero("discount_amount"),
    ).selectExpr("*", "CAST(serve_by_id AS string) AS staff_id")
    staff_records = staff.withColumnsRenamed({"id": "staff_id", "name": "staff_name"})
    staff_keys = ["outlet_name", "staff_id"]
    latest_staff = first_per_key(
        staff_records, staff_keys, "response_id DESC, pos DESC"
    )
    return staff_totals.join(latest_staff, staff_keys, "left").selectExpr(
        "outlet_name",
        "serve_by_id",
        "staff_name",
        "role_name",
        "orders",
        "amount",
        "discount",
    )
