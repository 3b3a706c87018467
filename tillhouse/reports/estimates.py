"""Approximate aggregates using mergeable sketches, whose size does not grow with the data."""

import math
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

from tillhouse.functions.dates import week_start
from tillhouse.functions.sql import literals
from tillhouse.operators.keys import with_partition_group, aggregate_by_key
from tillhouse.quality.profiles import SKETCH_LOG_SIZE
from tillhouse.schema import Table
from tillhouse.session import materialize_lookup

DAILY_CUSTOMERS = Table(
    "daily_customer_sketches",
    "store_id bigint, orders bigint, customers binary, order_date date",
    partition="order_date",
)

# Number of evenly spaced rank steps used to distinguish totals that cast to the same double.
_TIE_STEPS = 200


def order_value_quantiles(
    headers: DataFrame,
    percentiles: Sequence[int] = (50, 90, 99),
    sketch_size: int = 2000,
) -> DataFrame:
    """Estimate order total percentiles per outlet and for the whole chain.

    Each result is an actual total from its group. At the default sketch size, the rank error is
    below 0.7% of the group's order count. Sketches store doubles, so large totals can collide. The
    first pass finds the double, and the second selects by rank among the totals that cast to it.
    """
    group_keys = ["level", "outlet_name"]
    order_totals = with_partition_group(
        headers.dropna(subset=["outlet_name", "total_amount"])
    ).selectExpr(
        "stack(2, 'outlet', outlet_name, 'chain', '*') AS (level, outlet_name)",
        "lane",
        "total_amount",
        "CAST(total_amount AS double) AS rough",
    )

    def build_sketches(
        df: DataFrame, keys: list[str], value_expr: str, count_condition: str
    ) -> DataFrame:
        sketch = f"kll_sketch_agg_double({value_expr}, {sketch_size})"
        partial_sketches = aggregate_by_key(
            df, [*keys, "lane"], counted=f"count_if({count_condition})", sketch=sketch
        )
        return aggregate_by_key(
            partial_sketches,
            keys,
            counted="sum(counted)",
            sketch="kll_merge_agg_double(sketch)",
        )

    def build_quantiles_expr(fractions: Iterable[float]) -> str:
        fraction_literals = ", ".join(f"{fraction}D" for fraction in fractions)
        return f"kll_sketch_get_quantile_double(sketch, array({fraction_literals}))"

    percentile_pairs = f"arrays_zip(array({literals(percentiles)}), {build_quantiles_expr(p / 100 for p in percentiles)})"
    estimates = build_sketches(order_totals, group_keys, "rough", "true").selectExpr(
        *group_keys,
        "counted AS orders",
        f"inline({percentile_pairs}) AS (percentile, estimate)",
    )
    base = "CAST(estimate AS decimal(22,2))"
    residual = f"IF(rough = estimate, CAST(total_amount - {base} AS double), NULL)"
    totals_with_estimates = order_totals.join(materialize_lookup(estimates), group_keys)
    tie_fraction = (
        "(orders * percentile / 100 - counted) / kll_sketch_get_n_double(sketch)"
    )
    step = f"int(round({_TIE_STEPS} * greatest(0, least(1, {tie_fraction}))))"
    residual_quantile = (
        f"{build_quantiles_expr(n / _TIE_STEPS for n in range(_TIE_STEPS + 1))}[{step}]"
    )
    return build_sketches(
        totals_with_estimates, estimates.columns, residual, "rough < estimate"
    ).selectExpr(
        *group_keys,
        "percentile",
        "orders",
        f"CAST({base} + CAST({residual_quantile} AS decimal(22,2)) AS decimal(20,2)) AS total_amount",
    )


def daily_customer_sketches(details: DataFrame) -> DataFrame:
    """Compute an order count and HyperLogLog sketch for known customers per store and day."""
    return aggregate_by_key(
        details.dropna(subset=["store_id", "order_date", "customer_id"]),
        ["store_id", "order_date"],
        orders="count(*)",
        customers=f"hll_sketch_agg(customer_id, {SKETCH_LOG_SIZE})",
    )


def weekly_customers(daily_sketches: DataFrame) -> DataFrame:
    """Merge daily sketches to estimate weekly distinct customers per store and overall (``*``)."""
    sketches_with_week = daily_sketches.selectExpr(
        "explode(array(CAST(store_id AS string), '*')) AS store",
        f"{week_start('order_date')} AS week_start",
        "orders",
        "customers",
    )
    return aggregate_by_key(
        sketches_with_week,
        ["store", "week_start"],
        orders="sum(orders)",
        customers_estimate="hll_sketch_estimate(hll_union_agg(customers))",
    )


def best_sellers(
    lines: DataFrame, min_share: float = 0.005, tolerance: float = 0.001
) -> DataFrame:
    """Find SKUs that appear on at least ``min_share`` of all lines, using a frequent-items sketch.

    The count error is less than half of ``tolerance`` times the line count, so no SKU at
    ``min_share`` is missed and none below ``min_share - tolerance`` is reported.
    """
    top_k = math.ceil(1 / (min_share - tolerance))
    max_items_tracked = math.ceil(10 / tolerance)
    partial_sketches = aggregate_by_key(
        with_partition_group(lines.where("product_sku <> ''")),
        ["lane"],
        sketch=f"approx_top_k_accumulate(product_sku, {max_items_tracked})",
        lines="count(*)",
    )
    # Group by a constant because Spark cannot combine sketches in a task with no input.
    top_items = aggregate_by_key(
        partial_sketches.selectExpr("*", "true AS chain"),
        ["chain"],
        top=f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_items_tracked}), {top_k})",
        total_lines="sum(lines)",
    )
    counts = top_items.selectExpr(
        "inline(top) AS (product_sku, lines_estimate)", "total_lines"
    )
    return counts.where(f"lines_estimate >= {min_share - tolerance / 2}D * total_lines")
