"""Denormalized sales fact table for dashboards: one row per order line, with its dimensions."""

from pyspark.sql import DataFrame

from tillhouse.functions.money import AMOUNT_TYPE
from tillhouse.operators.keys import prepare_skew_lookup, aggregate_by_key
from tillhouse.reports.products import product_groups
from tillhouse.schema import Table
from tillhouse.session import materialize_as_table, materialize_lookup

SALES_FACTS = Table(
    "sales_facts",
    f"""
    id string, sales_order_id string, outlet_name string, order_day date, customer_id bigint,
    serve_by_id bigint, order_source string, product_id string, product_combo_id string,
    product_group string, qty int, amount decimal(18,2), cost_amount decimal(18,2),
    discount_share {AMOUNT_TYPE}, service_share {AMOUNT_TYPE}, tax_share {AMOUNT_TYPE}
    """,
    partition="order_day",
)

# Maps each line-level share column to the order-level amount it is allocated from.
_ALLOCATED_CHARGES = {
    "discount_share": "discount_amount",
    "service_share": "service_charge_amount",
    "tax_share": "tax_amount",
}
_CENTS = "CAST(100 * coalesce(amount, 0) AS decimal(18,0))"


def sales_facts(
    lines: DataFrame,
    details: DataFrame,
    products: DataFrame,
    lines_per_slice: int = 100_000,
) -> DataFrame:
    """Build ``SALES_FACTS`` rows from order lines that include their header's outlet and day.

    An order's discount, service charge and tax are allocated to its lines pro rata by amount, or
    equally if the amounts sum to 0. Each line gets its rounded cumulative share minus that of the
    previous line, so every share is accurate to within a cent and an order's shares sum exactly.
    """
    lines = lines.select(
        *(name for name in SALES_FACTS.columns if name in lines.columns)
    )
    order_columns = (
        "customer_id",
        "serve_by_id",
        "order_source",
        *_ALLOCATED_CHARGES.values(),
    )
    order_attributes = details.selectExpr(
        "string(id) AS sales_order_id", *order_columns
    )

    def build_numerator(charge_column: str, cumulative_weight: str) -> str:
        weighted_cents = (
            f"CAST(100 * {charge_column} AS decimal(18,0)) * ({cumulative_weight})"
        )
        return f"({weighted_cents} - pmod({weighted_cents}, whole))"

    share_exprs = (
        f"""CAST(({build_numerator(charge_column, "through")} - {build_numerator(charge_column, "through - weight")})
                 / whole / 100 AS {AMOUNT_TYPE}) AS {name}"""
        for name, charge_column in _ALLOCATED_CHARGES.items()
    )
    return (
        _with_running_weights(lines, lines_per_slice)
        .join(order_attributes, "sales_order_id", "left")
        .join(
            prepare_skew_lookup(product_groups(products)),
            ["outlet_name", "product_id"],
            "left",
        )
        .fillna({"product_group": "unknown"})
        .selectExpr(
            *(name for name in SALES_FACTS.columns if name not in _ALLOCATED_CHARGES),
            *share_exprs,
        )
    )


def _with_running_weights(lines: DataFrame, lines_per_slice: int) -> DataFrame:
    """Add each line's ``weight``, running sum (``through``) and positive order total (``whole``).

    Large orders are summed in hash slices, each offset by the total weight of the preceding slices.
    """
    order_stats = aggregate_by_key(
        lines.where("sales_order_id IS NOT NULL"),
        ["sales_order_id"],
        direction=f"int(sign(sum({_CENTS})))",
        whole=f"IF(sum({_CENTS}) = 0, count(*), abs(sum({_CENTS})))",
        slices=f"ceil(count(*) / {lines_per_slice})",
    )
    order_stats = materialize_as_table(order_stats)

    def with_weight_and_slice(df: DataFrame) -> DataFrame:
        # Lines without an order get no allocation, and each goes into its own slice.
        slice_expr = "coalesce(pmod(xxhash64(id), slices), xxhash64(id)) AS slice"
        return df.selectExpr(
            "*", f"IF(direction = 0, 1, direction * {_CENTS}) AS weight", slice_expr
        )

    slice_keys = ["sales_order_id", "slice"]
    large_order_lines = with_weight_and_slice(
        lines.join(
            materialize_lookup(order_stats.where("slices > 1")), "sales_order_id"
        )
    )
    offsets = aggregate_by_key(
        large_order_lines, slice_keys, size="sum(weight)"
    ).selectExpr(
        *slice_keys,
        "sum(size) OVER (PARTITION BY sales_order_id ORDER BY slice) - size AS before",
    )
    running_window = (
        "OVER (PARTITION BY sales_order_id, slice ORDER BY id ROWS UNBOUNDED PRECEDING)"
    )
    return (
        with_weight_and_slice(lines.join(order_stats, "sales_order_id", "left"))
        .join(materialize_lookup(offsets), slice_keys, "left")
        .selectExpr(
            "*", f"coalesce(before, 0) + sum(weight) {running_window} AS through"
        )
    )
