"""Product reports: sales, margins, market basket analysis and stock cover.

``lines`` are order lines with their header's ``outlet_name`` and ``order_day``, as stored in the
warehouse or derived by ``operators.scope.join_outlet_headers``. They are aggregated before any join
with the catalog, so a best-seller contributes only one row per outlet to the join.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import week_start
from tillhouse.functions.money import share, sum_or_zero
from tillhouse.operators.keys import semi_join, aggregate_by_key, union_all
from tillhouse.operators.pairs import frequent_pairs
from tillhouse.operators.scope import Scope
from tillhouse.session import run_concurrently, materialize, materialize_lookup
from tillhouse.tables import COMBO_COMPONENTS

_PRODUCT_KEY = ["outlet_name", "product_id"]


def top_products(lines: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each outlet's top products per week, with their share of its product revenue."""
    week_keys = ["outlet_name", "week_start"]
    sales = lines.dropna(subset=[*_PRODUCT_KEY, "order_day"])
    sales = sales.selectExpr(
        *_PRODUCT_KEY, f"{week_start('order_day')} AS week_start", "qty", "amount"
    )
    weekly_sales = materialize(
        aggregate_by_key(
            sales,
            [*week_keys, "product_id"],
            qty="coalesce(sum(qty), 0)",
            amount=sum_or_zero("amount"),
        )
    )
    rank_window = (
        "PARTITION BY outlet_name, week_start ORDER BY amount DESC, product_id"
    )
    ranked = weekly_sales.selectExpr("*", f"row_number() OVER ({rank_window}) AS place")
    return (
        ranked.where(f"place <= {top_n}")
        .join(
            aggregate_by_key(weekly_sales, week_keys, revenue="sum(amount)"), week_keys
        )
        .selectExpr(
            *week_keys,
            "place",
            "product_id",
            "qty",
            "amount",
            f"{share('amount', 'revenue')} AS share",
        )
    )


def product_groups(products: DataFrame) -> DataFrame:
    """Return one ``product_group`` per outlet and ``product_id``, using the minimum on conflict."""
    classifications = products.selectExpr(
        "outlet_name", "CAST(id AS string) AS product_id", "klasifikasi"
    )
    return aggregate_by_key(
        classifications, _PRODUCT_KEY, product_group="min(klasifikasi)"
    )


def margin_rollup(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Sum revenue and gross margin by outlet and product group, with subtotals and grand total."""
    sales = aggregate_by_key(
        lines.where("outlet_name IS NOT NULL"),
        _PRODUCT_KEY,
        line_count="count(*)",
        revenue="sum(amount)",
        costed_lines="count(amount - cost_amount)",
        margin="sum(amount - cost_amount)",
    )
    groups = product_groups(products)
    sales_with_groups = sales.join(groups, _PRODUCT_KEY, "left").fillna(
        {"product_group": "unknown"}
    )

    # An empty cube has no grand total, so add a placeholder row that only the total retains.
    placeholder = lines.sparkSession.sql("SELECT CAST(NULL AS string) AS outlet_name")
    level = (
        "array('outlet_group', 'outlet', 'group', 'total')[CAST(grouping_id() AS int)]"
    )
    cube = (
        union_all([sales_with_groups, placeholder])
        .cube("outlet_name", "product_group")
        .agg(
            F.expr(f"{level} AS level"),
            F.expr("coalesce(sum(line_count), 0) AS line_count"),
            F.expr(f"{sum_or_zero('revenue')} AS revenue"),
            F.expr("coalesce(sum(costed_lines), 0) AS costed_lines"),
            F.expr(f"{sum_or_zero('margin')} AS margin"),
        )
    )
    return cube.where("line_count > 0 OR level = 'total'").selectExpr(
        "level",
        "coalesce(outlet_name, '*') AS outlet_name",
        "coalesce(product_group, '*') AS product_group",
        "line_count",
        "revenue",
        "costed_lines",
        "margin",
    )


def component_demand(lines: DataFrame, components: DataFrame) -> DataFrame:
    """Compute units sold directly and units sold in bundles, per outlet and product."""
    items = lines.where("outlet_name IS NOT NULL").selectExpr(
        "outlet_name",
        "product_combo_id",
        "IF(product_combo_id IS NULL, product_id, NULL) AS product_id",
        "qty",
    )
    sales = aggregate_by_key(
        items, [*_PRODUCT_KEY, "product_combo_id"], qty="coalesce(sum(qty), 0)"
    )
    combo_parts = components.selectExpr(*COMBO_COMPONENTS.columns).distinct()
    combo_parts = combo_parts.selectExpr(
        "CAST(product_combo_id AS string)",
        "CAST(product_id AS string) AS part_id",
        "qty",
    )
    part_quantities = aggregate_by_key(
        combo_parts, ["product_combo_id", "part_id"], each="coalesce(sum(qty), 0)"
    )
    units = sales.join(part_quantities, "product_combo_id", "left").selectExpr(
        "outlet_name",
        "coalesce(product_id, part_id) AS product_id",
        "IF(product_combo_id IS NULL, qty, 0) AS direct",
        "coalesce(qty * each, 0) AS bundled",
    )
    return aggregate_by_key(
        units.where("product_id IS NOT NULL"),
        _PRODUCT_KEY,
        direct_qty="sum(direct)",
        combo_qty="sum(bundled)",
    )


def stock_cover(lines: DataFrame, products: DataFrame, period: Scope) -> DataFrame:
    """Compute days of stock left per outlet and product at the direct sales rate in ``period``."""
    stock = aggregate_by_key(
        products.dropna(subset=["outlet_name", "id", "stock_qty"]),
        ["outlet_name", "id"],
        stock_qty="min(stock_qty)",
    ).selectExpr("*", "CAST(id AS string) AS product_id")
    sales = aggregate_by_key(
        lines.where(period.covers("order_day")), _PRODUCT_KEY, sold="sum(qty)"
    )
    days_left = share(f"greatest(stock_qty, 0) * {period.days}", "sold")
    return stock.join(sales, _PRODUCT_KEY, "left").selectExpr(
        "outlet_name",
        "id",
        "stock_qty",
        "coalesce(sold, 0) AS sold_qty",
        f"IF(sold > 0, {days_left}, NULL) AS days_left",
    )


def basket_pairs(lines: DataFrame, min_baskets: int = 3) -> DataFrame:
    """Find SKU pairs bought together in at least ``min_baskets`` orders, with their lift."""
    valid_lines = lines.where(
        "sales_order_id IS NOT NULL AND qty > 0 AND product_sku <> ''"
    )
    basket_items = valid_lines.selectExpr(
        "sales_order_id AS basket", "product_sku AS item"
    )
    basket_items = materialize(basket_items.distinct())
    frequent_items = aggregate_by_key(basket_items, ["item"], support="count(*)").where(
        f"support >= {min_baskets}"
    )
    support, total_baskets = run_concurrently(
        lines.sparkSession,
        [
            lambda: materialize_lookup(frequent_items),
            basket_items.select("basket").distinct().count,
        ],
    )
    pairs = frequent_pairs(semi_join(basket_items, support.select("item")), min_baskets)
    return (
        pairs.join(support.toDF("item_a", "baskets_a"), "item_a")
        .join(support.toDF("item_b", "baskets_b"), "item_b")
        .selectExpr(
            "item_a AS sku_a",
            "item_b AS sku_b",
            "baskets",
            "baskets_a",
            "baskets_b",
            f"baskets * {total_baskets}D / (CAST(baskets_a AS double) * baskets_b) AS lift",
        )
    )
