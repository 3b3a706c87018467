"""Explode the collections nested in orders, bundles and products into typed rows."""

from pyspark.sql import DataFrame

from tillhouse.functions import json
from tillhouse.functions.cleaning import (
    empty_to_null,
    strip_thousands,
    zero_datetime_to_null,
)
from tillhouse.operators.conform import conform_elements, nested_column
from tillhouse.operators.quarantine import Batch, column_error_expr
from tillhouse.operators.records import project_once, explode_records
from tillhouse.schema import Table
from tillhouse.tables import COMBO_COMPONENTS, ORDER_LINES

# Cleaning rules for line fields that are formatted differently from the parent order's fields.
LINE_RULES = {
    "famount": strip_thousands,
    "fprice": strip_thousands,
    "fdiscount": empty_to_null,
    "modified_time": zero_datetime_to_null,
}

_VARIANT = Table(
    "product_variant",
    "id bigint, name string, sku string, sell_price decimal(18,2), stock_qty decimal(18,2)",
)


def unnest_order_lines(
    orders: DataFrame,
    records_expr: str,
    keep_cols: list[str],
    error_expr: str = "NULL",
    lazy: bool = False,
) -> Batch:
    """Explode ``records_expr`` into order lines, quarantining invalid elements individually.

    Every line column, including ``sales_order_id``, comes from the element rather than its order.
    ``error_expr`` may yield an order-level error, which is quarantined with the invalid lines.
    """
    elements = _explode_nested_records(orders, records_expr, error_expr, keep_cols)
    lines = conform_elements(
        elements, ORDER_LINES, LINE_RULES, keep_nested=["products"]
    )
    return Batch.split(ORDER_LINES, _merge_parent_errors(lines), lazy)


def flatten_variant_members(variant_expr: str) -> str:
    """Return SQL that flattens two levels of a variant; each may be an array or an object."""
    inner_members = f"coalesce({json.members('part')}, array())"
    return f"flatten(transform({json.members(variant_expr)}, part -> {inner_members}))"


def unnest_combo_components(
    bundles: DataFrame, parsed_expr: str, keep_cols: list[str]
) -> Batch:
    """Explode bundles into validated components; ``parsed_expr`` is ``items`` as a variant.

    Components are the objects nested two levels deep. A bundle with malformed JSON, or with
    members but no components, is quarantined with its raw text.
    """
    objects_expr = f"""array_compact(transform(
        {flatten_variant_members("parsed_items")}, member -> try_cast(member AS map<string, variant>)))"""
    records_expr = (
        f"transform({objects_expr}, member -> {json.variants_to_record('member')})"
    )
    error_expr = f"""CASE
        WHEN parsed_items IS NULL AND items <> '' THEN {column_error_expr("items", "broken_json")}
        WHEN size(components) = 0 AND size({json.members("parsed_items")}) > 0
            THEN {column_error_expr("items", "flat_list")}
    END"""
    bundles = bundles.selectExpr(
        *keep_cols, "items", project_once(parsed_items=parsed_expr)
    )
    bundles = bundles.selectExpr("*", project_once(components=records_expr))
    elements = _explode_nested_records(bundles, "components", error_expr, keep_cols)
    components = conform_elements(elements, COMBO_COMPONENTS)
    return Batch.split(COMBO_COMPONENTS, _merge_parent_errors(components))


def _explode_nested_records(
    parents: DataFrame, records_expr: str, error_expr: str, keep_cols: list[str]
) -> DataFrame:
    """Return one row per nested record; a parent with an error and no records keeps one row."""
    flagged = parents.selectExpr("*", project_once(problem=error_expr))
    elements = flagged.selectExpr(
        *keep_cols, "problem", f"posexplode_outer({records_expr}) AS (pos, record)"
    )
    return elements.where("record.fields IS NOT NULL OR problem IS NOT NULL")


def _merge_parent_errors(conformed: DataFrame) -> DataFrame:
    errors_expr = "IF(problem IS NULL, faults, array(problem)) AS faults"
    return conformed.selectExpr("* EXCEPT (faults, problem)", errors_expr)


def product_variants(products: DataFrame) -> DataFrame:
    """Return one row per variant of each newly loaded product. Invalid values become null."""
    parents = products.selectExpr(
        "outlet_name", "id AS product_id", project_once(sizes=nested_column("variants"))
    )
    elements = explode_records(
        parents, json.records("sizes"), "outlet_name", "product_id"
    )
    return conform_elements(elements, _VARIANT).selectExpr(
        "outlet_name",
        "product_id",
        "pos AS variant_pos",
        "id AS variant_id",
        "name AS variant_name",
        "sku",
        "sell_price",
        "stock_qty",
    )
