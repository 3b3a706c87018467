"""Filter and join stored rows by outlet and date, as the jobs do before modifying them."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.keys import semi_join
from tillhouse.operators.scope import Scope, outlet_condition
from tillhouse.quality.integrity import listed_ids
from tillhouse.queries.trial import (
    BACKFILL_SCOPE,
    OUTLET,
    union_tables,
    read,
    read_with_outlet,
)
from tillhouse.tables import (
    COMBO_DETAILS,
    COMBOS,
    ORDER_DETAILS,
    ORDERS,
    PRODUCTS,
    get_foreign_keys_to,
)


def filter_date_range(
    spark: SparkSession, folder: str, scope: Scope = BACKFILL_SCOPE
) -> DataFrame:
    """Return the order headers in an inclusive date range."""
    return read(spark, folder, ORDERS).where(scope.covers())


FILTER_DATE_RANGE_SQL = """
SELECT * FROM close_order WHERE order_date::DATE BETWEEN '2023-09-09' AND '2023-09-11'
"""


def filter_outlet(
    spark: SparkSession, folder: str, outlet: str | None = OUTLET
) -> DataFrame:
    """Return the order headers for one outlet, or for all outlets if ``outlet`` is ``None``."""
    return read(spark, folder, ORDERS).where(outlet_condition(outlet))


FILTER_OUTLET_SQL = "SELECT * FROM close_order WHERE outlet_name = 'flagship'"


def distinct_ids_in_window(
    spark: SparkSession, folder: str, scope: Scope = BACKFILL_SCOPE
) -> DataFrame:
    """Return the distinct order ids per outlet in a date range."""
    return listed_ids(filter_date_range(spark, folder, scope))


DISTINCT_IDS_IN_WINDOW_SQL = f"""
SELECT DISTINCT outlet_name, id FROM ({FILTER_DATE_RANGE_SQL}) WHERE outlet_name IS NOT NULL
"""


def distinct_ids_for_outlet(
    spark: SparkSession, folder: str, outlet: str | None = None
) -> DataFrame:
    """Return the distinct product and combo ids per outlet, optionally filtered to one outlet."""
    ids_by_table = {
        table: listed_ids(read(spark, folder, table).where(outlet_condition(outlet)))
        for table in (PRODUCTS, COMBOS)
    }
    return union_tables(ids_by_table, "*")


DISTINCT_IDS_FOR_OUTLET_SQL = """
SELECT * FROM (
    SELECT 'products' AS table_name, outlet_name, id FROM products
    UNION SELECT 'products_combo', outlet_name, id FROM products_combo
) WHERE outlet_name IS NOT NULL AND id IS NOT NULL
"""


def join_detail_header(spark: SparkSession, folder: str) -> DataFrame:
    """Join order details to headers with a non-null outlet, adding the header's outlet and day."""
    return read_with_outlet(spark, folder, ORDER_DETAILS).selectExpr(
        "id", "outlet_name", "order_day", "order_date", "total_amount"
    )


JOIN_DETAIL_HEADER_SQL = """
SELECT detail.id, outlet_name, header.order_date::DATE AS order_day, detail.order_date,
       detail.total_amount
FROM close_order_detail detail JOIN close_order header ON header.id::BIGINT = detail.id
WHERE outlet_name IS NOT NULL
"""


def join_children_in_scope(
    spark: SparkSession, folder: str, scope: Scope = BACKFILL_SCOPE
) -> DataFrame:
    """Return the ids of order details and lines whose header is within ``scope``."""
    headers_df = filter_date_range(spark, folder, scope)
    child_dfs = {
        fk.child: semi_join(read(spark, folder, fk.child), fk.parent_keys(headers_df))
        for fk in get_foreign_keys_to(ORDERS)
    }
    return union_tables(child_dfs, "CAST(id AS string) AS id")


JOIN_CHILDREN_IN_SCOPE_SQL = f"""
WITH headers AS ({FILTER_DATE_RANGE_SQL})
SELECT 'close_order_detail' AS table_name, id::VARCHAR AS id FROM close_order_detail detail
WHERE detail.id IN (SELECT id::BIGINT FROM headers)
UNION ALL
SELECT 'close_order_detail_orderitem', id FROM close_order_detail_orderitem
WHERE sales_order_id IN (SELECT id FROM headers)
"""


def join_combo_parent(spark: SparkSession, folder: str) -> DataFrame:
    """Join combo details to list rows on id only, showing the fan-out from duplicate join keys."""
    combos_df = read(spark, folder, COMBOS).selectExpr(
        "id", "outlet_name", "sell_price AS list_price"
    )
    details_df = read(spark, folder, COMBO_DETAILS).selectExpr(
        "id", "name", "store_id", "sell_price AS detail_price"
    )
    return combos_df.join(details_df, "id")


JOIN_COMBO_PARENT_SQL = """
SELECT id, outlet_name, listed.sell_price AS list_price, detail.name, detail.store_id,
       detail.sell_price AS detail_price
FROM products_combo listed JOIN products_combo_detail detail USING (id)
"""
