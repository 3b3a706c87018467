"""Queries that run deletes on copies of the stored tables and return the remaining rows."""

from collections.abc import Iterable
from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.sql import literal
from tillhouse.operators.draft import StagedTable, StagedTables
from tillhouse.operators.keys import union_all
from tillhouse.operators.scope import Scope
from tillhouse.plans import deletes
from tillhouse.queries.trial import (
    BACKFILL_SCOPE,
    NIGHTLY_RUN_DATE,
    OUTLET,
    union_tables,
    read,
    write_and_read_tables,
)
from tillhouse.schema import Table
from tillhouse.session import run_concurrently
from tillhouse.tables import (
    CATALOG_TABLES,
    COMBO_COMPONENTS,
    COMBO_DETAILS,
    COMBOS,
    ORDER_DETAILS,
    ORDER_LINES,
    ORDER_TABLES,
    ORDERS,
    OUTLETS,
    PRODUCT_DETAILS,
    PRODUCTS,
    STORED_TABLES,
)

_ID_AS_TEXT = "CAST(id AS string) AS id"


def _stage_tables(
    spark: SparkSession, folder: str, tables: Iterable[Table]
) -> StagedTables:
    return {table: StagedTable(read(spark, folder, table)) for table in tables}


def _save_remaining_rows(
    spark: SparkSession, staged: StagedTables, *tables: Table
) -> dict[Table, DataFrame]:
    return write_and_read_tables(spark, {table: staged[table].rows for table in tables})


def _delete_for_outlet_and_all(
    spark: SparkSession,
    folder: str,
    scope: Scope,
    outlet: str,
    table: Table,
    *columns: str,
) -> DataFrame:
    """Union the rows left by two independent deletes, labeled with the outlet name or ``all``."""
    stored = _stage_tables(spark, folder, ORDER_TABLES)

    def run_delete(label: str, outlet_filter: str | None) -> DataFrame:
        staged = deletes.delete_orders(stored, replace(scope, outlet=outlet_filter))
        remaining_df = _save_remaining_rows(spark, staged, table)[table]
        return remaining_df.selectExpr(f"{literal(label)} AS scope", *columns)

    tasks = [partial(run_delete, outlet, outlet), partial(run_delete, "all", None)]
    return union_all(run_concurrently(spark, tasks))


_SCOPES = "(VALUES ('flagship'), ('all')) scopes(scope)"
_IN_WINDOW = "BETWEEN '2023-09-09' AND '2023-09-11'"


def delete_orders_window(
    spark: SparkSession,
    folder: str,
    scope: Scope = BACKFILL_SCOPE,
    outlet: str = OUTLET,
) -> DataFrame:
    """Delete order headers in a date range, once for one outlet and once for all outlets."""
    columns = ("id", "outlet_name", "order_date", "total_amount")
    return _delete_for_outlet_and_all(spark, folder, scope, outlet, ORDERS, *columns)


DELETE_ORDERS_WINDOW_SQL = f"""
SELECT scope, id, outlet_name, order_date, total_amount
FROM {_SCOPES}, close_order
WHERE (order_date::DATE {_IN_WINDOW} AND scope IN ('all', outlet_name)) IS NOT TRUE
"""


def delete_order_details_window(
    spark: SparkSession,
    folder: str,
    scope: Scope = BACKFILL_SCOPE,
    outlet: str = OUTLET,
) -> DataFrame:
    """Delete order details by detail date and header outlet, for one outlet and for all outlets."""
    columns = ("id", "order_date", "total_amount")
    return _delete_for_outlet_and_all(
        spark, folder, scope, outlet, ORDER_DETAILS, *columns
    )


DELETE_ORDER_DETAILS_WINDOW_SQL = f"""
SELECT scope, detail.id, detail.order_date, detail.total_amount
FROM {_SCOPES}, close_order_detail detail
LEFT JOIN close_order header ON header.id::BIGINT = detail.id
WHERE (detail.order_date {_IN_WINDOW} AND scope IN ('all', header.outlet_name)) IS NOT TRUE
"""


def delete_order_items_window(
    spark: SparkSession,
    folder: str,
    scope: Scope = BACKFILL_SCOPE,
    outlet: str = OUTLET,
) -> DataFrame:
    """Delete order lines by header date and outlet, for one outlet and for all outlets."""
    columns = ("id", "sales_order_id", "amount")
    return _delete_for_outlet_and_all(
        spark, folder, scope, outlet, ORDER_LINES, *columns
    )


DELETE_ORDER_ITEMS_WINDOW_SQL = f"""
SELECT scope, line.id, sales_order_id, amount
FROM {_SCOPES}, close_order_detail_orderitem line
LEFT JOIN close_order header ON header.id = sales_order_id
WHERE (order_date::DATE {_IN_WINDOW} AND scope IN ('all', outlet_name)) IS NOT TRUE
"""


def delete_single_day(
    spark: SparkSession, folder: str, day: date = NIGHTLY_RUN_DATE
) -> DataFrame:
    """Delete one day's rows from all three order tables, for all outlets."""
    staged = deletes.delete_orders(
        _stage_tables(spark, folder, ORDER_TABLES), Scope.day(day)
    )
    return union_tables(_save_remaining_rows(spark, staged, *ORDER_TABLES), _ID_AS_TEXT)


DELETE_SINGLE_DAY_SQL = """
WITH removed AS (SELECT id FROM close_order WHERE order_date::DATE = '2023-09-12')
SELECT 'close_order' AS table_name, id FROM close_order ANTI JOIN removed USING (id)
UNION ALL
SELECT 'close_order_detail', id::VARCHAR FROM close_order_detail
WHERE order_date IS DISTINCT FROM '2023-09-12'
UNION ALL
SELECT 'close_order_detail_orderitem', line.id
FROM close_order_detail_orderitem line ANTI JOIN removed ON removed.id = sales_order_id
"""


def delete_by_outlet(
    spark: SparkSession, folder: str, outlet: str = OUTLET
) -> DataFrame:
    """Delete one outlet's rows from the product and combo list tables."""
    staged = deletes.delete_catalog(
        _stage_tables(spark, folder, CATALOG_TABLES), outlet
    )
    remaining_dfs = _save_remaining_rows(spark, staged, PRODUCTS, COMBOS)
    return union_tables(remaining_dfs, "outlet_name", "id", "name", "sell_price")


DELETE_BY_OUTLET_SQL = """
SELECT * FROM (
    SELECT 'products' AS table_name, outlet_name, id, name, sell_price FROM products
    UNION ALL SELECT 'products_combo', outlet_name, id, name, sell_price FROM products_combo
) WHERE outlet_name IS DISTINCT FROM 'flagship'
"""


def delete_catalog_details(
    spark: SparkSession, folder: str, outlet: str = OUTLET
) -> DataFrame:
    """Delete the details of every product and combo listed by one outlet."""
    staged = deletes.delete_catalog(
        _stage_tables(spark, folder, CATALOG_TABLES), outlet
    )
    remaining_dfs = _save_remaining_rows(spark, staged, PRODUCT_DETAILS, COMBO_DETAILS)
    return union_tables(remaining_dfs, "id", "store_id", "name", "sell_price")


DELETE_CATALOG_DETAILS_SQL = """
SELECT 'products_detail' AS table_name, id, store_id, name, sell_price
FROM products_detail ANTI JOIN (FROM products WHERE outlet_name = 'flagship') USING (id)
UNION ALL
SELECT 'products_combo_detail', id, store_id, name, sell_price
FROM products_combo_detail ANTI JOIN (FROM products_combo WHERE outlet_name = 'flagship') USING (id)
"""


def delete_combo_items(
    spark: SparkSession, folder: str, outlet: str | None = OUTLET
) -> DataFrame:
    """Delete the components of one outlet's combos, or all components if ``outlet`` is ``None``."""
    stored = _stage_tables(spark, folder, (COMBOS, COMBO_DETAILS, COMBO_COMPONENTS))
    remaining_dfs = _save_remaining_rows(
        spark, deletes.delete_catalog(stored, outlet), COMBO_COMPONENTS
    )
    return remaining_dfs[COMBO_COMPONENTS].selectExpr(
        "id", "product_combo_id", "product_id", "qty"
    )


DELETE_COMBO_ITEMS_SQL = """
SELECT part.id, product_combo_id, product_id, qty
FROM products_combo_detail_items part
ANTI JOIN products_combo bundle ON bundle.id = product_combo_id AND outlet_name = 'flagship'
"""


def purge_retired_outlets(spark: SparkSession, folder: str) -> DataFrame:
    """Delete rows from all eight tables for outlets that are no longer configured."""
    stored = _stage_tables(spark, folder, STORED_TABLES)
    staged = deletes.purge_retired(stored, read(spark, folder, OUTLETS))
    return union_tables(
        _save_remaining_rows(spark, staged, *STORED_TABLES), _ID_AS_TEXT
    )


PURGE_RETIRED_OUTLETS_SQL = """
WITH parents AS (
    SELECT *, outlet_name IS NULL OR outlet_name IN (SELECT outlet_name FROM outlets) AS stays
    FROM (
        SELECT 'close_order' AS parent, id, outlet_name FROM close_order
        UNION ALL SELECT 'products', id::VARCHAR, outlet_name FROM products
        UNION ALL SELECT 'products_combo', id::VARCHAR, outlet_name FROM products_combo
    )
), gone AS (
    SELECT parent, id AS link FROM parents GROUP BY ALL HAVING NOT bool_or(stays)
), children(table_name, id, parent, link) AS (
    SELECT 'close_order_detail', id::VARCHAR, 'close_order', id::VARCHAR FROM close_order_detail
    UNION ALL SELECT 'close_order_detail_orderitem', id, 'close_order', sales_order_id
    FROM close_order_detail_orderitem
    UNION ALL SELECT 'products_detail', id::VARCHAR, 'products', id::VARCHAR FROM products_detail
    UNION ALL SELECT 'products_combo_detail', id::VARCHAR, 'products_combo', id::VARCHAR
    FROM products_combo_detail
    UNION ALL
    SELECT 'products_combo_detail_items', id::VARCHAR, 'products_combo', product_combo_id::VARCHAR
    FROM products_combo_detail_items
)
SELECT parent AS table_name, id FROM parents WHERE stays
UNION ALL SELECT table_name, id FROM children ANTI JOIN gone USING (parent, link)
"""
