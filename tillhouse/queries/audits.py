"""Data quality checks on landed responses and stored tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.scope import Scope
from tillhouse.plans.orders import responses_for
from tillhouse.quality import changes, integrity, profiles, responses
from tillhouse.queries.trial import (
    BACKFILL_SCOPE,
    read,
    read_all,
    write_and_read_tables,
    read_snapshots,
)
from tillhouse.schema import Field
from tillhouse.sources.folder import TableFolder
from tillhouse.sources.landing import DETAIL_DOCS
from tillhouse.sources.snapshots import Snapshots
from tillhouse.tables import (
    CATALOG_TABLES,
    DETAIL_TABLES,
    LIST_TABLES,
    ORDER_TABLES,
    ORDERS,
    OUTLETS,
    PRODUCTS,
    STORED_TABLES,
)

FETCH_PERIOD = Scope(date(2023, 9, 9), date(2023, 9, 24))


def reject_invalid_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Write every invalid field of every landed record to the rejects table."""
    errors = responses.find_invalid_fields(TableFolder(spark, folder).landing())
    return write_and_read_tables(spark, {responses.REJECTS: errors})[responses.REJECTS]


def schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Report the fields and JSON types observed in API responses, flagging undeclared fields."""
    return responses.detect_schema_drift(TableFolder(spark, folder).landing())


def clean_table_exact(spark: SparkSession, folder: str) -> DataFrame:
    """Return the raw and cleaned values of string fields changed by the legacy cleaning rules."""
    return responses.find_legacy_rule_changes(read(spark, folder, DETAIL_DOCS))


def cleaning_damage(spark: SparkSession, folder: str) -> DataFrame:
    """Count the values per field for which the legacy and safe cleaning rules disagree."""
    return responses.count_cleaning_mismatches(read(spark, folder, DETAIL_DOCS))


def duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find the order ids and numbers that would violate uniqueness if a snapshot were loaded."""
    snapshots = read_snapshots(spark, folder, "order")
    return integrity.duplicate_keys(snapshots, read(spark, folder, ORDERS))


def backfill_changes(
    spark: SparkSession, folder: str, scope: Scope = BACKFILL_SCOPE
) -> DataFrame:
    """Preview the orders that a backfill would add, remove or change."""
    snapshots = Snapshots(
        responses_for(TableFolder(spark, folder).landing(), scope).pages
    )
    return changes.backfill_changes(snapshots, read(spark, folder, ORDERS), scope)


def late_order_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Count the orders added, dropped or repriced after each day's first fetch."""
    return changes.late_order_changes(read_snapshots(spark, folder, "order"))


def load_gaps(
    spark: SparkSession, folder: str, scope: Scope = FETCH_PERIOD
) -> DataFrame:
    """Find the date ranges that still need a backfill for each configured outlet."""
    snapshots = read_snapshots(spark, folder, "order")
    return changes.find_load_gaps(snapshots, read(spark, folder, OUTLETS), scope)


def catalog_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each outlet's latest product list with the stored one."""
    snapshots = read_snapshots(spark, folder, "product")
    return changes.catalog_changes(snapshots, read(spark, folder, PRODUCTS))


def product_price_history(spark: SparkSession, folder: str) -> DataFrame:
    """Write the SCD Type 2 history of the product names and prices that refreshes overwrite."""
    periods = changes.price_history(read_snapshots(spark, folder, "product"))
    return write_and_read_tables(spark, {changes.PRICE_HISTORY: periods})[
        changes.PRICE_HISTORY
    ]


def field_values(spark: SparkSession, folder: str) -> DataFrame:
    """Write the distinct values of the dashboard filter columns with their row counts."""
    counts = profiles.field_values(read_all(spark, folder, profiles.FILTER_COLUMNS))
    return write_and_read_tables(spark, {profiles.FIELD_VALUES: counts})[
        profiles.FIELD_VALUES
    ]


FIELD_VALUES_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{table.name}' AS table_name, '{name}' AS field, {name} AS value,
               count(*) AS row_count
        FROM {table.name} WHERE {name} IS NOT NULL GROUP BY ALL"""
    for table, names in profiles.FILTER_COLUMNS.items()
    for name in names
)


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Count nulls, empty strings and sentinel dates in each column of every stored table."""
    return profiles.column_profile(read_all(spark, folder, STORED_TABLES))


def _profile_sql(field: Field) -> str:
    column = f'"{field.name}"'
    is_string = field.type == "string"
    empty_count = f"count(*) FILTER ({column} = '')" if is_string else "NULL"
    max_length = f"max(length({column}))" if is_string else "NULL"
    sentinel_count = f"count(*) FILTER ({column} = '1999-01-01 12:00:00')"
    return f"""{{
        column_name: '{field.name}', row_count: count(*), null_count: count(*) - count({column}),
        empty_count: {empty_count}::BIGINT, max_length: {max_length}::BIGINT,
        sentinel_count: {sentinel_count if field.type == "timestamp_ntz" else "NULL"}::BIGINT
    }}"""


COLUMN_PROFILE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{table.name}' AS table_name, unnest(profiles, recursive := true)
        FROM (SELECT [{", ".join(map(_profile_sql, table.fields))}] AS profiles
              FROM {table.name})""" for table in STORED_TABLES
)


def approx_field_cardinality(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the cardinality of every order column to identify candidate filter columns."""
    return profiles.estimate_cardinality(read_all(spark, folder, ORDER_TABLES))


def orphan_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Find orphaned child rows and parent rows without a detail row."""
    return integrity.orphan_rows(read_all(spark, folder, STORED_TABLES))


ORPHAN_ROWS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{table}' AS table_name, '{problem}' AS problem,
               coalesce(own.{join_key}::VARCHAR, '') AS link_id, count(*) AS row_count
        FROM {table} own ANTI JOIN {related_table} other ON own.{join_key}::VARCHAR = other.id::VARCHAR
        GROUP BY ALL"""
    for table, join_key, problem, related_table in (
        ("close_order_detail", "id", "no_parent", "close_order"),
        ("close_order_detail_orderitem", "sales_order_id", "no_parent", "close_order"),
        ("products_detail", "id", "no_parent", "products"),
        ("products_combo_detail", "id", "no_parent", "products_combo"),
        (
            "products_combo_detail_items",
            "product_combo_id",
            "no_parent",
            "products_combo",
        ),
        ("close_order", "id", "no_detail", "close_order_detail"),
        ("products", "id", "no_detail", "products_detail"),
        ("products_combo", "id", "no_detail", "products_combo_detail"),
    )
)


def reconcile_order_amounts(spark: SparkSession, folder: str) -> DataFrame:
    """Find the orders whose header, detail and lines disagree on amount or date."""
    return integrity.reconcile_order_amounts(
        *read_all(spark, folder, ORDER_TABLES).values()
    )


RECONCILE_ORDER_AMOUNTS_SQL = """
SELECT header.id, outlet_name, header.order_amount AS header_amount,
       detail.order_amount AS detail_amount, line_amount,
       coalesce(header.order_amount <> detail.order_amount, false) AS detail_differs,
       coalesce(header.order_amount <> line_amount, false) AS lines_differ,
       coalesce(header.order_date::DATE <> detail.order_date, false) AS date_differs
FROM close_order header
LEFT JOIN close_order_detail detail ON detail.id = header.id::BIGINT
LEFT JOIN (
    SELECT sales_order_id, sum(amount) AS line_amount FROM close_order_detail_orderitem GROUP BY ALL
) ON sales_order_id = header.id
WHERE detail_differs OR lines_differ OR date_differs
"""


def catalog_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Find the catalog ids that are duplicated or shared across outlets, causing join fan-out."""
    return integrity.repeated_ids(read_all(spark, folder, CATALOG_TABLES))


CATALOG_DUPLICATES_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{table.name}' AS table_name, id, count(*) AS row_count,
               count(DISTINCT stored) AS versions,
               {"count(DISTINCT outlet_name)" if "outlet_name" in table.columns else "NULL"}
               AS outlets
        FROM {table.name} AS stored WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1"""
    for table in CATALOG_TABLES
)


def detail_fetch_plan(
    spark: SparkSession, folder: str, scope: Scope = BACKFILL_SCOPE
) -> DataFrame:
    """List the order, product and bundle ids whose details must be fetched for each outlet."""
    tables = read_all(spark, folder, [*LIST_TABLES.values(), *DETAIL_TABLES.values()])
    return integrity.detail_fetch_plan(tables, scope)


DETAIL_FETCH_PLAN_SQL = """
SELECT DISTINCT entity, outlet_name, id, coalesce(found, false) AS has_detail
FROM (
    SELECT 'order' AS entity, outlet_name, id,
           id::BIGINT IN (SELECT id FROM close_order_detail) AS found
    FROM close_order WHERE order_date::DATE BETWEEN '2023-09-09' AND '2023-09-11'
    UNION ALL
    SELECT 'product', outlet_name, id::VARCHAR, id IN (SELECT id FROM products_detail) FROM products
    UNION ALL
    SELECT 'combo', outlet_name, id::VARCHAR, id IN (SELECT id FROM products_combo_detail)
    FROM products_combo
)
WHERE outlet_name IS NOT NULL AND id IS NOT NULL
"""
