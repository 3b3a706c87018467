"""Queries that load one table from all landed snapshots or from nested JSON in stored details."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators import unnest
from tillhouse.operators.discovery import unpivot_columns
from tillhouse.operators.draft import StagedTable
from tillhouse.operators.keys import flag_matching
from tillhouse.operators.quarantine import QUARANTINE, Batch, union_rejects, reject_all
from tillhouse.operators.scope import Scope
from tillhouse.plans import jobs, loads, rebuild
from tillhouse.plans.orders import newest_orders
from tillhouse.quality.changes import current_products
from tillhouse.queries.trial import (
    BACKFILL_SCOPE,
    create_empty_warehouse,
    read,
    write_and_read_tables,
    read_snapshots,
    create_seeded_warehouse,
)
from tillhouse.schema import Table
from tillhouse.session import materialize, materialize_lookup
from tillhouse.sources.documents import MISSING_DOCUMENTS, REQUEST_KEY
from tillhouse.sources.landing import DETAIL_DOCS, LIST_PAGES
from tillhouse.sources.snapshots import FAILED_SNAPSHOTS, Snapshots
from tillhouse.storage.changes import ChangeSet
from tillhouse.tables import (
    COMBO_COMPONENTS,
    COMBO_DETAILS,
    COMBOS,
    LIST_TABLES,
    ORDER_DETAILS,
    ORDERS,
    PRODUCT_GROUPS,
    PRODUCTS,
    STAFF,
)

_LIST_LINEAGE_COLUMNS = [*loads.POSITION_COLUMNS, "run_at"]


def _write_and_read_batch(
    batch: Batch,
    lineage_columns: Iterable[str] = (),
    reports: Mapping[Table, DataFrame] | None = None,
) -> DataFrame:
    """Append a batch to a new table, with ``lineage_columns`` first, and read the table back.

    Also write the batch's rejected rows and any additional ``reports`` to the same warehouse.
    """
    dtypes = dict(batch.rows.dtypes)
    schema_ddl = ", ".join(
        [*(f"{name} {dtypes[name]}" for name in lineage_columns), batch.table.ddl]
    )
    table = Table(batch.table.name, schema_ddl)
    warehouse = create_empty_warehouse(batch.rows.sparkSession)
    staged = StagedTable(warehouse.read(table)).insert(
        batch.rows.selectExpr(*table.columns)
    )
    reports = {QUARANTINE: union_rejects(batch), **(reports or {})}
    warehouse.apply("load", lambda: ChangeSet({table: staged}, reports))
    return warehouse.read(table)


def _load_list_batch(snapshots: Snapshots, entity: str, lazy: bool) -> Batch:
    records_df = snapshots.records(snapshots.whole())
    if entity == "order":
        return loads.load_orders(records_df, lazy)
    return loads.load_list(records_df, LIST_TABLES[entity], lazy)


def _load_list_rows(spark: SparkSession, folder: str, entity: str) -> DataFrame:
    return _load_list_batch(
        read_snapshots(spark, folder, entity), entity, lazy=True
    ).rows


def _write_and_read_list(
    spark: SparkSession, folder: str, entity: str, lineage_columns: list[str]
) -> DataFrame:
    snapshots = read_snapshots(spark, folder, entity)
    batch = _load_list_batch(snapshots, entity, lazy=False)
    return _write_and_read_batch(
        batch, lineage_columns, {FAILED_SNAPSHOTS: snapshots.failed()}
    )


def _load_detail_batch(
    spark: SparkSession, folder: str, entity: str, lazy: bool
) -> loads.DetailBatch:
    list_df = _load_list_rows(spark, folder, entity)
    if not lazy:
        # Materialize the list rows because the missing-documents report reads them again.
        list_df = materialize(list_df)
    return loads.load_details(read(spark, folder, DETAIL_DOCS), entity, list_df, lazy)


def _write_and_read_details(spark: SparkSession, folder: str, entity: str) -> DataFrame:
    details = _load_detail_batch(spark, folder, entity, lazy=False)
    return _write_and_read_batch(
        details.batch, REQUEST_KEY, {MISSING_DOCUMENTS: details.missing()}
    )


def load_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Load typed order headers, one batch per complete snapshot."""
    return _write_and_read_list(spark, folder, "order", ["run_at"])


def load_products(spark: SparkSession, folder: str) -> DataFrame:
    """Load typed product rows, one batch per complete snapshot."""
    return _write_and_read_list(spark, folder, "product", _LIST_LINEAGE_COLUMNS)


def load_combos(spark: SparkSession, folder: str) -> DataFrame:
    """Load typed combo rows, one batch per complete snapshot."""
    return _write_and_read_list(spark, folder, "combo", _LIST_LINEAGE_COLUMNS)


def load_order_details(spark: SparkSession, folder: str) -> DataFrame:
    """Load one typed detail row per loaded order. Nested JSON is written but not returned."""
    details_df = _write_and_read_details(spark, folder, "order")
    return details_df.drop("serve_bys", "orderitems", "creditpayments", "translogs")


def load_product_details(spark: SparkSession, folder: str) -> DataFrame:
    """Load one typed detail row per loaded product. Nested JSON is written but not returned."""
    details_df = _write_and_read_details(spark, folder, "product")
    return details_df.drop("variant", "photos", "collections", "branches_stock_info")


def load_combo_details(spark: SparkSession, folder: str) -> DataFrame:
    """Load one typed detail row per loaded combo. Nested ``items`` are written but not returned."""
    return _write_and_read_details(spark, folder, "combo").drop("items")


def load_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Load typed order lines from the newly loaded order details."""
    details_df = _load_detail_batch(spark, folder, "order", lazy=True).batch.rows
    return _write_and_read_batch(
        loads.load_order_lines(details_df), [*REQUEST_KEY, "pos"]
    )


def load_combo_components(spark: SparkSession, folder: str) -> DataFrame:
    """Load typed components from the newly loaded combo details, per outlet."""
    details_df = _load_detail_batch(spark, folder, "combo", lazy=True).batch.rows
    return _write_and_read_batch(loads.load_combo_components(details_df), REQUEST_KEY)


def union_group_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Union the product groups of all outlets and runs, with one column per discovered key."""
    snapshots = read_snapshots(spark, folder, "group")
    batch = loads.load_list(snapshots.records(snapshots.whole()), PRODUCT_GROUPS)
    changes = ChangeSet(
        {PRODUCT_GROUPS: StagedTable(batch.rows)},
        {FAILED_SNAPSHOTS: snapshots.failed()},
    )
    warehouse = create_empty_warehouse(spark)
    warehouse.apply("load", lambda: changes)
    return warehouse.read(PRODUCT_GROUPS)


def load_product_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Load all product groups and unpivot them to one row per record and discovered key."""
    return unpivot_columns(union_group_batches(spark, folder), PRODUCT_GROUPS)


def load_staff(spark: SparkSession, folder: str) -> DataFrame:
    """Load each outlet's staff and unpivot them to one row per record and discovered key."""
    warehouse = create_empty_warehouse(spark)
    jobs.refresh_staff(warehouse, read(spark, folder, LIST_PAGES))
    return unpivot_columns(warehouse.read(STAFF), STAFF)


def unnest_product_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Unnest the variants of each outlet's current products, with their prices and stock."""
    snapshots = read_snapshots(spark, folder, "product")
    latest_df = materialize_lookup(snapshots.latest())
    return unnest.product_variants(
        current_products(snapshots.during(latest_df), latest_df)
    )


def json_repair_notes(spark: SparkSession, folder: str) -> DataFrame:
    """Repair the stored order line JSON, quarantine unrepairable rows, and return the notes."""
    warehouse = create_empty_warehouse(spark)
    line_json_df = read(spark, folder, ORDER_DETAILS).select("id", "orderitems")
    warehouse.overwrite(
        {rebuild.REPAIRED_LINE_TEXTS: rebuild.repair_line_texts(line_json_df)}
    )
    repaired_df = warehouse.read(rebuild.REPAIRED_LINE_TEXTS)
    malformed_df = repaired_df.where("outcome = 'broken'")
    rejected_df = reject_all(ORDER_DETAILS, malformed_df, "orderitems", "broken_json")
    warehouse.write_run("repair", QUARANTINE, rejected_df)
    return rebuild.describe_repairs(repaired_df)


def order_items(
    spark: SparkSession, folder: str, scope: Scope = BACKFILL_SCOPE
) -> DataFrame:
    """Rebuild the order line table for a date range from nested JSON in stored order details."""
    details_df = read(spark, folder, ORDER_DETAILS)
    headers_df = read(spark, folder, ORDERS)
    return _write_and_read_batch(
        rebuild.rebuild_order_lines(rebuild.line_texts(details_df, headers_df, scope))
    )


def combo_items(
    spark: SparkSession, folder: str, outlet: str | None = None
) -> DataFrame:
    """Rebuild the component table from nested JSON in stored combo details."""
    details_df = read(spark, folder, COMBO_DETAILS)
    combos_df = read(spark, folder, COMBOS)
    return _write_and_read_batch(
        rebuild.rebuild_combo_components(details_df, combos_df, outlet)
    )


def sink_append(spark: SparkSession, folder: str) -> DataFrame:
    """Append all newly loaded products to the stored table by column name and return the result."""
    products_df = _load_list_rows(spark, folder, "product")
    warehouse = create_seeded_warehouse(spark, folder)
    warehouse.append(PRODUCTS, products_df.selectExpr(*PRODUCTS.columns))
    return warehouse.read(PRODUCTS).selectExpr(
        "outlet_name",
        "id",
        "name",
        "photo_xs",
        "pos_hidden",
        "sell_price",
        "fsell_price",
        "timestamp",
    )


def sink_insert_select(spark: SparkSession, folder: str) -> DataFrame:
    """Append components rebuilt from stored combo details by position and return the full table."""
    details_df = read(spark, folder, COMBO_DETAILS)
    combos_df = read(spark, folder, COMBOS)
    components = rebuild.rebuild_combo_components(details_df, combos_df)
    warehouse = create_seeded_warehouse(spark, folder)
    warehouse.append_by_position(COMBO_COMPONENTS, components.stored_rows())
    return warehouse.read(COMBO_COMPONENTS).selectExpr(*COMBO_COMPONENTS.columns)


def upsert_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the latest version of each fetched order by id and return the merged headers."""
    stored_df = read(spark, folder, ORDERS)
    latest_df = materialize(newest_orders(_load_list_rows(spark, folder, "order")))
    merged_df = write_and_read_tables(
        spark, {ORDERS: StagedTable(stored_df).upsert(latest_df, "id").rows}
    )[ORDERS]
    merged_df = flag_matching(merged_df, latest_df.select("id"), "fetched")
    return flag_matching(merged_df, stored_df.select("id"), "known").selectExpr(
        "id",
        "order_no",
        "outlet_name",
        "order_date",
        "total_amount",
        "is_paid",
        "modified_time",
        "timestamp",
        "CASE WHEN NOT fetched THEN 'kept' WHEN known THEN 'updated' ELSE 'inserted' END AS action",
    )
