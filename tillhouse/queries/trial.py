"""Default query arguments and helpers for reading tables and writing scratch copies."""

from collections.abc import Iterable, Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.sql import literal
from tillhouse.operators.keys import union_all
from tillhouse.operators.scope import Scope, join_outlet_headers
from tillhouse.schema import Table
from tillhouse.session import run_concurrently, new_scratch_folder
from tillhouse.sources.folder import TableFolder
from tillhouse.sources.landing import LIST_PAGES
from tillhouse.sources.snapshots import Snapshots
from tillhouse.storage.warehouse import Warehouse
from tillhouse.tables import ORDERS

NIGHTLY_RUN_DATE = date(2023, 9, 12)
BACKFILL_SCOPE = Scope(date(2023, 9, 9), date(2023, 9, 11))
OUTLET = "flagship"


def read(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    return TableFolder(spark, folder).read(table)


def read_all(
    spark: SparkSession, folder: str, tables: Iterable[Table]
) -> dict[Table, DataFrame]:
    return {table: read(spark, folder, table) for table in tables}


def read_with_outlet(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    """Read order details or lines with the header's outlet and day, dropping rows with no outlet."""
    return join_outlet_headers(
        table, read(spark, folder, table), read(spark, folder, ORDERS)
    )


def read_snapshots(spark: SparkSession, folder: str, entity: str) -> Snapshots:
    return Snapshots(
        read(spark, folder, LIST_PAGES).where(f"entity = {literal(entity)}")
    )


def create_empty_warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse(spark, new_scratch_folder(spark, "warehouse"))


def create_seeded_warehouse(spark: SparkSession, folder: str) -> Warehouse:
    """Create a scratch warehouse seeded with the stored tables in ``folder``."""
    return Warehouse(
        spark, new_scratch_folder(spark, "warehouse"), TableFolder(spark, folder).seed
    )


def write_and_read_tables(
    spark: SparkSession, tables: Mapping[Table, DataFrame]
) -> dict[Table, DataFrame]:
    """Write tables with all their declared columns to a scratch folder, and read them back."""
    scratch_folder = TableFolder(spark, new_scratch_folder(spark, "tables"))
    run_concurrently(
        spark, [partial(scratch_folder.append, *item) for item in tables.items()]
    )
    return {table: scratch_folder.read(table) for table in tables}


def union_tables(tables: Mapping[Table, DataFrame], *select_exprs: str) -> DataFrame:
    """Union the same projection of several tables, with a leading ``table_name`` column."""
    return union_all(
        df.selectExpr(f"'{table.name}' AS table_name", *select_exprs)
        for table, df in tables.items()
    )
