"""A directory with one ``<table>.parquet`` per table, used as a landing zone or database export."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.scope import join_header_scope
from tillhouse.schema import Table
from tillhouse.sources.landing import (
    DETAIL_DOCS,
    LIST_PAGES,
    Landing,
    with_business_date,
)
from tillhouse.storage.files import HadoopDirectory
from tillhouse.tables import CATALOG_TABLES, ORDER_TABLES, ORDERS


@dataclass(frozen=True)
class TableFolder:
    """Parquet tables under ``path``, read and written using their declared schemas."""

    spark: SparkSession
    path: str

    def _location(self, table: Table) -> str:
        return f"{self.path}/{table.name}.parquet"

    def holds(self, table: Table) -> bool:
        return HadoopDirectory(self.spark, self.path).exists(f"{table.name}.parquet")

    def read(self, table: Table) -> DataFrame:
        return self.spark.read.schema(table.schema).parquet(self._location(table))

    def stream(self, table: Table, max_files: int | None = None) -> DataFrame:
        """Read a table as a file stream, with at most ``max_files`` files per micro-batch."""
        reader = self.spark.readStream.schema(table.schema).option(
            "recursiveFileLookup", True
        )
        if max_files:
            reader = reader.option("maxFilesPerTrigger", max_files)
        return reader.parquet(self._location(table))

    def append(self, table: Table, df: DataFrame) -> None:
        df.selectExpr(*table.columns).write.mode("append").parquet(
            self._location(table)
        )

    def land(self, table: Table, responses: DataFrame) -> None:
        """Append responses partitioned by business date, so nightly jobs can prune other dates."""
        dated_responses = with_business_date(responses.selectExpr(*table.columns))
        dated_responses.write.mode("append").partitionBy("business_date").parquet(
            self._location(table)
        )

    def landing(self) -> Landing:
        return Landing(self.read(LIST_PAGES), self.read(DETAIL_DOCS))

    def seed(self, table: Table) -> DataFrame | None:
        """Read a table as warehouse seed data, adding the header's outlet and day to order rows."""
        if table in ORDER_TABLES:
            return join_header_scope(table, self.read(table), self.read(ORDERS))
        return self.read(table) if table in CATALOG_TABLES else None
