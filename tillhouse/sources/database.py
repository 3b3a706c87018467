"""Read and write tables in a relational database over JDBC, such as a dashboard's backend."""

import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import ExitStack, closing, contextmanager, suppress
from dataclasses import dataclass, field, replace
from datetime import timedelta
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from tillhouse.operators.scope import Scope, outlet_condition
from tillhouse.schema import Table
from tillhouse.session import run_concurrently, is_local

URL_SETTING = "spark.tillhouse.database.url"

# JDBC type codes for length-limited strings: VARCHAR and NVARCHAR.
_JDBC_VARCHAR_TYPES = (12, -9)

# A SQL statement and its expected affected row count, if known.
_Step = tuple[str, int | None]


@dataclass(frozen=True)
class StoredColumn:
    """Column metadata reported by the database."""

    type_name: str
    width: int | None
    is_key: bool


@dataclass(frozen=True)
class Database:
    """JDBC access to the tables whose names start with ``prefix``.

    ``connections`` limits the number of concurrent tasks per table.
    """

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    prefix: str = ""

    def append(self, table: Table, rows: DataFrame) -> None:
        """Insert rows by column name. A missing table is created without length limits or keys."""
        self._insert(self._name(table), table.align(rows).selectExpr(*table.columns))

    def replace(
        self, table_dfs: Mapping[Table, DataFrame], scope: Scope | None = None
    ) -> None:
        """Overwrite the given tables in a single transaction.

        Missing tables and columns are created with the declared lengths and keys. With ``scope``,
        deletes from date-partitioned tables are limited to rows in that date range, rows with a
        null date and rows matching an incoming key. Staging tables are loaded in parallel first,
        so readers never see a partial load.
        """
        staging_names = {table: f"staging_{uuid.uuid4().hex}" for table in table_dfs}
        with ExitStack() as cleanup:
            for table, df in table_dfs.items():
                self._insert(staging_names[table], df.limit(0))
                cleanup.callback(
                    self._execute, [(f"DROP TABLE {staging_names[table]}", None)]
                )
                self._prepare(table, df.schema, staging_names[table])
            jobs = (
                partial(self._stage, t, df, staging_names[t], scope)
                for t, df in table_dfs.items()
            )
            self._execute(
                [step for steps in run_concurrently(self.spark, jobs) for step in steps]
            )

    def read(self, table: Table, condition: str = "1 = 1") -> DataFrame:
        """Read the rows matching ``condition``, written in the database's SQL dialect.

        The read is partitioned by the last digit of the id to avoid skew from high-volume days or
        outlets. Column pruning is pushed down to the database.
        """
        predicates = [condition]
        if "id" in self.columns(table):
            id_text = 'RTRIM(CAST("id" AS CHAR(254)))'
            num_partitions = min(10, self.connections)
            cases = " ".join(
                f"WHEN {id_text} LIKE '%{n}' THEN {n % num_partitions}"
                for n in range(10)
            )
            predicates = [
                f"({condition}) AND CASE {cases} ELSE 0 END = {n}"
                for n in range(num_partitions)
            ]
        properties = {
            **self.properties,
            "preferTimestampNTZ": "true",
            "pushDownPredicate": "false",
        }
        reader = self.spark.read
        return reader.jdbc(
            self.url, self._name(table), predicates=predicates, properties=properties
        )

    def read_days(
        self, table: Table, scope: Scope, timestamp_column: str = "order_date"
    ) -> DataFrame:
        """Read the rows in ``scope``. The date filter is pushed down, but the outlet filter runs
        in Spark because many databases ignore case and trailing spaces."""
        bounds = (scope.start, scope.end + timedelta(days=1))
        start, end = (f"{{ts '{day} 00:00:00'}}" for day in bounds)
        df = self.read(
            table, f'"{timestamp_column}" >= {start} AND "{timestamp_column}" < {end}'
        )
        return df.where(outlet_condition(scope.outlet))

    def columns(self, table: Table) -> dict[str, StoredColumn]:
        """Return column metadata by name (empty for a missing table). Keys are UNIQUE NOT NULL."""
        return self._columns(self._name(table))

    @contextmanager
    def trial(self, *tables: Table) -> Iterator["Database"]:
        """Yield this database with a unique table prefix, dropping the given tables on exit."""
        trial_db = replace(self, prefix=f"trial_{uuid.uuid4().hex[:16]}_")
        try:
            yield trial_db
        finally:
            trial_db._execute(
                [
                    (f"DROP TABLE {trial_db._name(t)}", None)
                    for t in tables
                    if trial_db.columns(t)
                ]
            )

    def _name(self, table: Table) -> str:
        return self.prefix + table.name

    def _prepare(self, table: Table, schema: StructType, staging_name: str) -> None:
        """Create the table if needed, then add any missing columns and unique constraints."""
        name = self._name(table)
        if not self._columns(name):
            fields = [
                StructField(f.name, f.dataType, f.name not in table.keys)
                for f in schema
            ]
            column_types = ", ".join(
                f"{f.name} {f.declared}" for f in table.fields if f.width
            )
            empty_df = self.spark.createDataFrame([], StructType(fields)).limit(0)
            self._insert(
                name,
                empty_df,
                **({"createTableColumnTypes": column_types} if column_types else {}),
            )
        existing = self._columns(name)
        required = self._columns(staging_name)
        additions = [
            f'"{column}" {required[column].type_name}'
            for column in required.keys() - existing
        ]
        additions += [
            f'UNIQUE ("{key}")' for key in table.keys if not existing[key].is_key
        ]
        self._execute(
            [(f"ALTER TABLE {name} ADD {addition}", None) for addition in additions]
        )

    def _stage(
        self, table: Table, rows: DataFrame, staging_name: str, scope: Scope | None
    ) -> list[_Step]:
        """Load a staging table and return the DELETE and INSERT statements for the target table."""
        self._insert(staging_name, rows)
        name = self._name(table)
        exprs = {column: f'"{column}"' for column in rows.columns}
        columns = ", ".join(exprs.values())
        exprs |= {
            f.name: f'CAST("{f.name}" AS {f.declared})' for f in table.fields if f.width
        }
        conditions = ["1 = 1"]
        if scope and table.is_filed_by_day:
            date_column = f'"{table.partition}"'
            conditions = [
                f"{date_column} BETWEEN {{d '{scope.start}'}} AND {{d '{scope.end}'}} OR {date_column} IS NULL"
            ]
            conditions += [
                f'"{key}" IN (SELECT {exprs[key]} FROM {staging_name})'
                for key in table.keys
            ]
        deletes = [
            (f"DELETE FROM {name} WHERE {condition}", None) for condition in conditions
        ]
        staging_query = f"SELECT {', '.join(exprs.values())} FROM {staging_name}"
        # Check the row count: a task lost just after committing is retried and inserts duplicates.
        return [
            *deletes,
            (f"INSERT INTO {name} ({columns}) {staging_query}", rows.count()),
        ]

    def _insert(self, name: str, rows: DataFrame, **options: str) -> None:
        writer = rows.write.options(
            numPartitions=self.connections, batchsize=5000, **options
        )
        writer.jdbc(self.url, name, "append", dict(self.properties))

    def _connect(self) -> closing:
        java = self.spark._jvm.java
        properties = java.util.Properties()
        properties.putAll(dict(self.properties))
        return closing(java.sql.DriverManager.getConnection(self.url, properties))

    def _columns(self, name: str) -> dict[str, StoredColumn]:
        with self._connect() as connection:
            metadata = connection.getMetaData()
            name = name.upper() if metadata.storesUpperCaseIdentifiers() else name
            table_ref = (connection.getCatalog(), connection.getSchema(), name)
            metadata_fields = (
                "COLUMN_NAME",
                "TYPE_NAME",
                "DATA_TYPE",
                "COLUMN_SIZE",
                "NULLABLE",
            )
            column_info = _fetch_rows(
                metadata.getColumns(*table_ref, "%"), *metadata_fields
            )
            unique_columns = column_info and _fetch_rows(
                metadata.getIndexInfo(*table_ref, True, True), "COLUMN_NAME"
            )
        return {
            column: StoredColumn(
                type_name,
                size if type_code in _JDBC_VARCHAR_TYPES else None,
                (column,) in unique_columns and not nullable,
            )
            for column, type_name, type_code, size, nullable in column_info
        }

    def _execute(self, steps: Sequence[_Step]) -> None:
        """Execute statements in a single transaction, rolling back on a row count mismatch."""
        with self._connect() as connection:
            connection.setAutoCommit(False)
            try:
                for statement, expected in steps:
                    affected = connection.createStatement().executeLargeUpdate(
                        statement
                    )
                    if expected not in (None, affected):
                        raise RuntimeError(
                            f"expected {expected} rows but found {affected}"
                        )
                connection.commit()
            finally:
                connection.rollback()


def _fetch_rows(result_set, *columns: str) -> list[tuple]:
    with closing(result_set):
        return [
            tuple(map(result_set.getObject, columns))
            for _ in iter(result_set.next, False)
        ]


@contextmanager
def session_database(spark: SparkSession) -> Iterator[Database]:
    """Yield the database configured by the session's ``URL_SETTING``.

    A local session without that setting falls back to a new in-memory Derby database, which runs
    in Spark's JVM and is dropped on exit.
    """
    if url := spark.conf.get(URL_SETTING, None):
        yield Database(spark, url)
        return
    if not is_local(spark):
        raise RuntimeError(
            f"set {URL_SETTING} to a database that all executors can reach"
        )
    java = spark._jvm.java
    # Prevent Derby from creating a log file in the working directory.
    java.lang.System.setProperty(
        "derby.stream.error.method", "java.io.Writer.nullWriter"
    )
    url = f"jdbc:derby:memory:{uuid.uuid4().hex}"
    try:
        yield Database(spark, f"{url};create=true")
    finally:
        # Derby raises an exception even when the drop succeeds.
        with suppress(Py4JJavaError):
            java.sql.DriverManager.getConnection(f"{url};drop=true")
