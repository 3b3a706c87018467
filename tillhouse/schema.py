"""Table definitions: columns, data types and storage layout."""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.casting import to_spark_type, get_varchar_length

# Partition column hashed from ``outlet_name``. One partition per outlet would be too many.
OUTLET_BUCKET_COLUMN = "outlet_bucket"
NUM_OUTLET_BUCKETS = 16

_COLUMN_PATTERN = re.compile(r"(\w+) (\w+(?:\([\d,]+\))?)( not null)?")


class UndeclaredColumnError(ValueError):
    """Raised when a batch has columns that are not in the target table's schema."""


@dataclass(frozen=True)
class Field:
    """A column definition. ``declared`` keeps the ``varchar(n)`` length, which ``type`` drops."""

    name: str
    declared: str
    required: bool

    @property
    def type(self) -> str:
        return to_spark_type(self.declared)

    @property
    def width(self) -> int | None:
        return get_varchar_length(self.declared)


def _parse_fields(ddl: str) -> tuple[Field, ...]:
    return tuple(
        Field(name, dtype, bool(not_null))
        for name, dtype, not_null in _COLUMN_PATTERN.findall(ddl)
    )


def _format_schema(fields: tuple[Field, ...]) -> str:
    return ", ".join(f"{field.name} {field.type}" for field in fields)


@dataclass(frozen=True, repr=False)
class Table:
    """A table declared in Spark DDL.

    Attributes:
        name: The table's directory name in the warehouse.
        ddl: The declared columns.
        bookkeeping: Additional metadata columns stored with each row to identify its scope.
        partition: The stored column the table is partitioned by, if any.
        open_ended: Whether batches may include undeclared columns.
        keys: Columns that are each a unique key of the table.
    """

    name: str
    ddl: str
    bookkeeping: str = ""
    partition: str | None = None
    open_ended: bool = False
    keys: tuple[str, ...] = ()

    def __repr__(self) -> str:
        return f"Table({self.name!r})"

    @cached_property
    def fields(self) -> tuple[Field, ...]:
        return _parse_fields(self.ddl)

    @cached_property
    def stored_fields(self) -> tuple[Field, ...]:
        return self.fields + _parse_fields(self.bookkeeping)

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def stored_columns(self) -> list[str]:
        return [field.name for field in self.stored_fields]

    @property
    def bookkeeping_columns(self) -> list[str]:
        return self.stored_columns[len(self.fields) :]

    @property
    def is_filed_by_day(self) -> bool:
        return self.partition is not None and self.field(self.partition).type == "date"

    @property
    def schema(self) -> str:
        return _format_schema(self.fields)

    @property
    def stored_schema(self) -> str:
        return _format_schema(self.stored_fields)

    def field(self, name: str) -> Field:
        return {field.name: field for field in self.stored_fields}[name]

    def empty(self, spark: SparkSession) -> DataFrame:
        """Return an empty DataFrame with the stored schema."""
        null_exprs = (
            f"CAST(NULL AS {field.type}) AS {field.name}"
            for field in self.stored_fields
        )
        return spark.sql(f"SELECT {', '.join(null_exprs)} WHERE false")

    def filed(self, df: DataFrame) -> DataFrame:
        """Add the outlet bucket partition column, if the table uses it and ``df`` has outlets."""
        if self.partition != OUTLET_BUCKET_COLUMN or "outlet_name" not in df.columns:
            return df
        return df.withColumn(
            OUTLET_BUCKET_COLUMN,
            F.expr(f"int(crc32(outlet_name) % {NUM_OUTLET_BUCKETS})"),
        )

    def align(self, df: DataFrame) -> DataFrame:
        """Align ``df`` to the stored schema by column name, filling missing columns with null.

        Raises:
            UndeclaredColumnError: If ``df`` has a column that is not in the stored schema.
        """
        if self.open_ended:
            return df
        input_types = dict(df.dtypes)
        undeclared = sorted(set(input_types) - set(self.stored_columns))
        if undeclared:
            raise UndeclaredColumnError(
                f"{self.name} has no column {', '.join(undeclared)}"
            )

        def build_column_expr(field: Field) -> str:
            if input_types.get(field.name) == field.type:
                return field.name
            source = field.name if field.name in input_types else "NULL"
            return f"CAST({source} AS {field.type}) AS {field.name}"

        return self.filed(df.selectExpr(*map(build_column_expr, self.stored_fields)))
