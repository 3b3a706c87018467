"""Quarantine for rows rejected during a load, with their rejection reason and lineage."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.sql import literal
from tillhouse.operators.keys import find_duplicate_keys, union_all
from tillhouse.schema import Table
from tillhouse.session import materialize_as_table, materialize_lookup

# ``response_id`` and ``pos`` identify a landed record; ``record_id`` and ``pos`` a nested one.
QUARANTINE = Table(
    "quarantine",
    """
    table_name string, outlet_name string, run_at timestamp_ntz, response_id bigint,
    record_id bigint, pos int, id string, column_name string, reason string, value string
    """,
    bookkeeping="run string",
    partition="run",
)

_LINEAGE_COLUMNS = ("outlet_name", "run_at", "response_id", "record_id", "pos", "id")


def error_expr(column_name: str, reason: str, value: str) -> str:
    """Build one error struct for a ``faults`` array from three SQL expressions."""
    string_value = f"CAST({value} AS string)"
    return f"named_struct('column_name', {column_name}, 'reason', {reason}, 'value', {string_value})"


def column_error_expr(column: str, reason: str) -> str:
    """Build an error struct that reports the current value of a column."""
    return error_expr(literal(column), literal(reason), column)


def rejects(table: Table, df: DataFrame, errors: str = "faults") -> DataFrame:
    """Return one quarantine row per validation error in the rows destined for ``table``."""
    available_cols = set(df.columns)
    lineage_exprs = (
        f"CAST({name if name in available_cols else 'NULL'} AS {QUARANTINE.field(name).type}) AS {name}"
        for name in _LINEAGE_COLUMNS
    )
    return df.selectExpr(
        f"{literal(table.name)} AS table_name", *lineage_exprs, f"inline({errors})"
    )


def reject_all(table: Table, df: DataFrame, column: str, reason: str) -> DataFrame:
    """Return one quarantine row per input row, reporting an error on ``column``."""
    return rejects(table, df, f"array({column_error_expr(column, reason)})")


@dataclass(frozen=True)
class Batch:
    """Rows to load into a table, plus quarantine rows for those rejected so far."""

    table: Table
    rows: DataFrame
    rejected: tuple[DataFrame, ...] = ()

    @classmethod
    def split(cls, table: Table, conformed: DataFrame, lazy: bool = False) -> Batch:
        """Split conformed records into valid and rejected rows.

        Records are materialized as Parquet, so each is parsed only once and key scans benefit from
        column pruning. A caller that reads the valid rows only once and ignores the rejects can
        skip materialization with ``lazy``.
        """
        conformed = conformed if lazy else materialize_as_table(conformed)
        valid_df = conformed.where("size(faults) = 0").drop("faults")
        return cls(table, valid_df, (rejects(table, conformed),))

    def with_rows(self, df: DataFrame) -> Batch:
        return Batch(self.table, df, self.rejected)

    def narrowed(
        self, valid_df: DataFrame, invalid_df: DataFrame, column: str, reason: str
    ) -> Batch:
        """Keep ``valid_df`` and quarantine ``invalid_df`` with an error on ``column``."""
        rejected = reject_all(self.table, invalid_df, column, reason)
        return Batch(self.table, valid_df, (*self.rejected, rejected))

    def require(self, condition: str, column: str, reason: str) -> Batch:
        """Quarantine the rows for which a SQL condition is false or null."""
        invalid_df = self.rows.where(f"({condition}) IS NOT TRUE")
        return self.narrowed(self.rows.where(condition), invalid_df, column, reason)

    def require_unique(
        self,
        columns: tuple[str, ...],
        existing: DataFrame | None,
        key_template: str = "{}",
    ) -> Batch:
        """Quarantine every row that shares a key with another incoming row or an existing one.

        ``key_template`` is a SQL template that normalizes keys before comparison.
        """
        key_exprs = [f"{key_template.format(column)} AS {column}" for column in columns]
        existing = None if existing is None else existing.selectExpr(*key_exprs)
        duplicate_keys = materialize_lookup(
            find_duplicate_keys(self.rows.selectExpr(*key_exprs), existing, columns)
        )
        batch = self
        for column in columns:
            join_condition = F.expr(
                f"key_name = '{column}' AND key_value = {key_template.format(column)}"
            )
            unique_df, duplicate_df = (
                batch.rows.join(duplicate_keys, join_condition, how)
                for how in ("anti", "semi")
            )
            batch = batch.narrowed(unique_df, duplicate_df, column, "key_clash")
        return batch

    def stored_rows(self) -> DataFrame:
        """Return the rows without the intermediate columns that the table does not store."""
        if self.table.open_ended:
            return self.rows
        return self.rows.drop(*set(self.rows.columns) - set(self.table.stored_columns))


def union_rejects(*batches: Batch) -> DataFrame:
    """Union the quarantine rows of several batches."""
    return union_all(df for batch in batches for df in batch.rejected)
