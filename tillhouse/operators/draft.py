"""Staged deletes and inserts, expressed as a lazy DataFrame of the resulting table."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame

from tillhouse.operators.keys import (
    semi_join,
    anti_join,
    union_all,
    filter_by_key_range,
)
from tillhouse.schema import Table


@dataclass(frozen=True)
class StagedTable:
    """A table with uncommitted changes applied.

    Attributes:
        rows: All rows after the staged changes.
        table: The stored table that the changes apply to. If None, the write is a full overwrite.
        touched: One callback per change, so a writer can find the affected partitions on demand.
    """

    rows: DataFrame
    table: Table | None = None
    touched: tuple[Callable[[], DataFrame], ...] = ()

    @property
    def partition(self) -> str | None:
        return self.table and self.table.partition

    def delete_where(self, condition: str) -> StagedTable:
        """Delete the rows for which a SQL condition is true; null counts as false."""
        remaining = self.rows.where(f"({condition}) IS NOT TRUE")
        return self._changed(remaining, lambda: self.rows.where(condition))

    def delete_matching(self, keys: DataFrame) -> StagedTable:
        """Delete the rows that match a row of ``keys`` on all its columns."""

        def find_affected() -> DataFrame:
            if (
                self.partition
                in (keys_with_partition := self.table.filed(keys)).columns
            ):
                return keys_with_partition
            return semi_join(
                filter_by_key_range(self.rows, keys, keys.columns[0]), keys
            )

        return self._changed(anti_join(self.rows, keys), find_affected)

    def keep_matching(self, keys: DataFrame) -> StagedTable:
        """Delete the rows that have no match in ``keys``."""
        return self._changed(
            semi_join(self.rows, keys), lambda: anti_join(self.rows, keys)
        )

    def insert(self, df: DataFrame) -> StagedTable:
        """Append rows, matching columns by name."""
        df = self.table.filed(df) if self.table else df
        return self._changed(union_all([self.rows, df]), lambda: self.table.align(df))

    def upsert(self, df: DataFrame, *key_cols: str) -> StagedTable:
        """Insert rows, replacing existing rows with the same key."""
        return self.delete_matching(df.select(*key_cols)).insert(df)

    @cached_property
    def touched_partitions(self) -> list:
        """The affected partition values. There is one per day or bucket, so collecting is safe."""
        if not self.touched:
            return []
        partitions = union_all(
            find_affected().select(self.partition) for find_affected in self.touched
        )
        return [value for (value,) in partitions.distinct().collect()]

    def _changed(
        self, df: DataFrame, find_affected: Callable[[], DataFrame]
    ) -> StagedTable:
        return StagedTable(df, self.table, (*self.touched, find_affected))


StagedTables = Mapping[Table, StagedTable]
