"""Change sets that a job commits to the warehouse as a single run."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame

from tillhouse.operators.draft import StagedTable, StagedTables
from tillhouse.operators.quarantine import QUARANTINE, Batch, union_rejects
from tillhouse.schema import Table


@dataclass(frozen=True)
class ChangeSet:
    """All pending writes for one run.

    Attributes:
        drafts: The staged state of each modified table.
        reports: Rows for tables partitioned by run, such as the quarantine table.
    """

    drafts: StagedTables
    reports: Mapping[Table, DataFrame] = field(default_factory=dict)

    @classmethod
    def inserting(cls, batch: Batch, staged_table: StagedTable) -> ChangeSet:
        """Insert a batch's rows into the staged table and quarantine its rejected rows."""
        reports = {QUARANTINE: union_rejects(batch)} if batch.rejected else {}
        return cls({batch.table: staged_table.insert(batch.stored_rows())}, reports)

    @classmethod
    def of(cls, change_sets: Iterable[ChangeSet]) -> ChangeSet:
        """Merge any number of change sets in order."""
        return reduce(or_, change_sets, cls({}))

    def __or__(self, other: ChangeSet) -> ChangeSet:
        """Merge two change sets, unioning reports. Staged tables in ``other`` take precedence."""
        reports = dict(self.reports)
        for table, df in other.reports.items():
            reports[table] = reports[table].unionByName(df) if table in reports else df
        return ChangeSet({**self.drafts, **other.drafts}, reports)
