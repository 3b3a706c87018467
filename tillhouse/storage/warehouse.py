"""A directory of Parquet tables with atomic multi-table commits.

Files are immutable. A run writes its changed partitions to new directories, then publishes a
manifest that lists the current directories of every table::

    <root>/<table>/version=<id>/<partition>=<value>/...
    <root>/_manifests/<number>

Each changed row is therefore written once, readers never see a partial run, and a failed run needs
no recovery: it is simply rerun on whatever data has landed by then. Only one writer is supported at
a time.
"""

import json
import logging
import uuid
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import filterfalse

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.sql import is_in
from tillhouse.operators.draft import StagedTable, StagedTables
from tillhouse.schema import Table
from tillhouse.session import run_concurrently, force_skew_join_optimization
from tillhouse.storage.changes import ChangeSet
from tillhouse.storage.files import HadoopDirectory

log = logging.getLogger(__name__)

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Maps each table name to its data directories, relative to the table's root directory.
Manifest = Mapping[str, Sequence[str]]


class ConcurrentRunError(RuntimeError):
    """Another run was published after this one had read the tables."""


@dataclass(frozen=True)
class StagedRun:
    """A fully written, unpublished run. ``basis`` is the manifest number it was planned against."""

    run: str
    basis: int
    manifest: Manifest


class Warehouse:
    """A snapshot of the tables under ``root``, as of this instance's last refresh or write.

    ``seed`` supplies the rows of tables not yet in the warehouse, for example from an export of the
    previous database. The first write to a table copies them in; the seed itself is read-only.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        seed: Callable[[Table], DataFrame | None] | None = None,
    ):
        self.spark = spark
        self.root = HadoopDirectory(spark, root)
        self._seed = seed
        if not self.root.exists("_manifests/0"):
            if set(self.root.names()) - {"_manifests"}:
                raise ValueError(
                    f"{root} holds other files; a warehouse needs a folder of its own"
                )
            self.root.write_text("_manifests/0", "{}")
        self._number = 0
        self.refresh()

    def refresh(self) -> None:
        """Load the latest manifest. Numbers are contiguous, so no directory listing is needed."""
        step = 1
        while step:
            if self.root.exists(f"_manifests/{self._number + step}"):
                self._number, step = self._number + step, 2 * step
            else:
                step //= 2
        self._manifest: Manifest = json.loads(
            self.root.read_text(f"_manifests/{self._number}")
        )

    def holds(self, table: Table) -> bool:
        """Return whether the table has been published to this warehouse."""
        return table.name in self._manifest

    def provides(self, table: Table) -> bool:
        """Return whether the table is published or available from the seed."""
        return self.holds(table) or (
            self._seed is not None and self._seed(table) is not None
        )

    def folders(self, table: Table) -> list[str]:
        """Return the table's current data directories. Their contents are immutable."""
        return list(self._manifest.get(table.name, ()))

    def read(self, table: Table) -> DataFrame:
        """Read a table with its bookkeeping columns. The result is empty if there is no data."""
        if self.holds(table):
            return self._scan(table, self.folders(table))
        seed_df = self._seed(table) if self._seed else None
        return table.empty(self.spark) if seed_df is None else table.align(seed_df)

    def read_folders(self, table: Table, directories: Collection[str]) -> DataFrame:
        """Read one or more directories of a partitioned table, adding a ``folder`` column."""
        value_expr = f"coalesce(string({table.partition}), '{_NULL_PARTITION}')"
        folder_expr = f"concat('version=', version, '/{table.partition}=', {value_expr}) AS folder"
        return self._scan(table, directories, folder_expr)

    def draft(self, table: Table) -> StagedTable:
        """Return a ``StagedTable`` for planning changes against the current snapshot."""
        return StagedTable(self.read(table), table)

    def drafts(self, tables: Iterable[Table]) -> StagedTables:
        return {table: self.draft(table) for table in tables}

    def adopt(self, *tables: Table) -> None:
        """Initialize any missing tables from the seed, or create them empty."""
        self.apply(
            "adopt", lambda: ChangeSet(self.drafts(filterfalse(self.holds, tables)))
        )

    def overwrite(self, table_dfs: Mapping[Table, DataFrame]) -> None:
        """Fully overwrite the given tables."""
        self.apply(
            "overwrite",
            lambda: ChangeSet({t: StagedTable(df) for t, df in table_dfs.items()}),
        )

    def append(self, table: Table, df: DataFrame) -> None:
        """Append rows, matching columns by name. Create the table if it does not exist."""
        df = table.align(df)
        self.refresh()
        if not self.holds(table):
            df = self.draft(table).insert(df).rows
        new_dirs = self._write(table, df)
        self.publish(
            self._staged("append", {table.name: self.folders(table) + new_dirs})
        )

    def append_by_position(self, table: Table, df: DataFrame) -> None:
        """Append rows, matching the declared columns by position. Column counts must be equal."""
        self.append(table, df.toDF(*table.columns))

    def write_run(self, run_id: str, table: Table, df: DataFrame) -> None:
        """Overwrite the partition for ``run_id`` in a table partitioned by run."""
        self.apply(run_id, lambda: ChangeSet({}, {table: df}))

    def apply(self, run_id: str, plan_changes: Callable[[], ChangeSet]) -> None:
        """Plan a run against the latest snapshot, then stage and publish it."""
        self.refresh()
        # A staged table often applies several deletes on the same key, such as order or outlet.
        with force_skew_join_optimization(self.spark):
            staged_run = self.stage(run_id, plan_changes())
        self.publish(staged_run)

    def stage(self, run_id: str, changes: ChangeSet) -> StagedRun:
        """Write a run's changed partitions and reports without making them visible to readers."""
        write_tasks = {
            t.name: partial(self._stage_draft, t, staged)
            for t, staged in changes.drafts.items()
        }
        for table, report_df in changes.reports.items():
            write_tasks[table.name] = partial(
                self._stage_report, table, run_id, report_df
            )
        table_dirs = run_concurrently(self.spark, write_tasks.values())
        return self._staged(run_id, dict(zip(write_tasks, table_dirs, strict=True)))

    def publish(self, staged_run: StagedRun) -> None:
        """Atomically commit a staged run by writing its manifest.

        Raises:
            ConcurrentRunError: If the run was planned against a snapshot that is now stale.
        """
        manifest_path = f"_manifests/{staged_run.basis + 1}"
        if self.root.exists(manifest_path):
            raise ConcurrentRunError(
                f"another run overtook {staged_run.run}; start it again"
            )
        self.root.write_text(manifest_path, json.dumps(staged_run.manifest))
        self._number, self._manifest = staged_run.basis + 1, staged_run.manifest
        log.info("run %s is published as manifest %d", staged_run.run, self._number)

    def superseded(self) -> list[str]:
        """Return the paths of unreferenced directories, either replaced or left by failed runs.

        The warehouse never deletes them, since a reader may still have them open.
        """
        paths = []
        for table_name in (
            name for name in self.root.names() if not name.startswith("_")
        ):
            live_dirs = set(self._manifest.get(table_name, ()))
            partitioned_versions = {
                path.partition("/")[0] for path in live_dirs
            } - live_dirs
            for version in self.root.names(table_name):
                dirs = (
                    self._partitions(table_name, version)
                    if version in partitioned_versions
                    else [version]
                )
                paths += [
                    self.root / f"{table_name}/{d}" for d in dirs if d not in live_dirs
                ]
        return paths

    def _scan(
        self, table: Table, directories: Collection[str], *extra_exprs: str
    ) -> DataFrame:
        paths = [self.root / f"{table.name}/{directory}" for directory in directories]
        if not paths:
            return table.empty(self.spark)
        if table.open_ended:
            return self.spark.read.parquet(*paths, mergeSchema=len(paths) > 1)
        reader = self.spark.read.schema(table.stored_schema).option(
            "basePath", self.root / table.name
        )
        return reader.parquet(*paths).selectExpr("* EXCEPT (version)", *extra_exprs)

    def _staged(self, run_id: str, manifest_updates: Manifest) -> StagedRun:
        return StagedRun(run_id, self._number, {**self._manifest, **manifest_updates})

    def _stage_draft(self, table: Table, staged_table: StagedTable) -> list[str]:
        if not self.holds(table) or not staged_table.partition:
            return self._write(table, staged_table.rows)
        if not (partition_values := staged_table.touched_partitions):
            return self.folders(table)
        changed_df = staged_table.rows.where(is_in(table.partition, partition_values))
        return self._folders_without(table, partition_values) + self._write(
            table, changed_df
        )

    def _stage_report(self, table: Table, run_id: str, df: DataFrame) -> list[str]:
        run_dir = f"{_generate_version_dir_name()}/{table.partition}={run_id}"
        table.align(df).drop(table.partition).write.parquet(
            self.root / f"{table.name}/{run_dir}"
        )
        return [*self._folders_without(table, [run_id]), run_dir]

    def _folders_without(
        self, table: Table, partition_values: Iterable[object]
    ) -> list[str]:
        excluded = {
            _NULL_PARTITION if value is None else str(value)
            for value in partition_values
        }
        return [
            path
            for path in self.folders(table)
            if path.rpartition("=")[2] not in excluded
        ]

    def _write(self, table: Table, df: DataFrame) -> list[str]:
        """Write a new version and return its directories. Rebalancing limits small files."""
        version = _generate_version_dir_name()
        df = table.align(df)
        output_df = df.hint("rebalance", table.partition) if table.partition else df
        output_df.write.parquet(
            self.root / f"{table.name}/{version}", partitionBy=table.partition
        )
        return self._partitions(table.name, version) if table.partition else [version]

    def _partitions(self, table_name: str, version: str) -> list[str]:
        return [
            f"{version}/{name}"
            for name in self.root.names(f"{table_name}/{version}")
            if "=" in name
        ]


def _generate_version_dir_name() -> str:
    return f"version=v{uuid.uuid4().hex}"
