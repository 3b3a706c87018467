"""Summarize each run's rejected and missing data for monitoring the nightly jobs."""

from pyspark.sql import DataFrame

from tillhouse.operators.keys import aggregate_by_key, union_all
from tillhouse.operators.quarantine import QUARANTINE
from tillhouse.sources.documents import MISSING_DOCUMENTS
from tillhouse.sources.snapshots import FAILED_SNAPSHOTS
from tillhouse.storage.warehouse import Warehouse

REPORT_TABLES = (QUARANTINE, FAILED_SNAPSHOTS, MISSING_DOCUMENTS)


def summarize_run_errors(warehouse: Warehouse) -> DataFrame:
    """Count errors and affected outlets per run, ``subject`` (a table or entity) and ``reason``."""
    rejected, failed, missing = map(warehouse.read, REPORT_TABLES)
    errors = union_all(
        df.selectExpr(
            "run", "outlet_name", f"{subject} AS subject", f"{reason} AS reason"
        )
        for df, subject, reason in (
            (rejected, "table_name", "reason"),
            (failed, "entity", "'failed_snapshot'"),
            (missing, "entity", "'missing_document'"),
        )
    )
    group_cols = ["run", "subject", "reason"]
    return aggregate_by_key(
        errors, group_cols, cases="count(*)", outlets="count(DISTINCT outlet_name)"
    )
