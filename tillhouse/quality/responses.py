"""Detect validation errors, schema drift and cleaning mismatches in API responses."""

from pyspark.sql import DataFrame

from tillhouse.functions import json
from tillhouse.functions.cleaning import clean
from tillhouse.functions.sql import is_in
from tillhouse.operators.conform import conform
from tillhouse.operators.keys import aggregate_by_key, union_all
from tillhouse.operators.records import (
    detail_records,
    list_records,
    string_fields,
    with_legacy_value,
)
from tillhouse.schema import Table
from tillhouse.sources.landing import Landing, deduplicate_responses
from tillhouse.tables import DETAIL_TABLES, LIST_TABLES

REJECTS = Table(
    "rejects",
    """
    source string, response_id bigint, pos int, column_name string, entity string, reason string,
    value string
    """,
)

_TARGET_TABLES = {"list": LIST_TABLES, "detail": DETAIL_TABLES}


def find_invalid_fields(landing: Landing) -> DataFrame:
    """Find null keys, failed casts, over-length strings and undeclared fields in all responses.

    Errors are rare, so deduplication runs after validation to avoid shuffling response bodies.
    """
    sources = {
        "list": (landing.pages, list_records),
        "detail": (landing.documents, detail_records),
    }

    def find_errors(source: str, entity: str, table: Table) -> DataFrame:
        responses, to_records = sources[source]
        bodies = responses.where(f"entity = '{entity}'").select("response_id", "body")
        return conform(to_records(bodies), table).selectExpr(
            f"'{source}' AS source",
            f"'{entity}' AS entity",
            "response_id",
            "pos",
            "inline(faults)",
        )

    errors = union_all(
        find_errors(source, entity, table)
        for source, tables in _TARGET_TABLES.items()
        for entity, table in tables.items()
    )
    return REJECTS.align(errors.distinct())


def detect_schema_drift(landing: Landing) -> DataFrame:
    """Profile each observed field and JSON type.

    Reports record and outlet counts, the first and last run, and whether the field is declared.
    """
    list_expr = json.parse_tagged_objects("body", "data")
    detail_expr = json.parse_tagged_object("body", "data")
    lineage_cols = ["source", "entity", "outlet_name"]
    objects = deduplicate_responses(landing.responses()).selectExpr(
        *lineage_cols,
        "run_at",
        f"explode(IF(source = 'list', {list_expr}, array({detail_expr}))) AS object",
    )
    records = objects.selectExpr(
        *lineage_cols,
        "run_at",
        "map_keys(object) AS field",
        f"transform(map_values(object), t -> {json.kind('t')}) AS json_type",
    )
    # Pre-aggregate by record schema and colocate each outlet's few schemas in one task, so the
    # per-field shuffle scales with the number of outlets rather than the number of records.
    schema_counts = aggregate_by_key(
        records,
        [*lineage_cols, "field", "json_type"],
        records="count(*)",
        first_run="min(run_at)",
        last_run="max(run_at)",
    ).hint("rebalance", "outlet_name")
    field_stats = aggregate_by_key(
        schema_counts.selectExpr(
            "* EXCEPT (field, json_type)", "inline(arrays_zip(field, json_type))"
        ),
        ["source", "entity", "field", "json_type"],
        records="sum(records)",
        outlets="count(DISTINCT outlet_name)",
        first_run="min(first_run)",
        last_run="max(last_run)",
    )
    when_clauses = " ".join(
        f"WHEN source = '{source}' AND entity = '{entity}' THEN {is_in('field', table.columns)}"
        for source, tables in _TARGET_TABLES.items()
        for entity, table in tables.items()
    )
    return field_stats.selectExpr("*", f"CASE {when_clauses} END AS declared")


def find_legacy_rule_changes(documents: DataFrame) -> DataFrame:
    """Return the raw and cleaned values of string fields changed by the legacy cleaning rules."""
    fields = string_fields(
        deduplicate_responses(documents).select("response_id", "body")
    )
    return with_legacy_value(fields).where("NOT raw <=> value")


def count_cleaning_mismatches(documents: DataFrame) -> DataFrame:
    """Count the values per field for which the legacy and safe cleaning rules disagree."""
    fields = string_fields(
        deduplicate_responses(documents).select("entity", "outlet_name", "body")
    )
    comparison = with_legacy_value(fields).selectExpr(
        "*", f"NOT value <=> {clean('raw')} AS differs"
    )
    # Pre-aggregating the matching values leaves only a few rows for the more expensive aggregates.
    outcomes = comparison.selectExpr(
        "entity",
        "field",
        "IF(differs, outlet_name, NULL) AS outlet_name",
        "IF(differs, raw, NULL) AS damaged",
    )
    return aggregate_by_key(
        aggregate_by_key(outcomes, outcomes.columns, times="count(*)"),
        ["entity", "field"],
        value_count="sum(times)",
        differing="sum(IF(damaged IS NULL, 0, times))",
        outlets="count(DISTINCT outlet_name)",
        example="min(damaged)",
    ).where("differing > 0")
