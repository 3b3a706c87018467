"""Queries that run individual load steps so their effect on the data can be inspected."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions import cleaning, dates, json
from tillhouse.functions.casting import convert
from tillhouse.functions.repair import repair_nulls
from tillhouse.operators import records
from tillhouse.operators.conform import STAMPED_COLUMNS, conform
from tillhouse.operators.unnest import flatten_variant_members
from tillhouse.plans import rebuild
from tillhouse.queries.trial import read
from tillhouse.sources.landing import DETAIL_DOCS, LIST_PAGES, deduplicate_responses
from tillhouse.tables import COMBO_DETAILS, ORDER_DETAILS, ORDER_LINES, ORDERS

_POSITION_COLUMNS = ("response_id", "pos")


def _read_list_records(
    spark: SparkSession, folder: str, condition: str = "true"
) -> DataFrame:
    return records.list_records(
        deduplicate_responses(read(spark, folder, LIST_PAGES).where(condition))
    )


def _read_detail_records(spark: SparkSession, folder: str) -> DataFrame:
    return records.detail_records(
        deduplicate_responses(read(spark, folder, DETAIL_DOCS))
    )


def _read_line_fields(spark: SparkSession, folder: str, *field_names: str) -> DataFrame:
    """Read the given scalar fields as raw strings from the lines of each landed order document."""
    documents_df = deduplicate_responses(
        read(spark, folder, DETAIL_DOCS).where("entity = 'order'")
    )
    lines_expr = json.records("body", "data", "orderitems")
    return records.extract_scalar_columns(
        records.explode_records(documents_df, lines_expr, "response_id"), field_names
    )


def _find_rule_changes(
    spark: SparkSession,
    folder: str,
    rule: Callable[[str], str],
    with_nested: bool = False,
) -> DataFrame:
    """Return the before and after values of every document field that ``rule`` changes.

    If ``with_nested`` is set, arrays and objects are included as compact JSON with sorted keys.
    """
    fields_df = records.explode_fields(_read_detail_records(spark, folder))
    raw_expr = (
        f"IF(nested, {json.canonicalize_json('text') if with_nested else 'NULL'}, text)"
    )
    comparison_df = fields_df.selectExpr(
        "response_id", "field", records.project_once(raw=raw_expr)
    )
    comparison_df = comparison_df.selectExpr("*", "raw AS value")
    return records.apply_rule(comparison_df, rule, ["value"]).where("NOT raw <=> value")


def records_to_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return each order list record as a row of raw strings, one column per header field."""
    orders_df = _read_list_records(spark, folder, "entity = 'order'").select(
        *_POSITION_COLUMNS, "record"
    )
    return records.extract_scalar_columns(
        orders_df, [n for n in ORDERS.columns if n not in STAMPED_COLUMNS]
    )


def clean_to_text(spark: SparkSession, folder: str) -> DataFrame:
    """Return every list record field as a raw string, keeping arrays and objects as JSON."""
    return records.explode_fields(
        _read_list_records(spark, folder).select(*_POSITION_COLUMNS, "record")
    )


def clean_table(spark: SparkSession, folder: str) -> DataFrame:
    """Return every list record field as a cleaned string."""
    return records.cleaned_fields(
        _read_list_records(spark, folder).select(*_POSITION_COLUMNS, "record")
    )


def conform_to_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Cast each order list record to the header table's schema and add a ``valid`` flag."""
    orders_df = _read_list_records(spark, folder, "entity = 'order'").select(
        *_POSITION_COLUMNS, "record"
    )
    typed_df = conform(orders_df, ORDERS)
    return typed_df.selectExpr("* EXCEPT (faults, quoted)", "size(faults) = 0 AS valid")


def stamp_list_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the outlet and load timestamp assigned to each list record."""
    return records.with_load_timestamp(_read_list_records(spark, folder)).selectExpr(
        *_POSITION_COLUMNS, "entity", "record.fields.id", "timestamp", "outlet_name"
    )


def stamp_detail_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the load timestamp assigned to each detail record."""
    return records.with_load_timestamp(_read_detail_records(spark, folder)).selectExpr(
        "response_id", "entity", "record.fields.id", "timestamp"
    )


def business_date(spark: SparkSession, folder: str) -> DataFrame:
    """Return the business dates on which each document was requested and landed."""
    timestamps_df = read(spark, folder, DETAIL_DOCS).select(
        "response_id", "run_at", "landed_at"
    )
    return timestamps_df.distinct().selectExpr(
        "response_id",
        f"{dates.business_date('run_at')} AS run_date",
        f"{dates.business_date('landed_at')} AS landed_date",
    )


BUSINESS_DATE_SQL = """
SELECT DISTINCT response_id, (run_at + INTERVAL 7 HOUR)::DATE AS run_date,
       (landed_at + INTERVAL 7 HOUR)::DATE AS landed_date
FROM detail_docs
"""


def clean_currency(spark: SparkSession, folder: str) -> DataFrame:
    """Return scalar and nested values where the legacy currency rule strips dots or a prefix."""
    return _find_rule_changes(spark, folder, cleaning.legacy_currency, with_nested=True)


def clean_nested_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """Return strings whose quotes the legacy rule swaps, skipping nested JSON it would corrupt."""
    return _find_rule_changes(spark, folder, cleaning.legacy_nested_quotes)


def clean_zero_cents(spark: SparkSession, folder: str) -> DataFrame:
    """Return values where the legacy rule strips ``.00``, including rates and times of day."""
    return _find_rule_changes(
        spark, folder, cleaning.legacy_zero_cents, with_nested=True
    )


def clean_zero_datetime(spark: SparkSession, folder: str) -> DataFrame:
    """Return scalar and nested values where a zero datetime is replaced with a placeholder."""
    return _find_rule_changes(
        spark, folder, cleaning.legacy_zero_datetime, with_nested=True
    )


def clean_null_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Return values that match a null token and are converted to null."""
    return _find_rule_changes(spark, folder, cleaning.null_tokens)


def clean_boolean_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Return boolean flags that are normalized to 1 or 0."""
    return _find_rule_changes(spark, folder, cleaning.boolean_flags)


def json_scalar_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Return each landed order line as a row of raw strings; missing and nested fields are null."""
    return _read_line_fields(spark, folder, *ORDER_LINES.columns)


def empty_to_null(spark: SparkSession, folder: str) -> DataFrame:
    """Return each landed line's amounts, counts and flags, converting empty strings to null."""
    typed_fields = [
        f.name for f in ORDER_LINES.fields if f.type not in ("string", "timestamp_ntz")
    ]
    field_names = [*typed_fields, "fdiscount"]
    return records.apply_rule(
        _read_line_fields(spark, folder, *field_names),
        cleaning.empty_to_null,
        field_names,
    )


def strip_thousands(spark: SparkSession, folder: str) -> DataFrame:
    """Return each landed line's formatted amount and price, with their parsed decimal values."""
    field_names = ("famount", "fprice")
    decimal_exprs = (
        f"{convert(cleaning.strip_thousands(name), 'decimal(18,2)')} AS {name}_value"
        for name in field_names
    )
    return _read_line_fields(spark, folder, *field_names).selectExpr(
        "*", *decimal_exprs
    )


def zero_datetime_to_null(spark: SparkSession, folder: str) -> DataFrame:
    """Return each landed line's raw and parsed modification time; zero datetimes parse to null."""
    timestamp_expr = convert(
        cleaning.zero_datetime_to_null("modified_time"), "timestamp_ntz"
    )
    return _read_line_fields(spark, folder, "modified_time").selectExpr(
        "*", f"{timestamp_expr} AS modified_at"
    )


def json_null_literals(spark: SparkSession, folder: str) -> DataFrame:
    """Return each stored combo detail's ``items`` with null literals rewritten as JSON ``null``."""
    combo_details_df = read(spark, folder, COMBO_DETAILS).select("id", "items")
    return records.apply_rule(combo_details_df, repair_nulls, ["items"])


JSON_NULL_LITERALS_SQL = """
SELECT id, regexp_replace(items, 'NULL|None', 'null', 'g') AS items FROM products_combo_detail
"""


def unnest_json_array(spark: SparkSession, folder: str) -> DataFrame:
    """Explode each stored order's repaired line array into one compact JSON row per element."""
    line_json_df = read(spark, folder, ORDER_DETAILS).select("id", "orderitems")
    repaired_df = rebuild.repair_line_texts(line_json_df)
    array_expr = json.parse_exact("orderitems", "array<variant>")
    exploded_df = repaired_df.selectExpr(
        "id", f"posexplode({array_expr}) AS (pos, element)"
    )
    return exploded_df.selectExpr(
        "id", "pos", f"{json.variant_to_json('element')} AS element"
    )


def unnest_json_two_levels(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten each stored combo's item groups into one compact JSON row per group member."""
    combo_details_df = read(spark, folder, COMBO_DETAILS)
    parsed_df = combo_details_df.selectExpr(
        "id", records.project_once(parsed_items=rebuild.PARSED_ITEMS)
    )
    exploded_df = parsed_df.selectExpr(
        "id", f"explode({flatten_variant_members('parsed_items')}) AS element"
    )
    return exploded_df.selectExpr("id", f"{json.variant_to_json('element')} AS element")
