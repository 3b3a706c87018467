"""Schema discovery for tables without a declared schema: one string column per JSON key.

Spark column names are case-insensitive but JSON keys are not. Keys that are not plain lower-case
names are therefore escaped reversibly, so ``Name`` and ``name`` map to separate columns.
"""

import re
from collections.abc import Iterable

from pyspark.sql import DataFrame

from tillhouse.functions import json
from tillhouse.functions.cleaning import clean
from tillhouse.functions.sql import literal
from tillhouse.operators.records import project_once, with_load_timestamp
from tillhouse.schema import Table
from tillhouse.session import materialize


def discover_columns(records: DataFrame, table: Table) -> DataFrame:
    """Return an open-ended table's rows with load metadata and a cleaned string column per key.

    Arrays and objects become compact JSON with sorted keys.
    """
    cleaned_df = materialize(_clean_records(records, table))
    keys_df = cleaned_df.selectExpr("explode(map_keys(texts)) AS key").distinct()
    return _expand_keys_to_columns(
        cleaned_df, table, sorted(key for (key,) in keys_df.collect())
    )


def extract_known_columns(
    records: DataFrame, table: Table, keys: Iterable[str]
) -> DataFrame:
    """Like ``discover_columns``, but extract only the given ``keys``."""
    return _expand_keys_to_columns(_clean_records(records, table), table, keys)


def _clean_records(records: DataFrame, table: Table) -> DataFrame:
    is_nested = json.is_nested("text", "key", "record.quoted")
    cleaned_value = (
        f"IF({is_nested}, {json.canonicalize_json('text')}, {clean('text')})"
    )
    texts_expr = project_once(
        texts=f"transform_values(record.fields, (key, text) -> {cleaned_value})"
    )
    return with_load_timestamp(records).selectExpr(*table.stored_columns, texts_expr)


def _expand_keys_to_columns(
    df: DataFrame, table: Table, keys: Iterable[str]
) -> DataFrame:
    columns = (
        f"texts[{literal(key)}] AS `{_encode_column_name(key, table)}`"
        for key in keys
        if key not in table.columns
    )
    return df.selectExpr(*table.stored_columns, *columns)


def _encode_column_name(key: str, table: Table) -> str:
    if re.fullmatch("[a-z][a-z0-9_]*", key) and key not in table.stored_columns:
        return key
    return "_" + re.sub("[^a-z0-9]", lambda match: f"_{ord(match[0]):x}_", key)


def decode_column_name(column: str) -> str:
    """Return the original JSON key for a discovered column."""
    if not column.startswith("_"):
        return column
    return re.sub("_([0-9a-f]+)_", lambda match: chr(int(match[1], 16)), column[1:])


def unpivot_columns(df: DataFrame, table: Table) -> DataFrame:
    """Unpivot the discovered columns into rows of ``field`` (the JSON key) and ``value``."""
    discovered_cols = (
        column for column in df.columns if column not in table.stored_columns
    )
    pairs = ", ".join(
        f"{literal(decode_column_name(column))}, `{column}`"
        for column in discovered_cols
    )
    unpivot_expr = (
        f"explode(CAST(map({pairs}) AS map<string, string>)) AS (field, value)"
    )
    return df.selectExpr("response_id", "pos", unpivot_expr, *table.columns)
