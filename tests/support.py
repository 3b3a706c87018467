"""Helpers for comparing query results and writing small test tables."""

import inspect
import re
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from tests.brute_force import queries as brute_force
from tests.brute_force import values
from tillhouse.sources.landing import DETAIL_DOCS, LIST_PAGES
from tillhouse.tables import OUTLETS, STORED_TABLES

INPUT_TABLES = (OUTLETS, LIST_PAGES, DETAIL_DOCS, *STORED_TABLES)

# Columns whose JSON formatting is unspecified and must be normalized before comparison.
_FREE_JSON = re.compile(
    "nested_json|text|element|id|products|collections|variants|notes?|description|attachment"
    "|customer_(name|email|text)|shipping_(to|text)|payment_(ref|from_bank|instructions2?)"
    "|status_desc|order_time|predefined_order_notes|meta_(keywords|description)"
)

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def get_reference_sql(query):
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)


def has_reference_result(query):
    return bool(get_reference_sql(query)) or hasattr(brute_force, query.__name__)


def run_sql(sql, folder):
    with duckdb.connect() as connection:
        for table in INPUT_TABLES:
            connection.read_parquet(f"{folder}/{table.name}.parquet").create_view(
                table.name
            )
        result = connection.sql(sql)
        return [
            dict(zip(result.columns, row, strict=True)) for row in result.fetchall()
        ]


def compute_reference_result(query, chain):
    if sql := get_reference_sql(query):
        return run_sql(sql, chain.folder)
    return list(getattr(brute_force, query.__name__)(chain))


def collect_rows(df):
    return df.toArrow().to_pylist()


def _normalize_for_comparison(column, value):
    if isinstance(value, float):
        return float(f"{value:.12g}")
    if isinstance(value, str) and value[:1] in "[{" and _FREE_JSON.fullmatch(column):
        parsed = values.parse_json(value)
        return value if parsed is values.INVALID_JSON else values.dump(parsed)
    return value


def assert_same_rows(actual, expected, columns):
    """Assert that the rows match on the given columns, ignoring order but counting duplicates."""
    actual_counts, expected_counts = (
        Counter(
            tuple(_normalize_for_comparison(name, row[name]) for name in columns)
            for row in rows
        )
        for rows in (actual, expected)
    )
    unexpected = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    if unexpected and missing:
        row = unexpected[0]
        closest_match = max(
            missing, key=lambda candidate: sum(a == b for a, b in zip(row, candidate))
        )
        differences = {
            name: (a, b) for name, a, b in zip(columns, row, closest_match) if a != b
        }
        raise AssertionError(
            f"{len(unexpected)} wrong rows; (got, expected) in one: {differences}"
        )
    assert not unexpected, f"{len(unexpected)} surplus rows, such as {unexpected[0]}"
    assert not missing, f"{len(missing)} rows are lacking, such as {missing[0]}"


def make_arrow_table(table, rows):
    def to_arrow_type(type_name):
        type_params = [int(param) for param in re.findall(r"\d+", type_name)]
        return pa.decimal128(*type_params) if type_params else _ARROW_TYPES[type_name]

    schema = pa.schema(
        [(field.name, to_arrow_type(field.type)) for field in table.fields]
    )
    return pa.Table.from_pylist(list(rows), schema)


def corrupt_files(files):
    """Overwrite files with invalid bytes so that a job fails if it reads any of them."""
    files = list(files)
    assert files
    for path in files:
        path.write_bytes(b"?" * path.stat().st_size)


def write_tables(folder, rows_by_table):
    """Write every input table as Parquet. Missing tables are empty and missing columns are null."""
    Path(folder).mkdir(parents=True, exist_ok=True)
    for table in INPUT_TABLES:
        arrow_table = make_arrow_table(table, rows_by_table.get(table.name, []))
        pq.write_table(arrow_table, f"{folder}/{table.name}.parquet")
    return str(folder)
