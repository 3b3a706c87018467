"""Parse response bodies into one row per record, and explode records into one row per field.

All other columns are passed through. The ``record`` column is described in ``functions.json``.
"""

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame

from tillhouse.functions import json
from tillhouse.functions.cleaning import LEGACY_RULES, clean
from tillhouse.functions.dates import to_load_timestamp
from tillhouse.functions.sql import let, literals, full_match


def project_once(**columns: str) -> str:
    """Build a select expression that adds the named columns, each evaluated once per row.

    The optimizer inlines a plain projection into every filter above it, which would parse a body
    once per predicate. It does not inline the output of a generator.
    """
    fields = ", ".join(f"'{name}', {expr}" for name, expr in columns.items())
    return f"inline(array(named_struct({fields})))"


def explode_records(df: DataFrame, records_expr: str, *keep_cols: str) -> DataFrame:
    """Explode an array of records into one row per object, with its zero-based index ``pos``."""
    exploded = df.selectExpr(*keep_cols, f"posexplode({records_expr}) AS (pos, record)")
    return exploded.where("record.fields IS NOT NULL")


def list_records(pages: DataFrame) -> DataFrame:
    """Return one row per object in the ``data`` array of each valid JSON body."""
    return explode_records(pages, json.records("body", "data"), "* EXCEPT (body)")


def detail_records(documents: DataFrame, wanted: Sequence[str] = ()) -> DataFrame:
    """Return one row per valid JSON body whose ``data`` is an object, with ``pos`` set to 0."""
    record = json.record("body", "data", wanted)
    return explode_records(documents, f"array({record})", "* EXCEPT (body)")


def extract_listed_ids(body: str) -> str:
    """Return SQL for the ids in a page's ``data``; each is null unless a string or bare integer."""
    string_ids = (
        f"{json.parse(body, 'struct<data: array<struct<id: string>>>')}.data.id"
    )
    variant_ids = f"{json.parse_variant(body, 'struct<data: array<struct<id: variant>>>')}.data.id"
    validated_ids = f"transform({variant_ids}, v -> coalesce({json.string('v')}, {json.integer_digits('v')}))"
    all_digits = f"forall(ids, t -> t IS NULL OR {full_match('t', '[0-9]+')})"
    return let("ids", string_ids, f"IF({all_digits}, ids, {validated_ids})")


def explode_fields(records: DataFrame) -> DataFrame:
    """Return one row per record and ``field``, with its raw ``text`` and a ``nested`` flag."""
    flattened = records.selectExpr("* EXCEPT (record)", "record.*")
    fields = flattened.selectExpr(
        "* EXCEPT (fields)", "explode(fields) AS (field, text)"
    )
    is_nested = json.is_nested("text", "field", "quoted")
    return fields.selectExpr("* EXCEPT (quoted)", f"{is_nested} IS TRUE AS nested")


def cleaned_fields(records: DataFrame) -> DataFrame:
    """Explode fields, with cleaned scalars in ``value`` and nested values in ``nested_json``."""
    return explode_fields(records).selectExpr(
        "* EXCEPT (text, nested)",
        f"IF(nested, NULL, {clean('text')}) AS value",
        "IF(nested, text, NULL) AS nested_json",
    )


def extract_scalar_columns(records: DataFrame, field_names: Iterable[str]) -> DataFrame:
    """Replace ``record`` with the given fields' raw text; missing and nested fields are null."""
    field_names = list(field_names)
    scalar = f"IF({json.is_nested('t', 'k', 'record.quoted')}, NULL, t)"
    raw_values = f"transform(array({literals(field_names)}), k -> {let('t', 'record.fields[k]', scalar)})"
    projected = records.selectExpr("* EXCEPT (record)", project_once(_texts=raw_values))
    columns = (f"_texts[{index}] AS {name}" for index, name in enumerate(field_names))
    return projected.selectExpr("* EXCEPT (_texts)", *columns)


def string_fields(documents: DataFrame) -> DataFrame:
    """Return one row per string ``field`` of a document's ``data``, with its ``raw`` text."""
    tagged = json.parse_tagged_object("body", "data")
    fields = documents.selectExpr(
        "* EXCEPT (body)", f"explode({tagged}) AS (field, tagged)"
    )
    strings = fields.where(f"startswith(tagged, '{json.STRING_TAG}')")
    return strings.selectExpr("* EXCEPT (tagged)", "substr(tagged, 2) AS raw")


def apply_rule(
    df: DataFrame, rule: Callable[[str], str], columns: Iterable[str]
) -> DataFrame:
    """Apply a rule from ``functions`` to the given string columns, replacing their values."""
    target_cols = set(columns)
    quoted_names = {name: "`" + name.replace("`", "``") + "`" for name in df.columns}
    return df.selectExpr(
        *(
            f"{rule(sql)} AS {sql}" if name in target_cols else sql
            for name, sql in quoted_names.items()
        )
    )


def with_legacy_value(fields: DataFrame) -> DataFrame:
    """Add ``value`` by applying all legacy rules to ``raw`` in order, preserving their bugs."""
    fields = fields.selectExpr("*", "raw AS _text")
    for rule in LEGACY_RULES:
        fields = apply_rule(fields, rule, ["_text"])
    return fields.selectExpr("* EXCEPT (_text)", project_once(value="_text"))


def with_load_timestamp(df: DataFrame) -> DataFrame:
    """Add ``timestamp``: midnight of the business date of the run that fetched each row."""
    return df.selectExpr("*", f"{to_load_timestamp('run_at')} AS timestamp")
