"""Clean records and cast them to a table's schema, collecting validation errors instead of failing.

Columns that follow the same rules are converted together as one array, so the query plan grows with
the number of types in a table (about ten) rather than the number of columns (up to 153).
"""

from collections import defaultdict
from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tillhouse.functions import json
from tillhouse.functions.casting import convert, to_spark_type, get_varchar_length
from tillhouse.functions.cleaning import NULL_TOKENS, clean
from tillhouse.functions.sql import let, literal, literals
from tillhouse.operators.quarantine import error_expr
from tillhouse.operators.records import project_once
from tillhouse.schema import Table

# Metadata columns set by the load; record fields with these names are ignored.
STAMPED_COLUMNS = ("timestamp", "outlet_name")

Rule = Callable[[str], str]


def conform(records: DataFrame, table: Table) -> DataFrame:
    """Replace ``record`` with the table's typed columns, ``faults`` and the record's ``quoted``.

    ``faults`` lists ``(column_name, reason, value)`` and is empty for a valid record. The reasons
    are ``bad_type``, ``too_long``, ``null_key`` and ``unknown_field``. Invalid values become null,
    as do missing fields and empty strings in non-string columns. Arrays and objects are only valid
    in string columns with no length limit.
    """
    unbounded_cols = [
        field.name for field in table.fields if field.declared == "string"
    ]
    return _Conformer(table, unbounded_cols, {}, strict=True).apply(records)


def conform_elements(
    elements: DataFrame,
    table: Table,
    preprocessors: Mapping[str, Rule] | None = None,
    keep_nested: Collection[str] = (),
) -> DataFrame:
    """Like ``conform``, for records that were nested inside another.

    Undeclared fields are ignored, and arrays and objects silently become null except in the
    ``keep_nested`` columns. ``preprocessors`` maps column names to rules applied before cleaning.
    """
    return _Conformer(table, keep_nested, preprocessors or {}, strict=False).apply(
        elements
    )


def nested_column(name: str) -> str:
    """Return SQL for a conformed string column's value if it was an array or object, else null."""
    return f"IF({json.is_nested(name, literal(name), 'quoted')}, {name}, NULL)"


@dataclass(frozen=True)
class _ColumnRules:
    """Cleaning and casting rules for a column's raw text."""

    declared: str
    takes_nested: bool
    prepare: Rule | None

    def value(self, text: str, key: str) -> str:
        """Return SQL that casts the text of field ``key`` to its type, or null if invalid."""
        prepared = self._prepared(text)
        if to_spark_type(self.declared) != "string":
            # Cleaning never changes the value of text that already casts successfully.
            value = f"coalesce({convert(prepared, self.declared)}, {self._convert_cleaned(prepared)})"
        else:
            value = (
                self._convert_cleaned(prepared)
                if get_varchar_length(self.declared)
                else clean(prepared)
            )
            if not self.takes_nested:
                value = f"IF({json.is_nested(text, key, 'quoted')}, NULL, {value})"
        return f"IF({text} IS NULL, NULL, {value})"

    def is_filled(self, text: str) -> str:
        """Return a predicate for text that is not empty or a null token, to detect failed casts."""
        return f"{self._prepared(text)} NOT IN ({literals(['', *NULL_TOKENS])})"

    def _prepared(self, text: str) -> str:
        return self.prepare(text) if self.prepare else text

    def _convert_cleaned(self, text: str) -> str:
        return let("cleaned", clean(text), convert("cleaned", self.declared))


class _Conformer:
    """Conforms records in three steps: align fields to the schema, cast them and collect errors.

    ``_texts[i]`` is the raw text of the table's ``i``-th field. The values of any ``_unknown`` keys
    are appended after the declared fields.
    """

    def __init__(
        self,
        table: Table,
        keep_nested: Collection[str],
        preprocessors: Mapping[str, Rule],
        strict: bool,
    ):
        self.strict = strict
        self.fields = [
            field for field in table.fields if field.name not in STAMPED_COLUMNS
        ]
        self.names = f"array({literals(field.name for field in self.fields)})"
        indexes_by_rules = defaultdict(list)
        for index, field in enumerate(self.fields):
            allow_nested = field.name in keep_nested
            preprocessor = preprocessors.get(field.name)
            indexes_by_rules[
                _ColumnRules(field.declared, allow_nested, preprocessor)
            ].append(index)
        self.groups = {
            f"_typed_{group_id}": group
            for group_id, group in enumerate(indexes_by_rules.items())
        }
        self.values = {
            index: f"{array_col}[{position}]"
            for array_col, (_, indexes) in self.groups.items()
            for position, index in enumerate(indexes)
        }

    def apply(self, records: DataFrame) -> DataFrame:
        keep_cols = [name for name in records.columns if name != "record"]
        typed_cols = (
            f"{self.values[i]} AS {field.name}" for i, field in enumerate(self.fields)
        )
        return (
            records.selectExpr(*keep_cols, "record.quoted", self._lined_up())
            .selectExpr("*", self._typed_arrays())
            .selectExpr(
                *keep_cols, *typed_cols, project_once(faults=self._faults()), "quoted"
            )
        )

    def _lined_up(self) -> str:
        merged = f"""map_zip_with(
            map_from_arrays({self.names}, {self.names}), record.fields, (key, name, t) -> t)"""
        aligned = f"IF(map_keys(record.fields) = {self.names}, record.fields, {merged})"
        unknown_keys = f"slice(map_keys(texts), {len(self.fields) + 1}, size(texts))"
        struct_expr = (
            f"named_struct('_texts', map_values(texts), '_unknown', {unknown_keys})"
        )
        return f"inline(transform(array({aligned}), texts -> {struct_expr}))"

    def _typed_arrays(self) -> str:
        array_exprs = {}
        for array_col, (rules, indexes) in self.groups.items():
            raw_values = ", ".join(f"_texts[{index}]" for index in indexes)
            key = f"array({literals(self.fields[index].name for index in indexes)})[n]"
            array_exprs[array_col] = (
                f"transform(array({raw_values}), (t, n) -> {rules.value('t', key)})"
            )
        return project_once(**array_exprs)

    def _faults(self) -> str:
        failed_indexes = ", ".join(
            f"""filter(array({literals(indexes)}),
                       (i, n) -> {array_col}[n] IS NULL AND {rules.is_filled("_texts[i]")})"""
            for array_col, (rules, indexes) in self.groups.items()
        )
        errors = [self._bad_values(), *self._null_keys()]
        if self.strict:
            errors.append(self._unknown_fields())
        return let(
            "failed", f"concat({failed_indexes})", f"concat({', '.join(errors)})"
        )

    def _bad_values(self) -> str:
        name = f"{self.names}[i]"
        is_nested = json.is_nested("_texts[i]", name, "quoted")
        is_string = f"array({', '.join(str(field.type == 'string') for field in self.fields)})[i]"
        reason = f"IF({is_string} AND NOT {is_nested}, 'too_long', 'bad_type')"
        reported_indexes = (
            "failed" if self.strict else f"filter(failed, i -> NOT {is_nested})"
        )
        return f"transform({reported_indexes}, i -> {_field_error_expr(name, reason, '_texts[i]')})"

    def _null_keys(self) -> list[str]:
        return [
            f"""IF({self.values[index]} IS NULL AND NOT array_contains(failed, {index}),
                   array({error_expr(literal(field.name), literal("null_key"), "NULL")}), array())"""
            for index, field in enumerate(self.fields)
            if field.required
        ]

    def _unknown_fields(self) -> str:
        error = _field_error_expr(
            "key", literal("unknown_field"), f"_texts[{len(self.fields)} + n]"
        )
        return f"""filter(transform(_unknown, (key, n) -> {error}),
                          found -> found.column_name NOT IN ({literals(STAMPED_COLUMNS)}))"""


def _field_error_expr(key: str, reason: str, text: str) -> str:
    """Return SQL for an error whose value is the cleaned text, or null for an array or object."""
    reported_value = let(
        "t", text, f"IF({json.is_nested('t', key, 'quoted')}, NULL, {clean('t')})"
    )
    return error_expr(key, reason, reported_value)
