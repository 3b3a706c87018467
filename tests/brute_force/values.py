"""Parsing, cleaning and type conversion of individual values and records."""

import json
import re
from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Context, Decimal

from tillhouse.tables import COMBO_COMPONENTS, ORDER_LINES

INVALID_JSON = object()
CONVERSION_FAILED = object()
_HIGH_PRECISION_CONTEXT = Context(prec=400, rounding=ROUND_HALF_UP)


def _reject_json_constant(constant):
    raise ValueError(constant)


def parse_json(text):
    try:
        return json.loads(
            text, parse_float=Decimal, parse_constant=_reject_json_constant
        )
    except (TypeError, ValueError):
        return INVALID_JSON


def dump(value):
    """Serialize a value as compact JSON with sorted keys and fixed-point decimals."""
    if isinstance(value, dict):
        return (
            "{"
            + ",".join(f"{dump(key)}:{dump(value[key])}" for key in sorted(value))
            + "}"
        )
    if isinstance(value, list):
        return "[" + ",".join(map(dump, value)) + "]"
    return (
        as_text(value)
        if isinstance(value, Decimal)
        else json.dumps(value, ensure_ascii=False)
    )


def extract_data(body, expected_type):
    parsed = parse_json(body)
    data = parsed.get("data") if isinstance(parsed, dict) else None
    return data if isinstance(data, expected_type) else None


def enumerate_objects(array):
    elements = enumerate(array if isinstance(array, list) else [])
    return [(pos, element) for pos, element in elements if isinstance(element, dict)]


def is_nested(value):
    return isinstance(value, list | dict)


def is_integer(value):
    return type(value) is int


def as_text(value):
    if value is None or isinstance(value, str):
        return value
    if isinstance(value, Decimal):
        return format(value.normalize(_HIGH_PRECISION_CONTEXT), "f")
    return dump(value)


def clean(value):
    text = as_text(value)
    if text in (None, "None", "''"):
        return None
    text = {"true": "1", "false": "0"}.get(text.lower(), text)
    if re.fullmatch(r"IDR -?[0-9][0-9.]*(,[0-9]+)?", text):
        text = text[4:].replace(".", "").replace(",", ".")
    if re.fullmatch(r"-?[0-9]+\.00", text):
        text = text[:-3]
    return "1999-01-01 12:00:00" if text == "0000-00-00 00:00:00" else text


def legacy_clean(text):
    if "IDR" in text:
        text = re.sub("IDR ", "", re.sub(r"\.", "", text))
    text = (
        text.translate({34: None, 39: 34}) if "{" in text else re.sub(r"\.00", "", text)
    )
    text = re.sub("0000-00-00 00:00:00", "1999-01-01 12:00:00", text)
    return None if text in ("None", "''") else text


def convert(text, declared_type):
    if text is None or declared_type == "string":
        return text
    base_type, *type_params = re.findall(r"\w+", declared_type)
    type_params = [int(param) for param in type_params]
    if base_type == "varchar":
        return text if len(text) <= type_params[0] else CONVERSION_FAILED
    if text == "":
        return None
    if base_type == "boolean":
        return {"1": True, "0": False}.get(text, CONVERSION_FAILED)
    if base_type in ("int", "bigint"):
        limit = 2 ** (31 if base_type == "int" else 63)
        is_valid = re.fullmatch("-?[0-9]+", text) and -limit <= int(text) < limit
        return int(text) if is_valid else CONVERSION_FAILED
    if base_type == "decimal":
        if not re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", text):
            return CONVERSION_FAILED
        rounded = Decimal(text).quantize(
            Decimal(10) ** -type_params[1], context=_HIGH_PRECISION_CONTEXT
        )
        return (
            rounded
            if abs(rounded) < 10 ** (type_params[0] - type_params[1])
            else CONVERSION_FAILED
        )
    if not re.fullmatch(
        r"\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):\d\d:\d\d)?", text, re.ASCII
    ):
        return CONVERSION_FAILED
    try:
        timestamp = datetime.fromisoformat(text)
    except ValueError:
        return CONVERSION_FAILED
    return timestamp.date() if base_type == "date" else timestamp


def number(text):
    value = convert(text, "bigint")
    return None if value is CONVERSION_FAILED else value


def conform(record, table):
    """Return the record as a typed row, plus its validation errors as (column, reason, value)."""
    row, errors = {}, []
    for field in table.fields:
        if field.name in ("timestamp", "outlet_name"):
            continue
        raw = record.get(field.name)
        text = None if is_nested(raw) else clean(raw)
        if is_nested(raw):
            value = dump(raw) if field.declared == "string" else CONVERSION_FAILED
        else:
            value = convert(text, field.declared)
        if value is CONVERSION_FAILED:
            too_long = field.type == "string" and text is not None
            errors.append((field.name, "too_long" if too_long else "bad_type", text))
        elif value is None and field.required:
            errors.append((field.name, "null_key", None))
        row[field.name] = None if value is CONVERSION_FAILED else value
    for key in record.keys() - row.keys() - {"timestamp", "outlet_name"}:
        text = None if is_nested(record[key]) else clean(record[key])
        errors.append((key, "unknown_field", text))
    return row, errors


def extract_scalar_fields(element, table):
    return {k: v for k, v in element.items() if k in table.columns and not is_nested(v)}


def extract_valid_order_lines(elements):
    """Return the valid lines of an order, each with its array index in ``pos``."""
    lines = []
    for pos, element in enumerate_objects(elements):
        record = extract_scalar_fields(element, ORDER_LINES) | {
            "products": element.get("products")
        }
        for key in ("famount", "fprice"):
            if record.get(key) is not None:
                record[key] = as_text(record[key]).replace(".", "")
        for key, null_token in (
            ("fdiscount", ""),
            ("modified_time", "0000-00-00 00:00:00"),
        ):
            if record.get(key) == null_token:
                record[key] = None
        row, errors = conform(record, ORDER_LINES)
        if not errors:
            lines.append(row | {"pos": pos})
    return lines


def members(value):
    return (
        list(value.values())
        if isinstance(value, dict)
        else value if is_nested(value) else []
    )


def components(items):
    records = [
        record
        for group in members(items)
        for record in members(group)
        if isinstance(record, dict)
    ]
    conformed = [
        conform(extract_scalar_fields(record, COMBO_COMPONENTS), COMBO_COMPONENTS)
        for record in records
    ]
    return [row for row, errors in conformed if not errors]


def parse_stored_items(text):
    parsed = parse_json(text)
    return (
        parse_json(re.sub("NULL|None", "null", text))
        if text and parsed is INVALID_JSON
        else parsed
    )


def repair(text):
    """Repair stored order line JSON and return the repair status and the parsed elements."""
    if text is None:
        return "absent", None
    repaired_text = text
    for pattern, replacement in (
        ("NULL", "null"),
        ('pedas""', 'pedas"'),
        (": p", ': "p'),
        ('pedas" ', "pedas "),
        ('panas""', 'panas"'),
        ("None", "null"),
        (": j", ': "j'),
        ('"note": n(?!ull)', '"note": "n'),
    ):
        repaired_text = re.sub(pattern, replacement, repaired_text)
    candidates = {
        "intact": text,
        "nulls": re.sub("NULL|None", "null", text),
        "notes": repaired_text,
    }
    for status, candidate in candidates.items():
        if isinstance(elements := parse_json(candidate), list):
            return status, elements
    return "broken", None


def business_date(timestamp):
    return (timestamp + timedelta(hours=7)).date()


def to_load_timestamp(run_at):
    return datetime.fromordinal(business_date(run_at).toordinal())


def to_date(value):
    return value.date() if isinstance(value, datetime) else value


def days(start_date, end_date):
    if start_date is None or end_date is None:
        return []
    return [
        start_date + timedelta(days=n) for n in range((end_date - start_date).days + 1)
    ]


def total(values):
    non_null_values = [value for value in values if value is not None]
    return sum(non_null_values) if non_null_values else None


def group_by(rows, *key_columns):
    groups = {}
    for row in rows:
        groups.setdefault(tuple(row[name] for name in key_columns), []).append(row)
    return groups


def select_columns(row, *names):
    return {name: row[name] for name in names}
