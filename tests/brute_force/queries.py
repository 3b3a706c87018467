"""Expected results, with one function named after each query. Rows may contain extra keys."""

import re
from collections import Counter
from datetime import date, datetime, time, timedelta

from tests.brute_force import values as v
from tests.brute_force.chain import (
    COMBO_COMPONENTS_TABLE,
    DETAILS,
    HEADERS,
    LINES,
    extract_records,
)
from tillhouse.schema import Table
from tillhouse.tables import (
    DETAIL_TABLES,
    LIST_TABLES,
    ORDER_LINES,
    ORDERS,
    STORED_TABLES,
)

NIGHT = date(2023, 9, 12)
BACKFILL = (date(2023, 9, 9), date(2023, 9, 11))
STAFF_WINDOW = (date(2023, 1, 1), date(2024, 1, 1))
_WITH_OUTLET = (HEADERS, "products", "products_combo", "products_group")
_REQUEST = ("outlet_name", "entity", "run_at", "record_id")


def snapshot_status(chain):
    for s in chain.snapshots:
        yield {
            "outlet_name": s.outlet,
            "entity": s.entity,
            "run_at": s.run_at,
            "start_date": s.start,
            "end_date": s.end,
            "pulls": len(s.pulls),
            "failed_pulls": s.pulls.count(None),
            "whole": s.whole,
            "records": len(s.records) if s.whole else None,
        }


def _get_raw_id(found):
    value = found["record"].get("id")
    return str(value) if isinstance(value, str) or v.is_integer(value) else None


def scan_paged_list(chain):
    for snapshot in chain.snapshots:
        for entry in snapshot.records if snapshot.whole else []:
            yield entry | {
                "id": _get_raw_id(entry),
                "field_count": len(entry["record"]),
            }


def scan_date_window(chain):
    for s in chain.whole("order"):
        overlaps = s.start and s.end and s.start <= BACKFILL[1] and s.end >= BACKFILL[0]
        for entry in s.records if overlaps else []:
            order_ts = v.conform(entry["record"], ORDERS)[0]["order_date"]
            if v.to_date(order_ts) in v.days(*BACKFILL):
                yield entry | {
                    "id": v.as_text(entry["record"].get("id")),
                    "order_date": order_ts,
                }


def scan_detail_by_id(chain):
    list_rows = [
        row | {"record_id": v.number(row["id"])} for row in scan_paged_list(chain)
    ]
    attempts = v.group_by(chain.documents, *_REQUEST)
    for key, (row, *_) in v.group_by(list_rows, *_REQUEST).items():
        if row["entity"] in DETAIL_TABLES and row["record_id"] is not None:
            document = chain.newest.get(key)
            yield row | {
                "attempts": len(attempts.get(key, [])),
                "response_id": document and document["response_id"],
                "field_count": document and len(document["record"]),
                "state": (
                    "found" if document else "failed" if key in attempts else "missing"
                ),
            }


def land_responses(chain):
    for source, data_type, rows in (
        ("list", list, chain.pages),
        ("detail", dict, chain.documents),
    ):
        for row in rows:
            body = row["body"]
            state = "no_data" if v.extract_data(body, data_type) is None else "data"
            state = "malformed" if v.parse_json(body) is v.INVALID_JSON else state
            yield row | {
                "source": source,
                "business_date": v.business_date(row["run_at"]),
                "body_length": None if body is None else len(body),
                "state": "absent" if body is None else state,
            }


def load_orders(chain):
    return chain.listed("order")


def load_products(chain):
    return chain.listed("product")


def load_combos(chain):
    return chain.listed("combo")


def load_order_details(chain):
    return chain.details("order", load_orders(chain))


def load_product_details(chain):
    return chain.details("product", load_products(chain))


def load_combo_details(chain):
    return chain.details("combo", load_combos(chain))


def load_order_lines(chain):
    return chain.lines(load_order_details(chain))


def load_combo_components(chain):
    return chain.components(load_combo_details(chain))


def _unpivot_fields(rows):
    keys = {key for row in rows for key in row["texts"]} - {"outlet_name", "timestamp"}
    return [
        row | {"field": key, "value": row["texts"].get(key)}
        for row in rows
        for key in keys
    ]


def _get_latest_staff(chain):
    snapshots = chain.latest("staff", lambda s: (s.start, s.end) == STAFF_WINDOW)
    return [row for snapshot in snapshots.values() for row in snapshot.rows]


def load_product_groups(chain):
    return _unpivot_fields(chain.listed("group"))


def load_staff(chain):
    return _unpivot_fields(_get_latest_staff(chain))


def unnest_product_variants(chain):
    variant_schema = Table(
        "size",
        "id bigint, name string, sku string, sell_price decimal(18,2), stock_qty decimal(18,2)",
    )
    for snapshot in chain.latest("product").values():
        for product in snapshot.by_id.values():
            for pos, element in v.enumerate_objects(product["record"].get("variants")):
                variant = v.conform(
                    v.extract_scalar_fields(element, variant_schema), variant_schema
                )[0]
                yield variant | {
                    "outlet_name": snapshot.outlet,
                    "product_id": product["id"],
                    "variant_pos": pos,
                    "variant_id": variant["id"],
                    "variant_name": variant["name"],
                }


def json_repair_notes(chain):
    for row in chain.table(DETAILS):
        outcome, elements = v.repair(row["orderitems"])
        notes = [element.get("note") for _, element in v.enumerate_objects(elements)]
        joined_notes = "|".join(
            note for note in notes if note and isinstance(note, str)
        )
        count, joined_notes = (
            (None, None) if elements is None else (len(elements), joined_notes)
        )
        yield {
            "id": row["id"],
            "outcome": outcome,
            "element_count": count,
            "notes": joined_notes,
        }


def _get_details_with_outlet(chain):
    outlets = {int(row["id"]): row["outlet_name"] for row in chain.table(HEADERS)}
    details = (
        row | {"outlet_name": outlets.get(row["id"])} for row in chain.table(DETAILS)
    )
    return [row for row in details if row["outlet_name"] is not None]


def order_items(chain):
    details_in_window = (
        row
        for row in _get_details_with_outlet(chain)
        if row["order_date"] in v.days(*BACKFILL)
    )
    lines = [
        line
        for row in details_in_window
        for line in v.extract_valid_order_lines(v.repair(row["orderitems"])[1])
    ]
    return [group[0] for group in v.group_by(lines, "id").values() if len(group) == 1]


def combo_items(chain):
    combo_ids = {row["id"] for row in chain.table("products_combo")} - {None}
    combos = (
        row for row in chain.table("products_combo_detail") if row["id"] in combo_ids
    )
    return [
        component
        for row in combos
        for component in v.components(v.parse_stored_items(row["items"]))
    ]


def sink_append(chain):
    return chain.table("products") + load_products(chain)


def sink_insert_select(chain):
    return chain.table(COMBO_COMPONENTS_TABLE) + combo_items(chain)


def upsert_orders(chain):
    stored = {row["id"]: row | {"action": "kept"} for row in chain.table(HEADERS)}
    merged = dict(stored)
    for (key,), versions in v.group_by(load_orders(chain), "id").items():
        sorted_versions = sorted(versions, key=lambda row: row["outlet_name"])
        latest = max(sorted_versions, key=lambda row: row["run_at"])
        merged[key] = latest | {"action": "updated" if key in stored else "inserted"}
    return merged.values()


def _list_catalog_rows(tables):
    return [
        {
            "table_name": name,
            "outlet_name": row["outlet_name"] if name in _WITH_OUTLET else None,
            "id": v.as_text(row["id"]),
            "name": row.get("name", row.get("product_name")),
            "sell_price": row.get("sell_price"),
            "timestamp": row.get("timestamp"),
        }
        for name, rows in tables.items()
        for row in rows
    ]


def _count_rows_and_ids(rows):
    return {
        "row_count": len(rows),
        "distinct_ids": len({row["id"] for row in rows} - {None}),
    }


def _run_nightly_refresh(chain):
    return chain.refresh_orders(
        chain.refresh_catalog(chain.stored(), NIGHT), NIGHT, NIGHT
    )


def daily_refresh(chain):
    sum_columns = {
        HEADERS: "total_amount",
        DETAILS: "total_amount",
        LINES: "amount",
        COMBO_COMPONENTS_TABLE: "qty",
    }
    for name, rows in _run_nightly_refresh(chain).items():
        refreshed_count = sum(v.to_date(row.get("timestamp")) == NIGHT for row in rows)
        yield _count_rows_and_ids(rows) | {
            "table_name": name,
            "stamped_rows": (
                None if name in (LINES, COMBO_COMPONENTS_TABLE) else refreshed_count
            ),
            "total": v.total(
                row.get(sum_columns.get(name, "sell_price")) for row in rows
            ),
        }


def _get_catalog_tables(chain):
    return {
        name: rows
        for name, rows in chain.stored().items()
        if name.startswith("products")
    }


def refresh_catalog(chain):
    return _list_catalog_rows(chain.refresh_catalog(_get_catalog_tables(chain), NIGHT))


def truncate_reload(chain):
    return _list_catalog_rows(
        chain.refresh_catalog(dict.fromkeys(_get_catalog_tables(chain), []), NIGHT)
    )


def _compute_line_totals(lines):
    return {
        "line_count": len(lines),
        "line_amount": v.total(line["amount"] for line in lines),
    }


def refresh_orders_daily(chain):
    tables = chain.refresh_orders(chain.stored(), NIGHT, NIGHT)
    detail_ids = {row["id"] for row in tables[DETAILS]}
    lines = v.group_by(tables[LINES], "sales_order_id")
    for row in tables[HEADERS]:
        has_detail = v.number(row["id"]) in detail_ids
        yield row | _compute_line_totals(lines.get((row["id"],), [])) | {
            "has_detail": has_detail
        }


def backfill_orders(chain):
    tables = chain.refresh_orders(chain.stored(), *BACKFILL)
    headers = {row["id"]: row for row in tables[HEADERS]}
    for line in tables[LINES]:
        header = headers.get(line["sales_order_id"], {})
        yield line | {
            name: header.get(name)
            for name in ("outlet_name", "order_date", "timestamp")
        }


def resume_stopped_backfill(chain):
    tables = chain.refresh_orders(chain.stored(), *BACKFILL)
    outlets = {v.number(row["id"]): row["outlet_name"] for row in tables[HEADERS]}
    line_counts = Counter(row["sales_order_id"] for row in tables[LINES])
    for row in tables[DETAILS]:
        yield row | {
            "outlet_name": outlets.get(row["id"]),
            "line_count": line_counts[str(row["id"])],
        }


def reload_all_outlets(chain):
    tables = _run_nightly_refresh(chain)
    del tables["products_group"]

    def keep_rows(name, column, allowed_values):
        tables[name] = [
            row for row in tables[name] if row[column] in allowed_values - {None}
        ]

    def drop_rows(name, column, excluded_values):
        tables[name] = [
            row for row in tables[name] if row[column] not in excluded_values
        ]

    for name in ("products", "products_combo"):
        keep_rows(name, "outlet_name", chain.outlets)
        keep_rows(f"{name}_detail", "id", {row["id"] for row in tables[name]})
    keep_rows(
        COMBO_COMPONENTS_TABLE,
        "product_combo_id",
        {row["id"] for row in tables["products_combo"]},
    )
    daily_headers = [
        row for row in tables[HEADERS] if v.to_date(row["order_date"]) == NIGHT
    ]
    inactive_outlet_order_ids = {
        row["id"] for row in daily_headers if row["outlet_name"] not in chain.outlets
    }
    drop_rows(HEADERS, "id", inactive_outlet_order_ids)
    drop_rows(LINES, "sales_order_id", inactive_outlet_order_ids)
    daily_detail_ids = {
        row["id"] for row in tables[DETAILS] if row["order_date"] == NIGHT
    }
    orphan_ids = daily_detail_ids - {v.number(row["id"]) for row in tables[HEADERS]}
    drop_rows(DETAILS, "id", orphan_ids | set(map(v.number, inactive_outlet_order_ids)))

    rows = [
        row | {"outlet_name": row["outlet_name"] or ""}
        for row in _list_catalog_rows(tables)
    ]
    for group in v.group_by(rows, "table_name", "outlet_name").values():
        latest_ts = max(filter(None, (row["timestamp"] for row in group)), default=None)
        yield group[0] | _count_rows_and_ids(group) | {"last_stamp": latest_ts}


def _get_all_records(chain):
    list_records = [
        entry | {"source": "list"} for entry in extract_records(chain.pages)
    ]
    return list_records + [document | {"source": "detail"} for document in chain.usable]


def _get_target_table(found):
    return (LIST_TABLES if found["source"] == "list" else DETAIL_TABLES).get(
        found["entity"]
    )


def _explode_fields(records):
    for entry in records:
        for field, raw in entry["record"].items():
            yield entry | {"field": field, "raw": raw}


def reject_invalid_rows(chain):
    for entry in filter(_get_target_table, _get_all_records(chain)):
        for column, reason, value in v.conform(
            entry["record"], _get_target_table(entry)
        )[1]:
            yield entry | {"column_name": column, "reason": reason, "value": value}


def schema_drift(chain):
    json_types = {
        str: "string",
        bool: "boolean",
        type(None): "null",
        list: "array",
        dict: "object",
    }
    fields = _explode_fields(_get_all_records(chain))
    typed_fields = (
        row | {"json_type": json_types.get(type(row["raw"]), "number")}
        for row in fields
    )
    for rows in v.group_by(
        typed_fields, "source", "entity", "field", "json_type"
    ).values():
        target = _get_target_table(rows[0])
        yield rows[0] | {
            "records": len(rows),
            "outlets": len({row["outlet_name"] for row in rows}),
            "first_run": min(row["run_at"] for row in rows),
            "last_run": max(row["run_at"] for row in rows),
            "declared": target and rows[0]["field"] in target.columns,
        }


def _get_legacy_cleaned_values(chain):
    string_fields = (
        row for row in _explode_fields(chain.usable) if isinstance(row["raw"], str)
    )
    return [row | {"value": v.legacy_clean(row["raw"])} for row in string_fields]


def clean_table_exact(chain):
    return [
        row for row in _get_legacy_cleaned_values(chain) if row["value"] != row["raw"]
    ]


def cleaning_damage(chain):
    for rows in v.group_by(
        _get_legacy_cleaned_values(chain), "entity", "field"
    ).values():
        if mismatches := [row for row in rows if row["value"] != v.clean(row["raw"])]:
            yield rows[0] | {
                "value_count": len(rows),
                "differing": len(mismatches),
                "outlets": len({row["outlet_name"] for row in mismatches}),
                "example": min(row["raw"] for row in mismatches),
            }


def _get_stored_orders_in_window(chain, snapshot):
    outlet_orders = (
        row for row in chain.table(HEADERS) if row["outlet_name"] == snapshot.outlet
    )
    return [
        row for row in outlet_orders if v.to_date(row["order_date"]) in snapshot.days
    ]


def duplicate_keys(chain):
    for key in ("id", "order_no"):
        stored_counts = Counter(row[key] for row in chain.table(HEADERS))
        for snapshot in chain.whole("order"):
            replaced_counts = Counter(
                row[key] for row in _get_stored_orders_in_window(chain, snapshot)
            )
            for (value,), rows in v.group_by(snapshot.valid, key).items():
                counts = {
                    "batch_rows": len(rows),
                    "stored_rows": stored_counts[value] - replaced_counts[value],
                }
                if sum(counts.values()) > 1:
                    yield rows[0] | counts | {"key_name": key, "key_value": value}


def _classify_change(old, new):
    return "added" if not old else "removed" if not new else "changed"


def backfill_changes(chain):
    compare_columns = ("order_no", "order_date", "status", "total_amount")
    for snapshot in chain.latest(
        "order", lambda s: (s.start, s.end) == BACKFILL
    ).values():
        stored = {
            row["id"]: row for row in _get_stored_orders_in_window(chain, snapshot)
        }
        for key in stored.keys() | snapshot.by_id.keys():
            old = stored.get(key, {})
            new = snapshot.by_id.get(key, {})
            if not (
                old
                and new
                and v.select_columns(old, *compare_columns)
                == v.select_columns(new, *compare_columns)
            ):
                yield (old | new) | {
                    "change": _classify_change(old, new),
                    "old_total": old.get("total_amount"),
                    "new_total": new.get("total_amount"),
                }


def late_order_changes(chain):
    snapshot_days = [
        {"key": (s.outlet, day), "s": s} for s in chain.whole("order") for day in s.days
    ]
    for ((outlet, day),), group in v.group_by(snapshot_days, "key").items():
        if len(group) > 1:
            snapshot_pair = group[0]["s"], group[-1]["s"]
            first, last = (
                {row["id"]: row["total_amount"] for row in s.on(day)}
                for s in snapshot_pair
            )
            yield {
                "outlet_name": outlet,
                "order_day": day,
                "first_run": snapshot_pair[0].run_at,
                "last_run": snapshot_pair[1].run_at,
                "first_orders": len(first),
                "last_orders": len(last),
                "added": len(last.keys() - first.keys()),
                "dropped": len(first.keys() - last.keys()),
                "repriced": sum(
                    first[key] != last[key] for key in first.keys() & last.keys()
                ),
                "amount_change": (v.total(last.values()) or 0)
                - (v.total(first.values()) or 0),
            }


def load_gaps(chain):
    covered_days = chain.latest_per_day()
    for outlet in chain.outlets:
        outlet_snapshots = (
            s for s in chain.snapshots if (s.outlet, s.entity) == (outlet, "order")
        )
        failed_snapshots = [
            snapshot for snapshot in outlet_snapshots if not snapshot.whole
        ]
        gaps = [[]]
        for day in v.days(date(2023, 9, 9), date(2023, 9, 24)):
            if (outlet, day) in covered_days:
                gaps.append([])
            else:
                gaps[-1].append(day)
        for days in filter(None, gaps):
            yield {
                "outlet_name": outlet,
                "start_date": days[0],
                "end_date": days[-1],
                "days": len(days),
                "failed_snapshots": sum(
                    not set(days).isdisjoint(s.days) for s in failed_snapshots
                ),
            }


def catalog_changes(chain):
    compare_columns = ("name", "sku", "klasifikasi", "sell_price")
    for outlet, snapshot in chain.latest("product").items():
        outlet_products = [
            row for row in chain.table("products") if row["outlet_name"] == outlet
        ]
        for key in ({row["id"] for row in outlet_products} | snapshot.by_id.keys()) - {
            None
        }:
            old, new = [
                row for row in outlet_products if row["id"] == key
            ], snapshot.by_id.get(key, {})
            if not (
                new
                and any(
                    v.select_columns(row, *compare_columns)
                    == v.select_columns(new, *compare_columns)
                    for row in old
                )
            ):
                prices = [
                    row["sell_price"] for row in old if row["sell_price"] is not None
                ]
                yield {
                    "outlet_name": outlet,
                    "id": key,
                    "change": _classify_change(old, new),
                    "old_price": max(prices, default=None),
                    "new_price": new.get("sell_price"),
                    "new_name": new.get("name"),
                }


def product_price_history(chain):
    periods, open_periods = [], {}
    for snapshot in chain.whole("product"):
        previous = open_periods.get(snapshot.outlet, {})
        current = {}
        for row in snapshot.by_id.values():
            version = (row["id"], row["name"], row["sell_price"])
            new_period = row | {"valid_from": row["run_at"], "valid_to": None}
            current[version] = previous.get(version, new_period)
            if version not in previous:
                periods.append(current[version])
        for version in previous.keys() - current.keys():
            previous[version]["valid_to"] = snapshot.run_at
        open_periods[snapshot.outlet] = current
    return periods


def outlet_daily_sales(chain):
    for (outlet, day), snapshot in chain.latest_per_day().items():
        if lines := chain.lines(chain.details("order", snapshot.on(day))):
            yield {
                "outlet_name": outlet,
                "order_day": day,
                "orders": len({line["record_id"] for line in lines}),
                "line_count": len(lines),
                "qty": v.total(line["qty"] for line in lines),
                "amount": v.total(line["amount"] for line in lines),
            }


def staff_sales(chain):
    staff_lookup = {
        (row["outlet_name"], row["id"]): row["texts"]
        for row in _get_latest_staff(chain)
    }
    staff_orders = (
        row for row in _get_details_with_outlet(chain) if row["serve_by_id"] is not None
    )
    for (outlet, staff_id), rows in v.group_by(
        staff_orders, "outlet_name", "serve_by_id"
    ).items():
        staff_member = staff_lookup.get((outlet, str(staff_id)), {})
        yield rows[0] | {
            "staff_name": staff_member.get("name"),
            "role_name": staff_member.get("role_name"),
            "orders": len(rows),
            "amount": sum(row["total_amount"] or 0 for row in rows),
            "discount": sum(row["discount_amount"] or 0 for row in rows),
        }


def customer_identities(chain):
    rows = [row for row in chain.table(DETAILS) if row["customer_id"] is not None]
    connected_components = {}
    for row in rows:
        email = (row["customer_email"] or "").strip(" ").lower()
        phone = re.sub("[^0-9]", "", row["customer_phone"] or "")
        identifiers = (
            [row["customer_id"]]
            + [email] * ("@" in email)
            + [phone] * (len(phone) >= 6)
        )
        component = set(identifiers).union(
            *(connected_components.get(key, ()) for key in identifiers)
        )
        connected_components |= dict.fromkeys(component, component)
    order_counts = Counter(row["customer_id"] for row in rows)
    for customer_id in order_counts:
        linked_ids = connected_components[customer_id] & order_counts.keys()
        yield {
            "customer_id": customer_id,
            "identity_id": min(linked_ids),
            "accounts": len(linked_ids),
            "orders": sum(order_counts[linked_id] for linked_id in linked_ids),
        }


def refresh_orders_stream(chain):
    for (_, day), snapshot in chain.latest_per_day().items():
        for header in snapshot.on(day):
            details = chain.details("order", [header])
            totals = _compute_line_totals(chain.lines(details))
            yield header | totals | {"order_day": day, "has_detail": bool(details)}


def refresh_catalog_stream(chain):
    for entity in ("product", "combo"):
        for snapshot in chain.latest(entity).values():
            yield from (row | {"entity": entity} for row in snapshot.rows)


def _get_latest_orders(chain):
    orders = (document for document in chain.usable if document["entity"] == "order")
    sorted_orders = sorted(orders, key=lambda document: document["run_at"])
    return [
        versions[-1]
        for versions in v.group_by(sorted_orders, "outlet_name", "record_id").values()
    ]


def stream_order_lines(chain):
    return chain.lines(_get_latest_orders(chain))


def stream_hourly_sales(chain):
    sales = []
    for document in _get_latest_orders(chain):
        row = v.conform(document["record"], DETAIL_TABLES["order"])[0]
        if row["order_date"] and re.match(
            "([01][0-9]|2[0-3]):", row["order_time"] or ""
        ):
            hour = datetime.combine(row["order_date"], time(int(row["order_time"][:2])))
            sales.append(
                row | {"outlet_name": document["outlet_name"], "hour_start": hour}
            )
    for rows in v.group_by(sales, "outlet_name", "hour_start").values():
        yield rows[0] | {
            "orders": len(rows),
            "amount": sum(r["total_amount"] or 0 for r in rows),
        }


def stream_missing_details(chain):
    list_rows = [
        row | {"record_id": v.number(_get_raw_id(row))}
        for row in extract_records(chain.pages)
    ]
    details_by_key = v.group_by(chain.usable, *_REQUEST)
    for key, rows in v.group_by(list_rows, *_REQUEST).items():
        if rows[0]["entity"] == "order" and rows[0]["record_id"] is not None:
            listed_at = min(row["landed_at"] for row in rows)
            detail_at = min(
                (row["landed_at"] for row in details_by_key.get(key, [])), default=None
            )
            if detail_at is None or detail_at - listed_at > timedelta(hours=1):
                state = "late" if detail_at else "missing"
                yield rows[0] | {
                    "listed_at": listed_at,
                    "detail_at": detail_at,
                    "state": state,
                }


def stream_fetch_health(chain):
    def get_window_start(ts):
        return ts.replace(minute=ts.minute // 10 * 10, second=0, microsecond=0)

    windowed_rows = (
        row | {"window_start": get_window_start(row["landed_at"])}
        for row in chain.documents
    )
    for rows in v.group_by(windowed_rows, "entity", "window_start").values():
        max_delay = max(row["landed_at"] - row["run_at"] for row in rows)
        yield rows[0] | {
            "responses": len(rows),
            "failures": sum(row["record"] is None for row in rows),
            "throttled": sum(row["http_status"] == 429 for row in rows),
            "max_delay_seconds": max_delay // timedelta(seconds=1),
        }


def _get_listed_orders(chain):
    return [
        entry for entry in extract_records(chain.pages) if entry["entity"] == "order"
    ]


def _stringify_scalar_fields(record, table):
    scalar_fields = v.extract_scalar_fields(record, table)
    return {name: v.as_text(scalar_fields.get(name)) for name in table.columns}


def records_to_rows(chain):
    return [
        entry | _stringify_scalar_fields(entry["record"], ORDERS)
        for entry in _get_listed_orders(chain)
    ]


def clean_to_text(chain):
    for row in _explode_fields(extract_records(chain.pages)):
        yield row | {"text": v.as_text(row["raw"]), "nested": v.is_nested(row["raw"])}


def clean_table(chain):
    for row in clean_to_text(chain):
        value, nested_json = (
            (None, row["text"]) if row["nested"] else (v.clean(row["raw"]), None)
        )
        yield row | {"value": value, "nested_json": nested_json}


def conform_to_schema(chain):
    for entry in _get_listed_orders(chain):
        row, errors = v.conform(entry["record"], ORDERS)
        yield entry | row | {"valid": not errors}


def _add_id_and_timestamp(records):
    for entry in records:
        record_id = v.as_text(entry["record"].get("id"))
        yield entry | {
            "id": record_id,
            "timestamp": v.to_load_timestamp(entry["run_at"]),
        }


def stamp_list_rows(chain):
    return _add_id_and_timestamp(extract_records(chain.pages))


def stamp_detail_rows(chain):
    return _add_id_and_timestamp(chain.usable)


def _get_values_changed_by_rule(chain, rule, with_nested=False):
    for row in _explode_fields(chain.usable):
        if row["raw"] is not None and (with_nested or not v.is_nested(row["raw"])):
            raw = v.as_text(row["raw"])
            if rule(raw) != raw:
                yield row | {"raw": raw, "value": rule(raw)}


def clean_currency(chain):
    return _get_values_changed_by_rule(
        chain,
        lambda t: re.sub("IDR ", "", re.sub(r"\.", "", t)) if "IDR" in t else t,
        True,
    )


def clean_nested_quotes(chain):
    return _get_values_changed_by_rule(
        chain, lambda t: t.translate({34: None, 39: 34}) if "{" in t else t
    )


def clean_zero_cents(chain):
    return _get_values_changed_by_rule(
        chain, lambda t: t if "{" in t else re.sub(r"\.00", "", t), True
    )


def clean_zero_datetime(chain):
    return _get_values_changed_by_rule(
        chain, lambda t: re.sub("0000-00-00 00:00:00", "1999-01-01 12:00:00", t), True
    )


def clean_null_tokens(chain):
    return _get_values_changed_by_rule(
        chain, lambda t: None if t in ("None", "''") else t
    )


def clean_boolean_flags(chain):
    return _get_values_changed_by_rule(
        chain, lambda t: {"true": "1", "false": "0"}.get(t.lower(), t)
    )


def json_scalar_fields(chain):
    for document in chain.usable:
        elements = (
            document["record"].get("orderitems")
            if document["entity"] == "order"
            else None
        )
        for pos, element in v.enumerate_objects(elements):
            yield document | _stringify_scalar_fields(element, ORDER_LINES) | {
                "pos": pos
            }


def empty_to_null(chain):
    for line in json_scalar_fields(chain):
        yield {name: None if value == "" else value for name, value in line.items()}


def _convert_or_null(text, declared):
    value = v.convert(text, declared)
    return None if value is v.CONVERSION_FAILED else value


def strip_thousands(chain):
    for line in json_scalar_fields(chain):
        digits = {
            name: (line[name] or "").replace(".", "") for name in ("famount", "fprice")
        }
        yield line | {
            f"{name}_value": _convert_or_null(digits[name], "decimal(18,2)")
            for name in digits
        }


def zero_datetime_to_null(chain):
    for line in json_scalar_fields(chain):
        yield line | {
            "modified_at": _convert_or_null(line["modified_time"], "timestamp_ntz")
        }


def unnest_json_array(chain):
    for row in chain.table(DETAILS):
        for pos, element in enumerate(v.repair(row["orderitems"])[1] or []):
            yield {"id": row["id"], "pos": pos, "element": v.dump(element)}


def unnest_json_two_levels(chain):
    for row in chain.table("products_combo_detail"):
        for group in v.members(v.parse_stored_items(row["items"])):
            yield from (
                {"id": row["id"], "element": v.dump(item)} for item in v.members(group)
            )


def credit_receivables(chain):
    outlets = {v.number(row["id"]): row["outlet_name"] for row in chain.table(HEADERS)}
    payment_schema = Table("payment", "payment_date date, amount decimal(18,2)")
    for order in chain.table(DETAILS):
        if str(order["is_credit"]).lower() not in ("1", "true"):
            continue
        if (order["order_date"] or NIGHT) > NIGHT:
            continue
        raw_payments = v.parse_json(order["creditpayments"])
        payments = (
            v.conform(element, payment_schema)[0]
            for _, element in v.enumerate_objects(raw_payments)
        )
        paid_amounts = [
            p["amount"]
            for p in payments
            if None not in p.values() and p["payment_date"] <= NIGHT
        ]
        balance = (
            None
            if order["total_amount"] is None
            else order["total_amount"] - sum(paid_amounts)
        )
        due_date = order["payment_due_date"] if (balance or 0) > 0 else None
        yield order | {
            "outlet_name": outlets.get(order["id"]),
            "readable": isinstance(raw_payments, list),
            "instalments": len(paid_amounts),
            "paid": sum(paid_amounts),
            "balance": balance,
            "days_overdue": due_date and max(0, (NIGHT - due_date).days),
        }


def _profile_published_column(table_name, column, values, width=None, is_key=False):
    profiled_values = [
        value for value in values if value is not None and not isinstance(value, bool)
    ]
    timestamps = [
        datetime.fromisoformat(str(value))
        for value in profiled_values
        if isinstance(value, date)
    ]
    numeric_values = (
        []
        if timestamps
        else [len(x) if isinstance(x, str) else x for x in profiled_values]
    )
    return {
        "table_name": table_name,
        "column_name": column,
        "width": width,
        "is_key": is_key,
        "row_count": len(values),
        "null_count": values.count(None),
        "total": v.total(numeric_values),
        "latest": max(timestamps, default=None),
    }


def publish_to_database(chain):
    for table in STORED_TABLES:
        keys = {HEADERS: ("id", "order_no"), DETAILS: ("id",), LINES: ("id",)}.get(
            table.name, ()
        )
        length_limited_fields = [field for field in table.fields if field.width]
        rows = [
            row
            for row in chain.table(table.name)
            if all(
                len((row[f.name] or "").encode("utf-16-be")) <= 2 * f.width
                for f in length_limited_fields
            )
        ]
        key_counts = Counter(
            (key, str(row[key]).rstrip(" ")) for row in rows for key in keys
        )
        rows = [
            row
            for row in rows
            if all(key_counts[k, str(row[k]).rstrip(" ")] == 1 for k in keys)
        ]
        for f in table.fields:
            values = [row[f.name] for row in rows]
            yield _profile_published_column(
                table.name, f.name, values, f.width, f.name in keys
            )
    groups = [
        row for snapshot in chain.latest("group").values() for row in snapshot.rows
    ]
    groups = [
        row["texts"] | v.select_columns(row, "outlet_name", "timestamp")
        for row in groups
    ]
    for key in {"outlet_name", "timestamp"}.union(*groups):
        yield _profile_published_column(
            "products_group", key, [row.get(key) for row in groups]
        )
