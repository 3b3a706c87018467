"""In-memory reference model of snapshots, loads and refreshes for one directory of tables."""

from collections import Counter
from functools import cache, cached_property
from itertools import count

import pyarrow.parquet as pq

from tests.brute_force import values as v
from tillhouse.tables import DETAIL_TABLES, LIST_TABLES, STORED_TABLES

HEADERS = "close_order"
DETAILS = "close_order_detail"
LINES = "close_order_detail_orderitem"
COMBO_COMPONENTS_TABLE = "products_combo_detail_items"


@cache
def _read_parquet_rows(path):
    return pq.read_table(path).to_pylist()


def _get_last_page_number(body):
    match v.parse_json(body):
        case {"data": list(), "links": {"next": _}, "meta": {"last_page": last_page}}:
            return last_page if v.is_integer(last_page) else None
    return None


def _get_complete_pull_pages(responses):
    sorted_pages = sorted(responses, key=lambda page: page["response_id"])
    valid_pages = {
        page["page_no"]: page
        for page in sorted_pages
        if _get_last_page_number(page["body"]) is not None
    }
    pages = []
    for page_no in count(1):
        if page_no not in valid_pages:
            return None
        pages.append(valid_pages[page_no])
        if page_no >= _get_last_page_number(valid_pages[page_no]["body"]):
            return pages


def extract_records(pages):
    return [
        page | {"pos": pos, "record": record}
        for page in sorted(pages, key=lambda page: page["response_id"])
        for pos, record in v.enumerate_objects(v.extract_data(page["body"], list))
    ]


def _get_ingestion_metadata(row):
    return v.select_columns(row, "outlet_name", "run_at", "response_id") | {
        "timestamp": v.to_load_timestamp(row["run_at"])
    }


def _filter_unique_rows(new_rows, existing_rows, *columns):
    counts = {
        name: Counter(row[name] for row in new_rows + existing_rows) for name in columns
    }
    return [
        row for row in new_rows if all(counts[name][row[name]] == 1 for name in columns)
    ]


class Snapshot:
    def __init__(self, key, responses):
        self.outlet, self.entity, self.run_at = key
        self.start = min(
            (r["start_date"] for r in responses if r["start_date"]), default=None
        )
        self.end = max(
            (r["end_date"] for r in responses if r["end_date"]), default=None
        )
        self.days = v.days(self.start, self.end)
        self.pulls = [
            _get_complete_pull_pages(pull)
            for pull in v.group_by(responses, "pull_id").values()
        ]
        self.whole = None not in self.pulls

    @cached_property
    def records(self):
        return extract_records([page for pull in self.pulls for page in pull])

    @cached_property
    def valid(self):
        rows = []
        for entry in self.records:
            if self.entity in LIST_TABLES:
                row, errors = v.conform(entry["record"], LIST_TABLES[self.entity])
            else:
                texts = {key: v.clean(value) for key, value in entry["record"].items()}
                row = {"texts": texts, "id": texts.get("id"), "name": texts.get("name")}
                errors = []
            if not errors:
                rows.append(
                    row
                    | _get_ingestion_metadata(entry)
                    | v.select_columns(entry, "pos", "record")
                )
        return rows

    @cached_property
    def rows(self):
        if self.entity != "order":
            return self.valid
        rows_in_window = (
            row for row in self.valid if v.to_date(row["order_date"]) in self.days
        )
        return list({row["id"]: row for row in rows_in_window}.values())

    @cached_property
    def by_id(self):
        return {row["id"]: row for row in self.rows if row["id"] is not None}

    def on(self, day):
        return [row for row in self.rows if row["order_date"].date() == day]


class Chain:
    def __init__(self, folder):
        self.folder = folder

    def table(self, name):
        return _read_parquet_rows(f"{self.folder}/{name}.parquet")

    def stored(self):
        return {table.name: self.table(table.name) for table in STORED_TABLES}

    @cached_property
    def outlets(self):
        return {row["outlet_name"] for row in self.table("outlets")}

    @cached_property
    def pages(self):
        return list(
            {row["response_id"]: row for row in self.table("list_pages")}.values()
        )

    @cached_property
    def documents(self):
        docs_by_id = {row["response_id"]: row for row in self.table("detail_docs")}
        return [
            docs_by_id[key]
            | {"pos": 0, "record": v.extract_data(docs_by_id[key]["body"], dict)}
            for key in sorted(docs_by_id)
        ]

    @cached_property
    def usable(self):
        return [
            document for document in self.documents if document["record"] is not None
        ]

    @cached_property
    def newest(self):
        attempts = v.group_by(
            self.usable, "outlet_name", "entity", "run_at", "record_id"
        )
        return {
            request_key: documents[-1] for request_key, documents in attempts.items()
        }

    @cached_property
    def snapshots(self):
        groups = v.group_by(self.pages, "outlet_name", "entity", "run_at")
        return [Snapshot(key, groups[key]) for key in sorted(groups)]

    def whole(self, entity):
        return [s for s in self.snapshots if s.whole and s.entity == entity]

    def latest(self, entity, predicate=lambda snapshot: True):
        return {s.outlet: s for s in self.whole(entity) if predicate(s)}

    def latest_per_day(self):
        return {(s.outlet, day): s for s in self.whole("order") for day in s.days}

    def listed(self, entity):
        return [row for snapshot in self.whole(entity) for row in snapshot.rows]

    def details(self, entity, list_rows):
        request_keys = {
            (row["outlet_name"], entity, row["run_at"], v.number(v.as_text(row["id"])))
            for row in list_rows
        }
        rows = []
        for document in filter(None, map(self.newest.get, request_keys)):
            row, errors = v.conform(document["record"], DETAIL_TABLES[entity])
            if not errors:
                rows.append(
                    row
                    | _get_ingestion_metadata(document)
                    | v.select_columns(document, "record_id", "record")
                )
        return rows

    def lines(self, details):
        return [
            line
            | v.select_columns(
                detail, "outlet_name", "run_at", "record_id", "response_id"
            )
            for detail in details
            for line in v.extract_valid_order_lines(detail["record"].get("orderitems"))
        ]

    def components(self, details):
        return [
            component | v.select_columns(detail, "outlet_name", "run_at", "record_id")
            for detail in details
            for component in v.components(detail["record"].get("items"))
        ]

    def refresh_orders(self, tables, start_date, end_date, outlet=None):
        snapshots = self.latest(
            "order",
            lambda s: (s.start, s.end) == (start_date, end_date)
            and outlet in (None, s.outlet),
        )
        deleted_ids = {
            row["id"]
            for row in tables[HEADERS]
            if row["outlet_name"] in snapshots
            and v.to_date(row["order_date"]) in v.days(start_date, end_date)
        }
        headers = [row for row in tables[HEADERS] if row["id"] not in deleted_ids]
        new_headers = _filter_unique_rows(
            [row for s in snapshots.values() for row in s.rows],
            headers,
            "id",
            "order_no",
        )
        affected_ids = deleted_ids | {row["id"] for row in new_headers}
        affected_numeric_ids = set(map(v.number, affected_ids))
        details = [
            row for row in tables[DETAILS] if row["id"] not in affected_numeric_ids
        ]
        lines = [
            row for row in tables[LINES] if row["sales_order_id"] not in affected_ids
        ]
        new_details = self.details("order", new_headers)
        return tables | {
            HEADERS: headers + new_headers,
            DETAILS: details + _filter_unique_rows(new_details, details, "id"),
            LINES: lines + _filter_unique_rows(self.lines(new_details), lines, "id"),
        }

    def refresh_catalog(self, tables, day):
        tables = {"products_group": []} | tables
        table_names = {
            "product": "products",
            "combo": "products_combo",
            "group": "products_group",
        }
        for entity, name in table_names.items():
            snapshots = self.latest(entity, lambda s: v.business_date(s.run_at) == day)
            new_rows = [row for snapshot in snapshots.values() for row in snapshot.rows]
            deleted_rows = [
                row for row in tables[name] if row["outlet_name"] in snapshots
            ]
            tables[name] = [
                row for row in tables[name] if row["outlet_name"] not in snapshots
            ] + new_rows
            if entity == "group":
                continue
            affected_ids = {row["id"] for row in deleted_rows + new_rows} - {None}
            details = self.details(entity, new_rows)
            retained_rows = [
                row for row in tables[f"{name}_detail"] if row["id"] not in affected_ids
            ]
            tables[f"{name}_detail"] = retained_rows + details
            if entity == "combo":
                retained_rows = [
                    row
                    for row in tables[COMBO_COMPONENTS_TABLE]
                    if row["product_combo_id"] not in affected_ids
                ]
                tables[COMBO_COMPONENTS_TABLE] = retained_rows + self.components(
                    details
                )
        return tables
