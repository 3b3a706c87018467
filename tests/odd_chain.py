"""Test data generator for a small outlet chain with frequent edge cases and malformed records.

All data is synthetic, including the names, the contact details and the deliberately corrupted
JSON. IDs are drawn from small ranges so that they collide across outlets, runs and tables.
"""

import json
import random
import re
from datetime import date, datetime, timedelta
from decimal import Decimal
from functools import partial
from itertools import count

from tillhouse.tables import (
    CATALOG_TABLES,
    COMBO_COMPONENTS,
    DETAIL_TABLES,
    LIST_TABLES,
    ORDER_LINES,
)

CONFIGURED_OUTLETS = ["flagship", "Flagship", "o'mall ${x}/é", "new"]
FETCHED_OUTLETS = [*CONFIGURED_OUTLETS[:3], "retired"]
STORED_OUTLETS = [*FETCHED_OUTLETS, "flagship", "flagship ", "", None]

_NIGHT = (date(2023, 9, 12),) * 2
_BACKFILL = (date(2023, 9, 9), date(2023, 9, 11))
_CATALOG_RUNS = [
    (datetime(2023, 9, day, hour), (None, None))
    for day, hour in ((11, 17), (12, 15), (12, 17), (18, 15))
]
_RUNS = {
    "order": [
        (datetime(2023, 9, 12, 15), _NIGHT),
        (datetime(2023, 9, 12, 16, 40, 0, 123456), _NIGHT),
        (datetime(2023, 9, 13, 17, 30), _BACKFILL),
        (datetime(2023, 9, 15, 3), _BACKFILL),
        (datetime(2023, 9, 16, 15), (date(2023, 9, 11), date(2023, 9, 14))),
        (datetime(2023, 9, 17, 15), (date(2023, 9, 17), date(2023, 9, 15))),
        (datetime(2023, 9, 18, 15), (None, date(2023, 9, 18))),
    ],
    "product": _CATALOG_RUNS,
    "combo": _CATALOG_RUNS,
    "group": _CATALOG_RUNS,
    "staff": [
        (datetime(2023, 9, 15, 2), (date(2023, 1, 1), date(2024, 1, 1))),
        (datetime(2023, 9, 16, 2), (date(2023, 1, 1), date(2024, 1, 1))),
        (datetime(2023, 9, 17, 2), (date(2023, 6, 1), date(2024, 1, 1))),
    ],
}

# "#...#" is a placeholder that is serialized verbatim as an unquoted JSON number.
EDGE_CASE_VALUES = [
    *(
        None,
        True,
        False,
        "TRUE",
        "False",
        "None",
        "''",
        "",
        " ",
        "none",
        "1",
        "0",
        7,
        -7,
    ),
    *(
        "12.00",
        "-3.00",
        "1.0000",
        "10.005",
        "12.00\n",
        " 12",
        "+5",
        "1e3",
        "1.",
        ".5",
        "١٢",
        "1.0",
    ),
    *(
        "IDR 12.500,50",
        "IDR -1.000,00",
        "IDR 5",
        "IDR5",
        "in IDR today. 1.00",
        "IDR 1,5,5",
    ),
    *(
        "#1.50#",
        "#2.0#",
        "#1e3#",
        "#25E-9#",
        "#12345678.5#",
        "#1234567890123456.785#",
        "#0.0005#",
    ),
    *(2**31, 2**63, "9" * 17, "9999999999999999.995", "x" * 51, "😀" * 50, "é" * 256),
    *(
        "2023-09-10",
        "2023-09-10 23:59:59",
        "2023-02-30",
        "2023-09-10T10:00:00",
        "2023-9-1",
    ),
    *(
        "0000-00-00 00:00:00",
        "0000-00-00",
        "0000-01-01",
        "2023-09-10 24:00:00",
        "1500-01-01",
    ),
    *(
        [],
        {},
        [1, "IDR 1"],
        {"b": "#1.10#", "a": [None]},
        "[1]",
        '{"it\'s": "1.00"}',
        'say "hi"\\',
    ),
]

EDGE_CASE_KEYS = ["Name", "role_name", "pos", "it's `a` ${b}", "", "_x", "select"]

INVALID_BODIES = [
    None,
    "",
    " ",
    "<html>",
    "null",
    "[]",
    "5",
    '{"error": 1}',
    '{"data": null}',
]

SHARED_EMAILS = [" A@x.test", "a@x.test ", "-", "", None]
SHARED_PHONES = ["000-111", "(000) 111", "12345", None]

_PAYMENT_JSON = '{"payment_date": "2023-09-12 23:00:00", "amount": "IDR 1,50"}'
CREDIT_PAYMENTS = [
    *(
        None,
        "[]",
        _PAYMENT_JSON,
        f"[{_PAYMENT_JSON}, None]",
        f"[{_PAYMENT_JSON}, {_PAYMENT_JSON}, 5, null]",
    ),
    '[{"payment_date": "2023-09-13", "amount": 1}, {"payment_date": "2023-09-01", "amount": -2.5}]',
    '[{"payment_date": "2023-02-30", "amount": 1}, {"payment_date": "2023-09-01", "amount": "x"}]',
]

LINE_NOTES = [
    *(
        '"ok"',
        '""',
        "None",
        "NULL",
        "5",
        '"5"',
        "true",
        '["x"]',
        '"level: pedas"',
        '"Nonesuch"',
    ),
    *(
        'pedas""',
        'panas""',
        'jangan pedas"',
        'pedas" sekali"',
        'nasi"',
        'it"s',
        "False",
    ),
]


def serialize_json(value, spaced=False):
    text = json.dumps(
        value, ensure_ascii=spaced, separators=None if spaced else (",", ":")
    )
    return re.sub('"#([^"#]+)#"', r"\1", text)


class EdgeCaseChain:
    def __init__(self, seed):
        self.random = random.Random(seed)
        self.serial = count(1)
        self.pages, self.documents = [], []

    def tables(self):
        for entity, runs in _RUNS.items():
            for run_at, window in runs:
                for outlet in FETCHED_OUTLETS:
                    run = {"outlet_name": outlet, "entity": entity, "run_at": run_at}
                    self.snapshot(run, window)
        landing_tables = {"list_pages": self.pages, "detail_docs": self.documents}
        return {
            "outlets": [{"outlet_name": name} for name in CONFIGURED_OUTLETS],
            **{name: self.with_copies(rows) for name, rows in landing_tables.items()},
            **self.stored_orders(),
            **self.stored_catalog(),
        }

    def one(self, *options):
        return self.random.choice(options)

    def chance(self, probability):
        return self.random.random() < probability

    def maybe(self, value):
        return None if self.chance(0.12) else value

    def several(self, factory, max_count):
        return [factory() for _ in range(self.random.randint(0, max_count))]

    def with_copies(self, rows):
        rows = rows + self.random.choices(rows, k=len(rows) // 8)
        return self.random.sample(rows, len(rows))

    def money(self):
        return self.maybe(
            Decimal(self.one("0", "10", "10", "25.50", "-10", "10000", "31000.25"))
        )

    def day(self):
        return date(2023, 9, 12) - timedelta(days=self.one(0, 0, 1, 2, 3, 4, 9, 14, 15))

    def spoiled(self, record, columns):
        if self.chance(0.3):
            record[self.one(*columns)] = self.one(*EDGE_CASE_VALUES)
        if self.chance(0.12):
            record[self.one(*record)] = self.one(*EDGE_CASE_VALUES)
        if self.chance(0.08):
            record[self.one("ID", "a.b", "timestamp", "outlet_name")] = self.one(
                *EDGE_CASE_VALUES
            )
        return record

    def with_strays(self, elements):
        if self.chance(0.15):
            elements.insert(0, self.one(None, 5, "", '{"id": 1}', [{"id": 1}], {}))
        return elements

    def listed(self, entity, window):
        record_id = self.random.randint(1, 160 if entity == "order" else 14)
        record = {"id": self.one(record_id, record_id, str(record_id))}
        if entity == "order":
            order_date = self.one(*window, self.day()) or self.day()
            record |= {
                "order_no": f"R{record_id + self.chance(0.1)}",
                "order_date": self.one(f"{order_date}", f"{order_date} 23:59:59"),
                "total_amount": self.one("10.00", "IDR 25,50", "#25.505#", None),
            }
        else:
            record["name"] = self.one("Tea", "Tea", "tea", None)
            record["sell_price"] = self.one(10, "10.00", 11)
        if entity == "product":
            variants = self.several(
                lambda: self.spoiled({"id": record_id, "name": "L"}, ["sell_price"]), 2
            )
            record["variants"] = self.one(
                self.with_strays(variants), variants, serialize_json(variants)
            )
        if entity in LIST_TABLES:
            return self.spoiled(record, LIST_TABLES[entity].columns)
        return self.spoiled(record, EDGE_CASE_KEYS)

    def line(self, order_id):
        line = {
            "id": self.one(
                self.random.randint(1, 200), *[1000 + next(self.serial)] * 4
            ),
            "sales_order_id": self.one(*[order_id] * 8, order_id + 1, None),
            "qty": self.one(1, 2, "3", -1, None, "", "1.5"),
            "amount": self.one("10.00", "#7.125#", None),
            "famount": self.one("1.250.000", "IDR 1.000,50", "#12.5#", ""),
            "fdiscount": self.one("", "1.000"),
            "modified_time": self.one("0000-00-00 00:00:00", "1999-01-01 12:00:00"),
            "products": self.one([], [{"a": 1}], "None"),
            "note": self.one("no ice", "[sic]", ["x"], None),
        }
        return self.spoiled(line, ORDER_LINES.columns)

    def items(self, combo_id):
        def make_component():
            component = {
                "id": self.maybe(self.one(1, 2, 3)),
                "product_combo_id": self.maybe(combo_id),
                "qty": self.one(1, "2", "1.5"),
            }
            return self.spoiled(component, COMBO_COMPONENTS.columns)

        groups = self.several(
            lambda: self.with_strays(self.several(make_component, 2)), 2
        )
        groups_by_index = {str(index): group for index, group in enumerate(groups)}
        return self.one(
            groups,
            groups,
            groups_by_index,
            [make_component()],
            [{"x": make_component()}, 5],
            serialize_json(groups),
            None,
        )

    def detail(self, entity, record_id):
        record = {
            "id": self.one(*[record_id] * 8, record_id + 1, None),
            "order_no": "R",
        }
        if entity == "order":
            lines = self.with_strays(self.several(lambda: self.line(record_id), 3))
            record |= {
                "order_date": self.maybe(str(self.day())),
                "order_time": self.one(
                    "09:30:00", "09:", "23:59:59", "24:00:00", "9:30", None
                ),
                "total_amount": self.one("10.00", "IDR 25,50", None),
                "orderitems": self.one(
                    *[lines] * 8, serialize_json(lines), {"0": self.line(record_id)}
                ),
            }
        else:
            record = {
                "id": record["id"],
                "name": "Set",
                "sell_price": self.one(10, None),
            }
        if entity == "combo":
            record["items"] = self.items(record_id)
        return self.spoiled(record, DETAIL_TABLES[entity].columns)

    def document(self, request):
        return {"data": self.detail(request["entity"], request["record_id"])}

    def land(self, rows, request, make_body):
        for _ in range(self.one(*[1] * 16, 2, 2, 2, 0)):
            text = serialize_json(make_body(), spaced=self.chance(0.2))
            if self.chance(0.08):
                with_trailing_data = (
                    text + suffix for suffix in ("}", text, f",{text}", " x")
                )
                single_quoted = text.replace('"', "'")
                text = self.one(
                    *INVALID_BODIES,
                    text[:-1],
                    text[:-9],
                    *with_trailing_data,
                    single_quoted,
                )
            delay = timedelta(
                seconds=self.one(-0.5, 0, 0, 59.9, 600, 3600, 3600.5, 200_000)
            )
            response = {"http_status": self.one(200, 200, 429, None), "body": text}
            landing_metadata = {
                "response_id": len(rows),
                "landed_at": request["run_at"] + delay,
            }
            rows.append(request | response | landing_metadata)

    def snapshot(self, run, window):
        def make_page(num_pages):
            records = self.several(lambda: self.listed(run["entity"], window), 4)
            for record in records if run["entity"] in DETAIL_TABLES else []:
                if re.fullmatch("[0-9]{1,3}", record_id := str(record["id"])):
                    request = run | {"record_id": int(record_id)}
                    self.land(self.documents, request, partial(self.document, request))
            last_page = self.one(
                *[num_pages] * 40,
                0,
                num_pages + 1,
                str(num_pages),
                f"#{num_pages}.0#",
                True,
            )
            links = self.one(
                *[{"next": None}] * 30, {"next": {"page": 2}}, {}, ["next"]
            )
            return {
                "data": self.with_strays(records),
                "links": links,
                "meta": {"last_page": last_page},
            }

        for pull_id in range(self.one(1, 1, 1, 2)):
            num_pages = self.one(1, 1, 2, 3)
            for page_no in range(
                self.one(*[1] * 9, 0), num_pages + 1 + self.chance(0.1)
            ):
                dates = {"start_date": self.maybe(window[0]), "end_date": window[1]}
                request = run | dates | {"pull_id": pull_id, "page_no": page_no}
                self.land(self.pages, request, partial(make_page, num_pages))

    def stored_line_text(self, order_id):
        lines = self.with_strays(
            self.several(lambda: self.line(order_id) | {"note": "?"}, 3)
        )
        text = re.sub(
            r'"\?"', lambda _: self.one(*LINE_NOTES), serialize_json(lines, spaced=True)
        )
        return self.one(
            text, *[text.replace("null", "None")] * 6, text + "]", "{}", "", None
        )

    def stored_orders(self):
        headers = [
            {
                "id": str(order_id),
                "order_no": f"R{order_id}",
                "outlet_name": self.one(*STORED_OUTLETS),
                "order_date": self.maybe(
                    datetime.fromisoformat(
                        f"{self.day()} {self.one('00:00', '23:59:59.999999')}"
                    )
                ),
                "order_amount": self.money(),
                "total_amount": self.one(
                    *[self.money()] * 9, Decimal("123456789012345678.91")
                ),
                "customer_name": self.one("", None, " É😀 "),
                "payment_type_name": self.one("Cash", "cash ", "", None),
            }
            for order_id in self.random.sample(range(1, 160), 60)
        ]
        order_ids = [int(header["id"]) for header in headers[:50]] + [
            161,
            162,
            163,
            164,
        ]
        details = [
            {
                "id": order_id,
                "store_id": self.maybe(self.one(1, 2)),
                "serve_by_id": self.maybe(self.random.randint(1, 6)),
                "order_date": self.maybe(self.day()),
                "order_time": self.one(
                    "09:30:00", "09:", "09:59", "24:00:00", "9:30", None
                ),
                "customer_id": self.maybe(self.random.randint(-3, 30)),
                "customer_email": self.one(*SHARED_EMAILS, f"{order_id % 20}@x.test"),
                "customer_phone": self.one(*SHARED_PHONES, f"00000{order_id % 20}"),
                "total_guest": self.maybe(2),
                "payment_type_name": self.one("Cash", " cash ", "\tCash", " ", None),
                "payment_type_name2": self.one("Card", "CASH", None),
                "orderitems": self.stored_line_text(order_id),
            }
            | {
                f"{name}_amount": self.money()
                for name in ("order", "total", "discount", "payment")
            }
            | {"payment_amount2": self.money()}
            for order_id in order_ids
        ]
        sales_order_ids = [
            *map(str, order_ids),
            *(f"0{order_id}" for order_id in order_ids[:4]),
            "",
            "",
        ]
        lines = [
            {
                "id": str(line_id),
                "sales_order_id": self.maybe(self.one(*sales_order_ids)),
                "product_id": self.maybe(self.one(*map(str, range(1, 13)), "01", "")),
                "product_combo_id": self.one(*[None] * 5, "1", "2", "3", ""),
                "product_sku": self.maybe(self.one("a", "A", "b", "é", "😀", "～", "")),
                "qty": self.maybe(self.one(1, 1, 2, 3, 0, -1)),
                "amount": self.money(),
                "cost_amount": self.money(),
            }
            for line_id in range(1, 260)
        ]
        for index, detail in enumerate(details):
            detail["is_credit"] = ("1", "True", "TRUE", "0", None)[index % 5]
            detail["creditpayments"] = CREDIT_PAYMENTS[index % len(CREDIT_PAYMENTS)]
            detail["payment_due_date"] = (None, date(2023, 9, 1), date(2023, 9, 30))[
                index % 3
            ]
            detail["tax_amount"] = Decimal(index - 20) / 100
        return {
            "close_order": headers,
            "close_order_detail": details,
            "close_order_detail_orderitem": lines,
        }

    def stored_catalog(self):
        def make_row(table):
            record_id = self.random.randint(1, 18)
            items = serialize_json(self.items(record_id), spaced=True)
            return {
                "id": self.maybe(record_id),
                "outlet_name": self.one(*STORED_OUTLETS),
                "name": self.one("Tea", "tea", "Fried Rice", None),
                "klasifikasi": self.maybe(self.one("Tea", "Rice", "unknown", "")),
                "sell_price": self.money(),
                "stock_qty": None if "combo" in table.name else self.money(),
                "copy_product_id": self.one(None, self.random.randint(1, 22)),
                "items": self.one(
                    items, items.replace("null", "None"), items[:-1], "", None
                ),
                "timestamp": self.maybe(datetime(2023, 9, self.one(11, 12))),
                "product_combo_id": self.maybe(self.one(1, 2, record_id)),
                "product_id": self.maybe(self.random.randint(1, 6)),
                "qty": self.maybe(self.one(1, 2**31 - 1)),
            }

        return {
            t.name: self.with_copies([make_row(t) for _ in range(32)])
            for t in CATALOG_TABLES
        }
