"""Builders for synthetic landing-zone responses used in unit tests."""

import json
from datetime import date, datetime
from itertools import count

from tests.support import make_arrow_table
from tillhouse.sources.landing import DETAIL_DOCS, LIST_PAGES, Landing

DAY = date(2023, 9, 12)
RUN_AT = datetime(2023, 9, 12, 15)
RERUN_AT = datetime(2023, 9, 12, 16)

_ids = count(1)


def _make_response(body, overrides):
    row = {
        "response_id": next(_ids),
        "outlet_name": "north",
        "entity": "order",
        "run_at": RUN_AT,
    }
    row |= {"body": json.dumps(body)} | overrides
    return {"landed_at": row["run_at"]} | row


def page(records, last_page=1, **overrides):
    body = {"data": records, "links": {"next": None}, "meta": {"last_page": last_page}}
    request = {"start_date": DAY, "end_date": DAY, "pull_id": 1, "page_no": 1}
    return _make_response(body, request | overrides)


def document(record, **overrides):
    return _make_response({"data": record}, {"record_id": record.get("id")} | overrides)


def order(order_id, **overrides):
    return {
        "id": order_id,
        "order_no": f"R{order_id}",
        "order_date": str(DAY),
    } | overrides


def make_order_document(order_id, line_ids, **overrides):
    lines = [
        {"id": line_id, "sales_order_id": order_id, "amount": "10.00"}
        for line_id in line_ids
    ]
    return document(order(order_id, orderitems=lines), **overrides)


def make_dataframe(spark, table, rows):
    return spark.createDataFrame(make_arrow_table(table, rows), table.schema)


def landing(spark, pages=(), documents=()):
    return Landing(
        make_dataframe(spark, LIST_PAGES, pages),
        make_dataframe(spark, DETAIL_DOCS, documents),
    )
