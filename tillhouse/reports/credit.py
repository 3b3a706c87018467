"""Payments and outstanding balances for credit orders."""

from datetime import date

from pyspark.sql import DataFrame

from tillhouse.functions import json
from tillhouse.functions.money import AMOUNT_TYPE
from tillhouse.functions.sql import literal
from tillhouse.operators.conform import conform_elements
from tillhouse.operators.keys import aggregate_by_key
from tillhouse.operators.records import explode_records
from tillhouse.schema import Table

_PAYMENT = Table("payment", "payment_date date, amount decimal(18,2)")
INSTALMENTS = Table("credit_instalments", f"id bigint, pos int, {_PAYMENT.ddl}")


def filter_credit_orders(details: DataFrame, as_of: date) -> DataFrame:
    """Filter order details to credit orders, excluding those dated after ``as_of``."""
    credit_orders = details.where("lower(is_credit) IN ('1', 'true')")
    return credit_orders.where(f"order_date IS NULL OR order_date <= {literal(as_of)}")


def instalments(orders: DataFrame, as_of: date) -> DataFrame:
    """Return an ``INSTALMENTS`` row per payment with a valid amount and a date up to ``as_of``."""
    elements = explode_records(orders, json.records("creditpayments"), "id")
    payment_filter = f"amount IS NOT NULL AND payment_date <= {literal(as_of)}"
    return (
        conform_elements(elements, _PAYMENT)
        .where(payment_filter)
        .selectExpr(*INSTALMENTS.columns)
    )


def compute_receivables(
    orders: DataFrame, payments: DataFrame, as_of: date
) -> DataFrame:
    """Compute the amount paid, balance and days overdue for each credit order.

    ``orders`` must include ``outlet_name``. ``readable`` is false when the stored payment list is
    not a JSON array, in which case the order's payments are unknown.
    """
    payment_totals = aggregate_by_key(
        payments, ["id"], instalments="count(*)", paid="sum(amount)"
    )
    balance = "total_amount - coalesce(paid, 0)"
    days_overdue = f"greatest(0, date_diff({literal(as_of)}, payment_due_date))"
    return orders.join(payment_totals, "id", "left").selectExpr(
        "id",
        "outlet_name",
        "customer_id",
        "payment_due_date",
        "total_amount",
        f"{json.parse_mixed('creditpayments', 'array<struct<>>')} IS NOT NULL AS readable",
        "coalesce(instalments, 0) AS instalments",
        f"CAST(coalesce(paid, 0) AS {AMOUNT_TYPE}) AS paid",
        f"CAST({balance} AS {AMOUNT_TYPE}) AS balance",
        f"IF({balance} > 0 AND payment_due_date IS NOT NULL, {days_overdue}, NULL) AS days_overdue",
    )
