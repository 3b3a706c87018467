"""Product copy lineage and customer identity resolution."""

from pyspark.sql import DataFrame

from tillhouse.operators.graph import connected_components, find_roots
from tillhouse.operators.keys import (
    distinct_keys,
    flag_matching,
    prepare_skew_lookup,
    aggregate_by_key,
)
from tillhouse.session import materialize

MIN_PHONE_DIGITS = 6


def product_copy_lineage(details: DataFrame) -> DataFrame:
    """Find each product's root product and its depth in the copy chain.

    A product's parent is the minimum ``copy_product_id`` in its rows that matches a known product.
    """
    copies = details.where("id IS NOT NULL").select("id", "copy_product_id")
    product_ids = distinct_keys(copies.selectExpr("id AS copy_product_id"))
    parents = aggregate_by_key(
        flag_matching(copies, product_ids, "known"),
        ["id"],
        parent="min(copy_product_id) FILTER (WHERE known)",
    )
    return find_roots(parents).selectExpr("*", "root_id IS NULL AS looped")


def customer_identities(details: DataFrame) -> DataFrame:
    """Map each account to an identity, grouping accounts transitively linked by e-mail or phone."""
    email = "lower(trim(customer_email))"
    phone = "regexp_replace(customer_phone, '[^0-9]+', '')"
    contact_usage = details.where("customer_id IS NOT NULL").selectExpr(
        "customer_id",
        f"IF(contains(customer_email, '@'), {email}, NULL) AS email",
        f"IF(length({phone}) >= {MIN_PHONE_DIGITS}, {phone}, NULL) AS phone",
    )
    contact_usage = materialize(
        aggregate_by_key(contact_usage, contact_usage.columns, orders="count(*)")
    )

    # E-mails contain an @ and phone numbers do not, so they can share a column. Linking each
    # account to the contact's minimum account ID connects them all without generating every pair.
    contacts = contact_usage.selectExpr(
        "customer_id", "explode(array(email, phone)) AS contact"
    ).dropna()
    hubs = aggregate_by_key(
        contacts, ["contact"], hub="min(customer_id)", last="max(customer_id)"
    )
    shared_contacts = prepare_skew_lookup(hubs.where("hub < last"))
    components = connected_components(
        contacts.join(shared_contacts, "contact").select("customer_id", "hub")
    )

    accounts = (
        aggregate_by_key(contact_usage, ["customer_id"], orders="sum(orders)")
        .join(components.toDF("customer_id", "component"), "customer_id", "left")
        .selectExpr(
            "customer_id", "coalesce(component, customer_id) AS identity_id", "orders"
        )
    )
    identity_totals = aggregate_by_key(
        accounts, ["identity_id"], accounts="count(*)", orders="sum(orders)"
    )
    return (
        accounts.drop("orders")
        .join(prepare_skew_lookup(identity_totals), "identity_id")
        .select("customer_id", "identity_id", "accounts", "orders")
    )
