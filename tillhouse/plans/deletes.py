"""Delete outlets and date ranges from the stored tables.

Each function transforms staged tables lazily, so only the tables that the caller writes are
computed. Deletes cascade to child rows based on the parent rows as they were before the delete.
"""

from pyspark.sql import DataFrame

from tillhouse.operators.draft import StagedTables
from tillhouse.operators.keys import (
    distinct_keys,
    prepare_skew_lookup,
    semi_join,
    anti_join,
)
from tillhouse.operators.scope import Scope, outlet_condition
from tillhouse.tables import (
    COMBOS,
    FOREIGN_KEYS,
    ORDER_DETAILS,
    ORDER_LINES,
    ORDERS,
    PRODUCT_GROUPS,
    PRODUCTS,
    STAFF,
    get_foreign_keys_to,
)


def delete_orders(stored: StagedTables, scope: Scope) -> StagedTables:
    """Delete whole days from the three order tables. Rows with a null date are always retained.

    Lines are deleted with their header. Details are matched on their own date and their header's
    outlet, so orphaned details are only deleted when the scope covers all outlets.
    """
    headers = stored[ORDERS]
    details = stored[ORDER_DETAILS]
    if scope.outlet is None:
        details = details.delete_where(scope.covers_day())
    else:
        outlet_order_ids = FOREIGN_KEYS[ORDER_DETAILS].parent_keys(
            headers.rows.where(outlet_condition(scope.outlet))
        )
        in_range_ids = details.rows.where(scope.covers_day()).select("id")
        details = details.delete_matching(semi_join(in_range_ids, outlet_order_ids))
    deleted_keys = FOREIGN_KEYS[ORDER_LINES].parent_keys(
        headers.rows.where(scope.covers())
    )
    return {
        ORDERS: headers.delete_where(scope.covers()),
        ORDER_DETAILS: details,
        ORDER_LINES: stored[ORDER_LINES].delete_matching(deleted_keys),
    }


def delete_catalog(stored: StagedTables, outlet: str | None) -> StagedTables:
    """Delete one outlet's catalog, or truncate the catalog tables if ``outlet`` is ``None``.

    Details and components are deleted if the outlet lists their id, even if another outlet does too.
    """
    staged = {}
    for table in (PRODUCTS, COMBOS, PRODUCT_GROUPS):
        if table not in stored:
            continue
        staged[table] = stored[table].delete_where(outlet_condition(outlet))
        deleted_rows = stored[table].rows.where(outlet_condition(outlet))
        for fk in get_foreign_keys_to(table):
            child = stored[fk.child]
            staged[fk.child] = (
                child.delete_where("true")
                if outlet is None
                else child.delete_matching(distinct_keys(fk.parent_keys(deleted_rows)))
            )
    return staged


def purge_retired(stored: StagedTables, outlets: DataFrame) -> StagedTables:
    """Delete the data of every outlet that is no longer among the configured ``outlets``.

    Rows with a null outlet, existing orphans and child rows with another parent are retained.
    """
    configured_outlets = outlets.select("outlet_name")
    staged = {}
    for table in (ORDERS, PRODUCTS, COMBOS, PRODUCT_GROUPS, STAFF):
        if table not in stored:
            continue
        outlet_rows = stored[table].rows.where("outlet_name IS NOT NULL")
        retired_outlets = anti_join(
            outlet_rows.select("outlet_name").distinct(), configured_outlets
        )
        staged[table] = stored[table].delete_matching(
            prepare_skew_lookup(retired_outlets)
        )
        for fk in get_foreign_keys_to(table):
            deleted_keys = fk.parent_keys(anti_join(outlet_rows, configured_outlets))
            if table != ORDERS:
                retained_keys = fk.parent_keys(staged[table].rows).distinct()
                deleted_keys = prepare_skew_lookup(
                    anti_join(deleted_keys.distinct(), retained_keys)
                )
            staged[fk.child] = stored[fk.child].delete_matching(deleted_keys)
    return staged


def retain_configured_outlets(
    stored: StagedTables, outlets: DataFrame, scope: Scope
) -> StagedTables:
    """Retain only the rows that a full reload of the configured ``outlets`` would restore.

    Catalog tables keep those outlets' list rows and their children. Within the scope's date range,
    all other order headers are deleted with their children, as are orphaned details.
    """
    configured_outlets = outlets.select("outlet_name")
    staged = {}
    for table in (PRODUCTS, COMBOS):
        staged[table] = stored[table].keep_matching(configured_outlets)
        for fk in get_foreign_keys_to(table):
            retained_keys = distinct_keys(fk.parent_keys(staged[table].rows))
            staged[fk.child] = stored[fk.child].keep_matching(retained_keys)

    headers = stored[ORDERS].rows
    details = stored[ORDER_DETAILS].rows
    retired_order_ids = anti_join(
        headers.where(scope.covers_day("order_day")), configured_outlets
    ).select("id")
    details_fk, lines_fk = get_foreign_keys_to(ORDERS)
    in_range_ids = details.where(scope.covers_day()).select("id")
    orphan_ids = anti_join(in_range_ids, details_fk.parent_keys(headers))
    return staged | {
        ORDERS: stored[ORDERS].delete_matching(retired_order_ids),
        ORDER_DETAILS: stored[ORDER_DETAILS].delete_matching(
            details_fk.parent_keys(retired_order_ids).union(orphan_ids)
        ),
        ORDER_LINES: stored[ORDER_LINES].delete_matching(
            lines_fk.parent_keys(retired_order_ids)
        ),
    }
