"""Replace outlets' products, bundles and groups, along with their child rows."""

from collections.abc import Iterable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from tillhouse.functions.sql import literal, is_in
from tillhouse.operators.draft import StagedTables
from tillhouse.operators.keys import materialize_keys, semi_join
from tillhouse.operators.scope import outlet_condition
from tillhouse.plans.loads import load_combo_components, load_details, load_list
from tillhouse.session import run_concurrently, materialize_lookup
from tillhouse.sources.documents import MISSING_DOCUMENTS, prefilter_by_snapshots
from tillhouse.sources.landing import Landing, RunRange
from tillhouse.sources.snapshots import FAILED_SNAPSHOTS, Snapshots
from tillhouse.storage.changes import ChangeSet
from tillhouse.tables import (
    COMBOS,
    DETAIL_TABLES,
    FOREIGN_KEYS,
    PRODUCT_GROUPS,
    PRODUCTS,
)

CATALOG_LISTS = {"product": PRODUCTS, "combo": COMBOS, "group": PRODUCT_GROUPS}


def plan_catalog_refresh(
    stored: StagedTables,
    landing: Landing,
    day: date,
    outlet: str | None = None,
    entities: Iterable[str] = tuple(CATALOG_LISTS),
) -> ChangeSet:
    """Plan replacing each outlet's lists with their latest complete snapshots for a business date.

    A failed snapshot blocks the refresh only for its own outlet and entity.
    """
    entities = list(entities)
    predicate = f"{is_in('entity', entities)} AND {outlet_condition(outlet)}"
    landing = landing.during(RunRange.on(day)).where(predicate)
    snapshots = Snapshots(landing.pages)
    latest_snapshots = materialize_lookup(snapshots.latest())
    plan = partial(_plan_entity, stored, snapshots, latest_snapshots, landing.documents)
    change_sets = run_concurrently(
        latest_snapshots.sparkSession, [partial(plan, entity) for entity in entities]
    )
    return ChangeSet.of(change_sets) | ChangeSet(
        {}, {FAILED_SNAPSHOTS: snapshots.failed()}
    )


def _plan_entity(
    stored: StagedTables,
    snapshots: Snapshots,
    chosen: DataFrame,
    documents: DataFrame,
    entity: str,
) -> ChangeSet:
    table = CATALOG_LISTS[entity]
    chosen = chosen.where(f"entity = {literal(entity)}")
    outlets = chosen.select("outlet_name")
    list_batch = load_list(snapshots.records(chosen), table)
    changes = ChangeSet.inserting(list_batch, stored[table].delete_matching(outlets))
    if entity not in DETAIL_TABLES:
        return changes

    deleted_rows = semi_join(stored[table].rows, outlets)
    replaced_ids = materialize_keys(
        deleted_rows.select("id").union(list_batch.rows.select("id"))
    )
    details = load_details(
        prefilter_by_snapshots(documents, chosen), entity, list_batch.rows
    )
    children = [details.batch]
    if table == COMBOS:
        children.append(load_combo_components(details.batch.rows))
    for child in children:
        # Deleting by id covers child rows from any earlier load. Deleting by outlet also covers
        # rows loaded with a null or mismatched id, which would otherwise accumulate across runs.
        stale_keys = FOREIGN_KEYS[child.table].parent_keys(replaced_ids)
        remaining = (
            stored[child.table].delete_matching(stale_keys).delete_matching(outlets)
        )
        changes |= ChangeSet.inserting(child, remaining)
    return changes | ChangeSet({}, {MISSING_DOCUMENTS: details.missing()})
