"""Graph algorithms whose iteration count grows logarithmically with the longest path."""

from functools import partial

from pyspark.sql import DataFrame

from tillhouse.operators.keys import (
    prepare_skew_lookup,
    salted_left_join,
    aggregate_by_key,
    union_all,
)
from tillhouse.session import materialize_as_table, materialize_measured

_materialize_iteration = partial(materialize_measured, keep=materialize_as_table)


def find_roots(nodes: DataFrame) -> DataFrame:
    """Follow each node's ``parent`` to a root, by pointer doubling.

    ``nodes`` has one row per ``id``; ``parent`` is another of these ids, or null for a root. The
    result has ``id``, ``root_id`` and ``depth``, the last two null for nodes leading into a cycle.
    The join is salted to avoid skew when many nodes share an ancestor.
    """
    initial = nodes.selectExpr(
        "id",
        "coalesce(parent, id) AS target",
        "IF(parent IS NULL, 0L, 1L) AS steps",
        "parent IS NULL AS rooted",
    )
    current, num_resolved = _materialize_iteration(initial, "count_if(rooted)")
    resolved_dfs = []
    # Each iteration doubles the jump distance, so once one resolves nothing, no deeper node exists.
    while num_resolved:
        pointers = union_all([current, *resolved_dfs]).toDF(
            "target", "next_target", "more", "next_rooted"
        )
        resolved_dfs.append(current.where("rooted"))
        joined = salted_left_join(
            current.where("NOT rooted"), pointers, "target", spread_by="id"
        )
        current, num_resolved = _materialize_iteration(
            joined.selectExpr(
                "id",
                "next_target AS target",
                "steps + more AS steps",
                "next_rooted AS rooted",
            ),
            "count_if(rooted)",
        )
    return union_all([current, *resolved_dfs]).selectExpr(
        "id",
        "IF(rooted, target, NULL) AS root_id",
        "CAST(IF(rooted, steps, NULL) AS int) AS depth",
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node of an undirected graph with the minimum id in its connected component.

    ``edges`` has two id columns. The result has ``id`` and ``component`` for every node except each
    component's minimum. Alternates the large-star and small-star steps of Kiveris et al. (2014),
    "Connected Components in MapReduce and Beyond". Neighbourhoods are only aggregated with ``min``
    and joined back, so no single task collects a node's edges, even if it has a third of them all.
    """
    pairs = edges.toDF("a", "b").where("a <> b")
    pairs = pairs.selectExpr("greatest(a, b) AS high", "least(a, b) AS low").distinct()
    current, num_changed = _materialize_iteration(pairs, "count(*)")
    while num_changed:
        current, num_changed = _materialize_iteration(
            _small_star(_large_star(current)), "count_if(moved)"
        )
    return current.selectExpr("high AS id", "low AS component")


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return prepare_skew_lookup(aggregate_by_key(edges, ["high"], least="min(low)"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that node's minimum lower neighbour, if any."""
    min_neighbours = _min_neighbours(edges).toDF("low", "least")
    return edges.join(min_neighbours, "low", "left").selectExpr(
        "high", "coalesce(least, low) AS low", "least IS NOT NULL AS moved"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other lower neighbours to its minimum neighbour."""
    rewired = edges.join(_min_neighbours(edges), "high").selectExpr(
        "IF(low = least, high, low) AS high",
        "least AS low",
        "moved OR low <> least AS moved",
    )
    return aggregate_by_key(rewired, ["high", "low"], moved="any(moved)")
