"""Repair conversation roles at minimum edit cost and render the result for training.

Conversations too long for one task are split into parts. Each part computes its minimum cost
between every pair of automaton states. The same dynamic programming algorithm selects the boundary
states from these compact summaries, and each part is then repaired between its entry and exit
states. The total cost is the same as if a single task had processed all turns.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.llm.columns import text_or_empty, hash_uniform
from tillhouse.llm.turns import (
    FINAL_STATE,
    ALLOWED_TRANSITIONS,
    ROLES,
    START_STATE,
    EditCosts,
    Transition,
    find_min_cost_paths,
    build_closing_transitions,
    render_chatml,
    build_turn_transitions,
)
from tillhouse.session import materialize_as_table, materialize_lookup

# Maps common alternative role names to their canonical roles.
ROLE_ALIASES = {
    "human": "user",
    "gpt": "assistant",
    "bot": "assistant",
    "function": "tool",
}

_SPLIT_KEYS = ["stretch", "crowded_turn", "slice"]
_TURN_SORT_KEYS = ["turn", "draw", "role", "text"]
_SPLIT_KEY_SCHEMA = "conv_id long, stretch long, crowded_turn long, slice long"
_RENDERED_SCHEMA = """
    conv_id long, part long, text string, roles array<string>,
    assistant_spans array<struct<first: int, stop: int>>,
    n_turns int, merges int, relabels int, insertions int, cost long
"""

Row = dict[str, object]


def format_conversations(
    turns: DataFrame, costs: EditCosts | None = None, turns_per_part: int = 1024
) -> DataFrame:
    """Render rows of ``conv_id``, ``turn``, ``role`` and ``text`` as valid ChatML conversations.

    Returns one row per conversation (``part`` 0) with its ``text``, message ``roles``, the
    ``assistant_spans`` to train on, edit counts and edit ``cost``. Conversations longer than
    ``turns_per_part`` are split into multiple parts, whose texts should be concatenated in order.

    Turns are sorted by number, nulls last, with ties broken by role and then by text hash. Rows are
    deduplicated. Roles are case-insensitive and resolved through ``ROLE_ALIASES``; null or unknown
    roles are relabeled. Null text is treated as empty, and pipe characters are stripped from ChatML
    markers within a text. Rows with a null ``conv_id`` form one conversation. Other columns are
    ignored, and empty input gives empty output.
    """
    costs = costs or EditCosts()
    df = _normalize_turns(turns).withColumn(
        "stretch", F.expr(f"turn DIV {turns_per_part}")
    )
    counts_df = df.groupBy("conversation", "stretch").count()
    totals_df = counts_df.selectExpr(
        "*", "sum(count) OVER (PARTITION BY conversation) AS total"
    )
    oversized_df = materialize_lookup(
        totals_df.where(f"total > {turns_per_part}").drop("total")
    )

    parts_df = df.join(
        oversized_df, ["conversation", "stretch"], "left_anti"
    ).selectExpr(
        "conv_id",
        *_TURN_SORT_KEYS,
        "0L AS part",
        f"'{START_STATE}' AS entry",
        "string(NULL) AS exit",
    )
    if not oversized_df.isEmpty():
        to_split_df = df.join(oversized_df, ["conversation", "stretch"])
        parts_df = parts_df.union(
            _split_long_conversations(to_split_df, costs, turns_per_part).select(
                *parts_df.columns
            )
        )
    return _map_sorted_groups(
        parts_df,
        ["conv_id", "part"],
        _TURN_SORT_KEYS,
        partial(_repair_parts, costs),
        _RENDERED_SCHEMA,
    )


def _normalize_turns(turns: DataFrame) -> DataFrame:
    canonical_roles = {role: role for role in ROLES} | ROLE_ALIASES
    role_map = F.create_map(
        *(F.lit(name) for pair in canonical_roles.items() for name in pair)
    )
    df = turns.select(
        F.col("conv_id").cast("long"),
        F.coalesce(F.col("turn").cast("long"), F.lit(2**63 - 1)).alias("turn"),
        F.try_element_at(role_map, F.lower(F.trim("role"))).alias("role"),
        text_or_empty().alias("text"),
    )
    role_rank = F.coalesce(
        F.array_position(F.lit(list(ROLES)), F.col("role")), F.lit(len(ROLES) + 1)
    )
    # Wrap the id in a struct to get a null-safe join key.
    return df.withColumns(
        {"draw": role_rank + hash_uniform("text"), "conversation": F.struct("conv_id")}
    )


def _split_long_conversations(
    df: DataFrame, costs: EditCosts, turns_per_part: int
) -> DataFrame:
    """Assign each turn of a long conversation a ``part`` and its ``entry`` and ``exit`` states."""
    # Each range of turn numbers is one part, unless duplicate turn numbers skew its size.
    is_skewed = f"count > {2 * turns_per_part}"
    split_df = df.selectExpr(
        "*",
        f"IF({is_skewed}, turn, 0) AS crowded_turn",
        f"IF({is_skewed}, floor(draw * count / {turns_per_part}), 0) AS slice",
    )
    split_df = materialize_as_table(split_df.distinct())
    transitions_df = _map_sorted_groups(
        split_df,
        ["conv_id", *_SPLIT_KEYS],
        _TURN_SORT_KEYS,
        partial(_compute_transition_costs, costs),
        f"{_SPLIT_KEY_SCHEMA}, ways array<struct<entry: string, exit: string, cost: long>>",
    )
    schema = f"{_SPLIT_KEY_SCHEMA}, part long, entry string, exit string"
    states_df = _map_sorted_groups(
        transitions_df,
        ["conv_id"],
        _SPLIT_KEYS,
        partial(_select_boundary_states, costs),
        schema,
    )
    states_df = states_df.selectExpr(
        "* EXCEPT (conv_id)", "struct(conv_id) AS conversation"
    )
    return split_df.join(states_df, ["conversation", *_SPLIT_KEYS])


def _map_sorted_groups(
    df: DataFrame,
    group_keys: Sequence[str],
    sort_keys: Sequence[str],
    func: partial,
    schema: str,
) -> DataFrame:
    """Stream each partition's sorted groups through ``func``, which maps groups to output rows."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for results in batched(
            func(list(g) for _, g in groupby(rows, itemgetter(*group_keys))), 256
        ):
            yield pa.RecordBatch.from_pylist(results, arrow_schema)

    return (
        df.repartition(*group_keys)
        .sortWithinPartitions(*group_keys, *sort_keys)
        .mapInArrow(map_partition, schema)
    )


def _compute_transition_costs(
    costs: EditCosts, parts: Iterator[list[Row]]
) -> Iterator[Row]:
    transitions = build_turn_transitions(costs)
    for turns in parts:
        path_costs = [
            {
                "entry": entry,
                "exit": state,
                "cost": sum(transition.cost for transition in path),
            }
            for entry in ALLOWED_TRANSITIONS
            for state, path in find_min_cost_paths(
                entry, (transitions[t["role"]] for t in turns)
            ).items()
        ]
        yield turns[0] | {"ways": path_costs}


def _select_boundary_states(
    costs: EditCosts, conversations: Iterator[list[Row]]
) -> Iterator[Row]:
    def build_transitions(part: Row) -> dict[str, list[Transition]]:
        by_entry = groupby(part["ways"], itemgetter("entry"))
        return {
            entry: [Transition(edge["cost"], edge["exit"]) for edge in edges]
            for entry, edges in by_entry
        }

    for parts in conversations:
        path = find_min_cost_paths(
            START_STATE,
            [*map(build_transitions, parts), build_closing_transitions(costs)],
        )[FINAL_STATE]
        states = [START_STATE, *(transition.role for transition in path[:-2]), None]
        for index, part in enumerate(parts):
            yield part | {
                "part": index,
                "entry": states[index],
                "exit": states[index + 1],
            }


def _repair_parts(costs: EditCosts, parts: Iterator[list[Row]]) -> Iterator[Row]:
    """Repair each part from its entry state to its exit state, or to ``FINAL_STATE`` if unset."""
    transitions = build_turn_transitions(costs)
    closing_transitions = build_closing_transitions(costs)
    for rows in parts:
        part = rows[0]
        unique_turns = dict.fromkeys(map(itemgetter("turn", "role", "text"), rows))
        _, input_roles, texts = zip(*unique_turns, strict=True)
        steps = [transitions[role] for role in input_roles] + (
            [] if part["exit"] else [closing_transitions]
        )
        path = find_min_cost_paths(part["entry"], steps)[part["exit"] or FINAL_STATE]
        yield part | render_chatml(part["entry"], texts, path) | {
            "n_turns": len(texts),
            "merges": sum(transition.inserted is None for transition in path),
            "relabels": sum(
                transition.role != role
                for role, transition in zip(input_roles, path, strict=False)
            ),
            "insertions": sum(len(transition.inserted or ()) for transition in path),
            "cost": sum(transition.cost for transition in path),
        }
