"""Find the minimum-cost repair of a sequence of chat turns and render it as ChatML.

The state machine tracks the role of the last message. Each turn keeps its role or is *relabelled*,
and makes one of three transitions: it follows directly, it follows *inserted* empty messages, or
it is *merged* into the previous message. No turn's text is ever dropped or reordered.
"""

import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

START_STATE = "start"
FINAL_STATE = "assistant"
# The roles that may follow each state.
ALLOWED_TRANSITIONS = {
    START_STATE: ("system", "user"),
    "system": ("user",),
    "user": ("assistant",),
    "assistant": ("user", "tool"),
    "tool": ("assistant",),
}
ROLES = tuple(ALLOWED_TRANSITIONS)[1:]
# A repair never synthesizes a system prompt or a tool result.
SPEAKERS = ("user", "assistant")

# The ChatML markers around a message.
OPEN, CLOSE = "<|im_start|>", "<|im_end|>\n"
MERGE_SEPARATOR = "\n\n"
_CHATML_MARKER_PATTERN = re.compile(r"<\|(im_start|im_end)\|>")


@dataclass(frozen=True)
class EditCosts:
    """The cost of each edit. The defaults favour merging a speaker's consecutive turns."""

    merge: int = 2
    relabel: int = 3
    insert: int = 4


class Transition(NamedTuple):
    """A transition to the state ``role``. ``inserted`` is ``None`` for a merge."""

    cost: int
    role: str
    inserted: tuple[str, ...] | None = ()


def _find_roles_to_insert(state: str, role: str) -> tuple[str, ...] | None:
    """Return the fewest roles to insert between ``state`` and ``role``, or None if unreachable."""
    inserted = ()
    while role not in ALLOWED_TRANSITIONS[state]:
        (state,) = set(ALLOWED_TRANSITIONS[state]) & set(SPEAKERS)
        if state in inserted:
            return None
        inserted += (state,)
    return inserted


def build_turn_transitions(
    costs: EditCosts,
) -> dict[str | None, dict[str, list[Transition]]]:
    """Build the transition table, keyed by a turn's role (or ``None``) and then by state."""

    def iter_transitions(turn_role: str | None, state: str) -> Iterator[Transition]:
        for role in dict.fromkeys(filter(None, (turn_role, *SPEAKERS))):
            relabel_cost = costs.relabel * (role != turn_role)
            if role == state:
                yield Transition(relabel_cost + costs.merge, role, None)
            if (inserted := _find_roles_to_insert(state, role)) is not None:
                yield Transition(
                    relabel_cost + costs.insert * len(inserted), role, inserted
                )

    return {
        turn_role: {
            s: list(iter_transitions(turn_role, s)) for s in ALLOWED_TRANSITIONS
        }
        for turn_role in (*ROLES, None)
    }


def build_closing_transitions(costs: EditCosts) -> dict[str, list[Transition]]:
    """Build the transitions that insert empty messages to end a conversation on the assistant."""
    endings = {
        s: (
            ()
            if s == FINAL_STATE
            else (*_find_roles_to_insert(s, FINAL_STATE), FINAL_STATE)
        )
        for s in ALLOWED_TRANSITIONS
    }
    return {
        s: [Transition(costs.insert * len(ending), FINAL_STATE, ending)]
        for s, ending in endings.items()
    }


def find_min_cost_paths(
    initial_state: str, steps: Iterable[dict[str, list[Transition]]]
) -> dict[str, list[Transition]]:
    """Return the minimum-cost (Viterbi) path from ``initial_state`` to each reachable end state.

    Ties keep the first path found, so the result is deterministic.
    """
    costs, trellis = {initial_state: 0}, []
    for transitions in steps:
        next_costs, backpointers = {}, {}
        for state, cost in costs.items():
            for transition in transitions[state]:
                if (
                    transition.role not in next_costs
                    or cost + transition.cost < next_costs[transition.role]
                ):
                    next_costs[transition.role], backpointers[transition.role] = (
                        cost + transition.cost,
                        (state, transition),
                    )
        costs = next_costs
        trellis.append(backpointers)

    def backtrack(state: str) -> list[Transition]:
        path = []
        for backpointers in reversed(trellis):
            state, transition = backpointers[state]
            path.append(transition)
        return path[::-1]

    return {state: backtrack(state) for state in costs}


def render_chatml(
    initial_state: str, texts: Sequence[str], path: Sequence[Transition]
) -> dict[str, object]:
    """Render turns as ChatML. Return the ``text``, the ``roles`` of the messages it opens, and
    ``assistant_spans`` as character offsets. A closing transition ends the conversation.
    """
    parts, roles, spans, length = [], [], [], 0

    def write(part: str) -> None:
        nonlocal length
        parts.append(part)
        length += len(part)

    def open_messages(new_roles: Iterable[str]) -> None:
        for role in new_roles:
            write(
                f"{CLOSE if roles or initial_state != START_STATE else ''}{OPEN}{role}\n"
            )
            roles.append(role)

    for text, transition in zip(texts, path, strict=False):
        if transition.inserted is None:
            write(MERGE_SEPARATOR)
        else:
            open_messages([*transition.inserted, transition.role])
        start = length
        write(_CHATML_MARKER_PATTERN.sub(r"<\1>", text))
        if transition.role == FINAL_STATE and text:
            spans.append({"first": start, "stop": length})
    if len(path) > len(texts):
        open_messages(path[-1].inserted)
        write(CLOSE)
    return {"text": "".join(parts), "roles": roles, "assistant_spans": spans}
