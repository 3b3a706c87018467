"""Adaptive prediction by partial matching (PPM): model each text from its own preceding bytes.

No training data is needed, and repetitive texts get short code lengths. Escapes and exclusion work
as in ``ppm``, and each symbol's count is updated in all its contexts after it is encoded.

The trie state before a position depends only on earlier positions with the same context. Instead
of building the trie incrementally, two sorts compute each level for all positions at once.
"""

from collections.abc import Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.batches import (
    split_by_size,
    sizes_to_offsets,
    get_parent_indices,
    expand_ranges,
    get_run_offsets,
    split_by_text_bytes,
)
from tillhouse.llm.columns import text_or_empty
from tillhouse.llm.ppm import ALPHABET_SIZE, byte_grams, check_order

_EXCLUSION_BATCH_SIZE = 1 << 20
_SLICE_BYTES = 1 << 17


def score_adaptively(docs: DataFrame, order: int = 4) -> DataFrame:
    """Return each row's ``doc_id``, the log10 probability ``score`` of its ``text`` including the
    end-of-text symbol, and the equivalent code length in ``bits_per_symbol``.

    Each text starts with an empty trie, so identical texts get identical scores and no shuffle is
    needed. Null text is treated as empty and costs 8 bits for the end-of-text symbol. Every row is
    scored regardless of its id, other columns are ignored, and empty input gives empty output.
    Memory use per task is about 200 times the size of its longest text.
    """
    check_order(order)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        scores = (
            log_probabilities(texts[a:b], order)
            for a, b in split_by_text_bytes(texts, _SLICE_BYTES)
        )
        return pa.array(np.concatenate([np.empty(0), *scores]))

    symbol_count = F.octet_length(text_or_empty()).cast("long") + 1
    scored_df = docs.select(
        "doc_id", score("text").alias("score"), symbol_count.alias("symbols")
    )
    return scored_df.selectExpr(
        "doc_id", "score", "-score * log2(10) / symbols AS bits_per_symbol"
    )


def log_probabilities(texts: pa.Array, order: int) -> np.ndarray:
    """Compute the log10 probability of each text in a non-empty array."""
    grams, offsets = byte_grams(order, texts)
    levels = _iter_levels(grams.to_numpy(), get_parent_indices(offsets), order)
    log_probs = np.zeros(len(grams))
    for depth, (level, next_level) in enumerate(pairwise(chain(levels, [None]))):
        active = (
            np.flatnonzero(next_level.count == 0)
            if next_level
            else np.arange(len(grams))
        )
        count = level.count[active]
        total = level.total[active]
        num_distinct = level.symbols[active]
        if next_level:
            total -= level.excluded(next_level, active)
            num_distinct -= next_level.symbols[active]
        probability = np.where(count > 0, count, num_distinct) / (
            total + num_distinct
        ).clip(1)
        log_probs[active] += np.log10(np.where(num_distinct > 0, probability, 1))
        if depth == 0:
            is_unseen = level.count == 0
            log_probs[is_unseen] -= np.log10(ALPHABET_SIZE - level.symbols[is_unseen])
    return np.add.reduceat(log_probs, offsets[:-1])


class _Level:
    """The state of one trie level immediately before each position.

    Attributes:
        node: Id of the position's context.
        edge: Id of its (context, symbol) pair.
        total: Number of earlier occurrences of the context.
        count: Number of earlier occurrences of the symbol in that context.
        symbols: Number of distinct symbols seen so far in that context.
    """

    def __init__(self, contexts: np.ndarray, symbols: np.ndarray):
        by_node, self.node, self.total = _sort_and_rank(contexts)
        by_edge, self.edge, self.count = _sort_and_rank(self.node << 8 | symbols)
        self._visits = self.edge[by_edge] * len(by_edge) + by_edge
        # _debuts holds the position of each symbol's first occurrence in each context.
        is_first = self.count[by_node] == 0
        distinct_offsets = sizes_to_offsets(is_first)
        self._debuts, self._first_debut = by_node[is_first], distinct_offsets[self.node]
        self.symbols = distinct_offsets[self.node + self.total] - self._first_debut

    def offers(self, positions: np.ndarray) -> np.ndarray:
        """Return the first occurrences of the symbols seen in each position's context, flattened."""
        return self._debuts[
            expand_ranges(self._first_debut[positions], self.symbols[positions])
        ]

    def excluded(self, next_level: "_Level", positions: np.ndarray) -> np.ndarray:
        """Sum this level's counts of the symbols already seen in ``next_level``, per position."""
        sizes = next_level.symbols[positions]
        totals = np.zeros_like(positions)
        for start, end in split_by_size(sizes, _EXCLUSION_BATCH_SIZE):
            batch = slice(start, end)
            edges = self.edge[next_level.offers(positions[batch])]
            search_keys = edges * len(self.edge) + np.repeat(
                positions[batch], sizes[batch]
            )
            counts = np.searchsorted(self._visits, search_keys) - edges
            totals[batch] = np.diff(
                sizes_to_offsets(counts)[sizes_to_offsets(sizes[batch])]
            )
        return totals


def _iter_levels(
    grams: np.ndarray, text_indices: np.ndarray, order: int
) -> Iterator[_Level]:
    """Yield trie levels from depth 0 through ``order``, with a separate root for each text."""
    contexts = text_indices
    for depth in range(order + 1):
        level = _Level(contexts, grams & 0xFF)
        yield level
        contexts = level.node << 8 | grams >> 8 * (depth + 1) & 0xFF


def _sort_and_rank(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sort order and, per position, the counts of smaller and of earlier equal keys."""
    order = np.argsort(keys, kind="stable")
    offsets = get_run_offsets(keys[order])
    min_rank = np.empty_like(order)
    rank = np.empty_like(order)
    min_rank[order], rank[order] = np.repeat(offsets[:-1], np.diff(offsets)), np.arange(
        len(keys)
    )
    return order, min_rank, rank - min_rank
