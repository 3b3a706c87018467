"""Score texts using prediction by partial matching (PPM) over their UTF-8 bytes.

A trie stores how often each symbol follows each context of up to ``order`` bytes in the training
texts. A symbol is encoded in the longest context in which it was seen, after an *escape* from each
longer one. The escape count is the number of distinct candidate symbols (method C), and symbols
already ruled out by a longer context are *excluded* from the shorter ones. See
Moffat (1990), "Implementing the PPM Data Compression Scheme".

The trie is stored as two tables, so it can scale beyond one machine. A *gram* is a context followed
by its symbol, packed into an integer: dropping the last byte gives the context, and dropping the
first gives the next shorter gram. The byte 0xFF, which never occurs in UTF-8, pads the context at
the start of a text and marks the end of each text.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillhouse.llm.batches import (
    read_uint64_windows,
    flatten_texts,
    expand_ranges,
    words,
)
from tillhouse.llm.scratch import materialize
from tillhouse.llm.tallies import (
    MAX_BROADCAST_KEYS,
    KeyScorer,
    compute_key_scores,
    count_keys,
)
from tillhouse.operators.keys import prepare_skew_lookup, aggregate_by_key

BOUNDARY_SYMBOL = 0xFF
ALPHABET_SIZE = 256


def check_order(order: int) -> None:
    """Validate the model order. A gram must fit in a positive 64-bit integer."""
    if not 1 <= order <= 6:
        raise ValueError("the order must be from 1 to 6")


def byte_grams(order: int, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the highest-order gram for every byte and end marker, and each text's offset."""
    data, offsets = flatten_texts(texts)
    grams = read_uint64_windows(
        np.insert(data, np.repeat(offsets, order), BOUNDARY_SYMBOL)
    )[:-order]
    grams >>= 8 * (7 - order)
    text_indices = np.arange(len(offsets))
    padding_indices = expand_ranges(
        offsets[1:] + text_indices[:-1] * order + 1, np.full(len(texts), order - 1)
    )
    return (
        pa.array(np.delete(grams, padding_indices).view(np.int64)),
        offsets + text_indices,
    )


def _last_bytes(gram: str, num_bytes: str) -> str:
    return f"{gram} & shiftleft(1L, 8 * ({num_bytes})) - 1"


@dataclass(frozen=True)
class PpmModel:
    """A trained PPM context trie.

    Attributes:
        order: The maximum context length in bytes.
        grams: Each highest-order gram as ``key``, with its ``count``.
        edges: The ``count`` of each ``gram`` at each context ``depth``.
        contexts: Per ``depth`` and ``context``, the ``total`` count, the number of distinct
            ``symbols``, and their total count in the next shorter context (``excludes``).
    """

    order: int
    grams: DataFrame
    edges: DataFrame
    contexts: DataFrame

    @classmethod
    def train(cls, docs: DataFrame, order: int = 4) -> "PpmModel":
        """Train on every byte of ``text``, treating null as empty.

        An input with no rows gives a uniform distribution over symbols.
        """
        check_order(order)
        grams = count_keys(docs, partial(byte_grams, order), "long")
        edges = aggregate_by_key(
            _explode_depths(grams, order), ["depth", "gram"], count="sum(count)"
        )
        edges = materialize(edges)
        suffixes = edges.selectExpr(
            "depth + 1 AS depth", "gram AS suffix", "count AS shorter_count"
        )
        with_suffix_counts = edges.selectExpr(
            "*",
            "shiftright(gram, 8) AS context",
            f"{_last_bytes('gram', 'depth')} AS suffix",
        ).join(suffixes, ["depth", "suffix"], "left")
        contexts = aggregate_by_key(
            with_suffix_counts,
            ["depth", "context"],
            total="sum(count)",
            symbols="count(*)",
            excludes="sum(shorter_count)",
        )
        return cls(order, grams, edges, materialize(contexts))

    def log_probabilities(self, keys: DataFrame) -> DataFrame:
        """Compute the log10 probability of each gram's last symbol given its context.

        ``key`` must hold distinct highest-order grams, which need not have been seen in training.
        A context's symbols are a subset of those of every shorter context. The exclusions at each
        depth are therefore exactly the symbols of the context one byte longer, so each depth can be
        scored independently.
        """
        backoff_path = (
            _explode_depths(keys, self.order)
            .selectExpr("*", "shiftright(gram, 8) AS context")
            .join(self.edges, ["depth", "gram"], "left")
            .join(self.contexts, ["depth", "context"], "left")
        )
        window_sql = "OVER (PARTITION BY key ORDER BY depth DESC)"
        steps = backoff_path.selectExpr(
            "*",
            f"lag(count) {window_sql} IS NULL AS reached",
            f"total - coalesce(lag(excludes) {window_sql}, 0) AS mass",
            f"symbols - coalesce(lag(symbols) {window_sql}, 0) AS offered",
        )
        log_prob_sql = (
            "IF(offered > 0, log10(coalesce(count, offered) / (mass + offered)), 0)"
        )
        unseen_penalty_sql = f"IF(depth = 0 AND count IS NULL, log10({ALPHABET_SIZE} - coalesce(symbols, 0)), 0)"
        return aggregate_by_key(
            steps.where("reached"),
            ["key"],
            value=f"sum({log_prob_sql} - {unseen_penalty_sql})",
            known="count(*) = 1",
        )

    def tally(self) -> KeyScorer:
        def score_keys(df: DataFrame) -> DataFrame:
            return df.join(
                prepare_skew_lookup(
                    self.log_probabilities(df.select("key").distinct())
                ),
                "key",
            )

        return KeyScorer(partial(byte_grams, self.order), self.grams, score_keys)


def _explode_depths(keys: DataFrame, order: int) -> DataFrame:
    depths = keys.selectExpr("*", f"explode(sequence(0, {order})) AS depth")
    return depths.selectExpr("*", f"{_last_bytes('key', 'depth + 1')} AS gram")


@dataclass(frozen=True)
class WordModel:
    """A unigram baseline over lowercase words, with one end-of-text token per text."""

    counts: DataFrame
    ends: int
    tokens: int
    vocabulary: int

    @classmethod
    def train(cls, docs: DataFrame) -> "WordModel":
        counts = count_keys(docs, words, "string")
        num_docs = docs.count()
        ((total_words, distinct_words),) = counts.selectExpr(
            "coalesce(sum(count), 0)", "count(*)"
        ).collect()
        return cls(
            counts, num_docs, total_words + num_docs, distinct_words + (num_docs > 0)
        )

    def log_probability(self, count: str | int) -> str:
        """Return SQL for the log10 probability of a token with the given count.

        Applies additive smoothing of 0.5 to each known token and one out-of-vocabulary token.
        """
        return f"log10(({count} + 0.5D) / {self.tokens + 0.5 * (self.vocabulary + 1)}D)"

    def tally(self) -> KeyScorer:
        def score_keys(df: DataFrame) -> DataFrame:
            log_prob_sql = self.log_probability("coalesce(count, 0)")
            with_counts = df.join(self.counts, "key", "left")
            return with_counts.selectExpr(
                "*", f"{log_prob_sql} AS value", "count IS NOT NULL AS known"
            )

        return KeyScorer(words, self.counts, score_keys)


def score_texts(
    docs: DataFrame,
    model: PpmModel,
    baseline: WordModel,
    max_broadcast_keys: int = MAX_BROADCAST_KEYS,
) -> DataFrame:
    """Return each row's ``doc_id`` and the log10 probability of its ``text`` plus end marker.

    ``score`` comes from the PPM model and is also given as a code length in ``bits_per_symbol``.
    ``base_score`` comes from the baseline, over ``n_tokens`` tokens of which ``n_known`` were seen
    in training. Null text is treated as empty, so only its end marker is scored. Every row is
    scored regardless of its id, and other columns are ignored. The models are static, so identical
    texts get identical scores.
    """
    scores = compute_key_scores(
        docs, {"word": baseline.tally(), "gram": model.tally()}, max_broadcast_keys
    )
    return scores.selectExpr(
        "doc_id",
        "word_keys + 1 AS n_tokens",
        f"word_known + {int(baseline.ends > 0)} AS n_known",
        f"word_total + {baseline.log_probability(baseline.ends)} AS base_score",
        "gram_total AS score",
        "-gram_total * log2(10) / gram_keys AS bits_per_symbol",
    )
