"""Count the keys (words or byte n-grams) in a corpus, and sum per-key scores for each text.

The count table grows with the corpus, so it is never broadcast in full. A bounded number of the
most frequent keys are broadcast for a map-side lookup. The remaining keys go through a join, which
therefore has few rows and no hot keys. The split never affects the result.
"""

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.batches import unflatten_lists, slices
from tillhouse.llm.scratch import materialize
from tillhouse.operators.keys import aggregate_by_key

MAX_BROADCAST_KEYS = 1 << 18
_MAX_BROADCAST_KEY_BYTES = 64
_SLICE_BYTES = 1 << 21

# Maps texts to a flat array of keys and each text's start offset in it, followed by the end offset.
KeyExtractor = Callable[[pa.Array], tuple[pa.Array, np.ndarray]]


def count_keys(docs: DataFrame, extract_keys: KeyExtractor, key_type: str) -> DataFrame:
    """Return the ``count`` of each ``key`` in ``text``, materialized in the shared directory."""

    def compute_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, _SLICE_BYTES):
            batch_counts = pc.value_counts(extract_keys(batch["text"])[0])
            yield pa.record_batch(batch_counts.flatten(), ["key", "count"])

    counts = docs.select("text").mapInArrow(
        compute_partial_counts, f"key {key_type}, count long"
    )
    return materialize(aggregate_by_key(counts, ["key"], count="sum(count)"))


@dataclass(frozen=True)
class KeyScorer:
    """A per-key score to sum over the keys of each text.

    Attributes:
        keys_of: Extracts keys from texts.
        counts: The result of ``count_keys``.
        price: Adds a score (``value``) and a ``known`` flag to rows with any ``key``.
    """

    keys_of: KeyExtractor
    counts: DataFrame
    price: Callable[[DataFrame], DataFrame]

    def head(self, limit: int) -> pa.Table:
        """Return at most ``limit`` of the most frequent short keys, with their scores."""
        short_keys = self.counts.where(
            f"octet_length(string(key)) <= {_MAX_BROADCAST_KEY_BYTES}"
        )
        frequency_bucket = F.floor(4 * F.log2("count"))
        min_bucket, total_keys = float("inf"), 0
        for bucket, num_keys in sorted(
            short_keys.groupBy(frequency_bucket).count().collect(), reverse=True
        ):
            total_keys += num_keys
            if total_keys <= limit:
                min_bucket = bucket
        frequent_keys = short_keys.where(frequency_bucket >= min_bucket).select("key")
        return self.price(frequent_keys).select("key", "value").toArrow()


def compute_key_scores(
    docs: DataFrame,
    scorers: Mapping[str, KeyScorer],
    max_broadcast_keys: int = MAX_BROADCAST_KEYS,
) -> DataFrame:
    """Score each full ``text``, reading it once. Return ``doc_id`` and, per scorer, the key count
    (``<name>_keys``), known key count (``<name>_known``) and total score (``<name>_total``).
    """
    sc = docs.sparkSession.sparkContext
    lookups = {
        n: (s.keys_of, sc.broadcast(s.head(max_broadcast_keys)))
        for n, s in scorers.items()
    }
    schema = "doc_id long"
    for name, scorer in scorers.items():
        key_type = dict(scorer.counts.dtypes)["key"]
        schema += (
            f", {name}_keys long, {name}_total double, {name}_rare array<{key_type}>"
        )
    texts = docs.selectExpr("bigint(doc_id) AS doc_id", "text")
    partial_scores = texts.mapInArrow(partial(_score_broadcast_keys, lookups), schema)
    scores = partial_scores = materialize(
        partial_scores.withColumn("row", F.monotonically_increasing_id())
    )
    for name, scorer in scorers.items():
        rare_scores = scorer.price(
            partial_scores.selectExpr("row", f"explode({name}_rare) AS key")
        )
        rare_totals = aggregate_by_key(
            rare_scores, ["row"], rest="sum(value)", unknown="count_if(NOT known)"
        )
        scores = scores.join(rare_totals, "row", "left").selectExpr(
            f"* EXCEPT ({name}_rare, {name}_total, rest, unknown)",
            f"{name}_keys - coalesce(unknown, 0) AS {name}_known",
            f"{name}_total + coalesce(rest, 0) AS {name}_total",
        )
    return scores.drop("row")


def _score_broadcast_keys(
    heads: Mapping[str, tuple[KeyExtractor, Broadcast]],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, _SLICE_BYTES):
        columns = {"doc_id": batch["doc_id"]}
        for name, (extract_keys, lookup) in heads.items():
            keys, offsets = extract_keys(batch["text"])
            lookup_indices = (
                pc.index_in(keys, lookup.value["key"]).fill_null(-1).to_numpy()
            )
            values = np.append(lookup.value["value"].to_numpy(), 0.0).take(
                lookup_indices
            )
            sizes = np.diff(offsets)
            totals = np.zeros(batch.num_rows)
            totals[sizes > 0] = np.add.reduceat(values, offsets[:-1][sizes > 0])
            rare_indices = np.flatnonzero(lookup_indices < 0)
            columns |= {
                f"{name}_keys": sizes,
                f"{name}_total": totals,
                f"{name}_rare": unflatten_lists(
                    keys.take(rare_indices), np.searchsorted(rare_indices, offsets)
                ),
            }
        yield pa.record_batch(columns)
