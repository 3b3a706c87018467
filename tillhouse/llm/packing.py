"""Build padded training batches using length buckets that minimize padding.

Documents are split into sequences no longer than the model's maximum length. Dynamic programming
over the sequence length histogram finds the optimal bucket boundaries. Each bucket's sequences are
then assigned, in a seeded order, to batches with a fixed token budget.
"""

import math
from itertools import accumulate

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.keys import (
    first_per_key,
    prepare_skew_lookup,
    aggregate_by_key,
)
from tillhouse.session import materialize_as_table, materialize_lookup


def find_optimal_boundaries(
    lengths: np.ndarray, counts: np.ndarray, num_buckets: int
) -> list[int]:
    """Return up to ``num_buckets`` bucket boundaries that minimize total padding.

    ``lengths`` and ``counts`` form a histogram, which must be sorted by ascending length.
    """
    prefix_counts = np.concatenate([[0], np.cumsum(counts)])
    num_buckets = min(num_buckets, len(lengths))
    # min_cost[b, j] is the minimum padded token count for the j shortest lengths in b buckets.
    min_cost = np.full((num_buckets + 1, len(lengths) + 1), np.iinfo(np.int64).max // 2)
    min_cost[0, 0] = 0
    bucket_starts = np.zeros_like(min_cost)
    for end in range(1, len(lengths) + 1):
        costs = min_cost[:-1, :end] + lengths[end - 1] * (
            prefix_counts[end] - prefix_counts[:end]
        )
        min_cost[1:, end], bucket_starts[1:, end] = costs.min(axis=1), costs.argmin(
            axis=1
        )

    boundaries, end = [], len(lengths)
    for bucket in range(num_buckets, 0, -1):
        boundaries.append(int(lengths[end - 1]))
        end = bucket_starts[bucket, end]
    return boundaries[::-1]


def pack_batches(
    docs: DataFrame,
    token_count: Column,
    max_length: int = 2048,
    num_buckets: int = 16,
    batch_tokens: int = 65_536,
    slice_rows: int = 8192,
    seed: int = 0,
) -> DataFrame:
    """Split documents into sequences and assign each sequence to exactly one batch.

    ``docs`` needs a ``doc_id`` column, and ``token_count`` gives each row's length. Returns one row
    per sequence: ``n_tokens`` tokens of ``doc_id`` starting at ``first_token``, with its
    ``bucket``, ``padded_length``, ``batch_id`` and ``slot``. Buckets, slots and batches are
    numbered consecutively from 0. A batch holds at most ``batch_tokens`` tokens including padding,
    and only the last batch in a bucket can have unused slots.

    Rows with a zero or null token count produce no sequences. Duplicate rows and null ids are
    packed normally, and other columns are ignored. The result is deterministic for the same rows
    and seed, regardless of partitioning. Each bucket is numbered in slices of about ``slice_rows``
    rows to avoid processing a whole bucket in a single task.
    """
    if not 0 < max_length <= batch_tokens or num_buckets < 1:
        raise ValueError(
            "there must be a bucket, and a batch must hold the longest sequence"
        )
    doc_lengths = materialize_as_table(
        docs.select("doc_id", token_count.cast("long").alias("tokens"))
    )
    sequences = (
        doc_lengths.where("tokens > 0")
        .selectExpr(
            "*", f"explode(sequence(0L, tokens - 1, {max_length})) AS first_token"
        )
        .selectExpr("*", f"int(least(tokens - first_token, {max_length})) AS n_tokens")
    )
    histogram = sorted(sequences.groupBy("n_tokens").count().collect())
    lengths, counts = np.array(histogram, np.int64).reshape(-1, 2).T
    boundaries = find_optimal_boundaries(lengths, counts, num_buckets)
    sizes = np.diff(
        np.cumsum(counts)[np.searchsorted(lengths, boundaries)], prepend=0
    ).tolist()
    capacities = [batch_tokens // boundary for boundary in boundaries]
    batch_counts = [
        math.ceil(size / capacity)
        for size, capacity in zip(sizes, capacities, strict=True)
    ]

    def lookup_by_bucket(values: list[int]) -> Column:
        return F.lit(values).cast("array<long>")[F.col("bucket")]

    lower_boundaries = F.filter(
        F.lit(boundaries).cast("array<int>"), lambda x: x < F.col("n_tokens")
    )
    bucketed = sequences.withColumn("bucket", F.size(lower_boundaries))
    numbered = _number(
        bucketed,
        lookup_by_bucket([math.ceil(size / slice_rows) for size in sizes]),
        seed,
    )
    batch_index = F.call_function("div", F.col("number"), lookup_by_bucket(capacities))
    return numbered.select(
        "doc_id",
        "first_token",
        "n_tokens",
        "bucket",
        lookup_by_bucket(boundaries).cast("int").alias("padded_length"),
        (
            lookup_by_bucket(list(accumulate(batch_counts, initial=0))) + batch_index
        ).alias("batch_id"),
        (F.col("number") % lookup_by_bucket(capacities)).cast("int").alias("slot"),
    )


def fill_batches(
    assignments: DataFrame,
    docs: DataFrame,
    token_ids: Column,
    pad_id: int,
    max_length: int = 2048,
) -> DataFrame:
    """Build one training-ready row per batch from the output of ``pack_batches``.

    Each row has ``batch_id``, ``bucket``, and the padded ``input_ids`` and unpadded ``lengths`` of
    its sequences in slot order. ``docs`` must contain every packed ``doc_id``, including null, and
    may have duplicate rows, as a source mix does. If different texts share an id, a slot gets the
    lexicographically smallest sequence with a matching start offset and length.
    """
    chunks_sql = f"""transform(sequence(0, size(ids) - 1, {max_length}),
        first -> struct(first AS first_token, slice(ids, first + 1, {max_length}) AS part))"""
    # Wrap the id in a struct to make the join key null-safe.
    chunks = docs.select(
        F.struct("doc_id").alias("doc"), token_ids.alias("ids")
    ).selectExpr("doc", f"inline(IF(size(ids) > 0, {chunks_sql}, NULL))")
    join_keys = ["doc", "first_token", "n_tokens"]
    chunks = first_per_key(
        chunks.withColumn("n_tokens", F.size("part")), join_keys, "part"
    )
    padded_ids_sql = f"part || array_repeat({pad_id}, padded_length - n_tokens) AS ids"
    batches = aggregate_by_key(
        assignments.withColumn("doc", F.struct("doc_id")).join(
            prepare_skew_lookup(chunks), join_keys
        ),
        ["batch_id", "bucket"],
        slots=f"sort_array(collect_list(struct(slot, n_tokens, {padded_ids_sql})))",
    )
    return batches.selectExpr(
        "* EXCEPT (slots)", "slots.ids AS input_ids", "slots.n_tokens AS lengths"
    )


def _number(sequences: DataFrame, num_slices: Column, seed: int) -> DataFrame:
    """Add a zero-based ``number`` within each bucket: the slice offset plus the index in it."""
    key_cols = ["doc_id", "tokens", "first_token"]
    hashed = sequences.withColumn("draw", F.xxhash64(*key_cols, F.lit(seed)))
    sliced = hashed.withColumn("slice", F.pmod("draw", num_slices))
    offset_sql = (
        "sum(count) OVER (PARTITION BY bucket ORDER BY slice) - count AS earlier"
    )
    offsets = (
        sliced.groupBy("bucket", "slice")
        .count()
        .selectExpr("bucket", "slice", offset_sql)
    )
    row_num = F.row_number().over(
        Window.partitionBy("bucket", "slice").orderBy("draw", *key_cols)
    )
    with_offsets = sliced.join(materialize_lookup(offsets), ["bucket", "slice"])
    return with_offsets.withColumn("number", F.col("earlier") + row_num - 1)
