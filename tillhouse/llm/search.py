"""Exact top-k inner-product search over integer vectors.

Candidates are partitioned into blocks by descending norm, and each task compares a candidate block
with a query block. The Cauchy-Schwarz inequality prunes the search at three levels:

1. The highest-norm candidates give each query a lower bound (``floor``) on its top-k scores. The
   query is not shuffled to blocks in which ``|q| |x|`` is below that bound.
2. A task scans its candidates by descending norm and stops early for a query once ``|q| |x|``
   falls below its k-th best score.
3. A candidate is skipped if its partial product over the top singular vectors, plus the product of
   the residual norms, falls below that score.

See Li et al. (2017), "FEXIPRO: Fast and Exact Inner Product Retrieval in Recommender Systems".
The remaining pairs are scored with integer arithmetic, so rounding never affects the ranking.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from tillhouse.llm.batches import (
    flatten_lists,
    sizes_to_offsets,
    get_parent_indices,
    get_run_offsets,
)
from tillhouse.llm.columns import get_shuffle_partitions, hash_uniform

# Fraction of the total energy (sum of squared norms) that the partial products cover.
HEAD_ENERGY = 0.85
CHUNK_CANDIDATES = 256
# Approximate number of highest-norm candidates broadcast to compute the score lower bounds.
LOWER_BOUND_CANDIDATES = 1024
NORM_BUCKETS_PER_OCTAVE = 16
# Bounds are widened by this fraction of |q| |x|, which far exceeds double-precision rounding error.
ROUNDING_TOLERANCE = 1e-9
MAX_SCORE = 2**63 - 1

_HITS_SCHEMA = pa.schema(
    [("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())]
)


def quantize(embeddings: DataFrame, scale: int = 1024) -> DataFrame:
    """Return ``vec_id`` and ``vector``, mapping each x in ``embedding`` to ``floor(scale * x)``.

    Rows are dropped if their id or vector is null, or if a component is null or not finite.
    Components are clamped to the 64-bit integer range.
    """
    # The comparison also filters out null and NaN.
    is_finite = F.forall("embedding", lambda x: F.abs(x.cast("double")) < math.inf)
    vector = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    return embeddings.where(F.col("vec_id").isNotNull() & is_finite).select(
        F.col("vec_id").cast("long"), vector.alias("vector")
    )


def find_top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    query_block_size: int = 2048,
    candidate_block_size: int = 8192,
) -> DataFrame:
    """Return each query's top ``k`` candidates as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs must be in the format returned by ``quantize``. Candidates with the query's own id
    are excluded, and ties are broken by the smaller id. Vectors with fewer dimensions are
    zero-padded. Duplicate candidate rows are ranked separately; queries are deduplicated by id,
    keeping the greatest vector. Scores are clamped to ``[-MAX_SCORE, MAX_SCORE]``. The result is
    empty if either input is empty. The block sizes limit memory use per task.
    """
    queries = queries.groupBy("vec_id").agg(F.max("vector").alias("vector"))
    candidates = candidates.select("vec_id", "vector")
    basis = candidates.sparkSession.sparkContext.broadcast(
        compute_top_singular_vectors(candidates)
    )
    order = LengthOrder.of(candidates)
    num_query_blocks = max(1, math.ceil(queries.count() / query_block_size))
    num_candidate_blocks = max(1, math.ceil(order.starts[-1] / candidate_block_size))
    num_partitions = min(
        num_query_blocks * num_candidate_blocks, get_shuffle_partitions(candidates)
    )

    def group_by_tile(
        vectors: DataFrame, row_expr: str, column_expr: str
    ) -> GroupedData:
        tiled = vectors.selectExpr(
            "*", f"{row_expr} AS row", f"{column_expr} AS column"
        )
        return tiled.repartition(num_partitions, "row", "column").groupBy(
            "row", "column"
        )

    def search_tile(query_table: pa.Table, candidate_table: pa.Table) -> pa.Table:
        if not query_table.num_rows or not candidate_table.num_rows:
            return _HITS_SCHEMA.empty_table()
        blocks = (
            Block.of(table, basis.value) for table in (query_table, candidate_table)
        )
        return pa.table(list(search_block(*blocks, k).hits), schema=_HITS_SCHEMA)

    query_tiles = group_by_tile(
        with_score_lower_bounds(queries, candidates, order, basis, k).where(
            "within_reach > 0"
        ),
        row_expr=f"pmod(xxhash64(vec_id), {num_query_blocks})",
        column_expr=f"explode(sequence(0L, (within_reach - 1) DIV {candidate_block_size}))",
    )
    candidate_tiles = group_by_tile(
        candidates.withColumn("place", order.place()),
        row_expr=f"explode(sequence(0L, {num_query_blocks - 1}))",
        column_expr=f"place DIV {candidate_block_size}",
    )
    hits = query_tiles.cogroup(candidate_tiles).applyInArrow(
        search_tile, "query_id long, vec_id long, score long"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        F.col("rank") <= k
    )


@dataclass(frozen=True)
class LengthOrder:
    """Approximate ordering of vectors by descending norm that avoids a global sort.

    Each bucket holds norms within a few percent of each other and is ordered by hash. Vectors of
    64-bit integers need at most about 1,200 buckets, regardless of the row count.

    Attributes:
        grades: Ids of the non-empty norm buckets, in descending order.
        starts: Start offset of each bucket, followed by the total number of vectors.
    """

    grades: np.ndarray
    starts: np.ndarray

    @classmethod
    def of(cls, vectors: DataFrame) -> "LengthOrder":
        histogram = sorted(
            vectors.groupBy(_norm_bucket()).count().collect(), reverse=True
        )
        buckets, counts = np.array(histogram, np.int64).reshape(-1, 2).T
        return cls(buckets, sizes_to_offsets(counts))

    def place(self) -> Column:
        """Return a row's approximate position, which is always within its own bucket's range."""
        starts = F.lit(self.starts)
        bucket_number = F.array_position(F.lit(self.grades), _norm_bucket()).cast("int")
        start = F.get(starts, bucket_number - 1)
        stop = F.get(starts, bucket_number)
        return start + F.floor(hash_uniform("vec_id", "vector") * (stop - start))

    def reaching(self, min_norms: np.ndarray) -> np.ndarray:
        """Return the size of a prefix that covers all vectors at or above each minimum norm."""
        max_norms = 2 ** (self.grades / NORM_BUCKETS_PER_OCTAVE) * (
            1 + ROUNDING_TOLERANCE
        )
        return self.starts[np.searchsorted(-max_norms, -min_norms, side="right")]


def _norm_bucket() -> Column:
    squared_norm = F.expr("aggregate(vector, 0D, (total, x) -> total + double(x) * x)")
    return F.ceil(
        F.log2(F.greatest(squared_norm, F.lit(1.0))) * NORM_BUCKETS_PER_OCTAVE / 2
    ).alias("grade")


def with_score_lower_bounds(
    queries: DataFrame,
    candidates: DataFrame,
    order: LengthOrder,
    basis: Broadcast,
    k: int,
) -> DataFrame:
    """Add each query's score lower bound (``floor``) and search range (``within_reach``).

    The range is the number of leading positions in ``order`` that could meet the bound. The bound
    is the k-th best score among the highest-norm candidates. Any other subset would give a valid
    but looser bound, so the choice never affects the result.
    """
    sample_size = max(LOWER_BOUND_CANDIDATES, 2 * k)
    top_by_norm = (
        candidates.where(order.place() < sample_size).limit(2 * sample_size).toArrow()
    )
    block = candidates.sparkSession.sparkContext.broadcast(
        Block.of(top_by_norm, basis.value)
    )
    schema = "vec_id long, vector array<long>, floor double, within_reach long"
    return queries.mapInArrow(
        partial(_compute_score_lower_bounds, block, order, basis, k), schema
    )


def _compute_score_lower_bounds(
    longest: Broadcast,
    order: LengthOrder,
    basis: Broadcast,
    k: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, LOWER_BOUND_CANDIDATES):
            rows = batch.slice(start, LOWER_BOUND_CANDIDATES)
            queries = Block.of(pa.table(rows), basis.value)
            lower_bounds = search_block(queries, longest.value, k).to_beat
            # An integer vector with a norm below 1 is zero, and so is its lower bound.
            prefix_sizes = order.reaching(lower_bounds / queries.lengths.clip(1))
            sorted_rows = rows.take(queries.rows).append_column("floor", lower_bounds)
            yield sorted_rows.append_column("within_reach", prefix_sizes)


def compute_top_singular_vectors(vectors: DataFrame) -> np.ndarray:
    """Return the top right singular vectors that capture ``HEAD_ENERGY`` of the energy, as columns.

    They are the eigenvectors of the Gram matrix, which is aggregated in Spark and has one entry per
    pair of dimensions, regardless of the row count.
    """
    gram_entries = (
        vectors.select("vector")
        .mapInArrow(_compute_gram_entries, "i long, j long, total double")
        .groupBy("i", "j")
        .sum("total")
        .toArrow()
    )
    i, j, total = (column.to_numpy() for column in gram_entries.columns)
    gram = np.zeros((i.max(initial=0) + 1,) * 2)
    gram[i, j] = total
    eigvals, eigvecs = np.linalg.eigh(gram)
    cum_energy = np.cumsum(eigvals[::-1].clip(0))
    return eigvecs[:, ::-1][
        :, : np.searchsorted(cum_energy, HEAD_ENERGY * cum_energy[-1]) + 1
    ].copy()


def _compute_gram_entries(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        vectors = _to_matrix(batch["vector"]).astype(float)
        i, j = np.tril_indices(vectors.shape[1])
        yield pa.record_batch({"i": i, "j": j, "total": (vectors.T @ vectors)[i, j]})


def _to_matrix(vectors: pa.Array, min_width: int = 0) -> np.ndarray:
    values, offsets = flatten_lists(vectors)
    widths = np.diff(offsets)
    matrix = np.zeros((len(widths), widths.max(initial=min_width)), np.int64)
    matrix[np.arange(matrix.shape[1]) < widths[:, None]] = values
    return matrix


@dataclass(frozen=True)
class Block:
    """Vectors sorted by descending norm, with their basis projections and residual norms.

    ``rows`` holds each vector's input index, and ``floors`` the score below which hits are pruned.
    """

    rows: np.ndarray
    ids: np.ndarray
    vectors: np.ndarray
    lengths: np.ndarray
    heads: np.ndarray
    residuals: np.ndarray
    floors: np.ndarray

    @classmethod
    def of(cls, table: pa.Table, basis: np.ndarray) -> "Block":
        # No candidate has more dimensions than the basis, so truncating a wider query is safe.
        vectors = _to_matrix(table["vector"].combine_chunks(), len(basis))[
            :, : len(basis)
        ]
        norms = np.linalg.norm(vectors, axis=1)
        order = np.argsort(-norms)
        vectors = vectors[order]
        projections = vectors.astype(float) @ basis
        residuals = np.linalg.norm(vectors - projections @ basis.T, axis=1)
        ids = table["vec_id"].to_numpy()[order]
        lower_bounds = np.full(len(order), -np.inf)
        if "floor" in table.column_names:
            lower_bounds = table["floor"].to_numpy()[order]
        return cls(
            order, ids, vectors, norms[order], projections, residuals, lower_bounds
        )


@dataclass(frozen=True)
class BlockSearchResult:
    """The result of searching one candidate block.

    Attributes:
        hits: Array with three rows: query ids, candidate ids and scores.
        to_beat: Each query's k-th best score, or its lower bound if it has fewer than k hits.
        full_products: The number of inner products that were computed in full.
    """

    hits: np.ndarray
    to_beat: np.ndarray
    full_products: int


def search_block(queries: Block, candidates: Block, k: int) -> BlockSearchResult:
    """Find each query's top ``k`` candidates in a block, pruning scores below its lower bound."""
    top_k = np.empty((3, 0), np.int64)
    thresholds = queries.floors.copy()
    full_products = 0
    for start in range(0, len(candidates.ids), CHUNK_CANDIDATES):
        chunk = slice(start, start + CHUNK_CANDIDATES)
        max_scores = queries.lengths * candidates.lengths[start]
        cutoffs = np.where(
            thresholds > -MAX_SCORE,
            thresholds - ROUNDING_TOLERANCE * max_scores,
            -np.inf,
        )
        active = np.flatnonzero(max_scores >= cutoffs)
        if not len(active):
            break
        upper_bounds = queries.heads[active] @ candidates.heads[chunk].T
        upper_bounds += np.outer(queries.residuals[active], candidates.residuals[chunk])
        ids_differ = queries.ids[active, None] != candidates.ids[chunk]
        query_idx, candidate_idx = np.nonzero(
            (upper_bounds >= cutoffs[active, None]) & ids_differ
        )
        query_idx = active[query_idx]
        candidate_idx = candidate_idx + start
        scores = _compute_inner_products(queries, query_idx, candidates, candidate_idx)
        full_products += len(scores)

        top_k = np.hstack([top_k, [query_idx, candidates.ids[candidate_idx], scores]])
        top_k = top_k[:, top_k[2] >= cutoffs[top_k[0]]]
        top_k = top_k[:, np.lexsort((top_k[1], -top_k[2], top_k[0]))]
        offsets = get_run_offsets(top_k[0])
        ranks = np.arange(offsets[-1]) - offsets[get_parent_indices(offsets)]
        thresholds[top_k[0, ranks == k - 1]] = top_k[2, ranks == k - 1]
        top_k = top_k[:, ranks < k]
    return BlockSearchResult(
        np.array([queries.ids[top_k[0]], top_k[1], top_k[2]]), thresholds, full_products
    )


def _compute_inner_products(
    left: Block, i: np.ndarray, right: Block, j: np.ndarray
) -> np.ndarray:
    """Compute the inner products of the given row pairs, in batches of a few thousand."""
    scores = np.empty(len(i), np.int64)
    for start in range(0, len(i), 4096):
        pairs = slice(start, start + 4096)
        scores[pairs] = np.einsum(
            "pd,pd->p", left.vectors[i[pairs]], right.vectors[j[pairs]]
        )
    # Only pairs with very large norms can overflow, so recompute just those exactly.
    for pair in np.flatnonzero(left.lengths[i] * right.lengths[j] > MAX_SCORE / 2):
        exact = math.sumprod(
            left.vectors[i[pair]].tolist(), right.vectors[j[pair]].tolist()
        )
        scores[pair] = max(-MAX_SCORE, min(exact, MAX_SCORE))
    return scores
