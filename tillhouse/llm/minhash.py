"""Shingling, MinHash labels and pairwise comparisons for the texts within a single task."""

import numpy as np
import pandas as pd
import pyarrow as pa

from tillhouse.llm.batches import (
    sizes_to_offsets,
    get_parent_indices,
    expand_ranges,
    get_run_offsets,
    splitmix64_mix,
    words,
)

# A label is a text's path in one tree: eight one-byte digits, most significant byte first.
DIGITS = 8
_PAIR_BATCH_SIZE = 1 << 14
_CELL_BATCH_SIZE = 1 << 21


def shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of each shingle of ``width`` words, and the offset of each text.

    A shorter or empty text produces a single shingle containing all its words.
    """
    tokens, offsets = words(texts)
    encoded = tokens.dictionary_encode()
    vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
    hashes = pd.util.hash_array(vocabulary, categorize=False)[
        encoded.indices.to_numpy()
    ]
    padding = (width - np.diff(offsets)).clip(0)
    hashes = np.insert(hashes, np.repeat(offsets[1:], padding), 0)

    shingle_hashes = np.zeros(len(hashes) - width + 1, np.uint64)
    for position in range(width):
        shingle_hashes = splitmix64_mix(
            shingle_hashes + hashes[position : position + len(shingle_hashes)]
        )
    counts = np.diff(offsets) + padding - width + 1
    return shingle_hashes[
        expand_ranges(sizes_to_offsets(counts + width - 1)[:-1], counts)
    ], sizes_to_offsets(counts)


def labels(
    hashes: np.ndarray, offsets: np.ndarray, num_trees: int, seed: int
) -> np.ndarray:
    """Compute each text's label in each tree. A digit is one byte of the text's MinHash under one
    permutation, so two texts share it with probability at least their Jaccard similarity.
    """
    multipliers = np.random.default_rng(seed).integers(
        1 << 32, size=num_trees * DIGITS, dtype=np.uint32
    )
    values = (hashes >> 32).astype(np.uint32) | 1
    permuted = np.empty_like(values)
    min_hashes = np.empty((len(multipliers), len(offsets) - 1), np.uint32)
    for multiplier, row in zip(multipliers | 1, min_hashes, strict=True):
        np.minimum.reduceat(
            np.multiply(values, multiplier, out=permuted), offsets[:-1], out=row
        )
    return (
        splitmix64_mix(min_hashes.astype(np.uint64))
        .T.astype(np.uint8, order="C")
        .view(np.int64)
    )


def find_candidate_pairs(
    labels: np.ndarray,
    earlier_prefixes: np.ndarray,
    left_size: int,
    min_matching_digits: int,
) -> np.ndarray:
    """Return a boolean matrix of the candidate pairs i < j to verify.

    Candidates match in at least ``min_matching_digits`` digits. Pairs that share any of their
    ``earlier_prefixes`` are skipped because an earlier tree handles them. If ``left_size`` is less
    than the number of texts, only pairs that cross that boundary are considered.
    """
    num_texts = len(labels)
    digits = labels.view(np.uint8)
    right_start = left_size % num_texts
    pairs = np.zeros((num_texts, num_texts), bool)
    batch_size = max(1, _PAIR_BATCH_SIZE // num_texts)
    for start in range(0, left_size, batch_size):
        rows = np.arange(start, min(start + batch_size, left_size))
        already_seen = (
            earlier_prefixes[rows, None] == earlier_prefixes[right_start:]
        ).any(axis=2)
        i, j = np.nonzero(
            ~already_seen & (rows[:, None] < np.arange(right_start, num_texts))
        )
        if len(i):
            i, j = i + start, j + right_start
            matching_digits = np.bitwise_count(
                (digits[i] == digits[j]).view(np.uint64)
            ).sum(axis=1)
            pairs[i, j] = matching_digits >= min_matching_digits
    return pairs


def compute_intersection_sizes(members: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute pairwise set intersection sizes as the incidence matrix times its transpose."""
    order = np.argsort(members)
    member_counts = np.diff(get_run_offsets(members[order]))
    rows = get_parent_indices(offsets)[order][
        np.repeat(member_counts > 1, member_counts)
    ]
    column_offsets = sizes_to_offsets(member_counts[member_counts > 1])
    num_sets = len(offsets) - 1
    intersections = np.zeros((num_sets, num_sets), np.int32)
    batch_size = _CELL_BATCH_SIZE // num_sets
    for start in range(0, len(column_offsets) - 1, batch_size):
        batch_offsets = column_offsets[start : start + batch_size + 1]
        incidence = np.zeros((num_sets, len(batch_offsets) - 1), np.float32)
        incidence[
            rows[batch_offsets[0] : batch_offsets[-1]],
            get_parent_indices(batch_offsets),
        ] = 1
        intersections += (incidence @ incidence.T).astype(np.int32)
    return intersections


def label_connected_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each node of a symmetric adjacency matrix with the smallest node in its component."""
    roots = np.arange(len(adjacency))
    unvisited = adjacency.any(axis=1)
    while unvisited.any():
        root = unvisited.argmax()
        frontier = [root]
        while len(frontier):
            roots[frontier], unvisited[frontier] = root, False
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
    return roots
