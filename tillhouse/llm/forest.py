"""MinHash LSH forest configuration and per-partition processing.

Each tree is a prefix trie of MinHash labels (Bawa et al., 2005), and texts under the same node are
candidate pairs. Prefixes start at full length and are shortened, one tree at a time, until pairs at
the similarity threshold reach the target recall. Trees that would add the most candidates for the
given corpus are shortened last, and therefore the least.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from tillhouse.llm import minhash
from tillhouse.llm.batches import (
    unflatten_lists,
    is_run_start,
    flatten_lists,
    sizes_to_offsets,
    slices,
    rebatch_by_key,
)
from tillhouse.llm.minhash import DIGITS

# A tile is identified by a trie node and a pair of its blocks, which may be the same block.
TILE_KEYS = ["prefix", "tree", "low", "high"]

Batches = Iterator[pa.RecordBatch]


@dataclass(frozen=True)
class LshForest:
    """Configuration and batch operations for a similarity join.

    Attributes:
        threshold: Minimum Jaccard similarity for two texts to match.
        shingle_words: Words per shingle. Text is split on whitespace, with A-Z lowercased.
        recall: Probability of finding a pair at the threshold. It is higher for more similar pairs.
        trees: Number of trees. More trees reach the recall with longer prefixes, and so with fewer
            candidates.
        block_texts: Approximate maximum number of texts per block; bounds task memory.
        block_shingles: Approximate maximum number of shingles per block; also bounds task memory.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    recall: float = 0.99999
    trees: int = 32
    block_texts: int = 1024
    block_shingles: int = 1 << 19
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or not self._suffices([1] * self.trees):
            raise ValueError("this threshold and recall need more trees")

    def depths(self, added_pairs: Mapping[int, float]) -> list[int]:
        """Choose each tree's prefix length, given the candidate pairs shortening it would add."""
        depths = [DIGITS] * self.trees
        while not self._suffices(depths):
            tree = min(
                range(self.trees), key=lambda t: (-depths[t], added_pairs.get(t, 0))
            )
            depths[tree] -= 1
        return depths

    def _suffices(self, depths: Sequence[int]) -> bool:
        """Check that the tries use at most half of the false negative budget. The other half is
        reserved for ``_least_agreement``."""
        return (
            math.prod(1 - self.threshold**depth for depth in depths)
            <= (1 - self.recall) / 2
        )

    def _least_agreement(self) -> int:
        """Return the minimum number of matching digits: a binomial quantile that a pair at the
        threshold reaches with high probability."""
        pmf = np.ones(1)
        for _ in range(self.trees * DIGITS):
            pmf = np.convolve(pmf, [1 - self.threshold, self.threshold])
        return int((np.cumsum(pmf) <= (1 - self.recall) / 2).sum())

    def sketch(self, batches: Batches) -> Batches:
        """Replace ``text`` with its shingle count (``shingles``) and MinHash ``labels``."""
        for batch in slices(batches, 1 << 19):
            hashes, offsets = minhash.shingles(batch["text"], self.shingle_words)
            labels = minhash.labels(hashes, offsets, self.trees, self.seed)
            label_lists = unflatten_lists(
                labels.ravel(), np.arange(len(offsets)) * self.trees
            )
            with_counts = batch.drop_columns("text").append_column(
                "shingles", np.diff(offsets)
            )
            yield with_counts.append_column("labels", label_lists)

    def shingle_sets(self, batches: Batches) -> Batches:
        """Replace ``text`` with its sorted, distinct shingle hashes (``members``)."""
        for batch in slices(batches):
            hashes, offsets = minhash.shingles(batch["text"], self.shingle_words)
            sorted_hashes = map(np.sort, np.split(hashes.view(np.int64), offsets[1:-1]))
            distinct_hashes = [
                members[is_run_start(members)] for members in sorted_hashes
            ]
            member_lists = unflatten_lists(
                np.concatenate(distinct_hashes),
                sizes_to_offsets([len(members) for members in distinct_hashes]),
            )
            yield batch.drop_columns("text").append_column("members", member_lists)

    def screen(self, depths: Sequence[int], tiles: Batches) -> Batches:
        """Find each tile's candidate pairs using only labels. Yield the texts in those pairs, each
        with an index (``slot``) and a bitmap of the later slots it pairs with (``partners``).
        """
        shifts = 8 * (DIGITS - np.array(depths))
        min_matching_digits = self._least_agreement()
        for batch, offsets in rebatch_by_key(tiles, TILE_KEYS):
            labels = flatten_lists(batch["labels"])[0].reshape(-1, self.trees)
            prefixes = labels >> shifts
            trees = batch["tree"].to_numpy()
            low_block_offsets = sizes_to_offsets(
                batch["block"].to_numpy() == batch["low"].to_numpy()
            )
            is_diagonal = batch["low"].to_numpy() == batch["high"].to_numpy()
            selected_rows, slots, partners = [], [], []
            for start, end in pairwise(offsets.tolist()):
                left_size = low_block_offsets[end] - low_block_offsets[start]
                if left_size == end - start and not is_diagonal[start]:
                    continue
                earlier_prefixes = prefixes[start:end, : trees[start]]
                pairs = minhash.find_candidate_pairs(
                    labels[start:end], earlier_prefixes, left_size, min_matching_digits
                )
                if pairs.any():
                    paired_rows = np.flatnonzero(pairs.any(axis=0) | pairs.any(axis=1))
                    selected_rows += (start + paired_rows).tolist()
                    slots += range(len(paired_rows))
                    partners += map(
                        bytes, np.packbits(pairs[paired_rows][:, paired_rows], axis=1)
                    )
            if selected_rows:
                candidates = (
                    batch.select([*TILE_KEYS, "leaf"])
                    .take(selected_rows)
                    .append_column("slot", slots)
                )
                yield candidates.append_column("partners", partners)

    def verify(self, tiles: Batches) -> Batches:
        """Verify candidates using shingle sets. For each matched text in a tile, yield its number
        of matching rows (``links``) and the smallest leaf in its connected component (``root``).
        """
        for batch, offsets in rebatch_by_key(tiles, TILE_KEYS):
            members, member_offsets = flatten_lists(batch["members"])
            leaves = batch["leaf"].to_numpy()
            duplicate_counts = batch["copies"].to_numpy()
            partners = batch["partners"].to_pylist()
            match_counts = np.zeros_like(duplicate_counts)
            roots = leaves.copy()
            for start, end in pairwise(offsets.tolist()):
                adjacency = self._linked(
                    members, member_offsets[start : end + 1], partners[start:end]
                )
                match_counts[start:end] = np.einsum(
                    "ij,j->i", adjacency, duplicate_counts[start:end]
                )
                components = start + minhash.label_connected_components(adjacency)
                np.minimum.at(roots, components, leaves[start:end])
                roots[start:end] = roots[components]
            yield pa.record_batch(
                {"leaf": leaves, "links": match_counts, "root": roots}
            ).filter(match_counts > 0)

    def _linked(
        self, members: np.ndarray, offsets: np.ndarray, partners: list[bytes]
    ) -> np.ndarray:
        bitmap = np.frombuffer(b"".join(partners), np.uint8).reshape(len(partners), -1)
        pairs = np.unpackbits(bitmap, axis=1, count=len(partners)).view(bool)
        intersections = minhash.compute_intersection_sizes(
            members[offsets[0] : offsets[-1]], offsets
        )
        sizes = np.diff(offsets).astype(np.int32)
        pairs &= (
            intersections / (sizes[:, None] + sizes - intersections) >= self.threshold
        )
        return pairs | pairs.T


def with_siblings(depth: int, leaves: Batches) -> Batches:
    """Drop leaves that have no siblings under their node at ``depth``. Input must be sorted."""
    for batch in leaves:
        prefixes = batch["label"].to_numpy() >> 8 * (DIGITS - depth)
        is_node_start = is_run_start(batch["tree"].to_numpy(), prefixes)
        # Keep the first and last leaves, which may have siblings in other batches.
        keep_mask = np.ones(batch.num_rows, bool)
        keep_mask[1:-1] = ~(is_node_start[1:-1] & is_node_start[2:])
        yield batch.filter(keep_mask)
