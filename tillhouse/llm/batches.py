"""Arrow and NumPy helpers that keep per-task memory bounded."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20


def split_by_size(sizes: np.ndarray, target_size: int) -> list[tuple[int, int]]:
    """Split items into contiguous ranges, each under ``target_size`` excluding its last item."""
    if not len(sizes):
        return []
    batch_ids = (np.cumsum(sizes) - sizes) // target_size
    return list(
        pairwise([0, *(np.flatnonzero(np.diff(batch_ids)) + 1).tolist(), len(sizes)])
    )


def split_by_text_bytes(
    texts: pa.Array, target_bytes: int = SLICE_BYTES
) -> list[tuple[int, int]]:
    """Group whole texts into index ranges of about ``target_bytes`` each."""
    return split_by_size(
        pc.binary_length(texts).fill_null(0).to_numpy() + 1, target_bytes
    )


def slices(
    batches: Iterable[pa.RecordBatch], target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with about ``target_bytes`` in their ``text`` column."""
    for batch in batches:
        for start, end in split_by_text_bytes(batch["text"], target_bytes):
            yield batch.slice(start, end - start)


def flatten_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and boundary offsets of the texts, treating null as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def flatten_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated values and boundary offsets of numeric lists."""
    return lists.flatten().to_numpy(), sizes_to_offsets(
        pc.list_value_length(lists).to_numpy()
    )


def unflatten_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build a list array from values and offsets; the inverse of ``flatten_lists``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert item sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def get_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the parent item for each flattened position."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def expand_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the indices ``start, ..., start + size - 1`` of all ranges."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Flag the first row and every row that differs from the previous one."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return changed


def get_run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal rows, followed by the final end offset."""
    return np.append(np.flatnonzero(is_run_start(*columns)), len(columns[0]))


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], group_keys: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch rows that are sorted by an integer key so that no group is split.

    Yields each batch with its group offsets. Unlike ``applyInArrow``, this has no per-group
    overhead. The caller must bound the group size.
    """
    pending = []
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = pa.concat_batches([*pending, batch])
        offsets = get_run_offsets(*(rows[name].to_numpy() for name in group_keys))[:-1]
        if offsets[-1]:
            yield rows.slice(0, offsets[-1]), offsets
        pending = [rows.slice(offsets[-1])]
    for rows in pending:
        yield rows, np.array([0, rows.num_rows])


def read_uint64_windows(data: np.ndarray) -> np.ndarray:
    """Read a big-endian uint64 at every byte offset, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), ">u8", padded, strides=(1,)).astype(np.uint64)


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Tokenize texts into a flat array of ASCII-lowercased words, with per-text offsets.

    Words are delimited by ASCII whitespace. Null texts produce no words.
    """
    token_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
    tokens = token_lists.flatten()
    non_empty = pc.binary_length(tokens).to_numpy() > 0
    return (
        tokens.filter(non_empty),
        sizes_to_offsets(non_empty)[
            sizes_to_offsets(pc.list_value_length(token_lists).to_numpy())
        ],
    )
