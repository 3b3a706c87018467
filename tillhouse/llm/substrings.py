"""Remove every substring of a minimum length that occurs more than once in a corpus.

A *window* is a substring of that length. The corpus is too large to index on one machine, so
windows are partitioned across small suffix arrays such that identical windows are co-located:

1. A window's *anchor* is its minimizer: the minimum hash of its shorter substrings, which depends
   only on the window. Adjacent windows usually share an anchor and are grouped into one *piece*.
2. Identical windows have the same anchor, so only pieces with a repeated anchor can contain a
   duplicate. Pieces are deduplicated by anchor and 64-bit hash, keeping an occurrence count.
   Up to this point, only hashes and offsets are shuffled.
3. The bytes of the distinct pieces are partitioned into blocks by anchor. Interval expansion on a
   block's Burrows-Wheeler transform groups identical windows to find those that occur repeatedly.
4. The repeated spans of each piece are joined back to its occurrences and removed from their texts.

An anchor in a very common line can have more distinct pieces than fit in a block. The windows of
these oversized (``crowded``) groups are shuffled individually and counted by their 128-bit hashes.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.sql import let
from tillhouse.llm.batches import (
    is_run_start,
    split_by_size,
    read_uint64_windows,
    flatten_texts,
    sizes_to_offsets,
    get_parent_indices,
    expand_ranges,
    slices,
    rebatch_by_key,
)
from tillhouse.llm.bwt import MAX_BLOCK_BYTES, count_weighted_occurrences
from tillhouse.llm.columns import get_shuffle_partitions, text_or_empty
from tillhouse.llm.scratch import materialize
from tillhouse.operators.keys import prepare_skew_lookup, semi_join, aggregate_by_key

BLOCK_BYTES = 1 << 19
_SCAN_BYTES = 1 << 16
_GOLDEN_RATIO = 0x9E3779B97F4A7C15

_DOC_KEYS = ["doc", "variant"]
_PIECE_KEYS = ["anchor", "digest"]
_PIECES_SCHEMA = (
    "doc long, variant int, start int, length int, anchor long, digest long"
)
_SPANS_SCHEMA = "anchor long, digest long, first int, stop int"


def remove_repeated_substrings(
    docs: DataFrame, min_bytes: int = 200, max_group_size: int | None = None
) -> DataFrame:
    """Remove from each ``text`` every repeated substring of ``min_bytes`` UTF-8 bytes.

    For each input row, return ``doc_id``, ``n_bytes``, the maximal removed ``spans`` as byte ranges
    ``[first, stop)``, and the remaining bytes as ``kept``. That column is binary because a span may
    split a character. All occurrences are removed, within or across texts, overlapping or not.

    Null texts are treated as empty, and texts shorter than ``min_bytes`` are unchanged. Every row
    is a separate document, so duplicate rows count as repeats of each other, and ids may be null or
    non-unique. Other columns are ignored. ``max_group_size`` lowers the number of distinct pieces
    above which an anchor group is oversized; it does not affect the result.
    """
    if not 8 <= min_bytes <= BLOCK_BYTES:
        raise ValueError(f"min_bytes must be from 8 to {BLOCK_BYTES}")
    capacity = (MAX_BLOCK_BYTES - BLOCK_BYTES) // (2 * min_bytes)
    text = text_or_empty().cast("binary")
    texts = docs.select(
        "doc_id",
        F.coalesce(F.col("doc_id").cast("long"), F.xxhash64(text)).alias("doc"),
        F.hash(text).alias("variant"),
        text.alias("text"),
    )
    pieces = texts.drop("doc_id").mapInArrow(
        partial(_split_into_chunks, min_bytes), _PIECES_SCHEMA
    )
    repeated_anchors = (
        pieces.groupBy("anchor").count().where("count > 1").select("anchor")
    )
    candidates = materialize(semi_join(pieces, prepare_skew_lookup(repeated_anchors)))

    distinct_pieces = _with_piece_text(
        texts,
        _deduplicate_pieces(candidates, min(max_group_size or capacity, capacity)),
    )
    block_spans = (
        distinct_pieces.where("NOT crowded")
        .repartition(get_shuffle_partitions(docs), "anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(partial(_find_repeated_spans, min_bytes), _SPANS_SCHEMA)
    )
    repeated_spans = block_spans.unionByName(
        _find_oversized_group_spans(distinct_pieces.where("crowded"), min_bytes)
    )
    spans_by_piece = aggregate_by_key(
        repeated_spans,
        _PIECE_KEYS,
        spans=_merge_spans_sql("collect_list(struct(first, stop))"),
    )
    absolute_spans = (
        candidates.join(prepare_skew_lookup(spans_by_piece), _PIECE_KEYS)
        .selectExpr(*_DOC_KEYS, "start", "inline(spans)")
        .selectExpr(*_DOC_KEYS, "start + first AS first", "start + stop AS stop")
    )
    spans_by_doc = aggregate_by_key(
        absolute_spans,
        _DOC_KEYS,
        spans=_merge_spans_sql("collect_set(struct(first, stop))"),
    )
    return (
        _join_to_texts(texts, spans_by_doc)
        .withColumn("spans", F.expr("coalesce(spans, array())"))
        .selectExpr(
            "doc_id",
            "CAST(length(text) AS long) AS n_bytes",
            "spans",
            f"{_REMAINING_TEXT_SQL} AS kept",
        )
    )


def _merge_spans_sql(spans: str) -> str:
    """Return SQL that merges overlapping or adjacent spans, assuming that none are nested."""
    starts_run = "i = 0 OR span.first > spans[i - 1].stop"
    ends_run = "i = size(spans) - 1 OR span.stop < spans[i + 1].first"
    runs = f"""zip_with(
        filter(spans, (span, i) -> {starts_run}), filter(spans, (span, i) -> {ends_run}),
        (opening, closing) -> struct(opening.first AS first, closing.stop AS stop))"""
    return let("spans", f"sort_array({spans})", runs)


def _bind_text_bytes(sql: str) -> str:
    """Bind ``text`` as ``bytes`` in ``sql``, so Spark does not copy it for every substring."""
    return let("bytes", "text", sql)


# array_join only accepts strings, and casts between binary and string preserve the bytes.
_REMAINING_TEXT_SQL = _bind_text_bytes(
    """CAST(array_join(zip_with(
        array_prepend(spans.stop, 0), array_append(spans.first, length(bytes)),
        (since, until) -> string(substring(bytes, since + 1, until - since))), '') AS binary)"""
)


def _join_to_texts(texts: DataFrame, spans_by_doc: DataFrame) -> DataFrame:
    """Left join texts to their spans, using a hash join so that the texts are never sorted."""
    return texts.join(spans_by_doc.hint("shuffle_hash"), _DOC_KEYS, "left")


def _deduplicate_pieces(candidates: DataFrame, max_group_size: int) -> DataFrame:
    """Return each distinct piece with its count (``copies``) and the location of one occurrence."""
    location_sql = "min(struct(doc, variant, start, length))"
    distinct_pieces = aggregate_by_key(
        candidates, _PIECE_KEYS, copies="count(*)", address=location_sql
    )
    oversized_groups = aggregate_by_key(
        distinct_pieces, ["anchor"], crowded=f"count(*) > {max_group_size}"
    ).where("crowded")
    return distinct_pieces.join(
        prepare_skew_lookup(oversized_groups), "anchor", "left"
    ).selectExpr(*_PIECE_KEYS, "copies", "crowded IS NOT NULL AS crowded", "address.*")


def _with_piece_text(texts: DataFrame, pieces: DataFrame) -> DataFrame:
    """Return each distinct piece once with its ``text``, even if its source row is duplicated."""
    fields = "anchor, digest, copies, crowded, start, length"
    pieces_by_doc = aggregate_by_key(
        pieces, _DOC_KEYS, kinds=f"collect_list(struct({fields}))"
    )
    source_docs = texts.join(
        pieces_by_doc.hint("shuffle_hash"), _DOC_KEYS
    ).dropDuplicates(["doc_id", *_DOC_KEYS])
    substring_sql = "substring(bytes, k.start + 1, k.length) AS text"
    pieces_sql = f"transform(kinds, k -> struct(k.anchor, k.digest, k.copies, k.crowded, {substring_sql}))"
    return source_docs.selectExpr(f"inline({_bind_text_bytes(pieces_sql)})")


def _find_oversized_group_spans(pieces: DataFrame, min_bytes: int) -> DataFrame:
    """Find the repeated windows in anchor groups that are too large for a single block."""
    window = f"substring(text, first + 1, {min_bytes})"
    windows = pieces.selectExpr(
        "*", f"explode(sequence(0, length(text) - {min_bytes})) AS first"
    ).selectExpr(
        *_PIECE_KEYS,
        "copies",
        "first",
        f"xxhash64({window}) AS high",
        f"xxhash64(1, {window}) AS low",
    )
    counts = aggregate_by_key(windows, ["high", "low"], total="sum(copies)")
    repeated_hashes = prepare_skew_lookup(counts.where("total > 1").drop("total"))
    return semi_join(windows, repeated_hashes).selectExpr(
        *_PIECE_KEYS, "first", f"first + {min_bytes} AS stop"
    )


def find_pieces(
    data: np.ndarray,
    chunk_starts: np.ndarray,
    window_counts: np.ndarray,
    min_bytes: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split chunks of consecutive windows into pieces and return their starts, lengths and anchors.

    All windows in a piece have their minimizer at the same position (the leftmost on ties). As a
    result, they are all distinct, and a piece is shorter than two windows.
    """
    data = data[chunk_starts[0] : chunk_starts[-1] + window_counts[-1] + min_bytes - 1]
    hashes = read_uint64_windows(data) * np.uint64(_GOLDEN_RATIO)
    gram_size = 8
    while 6 * gram_size <= min_bytes:
        mixed = hashes[:-gram_size] ^ hashes[:-gram_size] >> 29
        hashes = (mixed + hashes[gram_size:]) * np.uint64(_GOLDEN_RATIO + 2 * gram_size)
        gram_size = 2 * gram_size

    # Pack the position into the low 32 bits of each key, so the minimum also gives its position.
    min_keys = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    grams_per_window = min_bytes - gram_size + 1
    while covered < grams_per_window:
        step = min(covered, grams_per_window - covered)
        min_keys = np.minimum(min_keys[:-step], min_keys[step:])
        covered = covered + step

    starts = expand_ranges(chunk_starts, window_counts)
    min_keys = min_keys[starts - chunk_starts[0]]
    is_piece_start = is_run_start(min_keys)
    is_piece_start[sizes_to_offsets(window_counts)[:-1]] = True
    piece_offsets = np.flatnonzero(is_piece_start)
    lengths = np.diff(piece_offsets, append=len(starts)) + min_bytes - 1
    return (
        starts[piece_offsets],
        lengths,
        hashes[min_keys[piece_offsets] & 0xFFFFFFFF].view(np.int64),
    )


def _chunk_windows(
    offsets: np.ndarray, min_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Split each text's windows into bounded chunks and return their starts and window counts."""
    window_counts = (np.diff(offsets) - min_bytes + 1).clip(0)
    chunk_offsets = sizes_to_offsets(-(-window_counts // _SCAN_BYTES))
    rows = get_parent_indices(chunk_offsets)
    local_starts = (np.arange(len(rows)) - chunk_offsets[rows]) * _SCAN_BYTES
    return offsets[rows] + local_starts, np.minimum(
        window_counts[rows] - local_starts, _SCAN_BYTES
    )


def _split_into_chunks(
    min_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        data, offsets = flatten_texts(batch["text"])
        chunk_starts, window_counts = _chunk_windows(offsets, min_bytes)
        scan_ranges = split_by_size(window_counts, _SCAN_BYTES)
        if not scan_ranges:
            continue
        pieces = [
            find_pieces(data, chunk_starts[a:b], window_counts[a:b], min_bytes)
            for a, b in scan_ranges
        ]
        starts, lengths, anchors = np.hstack(pieces)
        rows = np.searchsorted(offsets, starts, side="right") - 1
        raw, bounds = data.tobytes(), zip(
            starts.tolist(), (starts + lengths).tolist(), strict=True
        )
        digests = b"".join(
            [xxhash.xxh3_64_digest(raw[start:stop]) for start, stop in bounds]
        )
        yield pa.record_batch(
            {
                **{name: batch[name].take(rows) for name in _DOC_KEYS},
                "start": (starts - offsets[rows]).astype(np.int32),
                "length": lengths.astype(np.int32),
                "anchor": anchors,
                "digest": np.frombuffer(digests, np.int64),
            }
        )


def _find_repeated_spans(
    min_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch, group_offsets in rebatch_by_key(batches, ["anchor"]):
        sizes = np.diff(flatten_texts(batch["text"])[1][group_offsets])
        for start, end in split_by_size(sizes, BLOCK_BYTES):
            yield _find_spans_in_block(
                batch[group_offsets[start] : group_offsets[end]], min_bytes
            )


def _find_spans_in_block(pieces: pa.RecordBatch, min_bytes: int) -> pa.RecordBatch:
    """Find runs of repeated windows in one block. Windows that span two pieces get zero weight."""
    data, offsets = flatten_texts(pieces["text"])
    window_counts = np.diff(offsets) - min_bytes + 1
    weights = np.zeros(len(data), np.int8)
    copies = pieces["copies"].to_numpy().clip(0, 2)
    weights[expand_ranges(offsets[:-1], window_counts)] = np.repeat(
        copies, window_counts
    )
    is_repeated = (weights > 0) & (
        count_weighted_occurrences(data, weights, min_bytes) > 1
    )
    starts, stops = (
        np.flatnonzero(np.diff(is_repeated, prepend=False, append=False))
        .reshape(-1, 2)
        .T
    )
    rows = np.searchsorted(offsets, starts, side="right") - 1
    return pa.record_batch(
        {
            **{name: pieces[name].take(rows) for name in _PIECE_KEYS},
            "first": (starts - offsets[rows]).astype(np.int32),
            "stop": (stops - offsets[rows] + min_bytes - 1).astype(np.int32),
        }
    )
