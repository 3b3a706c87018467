"""Tokenize texts with a published byte-level BPE vocabulary."""

import base64
import os
from collections.abc import Callable, Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

DEFAULT_RANKS = "byte_bpe_50k.tiktoken"
# Pre-tokenization pattern that these vocabularies apply before the BPE merges.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# The encoder's regex engine overflows its stack on unbroken runs of about a million characters.
_MAX_CHUNK_CHARS = 100_000


def read_ranks(path: str | None = None) -> dict[bytes, int]:
    """Read a BPE rank file, defaulting to ``DEFAULT_RANKS`` in the ``TOKENIZER_DIR`` directory."""
    lines = (
        Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS))
        .read_bytes()
        .splitlines()
    )
    return {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }


def build_encoder(ranks: dict[bytes, int]) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def split_text(text: str) -> Iterator[str]:
    """Split a text into chunks to encode separately. Splits fall before a word's leading space,
    which preserves the tokenization, unless a chunk has no space to split on."""
    start = 0
    while len(text) - start > _MAX_CHUNK_CHARS:
        last_space = text.rfind(" ", start + 1, start + _MAX_CHUNK_CHARS)
        end = last_space if last_space > 0 else start + _MAX_CHUNK_CHARS
        yield text[start:end]
        start = end
    yield text[start:]


def token_ids(
    spark: SparkSession, text_col: str = "text", ranks_path: str | None = None
) -> Column:
    """Return the token ids of a full text, followed by the end-of-text token (the first unused id).

    Null is treated as empty. The vocabulary is broadcast, so only the driver needs the rank file.
    """
    return _build_tokenizer_udf(spark, ranks_path, np.int32, pa.list_(pa.int32()))(
        text_col
    )


def token_count(
    spark: SparkSession, text_col: str = "text", ranks_path: str | None = None
) -> Column:
    """Return the number of ``token_ids`` without sending the ids themselves out of the task."""
    return _build_tokenizer_udf(spark, ranks_path, len, pa.int64())(text_col)


def _build_tokenizer_udf(
    spark: SparkSession,
    ranks_path: str | None,
    postprocess: Callable,
    return_type: pa.DataType,
) -> Callable[[str], Column]:
    ranks = spark.sparkContext.broadcast(read_ranks(ranks_path))

    @F.arrow_udf(from_arrow_type(return_type))
    def tokenize(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encode = build_encoder(ranks.value).encode_ordinary
        eot_id = len(ranks.value)
        for texts in batches:
            encoded = (
                chain(*map(encode, split_text(text.as_py() or ""))) for text in texts
            )
            yield pa.array(
                (postprocess([*tokens, eot_id]) for tokens in encoded), return_type
            )

    return tokenize
