"""Language identification with a byte-level bidirectional GRU.

Each text is split into windows that cover all of it. The network predicts language probabilities
for every byte, and these are averaged per document. Windows start at fixed offsets within their
text, so a prediction depends only on that text.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.batches import (
    flatten_texts,
    sizes_to_offsets,
    get_parent_indices,
    split_by_text_bytes,
)
from tillhouse.llm.columns import hash_uniform, unwrap, row_as_struct
from tillhouse.llm.gru import PAD, ByteGru, fit
from tillhouse.session import materialize_lookup

UNDETERMINED = "und"
WINDOW_BYTES = 64
_WINDOW_BATCH_SIZE = 1024


@dataclass(frozen=True)
class LanguageModel:
    """A trained network and the language for each of its output labels."""

    languages: tuple[str, ...]
    network: ByteGru

    def _labelled(
        self, texts: pa.Array
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield text indices, a non-padding mask and probabilities for each batch of windows."""
        windows, text_indices = split_into_windows(texts)
        for start in range(0, len(text_indices), _WINDOW_BATCH_SIZE):
            batch = slice(start, start + _WINDOW_BATCH_SIZE)
            yield text_indices[batch], windows[:, batch] != PAD, self.network.label(
                windows[:, batch]
            )

    def byte_probabilities(self, text: str) -> np.ndarray:
        """Return per-byte probabilities for one text, which show where its language changes."""
        parts = [
            p.transpose(2, 0, 1)[valid_mask.T]
            for _, valid_mask, p in self._labelled(pa.array([text]))
        ]
        return np.vstack([np.empty((0, len(self.languages))), *parts])

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return each text's mean per-byte probabilities, or zeros for an empty text."""
        totals = np.zeros((len(texts), len(self.languages)))
        for start, end in split_by_text_bytes(texts):
            for text_indices, valid_mask, probabilities in self._labelled(
                texts[start:end]
            ):
                probabilities *= valid_mask[:, None]
                np.add.at(
                    totals,
                    start + text_indices,
                    probabilities.sum(axis=0).T.astype(float),
                )
        return totals / totals.sum(axis=1, keepdims=True).clip(1e-9)


def split_into_windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return padded byte tokens shaped (position, window), and each window's text index."""
    data, offsets = flatten_texts(texts)
    lengths = np.diff(offsets)
    window_offsets = sizes_to_offsets(-(-lengths // WINDOW_BYTES))
    text_indices = get_parent_indices(window_offsets)
    remaining_bytes = (
        lengths[text_indices]
        - (np.arange(len(text_indices)) - window_offsets[text_indices]) * WINDOW_BYTES
    )
    windows = np.full((len(text_indices), WINDOW_BYTES), PAD, np.int16)
    windows[np.arange(WINDOW_BYTES) < remaining_bytes[:, None]] = data
    return windows.T, text_indices


def has_letter(text: Column) -> Column:
    return text.rlike(r"\p{L}")


def train_language_model(
    labelled_docs: DataFrame,
    max_documents: int = 8000,
    excerpt_windows: int = 4,
    hidden_size: int = 8,
    steps: int = 150,
    seed: int = 0,
) -> LanguageModel | None:
    """Train a model on ``text`` and ``lang``; return ``None`` if no labelled text has a letter.

    Training uses at most ``max_documents`` rows, sampled by hash and balanced across languages.
    Each contributes an excerpt of ``excerpt_windows`` windows at a hash-based offset. Duplicate rows
    count once. The result is deterministic regardless of row order or partitioning. Increase
    ``hidden_size`` and ``steps`` for many languages or closely related ones.
    """
    training_docs = labelled_docs.select("lang", "text").where("lang IS NOT NULL")
    language_counts = materialize_lookup(training_docs.groupBy("lang").count())
    excerpt_bytes = excerpt_windows * WINDOW_BYTES
    max_offset = F.greatest(F.octet_length("text") - excerpt_bytes, F.lit(0))
    start = (hash_uniform("text", F.lit(seed)) * max_offset).cast("int") + 1
    excerpt = F.substring(F.col("text").cast("binary"), start, excerpt_bytes)
    sample = (
        training_docs.join(language_counts, "lang")
        # Approximate the row's rank in a random ordering of its language's rows.
        .withColumn("place", hash_uniform(F.lit(seed), "text") * F.col("count"))
        .where((F.col("place") < 2 * max_documents) & has_letter(F.col("text")))
        .select("place", "lang", excerpt.alias("excerpt"))
        .distinct()
        .orderBy("place", "lang", "excerpt")
        .limit(max_documents)
        .select("lang", "excerpt")
        # Without this repartition, every partition would send its own top rows to the driver.
        .repartition(1)
        .toArrow()
        .sort_by([("lang", "ascending"), ("excerpt", "ascending")])
    )
    if not sample.num_rows:
        return None
    languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    windows, text_indices = split_into_windows(sample["excerpt"].combine_chunks())
    return LanguageModel(
        tuple(languages), fit(windows, labels[text_indices], hidden_size, steps, seed)
    )


def identify_languages(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """Add the most likely language of each full ``text`` (``lang_pred``) and its ``score``.

    The score is that language's probability. Texts that are null or have no letters get ``und`` and
    0, as do all texts if ``model`` is ``None``. Ties go to the language that sorts first. All rows
    and columns are preserved, except that existing columns with those two names are replaced. No
    shuffle is required.
    """

    @F.arrow_udf("lang string, score double")
    def predict_language(texts: pa.Array) -> pa.Array:
        probabilities = model.probabilities(texts)
        languages = pa.array(model.languages).take(probabilities.argmax(axis=1))
        return pa.StructArray.from_arrays(
            [languages, probabilities.max(axis=1)], ["lang", "score"]
        )

    unknown = F.struct(F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score"))
    text = F.col("text")
    prediction = (
        F.when(has_letter(text), predict_language(text)).otherwise(unknown)
        if model
        else unknown
    )
    scored_docs = docs.select(row_as_struct(), prediction.alias("found"))
    return unwrap(
        scored_docs.selectExpr("row", "found.lang AS lang_pred", "found.score"),
        "lang_pred",
        "score",
    )
