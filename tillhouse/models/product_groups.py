"""Predict a product's group from the words in its name.

The model is a table of weights per word and group. Training and scoring use joins, so it scales
with the size of the vocabulary.
"""

from pyspark.sql import DataFrame

from tillhouse.functions.sql import literal
from tillhouse.operators.keys import (
    first_per_key,
    prepare_skew_lookup,
    aggregate_by_key,
)
from tillhouse.session import materialize

HOLDOUT_MODULUS = 5

# Drop word-group pairs below this share of the word's occurrences, as they carry no signal.
MIN_SHARE = 0.05

_WORD_PATTERN = r"[\p{L}\p{N}]+"


def _explode_words(df: DataFrame, *keep_cols: str) -> DataFrame:
    words = f"array_distinct(regexp_extract_all(text, {literal(_WORD_PATTERN)}, 0))"
    return df.selectExpr(*keep_cols, f"explode({words}) AS word")


def fit_word_weights(examples: DataFrame) -> DataFrame:
    """Compute a ``vote`` weight per word and label from rows of ``text`` and ``label``.

    The weight is the square of the label's smoothed share of the word's occurrences, so one
    discriminative word outweighs several that occur everywhere or only once.
    """
    counts = materialize(
        aggregate_by_key(
            _explode_words(examples, "label"), ["word", "label"], uses="count(*)"
        )
    )
    totals = prepare_skew_lookup(
        aggregate_by_key(counts, ["word"], all_uses="sum(uses)")
    )
    shares = counts.join(totals, "word").selectExpr(
        "*", "uses / (all_uses + 1) AS share"
    )
    informative_words = shares.where(f"share >= {MIN_SHARE}")
    return informative_words.selectExpr("word", "label", "share * share AS vote")


def predict_groups(products: DataFrame) -> DataFrame:
    """Return one row per product id with its ``predicted`` group.

    Labelled ids divisible by five are held out as ``test``, so accuracy can be computed from the
    result. Names with no known words fall back to the most common group.
    """
    unique_products = aggregate_by_key(
        products.where("id IS NOT NULL"),
        ["id"],
        name="min(name)",
        label="min(klasifikasi)",
    )
    split = f"""CASE WHEN label IS NULL THEN 'unlabelled' WHEN id % {HOLDOUT_MODULUS} = 0 THEN 'test'
                     ELSE 'train' END AS split"""
    dataset = materialize(
        unique_products.selectExpr(
            "*", split, "lower(upper(coalesce(name, ''))) AS text"
        )
    )
    train = dataset.where("split = 'train'")

    words = _explode_words(dataset.select("text").distinct(), "text")
    weighted_words = words.join(prepare_skew_lookup(fit_word_weights(train)), "word")
    scores = aggregate_by_key(
        weighted_words, ["text", "label"], score="round(sum(vote), 9)"
    )
    predictions = first_per_key(scores, ["text"], "score DESC, label").selectExpr(
        "text", "label AS best"
    )

    label_counts = aggregate_by_key(train, ["label"], size="count(*)")
    majority_class = label_counts.orderBy(
        "size", "label", ascending=[False, True]
    ).first()
    fallback = literal(majority_class.label if majority_class else None)
    return dataset.join(prepare_skew_lookup(predictions), "text", "left").selectExpr(
        "id", "name", "label", "split", f"coalesce(best, {fallback}) AS predicted"
    )
