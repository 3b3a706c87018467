"""Five-stage pipeline that converts raw documents into training batches.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
stages except the last return the ``documents`` schema. Command-line usage::

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py TABLES OUTPUT
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.columns import word_count
from tillhouse.llm.copies import mark_duplicates
from tillhouse.llm.forest import LshForest
from tillhouse.llm.language import has_letter, identify_languages, train_language_model
from tillhouse.llm.mixing import mix_sources, assign_round_robin_weights
from tillhouse.llm.packing import pack_batches
from tillhouse.llm.queries import BUDGET_RATIO, MAX_EPOCHS, SOURCE_WEIGHTS, read_table
from tillhouse.llm.similarity import drop_near_duplicates
from tillhouse.llm.tokens import token_count
from tillhouse.session import build_session, materialize_as_table

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
# Set below 0.5 to retain documents split evenly between two languages.
MIN_LANGUAGE_SCORE = 0.4


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Filter out documents with no letters or a low confidence score for every labelled language.

    If there are no labels to train a model on, keep all documents that contain a letter.
    """
    docs = docs.select(DOCUMENT_COLUMNS)
    if (model := train_language_model(docs)) is None:
        return docs.where(has_letter(F.col("text")))
    scored_docs = identify_languages(docs, model)
    return scored_docs.where(F.col("score") >= MIN_LANGUAGE_SCORE).select(
        DOCUMENT_COLUMNS
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring ASCII case and keeping the highest ``doc_id``."""
    return (
        mark_duplicates(docs.select(DOCUMENT_COLUMNS))
        .where("kept")
        .select(DOCUMENT_COLUMNS)
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document per near-duplicate cluster, linked by 80% 5-word shingle overlap."""
    return drop_near_duplicates(docs.select(DOCUMENT_COLUMNS), LshForest())


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample whole documents to approximate each source's target weight."""
    docs = docs.select(DOCUMENT_COLUMNS)
    weights = assign_round_robin_weights(docs, SOURCE_WEIGHTS)
    mixed_docs = mix_sources(docs, word_count(), weights, BUDGET_RATIO, MAX_EPOCHS)
    return mixed_docs.withColumn(
        "copy", F.expr("explode(array_repeat(0, copies))")
    ).select(DOCUMENT_COLUMNS)


def form_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign a length bucket, batch and slot to each sequence in every document."""
    return pack_batches(docs, token_count(spark))


PIPELINE_STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("mixing", mix_to_weights),
    ("packing", form_batches),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir)
    for _, stage in PIPELINE_STAGES:
        docs = materialize_as_table(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = ArgumentParser(
        description="Turn raw documents into a plan of training batches."
    )
    parser.add_argument("tables", help="folder that holds documents.parquet")
    parser.add_argument("output", help="new folder for the result")
    arguments = parser.parse_args()
    run(build_session(), arguments.tables).write.parquet(arguments.output)
