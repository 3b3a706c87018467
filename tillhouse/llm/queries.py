"""Full-table queries for each corpus operator, with signature ``(spark, folder) -> DataFrame``.

``folder`` contains ``documents.parquet``, ``embeddings.parquet`` and ``conversations.parquet``.
The ``*_SQL`` constants are equivalent DuckDB queries, used to verify the results independently.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.chat import format_conversations
from tillhouse.llm.columns import word_count
from tillhouse.llm.copies import mark_duplicates, normalize_text
from tillhouse.llm.forest import LshForest
from tillhouse.llm.language import identify_languages, train_language_model
from tillhouse.llm.mixing import mix_sources, assign_round_robin_weights
from tillhouse.llm.packing import pack_batches
from tillhouse.llm.ppm import PpmModel, WordModel, score_texts
from tillhouse.llm.pseudonyms import pseudonymize
from tillhouse.llm.search import quantize, find_top_inner_products
from tillhouse.llm.similarity import similarity_join
from tillhouse.llm.substrings import remove_repeated_substrings
from tillhouse.llm.tokens import token_count
from tillhouse.session import materialize_as_table

# Spark redacts config values from its logs when the key contains "secret".
PSEUDONYM_SECRET_CONF = "spark.tillhouse.pseudonym.secret"
# For demo use only: anyone can reverse pseudonyms generated with this key.
TRIAL_KEY = "trial"

SOURCE_WEIGHTS = (5, 2, 1)
BUDGET_RATIO = 1.5
MAX_EPOCHS = 2


def read_table(
    spark: SparkSession, folder: str, table_name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table_name}.parquet")


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether a document is in ``fold``, by the CRC-32 of its id. Null ids match no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Find the top 10 other vectors by quantized inner product for every hundredth embedding."""
    vectors = quantize(read_table(spark, folder, "embeddings"))
    return find_top_inner_products(vectors.where("vec_id % 100 = 0"), vectors, k=10)


NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(1024 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 100 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS rank,
       vec_id, score
FROM scored QUALIFY rank <= 10
"""


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Identify every document's language, holding out 25% of documents from training."""
    docs = read_table(spark, folder).withColumn("held_out", in_fold(2, 4))
    model = train_language_model(docs.where("NOT held_out"))
    return identify_languages(docs.select("doc_id", "held_out", "text"), model).drop(
        "text"
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove repeated 200-byte substrings and return per-document stats and a hash of the rest."""
    return remove_repeated_substrings(
        read_table(spark, folder), min_bytes=200
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "CAST(size(spans) AS long) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def training_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document's BPE token sequences to a length bucket, batch and slot."""
    return pack_batches(read_table(spark, folder), token_count(spark))


def pseudonymized_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Pseudonymize the PII in every document, using the key set in ``PSEUDONYM_SECRET_CONF``."""
    key = spark.conf.get(PSEUDONYM_SECRET_CONF, TRIAL_KEY).encode()
    pseudonymized = pseudonymize(
        read_table(spark, folder).select("doc_id", "text"), key
    )
    return pseudonymized.withColumn("n_replaced", F.size("pseudonyms"))


def text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document's log-likelihood, holding out 20% of documents from training."""
    docs = read_table(spark, folder)
    held_out = in_fold(1, 5)
    train_docs = docs.where(~held_out)
    baseline = WordModel.train(train_docs)
    return score_texts(docs, PpmModel.train(train_docs), baseline).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(baseline.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "bits_per_symbol",
    )


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's class and near-duplicate links at 80% five-word shingle similarity."""
    return similarity_join(
        read_table(spark, folder), LshForest(threshold=0.8, shingle_words=5)
    )


def repaired_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """Format each conversation as ChatML, with minimum-cost edits to make its roles valid."""
    return format_conversations(read_table(spark, folder, "conversations"))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Group duplicates by normalized text and mark the largest id in each group as kept."""
    marked = mark_duplicates(read_table(spark, folder).select("doc_id", "text"))
    digest = F.sha2(normalize_text(), 256).alias("text_sha256")
    return marked.select("doc_id", "keep_id", "group_size", "kept", digest)


EXACT_COPIES_SQL = """
WITH normal AS (
    SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                             'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
)
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       row_number() OVER (same ORDER BY doc_id DESC) = 1 AS kept, sha256(text) AS text_sha256
FROM normal WINDOW same AS (PARTITION BY text)
"""


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Compute words sampled per document for a mix of 150% of the corpus, capped at two epochs."""
    docs = read_table(spark, folder)
    doc_sizes = materialize_as_table(
        docs.select("doc_id", "source", word_count().alias("size"))
    )
    weights = assign_round_robin_weights(doc_sizes, SOURCE_WEIGHTS)
    mixed = mix_sources(doc_sizes, F.col("size"), weights, BUDGET_RATIO, MAX_EPOCHS)
    return mixed.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )
