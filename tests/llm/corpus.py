"""Small test corpora. All texts and languages are synthetic."""

import random
import re

import duckdb
import pyarrow as pa
from pyspark.sql import functions as F

SYLLABLES = {
    "aa": ["ka", "mi", "to", "ra", "su", "ne", "yo", "hi"],
    "bb": ["str", "öm", "berg", "kv", "ist", "lund", "sjö", "dal"],
    "cc": ["жи", "во", "ст", "ра", "ни", "ко", "ль", "ем"],
}

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMNS = (
    "row key count size score kept digest doc page bucket target taken copies draw part stretch "
    "found new pseudonyms vector rank tokens origin Shard"
).split()


def generate_text(rng: random.Random, num_words: int, lang: str = "aa") -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def tokenize(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", lower(text))


def with_conflicting_columns(df):
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMNS})


def make_document_table(rows) -> pa.Table:
    """Build an Arrow table from (doc_id, text) tuples with an optional language and source."""
    records = [dict(zip(DOCUMENTS_SCHEMA.names, row, strict=False)) for row in rows]
    return pa.Table.from_pylist(records, DOCUMENTS_SCHEMA)


def documents(spark, rows, num_partitions: int = 3):
    """Build a repartitioned DataFrame of documents that also has ``CONFLICTING_COLUMNS``."""
    return with_conflicting_columns(
        spark.createDataFrame(make_document_table(rows)).repartition(num_partitions)
    )


def collect_sorted_tuples(df, *columns):
    table = (df.select(*columns) if columns else df).toArrow()
    return sort_rows(
        zip(*(column.to_pylist() for column in table.columns), strict=True)
    )


def sort_rows(rows):
    return sorted(rows, key=repr)


def run_sql(sql: str, folder: str):
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings"):
            connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        return sort_rows(connection.sql(sql).fetchall())
