"""Column expressions shared by the corpus operators."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(text_col: str = "text") -> Column:
    return F.coalesce(F.col(text_col), F.lit(""))


def word_count(text_col: str = "text") -> Column:
    """Count words delimited by ASCII whitespace, returning 0 for null."""
    return F.regexp_count(text_or_empty(text_col), F.lit(WORD_PATTERN)).cast("long")


def ascii_lower(text: Column) -> Column:
    """Lowercase only A-Z. ``lower`` is much faster but is only equivalent for ASCII input."""
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, ascii_uppercase, ascii_lowercase)
    )


def hash_uniform(*columns: Column | str) -> Column:
    """Hash the columns to a uniform value in [0, 1) that is deterministic across task retries."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / float(1 << 53)


def row_as_struct() -> Column:
    """Pack all input columns into a ``row`` struct to avoid collisions with temporary columns."""
    return F.struct("*").alias("row")


def unwrap(rows: DataFrame, *results: str) -> DataFrame:
    """Unpack the ``row_as_struct`` fields and append ``results``, replacing same-named fields."""
    fields = [
        name
        for name in rows.schema["row"].dataType.names
        if name.lower() not in results
    ]
    return rows.select(*(F.col("row")[name].alias(name) for name in fields), *results)


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's shuffle partition count, for compute-heavy stages with small inputs.

    Adaptive query execution coalesces partitions by size unless the count is set explicitly.
    """
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
