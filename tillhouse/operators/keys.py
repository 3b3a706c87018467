"""Join, aggregation and deduplication helpers that tolerate skewed keys."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.sql import literal
from tillhouse.session import materialize_lookup

_PARTITION_COUNT_UPPER_BOUND = 2**24
_BLOOM_WORDS = 2**20


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def aggregate_by_key(
    rows: DataFrame, key: Sequence[str], **aggregations: str
) -> DataFrame:
    """Group by ``key`` and compute a column for each named SQL aggregate."""
    return rows.groupBy(*key).agg(
        *(F.expr(f"{sql} AS {name}") for name, sql in aggregations.items())
    )


def with_partition_group(rows: DataFrame, num_groups: int = 256) -> DataFrame:
    """Add a ``lane`` column that groups input partitions for a two-stage sketch merge.

    Merging by ``lane`` first avoids sending every partition's sketch to a single task.
    """
    return rows.selectExpr("*", f"spark_partition_id() % {num_groups} AS lane")


def first_per_key(rows: DataFrame, key: Sequence[str], order_by: str) -> DataFrame:
    """Return the first row for each key, sorted by the SQL clause ``order_by``.

    Spark also applies this limit before the shuffle, so a key shuffles one row per input partition.
    """
    row_number = f"row_number() OVER (PARTITION BY {', '.join(key)} ORDER BY {order_by}) AS _place"
    return rows.selectExpr("*", row_number).where("_place = 1").drop("_place")


def prepare_skew_lookup(lookup_df: DataFrame) -> DataFrame:
    """Prepare a per-key aggregate for a join with rows that may be skewed on that key.

    Adaptive query execution (AQE) only splits a hot key if each side of the join has its own
    shuffle. An aggregate that is still partitioned by the key would send the hot rows to one task.
    Coalescing to a higher partition count moves no data, but discards the known partitioning.
    """
    return lookup_df.coalesce(_PARTITION_COUNT_UPPER_BOUND)


def salted_left_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: str,
    spread_by: str,
    num_salts: int = 1024,
) -> DataFrame:
    """Left-join rows to a ``lookup_df`` that is unique on ``key``, salting to handle skew.

    Each key's rows are hashed into ``num_salts`` buckets by ``spread_by``, and the lookup is joined
    once per bucket. Unlike ``prepare_skew_lookup``, this does not rely on AQE.
    """
    salted_rows = rows.selectExpr(
        "*", f"pmod(xxhash64({spread_by}), {num_salts}) AS _salt"
    )
    salted_lookup = salted_rows.select(key, "_salt").distinct().join(lookup_df, key)
    return salted_rows.join(salted_lookup, [key, "_salt"], "left").drop("_salt")


def distinct_keys(keys: DataFrame) -> DataFrame:
    """Deduplicate keys for a single join with rows that may be skewed on them."""
    return prepare_skew_lookup(keys.distinct())


def materialize_keys(keys: DataFrame) -> DataFrame:
    """Deduplicate and materialize keys for reuse across joins, broadcasting them if small."""
    return materialize_lookup(keys.distinct())


def join_texts(
    text_df: DataFrame, lookup_df: DataFrame, key: str | list[str]
) -> DataFrame:
    """Inner-join rows with large text columns to a narrow ``lookup_df`` that is unique on ``key``.

    The text compresses so well that Spark can mistake gigabytes of it for a small table and
    broadcast it. A sort-merge join always shuffles, which also distributes parsing across all
    tasks, and it can spill both sides.
    """
    return text_df.join(lookup_df.hint("merge"), key)


def semi_join(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return rows that match ``keys`` on all its columns, without fan-out. Nulls never match."""
    return rows.join(keys, keys.columns, "left_semi")


def bloom_prefilter(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return all ``semi_join`` matches plus some false positives, without shuffling ``rows``.

    The keys are hashed into a Bloom filter of at most ``_BLOOM_WORDS`` 64-bit words, which is safe
    to broadcast for any number of keys. The false positive rate rises steadily beyond about ten
    million keys.
    """
    key_hash = f"xxhash64({', '.join(keys.columns)})"
    word_index = f"pmod({key_hash}, {_BLOOM_WORDS})"
    bitmask = " | ".join(
        f"shiftleft(1L, int(shiftright({key_hash}, {shift}) & 63))"
        for shift in (32, 40, 48)
    )
    bloom_filter = aggregate_by_key(
        keys.selectExpr("*", f"{word_index} AS _word"),
        ["_word"],
        _set=f"bit_or({bitmask})",
    )
    might_contain = F.expr(f"_word = {word_index} AND (_set | {bitmask}) = _set")
    return rows.join(F.broadcast(bloom_filter), might_contain, "left_semi")


def anti_join(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return rows with no match in ``keys``; the complement of ``semi_join``."""
    return rows.join(keys, keys.columns, "left_anti")


def key_range_predicates(keys: DataFrame, columns: Sequence[str]) -> dict[str, str]:
    """Return a ``BETWEEN`` predicate per column, bounded by its minimum and maximum in ``keys``.

    Rows outside the range cannot match a key. Since ids increase over time, a lookup of one day's
    ids can skip the files of nearly all other days.
    """
    (bounds,) = keys.selectExpr(
        *(f"array(min({name}), max({name}))" for name in columns)
    ).collect()
    return {
        name: f"{name} BETWEEN {literal(min_value)} AND {literal(max_value)}"
        for name, (min_value, max_value) in zip(columns, bounds, strict=True)
    }


def filter_by_key_range(rows: DataFrame, keys: DataFrame, column: str) -> DataFrame:
    """Filter rows with the ``key_range_predicates`` condition for one column."""
    return rows.where(key_range_predicates(keys, [column])[column])


def flag_matching(rows: DataFrame, keys: DataFrame, flag_col: str) -> DataFrame:
    """Add a boolean column marking the rows that match ``keys``, which must be distinct."""
    joined = rows.join(keys.selectExpr("*", "true AS _found"), keys.columns, "left")
    return joined.selectExpr("* EXCEPT (_found)", f"_found IS NOT NULL AS {flag_col}")


def unpivot_keys(rows: DataFrame, columns: Sequence[str], *keep_cols: str) -> DataFrame:
    """Unpivot key columns into rows of ``key_name`` and ``key_value``."""
    pairs = ", ".join(f"'{column}', {column}" for column in columns)
    return rows.selectExpr(
        *keep_cols, f"stack({len(columns)}, {pairs}) AS (key_name, key_value)"
    )


def find_duplicate_keys(
    incoming: DataFrame, existing: DataFrame | None, columns: Sequence[str]
) -> DataFrame:
    """Return incoming unique-column values that repeat within the batch or already exist.

    Existing keys are pruned by range if they increase over time, else Bloom-filtered pre-shuffle.
    """
    incoming_keys = unpivot_keys(incoming, columns)
    counts = aggregate_by_key(incoming_keys, incoming_keys.columns, holders="count(*)")
    duplicates = counts.where("holders > 1").drop("holders")
    if existing is None:
        return duplicates
    predicates = key_range_predicates(incoming, columns)
    existing_keys = union_all(
        unpivot_keys(existing.where(predicates[name]), [name]) for name in columns
    )
    return duplicates.union(
        semi_join(bloom_prefilter(existing_keys, incoming_keys), counts.drop("holders"))
    )
