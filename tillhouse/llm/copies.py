"""Exact deduplication with an extendible hash index on shared storage, using only DataFrames.

The leading bits of a text's hash select a *directory* slot, which points to a *bucket*: a range of
hash keys. A bucket over capacity is split in two, and the directory doubles if that bucket's local
depth equals the global depth (Fagin et al., 1979). Duplicates share a key and cannot be split, so
a bucket skewed by duplicates gets overflow *pages* instead, with its rows hash-partitioned by id.

Each page is processed by one task, which resolves hash collisions by chaining and writes the page
to the shared folder. Equality is always decided by comparing bytes, never by the hash alone.
Pages are immutable: extending an index writes to a new folder and reuses the unchanged pages.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from tillhouse.llm.columns import ascii_lower, text_or_empty, unwrap, row_as_struct
from tillhouse.operators.keys import (
    materialize_keys,
    semi_join,
    anti_join,
    aggregate_by_key,
    union_all,
)
from tillhouse.session import (
    materialize_as_table,
    materialize_lookup,
    materialize_measured,
    new_scratch_folder,
)

# The directory is broadcast, so its size is capped at 2 ** MAX_DEPTH slots.
MAX_DEPTH = 20
BUCKET_BYTES = 32 << 20
_RECORD_BYTES = 64
_BUCKET_KEYS = ["prefix", "local_depth"]
_BUCKET_SCHEMA = """
    prefix long, local_depth int, first_page int, pages int, once long, with_copies long,
    folder string
"""
_RECORD_SCHEMA = """
    row struct<doc_id: long, text: string>, key long, overflowing boolean, keep_id long,
    group_size long, kept boolean, link int, page int
"""


def normalize_text(text: str = "text") -> Column:
    """Normalize text for comparison: lowercase A-Z and replace null with an empty string."""
    return ascii_lower(text_or_empty(text))


def split_buckets(slot_sizes: DataFrame, bits: int, capacity: int) -> DataFrame:
    """Split buckets until each fits ``capacity`` or reaches a local depth of ``bits``.

    ``slot_sizes`` has key prefixes of that length (``slot``) and their sizes in bytes, excluding
    (``once``) and including (``with_copies``) duplicates. A child range is never larger than its
    parent, so all splits are decided in one pass: a range is a bucket if it fits and its parent
    does not.
    """
    size_aggs = {"once": "sum(once)", "with_copies": "sum(with_copies)"}
    empty_slots = slot_sizes.sparkSession.range(1 << bits, numPartitions=1).selectExpr(
        "id", "0L", "0L"
    )
    slots = aggregate_by_key(
        slot_sizes.select("slot", *size_aggs).union(empty_slots), ["slot"], **size_aggs
    )
    slot_prefixes = slots.selectExpr(
        "*", f"explode(sequence(0, {bits})) AS local_depth"
    ).selectExpr("*", f"shiftright(slot, {bits} - local_depth) AS prefix")
    first_page = (
        f"sum(pages) OVER (ORDER BY shiftleft(prefix, {bits} - local_depth)) - pages"
    )
    return (
        aggregate_by_key(slot_prefixes, ["local_depth", "prefix"], **size_aggs)
        .selectExpr(
            "*", "sum(once) OVER (PARTITION BY local_depth, prefix DIV 2) AS unsplit"
        )
        .where(f"local_depth = 0 OR unsplit > {capacity}")
        .where(f"local_depth = {bits} OR once <= {capacity}")
        .selectExpr(
            "*", f"int(greatest(1, ceil(with_copies / {2 * capacity}))) AS pages"
        )
        .selectExpr(
            *_BUCKET_KEYS, f"int({first_page}) AS first_page", "pages", *size_aggs
        )
    )


def expand_directory(buckets: DataFrame, global_depth: int) -> DataFrame:
    """Map each ``slot`` to its bucket. A bucket spans 2 ** (global_depth - local_depth) slots."""
    num_slots = f"shiftleft(1L, {global_depth} - local_depth)"
    slot_range = f"sequence(prefix * {num_slots}, (prefix + 1) * {num_slots} - 1)"
    return buckets.selectExpr(
        f"explode({slot_range}) AS slot", *_BUCKET_KEYS, "first_page", "pages"
    )


def _directory_slot(bits: int) -> Column:
    return (
        F.shiftrightunsigned("key", 64 - bits) if bits else F.lit(0).cast("long")
    ).alias("slot")


@dataclass(frozen=True)
class HashIndex:
    """An extendible hash index stored in a shared folder.

    Attributes:
        buckets: One row per key range, with its ``folder``, ``first_page`` and number of ``pages``.
        records: Each input ``row``, partitioned by ``page`` and sorted by ``key``. ``link`` is the
            position of its text in that key's collision chain.
        global_depth: Number of leading hash bits that select a directory slot.
        folders: Page locations: this index's folder and those of the indexes it extends.
    """

    buckets: DataFrame
    records: DataFrame
    global_depth: int
    folders: Sequence[str]

    @property
    def directory(self) -> DataFrame:
        return expand_directory(self.buckets, self.global_depth)

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        folder: str | None = None,
        bucket_bytes: int = BUCKET_BYTES,
        hash_fn: Callable[[Column], Column] = F.xxhash64,
    ) -> "HashIndex":
        """Index rows with ``doc_id`` and ``text`` in a new folder, by default a scratch folder.

        A bucket holds about ``bucket_bytes`` of distinct texts, or more if the directory would
        otherwise exceed ``MAX_DEPTH``. Any 64-bit ``hash_fn`` produces the same duplicate groups.
        """
        folder = folder or new_scratch_folder(docs.sparkSession, "hash-index")
        keyed_docs = _with_hash_key(docs, hash_fn)
        return cls._store(
            _plan_buckets(_compute_key_sizes(keyed_docs), bucket_bytes),
            keyed_docs,
            folder,
        )

    @classmethod
    def _store(
        cls, bucket_plan: DataFrame, keyed_docs: DataFrame, folder: str
    ) -> "HashIndex":
        """Write bucket metadata, then partition rows by page, resolve collisions and write them."""
        spark = keyed_docs.sparkSession
        observation = Observation()
        metrics = F.max("local_depth").alias("depth"), F.sum("pages").alias("pages")
        bucket_plan.observe(observation, *metrics).write.parquet(f"{folder}/buckets")
        buckets = _read_buckets(spark, folder)
        global_depth = observation.get["depth"]

        page = F.expr("first_page + pmod(hash(row.doc_id), pages)")
        partitioned_docs = (
            keyed_docs.select("*", _directory_slot(global_depth))
            .join(F.broadcast(expand_directory(buckets, global_depth)), "slot")
            .select(
                "row", "key", page.alias("page"), F.expr("pages > 1 AS overflowing")
            )
            .repartitionById(observation.get["pages"], "page")
        )
        records = _resolve_hash_collisions(partitioned_docs)
        records.write.partitionBy("page").parquet(f"{folder}/pages", compression="zstd")
        stored_records = spark.read.schema(records.schema).parquet(f"{folder}/pages")
        return cls(buckets, stored_records, global_depth, [folder])

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> "HashIndex":
        """Load an existing index from a folder, with each row's ``doc_id`` and ``text``."""
        buckets = _read_buckets(spark, folder)
        global_depth, folders = buckets.agg(
            F.max("local_depth"), F.collect_set("folder")
        ).first()
        return cls(buckets, _read_pages(buckets, folders), global_depth, folders)

    def extend(
        self,
        docs: DataFrame,
        folder: str | None = None,
        bucket_bytes: int = BUCKET_BYTES,
        hash_fn: Callable[[Column], Column] = F.xxhash64,
    ) -> "HashIndex":
        """Return an index in a new folder that adds the ``doc_id`` and ``text`` of ``docs``.

        The duplicate groups match a full ``build`` over all rows. ``hash_fn`` must be the function
        this index was built with. Buckets that receive rows are rewritten, and split if they exceed
        capacity. Other buckets reuse their pages without reading them, so the earlier folders must
        be retained. This index remains valid.
        """
        folder = folder or new_scratch_folder(docs.sparkSession, "hash-index")
        new_docs = _with_hash_key(
            docs.selectExpr("bigint(doc_id) AS doc_id", "text"), hash_fn
        )

        def read_with_new_docs(buckets: DataFrame) -> DataFrame:
            return (
                _read_pages(buckets, self.folders).select("row", "key").union(new_docs)
            )

        affected_keys = self._ranges_of(new_docs)
        unaffected_buckets = anti_join(self.buckets, affected_keys)
        key_sizes = _compute_key_sizes(
            read_with_new_docs(semi_join(self.buckets, affected_keys))
        ).union(
            unaffected_buckets.selectExpr(
                "shiftleft(prefix, 64 - local_depth) AS key", "once", "with_copies"
            )
        )
        bucket_plan = materialize_as_table(_plan_buckets(key_sizes, bucket_bytes))
        reused_keys = materialize_keys(
            semi_join(unaffected_buckets, bucket_plan.select(*_BUCKET_KEYS)).select(
                *_BUCKET_KEYS
            )
        )
        buckets = union_all(
            [anti_join(bucket_plan, reused_keys), semi_join(self.buckets, reused_keys)]
        )
        self._store(
            buckets, read_with_new_docs(anti_join(self.buckets, reused_keys)), folder
        )
        return self.open(docs.sparkSession, folder)

    def unseen(
        self, docs: DataFrame, hash_fn: Callable[[Column], Column] = F.xxhash64
    ) -> DataFrame:
        """Return the rows whose text is not in the index, preserving all columns.

        Rows are compared only with the ``kept`` records of the buckets they hash to. ``hash_fn``
        must be the function this index was built with.
        """
        probes = _with_hash_key(docs, hash_fn)
        records = _read_pages(
            semi_join(self.buckets, self._ranges_of(probes)), self.folders
        )
        representatives = records.where("kept").select("key", _normalized_content())
        return unwrap(
            anti_join(probes.select("*", _normalized_content()), representatives)
        )

    def _ranges_of(self, keyed_docs: DataFrame) -> DataFrame:
        slots = keyed_docs.select(_directory_slot(self.global_depth)).distinct()
        return materialize_keys(semi_join(self.directory, slots).select(*_BUCKET_KEYS))

    def groups(self) -> DataFrame:
        """Return all rows with ``keep_id``, ``group_size`` and ``kept``; see ``mark_duplicates``."""
        output_cols = ["row", "keep_id", "group_size", "kept"]
        # Duplicates can span overflow pages, so merge them using one representative per page.
        overflow_records = self.records.where("overflowing")
        representatives = overflow_records.where("kept").select(
            "page", "key", "link", "keep_id", "group_size", _normalized_content()
        )
        duplicate_window = Window.partitionBy("key", "content").orderBy(
            F.desc("keep_id")
        )
        merged_groups = representatives.select(
            "page",
            "key",
            "link",
            F.first("keep_id").over(duplicate_window).alias("keep_id"),
            F.sum("group_size").over(_whole(duplicate_window)).alias("group_size"),
            (F.row_number().over(duplicate_window) == 1).alias("wins"),
        )
        merged_records = overflow_records.drop("keep_id", "group_size").join(
            merged_groups, ["page", "key", "link"]
        )
        return (
            self.records.where("NOT overflowing")
            .select(*output_cols)
            .union(
                merged_records.withColumn("kept", F.expr("kept AND wins")).select(
                    *output_cols
                )
            )
            .transform(unwrap, *output_cols[1:])
        )


def mark_duplicates(docs: DataFrame) -> DataFrame:
    """Add ``keep_id``, ``group_size`` and ``kept`` to rows with ``doc_id`` and ``text``.

    Texts are duplicates if their bytes match after lowercasing A-Z, with null treated as empty.
    Exactly one row per group is marked ``kept``, even if rows are identical: one with the largest
    id, with nulls ranked lowest. All rows and columns are preserved, except that existing columns
    with those three names are replaced. Empty input produces empty output.
    """
    return HashIndex.build(docs).groups()


def _with_hash_key(docs: DataFrame, hash_fn: Callable[[Column], Column]) -> DataFrame:
    return docs.select(row_as_struct(), hash_fn(normalize_text()).alias("key"))


def _compute_key_sizes(keyed_docs: DataFrame) -> DataFrame:
    size = f"coalesce(octet_length(row.text), 0) + {_RECORD_BYTES}L"
    return aggregate_by_key(
        keyed_docs, ["key"], once=f"max({size})", with_copies=f"sum({size})"
    )


def _plan_buckets(key_sizes: DataFrame, bucket_bytes: int) -> DataFrame:
    """Plan buckets from a size histogram over key prefixes of at most ``MAX_DEPTH`` bits."""
    keys, total_bytes = materialize_measured(
        key_sizes, "sum(once)", keep=materialize_as_table
    )
    capacity = max(bucket_bytes, total_bytes >> MAX_DEPTH - 2)
    bits = min(MAX_DEPTH, (total_bytes // capacity).bit_length() + 3)
    return split_buckets(keys.select("*", _directory_slot(bits)), bits, capacity)


def _read_buckets(spark: SparkSession, folder: str) -> DataFrame:
    return (
        spark.read.schema(_BUCKET_SCHEMA)
        .parquet(f"{folder}/buckets")
        .fillna({"folder": folder})
    )


def _read_pages(buckets: DataFrame, folders: Sequence[str]) -> DataFrame:
    """Read the records of the given buckets. Partition pruning skips all other pages."""
    page_expr = "explode(sequence(first_page, first_page + pages - 1)) AS page"
    pages = materialize_lookup(buckets.selectExpr("folder", page_expr))
    return union_all(
        semi_join(
            buckets.sparkSession.read.schema(_RECORD_SCHEMA).parquet(f"{folder}/pages"),
            pages.where(F.col("folder") == folder).select("page"),
        )
        for folder in folders
    )


def _normalized_content() -> Column:
    return normalize_text("row.text").cast("binary").alias("content")


def _whole(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def _resolve_hash_collisions(partitioned_docs: DataFrame) -> DataFrame:
    """Within each page, number the distinct texts per key and pick a representative for each."""
    chain_window = Window.partitionBy("page", "key").orderBy("content")
    duplicate_window = Window.partitionBy("page", "key", "content").orderBy(
        F.desc("doc_id")
    )
    marked_docs = partitioned_docs.select(
        "*", "row.doc_id", _normalized_content()
    ).withColumns(
        {
            "keep_id": F.first("doc_id").over(duplicate_window),
            "group_size": F.count("*").over(_whole(duplicate_window)),
            "kept": F.row_number().over(duplicate_window) == 1,
        }
    )
    return marked_docs.withColumn("link", F.dense_rank().over(chain_window)).drop(
        "doc_id", "content"
    )
