"""Join texts by the Jaccard similarity of their word shingles, using an LSH forest.

The forest's tries are stored as one sorted, range-partitioned dataset. Candidate pairs are verified
on their shingle sets, so there are no false positives, and matches per text are not capped.

Pairs are never materialized as rows. Exact duplicates collapse into one *leaf*, and an oversized
node is split into blocks that are compared pairwise in *tiles*. Each pair is assigned to the first
tree that matches it, and a tile returns one row per text: its link count in that tile and one text
it is connected to. Shingle sets are only shuffled to tiles that still have a pair to verify after
filtering on labels.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.columns import (
    get_shuffle_partitions,
    text_or_empty,
    unwrap,
    row_as_struct,
)
from tillhouse.llm.forest import TILE_KEYS, LshForest, with_siblings
from tillhouse.llm.minhash import DIGITS
from tillhouse.llm.scratch import materialize
from tillhouse.operators.graph import connected_components
from tillhouse.operators.keys import prepare_skew_lookup, semi_join, aggregate_by_key

_DOC_KEYS = ["doc", "digest"]


def similarity_join(docs: DataFrame, forest: LshForest) -> DataFrame:
    """Return each row's ``doc_id``, cluster and ``n_links`` (other rows with a similar ``text``).

    A cluster is a connected component of linked rows; ``class_id`` is its minimum id and
    ``class_size`` its row count. Texts too short for a shingle only match texts with the same
    words, so null, empty and blank texts form one cluster. Duplicate rows link to each other, ids
    may be null or non-unique, and other columns are ignored. Empty input gives an empty result.
    """
    sketches, clusters = _cluster_documents(docs, forest)
    clustered = sketches.select("doc_id", "digest").join(
        prepare_skew_lookup(clusters), "digest"
    )
    return clustered.select("doc_id", "class_id", "class_size", "n_links")


def drop_near_duplicates(docs: DataFrame, forest: LshForest) -> DataFrame:
    """Keep the row with the minimum id in each ``similarity_join`` cluster, with all columns."""
    representatives = (
        _cluster_documents(docs, forest)[1]
        .where("leader.digest = digest")
        .select("leader.*")
    )
    representative_docs = _join_on_doc_keys(
        docs.select(row_as_struct(), *_doc_key_columns()), representatives
    )
    return unwrap(representative_docs.dropDuplicates(_DOC_KEYS))


def _doc_key_columns() -> list[Column]:
    """Return a document's join keys: its id (nulls last) and 128 bits of its text's SHA-256."""
    return [
        F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1)).alias("doc"),
        F.unhex(F.substring(F.sha2(text_or_empty(), 256), 1, 32)).alias("digest"),
    ]


def _join_on_doc_keys(docs: DataFrame, lookup: DataFrame) -> DataFrame:
    """Join with a shuffle hash join so that the texts are streamed and never sorted."""
    return docs.join(lookup.hint("shuffle_hash"), _DOC_KEYS)


def _cluster_documents(
    docs: DataFrame, forest: LshForest
) -> tuple[DataFrame, DataFrame]:
    """Return the sketch of each row and the cluster of each distinct text."""
    keyed_docs = docs.select(F.col("doc_id").cast("long"), *_doc_key_columns(), "text")
    schema = "doc_id long, doc long, digest binary, shingles long, labels array<long>"
    sketches = materialize(keyed_docs.mapInArrow(forest.sketch, schema))
    sketch_cols = ["digest", "shingles", "labels"]
    texts = aggregate_by_key(
        sketches, sketch_cols, doc_id="min(doc_id)", doc="min(doc)", copies="count(*)"
    )
    texts = materialize(texts.withColumn("leaf", F.monotonically_increasing_id()))
    candidates = materialize(_find_candidates(texts, forest))
    links = materialize(_verify_candidates(keyed_docs, texts, candidates, forest))
    return sketches, _assign_clusters(texts, links)


def _label_prefix(depth: int | Column) -> Column:
    shift_bits = F.lit(8 * (DIGITS - depth))
    return F.call_function("shiftright", F.col("label"), shift_bits).alias("prefix")


def _build_tries(texts: DataFrame, forest: LshForest) -> tuple[DataFrame, list[int]]:
    """Return the leaves that may have a candidate, and the matching depth for each tree."""
    min_depth = min(forest.depths({}))
    leaves = materialize(
        texts.selectExpr("leaf", "shingles", "posexplode(labels) AS (tree, label)")
        .repartitionByRange("tree", "label", "leaf")
        .sortWithinPartitions("tree", "label")
        .mapInArrow(
            partial(with_siblings, min_depth),
            "leaf long, shingles long, tree int, label long",
        )
    )
    child_prefix = _label_prefix(min(min_depth + 1, DIGITS)).alias("child")
    children = leaves.groupBy("tree", _label_prefix(min_depth), child_prefix).count()
    cross_pairs_sql = "(pow(sum(count), 2) - sum(pow(count, 2))) / 2"
    extra_pairs = (
        aggregate_by_key(children, ["tree", "prefix"], pairs=cross_pairs_sql)
        .groupBy("tree")
        .sum("pairs")
    )
    return leaves, forest.depths(dict(extra_pairs.collect()))


def _repartition_by_tile(df: DataFrame, sort_col: str) -> DataFrame:
    return df.repartition(get_shuffle_partitions(df), *TILE_KEYS).sortWithinPartitions(
        *TILE_KEYS, sort_col
    )


def _find_candidates(texts: DataFrame, forest: LshForest) -> DataFrame:
    leaves, depths = _build_tries(texts, forest)
    members = leaves.select(
        "leaf", "shingles", "tree", _label_prefix(F.lit(depths)[F.col("tree")])
    )
    num_blocks_sql = f"greatest(count(*) / {forest.block_texts}, sum(shingles) / {forest.block_shingles})"
    nodes = aggregate_by_key(
        members,
        ["tree", "prefix"],
        size="count(*)",
        blocks=f"least(count(*), ceil({num_blocks_sql}))",
    )
    tiled = (
        members.join(prepare_skew_lookup(nodes.where("size > 1")), ["prefix", "tree"])
        .join(texts.select("leaf", "labels"), "leaf")
        .selectExpr("*", "pmod(xxhash64(leaf), blocks) AS block")
        .selectExpr("*", "explode(sequence(0, blocks - 1)) AS other")
        .selectExpr("*", "least(block, other) AS low", "greatest(block, other) AS high")
        .select(*TILE_KEYS, "leaf", "block", "labels")
    )
    schema = "prefix long, tree int, low long, high long, leaf long, slot long, partners binary"
    return _repartition_by_tile(tiled, "block").mapInArrow(
        partial(forest.screen, depths), schema
    )


def _verify_candidates(
    keyed_docs: DataFrame, texts: DataFrame, candidates: DataFrame, forest: LshForest
) -> DataFrame:
    candidate_keys = semi_join(texts, candidates.select("leaf")).select(
        *_DOC_KEYS, "leaf", "copies"
    )
    shingle_sets = (
        _join_on_doc_keys(keyed_docs, candidate_keys)
        .dropDuplicates(_DOC_KEYS)
        .select("leaf", "copies", "text")
        .mapInArrow(forest.shingle_sets, "leaf long, copies long, members array<long>")
    )
    tiled = _repartition_by_tile(candidates.join(shingle_sets, "leaf"), "slot")
    return tiled.mapInArrow(forest.verify, "leaf long, links long, root long")


def _assign_clusters(texts: DataFrame, links: DataFrame) -> DataFrame:
    """Return each text's cluster, its representative's keys (``leader``) and links per copy."""
    components = connected_components(links.select("leaf", "root")).toDF(
        "leaf", "component"
    )
    labelled = (
        texts.join(components, "leaf", "left")
        .join(aggregate_by_key(links, ["leaf"], links="sum(links)"), "leaf", "left")
        .selectExpr(
            *_DOC_KEYS,
            "doc_id",
            "copies",
            "coalesce(component, leaf) AS component",
            "copies - 1 + coalesce(links, 0) AS n_links",
        )
    )
    labelled = materialize(labelled)
    clusters = aggregate_by_key(
        labelled,
        ["component"],
        class_id="min(doc_id)",
        class_size="sum(copies)",
        leader="min(struct(doc, digest))",
    )
    return labelled.join(prepare_skew_lookup(clusters), "component").drop(
        "doc_id", "doc"
    )
