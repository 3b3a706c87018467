"""Exact item co-occurrence counts for baskets of any size.

Enumerating a basket's pairs is quadratic in its size, which is only acceptable for small baskets.
Large baskets are pruned by prefix filtering (Chaudhuri et al. 2006, "A Primitive Operator for
Similarity Joins in Data Cleaning"). Two items that share ``k`` baskets must share one that is not
among the ``k - 1`` largest of either. Candidate generation therefore excludes each item from its
``k - 1`` largest baskets, and only candidates are checked against them. No qualifying pair is lost.
"""

from pyspark.sql import DataFrame

from tillhouse.operators.keys import (
    prepare_skew_lookup,
    semi_join,
    anti_join,
    aggregate_by_key,
    union_all,
)
from tillhouse.session import materialize, materialize_measured

_PAIR_KEY = ["item_a", "item_b"]


def frequent_pairs(
    basket_items: DataFrame, min_support: int, tile_size: int = 256
) -> DataFrame:
    """Return the pairs ``item_a < item_b`` that share at least ``min_support`` baskets, with counts.

    ``basket_items`` has distinct rows of ``basket`` and ``item``. ``tile_size`` limits how many
    items a task pairs at once; it only affects performance.
    """
    sizes = aggregate_by_key(basket_items, ["basket"], size="count(*)").where(
        f"size > {tile_size}"
    )
    large_sizes, large_count = materialize_measured(sizes, "count(*)")
    if large_count:
        small_baskets = anti_join(basket_items, large_sizes.select("basket"))
        large_baskets = materialize(basket_items.join(large_sizes, "basket"))
        counts = _add_large_basket_pairs(
            _pairs_in_small_baskets(small_baskets),
            large_baskets,
            min_support,
            tile_size,
        )
    else:
        counts = aggregate_by_key(
            _pairs_in_small_baskets(basket_items), _PAIR_KEY, baskets="sum(baskets)"
        )
    return counts.where(f"baskets >= {min_support}")


def _pairs_in_small_baskets(basket_items: DataFrame) -> DataFrame:
    """Enumerate the pairs in baskets of bounded size, expanding identical itemsets only once."""
    itemsets = aggregate_by_key(
        basket_items, ["basket"], items="sort_array(collect_list(item))"
    )
    itemset_counts = aggregate_by_key(
        itemsets.where("size(items) > 1"), ["items"], baskets="count(*)"
    )
    exploded = itemset_counts.selectExpr("*", "posexplode(items) AS (place, item_a)")
    return exploded.selectExpr(
        "item_a", "explode(slice(items, place + 2, size(items))) AS item_b", "baskets"
    )


def _add_large_basket_pairs(
    small_pairs: DataFrame, large_baskets: DataFrame, min_support: int, tile_size: int
) -> DataFrame:
    rank = "row_number() OVER (PARTITION BY item ORDER BY size DESC, basket) AS rank"
    ranked = large_baskets.selectExpr("basket", "item", rank)
    pruned_items = materialize(ranked.where(f"rank < {min_support}").drop("rank"))
    tiled_pairs = _pairs_in_tiles(
        anti_join(large_baskets.drop("size"), pruned_items), tile_size
    )
    candidates = materialize(
        aggregate_by_key(
            union_all([small_pairs, tiled_pairs]), _PAIR_KEY, baskets="sum(baskets)"
        )
    )

    def find_pruned_pairs(pruned_col: str, other_col: str) -> DataFrame:
        probes = candidates.join(pruned_items.toDF("basket", pruned_col), pruned_col)
        return semi_join(
            probes, large_baskets.selectExpr("basket", f"item AS {other_col}")
        )

    pruned_pairs = union_all(
        [find_pruned_pairs(*_PAIR_KEY), find_pruned_pairs(*_PAIR_KEY[::-1])]
    )
    pruned_pairs = (
        pruned_pairs.select(*_PAIR_KEY, "basket")
        .distinct()
        .selectExpr(*_PAIR_KEY, "1L AS baskets")
    )
    return aggregate_by_key(
        candidates.union(pruned_pairs), _PAIR_KEY, baskets="sum(baskets)"
    )


def _pairs_in_tiles(basket_items: DataFrame, tile_size: int) -> DataFrame:
    """Enumerate the pairs in large baskets, split into blocks to parallelize the self-join."""
    block_counts = prepare_skew_lookup(
        aggregate_by_key(
            basket_items, ["basket"], blocks=f"ceil(count(*) / {tile_size})"
        )
    )
    replicated = basket_items.join(block_counts, "basket").selectExpr(
        "basket",
        "item",
        "pmod(xxhash64(item), blocks)",
        "explode(sequence(0, blocks - 1))",
    )
    left = replicated.toDF("basket", "item_a", "block_a", "block_b")
    right = replicated.toDF("basket", "item_b", "block_b", "block_a")
    pairs = left.join(right.hint("shuffle_hash"), ["basket", "block_a", "block_b"])
    return pairs.where("item_a < item_b").selectExpr(*_PAIR_KEY, "1L AS baskets")
