"""Mix sources to target weights by Sainte-Laguë apportionment, using only DataFrame operations.

The token budget is split into equal blocks. Blocks are allocated to sources by highest quotient,
then to each source's shards in the same way, so every shard has an integer quota and can be sampled
independently. Each shard sorts its documents by a seeded hash and reads its quota of blocks from a
seeded offset, wrapping around at the end. Multiple passes oversample documents evenly.

Only the sources table, with one small row per source, is sorted in a single partition.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.columns import unwrap, row_as_struct
from tillhouse.operators.keys import aggregate_by_key
from tillhouse.session import materialize_lookup, materialize_measured

# Reduce the block size until sources average this many blocks, so small corpora mix accurately too.
MIN_BLOCKS_PER_SOURCE = 2000


def assign_round_robin_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign weights round-robin to the sources in ``docs``, sorted by code point, nulls last."""
    source_index = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weight = F.lit([float(weight) for weight in weights])[source_index % len(weights)]
    return docs.select("source").distinct().withColumn("weight", weight)


def mix_sources(
    docs: DataFrame,
    size: Column,
    weights: DataFrame,
    budget_ratio: float,
    max_epochs: int,
    block_tokens: int = 2048,
    shard_docs: int = 4096,
    seed: int = 0,
) -> DataFrame:
    """Compute how many tokens to sample from each document to match the source weights.

    ``docs`` needs ``doc_id`` and ``source`` columns, and ``size`` gives each row's token count. The
    budget is ``budget_ratio`` times the total token count, split across sources by their ``weight``
    in ``weights``. Each target is capped at ``max_epochs`` times the source size, and the excess is
    redistributed. Adds or overwrites these columns: ``size``, ``source_size``, ``target`` (per
    source), ``taken`` (sampled tokens, including repeats) and ``copies`` (``taken`` rounded to
    whole documents).

    Null is treated as its own source. Sources without a positive weight and rows with a zero or
    null size contribute no tokens. Duplicate rows count as separate documents. The result is
    deterministic for the same rows and seed, regardless of partitioning. Each shard holds about
    ``shard_docs`` rows, however large the source is.
    """
    # Wrap the source in a struct to make the join key null-safe.
    source_key = F.struct("source").alias("origin")
    size = F.coalesce(size.cast("long"), F.lit(0)).alias("size")
    rows = docs.select(row_as_struct(), source_key, size)
    rows = rows.withColumn("draw", F.xxhash64("row.doc_id", "size", F.lit(seed)))
    shard_counts = aggregate_by_key(
        rows, ["origin"], shards=f"ceil(count(*) / {shard_docs})"
    )
    rows = rows.join(materialize_lookup(shard_counts), "origin")
    rows = rows.selectExpr("* EXCEPT (shards)", "pmod(draw, shards) AS shard")

    shards = aggregate_by_key(rows, ["origin", "shard"], shard_size="sum(size)")
    shards, total_tokens = materialize_measured(shards, "sum(shard_size)")
    source_weights = weights.groupBy(source_key).agg(
        F.max("weight").cast("double").alias("weight")
    )
    sources = aggregate_by_key(shards, ["origin"], source_size="sum(shard_size)")
    sources = compute_capped_targets(
        sources.join(source_weights, "origin", "left"),
        budget_ratio * total_tokens,
        max_epochs,
    )
    sources, num_sources = materialize_measured(sources, "count(*)")
    block_size = max(
        1,
        min(
            block_tokens, total_tokens // (MIN_BLOCKS_PER_SOURCE * max(1, num_sources))
        ),
    )

    quotas = materialize_lookup(
        _compute_shard_quotas(sources, shards, block_size, max_epochs)
    )
    mixed = _sample_blocks(rows.join(quotas, ["origin", "shard"]), block_size, seed)
    return unwrap(mixed, "size", "source_size", "target", "taken", "copies")


def compute_capped_targets(
    sources: DataFrame, budget: float, max_epochs: int
) -> DataFrame:
    """Add each source's ``target``: its share of ``budget`` by ``weight``, up to its cap.

    Uses water-filling: sources reach their caps in order of cap / weight. Each source's candidate
    level assumes that all preceding sources are capped and the rest share the remaining budget.
    The final level is the maximum candidate.
    """
    weight = F.greatest(F.col("weight"), F.lit(0.0))
    cap = F.when(weight > 0, F.col("source_size") * float(max_epochs)).otherwise(0.0)
    cap_window = Window.orderBy(F.try_divide(cap, weight), weight)
    prior_caps = (
        F.sum(cap).over(cap_window.rowsBetween(Window.unboundedPreceding, 0)) - cap
    )
    prior_weight = (
        F.sum(weight).over(cap_window.rowsBetween(Window.unboundedPreceding, 0))
        - weight
    )
    candidate_level = F.try_divide(
        budget - prior_caps, F.sum(weight).over(Window.partitionBy()) - prior_weight
    )
    level = F.coalesce(F.max("level").over(Window.partitionBy()), F.lit(0.0))
    with_level = sources.withColumn("level", candidate_level)
    return with_level.withColumn("target", F.least(cap, level * weight)).drop("level")


def apportion_sainte_lague(
    parties: DataFrame, group_cols: Sequence[str], party_col: str
) -> DataFrame:
    """Add ``seats`` by apportioning each group's ``house`` seats with the Sainte-Laguë method.

    Seats go to the highest quotients ``votes / 1, votes / 3, votes / 5, ...`` across the parties in
    a group. Ties go to the lowest ``party_col`` value.

    With m parties, the rounded shares of ``house - m / 2`` and ``house + m / 2`` seats are lower
    and upper bounds on each allocation. Only quotients between the bounds are ranked, so the cost
    does not grow with the number of seats.
    """
    group_window = Window.partitionBy(*group_cols)
    share = F.coalesce(
        F.try_divide("votes", F.sum("votes").over(group_window)), F.lit(0.0)
    )
    margin = F.count("*").over(group_window) / 2 + 1
    with_bounds = parties.withColumns(
        {
            "certain": F.floor(
                share * F.greatest(F.col("house") - margin, F.lit(0)) + 0.5
            ),
            "possible": F.floor(share * (F.col("house") + margin) + 0.5),
        }
    ).withColumn("open", F.col("house") - F.sum("certain").over(group_window))
    # Each party's first row holds its guaranteed seats and does not compete for the remaining ones.
    candidates = with_bounds.withColumn(
        "seat", F.explode(F.sequence("certain", "possible"))
    )
    quotient = F.expr("IF(seat > certain, votes / (2 * seat - 1), NULL)")
    rank = F.row_number().over(
        group_window.orderBy(quotient.desc_nulls_last(), party_col)
    )
    allocated = candidates.withColumn("place", rank).where(
        "seat = certain OR place <= open"
    )
    return aggregate_by_key(allocated, parties.columns, seats="max(seat)")


def _compute_shard_quotas(
    sources: DataFrame, shards: DataFrame, block_size: int, max_epochs: int
) -> DataFrame:
    """Compute each shard's number of ``blocks`` (the last may be partial) and its ``quota``."""
    shards = shards.withColumn(
        "blocks", F.expr(f"(shard_size + {block_size - 1}) DIV {block_size}")
    )
    target_blocks_sql = "coalesce(try_divide(target, source_size), 0) * blocks"
    source_votes = sources.join(
        aggregate_by_key(shards, ["origin"], blocks="sum(blocks)"), "origin"
    ).selectExpr(
        "origin",
        "source_size",
        "target",
        f"{target_blocks_sql} AS votes",
        f"floor(sum({target_blocks_sql}) OVER () + 0.5) AS house",
    )
    source_quotas = apportion_sainte_lague(source_votes, [], "origin").selectExpr(
        "origin", "source_size", "target", "seats AS house"
    )
    shard_votes = shards.join(source_quotas, "origin").withColumn(
        "votes", F.col("blocks").cast("double")
    )
    return apportion_sainte_lague(shard_votes, ["origin"], "shard").selectExpr(
        "* EXCEPT (votes, house, seats)",
        f"least(seats, {max_epochs} * blocks) AS quota",
    )


def _sample_blocks(rows: DataFrame, block_size: int, seed: int) -> DataFrame:
    """Add ``taken`` and ``copies`` from each row's overlap with its shard's sampled block range."""
    shard_window = Window.partitionBy("origin", "shard").orderBy("draw", "size")
    end_offset = F.sum("size").over(
        shard_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    num_blocks = F.greatest("blocks", F.lit(1))
    start_block = F.pmod(F.xxhash64("origin", "shard", F.lit(seed)), num_blocks)

    def count_tokens_before(block_index: Column) -> Column:
        """Count the row's tokens in the blocks before ``block_index``, with wraparound."""
        epochs = F.call_function("div", block_index, num_blocks)
        offset_in_row = block_index % num_blocks * block_size - (
            F.col("end") - F.col("size")
        )
        return epochs * F.col("size") + F.greatest(
            F.lit(0), F.least("size", offset_in_row)
        )

    sampled = rows.withColumn("end", end_offset).withColumn(
        "taken",
        count_tokens_before(start_block + F.col("quota"))
        - count_tokens_before(start_block),
    )
    return sampled.withColumn(
        "copies", F.expr("int((2 * taken + size) DIV greatest(2 * size, 1))")
    )
