"""Exact medians per group, without collecting any group's values in one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tillhouse.operators.keys import aggregate_by_key


def exact_median(
    value_counts: DataFrame, key: Sequence[str], bucket_width: int = 10_000
) -> DataFrame:
    """Compute the ``median`` per key from rows of distinct ``value`` and its frequency, ``times``.

    Values are first counted in buckets of ``bucket_width`` to find the one or two that contain the
    middle ranks. Only those buckets are sorted, and the width bounds their cardinality.
    """
    partition_by = ", ".join(key)
    bucket_expr = f"floor(value / {bucket_width}) AS band"
    bucketed = value_counts.where("value IS NOT NULL").selectExpr("*", bucket_expr)
    histogram = aggregate_by_key(
        bucketed, [*key, "band"], size="sum(times)"
    ).selectExpr(
        "*",
        f"sum(size) OVER (PARTITION BY {partition_by} ORDER BY band) - size AS before",
        f"sum(size) OVER (PARTITION BY {partition_by}) AS n",
    )
    median_ranks = histogram.selectExpr(
        "*", "explode(array((n + 1) DIV 2, n DIV 2 + 1)) AS place"
    )
    median_buckets = aggregate_by_key(
        median_ranks.where("place > before AND place <= before + size"),
        [*key, "band"],
        places="collect_list(place - before)",
    )
    cumulative_counts = bucketed.join(median_buckets, [*key, "band"]).selectExpr(
        "*",
        f"sum(times) OVER (PARTITION BY {partition_by}, band ORDER BY value) AS through",
    )
    median_values = cumulative_counts.selectExpr("*", "explode(places) AS place")
    median_values = median_values.where("place > through - times AND place <= through")
    return aggregate_by_key(median_values, key, median="CAST(avg(value) AS double)")
