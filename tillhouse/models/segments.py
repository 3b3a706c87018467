"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame

from tillhouse.functions.money import sum_or_zero
from tillhouse.functions.sql import literal
from tillhouse.operators.keys import aggregate_by_key
from tillhouse.session import materialize

# Log-transform order counts and spend because they are long-tailed.
_FEATURES = ("-unix_date(last_order)", "ln(orders)", "log1p(greatest(spend, 0))")


def segment_customers(
    details: DataFrame, num_segments: int = 4, seed: int = 1
) -> DataFrame:
    """Return each customer's recency in days, order count, spend and k-means ``segment``."""
    customers = materialize(
        aggregate_by_key(
            details.dropna(subset=["customer_id", "order_date"]),
            ["customer_id"],
            last_order="max(order_date)",
            orders="count(*)",
            spend=sum_or_zero("total_amount"),
        )
    )
    stat_exprs = (
        f"array(avg({feature}), stddev_pop({feature}))" for feature in _FEATURES
    )
    ((latest_order_date, *feature_stats),) = customers.selectExpr(
        "max(last_order)", *stat_exprs
    ).collect()
    scaled_features = ", ".join(
        f"coalesce(({feature} - {mean}D) / {stddev}D, 0)" if stddev else "0D"
        for feature, (mean, stddev) in zip(_FEATURES, feature_stats, strict=True)
    )
    features_df = customers.selectExpr(
        "customer_id",
        f"date_diff({literal(latest_order_date)}, last_order) AS recency_days",
        "orders",
        "spend",
        f"array({scaled_features}) AS features",
    )
    if latest_order_date is None:
        return features_df.selectExpr("* EXCEPT (features)", "0 AS segment")
    model = KMeans(k=num_segments, seed=seed, tol=0.01, predictionCol="segment").fit(
        features_df
    )
    return model.transform(features_df).drop("features")
