"""Sketch- and model-based queries whose results are approximate within a stated error."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.models.forecast import forecast_orders
from tillhouse.models.product_groups import predict_groups
from tillhouse.models.segments import segment_customers
from tillhouse.queries.trial import create_empty_warehouse, read
from tillhouse.reports import estimates
from tillhouse.tables import ORDER_DETAILS, ORDER_LINES, ORDERS, PRODUCTS

FORECAST_START = date(2023, 9, 5)


def approx_order_value_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile order value, per outlet and overall."""
    return estimates.order_value_quantiles(read(spark, folder, ORDERS))


def approx_weekly_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Write one customer sketch per store and day, then merge them into weekly distinct counts."""
    warehouse = create_empty_warehouse(spark)
    daily_sketches_df = estimates.daily_customer_sketches(
        read(spark, folder, ORDER_DETAILS)
    )
    warehouse.overwrite({estimates.DAILY_CUSTOMERS: daily_sketches_df})
    return estimates.weekly_customers(warehouse.read(estimates.DAILY_CUSTOMERS))


def approx_best_sellers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate which SKUs appear on at least 0.5% of all order lines."""
    return estimates.best_sellers(read(spark, folder, ORDER_LINES))


def forecast_outlet_orders(
    spark: SparkSession, folder: str, start_date: date = FORECAST_START
) -> DataFrame:
    """Forecast a week of orders per outlet, alongside actual and prior-week order counts."""
    return forecast_orders(read(spark, folder, ORDERS), start_date)


def predict_product_group(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each product's group with a model trained on product names."""
    return predict_groups(read(spark, folder, PRODUCTS))


def customer_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Group customers into four segments by recency, frequency and monetary value (RFM)."""
    return segment_customers(read(spark, folder, ORDER_DETAILS))
