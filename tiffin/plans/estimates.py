"""Approximate aggregation jobs, and ML jobs that train on data before ``cutoff``."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tiffin.models import demand, recommendations, slow_cooking, travel_time, zones
from tiffin.operators import enrich, facts, sketches
from tiffin.plans.inputs import REPORT_DAY, Inputs
from tiffin.workspace import new_temp_path


def approx_category_reach(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write sketches per category and day, then estimate distinct orders and customers at each aggregation level."""
    inputs = Inputs(spark, data_dir)
    folder = folder or new_temp_path(spark, "reach")
    order_lines = facts.explode_items(inputs.orders_with("product_id"))
    daily_sketches = sketches.build_reach_sketches(
        enrich.enrich_items(order_lines, inputs.products)
    )
    daily_sketches.write.parquet(folder)
    return sketches.reach(spark.read.schema(daily_sketches.schema).parquet(folder))


def approx_delivery_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate hourly percentiles of order-to-delivery time without a full sort."""
    inputs = Inputs(spark, data_dir)
    return sketches.estimate_delivery_percentiles(inputs.orders, inputs.statuses)


def approx_best_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters (products on roughly 1% or more of a day's order lines) without counting every product."""
    return sketches.estimate_best_sellers(
        facts.explode_items(Inputs(spark, data_dir).orders_with("product_id"))
    )


def cluster_delivery_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster in-city orders into eight delivery zones whose centroids are candidate courier standby locations."""
    return zones.assign_delivery_zones(Inputs(spark, data_dir).orders)


def predict_delivery_time(
    spark: SparkSession, data_dir: str, cutoff: datetime = REPORT_DAY
) -> DataFrame:
    """Train on earlier trips and return the travel times predicted at dispatch alongside the actuals."""
    inputs = Inputs(spark, data_dir)
    return travel_time.backtest(inputs.orders, inputs.statuses, cutoff)


def predict_slow_cooking(
    spark: SparkSession, data_dir: str, cutoff: datetime = REPORT_DAY
) -> DataFrame:
    """Train on earlier orders and return each order's risk of cooking for over a minute, with the actual outcome."""
    inputs = Inputs(spark, data_dir)
    return slow_cooking.backtest(
        inputs.orders_with("quantity"), inputs.statuses, cutoff
    )


def forecast_category_demand(
    spark: SparkSession, data_dir: str, cutoff: datetime = REPORT_DAY
) -> DataFrame:
    """Forecast quantity per category for the next 18 hours from three days of history, alongside the actuals."""
    inputs = Inputs(spark, data_dir)
    return demand.backtest(
        inputs.orders_with("product_id", "quantity"), inputs.products, cutoff
    )


def recommend_products(
    spark: SparkSession, data_dir: str, cutoff: datetime = REPORT_DAY
) -> DataFrame:
    """Return the top ten product recommendations per customer, excluding previous purchases."""
    inputs = Inputs(spark, data_dir)
    baskets = recommendations.purchase_baskets(
        inputs.orders_with("product_id"), inputs.products, cutoff
    )
    return recommendations.recommend(baskets, inputs.products)
