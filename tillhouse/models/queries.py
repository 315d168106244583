"""Queries that train and apply models on the sales data at ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.dimensions import products
from tillhouse.models import (
    categories,
    churn,
    customer_value,
    elasticity,
    forecast,
    profit,
    recommendations,
    segments,
    unusual_orders,
)
from tillhouse.plans.sales_data import open_sales


def uk_category_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a category for every named product, training on USA product names.

    The UK feed has no categories, which excludes the largest feed from every category report.
    """
    return categories.predict_categories(
        products.product_dimension(open_sales(spark, data_dir).retail_lines())
    )


def usa_profit_estimation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict profit for every USA sale, including those with missing profit.

    A line with sales but no profit lowers the margin of every group that includes it.
    """
    return profit.estimate_profit(open_sales(spark, data_dir).lines("usa"))


def uk_price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the price elasticity of demand for each UK product.

    This identifies products where a price increase would have little effect on volume.
    """
    return elasticity.estimate_price_elasticity(open_sales(spark, data_dir).lines("uk"))


def monthly_sales_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast six months of sales per feed and country, and backtest on the last six months.

    The backtest shows how reliable each country's forecast is.
    """
    return forecast.forecast_sales(open_sales(spark, data_dir).lines())


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster each feed's customers into five segments by purchasing behaviour.

    Five segments are few enough to run a separate campaign for each.
    """
    return segments.segment_customers(open_sales(spark, data_dir).retail_lines())


def customer_churn_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each customer makes no purchase in the six months from October 2024.

    The scores help target offers at customers at risk. Each includes the actual outcome for evaluation.
    """
    return churn.predict_churn(open_sales(spark, data_dir).retail_lines())


def customer_value_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each customer's spend over the next six months, and backtest on the last six months.

    This complements the churn score by indicating how much to spend on retaining each customer.
    """
    return customer_value.expected_sales(open_sales(spark, data_dir).retail_lines())


def uk_product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten products to each UK customer that they had not purchased before 2025.

    Later purchases are held out to evaluate the recommendations.
    """
    return recommendations.recommend_products(open_sales(spark, data_dir).lines("uk"))


def unusual_order_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all orders by how anomalous they are for their customer and feed.

    Only a few orders can be reviewed manually, so the ranking sets the review priority.
    """
    return unusual_orders.rank_unusual_orders(open_sales(spark, data_dir).lines())
