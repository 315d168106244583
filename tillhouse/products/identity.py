"""Entity resolution for products with multiple ids, within and across feeds."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.text import words_of
from tillhouse.operators.graph import connected_components
from tillhouse.operators.joins import skew_aware_join
from tillhouse.operators.similarity import jaccard_join
from tillhouse.plans.order_lines import IS_SALE, TOTAL_TYPE, filter_lines
from tillhouse.runtime import checkpoint_dataframe


def find_identity_groups(lines: DataFrame) -> DataFrame:
    """Group product ids into connected components linked by shared names.

    Names are lowercased and trimmed before comparison. Each id is linked only to the minimum id with
    the same name, so the edge count is linear rather than quadratic in the number of ids sharing a name.
    """
    sale_lines = filter_lines(
        lines,
        f"product_id IS NOT NULL AND {IS_SALE}",
        "product_id",
        "product_name",
        "quantity",
        "sales_amount",
    )
    product_names = checkpoint_dataframe(
        sale_lines.groupBy("product_id", "product_name")
        .agg(F.sum("sales_amount").alias("sales"))
        .selectExpr(
            "product_id", "nullif(lower(trim(product_name)), '') AS name", "sales"
        )
    )
    min_id_by_name = product_names.groupBy("name").agg(F.min("product_id").alias("b"))
    components = connected_components(
        skew_aware_join(
            product_names.withColumnRenamed("product_id", "a"), min_id_by_name, ["name"]
        )
    )
    products = (
        product_names.groupBy("product_id")
        .agg(F.sum("sales").alias("sales"))
        .join(components.withColumnRenamed("node", "product_id"), "product_id", "left")
        .withColumn("group_id", F.coalesce("component", "product_id"))
    )
    groups = products.groupBy("group_id").agg(
        F.count("*").alias("group_size"),
        F.sum("sales").cast(TOTAL_TYPE).alias("group_sales"),
    )
    return skew_aware_join(products, groups, ["group_id"]).select(
        "product_id", "group_id", "group_size", "group_sales"
    )


def match_products_across_feeds(
    products: DataFrame, threshold: Fraction = Fraction(7, 10)
) -> DataFrame:
    """Match USA and UK product dimension rows whose name tokens have a Jaccard similarity of at least ``threshold``."""
    tokenized_names = products.select(
        (F.col("feed") == "usa").alias("is_left"),
        "product_id",
        "product_name",
        words_of(F.col("product_name")).alias("words"),
    )
    return jaccard_join(tokenized_names, threshold).selectExpr(
        "left.product_id AS usa_product_id",
        "right.product_id AS uk_product_id",
        "left.product_name AS usa_name",
        "right.product_name AS uk_name",
        "similarity",
    )
