"""Product relationship queries over the sales data at ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.dimensions import products
from tillhouse.plans.sales_data import open_sales
from tillhouse.products import affinity, bundles, identity


def product_pair_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of products bought in the same order, with confidence and lift.

    Lift distinguishes cross-sell candidates from pairs that co-occur only because both products are popular.
    """
    return affinity.pair_affinity(open_sales(spark, data_dir).retail_lines())


def product_copurchase_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's centrality in the co-purchase graph.

    Discontinuing a central product also puts the sales of related products at risk.
    """
    return affinity.copurchase_rank(open_sales(spark, data_dir).retail_lines())


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return frequent itemsets of two or more products.

    These are candidates for product bundles.
    """
    return bundles.find_frequent_itemsets(open_sales(spark, data_dir).retail_lines())


def product_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group UK stock codes into products by following code and name changes transitively.

    Without this, a code change looks like one discontinued product and one new product.
    """
    return identity.find_identity_groups(open_sales(spark, data_dir).lines("uk"))


def cross_feed_product_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match USA and UK products by name.

    The two feeds share no product ids, so products sold in both can only be matched by name.
    """
    return identity.match_products_across_feeds(
        products.product_dimension(open_sales(spark, data_dir).retail_lines())
    )
