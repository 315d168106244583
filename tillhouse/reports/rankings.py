"""Product rankings and order distributions per country. Large countries are partitioned across many tasks."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import month_of, year_and_month
from tillhouse.functions.numbers import safe_divide
from tillhouse.operators import ordering
from tillhouse.plans.marts import standardize_country
from tillhouse.plans.order_lines import TOTAL_TYPE, filter_lines


def rank_monthly_top_products(fact: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` products by sales per country and month, with their uncapped previous-month rank."""
    monthly_sales = (
        standardize_country(fact)
        .filter("product_id IS NOT NULL")
        .groupBy("country", month_of("order_date").alias("month_start"), "product_id")
        .agg(F.sum("sales_amount").alias("total_sales"))
        .dropna(subset=["month_start", "total_sales"])
    )
    sort_keys = [F.desc("total_sales"), "product_id"]
    ranked = ordering.with_rank(
        monthly_sales, "product_rank", ["country", "month_start"], sort_keys
    )
    rank = F.col("product_rank").cast("int")
    product_window = Window.partitionBy("country", "product_id").orderBy("month_start")
    sold_previous_month = F.lag("month_start").over(product_window) == F.add_months(
        "month_start", -1
    )
    previous_rank = F.when(sold_previous_month, F.lag(rank).over(product_window))
    return (
        ranked.withColumns(
            {"previous_rank": previous_rank, **year_and_month("month_start")}
        )
        .filter(rank <= top_n)
        .select(
            "country",
            "year",
            "month",
            rank.alias("product_rank"),
            "product_id",
            "total_sales",
            "previous_rank",
        )
    )


def assign_abc_classes(
    fact: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Assign an ABC class to each country's products with positive sales, based on cumulative sales share.

    A product is ``A`` if higher-ranked products account for less than ``a_percent`` of sales, ``B`` if they
    account for less than ``b_percent``, and ``C`` otherwise.
    """
    product_sales = (
        standardize_country(fact)
        .filter("product_id IS NOT NULL")
        .groupBy("country", "product_id")
        .agg(F.sum("sales_amount").alias("total_sales"))
        .filter("total_sales > 0")
    )
    sales = F.col("total_sales")
    cumulative_sales = F.col("so_far")
    country_sales = F.col("overall")
    sorted_by_sales = ordering.SortedGroups.of(
        product_sales, ["country"], [sales.desc(), "product_id"]
    )
    preceding_sales_x100 = (cumulative_sales - sales) * 100
    abc_class = (
        F.when(preceding_sales_x100 < country_sales * a_percent, "A")
        .when(preceding_sales_x100 < country_sales * b_percent, "B")
        .otherwise("C")
    )
    return sorted_by_sales.with_columns(
        so_far=ordering.running_sum(sales), overall=ordering.group_sum(sales)
    ).rows.select(
        "country",
        "product_id",
        sales,
        safe_divide(cumulative_sales, country_sales).alias("cumulative_share"),
        abc_class.alias("abc_class"),
    )


def compute_order_value_distribution(lines: DataFrame) -> DataFrame:
    """Compute order count, mean size and value, and exact order-value percentiles per feed and country."""
    group_keys = ["feed", "country"]
    orders = (
        filter_lines(
            lines,
            "order_id IS NOT NULL AND sales_amount IS NOT NULL",
            *group_keys,
            "order_id",
            "sales_amount",
        )
        .groupBy(*group_keys, "order_id")
        .agg(
            F.count("*").alias("lines"),
            F.sum("sales_amount").cast(TOTAL_TYPE).alias("value"),
        )
    )
    sum_exprs = F.sum("lines").alias("lines"), F.sum("value").alias("sales")
    order_count = F.sum("value_rows")
    return (
        ordering.cumulative_histogram(orders, group_keys, "value", *sum_exprs)
        .groupBy(*group_keys)
        .agg(
            order_count.alias("order_count"),
            safe_divide(F.sum("lines"), order_count).alias("mean_lines"),
            safe_divide(F.sum("sales"), order_count).alias("mean_value"),
            *(
                ordering.exact_percentile("value", percent).alias(f"p{percent}")
                for percent in (50, 90, 99)
            ),
            F.max("value").alias("max_value"),
        )
    )
