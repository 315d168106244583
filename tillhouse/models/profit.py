"""Profit imputation for order lines with missing profit.

Cost of goods is a fraction of list price that depends on the sub-category. The margin on the discounted
price therefore decreases linearly with the ratio of list price to sales, 1 / (1 - discount). One linear
regression is fitted per sub-category, shrunk towards the global fit where data is sparse.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import join_null_safe
from tillhouse.plans.order_lines import filter_lines
from tillhouse.runtime import checkpoint_dataframe

TEST_START_DATE = date(2025, 1, 1)

# Weight of the global fit as a prior, expressed as a number of order lines in a sub-category.
_PRIOR_LINES = 1.0


def estimate_profit(
    lines: DataFrame, test_start_date: date = TEST_START_DATE, max_margin: float = 10.0
) -> DataFrame:
    """Predict profit for every line with positive sales, training on known profits before ``test_start_date``.

    Training margins are clipped to +/- ``max_margin`` so that a data entry error cannot distort the fit;
    pass infinity to disable clipping. Discounts outside [0, 1) are treated as missing.
    """
    output_cols = ["order_id", "product_id", "order_date", "sales_amount", "profit"]
    split_expr = f"CASE WHEN profit IS NULL THEN 'score' WHEN order_date >= DATE '{test_start_date}' THEN 'test' ELSE 'train' END"
    markup_expr = "if(discount >= 0 AND discount < 1, 1d / (1 - discount), NULL)"
    sales_df = filter_lines(
        lines, "sales_amount > 0", *output_cols, "sub_category", "discount"
    ).selectExpr(
        *output_cols,
        "sub_category",
        f"{split_expr} AS split",
        f"{markup_expr} AS markup",
    )
    stats_df = checkpoint_dataframe(
        _compute_regression_sums(sales_df.filter("split = 'train'"), max_margin)
    )
    global_stats = (
        stats_df.filter("is_overall")
        .fillna({"markup": 1.0, "spread": 0.0, "covariation": 0.0})
        .first()
    )
    if global_stats is None:
        return sales_df.select(
            *output_cols, "split", F.lit(0.0).alias("predicted_profit")
        )

    global_slope = (
        global_stats.covariation / global_stats.spread
        if global_stats.spread > 1e-9
        else 0.0
    )
    line_count = F.col("lines")
    smoothed_margin = (
        F.col("margin") * line_count + global_stats.margin * _PRIOR_LINES
    ) / (line_count + _PRIOR_LINES)
    coefficients_df = stats_df.filter("NOT is_overall").select(
        "sub_category",
        F.col("markup").alias("usual_markup"),
        smoothed_margin.alias("usual_margin"),
        (
            (F.col("covariation") + global_slope * _PRIOR_LINES)
            / (F.col("spread") + _PRIOR_LINES)
        ).alias("slope"),
    )
    default_coefficients = {
        "usual_markup": global_stats.markup,
        "usual_margin": global_stats.margin,
        "slope": global_slope,
    }
    margin_expr = "usual_margin + slope * coalesce(markup - usual_markup, 0)"
    joined_df = join_null_safe(
        sales_df, coefficients_df, ["sub_category"], "left"
    ).fillna(default_coefficients)
    return joined_df.selectExpr(
        *output_cols, "split", f"sales_amount * ({margin_expr}) AS predicted_profit"
    )


def _compute_regression_sums(train_df: DataFrame, max_margin: float) -> DataFrame:
    """Compute the statistics for a least-squares regression of margin on markup, per sub-category and overall."""
    margin = F.col("profit").cast("double") / F.col("sales_amount")
    clipped_df = train_df.withColumn(
        "margin", F.greatest(F.lit(-max_margin), F.least(margin, F.lit(max_margin)))
    )
    return clipped_df.rollup("sub_category").agg(
        (F.grouping_id() == 1).alias("is_overall"),
        F.count("*").alias("lines"),
        F.avg("margin").alias("margin"),
        F.avg("markup").alias("markup"),
        F.regr_sxx("margin", "markup").alias("spread"),
        F.regr_sxy("margin", "markup").alias("covariation"),
    )
