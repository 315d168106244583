"""Expected spend per customer over the coming months.

The baseline is each customer's historical run rate. How much of it is retained depends on purchase frequency and
recency, so customers are banded by both, and each band's ratio of actual to run-rate sales is estimated from earlier
periods. The model is a small table of aggregates and needs no iterative training.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.models.histories import build_customer_histories

_RECENCY_KEYS = ["feed", "periods_back", "recency_band"]
# Added to tenure so that a single purchase yesterday is not extrapolated to one purchase per day.
_SETTLING_DAYS = 90
# Prior strength, in customers, for shrinking each band's rate toward the overall rate of its recency band.
_PRIOR_CUSTOMERS = 5


def expected_sales(lines: DataFrame, months: int = 6) -> DataFrame:
    """Predict each customer's sales for the ``months`` after their feed's last purchase, as a ``future`` row.

    Customers who already existed one period earlier also get a ``backtest`` row, which uses only the data available
    at that time and includes the actual sales.
    """
    histories = build_customer_histories(lines, None, months).withColumns(
        {
            "pace": F.expr(
                f"double(past_sales) / (tenure + {_SETTLING_DAYS}) * 365 * {months} / 12"
            ),
            "visit_band": F.expr("least(floor(log2(visits)), 5)"),
            "recency_band": F.expr("least(recency DIV 45, 9)"),
        }
    )
    prediction_periods = F.expr(
        "explode(filter(array(0, 1), later -> later < periods_back))"
    )
    # At most 20 rows per feed, so this is small enough to broadcast.
    retention_rates = _fit_retention_rates(
        histories.withColumn("periods_back", prediction_periods)
    )
    return (
        histories.filter("periods_back <= 1")
        .join(F.broadcast(retention_rates), _RECENCY_KEYS, "left")
        .selectExpr(
            "feed",
            "customer_id",
            "if(periods_back = 0, 'future', 'backtest') AS kind",
            "as_of",
            "past_sales",
            "pace * coalesce(try_element_at(shares, visit_band), usual_share, 1) AS expected_sales",
            "if(periods_back = 0, NULL, next_sales) AS actual_sales",
        )
    )


def _fit_retention_rates(training: DataFrame) -> DataFrame:
    """Estimate retention rates per recency band: ``shares`` by visit band, and ``usual_share`` for unseen bands."""
    bands = training.groupBy(*_RECENCY_KEYS, "visit_band").agg(
        F.count("*").alias("customers"),
        F.sum("next_sales").alias("spent"),
        F.sum("pace").alias("pace"),
    )
    recency_window = Window.partitionBy(*_RECENCY_KEYS)
    customer_count = F.col("customers")
    observed_rate = F.col("spent") / F.col("pace")
    smoothed_rate = (
        observed_rate * customer_count + F.col("usual_share") * _PRIOR_CUSTOMERS
    ) / (customer_count + _PRIOR_CUSTOMERS)
    return (
        bands.withColumn(
            "usual_share",
            F.sum("spent").over(recency_window) / F.sum("pace").over(recency_window),
        )
        .groupBy(*_RECENCY_KEYS, "usual_share")
        .agg(
            F.map_from_entries(
                F.collect_list(F.struct("visit_band", smoothed_rate))
            ).alias("shares")
        )
    )
