"""Point-in-time customer snapshots for each past period, with the outcomes that followed.

Models are trained on earlier snapshots whose outcomes were already known on the prediction date. This prevents data
from that date onward from leaking into predictions.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import day_of
from tillhouse.plans.order_lines import TOTAL_TYPE, purchases
from tillhouse.runtime import written

CUT_OFF = date(2024, 10, 1)


def build_customer_histories(
    lines: DataFrame, cutoff_date: date | None, months: int
) -> DataFrame:
    """Build customer snapshots ``as_of`` the cutoff and the start of each earlier period of ``months`` with sales.

    ``periods_back`` identifies the snapshot. If ``cutoff_date`` is None, the day after each feed's last purchase is
    used. ``visits`` counts days with a purchase, ``recency`` and ``tenure`` are the days since the last and first
    purchase, and ``next_sales`` is the customer's spend in the following period.
    """
    daily_sales = written(
        purchases(lines)
        .groupBy("feed", "customer_id", day_of("order_date").alias("day"))
        .agg(F.sum("sales_amount").alias("sales"))
    )
    origin = F.lit(cutoff_date) if cutoff_date else F.date_add(F.max("day"), 1)
    periods_expr = f"transform(calendar, day -> greatest(int(ceil(months_between(origin, day) / {months})), 0))"
    # One row per feed, so this is small enough to broadcast.
    feed_periods = (
        daily_sales.groupBy("feed")
        .agg(origin.alias("origin"), F.collect_set("day").alias("calendar"))
        .selectExpr(
            "feed", "origin", f"array_union({periods_expr}, array(0)) AS periods"
        )
    )
    in_next_period = (
        f"day >= as_of AND day < add_months(origin, {months} * (1 - periods_back))"
    )
    return written(
        daily_sales.join(F.broadcast(feed_periods), "feed")
        .withColumn("periods_back", F.explode("periods"))
        .withColumn("as_of", F.add_months("origin", -months * F.col("periods_back")))
        .withColumn("age", F.datediff("as_of", "day"))
        .groupBy("feed", "customer_id", "periods_back", "as_of")
        .agg(
            F.expr("count_if(age > 0) AS visits"),
            F.expr("count_if(age BETWEEN 1 AND 182) AS recent_visits"),
            F.expr("min(age) FILTER (WHERE age > 0) AS recency"),
            F.expr("max(age) AS tenure"),
            F.expr("sum(sales) FILTER (WHERE age > 0) AS past_sales"),
            F.expr(
                f"CAST(sum(if({in_next_period}, sales, 0)) AS {TOTAL_TYPE}) AS next_sales"
            ),
        )
        .filter("visits > 0")
    )
