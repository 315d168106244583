"""Customer churn prediction using logistic regression on historical customer snapshots."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.models.histories import CUT_OFF, build_customer_histories
from tillhouse.operators.joins import union_all
from tillhouse.plans.order_lines import RETAIL_REGIONS
from tillhouse.runtime import map_concurrently

# Log transforms prevent a few very large customers from dominating the fit.
FEATURES = (
    "ln(recency)",
    "least(recency, 365) / 365",
    "ln(tenure)",
    "ln(visits)",
    "log1p(recent_visits)",
    "log1p(past_sales / visits)",
    "log1p(recency * visits / tenure)",
)


def predict_churn(
    lines: DataFrame, cutoff_date: date = CUT_OFF, months: int = 6
) -> DataFrame:
    """Return each customer's churn probability as of ``cutoff_date``, along with the actual outcome.

    A customer has churned if they make no purchase in the following ``months``.
    """
    snapshots = build_customer_histories(lines, cutoff_date, months).withColumns(
        {
            "features": F.array(*map(F.expr, FEATURES)),
            "churned": F.col("next_sales") == 0,
        }
    )

    def score_region(region: str) -> DataFrame:
        customers = snapshots.filter(F.col("feed") == region)
        score = _fit(customers.filter("periods_back > 0"))
        return customers.filter("periods_back = 0").select(
            "feed", "customer_id", "churned", score.alias("churn_score")
        )

    return union_all(map_concurrently(lines.sparkSession, score_region, RETAIL_REGIONS))


def _fit(training: DataFrame) -> Column:
    """Fit the model and return the churn probability as an expression over ``features``.

    Falls back to a constant unless the training data contains both classes.
    """
    total_count, churned_count = training.agg(
        F.count("*"), F.count_if("churned")
    ).first()
    if churned_count in (0, total_count):
        return F.lit((churned_count + 1) / (total_count + 2))
    label = F.col("churned").cast("double").alias("label")
    examples = training.select(array_to_vector("features").alias("features"), label)
    model = LogisticRegression(regParam=0.01, maxIter=50, tol=1e-4).fit(examples)
    # Round off floating-point noise caused by summation order, so scores are reproducible across runs.
    terms = (
        F.col("features")[index] * round(float(weight), 6)
        for index, weight in enumerate(model.coefficients)
    )
    return 1 / (1 + F.exp(-(sum(terms) + round(model.intercept, 6))))
