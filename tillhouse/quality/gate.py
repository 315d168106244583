"""Data quality rules for order lines, evaluated in a single scan before publishing.

The load converts most invalid values to nulls. A few are expected, so each rule has a tolerated violation rate.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.aggregates import most_frequent
from tillhouse.functions.dates import month_of
from tillhouse.functions.numbers import safe_divide, sum_or_zero
from tillhouse.plans.order_lines import REGIONS, RETAIL_REGIONS


@dataclass(frozen=True)
class Rule:
    """A data quality rule. ``breach`` is a SQL predicate matching invalid order lines; a null result passes."""

    name: str
    breach: str
    tolerated_percent: int
    regions: tuple[str, ...] = REGIONS


RULES = (
    Rule("has_order_id", "order_id IS NULL", 1),
    Rule("has_date", "order_date IS NULL", 1),
    Rule("has_country", "country IS NULL", 1),
    Rule("has_quantity", "quantity IS NULL", 1),
    Rule("has_sales", "sales_amount IS NULL", 2),
    Rule("has_profit", "profit IS NULL", 5, ("india", "usa")),
    Rule("has_category", "category IS NULL", 1, ("india", "usa")),
    Rule("has_product", "product_id IS NULL", 1, RETAIL_REGIONS),
    Rule("has_customer", "customer_id IS NULL", 15, RETAIL_REGIONS),
    Rule(
        "keys_are_unpadded",
        "category != trim(category) OR country != trim(country) OR state != trim(state)",
        1,
    ),
    Rule("signs_agree", "sign(quantity) * sign(sales_amount) < 0", 1),
    Rule(
        "profit_is_within_sales",
        "sales_amount > 0 AND profit > sales_amount",
        1,
        ("india", "usa"),
    ),
    Rule("discount_is_a_fraction", "discount NOT BETWEEN 0 AND 1", 0, ("usa",)),
    Rule(
        "returns_are_marked",
        "quantity < 0 AND left(order_id, 1) NOT IN ('A', 'C')",
        1,
        ("uk",),
    ),
)


def check_rules(
    lines: DataFrame, rules: Sequence[Rule] = RULES, significance_level: float = 0.001
) -> DataFrame:
    """Return one row per feed and rule with its violation count, worst month, example order and pass/fail result.

    Years of clean history would mask one bad batch, so a rule must pass in every month as well as overall.
    A month of any size fails if its violation count is significantly above the tolerated rate, meaning
    the Chernoff bound on the binomial tail probability is below ``significance_level``.
    """
    monthly_counts = (
        _count_violation_patterns(lines, rules)
        .groupBy("feed", "month_start")
        .agg(
            F.sum("count").alias("lines"),
            F.array(*map(_aggregate_rule_violations, rules)).alias("tallies"),
        )
        .select("feed", "month_start", "lines", F.inline("tallies"))
        .filter("array_contains(regions, feed)")
    )
    violations = F.col("breaches")
    line_count = F.col("lines")
    tolerated_percent = F.col("tolerated_percent")
    violation_month = F.when(violations > 0, F.col("month_start"))
    expected = line_count * tolerated_percent / 100
    chernoff_exponent = _log_ratio(violations, expected) + _log_ratio(
        line_count - violations, line_count - expected
    )
    is_excessive = (violations > expected) & (
        chernoff_exponent > -math.log(significance_level)
    )
    results = monthly_counts.groupBy("feed", "rule", "tolerated_percent").agg(
        F.sum(line_count).alias("line_count"),
        F.sum(violations).alias("breach_count"),
        F.count(F.when(is_excessive, violation_month)).alias("failed_months"),
        most_frequent(violation_month, safe_divide(violations, line_count)).alias(
            "worst_month"
        ),
        F.min("example").alias("example_order_id"),
    )
    passes_overall = (
        F.col("breach_count") * 100 <= F.col("line_count") * tolerated_percent
    )
    return results.withColumn("passed", passes_overall & (F.col("failed_months") == 0))


def _log_ratio(observed: Column, expected: Column) -> Column:
    return (
        F.when(observed == 0, 0.0)
        .when(expected == 0, math.inf)
        .otherwise(observed * F.log(observed / expected))
    )


def _count_violation_patterns(lines: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Count lines by feed, month and set of violated rules. Only lines with a violation keep their order id."""
    violation_flags = [F.expr(f"({rule.breach}) IS TRUE") for rule in rules]
    return lines.groupBy(
        "feed",
        month_of("order_date").alias("month_start"),
        F.when(reduce(or_, violation_flags), F.col("order_id")).alias("order_id"),
        *(
            flag.alias(rule.name)
            for rule, flag in zip(rules, violation_flags, strict=True)
        ),
    ).count()


def _aggregate_rule_violations(rule: Rule) -> Column:
    is_violation = F.col(rule.name)
    return F.struct(
        F.lit(rule.name).alias("rule"),
        F.lit(rule.tolerated_percent).alias("tolerated_percent"),
        F.lit(list(rule.regions)).alias("regions"),
        sum_or_zero(F.when(is_violation, F.col("count"))).alias("breaches"),
        F.min(F.when(is_violation, F.col("order_id"))).alias("example"),
    )
