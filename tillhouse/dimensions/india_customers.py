"""Customer entity resolution for the India feed, which has a one-word name and a location but no customer id.

Orders are matched by three rules, in decreasing order of confidence:

* ``same_name``: the same name in the same city, ignoring case, accents, spaces and city districts.
* ``dropped_letter``: the name equals another, at least as frequent, name in that city with one interior letter
  removed. A substituted letter or a different ending does not match, since those usually indicate distinct names.
* ``other_place``: a name's only order in a city, when one repeat customer elsewhere has the majority of the
  repeat-customer orders under that name. Customers occasionally ship an order to another location.

Customers with the same name in one city cannot be distinguished. Every rule is an equi-join, which avoids
pairwise name comparisons.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.aggregates import most_frequent, min_struct_nulls_last
from tillhouse.functions.text import folded
from tillhouse.operators.joins import join_null_safe, skew_aware_join
from tillhouse.runtime import checkpoint_dataframe, written

# Shorter names are too similar to each other to treat a missing letter as a typo.
_MIN_NAME_LENGTH = 5


def resolve_customers(india_orders: DataFrame) -> DataFrame:
    """Return one row per order id, with its resolved customer and the rule that matched it.

    ``customer_key`` is the customer's lowest order id. ``resolved_name``, ``home_state`` and ``home_city``
    are the most frequent combination across their orders. Each order without a name is a separate customer.
    """
    orders = written(_with_identity(_deduplicate_headers(india_orders)))
    identities = checkpoint_dataframe(
        orders.groupBy("identity").agg(F.count("*").alias("orders"))
    )
    assignments = _resolve_identities(
        checkpoint_dataframe(_correct_spellings(identities))
    )
    resolved = written(skew_aware_join(orders, assignments, ["identity"]))

    name_and_location = F.struct(
        *(F.trim(name).alias(name) for name in ("customer_name", "state", "city"))
    )
    customers = (
        resolved.groupBy("customer", name_and_location.alias("written_as"))
        .agg(F.count("*").alias("orders"), F.min("order_id").alias("first_order"))
        .groupBy("customer")
        .agg(
            F.min("first_order").alias("customer_key"),
            most_frequent(F.col("written_as"), F.col("orders")).alias("usual"),
            F.sum("orders").alias("customer_orders"),
        )
    )
    return skew_aware_join(resolved, customers, ["customer"]).selectExpr(
        "order_id",
        "customer_name",
        "state",
        "city",
        "customer_key",
        "usual.customer_name AS resolved_name",
        "usual.state AS home_state",
        "usual.city AS home_city",
        "customer_orders",
        "matched_by",
    )


def _deduplicate_headers(india_orders: DataFrame) -> DataFrame:
    header = min_struct_nulls_last("customer_name", "state", "city").alias("header")
    deduplicated = (
        india_orders.filter("order_id IS NOT NULL").groupBy("order_id").agg(header)
    )
    return written(
        deduplicated.select(
            "order_id", "header.customer_name", "header.state", "header.city"
        ).withColumns(
            {
                "name_key": folded(F.col("customer_name")),
                "state_key": folded(F.col("state")),
                "city_key": folded(F.substring_index("city", ",", 1)),
            }
        )
    )


def _with_identity(orders: DataFrame) -> DataFrame:
    """Add the normalized name and location as a struct, filling a null state with the city's most frequent one."""
    state_by_city = (
        orders.groupBy("city_key", "state_key")
        .count()
        .groupBy("city_key")
        .agg(most_frequent(F.col("state_key"), F.col("count")).alias("usual_state"))
    )
    identity = F.struct(
        F.col("name_key").alias("name"),
        F.coalesce("state_key", "usual_state").alias("state"),
        F.col("city_key").alias("city"),
        F.when(F.isnull("name_key"), F.col("order_id")).alias("unnamed_order"),
    )
    enriched = skew_aware_join(orders, state_by_city, ["city_key"], "left")
    return enriched.select(
        "order_id", "customer_name", "state", "city", identity.alias("identity")
    )


def _correct_spellings(identities: DataFrame) -> DataFrame:
    """Add ``spelled``: the most frequent identity that this one is a typo of, or the identity itself if none."""
    typo_name = F.expr("overlay(identity.name PLACING '' FROM place FOR 1)")
    corrections = (
        identities.filter(F.length("identity.name") >= _MIN_NAME_LENGTH)
        .withColumn("place", F.expr("explode(sequence(2, length(identity.name) - 1))"))
        .groupBy(F.col("identity").withField("name", typo_name).alias("slip"))
        .agg(
            most_frequent(F.col("identity"), F.col("orders")).alias("meant"),
            F.max("orders").alias("meant_orders"),
        )
    )
    return join_null_safe(
        identities,
        corrections.withColumnRenamed("slip", "identity"),
        ["identity"],
        "left",
    ).selectExpr(
        "identity", "orders", "if(meant_orders >= orders, meant, identity) AS spelled"
    )


def _resolve_identities(spellings: DataFrame) -> DataFrame:
    """Map each identity to its canonical identity, ``customer``, and the rule that matched it."""
    city_counts = spellings.groupBy("spelled").agg(
        F.sum("orders").alias("local_orders")
    )
    majority_customers = (
        city_counts.filter("local_orders > 1")
        .groupBy(F.col("spelled.name").alias("name"))
        .agg(
            F.max_by("spelled", "local_orders").alias("main"),
            F.expr("2 * max(local_orders) > sum(local_orders) AS leads"),
        )
        .filter("leads")
    )
    with_counts = skew_aware_join(spellings, city_counts, ["spelled"]).withColumn(
        "name", F.col("spelled.name")
    )
    is_other_place = "local_orders = 1 AND main IS NOT NULL"
    match_rule = f"""CASE
        WHEN name IS NULL THEN 'no_name'
        WHEN {is_other_place} THEN 'other_place'
        WHEN spelled != identity THEN 'dropped_letter'
        ELSE 'same_name'
    END"""
    return skew_aware_join(
        with_counts, majority_customers, ["name"], "left"
    ).selectExpr(
        "identity",
        f"if({is_other_place}, main, spelled) AS customer",
        f"{match_rule} AS matched_by",
    )
