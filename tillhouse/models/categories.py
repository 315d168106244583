"""Naive Bayes classifier that predicts a product's category from its name.

The model is a DataFrame of counts per word and category, so it scales to the full catalogue vocabulary.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.aggregates import most_frequent
from tillhouse.functions.text import words_of
from tillhouse.operators.joins import skew_aware_join
from tillhouse.runtime import checkpoint_dataframe

_PRODUCT_KEYS = ["feed", "product_id"]


def predict_categories(products: DataFrame, smoothing: float = 8.0) -> DataFrame:
    """Predict a category for each product with a non-null name in the product dimension.

    Unlabelled products are only scored. A quarter of the labelled products, selected by id hash, is held out as a
    test set. ``smoothing`` is the number of products a word must appear in to carry as much weight as the prior.
    """
    is_held_out = F.substring(F.md5("product_id"), 1, 1) < "4"
    split = (
        F.when(F.isnull("category"), "score")
        .when(is_held_out, "test")
        .otherwise("train")
    )
    tokenized = checkpoint_dataframe(
        products.filter("product_name IS NOT NULL").select(
            *_PRODUCT_KEYS,
            split.alias("split"),
            "category",
            _tokenize_casefolded("product_name").alias("words"),
        )
    )
    training = tokenized.filter("split = 'train'")
    priors = checkpoint_dataframe(
        training.groupBy("category").agg(
            (F.count("*") / training.count()).alias("prior")
        )
    )
    # Unseen (word, category) pairs contribute zero, so only observed pairs need to be scored.
    counts = (
        training.select("category", F.explode("words").alias("word"))
        .groupBy("word", "category")
        .count()
    )
    word_weight = F.log1p(F.col("count") / (smoothing * F.col("prior"))).cast(
        "decimal(18,9)"
    )
    model = skew_aware_join(counts, priors, ["category"]).withColumn(
        "evidence", word_weight
    )
    predictions = (
        skew_aware_join(
            tokenized.select(*_PRODUCT_KEYS, F.explode("words").alias("word")),
            model,
            ["word"],
        )
        .groupBy(*_PRODUCT_KEYS, "category", "prior")
        .agg((F.log("prior") + F.sum("evidence")).alias("score"))
        .groupBy(*_PRODUCT_KEYS)
        .agg(most_frequent(F.col("category"), F.col("score")).alias("best"))
    )
    fallback_category = priors.agg(
        most_frequent(F.col("category"), F.col("prior"))
    ).first()[0]
    return tokenized.join(predictions, _PRODUCT_KEYS, "left").select(
        *_PRODUCT_KEYS,
        "split",
        F.col("category").alias("known_category"),
        F.coalesce("best", F.lit(fallback_category)).alias("predicted_category"),
    )


def _tokenize_casefolded(column_name: str) -> Column:
    """Tokenize a column, uppercasing it first so that variants such as the German sharp s and SS match."""
    return words_of(F.upper(column_name))
