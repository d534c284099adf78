"""Product category prediction from name and brand, using leave-one-out naive Bayes.

The model is a table of counts, so a product's own label can be subtracted from it exactly. Each
prediction then depends only on the other products, so it can both impute missing labels and flag
likely mislabelled products.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.operators.joins import join_lookup
from orderlens.operators.rows import union_by_name
from orderlens.sources.scratch import materialize

# Smoothing: a feature seen on this many products carries about as much weight as the class prior.
_PRIOR_WEIGHT = 2.0
# Every product has this feature. It makes the most frequent categories fallback candidates.
_EMPTY_FEATURE = ""


def predict_categories(products: DataFrame) -> DataFrame:
    """Return ``product_id``, ``known_category`` and ``predicted_category`` for each product.

    ``products`` has one row per product with ``product_name``, ``brand`` and ``known_category``.
    A product is scored only against categories in which one of its features occurs. The prediction
    is null if no other product is labelled.
    """
    products = materialize(
        products.select(
            "product_id", "known_category", _extract_features().alias("clues")
        )
    )
    features_df = products.select(
        "product_id", "known_category", F.explode("clues").alias("clue")
    )
    labelled_df = products.filter(F.col("known_category").isNotNull())

    self_count = F.col("category").eqNullSafe(F.col("known_category")).cast("int")
    other_labelled_count = labelled_df.count() - F.col(
        "known_category"
    ).isNotNull().cast("int")
    prior = (F.col("in_category") - self_count) / other_labelled_count
    log_evidence = F.log1p((F.col("with_clue") - self_count) / (prior * _PRIOR_WEIGHT))
    score = F.log(F.max(prior)) + F.coalesce(F.sum(log_evidence), F.lit(0.0))
    predictions_df = (
        join_lookup(
            features_df, _count_features_by_category(labelled_df), "clue", "inner"
        )
        .filter(F.col("in_category") > self_count)
        .groupBy("product_id", "category")
        # Round away floating-point noise from summation order so ties always break by category name.
        .agg(F.round(-score, 9).alias("cost"))
        .groupBy("product_id")
        .agg(
            F.min(F.struct("cost", "category"))["category"].alias("predicted_category")
        )
    )
    return products.drop("clues").join(predictions_df, "product_id", "left")


def _extract_features() -> Column:
    """Extract name tokens of three or more letters, plus the brand as a single token."""
    words = F.regexp_extract_all(F.lower("product_name"), F.lit(r"\p{L}{3,}"), 0)
    brand = F.concat(F.lit("brand:"), F.nullif(F.lower(F.trim("brand")), F.lit("")))
    base_features = F.array(
        F.lit(_EMPTY_FEATURE), F.coalesce(brand, F.lit(_EMPTY_FEATURE))
    )
    return F.array_union(F.coalesce(words, base_features), base_features)


def _count_features_by_category(labelled_df: DataFrame) -> DataFrame:
    """Count products per feature and category (``with_clue``) and per category (``in_category``)."""
    category = F.col("known_category").alias("category")
    category_counts = labelled_df.groupBy(category).agg(
        F.count("*").alias("in_category")
    )
    feature_counts = (
        labelled_df.select(category, F.explode("clues").alias("clue"))
        .filter(F.col("clue") != _EMPTY_FEATURE)
        .groupBy("clue", "category")
        .agg(F.count("*").alias("with_clue"))
    )
    # Leaving one product out can only move the second largest category into first place.
    top_categories = category_counts.orderBy(F.desc("in_category"), "category").limit(2)
    return union_by_name(
        [
            join_lookup(feature_counts, category_counts, "category"),
            top_categories.withColumn("clue", F.lit(_EMPTY_FEATURE)),
        ]
    )
