"""Predict missing departments for sold products from their co-occurrence with labelled products.

A product's contexts are its baskets, its buyers and the words in its name. Naive Bayes combines the
evidence from the labelled products in each context. Each kind of context is weighted by how often
two products in the same context share a department. Products are never joined pairwise, so a very
large basket or the guest account costs only one row per product.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.functions.columns import all_not_null
from tillstream.functions.text import as_integer
from tillstream.models.classification import is_held_out
from tillstream.models.outcome import ModelResult, report_metrics
from tillstream.operators.joins import join_skewed
from tillstream.sources.workspace import materialize

_CONTEXT = ["context", "kind"]
# Pseudo-count of contexts with chance-level agreement, so that a small sample can't get an unbounded weight.
_PRIOR_CONTEXTS = 10


def label_sold_products(items: DataFrame, categories: DataFrame) -> DataFrame:
    """Return each sold product with its ``cat_level1``, null if missing. Products with several are excluded."""
    joined = (
        items.select("product_id")
        .dropna()
        .distinct()
        .join(categories, "product_id", "left")
    )
    bounds = joined.groupBy("product_id").agg(
        F.min("cat_level1").alias("cat_level1"), F.max("cat_level1").alias("last")
    )
    return bounds.filter(F.col("cat_level1").eqNullSafe(F.col("last"))).drop("last")


def product_contexts(items: DataFrame, products: DataFrame) -> DataFrame:
    """Return the distinct baskets, buyers and hashed name words of each product."""
    context_by_kind = F.create_map(
        F.lit("basket"), "transaction_id", F.lit("buyer"), "customer_id"
    )
    purchase_contexts = items.select(
        "product_id", F.explode(context_by_kind).alias("kind", "context")
    )
    words = F.regexp_extract_all(F.lower("product_name"), F.lit(r"\p{L}+"), 0)
    word_hashes = F.transform(words, lambda word: F.xxhash64(word))
    name_contexts = products.select(
        as_integer(F.col("id")), F.lit("word"), F.explode(word_hashes)
    )
    return purchase_contexts.union(name_contexts).dropna().distinct()


def predict_departments(
    targets: DataFrame, labelled: DataFrame, contexts: DataFrame
) -> DataFrame:
    """Add the most likely department and its ``confidence`` to ``targets``, based on the ``labelled`` products.

    Ties are broken by department name. Both columns are null if there are no labelled products.
    """
    sizes = materialize(labelled.groupBy("cat_level1").count())
    priors = sizes.select(
        "cat_level1",
        (F.col("count") / sizes.agg(F.sum("count")).scalar()).alias("prior"),
    )
    counts = materialize(
        join_skewed(contexts, labelled, "product_id", "inner")
        .groupBy(*_CONTEXT, "cat_level1")
        .count()
    )
    evidence = F.log1p(F.col("trust") * F.col("count") / F.col("prior")).alias(
        "evidence"
    )
    weighted = join_skewed(counts, priors, "cat_level1").join(
        F.broadcast(_context_weights_by_kind(counts, priors)), "kind"
    )

    target_contexts = join_skewed(contexts, targets, "product_id", "semi")
    matched = join_skewed(target_contexts, weighted, _CONTEXT, "inner").select(
        "product_id", "cat_level1", "prior", evidence
    )
    majority_class = priors.agg(
        F.min_by(F.struct(*priors.columns), F.struct(-F.col("prior"), "cat_level1"))
    ).scalar()
    fallback = targets.select(
        "product_id", majority_class["cat_level1"], majority_class["prior"], F.lit(0.0)
    )
    score = (F.log("prior") + F.sum("evidence")).alias("score")
    scores = materialize(
        matched.union(fallback).groupBy("product_id", "cat_level1", "prior").agg(score)
    )

    top_department = F.min(F.struct(-F.round("score", 9), "cat_level1"))["cat_level1"]
    best = scores.groupBy("product_id").agg(
        top_department.alias("suggested"), F.max("score").alias("best")
    )
    # Departments with no context evidence keep their prior.
    normalizer = F.sum(F.exp(F.col("score") - F.col("best"))) + F.greatest(
        1 - F.sum("prior"), F.lit(0.0)
    ) / F.exp("best")
    predictions = (
        scores.join(best, "product_id")
        .groupBy(*best.columns)
        .agg((1 / normalizer).alias("confidence"))
    )
    return targets.join(predictions.drop("best"), "product_id")


def train_and_evaluate(
    items: DataFrame, categories: DataFrame, products: DataFrame
) -> ModelResult:
    """Predict departments for unlabelled products, and evaluate on a held-out fifth of the labelled ones."""
    items = materialize(items.select("product_id", "transaction_id", "customer_id"))
    is_labelled = all_not_null("cat_level1")
    held_out = (is_labelled & is_held_out("product_id")).alias("held_out")
    sold = materialize(
        label_sold_products(items, categories).select(
            "product_id", held_out, "cat_level1"
        )
    )
    is_training = is_labelled & ~F.col("held_out")
    training = sold.filter(is_training).drop("held_out")
    suggestions = materialize(
        predict_departments(
            sold.filter(~is_training),
            training,
            materialize(product_contexts(items, products)),
        )
    )

    majority_class = training.agg(F.mode("cat_level1", deterministic=True)).scalar()
    errors = suggestions.withColumn("commonest", majority_class).agg(
        F.count_if(F.col("suggested") != F.col("cat_level1")).alias("errors"),
        F.count_if(F.col("commonest") != F.col("cat_level1")).alias("baseline_errors"),
    )
    return report_metrics(
        "Department suggestions", suggestions, **errors.first().asDict()
    )


def _context_weights_by_kind(counts: DataFrame, priors: DataFrame) -> DataFrame:
    """Return one weight per kind: the chance-corrected odds that two products in a context share a department."""
    count = F.col("count").cast("double")
    chance = priors.agg(F.sum(F.pow("prior", 2))).scalar()
    agreement = F.try_divide(
        F.sum(count * (count - 1)), F.sum(count) * (F.sum(count) - 1)
    )
    contexts = counts.groupBy(*_CONTEXT).agg(agreement.alias("alike"))
    chance_corrected = contexts.select(
        "kind", F.try_divide(F.col("alike") - chance, 1 - chance).alias("likeness")
    )
    smoothed_agreement = F.greatest(
        F.sum("likeness") / (F.count("likeness") + _PRIOR_CONTEXTS), F.lit(0.0)
    )
    return chance_corrected.groupBy("kind").agg(
        (smoothed_agreement / (1 - smoothed_agreement)).alias("trust")
    )
