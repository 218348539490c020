"""Predict the probability that a customer makes a repeat purchase within a given period."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.functions.clock import shop_date
from tillstream.models.classification import (
    area_under_roc,
    fit,
    is_held_out,
    with_probability,
)
from tillstream.models.outcome import ModelResult, report_metrics
from tillstream.operators.customers import customer_orders
from tillstream.sources.workspace import materialize

_FEATURES = {
    "recency": "log1p(days_since_last)",
    "tenure": "log1p(days_since_first)",
    "orders": "log1p(orders)",
    "orders_30d": "log1p(orders_30d)",
    "orders_90d": "log1p(orders_90d)",
    # Expected number of orders since the customer's last one, at their historical order rate.
    "overdue": "log1p(orders * days_since_last / (days_since_first + 30))",
}


def build_labelled_customers(
    transactions: DataFrame, period_days: int = 90
) -> DataFrame:
    """Build customer features from orders before the last ``period_days``, with ``label`` 1 if they ordered since."""
    orders = customer_orders(transactions).select(
        "customer_id", "transaction_id", shop_date("created_at").alias("day")
    )
    cutoff_date = orders.agg(F.date_sub(F.max("day"), period_days)).scalar()
    age_days = F.when(F.col("days_before") >= 0, F.col("days_before"))
    return (
        orders.distinct()
        .withColumn("days_before", F.datediff(cutoff_date, "day"))
        .groupBy("customer_id")
        .agg(
            F.min(age_days).alias("days_since_last"),
            F.max(age_days).alias("days_since_first"),
            F.count(age_days).alias("orders"),
            F.count_if(age_days < 30).alias("orders_30d"),
            F.count_if(age_days < 90).alias("orders_90d"),
            F.bool_or(age_days.isNull()).cast("int").alias("label"),
        )
        .filter(F.col("orders") > 0)
    )


def train_and_evaluate(transactions: DataFrame, period_days: int = 90) -> ModelResult:
    """Train on four fifths of the customers and score every customer's repeat purchase ``probability``."""
    customers = materialize(build_labelled_customers(transactions, period_days))
    held_out = is_held_out("customer_id").alias("held_out")
    model = fit(customers.filter(~held_out).drop("customer_id"), _FEATURES)
    scored = with_probability(customers, model).select(
        "customer_id", held_out, "label", "probability"
    )
    return report_metrics(
        "Repeat purchase model",
        scored,
        held_out_auc=area_under_roc(scored.filter("held_out")),
    )
