"""Customer analytics: RFM scoring, cohort retention and household resolution."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstream.functions.clock import shop_date, shop_month
from tillstream.functions.columns import all_not_null, sum_or_zero
from tillstream.functions.money import to_cents
from tillstream.operators.baskets import with_basket_value
from tillstream.operators.graphs import connected_components
from tillstream.operators.joins import join_skewed
from tillstream.operators.ordering import with_preceding_aggregates
from tillstream.sources.workspace import materialize


def get_home_regions(customers: DataFrame) -> DataFrame:
    """Return one ``home_region`` per customer, taking the minimum if there are several."""
    return customers.groupBy("customer_id").agg(
        F.min("home_region").alias("home_region")
    )


def customer_orders(transactions: DataFrame) -> DataFrame:
    """Filter to transactions with a non-null ``customer_id`` and ``created_at``."""
    return transactions.filter(all_not_null("customer_id", "created_at"))


def compute_rfm_features(transactions: DataFrame) -> DataFrame:
    """Compute ``recency_days`` (as of the shop's latest order), ``order_count`` and ``spend`` per customer."""
    totals = materialize(
        with_basket_value(customer_orders(transactions))
        .groupBy("customer_id")
        .agg(
            shop_date(F.max("created_at")).alias("last_date"),
            F.count_distinct("transaction_id").alias("order_count"),
            to_cents(sum_or_zero("basket_value")).alias("spend"),
        )
    )
    as_of = totals.agg(F.max("last_date")).scalar()
    return totals.select(
        "customer_id",
        F.datediff(as_of, "last_date").alias("recency_days"),
        "order_count",
        "spend",
    )


def assign_rfm_segments(rfm_features: DataFrame) -> DataFrame:
    """Add recency, frequency and monetary scores from 1 to 5, and their concatenation as ``segment``.

    Scores are quintiles based on the fraction of customers ranked strictly lower, so ties get the same
    score. Only distinct values are ranked, weighted by count, with all three metrics ranked together.
    """
    metrics = {
        "r_score": -F.col("recency_days").cast("double"),
        "f_score": F.col("order_count").cast("double"),
        "m_score": F.col("spend"),
    }
    values = rfm_features.select(
        F.posexplode(F.array(*metrics.values())).alias("measure", "merit")
    )
    histogram = materialize(values.groupBy("measure", "merit").count())
    customer_count = rfm_features.agg(F.count("*")).scalar()
    lower_count = F.col("before") - F.col("measure") * customer_count
    scores = with_preceding_aggregates(
        histogram, ["measure", "merit"], sums={"before": F.col("count")}
    ).select(
        "measure",
        "merit",
        (1 + F.floor(5 * lower_count / customer_count)).cast("int").alias("score"),
    )

    # The lower bound of each score for each metric: at most 15 rows.
    thresholds = scores.groupBy("measure", "score").agg(F.min("merit").alias("lowest"))
    scored = rfm_features.withColumn(
        "steps", thresholds.agg(F.collect_list(F.struct(*thresholds.columns))).scalar()
    )

    def get_score(metric_index: int, value: Column) -> Column:
        thresholds_met = F.filter(
            "steps", lambda x: (x["measure"] == metric_index) & (x["lowest"] <= value)
        )
        return F.array_max(thresholds_met["score"])

    scored = scored.withColumns(
        {
            name: get_score(index, value)
            for index, (name, value) in enumerate(metrics.items())
        }
    )
    return scored.drop("steps").withColumn(
        "segment", F.format_string("%d%d%d", *metrics)
    )


def cohort_retention(transactions: DataFrame) -> DataFrame:
    """Compute active customers, retention and revenue by first-purchase month and months since."""
    active_months = (
        with_basket_value(customer_orders(transactions))
        .groupBy("customer_id", shop_month("created_at").alias("month"))
        .agg(F.sum("basket_value").alias("revenue"))
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
    )
    months_since = (
        F.months_between("month", "cohort_month").cast("int").alias("months_since")
    )
    cohort_size = F.max("customers").over(Window.partitionBy("cohort_month"))
    return (
        active_months.groupBy("cohort_month", months_since)
        .agg(F.count("*").alias("customers"), sum_or_zero("revenue").alias("revenue"))
        .withColumn("retention", F.col("customers") / cohort_size)
        .select("cohort_month", "months_since", "customers", "retention", "revenue")
    )


def resolve_households(customers: DataFrame) -> DataFrame:
    """Assign each customer to a household of accounts connected by shared emails and devices.

    Each account is linked only to the lowest customer id with the same email or device, so a kiosk
    used by a million accounts produces a million edges rather than one per pair.
    """
    contacts = customers.select(
        "customer_id",
        F.posexplode(F.array(F.lower(F.trim("email")), "device_id")).alias(
            "kind", "contact"
        ),
    ).filter(F.trim("contact") != "")
    shared_contacts = (
        contacts.groupBy("contact", "kind")
        .agg(
            F.min("customer_id").alias("first_holder"),
            F.max("customer_id").alias("last_holder"),
        )
        .filter(F.col("first_holder") != F.col("last_holder"))
    )
    edges = join_skewed(contacts, shared_contacts, ["contact", "kind"], "inner").select(
        "customer_id", "first_holder"
    )
    households = connected_components(edges).toDF(
        "customer_id", "household_id", "household_size"
    )
    return (
        customers.select("customer_id")
        .distinct()
        .join(households, "customer_id", "left")
        .withColumn("household_id", F.coalesce("household_id", "customer_id"))
        .fillna({"household_size": 1})
    )
