"""Predict the next hour's revenue from the carts that are open at the start of that hour.

A product stays in its cart across hours until it is removed, checked out or expired. A cart's expected
value is its value times the session's purchase probability, based on all its activity so far. The share
realized in the next hour (the yield) depends on the visitor's idle time and is learned from historical
carts. Much of the revenue comes from visitors who have not arrived yet, so the prediction adds the
mean residual revenue for that hour of the day.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstream.functions.clock import HOUR_S, shop_hour
from tillstream.functions.columns import all_not_null, sum_or_zero
from tillstream.functions.text import as_integer
from tillstream.models import purchase
from tillstream.models.classification import with_probability
from tillstream.operators.baskets import build_line_items
from tillstream.operators.carts import get_cart_contents, with_cart_action
from tillstream.operators.joins import join_skewed
from tillstream.sources.workspace import materialize

ACTIVITY_KEYS = ("hour_start", "session_id", "product_id")
VISIT_KEYS = ("hour_start", "session_id")

# Idle times are bucketed on a log2 scale: under 1 minute, under 3, under 7, and so on.
_IDLE_GROUPS = 8
_SETTING_TYPES = {
    "usual_by_hour": "array<double>",
    "yield_by_idle": "array<double>",
    "cart_hours": "int",
}


def hourly_activity(clicks: DataFrame, tie_breakers: Sequence[str]) -> DataFrame:
    """Return the last cart action and activity counts per session and product for the hour before ``hour_start``."""
    return (
        with_cart_action(clicks.filter(all_not_null("session_id")), tie_breakers)
        .groupBy(F.window("ts", "1 hour"), "session_id", "product_id")
        .agg(
            F.max("action").alias("action"),
            F.max("ts").alias("last_click"),
            *purchase.activity_counts(),
        )
        .withColumn("hour_start", F.col("window.end"))
        .drop("window")
    )


def hourly_revenue(items: DataFrame, *keys: str) -> DataFrame:
    """Sum ``revenue`` by hour and any additional grouping keys. Hours without sales are omitted."""
    hourly = items.groupBy(F.window("created_at", "1 hour"), *keys).agg(
        sum_or_zero("revenue").alias("revenue")
    )
    return hourly.select(F.col("window.start").alias("hour_start"), *keys, "revenue")


@dataclass(frozen=True)
class NowcastModel:
    """A purchase model with product prices, cart yield by idle bucket, and residual revenue by hour of day.

    A product expires from its cart after being counted at the start of ``cart_hours`` hours.
    """

    purchase_model: PipelineModel
    prices: DataFrame
    usual_by_hour: Sequence[float] = (0.0,) * 24
    yield_by_idle: Sequence[float] = (1.0,) * _IDLE_GROUPS
    cart_hours: int = 3

    def visits(self, activity: DataFrame) -> DataFrame:
        """Snapshot complete sessions from :func:`hourly_activity` at the start of the hours after each click.

        Each row has the purchase ``probability``, the ``idle`` bucket and the ``cart_value`` (null without a cart).
        """
        expanded = activity.withColumn(
            "age", F.explode(F.lit(list(range(self.cart_hours))))
        ).withColumn(
            "hour_start",
            F.timestamp_seconds(F.unix_seconds("hour_start") + F.col("age") * HOUR_S),
        )
        actions = (
            expanded.filter(all_not_null("action"))
            .groupBy(*ACTIVITY_KEYS)
            .agg(F.max("action").alias("action"))
        )
        contents = get_cart_contents(actions, VISIT_KEYS).withColumn(
            "product_id", as_integer(F.col("product_id"))
        )
        cart_values = (
            join_skewed(contents, self.prices, "product_id")
            .groupBy(*VISIT_KEYS)
            .agg(sum_or_zero(F.col("quantity") * F.col("price")).alias("cart_value"))
        )
        # This window sees one row per session per hour, regardless of click volume.
        running_window = Window.partitionBy("session_id").orderBy("hour_start")
        increments = (
            sum_or_zero(F.when(F.col("age") == 0, F.col(name))).alias(name)
            for name in purchase.ACTIVITY_COLUMNS
        )
        idle_minutes = (
            F.unix_seconds("hour_start") - F.unix_seconds(F.max("last_click"))
        ) / 60
        idle_bucket = F.least(
            F.floor(F.log2(1 + idle_minutes)), F.lit(_IDLE_GROUPS - 1)
        ).cast("int")
        sessions = (
            expanded.groupBy(*VISIT_KEYS)
            .agg(idle_bucket.alias("idle"), *increments)
            .withColumns(
                {
                    name: F.sum(name).over(running_window)
                    for name in purchase.ACTIVITY_COLUMNS
                }
            )
        )
        scored = with_probability(sessions, self.purchase_model).select(
            *VISIT_KEYS, "probability", "idle"
        )
        return scored.join(cart_values, list(VISIT_KEYS), "left")

    def predict(self, visits: DataFrame) -> DataFrame:
        """Aggregate :meth:`visits` to one row per hour, with the carts open at its start and ``predicted_revenue``."""
        expected = (
            F.col("cart_value")
            * F.col("probability")
            * F.get(F.lit(list(self.yield_by_idle)), "idle")
        )
        residual = F.get(F.lit(list(self.usual_by_hour)), shop_hour("hour_start"))
        return (
            visits.groupBy("hour_start")
            .agg(
                F.count("*").alias("sessions"),
                F.count("cart_value").alias("open_carts"),
                sum_or_zero("cart_value").alias("cart_value"),
                sum_or_zero(expected).alias("expected_cart_revenue"),
            )
            .withColumn(
                "predicted_revenue",
                F.greatest(residual + F.col("expected_cart_revenue"), F.lit(0.0)),
            )
        )

    def save(self, path: str) -> None:
        """Write the model to a new directory."""
        self.purchase_model.save(f"{path}/purchase")
        self.prices.write.parquet(f"{path}/prices")
        values = (list(self.usual_by_hour), list(self.yield_by_idle), self.cart_hours)
        settings = self.prices.sparkSession.range(0, 1, numPartitions=1).select(
            *map(F.lit, values)
        )
        settings.toDF(*_SETTING_TYPES).write.json(f"{path}/settings")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "NowcastModel":
        """Load a model written by ``save``."""
        settings = spark.read.json(
            f"{path}/settings", ", ".join(map(" ".join, _SETTING_TYPES.items()))
        ).first()
        return cls(
            PipelineModel.load(f"{path}/purchase"),
            spark.read.parquet(f"{path}/prices"),
            **settings.asDict(),
        )


def fit(
    clicks: DataFrame,
    transactions: DataFrame,
    cart_hours: int = NowcastModel.cart_hours,
) -> NowcastModel:
    """Fit the model on historical clicks and on transactions up to one hour after the last click."""
    end_s = clicks.agg(F.max(F.unix_seconds("ts"))).first()[0]
    history = transactions.filter(F.unix_seconds("created_at") - HOUR_S <= F.lit(end_s))
    items = materialize(
        build_line_items(history).select(
            "session_id", "product_id", "price", "revenue", "created_at"
        )
    )
    priced_items = items.filter(all_not_null("product_id") & (F.col("price") > 0))
    prices = materialize(
        priced_items.groupBy("product_id").agg(F.avg("price").alias("price"))
    )
    model = NowcastModel(
        purchase.fit(purchase.labelled_sessions(clicks, history)),
        prices,
        cart_hours=cart_hours,
    )

    visits = model.visits(materialize(hourly_activity(clicks, ["row_no"])))
    visits = materialize(visits.filter(F.unix_seconds("hour_start") <= F.lit(end_s)))
    carts = visits.filter(all_not_null("cart_value")).join(
        hourly_revenue(items, "session_id"), list(VISIT_KEYS), "left"
    )
    cart_yield = F.try_divide(
        sum_or_zero("revenue"), F.sum(F.col("cart_value") * F.col("probability"))
    )
    yields = dict(
        carts.groupBy("idle").agg(F.greatest(cart_yield, F.lit(0.0))).collect()
    )
    model = replace(
        model, yield_by_idle=[yields.get(bucket, 0.0) for bucket in range(_IDLE_GROUPS)]
    )

    hourly = model.predict(visits).join(hourly_revenue(items), "hour_start", "left")
    mean_residual = F.avg(F.zeroifnull("revenue") - F.col("expected_cart_revenue"))
    residual_by_hour = dict(
        hourly.groupBy(shop_hour("hour_start")).agg(mean_residual).collect()
    )
    return replace(
        model, usual_by_hour=[residual_by_hour.get(hour, 0.0) for hour in range(24)]
    )
