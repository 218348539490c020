"""Scoring logic for parsed events, shared by batch and streaming jobs."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import reduce
from itertools import islice
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.functions.columns import optimization_barrier, sum_or_zero
from tillstream.functions.payloads import (
    payload_field,
    numeric_sum,
    extract_numeric_entries,
    sum_map_values,
    drop_map_keys,
)
from tillstream.functions.text import as_number, non_empty
from tillstream.operators.messages import MESSAGE_ID_COLUMNS
from tillstream.operators.sessions import with_purchased
from tillstream.sources.settings import read_settings

# A function that adds a ``prediction`` column, and optionally other columns, to parsed events.
Predictor = Callable[[DataFrame], DataFrame]

DEFAULT_THRESHOLD = 1.0

# Timestamps and IDs parse as numbers but are not features. If summed, they would exceed any threshold.
TIME_AND_ID_KEYS = ("ts", "session_id", "customer_id", "product_id")

_MODELS_PER_PASS = 64
_COMPARISON_SCHEMA = "model_name string, positives bigint, true_pos bigint, false_pos bigint, false_neg bigint, true_neg bigint"


@dataclass(frozen=True)
class ThresholdModel:
    """A predictor that outputs 1 if the sum of an event's numeric payload values exceeds the threshold."""

    threshold: float = DEFAULT_THRESHOLD
    exclude_keys: tuple[str, ...] = ()

    @classmethod
    def from_settings(cls, settings: Mapping[str, Any]) -> "ThresholdModel":
        """Build a model from ``threshold`` and ``exclude_keys``, using defaults for missing or null settings."""
        threshold = settings.get("threshold")
        exclude_keys = tuple(
            key for key in settings.get("exclude_keys") or () if key is not None
        )
        return cls(
            DEFAULT_THRESHOLD if threshold is None else float(threshold), exclude_keys
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ThresholdModel":
        """A model from a file of settings such as ``{"threshold": 2, "exclude_keys": ["ts"]}``."""
        return cls.from_settings(read_settings(spark, path))

    def decide(self, score: Column) -> Column:
        """Return 1 above the threshold, else 0. NaN is nulled first because Spark sorts it above every number."""
        return F.when(F.nanvl(score, F.lit(None)) > self.threshold, 1).otherwise(0)

    def __call__(self, events: DataFrame) -> DataFrame:
        return events.withColumn(
            "prediction", self.decide(numeric_sum(F.col("json"), self.exclude_keys))
        )


# Threshold model over visitor activity features: quantities and dwell time.
ACTIVITY_MODEL = ThresholdModel(exclude_keys=TIME_AND_ID_KEYS)


def predict_zero(events: DataFrame) -> DataFrame:
    """Add a constant prediction of 0, for jobs that only archive events."""
    return events.withColumn("prediction", F.lit(0))


def predict_intent(events: DataFrame) -> DataFrame:
    """Predict purchase intent from cart actions and in-range dwell time, using hard-coded logistic coefficients."""
    is_cart_action = F.when(
        payload_field("event_name").isin("add_to_cart", "checkout"), 1
    ).otherwise(0)
    dwell_minutes = as_number(payload_field("dwell_min"))
    log_odds = (
        -2
        + 3 * is_cart_action
        + F.when(dwell_minutes.between(0, 60), dwell_minutes).otherwise(0)
    )
    return events.withColumns(
        {
            "probability": 1 / (1 + F.exp(-log_odds)),
            "prediction": (log_odds > 0).cast("int"),
        }
    )


def compute_payload_sums(events: DataFrame) -> DataFrame:
    """Count each event's numeric payload values, and sum them with and without timestamps and IDs."""
    numeric_entries = F.col("numbers")
    return events.withColumn("numbers", extract_numeric_entries(F.col("json"))).select(
        *MESSAGE_ID_COLUMNS,
        F.array_size(F.map_keys(numeric_entries)).alias("number_count"),
        sum_map_values(numeric_entries).alias("numeric_sum"),
        sum_map_values(drop_map_keys(numeric_entries, TIME_AND_ID_KEYS)).alias(
            "feature_sum"
        ),
    )


def compare_models(
    events: DataFrame, saved_models: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Return each saved threshold model's positive event count and session-level confusion matrix against purchases.

    Models are evaluated as column expressions rather than joined to events, so each event is parsed once
    per pass and never duplicated. They are fetched and run in batches of 64 to bound the row width.
    """
    results = []
    model_rows = saved_models.toLocalIterator()
    while batch := list(islice(model_rows, _MODELS_PER_PASS)):
        models = {
            row["model_name"]: ThresholdModel.from_settings(row.asDict())
            for row in batch
        }
        results.append(_compute_confusion_counts(events, models, transactions))
    return (
        reduce(DataFrame.union, results)
        if results
        else events.sparkSession.createDataFrame([], _COMPARISON_SCHEMA)
    )


def _compute_confusion_counts(
    events: DataFrame, models: Mapping[str, ThresholdModel], transactions: DataFrame
) -> DataFrame:
    numeric_payloads = events.select(
        non_empty(payload_field("session_id")).alias("session_id"),
        optimization_barrier(extract_numeric_entries(F.col("json"))).alias("numbers"),
    )
    exclusions = {model.exclude_keys for model in models.values()}
    scores = {
        keys: sum_map_values(drop_map_keys(F.col("numbers"), keys))
        for keys in exclusions
    }
    sessions = numeric_payloads.groupBy("session_id").agg(
        F.array(
            *(
                F.sum(model.decide(scores[model.exclude_keys]))
                for model in models.values()
            )
        ).alias("positives")
    )

    # Events without a session count toward ``positives``, but a null label excludes them from the confusion matrix.
    label = F.when(F.col("session_id").isNotNull(), F.col("purchased"))

    def build_metrics_struct(index: int, model_name: str) -> Column:
        positives = F.col("positives")[index]
        predicted = positives > 0
        return F.struct(
            F.lit(model_name).alias("model_name"),
            sum_or_zero(positives).alias("positives"),
            F.count_if(predicted & label).alias("true_pos"),
            F.count_if(predicted & ~label).alias("false_pos"),
            F.count_if(~predicted & label).alias("false_neg"),
            F.count_if(~predicted & ~label).alias("true_neg"),
        )

    metrics = F.array(
        *(build_metrics_struct(index, name) for index, name in enumerate(models))
    )
    return (
        with_purchased(sessions, transactions)
        .agg(metrics.alias("outcomes"))
        .select(F.inline("outcomes"))
    )
