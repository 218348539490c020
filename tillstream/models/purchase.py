"""Predict the probability that a browsing session ends in a purchase.

The model's inputs are integer sums over a session's clicks. These are order-independent, so a
streaming query can keep them as state and produce exactly the same probabilities as a batch run.
"""

from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.ml import Estimator, PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier, RandomForestClassifier
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.functions.columns import all_not_null, sum_or_zero
from tillstream.functions.text import as_number
from tillstream.models import classification
from tillstream.models.classification import (
    area_under_roc,
    assign_fold,
    is_held_out,
    with_probability,
)
from tillstream.models.outcome import ModelResult, report_metrics
from tillstream.operators.sessions import with_purchased
from tillstream.sources.workspace import materialize

_EVENTS = (
    "home",
    "search",
    "scroll",
    "view_item",
    "add_to_cart",
    "remove_from_cart",
    "add_promo",
)
_SOURCES = ("direct", "search_engine", "social", "email", "ads", "affiliate")

# Output columns of activity_counts.
ACTIVITY_COLUMNS = ("clicks", *_EVENTS, *_SOURCES, "timed_clicks", "dwell_s")

_FEATURES = {
    **{event: f"log1p(`{event}`)" for event in _EVENTS},
    **{source: f"`{source}` / greatest(clicks, 1)" for source in _SOURCES},
    "used_cart": "add_to_cart > 0",
    "cart_not_empty": "add_to_cart > remove_from_cart",
    "mean_dwell": "log1p(dwell_s / greatest(timed_clicks, 1))",
}

_MAX_PARALLEL_FITS = 3
_SELECTION_SCHEMA = (
    "candidate string, validation_auc double, is_best boolean, held_out_auc double"
)


def activity_counts() -> list[Column]:
    """Return the click aggregates used as model input. Checkouts are excluded to avoid label leakage."""
    is_not_checkout = ~F.coalesce(
        F.col("event_name").rlike(r"(?i)\A\s*checkout\s*\z"), F.lit(False)
    )
    minutes = as_number(F.col("dwell_min"))
    dwell_s = F.when(
        is_not_checkout & minutes.between(0, 60), F.round(minutes * 60)
    ).cast("long")
    return [
        F.count_if(is_not_checkout).alias("clicks"),
        *(F.count_if(F.col("event_name") == event).alias(event) for event in _EVENTS),
        *(
            F.count_if(is_not_checkout & (F.col("traffic_source") == source)).alias(
                source
            )
            for source in _SOURCES
        ),
        F.count(dwell_s).alias("timed_clicks"),
        sum_or_zero(dwell_s).alias("dwell_s"),
    ]


def labelled_sessions(clicks: DataFrame, transactions: DataFrame) -> DataFrame:
    """Return one row per session, with its activity counts and ``label`` 1 if it has a transaction."""
    sessions = (
        clicks.filter(all_not_null("session_id"))
        .groupBy("session_id")
        .agg(*activity_counts())
    )
    label = F.col("purchased").cast("int").alias("label")
    return materialize(
        with_purchased(sessions, transactions).select(*sessions.columns, label)
    )


def fit(sessions: DataFrame, classifier: Estimator | None = None) -> PipelineModel:
    """Fit a pipeline, including its feature stages, on labelled sessions."""
    return classification.fit(
        sessions.select(*ACTIVITY_COLUMNS, "label"), _FEATURES, classifier
    )


def train_and_evaluate(
    clicks: DataFrame, transactions: DataFrame, model_dir: str
) -> ModelResult:
    """Train on four fifths of the sessions, save the model, and score all sessions with the saved copy."""
    sessions = labelled_sessions(clicks, transactions).withColumn(
        "held_out", is_held_out("session_id")
    )
    fit(sessions.filter(~F.col("held_out"))).save(model_dir)
    prediction = (F.col("probability") >= 0.5).cast("int").alias("prediction")
    scored = with_probability(sessions, PipelineModel.load(model_dir)).select(
        "session_id", "held_out", "label", "probability", prediction
    )
    return report_metrics(
        "Purchase model", scored, held_out_auc=area_under_roc(scored.filter("held_out"))
    )


def default_candidates() -> dict[str, Estimator]:
    """Return linear and tree-based classifiers with varying regularization and depth, simplest first."""
    return {
        "logistic regression, regularization 0.1": classification.logistic_regression(
            0.1
        ),
        "logistic regression, regularization 0.001": classification.logistic_regression(
            0.001
        ),
        "decision tree, depth 6": DecisionTreeClassifier(
            maxDepth=6, minInstancesPerNode=20, seed=0
        ),
        "random forest, 20 trees of depth 4": RandomForestClassifier(
            numTrees=20, maxDepth=4, seed=0
        ),
        "random forest, 20 trees of depth 8": RandomForestClassifier(
            numTrees=20, maxDepth=8, seed=0
        ),
    }


def select_model(
    clicks: DataFrame,
    transactions: DataFrame,
    model_dir: str,
    candidates: Mapping[str, Estimator] | None = None,
) -> DataFrame:
    """Compare classifiers, save the best for the scoring stream, and return one row per candidate.

    Three folds are used for training and one for validation. Only the best model is evaluated on the
    held-out fold, which is not used for selection. Ties go to the first candidate.
    """
    sessions = labelled_sessions(clicks, transactions)
    training = sessions.filter(assign_fold("session_id") > 1)
    validation = sessions.filter(assign_fold("session_id") == 1)
    candidates = candidates or default_candidates()

    @inheritable_thread_target(clicks.sparkSession)
    def fit_and_validate(classifier: Estimator) -> tuple[PipelineModel, float | None]:
        model = fit(training, classifier)
        return model, area_under_roc(with_probability(validation, model))

    # Fitting alternates between the executors and the driver, so concurrent fits reduce idle time.
    with ThreadPoolExecutor(_MAX_PARALLEL_FITS) as pool:
        results = dict(
            zip(
                candidates, pool.map(fit_and_validate, candidates.values()), strict=True
            )
        )
    scores = {name: score for name, (_, score) in results.items()}

    best = max(scores, key=lambda name: scores[name] or 0.0)
    best_model, _ = results[best]
    best_model.save(model_dir)
    held_out_auc = area_under_roc(
        with_probability(sessions.filter(is_held_out("session_id")), best_model)
    )
    rows = [
        (name, score, name == best, held_out_auc if name == best else None)
        for name, score in scores.items()
    ]
    return clicks.sparkSession.createDataFrame(rows, _SELECTION_SCHEMA)
