"""Model training with batch and streaming inference. Holdout metrics are logged."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.models import (
    departments,
    forecast,
    nowcast,
    purchase,
    recommendations,
    repeat_purchase,
    segments,
)
from tillstream.operators.baskets import build_line_items
from tillstream.operators.customers import compute_rfm_features
from tillstream.operators.revenue import compute_daily_department_revenue
from tillstream.operators.sessions import with_purchased
from tillstream.plans.inputs import drain_topic, load_items_and_category_lookup
from tillstream.sources.shop import Shop
from tillstream.sources.workspace import create_scratch_folder
from tillstream.streaming.nowcast import read_nowcast, start_nowcast
from tillstream.streaming.purchases import (
    read_purchase_probabilities,
    start_purchase_probabilities,
)
from tillstream.streaming.segments import read_members, start_customer_segments


def _new_model_dir(spark: SparkSession) -> str:
    return f"{create_scratch_folder(spark, 'model')}/saved"


def purchase_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model on browsing features and predict each session's purchase probability."""
    shop = Shop(spark, data_dir)
    return purchase.train_and_evaluate(
        shop.clicks, shop.transactions, _new_model_dir(spark)
    ).predictions


def purchase_model_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare candidate purchase models on validation sessions and save the best one."""
    shop = Shop(spark, data_dir)
    return purchase.select_model(shop.clicks, shop.transactions, _new_model_dir(spark))


def stream_purchase_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on historical sessions and return each streamed session's purchase probability and actual label."""
    shop = Shop(spark, data_dir)
    model_dir = _new_model_dir(spark)
    purchase.fit(purchase.labelled_sessions(shop.clicks, shop.transactions)).save(
        model_dir
    )
    output_dir = drain_topic(shop, start_purchase_probabilities, model_dir)
    sessions = with_purchased(
        read_purchase_probabilities(spark, output_dir), shop.transactions
    )
    return sessions.select(
        "session_id",
        "messages",
        F.col("purchased").cast("int").alias("label"),
        "probability",
    )


def stream_sales_nowcast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each hour's revenue on the stream from carts open before that hour, and join the actual revenue."""
    shop = Shop(spark, data_dir)
    model = nowcast.fit(shop.clicks, shop.transactions)
    predicted = read_nowcast(spark, drain_topic(shop, start_nowcast, model))
    actual = nowcast.hourly_revenue(build_line_items(shop.transactions))
    return predicted.join(actual, "hour_start", "left").fillna({"revenue": 0.0})


def sales_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each department's forecast on the last four weeks, returning predicted and actual revenue."""
    return forecast.backtest(
        compute_daily_department_revenue(
            *load_items_and_category_lookup(Shop(spark, data_dir))
        )
    ).predictions


def sales_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each department's daily revenue for the four weeks after the latest sale."""
    return forecast.forecast_ahead(
        compute_daily_department_revenue(
            *load_items_and_category_lookup(Shop(spark, data_dir))
        )
    )


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into four segments by recency, order count and spend."""
    return segments.train_and_assign(
        compute_rfm_features(Shop(spark, data_dir).transactions), _new_model_dir(spark)
    )


def stream_customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's segment after updating the trained clusters from the clickstream."""
    shop = Shop(spark, data_dir)
    rfm_features = compute_rfm_features(shop.transactions)
    return read_members(
        spark,
        drain_topic(
            shop, start_customer_segments, rfm_features, segments.fit(rfm_features)
        ),
    )


def repeat_purchase_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's probability of a repeat purchase within 90 days, with the actual label."""
    return repeat_purchase.train_and_evaluate(
        Shop(spark, data_dir).transactions
    ).predictions


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten new products per customer, holding out the last eight weeks from training."""
    return recommendations.backtest(
        build_line_items(Shop(spark, data_dir).transactions)
    ).predictions


def product_category_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict departments for sold products that lack one, and for holdout products alongside their actual labels."""
    shop = Shop(spark, data_dir)
    return departments.train_and_evaluate(
        *load_items_and_category_lookup(shop), shop.products
    ).predictions
