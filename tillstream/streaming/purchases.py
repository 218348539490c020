"""Streaming prediction of each session's purchase probability using a saved model."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillstream.functions.columns import all_not_null
from tillstream.models.classification import with_probability
from tillstream.models.purchase import activity_counts
from tillstream.operators.messages import as_clicks, parse_events
from tillstream.sources.keyed_table import KeyedTable
from tillstream.sources.topics import Topic
from tillstream.streaming.sinks import Sink

_SESSION_KEYS = ("session_id",)


def start_purchase_probabilities(
    spark: SparkSession, topic: Topic, sink: Sink, model_dir: str
) -> StreamingQuery:
    """Rescore each session when it receives new messages, using a :mod:`tillstream.models.purchase` model.

    The state is a few counters per session and is independent of the model, so the stream can be
    restarted with a different model.
    """
    sessions = (
        as_clicks(parse_events(topic.stream(spark)))
        .filter(all_not_null("session_id"))
        .groupBy(*_SESSION_KEYS)
        .agg(F.count("*").alias("messages"), *activity_counts())
    )
    scored = with_probability(sessions, PipelineModel.load(model_dir))
    return sink.maintain(
        scored.select(*_SESSION_KEYS, "messages", "probability"), _SESSION_KEYS
    )


def read_purchase_probabilities(spark: SparkSession, output: str) -> DataFrame:
    """Return each session's current ``messages`` count and purchase ``probability``."""
    return KeyedTable(spark, output, _SESSION_KEYS).read()
