"""Track open carts from streaming events. The state is the latest action per session and product."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillstream.functions.columns import all_not_null
from tillstream.operators.carts import get_cart_contents, with_cart_action
from tillstream.operators.messages import MESSAGE_ID_COLUMNS, as_clicks, parse_events
from tillstream.sources.keyed_table import KeyedTable
from tillstream.sources.topics import Topic
from tillstream.streaming.sinks import Sink

_CART_KEYS = ("session_id", "product_id")


def start_carts(spark: SparkSession, topic: Topic, sink: Sink) -> StreamingQuery:
    """Start a query that maintains each session's cart state. Read the output with :func:`read_carts`."""
    clicks = with_cart_action(
        as_clicks(parse_events(topic.stream(spark))), MESSAGE_ID_COLUMNS
    )
    actions = clicks.filter(all_not_null("session_id", "ts", "action"))
    return sink.maintain(
        actions.groupBy(*_CART_KEYS).agg(F.max("action").alias("action")), _CART_KEYS
    )


def read_carts(spark: SparkSession, output: str) -> DataFrame:
    """Return current cart contents: one row per session and product, with the ``quantity`` and when it was set."""
    return get_cart_contents(KeyedTable(spark, output, _CART_KEYS).read())
