"""Schemas and readers for the shop's Parquet tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillstream.sources import files
from tillstream.sources.topics import MESSAGE_SCHEMA, MessageLog

# Explicit schemas are required for streaming reads and let batch jobs skip schema inference.
SCHEMAS = {
    "shop_categories": "category_id string, cat_level1 string, cat_level2 string",
    "shop_products": "id string, category_id string, product_name string, description string",
    "shop_customers": (
        "customer_id bigint, full_name string, email string, device_id string, birthdate date, "
        "joined_on date, home_region string"
    ),
    "shop_transactions": (
        "transaction_id bigint, created_at timestamp, customer_id bigint, session_id bigint, "
        "product_metadata string, payment_method string, promo_code string, promo_amount double, "
        "shipment_fee double, total_amount double, ship_lat double, ship_lon double, exported_at timestamp"
    ),
    "click_stream": (
        "row_no bigint, event_id string, session_id bigint, customer_id bigint, event_name string, "
        "traffic_source string, product_id string, quantity string, search_text string, dwell_min string, "
        "ts timestamp"
    ),
    "topic_messages": MESSAGE_SCHEMA,
    "score_models": "model_name string, threshold double, exclude_keys array<string>",
}


@dataclass(frozen=True)
class Shop:
    """Reader for a data folder that stores each table in ``SCHEMAS`` as a ``<name>.parquet`` file or folder."""

    spark: SparkSession
    data_dir: str

    def path(self, name: str) -> str:
        """Return the table's path."""
        return f"{self.data_dir}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        """Read the table as a batch DataFrame."""
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))

    def stream(self, name: str) -> DataFrame:
        """Read the table as a stream of existing and newly arriving files."""
        return self.spark.readStream.schema(SCHEMAS[name]).parquet(
            files.to_glob_pattern(self.path(name))
        )

    @property
    def categories(self) -> DataFrame:
        """Category IDs with their department (``cat_level1``) and subcategory (``cat_level2``)."""
        return self.table("shop_categories")

    @property
    def products(self) -> DataFrame:
        """Products, with product and category IDs stored as strings."""
        return self.table("shop_products")

    @property
    def customers(self) -> DataFrame:
        """Customer accounts. A customer may have multiple rows."""
        return self.table("shop_customers")

    @property
    def transactions(self) -> DataFrame:
        """Raw orders from the nightly exports. An order may have multiple rows."""
        return self.table("shop_transactions")

    @property
    def clicks(self) -> DataFrame:
        """Historical click events, with ``row_no`` giving their arrival order."""
        return self.table("click_stream")

    @property
    def score_models(self) -> DataFrame:
        """Saved threshold model settings."""
        return self.table("score_models")

    @property
    def topic(self) -> MessageLog:
        """The live clickstream topic."""
        return MessageLog(self.path("topic_messages"))

    @property
    def messages(self) -> DataFrame:
        """All messages currently in the live clickstream topic."""
        return self.topic.read(self.spark)
