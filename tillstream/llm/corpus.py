"""Corpus table reader and column helpers shared by the operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.operators.joins import join_skewed


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` (documents, labels, benchmark or embeddings) from a corpus directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text"), F.lit(""))


def document_key() -> Column:
    """Build a key that identifies a document even if its ID is null or not unique. Duplicate rows share a key."""
    return F.struct(F.col("doc_id"), F.xxhash64(text_or_empty()).alias("digest"))


def unused_column_name(df: DataFrame, base_name: str) -> str:
    """Generate a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def join_lookup_column(
    df: DataFrame, key: Column, lookup: DataFrame, name: str
) -> DataFrame:
    """Add the column ``name`` by left joining a (key, value) lookup table. Unmatched keys get null.

    The lookup table is much smaller than ``df`` but grows with it, so it is never broadcast.
    A shuffle hash join avoids sorting the document text.
    """
    join_key = unused_column_name(df, "key")
    keyed = df.withColumn(join_key, key).drop(name)
    return join_skewed(
        keyed, lookup.toDF(join_key, name).hint("shuffle_hash"), join_key
    ).drop(join_key)


def array_sum(numbers: Column) -> Column:
    """Return the sum of an array as a double."""
    return F.aggregate(numbers, F.lit(0.0), lambda acc, x: acc + x)
