"""Helpers for building small test corpora. All texts are synthetic."""

from collections.abc import Iterable
from random import Random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.build import make_df

# Names that collide with the operators' internal columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "_key",
    "_KEY_",
    "_outcome",
    "_digest",
    "_overlaps",
    "_score",
    "_number",
    "key",
    "line",
    "position",
    "words",
    "sketch",
    "bucket",
    "seed",
    "spans",
    "cutoffs",
    "own",
    "piece",
    "start",
    "a.b",
)


def random_words(rng: Random, count: int, vocabulary: int = 10**6) -> list[str]:
    """Generate random words. Duplicates are rare with the default vocabulary size."""
    return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]


def replace_words(rng: Random, words: list[str], positions: Iterable[int]) -> list[str]:
    """Return a copy of ``words`` with random replacements at the given positions."""
    positions = set(positions)
    return [
        f"x{rng.randrange(10**9)}" if position in positions else word
        for position, word in enumerate(words)
    ]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a (doc_id, text) DataFrame with an extra column for each name in ``CONFLICTING_COLUMNS``."""
    df = make_df(spark, "doc_id bigint, text string", rows)
    return df.select("*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def assert_extra_columns_preserved(df: DataFrame) -> None:
    """Assert that the extra columns added by ``documents`` are unchanged."""
    assert [
        tuple(row)
        for row in df.select(*(f"`{name}`" for name in CONFLICTING_COLUMNS))
        .distinct()
        .collect()
    ] == [CONFLICTING_COLUMNS]


def read_texts(
    data_dir: str, table_name: str = "documents"
) -> list[tuple[int, str | None]]:
    """Read (id, text) pairs from a Parquet table."""
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return list(zip(table[0].to_pylist(), table["text"].to_pylist(), strict=True))
