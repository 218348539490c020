"""Helpers for building small test tables."""

import json
import uuid
from collections.abc import Iterable
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillstream.sources.shop import SCHEMAS


def at(timestamp: str | float) -> datetime:
    """Return a UTC datetime from an ISO 8601 string (read as UTC) or epoch seconds."""
    if isinstance(timestamp, str):
        return datetime.fromisoformat(timestamp).replace(tzinfo=UTC)
    return datetime.fromtimestamp(timestamp, UTC)


def make_arrow_table(schema: str, rows: Iterable[dict | tuple]) -> pa.Table:
    """Build an Arrow table. ``schema`` is a DDL string or a shop table name; missing fields are null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    records = [
        (
            row
            if isinstance(row, dict)
            else dict(zip(arrow_schema.names, row, strict=False))
        )
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[dict | tuple]
) -> DataFrame:
    """Build a DataFrame from the same schema and row formats as ``make_arrow_table``."""
    return spark.createDataFrame(make_arrow_table(schema, rows))


def write_parquet_atomically(output_dir: Path | str, table: pa.Table) -> None:
    """Write a Parquet file under a hidden name, then rename it so readers never see a partial file."""
    Path(output_dir).mkdir(parents=True, exist_ok=True)
    temp_path = Path(output_dir, f".{uuid.uuid4().hex}.parquet")
    pq.write_table(table, temp_path)
    temp_path.rename(temp_path.with_name(temp_path.name[1:]))


def basket(*items: tuple) -> str:
    """Serialize (product_id, quantity, item_price) tuples as basket JSON."""
    return json.dumps(
        [
            dict(zip(("product_id", "quantity", "item_price"), item, strict=True))
            for item in items
        ]
    )


def make_message(
    offset: int,
    payload: dict | str | None,
    partition: int = 0,
    recorded: float = 1_700_000_000,
) -> dict:
    """Build a message log record for the ``clicks`` topic."""
    text = json.dumps(payload) if isinstance(payload, dict) else payload
    value = None if text is None else text.encode()
    return {
        "topic": "clicks",
        "partition": partition,
        "offset": offset,
        "timestamp": at(recorded),
        "value": value,
    }
