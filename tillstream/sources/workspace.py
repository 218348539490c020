"""Scratch space on shared storage, so that intermediate data survives executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from tillstream.sources import files

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_MATERIALIZED_FOLDERS: WeakKeyDictionary[DataFrame, files.ManagedFolder] = (
    WeakKeyDictionary()
)


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def _get_checkpoint_root(spark: SparkSession) -> str:
    root = (
        spark.conf.get(_CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root.rstrip("/")
    if is_local(spark):
        return tempfile.gettempdir()
    raise RuntimeError(
        f"Set {_CHECKPOINT_DIR_KEY} to a folder that all executors can reach."
    )


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A new, empty folder under ``spark.checkpoint.dir`` that lasts until the application ends."""
    return files.ManagedFolder(
        spark, _get_checkpoint_root(spark), f"tillstream-{purpose}", temporary=True
    ).path


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to temporary Parquet and read it back, to avoid recomputing it on reuse or in a loop.

    The result has truncated lineage, supports column pruning, and has accurate size statistics,
    which Spark uses to decide on broadcast joins.
    """
    spark = rows.sparkSession
    folder = files.ManagedFolder(
        spark, _get_checkpoint_root(spark), "tillstream-stage", temporary=True
    )
    rows.write.parquet(f"{folder.path}/rows")
    materialized_df = spark.read.schema(rows.schema).parquet(f"{folder.path}/rows")
    _MATERIALIZED_FOLDERS[materialized_df] = folder
    return materialized_df


def release(*dfs: DataFrame) -> None:
    """Delete the files backing DataFrames returned by ``materialize``. They must not be read afterwards."""
    for df in dfs:
        _MATERIALIZED_FOLDERS.pop(df).remove()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of a ``with`` block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
