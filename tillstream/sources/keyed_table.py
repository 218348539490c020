"""Retry-safe upserts on plain Parquet tables."""

import operator
import re
import time
from collections import deque
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstream.sources import files

_VERSION_FOLDER_PATTERN = re.compile(r"v(\d+)-(\d+)-[0-9a-f]+")
_COMPACTION_THRESHOLD = 8
_KEY_RANGE_COUNT = 64
# Convert dates and timestamps to and from epoch numbers to avoid time zone shifts and calendar range limits.
_NUMERIC_CONVERTERS = {
    "date": (F.unix_date, F.date_from_unix_date),
    "timestamp": (F.unix_micros, F.timestamp_micros),
}


class _VersionFolder(NamedTuple):
    """A folder containing the rows written by versions ``first`` through ``last``."""

    last: int
    first: int
    path: str


class KeyedTable:
    """A merge-on-read table: each upsert writes a folder of changed rows, and reads return the latest row per key.

    Upsert cost scales with the number of changed rows, not the table size. An upsert is committed only
    once Spark writes its ``_SUCCESS`` marker, so readers never see partial writes, and no data is
    overwritten. Null is a valid key. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str]) -> None:
        self.spark = spark
        self.path = path
        self.keys = keys
        self._reader = spark.read

    def version(self) -> int:
        """Return the latest committed version, or 0 if there is none."""
        current_folders = self._current_folders()
        return current_folders[-1].last if current_folders else 0

    def read(self, keys_df: DataFrame | None = None) -> DataFrame:
        """Return the latest row per key, optionally filtered to the key values in ``keys_df``.

        The filter is applied before deduplication, and range predicates on the first column of
        ``keys_df`` are pushed down to the Parquet scan.
        """
        folders = self._current_folders()
        if not folders:
            raise FileNotFoundError(f"Nothing has been stored at {self.path} yet.")
        df = self._scan(folders)
        if keys_df is not None:
            df = _filter_by_keys(df, keys_df)
        return (self._newest(df) if len(folders) > 1 else df).drop("_version")

    def changed_keys(self, after: int) -> DataFrame:
        """Return the keys written since version ``after``. The result may contain duplicates."""
        folders = [folder for folder in self._current_folders() if folder.last > after]
        return self._scan(folders).filter(F.col("_version") > after).select(*self.keys)

    def upsert(self, df: DataFrame, version: int) -> None:
        """Insert or replace rows. Keys must be unique in ``df``, and ``version`` must exceed the current version."""
        current_folders = self._current_folders()
        first_version = current_folders[-1].last + 1 if current_folders else 1
        if version < first_version:
            raise ValueError(f"{self.path} already has version {version}.")
        df = df.withColumn("_version", F.lit(version).cast("long"))

        # Compact only folders that span no more versions than the new one. This keeps both read and
        # write amplification logarithmic in the number of upserts.
        folders_to_compact = []
        if len(current_folders) >= _COMPACTION_THRESHOLD:
            while (
                current_folders
                and current_folders[-1].last - current_folders[-1].first
                <= version - first_version
            ):
                folders_to_compact.append(current_folders.pop())
                first_version = folders_to_compact[-1].first
        if folders_to_compact:
            df = self._newest(df.unionByName(self._scan(folders_to_compact)))
        target = files.ManagedFolder(
            self.spark, self.path, f"v{first_version}-{version}"
        )
        df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        ).parquet(target.path, "append")
        self._committed(
            [*current_folders, _VersionFolder(version, first_version, target.path)],
            target,
        )

    def obsolete_folders(self) -> list[str]:
        """List folders superseded by compaction or left by failed writes. Their owner may delete them."""
        current_folders = self._current_folders()
        version = current_folders[-1].last if current_folders else 0
        return [
            folder.path
            for folder in self._folders()
            if folder.last <= version and folder not in current_folders
        ]

    def _committed(
        self, current_folders: list[_VersionFolder], new_folder: files.ManagedFolder
    ) -> None:
        """Post-commit hook, called with the folders that now make up the table."""

    def _folders(self) -> list[_VersionFolder]:
        matches = filter(
            None,
            map(
                _VERSION_FOLDER_PATTERN.fullmatch,
                files.child_names(self.spark, self.path),
            ),
        )
        return sorted(
            _VersionFolder(int(match[2]), int(match[1]), f"{self.path}/{match[0]}")
            for match in matches
        )

    def _current_folders(self) -> list[_VersionFolder]:
        current_folders = []
        for folder in reversed(self._folders()):
            is_superseded = current_folders and folder.last >= current_folders[0].first
            if not is_superseded and files.exists(
                self.spark, f"{folder.path}/_SUCCESS"
            ):
                current_folders.insert(0, folder)
        return current_folders

    def _scan(self, folders: Sequence[_VersionFolder]) -> DataFrame:
        df = self._reader.parquet(*(folder.path for folder in folders))
        # Schema inference triggers a Spark job, so reuse the schema for later scans.
        self._reader = self._reader.schema(df.schema)
        return df

    def _newest(self, df: DataFrame) -> DataFrame:
        version_rank = F.row_number().over(
            Window.partitionBy(*self.keys).orderBy(F.desc("_version"))
        )
        return (
            df.withColumn("_age", version_rank).filter(F.col("_age") == 1).drop("_age")
        )


class SingleWriterTable(KeyedTable):
    """A keyed table for an exclusive writer, such as a streaming query.

    The folder listing is loaded once and cached, so upsert cost doesn't grow with the table's history.
    If ``tidy_after_s`` is set, folders written by this instance are deleted once obsolete for that many
    seconds; choose a retention period longer than the slowest read. Folders from earlier runs are never deleted.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        tidy_after_s: float | None = None,
    ) -> None:
        super().__init__(spark, path, keys)
        self._tidy_after_s, self._current = tidy_after_s, super()._current_folders()
        self._in_use: list[files.ManagedFolder] = []
        self._obsolete: deque[tuple[float, files.ManagedFolder]] = deque()

    def _current_folders(self) -> list[_VersionFolder]:
        return list(self._current)

    def _committed(
        self, current_folders: list[_VersionFolder], new_folder: files.ManagedFolder
    ) -> None:
        self._current = current_folders
        if self._tidy_after_s is None:
            return
        current_paths = {folder.path for folder in current_folders}
        now = time.monotonic()
        self._obsolete.extend(
            (now, folder) for folder in self._in_use if folder.path not in current_paths
        )
        self._in_use = [
            folder
            for folder in (*self._in_use, new_folder)
            if folder.path in current_paths
        ]
        while self._obsolete and now - self._obsolete[0][0] >= self._tidy_after_s:
            self._obsolete.popleft()[1].remove()


def _filter_by_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    distinct_keys = keys_df.distinct().toDF(
        *(f"_wanted_{name}" for name in keys_df.columns)
    )
    join_condition = [
        F.col(name).eqNullSafe(F.col(f"_wanted_{name}")) for name in keys_df.columns
    ]
    return df.filter(_build_key_range_filter(keys_df)).join(
        distinct_keys, join_condition, "left_semi"
    )


def _build_key_range_filter(keys_df: DataFrame) -> Column:
    """Build a range predicate for Parquet data skipping that covers every value in the first column.

    Values are split into equal-width buckets, and each non-empty bucket yields one min/max range, so one
    old key among many recent ones does not force a scan of everything in between. Strings use a single bucket.
    """
    name, dtype = keys_df.dtypes[0]
    to_number, from_number = _NUMERIC_CONVERTERS.get(dtype, (F.col, F.lit))
    values = keys_df.select(to_number(name).alias("value")).dropna()
    bucket = F.lit("all")
    if dtype != "string":
        bounds = values.agg(
            F.struct(F.min("value").alias("low"), F.max("value").alias("high"))
        ).scalar()
        bucket = F.width_bucket(
            "value", bounds["low"], bounds["high"], _KEY_RANGE_COUNT
        )
    ranges = (
        values.withColumn("stretch", bucket)
        .groupBy("stretch")
        .agg(F.min("value"), F.max("value"))
        .collect()
    )
    predicates = (
        F.col(name).between(from_number(F.lit(low)), from_number(F.lit(high)))
        for _, low, high in ranges
    )
    return reduce(operator.or_, predicates, F.col(name).isNull())
