"""Readers for CSV exports with a header row. All columns are read as strings."""

import logging
from collections.abc import Iterable, Mapping
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillstream.functions.columns import named, sum_or_zero
from tillstream.operators.ordering import with_preceding_aggregates
from tillstream.sources import files
from tillstream.sources.workspace import materialize

log = logging.getLogger(__name__)

# Tables expected in a data folder. Each is stored at <name>.csv, either a file or a folder of files.
TABLE_NAMES = ("category", "customer", "product", "transactions")

_CSV_OPTIONS = {"escape": '"'}


class MissingTableError(LookupError):
    """Raised when a required table is missing from the data folder."""


def read_csv(
    spark: SparkSession, path: str, schema: str | None = None, multi_line: bool = False
) -> DataFrame:
    """Read a CSV file, or all files in a folder recursively.

    Quotes are escaped by doubling and backslashes are literal, which preserves embedded JSON.
    Empty fields are null, short rows are padded and long rows are truncated. Columns are matched
    by position and named by ``schema``, falling back to the header of the first file in name order.
    ``multi_line`` allows newlines in quoted fields, but limits parallelism to one task per file.
    """
    resolved_schema = (
        schema
        or _reader(spark, multi_line)
        .csv(_find_first_file(spark, path), header=True)
        .schema
    )
    records = _reader(spark, multi_line).schema(resolved_schema).csv(path, header=True)
    if multi_line:
        return records
    # Spark skips lines of tabs or control characters as blank. Restore them, since only spaces count as blank here.
    skipped = _read_non_blank_lines(spark, path).filter(
        F.btrim("value", F.lit("".join(map(chr, range(33))))) == ""
    )
    return records.union(
        skipped.select(_parse_csv_line(records.schema)).select("cells.*")
    )


def read_numbered_csv(
    spark: SparkSession, path: str, num_columns: int, multi_line: bool = False
) -> DataFrame:
    """Read like :func:`read_csv` into ``cell_0``, ``cell_1``, ..., adding a ``position`` ordered by file name and line.

    Each file split is read sequentially by one task, so its row IDs are consecutive. The IDs are
    materialized because another scan may split the file differently. Only the per-split row counts
    are then ordered, which avoids sorting the rows.
    """
    schema = StructType.fromDDL(
        ", ".join(f"cell_{index} string" for index in range(num_columns))
    )
    if multi_line:
        source = _reader(spark, multi_line).schema(schema).csv(path)
        cells = F.struct(*schema.names).alias("cells")
    else:
        source = _read_non_blank_lines(spark, path)
        cells = _parse_csv_line(schema)
    order_cols = (
        F.col("_metadata.file_path"),
        F.col("_metadata.file_block_start"),
        F.monotonically_increasing_id(),
    )
    lines = materialize(
        source.select(cells, *order_cols).toDF("cells", "file", "block", "line")
    )

    header_rows = (F.col("block") == 0).cast("int")
    counts = lines.groupBy("file", "block").agg(
        (F.min("line") + header_rows).alias("first"), F.count("*") - header_rows
    )
    counts = materialize(counts.toDF("file", "block", "first", "rows"))
    blocks = materialize(
        with_preceding_aggregates(
            counts, ["file", "block"], sums={"before": F.col("rows")}
        )
    )
    position = (F.col("before") + F.col("line") - F.col("first")).alias("position")
    return (
        lines.join(blocks, ["file", "block"])
        .filter(F.col("line") >= F.col("first"))
        .select("cells.*", position)
    )


def read_header(spark: SparkSession, path: str, multi_line: bool = False) -> list[str]:
    """Return the first file's raw header, including empty or duplicate names that Spark would rename."""
    return _read_file_header(spark, _find_first_file(spark, path), multi_line)


def _read_file_header(
    spark: SparkSession, file: str, multi_line: bool = False
) -> list[str]:
    return [name or "" for name in _reader(spark, multi_line).csv(file).first()]


def _reader(spark: SparkSession, multi_line: bool = False) -> DataFrameReader:
    return spark.read.options(
        **_CSV_OPTIONS, multiLine=multi_line, recursiveFileLookup=True
    )


def _read_non_blank_lines(spark: SparkSession, path: str) -> DataFrame:
    return _reader(spark).text(path).filter(F.trim("value") != "")


def _parse_csv_line(schema: StructType) -> Column:
    return F.from_csv("value", schema.toDDL(), _CSV_OPTIONS).alias("cells")


def _find_first_file(spark: SparkSession, path: str) -> str:
    first = _find_first_non_empty_file(
        spark,
        _reader(spark).text(path).inputFiles() if files.exists(spark, path) else [],
    )
    if not first:
        raise FileNotFoundError(f"No CSV file with a header at {path}")
    return first


def _find_first_non_empty_file(
    spark: SparkSession, file_uris: Iterable[str]
) -> str | None:
    non_empty_files = (
        file
        for file in sorted(map(unquote, file_uris))
        if files.size_in_bytes(spark, file)
    )
    return next(map(files.escape_pattern, non_empty_files), None)


def load_tables(
    spark: SparkSession, data_dir: str, locations: Mapping[str, str] | None = None
) -> dict[str, DataFrame | None]:
    """Load the four tables in a data folder, keyed by name. Missing tables map to None and log a warning.

    ``locations`` overrides the default ``<name>.csv`` path per table, relative to ``data_dir``.
    """
    tables = dict.fromkeys(TABLE_NAMES)
    for name in TABLE_NAMES:
        location = (locations or {}).get(name, f"{name}.csv")
        try:
            tables[name] = read_csv(spark, f"{data_dir}/{location}")
        except FileNotFoundError as exc:
            log.warning("Going on without table %r. %s", name, exc)
    return tables


def require_tables(
    tables: Mapping[str, DataFrame | None], *names: str
) -> list[DataFrame]:
    """Return the named tables, or raise :class:`MissingTableError` listing the missing ones."""
    missing = [name for name in names if tables.get(name) is None]
    if missing:
        raise MissingTableError(f"The data folder lacks: {', '.join(missing)}")
    return [tables[name] for name in names]


def build_load_report(
    spark: SparkSession, tables: Mapping[str, DataFrame | None]
) -> DataFrame:
    """Return one row per table with a presence flag, raw header, row count and null cell count."""
    return reduce(
        DataFrame.union,
        (_profile_table(spark, name, df) for name, df in tables.items()),
    )


def _profile_table(spark: SparkSession, name: str, df: DataFrame | None) -> DataFrame:
    if df is None:
        null_col = F.lit(None)
        stats = spark.range(1).select(
            null_col.cast("string"), null_col.cast("long"), null_col.cast("long")
        )
    else:
        nulls_in_row = sum(named(column).isNull().cast("long") for column in df.columns)
        header = _read_file_header(
            spark, _find_first_non_empty_file(spark, df.inputFiles())
        )
        stats = df.agg(F.lit(",".join(header)), F.count("*"), sum_or_zero(nulls_in_row))
    return stats.toDF("column_names", "row_count", "null_cells").select(
        F.lit(name).alias("table_name"), F.lit(df is not None).alias("present"), "*"
    )
