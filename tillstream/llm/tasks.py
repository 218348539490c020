"""Helpers for running the package's Python code inside Spark tasks."""

import io
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path
from weakref import WeakSet

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

import tillstream
from tillstream.llm.corpus import text_or_empty
from tillstream.sources import files
from tillstream.sources.workspace import create_scratch_folder

_BATCH_ROWS = 256
_CONTEXTS_WITH_PACKAGE: WeakSet[SparkContext] = WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Make the package importable on executors that don't have it installed. Runs once per application."""
    if spark.sparkContext in _CONTEXTS_WITH_PACKAGE:
        return
    root = Path(tillstream.__file__).parent
    archive = io.BytesIO()
    # A package imported from an archive was submitted with the job, so executors already have it.
    if root.is_dir():
        with zipfile.ZipFile(archive, "w") as zip_file:
            for module in sorted(root.rglob("*.py")):
                zip_file.writestr(
                    module.relative_to(root.parent).as_posix(), module.read_bytes()
                )
        folder = create_scratch_folder(spark, "code")
        path = files.qualify_path(spark, f"{folder}/{folder.rpartition('/')[2]}.zip")
        files.write_bytes(spark, path, archive.getvalue())
        spark.sparkContext.addPyFile(path)
    _CONTEXTS_WITH_PACKAGE.add(spark.sparkContext)


def utf8_text() -> Column:
    """Return the text as bytes, which split and lowercase by ASCII rules and may contain invalid UTF-8."""
    return text_or_empty().cast("binary")


def values_of(column: pa.Array) -> Iterator:
    """Yield the column's values as Python objects, converting in small batches to limit memory use."""
    for start in range(0, len(column), _BATCH_ROWS):
        yield from column.slice(start, _BATCH_ROWS).to_pylist()


def apply_text_udf(
    spark: SparkSession, function: Callable[[bytes], object], result_type: str
) -> Column:
    """Apply ``function`` to each row's ``utf8_text`` using a batched Arrow UDF."""
    ship_package(spark)
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    @F.arrow_udf(spark_type)
    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for start in range(0, len(texts), _BATCH_ROWS):
                yield pa.array(
                    [
                        function(text)
                        for text in texts.slice(start, _BATCH_ROWS).to_pylist()
                    ],
                    arrow_type,
                )

    return apply(utf8_text())
