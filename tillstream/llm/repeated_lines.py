"""Line-level deduplication: remove boilerplate lines that appear in many documents."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.functions.columns import let, optimization_barrier
from tillstream.llm.corpus import (
    join_lookup_column,
    document_key,
    unused_column_name,
    text_or_empty,
)
from tillstream.operators.joins import join_skewed
from tillstream.sources.workspace import materialize, release


def drop_repeated_lines(
    documents: DataFrame, min_documents: int = 10, min_length: int = 1
) -> DataFrame:
    """Remove boilerplate lines from ``text``, and add ``n_lines`` (the original count) and ``n_dropped``.

    Text is split on line feeds, so an empty or null text is one empty line. Lines are compared after
    trimming ASCII whitespace and lowercasing A-Z. If a normalized line has at least ``min_length`` code
    points and appears in at least ``min_documents`` documents, every occurrence is removed. No rows are
    dropped. Rows with the same id and text count as one document, even if the id is null.

    Lines are shuffled only as hashes and positions; each full text is shuffled at most once.
    """
    result_col = unused_column_name(documents, "outcome")
    columns = {
        name: F.col(result_col)[name] for name in ("text", "n_lines", "n_dropped")
    }
    return (
        _with_dedup_result(documents, result_col, min_documents, min_length)
        .withColumns(columns)
        .drop(result_col)
    )


def strip_boilerplate(
    documents: DataFrame, min_documents: int = 10, min_length: int = 1
) -> DataFrame:
    """Remove lines like ``drop_repeated_lines``, but add no columns and drop boilerplate-only documents."""
    result_col = unused_column_name(documents, "outcome")
    text = F.col(result_col)["text"]
    should_keep = (F.col(result_col)["n_dropped"] == 0) | (
        F.btrim(text, F.lit(string.whitespace)) != ""
    )
    deduplicated = _with_dedup_result(documents, result_col, min_documents, min_length)
    return deduplicated.filter(should_keep).withColumn("text", text).drop(result_col)


def _with_dedup_result(
    documents: DataFrame, result_col: str, min_documents: int, min_length: int
) -> DataFrame:
    lines = materialize(_hash_lines(documents, min_length))
    document_counts = lines.groupBy("line_hash").agg(
        F.count_distinct("document").alias("holders")
    )
    boilerplate_hashes = document_counts.filter(
        F.col("holders") >= min_documents
    ).select("line_hash")
    lines_to_drop = join_skewed(lines, boilerplate_hashes, "line_hash", "semi")
    positions = materialize(
        lines_to_drop.groupBy("document").agg(
            F.collect_set("position").alias("positions")
        )
    )
    release(lines)

    dropped_positions = F.coalesce(result_col, F.array().cast("array<int>"))
    result = let(
        _split_lines(),
        lambda text_lines: _reassemble_text(text_lines, dropped_positions),
    )
    return join_lookup_column(
        documents, document_key(), positions, result_col
    ).withColumn(result_col, optimization_barrier(result))


def _split_lines() -> Column:
    return F.split(text_or_empty(), "\n")


def _hash_lines(documents: DataFrame, min_length: int) -> DataFrame:
    """Hash each normalized line of at least ``min_length`` code points.

    Uses 128 bits because, over a trillion lines, 64-bit hashes would occasionally collide with boilerplate.
    """
    keyed = documents.select(document_key().alias("document"), "text")
    lines = keyed.select(
        "document", F.posexplode(_split_lines()).alias("position", "line")
    )
    stripped = F.btrim("line", F.lit(string.whitespace))
    normalized = F.translate(stripped, string.ascii_uppercase, string.ascii_lowercase)
    eligible_lines = lines.filter(
        F.length(F.left(stripped, F.lit(min_length))) == min_length
    )
    return eligible_lines.select(
        "document", "position", F.unhex(F.md5(normalized)).alias("line_hash")
    )


def _reassemble_text(lines: Column, dropped_positions: Column) -> Column:
    retained_positions = F.array_except(
        F.sequence(F.lit(0), F.size(lines) - 1), dropped_positions
    )
    return F.struct(
        F.array_join(
            F.transform(retained_positions, lambda position: F.get(lines, position)),
            "\n",
        ).alias("text"),
        F.size(lines).cast("bigint").alias("n_lines"),
        F.size(dropped_positions).cast("bigint").alias("n_dropped"),
    )
