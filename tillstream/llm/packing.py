"""Packing documents into training sequences, splitting only those that exceed the sequence length."""

import math
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.llm.bin_completion import complete_bins
from tillstream.llm.corpus import unused_column_name
from tillstream.llm.tasks import apply_text_udf, ship_package
from tillstream.llm.tokens import ID_BYTES, Encoder
from tillstream.sources.workspace import materialize

_PLACEMENT_SCHEMA = (
    "piece bigint, length bigint, sequence_id bigint, offset bigint, has_room boolean"
)


def tokenize_and_split(
    documents: DataFrame, encode: Encoder, capacity: int
) -> DataFrame:
    """Tokenize each document and split it into pieces of at most ``capacity`` tokens.

    Returns ``doc_id``, ``piece``, ``start``, ``length`` and ``ids``. An empty or null text yields one piece
    containing only the end token. Duplicate rows and rows with a null id are split like any other.
    """
    if capacity < 1:
        raise ValueError("A sequence must hold at least one token.")
    piece_bytes = capacity * ID_BYTES

    def encode_and_split(text: bytes) -> list[bytes]:
        ids = encode(text)
        return [
            ids[start : start + piece_bytes]
            for start in range(0, len(ids), piece_bytes)
        ]

    pieces = F.posexplode(
        apply_text_udf(documents.sparkSession, encode_and_split, "array<binary>")
    )
    return documents.select("doc_id", pieces.alias("piece", "ids")).select(
        "doc_id",
        "piece",
        (F.col("piece").cast("bigint") * capacity).alias("start"),
        (F.length("ids") / ID_BYTES).cast("bigint").alias("length"),
        "ids",
    )


def pack(pieces: DataFrame, capacity: int, group_size: int = 32_768) -> DataFrame:
    """Assign a ``sequence_id`` and contiguous ``offset`` to rows whose ``length`` is between 1 and ``capacity``.

    Pieces are hash-partitioned into groups of about ``group_size``, so all groups have a similar length
    distribution, and each group is packed by bin completion. A second pass repacks the pieces of all
    underfilled sequences. Only lengths are passed to the search; other columns are joined back afterwards.
    """
    ship_package(pieces.sparkSession)
    id_col = unused_column_name(pieces, "number")
    # Materialize the generated ids before anything reads them so that they stay stable.
    indexed = materialize(
        pieces.drop("sequence_id", "offset").withColumn(
            id_col, F.monotonically_increasing_id()
        )
    )
    lengths = indexed.select(
        F.col(id_col).alias("piece"), F.col("length").cast("bigint")
    )
    packed = materialize(_pack_pieces(lengths, capacity, group_size, pass_number=0))
    repacked = _pack_pieces(
        packed.filter("has_room").select("piece", "length"),
        capacity,
        group_size,
        pass_number=1,
    )
    placements = packed.filter(~F.col("has_room")).union(repacked)
    return indexed.join(
        placements.select(F.col("piece").alias(id_col), "sequence_id", "offset"), id_col
    ).drop(id_col)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence: its ``ids``, plus its pieces' ``doc_ids`` and ``offsets`` for attention masks."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    sequences = packed.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    return sequences.select("sequence_id", ids, "pieces.doc_id", "pieces.offset").toDF(
        "sequence_id", "ids", "doc_ids", "offsets"
    )


def _pack_pieces(
    lengths: DataFrame, capacity: int, group_size: int, pass_number: int
) -> DataFrame:
    n_groups = max(1, math.ceil(lengths.count() / group_size))
    grouped = lengths.withColumn(
        "group", F.pmod(F.xxhash64("piece"), F.lit(n_groups)).cast("int")
    )
    # Groups are small in bytes but slow to search, so each gets its own partition that Spark won't coalesce.
    partitioned = grouped.repartitionById(n_groups, "group").groupBy("group")
    return partitioned.applyInArrow(
        lambda group: _pack_group(group, capacity, pass_number), _PLACEMENT_SCHEMA
    )


def _pack_group(group: pa.Table, capacity: int, pass_number: int) -> pa.Table:
    group = group.sort_by([("length", "ascending"), ("piece", "ascending")])
    bins = complete_bins(group["length"].to_pylist(), capacity)
    # Pieces of equal length are interchangeable, so sorting the bin slots by length aligns them with the pieces.
    order = np.argsort(
        [length for lengths in bins for length in lengths], kind="stable"
    )
    bin_indices = np.repeat(np.arange(len(bins)), [len(lengths) for lengths in bins])[
        order
    ]
    offsets = np.array(
        [offset for lengths in bins for offset in accumulate(lengths[:-1], initial=0)]
    )[order]
    has_room = np.array([sum(lengths) < capacity for lengths in bins])[bin_indices]
    base_sequence_id = (2 * group["group"][0].as_py() + pass_number) << 32
    columns = {
        "sequence_id": base_sequence_id + bin_indices,
        "offset": offsets,
        "has_room": has_room,
    }
    return pa.table({"piece": group["piece"], "length": group["length"], **columns})
