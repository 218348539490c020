"""Store a tokenized corpus as binary files that support random access to any range of token ids.

    <folder>/shards/*.bin   concatenated zstandard frames only, ordered by block and then by plane
    <folder>/index/         Parquet, one row per shard

Documents never span shards. A shard's index row has the ``file`` name, ``start`` (the token count of all
preceding shards), ``block_ids`` and ``plane_bits``, the chunk index ``frame_offsets`` (the byte offset of
each frame, plus the end of the last), ``doc_ids``, and ``doc_offsets`` (the same for documents, in tokens).

Each task attempt writes to unique file names, and Spark commits the index. Only files listed in the
index are part of the dataset, so orphan files from a lost executor are never read.
"""

import uuid
from bisect import bisect_right
from collections.abc import Iterator, Mapping, Sequence
from itertools import chain, pairwise

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tillstream.llm.planes import PlaneCodec
from tillstream.llm.tasks import ship_package, utf8_text, values_of
from tillstream.llm.tokens import ID_BYTES, Encoder
from tillstream.operators.ordering import with_preceding_aggregates
from tillstream.sources import files
from tillstream.sources.workspace import materialize, release

_SHARD_SCHEMA = pa.schema(
    {
        "task": pa.int32(),
        "number": pa.int32(),
        "file": pa.string(),
        "frame_offsets": pa.list_(pa.int64()),
        "doc_ids": pa.list_(pa.int64()),
        "doc_offsets": pa.list_(pa.int64()),
    }
)
_DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "n_tokens": pa.int64(),
        "ids": pa.binary(),
    }
)
_MAX_IDS_PER_BATCH = 2**19


def write_token_files(
    documents: DataFrame,
    folder: str,
    encode: Encoder,
    codec: PlaneCodec = PlaneCodec(),
    shard_ids: int = 2**26,
) -> None:
    """Tokenize all rows and write their token ids to an empty folder, in ascending ``doc_id`` order.

    Rows with a null ``doc_id`` come first, and duplicate ids are ordered by a hash of the text. Every row
    is written; an empty text produces just the end token. A shard is closed once it reaches ``shard_ids``
    tokens. The folder must be on storage that PyArrow can open from every executor.
    """
    spark = documents.sparkSession
    if files.child_names(spark, folder):
        raise FileExistsError(f"{folder} is not empty.")
    ship_package(spark)
    folder = files.qualify_path(spark, folder)

    def write_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(*map(values_of, batch.columns), strict=True)
        )
        encoded = ((doc_id, encode(text)) for doc_id, text in rows)
        partition_id = TaskContext.get().partitionId()
        for shard_number, first_doc in enumerate(encoded):
            file_name = f"{partition_id:06d}-{shard_number:04d}-{uuid.uuid4().hex}.bin"
            shard = _write_shard(
                chain([first_doc], encoded), folder, file_name, codec, shard_ids
            )
            yield pa.RecordBatch.from_pylist(
                [
                    {
                        "task": partition_id,
                        "number": shard_number,
                        "file": file_name,
                        **shard,
                    }
                ],
                _SHARD_SCHEMA,
            )

    rows = documents.select(F.col("doc_id").cast("bigint"), utf8_text().alias("text"))
    sort_keys = (F.col("doc_id"), F.xxhash64("text"))
    sorted_rows = rows.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    shards = materialize(
        sorted_rows.mapInArrow(write_shards, from_arrow_schema(_SHARD_SCHEMA))
    )
    index = with_preceding_aggregates(
        shards, ["task", "number"], sums={"start": F.element_at("doc_offsets", -1)}
    )
    codec_columns = {
        "block_ids": F.lit(codec.block_ids),
        "plane_bits": F.lit(codec.plane_bits),
    }
    index.drop("task", "number").withColumns(codec_columns).write.parquet(
        f"{folder}/index"
    )
    release(shards)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read every document in a folder as ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``."""
    ship_package(spark)
    folder = files.qualify_path(spark, folder)

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch.to_pylist():
                yield from _read_shard_documents(folder, shard)

    index = spark.read.parquet(f"{folder}/index")
    return index.repartition(max(1, index.count()), "file").mapInArrow(
        read_shards, from_arrow_schema(_DOCUMENT_SCHEMA)
    )


def read_ids(folder: str, shard: Mapping, start: int, stop: int) -> bytes:
    """Read the token ids in ``[start, stop)`` from a shard, given its index row. Does not require Spark.

    Only the blocks that cover the range are fetched, in a single read.
    """
    codec = PlaneCodec(shard["block_ids"], shard["plane_bits"])
    n_ids = shard["doc_offsets"][-1]
    if not 0 <= start <= stop <= n_ids:
        raise IndexError(f"The shard has {n_ids} ids, so none from {start} to {stop}.")
    blocks = range(start // codec.block_ids, -(-stop // codec.block_ids))
    offsets = shard["frame_offsets"][
        blocks.start * codec.per_block : blocks.stop * codec.per_block + 1
    ]
    file_system, path = _resolve_shard_folder(folder)
    with file_system.open_input_file(f"{path}/{shard['file']}") as source:
        content = source.read_at(offsets[-1] - offsets[0], offsets[0])
    frames = [
        content[begin - offsets[0] : end - offsets[0]]
        for begin, end in pairwise(offsets)
    ]
    ids = b"".join(
        codec.decompress(
            frames[i : i + codec.per_block],
            min(codec.block_ids, n_ids - block * codec.block_ids),
        )
        for block, i in zip(blocks, range(0, len(frames), codec.per_block), strict=True)
    )
    base_offset = blocks.start * codec.block_ids
    return ids[(start - base_offset) * ID_BYTES : (stop - base_offset) * ID_BYTES]


def _resolve_shard_folder(folder: str) -> tuple[FileSystem, str]:
    """Return the shard folder's file system and path, converting Hadoop URI schemes to their PyArrow equivalents."""
    return FileSystem.from_uri(
        f"{folder}/shards".removeprefix("file:").replace("s3a://", "s3://", 1)
    )


def _write_shard(
    documents: Iterator[tuple[int | None, bytes]],
    folder: str,
    file_name: str,
    codec: PlaneCodec,
    shard_ids: int,
) -> dict[str, list]:
    """Stream documents into one shard until it is full or the input is exhausted, and return its index fields."""
    file_system, path = _resolve_shard_folder(folder)
    file_system.create_dir(path)
    frame_offsets, doc_ids, doc_offsets = [0], [], [0]
    buffer = bytearray()
    block_bytes = codec.block_ids * ID_BYTES
    with file_system.open_output_stream(f"{path}/{file_name}") as sink:

        def write_block() -> None:
            for frame in codec.compress(bytes(buffer[:block_bytes])):
                frame_offsets.append(frame_offsets[-1] + sink.write(frame))
            del buffer[:block_bytes]

        for doc_id, ids in documents:
            doc_ids.append(doc_id)
            doc_offsets.append(doc_offsets[-1] + len(ids) // ID_BYTES)
            buffer.extend(ids)
            while len(buffer) >= block_bytes:
                write_block()
            if doc_offsets[-1] >= shard_ids:
                break
        if buffer:
            write_block()
    return {
        "frame_offsets": frame_offsets,
        "doc_ids": doc_ids,
        "doc_offsets": doc_offsets,
    }


def _batch_ranges(
    doc_offsets: Sequence[int], max_ids: int
) -> Iterator[tuple[int, int]]:
    """Yield document index ranges of at most ``max_ids`` tokens; a longer document gets its own range."""
    start = 0
    while start < len(doc_offsets) - 1:
        stop = max(
            start + 1, bisect_right(doc_offsets, doc_offsets[start] + max_ids) - 1
        )
        yield start, stop
        start = stop


def _read_shard_documents(folder: str, shard: Mapping) -> Iterator[pa.RecordBatch]:
    for start, stop in _batch_ranges(shard["doc_offsets"], _MAX_IDS_PER_BATCH):
        offsets = shard["doc_offsets"][start : stop + 1]
        ids = read_ids(folder, shard, offsets[0], offsets[-1])
        byte_offsets = [(offset - offsets[0]) * ID_BYTES for offset in offsets]
        columns = {
            "doc_id": shard["doc_ids"][start:stop],
            "start": [shard["start"] + offset for offset in offsets[:-1]],
            "n_tokens": [end - begin for begin, end in pairwise(offsets)],
            "ids": [ids[begin:end] for begin, end in pairwise(byte_offsets)],
        }
        yield pa.RecordBatch.from_pydict(columns, _DOCUMENT_SCHEMA)
