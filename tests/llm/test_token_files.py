import zlib
from itertools import accumulate

import numpy as np
import pyarrow.parquet as pq
import pytest
import zstandard

from tests.compare import assert_rows_equal, collect_rows
from tests.llm.texts import documents, read_texts
from tillstream.llm import queries, token_files
from tillstream.llm.planes import PlaneCodec
from tillstream.llm.token_files import read_ids, read_token_files, write_token_files


@pytest.mark.parametrize("plane_bits", [1, 8])
@pytest.mark.parametrize("count", [1, 7, 8, 1001])
def test_plane_codec_round_trips_random_ids(plane_bits, count):
    ids = (
        np.random.default_rng(count).integers(2**32, size=count, dtype="<u4").tobytes()
    )
    codec = PlaneCodec(plane_bits=plane_bits)
    frames = codec.compress(ids)
    assert len(frames) == 32 // plane_bits and codec.decompress(frames, count) == ids


def test_plane_codec_compresses_better_than_plain_zstd():
    ids = np.random.default_rng(0).integers(50_000, size=65_536, dtype="<u4").tobytes()
    assert sum(map(len, PlaneCodec().compress(ids))) < 0.85 * len(
        zstandard.compress(ids)
    )


def test_corpus_round_trips_through_token_files(spark, corpus, plain_ids):
    ids_by_doc = {
        doc_id: np.array(plain_ids(text), "<u4")
        for doc_id, text in sorted(read_texts(corpus))
    }
    offsets = accumulate(map(len, ids_by_doc.values()), initial=0)
    expected = [
        (doc_id, start, len(ids), zlib.crc32(ids))
        for (doc_id, ids), start in zip(ids_by_doc.items(), offsets, strict=False)
    ]
    assert_rows_equal(queries.stored_token_ids(spark, corpus), expected)


def test_edge_cases_round_trip_across_shards_and_blocks(
    spark, configure, tmp_path, encoder, plain_ids
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    rows = [
        (None, "no id"),
        (-5, None),
        (0, ""),
        (3, "twice"),
        (3, "twice"),
        (4, "b c " * 30_000),
    ]
    rows += [(2**40 + i, f"text {i} " * i) for i in range(40)]
    output_dir = tmp_path / "token files"
    write_token_files(
        documents(spark, reversed(rows)),
        str(output_dir),
        encoder,
        PlaneCodec(100, 1),
        shard_ids=150,
    )
    # Simulate a partial file left behind by a failed task.
    (output_dir / "shards" / "000000-0000-lost.bin").write_bytes(b"half a frame")

    actual = collect_rows(read_token_files(spark, str(output_dir)).orderBy("start"))
    assert [
        (doc_id, np.frombuffer(ids, "<u4").tolist()) for doc_id, _, _, ids in actual
    ] == [(doc_id, plain_ids(text)) for doc_id, text in rows]
    assert [row[1] for row in actual] == list(
        accumulate((row[2] for row in actual[:-1]), initial=0)
    )
    assert pq.read_table(output_dir / "index").num_rows > 10


def test_range_read_decompresses_only_overlapping_blocks(
    spark, tmp_path, encoder, plain_ids
):
    text = " ".join(map(str, range(400)))
    write_token_files(
        documents(spark, [(1, text)]), str(tmp_path), encoder, PlaneCodec(block_ids=100)
    )
    [shard] = pq.read_table(tmp_path / "index").to_pylist()
    shard_path = tmp_path / "shards" / shard["file"]
    # Deliberately corrupt the first block for this test.
    corrupted = bytearray(shard_path.read_bytes())
    corrupted[shard["frame_offsets"][1] - 6] ^= 1
    shard_path.write_bytes(corrupted)

    for start, stop in [
        (100, 200),
        (150, 451),
        (300, 300),
        (1000, len(plain_ids(text))),
    ]:
        assert (
            np.frombuffer(read_ids(str(tmp_path), shard, start, stop), "<u4").tolist()
            == plain_ids(text)[start:stop]
        )
    with pytest.raises(zstandard.ZstdError):
        read_ids(str(tmp_path), shard, 99, 101)
    with pytest.raises(IndexError):
        read_ids(str(tmp_path), shard, 0, 10**6)
    with pytest.raises(FileExistsError):
        write_token_files(documents(spark, [(1, text)]), str(tmp_path), encoder)


@pytest.mark.parametrize(
    ("doc_offsets", "expected"),
    [
        ([0], []),
        ([0, 4, 10], [(0, 2)]),
        ([0, 4, 10, 11, 50, 51, 52], [(0, 2), (2, 3), (3, 4), (4, 6)]),
    ],
)
def test_shard_is_read_in_bounded_batches(doc_offsets, expected):
    assert list(token_files._batch_ranges(doc_offsets, 10)) == expected
