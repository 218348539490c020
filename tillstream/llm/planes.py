"""Byte-plane and bit-plane compression for blocks of token ids.

Frequent tokens have small ids, so the high bits of a block are nearly constant while the low bits
have high entropy. Storing the planes separately lets the compressor adapt to each one's distribution.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import zstandard

from tillstream.llm.tokens import ID_BYTES


@dataclass(frozen=True)
class PlaneCodec:
    """Transposes blocks of ``block_ids`` ids into byte or bit planes and compresses each as one Zstandard frame."""

    block_ids: int = 65_536
    plane_bits: int = 8
    level: int = 3

    def __post_init__(self) -> None:
        if self.block_ids < 1 or self.plane_bits not in (1, 8):
            raise ValueError("A block needs at least one id, and a plane 1 or 8 bits.")

    @property
    def per_block(self) -> int:
        """The number of frames in a block."""
        return 8 * ID_BYTES // self.plane_bits

    def compress(self, ids: bytes) -> list[bytes]:
        """Compress a block into one frame per plane, least significant plane first."""
        planes = np.frombuffer(ids, np.uint8).reshape(-1, ID_BYTES)
        if self.plane_bits == 1:
            planes = np.packbits(
                np.unpackbits(planes, axis=1, bitorder="little"), axis=0
            )
        compressor = zstandard.ZstdCompressor(level=self.level, write_checksum=True)
        return [compressor.compress(plane.tobytes()) for plane in planes.T]

    def decompress(self, frames: Sequence[bytes], n_ids: int) -> bytes:
        """Decompress a block of ``n_ids`` ids. A corrupt frame fails checksum validation."""
        decompressor = zstandard.ZstdDecompressor()
        planes = np.stack(
            [
                np.frombuffer(decompressor.decompress(frame), np.uint8)
                for frame in frames
            ],
            axis=1,
        )
        if self.plane_bits == 1:
            planes = np.packbits(
                np.unpackbits(planes, axis=0, count=n_ids), axis=1, bitorder="little"
            )
        return planes.tobytes()
