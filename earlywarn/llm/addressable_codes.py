"""Directly addressable codes (DACs): variable-length integer encoding with random access.

Following Brisaboa, Ladra and Navarro (2013), a value is split into bit chunks, least significant first. Level 0
holds the first chunk of every value, level 1 the second chunk of those that need one, and so on. Each level
but the last has a continuation bitmap and a rank directory that stores the cumulative count of set bits at
every 512th bit. The rank of a value's continuation bit is its index in the next level.

Layout, little-endian: the number of levels (u8); per level its chunk width (u8) and length (u32); then
per level the packed chunks and, except for the last, the bitmap and the directory (u32 each).
"""

import struct
from collections.abc import Callable
from itertools import combinations, pairwise
from typing import NamedTuple

import numpy as np

RANK_SAMPLE_INTERVAL = 512
MAX_LEVELS = 3

_LEVEL_HEADER = struct.Struct("<BI")

# ``read(size, offset)`` returns ``size`` bytes starting at ``offset``.
RangeReader = Callable[[int, int], bytes]


def encode(values: np.ndarray) -> bytes:
    """Encode fewer than 2^32 unsigned 32-bit values, using the chunk widths that minimize the encoded size."""
    values = values.astype(np.uint32, copy=False)
    widths = find_optimal_widths(values)
    header, body = [bytes([len(widths)])], []
    for level, width in enumerate(widths, start=1):
        header.append(_LEVEL_HEADER.pack(width, len(values)))
        body.append(_pack_bits(values & np.uint32((1 << width) - 1), width))
        if level < len(widths):
            continuation_mask = values >= 1 << width
            bitmap = np.packbits(continuation_mask, bitorder="little")
            cumulative_popcount = np.cumsum(np.bitwise_count(bitmap), dtype="<u4")
            directory = np.insert(cumulative_popcount, 0, 0)[
                : len(bitmap) : RANK_SAMPLE_INTERVAL // 8
            ]
            body += [bitmap.tobytes(), directory.tobytes()]
            values = values[continuation_mask] >> width
    return b"".join(header + body)


def find_optimal_widths(values: np.ndarray) -> list[int]:
    """Find the chunk widths with the smallest encoded size by trying every split into at most ``MAX_LEVELS``."""
    max_bits = max(int(values.max(initial=0)).bit_length(), 1)
    counts_by_bit = [
        len(values),
        *(np.count_nonzero(values >= 1 << bit) for bit in range(1, max_bits)),
    ]

    def estimate_size(bounds: tuple[int, ...]) -> float:
        overhead_bits = 1 + 32 / RANK_SAMPLE_INTERVAL
        return sum(
            counts_by_bit[low] * (high - low + (high < max_bits) * overhead_bits)
            for low, high in pairwise(bounds)
        )

    candidates = (
        (0, *splits, max_bits)
        for count in range(MAX_LEVELS)
        for splits in combinations(range(1, max_bits), count)
    )
    return [high - low for low, high in pairwise(min(candidates, key=estimate_size))]


class _Level(NamedTuple):
    width: int
    length: int
    chunks_at: int
    bitmap_at: int
    directory_at: int


class DirectlyAddressableCodes:
    """Random-access reader for encoded values that start at byte ``offset`` of a file."""

    def __init__(self, read: RangeReader, offset: int = 0):
        self.read, self.levels = read, []
        header = read(read(1, offset)[0] * _LEVEL_HEADER.size, offset + 1)
        chunks_offset = offset + 1 + len(header)
        for width, length in _LEVEL_HEADER.iter_unpack(header):
            bitmap_offset = chunks_offset + _groups(length, 8) * width
            directory_offset = bitmap_offset + _groups(length, 8)
            self.levels.append(
                _Level(width, length, chunks_offset, bitmap_offset, directory_offset)
            )
            chunks_offset = directory_offset + 4 * _groups(length, RANK_SAMPLE_INTERVAL)

    def values(self, start: int, count: int, depth: int = 0) -> np.ndarray:
        """Decode ``count`` values from index ``start``, reading only their bits and one rank per level."""
        level = self.levels[depth]
        if not 0 <= start <= start + count <= level.length:
            raise IndexError(
                f"no values {start} to {start + count} among {level.length}"
            )
        if count == 0:
            return np.zeros(0, np.uint32)
        group, skip = divmod(start, 8)
        packed = self.read(
            _groups(skip + count, 8) * level.width,
            level.chunks_at + group * level.width,
        )
        values = _unpack_bits(packed, level.width)[skip : skip + count]
        if depth + 1 < len(self.levels):
            block, skip = divmod(start, RANK_SAMPLE_INTERVAL)
            bitmap = self.read(
                _groups(skip + count, 8),
                level.bitmap_at + block * RANK_SAMPLE_INTERVAL // 8,
            )
            bits = np.unpackbits(
                np.frombuffer(bitmap, np.uint8), count=skip + count, bitorder="little"
            ).view(bool)
            block_rank = int.from_bytes(
                self.read(4, level.directory_at + 4 * block), "little"
            )
            rank = block_rank + int(np.count_nonzero(bits[:skip]))
            continuation_indices = np.flatnonzero(bits[skip:])
            values[continuation_indices] |= (
                self.values(rank, len(continuation_indices), depth + 1) << level.width
            )
        return values


def _pack_bits(chunks: np.ndarray, width: int) -> bytes:
    """Bit-pack chunks in groups of eight. A group fills ``width`` bytes, so each lane has a fixed bit offset."""
    lanes = np.pad(chunks, (0, -len(chunks) % 8)).reshape(-1, 8)
    packed = np.zeros((width, len(lanes)), np.uint8)
    for lane in range(8):
        byte_offset, shift = divmod(lane * width, 8)
        shifted = lanes[:, lane].astype(np.uint64) << shift
        for i in range(_groups(shift + width, 8)):
            packed[byte_offset + i] |= (shifted >> 8 * i).astype(np.uint8)
    return packed.T.tobytes()


def _unpack_bits(packed: bytes, width: int) -> np.ndarray:
    padded = packed + bytes(8)
    lanes = np.empty((len(packed) // width, 8), np.uint32)
    for lane in range(8):
        byte_offset, shift = divmod(lane * width, 8)
        words = np.ndarray(len(lanes), "<u8", padded, byte_offset, (width,))
        lanes[:, lane] = (words >> shift) & ((1 << width) - 1)
    return lanes.ravel()


def _groups(count: int, group_size: int) -> int:
    return -(-count // group_size)
