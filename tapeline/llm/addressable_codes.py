"""Directly addressable codes (DACs), based on Brisaboa, Ladra and Navarro (2013).

Each value is split into chunks, least significant bits first. Level 0 stores the first chunk of
every value, level 1 the second chunk of values that have one, and so on. A continuation bitmap per
level flags the values with more chunks. The rank of a flag (the number of set bits before it) is
the value's index in the next level. A rank directory computes this in a few lookups, allowing
random access without decoding other values.

All fields are little-endian and padded to a multiple of eight bytes::

    uint64   number of levels, then each level's chunk width and number of chunks
    per level:
      bit-packed chunks, followed by at least three padding bytes
      for all levels except the last:
        uint64   continuation bitmap words
        uint32   set bits before each four-word block
        uint8    set bits before each word, relative to the start of its block
"""

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_MAX_CHUNK_WIDTH = 24
_WORDS_PER_BLOCK = 4
_BITS_PER_FLAG = 1 + 8 / 64 + 32 / (64 * _WORDS_PER_BLOCK)


def padded(values: np.ndarray) -> bytes:
    return values.tobytes() + bytes(-values.nbytes % 8)


class FieldReader:
    """Sequential zero-copy reader for the padded fields of a buffer."""

    def __init__(self, buffer):
        self._buffer = buffer
        self._offset = 0

    def next(self, dtype: str, count: int) -> np.ndarray:
        values = np.frombuffer(self._buffer, dtype, count, self._offset)
        self._offset += values.nbytes + -values.nbytes % 8
        return values


def optimal_chunk_widths(values: np.ndarray) -> tuple[int, ...]:
    """Return the chunk widths that minimize the encoded size, including rank directories."""
    max_bits = max(int(values.max(initial=0)).bit_length(), 1)
    counts = [
        len(values),
        *(np.count_nonzero(values >= 1 << bit) for bit in range(1, max_bits)),
    ]

    @functools.cache
    def find_best_split(low: int) -> tuple[float, tuple[int, ...]]:
        candidates = []
        for high in range(low + 1, min(max_bits, low + _MAX_CHUNK_WIDTH) + 1):
            bits, widths = find_best_split(high) if high < max_bits else (0, ())
            bits_per_value = high - low + (_BITS_PER_FLAG if high < max_bits else 0)
            candidates.append(
                (bits + counts[low] * bits_per_value, (high - low, *widths))
            )
        return min(candidates)

    return find_best_split(0)[1]


def encode(
    values: np.ndarray, widths: tuple[int, ...] | None = None
) -> Iterator[bytes]:
    """Encode uint32 values as padded fields, using the optimal chunk widths by default."""
    widths = widths or optimal_chunk_widths(values)
    if not all(1 <= width <= _MAX_CHUNK_WIDTH for width in widths):
        raise ValueError(f"Chunks must be 1 to {_MAX_CHUNK_WIDTH} bits wide")
    if int(values.max(initial=0)) >> sum(widths):
        raise ValueError(f"Chunks of {widths} bits cannot hold {values.max()}")

    header, fields = [len(widths)], []
    for level, width in enumerate(widths, 1):
        header += [width, len(values)]
        fields.append(_pack_chunks(values & ((1 << width) - 1), width))
        if level < len(widths):
            has_next_chunk = values >= 1 << width
            fields += _build_rank_bitmap(has_next_chunk)
            values = values[has_next_chunk] >> width
    return map(padded, [np.array(header, "<u8"), *fields])


class AddressableCodes:
    """Random-access reader that decodes values directly from the encoded buffer."""

    def __init__(self, fields: FieldReader):
        level_count = int(fields.next("<u8", 1)[0])
        level_headers = fields.next("<u8", 2 * level_count).reshape(-1, 2).tolist()
        self._count = level_headers[0][1]
        self._levels: list[_Level] = []
        for level, (width, count) in enumerate(level_headers, 1):
            chunks = fields.next("u1", _chunk_bytes(count, width))
            n_words = _bitmap_words(count) if level < level_count else 0
            bitmap = fields.next("<u8", n_words)
            directory = fields.next("<u4", n_words // _WORDS_PER_BLOCK), fields.next(
                "u1", n_words
            )
            self._levels.append(_Level(width, chunks, bitmap, *directory))

    def __len__(self) -> int:
        return self._count

    def take(self, positions: np.ndarray) -> np.ndarray:
        """Decode the values at the given positions. Each value costs one step per chunk."""
        indices = np.asarray(positions, np.int64)
        if len(indices) and not 0 <= indices.min() <= indices.max() < self._count:
            raise IndexError(f"Positions must be at least 0 and below {self._count}")
        return self._take(0, indices)

    def _take(self, depth: int, indices: np.ndarray) -> np.ndarray:
        level = self._levels[depth]
        values = level.chunks_at(indices)
        if depth + 1 < len(self._levels):
            pending = np.flatnonzero(level.is_marked(indices))
            values[pending] |= (
                self._take(depth + 1, level.rank(indices[pending])) << level.width
            )
        return values


@dataclass(frozen=True)
class _Level:
    width: int
    chunks: np.ndarray
    marks: np.ndarray
    block_ranks: np.ndarray
    word_ranks: np.ndarray

    def chunks_at(self, indices: np.ndarray) -> np.ndarray:
        bit_pos = indices * self.width
        windows = np.ndarray(len(self.chunks) - 3, "<u4", self.chunks, strides=(1,))
        return windows[bit_pos >> 3] >> (bit_pos & 7).astype(np.uint32) & (
            (1 << self.width) - 1
        )

    def is_marked(self, indices: np.ndarray) -> np.ndarray:
        return (self.marks[indices >> 6] >> (indices & 63).view(np.uint64) & 1).astype(
            bool
        )

    def rank(self, indices: np.ndarray) -> np.ndarray:
        """Count the set bits before each index in the continuation bitmap."""
        word_indices = indices >> 6
        lower_bits = self.marks[word_indices] & (
            (1 << (indices & 63).view(np.uint64)) - 1
        )
        rank_in_block = self.word_ranks[word_indices] + np.bitwise_count(lower_bits)
        return (
            self.block_ranks[word_indices // _WORDS_PER_BLOCK].astype(np.int64)
            + rank_in_block
        )


def _chunk_bytes(count: int, width: int) -> int:
    return -(-count // 8) * width + 3


def _bitmap_words(count: int) -> int:
    return -(-count // (64 * _WORDS_PER_BLOCK)) * _WORDS_PER_BLOCK


def _pack_chunks(chunks: np.ndarray, width: int) -> np.ndarray:
    """Bit-pack chunks. Eight fill ``width`` bytes, so every eighth chunk has the same alignment."""
    packed = np.zeros(_chunk_bytes(len(chunks), width), np.uint8)
    for lane in range(8):
        first_byte, shift = divmod(lane * width, 8)
        shifted = chunks[lane::8] << shift
        for byte in range(-(-(shift + width) // 8)):
            target = packed[first_byte + byte :: width][: len(shifted)]
            target |= (shifted >> 8 * byte).astype(np.uint8)
    return packed


def _build_rank_bitmap(flags: np.ndarray) -> list[np.ndarray]:
    bitmap = np.zeros(_bitmap_words(len(flags)), "<u8")
    bitmap.view(np.uint8)[: -(-len(flags) // 8)] = np.packbits(flags, bitorder="little")
    popcounts = np.bitwise_count(bitmap)
    ranks = (np.cumsum(popcounts, dtype=np.int64) - popcounts).reshape(
        -1, _WORDS_PER_BLOCK
    )
    return [bitmap, ranks[:, 0].astype("<u4"), (ranks - ranks[:, :1]).astype(np.uint8)]
