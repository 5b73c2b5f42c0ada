"""Text segmentation and caching, to tokenize each distinct word once instead of per occurrence.

Texts are split into *segments* at boundaries that common tokenizers never merge across: before a
space or line feed that follows a visible character, and before a full stop or comma that follows an
ASCII letter. Callers must verify this holds for their tokenizer, and disable splitting otherwise.
"""

from array import array
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tapeline.llm.batches import to_binary_column, flatten_column

ID = np.dtype("<u4")

_REMEMBERED_SEGMENTS = 600_000
_LONGEST_REMEMBERED = 40
_MEMO = pa.schema({"segment": pa.string(), "numbers": pa.large_binary()})


def segment_texts(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Split texts into segments and return ``(offsets, segments)``.

    Text ``i`` is the concatenation of ``segments[offsets[i]:offsets[i + 1]]``.
    """
    text_offsets, data = flatten_column(texts, np.uint8)
    is_boundary = np.zeros(len(data) + 1, bool)
    previous, current = data[:-1], data[1:]
    is_boundary[1:-1] = ((current == ord(" ")) | (current == ord("\n"))) & (
        previous > ord(" ")
    )
    # Avoid splitting after non-ASCII whitespace, which starts with one of these UTF-8 lead bytes.
    is_boundary[2:-1] &= data[:-2] != 0xC2
    is_boundary[3:-1] &= (data[:-3] < 0xE1) | (data[:-3] > 0xE3)
    lowercased = previous | 0x20
    after_letter = (lowercased >= ord("a")) & (lowercased <= ord("z"))
    is_boundary[1:-1] |= ((current == ord(".")) | (current == ord(","))) & after_letter
    is_boundary[text_offsets] = True
    bounds = np.flatnonzero(is_boundary)
    return np.searchsorted(bounds, text_offsets), to_binary_column(bounds, data).view(
        pa.string()
    )


def split_text(text: str) -> list[str]:
    return segment_texts(pa.array([text], pa.string()))[1].to_pylist()


def any_spans_segments(tokens: list[str]) -> bool:
    """Return whether any token spans a segment boundary. Tokens must be non-empty."""
    return len(segment_texts(pa.array(tokens, pa.string()))[1]) > len(tokens)


class SegmentCache:
    """Maps texts to integer sequences using a bounded cache of per-segment results.

    Entries are stored in Arrow columns, which use a fifth of the memory of a dict.
    """

    def __init__(self, cut: bool):
        self._cut = cut
        self._known = _MEMO.empty_table()

    def apply(
        self, texts: pa.Array, compute: Callable[[list[str]], Iterable[list[int]]]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return ``(offsets, values)`` for all texts, using ``compute`` for cache misses."""
        offsets, segments = (
            segment_texts(texts) if self._cut else (np.arange(len(texts) + 1), texts)
        )
        encoded = segments.cast(pa.string()).dictionary_encode()
        distinct = encoded.dictionary

        cache_hits = self._known.filter(pc.is_in(self._known["segment"], distinct))
        cache_misses = distinct.filter(
            pc.invert(pc.is_in(distinct, cache_hits["segment"]))
        )
        new_values = [
            array("I", values).tobytes() for values in compute(cache_misses.to_pylist())
        ]
        new_entries = pa.table([cache_misses, new_values], schema=_MEMO)
        self._remember(new_entries)

        results = pa.concat_tables([cache_hits, new_entries]).combine_chunks()
        rows = pc.index_in(distinct, results["segment"]).take(encoded.indices)
        value_offsets, flat_values = flatten_column(results["numbers"].take(rows), ID)
        return value_offsets[offsets], flat_values

    def _remember(self, new_entries: pa.Table) -> None:
        """Cache short segments, evicting the newest entries when the cache is full.

        Frequent segments tend to appear early, so the oldest entries are retained.
        """
        cache = self._known
        if cache.num_rows > _REMEMBERED_SEGMENTS:
            cache = cache[: _REMEMBERED_SEGMENTS * 3 // 4]
        is_short = pc.less_equal(
            pc.binary_length(new_entries["segment"]), _LONGEST_REMEMBERED
        )
        cache = pa.concat_tables([cache, new_entries.filter(is_short)])
        self._known = (
            cache.combine_chunks() if cache["segment"].num_chunks > 64 else cache
        )
