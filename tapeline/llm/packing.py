"""Bounded-space best-fit packing of documents into training sequences.

Each partition reads its documents once and keeps a fixed number of windows (bins) open. A piece is
placed in the window with the tightest fit. If none has room, the fullest window is emitted and a
new one is opened. Windows still open at the end are combined per group of partitions and repacked.
"""

import bisect
import itertools
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from operator import attrgetter
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, spark_partition_id
from pyspark.sql.pandas.types import from_arrow_schema

from tapeline.llm.batches import select_id_and_text, share, iter_slices
from tapeline.llm.segments import ID
from tapeline.llm.token_ids import IdEncoder
from tapeline.sources.folders import create_scratch_folder

_PIECE_FIELDS = ("doc_id", "start", "length", "doc_tokens", "offset")
_WINDOW_SCHEMA = pa.schema(
    {
        "number": pa.int64(),
        "is_leftover": pa.bool_(),
        "n_tokens": pa.int64(),
        "pieces": pa.list_(pa.struct([(name, pa.int64()) for name in _PIECE_FIELDS])),
        "ids": pa.binary(),
    }
)
_IDS_PER_BATCH = 1 << 20
_PARTITIONS_PER_MERGE = 32


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    sequence_length: int = 1024,
    max_open_windows: int = 128,
    max_gap: int = 8,
    pad_id: int = 0,
) -> DataFrame:
    """Return one row per training sequence: ``sequence_id, n_tokens, pieces, ids``.

    A document is encoded as its token ids followed by ``end_id``, so a null or empty text yields
    only that id. Every row is packed, including duplicates and rows with a null id. ``pieces``
    records the source of the tokens: ``doc_id, start, length, doc_tokens`` and the ``offset`` in
    the sequence. ``ids`` stores them as little-endian uint32, padded to ``sequence_length`` unless
    ``n_tokens`` is a power of two. Sequence ids are unique but not consecutive.

    A document is split at multiples of the sequence length. Its last piece is split again only to
    fill a window that would be emitted with more than ``max_gap`` free slots; setting
    ``max_gap=sequence_length`` disables this. Ties go to the least recently updated window.
    """
    if min(sequence_length, max_open_windows) < 1 or max_gap < 0:
        raise ValueError(
            "sequence_length and open_windows must be positive, max_gap not negative"
        )
    spark = docs.sparkSession
    encoder = share(spark, IdEncoder(tokenizer_file, end_id))
    schema = from_arrow_schema(_WINDOW_SCHEMA)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = BestFitPacker(sequence_length, max_open_windows, max_gap)
        emitted = packer.place_all(_encode_documents(batches, encoder.value))
        yield from _to_batches(emitted, sequence_length, pad_id, is_leftover=False)
        yield from _to_batches(
            packer.open_windows, sequence_length, pad_id, is_leftover=True
        )

    def merge_leftovers(group_key: tuple, leftovers: pa.Table) -> pa.Table:
        packer = BestFitPacker(sequence_length, leftovers.num_rows, max_gap)
        sorted_leftovers = leftovers.sort_by("sequence_id")
        longest_first = sorted(
            _unpack_pieces(sorted_leftovers), key=lambda piece: -len(piece.ids)
        )
        windows = [*packer.place_all(longest_first), *packer.drain()]
        batches = _to_batches(
            windows, sequence_length, pad_id, False, group_key[0].as_py() << 32
        )
        return pa.Table.from_batches(batches, _WINDOW_SCHEMA)

    # Packing depends on row order, so write the result to storage to prevent recomputation.
    folder = create_scratch_folder(spark, "packed")
    packed = select_id_and_text(docs).mapInArrow(pack_partition, schema)
    packed = packed.withColumn("partition", spark_partition_id().cast("long"))
    packed = packed.withColumn(
        "sequence_id", expr("2 * (shiftleft(partition, 32) + number)")
    )
    packed.write.parquet(folder.path, mode="append", compression="zstd")
    packed = spark.read.schema(packed.schema).parquet(folder.path)

    merged = (
        packed.where("is_leftover")
        .groupBy(expr(f"partition div {_PARTITIONS_PER_MERGE}"))
        .applyInArrow(merge_leftovers, schema)
        .withColumn("sequence_id", expr("2 * number + 1"))
    )
    columns = ["sequence_id", "n_tokens", "pieces", "ids"]
    return packed.where("NOT is_leftover").select(columns).union(merged.select(columns))


class Piece(NamedTuple):
    """A contiguous span of token ids from one document."""

    doc_id: int | None
    doc_tokens: int
    start: int
    ids: np.ndarray

    def cut(self, length: int) -> tuple[Self, Self]:
        return (
            Piece(self.doc_id, self.doc_tokens, self.start, self.ids[:length]),
            Piece(self.doc_id, self.doc_tokens, self.start + length, self.ids[length:]),
        )


@dataclass
class Window:
    """A bin that accumulates the pieces of one training sequence."""

    free: int
    pieces: list[Piece] = field(default_factory=list)

    def add(self, piece: Piece) -> Self:
        self.pieces.append(piece)
        self.free -= len(piece.ids)
        return self


class BestFitPacker:
    """Best-fit bin packer with at most ``capacity`` open windows, sorted fullest first."""

    def __init__(self, length: int, capacity: int, max_gap: int):
        self.open_windows: list[Window] = []
        self._length = length
        self._capacity = capacity
        self._max_gap = max_gap

    def place_all(self, pieces: Iterable[Piece]) -> Iterator[Window]:
        """Pack the pieces in order, yielding windows as they are closed."""
        for piece in pieces:
            while len(piece.ids) >= self._length:
                head, piece = piece.cut(self._length)
                yield Window(self._length).add(head)
            if len(piece.ids):
                yield from self._place(piece)

    def drain(self) -> Iterator[Window]:
        """Emit all windows, filling gaps over ``max_gap`` in the fullest from the emptiest."""
        windows = self.open_windows
        while windows:
            fullest = windows.pop(0)
            while windows and fullest.free > self._max_gap:
                head, rest = windows[-1].pieces.pop().cut(fullest.free)
                fullest.add(head)
                windows[-1].free += len(head.ids) + len(rest.ids)
                if len(rest.ids):
                    windows[-1].add(rest)
                elif not windows[-1].pieces:
                    windows.pop()
            yield fullest

    def _place(self, piece: Piece) -> Iterator[Window]:
        windows = self.open_windows
        get_free_space = attrgetter("free")
        if len(windows) == self._capacity and windows[-1].free < len(piece.ids):
            fullest = windows.pop(0)
            if fullest.free > self._max_gap:
                head, piece = piece.cut(fullest.free)
                fullest.add(head)
            yield fullest
        best_index = bisect.bisect_left(windows, len(piece.ids), key=get_free_space)
        window = (
            windows.pop(best_index)
            if best_index < len(windows)
            else Window(self._length)
        )
        if window.add(piece).free:
            bisect.insort(windows, window, key=get_free_space)
        else:
            yield window


def _encode_documents(
    batches: Iterator[pa.RecordBatch], encoder: IdEncoder
) -> Iterator[Piece]:
    for batch in batches:
        for row_slice in iter_slices(batch["text"]):
            offsets, ids = encoder.encode(batch["text"][row_slice])
            bounds = itertools.pairwise(offsets.tolist())
            for doc_id, (start, stop) in zip(
                batch["doc_id"][row_slice].to_pylist(), bounds
            ):
                # Copy so that an open window does not keep the whole slice's ids in memory.
                yield Piece(doc_id, stop - start, 0, ids[start:stop].copy())


def _unpack_pieces(windows: pa.Table) -> Iterator[Piece]:
    for pieces, packed_ids in zip(
        windows["pieces"].to_pylist(), windows["ids"].to_pylist()
    ):
        for piece in pieces:
            ids = np.frombuffer(
                packed_ids, ID, piece["length"], piece["offset"] * ID.itemsize
            )
            yield Piece(piece["doc_id"], piece["doc_tokens"], piece["start"], ids)


def _to_batches(
    windows: Iterable[Window],
    length: int,
    pad_id: int,
    is_leftover: bool,
    first_number: int = 0,
) -> Iterator[pa.RecordBatch]:
    padding = np.full(length, pad_id, ID)

    def to_row(number: int, window: Window) -> dict:
        pieces, n_tokens = [], 0
        for piece in window.pieces:
            pieces.append(
                (piece.doc_id, piece.start, len(piece.ids), piece.doc_tokens, n_tokens)
            )
            n_tokens += len(piece.ids)
        parts = [piece.ids for piece in window.pieces]
        if n_tokens.bit_count() != 1:
            parts.append(padding[n_tokens:])
        return dict(
            zip(
                _WINDOW_SCHEMA.names,
                (number, is_leftover, n_tokens, pieces, b"".join(parts)),
            )
        )

    rows = itertools.starmap(to_row, enumerate(windows, first_number))
    for batch_rows in itertools.batched(rows, max(1, _IDS_PER_BATCH // length)):
        yield pa.RecordBatch.from_pylist(list(batch_rows), _WINDOW_SCHEMA)
