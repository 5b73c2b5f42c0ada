"""SentencePiece BPE encoding using dynamic programming over prefixes, and decoding.

A token sequence is the BPE encoding of its text if and only if every adjacent pair is *compatible*,
meaning the pair is unchanged when re-encoded together. Each prefix of a text therefore has exactly
one possible last token: the vocabulary match that ends there and is compatible with the last token
of the preceding prefix. A single Aho-Corasick pass fills this table, and backtracking recovers the
token ids. Merges are never applied to the text itself.
"""

import functools
import math
import re
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from sentencepiece import SentencePieceProcessor

from tapeline.llm.batches import flatten_column, select_id_and_text, share, iter_slices
from tapeline.llm.segments import SegmentCache, any_spans_segments

_SPACE_MARK = "▁"
_PAIR_CACHE_SIZE = 1 << 18
_UNDECODABLE_BYTE = re.compile("[\udc80-\udcff]")

# A token's state between merges: (first symbol, last symbol, score of the next merge).
_MergeStep = tuple[str, str, float]


def encode_pieces(
    docs: DataFrame,
    model_file: str,
    add_begin: bool = False,
    add_end: bool = False,
    with_decoded: bool = False,
) -> DataFrame:
    """Encode every row as ``doc_id, ids``, including rows with a duplicate or null ``doc_id``.

    ``with_decoded`` adds the decoded ``text`` without starting a second Python worker. Null or
    empty text produces only the requested BOS and EOS ids. Raises ``ValueError`` for models other
    than plain BPE, such as unigram models.
    """
    shared_models = share(
        docs.sparkSession, (PieceEncoder(model_file), PieceDecoder(model_file))
    )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, decoder = shared_models.value
        for batch in batches:
            for rows in iter_slices(batch["text"]):
                ids = encoder.encode(batch["text"][rows], add_begin, add_end)
                decoded = {"text": decoder.decode(ids)} if with_decoded else {}
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"][rows], "ids": ids, **decoded}
                )

    schema = "doc_id long, ids array<int>" + (", text string" if with_decoded else "")
    return select_id_and_text(docs).mapInArrow(encode_batches, schema)


def decode_pieces(encoded_df: DataFrame, model_file: str) -> DataFrame:
    """Decode the ``ids`` column into ``text``, replacing that column if it exists.

    Null is treated as an empty list. Control ids produce no output, and each byte piece that is not
    part of a valid UTF-8 character decodes to U+FFFD. An out-of-vocabulary id fails the job.
    """
    shared_decoder = share(encoded_df.sparkSession, PieceDecoder(model_file))

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(shared_decoder.value.decode, batches)

    return encoded_df.withColumn("text", arrow_udf(decode, "string")("ids"))


class PrefixTable:
    """Tokenizes text equivalently to BPE merging: highest score first, leftmost on ties."""

    def __init__(self, scores: dict[str, float]):
        self._scores = scores
        self._histories: dict[str, list[_MergeStep]] = {}
        self._automaton = ahocorasick.Automaton()
        for piece in scores:
            history = self._merge_history(piece)
            if len(piece) > 1 and history[-1][0] == piece:
                self._histories[piece] = history
                self._automaton.add_word(piece, (piece, len(piece)))
        self._automaton.make_automaton()
        self._compatible = functools.lru_cache(_PAIR_CACHE_SIZE)(self.compatible)

    def split(self, text: str) -> list[str]:
        # A prefix's last token defaults to its last character unless a longer match is compatible.
        last_tokens = list(text)
        is_compatible = self._compatible
        for end, (piece, length) in self._automaton.iter(text):
            if len(last_tokens[end]) == 1:
                if end < length or is_compatible(last_tokens[end - length], piece):
                    last_tokens[end] = piece

        tokens = []
        end = len(text) - 1
        while end >= 0:
            tokens.append(last_tokens[end])
            end -= len(last_tokens[end])
        return tokens[::-1]

    def compatible(self, left: str, right: str) -> bool:
        """Replay both tokens' merges and check that no cross-boundary merge takes priority."""
        left_steps = iter(self._history(left))
        right_steps = iter(self._history(right))
        _, left_symbol, left_score = next(left_steps)
        right_symbol, _, right_score = next(right_steps)
        while True:
            boundary_score = self._scores.get(left_symbol + right_symbol, -math.inf)
            if boundary_score > left_score and boundary_score >= right_score:
                return False
            if left_score == right_score == -math.inf:
                return True
            if left_score >= right_score:
                _, left_symbol, left_score = next(left_steps)
            else:
                right_symbol, _, right_score = next(right_steps)

    def _history(self, token: str) -> list[_MergeStep]:
        return self._histories.get(token) or [(token, token, -math.inf)]

    def _merge_history(self, piece: str) -> list[_MergeStep]:
        symbols, history = list(piece), []
        while True:
            scores = [
                self._scores.get(a + b, -math.inf) for a, b in zip(symbols, symbols[1:])
            ]
            best_score = max(scores, default=-math.inf)
            history.append((symbols[0], symbols[-1], best_score))
            if best_score == -math.inf:
                return history
            index = scores.index(best_score)
            symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]


class PieceEncoder:
    """Encodes batches of texts. SentencePiece supplies only the vocabulary and the normaliser."""

    def __init__(self, model_file: str):
        model = self._model = SentencePieceProcessor(model_file=model_file)
        self._ids = {
            model.id_to_piece(piece_id).replace(_SPACE_MARK, " "): piece_id
            for piece_id in range(model.get_piece_size())
            if _is_normal_piece(model, piece_id)
        }
        byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        self._byte_ids = byte_ids if model.is_byte(byte_ids[0]) else None
        # Segmenting needs byte fallback: otherwise unknown characters across a split share one id.
        self._memo = SegmentCache(
            cut=bool(self._byte_ids) and not any_spans_segments(list(self._ids))
        )

        pieces = list(self._ids)
        sample = "".join(pieces[:256] + pieces[::16])
        if self.encode(pa.array([sample]), False, False)[0].as_py() != model.encode(
            sample
        ):
            raise ValueError(f"{model_file} is not a plain BPE model")

    def __getstate__(self) -> dict:
        return {name: value for name, value in vars(self).items() if name != "_table"}

    @functools.cached_property
    def _table(self) -> PrefixTable:
        return PrefixTable(
            {piece: self._model.get_score(i) for piece, i in self._ids.items()}
        )

    def encode(self, texts: pa.Array, add_begin: bool, add_end: bool) -> pa.Array:
        normalize = self._model.normalize
        normalized = [
            normalize(text).replace(_SPACE_MARK, " ") for text in texts.to_pylist()
        ]
        offsets, ids = self._memo.apply(
            pa.array(normalized, pa.string()), self._encode_segments
        )
        if add_begin:
            ids = np.insert(ids, offsets[:-1], self._model.bos_id())
            offsets = offsets + np.arange(len(offsets))
        if add_end:
            ids = np.insert(ids, offsets[1:], self._model.eos_id())
            offsets = offsets + np.arange(len(offsets))
        return pa.ListArray.from_arrays(
            pa.array(offsets, pa.int32()), ids.view(np.int32)
        )

    def _encode_segments(self, segments: list[str]) -> Iterator[list[int]]:
        return map(self._to_ids, map(self._table.split, segments))

    def _to_ids(self, tokens: list[str]) -> list[int]:
        ids = []
        for token in tokens:
            if token in self._ids:
                ids.append(self._ids[token])
            elif self._byte_ids:
                ids.extend(self._byte_ids[byte] for byte in token.encode())
            elif ids[-1:] != [self._model.unk_id()]:
                ids.append(self._model.unk_id())
        return ids


class PieceDecoder:
    """Decodes batches of token id lists."""

    def __init__(self, model_file: str):
        model = SentencePieceProcessor(model_file=model_file)
        piece_ids = range(model.get_piece_size())
        surfaces = [_piece_to_bytes(model, piece_id) for piece_id in piece_ids]
        self._surfaces = pa.array(surfaces, pa.large_binary())
        self._is_control = np.array(
            [model.is_control(piece_id) for piece_id in piece_ids]
        )
        self._opens_with_space = [
            _is_normal_piece(model, piece_id) and surface.startswith(b" ")
            for piece_id, surface in enumerate(surfaces)
        ]
        self._trims_spaces = model.normalize(" ") == ""
        self._drops_first_space = (
            self._trims_spaces or model.normalize("a")[0] == _SPACE_MARK
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        empty_ids = pa.scalar([], id_lists.type)
        rows = (
            pc.drop_null(row.values).to_numpy() for row in id_lists.fill_null(empty_ids)
        )
        return pa.array(map(self._decode, rows), pa.string())

    def _decode(self, ids: np.ndarray) -> str:
        offsets, data = flatten_column(self._surfaces.take(ids), np.uint8)
        is_control = self._is_control[ids]
        # Split at control ids, since byte pieces cannot form a character across one.
        chunks = np.split(data, offsets[:-1][is_control])
        text = "".join(_decode_with_replacement(chunk.tobytes()) for chunk in chunks)
        return text[self._added_spaces(ids[~is_control]) :]

    def _added_spaces(self, ids: np.ndarray) -> int:
        """Count the leading spaces added by the normaliser."""
        n_spaces = 0
        for piece_id in ids:
            if not (self._drops_first_space and self._opens_with_space[piece_id]):
                break
            n_spaces += 1
            if not (self._trims_spaces and self._surfaces[piece_id].as_py() == b" "):
                break
        return n_spaces


def _is_normal_piece(model: SentencePieceProcessor, piece_id: int) -> bool:
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_byte,
        model.is_unused,
    )
    return not any(check(piece_id) for check in special_checks)


def _piece_to_bytes(model: SentencePieceProcessor, piece_id: int) -> bytes:
    piece = model.id_to_piece(piece_id)
    if model.is_byte(piece_id):
        return bytes([int(piece[1:-1], 16)])
    if model.is_control(piece_id) or model.is_unknown(piece_id):
        return model.decode([piece_id]).encode()
    return piece.replace(_SPACE_MARK, " ").encode()


def _decode_with_replacement(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return _UNDECODABLE_BYTE.sub("�", data.decode(errors="surrogateescape"))
