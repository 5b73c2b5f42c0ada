"""Encode texts as token ids using a ``tokenizers`` vocabulary file."""

import itertools
import os
import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tapeline.llm.segments import SegmentCache, any_spans_segments, split_text

# One character from each class that pre-tokenizers treat differently.
_PROBE_CHARACTERS = "sZ7.,' \né"
_END_OF_CYRILLIC = 0x500


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if folder is None:
        raise ValueError(f"Name the folder that holds {name}, or set TOKENIZER_DIR")
    return str(Path(folder, name))


def load_tokenizer(path: str) -> Tokenizer:
    """Load a tokenizer from a file with truncation and padding disabled."""
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def pre_tokenize(tokenizer: Tokenizer, text: str) -> list[str]:
    """Normalise a text and split it into pre-tokens, the spans within which merges apply."""
    text = tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
    if tokenizer.pre_tokenizer is None:
        return [text]
    return [word for word, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)]


def supports_segment_encoding(tokenizer: Tokenizer) -> bool:
    """Check whether encoding a text segment by segment gives the same ids as encoding it whole."""
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    if any(token.lstrip or token.rstrip or token.single_word for token in added_tokens):
        return False
    probe = "".join(itertools.chain(*itertools.product(_PROBE_CHARACTERS, repeat=4)))
    segmented = [
        word
        for segment in split_text(probe)
        for word in pre_tokenize(tokenizer, segment)
    ]
    return segmented == pre_tokenize(tokenizer, probe) and not any_spans_segments(
        [t.content for t in added_tokens]
    )


class FastWordPreTokenizer:
    """Converts a space-prefixed word to a single pre-token, ten times faster than the library.

    The tokenizer is probed to find how each letter is mapped and whether it splits a word.
    """

    def __init__(self, tokenizer: Tokenizer):
        def to_pre_token(word: str) -> str:
            pre_tokens = pre_tokenize(tokenizer, word)
            return pre_tokens[0] if len(pre_tokens) == 1 else ""

        space = to_pre_token(" x").removesuffix("x")
        letter_map = {}
        for letter in filter(str.isalpha, map(chr, range(_END_OF_CYRILLIC))):
            mapped = to_pre_token(f" {letter}").removeprefix(space)
            if mapped and to_pre_token(f" x{letter}x") == f"{space}x{mapped}x":
                letter_map[letter] = mapped
        self._spellings = str.maketrans({" ": space, **letter_map})

        probe = " " + "".join(letter_map)
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        is_safe = letter_map and to_pre_token(probe) == probe.translate(self._spellings)
        is_safe = is_safe and not any(
            set(token.content) <= set(probe) for token in added_tokens
        )
        self._word = re.compile(
            f" [{probe[1:]}]{{1,{len(letter_map)}}}" if is_safe else "(?!)"
        )

    def pre_token(self, segment: str) -> str | None:
        """Return the segment's pre-token, or None if the fast path does not apply."""
        return (
            segment.translate(self._spellings)
            if self._word.fullmatch(segment)
            else None
        )


class IdEncoder:
    """Encodes batches of texts without adding special tokens, then appends ``end_id`` to each."""

    def __init__(self, tokenizer_file: str, end_id: int):
        self._tokenizer = load_tokenizer(tokenizer_file)
        self._plain_words = FastWordPreTokenizer(self._tokenizer)
        self._memo = SegmentCache(cut=supports_segment_encoding(self._tokenizer))
        self._end_id = end_id

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return ``(offsets, ids)``, where text ``i`` maps to ``ids[offsets[i]:offsets[i + 1]]``."""
        offsets, ids = self._memo.apply(texts, self._encode_segments)
        return offsets + np.arange(len(offsets)), np.insert(
            ids, offsets[1:], self._end_id
        )

    def _encode_segments(self, segments: list[str]) -> Iterator[list[int]]:
        tokenize = self._tokenizer.model.tokenize
        for segment in segments:
            if word := self._plain_words.pre_token(segment):
                yield [token.id for token in tokenize(word)]
            else:
                yield self._tokenizer.encode(segment, add_special_tokens=False).ids
