"""Vectorised counts and histograms for a batch of texts."""

import unicodedata

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tapeline.llm.batches import flatten_column

CHARACTER_CLASSES = (
    "lower",
    "upper",
    "uncased",
    "digit",
    "space",
    "stop",
    "punctuation",
    "other",
)
# Normalised form of any word that contains no letters or digits.
NON_WORD = ""
_CLASS_OF_CATEGORY = {
    "Ll": "lower",
    "Lu": "upper",
    "Lt": "upper",
    "L": "uncased",
    "M": "uncased",
    "N": "digit",
    "P": "punctuation",
}
_SYMBOLS = "#*$%&|<>"
_STOPS = ".,。、，"
_WORD_TRIM_CHARS = ".,;:!?¡¿\"'«»„“”‘’()[]"
_NOT_BLANK = r"[^\x20\x09-\x0D]"


class TextStatistics:
    """Computes statistics as one value, or one row of values, per text. Texts must be non-null."""

    def __init__(self, texts: pa.Array):
        self._texts = texts
        word_lists = pc.ascii_split_whitespace(texts)
        is_word = pc.not_equal(word_lists.flatten(), "")
        words = word_lists.flatten().filter(is_word).dictionary_encode()
        self._spellings = words.dictionary
        self._word_ids = words.indices.to_numpy().astype(np.int64)
        self._owners = pc.list_parent_indices(word_lists).filter(is_word).to_numpy()

    def word_counts(self) -> np.ndarray:
        return self._per_text(self._owners)

    def word_characters(self) -> np.ndarray:
        lengths = pc.utf8_length(self._spellings).to_numpy()
        return self._per_text(self._owners, lengths[self._word_ids])

    def symbols(self) -> np.ndarray:
        offsets, data = flatten_column(self._texts, np.uint8)
        is_symbol = np.isin(np.arange(256), list(_SYMBOLS.encode()))
        return np.diff(np.searchsorted(np.flatnonzero(is_symbol[data]), offsets))

    def repeated_lines(self) -> np.ndarray:
        """Count non-blank lines that duplicate an earlier line of the same text."""
        lines = pc.split_pattern(self._texts, "\n")
        has_word = pc.match_substring_regex(lines.flatten(), _NOT_BLANK)
        text_indices = pc.list_parent_indices(lines).filter(has_word).to_numpy()
        line_ids = (
            lines.flatten().filter(has_word).dictionary_encode().indices.to_numpy()
        )
        _, first_indices = np.unique(text_indices << 32 | line_ids, return_index=True)
        return self._per_text(text_indices) - self._per_text(
            text_indices[first_indices]
        )

    def repeated_words(self) -> np.ndarray:
        """Count words covered by a trigram that occurs more than once in the same text."""
        text_indices = self._owners
        word_ids = self._word_ids
        scoped_ids = _factorize(text_indices << 32 | word_ids)
        trigrams = _factorize(
            _factorize(scoped_ids[:-2] << 32 | scoped_ids[1:-1]) << 32 | scoped_ids[2:]
        )
        # Word ids are scoped to their text, so a trigram that spans texts is always unique.
        starts = np.flatnonzero(np.bincount(trigrams)[trigrams] > 1)
        covered = np.zeros(len(word_ids), bool)
        covered[starts] = covered[starts + 1] = covered[starts + 2] = True
        return self._per_text(text_indices[covered])

    def min_hashes(self) -> np.ndarray:
        """Return the MinHash of each text's word bigrams. Similar texts usually share a value."""
        word_bytes = self._spellings.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64)[
            self._word_ids
        ]
        bigram_hashes = 3 * hashes[:-1] + hashes[1:]
        is_same_text = self._owners[:-1] == self._owners[1:]
        minimums = np.full(len(self._texts), ~np.uint64(0))
        np.minimum.at(
            minimums, self._owners[1:][is_same_text], bigram_hashes[is_same_text]
        )
        return minimums

    def class_histograms(self) -> np.ndarray:
        """Count the characters in each of ``CHARACTER_CLASSES``."""
        text = flatten_column(self._texts, np.uint8)[1].tobytes().decode()
        classes = _classify(np.frombuffer(text.encode("utf-32-le"), "<u4"))
        classes_by_text = np.split(
            classes, np.cumsum(pc.utf8_length(self._texts).to_numpy())[:-1]
        )
        return np.array(
            [
                np.bincount(row, minlength=len(CHARACTER_CLASSES))
                for row in classes_by_text
            ]
        )

    def plain_words(self) -> tuple[np.ndarray, np.ndarray, pa.Array]:
        """Return ``(text_indices, word_ids, dictionary)`` for the normalised words.

        Normalisation lowercases each word and trims its surrounding punctuation.
        """
        trimmed = pc.utf8_trim(pc.utf8_lower(self._spellings), _WORD_TRIM_CHARS)
        is_word = pc.match_substring_regex(trimmed, r"[\pL\pN]")
        normalized = pc.if_else(is_word, trimmed, NON_WORD).dictionary_encode()
        return (
            self._owners,
            normalized.indices.to_numpy()[self._word_ids],
            normalized.dictionary,
        )

    def word_histograms(self, vocabulary: pa.Array) -> np.ndarray:
        """Count occurrences of each vocabulary word among the normalised words."""
        text_indices, word_ids, words = self.plain_words()
        columns = pc.index_in(words, vocabulary).fill_null(-1).to_numpy()[word_ids]
        in_vocabulary = columns >= 0
        shape = len(self._texts), len(vocabulary)
        flat_indices = (
            text_indices[in_vocabulary] * len(vocabulary) + columns[in_vocabulary]
        )
        return np.bincount(flat_indices, minlength=shape[0] * shape[1]).reshape(shape)

    def _per_text(
        self, text_indices: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(text_indices, weights, len(self._texts)).astype(np.int64)


def _factorize(values: np.ndarray) -> np.ndarray:
    """Dictionary-encode values as dense integer codes."""
    return pa.array(values).dictionary_encode().indices.to_numpy().astype(np.int64)


def _classify(code_points: np.ndarray) -> np.ndarray:
    lookup = np.zeros(int(code_points.max(initial=0)) + 1, np.uint8)
    lookup[code_points] = 1
    for code_point in np.flatnonzero(lookup):
        lookup[code_point] = CHARACTER_CLASSES.index(_character_class(chr(code_point)))
    return lookup[code_points]


def _character_class(character: str) -> str:
    if character.isspace():
        return "space"
    if character in _STOPS:
        return "stop"
    category = "S" if character in _SYMBOLS else unicodedata.category(character)
    return _CLASS_OF_CATEGORY.get(category) or _CLASS_OF_CATEGORY.get(
        category[0], "other"
    )
