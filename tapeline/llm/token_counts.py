"""Exact BPE token counts that skip the merges for pre-tokens known to encode to a single token.

A string in the vocabulary does not necessarily encode to one token, since the merge rules may split
it differently. Every vocabulary string is therefore encoded once up front, and only those that
encode to their own token id take the fast path.
"""

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, octet_length
from tokenizers import Tokenizer

from tapeline.llm.batches import select_id_and_text, share, make_text_udf
from tapeline.llm.segments import SegmentCache
from tapeline.llm.token_ids import (
    FastWordPreTokenizer,
    supports_segment_encoding,
    load_tokenizer,
    pre_tokenize,
)


def count_tokens(docs: DataFrame, tokenizer_file: str, limit: int = 1024) -> DataFrame:
    """Return ``doc_id, n_bytes, n_tokens, over_limit`` per row, including duplicates and null ids.

    BOS and EOS tokens are not added, so a null or empty text has zero tokens. A special token's
    string inside a text counts as one token. ``over_limit`` is false at exactly ``limit`` tokens.
    """
    counter = share(docs.sparkSession, TokenCounter(tokenizer_file))
    token_count_udf = make_text_udf(
        lambda texts: counter.value.count(texts), pa.int64()
    )
    return (
        select_id_and_text(docs)
        .select(
            "doc_id",
            octet_length("text").cast("long").alias("n_bytes"),
            token_count_udf("text").alias("n_tokens"),
        )
        .withColumn("over_limit", col("n_tokens") > limit)
    )


def find_self_encoding_tokens(tokenizer: Tokenizer) -> frozenset[str]:
    """Return the vocabulary strings that encode to exactly their own token id."""
    tokenize = tokenizer.model.tokenize
    return frozenset(
        token_text
        for token_text, token_id in tokenizer.get_vocab(with_added_tokens=False).items()
        if [token.id for token in tokenize(token_text)] == [token_id]
    )


class TokenCounter:
    """Counts the tokens in each text of a batch."""

    def __init__(self, tokenizer_file: str):
        self._tokenizer = load_tokenizer(tokenizer_file)
        self._whole_tokens = find_self_encoding_tokens(self._tokenizer)
        self._plain_words = FastWordPreTokenizer(self._tokenizer)
        self._memo = SegmentCache(cut=supports_segment_encoding(self._tokenizer))
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        if any(
            token.lstrip or token.rstrip or token.single_word for token in added_tokens
        ):
            raise ValueError(
                "Added tokens that depend on their neighbours are not supported"
            )
        if self._tokenizer.normalizer and any(
            token.normalized for token in added_tokens
        ):
            raise ValueError(
                "Added tokens that are matched after normalising are not supported"
            )
        longest_first = sorted(
            (token.content for token in added_tokens), key=len, reverse=True
        )
        self._added_tokens = re.compile(
            "|".join(map(re.escape, longest_first)) or "(?!)"
        )

    def count(self, texts: pa.Array) -> pa.Array:
        offsets, counts = self._memo.apply(texts, self._count_segments)
        prefix_sums = np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])
        return pa.array(np.diff(prefix_sums[offsets]))

    def _count_segments(self, segments: list[str]) -> Iterator[list[int]]:
        tokenize = self._tokenizer.model.tokenize
        for segment in segments:
            n_tokens, words = self._split(segment)
            for word in words:
                n_tokens += 1 if word in self._whole_tokens else len(tokenize(word))
            yield [n_tokens]

    def _split(self, segment: str) -> tuple[int, list[str]]:
        """Return the number of added tokens in a segment and the pre-tokens between them."""
        if word := self._plain_words.pre_token(segment):
            return 0, [word]
        parts = self._added_tokens.split(segment)
        return len(parts) - 1, [
            w for part in parts for w in pre_tokenize(self._tokenizer, part)
        ]
