"""Convert documents to word shingle sets sorted by ascending document frequency.

Each shingle is identified by a 64-bit hash. To compute document frequencies, the corpus is hash
partitioned into chunks of a few megabytes. Each chunk pre-aggregates its shingle counts and
shuffles them to buckets, which sum the counts and return only shingles that occur more than once.
A very frequent shingle therefore adds just one entry per chunk to its bucket, and the many unique
shingles are shuffled only once.

Within a bucket, shingles are keyed by 32 bits of the hash. A collision can overestimate a shingle's
frequency, but the resulting order is still consistent across all documents.
"""

import math
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, pmod

from tapeline.llm.batches import to_binary_column, flatten_column, run_offsets

_CHUNK_BYTES = 8 * 1024 * 1024
_LOW_BITS = np.uint64(0xFFFFFFFF)
_MESSAGE_SCHEMA = "chunk long, bucket long, tokens binary, counts binary"


def hash_shingles(text: bytes, words_per_shingle: int) -> np.ndarray:
    """Return the sorted hashes of a text's distinct shingles, lowercasing ASCII letters only.

    Words are split on ASCII whitespace. A non-blank text shorter than a shingle yields one shingle.
    """
    words = text.lower().split()
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
    )
    width = min(words_per_shingle, len(words))
    hashes = np.zeros(len(words) - width + 1 if words else 0, np.uint64)
    for offset in range(width):
        hashes += word_hashes[offset : offset + len(hashes)]
        hashes *= np.uint64(0x9E3779B97F4A7C15)
        hashes ^= hashes >> 32
    hashes.sort()
    return hashes[run_offsets(hashes)[:-1]]


def build_ordered_sets(
    texts: DataFrame,
    total_bytes: int,
    words_per_shingle: int,
    min_shared_ratio: Fraction,
) -> DataFrame:
    """Return ``doc_id, key, size, shared`` for distinct texts given as ``doc_id, key, text``.

    ``key`` is a hash of the text and ``size`` is its shingle count. ``shared`` lists the shingles
    that may also occur in other texts, in ascending frequency order. It is null if there are none
    or if they make up less than ``min_shared_ratio`` of the set.
    """
    parallelism = texts.sparkSession.sparkContext.defaultParallelism
    n_chunks = n_buckets = max(math.ceil(total_bytes / _CHUNK_BYTES), parallelism)

    def build_shingle_sets(docs: pa.Table) -> list[np.ndarray]:
        return [hash_shingles(text.as_py(), words_per_shingle) for text in docs["text"]]

    def to_tokens(hashes: np.ndarray) -> np.ndarray:
        """Replace the high 32 bits of each hash with its bucket id."""
        return (hashes >> 32) * np.uint64(n_buckets) & ~_LOW_BITS | hashes & _LOW_BITS

    def count_shingles(chunk_key: tuple, docs: pa.Table) -> pa.Table:
        tokens = np.sort(to_tokens(np.concatenate(build_shingle_sets(docs))))
        runs = run_offsets(tokens)
        tokens = tokens[runs[:-1]]
        offsets = run_offsets(tokens >> 32)
        return _build_messages(
            chunk_key[0].as_py(),
            tokens[offsets[:-1]] >> 32,
            offsets,
            tokens,
            np.diff(runs),
        )

    def sort_shingles(docs: pa.Table, replies: pa.Table) -> pa.Table:
        frequency_lookup = _FrequencyLookup(replies)
        shingle_sets = build_shingle_sets(docs)
        shared_shingles = []
        for hashes in shingle_sets:
            frequencies = frequency_lookup(to_tokens(hashes))
            n_shared = int(np.count_nonzero(frequencies > 1))
            if n_shared and n_shared >= min_shared_ratio * len(hashes):
                by_frequency = hashes[np.argsort(frequencies, kind="stable")]
                shared_shingles.append(by_frequency[-n_shared:].view(np.int64))
            else:
                shared_shingles.append(None)
        columns = {
            "doc_id": docs["doc_id"],
            "key": docs["key"],
            "size": pa.array(map(len, shingle_sets), pa.int64()),
            "shared": pa.array(shared_shingles, pa.list_(pa.int64())),
        }
        return pa.table(columns)

    text = coalesce(col("text").cast("string"), lit("")).cast("binary").alias("text")
    chunked = texts.select(
        "doc_id", "key", text, pmod("key", lit(n_chunks)).alias("chunk")
    )
    requests = chunked.groupBy("chunk").applyInArrow(count_shingles, _MESSAGE_SCHEMA)
    replies = requests.groupBy("bucket").applyInArrow(
        _sum_bucket_counts, _MESSAGE_SCHEMA
    )
    return (
        chunked.groupBy("chunk")
        .cogroup(replies.groupBy("chunk"))
        .applyInArrow(
            sort_shingles, "doc_id long, key long, size long, shared array<long>"
        )
    )


def _build_messages(
    chunk_ids: int | np.ndarray,
    bucket_ids: int | np.ndarray,
    offsets: np.ndarray,
    tokens: np.ndarray,
    counts: np.ndarray,
) -> pa.Table:
    """Build one row per token slice. Counts are only sort keys, so they are capped at 65,535."""
    n_rows = len(offsets) - 1
    columns = {
        "chunk": np.full(n_rows, chunk_ids, np.int64),
        "bucket": np.full(n_rows, bucket_ids, np.int64),
        "tokens": to_binary_column(offsets, tokens.astype(np.uint32)),
        "counts": to_binary_column(
            offsets, np.minimum(counts, 0xFFFF).astype(np.uint16)
        ),
    }
    return pa.table(columns)


def _sum_bucket_counts(bucket: tuple, requests: pa.Table) -> pa.Table:
    request_offsets, tokens = flatten_column(requests["tokens"], np.uint32)
    _, counts = flatten_column(requests["counts"], np.uint16)
    order = np.argsort(tokens)
    runs = run_offsets(tokens[order])
    totals = np.empty(len(tokens), np.int64)
    totals[order] = np.add.reduceat(counts[order], runs[:-1], dtype=np.int64).repeat(
        np.diff(runs)
    )

    repeated = np.flatnonzero(totals > 1)
    request_indices = np.searchsorted(request_offsets, repeated, "right") - 1
    reply_offsets = run_offsets(request_indices)
    chunk_ids = requests["chunk"].to_numpy()[request_indices[reply_offsets[:-1]]]
    return _build_messages(
        chunk_ids, bucket[0].as_py(), reply_offsets, tokens[repeated], totals[repeated]
    )


class _FrequencyLookup:
    """Looks up token frequencies in the bucket replies, defaulting to 1 for missing tokens."""

    def __init__(self, replies: pa.Table):
        replies = replies.sort_by("bucket")
        offsets, low_bits = flatten_column(replies["tokens"], np.uint32)
        bucket_ids = (
            replies["bucket"].to_numpy().astype(np.uint64).repeat(np.diff(offsets))
        )
        self._tokens = np.append(bucket_ids << 32 | low_bits, ~np.uint64(0))
        self._counts = np.append(
            flatten_column(replies["counts"], np.uint16)[1], np.uint16(1)
        )

    def __call__(self, tokens: np.ndarray) -> np.ndarray:
        indices = self._tokens.searchsorted(tokens)
        return np.where(self._tokens[indices] == tokens, self._counts[indices], 1)
