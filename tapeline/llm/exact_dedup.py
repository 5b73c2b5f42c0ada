"""Exact deduplication by merging sorted runs of digests up a binomial tree.

Each partition sorts its documents by a 64-bit hash key of the text. In round ``r``, partition ``p``
sends its run to the nearest multiple of ``radix ** r`` at or below ``p``, which does a multiway
merge of the runs it receives. Keys can collide, so entries count as duplicates only if their
SHA-256 and length also match. Only the smallest id and a count are forwarded, so even a heavily
skewed text, such as one making up a third of the table, produces a single entry per node.

To avoid a single-task bottleneck at the root, a node covering ``n`` partitions is split into ``n``
key ranges. Every merge at every level is then about the size of one partition's run. The text
itself is never shuffled.
"""

import math
from collections.abc import Iterator
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    any_value,
    bitwise_not,
    coalesce,
    col,
    lit,
    octet_length,
    sha2,
    spark_partition_id,
    struct,
    unhex,
    when,
    xxhash64,
)

from tapeline.llm.batches import to_binary_column, flatten_column, run_offsets
from tapeline.llm.selection import semi_join, anti_join
from tapeline.operators.joins import join_salted
from tapeline.session import materialize

KeepStrategy = Literal["smallest", "largest"]

_DEDUP_KEY_COLUMNS = ["key", "sha256", "n_bytes"]
_ENTRY_DTYPE = np.dtype(
    [
        ("key", "<u8"),
        ("sha256", "<u8", 4),
        ("n_bytes", "<i8"),
        ("lacks_id", "?"),
        ("rank", "<i8"),
        ("copies", "<i8"),
    ]
)
_RUN_SCHEMA = "holder long, key_range long, entries binary"
_ENTRIES_PER_MERGE = 1_000_000


def text_key() -> Column:
    """Return the 64-bit hash of the text, used as the sort key for runs."""
    return xxhash64(_text_bytes())


def find_duplicates(
    docs: DataFrame,
    keep: KeepStrategy = "smallest",
    radix: int = 8,
    key: Column | None = None,
) -> DataFrame:
    """Return ``doc_id, keep_id, group_size, kept, sha256, n_bytes, key`` for each input row.

    Texts are compared byte for byte, with null treated as empty. Each duplicate group keeps the
    row with the smallest or largest id, with null ids ranked last. Repeated rows each count toward
    ``group_size`` and get the same result. ``key`` can replace ``text_key()`` with any other hash
    of the text; collisions do not affect correctness.
    """
    if keep not in ("smallest", "largest") or radix < 2:
        raise ValueError("keep must be 'smallest' or 'largest', and radix at least 2")
    # Bitwise NOT reverses the sort order of ids and is its own inverse.
    rank_fn = col if keep == "smallest" else bitwise_not
    digests = materialize(
        docs.select(
            col("doc_id").cast("long").alias("doc_id"),
            (text_key() if key is None else key).cast("long").alias("key"),
            unhex(sha2(_text_bytes(), 256)).alias("sha256"),
            octet_length(_text_bytes()).cast("long").alias("n_bytes"),
        )
    )
    duplicate_groups = _merge_tree(digests.withColumn("rank", rank_fn("doc_id")), radix)
    keep_id = when(col("copies").isNull(), col("doc_id")).otherwise(rank_fn("rank"))
    return join_salted(digests, duplicate_groups, _DEDUP_KEY_COLUMNS, "left").select(
        "doc_id",
        keep_id.alias("keep_id"),
        coalesce("copies", lit(1)).alias("group_size"),
        keep_id.eqNullSafe(col("doc_id")).alias("kept"),
        "sha256",
        "n_bytes",
        "key",
    )


def drop_exact_duplicates(docs: DataFrame, dedup_results: DataFrame) -> DataFrame:
    """Deduplicate ``docs`` using the output of ``find_duplicates(docs)``, preserving all columns.

    If several rows share the retained id and text, an arbitrary one is kept.
    """
    join_key = struct(
        col("doc_id").cast("long").alias("doc_id"), text_key().alias("key")
    )
    duplicate_keys = materialize(
        dedup_results.filter("group_size > 1")
        .groupBy(struct("doc_id", "key").alias("identity"), "kept")
        .count()
        .filter("NOT kept OR count > 1")
    )
    retained_docs = anti_join(docs, join_key, duplicate_keys.select("identity"))
    tied_keys = duplicate_keys.filter("kept").select("identity")
    if tied_keys.isEmpty():
        return retained_docs
    any_row = any_value(struct("*")).alias("row")
    resolved_ties = semi_join(docs, join_key, tied_keys).groupBy(join_key).agg(any_row)
    return retained_docs.union(resolved_ties.select("row.*"))


def _text_bytes() -> Column:
    return coalesce(col("text").cast("string"), lit("")).cast("binary")


def _merge_tree(digests: DataFrame, radix: int) -> DataFrame:
    """Return ``key, sha256, n_bytes, rank, copies`` for each text that occurs more than once."""
    n_partitions = max(digests.rdd.getNumPartitions(), 1)
    ranges_per_partition = max(
        math.ceil(digests.count() / n_partitions / _ENTRIES_PER_MERGE), 1
    )

    def route_run(run: np.ndarray, source_partition: int, stride: int) -> pa.Table:
        """Split a run by key range and address it to the node that merges ``stride`` partitions."""
        key_ranges = (run["key"] >> 32) * (
            min(stride, n_partitions) * ranges_per_partition
        ) >> 32
        offsets = run_offsets(key_ranges)
        columns = {
            "holder": np.full(
                len(offsets) - 1, source_partition - source_partition % stride, np.int64
            ),
            "key_range": key_ranges[offsets[:-1]].astype(np.int64),
            "entries": to_binary_column(offsets, run),
        }
        return pa.table(columns)

    def sort_leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            run = merge_runs(_to_entries(batch))
            yield from route_run(run, batch["partition"][0].as_py(), radix).to_batches()

    def make_merge_fn(stride: int):
        return lambda group_key, runs: route_run(
            _merge_received(runs), group_key[0].as_py(), stride
        )

    runs = digests.withColumn("partition", spark_partition_id()).mapInArrow(
        sort_leaves, _RUN_SCHEMA
    )
    stride = radix
    while stride < n_partitions:
        stride *= radix
        runs = runs.groupBy("holder", "key_range").applyInArrow(
            make_merge_fn(stride), _RUN_SCHEMA
        )
    return runs.groupBy("holder", "key_range").applyInArrow(
        _merge_at_root, "key long, sha256 binary, n_bytes long, rank long, copies long"
    )


def merge_runs(entries: np.ndarray) -> np.ndarray:
    """Merge concatenated runs into one sorted run with a single entry per distinct text."""
    # NumPy's stable sort uses timsort for wide keys, which detects and merges the presorted runs.
    entries = entries[np.argsort(entries["key"], kind="stable")]
    same_key = entries["key"][1:] == entries["key"][:-1]
    if (same_key & ~_same_as_previous(entries)).any():
        entries = entries[
            np.lexsort((entries["n_bytes"], *entries["sha256"].T, entries["key"]))
        ]

    group_starts = np.flatnonzero(np.concatenate([[True], ~_same_as_previous(entries)]))
    merged = entries[group_starts]
    merged["copies"] = np.add.reduceat(entries["copies"], group_starts)
    merged["rank"] = np.minimum.reduceat(entries["rank"], group_starts)
    merged["lacks_id"] = np.logical_and.reduceat(entries["lacks_id"], group_starts)
    return merged


def _same_as_previous(entries: np.ndarray) -> np.ndarray:
    current, previous = entries[1:], entries[:-1]
    same_digest = (current["sha256"] == previous["sha256"]).all(axis=1)
    return same_digest & (current["n_bytes"] == previous["n_bytes"])


def _to_entries(batch: pa.RecordBatch) -> np.ndarray:
    entries = np.empty(batch.num_rows, _ENTRY_DTYPE)
    entries["key"] = batch["key"].to_numpy().view(np.uint64)
    entries["sha256"] = flatten_column(batch["sha256"], "<u8")[1].reshape(-1, 4)
    entries["n_bytes"] = batch["n_bytes"].to_numpy()
    entries["lacks_id"] = batch["rank"].is_null().to_numpy(zero_copy_only=False)
    entries["rank"] = batch["rank"].fill_null(np.iinfo(np.int64).max).to_numpy()
    entries["copies"] = 1
    return entries


def _merge_received(runs: pa.Table) -> np.ndarray:
    return merge_runs(flatten_column(runs["entries"], _ENTRY_DTYPE)[1])


def _merge_at_root(runs: pa.Table) -> pa.Table:
    merged = _merge_received(runs)
    groups = merged[merged["copies"] > 1]
    columns = {
        "key": groups["key"].astype(np.int64),
        "sha256": to_binary_column(
            4 * np.arange(len(groups) + 1), groups["sha256"].ravel()
        ),
        "n_bytes": groups["n_bytes"].copy(),
        "rank": pa.array(groups["rank"].copy(), mask=groups["lacks_id"].copy()),
        "copies": groups["copies"].copy(),
    }
    return pa.table(columns)
