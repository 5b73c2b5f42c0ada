"""Store a corpus as a single stream of token ids in sharded files that support random access.

The folder contains ``.dac`` shards whose names sort in stream order, and a Parquet ``manifest``
with each shard's ``file, start, n_tokens``. The manifest is written last. Shards have the following
little-endian layout::

    8 bytes  "TOKENDAC"
    uint64   number of documents
    int64    document ids
    uint8    validity flags: 1 if the id is non-null, else 0 (padded to eight bytes)
    int64    start offset of each document in the shard, then the end offset of the last
    token ids as directly addressable codes
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, xxhash64

from tapeline.llm import files
from tapeline.llm.addressable_codes import AddressableCodes, FieldReader, encode, padded
from tapeline.llm.batches import (
    to_binary_column,
    flatten_column,
    select_id_and_text,
    share,
    iter_slices,
)
from tapeline.llm.segments import ID
from tapeline.llm.token_ids import IdEncoder
from tapeline.operators.joins import join_lookup
from tapeline.sources.folders import Folder, set_aside

_MAGIC = b"TOKENDAC"
_MANIFEST_SCHEMA = "file string, start long, n_tokens long"
_SHARDS_PER_TASK = 8
_TOKENS_PER_READ = 1 << 16
_POSITIONS_PER_BUCKET = 1 << 22


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    shard_tokens: int = 1 << 23,
    chunk_widths: tuple[int, ...] | None = None,
) -> None:
    """Write each row's token ids, followed by ``end_id``, in ascending ``doc_id`` order.

    ``path`` must be new or empty. A null or empty text is encoded as just ``end_id``. Null ids sort
    first, ties are broken by a hash of the text, and duplicate rows are preserved. Shards roll over
    soon after ``shard_tokens`` tokens, always at a document boundary. Chunk widths are optimised
    per shard unless ``chunk_widths`` is given.
    """
    spark = docs.sparkSession
    folder = files.create_output_folder(spark, path).path
    encoder = share(spark, IdEncoder(tokenizer_file, end_id))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        for shard_index, shard in enumerate(
            _build_shards(batches, encoder.value, shard_tokens)
        ):
            file_name = f"tokens-{partition_id:07}-{shard_index:05}.dac"
            n_tokens = _write_shard(f"{folder}/{file_name}", shard, chunk_widths)
            entry = {"partition": partition_id, "file": file_name, "n_tokens": n_tokens}
            yield pa.RecordBatch.from_pylist([entry])

    # A total ordering ensures that a retried task writes identical files.
    partitioned = select_id_and_text(docs).repartitionByRange(
        "doc_id", xxhash64("text")
    )
    shard_metadata = partitioned.sortWithinPartitions(
        "doc_id", xxhash64("text")
    ).mapInArrow(write_partition, "partition long, file string, n_tokens long")
    with set_aside(shard_metadata) as shards:
        _add_start_offsets(shards).write.parquet(f"{folder}/manifest")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Return ``doc_id, start, n_tokens, ids`` per document, with ids as little-endian uint32."""
    folder = Folder(spark, path).uri()

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for entry in batch.to_pylist():
                yield from TokenShard(f"{folder}/{entry['file']}").documents(
                    entry["start"]
                )

    manifest = _read_manifest(spark, folder)
    n_partitions = max(
        manifest.count() // _SHARDS_PER_TASK, spark.sparkContext.defaultParallelism
    )
    return manifest.repartition(n_partitions).mapInArrow(
        read_shards, "doc_id long, start long, n_tokens long, ids binary"
    )


def lookup_tokens(positions: DataFrame, path: str) -> DataFrame:
    """Return ``position, token_id`` for each row's zero-based ``position`` in the stream.

    ``token_id`` is null if the position is null or out of range.
    """
    spark = positions.sparkSession
    folder = Folder(spark, path).uri()

    def read_token_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            by_shard = pa.table(batch).group_by(["file", "start"], use_threads=False)
            groups = by_shard.aggregate([("position", "list")])
            for file_name, start, requested in zip(
                groups["file"], groups["start"], groups["position_list"]
            ):
                ids = pa.nulls(len(requested), pa.int64())
                if file_name.is_valid:
                    codes = TokenShard(f"{folder}/{file_name}").codes
                    ids = pa.array(
                        codes.take(requested.values.to_numpy() - start.as_py()),
                        pa.int64(),
                    )
                yield pa.record_batch({"position": requested.values, "token_id": ids})

    width = _POSITIONS_PER_BUCKET
    bucket_expr = f"explode(sequence(start div {width}, (start + n_tokens - 1) div {width})) AS bucket"
    shards_by_bucket = (
        _read_manifest(spark, folder)
        .selectExpr(bucket_expr, "struct(file, start, n_tokens) AS shard")
        .groupBy("bucket")
        .agg(collect_list("shard").alias("shards"))
    )
    bucketed = positions.selectExpr(
        "bigint(position) AS position", f"position div {width} AS bucket"
    )
    shard_expr = "get(filter(shards, s -> position >= s.start AND position - s.start < s.n_tokens), 0)"
    return (
        join_lookup(bucketed, shards_by_bucket, ["bucket"], "left")
        .selectExpr("position", f"{shard_expr} AS shard")
        .select("position", "shard.file", "shard.start")
        .sortWithinPartitions("position")
        .mapInArrow(read_token_ids, "position long, token_id long")
    )


class TokenShard:
    """Shard reader for tasks and data loaders. Use ``codes.take(positions)`` for random access."""

    def __init__(self, uri: str):
        reader = FieldReader(files.memory_map_file(uri))
        if reader.next("u1", len(_MAGIC)).tobytes() != _MAGIC:
            raise ValueError(f"{uri} is not a token shard")
        n_docs = int(reader.next("<u8", 1)[0])
        self.doc_ids = pa.array(
            reader.next("<i8", n_docs), mask=reader.next("u1", n_docs) == 0
        )
        self.offsets = reader.next("<i8", n_docs + 1)
        self.codes = AddressableCodes(reader)

    def documents(self, shard_start: int = 0) -> Iterator[pa.RecordBatch]:
        start = 0
        while start < len(self.doc_ids):
            stop = np.searchsorted(
                self.offsets[:-1], self.offsets[start] + _TOKENS_PER_READ
            )
            offsets = self.offsets[start : stop + 1]
            ids = self.codes.take(np.arange(offsets[0], offsets[-1]))
            columns = {
                "doc_id": self.doc_ids[start:stop],
                "start": shard_start + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": to_binary_column(offsets - offsets[0], ids),
            }
            yield pa.record_batch(columns)
            start = stop


def _build_shards(
    batches: Iterator[pa.RecordBatch], encoder: IdEncoder, shard_tokens: int
) -> Iterator[pa.Table]:
    buffer, n_tokens = [], 0
    for batch in batches:
        for row_slice in iter_slices(batch["text"]):
            offsets, ids = encoder.encode(batch["text"][row_slice])
            columns = {
                "doc_id": batch["doc_id"][row_slice],
                "ids": to_binary_column(offsets, ids),
            }
            buffer.append(pa.record_batch(columns))
            n_tokens += len(ids)
            if n_tokens >= shard_tokens:
                yield pa.Table.from_batches(buffer)
                buffer, n_tokens = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _write_shard(
    uri: str, shard: pa.Table, chunk_widths: tuple[int, ...] | None
) -> int:
    offsets, ids = flatten_column(shard["ids"], ID)
    doc_ids = shard["doc_id"]
    index = [
        np.array([shard.num_rows], "<u8"),
        doc_ids.fill_null(0).to_numpy().astype("<i8"),
        doc_ids.is_valid().to_numpy().astype("u1"),
        offsets.astype("<i8"),
    ]
    with files.publish(uri) as stream:
        stream.writelines([_MAGIC, *map(padded, index), *encode(ids, chunk_widths)])
    return len(ids)


def _add_start_offsets(shards: DataFrame) -> DataFrame:
    """Add global start offsets using prefix sums within partitions and across partition totals."""

    def sum_preceding_tokens(window: WindowSpec) -> Column:
        return F.sum("n_tokens").over(window) - col("n_tokens")

    totals = shards.groupBy("partition").agg(F.sum("n_tokens").alias("n_tokens"))
    base_offsets = totals.select(
        "partition", sum_preceding_tokens(Window.orderBy("partition")).alias("base")
    )
    start = col("base") + sum_preceding_tokens(
        Window.partitionBy("partition").orderBy("file")
    )
    return shards.join(base_offsets, "partition").select(
        "file", start.alias("start"), "n_tokens"
    )


def _read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{folder}/manifest")
