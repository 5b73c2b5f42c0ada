"""Write web pages to WARC archives and read archives, reassembling segmented records.

A record's segments may span multiple files. They are grouped by the id of the first segment,
sorted, checked for gaps and validated against the declared total length. Unsegmented records are
never shuffled.
"""

import gzip
import io
import itertools
import zlib
from collections.abc import Iterator
from datetime import datetime
from string import ascii_uppercase, digits
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    any_value,
    array_join,
    arrow_udf,
    col,
    conv,
    expr,
    lit,
    lpad,
    md5,
    regexp_extract_all,
    regexp_replace,
    sha1,
    sha2,
    struct,
    to_json,
    transform,
    translate,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tapeline.llm import files, warc_format
from tapeline.operators.joins import join_lookup, join_salted
from tapeline.session import materialize
from tapeline.sources.folders import Folder

# Standard WARC profile for a revisit record whose payload is unchanged.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_PAGE_ID_HEADER = "Page-ID"
_BATCH_BYTES = 4 * 1024 * 1024
_RAW_RECORD_SCHEMA = pa.schema(
    {
        "headers": pa.map_(pa.string(), pa.string()),
        "block": pa.binary(),
        "fault": pa.string(),
    }
)


def payload_digest(payload: Column) -> Column:
    """Return the payload's SHA-1 digest in uppercase Base32, converted five bytes at a time."""
    hex_groups = regexp_extract_all(sha1(payload), lit(".{10}"), 0)
    base32_groups = transform(
        hex_groups, lambda group: lpad(conv(group, 16, 32), 8, "0")
    )
    conv_alphabet = digits + ascii_uppercase[:22]
    base32_alphabet = ascii_uppercase + "234567"
    return translate(array_join(base32_groups, ""), conv_alphabet, base32_alphabet)


def write_warc(
    pages: DataFrame,
    path: str,
    fetched_at: datetime,
    least_revisit_bytes: int = 0,
    segment_bytes: int = 16 * 1024,
    chunk_bytes: int = 4 * 1024,
    file_bytes: int = 1024**3,
) -> None:
    """Write one record per ``page_id, url, html`` row to ``path``, which must be new or empty.

    The payload is the UTF-8 encoded HTML, or empty if the HTML is null. Identical payloads of at
    least ``least_revisit_bytes`` are deduplicated: the page with the largest id is written as a
    response and the others as revisit records. A page with a null id is always a response, a
    missing URL defaults to ``about:blank``, and duplicate rows are preserved. ``fetched_at`` must
    be in UTC. Each record is a separate gzip member, and a ``_SUCCESS`` file marks completion.
    """
    if min(segment_bytes, chunk_bytes, file_bytes) < 1:
        raise ValueError("Segments, chunks and files must hold at least a byte")
    folder = files.create_output_folder(pages.sparkSession, path)
    uri = folder.path
    date = f"{fetched_at:%Y-%m-%dT%H:%M:%SZ}"

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        members = (
            gzip.compress(record, compresslevel=1, mtime=0)
            for batch in batches
            for page in batch.to_pylist()
            for record in _format_page(page, date, chunk_bytes, segment_bytes)
        )
        for file_index, first_member in enumerate(members):
            file_name = (
                f"pages-{TaskContext.get().partitionId():07}-{file_index:05}.warc.gz"
            )
            with files.publish(f"{uri}/{file_name}") as stream:
                stream.write(first_member)
                while stream.tell() < file_bytes and (member := next(members, None)):
                    stream.write(member)
            yield pa.record_batch({"file": [file_name]})

    captures = _build_captures(pages)
    records = join_lookup(
        captures, _find_revisits(captures, least_revisit_bytes), ["record_id"], "left"
    )
    # Sort deterministically so that a retried task writes identical files.
    records = records.sortWithinPartitions("page_id", "record_id")
    records = records.withColumn("digest", payload_digest(col("payload"))).drop(
        "sha256"
    )
    records.mapInArrow(write_partition, "file string").write.format("noop").save(
        mode="append"
    )
    folder.write_text("_SUCCESS", "")


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read the ``.warc`` and ``.warc.gz`` files in a folder, reassembling segmented records.

    Columns are ``record_id, record_type, url, page_id, refers_to, headers, n_segments, payload``
    and ``fault``. The payload is the dechunked body for HTTP messages and the raw block for other
    records. Duplicate records are preserved.

    A corrupt record has a null payload and one of these faults: ``missing_segment``,
    ``conflicting_segments``, ``wrong_total_length`` or ``bad_http_framing``. A corrupt or truncated
    file yields the records before the error, plus one row with the fault ``bad_archive``.
    """
    archives = (
        spark.read.format("binaryFile")
        .load(Folder(spark, path).uri(), pathGlobFilter="*.{warc,warc.gz}")
        .select("path")
    )
    unsegmented = _read_raw_records(archives, segmented=False).withColumn(
        "n_segments", lit(1)
    )
    records = unsegmented.unionByName(
        _reassemble_segments(_read_raw_records(archives, segmented=True))
    )

    is_http = expr(
        "startswith(lower(headers['content-type']), 'application/http') "
        "AND headers['warc-type'] != 'revisit'"
    )
    records = records.withColumn(
        "payload", arrow_udf(_extract_payloads, "binary")("block", is_http)
    )
    return records.selectExpr(
        "headers['warc-record-id'] AS record_id",
        "headers['warc-type'] AS record_type",
        "headers['warc-target-uri'] AS url",
        f"try_cast(headers['{_PAGE_ID_HEADER.lower()}'] AS long) AS page_id",
        "headers['warc-refers-to'] AS refers_to",
        "headers",
        "n_segments",
        "payload",
        "IF(payload IS NULL, nvl(fault, 'bad_http_framing'), NULL) AS fault",
    )


def resolve_revisits(records: DataFrame, columns: list[str]) -> DataFrame:
    """Add an ``original`` struct with ``columns`` from the record referenced by ``refers_to``.

    The struct is null if no record matches. ``records`` is scanned multiple times.
    """
    originals = (
        records.where("record_type != 'revisit'")
        .groupBy(col("record_id").alias("refers_to"))
        .agg(any_value(struct(*columns)).alias("original"))
    )
    referring_records = records.where("refers_to IS NOT NULL")
    resolved = join_salted(referring_records, originals, ["refers_to"], "left")
    return records.where("refers_to IS NULL").unionByName(
        resolved, allowMissingColumns=True
    )


def _build_captures(pages: DataFrame) -> DataFrame:
    """Return ``page_id, url, payload, sha256`` and a deterministic ``record_id`` based on them."""
    record_hash = md5(to_json(struct("page_id", "url", "sha256")))
    uuid_substitution = (
        "^(.{8})(.{4}).(.{3}).(.{3})(.{12})$",
        "<urn:uuid:$1-$2-3$3-8$4-$5>",
    )
    return (
        pages.selectExpr(
            "bigint(page_id) AS page_id",
            "make_valid_utf8(string(url)) AS url",
            "binary(nvl(string(html), '')) AS payload",
        )
        .withColumn("sha256", sha2("payload", 256))
        .withColumn("record_id", regexp_replace(record_hash, *uuid_substitution))
    )


def _find_revisits(captures: DataFrame, min_bytes: int) -> DataFrame:
    """Return ``record_id, refers_to`` for pages whose payload is stored in another record."""
    eligible = captures.where(
        f"page_id IS NOT NULL AND octet_length(payload) >= {min_bytes}"
    )
    digests = materialize(eligible.select("page_id", "record_id", "sha256"))
    canonical_id = expr("max(struct(page_id, record_id)).record_id AS refers_to")
    responses = (
        digests.groupBy("sha256")
        .agg(canonical_id, expr("count(*) AS n"))
        .where("n > 1")
    )
    revisits = join_salted(digests, responses, ["sha256"]).where(
        "record_id != refers_to"
    )
    return revisits.select("record_id", "refers_to").distinct()


def _format_page(
    page: dict, date: str, chunk_bytes: int, segment_bytes: int
) -> Iterator[bytes]:
    headers = {
        "WARC-Type": "revisit" if page["refers_to"] else "response",
        "WARC-Record-ID": page["record_id"],
        "WARC-Date": date,
        "WARC-Target-URI": quote(
            page["url"] or "about:blank", safe="%/:?#[]@!$&'()*+,;="
        ),
        "WARC-Payload-Digest": f"sha1:{page['digest']}",
        _PAGE_ID_HEADER: page["page_id"],
    }
    if page["refers_to"]:
        headers |= {
            "WARC-Refers-To": page["refers_to"],
            "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
        }
        block = b""
    else:
        headers["Content-Type"] = "application/http;msgtype=response"
        block = warc_format.format_response(page["payload"], chunk_bytes)
    return warc_format.format_segments(headers, block, segment_bytes)


def _read_raw_records(archives: DataFrame, segmented: bool) -> DataFrame:
    """Read either segmented or unsegmented records. Files are streamed, never fully loaded."""

    def iter_records(uri: str) -> Iterator[dict]:
        with io.BufferedReader(files.open_stream(uri), 1 << 16) as file_stream:
            stream = (
                gzip.GzipFile(fileobj=file_stream)
                if uri.endswith(".gz")
                else file_stream
            )
            try:
                for headers, block in warc_format.parse_records(stream):
                    if ("warc-segment-number" in headers) == segmented:
                        yield {"headers": headers, "block": block}
            except (warc_format.FramingError, EOFError, gzip.BadGzipFile, zlib.error):
                if not segmented:
                    yield {
                        "headers": {"warc-filename": uri},
                        "block": None,
                        "fault": "bad_archive",
                    }

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, estimated_bytes = [], 0
        for uri in itertools.chain.from_iterable(
            batch["path"].to_pylist() for batch in batches
        ):
            for row in iter_records(uri):
                rows.append(row)
                estimated_bytes += 1024 + len(row["block"] or b"")
                if estimated_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, _RAW_RECORD_SCHEMA)
                    rows, estimated_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, _RAW_RECORD_SCHEMA)

    return archives.mapInArrow(read_partition, from_arrow_schema(_RAW_RECORD_SCHEMA))


def _reassemble_segments(segments: DataFrame) -> DataFrame:
    numbered = segments.selectExpr(
        "nvl(headers['warc-segment-origin-id'], headers['warc-record-id']) AS origin",
        "nvl(try_cast(headers['warc-segment-number'] AS int), 0) AS number",
        "try_cast(headers['warc-segment-total-length'] AS long) AS total_length",
        "headers",
        # Cast to string so collect_set compares blocks by value and array_join can combine them.
        "string(block) AS block",
    )
    grouped = numbered.groupBy("origin").agg(
        expr("any_value(IF(number = 1, headers, NULL), true) AS headers"),
        expr("count_if(number = 1) AS copies"),
        expr("sort_array(collect_set(struct(number, total_length, block))) AS parts"),
    )
    fault_expr = """CASE
        WHEN size(array_distinct(parts.number)) < size(parts) THEN 'conflicting_segments'
        WHEN parts.number != sequence(1, size(parts)) THEN 'missing_segment'
        WHEN element_at(parts, -1).total_length IS NULL THEN 'missing_segment'
        WHEN element_at(parts, -1).total_length != octet_length(block) THEN 'wrong_total_length'
    END"""
    return (
        grouped.withColumn("block", expr("binary(array_join(parts.block, ''))"))
        .withColumn("fault", expr(fault_expr))
        .withColumn("copy", expr("explode(sequence(1, greatest(copies, 1)))"))
        .selectExpr(
            "nvl(headers, map('warc-record-id', origin)) AS headers",
            "IF(fault IS NULL, block, NULL) AS block",
            "fault",
            "size(parts) AS n_segments",
        )
    )


def _extract_payloads(blocks: pa.Array, is_http: pa.Array) -> pa.Array:
    def extract_payload(
        block: bytes | None, is_http_message: bool | None
    ) -> bytes | None:
        try:
            return (
                warc_format.extract_http_payload(block)
                if is_http_message and block
                else block
            )
        except warc_format.FramingError:
            return None

    rows = zip(blocks, is_http.to_pylist())
    return pa.array(
        (extract_payload(block.as_py(), flag) for block, flag in rows), pa.binary()
    )
