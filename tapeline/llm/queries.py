"""Queries that run each operator with its production settings on the tables in a directory.

Each query takes a SparkSession and a directory containing ``documents.parquet`` and
``pages.parquet``, and returns a report with digests in place of texts and token ids. Output files
go to new subdirectories of ``spark.checkpoint.dir``. Reports that can be expressed in SQL are
followed by a DuckDB reference query.
"""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    expr,
    octet_length,
    sha2,
    size,
    transform,
)

from tapeline.llm.batches import limit_batch_size
from tapeline.llm.exact_dedup import find_duplicates
from tapeline.llm.jaccard_join import JaccardJoin
from tapeline.llm.licence_catalog import builtin_digests, builtin_licences
from tapeline.llm.licence_scan import scan_licences
from tapeline.llm.packing import pack_documents
from tapeline.llm.pieces import encode_pieces
from tapeline.llm.quality import assess_quality, fit_references
from tapeline.llm.secret_scan import PATTERN_KINDS, scan_secrets
from tapeline.llm.token_counts import count_tokens
from tapeline.llm.token_files import read_token_files, write_token_files
from tapeline.llm.token_ids import tokenizer_path
from tapeline.llm.warc import payload_digest, read_warc, resolve_revisits, write_warc
from tapeline.session import materialize, repartition_small_input
from tapeline.sources.folders import create_scratch_folder


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    limit_batch_size(spark)
    return repartition_small_input(spark.read.parquet(f"{data_dir}/documents.parquet"))


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC, read them back, and summarise each page's record and payload."""
    output_dir = create_scratch_folder(spark, "warc").path
    write_warc(
        spark.read.parquet(f"{data_dir}/pages.parquet"), output_dir, datetime.now(UTC)
    )
    records_df = read_warc(spark, output_dir).withColumns(
        {
            "payload_bytes": octet_length("payload").cast("long"),
            "payload_digest": payload_digest(col("payload")),
        }
    )
    summary_df = materialize(records_df.drop("url", "headers", "payload"))
    return resolve_revisits(
        summary_df, ["page_id", "payload_bytes", "payload_digest"]
    ).selectExpr(
        "page_id",
        "IF(refers_to IS NULL, payload_bytes, original.payload_bytes) AS payload_bytes",
        "IF(refers_to IS NULL, payload_digest, original.payload_digest) AS payload_digest",
        "record_type",
        "original.page_id AS refers_to",
        "n_segments",
        "fault",
    )


PAGE_RECORDS_SQL = """
WITH latest AS (
    SELECT page_id, coalesce(html, '') AS payload,
           max(page_id) OVER (PARTITION BY coalesce(html, '')) AS response_id
    FROM pages
)
SELECT page_id, strlen(payload) AS payload_bytes,
       CASE WHEN page_id = response_id THEN 'response' ELSE 'revisit' END AS record_type,
       nullif(response_id, page_id) AS refers_to
FROM latest
"""


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the largest ``doc_id`` with identical text."""
    return find_duplicates(read_documents(spark, data_dir), keep="largest").selectExpr(
        "doc_id", "keep_id", "group_size", "kept", "lower(hex(sha256)) AS text_sha256"
    )


EXACT_COPIES_SQL = """
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = max(doc_id) OVER copies AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 1,024-token sequences and report each piece's position."""
    return describe_pieces(pack_for_training(read_documents(spark, data_dir)))


def pack_for_training(docs: DataFrame) -> DataFrame:
    return pack_documents(
        docs, tokenizer_path("byte_bpe_50k.json"), end_id=0, sequence_length=1024
    )


def describe_pieces(sequences_df: DataFrame) -> DataFrame:
    """Explode packed sequences into one row per piece, with a checksum of its token ids."""
    return sequences_df.selectExpr("sequence_id", "ids", "inline(pieces)").selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(substring(ids, int(4 * offset + 1), int(4 * length))) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and list the secrets in every document."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def format_spans(findings: Column) -> Column:
        spans = transform(
            findings, lambda f: concat_ws(":", f["kind"], f["start"], f["end"])
        )
        return array_join(spans, ",")

    return scan_secrets(read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        sha2(format_spans(filter_by_kind(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans(col("findings")).alias("spans"),
    )


SECRET_COUNTS_SQL = r"""
WITH matches AS (
    SELECT doc_id,
           regexp_extract_all(coalesce(text, ''),
               '(?i:password|passwd|secret|token|api_?key)["'']? *[:=] *["'']?([A-Za-z0-9+/_.=-]+)',
               1) AS assign,
           regexp_extract_all(coalesce(text, ''), 'AKIA[A-Z0-9]+') AS access,
           regexp_extract_all(coalesce(text, ''), '[0-9a-f]+') AS hex
    FROM documents
)
SELECT doc_id,
       len([m FOR m IN assign IF length(m) >= 8]) AS n_assign,
       len([m FOR m IN access IF length(m) >= 16]) AS n_access,
       len([m FOR m IN hex IF length(m) >= 32]) AS n_hex
FROM matches
"""


def quality_assessments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document against language references fitted on the same table."""
    docs = read_documents(spark, data_dir)
    return assess_quality(docs, fit_references(docs))


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all token ids as directly addressable codes, then read back and summarise them."""
    output_dir = create_scratch_folder(spark, "tokens").path
    docs = read_documents(spark, data_dir)
    write_token_files(docs, output_dir, tokenizer_path("word_bpe_49k.json"), end_id=1)
    tokens_df = read_token_files(spark, output_dir)
    return tokens_df.selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def near_duplicate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents linked by at least 75% Jaccard similarity of five-word shingles."""
    return JaccardJoin(read_documents(spark, data_dir)).classes()


def licence_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the built-in licences and notices that match each document or one of its lines."""
    docs = read_documents(spark, data_dir)
    return scan_licences(
        docs, builtin_licences(spark), builtin_digests(spark)
    ).selectExpr(
        "doc_id",
        "bigint(size(licences)) AS n_licences",
        "array_join(licences, ',') AS licences",
        "is_licence_text",
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's size in bytes and tokens, and whether it exceeds 1,024 tokens."""
    docs = read_documents(spark, data_dir)
    return count_tokens(docs, tokenizer_path("byte_bpe_50k.json"), limit=1024)


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document with SentencePiece plus an EOS id, decode it, and hash both results."""
    docs = read_documents(spark, data_dir)
    model_file = tokenizer_path("piece_bpe_32k.model")
    # Unlike casting the array, to_json serialises the ids without allocating a string for each.
    ids_string = expr(
        "replace(substring_index(substring(to_json(ids), 2), ']', 1), ',', ' ')"
    )
    return encode_pieces(docs, model_file, add_end=True, with_decoded=True).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(ids_string, 256).alias("ids_sha256"),
        sha2("text", 256).alias("decoded_sha256"),
    )
