"""Validate each query on a full stored corpus against SQL, tokenizer libraries or brute force."""

import base64
import hashlib
from collections import defaultdict

import duckdb
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor

from tapeline.llm import queries
from tapeline.llm.token_ids import tokenizer_path
from tests.llm import brute_force

SCALE_FACTORS = ["sf0.01", pytest.param("sf0.1", marks=pytest.mark.exhaustive)]


@pytest.fixture(scope="module", params=SCALE_FACTORS)
def data_dir(request, data_root) -> str:
    return str(data_root / request.param)


@pytest.fixture(scope="module")
def texts(data_dir) -> dict[int, str]:
    rows = pq.read_table(f"{data_dir}/documents.parquet").sort_by("doc_id").to_pylist()
    return {row["doc_id"]: row["text"] or "" for row in rows}


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def index_by_id(rows) -> dict[int, tuple]:
    rows_by_id = {row[0]: tuple(row[1:]) for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def assert_matches_sql(rows, sql: str, data_dir: str) -> None:
    with duckdb.connect() as conn:
        for table in ("documents", "pages"):
            conn.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        expected = conn.sql(sql)
        actual = [[row[name] for name in expected.columns] for row in rows]
        assert index_by_id(actual) == index_by_id(expected.fetchall())


def test_warc_round_trip_preserves_pages(spark, data_dir):
    rows = queries.warc_round_trip(spark, data_dir).collect()
    assert_matches_sql(rows, queries.PAGE_RECORDS_SQL, data_dir)
    pages = pq.read_table(f"{data_dir}/pages.parquet").to_pylist()
    assert {row.page_id: row.payload_digest for row in rows} == {
        page["page_id"]: base64.b32encode(
            hashlib.sha1(page["html"].encode()).digest()
        ).decode()
        for page in pages
    }
    assert not any(row.fault for row in rows)


def test_exact_duplicates(spark, data_dir):
    rows = queries.exact_duplicates(spark, data_dir).collect()
    assert_matches_sql(rows, queries.EXACT_COPIES_SQL, data_dir)


def test_packing_is_whole_and_tight(spark, data_dir, texts):
    encoded = brute_force.encode_with_reference_tokenizer(
        "byte_bpe_50k.json", list(texts.values())
    )
    ids_by_doc = {doc_id: [*token_ids, 0] for doc_id, token_ids in zip(texts, encoded)}
    pieces = queries.packed_pieces(spark, data_dir).collect()
    doc_lengths = defaultdict(int)
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        token_ids = ids_by_doc[piece.doc_id]
        assert (piece.start, piece.doc_tokens) == (
            doc_lengths[piece.doc_id],
            len(token_ids),
        )
        assert piece.ids_crc32 == brute_force.checksum(
            token_ids[piece.start :][: piece.length]
        )
        doc_lengths[piece.doc_id] += piece.length
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert doc_lengths == {
        doc_id: len(token_ids) for doc_id, token_ids in ids_by_doc.items()
    }
    assert max(sequence_lengths.values()) == 1024
    assert sum(sequence_lengths.values()) > 0.99 * 1024 * len(sequence_lengths)


def test_secret_findings(spark, data_dir, texts):
    rows = queries.secret_findings(spark, data_dir).collect()
    assert_matches_sql(rows, queries.SECRET_COUNTS_SQL, data_dir)
    for row in rows:
        findings = brute_force.find_secrets_by_regex(texts[row.doc_id])
        spans = ",".join(f"{kind}:{start}:{end}" for kind, start, end, _ in findings)
        assert (row.spans, row.base_sha256) == (spans, sha256(spans))
    assert any(row.spans for row in rows)


def test_quality_assessments_match_held_out_labels(spark, data_dir, texts):
    results = {
        row.doc_id: row
        for row in queries.quality_assessments(spark, data_dir).collect()
    }
    assert {doc_id: row[1:7] for doc_id, row in results.items()} == {
        doc_id: brute_force.compute_text_stats(text) for doc_id, text in texts.items()
    }
    kept_flags_by_label = defaultdict(list)
    for label in pq.read_table(f"{data_dir}/labels.parquet").to_pylist():
        if not results[label["doc_id"]].base_failed:
            kept_flags_by_label[label["quality"]].append(results[label["doc_id"]].kept)
    assert sum(kept_flags_by_label[1]) >= 0.99 * len(kept_flags_by_label[1])
    assert sum(kept_flags_by_label[0]) <= 0.1 * len(kept_flags_by_label[0])


def test_token_files_hold_the_documents(spark, data_dir, texts):
    expected, start = {}, 0
    encoded = brute_force.encode_with_reference_tokenizer(
        "word_bpe_49k.json", list(texts.values())
    )
    for doc_id, ids in zip(texts, encoded):
        expected[doc_id] = (start, len(ids) + 1, brute_force.checksum([*ids, 1]))
        start += len(ids) + 1
    assert (
        index_by_id(queries.token_file_round_trip(spark, data_dir).collect())
        == expected
    )


def test_near_duplicate_clusters(spark, data_dir, texts):
    rows = queries.near_duplicate_clusters(spark, data_dir).collect()
    assert index_by_id(rows) == index_by_id(brute_force.expected_jaccard_classes(texts))


def test_detects_full_line_licence_notices(spark, data_dir, texts):
    notices = {
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
        "All rights reserved.": "LicenseRef-all-rights-reserved",
        "Released under the MIT License.": "MIT",
    }

    def normalize(line: str) -> str:
        return "".join(filter(str.isalnum, line.lower()))

    expected = {}
    for doc_id, text in texts.items():
        lines = set(map(normalize, text.split("\n")))
        expected[doc_id] = ",".join(
            i for notice, i in notices.items() if normalize(notice) in lines
        )
    rows = queries.licence_findings(spark, data_dir).collect()
    assert {row.doc_id: row.licences for row in rows} == expected
    assert any(expected.values())


def test_token_counts(spark, data_dir, texts):
    counts = map(
        len,
        brute_force.encode_with_reference_tokenizer(
            "byte_bpe_50k.json", list(texts.values())
        ),
    )
    assert index_by_id(queries.token_counts(spark, data_dir).collect()) == {
        doc_id: (len(texts[doc_id].encode()), n, n > 1024)
        for doc_id, n in zip(texts, counts)
    }


def test_piece_round_trip(spark, data_dir, texts):
    model = SentencePieceProcessor(model_file=tokenizer_path("piece_bpe_32k.model"))
    encoded = {
        doc_id: model.encode(text, add_eos=True) for doc_id, text in texts.items()
    }
    assert index_by_id(queries.piece_round_trip(spark, data_dir).collect()) == {
        doc_id: (len(ids), sha256(" ".join(map(str, ids))), sha256(model.decode(ids)))
        for doc_id, ids in encoded.items()
    }


@pytest.mark.parametrize(
    "check", [test_packing_is_whole_and_tight, test_token_files_hold_the_documents]
)
def test_written_results_survive_executor_loss(
    spark, data_dir, texts, losing_executors, check
):
    check(spark, data_dir, texts)
