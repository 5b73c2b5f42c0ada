"""Tests for the corpus pipeline stages. The documents and the embedded secret are synthetic."""

import pytest

import corpus_pipeline
from tests.llm.brute_force import checksum, encode_with_reference_tokenizer
from tests.llm.texts import edge_case_rows, generate_prose
from tests.rows import values

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_packed_output_is_filtered_deduplicated_and_redacted(spark, tmp_path):
    texts = {n: generate_prose(n, 150) for n in range(12)}
    texts |= {
        20: "### ".join(generate_prose(20, 150).split()),
        21: None,
        22: texts[0],
        23: texts[1] + " The end.",
        24: generate_prose(24, 150) + " password = correct-horse-battery",
    }
    rows = [
        (doc_id, text, "en", None, text and len(text)) for doc_id, text in texts.items()
    ]
    spark.createDataFrame(rows + rows[5:6], DOCUMENT_SCHEMA).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    pieces = corpus_pipeline.run(spark, str(tmp_path))

    texts[24] = texts[24].replace("correct-horse-battery", "[REDACTED]")
    expected_doc_ids = [*range(1, 12), 22, 24]
    token_ids = dict(
        zip(
            expected_doc_ids,
            encode_with_reference_tokenizer(
                "byte_bpe_50k.json", [texts[doc_id] for doc_id in expected_doc_ids]
            ),
        )
    )
    assert values(pieces.filter("start = 0"), "doc_id") == expected_doc_ids
    for piece in pieces.collect():
        assert piece.ids_crc32 == checksum(
            [*token_ids[piece.doc_id], 0][piece.start :][: piece.length]
        )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_cases_and_empty_input(spark, documents, name, stage):
    for rows in (edge_case_rows(), []):
        docs = documents(rows)
        result = stage(spark, docs, "unused")
        assert bool(result.collect()) == bool(rows)
        assert name == "packing" or result.dtypes == docs.dtypes
