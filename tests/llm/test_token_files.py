from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tapeline.llm.addressable_codes import (
    AddressableCodes,
    FieldReader,
    optimal_chunk_widths,
    encode,
)
from tapeline.llm.token_files import read_token_files, lookup_tokens, write_token_files
from tapeline.llm.token_ids import tokenizer_path
from tests.llm.brute_force import encode_with_reference_tokenizer
from tests.llm.texts import edge_case_rows
from tests.rows import values

VOCABULARY_FILE = "word_bpe_49k.json"


def stored(numbers, widths=None):
    return AddressableCodes(
        FieldReader(b"".join(encode(np.array(numbers, np.uint32), widths)))
    )


@settings(deadline=None)
@given(
    st.integers(0, 1_500),
    st.integers(0, 32),
    st.sampled_from([None, (8, 8, 8, 8), (1, 2, 5, 24), (13, 19)]),
)
def test_addressable_codes_support_random_access(count, max_bits, widths):
    rng = np.random.default_rng(count)
    numbers = rng.integers(0, 1 << rng.integers(0, max_bits + 1, count))
    positions = rng.permutation(count)
    assert (
        stored(numbers, widths).take(positions).tolist() == numbers[positions].tolist()
    )


def test_ranks_are_correct_when_all_continuation_bits_are_set():
    assert (
        stored([2**32 - 1] * 600, (8, 24)).take([255, 256, 599]).tolist()
        == [2**32 - 1] * 3
    )


def test_mostly_small_numbers_use_narrow_first_level():
    numbers = np.array([5] * 9_900 + [60_000] * 100, np.uint32)
    assert optimal_chunk_widths(numbers) == (3, 13)
    assert len(b"".join(encode(numbers))) < 0.6 * len(numbers)


def test_rejects_out_of_range_values_and_positions():
    with pytest.raises(ValueError):
        stored([256], (8,))
    for position in (-1, 1):
        with pytest.raises(IndexError):
            stored([7]).take([position])


def test_edge_case_rows_form_contiguous_random_access_stream(
    spark, documents, configure, tmp_path
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 2)
    rows = edge_case_rows()
    output_dir = str(tmp_path / "with space")
    write_token_files(
        documents(rows),
        output_dir,
        tokenizer_path(VOCABULARY_FILE),
        1,
        shard_tokens=500,
    )
    assert len(list(tmp_path.rglob("*.dac"))) > 8

    token_rows = read_token_files(spark, output_dir).orderBy("start").collect()
    stream, actual = [], Counter()
    for row in token_rows:
        ids = np.frombuffer(row.ids, "<u4").tolist()
        assert (row.start, row.n_tokens) == (len(stream), len(ids))
        stream += ids
        actual[row.doc_id, *ids] += 1
    encoded = encode_with_reference_tokenizer(
        VOCABULARY_FILE, [text for _, text in rows]
    )
    assert actual == Counter(
        (doc_id, *ids, 1) for (doc_id, _), ids in zip(rows, encoded)
    )
    assert [row.doc_id for row in token_rows] == [
        None,
        *sorted(doc_id for doc_id, _ in rows[:-1]),
    ]

    expected = [(None, None), (-1, None), *enumerate(stream), (len(stream), None)]
    positions_df = spark.createDataFrame(
        [(position,) for position, _ in expected], "position long"
    )
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 10_000)
    assert values(lookup_tokens(positions_df, output_dir)) == expected


def test_empty_table(spark, documents, tmp_path):
    write_token_files(
        documents([]), str(tmp_path), tokenizer_path(VOCABULARY_FILE), end_id=1
    )
    assert read_token_files(spark, str(tmp_path)).isEmpty()
