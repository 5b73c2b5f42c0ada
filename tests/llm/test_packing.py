from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tapeline.llm.packing import BestFitPacker, Piece, pack_documents
from tapeline.llm.token_ids import tokenizer_path
from tests.llm.brute_force import encode_with_reference_tokenizer
from tests.llm.texts import edge_case_rows

VOCABULARY_FILE = "byte_bpe_50k.json"


def make_unsplit_pieces(lengths):
    return [Piece(n, length, 0, np.arange(length)) for n, length in enumerate(lengths)]


def get_piece_lengths(windows):
    return [[len(piece.ids) for piece in window.pieces] for window in windows]


def test_places_piece_by_best_fit_and_evicts_fullest_window():
    packer = BestFitPacker(length=10, capacity=2, max_gap=10)
    assert get_piece_lengths(packer.place_all(make_unsplit_pieces([5, 7, 2, 6]))) == [
        [7, 2]
    ]
    assert get_piece_lengths(packer.open_windows) == [[6], [5]]


def test_breaks_ties_by_oldest_window():
    packer = BestFitPacker(length=10, capacity=2, max_gap=10)
    [full_window] = packer.place_all(make_unsplit_pieces([6, 6, 4]))
    assert [piece.doc_id for piece in full_window.pieces] == [0, 2]


def test_splits_piece_only_when_gap_exceeds_max_gap():
    assert get_piece_lengths(
        BestFitPacker(10, 1, max_gap=4).place_all(make_unsplit_pieces([6, 6]))
    ) == [[6]]
    assert get_piece_lengths(
        BestFitPacker(10, 1, max_gap=3).place_all(make_unsplit_pieces([6, 6]))
    ) == [[6, 4]]


@settings(deadline=None)
@given(st.lists(st.integers(1, 70), max_size=60), st.integers(1, 5), st.integers(0, 16))
def test_respects_capacity_and_max_gap_and_preserves_all_tokens(
    lengths, capacity, max_gap
):
    packer, windows = BestFitPacker(16, capacity, max_gap), []
    for piece in make_unsplit_pieces(lengths):
        windows += packer.place_all([piece])
        assert len(packer.open_windows) <= capacity
    windows += packer.drain()
    assert all(
        0 < sum(piece_lengths) <= 16 for piece_lengths in get_piece_lengths(windows)
    )
    assert all(
        sum(piece_lengths) >= 16 - max_gap
        for piece_lengths in get_piece_lengths(windows[:-1])
    )
    packed_tokens = [
        (p.doc_id, int(i)) for window in windows for p in window.pieces for i in p.ids
    ]
    assert sorted(packed_tokens) == [
        (n, i) for n, length in enumerate(lengths) for i in range(length)
    ]


def test_packs_edge_cases_losslessly_and_merges_partial_windows_across_partitions(
    documents,
):
    rows = edge_case_rows()
    docs = documents(rows, partitions=6)
    packed = pack_documents(
        docs, tokenizer_path(VOCABULARY_FILE), 0, 100, 4, max_gap=2, pad_id=7
    )
    sequences = packed.collect()

    packed_tokens = Counter()
    for sequence in sequences:
        ids = np.frombuffer(sequence.ids, "<u4").tolist()
        assert set(ids[sequence.n_tokens :]) <= {7}
        for piece in sequence.pieces:
            piece_tokens = enumerate(
                ids[piece.offset : piece.offset + piece.length], piece.start
            )
            packed_tokens.update(
                (piece.doc_id, piece.doc_tokens, *token) for token in piece_tokens
            )
    assert packed_tokens == Counter(
        (doc_id, len(ids) + 1, *token)
        for (doc_id, _), ids in zip(
            rows,
            encode_with_reference_tokenizer(
                VOCABULARY_FILE, [text for _, text in rows]
            ),
        )
        for token in enumerate([*ids, 0])
    )
    assert len({sequence.sequence_id for sequence in sequences}) == len(sequences)
    assert sum(sequence.n_tokens < 98 for sequence in sequences) <= 1


def test_sequence_is_padded_unless_its_length_is_a_power_of_two(documents):
    for doc_count, expected_lengths in [(0, []), (3, [1024]), (4, [4])]:
        docs = documents([(n, None) for n in range(doc_count)])
        sequences = pack_documents(
            docs, tokenizer_path(VOCABULARY_FILE), end_id=0
        ).collect()
        assert [len(sequence.ids) // 4 for sequence in sequences] == expected_lengths
