"""Test token IDs, token counts and SentencePiece encoding against the reference libraries."""

from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, models, pre_tokenizers

from tapeline.llm import segments
from tapeline.llm.pieces import (
    PieceDecoder,
    PieceEncoder,
    PrefixTable,
    decode_pieces,
    encode_pieces,
)
from tapeline.llm.token_counts import (
    TokenCounter,
    count_tokens,
    find_self_encoding_tokens,
)
from tapeline.llm.token_ids import (
    IdEncoder,
    FastWordPreTokenizer,
    supports_segment_encoding,
    load_tokenizer,
    pre_tokenize,
    tokenizer_path,
)
from tests.llm.brute_force import encode_with_reference_tokenizer
from tests.llm.texts import edge_case_rows
from tests.rows import values

VOCABULARY_FILES = ["byte_bpe_50k.json", "word_bpe_49k.json"]
SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"

FRAGMENTS = [*" \n\r\t.,'sA7▁\xa0\x85 　́", "    ", "the", "<|endoftext|>"]
TEXT = st.lists(st.sampled_from(FRAGMENTS) | st.characters(codec="utf-8"), max_size=30)
BATCHES = st.lists(TEXT.map("".join), min_size=1, max_size=5)
thorough_settings = settings(max_examples=300, deadline=None)


@pytest.fixture(scope="module")
def model():
    return SentencePieceProcessor(model_file=tokenizer_path(SENTENCEPIECE_MODEL_FILE))


@pytest.mark.parametrize("vocabulary", VOCABULARY_FILES)
def test_segment_encoded_ids_and_counts_match_reference(vocabulary):
    path = tokenizer_path(vocabulary)
    tokenizer = load_tokenizer(path)
    encoder = IdEncoder(path, 1)
    counter = TokenCounter(path)
    assert supports_segment_encoding(tokenizer)

    @thorough_settings
    @given(BATCHES)
    def check(texts):
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        offsets, ids = encoder.encode(pa.array(texts))
        assert [
            ids[start : end - 1].tolist() for start, end in zip(offsets, offsets[1:])
        ] == expected
        assert counter.count(pa.array(texts)).to_pylist() == list(map(len, expected))

    check()


@pytest.mark.parametrize("vocabulary", VOCABULARY_FILES)
def test_fast_word_pre_tokenizer_matches_reference(vocabulary):
    tokenizer = load_tokenizer(tokenizer_path(vocabulary))
    pre_tokenizer = FastWordPreTokenizer(tokenizer)
    assert pre_tokenizer.pre_token(" Straße") and not pre_tokenizer.pre_token(" it's")

    @settings(max_examples=2_000, deadline=None)
    @given(st.text(st.characters(categories=["L"], max_codepoint=0x4FF), max_size=6))
    def check(letters):
        if word := pre_tokenizer.pre_token(f" {letters}"):
            assert [word] == pre_tokenize(tokenizer, f" {letters}")

    check()


def test_encodes_full_text_when_segment_encoding_is_unsupported(tmp_path):
    tokenizer = load_tokenizer(tokenizer_path(VOCABULARY_FILES[0]))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    tokenizer.save(path := str(tmp_path / "prefixed.json"))
    _, ids = IdEncoder(path, 0).encode(pa.array(["One, two.\nThree"]))
    assert ids[:-1].tolist() == tokenizer.encode("One, two.\nThree").ids


def test_segment_cache_eviction_does_not_change_results(monkeypatch):
    monkeypatch.setattr(segments, "_REMEMBERED_SEGMENTS", 8)
    texts = [text or "" for _, text in edge_case_rows(long_words=500)]
    encoder = IdEncoder(tokenizer_path(VOCABULARY_FILES[0]), 0)
    encoded = [encoder.encode(pa.array([text]))[1][:-1].tolist() for text in texts]
    assert encoded == encode_with_reference_tokenizer(VOCABULARY_FILES[0], texts)


def test_fast_path_excludes_tokens_that_do_not_encode_to_themselves(tmp_path):
    vocabulary = {
        token: n for n, token in enumerate(["a", "b", "c", "bc", "ab", "abc"])
    }
    tokenizer = Tokenizer(models.BPE(vocabulary, [("b", "c"), ("a", "b"), ("ab", "c")]))
    tokenizer.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    tokenizer.save(path := str(tmp_path / "tiny.json"))
    assert find_self_encoding_tokens(tokenizer) == vocabulary.keys() - {"abc"}
    assert TokenCounter(path).count(pa.array(["abc", "ab bc"])).to_pylist() == [2, 2]


def test_count_tokens_handles_edge_cases_and_inclusive_limit(documents):
    rows = [*edge_case_rows(), (100, " a" * 5), (101, " a" * 6)]
    counts = map(
        len,
        encode_with_reference_tokenizer(
            VOCABULARY_FILES[0], [text for _, text in rows]
        ),
    )
    counts_df = count_tokens(
        documents(rows), tokenizer_path(VOCABULARY_FILES[0]), limit=5
    )
    assert Counter(values(counts_df)) == Counter(
        (doc_id, len((text or "").encode()), n, n > 5)
        for (doc_id, text), n in zip(rows, counts)
    )
    assert count_tokens(documents([]), tokenizer_path(VOCABULARY_FILES[0])).isEmpty()


@thorough_settings
@given(
    st.dictionaries(st.text("ab", min_size=2, max_size=5), st.integers(0, 4)),
    st.text("abc", max_size=25),
)
def test_prefix_table_matches_naive_bpe_including_tied_scores(scores, text):
    scores, symbols = {"ab": 2} | scores, list(text)
    while pairs := [
        n for n in range(len(symbols) - 1) if symbols[n] + symbols[n + 1] in scores
    ]:
        best = max(pairs, key=lambda n: scores[symbols[n] + symbols[n + 1]])
        symbols[best : best + 2] = [symbols[best] + symbols[best + 1]]
    assert PrefixTable(scores).split(text) == symbols


def test_piece_encoder_matches_sentencepiece(model):
    encoder = PieceEncoder(tokenizer_path(SENTENCEPIECE_MODEL_FILE))

    @thorough_settings
    @given(BATCHES, st.booleans(), st.booleans())
    def check(texts, add_bos, add_eos):
        expected = [
            model.encode(text, add_bos=add_bos, add_eos=add_eos) for text in texts
        ]
        assert encoder.encode(pa.array(texts), add_bos, add_eos).to_pylist() == expected

    check()


def test_piece_decoder_matches_sentencepiece_for_arbitrary_ids(model):
    decoder = PieceDecoder(tokenizer_path(SENTENCEPIECE_MODEL_FILE))
    edge_case_pieces = [
        "<unk>",
        "</s>",
        "▁",
        "▁▁",
        "▁the",
        "<0x20>",
        "<0xE2>",
        "<0x96>",
        "<0x81>",
    ]
    id_strategy = st.sampled_from(model.piece_to_id(edge_case_pieces)) | st.integers(
        0, len(model) - 1
    )

    @thorough_settings
    @given(st.lists(st.lists(id_strategy, max_size=8), min_size=1, max_size=4))
    def check(id_lists):
        decoded = decoder.decode(pa.array(id_lists, pa.list_(pa.int32())))
        assert decoded.to_pylist() == [
            model.decode(ids) if ids else "" for ids in id_lists
        ]

    check()


def test_encodes_and_decodes_edge_case_rows(spark, documents, model):
    path = tokenizer_path(SENTENCEPIECE_MODEL_FILE)
    decoded_df = decode_pieces(
        encode_pieces(documents(edge_case_rows()), path, add_end=True), path
    )
    encoded = [
        (doc_id, model.encode(text or "", add_eos=True))
        for doc_id, text in edge_case_rows()
    ]
    assert Counter(
        (row.doc_id, row.text, *row.ids) for row in decoded_df.collect()
    ) == Counter((doc_id, model.decode(ids), *ids) for doc_id, ids in encoded)
    assert decode_pieces(encode_pieces(documents([]), path), path).isEmpty()
    null_ids_df = spark.createDataFrame(
        [(None,), ([None, *model.encode("a")],)], "ids array<long>"
    )
    assert values(decode_pieces(null_ids_df, path), "text") == ["", "a"]
