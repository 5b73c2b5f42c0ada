"""Tests for quality filtering. Both the clean and the low-quality texts are synthetic."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import expr

from tapeline.llm.quality import (
    assess_quality,
    fit_references,
    jensen_shannon_distance,
    filter_by_quality,
)
from tapeline.llm.text_statistics import TextStatistics
from tests.llm.brute_force import compute_text_stats
from tests.llm.texts import edge_case_rows, generate_prose
from tests.rows import values

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
CLEAN_ROWS = [(n, generate_prose(n, 50 + 10 * n)) for n in range(30)]
LOW_QUALITY_ROWS = [
    (100, generate_prose(100, 300).upper()),
    (101, "### ".join(generate_prose(101, 300).split())),
    (102, " ".join(str(7919 * n) for n in range(300))),
    (103, " ".join(word for word in generate_prose(103, 900).split() if len(word) > 5)),
]


def test_jensen_shannon_distance_ranges_from_zero_to_one():
    distances = jensen_shannon_distance(
        np.array([[8, 0], [0, 3], [5, 5]]), np.array([1.0, 0.0])
    )
    assert distances == pytest.approx([0, 1, 0.557923])


@settings(deadline=None)
@given(st.lists(st.text("ab é#\n\r\x0b\x1c\xa0", max_size=60), min_size=1, max_size=6))
def test_batch_statistics_match_per_text_brute_force(texts):
    statistics = TextStatistics(pa.array(["skipped", *texts])[1:])
    counts = zip(
        statistics.word_counts(),
        statistics.word_characters(),
        statistics.symbols(),
        statistics.repeated_lines(),
        statistics.repeated_words(),
    )
    assert list(counts) == [compute_text_stats(text)[:5] for text in texts]
    assert statistics.class_histograms().sum(axis=1).tolist() == list(map(len, texts))


def test_drops_only_low_quality_rows_when_fitted_on_mixed_data(documents):
    docs = documents(CLEAN_ROWS + LOW_QUALITY_ROWS)
    filtered = filter_by_quality(docs, fit_references(docs))
    assert (
        values(filtered, "doc_id") == list(range(30)) and filtered.dtypes == docs.dtypes
    )


def test_low_quality_duplicates_in_a_third_of_rows_do_not_skew_reference(documents):
    docs = documents(CLEAN_ROWS + [LOW_QUALITY_ROWS[1]] * 15)
    assert values(filter_by_quality(docs, fit_references(docs)), "doc_id") == list(
        range(30)
    )


@pytest.mark.parametrize("ending", ["", " offer{}"], ids=["exact", "near"])
def test_duplicate_spam_in_majority_of_rows_does_not_skew_reference(documents, ending):
    spam_text = " ".join(f"BUY {n} NOW {7919 * n}" for n in range(50))
    docs = documents(
        CLEAN_ROWS + [(100 + n, spam_text + ending.format(n)) for n in range(90)]
    )
    assert values(filter_by_quality(docs, fit_references(docs)), "doc_id") == list(
        range(30)
    )


def test_references_are_independent_of_partitioning(documents):
    assert fit_references(
        documents(CLEAN_ROWS + LOW_QUALITY_ROWS, 1)
    ) == fit_references(documents(LOW_QUALITY_ROWS + CLEAN_ROWS, 7))


def test_candidate_selection_preserves_common_words_and_frequencies(documents):
    rows = [
        (n, f"{generate_prose(n, 2500)} {'burst ' * (60 if n == 0 else 1)}")
        for n in range(16)
    ]
    weighted_counts = Counter()
    for _, text in rows:
        words = [word.strip(".,") for word in text.lower().split()]
        weighted_counts.update(
            {word: n * (10**6 // len(words)) for word, n in Counter(words).items()}
        )
    expected = {word: n / 16e6 for word, n in weighted_counts.items() if n >= 16_000}
    [reference] = fit_references(documents(rows, 8), common_words=1000, panels=1)
    assert "burst" in expected and reference.word_shares == pytest.approx(expected)


def test_fits_one_reference_per_language_up_to_max_languages(documents):
    def add_language_prefix(text, language_id):
        return " ".join(f"d{language_id}{word}" for word in text.split())

    rows = [
        (n, add_language_prefix(generate_prose(n, 120), n % 300)) for n in range(1500)
    ]
    docs = documents(rows).withColumn("lang", expr("string(doc_id % 300)"))
    assessments = assess_quality(docs, fit_references(docs))
    assert values(assessments, "doc_id", "closest_lang") == [
        (n, str(n % 300)) for n in range(1500)
    ]
    with pytest.raises(ValueError, match="more than 299 languages"):
        fit_references(docs, max_languages=299)


def test_unlabelled_text_is_scored_against_closest_language(documents):
    reversed_rows = [(200 + n, text.lower()[::-1]) for n, text in CLEAN_ROWS]
    label = expr(
        "CASE WHEN doc_id % 10 = 9 THEN NULL WHEN doc_id < 200 THEN 'en' ELSE 'ne' END"
    )
    docs = documents(CLEAN_ROWS + reversed_rows).withColumn("lang", label)
    assessments = assess_quality(docs.filter("lang IS NULL"), fit_references(docs))
    assert (
        values(assessments, "closest_lang", "kept")
        == [("en", True)] * 3 + [("ne", True)] * 3
    )


def test_language_without_common_words_is_retained_and_matches_only_its_own_texts(
    documents,
):
    rng = random.Random(1)
    cjk_chars = [chr(0x4E00 + n) for n in range(2000)]
    clauses_by_doc = [
        ["".join(rng.choices(cjk_chars, k=12)) for _ in range(120)] for _ in range(10)
    ]
    cjk_rows = [
        (200 + n, "。\n".join(clauses)) for n, clauses in enumerate(clauses_by_doc)
    ]
    docs = documents(CLEAN_ROWS + cjk_rows).withColumn(
        "lang", expr("IF(doc_id < 200, 'en', 'zh')")
    )
    assessments = assess_quality(docs, fit_references(docs))
    assert (
        values(assessments, "closest_lang", "kept")
        == [("en", True)] * 30 + [("zh", True)] * 10
    )


def test_out_of_vocabulary_symbols_increase_word_distance(documents):
    words = generate_prose(7, 100).split()
    docs = documents([(1, " ".join(words)), (2, " | ".join(words))])
    plain, pipe_delimited = (
        assess_quality(docs, fit_references(documents(CLEAN_ROWS)))
        .sort("doc_id")
        .collect()
    )
    assert plain.kept and not pipe_delimited.kept and pipe_delimited.word_distance > 0.5


def test_skips_histogram_checks_for_short_texts(documents):
    short_docs = documents(
        [
            (1, " ".join(map(str, range(50)))),
            (2, generate_prose(2, 99)),
            (3, generate_prose(3, 49)),
        ]
    )
    assessments = assess_quality(short_docs, fit_references(documents(CLEAN_ROWS)))
    result = assessments.selectExpr("*", "class_distance IS NOT NULL AS by_classes")
    assert values(result, "doc_id", "kept", "by_classes", "word_distance") == [
        (1, True, False, None),
        (2, True, True, None),
        (3, False, True, None),
    ]


def test_computes_metrics_for_edge_cases_with_or_without_references(documents):
    docs = documents(edge_case_rows())
    expected = Counter(
        (doc_id, *compute_text_stats(text)) for doc_id, text in edge_case_rows()
    )
    for references in (fit_references(docs), []):
        assert (
            Counter(values(assess_quality(docs, references), "doc_id", *METRIC_COLUMNS))
            == expected
        )
    assert assess_quality(docs, []).filter("kept = base_failed").isEmpty()


def test_empty_and_all_null_tables(documents):
    assert (
        fit_references(documents([]))
        == fit_references(documents([(None, None)] * 9))
        == []
    )
    assert assess_quality(documents([]), []).isEmpty()
