import random
from collections import Counter
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tapeline.llm.divide_skip import divide_skip, merge_skip
from tapeline.llm.jaccard_join import JaccardJoin, drop_near_duplicates
from tests.llm.brute_force import expected_jaccard_classes, find_similar_pairs
from tests.llm.texts import EDGE_CASE_TEXTS, generate_prose
from tests.rows import values

ID_SETS = st.sets(st.integers(0, 30), min_size=1)


@settings(max_examples=500, deadline=None)
@given(st.lists(ID_SETS.map(sorted), max_size=40), st.integers(1, 25), ID_SETS)
def test_skip_searches_return_candidates_meeting_occurrence_threshold(
    posting_lists, threshold, excluded_ids
):
    def next_candidate(start):
        return min(set(range(start, 31)) - excluded_ids, default=None)

    counts = Counter(i for ids in posting_lists for i in ids if i not in excluded_ids)
    expected = sorted(item for item in counts.items() if item[1] >= threshold)
    assert list(divide_skip(posting_lists, threshold, next_candidate)) == expected
    assert list(merge_skip(posting_lists, threshold, next_candidate)) == expected


def near_duplicate_texts(count):
    """Generate distinct texts through small edits, so many pairs are near the Jaccard threshold."""
    rng = random.Random(count)
    texts = [generate_prose(seed, 40).lower().split() for seed in range(4)]
    while len(texts) < count:
        words = list(rng.choice(texts))
        position = rng.randrange(len(words))
        words[position : position + rng.randrange(3)] = rng.choices(
            "abc", k=rng.randrange(3)
        )
        if words not in texts:
            texts.append(words)
    return dict(zip(rng.sample(range(-50, 5_000), count), map(" ".join, texts)))


@pytest.mark.parametrize(
    ("width", "similarity", "tile_size"),
    [(5, "3/4", 128), (5, "3/4", 3), (2, "9/10", 5)],
)
def test_clusters_and_links_match_brute_force(documents, width, similarity, tile_size):
    texts = near_duplicate_texts(150)
    similarity = Fraction(similarity)
    join = JaccardJoin(documents(texts.items()), width, float(similarity), tile_size)
    assert values(join.classes()) == sorted(
        expected_jaccard_classes(texts, width, similarity)
    )
    assert values(join.links()) == sorted(find_similar_pairs(texts, width, similarity))


def test_salted_joins_handle_edge_cases_and_large_clusters(documents, as_if_huge):
    long_text = generate_prose(1, 40_000)
    base_text = generate_prose(2, 60)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *("A  B\tC", "a b c", "a b", "É", "é", long_text, f"{long_text} and so on"),
        *[base_text] * 40,
        *(f"{base_text} variant{n}" for n in range(60)),
    ]
    texts = dict(enumerate(texts))
    clusters = JaccardJoin(documents(texts.items()), tile_size=8).classes()
    assert values(clusters) == sorted(expected_jaccard_classes(texts))


def overlapping_text_clusters(cluster_size):
    """Generate three near-duplicate clusters, each built from two of three shared passages."""
    passages = [" ".join(f"{letter}{n}" for n in range(30)) for letter in "xyz"]
    return {
        n: f"{passages[n % 3]} {passages[n % 3 - 1]} v{n}"
        for n in range(3 * cluster_size)
    }


def test_large_overlapping_clusters_avoid_all_pairs_comparison(documents, monkeypatch):
    original_connect = JaccardJoin._connect
    visit_counts = []

    def connect_spy(join, visits):
        visit_counts.append(visits.count())
        return original_connect(join, visits)

    monkeypatch.setattr(JaccardJoin, "_connect", connect_spy)
    texts = overlapping_text_clusters(200)
    clusters = JaccardJoin(documents(texts.items()), tile_size=32).classes()
    assert values(clusters) == [(n, 57, n % 3) for n in texts]
    assert sum(visit_counts) <= 4 * len(texts)


def test_finds_single_links_between_large_clusters(documents):
    texts, threshold = overlapping_text_clusters(100), Fraction(26, 86)
    # Across clusters, only the texts without a unique suffix meet the threshold.
    texts |= {300 + n: texts[n].removesuffix(f" v{n}") for n in range(3)}
    cross_cluster_pairs = {
        (a, b) for a, b, *_ in find_similar_pairs(texts, 5, threshold) if (a - b) % 3
    }
    assert cross_cluster_pairs == {(300, 301), (300, 302), (301, 302)}
    clusters = JaccardJoin(
        documents(texts.items()), 5, float(threshold), tile_size=8
    ).classes()
    assert values(clusters) == sorted(expected_jaccard_classes(texts, 5, threshold))


def test_threshold_is_inclusive_and_dedup_keeps_one_document_per_cluster(documents):
    words = [f"w{n}" for n in range(104)]
    rows = [(5, " ".join(words)), (3, " ".join(words[:79])), (4, " ".join(words[26:]))]
    docs = documents([*rows, rows[0], (None, rows[0][1]), (7, None), (8, None)])
    clusters = JaccardJoin(docs).classes()
    expected = [(3, 75, 3), (4, 74, 4), (5, 100, 3), (5, 100, 3), (7, 0, 7), (8, 0, 8)]
    assert values(clusters) == expected
    deduplicated = drop_near_duplicates(docs, clusters)
    assert (
        values(deduplicated, "doc_id") == [None, 3, 4, 7, 8]
        and deduplicated.dtypes == docs.dtypes
    )


def test_link_counts_include_exact_duplicates_of_both_endpoints(documents):
    distinct_texts = list(near_duplicate_texts(40).values())
    texts = dict(
        enumerate([*distinct_texts, *distinct_texts[::3] * 2, None, None, "", " "])
    )
    degrees = Counter(
        endpoint for pair in find_similar_pairs(texts) for endpoint in pair[:2]
    )
    counts = JaccardJoin(documents(texts.items()), tile_size=4).link_counts()
    assert values(counts) == [(doc_id, degrees[doc_id]) for doc_id in texts]


def test_empty_table(documents):
    join = JaccardJoin(documents([]))
    assert (
        join.classes().isEmpty()
        and join.links().isEmpty()
        and join.link_counts().isEmpty()
    )
