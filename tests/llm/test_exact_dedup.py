import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import length, lit, nvl

from tapeline.llm.exact_dedup import drop_exact_duplicates, find_duplicates
from tests.comparison import get_physical_plan
from tests.llm.texts import edge_case_rows
from tests.rows import values

DEDUP_COLUMNS = ("doc_id", "keep_id", "group_size", "kept")


def expected_dedup_results(rows, select_keep_id):
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[text or ""].append(doc_id)
    return Counter(
        (doc_id, keep_id, len(ids), doc_id == keep_id)
        for ids in ids_by_text.values()
        for keep_id in [select_keep_id((i for i in ids if i is not None), default=None)]
        for doc_id in ids
    )


def skewed_rows():
    rng = random.Random(3)
    duplicates = [
        (n, f"text {rng.randrange(90)}" if n % 3 else "hot") for n in range(100, 500)
    ]
    return [
        *edge_case_rows(),
        *duplicates,
        (None, "hot"),
        (2**63 - 1, "end"),
        (-(2**63), "end"),
    ]


@pytest.mark.parametrize(
    ("keep", "best", "partitions", "radix"),
    [("smallest", min, 1, 8), ("largest", max, 11, 2), ("smallest", min, 10, 3)],
)
def test_duplicate_groups_are_independent_of_partitioning_and_radix(
    documents, keep, best, partitions, radix
):
    result = find_duplicates(documents(skewed_rows(), partitions), keep, radix)
    assert Counter(values(result, *DEDUP_COLUMNS)) == expected_dedup_results(
        skewed_rows(), best
    )


def test_key_collisions_are_not_treated_as_duplicates(documents, as_if_huge):
    colliding_key = nvl(length("text") % 2, lit(0))
    result = find_duplicates(documents(skewed_rows(), 5), radix=2, key=colliding_key)
    assert Counter(values(result, *DEDUP_COLUMNS)) == expected_dedup_results(
        skewed_rows(), min
    )


def test_merge_rounds_are_logarithmic_in_partitions_and_do_not_shuffle_text(
    documents, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", 2**63 - 1)
    docs = documents([(1, "a")], partitions=16).limit(1).repartition(16)
    plan = get_physical_plan(find_duplicates(docs, radix=2))
    assert plan.count("FlatMapGroupsInArrow") == 4 and "text" not in plan


@pytest.mark.parametrize("is_huge", [False, True])
def test_keeps_one_row_per_text_and_preserves_schema(documents, request, is_huge):
    if is_huge:
        request.getfixturevalue("as_if_huge")
    rows = [
        (1, "a"),
        (2, "a"),
        (2, "a"),
        (1, "b"),
        (3, None),
        (4, ""),
        (None, "a"),
        (None, "A"),
    ]
    docs = documents(rows)
    deduplicated = drop_exact_duplicates(docs, find_duplicates(docs, keep="largest"))
    assert values(deduplicated, "doc_id", "text") == [
        (None, "A"),
        (1, "b"),
        (2, "a"),
        (4, ""),
    ]
    assert deduplicated.dtypes == docs.dtypes


def test_empty_table(documents):
    result = find_duplicates(documents([]))
    assert result.isEmpty() and drop_exact_duplicates(documents([]), result).isEmpty()
