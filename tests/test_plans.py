"""Check that every plan with a DuckDB reference query returns the same result as that query."""

import inspect
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from tapeline.plans.catalog import discover_plans
from tests.awkward_feed import write_feed
from tests.comparison import assert_same_rows, open_dataset
from tests.rows import LARGE_SCALE_CONF

PLANS = discover_plans()
QUERIES = {
    name: query
    for name, plan in PLANS.items()
    if (query := getattr(inspect.getmodule(plan), f"{name.upper()}_SQL", None))
}

# Columns generated at runtime, excluded from the comparison. Other tests check their properties.
GENERATED_COLUMNS = {
    "publish_ticks": ["value_text"],
    "topic_to_archive": ["id"],
    "resume_archive_from_commits": ["id"],
    "topic_to_hot": ["entry_id", "processed_at"],
    "topic_to_subscribers": ["pos"],
    "ingest_metrics": ["batch_count", "last_write_seconds"],
}
# Plans that are checked against the recorded datasets even in non-exhaustive test runs.
CORE_PLANS = (
    "topic_to_archive",
    "topic_to_hot",
    "history_then_live",
    "page_after",
    "expire_idle",
)


def run_plan(spark, name, data_dir, settings):
    session = spark.newSession()
    for key, value in settings.items():
        session.conf.set(key, value)
    result = (
        PLANS[name](session, data_dir).drop(*GENERATED_COLUMNS.get(name, [])).toArrow()
    )
    assert not session.streams.active
    return result


@pytest.fixture(scope="module")
def feeds(awkward_dir, data_root, tmp_path_factory):
    """Map each feed name to its data directory and Spark config overrides."""
    return {
        "awkward": (awkward_dir, LARGE_SCALE_CONF),
        "recorded": (str(data_root / "sf0.01"), {}),
        "odd": (str(data_root / "odd"), {}),
        "empty": (write_feed(tmp_path_factory.mktemp("empty"), {}), {}),
    }


@pytest.fixture(scope="module")
def results(request, spark, feeds):
    """Yield a future per selected case. Cases run concurrently, as each leaves most cores idle."""
    selected_items = [
        item for item in request.session.items if item.module is request.module
    ]
    cases = [
        (item.callspec.params["name"], item.callspec.params["feed"])
        for item in selected_items
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {
        (name, feed): pool.submit(run_plan, spark, name, *feeds[feed])
        for name, feed in cases
    }
    pool.shutdown(cancel_futures=True)


def generate_plan_cases():
    for feed in ("awkward", "recorded", "odd", "empty"):
        for name in QUERIES:
            always_run = feed == "awkward" or (feed != "empty" and name in CORE_PLANS)
            yield pytest.param(
                name, feed, marks=[] if always_run else [pytest.mark.exhaustive]
            )


@pytest.mark.parametrize(("name", "feed"), list(generate_plan_cases()))
def test_plan_matches_reference_query(results, feeds, name, feed):
    if feed == "odd" and not Path(feeds[feed][0]).is_dir():
        pytest.skip("The recording with nulls and repeated rows is optional")
    expected = open_dataset(feeds[feed][0]).sql(QUERIES[name]).to_arrow_table()
    assert_same_rows(results[name, feed].result(), expected)


@pytest.mark.parametrize("name", sorted(PLANS.keys() - QUERIES.keys()))
@pytest.mark.parametrize("feed", [pytest.param("empty", marks=pytest.mark.exhaustive)])
def test_plan_without_reference_query_returns_no_rows_for_empty_input(
    results, name, feed
):
    assert results[name, feed].result().num_rows == 0
