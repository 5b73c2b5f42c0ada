"""Results stay correct when simulated executor loss keeps dropping shuffle and cache data."""

import pytest

from tests.comparison import assert_same_rows, open_dataset
from tests.rows import LARGE_SCALE_CONF
from tests.test_plans import QUERIES, run_plan


@pytest.mark.parametrize("name", ["publish_ticks", "topic_to_archive", "running_vwap"])
def test_result_is_unchanged_by_executor_loss(
    spark, awkward_dir, losing_executors, name
):
    expected = open_dataset(awkward_dir).sql(QUERIES[name]).to_arrow_table()
    assert_same_rows(run_plan(spark, name, awkward_dir, LARGE_SCALE_CONF), expected)
